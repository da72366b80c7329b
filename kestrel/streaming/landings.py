"""Joins the streams of ad clicks and page views: when did a click bring its user to the site?

Both streams are kept in tables by hour. A batch looks for the landings of its
clicks among all views, and for those of earlier clicks among its own views. Only
hours within reach of its rows are opened: older clicks and views can no longer
match and are never read again, however long the stream runs. No row is lost
if files come in another order than the clicks, since each batch adds what it
finds and the earliest landing of a click counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.streaming.runner import StreamJob, run_batches, stream_table

LANDING_SECONDS = 30 * 60
LATE_SECONDS = 60 * 60
SLOT_SECONDS = 60

CLICK = "click_id bigint, ad_id bigint, user_id bigint, clicked_at timestamp"
VIEW = "view_id bigint, user_id bigint, ts timestamp"
LANDING = "struct<landed_at: timestamp, view_id: bigint>"


def hour_of(ts: Column) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(3_600_000_000)).cast("bigint")


def first_view_after(clicks: DataFrame, views: DataFrame, within_seconds: int, slot_seconds: int = SLOT_SECONDS) -> DataFrame:
    """``clicks`` with ``landing``, the same user's earliest view at or after each click, or null.

    Rows of both are put in order, latest first, per user and short time slot,
    which splits a busy user's rows. A click with no view after it in its slot
    takes the earliest one of the slots after, of which each has one row.
    """
    def slotted(rows: DataFrame, at: str) -> DataFrame:
        return rows.where("user_id is not null").withColumn("slot", F.floor(F.unix_micros(at) / F.lit(slot_seconds * 1_000_000)).cast("bigint"))

    click_type = clicks.schema.simpleString()
    sides = (slotted(views, "ts").select("user_id", "slot", "ts", F.struct(F.col("ts").alias("landed_at"), "view_id").alias("view"),
                                         F.lit(None).cast(click_type).alias("click"))
             .unionByName(slotted(clicks, "clicked_at").select("user_id", "slot", F.col("clicked_at").alias("ts"), F.lit(None).cast(LANDING).alias("view"),
                                                               F.struct(*clicks.columns).alias("click"))))
    # At equal times views come before clicks, the smallest view_id last.
    latest_first = (Window.partitionBy("user_id", "slot").orderBy(F.desc("ts"), F.col("view").isNull(), F.desc("view.view_id"))
                    .rowsBetween(Window.unboundedPreceding, 0))
    seen = sides.withColumn("view", F.last("view", ignorenulls=True).over(latest_first)).where("click is not null")
    after = Window.partitionBy("user_id").orderBy(F.desc("slot")).rowsBetween(Window.unboundedPreceding, -1)
    carried = (sides.groupBy("user_id", "slot").agg(F.min("view").alias("earliest"))
               .select("user_id", "slot", F.last("earliest", ignorenulls=True).over(after).alias("carried")))
    landing = F.coalesce("view", "carried")
    in_time = F.unix_micros(landing["landed_at"]) - F.unix_micros("click.clicked_at") <= within_seconds * 1_000_000
    return (seen.join(carried, ["user_id", "slot"]).select("click.*", F.when(in_time, landing).alias("landing"))
            .unionByName(clicks.where("user_id is null").withColumn("landing", F.lit(None).cast(LANDING))))


class LandingJob:
    """The job that joins both streams, and its tables under ``root``."""

    def __init__(self, spark: SparkSession, within_seconds: int = LANDING_SECONDS, late_seconds: int = LATE_SECONDS, root: str | None = None):
        self.spark = spark
        self.within_seconds = within_seconds
        self.late_seconds = late_seconds
        self.job = StreamJob(spark, "click_landings", root)

    def earlier(self, name: str, schema: str, hours: set[int], batch_id: int) -> DataFrame:
        """The rows that earlier batches brought for some ``hours``."""
        full = f"{schema}, hour bigint, batch_id bigint"
        rows = self.job.read_days(name, "hour", sorted(hours), full)
        rows = self.spark.createDataFrame([], full) if rows is None else rows
        return rows.where(F.col("batch_id") < batch_id).drop("hour", "batch_id")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Add the clicks and views of a batch, and the landings that they make known."""
        clicks = batch.where("click is not null").select("click.*").dropDuplicates(["click_id"])
        late = F.unix_micros("arrived") - F.unix_micros("clicked_at") > self.late_seconds * 1_000_000
        self.job.write(clicks.where(late), "late_clicks", batch_id)
        clicks = clicks.where(~late).drop("arrived").withColumn("hour", hour_of(F.col("clicked_at"))).persist()
        views = (batch.where("view.user_id is not null").select("view.*").dropDuplicates(["view_id"])
                 .withColumn("hour", hour_of(F.col("ts"))).persist())
        click_hours, view_hours = ({r.hour for r in rows.select("hour").distinct().collect()} for rows in (clicks, views))
        for rows, name in ((clicks, "clicks"), (views, "views")):
            self.job.write_by_day(rows.hint("rebalance", "hour"), name, batch_id, "hour")

        reach = range(-(-self.within_seconds // 3600) + 1)
        old_views = self.earlier("views", VIEW, {h + k for h in click_hours for k in reach}, batch_id)
        old_clicks = self.earlier("clicks", CLICK, {h - k for h in view_hours for k in reach}, batch_id)
        clicks, new_views = clicks.drop("hour"), views.drop("hour")
        own = first_view_after(clicks, new_views.unionByName(old_views), self.within_seconds)
        others = first_view_after(old_clicks, new_views, self.within_seconds).where("landing is not null")
        self.job.write(own.unionByName(others), "landings", batch_id)
        clicks.unpersist()
        views.unpersist()

    def run(self, folder: str, max_files_per_trigger: int | None = None) -> None:
        """Process the clicks and views that have landed in ``folder`` since the last run."""
        clicks = stream_table(self.spark, folder, "adclick_log", max_files_per_trigger).select(
            F.struct("click_id", "ad_id", "user_id", F.col("ts").alias("clicked_at"), "arrived").alias("click"), F.lit(None).cast(
                f"struct<{VIEW}>").alias("view"))
        views = stream_table(self.spark, folder, "page_views", max_files_per_trigger).select(
            F.lit(None).cast(f"struct<{CLICK}, arrived timestamp>").alias("click"), F.struct("view_id", "user_id", "ts").alias("view"))
        run_batches(clicks.unionByName(views), self.job, self.process)

    def landings(self) -> DataFrame:
        """Each click that was not late, with the view that it led to so far."""
        schema = f"{CLICK}, landing {LANDING}, batch_id bigint"
        found = self.job.read("landings", schema=schema)
        found = self.spark.createDataFrame([], schema) if found is None else found
        return (found.groupBy("click_id", "ad_id", "user_id", "clicked_at").agg(F.min("landing").alias("landing"))
                .select("click_id", "ad_id", "user_id", "clicked_at", "landing.view_id", "landing.landed_at"))

    def late_clicks(self) -> DataFrame:
        """The clicks that came in too late to be joined, once each."""
        schema = f"{CLICK}, arrived timestamp, batch_id bigint"
        found = self.job.read("late_clicks", schema=schema)
        return (self.spark.createDataFrame([], schema) if found is None else found).drop("batch_id").dropDuplicates(["click_id"])


def click_landing_stream(spark: SparkSession, folder: str, within_seconds: int = LANDING_SECONDS, late_seconds: int = LATE_SECONDS,
                         max_files_per_trigger: int | None = None, root: str | None = None) -> DataFrame:
    """For each ad click, the user's first page view within ``within_seconds`` after it.

    Clicks that come in more than ``late_seconds`` after they were made go to
    a table of their own. Clicks and views delivered again count once.
    """
    job = LandingJob(spark, within_seconds, late_seconds, root)
    job.run(folder, max_files_per_trigger)
    return job.landings()


CLICK_LANDING_STREAM_SQL = """
WITH c AS (SELECT DISTINCT click_id, ad_id, user_id, ts AS clicked_at FROM adclick_log WHERE epoch_us(arrived) - epoch_us(ts) <= 3600000000),
     v AS (SELECT DISTINCT view_id, user_id, ts FROM page_views),
     m AS (SELECT click_id, min((ts, view_id)) AS landing FROM c JOIN v ON v.user_id = c.user_id
           AND v.ts >= clicked_at AND v.ts <= clicked_at + INTERVAL 30 MINUTE GROUP BY click_id)
SELECT c.*, landing[2] AS view_id, landing[1] AS landed_at FROM c LEFT JOIN m USING (click_id)
"""
