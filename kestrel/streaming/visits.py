"""Visits to the site: a user's page views without a long pause between them.

A visit can't be closed for good on a stream, because a late view may fill the
pause between two visits and make them one. So the job keeps, per user and
time slot, what any visit needs to know: its first and last view, how many there
are and which pages. A slot is as long as the pause that ends a visit, so all
views in one belong together. Slots add up across batches, and there
are few of them however busy a user is; visits are put together from them when read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.sources.tables import read_table
from kestrel.streaming.runner import StreamJob, run_batches, stream_table

PAUSE_SECONDS = 30 * 60


def view_slots(views: DataFrame, pause_seconds: int) -> DataFrame:
    """First and last view and number of views per user and slot; each view must occur once."""
    view = F.struct("ts", "view_id", "url")
    slot = F.floor(F.unix_micros("ts") / F.lit(pause_seconds * 1_000_000)).cast("bigint")
    return (views.groupBy("user_id", slot.alias("slot"))
            .agg(F.min(view).alias("first"), F.max(view).alias("last"), F.count("*").alias("views")))


def slot_pages(views: DataFrame, pause_seconds: int) -> DataFrame:
    """The different pages of each user and slot."""
    slot = F.floor(F.unix_micros("ts") / F.lit(pause_seconds * 1_000_000)).cast("bigint")
    return views.select("user_id", slot.alias("slot"), "url").distinct()


def visits_of(slots: DataFrame, pages: DataFrame, pause_seconds: int) -> DataFrame:
    """Put visits together from the slots and pages of all batches."""
    merged = slots.groupBy("user_id", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("views").alias("views"))
    by_user = Window.partitionBy("user_id").orderBy("slot")
    pause = F.unix_micros("first.ts") - F.unix_micros(F.lag("last.ts").over(by_user))
    starts = merged.withColumn("begins", F.coalesce(pause > pause_seconds * 1_000_000, F.lit(True)))
    numbered = starts.withColumn("visit", F.sum(F.col("begins").cast("int")).over(by_user))
    visits = numbered.groupBy("user_id", "visit").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("views").alias("views"))
    # Pages are told apart before they are counted, which spreads those of a busy user.
    seen = (pages.distinct().join(numbered.select("user_id", "slot", "visit"), ["user_id", "slot"])
            .select("user_id", "visit", "url").distinct().groupBy("user_id", "visit").agg(F.count("*").alias("pages")))
    return (visits.join(seen, ["user_id", "visit"])
            .select("user_id", F.col("first.ts").alias("visit_start"), F.col("last.ts").alias("visit_end"), "views", "pages",
                    F.col("first.url").alias("entry_url"), F.col("last.url").alias("exit_url"), (F.col("views") == 1).alias("bounce")))


class VisitJob:
    """The visit stream and its tables under ``root``."""

    def __init__(self, spark: SparkSession, pause_seconds: int = PAUSE_SECONDS, root: str | None = None):
        self.spark = spark
        self.pause_seconds = pause_seconds
        self.job = StreamJob(spark, "visit_sessions", root)

    def earlier_views(self, days: list[str], batch_id: int) -> DataFrame | None:
        """Ids of the views that earlier batches brought for some days."""
        seen = self.job.read_days("views", "day", days)
        return None if seen is None else seen.where(F.col("batch_id") < batch_id).select("view_id")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Add the views of a batch that no earlier batch has brought."""
        views = batch.where("user_id is not null").select("view_id", "user_id", "ts", "url").dropDuplicates(["view_id"])
        views = views.withColumn("day", F.date_format("ts", "yyyy-MM-dd")).persist()
        earlier = self.earlier_views([r.day for r in views.select("day").distinct().collect()], batch_id)
        new = views if earlier is None else views.join(earlier, "view_id", "left_anti")
        self.job.write(view_slots(new, self.pause_seconds), "slots", batch_id)
        self.job.write(slot_pages(new, self.pause_seconds), "pages", batch_id)
        self.job.write_by_day(new.select("view_id", "day"), "views", batch_id, "day")
        views.unpersist()

    def run(self, folder: str, max_files_per_trigger: int | None = None) -> None:
        """Process the page views that have landed in ``folder``."""
        run_batches(stream_table(self.spark, folder, "page_views", max_files_per_trigger), self.job, self.process)

    def visits(self) -> DataFrame | None:
        """All visits as the batches so far tell; None before the first one."""
        slots, pages = self.job.read("slots"), self.job.read("pages")
        return None if slots is None or pages is None else visits_of(slots, pages, self.pause_seconds)


def visit_sessions(spark: SparkSession, folder: str, pause_seconds: int = PAUSE_SECONDS, max_files_per_trigger: int | None = None,
                   root: str | None = None) -> DataFrame:
    """Visits per signed-in user: start, end, views, pages, entry and exit page, and whether it was a single view.

    A pause longer than ``pause_seconds`` ends a visit. Views delivered again,
    in the same batch or a later one, count once.
    """
    job = VisitJob(spark, pause_seconds, root)
    job.run(folder, max_files_per_trigger)
    found = job.visits()
    if found is None:
        none = read_table(spark, folder, "page_views").limit(0)
        return visits_of(view_slots(none, pause_seconds), slot_pages(none, pause_seconds), pause_seconds)
    return found


def online_at(visits: DataFrame) -> DataFrame:
    """How many of ``visits`` are going on at each time at which one starts or ends, both times included.

    Starts and ends are added up in order of time: within each minute, and over
    the minutes before, of which each has one row.
    """
    edge = F.explode(F.array(F.struct(F.col("visit_start").alias("moment"), F.lit(1).alias("started"), F.lit(0).alias("ended")),
                             F.struct(F.col("visit_end").alias("moment"), F.lit(0).alias("started"), F.lit(1).alias("ended"))))
    moments = (visits.select(edge.alias("e")).groupBy("e.moment").agg(F.sum("e.started").alias("started"), F.sum("e.ended").alias("ended"))
               .withColumn("minute", F.date_trunc("minute", "moment")))
    earlier = Window.orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = (moments.groupBy("minute").agg(F.sum(F.col("started") - F.col("ended")).alias("change"))
               .select("minute", F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("before")))
    so_far = F.sum(F.col("started") - F.col("ended")).over(Window.partitionBy("minute").orderBy("moment"))
    return (moments.withColumn("so_far", so_far).join(minutes, "minute")
            .select("moment", "started", "ended", (F.col("before") + F.col("so_far") + F.col("ended")).alias("visitors")))


def visitors_online(spark: SparkSession, folder: str, pause_seconds: int = PAUSE_SECONDS, **kw) -> DataFrame:
    """Signed-in users on the site at each time at which a visit starts or ends."""
    return online_at(visit_sessions(spark, folder, pause_seconds, **kw))


VISIT_SESSIONS_SQL = """
WITH v AS (SELECT DISTINCT view_id, user_id, ts, url FROM page_views WHERE user_id IS NOT NULL),
     g AS (SELECT *, CASE WHEN epoch_us(ts) - epoch_us(lag(ts) OVER w) <= 1800000000 THEN 0 ELSE 1 END AS begins
           FROM v WINDOW w AS (PARTITION BY user_id ORDER BY ts, view_id)),
     n AS (SELECT *, sum(begins) OVER (PARTITION BY user_id ORDER BY ts, view_id ROWS UNBOUNDED PRECEDING) AS visit FROM g)
SELECT user_id, min(ts) AS visit_start, max(ts) AS visit_end, count(*) AS views, count(DISTINCT url) AS pages,
       arg_min(url, (ts, view_id)) AS entry_url, arg_max(url, (ts, view_id)) AS exit_url, count(*) = 1 AS bounce
FROM n GROUP BY user_id, visit
"""

VISITORS_ONLINE_SQL = f"""
WITH s AS ({VISIT_SESSIONS_SQL}),
     m AS (SELECT visit_start AS moment FROM s UNION SELECT visit_end FROM s)
SELECT moment, count(*) FILTER (WHERE visit_start = moment) AS started, count(*) FILTER (WHERE visit_end = moment) AS ended,
       count(*) AS visitors
FROM m JOIN s ON s.visit_start <= m.moment AND m.moment <= s.visit_end GROUP BY moment
"""
