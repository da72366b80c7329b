"""What became of ad clicks: the page views they led to, and how the fraud filters treated them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.plans import ads
from kestrel.session import cut_lineage
from kestrel.sources.tables import read_table

CREDIT_SECONDS = 30 * 60
SLOT_SECONDS = 60


def last_click_before(views: DataFrame, clicks: DataFrame, slot_seconds: int = SLOT_SECONDS) -> DataFrame:
    """``views`` with ``click``, the same user's latest click at or before each view, or null.

    ``views`` has ``user_id`` and ``ts``; ``clicks`` has ``user_id``, ``ts``,
    ``click_id`` and ``ad_id``. Clicks at the same time are ordered by
    ``click_id``. Rows of both are put in order per user and short time slot,
    which splits a busy user's rows. A view whose slot has no click before it
    takes the last one of the slots before, of which each has one row.
    """
    def slotted(rows: DataFrame) -> DataFrame:
        return rows.where("user_id is not null").withColumn("slot", F.floor(F.unix_micros("ts") / F.lit(slot_seconds * 1_000_000)).cast("bigint"))

    click = F.struct("ts", "click_id", "ad_id")
    sides = (slotted(clicks).select("user_id", "slot", "ts", click.alias("own"), F.lit(None).cast(views.schema).alias("view"))
             .unionByName(slotted(views).select("user_id", "slot", "ts", F.lit(None).cast(
                 "struct<ts: timestamp, click_id: bigint, ad_id: bigint>").alias("own"), F.struct(*views.columns).alias("view"))))
    in_slot = Window.partitionBy("user_id", "slot").orderBy("ts", F.col("own").isNull(), "own.click_id").rowsBetween(Window.unboundedPreceding, 0)
    seen = sides.withColumn("own", F.last("own", ignorenulls=True).over(in_slot)).where("view is not null")

    # Slots with views but no clicks take part, so that they find the click before them.
    ends = sides.groupBy("user_id", "slot").agg(F.max("own").alias("latest"))
    before = Window.partitionBy("user_id").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select("user_id", "slot", F.last("latest", ignorenulls=True).over(before).alias("carried"))
    return seen.join(carried, ["user_id", "slot"]).select("view.*", F.coalesce("own", "carried").alias("click"))


def ad_visit_attribution(spark: SparkSession, folder: str, credit_seconds: int = CREDIT_SECONDS) -> DataFrame:
    """Clicks, credited page views and different visitors per ad.

    A view is credited to the ad its user clicked last, if that was at most
    ``credit_seconds`` before. Clicks and views delivered again count once.
    """
    clicks = ads.load_clicks(spark, folder).select("click_id", "user_id", "ts", "ad_id").dropDuplicates(["click_id"])
    views = read_table(spark, folder, "page_views").select("view_id", "user_id", "ts").dropDuplicates(["view_id"])
    age = F.unix_micros("ts") - F.unix_micros("click.ts")
    credited = last_click_before(views, clicks).where(age <= credit_seconds * 1_000_000)
    # Views are counted per ad and user first; what is left has one row for each visitor.
    totals = (credited.groupBy(F.col("click.ad_id").alias("ad_id"), "user_id").agg(F.count("*").alias("views"))
              .groupBy("ad_id").agg(F.sum("views").alias("views"), F.count("*").alias("visitors")))
    return (clicks.groupBy("ad_id").agg(F.count("*").alias("clicks")).join(totals, "ad_id", "left")
            .select("ad_id", "clicks", F.coalesce("views", F.lit(0)).cast("bigint").alias("views"),
                    F.coalesce("visitors", F.lit(0)).cast("bigint").alias("visitors")))


def ad_click_audit(spark: SparkSession, folder: str, threshold: int = ads.BAN_THRESHOLD) -> DataFrame:
    """How many delivered clicks per day and ad had no user, a banned one, were part of a burst, or counted.

    Bans are those of the ad-click stream job: stored ones hold from the
    start, others from the arrival batch after the one that led to them.
    """
    clicks = ads.load_clicks(spark, folder)
    listed = ads.banned_users(ads.load_blacklist(spark, folder))
    made = ads.ban_feedback(ads.known_user_clicks(spark, folder), listed, threshold)["bans"]
    bans = cut_lineage(listed.withColumn("banned_from", F.lit(-(1 << 62)).cast("bigint"))
                       .unionByName(made.select("user_id", (F.col("ban_batch") + 1).alias("banned_from"))))
    # Equal clicks of a batch share their fate, so they are one row from here on.
    same = clicks.groupBy(ads.arrival_batch("arrived").alias("batch"), *ads.CLICK_FIELDS).agg(F.count("*").alias("n"))
    fate = (F.when(F.col("user_id").isNull(), "no_user").when(F.col("banned_from") <= F.col("batch"), "banned")
            .when(F.col("n") > 1, "burst").otherwise("counted"))

    def rows_with(name: str) -> Column:
        return F.sum(F.when(F.col("fate") == name, F.col("n")).otherwise(0)).alias(name)

    return (same.join(bans, "user_id", "left").withColumn("fate", fate).groupBy("day", "ad_id")
            .agg(F.sum("n").alias("delivered"), *map(rows_with, ("no_user", "banned", "burst", "counted"))))


AD_VISIT_ATTRIBUTION_SQL = """
WITH c AS (SELECT DISTINCT click_id, user_id, ts, ad_id FROM adclick_log),
     v AS (SELECT DISTINCT view_id, user_id, ts FROM page_views WHERE user_id IS NOT NULL),
     m AS (SELECT v.view_id, v.user_id, arg_max(c.ad_id, (c.ts, c.click_id)) AS ad_id
           FROM v JOIN c ON v.user_id = c.user_id AND c.ts <= v.ts AND c.ts >= v.ts - INTERVAL 30 MINUTE
           GROUP BY v.view_id, v.user_id),
     t AS (SELECT ad_id, count(*) AS views, count(DISTINCT user_id) AS visitors FROM m GROUP BY ad_id)
SELECT c.ad_id, count(*) AS clicks, coalesce(any_value(t.views), 0) AS views, coalesce(any_value(t.visitors), 0) AS visitors
FROM c LEFT JOIN t ON c.ad_id = t.ad_id GROUP BY c.ad_id
"""

AD_CLICK_AUDIT_SQL = ads.AD_CLICK_STREAM_SQL.split("SELECT per.day")[0] + """,
     a AS (SELECT l.*, floor(epoch_us(arrived) / 10000000) AS batch,
                  count(*) OVER (PARTITION BY floor(epoch_us(arrived) / 10000000), day, ip, user_id, ad_id, province, city) AS copies
           FROM adclick_log l),
     r AS (SELECT a.day, a.ad_id, CASE
             WHEN a.user_id IS NULL THEN 'no_user'
             WHEN a.user_id IN (SELECT user_id FROM ad_blacklist) OR a.batch > bans.ban_batch THEN 'banned'
             WHEN a.copies > 1 THEN 'burst' ELSE 'counted' END AS fate
           FROM a LEFT JOIN bans ON a.user_id = bans.user_id)
SELECT day, ad_id, count(*) AS delivered, count(*) FILTER (WHERE fate = 'no_user') AS no_user,
       count(*) FILTER (WHERE fate = 'banned') AS banned, count(*) FILTER (WHERE fate = 'burst') AS burst,
       count(*) FILTER (WHERE fate = 'counted') AS counted
FROM r GROUP BY day, ad_id
"""
