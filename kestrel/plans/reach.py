"""How many different users each ad reached in the last days, and how many users come back.

Different users don't add up over days, so a week would have to be counted
anew from all of its clicks every day. Instead, a sketch of the users is kept
per ad and day. Sketches of several days, or of late clicks for one day, merge
into one that estimates the number of different users in all of them.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.plans.ads import load_clicks
from kestrel.session import run_folder
from kestrel.sources.sinks import read_days, write_by_day

SPAN_DAYS = 7
# Two to this power registers: a standard error of 1.6%.
SKETCH_BITS = 12

SUMMARY_SCHEMA = "ad_id bigint, users binary, day string, batch_id bigint"


def add_daily_summaries(clicks: DataFrame, path: str, batch_id: int) -> None:
    """Add the users of ``clicks`` (``ad_id``, ``user_id``, ``day``) to the daily summaries under ``path``.

    Each delivery has a ``batch_id`` of its own; giving it again replaces what it added.
    """
    daily = clicks.where("user_id is not null").groupBy("ad_id", "day").agg(F.hll_sketch_agg("user_id", F.lit(SKETCH_BITS)).alias("users"))
    write_by_day(daily, path, batch_id, "day")


def days_between(first: Column, last: Column) -> Column:
    """All dates from one to another, as text, one row each."""
    return F.explode(F.transform(F.sequence(F.to_date(first), F.to_date(last)), lambda d: F.date_format(d, "yyyy-MM-dd")))


def reach_on(summaries: DataFrame, days: list[str], span_days: int = SPAN_DAYS) -> DataFrame:
    """Estimated number of different users per ad in the ``span_days`` days up to each of ``days``.

    ``summaries`` must hold the days of all spans. An ad has a row for a day if any day of the span has a click on it.
    """
    covered = summaries.select("ad_id", "users", days_between(F.col("day"), F.date_add(F.to_date("day"), span_days - 1)).alias("day"))
    return (covered.where(F.col("day").isin(days)).groupBy("ad_id", "day")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("users")).alias("reach")))


def calendar(first: str, last: str) -> list[str]:
    """The dates from ``first`` to ``last``."""
    start = date.fromisoformat(first)
    return [str(start + timedelta(days=k)) for k in range((date.fromisoformat(last) - start).days + 1)]


def ad_rolling_reach(spark: SparkSession, folder: str, span_days: int = SPAN_DAYS, path: str | None = None) -> DataFrame:
    """Approximate number of different users each ad reached in the last ``span_days`` days, for every day.

    Days run from the first to the last with a click by a known user. The
    daily summaries are kept under ``path``.
    """
    path = path or run_folder(spark, "ad_reach")
    clicks = load_clicks(spark, folder).select("ad_id", "user_id", "day")
    add_daily_summaries(clicks, path, 0)
    first, last = clicks.where("user_id is not null").agg(F.min("day"), F.max("day")).first()
    days = calendar(first, last) if first else []
    summaries = read_days(spark, path, "day", days, SUMMARY_SCHEMA)
    return reach_on(spark.createDataFrame([], SUMMARY_SCHEMA) if summaries is None else summaries, days, span_days)


def ad_reach_error(spark: SparkSession, folder: str, span_days: int = SPAN_DAYS) -> DataFrame:
    """How far the estimated reach is from exact counts, per day: ads, and their mean and largest relative error."""
    clicks = load_clicks(spark, folder).where("user_id is not null").select("ad_id", "user_id", "day").distinct()
    exact = (clicks.select("ad_id", "user_id", days_between(F.col("day"), F.date_add(F.to_date("day"), span_days - 1)).alias("day")).distinct()
             .groupBy("ad_id", "day").agg(F.count("*").alias("users")))
    error = F.abs(F.col("reach") - F.col("users")) / F.col("users")
    return (ad_rolling_reach(spark, folder, span_days).join(exact, ["ad_id", "day"])
            .groupBy("day").agg(F.count("*").alias("ads"), F.avg(error).alias("mean_error"), F.max(error).alias("largest_error")))


def user_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Of the users whose first ad click fell on a given day, how many clicked again on each later day.

    Every date up to the last one with a click has a row, also if nobody came back.
    """
    active = load_clicks(spark, folder).where("user_id is not null").select("user_id", "day").distinct()
    firsts = active.groupBy("user_id").agg(F.min("day").alias("first_day"))
    returned = active.join(firsts, "user_id").groupBy("first_day", "day").agg(F.count("*").alias("active"))
    # On its first day the whole cohort is active. There is one row per pair of days from here on.
    cohorts = returned.where("day = first_day").select("first_day", F.col("active").alias("users"))
    last = returned.agg(F.max("day")).scalar()
    grid = cohorts.withColumn("last", last).select("first_day", "users", days_between(F.col("first_day"), F.col("last")).alias("day"))
    count = F.coalesce("active", F.lit(0))
    return (grid.join(returned, ["first_day", "day"], "left")
            .select("first_day", "day", "users", count.alias("active"), (count / F.col("users")).alias("share")))


USER_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT user_id, CAST(day AS DATE) AS day FROM adclick_log WHERE user_id IS NOT NULL),
     f AS (SELECT user_id, min(day) AS first_day FROM a GROUP BY user_id),
     c AS (SELECT first_day, count(*) AS users FROM f GROUP BY first_day),
     g AS (SELECT first_day, users, CAST(unnest(generate_series(first_day, (SELECT max(day) FROM a), INTERVAL 1 DAY)) AS DATE) AS day FROM c),
     r AS (SELECT first_day, day, count(*) AS active FROM a JOIN f USING (user_id) GROUP BY first_day, day)
SELECT strftime(first_day, '%Y-%m-%d') AS first_day, strftime(day, '%Y-%m-%d') AS day, users, coalesce(active, 0) AS active,
       coalesce(active, 0) / users AS share
FROM g LEFT JOIN r USING (first_day, day)
"""
