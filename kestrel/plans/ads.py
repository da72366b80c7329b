"""Ad-click reports and fraud filters over the click feed.

Table ``adclick_log`` (click_id, ts, arrived, day, ip, user_id, ad_id,
province, city) is delivered at least once: rows equal in click_id are
copies. ``ad_blacklist`` (user_id, listed_at, reason) is the stored ban list.

The fraud job works on arrival batches: a batch is the set of clicks whose
``arrived`` falls in one 10-second interval. A click survives the burst
filter when its six fields (day, ip, user_id, ad_id, province, city) occur
once in its batch. Users whose daily clicks on one ad pass a threshold are
banned from the next batch on. ``ban_feedback`` computes that whole loop as
one batch plan: every step is keyed by user, so a user's ban batch is the
first batch where one of their running daily counts passes the threshold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.functions.text import strip_spaces
from kestrel.operators.aggregates import group_size_profile
from kestrel.operators.relational import join_salted, top_k
from kestrel.session import cut_lineage, run_folder
from kestrel.sources.fs import exists
from kestrel.sources.tables import read_table

BATCH_SECONDS = 10
BAN_THRESHOLD = 50
# The six fields that identify a repeated click inside a batch.
CLICK_FIELDS = ["day", "ip", "user_id", "ad_id", "province", "city"]
CLICK_COLUMNS = ["click_id", "ts", "arrived", "day", "ip", "user_id", "ad_id", "province", "city"]


def load_clicks(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "adclick_log")


def load_blacklist(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ad_blacklist")


def arrival_batch(col: str = "arrived", seconds: int = BATCH_SECONDS) -> Column:
    """Index of the ``seconds``-long arrival interval holding the timestamp."""
    return F.floor(F.unix_micros(F.col(col)) / F.lit(seconds * 1_000_000)).cast("bigint")


def batch_start(batch: Column, seconds: int = BATCH_SECONDS) -> Column:
    return F.timestamp_micros(batch * F.lit(seconds * 1_000_000))


# --- simple reports --------------------------------------------------------

def click_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """One row per click_id: re-delivered copies removed."""
    return load_clicks(spark, folder).dropDuplicates(["click_id"])


def top_ads(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """The ``k`` ads with the most clicks, ties by ad_id."""
    counts = load_clicks(spark, folder).groupBy("ad_id").agg(F.count("*").alias("clicks"))
    ranked = top_k(counts, [F.col("clicks").desc(), F.col("ad_id").asc()], k)
    return ranked.select(F.col("rank").cast("int"), "ad_id", "clicks")


def click_user_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks per user (null is one user). Counting combines per task before the
    shuffle, so the hot user costs one row per task."""
    return load_clicks(spark, folder).groupBy("user_id").agg(F.count("*").alias("clicks"))


def province_day_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicated clicks for every (province, day) cell, zero where none.

    Clicks are counted once; both axes of the grid come from those counts.
    """
    cells = cut_lineage(click_dedup(spark, folder).groupBy(F.lower(strip_spaces("province")).alias("province"), "day").count())
    provinces = cells.where(F.col("province").isNotNull()).select("province").distinct()
    grid = provinces.crossJoin(cells.select("day").distinct())
    return (grid.join(cells, ["province", "day"], "left")
            .select("province", "day", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("clicks")))


def blacklist_latest_reason(spark: SparkSession, folder: str) -> DataFrame:
    """Per banned user, the latest listing; ties by smallest reason, null last."""
    bl = load_blacklist(spark, folder)
    order = F.struct((-F.unix_micros("listed_at")).alias("t"), F.col("reason").isNull().alias("nr"),
                     F.col("reason").alias("r"))
    return (bl.groupBy("user_id")
            .agg(F.min_by(F.struct("listed_at", "reason"), order).alias("v"))
            .select("user_id", "v.listed_at", "v.reason"))


def join_salted_members(spark: SparkSession, folder: str, hot_share: float = 0.001) -> DataFrame:
    """Clicks joined to member names on user_id, with hot users salted.

    Hot users hold more than ``hot_share`` of the clicks, so there are fewer
    than ``1 / hot_share``. Each one's clicks are cut into parts of at most that
    share. Equal, as a bag, to the plain inner join.
    """
    clicks = load_clicks(spark, folder).select("click_id", "user_id", "ad_id")
    members = read_table(spark, folder, "site_members").select("user_id", "name")
    counts = clicks.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.count("*").alias("n"))
    part = clicks.agg(F.count("*")).scalar() * F.lit(hot_share)
    hot = counts.where(F.col("n") > part).select("user_id", F.ceil(F.col("n") / part).alias("salts"))
    return join_salted(clicks, members, "user_id", hot).select("click_id", "user_id", "ad_id", "name")


def click_archive_write(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Archive deduplicated clicks as Parquet partitioned by day, replacing the folder.

    Rows are gathered by day before writing, and days too large for one task
    are split, so a day gets files of a good size however many clicks it has.
    Read back with the click schema so that ``day`` stays text.
    """
    clicks = click_dedup(spark, folder)
    schema = clicks.schema
    out = out or run_folder(spark, "click_archive")
    (clicks.hint("rebalance", "day")
     .write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy("day").parquet(out))
    return spark.read.schema(schema).parquet(out).select(*CLICK_COLUMNS)


# --- the fraud filters -----------------------------------------------------

def banned_users(blacklist: DataFrame) -> DataFrame:
    """Distinct banned user ids."""
    return blacklist.select("user_id").distinct()


def drop_banned(clicks: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Clicks whose user is not on the ban list; null users are kept."""
    return clicks.join(banned_users(blacklist), "user_id", "left_anti").select(*clicks.columns)


def ad_blacklist_filter(spark: SparkSession, folder: str) -> DataFrame:
    return drop_banned(load_clicks(spark, folder), load_blacklist(spark, folder))


def drop_bursts(clicks: DataFrame, batch_seconds: int = BATCH_SECONDS) -> DataFrame:
    """Clicks whose six fields occur once in their arrival batch; every copy of a
    repeat is dropped. Nulls compare equal.

    One aggregation per (batch, six fields): a group of one row is that row,
    so no join back is needed.
    """
    cols = clicks.columns
    groups = (clicks.withColumn("__batch", arrival_batch("arrived", batch_seconds))
              .groupBy("__batch", *CLICK_FIELDS)
              .agg(F.count("*").alias("__k"), F.any_value(F.struct(*cols)).alias("__row")))
    return groups.where(F.col("__k") == 1).select("__row.*")


def ad_burst_filter(spark: SparkSession, folder: str) -> DataFrame:
    return drop_bursts(load_clicks(spark, folder))


def known_user_clicks(spark: SparkSession, folder: str) -> DataFrame:
    return load_clicks(spark, folder).where(F.col("user_id").isNotNull())


def daily_clicks_of(clicks: DataFrame) -> DataFrame:
    return clicks.groupBy("day", "user_id", "ad_id").agg(F.count("*").alias("n"))


def single_click_groups(clicks: DataFrame, batch_seconds: int = BATCH_SECONDS) -> DataFrame:
    """(batch, six fields) groups holding exactly one click: the burst filter's survivors,
    without carrying the rest of each row."""
    return (clicks.groupBy(arrival_batch("arrived", batch_seconds).alias("__batch"), *CLICK_FIELDS)
            .agg(F.count("*").alias("__k")).where(F.col("__k") == 1))


def ad_user_daily_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks per (day, user, ad) after the stored ban list and the burst filter."""
    clicks = drop_banned(known_user_clicks(spark, folder), load_blacklist(spark, folder))
    return daily_clicks_of(single_click_groups(clicks.select("arrived", *CLICK_FIELDS)))


def ad_blacklist_update(spark: SparkSession, folder: str, threshold: int = BAN_THRESHOLD,
                        out: str | None = None) -> DataFrame:
    """New users to ban: more than ``threshold`` clicks on one ad in one day, not yet listed.

    The new users are appended to the ban-list table at ``out``; those that an
    earlier run put there are not listed again.
    """
    blacklist = load_blacklist(spark, folder).select("user_id")
    out = out or run_folder(spark, "ban_list")
    if exists(spark, out):
        blacklist = blacklist.union(spark.read.parquet(out).select("user_id"))
    daily = ad_user_daily_clicks(spark, folder)
    new = cut_lineage(daily.where(F.col("n") > threshold).select("user_id").distinct()
                      .join(banned_users(blacklist), "user_id", "left_anti"))
    (new.select("user_id", F.current_timestamp().alias("listed_at"),
                F.lit("click threshold").alias("reason"))
     .write.mode("append").parquet(out))
    return new


def region_totals_of(clicks: DataFrame) -> DataFrame:
    return clicks.groupBy("day", "ad_id", "province", "city").agg(F.count("*").alias("n"))


def ad_region_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks per (day, ad, province, city) after the stored ban list, no burst filter."""
    clicks = drop_banned(known_user_clicks(spark, folder), load_blacklist(spark, folder))
    return region_totals_of(clicks)


def ban_feedback(clicks: DataFrame, blacklist: DataFrame, threshold: int = BAN_THRESHOLD,
                 batch_seconds: int = BATCH_SECONDS,
                 prior_daily: DataFrame | None = None, reuse=None) -> dict[str, DataFrame]:
    """The whole ban loop over arrival batches, as one plan.

    ``clicks`` must have a known user. ``prior_daily`` (day, user_id, ad_id, n)
    holds daily counts accumulated before these clicks (used when the loop
    runs batch by batch on a stream). ``reuse`` may materialise an
    intermediate that several outputs read (for example ``cut_lineage``).
    Returns:

    * ``passing`` - clicks that pass the ban filter, with ``__batch``,
    * ``daily_delta`` - per (day, user_id, ad_id) the new counts from these clicks,
    * ``bans`` - newly banned users with the batch that banned them.

    A user's running daily count per (day, ad) is a window sum over their
    per-batch counts; those are pre-aggregated, so even the hottest user has
    one row per batch and key.
    """
    reuse = reuse or (lambda df: df)
    c = (drop_banned(clicks, blacklist)
         .withColumn("__batch", arrival_batch("arrived", batch_seconds)))
    singles = (c.groupBy("__batch", *CLICK_FIELDS).agg(F.count("*").alias("__k"))
               .where(F.col("__k") == 1))
    per = singles.groupBy("user_id", "day", "ad_id", "__batch").agg(F.count("*").alias("m"))
    if prior_daily is not None:
        per = per.join(prior_daily.select("day", "user_id", "ad_id", F.col("n").alias("__prior")),
                       ["day", "user_id", "ad_id"], "left")
    else:
        per = per.withColumn("__prior", F.lit(0).cast("bigint"))
    per = reuse(per)
    w = (Window.partitionBy("user_id", "day", "ad_id").orderBy("__batch")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    cum = per.withColumn("__cum", F.coalesce(F.col("__prior"), F.lit(0)) + F.sum("m").over(w))
    bans = reuse(cum.where(F.col("__cum") > threshold)
                 .groupBy("user_id").agg(F.min("__batch").alias("ban_batch")))
    kept = (per.join(bans, "user_id", "left")
            .where(F.col("ban_batch").isNull() | (F.col("__batch") <= F.col("ban_batch"))))
    daily_delta = kept.groupBy("day", "user_id", "ad_id").agg(F.sum("m").alias("n"))
    passing = (c.join(bans, "user_id", "left")
               .where(F.col("ban_batch").isNull() | (F.col("__batch") <= F.col("ban_batch")))
               .drop("ban_batch"))
    return {"passing": passing, "daily_delta": daily_delta, "bans": bans}


def ad_click_stream_batch(spark: SparkSession, folder: str,
                          threshold: int = BAN_THRESHOLD) -> dict[str, DataFrame]:
    """Final daily counts, regional totals and bans of the ad-click job, computed in batch."""
    out = ban_feedback(known_user_clicks(spark, folder), load_blacklist(spark, folder), threshold)
    return {"daily": out["daily_delta"].where(F.col("n") > 0),
            "regional": region_totals_of(out["passing"]),
            "bans": out["bans"]}


def ad_click_stream_daily(spark: SparkSession, folder: str) -> DataFrame:
    return ad_click_stream_batch(spark, folder)["daily"]


# Exact DuckDB statements of the same reports, used by the tests.
CLICK_DEDUP_SQL = "SELECT DISTINCT * FROM adclick_log"

TOP_ADS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, ad_id) AS INTEGER) AS rank, ad_id,
       count(*) AS clicks
FROM adclick_log GROUP BY ad_id ORDER BY rank LIMIT 3
"""

CLICK_USER_PROFILE_SQL = "SELECT user_id, count(*) AS clicks FROM adclick_log GROUP BY user_id"

PROVINCE_DAY_GRID_SQL = """
WITH c AS (SELECT DISTINCT * FROM adclick_log),
     p AS (SELECT lower(trim(province)) AS province, day FROM c),
     g AS (SELECT pp.province, dd.day FROM (SELECT DISTINCT province FROM p WHERE province IS NOT NULL) pp,
                                         (SELECT DISTINCT day FROM c) dd)
SELECT g.province, g.day, count(p.province) AS clicks
FROM g LEFT JOIN p ON g.province = p.province AND g.day = p.day
GROUP BY g.province, g.day
"""

BLACKLIST_LATEST_REASON_SQL = """
SELECT user_id, listed_at, reason FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY listed_at DESC, reason ASC NULLS LAST) AS rn
  FROM ad_blacklist) WHERE rn = 1
"""

JOIN_SALTED_SQL = """
SELECT c.click_id, c.user_id, c.ad_id, m.name
FROM adclick_log c JOIN site_members m ON c.user_id = m.user_id
"""

CLICK_ARCHIVE_WRITE_SQL = "SELECT DISTINCT * FROM adclick_log"

AD_BLACKLIST_FILTER_SQL = """
SELECT * FROM adclick_log c
WHERE c.user_id IS NULL OR c.user_id NOT IN (SELECT user_id FROM ad_blacklist)
"""

AD_BURST_FILTER_SQL = """
WITH b AS (SELECT *, floor(epoch_us(arrived) / 10000000) AS batch FROM adclick_log),
     k AS (SELECT *, count(*) OVER (PARTITION BY batch, day, ip, user_id, ad_id, province, city) AS k FROM b)
SELECT click_id, ts, arrived, day, ip, user_id, ad_id, province, city FROM k WHERE k = 1
"""

AD_USER_DAILY_CLICKS_SQL = """
WITH f AS (SELECT * FROM adclick_log
           WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM ad_blacklist)),
     b AS (SELECT *, floor(epoch_us(arrived) / 10000000) AS batch FROM f),
     k AS (SELECT *, count(*) OVER (PARTITION BY batch, day, ip, user_id, ad_id, province, city) AS k FROM b)
SELECT day, user_id, ad_id, count(*) AS n FROM k WHERE k = 1 GROUP BY day, user_id, ad_id
"""

AD_BLACKLIST_UPDATE_SQL = """
WITH f AS (SELECT * FROM adclick_log
           WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM ad_blacklist)),
     b AS (SELECT *, floor(epoch_us(arrived) / 10000000) AS batch FROM f),
     k AS (SELECT *, count(*) OVER (PARTITION BY batch, day, ip, user_id, ad_id, province, city) AS k FROM b),
     d AS (SELECT day, user_id, ad_id, count(*) AS n FROM k WHERE k = 1 GROUP BY day, user_id, ad_id)
SELECT DISTINCT user_id FROM d WHERE n > 50
"""

AD_REGION_TOTALS_SQL = """
SELECT day, ad_id, province, city, count(*) AS n FROM adclick_log
WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM ad_blacklist)
GROUP BY day, ad_id, province, city
"""

# Ban feedback in SQL: each user's first batch whose running daily count on
# some (day, ad) passes 50; the user's clicks count up to and including it.
AD_CLICK_STREAM_SQL = """
WITH f AS (SELECT * FROM adclick_log
           WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM ad_blacklist)),
     b AS (SELECT *, floor(epoch_us(arrived) / 10000000) AS batch FROM f),
     k AS (SELECT *, count(*) OVER (PARTITION BY batch, day, ip, user_id, ad_id, province, city) AS k FROM b),
     per AS (SELECT user_id, day, ad_id, batch, count(*) AS m FROM k WHERE k = 1
             GROUP BY user_id, day, ad_id, batch),
     cum AS (SELECT *, sum(m) OVER (PARTITION BY user_id, day, ad_id ORDER BY batch
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS c FROM per),
     bans AS (SELECT user_id, min(batch) AS ban_batch FROM cum WHERE c > 50 GROUP BY user_id)
SELECT per.day, per.user_id, per.ad_id, CAST(sum(per.m) AS BIGINT) AS n
FROM per LEFT JOIN bans ON per.user_id = bans.user_id
WHERE bans.ban_batch IS NULL OR per.batch <= bans.ban_batch
GROUP BY per.day, per.user_id, per.ad_id
"""

AD_CLICK_STREAM_REGIONAL_SQL = AD_CLICK_STREAM_SQL.split("SELECT per.day")[0] + """
SELECT b.day, b.ad_id, b.province, b.city, count(*) AS n
FROM b LEFT JOIN bans ON b.user_id = bans.user_id
WHERE bans.ban_batch IS NULL OR b.batch <= bans.ban_batch
GROUP BY b.day, b.ad_id, b.province, b.city
"""


def click_group_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks per user (null as one user) with the number of users on every row."""
    return group_size_profile(load_clicks(spark, folder), "user_id")


CLICK_GROUP_SIZES_SQL = """
WITH s AS (SELECT user_id, count(*) AS size FROM adclick_log GROUP BY user_id)
SELECT user_id, size, (SELECT count(*) FROM s) AS groups FROM s
"""

AD_CLICK_STREAM_BANS_SQL = AD_CLICK_STREAM_SQL.split("SELECT per.day")[0] + """
SELECT user_id, to_timestamp(CAST((ban_batch + 1) * 10 AS BIGINT)) AS banned_from FROM bans
"""
