"""Windowed metrics as partial aggregates and their final merge.

Each metric is a pair of functions. ``partial`` turns rows (a micro-batch,
or a whole static table) into additive partial results keyed by window and
key; ``finish`` turns the union of partials into the metric. Counts are
summed; distinct counts keep the distinct (window, key, user) triples of
each batch and count them at the end, so they stay exact across batches.
Applying ``finish(partial(table))`` to a static table is the batch version
of the same metric.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.functions.text import field, fields, strip_brackets, words
from kestrel.operators.relational import top_n_per_group
from kestrel.streaming.windows import bucket_index, bucket_seconds, expand_buckets, with_window

W = ["window_start", "window_end"]


def sum_by(df: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    return df.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in cols])


def _count(df: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.count("*").alias(name))


def bucket_sums(df: DataFrame, ts: str, width: int, keys: Sequence[str], measures: dict) -> DataFrame:
    """Additive measures per (``bucket``, keys), for buckets of ``width`` seconds."""
    return (df.groupBy(bucket_index(ts, width).alias("bucket"), *keys)
            .agg(*[agg.alias(name) for name, agg in measures.items()]))


def windowed_sums(df: DataFrame, ts: str, length: int, step: int | None, keys: Sequence[str],
                  measures: dict) -> DataFrame:
    """Additive measures per (window, keys), pre-aggregated per time bucket.

    ``measures`` maps output names to aggregate columns (counts, conditional
    counts, sums). Rows are first aggregated per bucket of
    gcd(length, step) seconds, and only those partial rows are copied into
    the windows that contain them.
    """
    width = bucket_seconds(length, step)
    pre = bucket_sums(df, ts, width, keys, measures)
    return sum_by(expand_buckets(pre, "bucket", width, length, step), W + list(keys), list(measures))


def windowed_distinct(df: DataFrame, ts: str, length: int, step: int | None,
                      cols: Sequence[str]) -> DataFrame:
    """Distinct (window, cols) rows, deduplicated per time bucket before expanding."""
    width = bucket_seconds(length, step)
    pre = df.select(bucket_index(ts, width).alias("__b"), *cols).distinct()
    return expand_buckets(pre, "__b", width, length, step).select(*W, *cols).distinct()


# --- page views ------------------------------------------------------------

def page_counts_partial(views: DataFrame, length: int = 1, step: int | None = None) -> DataFrame:
    return windowed_sums(views, "ts", length, step, ["url"], {"views": F.count("*")})


def page_counts_finish(parts: DataFrame) -> DataFrame:
    return sum_by(parts, W + ["url"], ["views"])


def error_rate_partial(views: DataFrame, length: int = 30, step: int = 2) -> DataFrame:
    return windowed_sums(views, "ts", length, step, ["zip"],
                         {"views": F.count("*"), "errors": F.count_if(F.col("status") != 200)})


def error_rate_finish(parts: DataFrame, threshold: float = 0.05) -> DataFrame:
    s = sum_by(parts, W + ["zip"], ["views", "errors"])
    rate = F.col("errors").cast("double") / F.col("views").cast("double")
    return s.select(*W, "zip", "views", "errors", rate.alias("rate"),
                    (rate > F.lit(threshold)).alias("alert"))


def active_users_partial(views: DataFrame, length: int = 15, step: int = 2) -> DataFrame:
    signed = views.where(F.col("user_id").isNotNull())
    return windowed_distinct(signed, "ts", length, step, ["user_id"])


def active_users_finish(parts: DataFrame) -> DataFrame:
    return parts.groupBy(*W).agg(F.count_distinct("user_id").alias("users"))


def known_users_partial(views: DataFrame, members: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` member views of each second, by (ts, view_id)."""
    joined = views.join(members.select("user_id", "name"), "user_id", "inner")
    framed = with_window(joined, "ts", 1)
    return top_n_per_group(framed, W, [F.col("ts"), F.col("view_id")], n, "__r").select(
        *W, "ts", "view_id", "name")


def known_users_finish(parts: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` of the union of per-batch firsts is the first ``n`` overall."""
    return top_n_per_group(parts, W, [F.col("ts"), F.col("view_id")], n, "__r").select(
        *W, "view_id", "name")


# --- forum -----------------------------------------------------------------

ANONYMOUS = -1


def forum_events(log: DataFrame) -> DataFrame:
    """Forum rows with a timestamp from ts_ms and anonymous users as -1."""
    return (log.withColumn("ts", F.timestamp_millis("ts_ms"))
            .withColumn("user", F.coalesce(F.col("user_id"), F.lit(ANONYMOUS).cast("bigint"))))


def _forum_windows(log: DataFrame, seconds: int = 5) -> DataFrame:
    return with_window(forum_events(log), "ts", seconds)


def forum_page_pv_partial(log: DataFrame) -> DataFrame:
    views = _forum_windows(log).where(F.col("action") == "View")
    return _count(views, W + ["page_id"], "pv")


def forum_page_pv_finish(parts: DataFrame) -> DataFrame:
    return sum_by(parts, W + ["page_id"], ["pv"])


def forum_page_uv_partial(log: DataFrame) -> DataFrame:
    views = _forum_windows(log).where(F.col("action") == "View")
    return views.select(*W, "page_id", "user").distinct()


def forum_page_uv_finish(parts: DataFrame) -> DataFrame:
    return parts.groupBy(*W, "page_id").agg(F.count_distinct("user").alias("uv"))


def forum_channel_uv_partial(log: DataFrame) -> DataFrame:
    views = _forum_windows(log).where(F.col("action") == "View")
    return views.select(*W, "channel", "user").distinct()


def forum_channel_uv_finish(parts: DataFrame) -> DataFrame:
    return parts.groupBy(*W, "channel").agg(F.count_distinct("user").alias("uv"))


def forum_registrations_partial(log: DataFrame) -> DataFrame:
    regs = _forum_windows(log).where(F.col("action") == "Register")
    return _count(regs, W, "registrations")


def forum_registrations_finish(parts: DataFrame) -> DataFrame:
    return sum_by(parts, W, ["registrations"])


def forum_channel_pv_partial(log: DataFrame) -> DataFrame:
    return _count(_forum_windows(log), W + ["channel"], "events")


def forum_channel_pv_finish(parts: DataFrame) -> DataFrame:
    return sum_by(parts, W + ["channel"], ["events"])


def forum_user_partial(log: DataFrame) -> DataFrame:
    """Per (window, user): all events, View events and Register events."""
    return (_forum_windows(log).groupBy(*W, "user")
            .agg(F.count("*").alias("events"),
                 F.count_if(F.col("action") == "View").alias("views"),
                 F.count_if(F.col("action") == "Register").alias("registrations")))


def forum_summary_finish(parts: DataFrame) -> DataFrame:
    per_user = sum_by(parts, W + ["user"], ["events", "views", "registrations"])
    return (per_user.groupBy(*W)
            .agg(F.sum("events").alias("events"), F.sum("views").alias("views"),
                 F.sum("registrations").alias("registrations"),
                 F.count_if(F.col("views") > 0).alias("viewers"),
                 F.count_if(F.col("views") == 1).alias("bounces")))


def forum_bounces_finish(parts: DataFrame) -> DataFrame:
    per_user = sum_by(parts, W + ["user"], ["views"])
    return (per_user.where(F.col("views") > 0).groupBy(*W)
            .agg(F.count_if(F.col("views") == 1).alias("bounces")))


# --- text streams ----------------------------------------------------------

def message_words(lines: DataFrame) -> DataFrame:
    return lines.select("received", F.explode(words("line")).alias("word"))


def word_counts_partial(lines: DataFrame, length: int = 1, step: int | None = None) -> DataFrame:
    return windowed_sums(message_words(lines), "received", length, step, ["word"], {"n": F.count("*")})


def word_counts_finish(parts: DataFrame) -> DataFrame:
    return sum_by(parts, W + ["word"], ["n"])


def record_count_partial(lines: DataFrame, seconds: int = 5) -> DataFrame:
    return _count(with_window(lines, "received", seconds), W, "lines")


def record_count_finish(parts: DataFrame) -> DataFrame:
    return sum_by(parts, W, ["lines"])


def line_counts_partial(lines: DataFrame, length: int, step: int | None = None,
                        key: str = "line") -> DataFrame:
    return windowed_sums(lines, "received", length, step, [key], {"n": F.count("*")})


def field_values(lines: DataFrame, separator: str, number: int) -> DataFrame:
    """``received`` and ``value``, one field of each line that has it, counted from 0.

    Separators at the end of a line are dropped; two next to each other
    enclose an empty field.
    """
    one = f"(?:{re.escape(separator)})"
    parts = F.split(F.regexp_replace("line", f"{one}+$", ""), one, -1)
    return lines.select("received", F.get(parts, F.lit(number)).alias("value")).where("value is not null")


def ranked_finish(parts: DataFrame, group: Sequence[str], key: str, count: str, k: int) -> DataFrame:
    """Sum partial counts per (group, key) and keep the top ``k`` keys per group."""
    totals = sum_by(parts, list(group) + [key], [count])
    ranked = top_n_per_group(totals, list(group), [F.col(count).desc(), F.col(key).asc()], k)
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def search_queries(lines: DataFrame) -> DataFrame:
    """Search lines with their query: field 2 without its brackets; lines without it are skipped."""
    q = field(fields(F.col("line"), "\t"), 2)
    return lines.where(q.isNotNull()).withColumn("query", strip_brackets(q))


def trending_partial(lines: DataFrame, lengths: Sequence[int] = (60, 10)) -> DataFrame:
    """Word counts per (length, window) for windows ending on every whole second.

    Occurrences are first counted per second; each (second, word) count then
    goes to the ``length`` windows that contain that second, instead of every
    occurrence being copied ``length`` times.
    """
    per_sec = (message_words(lines)
               .withColumn("sec", F.floor(F.unix_micros("received") / F.lit(1_000_000)).cast("bigint"))
               .groupBy("sec", "word").agg(F.count("*").alias("n")))
    out = None
    for length in lengths:
        ends = per_sec.select(F.lit(length).cast("int").alias("length_s"), "word", "n",
                              F.explode(F.sequence(F.col("sec") + 1, F.col("sec") + length)).alias("end"))
        part = (ends.groupBy("length_s", "end", "word").agg(F.sum("n").alias("n"))
                .select("length_s",
                        F.timestamp_seconds(F.col("end") - length).alias("window_start"),
                        F.timestamp_seconds("end").alias("window_end"), "word", "n"))
        out = part if out is None else out.unionByName(part)
    return out


def trending_finish(parts: DataFrame, k: int = 10) -> DataFrame:
    totals = sum_by(parts, ["length_s"] + W + ["word"], ["n"])
    # Words per window as a grouped count (combined per task), not a window
    # over each whole group, so only the top k rows per task and window and
    # one count row per window are shuffled.
    distinct = totals.groupBy("length_s", *W).agg(F.count("*").alias("distinct"))
    ranked = top_n_per_group(totals, ["length_s"] + W,
                             [F.col("n").desc(), F.col("word").asc()], k)
    return (ranked.join(distinct, ["length_s", *W])
            .select("length_s", *W, F.col("rank").cast("int"), "word", "n", "distinct"))
