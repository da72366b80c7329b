"""Reports over raw log lines from several collectors.

Table ``log_lines`` (line_id, feed, received, line). Each job selects its
feed, parses lines with the column expressions of ``kestrel.functions``
and aggregates; nothing leaves the JVM, so every step stays inside
whole-stage code generation. Jobs that write files take an output folder
and default to a fresh folder under the session's checkpoint root.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.logs import (ANONYMOUS_USERS, access_fields, record_fields,
                                    search_fields, traffic_fields)
from kestrel.functions.text import (field, fields, is_integer_text, split_keep_empty,
                                    strip_brackets, tokens_space_tab, words)
from kestrel.operators.ordering import with_global_position
from kestrel.session import cut_lineage, run_folder
from kestrel.sources.sinks import lines_sink, text_sink
from kestrel.sources.tables import read_table


def feed_lines(spark: SparkSession, folder: str, feed: str | None = None) -> DataFrame:
    lines = read_table(spark, folder, "log_lines")
    return lines if feed is None else lines.where(F.col("feed") == feed)


# --- mobile traffic --------------------------------------------------------

def traffic_rollup_of(lines: DataFrame) -> DataFrame:
    """Per phone: upload, download and total bytes, largest total first."""
    t = traffic_fields("line")
    return (lines.where(t["counted"])
            .groupBy(t["phone"].alias("phone"))
            .agg(F.sum(t["up"]).alias("up"), F.sum(t["down"]).alias("down"))
            .withColumn("total", F.col("up") + F.col("down"))
            .orderBy(F.col("total").desc(), F.col("phone").asc()))


def traffic_rollup(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Traffic per phone, written as tab-joined text lines and returned.

    The result is checkpointed once, so writing it and returning it do not
    compute it twice.
    """
    result = traffic_rollup_of(feed_lines(spark, folder, "traffic"))
    result = cut_lineage(result)
    text_sink(result, out or run_folder(spark, "traffic_rollup"), ["phone", "up", "down", "total"])
    return result


# --- search log ------------------------------------------------------------

def search_log_report_of(lines: DataFrame, keyword: str = "flood") -> tuple[DataFrame, DataFrame, DataFrame]:
    """Counts of all, keyword and first-result-clicked search lines, and the two subsets."""
    arr = fields(F.col("line"), "\t")
    has_kw = F.coalesce(field(arr, 2).contains(keyword), F.lit(False))
    first = F.coalesce(field(arr, 3) == "1 1", F.lit(False))
    counts = lines.agg(F.count("*").alias("lines"),
                       F.count_if(has_kw).alias("keyword_lines"),
                       F.count_if(first).alias("first_click_lines"))
    return counts, lines.where(has_kw), lines.where(first)


def search_log_report(spark: SparkSession, folder: str, keyword: str = "flood",
                      out: str | None = None) -> DataFrame:
    """Search-log counts; the keyword and '1 1' lines are written as text."""
    counts, kw, first = search_log_report_of(feed_lines(spark, folder, "search"), keyword)
    out = out or run_folder(spark, "search_log_report")
    lines_sink(kw, f"{out}/keyword")
    lines_sink(first, f"{out}/first_click")
    return counts


# --- access log ------------------------------------------------------------

def access_log_rollup_of(lines: DataFrame) -> DataFrame:
    """Requests and bytes per (ip, user, request); anonymous and unreadable lines share one group."""
    a = access_fields("line")
    named = a["ok"] & ~a["user"].isin(*ANONYMOUS_USERS)
    return (lines.select(F.when(named, a["ip"]).alias("ip"),
                         F.when(named, a["user"]).alias("user"),
                         F.when(named, a["request"]).alias("request"),
                         F.coalesce(a["bytes"], F.lit(0)).cast("bigint").alias("b"))
            .groupBy("ip", "user", "request")
            .agg(F.count("*").alias("n"), F.sum("b").alias("bytes")))


def access_log_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return access_log_rollup_of(feed_lines(spark, folder, "access"))


# --- typed records ---------------------------------------------------------

def prefixed_record_extract(spark: SparkSession, folder: str, prefix: str = "D",
                            drop: int = 2) -> DataFrame:
    """Record lines starting with ``prefix``, without their first ``drop`` characters."""
    lines = feed_lines(spark, folder, "record")
    return (lines.where(F.col("line").startswith(prefix))
            .select("line_id", F.expr(f"substr(line, {drop + 1})").alias("value")))


def record_secondary_sort(spark: SparkSession, folder: str) -> DataFrame:
    """Record lines ordered by comma fields 2 and 3 as numbers, with their 1-based position."""
    lines = feed_lines(spark, folder, "record")
    arr = fields(F.col("line"), ",")
    f2, f3 = field(arr, 2), field(arr, 3)
    keyed = (lines.where(is_integer_text(f2) & is_integer_text(f3))
             .select("line_id", "line", f2.try_cast("decimal(38,0)").alias("k1"),
                     f3.try_cast("decimal(38,0)").alias("k2")))
    ranked = with_global_position(keyed, ["k1", "k2", "line_id"], "pos")
    return ranked.select("line_id", "line", "pos")


# --- counting lines and words ----------------------------------------------

def count_matching_lines(spark: SparkSession, folder: str,
                         needles: Sequence[str] = ("a", "b")) -> DataFrame:
    """Lines containing each literal needle, case-sensitive, in one pass."""
    lines = feed_lines(spark, folder)
    counts = lines.agg(*[F.count_if(F.col("line").contains(n)).alias(f"n{i}")
                         for i, n in enumerate(needles)])
    pairs = F.array(*[F.struct(F.lit(n).alias("needle"), F.col(f"n{i}").alias("lines_with"))
                      for i, n in enumerate(needles)])
    return counts.select(F.inline(pairs))


def word_count_of(lines: DataFrame) -> DataFrame:
    """Words cut at every single space, empty words kept, least frequent first."""
    return (lines.select(F.explode(split_keep_empty("line", " ")).alias("word"))
            .groupBy("word").agg(F.count("*").alias("n"))
            .orderBy(F.col("n").asc(), F.col("word").asc()))


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    return word_count_of(feed_lines(spark, folder, "message"))


def message_words_not_searched(spark: SparkSession, folder: str) -> DataFrame:
    """Message word occurrences whose word is in no search query; duplicates kept.

    The query vocabulary is deduplicated first. It is a computed table, so
    adaptive execution decides from its measured size whether to broadcast
    it or shuffle both sides (and splits a hot word's partition if skewed).
    """
    msgs = feed_lines(spark, folder, "message").select(F.explode(words("line")).alias("word"))
    q = strip_brackets(field(fields(F.col("line"), "\t"), 2))
    vocab = (feed_lines(spark, folder, "search")
             .select(F.explode(words(q)).alias("word")).distinct())
    return msgs.join(vocab, "word", "left_anti")


# --- validation ------------------------------------------------------------

def validate_lines(lines: DataFrame) -> DataFrame:
    """line_id, feed, line and whether the line fits its feed's layout."""
    ok = (F.when(F.col("feed") == "access", access_fields("line")["ok"])
          .when(F.col("feed") == "traffic", traffic_fields("line")["ok"])
          .when(F.col("feed") == "search", search_fields("line")["ok"])
          .when(F.col("feed") == "record", record_fields("line")["ok"])
          .when(F.col("feed") == "message", F.lit(True))
          .otherwise(F.lit(False)))
    return lines.select("line_id", "feed", "line", F.coalesce(ok, F.lit(False)).alias("ok"))


def typed_feed(checked: DataFrame, feed: str) -> DataFrame:
    """The ok lines of one feed as typed columns."""
    rows = checked.where((F.col("feed") == feed) & F.col("ok"))
    if feed == "access":
        a = access_fields("line")
        return rows.select("line_id", *[a[k].alias(k) for k in
                                        ("ip", "ident", "user", "time", "zone", "request",
                                         "status", "bytes", "referrer", "agent")])
    if feed == "traffic":
        t = traffic_fields("line")
        return rows.select("line_id", t["time_ms"].try_cast("bigint").alias("time_ms"),
                           t["phone"].alias("phone"), t["up"].alias("up"), t["down"].alias("down"))
    if feed == "search":
        s = search_fields("line")
        rc = F.split(s["rank_click"], " ")
        return rows.select("line_id", s["time"].alias("time"), s["user_hash"].alias("user_hash"),
                           strip_brackets(s["query"]).alias("query"),
                           F.get(rc, 0).try_cast("int").alias("result_rank"),
                           F.get(rc, 1).try_cast("int").alias("click_order"),
                           s["url"].alias("url"))
    if feed == "record":
        r = record_fields("line")
        return rows.select("line_id", *[r[k].alias(k) for k in ("kind", "seq", "day", "value")])
    return rows.select("line_id", F.col("line").alias("text"))


FEEDS = ("access", "traffic", "search", "record", "message")


def log_line_validation(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Validate every line; write typed ok lines per feed and quarantine the rest.

    The check is computed once (checkpointed) and reused by the writes and
    the returned flags.
    """
    checked = cut_lineage(validate_lines(feed_lines(spark, folder)))
    out = out or run_folder(spark, "log_line_validation")
    for feed in FEEDS:
        typed_feed(checked, feed).write.mode("overwrite").parquet(f"{out}/{feed}")
    (checked.where(~F.col("ok")).select("line_id", "feed", "line")
     .write.mode("overwrite").parquet(f"{out}/quarantine"))
    return checked.select("line_id", "feed", "ok")


# --- text round trip -------------------------------------------------------

def token_total(lines: DataFrame, col: str) -> DataFrame:
    return lines.agg(F.coalesce(F.sum(F.size(tokens_space_tab(col))), F.lit(0)).cast("bigint").alias("n"))


def text_roundtrip_audit(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write every line as text, read the folder back and compare token totals."""
    lines = feed_lines(spark, folder)
    out = out or run_folder(spark, "text_roundtrip") + "/lines"
    lines_sink(lines, out)
    back = spark.read.text(out)
    before = token_total(lines, "line").withColumnRenamed("n", "before")
    after = token_total(back, "value").scalar()
    return before.select("before", after.alias("after"), (F.col("before") == after).alias("agree"))


# Exact DuckDB statements of the same reports, used by the tests.
TRAFFIC_ROLLUP_SQL = r"""
WITH t AS (SELECT string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS a
           FROM log_lines WHERE feed = 'traffic'),
     f AS (SELECT a[2] AS phone, a[len(a) - 2] AS up, a[len(a) - 1] AS down FROM t
           WHERE len(a) >= 6)
SELECT phone, sum(TRY_CAST(up AS BIGINT)) AS up, sum(TRY_CAST(down AS BIGINT)) AS down,
       sum(TRY_CAST(up AS BIGINT)) + sum(TRY_CAST(down AS BIGINT)) AS total
FROM f WHERE regexp_matches(up, '^-?[0-9]+$') AND regexp_matches(down, '^-?[0-9]+$')
GROUP BY phone
"""

SEARCH_LOG_REPORT_SQL = r"""
WITH s AS (SELECT string_split(line, chr(9)) AS a FROM log_lines WHERE feed = 'search')
SELECT count(*) AS lines,
       count(*) FILTER (WHERE len(a) >= 3 AND contains(a[3], 'flood')) AS keyword_lines,
       count(*) FILTER (WHERE len(a) >= 4 AND a[4] = '1 1') AS first_click_lines
FROM s
"""

ACCESS_LOG_ROLLUP_SQL = r"""
WITH p AS (
  SELECT regexp_matches(line, '^([0-9.]+) (\S+) (\S+) \[(.*?) ([+-][0-9]{4})\] "(.*?)" ([0-9]{3}) ([0-9]+|-) "(.*?)" "(.*?)"') AS ok,
         regexp_extract(line, '^([0-9.]+) (\S+) (\S+) \[(.*?) ([+-][0-9]{4})\] "(.*?)" ([0-9]{3}) ([0-9]+|-) "(.*?)" "(.*?)"',
                        ['ip', 'ident', 'usr', 'tm', 'zone', 'request', 'status', 'bytes', 'ref', 'agent']) AS g
  FROM log_lines WHERE feed = 'access'),
q AS (SELECT ok AND g.usr NOT IN ('-', '"-"') AS named, ok, g FROM p)
SELECT CASE WHEN named THEN g.ip END AS ip, CASE WHEN named THEN g.usr END AS "user",
       CASE WHEN named THEN g.request END AS request, count(*) AS n,
       CAST(sum(CASE WHEN ok AND g.bytes <> '-' THEN TRY_CAST(g.bytes AS BIGINT) ELSE 0 END) AS BIGINT) AS bytes
FROM q GROUP BY 1, 2, 3
"""

PREFIXED_RECORD_EXTRACT_SQL = """
SELECT line_id, substr(line, 3) AS value FROM log_lines
WHERE feed = 'record' AND starts_with(line, 'D')
"""

COUNT_MATCHING_LINES_SQL = """
SELECT 'a' AS needle, count(*) FILTER (WHERE contains(line, 'a')) AS lines_with FROM log_lines
UNION ALL
SELECT 'b', count(*) FILTER (WHERE contains(line, 'b')) FROM log_lines
"""

WORD_COUNT_SQL = """
WITH t AS (SELECT rtrim(line, ' ') AS l FROM log_lines WHERE feed = 'message'),
     w AS (SELECT unnest(string_split(l, ' ')) AS word FROM t WHERE l <> '')
SELECT word, count(*) AS n FROM w GROUP BY word
"""

MESSAGE_WORDS_NOT_SEARCHED_SQL = r"""
WITH m AS (SELECT unnest(string_split(line, ' ')) AS word FROM log_lines WHERE feed = 'message'),
     s AS (SELECT string_split(line, chr(9)) AS a FROM log_lines WHERE feed = 'search'),
     q AS (SELECT regexp_replace(regexp_replace(a[3], '^\[', ''), '\]$', '') AS query
           FROM s WHERE len(a) >= 3),
     v AS (SELECT DISTINCT unnest(string_split(query, ' ')) AS word FROM q)
SELECT word FROM m WHERE word <> '' AND word NOT IN (SELECT word FROM v WHERE word <> '')
"""

RECORD_SECONDARY_SORT_SQL = r"""
WITH r AS (SELECT line_id, line, string_split(line, ',') AS a FROM log_lines WHERE feed = 'record'),
     k AS (SELECT line_id, line, TRY_CAST(a[3] AS HUGEINT) AS k1, TRY_CAST(a[4] AS HUGEINT) AS k2 FROM r
           WHERE len(a) >= 4 AND regexp_matches(a[3], '^-?[0-9]+$') AND regexp_matches(a[4], '^-?[0-9]+$'))
SELECT line_id, line, row_number() OVER (ORDER BY k1, k2, line_id) AS pos FROM k
"""

TEXT_ROUNDTRIP_AUDIT_SQL = r"""
WITH t AS (SELECT CAST(coalesce(sum(len(list_filter(regexp_split_to_array(line, '[ \t]'), lambda x: x <> ''))), 0) AS BIGINT) AS n
           FROM log_lines)
SELECT n AS before, n AS after, true AS agree FROM t
"""

LOG_LINE_VALIDATION_SQL = r"""
WITH t AS (
  SELECT line_id, feed, line,
         string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS tr,
         string_split(line, chr(9)) AS se,
         string_split(line, ',') AS rc
  FROM log_lines)
SELECT line_id, feed, coalesce(CASE feed
  WHEN 'access' THEN regexp_matches(line, '^([0-9.]+) (\S+) (\S+) \[(.*?) ([+-][0-9]{4})\] "(.*?)" ([0-9]{3}) ([0-9]+|-) "(.*?)" "(.*?)"')
  WHEN 'traffic' THEN len(tr) >= 6 AND regexp_matches(tr[1], '^-?[0-9]+$')
                      AND regexp_matches(tr[len(tr) - 2], '^-?[0-9]+$') AND regexp_matches(tr[len(tr) - 1], '^-?[0-9]+$')
  WHEN 'search' THEN len(se) = 5 AND starts_with(se[3], '[') AND ends_with(se[3], ']')
                     AND regexp_matches(se[4], '^-?[0-9]+ -?[0-9]+$')
  WHEN 'record' THEN len(rc) = 4 AND rc[1] IN ('D', 'H', 'T') AND regexp_matches(rc[2], '^-?[0-9]+$')
                     AND regexp_matches(rc[4], '^-?[0-9]+$') AND regexp_matches(rc[3], '^[0-9]{8}$')
                     AND strftime(try_strptime(rc[3], '%Y%m%d'), '%Y%m%d') = rc[3]
  WHEN 'message' THEN true
  ELSE false END, false) AS ok
FROM t
"""
