"""Stream jobs over the page-view, forum, log-line and click tables.

Every job reads its table as a stream and, per micro-batch, writes partial
results under the batch id (see ``kestrel.streaming.runner``). The value a
job returns is the merged result after the stream has caught up; the same
tables can be read at any time while a job keeps running.

Ranked outputs (top ads per province, top search terms) are emitted per
*closed* window: the job's event-time clock is the latest event seen minus
an allowed lateness; a window is written once the clock passes its end, and
written again if late rows change it. When a finite replay ends, windows
still open are flushed. Readers take each window's latest emission.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators.ordering import running_count
from kestrel.operators.relational import join_on
from kestrel.session import run_folder
from kestrel.sources.sinks import latest_per_key
from kestrel.sources.tables import read_table
from kestrel.streaming import metrics as M
from kestrel.streaming.runner import StreamJob, run_batches, stream_table
from kestrel.streaming.windows import bucket_seconds, expand_buckets

W = M.W


def _finish(job: StreamJob, table: str, finish: Callable[[DataFrame], DataFrame],
            empty: DataFrame) -> DataFrame:
    parts = job.read(table)
    return finish(parts if parts is not None else empty)


def windowed_job(spark: SparkSession, folder: str, source: str, name: str,
                 partial: Callable[[DataFrame], DataFrame],
                 finish: Callable[[DataFrame], DataFrame],
                 prep: Callable[[DataFrame], DataFrame] | None = None,
                 max_files_per_trigger: int | None = None, root: str | None = None) -> DataFrame:
    """Run ``partial`` on every micro-batch of table ``source`` and ``finish`` the union."""
    job = StreamJob(spark, name, root)
    stream = stream_table(spark, folder, source, max_files_per_trigger)
    prep = prep or (lambda df: df)

    def process(batch: DataFrame, batch_id: int) -> None:
        job.write(partial(batch), "partials", batch_id)

    run_batches(prep(stream), job, process)
    empty = partial(prep(read_table(spark, folder, source).limit(0)))
    return _finish(job, "partials", finish, empty)


def _messages(df: DataFrame) -> DataFrame:
    return df.where(F.col("feed") == "message")


def _searches(df: DataFrame) -> DataFrame:
    return df.where(F.col("feed") == "search")


# --- page views ------------------------------------------------------------

def page_counts(spark: SparkSession, folder: str, **kw) -> DataFrame:
    """Page views per URL per one-second window."""
    return windowed_job(spark, folder, "page_views", "page_counts",
                        lambda b: M.page_counts_partial(b, 1), M.page_counts_finish, **kw)


def page_counts_sliding(spark: SparkSession, folder: str, **kw) -> DataFrame:
    """Page views per URL over 10-second windows ending every 2 seconds."""
    return windowed_job(spark, folder, "page_views", "page_counts_sliding",
                        lambda b: M.page_counts_partial(b, 10, 2), M.page_counts_finish, **kw)


def error_rate_by_zip(spark: SparkSession, folder: str, threshold: float = 0.05, **kw) -> DataFrame:
    """Share of non-200 responses per zip over 30-second windows every 2 seconds."""
    return windowed_job(spark, folder, "page_views", "error_rate_by_zip",
                        M.error_rate_partial, lambda p: M.error_rate_finish(p, threshold), **kw)


def active_users(spark: SparkSession, folder: str, **kw) -> DataFrame:
    """Exact distinct signed-in users over 15-second windows every 2 seconds."""
    return windowed_job(spark, folder, "page_views", "active_users",
                        M.active_users_partial, M.active_users_finish, **kw)


def known_users_seen(spark: SparkSession, folder: str, n: int = 10, **kw) -> DataFrame:
    """Per second, the first ten member visits with names (stream-static join)."""
    members = read_table(spark, folder, "site_members").select("user_id", "name")
    return windowed_job(spark, folder, "page_views", "known_users_seen",
                        lambda b: M.known_users_partial(b, members, n),
                        lambda p: M.known_users_finish(p, n), **kw)


# --- forum -----------------------------------------------------------------

def forum_page_pv(spark: SparkSession, folder: str, **kw) -> DataFrame:
    return windowed_job(spark, folder, "forum_log", "forum_page_pv",
                        M.forum_page_pv_partial, M.forum_page_pv_finish, **kw)


def forum_page_uv(spark: SparkSession, folder: str, **kw) -> DataFrame:
    return windowed_job(spark, folder, "forum_log", "forum_page_uv",
                        M.forum_page_uv_partial, M.forum_page_uv_finish, **kw)


def forum_registrations(spark: SparkSession, folder: str, **kw) -> DataFrame:
    return windowed_job(spark, folder, "forum_log", "forum_registrations",
                        M.forum_registrations_partial, M.forum_registrations_finish, **kw)


def forum_bounces(spark: SparkSession, folder: str, **kw) -> DataFrame:
    return windowed_job(spark, folder, "forum_log", "forum_bounces",
                        M.forum_user_partial, M.forum_bounces_finish, **kw)


def forum_channel_pv(spark: SparkSession, folder: str, **kw) -> DataFrame:
    return windowed_job(spark, folder, "forum_log", "forum_channel_pv",
                        M.forum_channel_pv_partial, M.forum_channel_pv_finish, **kw)


def forum_channel_uv(spark: SparkSession, folder: str, **kw) -> DataFrame:
    """Different viewers per forum channel and five-second window; anonymous ones count as one."""
    return windowed_job(spark, folder, "forum_log", "forum_channel_uv",
                        M.forum_channel_uv_partial, M.forum_channel_uv_finish, **kw)


def forum_log_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None,
                     root: str | None = None) -> DataFrame:
    """The forum job: per-window summary, plus per-page and per-channel tables each batch."""
    job = StreamJob(spark, "forum_log_stream", root)
    stream = stream_table(spark, folder, "forum_log", max_files_per_trigger)

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        job.write(M.forum_user_partial(batch), "summary", batch_id)
        job.write(M.forum_page_pv_partial(batch), "page_pv", batch_id)
        viewers = M.forum_page_uv_partial(batch).withColumn("end_day", _end_day()).persist()
        job.write_by_day(viewers, "page_viewers", batch_id, "end_day")
        # Windows may have begun in an earlier batch; only their days are read.
        seen = job.read_days("page_viewers", "end_day", [r.end_day for r in viewers.select("end_day").distinct().collect()])
        if seen is not None:
            seen = seen.where(F.col("batch_id") <= batch_id).join(viewers.select(*W).distinct(), W, "left_semi")
            job.write(M.forum_page_uv_finish(seen), "page_uv", batch_id)
        viewers.unpersist()
        job.write(M.forum_channel_pv_partial(batch), "channel_pv", batch_id)
        batch.unpersist()

    run_batches(stream, job, process)
    empty = M.forum_user_partial(read_table(spark, folder, "forum_log").limit(0))
    return _finish(job, "summary", M.forum_summary_finish, empty)


# --- text streams ----------------------------------------------------------

def stream_word_count(spark: SparkSession, folder: str, **kw) -> DataFrame:
    """Word counts per one-second window of received messages."""
    return windowed_job(spark, folder, "log_lines", "stream_word_count",
                        lambda b: M.word_counts_partial(b, 1), M.word_counts_finish,
                        prep=_messages, **kw)


def stream_record_count(spark: SparkSession, folder: str, **kw) -> DataFrame:
    """Raw lines received per five-second window, all collectors."""
    return windowed_job(spark, folder, "log_lines", "stream_record_count",
                        M.record_count_partial, M.record_count_finish, **kw)


def stream_sliding_count(spark: SparkSession, folder: str, **kw) -> DataFrame:
    """Word counts over 10-second windows every 6 seconds, busiest first."""
    out = windowed_job(spark, folder, "log_lines", "stream_sliding_count",
                       lambda b: M.word_counts_partial(b, 10, 6), M.word_counts_finish,
                       prep=_messages, **kw)
    return out.orderBy("window_start", F.col("n").desc(), "word")


def stream_top_k(spark: SparkSession, folder: str, k: int = 3, **kw) -> DataFrame:
    """The three most repeated whole messages per 60-second window every 10 seconds."""
    out = windowed_job(spark, folder, "log_lines", "stream_top_k",
                       lambda b: M.line_counts_partial(b, 60, 10),
                       lambda p: M.ranked_finish(p, W, "line", "n", k), prep=_messages, **kw)
    return out.select(*W, "rank", "line", "n")


def stream_top_field(spark: SparkSession, folder: str, feed: str = "message", separator: str = " ", field: int = 1, k: int = 3,
                     **kw) -> DataFrame:
    """The ``k`` most frequent values of one field of a feed's lines per 60-second window every 20 seconds."""
    out = windowed_job(spark, folder, "log_lines", "stream_top_field", lambda b: M.line_counts_partial(b, 60, 20, key="value"),
                       lambda p: M.ranked_finish(p, W, "value", "n", k),
                       prep=lambda df: M.field_values(df.where(F.col("feed") == feed), separator, field), **kw)
    return out.select(*W, "rank", "value", "n")


def stream_trending_tags(spark: SparkSession, folder: str, k: int = 10, **kw) -> DataFrame:
    """Top words and distinct words over the last 60 and 10 seconds, every second."""
    return windowed_job(spark, folder, "log_lines", "stream_trending_tags",
                        M.trending_partial, lambda p: M.trending_finish(p, k), prep=_messages, **kw)


BLOCKLIST = ("cheap", "flight", "weather")


def stream_blocklist_count(spark: SparkSession, folder: str, blocklist: Sequence[str] = BLOCKLIST,
                           max_files_per_trigger: int | None = None,
                           root: str | None = None) -> DataFrame:
    """Whole-message counts per five-second window without blocked messages.

    The number of dropped occurrences is kept per batch in the ``dropped``
    table, so its running total survives restarts (see ``dropped_total``).
    """
    job = StreamJob(spark, "stream_blocklist_count", root)
    blocked = F.col("line").isin(*blocklist)
    stream = _messages(stream_table(spark, folder, "log_lines", max_files_per_trigger))

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        job.write(M.line_counts_partial(batch.where(~blocked), 5), "partials", batch_id)
        job.write(batch.agg(F.count_if(blocked).alias("dropped")), "dropped", batch_id)
        batch.unpersist()

    run_batches(stream, job, process)
    empty = M.line_counts_partial(_messages(read_table(spark, folder, "log_lines")).limit(0), 5)
    return _finish(job, "partials", lambda p: M.sum_by(p, W + ["line"], ["n"]), empty)


def dropped_total(spark: SparkSession, root: str) -> int:
    """Running total of blocked occurrences of a blocklist job stored at ``root``."""
    job = StreamJob(spark, "stream_blocklist_count", root)
    d = job.read("dropped")
    return 0 if d is None else int(d.agg(F.coalesce(F.sum("dropped"), F.lit(0))).first()[0])


def stream_blocklist_dropped(spark: SparkSession, folder: str, blocklist: Sequence[str] = BLOCKLIST,
                             max_files_per_trigger: int | None = None, root: str | None = None) -> DataFrame:
    """The running total of blocked message occurrences after the stream has caught up."""
    root = root or run_folder(spark, "stream_blocklist_dropped")
    stream_blocklist_count(spark, folder, blocklist, max_files_per_trigger, root)
    return spark.createDataFrame([(dropped_total(spark, root),)], "dropped bigint")


def stream_batch_sql(spark: SparkSession, folder: str,
                     sql: str = "SELECT feed, count(*) AS lines FROM batch GROUP BY feed",
                     fn: Callable[[DataFrame], DataFrame] | None = None, view: str = "batch",
                     max_files_per_trigger: int | None = None, root: str | None = None) -> DataFrame:
    """Run a SQL statement (over view ``batch``) or a table function on each micro-batch.

    Returns every batch's result with its ``batch_id``.
    """
    job = StreamJob(spark, "stream_batch_sql", root)
    stream = stream_table(spark, folder, "log_lines", max_files_per_trigger)

    def process(batch: DataFrame, batch_id: int) -> None:
        if fn is not None:
            out = fn(batch)
        else:
            batch.createOrReplaceTempView(view)
            out = batch.sparkSession.sql(sql)
        job.write(out, "results", batch_id)

    run_batches(stream, job, process)
    res = job.read("results")
    if res is None:
        return spark.createDataFrame([], "feed string, lines bigint, batch_id bigint")
    return res


# --- running totals (stateful) ---------------------------------------------

def _word_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None) -> DataFrame:
    lines = _messages(stream_table(spark, folder, "log_lines", max_files_per_trigger))
    return lines.select(F.explode(M.words("line")).alias("word"))


def _current_totals(job: StreamJob, name: str, key: str, value: str) -> DataFrame | None:
    changes = job.read(name)
    return None if changes is None else latest_per_key(changes, [key]).select(key, value)


def _run_totals(job: StreamJob, totals: DataFrame, report: str | None = None) -> None:
    """Run an update-mode aggregate; each batch writes the keys it changed.

    With ``report``, the name of the key, each batch also writes a report of
    all keys seen so far with their totals.
    """
    def process(changed: DataFrame, batch_id: int) -> None:
        job.write(changed, "totals", batch_id)
        if report:
            job.maybe_snapshot("totals", [report], batch_id, 10)
            job.write(job.state("totals", [report], batch_id + 1).drop("batch_id"), "reports", batch_id)

    query = (totals.writeStream.outputMode("update").foreachBatch(process)
             .option("checkpointLocation", job.checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def stream_running_count(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None,
                         root: str | None = None) -> DataFrame:
    """Running total per word since the stream began, never expired.

    An update-mode streaming aggregate: the state store keeps every word
    (its state grows with the vocabulary and is never expired, by design),
    and each batch writes the new totals of the words it changed. It also
    writes a report of every word seen so far, in the table ``reports``. State
    and offsets live in the checkpoint, so totals resume after a restart.
    """
    job = StreamJob(spark, "stream_running_count", root)
    totals = _word_stream(spark, folder, max_files_per_trigger).groupBy("word").agg(
        F.count("*").alias("total"))
    _run_totals(job, totals, report="word")
    current = _current_totals(job, "totals", "word", "total")
    return current if current is not None else spark.createDataFrame([], "word string, total bigint")


DEFAULT_SEED = (("hello", 1), ("world", 1))


def _seed_df(spark: SparkSession, seed, key: str) -> DataFrame:
    if isinstance(seed, DataFrame):
        return seed.toDF(key, "seed")
    return spark.createDataFrame([(k, int(v)) for k, v in seed], f"{key} string, seed bigint")


def stream_seeded_count(spark: SparkSession, folder: str, seed=DEFAULT_SEED,
                        max_files_per_trigger: int | None = None, root: str | None = None) -> DataFrame:
    """Running word totals that start from ``seed`` counts; seed words always appear."""
    job = StreamJob(spark, "stream_seeded_count", root)
    seed_df = _seed_df(spark, seed, "word")
    seen = _word_stream(spark, folder, max_files_per_trigger).groupBy("word").agg(
        F.count("*").alias("seen"))
    _run_totals(job, seen)
    current = _current_totals(job, "totals", "word", "seen")
    if current is None:
        current = spark.createDataFrame([], "word string, seen bigint")
    return (current.join(seed_df, "word", "full_outer")
            .select("word", (F.coalesce("seed", F.lit(0)) + F.coalesce("seen", F.lit(0)))
                    .cast("bigint").alias("total")))


def count_per_record_of(rows: DataFrame, prior: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per row, the running count of its line; and each line's new total.

    ``prior`` (line, base) gives counts from before these rows. Rows are
    ordered by (received, line_id).
    """
    rc = running_count(rows.select("line_id", "line", "received"), "line", ["received", "line_id"], "__rc")
    with_base = rc.join(prior, "line", "left").withColumn("__b", F.coalesce("base", F.lit(0)))
    records = with_base.select("line_id", "line", (F.col("__b") + F.col("__rc")).cast("bigint").alias("total"))
    totals = (with_base.groupBy("line").agg(F.max(F.col("__b") + F.col("__rc")).cast("bigint").alias("total")))
    return records, totals


def stream_count_per_record(spark: SparkSession, folder: str, seed=DEFAULT_SEED,
                            max_files_per_trigger: int | None = None, root: str | None = None,
                            snapshot_every: int = 10) -> DataFrame:
    """For each incoming message, the running count of that exact message, once per record.

    Each batch numbers its rows per message in (received, line_id) order and
    adds the totals reached in earlier batches (or the seed count); hot
    messages are numbered in ranges across tasks, not in one task. Earlier
    totals come from the newest snapshot plus the batches after it.
    """
    job = StreamJob(spark, "stream_count_per_record", root)
    seed_df = _seed_df(spark, seed, "line")
    stream = _messages(stream_table(spark, folder, "log_lines", max_files_per_trigger))

    def process(batch: DataFrame, batch_id: int) -> None:
        latest = job.state("totals", ["line"], batch_id)
        if latest is None:
            prior = seed_df.select("line", F.col("seed").alias("base"))
        else:
            prior = (seed_df.join(latest.select("line", F.col("total").alias("base")), "line", "full_outer")
                     .select("line", F.coalesce("base", "seed").alias("base")))
        lines = batch.select("line").distinct()
        records, totals = count_per_record_of(batch, prior.join(lines, "line", "left_semi"))
        job.write(records, "records", batch_id)
        job.write(totals, "totals", batch_id)
        job.maybe_snapshot("totals", ["line"], batch_id, snapshot_every)

    run_batches(stream, job, process)
    out = job.read("records")
    if out is None:
        return spark.createDataFrame([], "line_id bigint, line string, total bigint")
    return out.select("line_id", "line", "total")


# --- ranked windows emitted when closed ------------------------------------

DAY_SECONDS = 86_400
DAY_US = DAY_SECONDS * 1_000_000
RANKED_ROWS = 250_000  # counts per window that a task ranks, about


def _end_day():
    return F.floor(F.unix_micros("window_end") / F.lit(DAY_US)).cast("bigint")


def ranked_window_job(spark: SparkSession, folder: str, source: str, name: str,
                      prep: Callable[[DataFrame], DataFrame], length: int, step: int, group: Sequence[str],
                      key: str, count: str, k: int, time_col: str,
                      lateness_seconds: float = 0.0, max_files_per_trigger: int | None = None,
                      root: str | None = None) -> DataFrame:
    """Top ``k`` keys per (window, group), written when each window closes.

    Rows are counted once per time bucket and copied into the windows that
    hold the bucket only when those are ranked. The counts are partitioned by
    day, so each batch opens only the days of the windows it closes or
    updates, however old the stream is. Returns each window's latest ranked
    rows with the time they were written.
    """
    job = StreamJob(spark, name, root)
    group, width = list(group), bucket_seconds(length, step)
    late_us, length_us = int(lateness_seconds * 1_000_000), length * 1_000_000
    end_us = F.unix_micros("window_end")

    def counted(rows: DataFrame) -> DataFrame:
        return M.bucket_sums(rows.where(F.col(time_col).isNotNull()), time_col, width, [*group, key],
                             {count: F.count("*"), "max_us": F.max(F.unix_micros(time_col))})

    def ranked(windows: DataFrame, tasks: int = 1) -> DataFrame:
        return (M.ranked_finish(windows.repartition(tasks, *W, *group), W + group, key, count, k)
                .withColumn("inserted_at", F.current_timestamp()))

    def emit(counts: DataFrame, chosen: Callable[[DataFrame], DataFrame], batch_id: int) -> None:
        # The number of tasks follows the rows, so that one task's memory does not.
        tasks = 1 + counts.count() * length // step // RANKED_ROWS
        job.write(ranked(chosen(expand_buckets(counts, "bucket", width, length, step)), tasks), "ranked", batch_id)

    def latest(batch_id: int) -> int | None:
        """The latest event time up to a batch."""
        clock = job.read_batch("clock", batch_id, "max_us bigint")
        row = None if clock is None else clock.first()
        return None if row is None else row.max_us

    def process(batch: DataFrame, batch_id: int) -> None:
        day = F.floor(F.col("bucket") * width / F.lit(DAY_SECONDS)).cast("bigint")
        mine = counted(prep(batch)).withColumn("day", day).persist()
        job.write_by_day(mine.drop("max_us"), "counts", batch_id, "day")
        before = latest(batch_id - 1)
        first_day, newest = mine.agg(F.min("day"), F.max("max_us")).first()
        now = max((t for t in (before, newest) if t is not None), default=None)
        job.write(spark.createDataFrame([(now,)], "max_us bigint"), "clock", batch_id)
        if now is not None:
            close(mine, batch_id, first_day, before, now - late_us)
        mine.unpersist()

    def close(mine: DataFrame, batch_id: int, first_day: int, before: int | None, wm: int) -> None:
        """Write the windows that ended since the clock stood at ``before``, and earlier ones with late rows."""
        if before is None:
            days, chosen = range(first_day, wm // DAY_US + 1), lambda windows: windows.where(end_us <= wm)
        else:
            lo = before - late_us
            late = mine.where((F.col("bucket") + 1) * width * 1_000_000 <= lo)
            around = -(-length // DAY_SECONDS)
            days = {*range((lo - length_us) // DAY_US, wm // DAY_US + 1),
                    *(r.day + d for r in late.select("day").distinct().collect() for d in range(-around, around + 1))}
            changed = expand_buckets(late, "bucket", width, length, step).select(*W).where(end_us <= lo).distinct()

            def chosen(windows: DataFrame) -> DataFrame:
                return (windows.where((end_us > lo) & (end_us <= wm))
                        .unionByName(windows.where(end_us <= lo).join(changed, W, "left_semi")))
        counts = job.read_days("counts", "day", sorted(days))
        if counts is not None:
            emit(counts.where(F.col("batch_id") <= batch_id), chosen, batch_id)

    stream = stream_table(spark, folder, source, max_files_per_trigger)
    run_batches(stream, job, process)
    counts = job.read("counts")
    if counts is None:
        return ranked(expand_buckets(counted(prep(read_table(spark, folder, source).limit(0))), "bucket", width, length, step))
    last = int(job.read("clock").agg(F.max("batch_id")).first()[0])
    wm = latest(last) - late_us
    emit(counts.where(F.col("day") >= (wm - length_us) // DAY_US), lambda windows: windows.where(end_us > wm), last + 1)
    out = job.read("ranked")
    newest = out.groupBy(*W, *group).agg(F.max("batch_id").alias("batch_id"))
    return join_on(out, newest, [*W, *group, "batch_id"], "left_semi", null_safe=True).drop("batch_id")


def stream_category_top_n(spark: SparkSession, folder: str, k: int = 3,
                          lateness_seconds: float = 0.0, **kw) -> DataFrame:
    """Top three ads per province in each 60-second window every 20 seconds, by click time."""
    out = ranked_window_job(spark, folder, "adclick_log", "stream_category_top_n",
                            lambda df: df, 60, 20, ["province"], "ad_id", "clicks", k, "ts", lateness_seconds, **kw)
    return out.select(*W, "province", "rank", "ad_id", "clicks")


def stream_top_search_terms(spark: SparkSession, folder: str, k: int = 3,
                            lateness_seconds: float = 0.0, **kw) -> DataFrame:
    """Top three search queries per 60-second window every 10 seconds, with insert time."""
    out = ranked_window_job(spark, folder, "log_lines", "stream_top_search_terms",
                            lambda df: M.search_queries(_searches(df)), 60, 10, [], "query", "searches", k, "received",
                            lateness_seconds, **kw)
    return out.select(*W, "rank", "query", "searches", "inserted_at")


# --- exact DuckDB statements of the windowed metrics, used by the tests ----
# Windows are expanded with integer microseconds: a row at t belongs to every
# window end e (a multiple of the step) with e - length <= t < e.

def _windows_sql(table: str, t_us: str, length: int, step: int, where: str = "TRUE") -> str:
    L, S = length * 1_000_000, step * 1_000_000
    return (f"(SELECT *, to_timestamp((e - {L}) // 1000000) AS window_start, "
            f"to_timestamp(e // 1000000) AS window_end "
            f"FROM (SELECT *, unnest(range(({t_us} // {S} + 1) * {S}, (({t_us} + {L}) // {S}) * {S} + 1, {S})) AS e "
            f"FROM {table} WHERE {where}))")


_PV = _windows_sql("page_views", "epoch_us(ts)", 1, 1)
PAGE_COUNTS_SQL = f"SELECT window_start, window_end, url, count(*) AS views FROM {_PV} GROUP BY ALL"

_PV10 = _windows_sql("page_views", "epoch_us(ts)", 10, 2)
PAGE_COUNTS_SLIDING_SQL = f"SELECT window_start, window_end, url, count(*) AS views FROM {_PV10} GROUP BY ALL"

_PV30 = _windows_sql("page_views", "epoch_us(ts)", 30, 2)
ERROR_RATE_BY_ZIP_SQL = f"""
SELECT window_start, window_end, zip, count(*) AS views, count(*) FILTER (WHERE status <> 200) AS errors,
       (count(*) FILTER (WHERE status <> 200))::DOUBLE / count(*) AS rate,
       (count(*) FILTER (WHERE status <> 200))::DOUBLE / count(*) > 0.05 AS alert
FROM {_PV30} GROUP BY window_start, window_end, zip
"""

_PV15 = _windows_sql("page_views", "epoch_us(ts)", 15, 2, "user_id IS NOT NULL")
ACTIVE_USERS_SQL = f"""
SELECT window_start, window_end, count(DISTINCT user_id) AS users FROM {_PV15} GROUP BY ALL
"""

_KNOWN = _windows_sql("(SELECT v.ts, v.view_id, m.name FROM page_views v JOIN site_members m "
                      "ON v.user_id = m.user_id)", "epoch_us(ts)", 1, 1)
KNOWN_USERS_SEEN_SQL = f"""
SELECT window_start, window_end, view_id, name FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY ts, view_id) AS r FROM {_KNOWN})
WHERE r <= 10
"""

_FORUM = _windows_sql("(SELECT *, coalesce(user_id, -1) AS usr FROM forum_log)", "ts_ms * 1000", 5, 5)
FORUM_PAGE_PV_SQL = f"""
SELECT window_start, window_end, page_id, count(*) AS pv FROM {_FORUM} WHERE action = 'View' GROUP BY ALL
"""
FORUM_PAGE_UV_SQL = f"""
SELECT window_start, window_end, page_id, count(DISTINCT usr) AS uv FROM {_FORUM}
WHERE action = 'View' GROUP BY ALL
"""
FORUM_REGISTRATIONS_SQL = f"""
SELECT window_start, window_end, count(*) AS registrations FROM {_FORUM}
WHERE action = 'Register' GROUP BY ALL
"""
FORUM_BOUNCES_SQL = f"""
SELECT window_start, window_end, count(*) FILTER (WHERE v = 1) AS bounces FROM (
  SELECT window_start, window_end, usr, count(*) AS v FROM {_FORUM} WHERE action = 'View' GROUP BY ALL)
GROUP BY ALL
"""
FORUM_CHANNEL_PV_SQL = f"""
SELECT window_start, window_end, channel, count(*) AS events FROM {_FORUM} GROUP BY ALL
"""
FORUM_CHANNEL_UV_SQL = f"""
SELECT window_start, window_end, channel, count(DISTINCT usr) AS uv FROM {_FORUM} WHERE action = 'View' GROUP BY ALL
"""
FORUM_LOG_STREAM_SQL = f"""
SELECT window_start, window_end, sum(e) AS events, sum(v) AS views, sum(r) AS registrations,
       count(*) FILTER (WHERE v > 0) AS viewers, count(*) FILTER (WHERE v = 1) AS bounces
FROM (SELECT window_start, window_end, usr, count(*) AS e, count(*) FILTER (WHERE action = 'View') AS v,
             count(*) FILTER (WHERE action = 'Register') AS r FROM {_FORUM} GROUP BY ALL)
GROUP BY ALL
"""

_WORDS = ("(SELECT received, unnest(string_split(line, ' ')) AS word FROM log_lines "
          "WHERE feed = 'message')")
_W1 = _windows_sql(_WORDS, "epoch_us(received)", 1, 1, "word <> ''")
STREAM_WORD_COUNT_SQL = f"SELECT window_start, window_end, word, count(*) AS n FROM {_W1} GROUP BY ALL"

_W10 = _windows_sql(_WORDS, "epoch_us(received)", 10, 6, "word <> ''")
STREAM_SLIDING_COUNT_SQL = f"SELECT window_start, window_end, word, count(*) AS n FROM {_W10} GROUP BY ALL"

_REC = _windows_sql("log_lines", "epoch_us(received)", 5, 5)
STREAM_RECORD_COUNT_SQL = f"SELECT window_start, window_end, count(*) AS lines FROM {_REC} GROUP BY ALL"

_MSG60 = _windows_sql("log_lines", "epoch_us(received)", 60, 10, "feed = 'message'")
STREAM_TOP_K_SQL = f"""
SELECT window_start, window_end, CAST(r AS INTEGER) AS rank, line, n FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY n DESC, line) AS r FROM (
    SELECT window_start, window_end, line, count(*) AS n FROM {_MSG60} GROUP BY ALL))
WHERE r <= 3
"""

_FIELDS = "(SELECT received, string_split(rtrim(line, ' '), ' ')[2] AS value FROM log_lines WHERE feed = 'message')"
STREAM_TOP_FIELD_SQL = f"""
SELECT window_start, window_end, CAST(r AS INTEGER) AS rank, value, n FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY n DESC, value) AS r FROM (
    SELECT window_start, window_end, value, count(*) AS n
    FROM {_windows_sql(_FIELDS, "epoch_us(received)", 60, 20, "value IS NOT NULL")} GROUP BY ALL))
WHERE r <= 3
"""

_NONEMPTY_WORD = "word <> ''"
_TAGS = " UNION ALL ".join(
    f"SELECT {L} AS length_s, * FROM {_windows_sql(_WORDS, 'epoch_us(received)', L, 1, _NONEMPTY_WORD)}"
    for L in (60, 10))
STREAM_TRENDING_TAGS_SQL = f"""
SELECT CAST(length_s AS INTEGER) AS length_s, window_start, window_end, CAST(r AS INTEGER) AS rank, word, n, d AS "distinct" FROM (
  SELECT *, row_number() OVER (PARTITION BY length_s, window_start ORDER BY n DESC, word) AS r,
         count(*) OVER (PARTITION BY length_s, window_start) AS d FROM (
    SELECT length_s, window_start, window_end, word, count(*) AS n FROM ({_TAGS}) GROUP BY ALL))
WHERE r <= 10
"""

_MSG5 = _windows_sql("log_lines", "epoch_us(received)", 5, 5,
                     "feed = 'message' AND line NOT IN ('cheap', 'flight', 'weather')")
STREAM_BLOCKLIST_COUNT_SQL = f"SELECT window_start, window_end, line, count(*) AS n FROM {_MSG5} GROUP BY ALL"

STREAM_RUNNING_COUNT_SQL = f"""
SELECT word, count(*) AS total FROM {_WORDS} WHERE word <> '' GROUP BY word
"""

STREAM_SEEDED_COUNT_SQL = f"""
WITH s AS (SELECT * FROM (VALUES ('hello', 1), ('world', 1)) t(word, seed)),
     c AS (SELECT word, count(*) AS seen FROM {_WORDS} WHERE word <> '' GROUP BY word)
SELECT coalesce(c.word, s.word) AS word, CAST(coalesce(s.seed, 0) + coalesce(c.seen, 0) AS BIGINT) AS total
FROM c FULL JOIN s ON c.word = s.word
"""

STREAM_COUNT_PER_RECORD_SQL = """
WITH s AS (SELECT * FROM (VALUES ('hello', 1), ('world', 1)) t(line, seed))
SELECT m.line_id, m.line,
       CAST(coalesce(s.seed, 0) + row_number() OVER (PARTITION BY m.line ORDER BY m.received, m.line_id) AS BIGINT) AS total
FROM log_lines m LEFT JOIN s ON m.line = s.line WHERE m.feed = 'message'
"""

_CLK = _windows_sql("adclick_log", "epoch_us(ts)", 60, 20)
STREAM_CATEGORY_TOP_N_SQL = f"""
SELECT window_start, window_end, province, CAST(r AS INTEGER) AS rank, ad_id, clicks FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start, province ORDER BY clicks DESC, ad_id) AS r FROM (
    SELECT window_start, window_end, province, ad_id, count(*) AS clicks FROM {_CLK} GROUP BY ALL))
WHERE r <= 3
"""

_SRCH = _windows_sql(
    "(SELECT received, regexp_replace(regexp_replace(string_split(line, chr(9))[3], '^\\[', ''), '\\]$', '') AS query "
    "FROM log_lines WHERE feed = 'search' AND len(string_split(line, chr(9))) >= 3)",
    "epoch_us(received)", 60, 10)
STREAM_TOP_SEARCH_TERMS_SQL = f"""
SELECT window_start, window_end, CAST(r AS INTEGER) AS rank, query, searches FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY searches DESC, query) AS r FROM (
    SELECT window_start, window_end, query, count(*) AS searches FROM {_SRCH} GROUP BY ALL))
WHERE r <= 3
"""

STREAM_BLOCKLIST_DROPPED_SQL = """
SELECT count(*) AS dropped FROM log_lines
WHERE feed = 'message' AND line IN ('cheap', 'flight', 'weather')
"""

