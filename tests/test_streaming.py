"""Stream jobs against DuckDB statements, and replays split into several batches."""

import os

import pytest
from pyspark.sql import functions as F

from kestrel.session import run_folder
from kestrel.sources.tables import read_table
from kestrel.streaming import jobs
from kestrel.streaming import metrics as M
from kestrel.streaming.replay import time_pieces
from kestrel.streaming.runner import StreamJob
from tests.conftest import land, land_in_time_order, rows_of, sql_rows

CASES = [
    (jobs.page_counts, jobs.PAGE_COUNTS_SQL),
    (jobs.page_counts_sliding, jobs.PAGE_COUNTS_SLIDING_SQL),
    (jobs.error_rate_by_zip, jobs.ERROR_RATE_BY_ZIP_SQL),
    (jobs.active_users, jobs.ACTIVE_USERS_SQL),
    (jobs.known_users_seen, jobs.KNOWN_USERS_SEEN_SQL),
    (jobs.forum_page_pv, jobs.FORUM_PAGE_PV_SQL),
    (jobs.forum_page_uv, jobs.FORUM_PAGE_UV_SQL),
    (jobs.forum_registrations, jobs.FORUM_REGISTRATIONS_SQL),
    (jobs.forum_bounces, jobs.FORUM_BOUNCES_SQL),
    (jobs.forum_channel_pv, jobs.FORUM_CHANNEL_PV_SQL),
    (jobs.forum_log_stream, jobs.FORUM_LOG_STREAM_SQL),
    (jobs.stream_word_count, jobs.STREAM_WORD_COUNT_SQL),
    (jobs.stream_sliding_count, jobs.STREAM_SLIDING_COUNT_SQL),
    (jobs.stream_record_count, jobs.STREAM_RECORD_COUNT_SQL),
    (jobs.stream_top_k, jobs.STREAM_TOP_K_SQL),
    (jobs.stream_top_field, jobs.STREAM_TOP_FIELD_SQL),
    (jobs.forum_channel_uv, jobs.FORUM_CHANNEL_UV_SQL),
    (jobs.stream_trending_tags, jobs.STREAM_TRENDING_TAGS_SQL),
    (jobs.stream_blocklist_count, jobs.STREAM_BLOCKLIST_COUNT_SQL),
    (jobs.stream_running_count, jobs.STREAM_RUNNING_COUNT_SQL),
    (jobs.stream_seeded_count, jobs.STREAM_SEEDED_COUNT_SQL),
    (jobs.stream_count_per_record, jobs.STREAM_COUNT_PER_RECORD_SQL),
    (jobs.stream_category_top_n, jobs.STREAM_CATEGORY_TOP_N_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, fn, sql):
    path = request.getfixturevalue(folder)
    assert rows_of(fn(spark, path)) == sql_rows(path, sql)


def test_top_search_terms(spark, sf001):
    got = jobs.stream_top_search_terms(spark, sf001).drop("inserted_at")
    assert rows_of(got) == sql_rows(sf001, jobs.STREAM_TOP_SEARCH_TERMS_SQL)


@pytest.fixture(scope="module")
def landed(spark, sf001, tmp_path_factory):
    """The sf0.01 tables landed as several files each, in time order."""
    out = str(tmp_path_factory.mktemp("landed"))
    for name, col in [("page_views", "ts"), ("log_lines", "received"), ("adclick_log", "arrived")]:
        df = spark.read.parquet(f"{sf001}/{name}.parquet")
        land_in_time_order(df, col, f"{out}/{name}.parquet", pieces=4, align_seconds=10)
    for name in ("site_members", "ad_blacklist"):
        spark.read.parquet(f"{sf001}/{name}.parquet").write.parquet(f"{out}/{name}.parquet")
    forum = spark.read.parquet(f"{sf001}/forum_log.parquet")
    land_in_time_order(forum.withColumn("__t", F.timestamp_millis("ts_ms")), "__t",
                       f"{out}/forum_log.parquet", pieces=4, align_seconds=10, drop=["__t"])
    return out


REPLAY = [jobs.page_counts_sliding, jobs.active_users, jobs.known_users_seen, jobs.forum_log_stream,
          jobs.stream_trending_tags, jobs.stream_count_per_record, jobs.stream_running_count,
          jobs.stream_top_k, jobs.stream_category_top_n]


@pytest.mark.parametrize("fn", REPLAY, ids=[f.__name__ for f in REPLAY])
def test_replay_in_batches_equals_one_batch(spark, sf001, landed, fn):
    assert len([f for f in os.listdir(f"{landed}/page_views.parquet") if f.endswith(".parquet")]) == 4
    many = fn(spark, landed, max_files_per_trigger=1)
    one = fn(spark, sf001)
    if "inserted_at" in many.columns:
        many, one = many.drop("inserted_at"), one.drop("inserted_at")
    assert rows_of(many) == rows_of(one)


def test_blocklist_dropped_total_survives_restart(spark, sf001, landed, tmp_path):
    root = str(tmp_path / "job")
    jobs.stream_blocklist_count(spark, landed, root=root, max_files_per_trigger=1)
    first = jobs.dropped_total(spark, root)
    jobs.stream_blocklist_count(spark, landed, root=root, max_files_per_trigger=1)
    assert jobs.dropped_total(spark, root) == first
    lines = spark.read.parquet(f"{sf001}/log_lines.parquet")
    want = lines.where((F.col("feed") == "message") & F.col("line").isin(*jobs.BLOCKLIST)).count()
    assert first == want


def test_blocklist_dropped(spark, sf001):
    assert rows_of(jobs.stream_blocklist_dropped(spark, sf001)) == sql_rows(sf001, jobs.STREAM_BLOCKLIST_DROPPED_SQL)


def test_stream_batch_sql_and_function(spark, sf001):
    got = jobs.stream_batch_sql(spark, sf001).drop("batch_id")
    assert rows_of(got) == sql_rows(sf001, "SELECT feed, count(*) AS lines FROM log_lines GROUP BY feed")
    fn = jobs.stream_batch_sql(spark, sf001, fn=lambda b: b.where(F.col("feed") == "record").select("line_id"))
    assert fn.count() == sql_rows(sf001, "SELECT count(*) FROM log_lines WHERE feed = 'record'")[0][0]


def test_running_count_resumes_from_checkpoint(spark, sf001, tmp_path):
    lines = spark.read.parquet(f"{sf001}/log_lines.parquet")
    parts = time_pieces(lines, "received", 4, 10)
    src, root = str(tmp_path / "src"), str(tmp_path / "job")
    land(parts[:2], f"{src}/log_lines.parquet")
    jobs.stream_running_count(spark, src, max_files_per_trigger=1, root=root)
    land(parts[2:], f"{src}/log_lines.parquet")
    resumed = jobs.stream_running_count(spark, src, max_files_per_trigger=1, root=root)
    assert rows_of(resumed) == sql_rows(sf001, jobs.STREAM_RUNNING_COUNT_SQL)


def test_late_rows_still_count(spark, sf001, tmp_path):
    src = str(tmp_path / "late")
    for name, col in [("page_views", "ts"), ("adclick_log", "arrived")]:
        df = spark.read.parquet(f"{sf001}/{name}.parquet")
        parts = time_pieces(df, col, 4, 10)
        key = df.columns[0]
        late = parts[0].where(F.pmod(F.col(key), F.lit(7)) == 0)
        parts = [parts[0].join(late.select(key), key, "left_anti").select(*df.columns),
                 parts[1], parts[2], parts[3].unionByName(late)]
        land(parts, f"{src}/{name}.parquet")
    for fn in (jobs.page_counts_sliding, jobs.stream_category_top_n):
        streamed = fn(spark, src, max_files_per_trigger=1)
        assert rows_of(streamed) == rows_of(fn(spark, sf001))


def test_ranked_windows_count_each_click_once_and_share_out_the_ranking(spark, sf001, tmp_path, monkeypatch):
    from kestrel.sources.sinks import read_batches
    monkeypatch.setattr(jobs, "RANKED_ROWS", 5000)
    root = str(tmp_path / "ranked")
    ranked = jobs.stream_category_top_n(spark, sf001, root=root)
    assert rows_of(ranked) == sql_rows(sf001, jobs.STREAM_CATEGORY_TOP_N_SQL)
    clicks = spark.read.parquet(f"{sf001}/adclick_log.parquet").count()
    counts = read_batches(spark, f"{root}/counts")
    assert counts.agg(F.sum("clicks")).first()[0] == clicks  # not once for each of three windows
    assert len(read_batches(spark, f"{root}/ranked").where("batch_id = 0").inputFiles()) > 3 * counts.count() // 5000 // 2


def test_count_per_record_with_snapshots(spark, sf001, landed):
    many = jobs.stream_count_per_record(spark, landed, max_files_per_trigger=1, snapshot_every=2)
    assert rows_of(many) == sql_rows(sf001, jobs.STREAM_COUNT_PER_RECORD_SQL)


def test_forum_job_writes_page_and_channel_rows_each_batch(spark, sf001, landed, tmp_path):
    from kestrel.sources.sinks import latest_per_key, read_batches
    root = str(tmp_path / "forum")
    jobs.forum_log_stream(spark, landed, max_files_per_trigger=1, root=root)
    viewers = latest_per_key(read_batches(spark, f"{root}/page_uv"), ["window_start", "window_end", "page_id"])
    want = jobs.forum_page_uv(spark, sf001)
    assert rows_of(viewers.select(*want.columns)) == rows_of(want)
    for name, job in (("page_pv", jobs.forum_page_pv), ("channel_pv", jobs.forum_channel_pv)):
        written, want = read_batches(spark, f"{root}/{name}").drop("batch_id"), job(spark, sf001)
        keys = want.columns[:-1]
        assert rows_of(written.groupBy(*keys).sum(want.columns[-1])) == rows_of(want)


def test_a_batch_opens_no_more_files_on_an_old_stream(spark):
    job = StreamJob(spark, "keyed_state")
    opened = []
    for batch_id in range(45):
        state = job.state("totals", ["key"], batch_id)
        opened.append(len(state.inputFiles()) if state is not None else 0)
        changed = spark.range(1).selectExpr(f"{batch_id} % 7 AS key", f"{batch_id} AS n").coalesce(1)
        job.write(changed, "totals", batch_id)
        job.maybe_snapshot("totals", ["key"], batch_id, 5)
        job.write_by_day(changed.selectExpr("n", f"{batch_id} div 3 AS day"), "days", batch_id, "day")
    assert max(opened[25:]) <= max(opened[:25])
    assert {r.key: r.n for r in job.state("totals", ["key"], 45).collect()} == {k % 7: k for k in range(38, 45)}
    assert sorted(r.n for r in job.read_days("days", "day", [14, 99]).collect()) == [42, 43, 44]


def test_fields_of_lines(spark):
    lines = [" a", "a b", "a  b", "a ", "a b c   ", "", "  ", "x|y||z||"]
    rows = spark.createDataFrame([(None, line) for line in lines], "received timestamp, line string")
    values = lambda *which: [r.value for r in M.field_values(rows, *which).collect()]
    assert values(" ", 1) == ["a", "b", "", "b"]
    assert values("|", 2)[-1:] == [""] and values("|", 3) == ["z"] and values("||", 1) == ["z"]


def test_each_batch_reports_all_words_so_far(spark, sf0001):
    folder, root = run_folder(spark, "landing"), run_folder(spark, "running")
    lines = read_table(spark, sf0001, "log_lines")
    land(time_pieces(lines, "received", 3), f"{folder}/log_lines.parquet")
    final = jobs.stream_running_count(spark, folder, max_files_per_trigger=1, root=root)
    reports = spark.read.parquet(f"{root}/reports").groupBy("batch_id").agg({"word": "count", "total": "sum"}).orderBy("batch_id").collect()
    assert len(reports) == 3 and all(a[1] < b[1] and a[2] < b[2] for a, b in zip(reports, reports[1:]))
    last = spark.read.parquet(f"{root}/reports").where("batch_id = 2").select("word", "total")
    assert rows_of(last) == rows_of(final) == sql_rows(sf0001, jobs.STREAM_RUNNING_COUNT_SQL)
