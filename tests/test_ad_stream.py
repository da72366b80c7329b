"""The ad-click stream job against its batch plan and its SQL, with replays and restarts."""

import os

import pytest
from pyspark.sql import functions as F

from kestrel.plans import ads
from kestrel.sources.sinks import latest_per_key
from kestrel.streaming import ads as stream_ads
from kestrel.streaming.replay import time_pieces
from tests.conftest import land_in_time_order, rows_of, sql_rows


@pytest.fixture(scope="module")
def landed(spark, sf001, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("clicks"))
    clicks = spark.read.parquet(f"{sf001}/adclick_log.parquet")
    land_in_time_order(clicks, "arrived", f"{out}/adclick_log.parquet", pieces=5, align_seconds=10)
    spark.read.parquet(f"{sf001}/ad_blacklist.parquet").write.parquet(f"{out}/ad_blacklist.parquet")
    return out


@pytest.fixture(scope="module")
def landed_unaligned(spark, sf001, tmp_path_factory):
    """Files cut on one-second bounds, so arrival intervals straddle micro-batches."""
    out = str(tmp_path_factory.mktemp("clicks_unaligned"))
    clicks = spark.read.parquet(f"{sf001}/adclick_log.parquet")
    land_in_time_order(clicks, "arrived", f"{out}/adclick_log.parquet", pieces=7, align_seconds=1)
    spark.read.parquet(f"{sf001}/ad_blacklist.parquet").write.parquet(f"{out}/ad_blacklist.parquet")
    return out


def test_unaligned_batches_equal_batch_plan(spark, sf001, landed_unaligned, tmp_path):
    job = stream_ads.AdClickJob(spark, landed_unaligned, 3, str(tmp_path / "job"), snapshot_every=2)
    job.run(max_files_per_trigger=1)
    want = ads.ad_click_stream_batch(spark, sf001, 3)
    assert rows_of(job.daily()) == rows_of(want["daily"])
    assert rows_of(job.regional()) == rows_of(want["regional"])
    assert rows_of(job.bans().select("user_id", "ban_batch")) == rows_of(want["bans"])


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_one_batch_matches_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert rows_of(stream_ads.ad_click_stream(spark, path)) == sql_rows(path, ads.AD_CLICK_STREAM_SQL)


@pytest.mark.parametrize("threshold", [50, 3])
def test_many_batches_equal_batch_plan(spark, sf001, landed, threshold, tmp_path):
    job = stream_ads.AdClickJob(spark, landed, threshold, str(tmp_path / "job"))
    job.run(max_files_per_trigger=1)
    want = ads.ad_click_stream_batch(spark, sf001, threshold)
    assert rows_of(job.daily()) == rows_of(want["daily"])
    assert rows_of(job.regional()) == rows_of(want["regional"])
    bans = job.bans().select("user_id", "ban_batch")
    assert rows_of(bans) == rows_of(want["bans"])
    per_interval = job.regional_batches().groupBy(*stream_ads.REGION_KEYS).sum("n")
    assert rows_of(per_interval) == rows_of(want["regional"])


def test_replayed_batch_changes_nothing(spark, landed, tmp_path):
    job = stream_ads.AdClickJob(spark, landed, 3, str(tmp_path / "job"))
    job.run(max_files_per_trigger=1)
    before = (rows_of(job.daily()), rows_of(job.regional()), rows_of(job.bans().drop("listed_at")))
    folder = f"{landed}/adclick_log.parquet"
    files = [os.path.join(folder, f) for f in os.listdir(folder) if f.endswith(".parquet")]
    newest = max(files, key=os.path.getmtime)
    batch = spark.read.parquet(newest)
    n = job.job.read("epochs").agg({"batch_id": "max"}).first()[0]
    job.process(batch, n)
    job.process(batch, n)
    after = (rows_of(job.daily()), rows_of(job.regional()), rows_of(job.bans().drop("listed_at")))
    assert before == after


def test_restart_resumes(spark, sf001, tmp_path):
    resumed = stream_ads.ad_stream_restart(spark, sf001, threshold=3, root=str(tmp_path / "r"))
    want = ads.ad_click_stream_batch(spark, sf001, 3)["daily"]
    assert rows_of(resumed) == rows_of(want)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_regional_and_bans_match_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert rows_of(stream_ads.ad_click_stream_regional(spark, path)) == sql_rows(
        path, ads.AD_CLICK_STREAM_REGIONAL_SQL)
    assert rows_of(stream_ads.ad_click_stream_bans(spark, path)) == sql_rows(path, ads.AD_CLICK_STREAM_BANS_SQL)


def test_group_sizes(spark, sf001):
    assert rows_of(ads.click_group_sizes(spark, sf001)) == sql_rows(sf001, ads.CLICK_GROUP_SIZES_SQL)


@pytest.fixture(scope="module")
def few_clicks(spark):
    """Made-up clicks of one user: five arrival intervals, a new second each."""
    return spark.sql("""
        SELECT id AS click_id, timestamp_seconds(1767225600 + id * 3) AS ts, timestamp_seconds(1767225600 + id * 3) AS arrived,
               '2026-01-01' AS day, concat('10.0.0.', id) AS ip, 7L AS user_id, 3L AS ad_id, 'p' AS province, 'c' AS city
        FROM range(16)""")


@pytest.mark.parametrize("cuts", [[0, 2, 16], [0, 5, 6, 16], [0, 1, 2, 3, 16], [0, 4, 8, 16]])
def test_stops_inside_intervals_change_nothing(spark, few_clicks, tmp_path, cuts):
    folder, root = str(tmp_path / "in"), str(tmp_path / "job")
    spark.createDataFrame([], "user_id long, listed_at timestamp, reason string").write.parquet(f"{folder}/ad_blacklist.parquet")
    for begin, end in zip(cuts, cuts[1:]):
        few_clicks.where(f"click_id >= {begin} AND click_id < {end}").write.mode("append").parquet(f"{folder}/adclick_log.parquet")
        job = stream_ads.AdClickJob(spark, folder, 9, root)
        job.run()
        want = ads.ad_click_stream_batch(spark, folder, 9)
        assert rows_of(job.daily()) == rows_of(want["daily"])
        assert rows_of(job.regional()) == rows_of(want["regional"])
        assert rows_of(job.bans().select("user_id", "ban_batch")) == rows_of(want["bans"])
        assert rows_of(job.regional_batches().groupBy(*stream_ads.REGION_KEYS).sum("n")) == rows_of(want["regional"])


def test_replay_without_rows_replaces_the_batch(spark, tmp_path):
    from kestrel.sources.sinks import read_batches, write_batch
    rows = spark.createDataFrame([("a", 1), ("b", 2)], "day string, n int")
    write_batch(rows, str(tmp_path / "t"), 0, ["day"])
    write_batch(rows, str(tmp_path / "t"), 1, ["day"])
    write_batch(rows.where("n > 5"), str(tmp_path / "t"), 1, ["day"])
    assert sorted((r.batch_id, r.n) for r in read_batches(spark, str(tmp_path / "t")).collect()) == [(0, 1), (0, 2)]


def test_replay_skips_other_pieces_and_merges_without_sorting(spark, sf001):
    clicks = spark.read.parquet(f"{sf001}/adclick_log.parquet")
    piece = time_pieces(clicks, "arrived", 4, 7)[1]
    assert "GreaterThanOrEqual(arrived," in piece._jdf.queryExecution().toString()
    changes = clicks.select("user_id", "ad_id", F.lit(1).alias("n"), F.lit(0).alias("batch_id"))
    assert "SortAggregate" not in latest_per_key(changes, ["user_id", "ad_id"])._jdf.queryExecution().toString()
