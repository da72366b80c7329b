"""Ad clicks joined to the page views they led to, against exact SQL."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from kestrel.session import run_folder
from kestrel.streaming import landings as la
from tests.conftest import land, rows_of, sql_rows


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_equals_sql(spark, request, folder):
    folder = request.getfixturevalue(folder)
    assert rows_of(la.click_landing_stream(spark, folder)) == sql_rows(folder, la.CLICK_LANDING_STREAM_SQL)


def test_any_order_of_files_and_a_stop_between_them_give_the_same(spark, sf0001):
    folder, root = run_folder(spark, "landing"), run_folder(spark, "job")
    for turn in range(2):
        for name, key in (("adclick_log", "click_id"), ("page_views", "view_id")):
            rows = spark.read.parquet(f"{sf0001}/{name}.parquet")
            part = F.pmod(F.xxhash64(key), F.lit(3))
            land([rows.where(part == 2), rows.where(part >= 1)] if turn == 0 else [rows.where(part == 0)], f"{folder}/{name}.parquet")
        found = la.click_landing_stream(spark, folder, max_files_per_trigger=1, root=root)
    assert rows_of(found) == sql_rows(sf0001, la.CLICK_LANDING_STREAM_SQL)
    clicks = spark.read.parquet(f"{sf0001}/adclick_log.parquet").select("click_id").distinct().count()
    assert found.count() + la.LandingJob(spark, root=root).late_clicks().count() == clicks


def test_bounds_ties_and_a_replayed_batch(spark):
    start = dt.datetime(2024, 5, 1, 23, 50)
    at = lambda s: start + dt.timedelta(seconds=s)
    clicks = [(1, 7, 1, at(0), at(3600)), (2, 7, 1, at(0), at(3601)), (3, 7, 2, at(0), at(0)), (4, 7, None, at(0), at(0)), (5, 8, 1, at(1800.5), at(1801)),
              (6, 8, 3, at(0), at(0))]
    views = [(12, 1, at(1800)), (11, 1, at(1800)), (13, 2, at(1800.000001)), (14, None, at(0)), (15, 1, at(-1)), (16, 3, at(0)), (17, 3, at(-0.5))]
    click_type, view_type = f"struct<{la.CLICK}, arrived timestamp>", f"struct<{la.VIEW}>"
    batches = [spark.createDataFrame([(c, None) for c in clicks], f"click {click_type}, view {view_type}"),
               spark.createDataFrame([(None, v) for v in views], f"click {click_type}, view {view_type}")]
    for order in (0, 1, 1), (1, 0):
        job = la.LandingJob(spark)
        for batch_id, which in zip((0, 1, 1), order):
            job.process(batches[which], batch_id)
        assert {r.click_id: r.view_id for r in job.landings().collect()} == {1: 11, 3: None, 4: None, 5: None, 6: 16}
        assert [r.click_id for r in job.late_clicks().collect()] == [2]
