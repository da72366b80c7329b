"""Visits, what ad clicks led to, and how the fraud filters treated them, against exact SQL."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from kestrel.plans import attribution as at
from kestrel.session import run_folder
from kestrel.streaming import visits as vi
from tests.conftest import land, rows_of, sql_rows

START = dt.datetime(2024, 5, 1, 23, 0)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("run, sql", [(vi.visit_sessions, vi.VISIT_SESSIONS_SQL), (vi.visitors_online, vi.VISITORS_ONLINE_SQL),
                                      (at.ad_visit_attribution, at.AD_VISIT_ATTRIBUTION_SQL),
                                      (at.ad_click_audit, at.AD_CLICK_AUDIT_SQL)])
def test_equals_sql(spark, request, folder, run, sql):
    folder = request.getfixturevalue(folder)
    assert rows_of(run(spark, folder)) == sql_rows(folder, sql)


def landed(spark, name, pieces, schema):
    """A data folder whose table arrives file by file."""
    folder = run_folder(spark, "landing")
    land([spark.createDataFrame(p, schema) for p in pieces], f"{folder}/{name}.parquet")
    return folder


def test_late_views_join_visits_and_copies_count_once(spark):
    at_minute = lambda k: START + dt.timedelta(minutes=k)
    view = lambda k, minute, url="a", user=1: (k, at_minute(minute), url, 200, 1, user)
    pieces = [[view(1, 0), view(2, 60, "b"), view(3, 200)], [view(2, 60, "b"), view(4, 90.00001)], [view(5, 30, "a"), view(1, 0), view(6, 5, user=None)],
              [view(7, 0, user=2)]]
    folder = landed(spark, "page_views", pieces, "view_id long, ts timestamp, url string, status int, zip int, user_id long")
    job = vi.VisitJob(spark)
    job.run(folder, max_files_per_trigger=1)
    row = lambda user, start, end, *rest: (user, at_minute(start), at_minute(end), *rest)
    assert rows_of(job.visits()) == sorted([row(1, 0, 60, 3, 2, "a", "b", False), row(1, 90.00001, 90.00001, 1, 1, "a", "a", True),
                                            row(1, 200, 200, 1, 1, "a", "a", True), row(2, 0, 0, 1, 1, "a", "a", True)], key=repr)


def test_any_order_of_views_gives_the_same_visits(spark, sf0001):
    views = spark.read.parquet(f"{sf0001}/page_views.parquet")
    folder = run_folder(spark, "landing")
    land([views.where(F.pmod(F.xxhash64("view_id"), F.lit(4)) >= k) for k in (3, 2, 0)], f"{folder}/page_views.parquet")
    assert rows_of(vi.visit_sessions(spark, folder, max_files_per_trigger=1)) == sql_rows(sf0001, vi.VISIT_SESSIONS_SQL)


def test_a_replayed_batch_changes_nothing(spark, sf0001):
    job = vi.VisitJob(spark)
    views = spark.read.parquet(f"{sf0001}/page_views.parquet")
    for batch_id in (0, 1, 1, 0):
        job.process(views.where(F.col("view_id") % 2 <= batch_id), batch_id)
    assert rows_of(job.visits()) == sql_rows(sf0001, vi.VISIT_SESSIONS_SQL)


def test_last_click_of_a_busy_user(spark):
    at_second = lambda s: START + dt.timedelta(seconds=s)
    clicks = [(1, at_second(s), s * 10 + k, k) for s in range(0, 300, 7) for k in range(3)]
    views = [(1, at_second(s), s) for s in (*range(0, 400, 5), 100_000)] + [(1, at_second(-1), -1), (2, at_second(9), 9), (None, at_second(9), 10)]
    found = at.last_click_before(spark.createDataFrame(views, "user_id long, ts timestamp, view_id long"),
                                 spark.createDataFrame(clicks, "user_id long, ts timestamp, click_id long, ad_id long"))
    latest = lambda s: max((c[2] for c in clicks if c[1] <= at_second(s)), default=None)
    assert {r.view_id: r.click and r.click.click_id for r in found.collect()} == {s: latest(s) for u, _, s in views if u == 1} | {9: None}
