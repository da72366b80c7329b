"""Edge cases of the metrics on small rows built here, and operator properties."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kestrel.operators import relational as rel
from kestrel.operators.ordering import running_count
from kestrel.streaming import metrics as M

T0 = dt.datetime(2026, 5, 11, 0, 0, 0)


def _views(spark, rows):
    return spark.createDataFrame(
        [(i, T0 + dt.timedelta(seconds=s), url, status, zip_, user) for i, (s, url, status, zip_, user)
         in enumerate(rows)],
        "view_id bigint, ts timestamp, url string, status int, zip int, user_id bigint")


def test_sliding_windows_end_on_step_multiples(spark):
    # one view at t = 3.5 s: 15-second windows ending every 2 s hold it for ends 4, 6, ..., 18
    v = _views(spark, [(3.5, "/a", 200, 1, 7)])
    got = M.active_users_finish(M.active_users_partial(v, 15, 2)).collect()
    ends = sorted(int((r.window_end - T0).total_seconds()) for r in got)
    assert ends == list(range(4, 19, 2))
    assert all((r.window_end - r.window_start).total_seconds() == 15 for r in got)


def test_error_rate_exactly_threshold_is_not_alert(spark):
    rows = [(0.5, "/a", 404 if i == 0 else 200, 9, 1) for i in range(20)]
    rows += [(0.5, "/a", 500 if i < 2 else 200, None, 1) for i in range(20)]
    v = _views(spark, rows)
    got = {r.zip: r for r in M.error_rate_finish(M.error_rate_partial(v, 30, 2), 0.05).collect()
           if r.window_end == T0 + dt.timedelta(seconds=2)}
    assert got[9].rate == 0.05 and got[9].alert is False
    assert got[None].rate == 0.1 and got[None].alert is True


def _forum(spark, rows):
    return spark.createDataFrame(
        [(i, "2026-05-11", int((T0 + dt.timedelta(seconds=s)).timestamp() * 1000), user, page, "c", action)
         for i, (s, user, page, action) in enumerate(rows)],
        "msg_offset bigint, day string, ts_ms bigint, user_id bigint, page_id bigint, channel string, action string")


def test_forum_anonymous_users_are_one_user(spark):
    # two anonymous views: one user (-1) with two views, so no bounce; user 5 views once
    log = _forum(spark, [(1, None, 1, "View"), (2, None, 2, "View"), (3, 5, 1, "View"),
                         (4, 6, 1, "Register"), (6, 5, 1, "view")])
    summary = M.forum_summary_finish(M.forum_user_partial(log)).orderBy("window_start").collect()
    first = summary[0]
    assert (first.events, first.views, first.registrations, first.viewers, first.bounces) == (4, 3, 1, 2, 1)
    assert summary[1].views == 0 and summary[1].events == 1
    bounces = M.forum_bounces_finish(M.forum_user_partial(log)).collect()
    assert [(r.bounces) for r in bounces] == [1]
    uv = {r.page_id: r.uv for r in M.forum_page_uv_finish(M.forum_page_uv_partial(log)).collect()}
    assert uv == {1: 2, 2: 1}


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["p", "q", "r", None]), st.integers(0, 2)), max_size=25),
       st.lists(st.tuples(st.sampled_from(["p", "q", None]), st.integers(0, 2)), max_size=8))
def test_subtract_keep_duplicates_matches_python(spark, left, right):
    a = spark.createDataFrame(left, "k string, v int")
    b = spark.createDataFrame(right, "k string, v int")
    want = sorted((r for r in left if r not in set(right)), key=repr)
    got = sorted((tuple(r) for r in rel.subtract_keep_duplicates(a, b).collect()), key=repr)
    assert got == want


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["hot", "a", "b"]), st.integers(0, 50)), min_size=1, max_size=60))
def test_running_count_matches_python(spark, rows):
    rows = [(k, t, i) for i, (k, t) in enumerate(rows)]
    df = spark.createDataFrame(rows, "k string, t int, id int").repartition(3)
    got = {r.id: r.rc for r in running_count(df, "k", ["t", "id"], "rc").collect()}
    want = {}
    for k in {r[0] for r in rows}:
        for n, r in enumerate(sorted((r for r in rows if r[0] == k), key=lambda r: (r[1], r[2])), 1):
            want[r[2]] = n
    assert got == want


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.sampled_from([1, 2, 3, None]), st.integers(0, 9)), max_size=40))
def test_salted_join_equals_plain_join(spark, rows):
    left = spark.createDataFrame(rows, "k int, v int")
    right = spark.createDataFrame([(1, "x"), (1, "y"), (3, "z"), (None, "n")], "k int, name string")
    hot = spark.createDataFrame([(1, 4)], "k int, salts int")
    plain = sorted(map(tuple, left.join(right, "k").select("k", "v", "name").collect()))
    salted = rel.join_salted(left, right, "k", hot).select("k", "v", "name")
    assert sorted(map(tuple, salted.collect())) == plain


def test_results_do_not_depend_on_partitioning(spark, sf001):
    from kestrel.plans import ads
    from tests.conftest import rows_of
    base = rows_of(ads.ad_user_daily_clicks(spark, sf001))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        assert rows_of(ads.ad_user_daily_clicks(spark, sf001)) == base
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
