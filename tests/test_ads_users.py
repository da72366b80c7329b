import datetime as dt
import os

import pytest
from pyspark.sql import Row

from kestrel.plans import ads, users
from tests.conftest import rows_of, sql_rows

CASES = [
    (ads.click_dedup, ads.CLICK_DEDUP_SQL),
    (ads.top_ads, ads.TOP_ADS_SQL),
    (ads.click_user_profile, ads.CLICK_USER_PROFILE_SQL),
    (ads.province_day_grid, ads.PROVINCE_DAY_GRID_SQL),
    (ads.blacklist_latest_reason, ads.BLACKLIST_LATEST_REASON_SQL),
    (ads.join_salted_members, ads.JOIN_SALTED_SQL),
    (ads.click_archive_write, ads.CLICK_ARCHIVE_WRITE_SQL),
    (ads.ad_blacklist_filter, ads.AD_BLACKLIST_FILTER_SQL),
    (ads.ad_burst_filter, ads.AD_BURST_FILTER_SQL),
    (ads.ad_user_daily_clicks, ads.AD_USER_DAILY_CLICKS_SQL),
    (ads.ad_blacklist_update, ads.AD_BLACKLIST_UPDATE_SQL),
    (ads.ad_region_totals, ads.AD_REGION_TOTALS_SQL),
    (ads.ad_click_stream_daily, ads.AD_CLICK_STREAM_SQL),
    (users.all_active_users, users.ALL_ACTIVE_USERS_SQL),
    (users.users_in_both, users.USERS_IN_BOTH_SQL),
    (users.page_views_with_members, users.PAGE_VIEWS_WITH_MEMBERS_SQL),
    (users.member_view_report, users.MEMBER_VIEW_REPORT_SQL),
    (users.user_activity_cogroup, users.USER_ACTIVITY_COGROUP_SQL),
    (users.forum_page_uv_daily, users.FORUM_PAGE_UV_DAILY_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, fn, sql):
    path = request.getfixturevalue(folder)
    assert rows_of(fn(spark, path)) == sql_rows(path, sql)


def test_regional_totals_of_stream_job(spark, sf001):
    got = rows_of(ads.ad_click_stream_batch(spark, sf001)["regional"])
    assert got == sql_rows(sf001, ads.AD_CLICK_STREAM_REGIONAL_SQL)


def _click(cid, sec, user=7, ad=1, ip="1.1.1.1"):
    t = dt.datetime(2026, 5, 4, 0, 0, 0) + dt.timedelta(seconds=sec)
    return Row(click_id=cid, ts=t, arrived=t, day="2026-05-04", ip=ip, user_id=user, ad_id=ad,
               province="P", city="C")


def test_ban_applies_from_next_batch(spark):
    # 51 distinct clicks in batch 0 ban user 7; the clicks of batch 1 no longer count
    rows = [_click(i, 1, ip=f"10.0.0.{i}") for i in range(51)]
    rows += [_click(100 + i, 12, ip=f"10.0.1.{i}") for i in range(5)]
    rows += [_click(200, 12, user=8)]
    clicks = spark.createDataFrame(rows)
    empty = spark.createDataFrame([], "user_id bigint, listed_at timestamp, reason string")
    out = ads.ban_feedback(clicks, empty, threshold=50)
    daily = {(r.user_id, r.ad_id): r.n for r in out["daily_delta"].collect()}
    assert daily == {(7, 1): 51, (8, 1): 1}
    assert {r.user_id: r.ban_batch for r in out["bans"].collect()} == {7: rows[0].arrived.timestamp() // 10}


def test_exactly_threshold_does_not_ban(spark):
    rows = [_click(i, 1, ip=f"10.0.0.{i}") for i in range(50)]
    clicks = spark.createDataFrame(rows)
    empty = spark.createDataFrame([], "user_id bigint, listed_at timestamp, reason string")
    assert ads.ban_feedback(clicks, empty, threshold=50)["bans"].count() == 0


def test_burst_drops_every_copy(spark):
    rows = [_click(1, 1), _click(2, 2), _click(3, 15), _click(4, 3, ip=None), _click(5, 4, ip=None)]
    got = sorted(r.click_id for r in ads.drop_bursts(spark.createDataFrame(rows)).collect())
    assert got == [3]


def test_archive_twice_same_rows(spark, sf001, tmp_path):
    out = str(tmp_path / "archive")
    first = ads.click_archive_write(spark, sf001, out).count()
    again = ads.click_archive_write(spark, sf001, out)
    assert again.count() == first
    assert dict(again.dtypes)["day"] == "string"
    days = [d for d in os.listdir(out) if d.startswith("day=")]
    assert len(days) == again.select("day").distinct().count()


def test_white_space_of_any_kind_is_removed(spark):
    from kestrel.functions.text import strip_spaces
    rows = spark.createDataFrame([("\t Oslo \u00a0\n",), (None,), ("a b",)], "v string")
    assert [r[0] for r in rows.select(strip_spaces("v")).collect()] == ["Oslo", None, "a b"]


def test_bans_are_listed_once(spark, sf001, tmp_path):
    out = str(tmp_path / "bans")
    first = ads.ad_blacklist_update(spark, sf001, threshold=3, out=out).count()
    assert first > 0
    assert ads.ad_blacklist_update(spark, sf001, threshold=3, out=out).count() == 0
    assert spark.read.parquet(out).count() == first
