"""The sales cube, the reach of ads, returning users and suggested tags, against SQL and counting by hand."""

from collections import defaultdict
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest

from kestrel.plans import cube, reach, tags
from kestrel.session import run_folder
from tests.conftest import duck, rows_of, sql_rows


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("run, sql", [(cube.sales_cube, cube.SALES_CUBE_SQL), (reach.user_retention, reach.USER_RETENTION_SQL),
                                      (tags.post_tag_suggest, tags.POST_TAG_SUGGEST_SQL)])
def test_equals_sql(spark, request, folder, run, sql):
    folder = request.getfixturevalue(folder)
    found = rows_of(run(spark, folder))
    assert found and found == sql_rows(folder, sql)


def reach_by_hand(folder, span):
    users = defaultdict(set)
    clicks = pq.read_table(f"{folder}/adclick_log.parquet", columns=["ad_id", "user_id", "day"]).to_pylist()
    clicks = [c for c in clicks if c["user_id"] is not None]
    last = max(c["day"] for c in clicks)
    for c in clicks:
        for k in range(span):
            day = str(date.fromisoformat(c["day"]) + timedelta(days=k))
            if day <= last:
                users[c["ad_id"], day].add(c["user_id"])
    return {key: len(found) for key, found in users.items()}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_reach_is_close_to_exact_counts(spark, request, folder):
    folder = request.getfixturevalue(folder)
    exact = reach_by_hand(folder, 7)
    found = {(r.ad_id, r.day): r.reach for r in reach.ad_rolling_reach(spark, folder).collect()}
    assert found.keys() == exact.keys()
    assert all(abs(found[k] - n) <= max(1, 0.1 * n) for k, n in exact.items())
    assert sum(abs(found[k] - n) / n for k, n in exact.items()) <= 0.03 * len(exact)
    errors = reach.ad_reach_error(spark, folder).collect()
    assert sum(r.ads for r in errors) == len(exact) and all(r.mean_error <= 0.03 for r in errors)


def test_late_clicks_merge_into_their_day(spark):
    path = run_folder(spark, "reach_test")
    clicks = [(1, u, "2024-05-01") for u in range(50)], [(1, u, "2024-05-01") for u in range(40, 60)] + [(1, 1, "2024-05-03"), (2, None, "2024-05-03")]
    for batch_id in (0, 1, 1):
        reach.add_daily_summaries(spark.createDataFrame(clicks[batch_id], "ad_id long, user_id long, day string"), path, batch_id)
    summaries = spark.read.schema(reach.SUMMARY_SCHEMA).parquet(path)
    days = ["2024-05-01", "2024-05-02", "2024-05-03"]
    assert rows_of(reach.reach_on(summaries, days, 2)) == [(1, days[0], 60), (1, days[1], 60), (1, days[2], 1)]


# Posts made up for the test.
POSTS = {
    "ties": ["a #x", "a #y", "a", "", "new words"],
    "a frequent tag without the post's words": ["#big"] * 6 + ["#big u", "a b c #rare", "a", "a a b", "u"],
    "examples without words": ["#y", "#x", "a", ""],
    "no examples": ["a", ""],
    "spaces": ["  a  #x ", "b #x #z #x", " b ", "\t"],
}


@pytest.mark.parametrize("case", POSTS)
def test_tags_of_odd_posts(spark, tmp_path, case):
    posts = [(k, "message", line) for k, line in enumerate(POSTS[case])] + [(99, "search", "a #q")]
    spark.createDataFrame(posts, "line_id long, feed string, line string").coalesce(1).write.parquet(f"{tmp_path}/log_lines")
    con = duck(str(tmp_path))
    con.execute(f"CREATE VIEW log_lines AS SELECT * FROM read_parquet('{tmp_path}/log_lines/*.parquet')")
    expected = [] if case == "no examples" else con.execute(tags.POST_TAG_SUGGEST_SQL).fetchall() if case != "examples without words" else [
        (2, "#x", -0.693147181), (3, "#x", -0.693147181)]
    found = tags.suggest_tags(spark.read.parquet(f"{tmp_path}/log_lines").where("feed = 'message'"))
    assert rows_of(found) == sorted([(k, tag, round(score, 6)) for k, tag, score in expected], key=repr)
