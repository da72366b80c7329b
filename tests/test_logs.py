import pytest
from pyspark.sql import Row

from kestrel.plans import logs
from tests.conftest import rows_of, sql_rows

CASES = [
    ("traffic_rollup", logs.TRAFFIC_ROLLUP_SQL),
    ("search_log_report", logs.SEARCH_LOG_REPORT_SQL),
    ("access_log_rollup", logs.ACCESS_LOG_ROLLUP_SQL),
    ("prefixed_record_extract", logs.PREFIXED_RECORD_EXTRACT_SQL),
    ("count_matching_lines", logs.COUNT_MATCHING_LINES_SQL),
    ("word_count", logs.WORD_COUNT_SQL),
    ("message_words_not_searched", logs.MESSAGE_WORDS_NOT_SEARCHED_SQL),
    ("record_secondary_sort", logs.RECORD_SECONDARY_SORT_SQL),
    ("text_roundtrip_audit", logs.TEXT_ROUNDTRIP_AUDIT_SQL),
    ("log_line_validation", logs.LOG_LINE_VALIDATION_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, name, sql):
    path = request.getfixturevalue(folder)
    got = rows_of(getattr(logs, name)(spark, path))
    assert got == sql_rows(path, sql)


def test_traffic_order(spark, sf001):
    rows = logs.traffic_rollup(spark, sf001).collect()
    keys = [(-r.total, r.phone) for r in rows]
    assert keys == sorted(keys)


def test_word_count_empty_words(spark):
    # lines with double spaces, a leading space and a trailing space
    df = spark.createDataFrame([Row(line="wang lisi  bb"), Row(line=" wang  "), Row(line="   "),
                                Row(line="")])
    got = {r.word: r.n for r in logs.word_count_of(df).collect()}
    assert got == {"wang": 2, "lisi": 1, "bb": 1, "": 2}


def test_access_log_groups(spark):
    # made-up access log lines for the test
    lines = [
        '10.0.0.1 - "bob" [10/Oct/2020:13:55:36 +0000] "GET /a HTTP/1.1" 200 100 "-" "ua" extra',
        '10.0.0.1 - "bob" [10/Oct/2020:13:55:36 +0000] "GET /a HTTP/1.1" 200 - "-" "ua"',
        '10.0.0.2 - - [10/Oct/2020:13:55:36 +0000] "GET /b HTTP/1.1" 404 7 "-" "ua"',
        '10.0.0.3 - "-" [10/Oct/2020:13:55:36 +0000] "GET /c HTTP/1.1" 200 5 "r" "ua"',
        'not a log line 999',
    ]
    df = spark.createDataFrame([Row(line=x) for x in lines])
    got = {(r.ip, r.user, r.request): (r.n, r.bytes) for r in logs.access_log_rollup_of(df).collect()}
    assert got == {("10.0.0.1", '"bob"', "GET /a HTTP/1.1"): (2, 100), (None, None, None): (3, 12)}


def test_validation_flags(spark):
    # made-up lines of each feed for the test
    rows = [Row(line_id=1, feed="record", line="D,1,20230228,5"),
            Row(line_id=2, feed="record", line="D,1,20230230,5"),
            Row(line_id=3, feed="record", line="X,1,20230228,5"),
            Row(line_id=4, feed="search", line="00:00:01\tab\t[q]\t1 2\thttp://x"),
            Row(line_id=5, feed="search", line="00:00:01"),
            Row(line_id=6, feed="traffic", line="123\tp\tm\tip\th\tc\t1\t2\t3\t4\t200\t\t"),
            Row(line_id=7, feed="message", line=""),
            Row(line_id=8, feed="other", line="x")]
    df = spark.createDataFrame(rows)
    got = {r.line_id: r.ok for r in logs.validate_lines(df).collect()}
    assert got == {1: True, 2: False, 3: False, 4: True, 5: False, 6: True, 7: True, 8: False}
