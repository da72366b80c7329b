"""Relational operators on small rows built here."""

from kestrel.operators import relational as rel
from kestrel.operators.ordering import running_count, with_global_position


def _kv(spark, rows, v="value string"):
    return spark.createDataFrame(rows, f"key int, {v}")


def test_joins_with_repeated_keys(spark):
    a = _kv(spark, [(1, "a"), (2, "b"), (3, "c"), (3, "d"), (4, "e"), (None, "n")])
    b = _kv(spark, [(3, "x"), (3, "y"), (5, "z"), (None, "m"), (1, "w")], "other string")
    assert rel.join_on(a, b, "key").count() == 5
    assert rel.join_on(a, b, "key", null_safe=True).count() == 6
    assert rel.join_on(a, b, "key", "left").count() == 8
    assert rel.join_on(a, b, "key", "right").count() == 7
    assert sorted(r.key for r in rel.join_on(a, b, "key", "left_anti").collect() if r.key) == [2, 4]


def test_subtract_keeps_duplicates(spark):
    a = spark.createDataFrame([("p",), ("p",), ("q",), ("q",), ("r",)], "v string")
    b = spark.createDataFrame([("p",)], "v string")
    assert sorted(r.v for r in rel.subtract_keep_duplicates(a, b).collect()) == ["q", "q", "r"]


def test_set_operations(spark):
    a = spark.createDataFrame([(10,), (12,), (12,), (None,)], "v int")
    b = spark.createDataFrame([(12,), (31,), (None,)], "v int")
    assert sorted(r.v or 0 for r in rel.union_distinct(a, b).collect()) == [0, 10, 12, 31]
    assert sorted(r.v or 0 for r in rel.intersect(a, b).collect()) == [0, 12]
    assert rel.union_all(a, b).count() == 7


def test_cogroup_keeps_empty_sides_and_nulls(spark):
    towns = _kv(spark, [(21, "oslo"), (22, "bergen")])
    stock = spark.createDataFrame([(22, 8), (22, 3), (23, None)], "key int, units int")
    got = {r.key: (r.towns, r.units) for r in rel.cogroup([(towns, "value", "towns"), (stock, "units", "units")], "key").collect()}
    assert got == {21: (["oslo"], []), 22: (["bergen"], [3, 8]), 23: ([], [None])}


def test_salted_join_equals_plain_join(spark):
    # one hot key holding most rows
    left = spark.createDataFrame([(7 if i % 3 else i, i) for i in range(300)], "k int, v int")
    right = spark.createDataFrame([(7, "hot"), (3, "x"), (9, "y")], "k int, name string")
    plain = sorted(map(tuple, left.join(right, "k").collect()))
    hot = spark.createDataFrame([(7, 8), (9, 1)], "k int, salts int")
    assert sorted(map(tuple, rel.join_salted(left, right, "k", hot).select("k", "v", "name").collect())) == plain


def test_top_n_values_padded(spark):
    df = spark.createDataFrame([("x", n) for n in (3, 17, 4, 11, 8)] + [("y", 2), ("z", None)], "k string, s int")
    got = {r.k: r.top for r in rel.top_n_values(df, "k", "s", 3).collect()}
    assert got == {"x": [17, 11, 8], "y": [2, None, None], "z": [None] * 3}


def test_global_position_and_running_count(spark):
    df = spark.createDataFrame([(i % 3, i) for i in range(50)], "k int, t int").repartition(5)
    pos = {r.t: r.pos for r in with_global_position(df, ["t"], "pos").collect()}
    assert pos == {t: t + 1 for t in range(50)}
    rc = {r.t: r.rc for r in running_count(df, "k", ["t"], "rc").collect()}
    assert rc == {t: t // 3 + 1 for t in range(50)}
