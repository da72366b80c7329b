"""Readers and sinks on small files written by the tests."""

import dataclasses

from pyspark.sql import functions as F

from kestrel.sources import sinks, text


def _write(path, lines):
    path.write_text("\n".join(lines) + "\n", encoding="utf-8")
    return str(path)


def test_text_and_delimited(spark, tmp_path):
    # made-up people rows for the test, one with a bad age
    p = _write(tmp_path / "people.txt", ["1,ann,22", "2,bob,33", "3,cy,notanumber"])
    df = text.delimited_scan(spark, p, "id int, name string, age int", ",")
    assert [(r.id, r.age) for r in df.orderBy("id").collect()] == [(1, 22), (2, 33), (3, None)]
    assert text.text_scan(spark, p).count() == 3


def test_ratings_titles_vectors(spark, tmp_path):
    r = _write(tmp_path / "r.dat", ["1::10::4.5::978300760", "2::11::3::978300761"])
    got = text.read_ratings(spark, r).orderBy("user_id").collect()
    assert got[0].rating == 4.5 and got[1].rated_at == 978300761
    t = _write(tmp_path / "t.dat", ["10::Toy Story (1995)", "11::A::B (2000)"])
    assert {r.movie_id: r.title for r in text.read_titles(spark, t).collect()} == {
        10: "Toy Story (1995)", 11: "A::B (2000)"}
    v = _write(tmp_path / "v.txt", ["1|2.0,3.0", "0|1.5,2.5"])
    vec = text.read_vectors(spark, v, ",", "|").orderBy("label").collect()
    assert vec[0].features == [1.5, 2.5] and vec[1].label == 1.0


def test_records_and_inline(spark):
    @dataclasses.dataclass
    class Person:
        name: str
        age: int
    df = text.records_to_table(spark, [Person("ann", 22), Person("bob", 33)])
    assert df.columns == ["name", "age"]
    assert text.inline_table(spark, [(1,), (2,)], "x int", slices=2).rdd.getNumPartitions() == 2


def test_batch_tables_replace_on_replay(spark, tmp_path):
    path = str(tmp_path / "t")
    df = spark.range(3).withColumn("v", F.lit(1))
    sinks.write_batch(df, path, 0)
    sinks.write_batch(df, path, 1)
    sinks.write_batch(df.limit(1), path, 1)
    back = sinks.read_batches(spark, path)
    assert back.count() == 4
    latest = sinks.latest_per_key(back, ["id"]).collect()
    assert {r.id: r.batch_id for r in latest} == {0: 1, 1: 0, 2: 0}
    assert sinks.read_batches(spark, str(tmp_path / "missing")) is None


def test_text_sink(spark, tmp_path):
    path = str(tmp_path / "out")
    sinks.text_sink(spark.createDataFrame([("a", 1, None)], "x string, y int, z string"), path)
    assert [r.value for r in spark.read.text(path).collect()] == ["a\t1\t"]
