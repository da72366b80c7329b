"""Text sources: lines, delimited records, LIBSVM points and dense vectors."""

from __future__ import annotations

import dataclasses
import re

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def text_scan(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of a file or folder, column ``value``."""
    return spark.read.text(path)


def delimited_scan(spark: SparkSession, path: str, schema: StructType | str, sep: str = ",") -> DataFrame:
    """Lines split on a literal separator with a declared schema; no quoting.

    Fields that do not fit their type become null instead of failing.
    """
    return (spark.read.schema(schema).option("sep", sep).option("quote", "")
            .option("mode", "PERMISSIVE").csv(path))


def write_libsvm(df: DataFrame, path: str, label: str = "label", features: str = "features") -> None:
    """Write labelled dense points as LIBSVM text: 'label i:v ...', indices from 1.

    Zero entries are left out; values use the shortest text that reads back
    to the same double.
    """
    entries = F.filter(
        F.transform(F.col(features), lambda v, i: F.when(v != 0, F.concat(
            (i + 1).cast("string"), F.lit(":"), v.cast("string")))),
        lambda e: e.isNotNull())
    lab = F.col(label).cast("bigint").cast("string")
    line = F.when(F.size(entries) > 0, F.concat_ws(" ", lab, F.array_join(entries, " "))).otherwise(lab)
    df.select(line.alias("value")).write.mode("overwrite").text(path)


def read_libsvm(spark: SparkSession, path: str, num_features: int) -> DataFrame:
    """Read LIBSVM text into ``label double`` and a dense ``features array<double>``."""
    raw = spark.read.format("libsvm").option("numFeatures", num_features).load(path)
    return raw.select(F.col("label"), vector_to_array("features").alias("features"))


def read_vectors(spark: SparkSession, path: str, sep: str = " ", label_sep: str | None = None) -> DataFrame:
    """Dense vectors, one per line; with ``label_sep`` a leading label comes first.

    Returns ``features array<double>`` and, with a label, ``label double``.
    """
    lines = spark.read.text(path).where(F.trim("value") != "")
    if label_sep is not None:
        parts = F.split("value", re.escape(label_sep), 2)
        lines = lines.select(F.trim(parts[0]).try_cast("double").alias("label"),
                             F.trim(parts[1]).alias("value"))
    vec = F.transform(F.split(F.trim("value"), re.escape(sep) + "+"), lambda s: s.try_cast("double"))
    return lines.withColumn("features", vec).drop("value")


def read_ratings(spark: SparkSession, path: str, sep: str = "::") -> DataFrame:
    """Ratings 'user::item::rating::timestamp' with typed columns."""
    schema = "user_id bigint, movie_id bigint, rating double, rated_at bigint"
    return delimited_scan(spark, path, schema, sep)


def read_titles(spark: SparkSession, path: str, sep: str = "::") -> DataFrame:
    """Film titles 'item::title'; the title keeps any later separators."""
    parts = F.split(F.col("value"), re.escape(sep), 2)
    return spark.read.text(path).select(parts[0].try_cast("bigint").alias("movie_id"),
                                        parts[1].alias("title"))


def inline_table(spark: SparkSession, rows, schema: StructType | str, slices: int | None = None) -> DataFrame:
    """Distribute a small local list of rows, optionally over ``slices`` partitions."""
    df = spark.createDataFrame(list(rows), schema)
    return df.repartition(slices) if slices else df


def records_to_table(spark: SparkSession, records) -> DataFrame:
    """A table from dataclass instances or named tuples; columns keep the declared order."""
    rows = []
    for rec in records:
        if dataclasses.is_dataclass(rec):
            rows.append(Row(**dataclasses.asdict(rec)))
        elif hasattr(rec, "_asdict"):
            rows.append(Row(**rec._asdict()))
        else:
            rows.append(rec)
    return spark.createDataFrame(rows)
