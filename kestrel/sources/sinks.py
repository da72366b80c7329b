"""Batch sinks: text lines, Parquet, JSON lines, and keyed changelog tables.

A changelog table is how the stream jobs keep an external keyed table that
is safe to replay: every write lands in its own ``batch_id`` partition
(overwritten when the batch is replayed), and readers take the newest row
per key. Appends to a batch table work the same way without the per-key
merge.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.sources.fs import exists


def text_sink(df: DataFrame, path: str, cols: Sequence[str] | None = None,
              sep: str = "\t", mode: str = "overwrite") -> None:
    """Write one line per row, the columns joined by ``sep``; nulls become empty."""
    cols = list(cols or df.columns)
    line = F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])
    df.select(line.alias("value")).write.mode(mode).text(path)


def lines_sink(df: DataFrame, path: str, col: str = "line", mode: str = "overwrite") -> None:
    """Write a string column unchanged, one line per row."""
    df.select(F.col(col).alias("value")).write.mode(mode).text(path)


def parquet_sink(df: DataFrame, path: str, mode: str = "errorifexists",
                 partition_by: Sequence[str] | None = None) -> None:
    """Write Parquet; by default fail if the folder exists."""
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def json_sink(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write JSON lines."""
    df.write.mode(mode).json(path)


# --- replay-safe tables keyed by batch -------------------------------------

def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: Sequence[str] = ()) -> None:
    """Write ``df`` as the rows of ``batch_id``, replacing all of that batch's earlier rows.

    The batch's folder is replaced as a whole, so a replay that gives fewer
    rows, or none, leaves nothing of the first attempt; other batches are
    untouched. ``partition_by`` columns (a day, the day of window ends) let
    readers prune to the part of the table they need. Rows are gathered by
    them before writing, and large values are split over several tasks.
    """
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    (df.write.mode("overwrite").option("partitionOverwriteMode", "static")
        .partitionBy(*partition_by).parquet(f"{path}/batch_id={int(batch_id)}"))


def read_batches(spark: SparkSession, path: str, schema=None,
                 before: int | None = None) -> DataFrame | None:
    """All batches written so far (optionally only those before ``before``).

    Pass ``schema`` (including the partition columns) when a partition
    column holds text that partition discovery would read as another type.
    Returns None when nothing has been written yet.
    """
    if not exists(spark, path):
        return None
    try:
        df = spark.read.schema(schema).parquet(path) if schema is not None else spark.read.parquet(path)
    except Exception as err:  # a folder with no data files yet
        if "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise
    if before is not None:
        df = df.where(F.col("batch_id") < F.lit(int(before)))
    return df


def read_batch_range(spark: SparkSession, path: str, first: int, before: int, schema=None) -> DataFrame | None:
    """The batches from ``first`` to before ``before``; no other batch's folder is opened."""
    return _read_folders(spark, path, [f"batch_id={k}" for k in range(max(first, 0), before)], schema)


def write_by_day(df: DataFrame, path: str, batch_id: int, day: str) -> None:
    """Write ``df`` as the rows of ``batch_id``, below a folder for each value of its column ``day``.

    Readers then find a few days however many batches there have been. A replay
    must give rows for the same days, whose earlier rows it replaces.
    """
    (df.withColumn("batch_id", F.lit(int(batch_id))).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(day, "batch_id").parquet(path))


def read_days(spark: SparkSession, path: str, day: str, days: Sequence, schema=None) -> DataFrame | None:
    """The rows of all batches for some ``days``; no other day's folder is opened."""
    return _read_folders(spark, path, [f"{day}={value}" for value in days], schema)


def _read_folders(spark: SparkSession, path: str, names: Sequence[str], schema) -> DataFrame | None:
    folders = [f for name in names if exists(spark, f := f"{path}/{name}")]
    if not folders:
        return None
    reader = spark.read.option("basePath", path)
    try:
        return (reader if schema is None else reader.schema(schema)).parquet(*folders)
    except AnalysisException as err:  # folders with no data files
        if err.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            return None
        raise


def latest_per_key(changes: DataFrame, keys: Sequence[str], order: str = "batch_id") -> DataFrame:
    """The newest row of each key in a changelog (merge on read).

    ``max_by`` aggregates partially before the shuffle, so a key touched by
    many batches costs one row per task, not one row per batch.
    """
    others = [c for c in changes.columns if c not in keys]
    values = [c for c in others if c != order]
    if len(values) == 1 and order in others:  # plain columns are aggregated by hash, structs only after a sort
        return (changes.groupBy(*keys).agg(F.max_by(values[0], order).alias(values[0]), F.max(order).alias(order))
                .select(*keys, *others))
    agg = changes.groupBy(*keys).agg(F.max_by(F.struct(*others), F.col(order)).alias("__v"))
    return agg.select(*keys, "__v.*")
