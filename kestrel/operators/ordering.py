"""Sorting helpers: global positions, secondary sorts, per-partition order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from kestrel.session import cut_lineage


def sort_global(df: DataFrame, cols: Sequence[str | Column], ascending: bool = True) -> DataFrame:
    """Total order on ``cols`` (range-partitioned sort)."""
    order = [F.col(c) if isinstance(c, str) else c for c in cols]
    return df.orderBy(*[o.asc() if ascending else o.desc() for o in order])


def sort_within_partitions(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Order rows inside each partition only, as SQL ``SORT BY`` does."""
    return df.sortWithinPartitions(*cols)


def with_global_position(df: DataFrame, order: Sequence[str | Column], pos_col: str = "pos") -> DataFrame:
    """Add the 1-based position of each row in a total order, without one-task windows.

    The rows are range-sorted across partitions; each row's index within its
    partition comes from ``monotonically_increasing_id`` (whose upper bits are
    the partition id). The per-partition row counts are a table of one row
    per partition, turned into offsets and broadcast back. The sorted rows
    are checkpointed so that counting and numbering read the same order.
    """
    sorted_df = df.orderBy(*order)
    tagged = (sorted_df
              .withColumn("__pid", F.spark_partition_id())
              .withColumn("__mid", F.monotonically_increasing_id()))
    tagged = cut_lineage(tagged)
    counts = tagged.groupBy("__pid").agg(F.count("*").alias("__n"), F.min("__mid").alias("__first"))
    w = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("__pid", "__first",
                            F.coalesce(F.sum("__n").over(w), F.lit(0)).alias("__off"))
    return (tagged.join(F.broadcast(offsets), "__pid")
            .withColumn(pos_col, (F.col("__off") + F.col("__mid") - F.col("__first") + 1).cast("bigint"))
            .drop("__pid", "__mid", "__first", "__off"))


def running_count(df: DataFrame, key: str, order: Sequence[str], out: str = "rc") -> DataFrame:
    """1-based running count of each row within its key, in ``order``.

    Rows are range-partitioned on (key, order), so a hot key is split over
    several tasks; inside a task its rows are contiguous. Each (key, task)
    segment is numbered locally and shifted by the sizes of the key's
    earlier segments (a small table of segment sizes), so no task holds a
    whole key.
    """
    ranged = (df.repartitionByRange(key, *order)
              .sortWithinPartitions(key, *order)
              .withColumn("__pid", F.spark_partition_id())
              .withColumn("__mid", F.monotonically_increasing_id()))
    ranged = cut_lineage(ranged)
    seg = ranged.groupBy(key, "__pid").agg(F.count("*").alias("__n"), F.min("__mid").alias("__first"))
    w = Window.partitionBy(key).orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    seg = seg.withColumn("__off", F.coalesce(F.sum("__n").over(w), F.lit(0)))
    return (ranked_join(ranged, seg, key)
            .withColumn(out, (F.col("__off") + F.col("__mid") - F.col("__first") + 1).cast("bigint"))
            .drop("__pid", "__mid", "__first", "__off", "__n"))


def ranked_join(rows: DataFrame, seg: DataFrame, key: str) -> DataFrame:
    """Join rows to their (key, task) segment; null keys match each other."""
    cond = rows[key].eqNullSafe(seg[key]) & (rows["__pid"] == seg["__pid"])
    return rows.join(seg, cond, "inner").drop(seg[key]).drop(seg["__pid"])
