"""Aggregation helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def group_size_profile(df: DataFrame, key: str) -> DataFrame:
    """Number of groups and the size of each: per-key counts combine per task first."""
    sizes = df.groupBy(key).agg(F.count("*").alias("size"))
    return sizes.withColumn("groups", sizes.agg(F.count("*")).scalar())
