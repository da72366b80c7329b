"""Time windows for batch and streaming DataFrames.

``F.window`` aligns window starts on multiples of the slide; windows here
are specified by length and by the step their *ends* fall on, so the start
offset is ``(-length) mod step``. A row at time t is in every window with
``end - length <= t < end``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def tumbling(ts: str | Column, seconds: int) -> Column:
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.window(c, f"{seconds} seconds")


def sliding(ts: str | Column, length: int, step: int) -> Column:
    """Windows of ``length`` seconds whose ends fall on multiples of ``step``."""
    c = F.col(ts) if isinstance(ts, str) else ts
    if length == step:
        return tumbling(c, length)
    offset = (-length) % step
    return F.window(c, f"{length} seconds", f"{step} seconds", f"{offset} seconds")


def with_window(df: DataFrame, ts: str | Column, length: int, step: int | None = None) -> DataFrame:
    """Add ``window_start`` and ``window_end``; a row appears once per window holding it."""
    w = sliding(ts, length, step or length)
    return (df.withColumn("__w", w)
            .withColumn("window_start", F.col("__w.start"))
            .withColumn("window_end", F.col("__w.end"))
            .drop("__w"))


def bucket_seconds(length: int, step: int | None = None) -> int:
    """Width of the time buckets whose rows all belong to the same windows."""
    return math.gcd(int(length), int(step or length))


def bucket_index(ts: str | Column, seconds: int) -> Column:
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(c) / F.lit(seconds * 1_000_000)).cast("bigint")


def expand_buckets(pre: DataFrame, bucket: str, width: int, length: int,
                   step: int | None = None) -> DataFrame:
    """Give each pre-aggregated bucket row the windows that contain its bucket.

    Windows are ``length`` seconds long and end on multiples of ``step``; a
    bucket [b*width, (b+1)*width) lies in the windows whose end e satisfies
    (b+1)*width <= e <= b*width + length. Aggregating rows per bucket first
    and expanding the partial rows, instead of every raw row, keeps a
    sliding window from multiplying the input.
    """
    step = step or length
    b = F.col(bucket)
    lo = F.ceil(((b + 1) * width) / F.lit(step)).cast("bigint") * step
    hi = F.floor((b * width + length) / F.lit(step)).cast("bigint") * step
    ends = F.sequence(lo, hi, F.lit(step).cast("bigint"))
    return (pre.withColumn("__e", F.explode(ends))
            .withColumn("window_start", F.timestamp_seconds(F.col("__e") - length))
            .withColumn("window_end", F.timestamp_seconds(F.col("__e")))
            .drop("__e", bucket))
