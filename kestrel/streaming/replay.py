"""Cutting a table into consecutive time ranges, to replay history through a stream job."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def time_pieces(df: DataFrame, time_col: str, pieces: int = 4, align_seconds: int = 10,
                drop: Sequence[str] = ()) -> list[DataFrame]:
    """Split ``df`` into ``pieces`` consecutive time ranges on aligned bounds."""
    unit = align_seconds * 1_000_000
    b = F.floor(F.unix_micros(time_col) / F.lit(unit)).cast("bigint")
    lo, hi = df.agg(F.min(b), F.max(b)).first()
    step = max(1, -(-(hi - lo + 1) // pieces))
    bounds = [lo + i * step for i in range(pieces)] + [hi + 1]
    # Compared as plain times, so that a piece's scan can skip the other pieces.
    times = [F.timestamp_micros(F.lit(bound * unit)) for bound in bounds]
    return [df.where((F.col(time_col) >= times[i]) & (F.col(time_col) < times[i + 1])).drop(*drop) for i in range(pieces)]

