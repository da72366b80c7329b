"""Intermediate tables of the text jobs, written to the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from kestrel.session import run_folder


def with_plain_names(df: DataFrame, *kept: str) -> DataFrame:
    """``df`` with all columns but the ``kept`` ones renamed by position, so that none clashes with a job's own."""
    return df.toDF(*[name if name in kept else f"other_{k}" for k, name in enumerate(df.columns)])


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared work folder and read it back.

    The result is computed once however often it is used, its later readers
    get true sizes, and a lost executor costs no recomputation.
    """
    path = f"{run_folder(df.sparkSession, name)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
