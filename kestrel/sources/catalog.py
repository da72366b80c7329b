"""Catalog tables: saving results, reading by name, create-if-absent loads.

Tables are stored as Parquet under the job's run folder (on shared storage
on a cluster), so the catalog entry and its files outlive the session.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from kestrel.session import run_folder


def unique_name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:10]}"


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def save_as_table(spark: SparkSession, df: DataFrame, name: str | None = None,
                  path: str | None = None, order_by: Sequence[str] | None = None,
                  prefix: str = "result") -> DataFrame:
    """Save ``df`` as catalog table ``name``, replacing it, and read it back."""
    name = name or unique_name(prefix)
    path = path or run_folder(spark, name)
    df.write.mode("overwrite").format("parquet").option("path", path).saveAsTable(name)
    out = spark.table(name)
    return out.orderBy(*order_by) if order_by else out


def catalog_scan(spark: SparkSession, name: str, database: str | None = None) -> DataFrame:
    """Read a catalog table by name, optionally in another database."""
    return spark.table(f"{database}.{name}" if database else name)


def catalog_load(spark: SparkSession, rows: DataFrame, name: str,
                 location: str | None = None) -> DataFrame:
    """Create table ``name`` with ``rows``' schema if absent, append ``rows``, return it.

    The table is created only when no table of that name exists; each load
    appends, so loading twice doubles every row.
    """
    if not spark.catalog.tableExists(name):
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields)
        loc = f" LOCATION '{location or run_folder(spark, name)}'"
        spark.sql(f"CREATE TABLE IF NOT EXISTS {_quote(name)} ({cols}) USING parquet{loc}")
    target = spark.table(name)
    rows.select(*target.columns).write.insertInto(name)
    return spark.table(name)
