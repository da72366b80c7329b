"""Database tables over JDBC: reads, replay-safe appends and keyed upserts.

Spark's JDBC writer only appends or overwrites. Stream outputs that must be
safe to replay therefore (a) delete the rows of the batch being written
before appending them, or (b) write a staging table and merge it into the
target with one statement. The statements run on a connection opened by the
Spark driver; the JDBC driver of the database must be on the classpath.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def jdbc_scan(spark: SparkSession, url: str, table: str, properties: dict | None = None) -> DataFrame:
    return spark.read.jdbc(url, table, properties=properties or {})


def jdbc_execute(spark: SparkSession, url: str, statement: str, properties: dict | None = None) -> int:
    """Run one statement on the database and return the update count."""
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in (properties or {}).items():
        props.setProperty(k, str(v))
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        stmt = conn.createStatement()
        n = stmt.executeUpdate(statement)
        stmt.close()
        return n
    finally:
        conn.close()


def jdbc_append_batch(df: DataFrame, batch_id: int, url: str, table: str,
                      properties: dict | None = None, stamp: bool = True, batchsize: int = 1000) -> None:
    """Append a micro-batch's rows with its batch id (and insert time), replacing a replay's rows."""
    spark = df.sparkSession
    out = df.withColumn("batch_id", F.lit(int(batch_id)).cast("bigint"))
    if stamp:
        out = out.withColumn("inserted_at", F.current_timestamp())
    try:
        jdbc_execute(spark, url, f"DELETE FROM {table} WHERE batch_id = {int(batch_id)}", properties)
    except Exception as err:  # the table does not exist before the first batch
        if "exist" not in str(err).lower() and "not found" not in str(err).lower():
            raise
    out.write.option("batchsize", batchsize).jdbc(url, table, mode="append", properties=properties or {})


def jdbc_upsert(df: DataFrame, url: str, table: str, keys: Sequence[str],
                properties: dict | None = None, staging: str | None = None) -> None:
    """Update rows whose keys exist in ``table`` and insert the rest (SQL MERGE).

    Values must be absolute (totals, not increments) so that a replay writes
    the same values again.
    """
    spark = df.sparkSession
    staging = staging or f"{table}_staging"
    df.write.jdbc(url, staging, mode="overwrite", properties=properties or {})
    cols = df.columns
    on = " AND ".join(f"t.{k} = s.{k}" for k in keys)
    sets = ", ".join(f"{c} = s.{c}" for c in cols if c not in keys)
    ins = ", ".join(cols)
    vals = ", ".join(f"s.{c}" for c in cols)
    jdbc_execute(spark, url, f"MERGE INTO {table} t USING {staging} s ON {on} "
                             f"WHEN MATCHED THEN UPDATE SET {sets} "
                             f"WHEN NOT MATCHED THEN INSERT ({ins}) VALUES ({vals})", properties)
