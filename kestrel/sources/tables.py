"""Reading the business tables.

Each table is one Parquet dataset named ``<name>.parquet`` in a data folder.
Reads are lazy; Catalyst prunes the columns and pushes filters into the scan,
so callers select only what they need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kestrel.sources.fs import is_file

def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` with its stored schema."""
    return spark.read.parquet(table_path(folder, name))


def read_stream_table(spark: SparkSession, folder: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` as a stream of the files landing in its folder.

    A table stored as a folder of files is streamed file by file; a single
    file is picked up from the data folder by name.
    """
    path = table_path(folder, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_file(spark, path):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)
    return reader.parquet(path)

