"""Running stream jobs over landed files with replay-safe outputs.

A job reads a table as a stream (one micro-batch per group of new files)
and hands every micro-batch to a function together with its batch id. The
function writes what the batch contributes into tables partitioned by
``batch_id``; a replayed batch overwrites its own partition, so outputs are
exactly-once even though ``foreachBatch`` is at-least-once. The checkpoint
folder holds the source offsets, so a stopped job resumes where it left off.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kestrel.session import run_folder
from kestrel.sources.fs import exists
from kestrel.sources.sinks import latest_per_key, read_batch_range, read_batches, read_days, write_batch, write_by_day
from kestrel.sources.tables import read_stream_table


class StreamJob:
    """Folders of one stream job: its checkpoint and its output tables."""

    def __init__(self, spark: SparkSession, name: str, root: str | None = None):
        self.spark = spark
        self.root = root or run_folder(spark, name)
        self.checkpoint = f"{self.root}/checkpoint"

    def table(self, name: str) -> str:
        return f"{self.root}/{name}"

    def write(self, df: DataFrame, name: str, batch_id: int, partition_by=()) -> None:
        write_batch(df, self.table(name), batch_id, partition_by)

    def read(self, name: str, before: int | None = None, schema=None) -> DataFrame | None:
        return read_batches(self.spark, self.table(name), schema=schema, before=before)

    def read_batch(self, name: str, batch_id: int, schema=None) -> DataFrame | None:
        """The rows of one batch only."""
        return read_batch_range(self.spark, self.table(name), batch_id, batch_id + 1, schema)

    def write_by_day(self, df: DataFrame, name: str, batch_id: int, day: str) -> None:
        write_by_day(df, self.table(name), batch_id, day)

    def read_days(self, name: str, day: str, days, schema=None) -> DataFrame | None:
        return read_days(self.spark, self.table(name), day, days, schema)

    # keyed state with periodic snapshots ---------------------------------
    def _newest_snapshot(self, name: str, before: int) -> int:
        """The batch of the newest snapshot taken before batch ``before``, or -1."""
        folder = self.table(f"{name}_snapshots")
        return next((k for k in range(before - 1, -1, -1) if exists(self.spark, f"{folder}/upto={k}/_SUCCESS")), -1)

    def state(self, name: str, keys: list[str], before: int, schema=None,
              where=None) -> DataFrame | None:
        """Current value per key from changelog ``name``, as of the start of batch ``before``.

        Opens the newest snapshot taken before that batch plus only the
        changelog batches after it, so the cost does not grow with the
        stream's age. ``where`` (a column condition) narrows both.
        """
        upto = self._newest_snapshot(name, before)
        changes = read_batch_range(self.spark, self.table(name), upto + 1, before, schema)
        if upto >= 0:
            snap = self.spark.read.parquet(f"{self.table(name + '_snapshots')}/upto={upto}")
            changes = snap if changes is None else snap.unionByName(changes, allowMissingColumns=True)
        if changes is None:
            return None
        if where is not None:
            changes = changes.where(where)
        return latest_per_key(changes, keys)

    def maybe_snapshot(self, name: str, keys: list[str], batch_id: int, every: int,
                       schema=None) -> None:
        """After every ``every``-th batch, write the current values as a snapshot.

        A snapshot for a batch id is rewritten whole if the batch is replayed.
        """
        if every <= 0 or (batch_id + 1) % every:
            return
        current = self.state(name, keys, batch_id + 1, schema)
        if current is not None:
            current.withColumn("batch_id", F.lit(int(batch_id)).cast("bigint")).write.mode(
                "overwrite").parquet(f"{self.table(name + '_snapshots')}/upto={batch_id}")


def run_batches(stream: DataFrame, job: StreamJob,
                process: Callable[[DataFrame, int], None],
                available_now: bool = True, processing_time: str | None = None,
                query_name: str | None = None) -> StreamingQuery:
    """Run ``process(batch_df, batch_id)`` for each micro-batch of ``stream``.

    With ``available_now`` the job processes what has landed and stops;
    otherwise it runs on a processing-time trigger until stopped.
    """
    writer = (stream.writeStream.foreachBatch(process)
              .option("checkpointLocation", job.checkpoint))
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def stream_table(spark: SparkSession, folder: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    return read_stream_table(spark, folder, name, max_files_per_trigger)


def merged(job: StreamJob, name: str, keys: list[str], sums: list[str],
           schema: str | None = None) -> DataFrame:
    """Sum the per-batch partial counts of table ``name`` by ``keys``."""
    parts = job.read(name)
    if parts is None:
        return job.spark.createDataFrame([], schema) if schema else None
    return parts.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in sums])
