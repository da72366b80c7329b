"""Other stream sources and sinks: sockets, text folders, the console, text per batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def socket_stream(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Newline-delimited text from a TCP socket, with the arrival time as ``ts``."""
    return (spark.readStream.format("socket").option("host", host).option("port", port)
            .option("includeTimestamp", True).load()
            .withColumnRenamed("timestamp", "ts"))


def text_file_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New text files in a folder, one row per line, with the processing time as ``ts``."""
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder).withColumn("ts", F.current_timestamp())


def console_sink(stream: DataFrame, rows: int = 10, mode: str = "update",
                 checkpoint: str | None = None) -> StreamingQuery:
    """Print the first ``rows`` rows of every batch."""
    w = stream.writeStream.format("console").option("numRows", rows).outputMode(mode)
    if checkpoint:
        w = w.option("checkpointLocation", checkpoint)
    return w.start()


def text_per_batch(prefix: str, col: str = "value"):
    """A foreachBatch function writing each batch as text files under ``prefix/batch=<id>``.

    Overwriting the batch's folder makes a replay idempotent.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.select(F.col(col).cast("string")).write.mode("overwrite").text(f"{prefix}/batch={batch_id}")
    return write
