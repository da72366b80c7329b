"""Click messages from a message bus: decoding and quarantine.

A message has a binary ``key`` (the click id as decimal text) and a binary
``value``: day, ip, user_id, ad_id, province and city joined by tabs, with a
null written as the empty string. Decoding uses a declared record schema
and column expressions only; a message that does not fit goes, unchanged,
to the quarantine output instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from kestrel.functions.text import fields

CLICK_RECORD = StructType([
    StructField("click_id", LongType()),
    StructField("arrived", TimestampType()),
    StructField("day", StringType()),
    StructField("ip", StringType()),
    StructField("user_id", LongType()),
    StructField("ad_id", LongType()),
    StructField("province", StringType()),
    StructField("city", StringType()),
])

VALUE_FIELDS = ["day", "ip", "user_id", "ad_id", "province", "city"]
_INT = r"^-?[0-9]+$"


def _empty_or_int(c):
    """Empty, or an integer that fits in 64 bits."""
    return F.coalesce((c == "") | (c.rlike(_INT) & c.try_cast("bigint").isNotNull()), F.lit(False))


def decode_click_messages(messages: DataFrame, time_col: str = "timestamp") -> tuple[DataFrame, DataFrame]:
    """Split bus messages (key, value, timestamp) into typed clicks and quarantined messages.

    Works on static and streaming DataFrames alike.
    """
    key, value = F.col("key").cast("string"), F.col("value").cast("string")
    arr = fields(value, "\t")
    parts = {name: F.get(arr, i) for i, name in enumerate(VALUE_FIELDS)}
    ok = (F.coalesce(F.is_valid_utf8(key) & F.is_valid_utf8(value) & (F.size(arr) == 6), F.lit(False))
          & F.coalesce(key.rlike(_INT), F.lit(False))
          & _empty_or_int(parts["user_id"]) & _empty_or_int(parts["ad_id"])
          & key.try_cast("bigint").isNotNull())
    tagged = messages.withColumn("__ok", ok)

    def text(name):
        return F.nullif(parts[name], F.lit(""))

    decoded = tagged.where("__ok").select(
        key.try_cast("bigint").alias("click_id"),
        F.col(time_col).cast("timestamp").alias("arrived"),
        text("day").alias("day"), text("ip").alias("ip"),
        text("user_id").try_cast("bigint").alias("user_id"),
        text("ad_id").try_cast("bigint").alias("ad_id"),
        text("province").alias("province"), text("city").alias("city"))
    quarantine = tagged.where(~F.col("__ok")).drop("__ok")
    return decoded, quarantine


def read_click_bus(spark: SparkSession, servers: str, topics: str) -> DataFrame:
    """Stream click messages from Kafka topics (needs the Kafka connector on the classpath)."""
    return (spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", servers)
            .option("subscribe", topics)
            .load()
            .select("key", "value", "timestamp"))
