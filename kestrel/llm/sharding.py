"""Deals rows into shards of exact size in uniformly random order.

A random order of all rows fixes how many rows each input partition sends to
each shard. Those counts follow a multivariate hypergeometric distribution,
so they are drawn directly, one partition at a time, and no global sort is
needed: every partition deals its own rows at random by its counts, the rows
move to their shards, and each shard is put in random order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.llm.storage import stored, with_plain_names
from kestrel.sources.tables import read_table

SHARDS = 40
SEED = 17
# Rows put in order by one task; a larger shard is ordered in several parts.
PART_ROWS = 1_000_000


def draw_counts(sizes: list[int], shards: int, seed: int) -> np.ndarray:
    """How many rows each partition sends to each shard.

    Row sums are the partitions' sizes; column sums differ by one at most.
    """
    total = sum(sizes)
    left = np.full(shards, total // shards)
    left[:total % shards] += 1
    rng = np.random.default_rng(seed)
    counts = np.zeros((len(sizes), shards), np.int64)
    for k, size in enumerate(sizes):
        if left.sum() < 1_000_000_000:
            counts[k] = rng.multivariate_hypergeometric(left, size, method="marginals")
        else:  # beyond the sampler's range: draw the places themselves, without repeats
            places = np.zeros(0, np.int64)
            while len(places) < size:
                places = np.unique(np.concatenate([places, rng.integers(0, left.sum(), size - len(places))]))
            counts[k] = np.bincount(np.searchsorted(np.cumsum(left), places, "right"), minlength=shards)
        left -= counts[k]
    return counts


def deal_into_shards(rows: DataFrame, shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """Add ``shard`` and ``slot`` (from 0, without gaps in each shard) to all ``rows``.

    Every row gets a place, repeated rows and nulls included; with fewer rows
    than shards, the last shards stay empty. The rows are written once with
    their partition, so a task that is repeated after a loss deals the same
    way. The driver holds one row of counts per partition. Columns of the rows
    that are called ``shard`` or ``slot`` are replaced; others may have any names.
    """
    rows = rows.drop("shard", "slot")
    names, rows = rows.columns, with_plain_names(rows)
    kept = stored(rows.withColumn("_from", F.spark_partition_id()).withColumn("_row", F.monotonically_increasing_id()), "shard_input")
    found = kept.groupBy("_from").count().orderBy("_from").collect()
    counts = draw_counts([r["count"] for r in found], shards, seed)
    spark = rows.sparkSession
    matrix = spark.createDataFrame([(r["_from"], c.tolist()) for r, c in zip(found, counts)], "_from int, _counts array<long>")

    # One hand of cards per partition: the numbers of its shards, shuffled. A
    # partition's rows are numbered from the number its ids start with.
    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for source, deck in zip(batch["_from"], batch["_counts"]):
                cards = np.repeat(np.arange(shards, dtype=np.int32), deck)
                rng = np.random.default_rng([seed, source])
                rng.shuffle(cards)
                for k in range(0, len(cards), 100_000):
                    part = cards[k:k + 100_000]
                    yield pd.DataFrame({"_row": (int(source) << 33) + np.arange(k, k + len(part)), "shard": part,
                                        "_key": rng.integers(0, 1 << 62, len(part))})

    # The hands have a row for each input row, which Spark cannot tell from the short matrix.
    hands = matrix.repartition("_from").mapInPandas(deal, "_row long, shard int, _key long")
    dealt = kept.join(hands.hint("merge"), "_row")
    # Random keys order each shard; equal ranges of keys are ordered apart and counted to place them.
    parts = max(1, sum(r["count"] for r in found) // shards // PART_ROWS)
    ranged = dealt.withColumn("_part", F.floor(F.col("_key") / F.lit((1 << 62) / parts)).cast("int"))
    sizes = ranged.groupBy("shard", "_part").count()
    starts = sizes.select("shard", "_part", (F.sum("count").over(Window.partitionBy("shard").orderBy("_part")) - F.col("count")).alias("_start"))
    place = F.row_number().over(Window.partitionBy("shard", "_part").orderBy("_key", "_row")) - 1
    return (ranged.withColumn("_place", place).join(starts, ["shard", "_part"])
            .select(*rows.columns, "shard", (F.col("_start") + F.col("_place")).alias("slot"))
            .toDF(*names, "shard", "slot"))


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shard and slot of every document, with the size and checksum of its text.

    The shards' row counts differ by one at most.
    """
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, sf_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"))
    return deal_into_shards(docs).select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard",
                                         "slot", F.lit(None).cast("int").alias("grown_shard"))
