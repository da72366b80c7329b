"""Prepares a text corpus for training a language model.

Each stage takes the documents that the one before it kept. The results are
written as Parquet between stages, so a lost executor costs none of the work of
earlier stages. The last stage returns token ids instead of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kestrel.llm.decontamination import drop_leaked_texts
from kestrel.llm.near_duplicates import keep_one_of_each_group
from kestrel.llm.quality import keep_good_texts
from kestrel.llm.repeats import drop_repeats
from kestrel.llm.sentencepiece import encode_texts, read_model
from kestrel.llm.storage import stored
from kestrel.session import limit_text_batches
from kestrel.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the quality rules. Texts travel in small batches from here on."""
    limit_text_batches(spark)
    return keep_good_texts(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of similar ones."""
    return keep_one_of_each_group(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut long passages that occur more than once out of the texts."""
    return drop_repeats(docs)


def benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat an item of the benchmark."""
    return drop_leaked_texts(docs, read_table(spark, sf_dir, "benchmark"))


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts as SentencePiece ids."""
    return encode_texts(docs, read_model())


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("benchmark leaks", benchmark_leaks),
    ("token ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
