"""Groups texts that share most of their word shingles.

Two texts are linked if the Jaccard coefficient of their sets of five-word
shingles is at least 0.75, computed exactly. All shingles have one global
order, rare ones first, which is cut into fragments, and overlaps are counted
fragment by fragment:

* Of each set, only its first quarter in that order can hold the first common
  shingle of a link. Counting the overlap of these beginnings bounds the whole
  overlap, which rules out nearly all pairs that share a stock phrase.
* For the remaining pairs, the overlap in every fragment is counted on its
  own and summed per pair.

Texts with equal sets are one node. A group of very many similar texts would
have a pair for each two of them, so every text is first compared with only one
other: the text it shares most with among the hubs of its shingles. The hub of a
shingle is the text with the fewest shingles of its own, which in a group of
edited copies is the one closest to all others. Only pairs that these links
leave in different groups are looked at after that, which cannot miss a
connection. Each set also has a sketch of 1024 bits, and two sets differ in at
least as many shingles as their sketches in bits; this rules out most of those
pairs before they are formed.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.llm.components import connected_components
from kestrel.llm.hashing import mix, shingle_hashes, text_blocks, word_hashes
from kestrel.llm.storage import stored, with_plain_names
from kestrel.sources.tables import read_table

SHINGLE_WORDS = 5
MIN_PERCENT = 75
FRAGMENT_BITS = 3  # the global order is cut into 2**3 fragments
# Shingles in at least this many different texts go to the end of the global
# order. The list of them is kept short enough to send to every task; which
# shingles are on it changes the work, never the result.
FREQUENT_TEXTS = 20
MAX_FREQUENT = 1_000_000
COUNTED_TEXTS = 10_000  # texts whose shingles are counted together
SKETCH_PARTS = [f"bits_{k}" for k in range(16)]  # 64 bits each
SKETCH_TYPE = f"struct<{', '.join(f'{part}: long' for part in SKETCH_PARTS)}>"


def shingle_sets(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """The shingle sets of a string column, block by block.

    Yields the position of the first text, the distinct shingles sorted by
    text and hash, where each text's set begins (one more than texts), and a
    hash of each whole set, 0 for an empty one.
    """
    for begin, data, where in text_blocks(texts):
        words, _, first = word_hashes(data, where)
        shingle, text = shingle_hashes(words, first, SHINGLE_WORDS)
        order = np.lexsort((shingle, text))
        shingle, text = shingle[order], text[order]
        new = np.ones(len(text), bool)
        new[1:] = (shingle[1:] != shingle[:-1]) | (text[1:] != text[:-1])
        shingle, text = shingle[new], text[new]
        first = np.searchsorted(text, np.arange(len(where)))
        sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(shingle), dtype=np.uint64)])
        yield begin, shingle, first, np.where(np.diff(first) > 0, mix(sums[first[1:]] - sums[first[:-1]]), np.uint64(0))


def different_sets(first: np.ndarray, set_id: np.ndarray) -> np.ndarray:
    """The texts of a block that stand for its non-empty sets, one for each."""
    chosen = np.unique(set_id, return_index=True)[1]
    return chosen[np.diff(first)[chosen] > 0]


def positions(first: np.ndarray, chosen: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Places of the first ``count`` entries of each chosen text."""
    return np.repeat(first[chosen] - (np.cumsum(count) - count), count) + np.arange(count.sum())


def _long(values: np.ndarray) -> pa.Array:
    return pa.array(np.ascontiguousarray(values).view(np.int64))


def set_sketches(shingle: np.ndarray, first: np.ndarray) -> pa.StructArray:
    """For each set and bit, whether an odd number of its shingles fall on the bit.

    Common shingles cancel out between two sets, so every bit in which their
    sketches differ stands for at least one shingle that only one of them has.
    """
    size = np.diff(first)
    part = np.repeat(np.arange(len(size)), size) * len(SKETCH_PARTS) + (shingle >> np.uint64(60)).astype(np.int64)
    head = np.flatnonzero(np.diff(part, prepend=-1))
    sketch = np.zeros((len(size), len(SKETCH_PARTS)), np.uint64)
    if len(head):
        bit = np.uint64(1) << (shingle >> np.uint64(54) & np.uint64(63))
        sketch.reshape(-1)[part[head]] = np.bitwise_xor.reduceat(bit, head)
    return pa.StructArray.from_arrays([_long(column) for column in sketch.T], SKETCH_PARTS)


def describe_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size, hash and sketch of each text's set."""
    for batch in batches:
        for begin, shingle, first, set_id in shingle_sets(batch.column("text")):
            part = batch.slice(begin, len(set_id))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("text_key"), _long(np.diff(first)), _long(set_id), set_sketches(shingle, first)],
                ["doc_id", "text_key", "n_shingles", "set_id", "sketch"])


def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shingles that several different texts of a task have, with their number; ``COUNTED_TEXTS`` or more are counted at a time."""
    found, waiting = [], 0
    for batch in chain(batches, [None]):
        if batch is not None:
            for _, shingle, first, set_id in shingle_sets(batch.column("text")):
                chosen = different_sets(first, set_id)
                found.append(shingle[positions(first, chosen, np.diff(first)[chosen])])
            waiting += len(batch)
            if waiting < COUNTED_TEXTS:
                continue
        # A range of hashes at a time, which keeps the sorted copies small.
        for k in range(8 if found else 0):
            shingle, texts = np.unique(np.concatenate([part[part >> np.uint64(61) == k] for part in found]), return_counts=True)
            yield pa.RecordBatch.from_arrays([_long(shingle[texts > 1]), _long(texts[texts > 1])], ["shingle", "texts"])
        found, waiting = [], 0


def frequent_shingles(texts: DataFrame) -> np.ndarray:
    """The hashes of the most frequent shingles, sorted."""
    found = (texts.select("text").mapInArrow(count_shingles, "shingle long, texts long")
             .groupBy("shingle").agg(F.sum("texts").alias("texts")).where(F.col("texts") >= FREQUENT_TEXTS)
             .orderBy(F.desc("texts"), "shingle").limit(MAX_FREQUENT).select("shingle").toArrow())
    return np.sort(found["shingle"].to_numpy().view(np.uint64))


def needed(a: Column, b: Column) -> Column:
    """Smallest overlap that links sets of these sizes: 100 * overlap >= 75 * (a + b - overlap)."""
    return F.ceil(MIN_PERCENT * (a + b) / F.lit(100.0 + MIN_PERCENT) - 1e-9)


def after_beginning(size: Column) -> Column:
    """How many shingles of a set come after its beginning."""
    return F.ceil(MIN_PERCENT * size / F.lit(100.0) - 1e-9) - 1


def set_beginnings(texts: DataFrame) -> DataFrame:
    """``shingle``, ``set_id`` and ``size`` for the first shingles of each set in the global order."""
    frequent = texts.sparkSession.sparkContext.broadcast(frequent_shingles(texts))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common = frequent.value
        seen: set[int] = set()  # a set that many texts of a task have is sent once
        for batch in batches:
            for _, shingle, first, set_id in shingle_sets(batch.column("text")):
                late = common[np.minimum(np.searchsorted(common, shingle), len(common) - 1)] == shingle if len(common) else np.zeros(len(shingle), bool)
                size = np.diff(first)
                owner = np.repeat(np.arange(len(size)), size)
                shingle = shingle[np.argsort(owner * 2 + late, kind="stable")]
                chosen = different_sets(first, set_id)
                chosen = chosen[np.array([value not in seen for value in set_id[chosen].tolist()], bool)]
                seen.update(set_id[chosen].tolist())
                count = size[chosen] - -(-MIN_PERCENT * size[chosen] // 100) + 1
                yield pa.RecordBatch.from_arrays(
                    [_long(shingle[positions(first, chosen, count)]), _long(np.repeat(set_id[chosen], count)),
                     pa.array(np.repeat(size[chosen], count).astype(np.int32))], ["shingle", "set_id", "size"])

    return texts.select("text").mapInArrow(run, "shingle long, set_id long, size int")


def fragment_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shingles of each set by fragment of the global order, once for each of its ``hubs``."""
    for batch in batches:
        for begin, shingle, first, set_id in shingle_sets(batch.column("text")):
            hubs = batch.column("hubs").slice(begin, len(set_id))
            size = np.diff(first)
            owner = np.repeat(np.arange(len(size)), size)
            fragment = (shingle >> np.uint64(64 - FRAGMENT_BITS)).astype(np.int64)
            head = np.flatnonzero(np.diff((owner << FRAGMENT_BITS) + fragment, prepend=-1))
            lists = pa.ListArray.from_arrays(pa.array(np.append(head, len(shingle)).astype(np.int32)), _long(shingle))
            text = owner[head]
            count = np.asarray(hubs.value_lengths())[text]
            row = np.repeat(np.arange(len(head)), count)
            flat = hubs.take(pa.array(text)).flatten()
            for k in range(0, len(row), 4096):
                part = row[k:k + 4096]
                yield pa.RecordBatch.from_arrays(
                    [flat.slice(k, len(part)), _long(set_id[text[part]]), pa.array(size[text[part]].astype(np.int32)),
                     pa.array(fragment[head[part]].astype(np.int32)), lists.take(pa.array(part))],
                    ["hub", "set_id", "size", "fragment", "shingles"])


@contextmanager
def text_filter(spark: SparkSession) -> Iterator[None]:
    """Let Spark's runtime Bloom filter drop texts that a join does not need before they are shuffled, however small the table."""
    key = "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "0")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def linked_pairs(pairs: DataFrame, texts: DataFrame, members: DataFrame) -> DataFrame:
    """Those of ``pairs`` (``a``, ``b``) whose whole overlap links them.

    The shingles of ``a`` travel to ``b``, fragment by fragment.
    """
    pairs = stored(pairs, "near_pairs")
    nodes = (pairs.select(F.col("a").alias("set_id"), F.col("b").alias("hub")).union(pairs.select("b", "b"))
             .groupBy("set_id").agg(F.collect_set("hub").alias("hubs")))
    sources = stored(members.join(nodes, "set_id").groupBy("set_id").agg(F.min("text_key").alias("text_key"), F.first("hubs").alias("hubs"))
                     .select("text_key", "hubs"), "near_sources")
    with text_filter(texts.sparkSession):
        # The condition always holds; Spark derives a filter only from a side that has one.
        needed_texts = texts.join(sources.where(F.size("hubs") > 0), "text_key").select("text", "hubs")
        sets = stored(needed_texts.mapInArrow(
            fragment_sets, "hub long, set_id long, size int, fragment int, shingles array<long>"), "near_sets")
    hubs = sets.where("set_id = hub").select("hub", "fragment", F.col("size").alias("hub_size"), F.col("shingles").alias("hub_shingles"))
    return (sets.where("set_id != hub").join(hubs, ["hub", "fragment"])
            .select("set_id", "hub", "size", "hub_size", "fragment", F.size(F.array_intersect("shingles", "hub_shingles")).alias("both"))
            # Repeated rows of a text give its fragments twice.
            .groupBy("set_id", "hub", "size", "hub_size", "fragment").agg(F.max("both").alias("both"))
            .groupBy("set_id", "hub", "size", "hub_size").agg(F.sum("both").alias("both"))
            .where(F.col("both") >= needed(F.col("size"), F.col("hub_size"))).select(F.col("set_id").alias("a"), F.col("hub").alias("b")))


def may_link(size: Column, other: Column, both: Column) -> Column:
    """Whether sets of these sizes with ``both`` common shingles in their beginnings may be linked."""
    similar = 100 * F.least(size, other) >= MIN_PERCENT * F.greatest(size, other)
    return similar & (both + F.greatest(after_beginning(size), after_beginning(other)) >= needed(size, other))


def shared_shingles(texts: DataFrame) -> DataFrame:
    """The shingles that several sets have in their beginnings, each with its ``hub``.

    A text that others were copied from has few shingles of its own, so the
    hub is the set with the largest part of its beginning in common with others.
    """
    by_shingle = Window.partitionBy("shingle")
    shared = (set_beginnings(texts).withColumn("mixed", F.min("set_id").over(by_shingle) != F.max("set_id").over(by_shingle))
              .where("mixed").drop("mixed").dropDuplicates(["shingle", "set_id"]))
    share = F.count("*").over(Window.partitionBy("set_id")) / F.col("size")
    return (shared.withColumn("share", share)
            .withColumn("hub", F.max(F.struct("share", "set_id", "size")).over(by_shingle)).drop("share"))


def promising_pairs(postings: DataFrame) -> DataFrame:
    """Each set with the one it shares most with, among the hubs of its shingles."""
    shared = (postings.where("set_id != hub.set_id").groupBy("set_id", "size", "hub").agg(F.count("*").alias("both"))
              .where(may_link(F.col("size"), F.col("hub.size"), F.col("both"))))
    return (shared.groupBy("set_id").agg(F.max_by("hub.set_id", F.struct("both", "hub")).alias("b"))
            .select(F.col("set_id").alias("a"), "b"))


def sketch_distance(a: str, b: str) -> Column:
    """In how many bits two sketches differ."""
    return sum((F.bit_count(F.col(f"{a}.{part}").bitwiseXOR(F.col(f"{b}.{part}"))) for part in SKETCH_PARTS), F.lit(0))


def remaining_pairs(postings: DataFrame, groups: DataFrame, members: DataFrame) -> DataFrame:
    """All pairs of sets in different groups that may still be linked."""
    by_shingle = Window.partitionBy("shingle")
    named = (postings.select("shingle", "set_id", "size").join(groups.withColumnRenamed("node", "set_id"), "set_id", "left")
             .withColumn("component", F.coalesce("component", "set_id"))
             .withColumn("mixed", F.min("component").over(by_shingle) != F.max("component").over(by_shingle)))
    sketches = members.where("n_shingles > 0").select("set_id", "sketch").dropDuplicates(["set_id"])
    named = stored(named.where("mixed").drop("mixed").join(sketches, "set_id"), "near_mixed")
    a, b = (named.select("shingle", *[F.col(c).alias(f"{c}_{side}") for c in ("set_id", "size", "component", "sketch")]) for side in "ab")
    size_a, size_b = F.col("size_a"), F.col("size_b")
    ordered = ((size_a < size_b) | ((size_a == size_b) & (F.col("set_id_a") < F.col("set_id_b")))) & (100 * size_a >= MIN_PERCENT * size_b)
    close = sketch_distance("sketch_a", "sketch_b") <= size_a + size_b - 2 * needed(size_a, size_b)
    return (a.join(b, (a.shingle == b.shingle) & ordered & (F.col("component_a") != F.col("component_b")) & close)
            .groupBy("set_id_a", "set_id_b", "size_a", "size_b").agg(F.count("*").alias("both"))
            .where(may_link(size_a, size_b, F.col("both")))
            .select(F.col("set_id_a").alias("a"), F.col("set_id_b").alias("b")))


def with_text_keys(docs: DataFrame) -> DataFrame:
    """``docs`` plus ``text_key``, which only rows with the same ``doc_id`` and ``text`` share."""
    return docs.withColumn("text_key", F.xxhash64("doc_id", F.col("doc_id").isNull(), "text"))


def grouped_rows(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_key``, ``n_shingles``, ``component`` and ``component_id`` for each row of ``docs``.

    ``component`` tells groups apart even if none of their rows has a
    ``doc_id``; it is null for texts without shingles.
    """
    texts = with_text_keys(docs.select("doc_id", "text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    members = stored(texts.mapInArrow(describe_sets, f"doc_id {id_type}, text_key long, n_shingles long, set_id long, sketch {SKETCH_TYPE}"), "near_members")

    postings = stored(shared_shingles(texts), "near_postings")
    links = stored(linked_pairs(promising_pairs(postings), texts, members), "near_links")
    groups = connected_components(links)
    more = stored(linked_pairs(remaining_pairs(postings, groups, members), texts, members), "near_links")
    groups = connected_components(links.union(more))

    sets = (members.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("first_doc"))
            .join(groups.withColumnRenamed("node", "set_id"), "set_id", "left")
            .select("set_id", "first_doc", F.coalesce("component", "set_id").alias("component")))
    roots = sets.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    named = sets.join(roots, "component").select("set_id", "component", "component_id")
    return (members.join(named, "set_id", "left")
            .select("doc_id", "text_key", "n_shingles", "component",
                    F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")))


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """The group of similar texts that each row of ``docs`` (``doc_id``, ``text``) belongs to.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest
    ``doc_id`` that links lead to. Words are split at ASCII white space and
    A-Z compared in lower case; a text of fewer than five words is one
    shingle. Null and blank texts have no shingles and stand alone. Repeated
    rows are in one group. A row without ``doc_id`` takes part, but never names
    a group of others.
    """
    return grouped_rows(docs).select("doc_id", "n_shingles", "component_id")


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each group of similar texts, with all of its columns.

    It is the row with the smallest ``doc_id``; one without stays only if the
    whole group has none. Of repeated rows, one stays. Texts without any word
    are similar to no other and all stay. Other columns may have any names.
    """
    names, docs = docs.columns, with_plain_names(docs, "doc_id", "text")
    rows = stored(grouped_rows(docs).where("component is not null").groupBy("component", "text_key")
                  .agg(F.first("doc_id").alias("doc_id"), F.count("*").alias("copies")), "near_rows")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")
    first = rows.groupBy("component").agg(F.min(order)["text_key"].alias("first"))
    marks = stored(rows.join(first, "component").select("text_key", (F.col("text_key") == F.col("first")).alias("stays"), "copies")
                   .where("not stays or copies > 1").drop("copies"), "near_marks")
    keyed = with_text_keys(docs)
    single = keyed.join(marks.select("text_key"), "text_key", "left_anti")
    repeated = keyed.join(marks.where("stays").select("text_key"), "text_key", "left_semi").dropDuplicates(["text_key"])
    return single.union(repeated.select(single.columns)).select(docs.columns).toDF(*names)


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of near duplicates of every document."""
    return near_duplicate_groups(read_table(spark, sf_dir, "documents"))
