"""Finds benchmark items that have leaked into training texts.

The benchmark's items form an inverted index with BM25 weights, each item's
weights scaled so that its own text scores 1. Every training text is cut into
overlapping passages long enough to hold any item whole, and each passage is
a query that retrieves all items above a threshold. Block-max WAND skips the
items whose weights cannot add up to it. A retrieved item counts as leaked if
the passage also repeats the wording of its question and of its answer.

The index holds a bounded part of the benchmark at a time, so a larger
benchmark takes several passes over the texts. Word frequencies and lengths
are those of the whole benchmark, so scores do not depend on the parts.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from itertools import accumulate
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.hashing import text_blocks, word_hashes
from kestrel.llm.storage import stored
from kestrel.sources.tables import read_table

MIN_SCORE = 0.6
MIN_OVERLAP = 0.5
OVERLAP_WORDS = 3
K1, B = 1.2, 0.75
BLOCKS = 32
MIN_PASSAGE_WORDS = 64
# What one index holds at most.
INDEX_ITEMS = 10_000
INDEX_BYTES = 64 << 20


def split_item(text: str) -> tuple[str, str]:
    """An item's question and answer.

    The answer follows the last question mark; without one it is the last
    sentence, and of a single sentence the second half.
    """
    for mark in (r"\?\s+(?=[^?]*\w[^?]*$)", r"[.!?\n]\s*(?=[^.!?\n]*\w[^.!?\n]*[.!?\s]*$)"):
        found = re.search(mark, text)
        if found and re.search(r"\w", text[:found.end()]):
            return text[:found.end()], text[found.end():]
    words = text.split()
    return " ".join(words[:(len(words) + 1) // 2]), " ".join(words[(len(words) + 1) // 2:])


def _words(text: str) -> list[int]:
    _, data, where = next(text_blocks(pa.array([text])))
    return word_hashes(data, where, bare=True)[0].tolist()


def _runs(words: list[int]) -> set[tuple[int, ...]]:
    """The distinct runs of a few neighbouring words."""
    return set(zip(*(words[k:] for k in range(OVERLAP_WORDS))))


def question_and_answer(text: str) -> tuple[set, set]:
    """The word runs of an item's question and answer; if either is too short to tell, those of its halves."""
    question, answer = map(_words, split_item(text))
    if min(len(question), len(answer)) < OVERLAP_WORDS:
        words = _words(text)
        half = max(len(words) // 2, OVERLAP_WORDS)
        question, answer = words[:half], words[-half:]
    return _runs(question), _runs(answer)


class Statistics(NamedTuple):
    """What the weights of an item depend on besides its own words."""

    n_items: int
    n_words: int
    longest: int
    found_in: Mapping[int, int]  # number of items that have a word

    @classmethod
    def of(cls, items: list[list[int]]) -> Statistics:
        """The statistics of items given as lists of words."""
        sizes = [len(words) for words in items if words]
        return cls(len(sizes), sum(sizes), max(sizes, default=1), Counter(w for words in items for w in set(words)))


class ItemIndex:
    """Inverted index of benchmark items, searched with block-max WAND.

    If the items are part of a larger benchmark, ``whole`` has its statistics.
    """

    def __init__(self, items: list[tuple[object, str]], min_score: float = MIN_SCORE, whole: Statistics | None = None):
        self.min_score = min_score
        items = [(item_id, text, words) for item_id, text in items if (words := _words(text or ""))]
        self.ids = [item_id for item_id, _, _ in items]
        self.parts = [question_and_answer(text) for _, text, _ in items]
        whole = whole or Statistics.of([words for _, _, words in items])
        self.step = max(MIN_PASSAGE_WORDS, whole.longest)
        self.block_items = -(-len(items) // BLOCKS) or 1
        mean = whole.n_words / max(1, whole.n_items)
        lists = defaultdict(list)
        for number, (_, _, words) in enumerate(items):
            weight = {w: np.log(1 + (whole.n_items - whole.found_in[w] + 0.5) / (whole.found_in[w] + 0.5))
                      * n * (K1 + 1) / (n + K1 * (1 - B + B * len(words) / mean)) for w, n in Counter(words).items()}
            total = sum(weight.values())
            for w in weight:
                lists[w].append((number, weight[w] / total))
        self.vocabulary = np.array(sorted(lists), np.uint64)
        # For each word and block of items: the items that have the word, their weights, and the highest weight.
        self.postings = [{block: [*zip(*part), max(weight for _, weight in part)]
                          for block in {n // self.block_items for n, _ in lists[w]}
                          if (part := [p for p in lists[w] if p[0] // self.block_items == block])} for w in sorted(lists)]
        self.block_max = np.zeros((len(lists), BLOCKS), np.float32)
        for term, blocks in enumerate(self.postings):
            for block, (_, _, highest) in blocks.items():
                self.block_max[term, block] = highest
        self.seen = np.zeros(1 << 22, bool)  # a quick test that most words of a text fail
        self.seen[self.vocabulary >> np.uint64(42)] = True

    def search(self, terms: list[int], block: int) -> Iterator[tuple[int, float]]:
        """The items of a block that score at least the threshold for a passage with these words.

        The lists are kept in the order of their next item. The first item at
        which the highest weights of the lists so far reach the threshold is
        the next that can match; everything before it is skipped.
        """
        cursors = [[items[0], 0, items, weights, highest]
                   for items, weights, highest in (self.postings[t][block] for t in terms if block in self.postings[t])]
        while True:
            cursors.sort(key=itemgetter(0))
            pivot = next((c[0] for c, bound in zip(cursors, accumulate(c[4] for c in cursors)) if bound >= self.min_score), None)
            if pivot is None:
                return
            score = 0.0
            for cursor in cursors:
                item, k, items, weights, _ = cursor
                if item > pivot:
                    break
                k = bisect_left(items, pivot, k)
                if k < len(items) and items[k] == pivot:
                    score += weights[k]
                    k += 1
                cursor[:2] = items[k] if k < len(items) else len(self.ids), k
            if score >= self.min_score:
                yield pivot, score
            cursors = [c for c in cursors if c[0] < len(self.ids)]

    def passages(self, text: np.ndarray, place: np.ndarray, term: np.ndarray) -> Iterator[tuple[int, int, list[int], list[int]]]:
        """The passages that some item may match: text, number of the passage, its distinct terms, and the blocks to search.

        Takes the text, place in it and term of each known word. A passage is
        two steps long, so each word lies in two of them. One whose weights
        reach the threshold in no block of items is left out.
        """
        window = place // self.step
        both = np.concatenate([np.stack([text, window, term]), np.stack([text, window - 1, term])[:, window > 0]], axis=1)
        width = int(window.max(initial=0)) + 1
        keys = np.unique((both[0] * width + both[1]) * len(self.vocabulary) + both[2])
        passage, term = np.divmod(keys, len(self.vocabulary))
        starts = np.flatnonzero(np.diff(passage, prepend=-1))
        if not len(starts):
            return
        open_blocks = np.add.reduceat(self.block_max[term], starts, axis=0) >= self.min_score - 1e-3
        ends = np.append(starts[1:], len(term))
        for k in np.flatnonzero(open_blocks.any(axis=1)):
            yield (*divmod(int(passage[starts[k]]), width), term[starts[k]:ends[k]].tolist(),
                   np.flatnonzero(open_blocks[k]).tolist())

    def leaks(self, texts: pa.Array) -> Iterator[tuple[int, int, float, float, float]]:
        """Position of the text, item, score, and overlap of question and answer in the best passage."""
        for begin, data, where in text_blocks(texts):
            words, _, first = word_hashes(data, where, bare=True)
            known = np.flatnonzero(self.seen[words >> np.uint64(42)])
            term = np.searchsorted(self.vocabulary, words[known])
            exact = self.vocabulary[np.minimum(term, len(self.vocabulary) - 1)] == words[known]
            known, term = known[exact], term[exact]
            text = np.searchsorted(first, known, "right") - 1
            best: dict[tuple[int, int], tuple[float, float, float]] = {}
            for t, w, terms, blocks in self.passages(text, known - first[text], term):
                low = first[t] + w * self.step
                high = min(low + 2 * self.step, first[t + 1])
                hits = [hit for block in blocks for hit in self.search(terms, block)]
                runs = _runs(words[low:high].tolist()) if hits else set()
                for item, score in hits:
                    question, answer = (len(part & runs) / max(1, len(part)) for part in self.parts[item])
                    if min(question, answer) >= MIN_OVERLAP:
                        best[t, item] = max(best.get((t, item), (0.0, 0.0, 0.0)), (score, question, answer))
            for (t, item), values in best.items():
                yield begin + t, item, *values


def list_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The part, number of words and distinct words of each item."""
    for batch in batches:
        for row in range(len(batch)):
            words = _words(batch.column("text")[row].as_py())
            distinct = np.unique(np.array(words, np.uint64)).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("part").slice(row, 1), pa.array([len(words)]), pa.array([distinct], pa.list_(pa.int64()))],
                                             ["part", "n_words", "words"])


def part_statistics(items: DataFrame, parts: int) -> Iterator[Statistics]:
    """For each part of ``items`` (``part``, ``text``), the statistics of all items, with the frequencies of the part's own words."""
    words = stored(items.select("part", "text").mapInArrow(list_words, "part long, n_words long, words array<long>"), "item_words")
    n_items, n_words, longest = words.where("n_words > 0").agg(
        F.count("*"), F.coalesce(F.sum("n_words"), F.lit(0)), F.coalesce(F.max("n_words"), F.lit(1))).first()
    found_in = stored(words.select("part", F.explode("words").alias("word")).groupBy("word")
                      .agg(F.count("*").alias("items"), F.collect_set("part").alias("parts"))
                      .select("word", "items", F.explode("parts").alias("part")), "item_word_counts")
    for part in range(parts):
        own = found_in.where(F.col("part") == part).select("word", "items").toArrow()
        yield Statistics(n_items, n_words, longest, dict(zip(own["word"].to_numpy().view(np.uint64).tolist(), own["items"].to_pylist())))


def item_indexes(benchmark: DataFrame) -> Iterator[ItemIndex]:
    """Indexes that together hold all items with a text, each of bounded size."""
    items = benchmark.select("item_id", "text").where(F.length("text") > 0)
    count, size = items.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    parts = max(-(-count // INDEX_ITEMS), -(-size // INDEX_BYTES))
    items = items.withColumn("part", F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)))
    # A single part is the whole benchmark and counts its own words.
    for part, whole in enumerate(part_statistics(items, parts) if parts > 1 else [None] * parts):
        rows = items.where(F.col("part") == part).orderBy("item_id", "text").collect()
        index = ItemIndex([(r.item_id, r.text) for r in rows], whole=whole)
        if index.ids:
            yield index


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs of a document and a benchmark item that it repeats.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``; other columns are ignored. Null and empty texts leak nothing.
    Repeated rows on either side repeat their pairs. Returns ``doc_id``,
    ``item_id``, the retrieval ``score`` of the best passage and the shares of
    the question's and the answer's word runs found in it.
    """
    source = docs.select("doc_id", "text")
    id_type, item_type = source.schema["doc_id"].dataType.simpleString(), benchmark.schema["item_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, item_id {item_type}, score double, question_overlap double, answer_overlap double"
    result = source.sparkSession.createDataFrame([], schema)
    for index in item_indexes(benchmark):
        shared = source.sparkSession.sparkContext.broadcast(index)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            index = shared.value
            for batch in batches:
                found = list(index.leaks(batch.column(1)))
                if found:
                    rows, items, *values = zip(*found)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(rows)), pa.array([index.ids[i] for i in items]), *map(pa.array, values)],
                        ["doc_id", "item_id", "score", "question_overlap", "answer_overlap"])

        result = result.unionByName(source.mapInArrow(run, schema))
    return result


def drop_leaked_texts(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that repeat no benchmark item, with all of their columns."""
    at = docs.columns.index("text")
    for index in item_indexes(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = np.ones(len(batch), bool)
                clean[[row for row, *_ in shared.value.leaks(batch.column(at))]] = False
                yield batch.filter(pa.array(clean))

        docs = docs.mapInArrow(run, docs.schema)
    return docs


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document that repeats a benchmark item, with the item."""
    return find_leaks(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
