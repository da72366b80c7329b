"""Aligns the tokens that two tokenizers give for the same text.

The first tokenizer is a byte-level one of the tokenizers library, the second
a SentencePiece model with byte fallback. Both report where in the text a token
lies. Where a character has several tokens, or only bytes, these spans are too
coarse, and the bytes of the tokens themselves say where each ends.

No token of either kind joins a letter to a following sign, digit or blank, or
a sign or digit to the blank before a word. So texts are cut there into short
segments, and frequent ones are aligned once: a word is the same segment after
a comma as after another word.

How often two tokens meet in the whole corpus is counted in blocks of
documents. A block sends each pair of ids once, with its number of links, and
gets the total back, so a pair found everywhere costs one row per block.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kestrel.llm.sentencepiece import BLANK, read_model
from kestrel.llm.storage import stored
from kestrel.llm.token_files import read_tokenizer
from kestrel.sources.tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
BLOCK_BYTES = 8 << 20  # text per block of documents; a longer text is a block of its own
PART_BYTES = 1 << 18  # text whose new segments are aligned together
REMEMBERED_SEGMENTS = 200_000
# The model takes its sign for a blank, where a text has it, for a blank too.
SEGMENT = regex.compile(rf" \p{{L}}+|\P{{L}}*[^\p{{L}} {BLANK}](?= \p{{L}})|\P{{L}}*\p{{L}}+|\P{{L}}+")


class Aligned(NamedTuple):
    """The tokens of both tokenizers for a text, and every stretch of bytes that one of each shares."""

    a: np.ndarray  # ids
    b: np.ndarray
    a_ends: np.ndarray  # byte after each token
    b_ends: np.ndarray
    ends: np.ndarray  # byte after each stretch, which is a link between two tokens
    a_of: np.ndarray  # place of each link's tokens
    b_of: np.ndarray

    def cuts(self) -> np.ndarray:
        """The bytes after which tokens of both begin."""
        return self.ends[(self.a_ends[self.a_of] == self.ends) & (self.b_ends[self.b_of] == self.ends)]


# What documents need to know of a segment: the numbers of its tokens of both kinds and of its groups, the groups as text, and
# the pairs of its links, with a's id in the upper and b's in the lower half of 64 bits. Python's garbage collector
# passes over plain tuples of such values, but not over named ones.
Counted = tuple[int, int, int, str, bytes]


def refined(ends: np.ndarray, coarse: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Put tokens with a ``coarse`` end, inside a character, where the sizes of their bytes say."""
    if not coarse.any():
        return ends
    sure = np.maximum.accumulate(np.where(coarse, -1, np.arange(len(ends))))
    total = np.concatenate([np.cumsum(sizes), [0]])  # the last entry stands for the beginning
    return np.where(coarse, np.where(sure < 0, 0, ends[sure]) + total[:-1] - total[sure], ends)


class SpanAligner:
    """Aligns texts for one pair of tokenizers."""

    def __init__(self, tokenizer: str, model: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.first = Tokenizer.from_str(tokenizer)
        self.first.encode_special_tokens = True
        # Byte-level vocabularies write printable bytes as themselves and the others, in order, from U+0100 on.
        plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        byte_of = {chr(k): k for k in plain} | {chr(0x100 + k): b for k, b in enumerate(sorted(set(range(256)) - set(plain)))}
        vocabulary = self.first.get_vocab(with_added_tokens=False)
        self.first_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.first_bytes[i] = bytes(byte_of[c] for c in token)
        self.first_sizes = np.array([len(b) for b in self.first_bytes])

        self.second = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(self.second.get_piece_size())
        is_byte = [self.second.is_byte(i) for i in ids]
        pieces = [self.second.id_to_piece(i) for i in ids]
        self.second_bytes = [bytes([int(p[3:5], 16)]) if is_byte[i] else p.replace(BLANK, " ").encode() for i, p in enumerate(pieces)]
        self.second_sizes, self.is_byte = np.array([len(b) for b in self.second_bytes]), np.array(is_byte)
        named = {i for i in ids if is_byte[i] or self.second.is_control(i) or self.second.is_unknown(i)}
        if any(regex.search(rf"\p{{L}}\P{{L}}|[^{BLANK}]{BLANK}", p) for i, p in enumerate(pieces) if i not in named):
            raise ValueError("the model has pieces that go on after a word or sign")
        self.names = np.array([str(i) for i in range(max(len(self.first_bytes), len(pieces)))], object)
        self.known: dict[str, Counted | None] = {}
        self.older: dict[str, Counted | None] = {}

    def align(self, text: str) -> Aligned | None:
        """The tokens of a text, which begins with a blank or sign; None if they don't give back its bytes."""
        data, found = text.encode(), self.first.encode(text, add_special_tokens=False)
        first = found.ids
        # The letter before keeps the model from adding a blank of its own.
        other = self.second.encode("a" + text, return_type="offset_mapping", return_bytes=True)
        second = other["ids"][1:]
        if b"".join(map(self.first_bytes.__getitem__, first)) != data or b"".join(map(self.second_bytes.__getitem__, second)) != data:
            return None
        a, b = np.array(first, np.int64), np.array(second, np.int64)
        spans = np.fromiter(chain.from_iterable(found.offsets), np.int64).reshape(-1, 2)
        signs = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        byte_at = np.concatenate([[0], np.cumsum(1 + (signs > 0x7F) + (signs > 0x7FF) + (signs > 0xFFFF))])
        a_ends = refined(byte_at[spans[:, 1]], np.append(spans[1:, 0] < spans[:-1, 1], False), self.first_sizes[a])
        spans = np.fromiter(chain.from_iterable(other["offsets"]), np.int64).reshape(-1, 2)[1:]
        b_ends = refined(spans[:, 1] - 1, self.is_byte[b] & (spans[:, 0] == spans[:, 1]), self.second_sizes[b])
        ends = np.union1d(a_ends, b_ends)
        return Aligned(a, b, a_ends, b_ends, ends, np.searchsorted(a_ends, ends), np.searchsorted(b_ends, ends))

    def count(self, segments: list[str]) -> None:
        """Take segments into ``known``; each but the last ends in a letter or stands before a blank and a letter."""
        found = self.align("".join(segments))
        if found is None:
            if len(segments) > 1:
                self.count(segments[:len(segments) // 2])
                self.count(segments[len(segments) // 2:])
            else:
                self.known[segments[0]] = None
            return
        last = np.cumsum([len(s.encode()) for s in segments])
        cuts = found.cuts()
        numbers = [np.diff(np.searchsorted(ends, last, "right"), prepend=0).tolist() for ends in (found.a_ends, found.b_ends, cuts)]
        # Tokens in the order of the groups, those of the first tokenizer before those of the second.
        group = np.concatenate([np.searchsorted(cuts, found.a_ends) * 2, np.searchsorted(cuts, found.b_ends) * 2 + 1])
        order = np.argsort(group, kind="stable")
        group = group[order]
        kind = np.where(np.append(group[1:] != group[:-1], True), 1 + group % 2 + (group % 2) * np.isin(cuts, last)[group // 2], 0)
        words = np.empty(2 * len(order), object)
        words[::2], words[1::2] = self.names[np.concatenate([found.a, found.b])[order]], np.array([",", "|", ";", "\n"], object)[kind]
        groups = "".join(words.tolist()).split("\n")
        pairs = (found.a[found.a_of] << 32 | found.b[found.b_of]).tobytes()
        ends = (8 * np.searchsorted(found.ends, last, "right")).tolist()
        self.known.update(zip(segments, zip(*numbers, groups, (pairs[x:y] for x, y in zip([0, *ends], ends)))))

    def learn(self, segments: list[str]) -> None:
        """Take segments of any kind into ``known``, from those of before if they have them."""
        old = self.older.keys() & segments
        self.known.update((segment, self.older[segment]) for segment in old)
        segments = [s for s in segments if s not in old]
        words, signs, blanks = [], [], []
        for s in segments:
            (words if s[-1].isalpha() else blanks if s[-1] in (" ", BLANK) else signs).append(s)
        words += chain.from_iterable((s, " a") for s in signs)
        for k in range(0, len(words), 5000):
            self.count(words[k:k + 5000])
        for segment in blanks:
            self.count([segment])


@lru_cache(1)
def _aligner(tokenizer: str, model: bytes) -> SpanAligner:
    """The aligner of a Python worker, kept with its remembered segments between tasks."""
    return SpanAligner(tokenizer, model)


def segments_of(text: str | None) -> list[str]:
    """The segments of a text with the blank that both tokenizers put before it; none for an empty text."""
    return SEGMENT.findall(" " + text) if text else []


def align_texts(docs: DataFrame, tokenizer: str, model: bytes) -> DataFrame:
    """``doc_id`` and ``groups`` for each row of ``docs`` (``doc_id``, ``text``).

    ``groups`` lists the ids of both tokenizers between each two places where
    tokens of both end: ``a``, ``b`` and ``end``, the byte of a blank plus the
    text. It is empty for null and empty texts and those that one of the
    tokenizers can't give back exactly. Every row is handled, repeated ones too;
    other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(tokenizer, model)
        for batch in batches:
            for k in range(len(batch)):
                begin, groups, segments = 0, [], segments_of(batch.column(1)[k].as_py())
                for part in ("".join(segments[j:j + 5000]) for j in range(0, len(segments), 5000)):
                    found = aligner.align(part)
                    if found is None:
                        groups = []
                        break
                    cuts = found.cuts()
                    a, b = (np.split(ids, np.searchsorted(ends, cuts[:-1], "right")) for ids, ends in ((found.a, found.a_ends), (found.b, found.b_ends)))
                    groups += [{"a": x, "b": y, "end": begin + end} for x, y, end in zip(a, b, cuts.tolist())]
                    begin += int(cuts[-1])
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(k, 1), pa.array([groups], groups_type)], ["doc_id", "groups"])

    ids = pa.list_(pa.int32())
    groups_type = pa.list_(pa.struct([("a", ids), ("b", ids), ("end", pa.int64())]))
    docs = docs.select("doc_id", "text")
    return docs.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, "
                                "groups array<struct<a: array<int>, b: array<int>, end: long>>")


# ``places`` are the numbers of a document's segments. In the row of the whole block they are those of the pairs that the
# segments' links belong to, ``sizes`` of them for each segment.
BLOCK_COLUMNS = ["block", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "places", "sizes", "pairs", "links"]


def small_parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Consecutive rows of a batch with about ``PART_BYTES`` of text each, or one row with more."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    begin = 0
    while begin < len(batch):
        end = max(begin + 1, int(np.searchsorted(ends, (ends[begin - 1] if begin else 0) + PART_BYTES, "right")))
        yield batch.slice(begin, end - begin)
        begin = end


class Block:
    """Documents whose links are counted together; every distinct segment has a number."""

    def __init__(self, aligner: SpanAligner, number: int):
        self.aligner, self.number, self.size = aligner, number, 0
        self.places: dict[str, int] = {}
        self.segments: list[Counted] = []
        self.broken: set[int] = set()
        self.texts: list[str] = []
        self.keys: list[pa.Array] = []
        self.digests: list[str] = []
        self.documents: list[np.ndarray] = []

    def add(self, keys: pa.Array, texts: list[str | None]) -> None:
        lists = list(map(segments_of, texts))
        new = list(set(chain.from_iterable(lists)).difference(self.places))
        if len(self.aligner.known) > REMEMBERED_SEGMENTS:
            self.aligner.known, self.aligner.older = {}, self.aligner.known
        known = self.aligner.known
        missing = [s for s in new if s not in known]
        self.aligner.learn(missing)
        for segment in new:
            found = known[segment]
            if found is None:
                self.broken.add(len(self.segments))
                found = 0, 0, 0, "", b""
            self.places[segment] = len(self.segments)
            self.segments.append(found)
            self.texts.append(found[3])
        for segment in missing:
            if len(segment) > 100:
                del known[segment]
        for segments in lists:
            places = list(map(self.places.__getitem__, segments))
            if self.broken and not self.broken.isdisjoint(places):
                places = []
            self.digests.append(hashlib.sha256(";".join(map(self.texts.__getitem__, places)).encode()).hexdigest() if places else "")
            self.documents.append(np.array(places, np.int32))
        self.keys.append(keys)
        self.size += sum(len(text or "") for text in texts)

    def rows(self) -> Iterator[pa.RecordBatch]:
        """One row per document, and one with the block's pairs and the links of its segments."""
        if not self.keys:
            return
        n_links = np.array([len(s[4]) // 8 for s in self.segments], np.int64)
        sums = [np.array([s[k] for s in self.segments], np.int64) for k in range(3)] + [n_links]
        ends = np.cumsum([0, *map(len, self.documents)])
        places = np.concatenate(self.documents)
        keys, n = pa.concat_arrays(self.keys), len(self.documents)
        totals = [pa.array([int(column[places[a:b]].sum()) for a, b in zip(ends[:-1], ends[1:])], pa.int64()) for column in sums]
        yield pa.RecordBatch.from_arrays(
            [pa.array([self.number] * n, pa.int64()), keys, *totals, pa.array(self.digests),
             pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(places)),
             pa.nulls(n, pa.list_(pa.int32())), pa.nulls(n, pa.list_(pa.int64())), pa.nulls(n, pa.list_(pa.int64()))], BLOCK_COLUMNS)

        used = np.bincount(places, minlength=len(self.segments))
        pairs, place = np.unique(np.frombuffer(b"".join(s[4] for s in self.segments), np.int64), return_inverse=True)
        links = np.bincount(place, np.repeat(used, n_links), len(pairs)).astype(np.int64)
        one = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), pa.array(values))
        yield pa.RecordBatch.from_arrays(
            [pa.array([self.number], pa.int64()), pa.nulls(1, keys.type), *[pa.nulls(1, pa.int64())] * 4, pa.nulls(1, pa.string()),
             one(place.astype(np.int32)), one(n_links.astype(np.int32)), one(pairs), one(links)], BLOCK_COLUMNS)


def sums_between(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The sums of consecutive runs of ``values``."""
    return np.diff(np.concatenate([[0], np.cumsum(values)])[ends])


def link_values(rows: pa.Table, totals: pa.Table) -> pa.Table:
    """Finish the documents of a block with the corpus-wide totals of its pairs."""
    docs, whole = rows.filter(rows["pairs"].is_null()), rows.filter(rows["pairs"].is_valid())
    array = lambda table, name: table[name].combine_chunks().flatten().to_numpy()
    ends = lambda sizes: np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    of_links, of_docs = ends(array(whole, "sizes")), ends([len(p) for p in docs["places"]])
    found = []
    for name in ("is_best", "total"):
        values = np.zeros(len(array(whole, "pairs")), np.int64)
        values[totals["at"].to_numpy()] = totals[name].to_numpy()
        of_segment = sums_between(values[array(whole, "places")], of_links)
        found.append(pa.array(sums_between(of_segment[array(docs, "places")], of_docs)))
    columns = [docs[c] for c in ("doc_id", "n_a", "n_b", "n_groups", "n_links")]
    return pa.table([*columns, *found, docs["groups_sha256"]],
                    ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])


def alignment_report(docs: DataFrame, tokenizer: str, model: bytes) -> DataFrame:
    """How the tokens of each row of ``docs`` (``doc_id``, ``text``) align, and how usual its links are.

    Returns ``doc_id``, the numbers of tokens (``n_a``, ``n_b``), groups and links,
    ``n_best`` (links to the first tokenizer's id that the second one's id meets
    most often in the corpus, ties included), ``count_sum`` (how often the links'
    pairs meet, summed) and a digest of the groups. Texts without tokens (see
    ``align_texts``) have zeros and an empty digest.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, part = _aligner(tokenizer, model), TaskContext.get().partitionId()
        number = part << 32
        block = Block(aligner, number)
        for batch in batches:
            for part in small_parts(batch):
                block.add(part.column(0), part.column(1).to_pylist())
                if block.size >= BLOCK_BYTES:
                    yield from block.rows()
                    number += 1
                    block = Block(aligner, number)
        yield from block.rows()

    docs = docs.select("doc_id", "text")
    key_type = docs.schema["doc_id"].dataType.simpleString()
    counts = "n_a long, n_b long, n_groups long, n_links long"
    blocks = stored(docs.mapInArrow(run, f"block long, doc_id {key_type}, {counts}, groups_sha256 string, places array<int>, "
                                         "sizes array<int>, pairs array<long>, links array<long>"), "aligned_blocks")
    pairs = (blocks.where("pairs is not null").select("block", F.posexplode(F.arrays_zip("pairs", "links")).alias("at", "p"))
             .select("block", "at", F.col("p.pairs").alias("pair"), F.col("p.links").alias("links")).where("links > 0"))
    totals = pairs.groupBy("pair").agg(F.sum("links").alias("total"))
    most = F.max("total").over(Window.partitionBy(F.col("pair").bitwiseAND(0xFFFFFFFF)))
    totals = totals.withColumn("is_best", (F.col("total") == most).cast("long"))
    back = pairs.join(totals, "pair").select(F.col("block").alias("of_block"), "at", "total", "is_best")
    return (blocks.groupBy("block").cogroup(back.groupBy("of_block"))
            .applyInArrow(link_values, f"doc_id {key_type}, {counts}, n_best long, count_sum long, groups_sha256 string"))


def document_alignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the tokens of every document align."""
    tokenizer = read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    return alignment_report(read_table(spark, sf_dir, "documents"), tokenizer, read_model())
