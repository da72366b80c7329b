"""Writes documents as token ids to ORC files, and reads them back.

The files hold the documents in ascending order of ``doc_id``. ORC stores the
ids as runs and packed integers, in stripes that tasks can read on their own.
Each stripe knows the range of its document ids and has a Bloom filter of
them, so a reader that wants a few documents skips nearly everything else.

Each row also has the number of its file's part and of the ids before it in
that part. A small table beside the files says where every part begins in the
whole sequence, so no row has to be rewritten to know its place.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.normalizers import Sequence
from tokenizers.pre_tokenizers import ByteLevel

from kestrel.session import run_folder
from kestrel.sources.tables import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2
STRIPE_BYTES = 64 << 20
INDEX_ROWS = 1000  # rows per index entry and Bloom filter; ORC allows no fewer
REMEMBERED_WORDS = 500_000
PIECE_CHARS = 1 << 18  # characters of text encoded at once

# Letters of Latin-1 in lower case, and its white space.
LETTERS, BLANKS = "a-zªµºß-öø-ÿ", "\t-\r \x85\xa0"
WORD = re.compile(f"[^{BLANKS}{LETTERS}]*[{LETTERS}]+|[^{BLANKS}{LETTERS}]+")
LATIN = re.compile(f"[{LETTERS}]+")


class TextEncoder:
    """Encodes texts with a tokenizer, each to the bytes of its ids as little-endian 32-bit integers.

    If the tokenizer drops white space, words are encoded on their own, and the
    ids of frequent ones are remembered. If it ignores case too, texts in Latin
    letters are lowered first and cut after each word, so that a word has the
    same ids at the beginning of a sentence and before a comma; such words need
    none of the tokenizer's own preparation. Very long texts are handled piece
    by piece. With other tokenizers, texts are encoded whole.
    """

    def __init__(self, tokenizer: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.tokenizer, self.bare = Tokenizer.from_str(tokenizer), Tokenizer.from_str(tokenizer)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        blank, both, *words = self.encode_all([" ", "AbÉ, ba", "AbÉ", ",", "ba"])
        self.by_word = not blank and both == b"".join(words)
        self.bare.normalizer = Sequence([])
        self.bare.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)
        self.latin = self.by_word and self.encode_all(["ABCÀÉÑØ", "straße", "Word"]) == self.encode_words(["abcàéñø", "straße", "word"])
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def encode_all(self, texts: list[str]) -> list[bytes]:
        return [array("I", found.ids).tobytes() for found in self.tokenizer.encode_batch(texts, add_special_tokens=False)]

    def encode_words(self, words: list[str]) -> list[bytes]:
        """The ids of words in lower-case Latin letters, all in one go: each id comes with the number of its word."""
        found = self.bare.encode_batch([words], is_pretokenized=True, add_special_tokens=False)[0]
        ids = array("I", found.ids).tobytes()
        ends = (4 * np.searchsorted(np.array(found.word_ids, np.int64), np.arange(len(words) + 1))).tolist()
        return [ids[a:b] for a, b in zip(ends, ends[1:])]

    def words(self, text: str) -> list[str]:
        """The words whose ids, one after the other, are those of the text."""
        if not self.by_word:
            return [text]
        if self.latin and not any(token in text for token in self.special):
            try:
                text.encode("latin-1")
                return WORD.findall(text.lower())
            except UnicodeEncodeError:
                pass
        return text.split(" ")

    def learn(self, words: list[str]) -> None:
        """Take the ids of new words into ``known``."""
        old = self.older.keys() & words
        self.known.update((word, self.older[word]) for word in old)
        new = [word for word in words if word not in old]
        latin = [word for word in new if self.latin and LATIN.fullmatch(word)]
        if latin:
            self.known.update(zip(latin, self.encode_words(latin)))
        other = [word for word in new if word not in self.known]
        self.known.update(zip(other, self.encode_all(other)))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text."""
        if len(self.known) > REMEMBERED_WORDS:
            self.known, self.older = {}, self.known
        lists = list(map(self.words, texts))
        new = list(set(chain.from_iterable(lists)).difference(self.known))
        self.learn(new)
        found = [b"".join(map(self.known.__getitem__, words)) for words in lists]
        for word in new:
            if len(word) > 100:
                del self.known[word]
        return found

    def encode_pieces(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text, with a limited number of characters in work at once."""
        waiting, size = [], 0
        for text in texts:
            if self.by_word and len(text) > PIECE_CHARS:
                yield from self.encode(waiting)
                waiting, size, begin, parts = [], 0, 0, []
                while begin < len(text):
                    end = text.find(" ", begin + PIECE_CHARS)
                    end = len(text) if end < 0 else end
                    parts += self.encode([text[begin:end]])
                    begin = end + 1
                yield b"".join(parts)
                continue
            waiting.append(text)
            size += len(text)
            if size > PIECE_CHARS:
                yield from self.encode(waiting)
                waiting, size = [], 0
        yield from self.encode(waiting)


@lru_cache(1)
def _encoder(tokenizer: str) -> TextEncoder:
    """The encoder of a Python worker, kept with its remembered words between tasks."""
    return TextEncoder(tokenizer)


def read_tokenizer(path: str | None = None) -> str:
    """The contents of a tokenizer file; by default the one in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as f:
        return f.read()


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, end_id: int = END_ID, stripe_bytes: int = STRIPE_BYTES) -> None:
    """Encode ``docs`` (``doc_id``, ``text``) into a new ``folder``, each text followed by ``end_id``.

    Every row is written, repeated ones too. Rows without ``doc_id`` come first;
    those with the same one are in a fixed order. Null and empty texts have the
    end id only. Other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, at = _encoder(tokenizer), TaskContext.get().partitionId(), 0
        end = array("I", [end_id]).tobytes()
        for batch in batches:
            for rows in (batch.slice(k, 500) for k in range(0, len(batch), 500)):
                found = [ids + end for ids in encoder.encode_pieces([text or "" for text in rows.column(1).to_pylist()])]
                sizes = np.array([len(ids) // 4 for ids in found])
                ends = np.concatenate([[0], np.cumsum(sizes)])
                lists = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(np.frombuffer(b"".join(found), np.int32)))
                yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(np.full(len(rows), part, np.int32)), pa.array(at + ends[:-1]),
                                                  pa.array(sizes), lists], ["doc_id", "part", "at", "n_tokens", "ids"])
                at += int(ends[-1])

    source = docs.select("doc_id", "text")
    ordered = source.orderBy("doc_id", F.xxhash64("text"))
    encoded = ordered.mapInArrow(run, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, part int, at long, n_tokens long, ids array<int>")
    (encoded.write.option("orc.stripe.size", stripe_bytes).option("orc.create.index", "true").option("orc.row.index.stride", INDEX_ROWS)
     .option("orc.bloom.filter.columns", "doc_id").option("orc.bloom.filter.fpp", "0.01").orc(f"{folder}/tokens"))
    written = docs.sparkSession.read.schema("part int, n_tokens long").orc(f"{folder}/tokens")
    # One row per part, so a single task can add them up.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    (written.groupBy("part").agg(F.sum("n_tokens").alias("n_tokens"))
     .select("part", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("part_start")).write.orc(f"{folder}/parts"))


def read_token_files(spark: SparkSession, folder: str, doc_ids: list[int] | None = None) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and ``ids`` of the documents in ``folder``, or only of some.

    ``start`` is the number of ids in all documents before. With ``doc_ids``,
    stripes and row groups that can't hold any of them are skipped.
    """
    rows = spark.read.orc(f"{folder}/tokens")
    if doc_ids is not None:
        rows = rows.where(F.col("doc_id").isin(doc_ids))
    parts = spark.read.schema("part int, part_start long").orc(f"{folder}/parts")
    return rows.join(parts, "part").select("doc_id", (F.col("part_start") + F.col("at")).alias("start"), "n_tokens", "ids")


def with_checksums(tokens: DataFrame) -> DataFrame:
    """``tokens`` with ``ids_crc32`` in place of ``ids``: the checksum of the ids as little-endian 32-bit integers."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(3)
            ends = ids.offsets.to_numpy()
            data = np.ascontiguousarray(ids.values.to_numpy(), "<i4")
            sums = [zlib.crc32(data[a:b]) for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    tokens = tokens.select("doc_id", "start", "n_tokens", "ids")
    return tokens.mapInArrow(run, f"doc_id {tokens.schema['doc_id'].dataType.simpleString()}, start long, n_tokens long, ids_crc32 long")


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write every document's ids to token files; place, number and checksum of the ids read back."""
    folder = run_folder(spark, "token_files")
    write_token_files(read_table(spark, sf_dir, "documents"), read_tokenizer(), folder)
    return with_checksums(read_token_files(spark, folder))
