"""Encodes texts to SentencePiece ids and back.

The model files are byte-pair vocabularies: a text's pieces are those that
merging neighbours by priority gives. Two pieces may follow each other only
if merging their joined text would leave exactly these two, and a sequence in
which every neighbouring pair may follow is the merged text itself. So the
encoding is a path through a trellis with one node per position, found from
left to right: the node keeps the last piece of the text up to it.

Only nodes within one maximum piece length can still be continued. Once their
paths all run through one position, the ids before it are final and are put
out, so the memory for a text without any blank stays small. Words and the
punctuation between them always meet at such a position, so texts are cut
there first and the ids of frequent words are remembered.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from kestrel.sources.tables import read_table

BLANK = "▁"
LETTERS = "A-Za-zÀ-ÖØ-öø-ɏ"
MODEL_FILE = "piece_bpe_32k.model"
REMEMBERED_WORDS = 200_000  # twice as many while older ones are given up
REMEMBERED_CHARS = 50  # longer words are not remembered


class PieceCodec:
    """Encoder and decoder for one byte-pair SentencePiece model."""

    def __init__(self, model: bytes):
        sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(sp.get_piece_size())
        self.byte_ids = {int(sp.id_to_piece(i)[3:5], 16): i for i in ids if sp.is_byte(i)}
        special = {i for i in ids if sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i)}
        self.pieces = {sp.id_to_piece(i): i for i in ids if i not in special}
        self.priority = {piece: sp.get_score(i) for piece, i in self.pieces.items()}
        self.longest = max(map(len, self.pieces))
        self.bytes_of = [b"" if i in special else sp.id_to_piece(i).replace(BLANK, " ").encode() for i in ids]
        for value, i in self.byte_ids.items():
            self.bytes_of[i] = bytes([value])
        # Every path has a boundary between a letter and another character, blanks before a word excepted.
        if any(re.search(f"[{LETTERS}][^{LETTERS}]|[^{LETTERS}{BLANK}][{LETTERS}{BLANK}]|\n", p) for p in self.pieces):
            raise ValueError("the model has pieces that span words and punctuation")
        self.words = re.compile(f"{BLANK}*[{LETTERS}]+|{BLANK}*[^{BLANK}\n{LETTERS}]+|{BLANK}+|\n")
        self.may_follow = lru_cache(1 << 17)(lambda a, b: self.merged(a + b) == [a, b])
        self.pieces = {piece: i for piece, i in self.pieces.items() if self.merged(piece) == [piece]}
        self.endings = {piece[k:] for piece in self.pieces for k in range(len(piece))}
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def merged(self, text: str) -> list[str]:
        """Merge neighbours, best piece first and leftmost among equals; for texts of two pieces at most."""
        parts = list(text)
        while True:
            best = max(((self.priority[a + b], -k) for k, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.priority),
                       default=None)
            if best is None:
                return parts
            k = -best[1]
            parts[k:k + 2] = [parts[k] + parts[k + 1]]

    def piece_ids(self, piece: str) -> list[int]:
        """The id of a piece, or those of its bytes if the vocabulary lacks the character."""
        known = self.pieces.get(piece)
        return [known] if known is not None else [self.byte_ids[b] for b in piece.encode()]

    def path_ids(self, text: str) -> Iterator[int]:
        """Ids of a text, put out as soon as all open paths agree on them."""
        last = {0: ""}  # position: the piece that ends there
        done, check = 0, 4 * self.longest
        for end in range(1, len(text) + 1):
            fitting, begin = [text[end - 1]], end - 2  # a character that is no piece still stands alone
            while begin >= done and (piece := text[begin:end]) in self.endings:
                if piece in self.pieces:
                    fitting.append(piece)
                begin -= 1
            for piece in reversed(fitting):
                before = last[end - len(piece)]
                if not before or self.may_follow(before, piece):
                    last[end] = piece
                    break
            if end - done >= check:
                # Walk back from every node that can still be continued, the latest first, until one is left.
                open_nodes = set(range(end - self.longest + 1, end + 1))
                while len(open_nodes) > 1:
                    k = max(open_nodes)
                    open_nodes.remove(k)
                    open_nodes.add(k - len(last[k]))
                agreed = open_nodes.pop()
                if agreed > done:
                    yield from self.back(last, agreed, done)
                    last = {k: piece for k, piece in last.items() if k >= agreed}
                    done = agreed
                check = end - done + self.longest
        yield from self.back(last, len(text), done)

    def back(self, last: dict[int, str], end: int, begin: int) -> list[int]:
        """Ids of the path from ``begin`` to ``end``."""
        found = []
        while end > begin:
            found.append(last[end])
            end -= len(last[end])
        return list(chain.from_iterable(map(self.piece_ids, reversed(found))))

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text; an empty text has none."""
        words = self.words.findall(BLANK + text.replace(" ", BLANK)) if text else []
        new = set(words).difference(self.known)
        for word in new:
            self.known[word] = self.older.get(word) or array("i", self.path_ids(word)).tobytes()
        ids = np.frombuffer(b"".join(map(self.known.__getitem__, words)), np.int32)
        for word in new:
            if len(word) > REMEMBERED_CHARS:
                del self.known[word]
        if len(self.known) > REMEMBERED_WORDS:
            self.known, self.older = {}, self.known
        return ids

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``; bytes that are no UTF-8 become replacement characters."""
        return b"".join(map(self.bytes_of.__getitem__, ids.tolist()))[1:].decode("utf-8", "replace")


@lru_cache(1)
def _codec(model: bytes) -> PieceCodec:
    """The codec of a Python worker, kept with its remembered words between tasks."""
    return PieceCodec(model)


def read_model(path: str | None = None) -> bytes:
    """The bytes of a model file; by default the one in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as f:
        return f.read()


def encode_texts(docs: DataFrame, model: bytes) -> DataFrame:
    """``doc_id``, ``ids`` and ``n_ids`` for each row of ``docs`` (``doc_id``, ``text``).

    Null and empty texts have no ids; every row, repeated ones included, keeps
    its own. Other columns are ignored. The model travels with the tasks.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model)
        for batch in batches:
            for part in (batch.slice(k, 500) for k in range(0, len(batch), 500)):
                ids = [codec.encode(t.as_py() or "") for t in part.column(1)]
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))
                yield pa.RecordBatch.from_arrays([part.column(0), lists, pa.array(np.diff(ends))], ["doc_id", "ids", "n_ids"])

    source = docs.select("doc_id", "text")
    return source.mapInArrow(run, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, ids array<int>, n_ids int")


def decode_ids(encoded: DataFrame, model: bytes) -> DataFrame:
    """``doc_id`` and ``text`` for each row of ``encoded`` (``doc_id``, ``ids``); null ids give an empty text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model)
        for batch in batches:
            texts = [codec.decode(ids.values.to_numpy(zero_copy_only=False)) if ids.is_valid else "" for ids in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["doc_id", "text"])

    source = encoded.select("doc_id", "ids")
    return source.mapInArrow(run, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, text string")


def document_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The SentencePiece ids of every document."""
    return encode_texts(read_table(spark, sf_dir, "documents"), read_model())
