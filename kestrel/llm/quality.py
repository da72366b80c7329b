"""Quality rules for text: word counts, repetition, and how well a text compresses.

A text that repeats itself compresses to a few per cent of its size, and
random characters or encoded data hardly compress at all; prose lies in
between. Short texts compress less than long ones, so each range of lengths
has its own band. Chunks of a fixed size are judged as well, up to the last
byte, which finds a text that is half prose and half filler.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession

from kestrel.sources.tables import read_table


class Band(NamedTuple):
    """Allowed compressed share for texts of at least ``min_bytes`` bytes."""

    min_bytes: int
    low: float
    high: float


BANDS = (
    Band(0, 0.0, 2.0),  # too short for a ratio to say anything
    Band(200, 0.48, 0.95),
    Band(500, 0.47, 0.85),
    Band(1000, 0.44, 0.78),
    Band(2000, 0.42, 0.74),
    Band(4000, 0.40, 0.72),
    Band(8000, 0.37, 0.70),
    # The longer a text, the more of it was said before: clean licences of 11 to 35 kB come down to 0.33,
    # a manual of 300 kB to 0.31.
    Band(10_000, 0.32, 0.70),
    Band(100_000, 0.29, 0.70),
    Band(1_000_000, 0.26, 0.70),
)
CHUNK_BYTES = 4096
CHUNK_BAND = Band(CHUNK_BYTES, 0.38, 0.74)
# Share of a text's bytes whose chunks may lie outside the chunk band.
MAX_BAD_SHARE = 0.25

SPACES = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
            "base_failed boolean, kept boolean")


def repeated_words(words: list[bytes], size: int = 3) -> int:
    """Number of words that lie in a window of ``size`` words found twice or more."""
    windows = list(zip(*(words[k:] for k in range(size))))
    if len(set(windows)) == len(windows):
        return 0
    count = Counter(windows)
    covered = end = 0
    for start, window in enumerate(windows):
        if count[window] > 1:
            covered += start + size - max(start, end)
            end = start + size
    return covered


def repeated_lines(text: str) -> int:
    """Number of lines with a word that are equal to an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    return len(lines) - len(set(lines))


def compresses_like_prose(data: bytes, packer: zstandard.ZstdCompressor) -> bool:
    """Whether the whole text and most of its chunks lie in their bands.

    The last chunk covers the text's final bytes. It overlaps the one before
    and counts only for the bytes that it adds.
    """
    band = next(b for b in reversed(BANDS) if len(data) >= b.min_bytes)
    if band.min_bytes and not band.low <= len(packer.compress(data)) / len(data) <= band.high:
        return False
    bad = 0
    for end in range(CHUNK_BYTES, len(data) + CHUNK_BYTES, CHUNK_BYTES) if len(data) >= CHUNK_BYTES else ():
        added = CHUNK_BYTES - max(0, end - len(data))
        end = min(end, len(data))
        if not CHUNK_BAND.low <= len(packer.compress(data[end - CHUNK_BYTES:end])) / CHUNK_BYTES <= CHUNK_BAND.high:
            bad += added
    return bad <= MAX_BAD_SHARE * len(data)


def measure(text: str | None, packer: zstandard.ZstdCompressor) -> tuple:
    """The values of ``MEASURES`` for one text."""
    text = text or ""
    data = text.encode()
    words = data.split()  # bytes split at exactly the six ASCII white-space characters
    repeats = repeated_words(words)
    failed = len(words) < MIN_WORDS or 100 * repeats > MAX_REPEAT_PERCENT * len(words)
    return (len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)), repeated_lines(text),
            repeats, failed, not failed and compresses_like_prose(data, packer))


def text_quality(docs: DataFrame) -> DataFrame:
    """Measures and verdict for each row of ``docs`` (``doc_id``, ``text``).

    Other columns are ignored. A null or empty text has no words and fails;
    rows with equal texts get equal values, each row its own.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=3)
        for batch in batches:
            columns = zip(*(measure(t.as_py(), packer) for t in batch.column(1)))
            kinds = [pa.int64()] * 5 + [pa.bool_()] * 2
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns, kinds)],
                                             ["doc_id", *(m.split()[0] for m in MEASURES.split(", "))])

    source = docs.select("doc_id", "text")
    return source.mapInArrow(run, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, {MEASURES}")


def keep_good_texts(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text passes, with all of their columns."""
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=3)
        for batch in batches:
            yield batch.filter(pa.array([measure(t.as_py(), packer)[-1] for t in batch.column(at)], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality measures and verdict for every document."""
    return text_quality(read_table(spark, sf_dir, "documents"))
