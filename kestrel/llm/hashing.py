"""Hashes of words, word shingles and byte windows, for whole batches of texts at once.

Texts arrive as Arrow string columns, that is as one run of UTF-8 bytes with
the offset of each text in it. NumPy works on that run directly, so no
Python code runs per word or per byte. The hashes are 64-bit polynomials over
a random value per byte, followed by a mixing step.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Bytes handled at once; a longer text is a block of its own.
BLOCK_BYTES = 1 << 17

_random = np.random.default_rng(20240607)
_BYTE_VALUE = _random.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = int(_random.integers(1, 1 << 61, dtype=np.uint64)) * 8 + 5
_STEPS = _random.integers(1, 1 << 63, 16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

_SPACES = np.zeros(256, bool)
_SPACES[[0x20, *range(0x09, 0x0E)]] = True
# White space and ASCII punctuation: what stands between words if spelling alone counts.
_SIGNS = np.array([k < 128 and not chr(k).isalnum() for k in range(256)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32

_powers = {+1: np.ones(1, np.uint64), -1: np.ones(1, np.uint64)}


def _power(n: int, sign: int = 1) -> np.ndarray:
    """The first ``n`` powers of the base, or of its inverse modulo 2**64."""
    have = _powers[sign]
    if len(have) < n:
        step = np.uint64(_BASE if sign > 0 else pow(_BASE, -1, 1 << 64))
        size = max(n, BLOCK_BYTES + 1)
        have = np.full(size, step, np.uint64)
        have[0] = 1
        have = np.multiply.accumulate(have)
        if size <= 4 * BLOCK_BYTES:  # tables for a rare long text are not kept
            _powers[sign] = have
    return have[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the information of each 64-bit value over all of its bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def text_blocks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into blocks of whole texts.

    Yields the position of the block's first text, the bytes of its texts
    joined, and the offsets of the texts in them (one more than texts). A
    null counts as an empty text.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return
    kind = np.int64 if pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type) else np.int32
    _, where, data = texts.buffers()
    where = np.frombuffer(where, kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(where, where[first] + BLOCK_BYTES, "right")) - 1)
        yield first, data[where[first]:where[last]], where[first:last + 1] - where[first]
        first = last
    # Workers live on between tasks, and Arrow would keep the memory of earlier batches for itself.
    pa.default_memory_pool().release_unused()


def word_hashes(data: np.ndarray, where: np.ndarray, lower: bool = True,
                bare: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash the words of a block: runs of bytes other than ASCII white space.

    With ``bare``, ASCII punctuation separates words as well. Returns the hash of each word in order, the position of its first byte,
    and for each text the number of its first word (one more than texts).
    """
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(len(where), np.int64)
    if lower:
        data = _LOWER[data]
    apart = _SIGNS if bare else _SPACES
    inside = ~apart[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    heads = where[:-1][where[:-1] < len(data)]
    begins[heads] = inside[heads]
    starts = np.flatnonzero(begins)
    first = np.searchsorted(starts, where)
    if not len(starts):
        return np.zeros(0, np.uint64), starts, first
    sums = np.add.reduceat(np.where(apart, np.uint64(0), _BYTE_VALUE)[data] * _power(len(data)), starts)
    return mix(sums * _power(len(data), -1)[starts]), starts, first


def shingle_hashes(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash every run of ``size`` words inside one text.

    Returns the hashes and the number of the text each belongs to. A text
    with fewer words, but at least one, gives one hash of its whole sequence.
    """
    count = np.diff(first)
    if not len(words):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    total = np.zeros(len(words), np.uint64)
    for k in range(size):
        total += padded[k:k + len(words)] * _STEPS[k]
    owner = np.repeat(np.arange(len(count)), count)
    whole = np.arange(len(words)) + size <= first[1:][owner]
    out, texts = mix(total[whole]), owner[whole]
    short = np.flatnonzero((count > 0) & (count < size))
    if len(short):
        few = [mix(np.array([sum(int(w) * int(_STEPS[k]) for k, w in enumerate(words[first[t]:first[t + 1]])) + int(count[t])
                             & 0xFFFFFFFFFFFFFFFF], np.uint64))[0] for t in short]
        out, texts = np.concatenate([out, np.array(few, np.uint64)]), np.concatenate([texts, short])
        order = np.argsort(texts, kind="stable")
        out, texts = out[order], texts[order]
    return out, texts


class ByteWindows:
    """Hashes of any byte range of a block, each in constant time."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUE[data] * _power(len(data)), out=self.sums[1:])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * _power(len(self.sums), -1)[starts])

    def all_of(self, length: int) -> np.ndarray:
        """The hash of each window of ``length`` bytes, by its first byte."""
        n = len(self.sums) - length
        if n <= 0:
            return np.zeros(0, np.uint64)
        return mix((self.sums[length:] - self.sums[:n]) * _power(n, -1))
