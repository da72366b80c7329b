"""Removes long passages that occur more than once in a collection of texts.

A byte goes if some string of ``LENGTH`` bytes around it also starts anywhere
else, in another text or the same one. Sorting every suffix of every text
would find these strings but moves the data many times over, so the texts
are first cut into segments at places that their content chooses:

* Among the short runs of bytes inside a string, the one with the smallest
  hash is its anchor. Equal strings have equal anchors, wherever they occur.
  Neighbouring strings with the same anchor form a segment.
* A segment that occurs again as a whole is repeated. One whose anchor occurs
  nowhere else is not. This settles almost all of them by counting.
* The suffixes that start at the anchors of the other segments are sorted:
  sampled splitters divide them by their leading bytes, each range is put in
  order by multikey quicksort, and suffixes with the same anchor, which are
  now neighbours, are compared string by string. Equal leading bytes never
  lie on both sides of a splitter. An anchor with very many different
  surroundings would fill a range by itself; its strings are spread and
  counted one by one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.llm.hashing import ByteWindows, text_blocks
from kestrel.llm.storage import stored, with_plain_names
from kestrel.sources.tables import read_table

LENGTH = 200
ANCHOR = 104
# Different segments around one anchor that a single range may hold.
MAX_CROWD = 50_000


def segments(data: np.ndarray, where: np.ndarray) -> tuple[np.ndarray, ...]:
    """The segments of a block of texts.

    Returns for each its text, first byte in the block, number of strings,
    place of the anchor, hash of the anchor and hash of its bytes.
    """
    windows = ByteWindows(data)
    count = len(data) - LENGTH + 1
    owner = np.repeat(np.arange(len(where) - 1), np.diff(where))[:max(count, 0)]
    inside = np.flatnonzero(np.arange(len(owner)) + LENGTH <= where[1:][owner])
    if not len(inside):
        return (np.zeros(0, np.int64),) * 4 + (np.zeros(0, np.uint64),) * 2
    # Smallest hash in each string, the leftmost of equal ones: the place fills the lower half of the key.
    grams = windows.all_of(ANCHOR)
    key = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    width, span = LENGTH - ANCHOR + 1, 1
    while 2 * span <= width:
        key = np.minimum(key[:-span], key[span:])
        span *= 2
    if span < width:
        key = np.minimum(key[:span - width], key[width - span:])
    anchor = (key[inside] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.diff(anchor, prepend=-1))
    number = np.diff(first, append=len(anchor))
    start, anchor = inside[first], anchor[first]
    return owner[start], start, number, anchor, grams[anchor], windows.hashes(start, start + number + LENGTH - 1)


def _long(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64) if values.dtype == np.uint64 else values.astype(np.int64))


def _table(**columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([_long(c) for c in columns.values()], list(columns))


def count_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Anchor, content and number of copies of the segments in each batch of texts."""
    for batch in batches:
        found = [segments(data, where)[4:] for _, data, where in text_blocks(batch.column("text"))]
        if found:
            anchor, content = (np.concatenate(c) for c in zip(*found))
            content, at, copies = np.unique(content, return_index=True, return_counts=True)
            yield _table(anchor=anchor[at], content=content, copies=copies)


def locate_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Where each segment lies: the key of its text, first byte, number of strings and place of the anchor."""
    for batch in batches:
        keys = batch.column("text_key").to_numpy()
        for begin, data, where in text_blocks(batch.column("text")):
            text, start, number, anchor, _, content = segments(data, where)
            place = (start - where[text]) << 16 | number << 8 | (anchor - start)
            yield _table(content=content, text_key=keys[begin + text], place=place)


def cut_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the listed segments of each text, those of equal content once per batch."""
    for batch in batches:
        rows, seen = [], set()
        for key, text, places in zip(batch.column("text_key").to_pylist(), batch.column("text"), batch.column("places")):
            data = text.as_py().encode()
            for p in places.as_py():
                start, number, anchor = p["place"] >> 16, p["place"] >> 8 & 255, p["place"] & 255
                segment = data[start:start + number + LENGTH - 1]
                if not p["repeated"] or segment not in seen:
                    rows.append((key, start, anchor, p["crowd"], segment))
                    if p["repeated"]:
                        seen.add(segment)
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["text_key", "start", "anchor", "crowd", "segment"])


def multikey_quicksort(keys: np.ndarray) -> np.ndarray:
    """The order of the rows of ``keys``, compared column by column.

    Each step splits rows that agree so far by a pivot in the next column:
    smaller and larger ones are split again there, equal ones one column on.
    """
    order = np.arange(len(keys))
    todo = [(0, len(keys), 0)]
    while todo:
        low, high, depth = todo.pop()
        if high - low < 2 or depth == keys.shape[1]:
            continue
        part = order[low:high]
        if high - low <= 64:
            order[low:high] = part[np.lexsort(keys[part, depth:].T[::-1])]
            continue
        column = keys[part, depth]
        pivot = np.partition(column, len(column) // 2)[len(column) // 2]
        less, equal = column < pivot, column == pivot
        order[low:high] = np.concatenate([part[less], part[equal], part[~less & ~equal]])
        a, b = low + int(less.sum()), low + int(less.sum()) + int(equal.sum())
        todo += [(low, a, depth), (a, b, depth + 1), (b, high, depth)]
    return order


def segment_strings(segment: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All strings in a column of segments: number of the segment, offset in it, and hash; and the segments' offsets."""
    joined = np.frombuffer(b"".join(segment.to_pylist()), np.uint8)
    where = np.concatenate([[0], np.cumsum([len(s) for s in segment.to_pylist()])]).astype(np.int64)
    number = np.diff(where) - LENGTH + 1
    owner = np.repeat(np.arange(len(number)), number)
    offset = np.arange(len(owner)) - np.repeat(np.cumsum(number) - number, number)
    at = where[owner] + offset
    return owner, offset, ByteWindows(joined).hashes(at, at + LENGTH), where


def compare_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The strings that occur in two segments of a range of suffixes, as runs in their texts."""
    parts = [batch for batch in batches if len(batch)]
    if not parts:
        return
    table = pa.Table.from_batches(parts)
    anchor = table["anchor"].to_numpy()
    whole = table["segment"].combine_chunks()
    heads = b"".join(s[a:a + ANCHOR] for s, a in zip(whole.to_pylist(), anchor))
    keys = np.frombuffer(heads, ">u8").reshape(-1, ANCHOR // 8).astype(np.uint64)
    order = multikey_quicksort(keys)
    same = np.r_[False, (keys[order[1:]] == keys[order[:-1]]).all(axis=1)]
    group = np.cumsum(~same)
    # Groups of neighbours with one anchor are compared a bounded number of segments at a time.
    bounds = np.r_[np.flatnonzero(~same), len(order)]
    begin = 0
    while begin < len(bounds) - 1:
        end = max(begin + 1, int(np.searchsorted(bounds, bounds[begin] + 5_000, "right")) - 1)
        rows = order[bounds[begin]:bounds[end]]
        begin = end
        owner, offset, string, _ = segment_strings(whole.take(pa.array(rows)))
        _, at, copies = np.unique(string, return_inverse=True, return_counts=True)
        again = np.flatnonzero(copies[at] > 1)
        if len(again):
            head = np.flatnonzero(np.diff(owner[again] * (1 << 20) + offset[again], prepend=-2) != 1)
            first = again[head]
            source = rows[owner[first]]
            yield _table(text_key=table["text_key"].to_numpy()[source], start=table["start"].to_numpy()[source] + offset[first],
                         number=np.diff(head, append=len(again)))


def list_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per string of each segment: its hash and where it starts."""
    for batch in batches:
        owner, offset, string, _ = segment_strings(batch.column("segment"))
        yield _table(string=string, text_key=batch.column("text_key").to_numpy()[owner],
                     start=batch.column("start").to_numpy()[owner] + offset)


def keep_mask(size: int, spans: list[dict]) -> tuple[np.ndarray, int]:
    """Which bytes stay, and how many runs of bytes go."""
    edges = np.zeros(size + 1, np.int64)
    for span in spans:
        edges[span["start"]] += 1
        edges[span["start"] + span["number"] + LENGTH - 1] -= 1
    gone = np.cumsum(edges[:-1]) > 0
    return ~gone, int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1))


def with_repeats(docs: DataFrame) -> DataFrame:
    """All rows and columns of ``docs`` plus ``_spans``, the runs of repeated strings in ``text``.

    A run is its first byte and the number of strings that start in it; null
    means none. A null text counts as empty. Repeated rows are texts of their
    own, so each is a copy of the other.
    """
    names = docs.columns
    keyed = docs.withColumns({"text_key": F.xxhash64(*[F.col(c) for c in names if c in ("doc_id", "text")]),
                              "text": F.coalesce("text", F.lit(""))})
    slim = keyed.select("text_key", "text")

    counts = (slim.select("text").mapInArrow(count_segments, "anchor long, content long, copies long")
              .repartition("anchor").groupBy("anchor", "content").agg(F.sum("copies").alias("copies"))
              .withColumn("crowd", F.count("*").over(Window.partitionBy("anchor"))))
    marks = stored(counts.where("copies > 1 or crowd > 1").select("content", (F.col("copies") > 1).alias("repeated"), "crowd"),
                   "repeat_marks")
    places = stored(slim.mapInArrow(locate_segments, "content long, text_key long, place long").join(marks, "content")
                    .select("text_key", "place", "repeated", "crowd"), "repeat_places")

    open_places = places.where("crowd > 1").groupBy("text_key").agg(F.collect_list(F.struct("place", "repeated", "crowd")).alias("places"))
    suffixes = stored(slim.join(open_places, "text_key").mapInArrow(
        cut_segments, "text_key long, start long, anchor long, crowd long, segment binary"), "repeat_suffixes")
    few, many = suffixes.where(F.col("crowd") <= MAX_CROWD), suffixes.where(F.col("crowd") > MAX_CROWD)
    runs = "text_key long, start long, number long"
    head = F.expr(f"substring(segment, int(anchor) + 1, {ANCHOR})")
    compared = few.repartitionByRange(head).mapInArrow(compare_suffixes, runs)
    strings = many.mapInArrow(list_strings, "string long, text_key long, start long")
    again = strings.groupBy("string").count().where("count > 1").select("string")
    counted = strings.join(again, "string").select("text_key", "start", F.lit(1).cast("long").alias("number"))

    settled = places.where("repeated").select("text_key", F.shiftright("place", 16).alias("start"),
                                              F.shiftright("place", 8).bitwiseAND(255).alias("number"))
    spans = (settled.unionByName(compared).unionByName(counted).groupBy("text_key")
             .agg(F.collect_set(F.struct("start", "number")).alias("_spans")))
    return keyed.join(spans, "text_key", "left").select(*names, "_spans")


def repeat_report(docs: DataFrame) -> DataFrame:
    """What removing repeats does to each row of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, the bytes of the text, the bytes and runs removed, and
    the SHA-256 of the bytes that stay.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column(1), batch.column(2)):
                data = np.frombuffer(text.as_py().encode(), np.uint8)
                keep, n_spans = keep_mask(len(data), spans.as_py() or [])
                kept = data[keep].tobytes()
                rows.append((len(data), len(data) - len(kept), n_spans, hashlib.sha256(kept).hexdigest()))
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, zip(*rows))],
                                             ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    found = with_repeats(docs.select("doc_id", "text"))
    id_type = found.schema["doc_id"].dataType.simpleString()
    return found.mapInArrow(run, f"doc_id {id_type}, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def drop_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` without repeated passages; texts of which nothing but white space stays are dropped.

    Characters that a cut leaves incomplete are removed with it. Texts that
    had no repeats stay as they are, null and empty ones included. Other columns
    may have any names.
    """
    names = docs.columns
    at = names.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(at).to_pylist()
            spans = batch.column(batch.num_columns - 1)
            for row in np.flatnonzero(spans.is_valid()):
                data = np.frombuffer(texts[row].encode(), np.uint8)
                texts[row] = data[keep_mask(len(data), spans[int(row)].as_py())[0]].tobytes().decode("utf-8", "ignore")
            columns = batch.columns[:-1]
            columns[at] = pa.array(texts, pa.string())
            stays = np.array([bool(t and t.strip()) for t in texts], bool) | ~np.asarray(spans.is_valid())
            yield pa.RecordBatch.from_arrays(columns, names).filter(pa.array(stays))

    return with_repeats(with_plain_names(docs, "doc_id", "text")).mapInArrow(run, docs.schema)


def document_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What removing repeats does to every document."""
    return repeat_report(read_table(spark, sf_dir, "documents"))
