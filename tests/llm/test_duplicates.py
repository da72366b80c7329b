"""Near duplicates and repeated passages against brute-force versions on made-up texts."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from kestrel.llm import near_duplicates, repeats
from kestrel.llm.components import connected_components
from kestrel.llm.near_duplicates import keep_one_of_each_group, near_duplicate_groups, set_sketches
from kestrel.llm.sharding import deal_into_shards
from kestrel.session import limit_text_batches

DOCS = "doc_id long, text string, shingle string, set_id int"


def groups_by_hand(rows):
    sets = []
    for _, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    root = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                root = [root[j] if r == root[i] else r for r in root]
    first = {r: min(rows[k][0] for k in range(len(rows)) if root[k] == r) for r in root}
    return sorted((row[0], len(s), first[r]) for row, s, r in zip(rows, sets, root))


@pytest.fixture(scope="module")
def similar_texts():
    pick = random.Random(5)
    vocabulary = ["".join(pick.choice("abcdefgh") for _ in range(4)) for _ in range(300)]
    words = lambda n: [pick.choice(vocabulary) for _ in range(n)]
    texts = [None, "", " \n", "One two", "one TWO", "one"]
    for _ in range(10):
        base = words(pick.randint(5, 150))
        for _ in range(pick.randint(1, 12)):
            copy = list(base)
            for _ in range(pick.randint(0, len(base) // 18)):
                copy[pick.randrange(len(copy))] = pick.choice(vocabulary)
            texts.append(" ".join(words(pick.choice([0, 0, 15])) + copy))
    chain = words(100)  # neighbours are linked, the ends are not
    for _ in range(20):
        chain = chain[3:] + words(3)
        texts.append(" ".join(chain))
    rows = [(1000 - k, text, "x", 1) for k, text in enumerate(texts)]
    return rows + [rows[20]]


def test_groups_equal_brute_force(spark, similar_texts):
    found = near_duplicate_groups(spark.createDataFrame(similar_texts, DOCS))
    assert sorted(map(tuple, found.collect())) == groups_by_hand(similar_texts)


def test_sketches_differ_in_no_more_bits_than_sets_in_shingles():
    pick = np.random.default_rng(3)
    sets = [np.unique(pick.integers(0, 1 << 64, n, dtype=np.uint64)) for n in (0, 1, 40, 3000)]
    sets += [np.unique(np.concatenate([sets[3][k:], sets[2][:k]])) for k in (1, 9, 40)]
    first = np.concatenate([[0], np.cumsum([len(s) for s in sets])])
    sketches = [b"".join(v.to_bytes(8, "little", signed=True) for v in row.values())
                for row in set_sketches(np.concatenate(sets), first).to_pylist()]
    for a, x in zip(sets, sketches):
        for b, y in zip(sets, sketches):
            bits = (int.from_bytes(x) ^ int.from_bytes(y)).bit_count()
            assert bits <= len(np.setxor1d(a, b)) and (bits - len(np.setxor1d(a, b))) % 2 == 0


def test_one_text_of_each_group_stays(spark):
    text = "a b c d e f g h"
    docs = spark.createDataFrame([(3, text, "x", 1), (2, text.upper(), "y", 2), (9, "other", None, None), (None, None, None, None)], DOCS)
    kept = keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {2, 9, None}


def test_repeated_and_unnamed_rows_stay_once(spark):
    twice, named, unnamed = ("".join(f"{word}{k} " for k in range(60)) for word in ("twice", "named", "unnamed"))
    docs = spark.createDataFrame([(1, twice, "x", 1), (1, twice, "x", 1), (1, twice + "more", "x", 1), (1, "another text", "x", 1),
                                  (None, named, "x", 1), (5, named, "x", 1), (None, unnamed, "x", 1), (None, unnamed, "x", 1),
                                  (None, unnamed + "more", "x", 1)], DOCS)
    kept = keep_one_of_each_group(docs)
    rows = [(r.doc_id, r.text.split()[0]) for r in kept.collect()]
    assert sorted(rows, key=repr) == [(1, "another"), (1, "twice0"), (5, "named0"), (None, "unnamed0")]
    assert repeats.drop_repeats(kept).count() == 4


def test_no_documents(spark):
    empty = spark.createDataFrame([], DOCS)
    assert near_duplicate_groups(empty).count() == 0
    assert repeats.repeat_report(empty).count() == 0


def test_components_of_chain_and_star(spark):
    links = [(k, k + 1) for k in range(10, 40)] + [(100, k) for k in range(101, 120)] + [(7, 7), (11, 10)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {k: 10 for k in range(10, 41)} | {k: 100 for k in range(100, 120)}


def repeats_by_hand(texts):
    data = [(text or "").encode() for text in texts]
    count = Counter(d[k:k + 200] for d in data for k in range(len(d) - 199))
    for d in data:
        gone = np.zeros(len(d), bool)
        for k in range(len(d) - 199):
            if count[d[k:k + 200]] > 1:
                gone[k:k + 200] = True
        runs = int(np.count_nonzero(np.diff(gone.astype(int), prepend=0) == 1))
        yield len(d), int(gone.sum()), runs, hashlib.sha256(np.frombuffer(d, np.uint8)[~gone].tobytes()).hexdigest()


@pytest.mark.parametrize("max_crowd", [repeats.MAX_CROWD, 1])
def test_repeats_equal_brute_force(spark, monkeypatch, max_crowd):
    monkeypatch.setattr(repeats, "MAX_CROWD", max_crowd)
    pick = random.Random(3)
    words = lambda n: " ".join("".join(pick.choice("abcdeé") for _ in range(pick.randint(1, 8))) for _ in range(n))
    base = [words(120) for _ in range(5)]
    texts = [None, "", "x", "a" * 199, "b" * 200, "a" * 1000, "ab" * 400, (words(9) + " ") * 9, *base, *base[:2],
             words(30) + base[0] + words(20), base[1][:300] + "X" + base[1][301:], base[3][50:249] + words(3), base[3][50:251] + words(3)]
    for _ in range(40):
        copy = list(pick.choice(base))
        for _ in range(pick.randint(0, 3)):
            copy[pick.randrange(len(copy))] = pick.choice("xyz")
        texts.append("".join(copy))
    docs = spark.createDataFrame([(k, text, "x", 1) for k, text in enumerate(texts)], DOCS)
    found = {r[0]: tuple(r[1:]) for r in repeats.repeat_report(docs).collect()}
    assert found == dict(enumerate(repeats_by_hand(texts)))


def test_texts_lose_their_repeats(spark):
    shared, own = "shared words " * 1 + "é".join(map(str, range(90))), " only here"
    docs = spark.createDataFrame([(1, shared + own, "x", 1), (2, shared, "y", 2), (3, None, "z", 3), (4, "short", None, 4)], DOCS)
    kept = {r.doc_id: r.text for r in repeats.drop_repeats(docs).collect()}
    assert kept == {1: own, 3: "", 4: "short"}


def test_multikey_quicksort_orders_rows():
    keys = np.random.default_rng(1).integers(0, 3, (3000, 6)).astype(np.uint64)
    assert keys[repeats.multikey_quicksort(keys)].tolist() == sorted(keys.tolist())


def test_other_columns_may_have_any_names(spark):
    names = ["text_key", "_spans", "component", "first", "stays", "shard", "slot", "_row", "_from", "_key", "_part", "_place", "other_3"]
    words = [" ".join(f"{word}{k}" for k in range(60)) for word in ("one", "two")]
    texts = [words[0], words[0] + " more", words[0] + " and " + words[1], None]
    rows = [(k, text, *range(10 * k, 10 * k + len(names))) for k, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, " + ", ".join(f"{n} int" for n in names))
    for stage, kept in ((keep_one_of_each_group, {0, 2, 3}), (repeats.drop_repeats, {1, 2, 3})):
        found = stage(docs)
        assert found.columns == docs.columns and {r.doc_id for r in found.collect()} == kept
        assert all(tuple(r)[2:] == rows[r.doc_id][2:] for r in found.collect())
    dealt = deal_into_shards(docs, 2)
    others = [n for n in names if n not in ("shard", "slot")]
    assert dealt.columns == ["doc_id", "text", *others, "shard", "slot"]
    assert all([r[n] for n in others] == [rows[r.doc_id][2 + names.index(n)] for n in others] for r in dealt.collect())


def test_shingles_are_counted_across_batches():
    text = pa.RecordBatch.from_pydict({"text": ["one two three four five six"]})
    other = pa.RecordBatch.from_pydict({"text": ["zero one two three four five"]})
    found = [row for part in near_duplicates.count_shingles(iter([text, other])) for row in part.to_pylist()]
    assert [row["texts"] for row in found] == [2]


def test_long_texts_travel_in_small_batches(spark):
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(key)
    try:
        limit_text_batches(spark)
        texts = spark.range(0, 40, 1, 1).selectExpr("repeat('x', 1000000) AS text")
        sizes = texts.mapInArrow(lambda batches: (pa.RecordBatch.from_pydict({"size": [b.nbytes]}) for b in batches), "size long").collect()
    finally:
        spark.conf.set(key, before)
    assert sum(row.size for row in sizes) >= 40_000_000 and max(row.size for row in sizes) < 6_000_000
