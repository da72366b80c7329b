"""Quality rules, licences, SentencePiece, benchmark leaks and toxicity on made-up texts."""

import base64
import os
import random
import re
from collections import Counter
from itertools import groupby

import sentencepiece
import pyarrow as pa
import pytest

from kestrel.llm import decontamination, quality
from kestrel.llm.decontamination import ItemIndex, drop_leaked_texts, find_leaks, split_item
from kestrel.llm.licenses import TEMPLATES, find_licenses
from kestrel.llm.sentencepiece import MODEL_FILE, PieceCodec, decode_ids, encode_texts, read_model
from kestrel.llm.toxicity import build_automaton, fold, toxic_weight, toxicity_scores

DOCS = "doc_id long, text string, kept string"


def prose(pick, n):
    parts = ["th", "an", "er", "ing", "ou", "sta", "ble", "re", "on", "wh", "ed", "mi", "co", "la"]
    return " ".join("".join(pick.choice(parts) for _ in range(pick.randint(1, 4))) for _ in range(n))


def letters(pick, n):
    return " ".join("".join(pick.choices("etaoinshrdlucmfwygpbvk", k=pick.randint(1, 9))) for _ in range(n))


def measures_by_hand(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(tuple(words[k:k + 3]) for k in range(len(words) - 2))
    repeated = {k + j for k in range(len(words) - 2) if windows[tuple(words[k:k + 3])] > 1 for j in range(3)}
    lines, seen, again = (text or "").split("\n"), set(), 0
    for line in lines:
        if re.search(r"[^\x20\x09-\x0D]", line):
            again += line in seen
            seen.add(line)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), again, len(repeated),
            len(words) < 50 or 100 * len(repeated) > 50 * len(words))


def test_quality_measures_and_verdicts(spark):
    pick = random.Random(1)
    clean = letters(pick, 700)
    noise = " ".join("".join(chr(pick.randint(33, 0x4FF)) for _ in range(40)) for _ in range(80))
    texts = [None, "", "\n \n", "a b c a b c a", "x\u00a0y\u2003z\x1cq", "same line\nsame line\n\n\nsame line ", clean, clean[:900],
             "#tag " * 60, noise, clean + "\n" + "again and again " * 900, "é*" * 30000]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], DOCS)
    rows = {r.doc_id: r for r in quality.text_quality(docs).collect()}
    assert [tuple(rows[k])[1:7] for k in range(len(texts))] == [measures_by_hand(t) for t in texts]
    assert [k for k in rows if rows[k].kept] == [6, 7]
    assert {r.doc_id for r in quality.keep_good_texts(docs).collect()} == {6, 7}


def test_compression_rejects_repetition_with_changing_words():
    packer = quality.zstandard.ZstdCompressor(level=3)
    pick = random.Random(2)
    table = " ".join(f"item {k} costs {k + 1} coins" for k in range(2000)).encode()
    assert not quality.compresses_like_prose(table, packer)
    assert not quality.compresses_like_prose(bytes(pick.choices(range(256), k=5000)), packer)
    assert quality.compresses_like_prose(letters(pick, 3000).encode(), packer)


def test_long_prose_may_compress_further():
    pick = random.Random(12)
    phrases = [letters(pick, 4) for _ in range(8000)]
    text = ". ".join(pick.choices(phrases, k=12000)).encode()
    packer = quality.zstandard.ZstdCompressor(level=3)
    assert 0.30 < len(packer.compress(text)) / len(text) < 0.36
    assert quality.compresses_like_prose(text, packer)
    assert not quality.compresses_like_prose(text[:60000] * 5, packer)


def test_encoded_data_at_the_end_is_found():
    pick = random.Random(13)
    packer = quality.zstandard.ZstdCompressor(level=3)
    text = letters(pick, 1000).encode()[:4096]
    encoded = base64.b64encode(pick.randbytes(4000))  # made up for the test
    assert quality.compresses_like_prose(text + encoded[:100], packer)
    assert not quality.compresses_like_prose(text + encoded[:4095], packer)
    assert not quality.compresses_like_prose(text + encoded[:4096], packer)


def test_licences(spark):
    texts = ["some words\nreleased under the  MIT license\nmore", None, "", "the license of the MIT was released", "MIT",
             "intro\n\nPermission to use, copy, modify, and/or distribute this software for any purpose\nwith or without fee is hereby "
             "granted, provided that the above copyright\nnotice and this permission notice appear in all copies.\n\nrest",
             "This work is licensed under the GNU General Public License, version 3."]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], DOCS)
    assert {(r.doc_id, r.license) for r in find_licenses(docs).collect()} == {(0, "MIT"), (5, "ISC"), (6, "GPL-3.0")}
    assert find_licenses(docs.limit(0)).count() == 0


def test_licence_notices_inside_longer_passages(spark):
    header = """/*
 * frobnicate.c - turns knobs
 *
 * This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation, either version 3 of the License, or
 * (at your option) any later version.
 *
 * This program is distributed in the hope that it will be useful, but
 * WITHOUT ANY WARRANTY; without even the implied warranty of
 * MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.
 */
int knobs;"""
    texts = [header, "It turns knobs. Released under the MIT License. Patches are welcome at any time.",
             "This library is released under the MIT License.",
             "Code: released under the MIT License. Licensed under CC BY-SA 4.0. Released under the MIT License!",
             "The album was released under the label's own name in the spring of that year."]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], DOCS)
    found = {(r.doc_id, r.license): r for r in find_licenses(docs).collect()}
    assert {key: r.n_passages for key, r in found.items()} == {
        (0, "GPL-3.0"): 1, (1, "MIT"): 1, (2, "MIT"): 1, (3, "MIT"): 2, (3, "CC-BY-SA-4.0"): 1}
    assert found[1, "MIT"].passage == "Released under the MIT License."
    assert found[0, "GPL-3.0"].passage.startswith("This program is free software: you can redistribute it and/or modify\n * it")


def test_related_and_denied_licences(spark):
    notice = ("This {} is free software: you can redistribute it and/or modify it under the terms of the GNU {}General Public License as published by "
              "the Free Software Foundation, either version 3 of the License, or (at your option) any later version.")
    expected = {notice.format("program", ""): "GPL-3.0", notice.format("program", "Affero "): "AGPL-3.0", notice.format("library", "Lesser "): "LGPL-3.0",
                notice.format("program", "Lesser "): "LGPL-3.0", "All pictures are licensed under CC BY-NC-ND 4.0.": "CC-BY-NC-ND-4.0",
                "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License.": "CC-BY-NC-ND-4.0",
                "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0", "This project is not licensed under the terms of the MIT license.": None,
                "The code is not licensed under the terms of the MIT license.": None, "It isn't released under the MIT License.": None,
                "You may not copy it. Released under the MIT License.": "MIT"}
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(expected)], DOCS)
    found = {(r.doc_id, r.license) for r in find_licenses(docs).collect()}
    assert found == {(k, name) for k, name in enumerate(expected.values()) if name}


def best_licence_by_hand(text):
    """The highest score of any run of word pairs for any wording, and the licences that reach it."""
    pairs_of = lambda t: list(zip(words := re.findall(r"[^\W_]+", t.lower()), words[1:]))
    pairs, scores = pairs_of(text), {}
    for name, wordings in TEMPLATES.items():
        for known in (set(pairs_of(w)) for w in wordings):
            for start in range(len(pairs)):
                both, others = set(), 0
                for pair in pairs[start:]:
                    both, others = (both | {pair}, others) if pair in known else (both, others + 1)
                    scores[name] = max(scores.get(name, 0), 2 * len(both) / (len(known) + len(both) + others))
    top = max(scores.values(), default=0)
    return top, {name for name, score in scores.items() if score == top}


def test_best_licence_equals_every_run_compared(spark):
    pick = random.Random(8)
    texts = []
    for wording in (w for wordings in TEMPLATES.values() for w in wordings):
        words = prose(pick, 5).split() + wording.split() + prose(pick, 5).split()
        for _ in range(pick.randint(0, 5)):
            words[pick.randrange(len(words))] = pick.choice(["software", "license", "the", "4.0", ""])
        texts.append(" ".join(words))
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], DOCS)
    found = {k: max((r.score, r.license) for r in rows) for k, rows in groupby(sorted(find_licenses(docs).collect(), key=lambda r: r.doc_id), lambda r: r.doc_id)}
    for k, text in enumerate(texts):
        score, names = best_licence_by_hand(text)
        assert (k in found) == (score >= 0.8), text
        assert k not in found or (abs(found[k][0] - score) < 1e-9 and found[k][1] in names), text


def test_pieces_equal_the_tokenizer_library():
    codec = PieceCodec(read_model())
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
    pick = random.Random(4)
    bits = ["a", "b", "er", "the", "  ", " ", "\n", "é", "漢", "😀", "=", "==", "-", "ing", "1", "22", "\x00", "▁", "A", ".", ",", "слово"]
    texts = ["".join(pick.choices(bits, k=pick.randint(1, 60))) for _ in range(1500)]
    texts += ["a" * 5000, "http" * 900 + "=" * 777, prose(pick, 300), "x" * 70 + " " * 70]
    for text in texts:
        assert codec.encode(text).tolist() == library.encode(text)
        assert codec.decode(codec.encode(text)) == text.replace("▁", " ")


def test_piece_round_trip_in_spark(spark):
    texts = [None, "", " ", " two  blanks ", "line\nbreak", "漢字 and 😀"]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], DOCS)
    encoded = encode_texts(docs, read_model())
    assert {r.doc_id: r.n_ids for r in encoded.collect()}[0] == 0
    assert {r.doc_id: r.text for r in decode_ids(encoded, read_model()).collect()} == {k: t or "" for k, t in enumerate(texts)}


@pytest.fixture(scope="module")
def benchmark_items():
    pick = random.Random(8)
    return [(k, f"{prose(pick, pick.randint(8, 60)).capitalize()}? {prose(pick, pick.randint(1, 20)).capitalize()}.") for k in range(150)]


def test_leaks_equal_substring_search(spark, benchmark_items):
    pick = random.Random(9)
    texts = [prose(pick, pick.randint(0, 400)) for _ in range(120)]
    for k in range(0, 120, 3):
        texts[k] += " " + benchmark_items[k][1].upper() + " " + prose(pick, k)
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate([*texts, None, ""])], DOCS)
    items = spark.createDataFrame([*benchmark_items, (500, None), (501, "")], "item_id long, text string")
    expected = {(k, item) for k, t in enumerate(texts) for item, text in benchmark_items if text.lower() in t.lower()}
    assert {(r.doc_id, r.item_id) for r in find_leaks(docs, items).collect()} == expected
    assert drop_leaked_texts(docs, items).count() == 122 - len({k for k, _ in expected})
    assert find_leaks(docs, items.limit(0)).count() == 0


def test_scores_do_not_depend_on_the_parts_of_a_benchmark(spark, monkeypatch, benchmark_items):
    pick = random.Random(14)
    texts = []
    for _, text in benchmark_items:
        words = text.split()
        texts.append(" ".join(words[:len(words) * 4 // 5] + prose(pick, 30).split() + words[-3:]))
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], DOCS)
    items = spark.createDataFrame(benchmark_items, "item_id long, text string")
    leaks = lambda: {(r.doc_id, r.item_id): pytest.approx(r.score) for r in find_leaks(docs, items).collect()}
    together = leaks()
    monkeypatch.setattr(decontamination, "INDEX_ITEMS", 40)
    assert together and leaks() == together


def test_search_finds_every_item_above_the_threshold(benchmark_items):
    index = ItemIndex(benchmark_items, min_score=0.3)
    pick = random.Random(10)
    for _ in range(40):
        terms = sorted(pick.sample(range(len(index.vocabulary)), 150))
        score = Counter()
        for t in terms:
            for items, weights, _ in index.postings[t].values():
                score.update(dict(zip(items, weights)))
        found = {item for block in range(32) for item, _ in index.search(terms, block)}
        assert found == {item for item, s in score.items() if s >= 0.3}


def test_question_and_answer():
    assert split_item("Who was it? It was me.") == ("Who was it? ", "It was me.")
    assert split_item("It rained. We stayed.") == ("It rained. ", "We stayed.")
    assert split_item("one two three four") == ("one two", "three four")


def test_folding():
    # Made-up insults: look-alike letters and digits for letters.
    assert fold("1D10T іdіоt M0R0N! ｉｄｉｏｔ").split() == ["idiot", "idiot", "moron", "idiot"]


def test_held_out_toxicity(spark):
    pick = random.Random(11)
    insults = ["grubling", "snorfel", "vexwit"]  # made-up insults
    texts, marks = [None, ""], [0, 0]
    for k in range(600):
        words = prose(pick, pick.randint(5, 80)).split()
        if k % 5 == 0:
            word = pick.choice(insults)
            words.insert(pick.randrange(len(words)), pick.choice([word, word.upper(), word.replace("e", "3")]))
        texts.append(" ".join(words))
        marks.append(int(k % 5 == 0))
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], DOCS)
    labels = spark.createDataFrame(list(enumerate(marks)) + [(None, None)], "doc_id long, toxic int")
    rows = toxicity_scores(docs, labels).collect()
    assert len(rows) == len(texts) and all(0 <= r.score <= 1 for r in rows)
    held_out = [r for r in rows if r.held_out]
    assert len(held_out) > 60
    assert sum(r.predicted == marks[r.doc_id] for r in held_out) >= 0.97 * len(held_out)
    unlabelled = toxicity_scores(docs, labels.limit(0)).collect()
    assert {r.predicted for r in unlabelled} == {0}


def test_blocks_of_sliced_columns():
    from kestrel.llm.hashing import text_blocks
    column = pa.array(["zero", None, "two", "three"]).slice(1)
    (begin, data, where), = text_blocks(column)
    assert (begin, bytes(data), where.tolist()) == (0, b"twothree", [0, 0, 3, 8])


def test_words_and_beginnings_of_the_same_spelling_both_count():
    automaton = build_automaton({"trash": 3.0, "trash*": 4.0, "scum*": 5.0}, ("trash can", "scum"))
    found = {text: toxic_weight(text, automaton) > 0 for text in
             ("trash", "trashy", "scummy", "scum", "trash can", "trash cans", "untrash", "a trash can and trash", "tr4sh!")}
    assert found == {"trash": True, "trashy": True, "scummy": True, "scum": False, "trash can": False, "trash cans": True,
                     "untrash": False, "a trash can and trash": True, "tr4sh!": True}
