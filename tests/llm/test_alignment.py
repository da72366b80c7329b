"""Token alignment against whole-text encodings and links found by comparing all tokens."""

import hashlib
import os
import random
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from kestrel.llm import alignment
from kestrel.llm.sentencepiece import read_model
from kestrel.llm.token_files import read_tokenizer

DOCS = "doc_id long, text string, block int, places string, pairs int, links int"


def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], alignment.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(6)
    signs = "aaabcdeÉéßs 's  \t\n\r\x00\x1c 　'’.,;)12½中文字数据힣é́नमस्ते😀👍<|endoftext|><s>"
    words = ["hello", "world", "the", "naïve", "数据", "re-use", "it's", "don't", "x1", "...", "\n"]
    made = ["".join(pick.choice(signs) for _ in range(pick.randint(0, 50))) for _ in range(150)]
    made += [" ".join(pick.choice(words) for _ in range(pick.randint(0, 60))) for _ in range(80)]
    return [None, "", " ", "   two  blanks  ", "▁ is no blank", "<|endoftext|></s>", "word " * 300, "中" * 500, "ab" * 900, *made]


def token_spans(texts):
    """The tokens of both libraries for whole texts, with the bytes they cover."""
    a, b = Tokenizer.from_file(tokenizer_file()), sentencepiece.SentencePieceProcessor(model_proto=read_model())
    a.encode_special_tokens = True
    names = alignment.SpanAligner(read_tokenizer(tokenizer_file()), read_model())
    for text in texts:
        whole, sides = (" " + (text or "")).encode(), []
        for ids, known in ((a.encode(" " + (text or ""), add_special_tokens=False).ids, names.first_bytes), (b.encode(text or ""), names.second_bytes)):
            spans, begin = [], 0
            for i in ids:
                spans.append((i, begin, begin + len(known[i])))
                begin = spans[-1][2]
            sides.append(spans if text and b"".join(known[i] for i in ids) == whole else [])
        yield sides if all(sides) else ([], [])


def by_hand(texts):
    sides = list(token_spans(texts))
    links = [[(x[0], y[0]) for x in a for y in b if x[1] < y[2] and y[1] < x[2]] for a, b in sides]
    total = Counter(pair for found in links for pair in found)
    most = {}
    for (_, y), n in total.items():
        most[y] = max(n, most.get(y, 0))
    for (a, b), found in zip(sides, links):
        cuts = sorted({x[2] for x in a} & {y[2] for y in b})
        groups = [";".join("|".join(",".join(str(t[0]) for t in side if low < t[2] <= high) for side in (a, b))
                           for low, high in zip([0, *cuts], cuts))]
        yield (len(a), len(b), len(cuts), len(found), sum(total[p] == most[p[1]] for p in found), sum(total[p] for p in found),
               hashlib.sha256(groups[0].encode()).hexdigest() if a else "")


@pytest.mark.parametrize("block_bytes", [alignment.BLOCK_BYTES, 300])
def test_report_equals_brute_force(spark, monkeypatch, texts, block_bytes):
    monkeypatch.setattr(alignment, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(alignment, "REMEMBERED_SEGMENTS", 50)
    docs = spark.createDataFrame([(k, text, 1, "x", 2, 3) for k, text in enumerate(texts)], DOCS).repartition(3)
    report = alignment.alignment_report(docs, read_tokenizer(tokenizer_file()), read_model())
    found = {r[0]: tuple(r[1:]) for r in report.collect()}
    assert found == dict(enumerate(by_hand(texts)))


def test_groups_hold_all_tokens_in_order(spark, texts):
    docs = spark.createDataFrame([(k, text, 1, "x", 2, 3) for k, text in enumerate(texts)], DOCS)
    found = {r.doc_id: r.groups for r in alignment.align_texts(docs, read_tokenizer(tokenizer_file()), read_model()).collect()}
    for k, (a, b) in enumerate(token_spans(texts)):
        assert [i for g in found[k] for i in g.a] == [t[0] for t in a] and [i for g in found[k] for i in g.b] == [t[0] for t in b]
        assert [g.end for g in found[k]] == sorted({t[2] for t in a} & {t[2] for t in b})


def test_repeated_rows_and_no_documents(spark):
    rows = [(1, "twice", 1, "x", 2, 3)] * 2 + [(None, "no id", 1, "x", 2, 3)]
    arguments = read_tokenizer(tokenizer_file()), read_model()
    found = alignment.alignment_report(spark.createDataFrame(rows, DOCS), *arguments).collect()
    assert sorted((r.doc_id for r in found), key=str) == [1, 1, None]
    assert {r.count_sum for r in found if r.doc_id == 1} == {2 * r.n_links for r in found if r.doc_id == 1}
    assert alignment.alignment_report(spark.createDataFrame([], DOCS), *arguments).count() == 0


def test_a_word_is_one_segment_after_words_and_signs():
    assert alignment.segments_of("one two, two\n two 12 two  two. ") == [" one", " two", ",", " two", "\n", " two", " 12", " two", "  two", ". "]
