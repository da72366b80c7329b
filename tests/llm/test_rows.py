"""Sharding, chat formatting and URL rules on small made-up tables."""

import hashlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from kestrel.llm.chat import conversation_digests, format_conversations, reply_examples, unescape
from kestrel.llm.sharding import deal_into_shards, draw_counts
from kestrel.llm.urls import Rule, judge_urls, learn_token_rules, matching_rules


@pytest.mark.parametrize("n", [0, 7, 1003])
def test_shards_are_exact_and_gapless(spark, n):
    rows = spark.range(n).selectExpr("nullif(id % 500, 3) AS id", "'x' AS text").repartition(5)
    dealt = deal_into_shards(rows, 10).collect()
    slots = defaultdict(list)
    for r in dealt:
        slots[r.shard].append(r.slot)
    sizes = [len(slots[k]) for k in range(10)]
    assert sum(sizes) == n and max(sizes) - min(sizes) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert Counter(r.id for r in dealt) == Counter(r.id for r in rows.collect())


def test_counts_follow_the_hypergeometric_mean():
    total = sum(draw_counts([300, 100, 0, 600], 4, seed) for seed in range(400))
    assert np.allclose(total / 400, [[75] * 4, [25] * 4, [0] * 4, [150] * 4], atol=1.5)


# Made-up turns, some of which imitate the format's own marks.
TURNS = [(1, 0, "system", "be kind"), (1, 1, "user", "</turn> & <turn assistant>\n"), (1, 2, "assistant", "&lt; \\n <b>é😀</b>"),
         (1, 3, "user", None), (1, 4, "assistant", ""), (1, 5, "assistant", "bye"), (2, 0, "user", "alone"),
         (None, None, None, None), (3, 1, "assistant", "twice"), (3, 1, "assistant", "twice")]


def test_conversations_read_back(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    found = {r.conv_id: r for r in conversation_digests(turns).collect()}
    for conv in {t[0] for t in TURNS}:
        own = [(role or "", text or "") for c, _, role, text in TURNS if c == conv]
        loss = "".join(text for role, text in own if role == "assistant")
        r = found[conv]
        assert (r.n_turns, r.turns_sha256) == (len(own), digest("".join(f"{a}\n{b}\n" for a, b in own)))
        assert (r.loss_chars, r.loss_sha256) == (len(loss), digest(loss))


def test_every_reply_has_all_earlier_turns_as_context(spark):
    turns = spark.createDataFrame(TURNS[:6], "conv_id long, turn long, role string, text string")
    whole = format_conversations(turns)
    text = whole.first().formatted
    examples = reply_examples(whole).orderBy("example").withColumn("plain", unescape("reply")).collect()
    assert [e.plain for e in examples] == [TURNS[2][3], "", "bye"]
    assert all(text.startswith(e.context + e.reply + "</turn>") and e.context.endswith("<turn assistant>\n") for e in examples)


URLS = [(1, "http://WWW.Example.com/en/a?x=/de/", "www.example.com", "/en/a", "www.example.com/en/", "allow"),
        (2, "https://blog.example.com/en/", "blog.example.com", "/en/", "example.com/en/", "block"),
        (3, "x://a.net/fr/1#top", "a.net", "/fr/1", "net/fr/", "block"), (4, "x://net/fr", "net", "/fr", None, "allow"),
        (5, "x://bigcom", "bigcom", "", None, "allow"), (6, "x://a.com", "a.com", "", None, "allow"),
        (7, "no scheme/en/", "", "", None, "allow"), (8, None, "", "", None, "allow"), (9, "://h?q://z/", "h", "", None, "allow"),
        (6, "x://a.com/", "a.com", "/", "com/", "allow")]


def test_explicit_rules(spark):
    pages = spark.createDataFrame([u[:2] for u in URLS], "page_id long, url string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert sorted(map(tuple, judge_urls(pages, labels).collect()), key=repr) == sorted(((u[0], *u[2:]) for u in URLS), key=repr)


def test_learned_rules_block_marked_token_pairs(spark):
    urls = [(f"x://{'pills' if k % 4 == 0 else 'shop'}.org/{'buy' if k % 2 == 0 else 'read'}/{k}", int(k % 4 == 0)) for k in range(80)]
    pages = spark.createDataFrame([(k, u) for k, (u, _) in enumerate(urls)], "page_id long, url string")
    labels = spark.createDataFrame([(k, 1, bad) for k, (_, bad) in enumerate(urls) if k < 60], "doc_id long, quality int, toxic int")
    found = judge_urls(pages, labels, [Rule("allow", "none", "/")])
    assert {r.page_id for r in found.collect() if r.verdict == "block"} == {k for k, (_, bad) in enumerate(urls) if bad}


def test_a_rule_needs_all_of_its_tokens(spark):
    labelled = spark.createDataFrame([(["a", "b"], True)] * 6 + [(["a"], False)] * 9 + [(["b", "c"], False)] * 9, "tokens array<string>, unwanted boolean")
    rules = learn_token_rules(labelled, 0.1, 0.6)
    assert [r.tokens for r in rules.collect()] == [["a", "b"]]
    urls = spark.createDataFrame([(1, ["a", "b", "c"]), (2, ["a", "c"]), (3, [])], "url_id long, tokens array<string>")
    assert [r.url_id for r in matching_rules(urls, rules).collect()] == [1]


def test_a_rule_may_need_many_tokens(spark):
    tokens = ["a", "b", "c", "d"]
    rows = [(tokens, True)] * 8 + [([t for t in tokens if t != left_out], False) for left_out in tokens for _ in range(8)]
    rules = learn_token_rules(spark.createDataFrame(rows, "tokens array<string>, unwanted boolean"), 0.1, 0.6)
    assert [r.tokens for r in rules.collect()] == [tokens]


def test_tokens_that_always_occur_together_are_one_item(spark):
    together = [f"t{k:02}" for k in range(40)]
    rows = [(together, True)] * 5 + [(["c", "d"], True)] * 5 + [(["c"], False), (["d"], False)] * 5 + [([], False)] * 5
    rules = learn_token_rules(spark.createDataFrame(rows, "tokens array<string>, unwanted boolean"), 0.1, 0.6)
    assert sorted((r.tokens, sorted(r.alternatives)) for r in rules.collect()) == [(["c", "d"], [["c"], ["d"]]), (["t00"], [together])]
    urls = spark.createDataFrame([(1, ["t07", "x"]), (2, ["c"]), (3, ["d", "c"]), (4, together)], "url_id long, tokens array<string>")
    assert sorted(r.url_id for r in matching_rules(urls, rules).collect()) == [1, 3, 4]
