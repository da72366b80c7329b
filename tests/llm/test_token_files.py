"""Token files against the tokenizers library on whole texts."""

import glob
import os
import random
import zlib

import numpy as np
import pyarrow.orc
import pytest
from tokenizers import Tokenizer

from kestrel.llm import token_files as tf
from kestrel.session import run_folder

DOCS = "doc_id long, text string, part int, at string, ids int, start int"


def made_up_texts():
    pick = random.Random(4)
    signs = "aaabcdEÉéßİΣςs 's  \t\n\x1c 　'’.,!12½中文字é́😀<|endoftext|>"
    latin = "aaabcdEÉéßÀñªºµ×÷ 's  \t\n\x1c\x85\xa0'.,!12½()"
    texts = ["".join(pick.choice(signs) for _ in range(pick.randint(0, 60))) for _ in range(300)]
    texts += ["".join(pick.choice(latin) for _ in range(pick.randint(0, 60))) for _ in range(300)]
    return [None, "", " ", "\n", "<|endoftext|> a<|startoftext|>b", "x" * 3000, "word " * 400, *texts]


@pytest.mark.parametrize("name", [tf.TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_encoder_equals_library_on_whole_texts(monkeypatch, name):
    monkeypatch.setattr(tf, "PIECE_CHARS", 50)
    monkeypatch.setattr(tf, "REMEMBERED_WORDS", 100)
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    encoder, library = tf.TextEncoder(tf.read_tokenizer(path)), Tokenizer.from_file(path)
    assert encoder.by_word == (name == tf.TOKENIZER_FILE)
    texts = [text or "" for text in made_up_texts()]
    for text, ids in zip(texts, encoder.encode_pieces(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, repr(text)


def expected(rows):
    library = Tokenizer.from_str(tf.read_tokenizer())
    start = 0
    for doc_id, text in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids + [tf.END_ID]
        yield doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_files_give_back_all_documents_in_order(spark):
    rows = [(7 * k - 50, text) for k, text in enumerate(made_up_texts())]
    docs = spark.createDataFrame([(*r, 1, "x", 2, 3) for r in random.Random(1).sample(rows, len(rows))], DOCS).repartition(5)
    folder = run_folder(spark, "token_files_test")
    tf.write_token_files(docs, tf.read_tokenizer(), folder)
    found = tf.with_checksums(tf.read_token_files(spark, folder))
    assert sorted(map(tuple, found.collect())) == list(expected(rows))


def test_repeated_and_missing_document_ids(spark):
    rows = [(None, "no id"), (3, "same"), (3, "same"), (3, "other text"), (3, None), (4, "last")]
    folder = run_folder(spark, "token_files_test")
    tf.write_token_files(spark.createDataFrame([(*r, 1, "x", 2, 3) for r in rows], DOCS), tf.read_tokenizer(), folder)
    found = tf.read_token_files(spark, folder).orderBy("start").collect()
    assert [r.doc_id for r in found] == [r[0] for r in rows]
    assert [r.start for r in found] == np.cumsum([0, *(r.n_tokens for r in found)])[:-1].tolist()
    assert all(len(r.ids) == r.n_tokens and r.ids[-1] == tf.END_ID for r in found)


def test_no_documents(spark):
    folder = run_folder(spark, "token_files_test")
    tf.write_token_files(spark.createDataFrame([], DOCS), tf.read_tokenizer(), folder)
    assert tf.with_checksums(tf.read_token_files(spark, folder)).count() == 0


def test_readers_share_stripes_and_skip_those_without_their_documents(spark):
    docs = spark.range(0, 60_000, 2).selectExpr("id AS doc_id", "concat(hex(xxhash64(id)), ' ', hex(id)) AS text").coalesce(1)
    folder = run_folder(spark, "token_files_test")
    tf.write_token_files(docs, tf.read_tokenizer(), folder, stripe_bytes=1 << 16)
    files = glob.glob(f"{folder.removeprefix('file:')}/tokens/*.orc")
    assert max(pyarrow.orc.ORCFile(f).nstripes for f in files) > 1

    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", 1 << 16)
    try:
        shared = spark.read.orc(f"{folder}/tokens")
        assert shared.rdd.getNumPartitions() > len(files) and shared.agg({"doc_id": "sum"}).first()[0] == sum(range(0, 60_000, 2))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)

    def rows_read(doc_ids):
        wanted = tf.read_token_files(spark, folder, doc_ids)
        assert [r.doc_id for r in wanted.collect()] == [k for k in doc_ids if k % 2 == 0]
        rows = spark.read.orc(f"{folder}/tokens").where(f"doc_id in ({', '.join(map(str, doc_ids))})").select("doc_id")
        rows.collect()
        return rows._jdf.queryExecution().executedPlan().collectLeaves().apply(0).metrics().apply("numOutputRows").value()

    assert 0 < rows_read([30_000]) <= 4 * tf.INDEX_ROWS  # the range of ids leaves few row groups
    assert rows_read([30_001]) == 0  # within the range, but the Bloom filter knows better
