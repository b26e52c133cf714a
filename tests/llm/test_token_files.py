"""Token files: exact round trip by document id."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from faktura.llm import token_files


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_perfect_hash_gives_every_key_its_own_slot():
    keys = np.random.default_rng(2).integers(0, 2**64, 5000, dtype=np.uint64)
    perfect = token_files.PerfectHash.unpacked(*token_files.PerfectHash.of(keys).packed())
    assert sorted(perfect.slots(keys)) == list(range(5000))
    assert token_files.PerfectHash.of(keys[:0]).slots(keys[:2]).tolist() == [-1, -1]


def test_documents_read_back_by_id(spark, vocabulary, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "BUCKET_KEYS", 20)  # several buckets
    texts = {i: f"text {i}\n with ÄÖ {'word ' * (i % 50)}" for i in range(-60, 140)}
    rows = [(i, t, 0) for i, t in texts.items() if i not in (7, 8)] + [(7, None, 0), (8, "", 0), (7, "second", 0), (None, "no id", 0), (None, "no id", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start int").repartition(5)
    token_files.write_token_files(docs, vocabulary, f"{tmp_path}/tokens")
    tokenizer = Tokenizer.from_file(vocabulary)
    ordered = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or ""))
    expected, start = [], 0
    for doc_id, text, _ in ordered:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected.append((doc_id, start, len(ids), np.array(ids, "<u4").tobytes()))
        start += len(ids)
    found = token_files.read_documents(docs, f"{tmp_path}/tokens").orderBy("start").collect()
    assert [tuple(r) for r in found] == expected

    some = spark.createDataFrame([(7,), (7,), (100,), (5000,), (None,)], "doc_id long")
    found = token_files.read_documents(some, f"{tmp_path}/tokens").orderBy("start").collect()
    assert [tuple(r) for r in found] == [r for r in expected if r[0] in (7, 100, None)]
    token_files.write_token_files(docs.limit(0), vocabulary, f"{tmp_path}/none")
    assert token_files.read_documents(some, f"{tmp_path}/none").count() == 0


def test_wide_ids_keep_their_size(spark, vocabulary, tmp_path):
    docs = spark.range(3).select(F.col("id").alias("doc_id"), F.lit("a b").alias("text"))
    token_files.write_token_files(docs, vocabulary, f"{tmp_path}/wide", end_id=70_000)
    ids = [np.frombuffer(r.ids, "<u4")[-1] for r in token_files.read_documents(docs, f"{tmp_path}/wide").collect()]
    assert ids == [70_000] * 3
