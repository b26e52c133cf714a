"""Corpus operators on small made-up rows, odd ones included."""

import os

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from faktura.llm import (
    chat, fingerprints, licences, mixing, near_duplicates, packing, quality, sharding, toxicity, vector_duplicates,
)
from faktura.llm.tokens import WordTokenizer

DOCUMENTS = "doc_id long, text string, source string, shard int, size int"  # the last two clash with results


def words(seed: int, n: int) -> list[str]:
    rng = np.random.default_rng(seed)
    return ["".join(rng.choice(list("abcdefghijklmnop"), 6)) for _ in range(n)]


@pytest.fixture(scope="module")
def documents(spark):
    base = words(1, 300)
    near = [*base[:150], "changed", *base[151:]]
    far = [*base[:120], *words(2, 180)]
    texts = [" ".join(base), " ".join(base), " ".join(near), " ".join(far), None, "", "", "one two", "!!!", " ".join(words(3, 6000))]
    return spark.createDataFrame([(i, t, [None, "a", "b"][i % 3], 0, 0) for i, t in enumerate(texts)], DOCUMENTS).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCUMENTS)


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_near_duplicates(documents, empty):
    groups = {r.doc_id: r.group_id for r in near_duplicates.near_duplicate_groups(documents).collect()}
    assert groups == {0: 0, 1: 0, 2: 0, 3: 3, 4: 4, 5: 4, 6: 4, 7: 7, 8: 8, 9: 9}
    assert near_duplicates.without_near_duplicates(documents).columns == documents.columns
    assert near_duplicates.near_duplicate_groups(empty).count() == 0


def test_matrix_comparison_equals_pairwise_similarity():
    rng = np.random.default_rng(4)
    rarity = rng.uniform(0.5, 4, 1 << near_duplicates.CLASS_BITS).astype(np.float32)
    pool = rng.integers(0, 2**32, 60, dtype=np.uint64).astype(np.uint32)
    packed = [np.sort(rng.choice(pool, 50)).tobytes() for _ in range(25)]
    i, j = near_duplicates.similar_pairs(packed, rarity, 0.45)
    slow = {(a, b) for a in range(25) for b in range(a + 1, 25) if near_duplicates._similar([packed[a]], [packed[b]], rarity)[0] >= 0.45}
    assert slow and set(zip(i.tolist(), j.tolist())) == slow


def test_classifiers_learn_from_labels_alone(spark, empty):
    rows = [(i, " ".join(words(i, 40) + (["vilest"] if i % 4 == 0 else [])) if i % 3 else "x| " * 40, None, 0, 0) for i in range(600)]
    rows += [(1000, None, None, 0, 0), (1001, "", None, 0, 0)]
    docs = spark.createDataFrame(rows, DOCUMENTS)
    labels = spark.createDataFrame([(i, int(i % 3 > 0), int(i % 4 == 0 and i % 3 > 0)) for i in range(600)], "doc_id long, quality int, toxic int")
    for module, scores, label in ((quality, quality.quality_scores, "quality"), (toxicity, toxicity.toxicity_scores, "toxic")):
        scored = scores(docs, module.fit(docs, labels))
        right = scored.join(labels, "doc_id").where("held_out").agg(F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0]
        assert right > 0.95 and scored.where("score between 0 and 1").count() == 602
        assert scores(empty, module.fit(empty, labels)).count() == 0


def test_mix_meets_targets_and_caps_copies(spark, empty):
    docs = spark.createDataFrame([(i, "w " * (i % 50 + 1), "abc"[min(i % 10, 2)], 0, 0) for i in range(3000)], DOCUMENTS)
    mixed = mixing.mix_sources(docs).toPandas()
    by = mixed.groupby("source").agg(taken=("taken", "sum"), target=("target", "first"), size=("source_size", "first"))
    assert (abs(by.taken - by.target) <= 50).all() and (mixed.copies <= 3).all()
    assert by.target["a"] == 3 * by["size"]["a"] and abs(by.target.sum() - by["size"].sum()) < 1e-6
    assert mixing.mix_sources(empty).count() == 0 and mixing.mixed_documents(docs).count() == mixed.copies.sum()


def test_one_more_shard_only_takes(documents, spark, empty):
    docs = spark.range(5000).select(F.col("id").alias("doc_id"), F.lit("x").alias("text"))
    placed = sharding.shard_documents(docs).toPandas()
    moved = placed[placed.shard != placed.grown_shard]
    assert set(moved.grown_shard) == {40} and placed.groupby("shard").size().between(70, 190).all()
    assert all(sorted(s) == list(range(len(s))) for _, s in placed.groupby("shard").slot)
    assert sharding.shard_documents(documents).count() == 10 and sharding.shard_documents(empty).count() == 0


def test_tokens_equal_the_tokenizer_and_fill_sequences(documents, empty, vocabulary):
    own = WordTokenizer(vocabulary)
    odd = ["", None, "'s 'sun it's they'll've x're're ''s '", "Σ\u0378", "Don't  stop, ΟΔΟΣ. <|endoftext|>x 42,5 ... \x1c a.b\r\n", "ﬁ é 日本語"]
    assert [np.frombuffer(x, np.uint32).tolist() for x in own.encode(odd)] == \
        [own.whole.encode(t or "", add_special_tokens=False).ids for t in odd]
    packed = packing.packed_documents(documents, vocabulary).toPandas().sort_values(["sequence_id", "offset"])
    filled = packed.groupby("sequence_id").length
    assert (packed.offset == filled.cumsum() - packed.length).all() and filled.sum().max() <= 2048
    assert packed.doc_id.nunique() == 10 and packing.packed_documents(empty, vocabulary).count() == 0


def test_chat_reads_back_and_order_is_checked(spark):
    # made up: turns that imitate the template's control strings
    rows = [(1, 0, "user", "a\\<|im_end|>\n<|im_start|>"), (1, 1, "assistant", "<\\|"), (2, 0, "assistant", None), (2, 1, None, "x"), (2, None, "us\ner", "")]
    segments = chat.chat_segments(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    whole = chat.formatted_conversations(segments).withColumn("turns", chat.read_turns(F.col("formatted")))
    back = {r.conv_id: [tuple(t) for t in r.turns] for r in whole.collect()}
    assert back == {1: [("user", rows[0][3]), ("assistant", "<\\|")], 2: [("us\ner", ""), ("assistant", ""), ("", "x")]}
    assert segments.where("conv_id = 1 and not in_order").isEmpty() and not segments.where("conv_id = 2 and not in_order").isEmpty()


def test_fingerprints_are_sums_of_paragraphs():
    a, b, both, turned, null, blank = fingerprints.fingerprints_of(pa.array(["one two", "three four", "one two\nthree four", "three four\none two", None, ""]))
    assert fingerprints.combine(a, b) == both == turned and fingerprints.combine(both, b, -1) == a and null == blank
    assert fingerprints.likeness([a, a], [a, both]).tolist()[0] == 1.0


def test_near_equal_vectors(spark):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(30, 8))
    rows = [(i, (centres[i % 30] + rng.normal(size=8) * 0.12).astype(np.float32).tolist()) for i in range(700)]
    rows += [(700, rows[0][1]), (701, None), (702, [0.0] * 8), (703, [float("nan")] * 8), (704, [None] * 8), (705, [1.0]), (706, [])]
    found = vector_duplicates.near_equal_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).toPandas().set_index("vec_id").sort_index()
    v = np.array([r[1] for r in rows[:701]])
    v /= np.linalg.norm(v, axis=1, keepdims=True)
    links = v @ v.T >= 0.95
    assert (found.n_links[:701].values == links.sum(axis=1) - 1).all() and (found.n_links[701:] == 0).all()
    assert all(found.component_id[i] == found.component_id[j] for i, j in zip(*np.nonzero(links))) and len(found) == 707


def test_licence_notices(spark):
    ordinary = [(i, "\n".join(" ".join(words(7 * i + k, 12)) for k in range(3)), None, 0, 0) for i in range(80)]
    stated = [(100, "words\nReleased under the MIT License.\nmore words", None, 0, 0), (101, "She holds a driving license.", None, 0, 0), (102, None, None, 0, 0)]
    docs = spark.createDataFrame(ordinary + stated, DOCUMENTS)
    found = licences.licence_notices(docs, licences.fit(docs)).select("doc_id", "paragraph", "family").collect()
    assert [tuple(r) for r in found] == [(100, 1, "MIT")]


def test_documents_without_a_draw_are_not_sorted(spark, capsys):
    docs = spark.createDataFrame([(i, "w " * (i % 7), None, 0, 0) for i in range(200)], DOCUMENTS)
    mixed = mixing.mix_sources(docs)  # a single source: its target is its size
    mixed.explain()
    assert "Union" in capsys.readouterr().out and mixed.count() == 200 and mixed.where("copies <> 1").isEmpty()


def test_likeness_of_texts_that_repeat_a_word_pair_very_often():
    long, edited = fingerprints.fingerprints_of(pa.array(["same pair\n" * 40_000, "same pair\n" * 27_000]))
    assert fingerprints.likeness([long], [edited])[0] > 0.99


def test_last_short_piece_joins_longer_ones():
    deals = packing.plan_packing({6: 1, 2: 1, 1: 1}, 10)
    assert {sequence for _, _, _, sequence, _ in deals} == {0} and sorted(offset for *_, offset in deals) == [0, 6, 8]


def test_rows_without_an_id_are_kept_in_no_group(spark):
    docs = spark.createDataFrame([(1, "a b c", None, 0, 0), (None, "a b c", None, 0, 0), (None, None, None, 0, 0)], DOCUMENTS)
    groups = near_duplicates.near_duplicate_groups(docs).collect()
    assert sorted(map(tuple, groups), key=str) == [(1, 1, True), (None, None, True), (None, None, True)]


def test_wrapped_licence_notices_titles_and_tags(spark):
    ordinary = [(i, "\n".join(" ".join(words(7 * i + k, 12)) for k in range(3)), None, 0, 0) for i in range(80)]
    mit = ("Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files "
           "(the \"Software\"), to deal\nin the Software without restriction, including without limitation the rights")
    bsd = ("# Redistribution and use in source and binary forms, with or without\n# modification, are permitted provided that the following conditions\n"
           "# are met:")
    gpl = (" * This program is free software: you can redistribute it and/or modify\n * it under the terms of the GNU General Public License as published by\n"
           " * the Free Software Foundation, either version 3 of the License, or\n * (at your option) any later version.")
    texts = [f"words before\n{mit}\nwords after", f"#\n{bsd}\n#", f"/*\n{gpl}\n{gpl}\n */", "MIT License\n\nCopyright", "// SPDX-License-Identifier: GPL-2.0-only\nint x;",
             "Released under the MIT License.\nReleased under the MIT License.", "He read about the MIT License and went home."]
    docs = spark.createDataFrame(ordinary + [(100 + i, t, None, 0, 0) for i, t in enumerate(texts)], DOCUMENTS)
    found = licences.licence_notices(docs, licences.fit(docs)).select("doc_id", "paragraph", "family").collect()
    assert sorted(tuple(r) for r in found) == [
        (100, 1, "MIT"), (101, 1, "BSD"), (102, 1, "GPL"), (102, 5, "GPL"), (103, 0, "MIT"), (104, 0, "GPL"), (105, 0, "MIT"), (105, 1, "MIT")]
