"""Toxicity scores from a sparse linear model over hashed word n-grams.

The model is a logistic regression over the words, word pairs and pairs that
skip one word which a text holds, hashed to ``DIMENSIONS`` weights. A word also
counts by its first letters, so that a stem is known with endings that the
labelled documents lack. The model is
fitted by FTRL-proximal: every weight has its own learning rate, and the L1
term keeps the weight of all features without steady evidence at exactly zero,
so the scorer broadcasts a few hundred numbers.

Fitting is spread over tasks by parameter mixing: in each pass every shard of
the sample continues from the same state, and the states are averaged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faktura.llm.labels import held_out, labelled_sample
from faktura.llm.words import distinct, mix, word_texts, words_of
from faktura.operators.ordered import ensure_checkpoint_dir

BITS = 20
DIMENSIONS = 1 << BITS
ROWS = DIMENSIONS + 1  # place where a shard's state counts its rows
SAMPLE_ROWS = 24_000   # labelled documents used for fitting, at most
STEM_BYTES = (4, 6)    # beginnings of words that count as features
SHARDS = 8             # tasks that fit side by side, at most
SHARD_ROWS = 3_000     # fewer labelled documents make fewer shards
PASSES = 4
LEAST_EVIDENCE = 1.0   # a weight with less after a pass, about one document's, starts anew


@dataclass(frozen=True)
class Ftrl:
    """Step size ``alpha`` and its offset ``beta``, L1 and L2 strength."""

    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 6.0
    l2: float = 1.0

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        shrunk = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -shrunk / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)


@dataclass(frozen=True)
class ToxicityModel:
    features: np.ndarray   # int64, sorted feature numbers with a weight
    weights: np.ndarray
    bias: float


def features_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of words, their beginnings, neighbours and pairs around
    one word, and the text that each belongs to."""
    words, *stems = words_of(texts, STEM_BYTES)
    h, counts = words.hashes, words.counts
    owner = np.repeat(np.arange(len(counts)), counts)
    numbers, owners = [h, *(mix(s.hashes + np.uint64(i + 1)) for i, s in enumerate(stems))], [owner] * (len(stems) + 1)
    for gap, seed in ((1, np.uint64(0x51ED270B)), (2, np.uint64(0xA24BAED5))):
        same = owner[gap:] == owner[:-gap]
        pair = mix(h[:-gap] * np.uint64(3) + h[gap:] + seed)
        numbers.append(pair[same])
        owners.append(owner[gap:][same])
    return (np.concatenate(numbers) >> np.uint64(64 - BITS)).astype(np.int64), np.concatenate(owners)


def fit_pass(texts: list[np.ndarray], labels: np.ndarray, z: np.ndarray, n: np.ndarray, how: Ftrl) -> None:
    """One FTRL pass over texts given as distinct feature numbers; changes ``z``
    and ``n``, whose last place is the bias (free of L1)."""
    for idx, label in zip(texts, labels):
        w = how.weights(z[idx], n[idx])
        bias = -z[-1] / ((how.beta + np.sqrt(n[-1])) / how.alpha)
        p = 1 / (1 + np.exp(-np.clip(w.sum() + bias, -35, 35)))
        g = p - label
        root = np.sqrt(n[idx])
        n[idx] += g * g
        z[idx] += g - (np.sqrt(n[idx]) - root) / how.alpha * w
        root = np.sqrt(n[-1])
        n[-1] += g * g
        z[-1] += g - (np.sqrt(n[-1]) - root) / how.alpha * bias


def _distinct_features(texts: pa.Array) -> list[np.ndarray]:
    numbers, owners = features_of(texts)
    keys = distinct((owners << BITS) | numbers)
    bounds = np.searchsorted(keys, np.arange(len(texts) + 1) << BITS)
    return [keys[a:b] & (DIMENSIONS - 1) for a, b in zip(bounds[:-1], bounds[1:])]


def fit(documents: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS, how: Ftrl = Ftrl()) -> ToxicityModel:
    """Fit on a bounded sample of labelled documents; without labelled rows the
    model scores every text 0.5."""
    spark = documents.sparkSession
    ensure_checkpoint_dir(spark)
    shards = max(1, min(SHARDS, labels.where("toxic is not null").count() // SHARD_ROWS))
    sample = (
        labelled_sample(documents, labels, "toxic", sample_rows)
        .repartition(shards, F.xxhash64("doc_id"))
        .sortWithinPartitions(F.xxhash64("doc_id", F.lit(1)))
        .select("text", "label").checkpoint()
    )
    z, n = np.zeros(DIMENSIONS + 1), np.zeros(DIMENSIONS + 1)
    for _ in range(PASSES):
        state = spark.sparkContext.broadcast((np.flatnonzero(n).astype(np.int32), z[n > 0].astype(np.float32), n[n > 0].astype(np.float32)))

        def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own_z, own_n = np.zeros(DIMENSIONS + 1), np.zeros(DIMENSIONS + 1)
            places, own_z[places], own_n[places] = state.value[0], state.value[1], state.value[2]
            rows = 0
            for batch in batches:
                label = batch.column("label").to_numpy()
                for start, stop, texts in word_texts(batch):
                    fit_pass(_distinct_features(texts), label[start:stop], own_z, own_n, how)
                rows += batch.num_rows
            used = np.flatnonzero(np.abs(own_z) > LEAST_EVIDENCE)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.append(used, ROWS).astype(np.int32)), pa.array(np.append(own_z[used] * rows, rows)), pa.array(np.append(own_n[used] * rows, rows))],
                ["place", "z", "n"])

        # Spark averages the shards' states by their rows; one state reaches the driver.
        sums = sample.mapInArrow(learn, "place int, z double, n double").groupBy("place").agg(
            F.sum("z").cast("float").alias("z"), F.sum("n").cast("float").alias("n")).toArrow()
        state.destroy()
        places, sum_z, sum_n = (sums.column(c).to_numpy() for c in ("place", "z", "n"))
        rows = max(1.0, float(sum_n[places == ROWS].sum()))
        own = places != ROWS
        z[:], n[:] = 0, 0
        z[places[own]], n[places[own]] = sum_z[own] / rows, sum_n[own] / rows
    weights = how.weights(z[:-1], n[:-1])
    kept = np.flatnonzero(weights)
    return ToxicityModel(kept, weights[kept], float(-z[-1] / ((how.beta + np.sqrt(n[-1])) / how.alpha)))


def score_texts(texts: pa.Array, model: ToxicityModel) -> np.ndarray:
    """Chance that each text is toxic. A null or empty text has the bias alone."""
    numbers, owners = features_of(texts)
    slots = np.zeros(DIMENSIONS, np.float32)
    slots[model.features] = model.weights
    hits = np.flatnonzero(slots[numbers])
    keys = distinct((owners[hits] << BITS) | numbers[hits])  # each feature counts once
    total = np.bincount(keys >> BITS, slots[keys & (DIMENSIONS - 1)], len(texts))
    return 1 / (1 + np.exp(-np.clip(total + model.bias, -35, 35)))


def toxicity_scores(documents: DataFrame, model: ToxicityModel, threshold: float = 0.7) -> DataFrame:
    """``doc_id, held_out, score, predicted`` of every document. Only the text
    is scored; a null text scores like an empty one."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [score_texts(texts, shared.value) for *_, texts in word_texts(batch)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.concatenate([*parts, np.zeros(0)]))], ["doc_id", "score"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    scored = documents.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))


def accepted_documents(documents: DataFrame, model: ToxicityModel, threshold: float = 0.7) -> DataFrame:
    """The documents that score below ``threshold``, with all their columns."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def accept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop, texts in word_texts(batch):
                yield batch.slice(start, stop - start).filter(pa.array(score_texts(texts, shared.value) < threshold))

    return documents.mapInArrow(accept, documents.schema)
