"""Quality scores from document statistics with a kernel ridge model.

Each text is described by ``STATISTICS``: how long it is, which characters it
is made of and how much it repeats itself. Random Fourier features turn these
numbers into ``FEATURES`` cosines whose products approximate a Gaussian kernel,
so a linear ridge fit on them draws curved borders. The normal equations are
sums over rows: tasks add up their share, the driver solves one small system.
Isotonic regression on labelled rows left out of the fit turns the ridge value
into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faktura.llm.labels import held_out, labelled_sample
from faktura.llm.words import distinct, raw_bytes, shingles_of, word_texts, words_of
from faktura.operators.ordered import ensure_checkpoint_dir

SAMPLE_ROWS = 30_000   # labelled documents used for fitting, at most
FEATURES = 256
RIDGE = 1e-3           # per row
PARTS = 8              # tasks that add up the normal equations

STATISTICS = (
    "log_words", "log_lines", "letters_per_word", "upper", "digits", "spaces", "sentence_marks", "other_marks",
    "distinct_words", "distinct_triples", "repeated_neighbours", "non_ascii",
)

# Class of each byte: 0 lower-case letter, then as named.
_UPPER, _DIGIT, _SPACE, _LINE, _SENTENCE, _MARK, _WIDE = range(1, 8)
_CLASSES = np.zeros(256, np.uint8)
_CLASSES[:128] = _MARK
_CLASSES[ord("a"):ord("z") + 1] = 0
_CLASSES[ord("A"):ord("Z") + 1] = _UPPER
_CLASSES[ord("0"):ord("9") + 1] = _DIGIT
_CLASSES[:33] = _SPACE
_CLASSES[ord("\n")] = _LINE
_CLASSES[[ord(c) for c in ".,;:'\"?-()"]] = _SENTENCE
_CLASSES[128:] = _WIDE


def _distinct_share(shingles) -> np.ndarray:
    counts = shingles.counts
    owner = np.repeat(np.arange(len(counts), dtype=np.uint64), counts)
    keys = distinct((owner << np.uint64(40)) | (shingles.hashes >> np.uint64(24)))
    return np.bincount((keys >> np.uint64(40)).astype(np.int64), minlength=len(counts)) / np.maximum(counts, 1)


def statistics_of(texts: pa.Array) -> np.ndarray:
    """One row of ``STATISTICS`` per text; null and empty texts have zeros."""
    data, offsets = raw_bytes(texts)
    size = np.diff(offsets)
    owner = np.repeat(np.arange(len(size)) * 8, size)
    kinds = np.bincount(owner + _CLASSES[data], minlength=8 * len(size)).reshape(-1, 8)
    share = kinds / np.maximum(size, 1)[:, None]
    words, = words_of(texts)
    count = words.counts
    same = np.zeros(len(words.hashes), np.int64)  # 1 where a word repeats the one before it
    same[1:] = words.hashes[1:] == words.hashes[:-1]
    same[words.bounds[:-1][count > 0]] = 0
    repeats = np.concatenate([[0], np.cumsum(same)])[words.bounds]
    return np.column_stack([
        np.log1p(count), np.log1p(kinds[:, _LINE]), np.minimum(size / np.maximum(count, 1), 50) * (size > 0),
        share[:, _UPPER], share[:, _DIGIT], share[:, _SPACE], share[:, _SENTENCE], share[:, _MARK],
        _distinct_share(words), _distinct_share(shingles_of(words, 3)), np.diff(repeats) / np.maximum(count, 1),
        share[:, _WIDE],
    ])


@dataclass(frozen=True)
class QualityModel:
    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray        # of the cosines, then the constant
    steps: np.ndarray          # isotonic map: ridge value to probability
    levels: np.ndarray

    def cosines(self, stats: np.ndarray) -> np.ndarray:
        rng = np.random.Generator(np.random.PCG64(256))
        # width of the kernel: the usual distance of two rows of standard scores
        slopes = rng.normal(size=(stats.shape[1], FEATURES)) / np.sqrt(stats.shape[1])
        scaled = np.clip((stats - self.centre) / self.spread, -8, 8)
        waves = np.sqrt(2 / FEATURES) * np.cos(scaled @ slopes + rng.uniform(0, 2 * np.pi, FEATURES))
        return np.column_stack([waves, np.ones(len(stats))])

    def ridge_values(self, stats: np.ndarray) -> np.ndarray:
        return self.cosines(stats) @ self.weights

    def scores(self, stats: np.ndarray) -> np.ndarray:
        return np.interp(self.ridge_values(stats), self.steps, self.levels)


def _normal_equations(model: QualityModel, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    gram, moment, rows = np.zeros((FEATURES + 1, FEATURES + 1)), np.zeros(FEATURES + 1), 0
    for batch in batches:
        stats = np.stack(batch.column("stats").to_numpy(zero_copy_only=False)) if batch.num_rows else np.zeros((0, len(STATISTICS)))
        waves = model.cosines(stats)
        gram += waves.T @ waves
        moment += waves.T @ batch.column("label").to_numpy()
        rows += batch.num_rows
    yield pa.RecordBatch.from_pydict({"gram": [gram.tobytes()], "moment": [moment.tobytes()], "n": [rows]})


def _with_statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        stats = np.concatenate([np.zeros((0, len(STATISTICS))), *(statistics_of(t) for *_, t in word_texts(batch))])
        column = pa.FixedSizeListArray.from_arrays(pa.array(stats.ravel()), len(STATISTICS)).cast(pa.list_(pa.float64()))
        yield pa.RecordBatch.from_arrays([batch.column("side"), column, batch.column("label")], ["side", "stats", "label"])


def fit(documents: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """Fit on a bounded sample of labelled documents: four fifths for the ridge,
    one fifth for the calibration. Without labelled rows every text scores 0.5."""
    ensure_checkpoint_dir(documents.sparkSession)
    side = F.when(F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(5)) == 0, "calibrate").otherwise("fit").alias("side")
    rows = (
        labelled_sample(documents, labels, "quality", sample_rows)
        .select(side, "text", "label").mapInArrow(_with_statistics, "side string, stats array<double>, label double")
        .repartition(PARTS).checkpoint()
    )
    k = range(len(STATISTICS))
    moments = rows.agg(*[F.avg(F.col("stats")[i]) for i in k], *[F.stddev_pop(F.col("stats")[i]) for i in k]).first()
    if moments[0] is None:
        none = np.zeros(len(STATISTICS))
        return QualityModel(none, none + 1, np.zeros(FEATURES + 1), np.array([0.0]), np.array([0.5]))
    centre, spread = np.array(moments[:len(k)]), np.array(moments[len(k):])
    model = QualityModel(centre, np.where(spread > 1e-9, spread, 1.0), np.zeros(FEATURES + 1), np.zeros(1), np.zeros(1))
    sums = rows.where("side = 'fit'").mapInArrow(
        lambda batches: _normal_equations(model, batches), "gram binary, moment binary, n long").collect()
    n = sum(s["n"] for s in sums)
    gram = sum(np.frombuffer(s["gram"]) for s in sums).reshape(FEATURES + 1, FEATURES + 1)
    weights = np.linalg.solve(gram + (RIDGE * n + 1e-9) * np.eye(FEATURES + 1), sum(np.frombuffer(s["moment"]) for s in sums))
    model = QualityModel(model.centre, model.spread, weights, model.steps, model.levels)
    steps, levels = _calibrate(rows, model)
    return QualityModel(model.centre, model.spread, weights, steps, levels)


def _calibrate(rows: DataFrame, model: QualityModel) -> tuple[np.ndarray, np.ndarray]:
    """Rising map from ridge value to probability; equal values are one point.

    A share of 1 percent is kept from both ends, since no sample proves certainty.
    """
    def values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                stats = np.stack(batch.column("stats").to_numpy(zero_copy_only=False))
                yield pa.RecordBatch.from_arrays([pa.array(np.round(model.ridge_values(stats), 6)), batch.column("label")], ["value", "label"])

    points = (
        rows.where("side = 'calibrate'").mapInArrow(values, "value double, label double")
        .groupBy("value").agg(F.avg("label").alias("label"), F.count("*").cast("double").alias("weight"))
    )
    if points.isEmpty():
        return np.array([0.0, 1.0]), np.array([0.0, 1.0])
    fitted = IsotonicRegression(featuresCol="value", labelCol="label", weightCol="weight").fit(points)
    steps, levels = np.array(fitted.boundaries.toArray()), np.array(fitted.predictions.toArray())
    # a slight slope keeps the order of values within a level
    slope = 0.01 * (np.clip(steps, -1, 2) + 1) / 3
    return steps, 0.005 + 0.98 * levels + slope


def quality_scores(documents: DataFrame, model: QualityModel, threshold: float = 0.5) -> DataFrame:
    """``doc_id, held_out, score, predicted`` of every document. Only the text
    is scored; a null text scores like an empty one."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [shared.value.scores(statistics_of(texts)) for *_, texts in word_texts(batch)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.concatenate([*parts, np.zeros(0)]))], ["doc_id", "score"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    scored = documents.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))


def accepted_documents(documents: DataFrame, model: QualityModel, threshold: float = 0.5) -> DataFrame:
    """The documents that score ``threshold`` or more, with all their columns."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def accept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop, texts in word_texts(batch):
                yield batch.slice(start, stop - start).filter(pa.array(shared.value.scores(statistics_of(texts)) >= threshold))

    return documents.mapInArrow(accept, documents.schema)
