"""Near-duplicate documents by consistent weighted sampling.

A document is the weighted set of its word shingles: how often each occurs,
times how rare it is. Two documents are linked when their weighted Jaccard
similarity (shared weight over total weight) reaches the threshold. Improved
consistent weighted sampling draws ``BANDS * ROWS`` shingles per document such
that two documents draw the same one with exactly that probability; documents
that agree on a whole band of draws are compared in full.

*Rarity* comes from document frequencies over all documents, kept for
``2 ** CLASS_BITS`` hash classes of shingles. A shingle in fewer than
``RARE_SHARE`` of the documents counts as fully rare, so weights do not drift as
a corpus grows. Copies vote together: a document in a large family of copies
counts as one over the family's size, or text that was merely copied often
would look like boilerplate.

*Large buckets* never become all pairs. First each bucket compares its members
with one of them, the one that shares most buckets with others, as the original
among its altered copies does. That connects nearly all true copies. Only buckets
that still hold unconnected documents are compared in full, block against block
by matrix products inside tasks, which return a spanning forest of the links.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faktura.llm.components import connected_components, smallest_connected
from faktura.llm.words import Words, keys_by_text, mix, shingles_of, slices, words_of
from faktura.operators.ordered import ensure_checkpoint_dir

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, ROWS = 16, 4        # a pair at 0.8 is missed once in 4,500
CLASS_BITS = 18
RARE_SHARE = 0.01
FAMILY_HASHES = 4
BLOCK = 512                # documents on either side of one comparison of a large bucket
COLUMNS = 2048             # shingles multiplied at once
KEY_BITS = 32
_SLICE = 1 << 18

_RNG = np.random.Generator(np.random.PCG64(17))
_SEEDS = _RNG.integers(1, 2**63, BANDS * ROWS + FAMILY_HASHES, dtype=np.uint64) | np.uint64(1)


def _gamma_quantiles(n: int) -> np.ndarray:
    """Evenly spaced quantiles of the Gamma(2, 1) distribution (Newton steps)."""
    p = (np.arange(n) + 0.5) / n
    x = np.where(p < 0.5, np.sqrt(2 * p), 1.5 - np.log1p(-p))
    for _ in range(40):
        x = np.maximum(x - (1 - (1 + x) * np.exp(-x) - p) / np.maximum(x * np.exp(-x), 1e-12), x / 4)
    return x


_STEP = _gamma_quantiles(1 << 16).astype(np.float32)
_PER_STEP = (1 / _STEP).astype(np.float32)
_LOG_RANK = np.log(_gamma_quantiles(1 << 16)).astype(np.float32)
_SHIFT = ((np.arange(1 << 16) + 0.5) / (1 << 16)).astype(np.float32)


@dataclass(frozen=True)
class WeightedSets:
    """Distinct shingles of several texts with their weights; text i has the
    places ``bounds[i]`` to ``bounds[i + 1]``."""

    keys: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray


def weighted_sets(keys: np.ndarray, texts: int, rarity: np.ndarray) -> WeightedSets:
    """From sorted (text, shingle) keys, repeats included."""
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    times = np.diff(np.append(first, len(keys)))
    keys = keys[first]
    classes = (keys & np.uint64((1 << KEY_BITS) - 1)) >> np.uint64(KEY_BITS - CLASS_BITS)
    bounds = np.searchsorted(keys, np.arange(texts + 1, dtype=np.uint64) << np.uint64(KEY_BITS))
    return WeightedSets(keys, times * rarity[classes], bounds)


def draws(sets: WeightedSets) -> np.ndarray:
    """Band hashes of each text, one row per text with shingles.

    Each draw gives every shingle a random rank that depends on the shingle and
    on its weight alone, and takes the lowest: with step r, shift b and
    t = floor(ln(weight) / r + b), the rank is c / exp(r * (t - b + 1)).
    """
    starts = sets.bounds[:-1][np.diff(sets.bounds) > 0]
    counts = np.diff(np.append(starts, len(sets.keys)))
    keys = sets.keys & np.uint64((1 << KEY_BITS) - 1)
    log_weight = np.log(sets.weights).astype(np.float32)
    out = np.zeros((len(starts), BANDS), np.uint64)
    for k in range(BANDS * ROWS):
        h = (keys + np.uint64(k)) * _SEEDS[k]
        h = (h ^ (h >> np.uint64(31))) * np.uint64(0x9FB21C651E98DF25)
        parts = h.view(np.uint16).reshape(-1, 4)
        step, shift = _STEP[parts[:, 1]], _SHIFT[parts[:, 2]]
        t = np.floor(log_weight * _PER_STEP[parts[:, 1]] + shift)
        rank = _LOG_RANK[parts[:, 3]] - step * (t - shift + 1)
        lowest = np.minimum.reduceat(rank, starts)
        winner = np.flatnonzero(rank == np.repeat(lowest, counts))
        winner = winner[np.searchsorted(winner, starts)]
        drawn = mix(keys[winner] * np.uint64(0x9E3779B97F4A7C15) + t[winner].astype(np.int64).view(np.uint64) + np.uint64(k))
        out[:, k // ROWS] = mix(out[:, k // ROWS] * np.uint64(3) + drawn)
    return out


def _shingles(texts: pa.Array) -> Words:
    return shingles_of(words_of(texts)[0], SHINGLE_WORDS)


def _sliced(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, Words]]:
    for batch in batches:
        for start, stop in slices(batch.column("text"), _SLICE):
            part = batch.slice(start, stop - start)
            yield part, _shingles(part.column("text"))


def _family_keys(shingles: Words) -> np.ndarray:
    """Lowest hashes of each text with shingles, one column per hash."""
    starts = shingles.bounds[:-1][shingles.counts > 0]
    lowest = [np.minimum.reduceat(mix(shingles.hashes * seed), starts) for seed in _SEEDS[-FAMILY_HASHES:]]
    return np.stack(lowest, axis=1).view(np.int64)


def large_families(documents: DataFrame, least: float) -> dict[int, int]:
    """Sizes of the families of copies with ``least`` members or more, by
    lowest shingle hash: at most ``FAMILY_HASHES / RARE_SHARE`` of them."""
    def lowest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, shingles in _sliced(batches):
            if len(shingles.hashes):
                yield pa.RecordBatch.from_arrays([pa.array(_family_keys(shingles).ravel())], ["family"])

    sizes = documents.select("text").mapInArrow(lowest, "family long").groupBy("family").count()
    return {r["family"]: r["count"] for r in sizes.where(F.col("count") >= least).collect()}


def rarity_table(documents: DataFrame) -> np.ndarray:
    """Rarity weight of each shingle class, from all documents: the logarithm of
    one over the share of documents (copies counted once) that hold it."""
    spark = documents.sparkSession
    families = large_families(documents, max(2.0, RARE_SHARE * documents.count()))
    known = spark.sparkContext.broadcast((np.array(sorted(families), np.int64), np.array([families[k] for k in sorted(families)], np.float64)))
    everything = 1 << CLASS_BITS  # the place that counts the documents themselves

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, sizes = known.value
        total = np.zeros(everything + 1)
        for _, shingles in _sliced(batches):
            some = np.flatnonzero(shingles.counts)
            if not len(some):
                continue
            vote = np.ones(len(shingles.counts))
            if len(names):
                own = _family_keys(shingles)
                place = np.minimum(np.searchsorted(names, own), len(names) - 1)
                vote[some] = 1 / np.where(names[place] == own, sizes[place], 1).max(axis=1)
            owner = np.repeat(np.arange(len(vote)), shingles.counts)
            keys = (owner << CLASS_BITS) | (shingles.hashes >> np.uint64(64 - CLASS_BITS)).astype(np.int64)
            keys.sort()
            keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])]
            total[:everything] += np.bincount(keys & (everything - 1), vote[keys >> CLASS_BITS], everything)
            total[everything] += vote[some].sum()
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held.astype(np.int32)), pa.array(total[held])], ["place", "votes"])

    votes = documents.select("text").mapInArrow(count, "place int, votes double").groupBy("place").agg(F.sum("votes").alias("votes"))
    documents_voting = votes.where(F.col("place") == everything).first()
    rarest = -np.log(RARE_SHARE)
    table = np.full(everything, rarest, np.float32)
    if documents_voting:
        common = votes.where((F.col("place") < everything) & (F.col("votes") > RARE_SHARE * documents_voting["votes"])).toPandas()
        table[common["place"]] = np.maximum(-np.log(common["votes"] / documents_voting["votes"]), rarest / 20)
    return table


def _similar(one: list[bytes], other: list[bytes], rarity: np.ndarray) -> np.ndarray:
    """Weighted Jaccard similarity of each pair of packed shingle lists."""
    def sets(packed: list[bytes]) -> WeightedSets:
        keys = np.frombuffer(b"".join(packed), np.uint32).astype(np.uint64)
        owner = np.repeat(np.arange(len(packed), dtype=np.uint64), [len(p) // 4 for p in packed])
        return weighted_sets((owner << np.uint64(KEY_BITS)) | keys, len(packed), rarity)

    a, b = sets(one), sets(other)
    place = np.minimum(np.searchsorted(a.keys, b.keys), len(a.keys) - 1)
    hit = a.keys[place] == b.keys
    shared = np.bincount((b.keys[hit] >> np.uint64(KEY_BITS)).astype(np.int64),
                         np.minimum(a.weights[place[hit]], b.weights[hit]), len(one))
    total = np.add.reduceat(a.weights, a.bounds[:-1]) + np.add.reduceat(b.weights, b.bounds[:-1])
    return shared / (total - shared)


def similar_pairs(packed: list[bytes], rarity: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs of packed shingle lists that are similar enough.

    The n-th occurrence of a shingle is an element of its own, which makes shared
    weight a matrix product. Elements of one text alone only add to its total.
    """
    keys = np.frombuffer(b"".join(packed), np.uint32).astype(np.uint64)
    owner = np.repeat(np.arange(len(packed)), [len(p) // 4 for p in packed])
    start = np.concatenate([[True], (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1])])
    first = np.flatnonzero(start)
    turn = np.arange(len(keys)) - np.repeat(first, np.diff(np.append(first, len(keys))))
    weight = rarity[keys >> np.uint64(KEY_BITS - CLASS_BITS)].astype(np.float64)
    total = np.bincount(owner, weight, len(packed))
    _, column, times = np.unique((keys << np.uint64(32)) | turn.astype(np.uint64), return_inverse=True, return_counts=True)
    common = times > 1
    owner, weight, column = owner[common[column]], np.sqrt(weight[common[column]]), (np.cumsum(common) - 1)[column[common[column]]]
    shared = np.zeros((len(packed), len(packed)))
    order = np.argsort(column, kind="stable")
    for low in range(0, int(common.sum()), COLUMNS):
        part = order[np.searchsorted(column, low, sorter=order):np.searchsorted(column, low + COLUMNS, sorter=order)]
        held = np.zeros((len(packed), COLUMNS))
        held[owner[part], column[part] - low] = weight[part]
        shared += held @ held.T
    i, j = np.nonzero(np.triu(shared >= similarity * (total[:, None] + total - shared), 1))
    return i, j


def text_identity() -> list[Column]:
    """Two 64-bit hashes that name a text; a null text equals an empty one."""
    text = F.coalesce("text", F.lit(""))
    return [F.xxhash64(text).alias("name_a"), F.xxhash64(F.lit(1), text).alias("name_b")]


def near_duplicate_groups(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``(doc_id, group_id, kept)`` of every document: groups of equal and near
    equal texts, named by their smallest ``doc_id``, which is the one kept.

    Null and empty texts equal each other. Texts without a word are grouped only
    when equal, texts under five words by all their words. Repeated rows stay.
    Rows without an id are in no group (null) and are kept.
    """
    spark = documents.sparkSession
    ensure_checkpoint_dir(spark)
    rarity = spark.sparkContext.broadcast(rarity_table(documents))

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, shingles in _sliced(batches):
            keys, _ = keys_by_text(shingles, KEY_BITS)
            sets = weighted_sets(keys, part.num_rows, rarity.value)
            some = np.diff(sets.bounds) > 0
            bands = pa.array([], pa.int64())
            if some.any():
                bands = pa.array(draws(sets).view(np.int64).ravel())
            ends = np.concatenate([[0], np.cumsum(some * BANDS)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("name_a"), part.column("name_b"), pa.ListArray.from_arrays(pa.array(ends), bands)],
                ["doc_id", "name_a", "name_b", "bands"])

    rows = documents.where("doc_id is not null").select("doc_id", "text", *text_identity()).mapInArrow(
        sample, "doc_id long, name_a long, name_b long, bands array<long>").checkpoint()
    texts = rows.groupBy("name_a", "name_b").agg(F.min("doc_id").alias("text_id"))
    members = rows.select("doc_id", "name_a", "name_b").join(texts, ["name_a", "name_b"]).select("doc_id", "text_id")

    drawn = rows.join(texts, F.col("doc_id") == F.col("text_id"), "left_semi").select(
        "doc_id", F.posexplode("bands").alias("band", "value"))
    drawn = drawn.select("doc_id", F.xxhash64("band", "value").alias("bucket")).distinct()
    shared = drawn.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    buckets = drawn.join(shared, "bucket")
    crowd = buckets.groupBy("doc_id").agg(F.sum("size").alias("crowd"))
    buckets = buckets.join(crowd, "doc_id").withColumn("turn", F.struct(-F.col("crowd"), "doc_id")).drop("crowd").checkpoint()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, shingles in _sliced(batches):
            keys, bounds = keys_by_text(shingles, KEY_BITS)
            low = keys.astype(np.uint32)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array([low[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])], pa.binary())], ["doc_id", "shingles"])

    sets = documents.select("doc_id", "text").join(buckets.select("doc_id").distinct(), "doc_id", "left_semi") \
        .mapInArrow(pack, "doc_id long, shingles binary").dropDuplicates(["doc_id"]).checkpoint()

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in slices(batch.column("set_a"), 1 << 20):
                part = batch.slice(start, stop - start)
                alike = _similar(part.column("set_a").to_pylist(), part.column("set_b").to_pylist(), rarity.value)
                yield part.select(["a", "b"]).filter(pa.array(alike >= similarity))

    first = buckets.groupBy("bucket").agg(F.min("turn").alias("first")).select("bucket", F.col("first.doc_id").alias("a"))
    pairs = buckets.join(first, "bucket").where("doc_id <> a").select("a", F.col("doc_id").alias("b")).distinct()
    both = pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("set_a")), "a") \
        .join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("set_b")), "b")
    links = both.mapInArrow(verify, "a long, b long").checkpoint()
    groups = connected_components(links)

    placed = buckets.where("size > 2").join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left") \
        .withColumn("component", F.coalesce("component", "doc_id"))
    mixed = placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("bucket")
    block = F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("size") / BLOCK))
    dealt = placed.join(mixed, "bucket").withColumn("own", block) \
        .withColumn("other", F.explode(F.expr(f"sequence(0, ceil(size / {BLOCK}) - 1)"))) \
        .select("bucket", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "doc_id")

    def compare(table: pa.Table) -> pa.Table:
        ids = table.column("doc_id").to_numpy()
        near = ids[smallest_connected(*similar_pairs(table.column("shingles").to_pylist(), rarity.value, similarity), len(ids))]
        linked_ids = near != ids
        return pa.table({"a": ids[linked_ids], "b": near[linked_ids]})

    more = dealt.join(sets, "doc_id").groupBy("bucket", "i", "j").applyInArrow(compare, "a long, b long")
    groups = connected_components(links.unionByName(more))

    unnamed = documents.where("doc_id is null").select(
        F.lit(None).cast("long").alias("doc_id"), F.lit(None).cast("long").alias("group_id"), F.lit(True).alias("kept"))
    return members.join(groups.select(F.col("node").alias("text_id"), F.col("component").alias("group_id")), "text_id", "left").select(
        "doc_id", F.coalesce("group_id", "text_id").alias("group_id"),
        (F.col("doc_id") == F.coalesce("group_id", "text_id")).alias("kept")).unionByName(unnamed)


def without_near_duplicates(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One document of each group, with all its columns: the smallest ``doc_id``.

    Only the ids to drop are joined to the documents. Rows that repeat an id are
    one document; rows without an id are kept.
    """
    dropped = near_duplicate_groups(documents, similarity).where("not kept").select(F.col("doc_id").alias("_dropped")).distinct()
    return documents.join(dropped, F.col("doc_id") == F.col("_dropped"), "left_anti")
