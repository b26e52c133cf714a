"""Near-equal vectors by an epsilon grid order join.

On the unit sphere a cosine of ``least`` is a distance of epsilon. Vectors are
projected on their leading principal directions and sorted by the grid cells of
side epsilon that they fall into, so near vectors stand near each other. The
sorted sequence is cut into blocks. Two blocks are joined only if their
projections come within epsilon; inside, both intervals are halved again and
again and every pair of halves that is provably too far apart is skipped.

Links are counted and reduced to a spanning forest where they are found, so a
dense group of any size yields a few rows per vector, never all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faktura.llm.components import connected_components, smallest_connected
from faktura.operators.ordered import ensure_checkpoint_dir, global_rank

COSINE = 0.95
DIRECTIONS = 6
BLOCK = 2048     # vectors in a block
LEAF = 256       # vectors compared at once


def _unit(packed: bytes, size: int) -> np.ndarray:
    rows = np.frombuffer(packed, np.float32).reshape(-1, size).astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # no overflow or underflow in the squares
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def interval_pairs(a: np.ndarray, b: np.ndarray, near_a: np.ndarray, near_b: np.ndarray,
                   least: float, same: bool, at: tuple[int, int] = (0, 0)) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of all pairs of rows with a cosine of ``least`` or more.

    ``near_a`` and ``near_b`` are the projections that bound distances from
    below. With ``same``, both are one sequence and each pair comes once.
    """
    gap = np.maximum(0, np.maximum(near_a.min(axis=0) - near_b.max(axis=0), near_b.min(axis=0) - near_a.max(axis=0)))
    if (gap * gap).sum() > 2 - 2 * least + 1e-9:
        return
    if max(len(a), len(b)) <= LEAF:
        i, j = np.nonzero(a @ b.T >= least)
        i, j = i + at[0], j + at[1]
        yield (i[i < j], j[i < j]) if same else (i, j)
        return
    for p, q in ((0, len(a) // 2), (len(a) // 2, len(a))):
        for r, s in ((0, len(b) // 2), (len(b) // 2, len(b))):
            if q > p and s > r and not (same and at[0] + p >= at[1] + s):
                yield from interval_pairs(a[p:q], b[r:s], near_a[p:q], near_b[r:s], least, same, (at[0] + p, at[1] + r))


def _join_points(points: DataFrame, size: int, least: float) -> DataFrame:
    """``(point, links, near)``: for each pair of blocks, how many vectors each
    point links to and one point that it is connected with."""
    unit = F.expr("transform(embedding, x -> cast(x as double) / length)")
    units = points.withColumn("unit", array_to_vector(unit))
    directions = PCA(k=min(DIRECTIONS, size), inputCol="unit", outputCol="near").fit(units).pc.toArray()
    epsilon = float(np.sqrt(2 - 2 * least))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                rows = batch.column("embedding").flatten().to_numpy(zero_copy_only=False).astype(np.float32)
                near = _unit(rows.tobytes(), size) @ directions
                cells = np.floor(near / epsilon).astype(np.int32)
                lists = [pa.FixedSizeListArray.from_arrays(pa.array(x.ravel()), x.shape[1]) for x in (near, cells)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("point"), batch.column("copies"), batch.column("embedding"),
                     lists[0].cast(pa.list_(pa.float64())), lists[1].cast(pa.list_(pa.int32()))],
                    ["point", "copies", "embedding", "near", "cells"])

    placed = points.select("point", "copies", "embedding").mapInArrow(
        project, "point long, copies long, embedding array<float>, near array<double>, cells array<int>")
    placed = global_rank(placed, [F.col("cells"), F.col("point")], "_rank").withColumn("block", F.expr(f"(_rank - 1) div {BLOCK}"))

    def pack(key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by("_rank").combine_chunks()
        near = np.stack(table.column("near").to_numpy())
        first = np.stack(table.column("cells").to_numpy())[:, 0]
        flat = lambda name, kind: table.column(name).to_numpy().astype(kind).tobytes()
        return pa.Table.from_pylist([{
            "block": key[0].as_py(), "low": near.min(axis=0).tolist(), "high": near.max(axis=0).tolist(),
            "first": int(first.min()), "last": int(first.max()), "points": flat("point", np.int64), "copies": flat("copies", np.int64),
            "near": near.tobytes(), "vectors": np.stack(table.column("embedding").to_numpy()).astype(np.float32).tobytes()}])

    blocks = placed.groupBy("block").applyInArrow(
        pack, "block long, low array<double>, high array<double>, first long, last long, points binary, copies binary, near binary, vectors binary").checkpoint()

    # Blocks within one cell of each other along the first direction, then within epsilon along all.
    outline = blocks.select("block", "low", "high", "first", "last")
    left = outline.select(F.col("block").alias("a"), F.col("low").alias("low_a"), F.col("high").alias("high_a"),
                          F.explode(F.sequence(F.col("first") - 1, F.col("last") + 1)).alias("cell"))
    right = outline.select(F.col("block").alias("b"), F.col("low").alias("low_b"), F.col("high").alias("high_b"),
                           F.explode(F.sequence("first", "last")).alias("cell"))
    gaps = F.expr("aggregate(sequence(0, size(low_a) - 1), 0D, (s, k) -> s + pow(greatest(0D, low_a[k] - high_b[k], low_b[k] - high_a[k]), 2))")
    pairs = left.join(right, "cell").where(F.col("a") <= F.col("b")).where(gaps <= epsilon ** 2 + 1e-9).select("a", "b").distinct()
    fields = ("points", "copies", "near", "vectors")
    side = lambda name: blocks.select(F.col("block").alias(name), *[F.col(f).alias(f"{f}_{name}") for f in fields])

    def join(key: tuple, table: pa.Table) -> pa.Table:
        row, same = table.to_pylist()[0], key[0] == key[1]
        a, b = (_unit(row[f"vectors_{s}"], size) for s in "ab")
        near_a, near_b = (np.frombuffer(row[f"near_{s}"]).reshape(len(v), -1) for s, v in (("a", a), ("b", b)))
        found = list(interval_pairs(a, b, near_a, near_b, least, same))
        i = np.concatenate([np.zeros(0, np.int64), *(x for x, _ in found)])
        j = np.concatenate([np.zeros(0, np.int64), *(x for _, x in found)])
        points, copies = (np.concatenate([np.frombuffer(row[f"{f}_{s}"], np.int64) for s in ("a" if same else "ab")]) for f in ("points", "copies"))
        j = j if same else j + len(a)
        links = np.bincount(i, copies[j], len(points)) + np.bincount(j, copies[i], len(points))
        some = np.flatnonzero(links)
        return pa.table({"point": points[some], "links": links[some].astype(np.int64), "near": points[smallest_connected(i, j, len(points))[some]]})

    return pairs.join(side("a"), "a").join(side("b"), "b").groupBy("a", "b").applyInArrow(join, "point long, links long, near long")


def near_equal_vectors(embeddings: DataFrame, least: float = COSINE) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` of every vector.

    ``n_links`` counts the other vectors with a cosine of ``least`` or more,
    computed in double precision; ``component_id`` is the smallest id reachable
    by links. Vectors that are null, empty or zero, or hold a null or non-finite
    number, link with nothing, nor do vectors of different lengths. Equal vectors
    are compared once and counted as often as they occur.
    """
    ensure_checkpoint_dir(embeddings.sparkSession)
    sound = F.expr("vec_id is not null and size(embedding) > 0 and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < float('inf')) "
                   "and exists(embedding, x -> x <> 0)")
    named = embeddings.where(sound).select(
        "vec_id", F.col("embedding").cast("array<float>").alias("embedding"),
        F.xxhash64("embedding").alias("name_a"), F.xxhash64(F.lit(1), "embedding").alias("name_b"))
    equal = named.groupBy("name_a", "name_b").agg(F.min("vec_id").alias("point"), F.count("*").alias("copies")).checkpoint()
    members = named.select("vec_id", "name_a", "name_b").join(equal, ["name_a", "name_b"]).select("vec_id", "point", "copies")
    length = F.expr("sqrt(aggregate(embedding, 0D, (s, x) -> s + cast(x as double) * x))")
    points = named.join(equal, ["name_a", "name_b"]).where("vec_id = point").dropDuplicates(["point"]) \
        .select("point", "copies", "embedding", length.alias("length"), F.size("embedding").alias("size")).checkpoint()

    found = embeddings.sparkSession.createDataFrame([], "point long, links long, near long")
    for row in points.groupBy("size").count().where("count > 1").collect():  # lengths of vectors in use
        found = found.unionByName(_join_points(points.where(F.col("size") == row["size"]), row["size"], least))
    found = found.checkpoint()
    links = found.groupBy("point").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("point").alias("a"), F.col("near").alias("b")))
    placed = members.join(links, "point", "left").join(groups.withColumnRenamed("node", "point"), "point", "left").select(
        F.col("vec_id").alias("_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("_links"), F.coalesce("component", "point").alias("_component"))
    placed = placed.dropDuplicates(["_id"])
    component = F.coalesce("_component", "vec_id")
    return embeddings.select("vec_id").join(placed, F.col("vec_id") == F.col("_id"), "left").select(
        "vec_id", F.coalesce("_links", F.lit(0)).alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))
