"""Stable placement of documents in a tree of regions, racks and shards.

Each level draws one child per document: every child gets a random number from
a hash of the document's id and the child's name, divided by the child's weight,
and the lowest wins. A child thus gets documents in proportion to its weight,
and a changed weight moves documents only into or out of that child.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faktura.llm.numbering import number_within, uniform
from faktura.operators.ordered import ensure_checkpoint_dir

Tree = list[list[list[float]]]  # weights of shards, by rack, by region

SHARDS_PER_RACK, RACKS_PER_REGION = 4, 2


def even_tree(shards: int) -> Tree:
    """Equal shards, in order, in racks of four and regions of two racks. One
    more shard after full regions opens a region, and so takes documents from
    all others without moving any between them."""
    racks = [[1.0] * min(SHARDS_PER_RACK, shards - i) for i in range(0, shards, SHARDS_PER_RACK)]
    return [racks[i:i + RACKS_PER_REGION] for i in range(0, len(racks), RACKS_PER_REGION)]


def _lowest(weights: Column, key: str, level: int, *path: Column) -> Column:
    """Number of the child that wins the draw at one level."""
    draw = F.transform(weights, lambda w, i: F.struct(
        F.when(w > 0, -F.log(uniform(F.col(key), *path, i, seed=level)) / w).otherwise(float("inf")).alias("draw"), i.alias("child")))
    return F.array_min(draw)["child"]


def place(rows: DataFrame, key: str, tree: Tree, name: str) -> DataFrame:
    """Add ``name``: the shard of each row, counted through the tree. It depends
    on ``key`` and the tree alone; rows with a null key share one shard."""
    literal = lambda values: F.array(*[literal(v) for v in values]) if isinstance(values, list) else F.lit(float(values))
    regions = [sum(map(sum, racks)) for racks in tree]
    racks = [[sum(shards) for shards in racks] for racks in tree]
    first, numbers = 0, []
    for region in tree:
        numbers.append([])
        for shards in region:
            numbers[-1].append(first)
            first += len(shards)
    return (
        rows.withColumn("_region", _lowest(literal(regions), key, 1))
        .withColumn("_rack", _lowest(literal(racks)[F.col("_region")], key, 2, F.col("_region")))
        .withColumn("_shard", _lowest(literal(tree)[F.col("_region")][F.col("_rack")], key, 3, F.col("_region"), F.col("_rack")))
        .withColumn(name, (literal(numbers)[F.col("_region")][F.col("_rack")] + F.col("_shard")).cast("int"))
        .drop("_region", "_rack", "_shard")
    )


def shard_documents(documents: DataFrame, shards: int = 40) -> DataFrame:
    """``(doc_id, size, text_crc32, shard, slot, grown_shard)`` of every document.

    ``size`` is the text's UTF-8 bytes plus 16 for its row; a null text has no
    bytes. ``slot`` counts from 0 inside the shard. ``grown_shard`` is the place
    if one more shard existed. Repeated ids share a shard and get slots of their own.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    text = F.coalesce("text", F.lit(""))
    rows = documents.select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    placed = place(place(rows, "doc_id", even_tree(shards), "shard"), "doc_id", even_tree(shards + 1), "grown_shard").checkpoint()
    return number_within(placed, ["shard"], ["doc_id"], "slot").select("doc_id", "size", "text_crc32", "shard", "slot", "grown_shard")
