"""Gapless numbers inside groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Parts into which a group is cut; each part is numbered by one task.
CELLS = 1024


def number_within(rows: DataFrame, groups: list[str], key: list[str], name: str, cells: int = CELLS) -> DataFrame:
    """Add ``name``: 0, 1, 2, ... inside each group, in an order that follows
    from ``key`` alone.

    A group is cut into ``cells`` parts by a hash of the key. Their counts, at
    most ``cells`` rows per group, give each part its first number, so that one
    huge group is numbered by many tasks. ``rows`` is read twice: pass a table or
    checkpoint where it is costly.
    """
    cut = rows.withColumn("_cell", F.pmod(F.xxhash64(*key), F.lit(cells)))
    sizes = cut.groupBy(*groups, "_cell").agg(F.count("*").alias("_n"))
    before = F.sum("_n").over(Window.partitionBy(*groups).orderBy("_cell")) - F.col("_n")
    starts = sizes.select(*[F.col(g).alias(f"_of_{g}") for g in groups], F.col("_cell").alias("_of"), before.alias("_before"))
    own = F.row_number().over(Window.partitionBy(*groups, "_cell").orderBy(*key)) - 1
    same = [F.col(g).eqNullSafe(F.col(f"_of_{g}")) for g in groups]
    return (
        cut.withColumn("_own", own).join(starts, [*same, F.col("_cell") == F.col("_of")])
        .withColumn(name, F.col("_before") + F.col("_own"))
        .drop("_cell", "_own", "_of", "_before", *[f"_of_{g}" for g in groups])
    )


def uniform(*key: Column | str, seed: int = 0) -> Column:
    """A number strictly between 0 and 1 that follows from the key and seed."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *key), 12) + F.lit(0.5)) / F.lit(float(1 << 52))
