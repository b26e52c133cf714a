"""Distributed global ordering: ranks, running totals and exact quantiles.

A window with ``orderBy`` but no ``partitionBy`` moves every row into one
task. Here the rows are range-partitioned and sorted instead; each row gets
its partition id and index within the partition, the tagged rows are
checkpointed once (so every later use sees the same partitions, also after
an executor is lost), and a per-partition offset (one row per partition,
broadcast) turns local indexes into global ranks.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_LOCAL_BITS = 33  # monotonically_increasing_id: partition id above bit 33


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Use the cluster's ``spark.checkpoint.dir``; only a local session without
    one gets its own scratch folder."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for this cluster")
        configured = tempfile.mkdtemp(prefix="faktura-checkpoint-")
    sc.setCheckpointDir(configured)
    return configured


def materialized(df: DataFrame) -> DataFrame:
    """Rows computed once and dealt out to the session's shuffle partitions, for
    model fits and other work that reads them again and again."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))).checkpoint(eager=True)


def _tagged(df: DataFrame, order: list[Column], partitions: int | None = None) -> DataFrame:
    """Rows range-sorted by ``order`` with ``_mid`` (partition id and index),
    checkpointed so that every later read sees the same partitions.

    A range sort reads its input twice, to sample it and to sort it, so the
    input is checkpointed first and computed once. ``partitions`` defaults to
    the session's shuffle partitions.
    """
    ensure_checkpoint_dir(df.sparkSession)
    partitions = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        df.checkpoint(eager=True).repartitionByRange(partitions, *order)
        .sortWithinPartitions(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )


def _pid() -> Column:
    return F.shiftright(F.col("_mid"), _LOCAL_BITS)


def global_rank(df: DataFrame, order: list[Column], rank_col: str = "_rank",
                partitions: int | None = None) -> DataFrame:
    """Add a 1-based rank by ``order``; ``order`` must be a total order."""
    tagged = _tagged(df, order, partitions)
    sizes = tagged.groupBy(_pid().alias("_pid")).agg(F.count(F.lit(1)).alias("_n"))
    # one row per partition: the running total over partitions is tiny
    offsets = sizes.select(
        "_pid", (F.sum("_n").over(Window.orderBy("_pid")) - F.col("_n")).alias("_offset"))
    local = F.col("_mid") - F.shiftleft(F.col("_pid"), _LOCAL_BITS)
    return (
        tagged.withColumn("_pid", _pid())
        .join(F.broadcast(offsets), "_pid")
        .withColumn(rank_col, F.col("_offset") + local + 1)
        .drop("_pid", "_offset", "_mid")
    )


def rank_within(df: DataFrame, groups: list[str], order: list[Column], rank_col: str = "_rank") -> DataFrame:
    """1-based rank inside each group, without a per-group window.

    Rows are ranked globally by (groups, order); a group's first global rank is
    its start, so a group holding a large share of rows is still spread over
    many tasks.
    """
    ranked = global_rank(df, [F.col(g).asc_nulls_first() for g in groups] + order, "_grank")
    starts = ranked.groupBy(*groups).agg(F.min("_grank").alias("_start"), F.count(F.lit(1)).alias("_group_n"))
    cond = [F.col(g).eqNullSafe(F.col("_s_" + g)) for g in groups]
    starts = starts.select(*[F.col(g).alias("_s_" + g) for g in groups], "_start", "_group_n")
    return (
        ranked.join(starts, cond, "inner")
        .withColumn(rank_col, F.col("_grank") - F.col("_start") + 1)
        .drop("_grank", "_start", *["_s_" + g for g in groups])
    )


QUANTILE_ACCURACY = 10_000


def exact_quantiles(df: DataFrame, value_col: str, probs: list[float],
                    groups: list[str] | None = None) -> DataFrame:
    """Linearly interpolated quantiles of non-null ``value_col`` (per group).

    Returns (groups..., p, value): the value at position (n-1)p between the two
    neighbouring order statistics (numpy's default). Approximate quantiles give
    a narrow range of values around each position; only the values in it, about
    a thousandth of a large group, are put in order, and smaller ones are counted.
    """
    groups = groups or []
    ensure_checkpoint_dir(df.sparkSession)
    vals = df.where(F.col(value_col).isNotNull()).select(*groups, F.col(value_col).alias("_v")).checkpoint()
    slack = 5 / QUANTILE_ACCURACY
    near = [min(1.0, max(0.0, p + side)) for p in probs for side in (-slack, slack)]
    sizes = vals.groupBy(*groups).agg(F.count(F.lit(1)).alias("_n"), F.percentile_approx("_v", near, QUANTILE_ACCURACY).alias("_near")) \
        .where(F.col("_n") > 0)
    whole = F.col("_n") <= QUANTILE_ACCURACY  # where a rank or two more than the accuracy would count
    ranges = F.array(*[F.struct(F.lit(float(p)).alias("p"), F.when(~whole, F.col("_near")[2 * i]).alias("_from"),
                                F.when(~whole, F.col("_near")[2 * i + 1]).alias("_to")) for i, p in enumerate(probs)])
    sizes = sizes.select(*[F.col(g).alias("_s_" + g) for g in groups], "_n", ranges.alias("_ranges"))
    same = [F.col(g).eqNullSafe(F.col("_s_" + g)) for g in groups]
    joined = vals.join(F.broadcast(sizes), same) if groups else vals.crossJoin(F.broadcast(sizes))
    reached = F.filter("_ranges", lambda r: r["_to"].isNull() | (F.col("_v") <= r["_to"]))
    counted = joined.select(*groups, "_n", "_v", F.explode(reached).alias("_r")) \
        .groupBy(*groups, "_n", "_r.p", F.when(F.col("_r._from").isNull() | (F.col("_v") >= F.col("_r._from")), F.col("_v")).alias("_v")) \
        .agg(F.count(F.lit(1)).alias("_c"))
    # smaller values are one row, the null, and come first
    upto = F.sum("_c").over(Window.partitionBy(*groups, "p").orderBy(F.col("_v").asc_nulls_first()))
    at = (F.col("_n") - 1) * F.col("p")

    def value_at(rank: Column) -> Column:
        return F.min(F.when(F.col("_upto") > rank, F.col("_v")))

    agg = counted.withColumn("_upto", upto).groupBy(*groups, "p").agg(
        value_at(F.floor(at)).alias("_vlo"), value_at(F.ceil(at)).alias("_vhi"), F.max(at).alias("_k"))
    frac = F.col("_k") - F.floor("_k")
    return agg.select(*groups, "p", (F.col("_vlo") + (F.col("_vhi") - F.col("_vlo")) * frac).alias("value"))


def running_totals(df: DataFrame, order: list[Column], sums: dict[str, Column]) -> DataFrame:
    """Running sums in ``order`` (inclusive), computed without a single-task window.

    The rows are range-sorted once; per-partition totals (one row per
    partition) give each partition's offset, and a window inside each sorted
    partition adds the local part.
    """
    base = df.withColumns({"_s_" + k: v for k, v in sums.items()})
    tagged = _tagged(base, order).withColumn("_pid", _pid())
    totals = tagged.groupBy("_pid").agg(*[F.sum("_s_" + k).alias("_t_" + k) for k in sums])
    w_all = Window.orderBy("_pid")
    offsets = totals.select("_pid", *[(F.sum("_t_" + k).over(w_all) - F.col("_t_" + k)).alias("_o_" + k)
                                      for k in sums])
    w = Window.partitionBy("_pid").orderBy("_mid").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = tagged.join(F.broadcast(offsets), "_pid")
    out = out.withColumns({k: F.col("_o_" + k) + F.sum("_s_" + k).over(w) for k in sums})
    return out.drop("_pid", "_mid", *["_s_" + k for k in sums], *["_o_" + k for k in sums])
