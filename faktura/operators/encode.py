"""Target coding, imputation, scaling, one-hot positions, class weights,
oversampling and stratified splits.

Everything that needs an order (first appearance, sorted categories, rows
within a class) uses the distributed ranking of :mod:`faktura.operators.ordered`
instead of a single-task window; per-class quotas are computed on the driver
from the class counts, one number per class of the fixed action catalog.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faktura.operators.ordered import ensure_checkpoint_dir, exact_quantiles, global_rank, rank_within

SEED = 42


def encode_target(df: DataFrame, label_col: str = "label") -> DataFrame:
    """Integer codes of distinct labels in order of first appearance (row_id)."""
    firsts = df.where(F.col(label_col).isNotNull()).groupBy(F.col(label_col).alias("label")).agg(
        F.min("row_id").alias("first_row_id"), F.count(F.lit(1)).alias("rows"))
    ranked = global_rank(firsts, [F.col("first_row_id").asc()], "code")
    return ranked.select("label", F.col("code").cast("int").alias("code"), "first_row_id", "rows")


def impute_and_scale(df: DataFrame, cols: list[str]) -> tuple[DataFrame, dict[str, tuple[float, float]]]:
    """Median-impute and divide by the population standard deviation (no centring).

    Returns the scaled frame (row_id, <col>_scaled) and the fitted (median,
    scale) per column. Columns without any value are left out.
    """
    long = df.select("row_id", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("x")) for c in cols
    ])).alias("kv")).select("kv.*")
    med = {r["column"]: r["value"] for r in exact_quantiles(long, "x", [0.5], ["column"]).collect()}
    kept = [c for c in cols if med.get(c) is not None]
    if not kept:
        return df.select("row_id"), {}
    imputed = {c: F.coalesce(F.col(c).cast("double"), F.lit(med[c])) for c in kept}
    stds = df.agg(*[F.stddev_pop(v).alias(c) for c, v in imputed.items()]).first()
    fitted = {c: (med[c], (stds[c] if stds[c] else 1.0)) for c in kept}
    out = df.select("row_id", *[(imputed[c] / F.lit(fitted[c][1])).alias(f"{c}_scaled") for c in kept])
    return out, fitted


def most_frequent(df: DataFrame, cols: list[str]) -> dict[str, str | None]:
    """Most frequent non-null value per column (ties: smallest)."""
    long = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("c"), F.col(c).alias("v")) for c in cols])).alias("kv")) \
        .select("kv.*").where(F.col("v").isNotNull())
    counts = long.groupBy("c", "v").agg(F.count(F.lit(1)).alias("n"))
    best = counts.groupBy("c").agg(F.min(F.struct((-F.col("n")).alias("neg"), F.col("v").alias("v"))).alias("b")).collect()
    out = {c: None for c in cols}
    out.update({r["c"]: r["b"]["v"] for r in best})
    return out


def category_positions(df: DataFrame, cols: list[str]) -> DataFrame:
    """(feature, category, position): distinct non-null values per column in
    code-point order, position 0-based."""
    long = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("category")) for c in cols]))
                     .alias("kv")).select("kv.*").where(F.col("category").isNotNull()).distinct()
    ranked = rank_within(long, ["feature"], [F.col("category").asc()], "_pos")
    return ranked.select("feature", "category", (F.col("_pos") - 1).cast("int").alias("position"))


def one_hot_positions(fit_df: DataFrame, apply_df: DataFrame, cols: list[str]) -> DataFrame:
    """One-hot positions of ``apply_df`` rows for categories learned on ``fit_df``.

    Nulls are replaced by the most frequent learned value; unseen values give
    no row (an all-zero encoding).
    """
    modes = most_frequent(fit_df, cols)
    cats = category_positions(fit_df, cols)
    long = apply_df.select("row_id", F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.coalesce(F.col(c), F.lit(modes[c])).alias("category")) for c in cols
    ])).alias("kv")).select("row_id", "kv.*")
    return long.join(cats, ["feature", "category"], "inner").select("row_id", "feature", "category", "position")


MOST_CATEGORIES = 300
LEAST_SHARE = 0.01


def pool_categories(df: DataFrame, cols: list[str], most: int = MOST_CATEGORIES, least_share: float = LEAST_SHARE) -> DataFrame:
    """(feature, value, lines, category) of every distinct value of ``cols``.

    The ``most`` frequent values of a column keep their name and the rest become
    ``other``; then categories with less than ``least_share`` of the rows, ``other``
    included, become ``infrequent``. The values stay in the cluster, however many.
    """
    long = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("value")) for c in cols])).alias("v")).select("v.*")
    ensure_checkpoint_dir(df.sparkSession)
    counts = long.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("lines")).checkpoint(eager=True)  # read several times
    named = [counts.where(F.col("feature") == c).orderBy(F.col("lines").desc(), "value").limit(most) for c in cols]
    top = reduce(DataFrame.unionByName, named).select(F.col("feature").alias("of"), F.col("value").alias("named"))
    same = (F.col("feature") == F.col("of")) & F.col("value").eqNullSafe(F.col("named"))
    first = counts.join(top, same, "left").select("feature", "value", "lines", F.coalesce("named", F.lit("other")).alias("category"))
    # at most `most` + 1 categories per column
    sizes = first.groupBy("feature", "category").agg(F.sum("lines").alias("size"))
    totals = first.groupBy("feature").agg(F.sum("lines").alias("n"))
    rare = F.col("size") < F.col("n") * F.lit(least_share)
    return first.join(sizes, ["feature", "category"]).join(totals, "feature") \
        .select("feature", "value", "lines", F.when(rare, "infrequent").otherwise(F.col("category")).alias("category"))


def class_weights(labelled: DataFrame) -> DataFrame:
    """Balanced weight n / (k * rows) per present label."""
    counts = labelled.groupBy("label").agg(F.count(F.lit(1)).alias("rows"))
    tot = counts.agg(F.sum("rows").alias("n"), F.count(F.lit(1)).alias("k")).first()
    n, k = tot["n"] or 0, tot["k"] or 0
    return counts.select("label", "rows", (F.lit(float(n)) / (F.lit(float(k)) * F.col("rows"))).alias("weight"))


def class_counts(labelled: DataFrame) -> dict[str, int]:
    """Rows per label: one number per class (the catalog has 17 actions)."""
    return {r["label"]: r["n"] for r in labelled.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}


def _hash_order(seed: int) -> Column:
    return F.xxhash64(F.col("row_id"), F.lit(seed))


def balance_classes(labelled: DataFrame, seed: int = SEED) -> DataFrame:
    """Every original row once plus copies drawn with replacement so that each
    class has as many rows as the largest.

    Copies are generated as a distributed range (not by exploding one row per
    class), so a large deficit is spread over many tasks; each copy picks a
    source row of its class by a seeded hash.
    """
    counts = class_counts(labelled)
    originals = labelled.select("row_id", "label", F.lit(False).alias("is_copy"))
    if not counts:
        return originals
    m = max(counts.values())
    need = [(lbl, c, m - c) for lbl, c in sorted(counts.items()) if c < m]
    total = sum(d for _, _, d in need)
    if total == 0:
        return originals
    spark = labelled.sparkSession
    starts, acc = [], 0
    for lbl, c, d in need:
        starts.append((lbl, c, acc))
        acc += d
    g = F.col("id")
    label_of = None
    for lbl, c, start in reversed(starts):
        label_of = F.when(g >= start, F.struct(F.lit(lbl).alias("label"), F.lit(c).alias("c"))) if label_of is None \
            else F.when(g >= start, F.struct(F.lit(lbl).alias("label"), F.lit(c).alias("c"))).otherwise(label_of)
    copies = spark.range(total).select(g.alias("copy_id"), label_of.alias("k")).select(
        "copy_id", F.col("k.label").alias("label"), F.col("k.c").alias("c"))
    copies = copies.withColumn("_src", F.pmod(F.xxhash64(F.col("copy_id"), F.lit(seed)), F.col("c")) + 1)
    indexed = rank_within(labelled.select("row_id", "label").withColumn("_h", _hash_order(seed)),
                          ["label"], [F.col("_h").asc(), F.col("row_id").asc()], "_src")
    drawn = copies.join(indexed.select("label", "_src", "row_id"), ["label", "_src"], "inner")
    return originals.unionByName(drawn.select("row_id", "label", F.lit(True).alias("is_copy")))


def holdout_quotas(counts: dict[str, int], fraction: float) -> tuple[int, dict[str, int] | None]:
    """Holdout size and per-class quotas (largest remainder), or None for a plain split."""
    n = sum(counts.values())
    h = min(max(1, round(n * fraction)), max(n - 1, 0))
    stratify = all(c >= 2 for c in counts.values()) and h >= len(counts)
    if not stratify:
        return h, None
    exact = {lbl: h * c / n for lbl, c in counts.items()}
    quotas = {lbl: math.floor(v) for lbl, v in exact.items()}
    rest = h - sum(quotas.values())
    for lbl in sorted(exact, key=lambda x: (-(exact[x] - quotas[x]), x))[:rest]:
        quotas[lbl] += 1
    return h, quotas


def stratified_holdout(labelled: DataFrame, fraction: float = 0.25, seed: int = SEED) -> DataFrame:
    """(row_id, label, split) with a stratified holdout of the fixed size."""
    counts = class_counts(labelled)
    h, quotas = holdout_quotas(counts, fraction)
    base = labelled.select("row_id", "label").withColumn("_h", _hash_order(seed))
    if quotas is None:
        ranked = global_rank(base, [F.col("_h").asc(), F.col("row_id").asc()], "_r")
        cut = F.col("_r") <= h
    else:
        ranked = rank_within(base, ["label"], [F.col("_h").asc(), F.col("row_id").asc()], "_r")
        quota = F.create_map(*[x for lbl, q in quotas.items() for x in (F.lit(lbl), F.lit(q))])
        cut = F.col("_r") <= F.try_element_at(quota, F.col("label"))
    return ranked.select("row_id", "label", F.when(cut, "holdout").otherwise("train").alias("split"))


def stratified_folds(labelled: DataFrame, k: int = 5, seed: int = SEED) -> DataFrame:
    """(row_id, label, fold): rows of each label shuffled by a seeded hash and
    dealt round-robin over a continuous global counter, so per-label and total
    fold sizes differ by at most one."""
    base = labelled.select("row_id", "label").withColumn("_h", _hash_order(seed))
    ranked = global_rank(base, [F.col("label").asc(), F.col("_h").asc(), F.col("row_id").asc()], "_r")
    return ranked.select("row_id", "label", F.pmod(F.col("_r") - 1, F.lit(k)).cast("int").alias("fold"))
