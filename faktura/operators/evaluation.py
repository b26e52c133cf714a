"""Quality metrics of the risk score and the action model.

Binary ranking metrics work on a histogram of distinct scores (positives and
negatives per score, reduced with a map-side combine) and running totals over
it; top-share metrics rank all rows once with a distributed sort. Multi-class
metrics work on the (actual, predicted) count table, which has at most one
row per pair of catalog labels.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faktura.operators.ordered import global_rank, running_totals


def budget(n: int, k: float) -> int:
    """Rows reviewed for share ``k`` of ``n`` rows: max(1, ceil(n k))."""
    if not (0 < k <= 1):
        raise ValueError("k must lie in (0, 1]")
    return max(1, math.ceil(n * k))


def binary_metrics(ev: DataFrame, threshold: float = 0.5) -> DataFrame:
    """rows, positives, recall, precision, F1 and balanced accuracy at ``threshold``."""
    pred = F.col("score") >= threshold
    y = F.col("y") == 1
    agg = ev.agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(y).alias("positives"),
        F.count_if(pred & y).alias("tp"), F.count_if(pred & ~y).alias("fp"),
        F.count_if(~pred & ~y).alias("tn"),
    )
    p, tp, fp, tn = F.col("positives"), F.col("tp"), F.col("fp"), F.col("tn")
    neg = F.col("rows") - p
    recall = F.when(p > 0, tp / p).otherwise(0.0)
    precision = F.when(tp + fp > 0, tp / (tp + fp)).otherwise(0.0)
    f1 = F.when(recall + precision > 0, 2 * recall * precision / (recall + precision)).otherwise(0.0)
    spec = F.when(neg > 0, tn / neg)
    bal = F.when((p > 0) & (neg > 0), (recall + spec) / 2).when(p > 0, recall).when(neg > 0, spec)
    return agg.select("rows", "positives", recall.alias("recall"), precision.alias("precision"),
                      f1.alias("f1"), bal.alias("balanced_accuracy"))


def score_histogram(ev: DataFrame) -> DataFrame:
    """Positives, negatives and running totals per distinct score, highest first."""
    hist = ev.groupBy("score").agg(
        F.count_if(F.col("y") == 1).alias("pos"), F.count_if(F.col("y") != 1).alias("neg"))
    return running_totals(hist, [F.col("score").desc()], {"cum_pos": F.col("pos"), "cum_neg": F.col("neg")})


def roc_pr_auc(ev: DataFrame) -> DataFrame:
    """ROC area (ties count one half) and step-wise average precision.

    Both come from one aggregate over the score histogram: with P positives,
    N negatives and running counts in descending score order,
    sum pos * (N - cum_neg + neg / 2) = N P - sum pos * cum_neg + sum pos * neg / 2.
    """
    h = score_histogram(ev)
    agg = h.agg(
        F.sum("pos").alias("P"), F.sum("neg").alias("N"),
        F.sum(F.col("pos") * F.col("cum_neg")).alias("pc"), F.sum(F.col("pos") * F.col("neg")).alias("pn"),
        F.sum(F.col("pos") * F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg"))).alias("ap"),
    )
    p, n = F.col("P").cast("double"), F.col("N").cast("double")
    auc = (n * p - F.col("pc") + 0.5 * F.col("pn")) / (p * n)
    return agg.select(
        F.when((p > 0) & (n > 0), auc).alias("roc_auc"),
        F.when(p > 0, F.col("ap") / p).alias("average_precision"),
    )


def pr_curve(ev: DataFrame) -> DataFrame:
    """(threshold, precision, recall) per distinct score plus the closing point."""
    h = score_histogram(ev)
    p_total = ev.agg(F.count_if(F.col("y") == 1).alias("P")).first()["P"]
    pts = h.withColumn("P", F.lit(p_total)).select(
        F.col("score").alias("threshold"),
        (F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg"))).alias("precision"),
        F.when(F.col("P") > 0, F.col("cum_pos") / F.col("P")).otherwise(0.0).alias("recall"),
    )
    closing = ev.sparkSession.range(1).select(
        F.lit(None).cast("double").alias("threshold"), F.lit(1.0).alias("precision"), F.lit(0.0).alias("recall"))
    return pts.unionByName(closing)


def review_thresholds(ev: DataFrame, review_cost: float = 50.0, miss_cost: float = 500.0) -> DataFrame:
    """Net benefit of reviewing all rows from each score upwards, and the best such
    threshold (of equal ones the highest). Scores that are not numbers are left out."""
    h = score_histogram(ev.where(F.col("score").isNotNull() & ~F.isnan("score"))).select(
        F.col("score").alias("threshold"), (F.col("cum_pos") + F.col("cum_neg")).alias("reviewed"), F.col("cum_pos").alias("true_positives"))
    benefit = F.col("true_positives") * miss_cost - (F.col("reviewed") - F.col("true_positives")) * review_cost
    h = h.withColumn("net_benefit", benefit)
    best = h.agg(F.max(F.struct("net_benefit", "threshold")).alias("top")).select(F.col("top.threshold").alias("_best"))
    return h.crossJoin(F.broadcast(best)).withColumn("best", F.col("threshold") == F.col("_best")).drop("_best")  # one row


def ranked_hits(ev: DataFrame, ks: list[float]) -> tuple[DataFrame, int, list[int]]:
    """Positives among the top ``budget(n, k)`` rows by (score desc, row_id desc)."""
    n = ev.count()
    budgets = [budget(n, k) for k in ks]
    ranked = global_rank(ev, [F.col("score").desc(), F.col("row_id").desc()], "_r")
    agg = ranked.agg(
        F.count_if(F.col("y") == 1).alias("P"),
        *[F.count_if((F.col("_r") <= b) & (F.col("y") == 1)).alias(f"h{i}") for i, b in enumerate(budgets)],
    )
    items = F.array(*[
        F.struct(F.lit(float(k)).alias("k"), F.lit(b).cast("bigint").alias("budget"), F.col(f"h{i}").alias("hits"))
        for i, (k, b) in enumerate(zip(ks, budgets))
    ])
    return agg.select("P", F.explode(items).alias("r")).select("P", "r.*"), n, budgets


def cost_at_k(ev: DataFrame, ks=(0.05, 0.10, 0.20), review_cost: float = 50.0,
              miss_cost: float = 500.0) -> DataFrame:
    """Net benefit of reviewing the top share ``k`` of rows by score."""
    hits, _, _ = ranked_hits(ev, list(ks))
    return hits.select(
        "k", "budget", F.col("hits").alias("true_positives"),
        (F.col("hits") * miss_cost - (F.col("budget") - F.col("hits")) * review_cost).cast("double").alias("net_benefit"),
    )


def precision_at_k_ranked(ev: DataFrame, ks=(0.05, 0.10, 0.20)) -> DataFrame:
    """True ranked precision, recall and lift of the top share ``k``."""
    hits, n, _ = ranked_hits(ev, list(ks))
    p = F.col("P")
    precision = F.col("hits") / F.col("budget")
    return hits.select(
        "k", F.col("budget").alias("limit"), "hits", precision.alias("precision"),
        F.when(p > 0, F.col("hits") / p).otherwise(0.0).alias("recall"),
        F.when(p > 0, precision / (p / F.lit(n))).alias("lift"),
    )


def precision_recall_at_k_bound(ev: DataFrame, ks=(0.05, 0.10, 0.20)) -> DataFrame:
    """Precision/recall at k as computed by count only: min(P, limit) selected."""
    agg = ev.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("y") == 1).alias("P"))
    items = F.explode(F.array(*[F.lit(float(k)) for k in ks])).alias("k")
    x = agg.select("n", "P", items)
    limit = F.greatest(F.lit(1), F.ceil(F.col("n") * F.col("k"))).cast("bigint")
    sel = F.least(F.col("P"), limit)
    precision = F.when(F.col("P") > 0, sel / limit).otherwise(0.0)
    return x.select(
        "k", limit.alias("limit"), precision.alias("precision"),
        F.when(F.col("P") > 0, sel / F.col("P")).otherwise(0.0).alias("recall"),
        F.when(F.col("P") > 0, precision / (F.col("P") / F.col("n"))).alias("lift"),
    )


def isotonic_calibration(ev: DataFrame) -> DataFrame:
    """Best non-decreasing step function of score for y (pool adjacent violators).

    Equal scores are one weighted point, so a frequent score costs no more than
    a rare one in Spark ML's isotonic regression.
    """
    per_score = ev.groupBy("score").agg(F.avg(F.col("y").cast("double")).alias("label"), F.count(F.lit(1)).alias("rows"))
    pts = per_score.withColumn("weight", F.col("rows").cast("double"))
    model = IsotonicRegression(featuresCol="score", labelCol="label", weightCol="weight", isotonic=True).fit(pts)
    return model.transform(pts).select("score", F.col("prediction").alias("calibrated"), "rows")


# ----------------------------------------------------------------------------
# Multi-class metrics over (actual, predicted) pairs.

def pair_counts(ev: DataFrame, labels: list[str]) -> DataFrame:
    """Count per (actual, predicted) over the full label grid, zeros included."""
    counts = ev.groupBy("actual", "predicted").agg(F.count(F.lit(1)).alias("count"))
    grid = ev.sparkSession.range(1).select(
        F.explode(F.array(*[F.lit(x) for x in labels])).alias("actual")).select(
        "actual", F.explode(F.array(*[F.lit(x) for x in labels])).alias("predicted"))
    return grid.join(counts, ["actual", "predicted"], "left").select(
        "actual", "predicted", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"))


def per_label_counts(pairs: DataFrame) -> DataFrame:
    """tp, predicted and support per label from the pair table."""
    act = pairs.groupBy(F.col("actual").alias("label")).agg(
        F.sum("count").alias("support"),
        F.sum(F.when(F.col("actual") == F.col("predicted"), F.col("count")).otherwise(0)).alias("tp"))
    pred = pairs.groupBy(F.col("predicted").alias("label")).agg(F.sum("count").alias("pred"))
    return act.join(pred, "label", "full_outer").select(
        "label", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("support", "tp", "pred")])


def _prf(beta: float = 1.0):
    p = F.when(F.col("pred") > 0, F.col("tp") / F.col("pred")).otherwise(0.0)
    r = F.when(F.col("support") > 0, F.col("tp") / F.col("support")).otherwise(0.0)
    b2 = beta * beta
    f = F.when(p + r > 0, (1 + b2) * p * r / (b2 * p + r)).otherwise(0.0)
    return p, r, f


def classification_report(pairs: DataFrame) -> DataFrame:
    """Per-label precision, recall, F1, support plus macro and weighted averages."""
    pl = per_label_counts(pairs)
    p, r, f = _prf()
    per = pl.select("label", p.alias("precision"), r.alias("recall"), f.alias("f1"), "support")
    tot = F.sum("support")
    avgs = per.agg(
        F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1").alias("mf"),
        (F.sum(F.col("precision") * F.col("support")) / tot).alias("wp"),
        (F.sum(F.col("recall") * F.col("support")) / tot).alias("wr"),
        (F.sum(F.col("f1") * F.col("support")) / tot).alias("wf"), tot.alias("n"),
    )
    rows = avgs.select(F.explode(F.array(
        F.struct(F.lit("macro avg").alias("label"), F.col("mp").alias("precision"), F.col("mr").alias("recall"),
                 F.col("mf").alias("f1"), F.col("n").cast("bigint").alias("support")),
        F.struct(F.lit("weighted avg").alias("label"), F.coalesce(F.col("wp"), F.lit(0.0)).alias("precision"),
                 F.coalesce(F.col("wr"), F.lit(0.0)).alias("recall"),
                 F.coalesce(F.col("wf"), F.lit(0.0)).alias("f1"), F.col("n").cast("bigint").alias("support")),
    )).alias("r")).select("r.*")
    return per.unionByName(rows)


def multiclass_metrics(pairs: DataFrame) -> DataFrame:
    """Accuracy, macro scores over labels seen, weighted F1, F2, balanced accuracy."""
    pl = per_label_counts(pairs).where((F.col("support") > 0) | (F.col("pred") > 0))
    p, r, f1 = _prf()
    _, _, f2 = _prf(2.0)
    per = pl.select("support", "tp", p.alias("p"), r.alias("r"), f1.alias("f1"), f2.alias("f2"))
    n = F.sum("support")
    return per.agg(
        (F.sum("tp") / n).alias("accuracy"),
        F.avg("p").alias("macro_precision"), F.avg("r").alias("macro_recall"),
        F.avg("f1").alias("macro_f1"), F.avg("f2").alias("macro_f2"),
        (F.sum(F.col("f1") * F.col("support")) / n).alias("weighted_f1"),
        F.avg(F.when(F.col("support") > 0, F.col("r"))).alias("balanced_accuracy"),
    )
