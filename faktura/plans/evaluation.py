"""Evaluation jobs: risk-score ranking metrics and action-model quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faktura.functions.labels import label_array
from faktura.operators import evaluation as ev_ops
from faktura.operators.scoring import top_k_labels
from faktura.plans.common import Inputs

REVIEW_SHARE = 0.2
REVIEW_COST = 50.0
MISS_COST_ACTIONS = 250.0
TOP_K = 3


def risk_binary_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return ev_ops.binary_metrics(Inputs(spark, base_dir).risk_eval_rows())


def risk_roc_pr_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    return ev_ops.roc_pr_auc(Inputs(spark, base_dir).risk_eval_rows())


def risk_pr_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    return ev_ops.pr_curve(Inputs(spark, base_dir).risk_eval_rows())


def cost_at_k(spark: SparkSession, base_dir: str) -> DataFrame:
    return ev_ops.cost_at_k(Inputs(spark, base_dir).risk_eval_rows())


def best_review_threshold(spark: SparkSession, base_dir: str) -> DataFrame:
    return ev_ops.review_thresholds(Inputs(spark, base_dir).risk_eval_rows())


def precision_at_k_ranked(spark: SparkSession, base_dir: str) -> DataFrame:
    return ev_ops.precision_at_k_ranked(Inputs(spark, base_dir).risk_eval_rows())


def precision_recall_at_k_bound(spark: SparkSession, base_dir: str) -> DataFrame:
    return ev_ops.precision_recall_at_k_bound(Inputs(spark, base_dir).risk_eval_rows())


def calibrate_risk_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return ev_ops.isotonic_calibration(Inputs(spark, base_dir).risk_eval_rows())


def action_confusion_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    inp = Inputs(spark, base_dir)
    return ev_ops.pair_counts(inp.action_eval_rows(), inp.catalog.labels)


def action_classification_report(spark: SparkSession, base_dir: str) -> DataFrame:
    inp = Inputs(spark, base_dir)
    return ev_ops.classification_report(ev_ops.pair_counts(inp.action_eval_rows(), inp.catalog.labels))


def multiclass_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    inp = Inputs(spark, base_dir)
    return ev_ops.multiclass_metrics(ev_ops.pair_counts(inp.action_eval_rows(), inp.catalog.labels))


def _in_top_k(inp: Inputs, k: int = TOP_K):
    top = top_k_labels(F.col("class_probabilities"), label_array(inp.catalog.labels), k)
    return F.exists(top, lambda s: s["label"] == F.col("actual"))


def topk_hit_rate(spark: SparkSession, base_dir: str, k: int = TOP_K) -> DataFrame:
    """Share of evaluation rows whose actual action is among the k most probable."""
    inp = Inputs(spark, base_dir)
    rows = inp.action_eval_rows()
    agg = rows.agg(F.count(F.lit(1)).alias("rows"), F.count_if(_in_top_k(inp, k)).alias("hits"))
    return agg.select(F.lit(k).alias("k"), "rows", "hits",
                      F.when(F.col("rows") > 0, F.col("hits") / F.col("rows")).alias("hit_rate"))


def hybrid_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accuracy, rule coverage and top-3 rate of rules plus model on history lines."""
    inp = Inputs(spark, base_dir)
    rows = inp.hybrid_eval_rows()
    n = F.count(F.lit(1))
    agg = rows.agg(
        n.alias("rows"),
        F.count_if(F.col("final_prediction") == F.col("actual")).alias("_ok"),
        F.count_if(F.col("rule_source").isNotNull()).alias("_cov"),
        F.count_if(_in_top_k(inp)).alias("_top"),
    )
    def share(c):
        return F.when(F.col("rows") > 0, F.col(c) / F.col("rows"))
    return agg.select("rows", share("_ok").alias("accuracy"), share("_cov").alias("coverage"),
                      share("_top").alias("top3_rate"))


def rule_support(spark: SparkSession, base_dir: str) -> DataFrame:
    """Historical correctness per rule source on labelled lines."""
    rows = Inputs(spark, base_dir).hybrid_eval_rows().where(F.col("rule_source").isNotNull())
    return rows.groupBy("rule_source").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg((F.col("final_prediction") == F.col("actual")).cast("double")).alias("support"))


def review_cost_simulation(spark: SparkSession, base_dir: str, share: float = REVIEW_SHARE,
                           review_cost: float = REVIEW_COST, miss_cost: float = MISS_COST_ACTIONS) -> DataFrame:
    """Net benefit of reviewing the least confident share versus reviewing all."""
    inp = Inputs(spark, base_dir)
    rows = inp.hybrid_eval_rows().select(
        "row_id", F.col("review_score").alias("score"),
        F.when(F.coalesce(F.col("final_prediction") != F.col("actual"), F.lit(True)), 1).otherwise(0).alias("y"))
    if rows.isEmpty():
        return spark.createDataFrame([(0.0, 0.0, 0.0)],
                                     "net_benefit_top_share double, net_benefit_full_review double, delta_vs_full_review double")
    cost = ev_ops.cost_at_k(rows, (share, 1.0), review_cost, miss_cost)
    agg = cost.agg(
        F.max(F.when(F.col("k") == share, F.col("net_benefit"))).alias("net_benefit_top_share"),
        F.max(F.when(F.col("k") == 1.0, F.col("net_benefit"))).alias("net_benefit_full_review"),
    )
    return agg.withColumn("delta_vs_full_review", F.col("net_benefit_top_share") - F.col("net_benefit_full_review"))
