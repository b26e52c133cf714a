"""Monitoring jobs: model quality over time, thin histories, repeated exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faktura.conf.constants import UNKNOWN_ACTION
from faktura.functions.labels import label_array, pick
from faktura.functions.parsing import binary_light_label, clean_text
from faktura.operators.columns import with_digest
from faktura.operators.history import HISTORY_KEYS, MIN_RATE_SAMPLES
from faktura.operators.ordered import rank_within
from faktura.operators.scoring import argmax_index
from faktura.plans.common import Inputs
from faktura.plans.triage import load_invoice_sheets

PERIOD = ["month", "model_version"]
RISK_THRESHOLD = 0.5
TOP_SHARE = 0.1


def top_share_hits(rows: DataFrame, groups: list[str], share: float = TOP_SHARE) -> DataFrame:
    """(groups..., n, positives, budget, hits): positives among the top ``share`` of each
    group's ``rows(score, y, row_id, score_id)``.

    Counts per score tell which scores are in the top share as a whole. Only the rows
    of the one score at its edge are ranked, by row id and score id.
    """
    hist = rows.groupBy(*groups, "score").agg(F.count(F.lit(1)).alias("c"), F.sum("y").alias("pos"))
    down = Window.partitionBy(*groups).orderBy(F.col("score").desc())
    whole = Window.partitionBy(*groups)
    hist = hist.withColumns({"upto": F.sum("c").over(down), "n": F.sum("c").over(whole)}) \
        .withColumn("budget", F.greatest(F.lit(1), F.ceil(F.col("n") * F.lit(share))))
    sums = hist.groupBy(*groups).agg(
        F.max("n").alias("n"), F.sum("pos").alias("positives"), F.max("budget").alias("budget"),
        F.sum(F.when(F.col("upto") <= F.col("budget"), F.col("pos")).otherwise(0)).alias("sure"))
    taken = F.col("budget") - (F.col("upto") - F.col("c"))
    edge = hist.where((taken > 0) & (F.col("upto") > F.col("budget"))).select(*groups, "score", taken.alias("taken"))
    tied = rank_within(rows.join(edge, [*groups, "score"]), groups, [F.col("row_id").desc(), F.col("score_id").desc()], "_place")
    last = tied.where("_place <= taken").groupBy(*groups).agg(F.sum("y").alias("tied"))
    return sums.join(last, groups, "left").select(*groups, "n", "positives", "budget", (F.col("sure") + F.coalesce("tied", F.lit(0))).alias("hits"))


def monitor_model_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Failures, action accuracy and risk quality per month of scoring and model version."""
    inp = Inputs(spark, base_dir)
    lines = inp.labelled_sheets().select("row_id", "label", binary_light_label("ampel").alias("y"))
    predicted = pick(label_array(inp.catalog.labels), argmax_index(F.col("class_probabilities")) + 1)
    scored = inp.table("model_scores").join(lines, "row_id").select(
        F.trunc("scored_at", "month").alias("month"), "model_version", "row_id", "score_id", F.col("risk_score").alias("score"), "y",
        (F.col("class_probabilities").isNull() | F.col("risk_score").isNull()).alias("failed"),
        F.when(F.col("class_probabilities").isNotNull() & (F.col("label") != UNKNOWN_ACTION), (F.col("label") == predicted).cast("double")).alias("right"))
    alarm, risky = F.col("score") >= RISK_THRESHOLD, F.col("y") == 1
    known = F.col("known") > 0

    def share(part: str, of: str):
        return F.when(known, F.coalesce(F.try_divide(F.col(part), F.col(of)), F.lit(0.0)))

    quality = scored.groupBy(*PERIOD).agg(
        F.count(F.lit(1)).alias("scorings"), F.count_if("failed").alias("failed"), F.avg("right").alias("action_accuracy"),
        F.count("score").alias("known"), F.count_if(alarm).alias("alarms"), F.count_if(alarm & risky).alias("caught"),
        F.count_if(F.col("score").isNotNull() & risky).alias("risky"))
    top = top_share_hits(scored.where("score is not null").select(*PERIOD, "score", "y", "row_id", "score_id"), PERIOD)
    lift = top.select(*PERIOD, F.when(F.col("positives") > 0, F.col("hits") / F.col("budget") / (F.col("positives") / F.col("n"))).alias("lift_at_10"))
    return quality.join(lift, PERIOD, "left").select(
        *PERIOD, "scorings", "failed", "action_accuracy", share("caught", "alarms").alias("precision"), share("caught", "risky").alias("recall"), "lift_at_10")


def thin_history_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Debtor histories per company code that are too thin for a response rate of their
    own, and the new lines that get the overall rate because of that."""
    inp = Inputs(spark, base_dir)

    def counted(lines: DataFrame, name: str) -> DataFrame:
        return lines.select(*[clean_text(key).alias(key) for key in HISTORY_KEYS]).groupBy(*HISTORY_KEYS).agg(F.count(F.lit(1)).alias(name))

    history, batch = counted(inp.sheets(), "past").alias("h"), counted(inp.batch(), "new").alias("b")
    same = [F.col(f"h.{key}").eqNullSafe(F.col(f"b.{key}")) for key in HISTORY_KEYS]
    both = history.join(batch, same, "full")
    # a missing side has null counts; its keys are then those of the other side
    keys = {key: F.when(F.col("past").isNotNull(), F.col(f"h.{key}")).otherwise(F.col(f"b.{key}")) for key in HISTORY_KEYS}
    merged = both.select(*[value.alias(key) for key, value in keys.items()], "past", F.coalesce("new", F.lit(0)).alias("new"))
    neutral = (F.coalesce("past", F.lit(0)) < MIN_RATE_SAMPLES) | (F.col("buk").isNull() & F.col("debitor").isNull())
    return merged.groupBy("buk").agg(
        F.count("past").alias("groups"), F.count_if(F.col("past") < MIN_RATE_SAMPLES).alias("thin_groups"),
        F.sum("new").alias("batch_lines"), F.sum(F.when(neutral, F.col("new")).otherwise(0)).alias("neutral_batch_lines"))


def drop_reexported_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """The line kept of each group of repeated exports, with the size of the group.

    Only ids and digests are shuffled, not the lines.
    """
    lines = with_digest(load_invoice_sheets(spark, base_dir))
    return lines.groupBy("source_file", "_digest").agg(F.min("row_id").alias("row_id"), F.count(F.lit(1)).alias("copies")) \
        .select("source_file", "row_id", "copies")


def write_without_reexports(spark: SparkSession, base_dir: str, out_dir: str) -> None:
    """Write the kept lines unchanged, and each removed line id with the one kept for it."""
    lines = load_invoice_sheets(spark, base_dir)
    lines.join(drop_reexported_lines(spark, base_dir), ["source_file", "row_id"], "left_semi").select(lines.columns) \
        .write.mode("errorifexists").parquet(f"{out_dir}/kept_lines")
    ids = with_digest(lines).select("source_file", "row_id", "_digest")
    kept = ids.groupBy("source_file", "_digest").agg(F.min("row_id").alias("kept_row_id"), F.count(F.lit(1)).alias("copies")).where("copies > 1")
    ids.join(kept, ["source_file", "_digest"]).where("row_id <> kept_row_id").select("source_file", "row_id", "kept_row_id") \
        .write.mode("errorifexists").parquet(f"{out_dir}/removed_lines")
