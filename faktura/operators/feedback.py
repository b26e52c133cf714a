"""Reviewer feedback reports: agreement overall, per week, per class, precision."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CRITICAL_ACCURACY = 0.8
UNNAMED_REVIEWER = "Unbekannt"


def feedback_summary(ledger: DataFrame) -> DataFrame:
    """Total, confirmed and corrected feedback rows with shares (one row)."""
    agg = ledger.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("is_correct") == 1).alias("correct"),
    )
    total = F.col("total")
    return agg.select(
        "total", "correct", (total - F.col("correct")).alias("incorrect"),
        F.when(total > 0, F.col("correct") / total).otherwise(0.0).alias("correct_share"),
        F.when(total > 0, (total - F.col("correct")) / total).otherwise(0.0).alias("incorrect_share"),
    )


def week_start(ts) -> F.Column:
    """Date of the Monday (UTC) on or before the timestamp."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.to_date(F.date_trunc("week", c))


def weekly_trend(ledger: DataFrame) -> DataFrame:
    """Accuracy (mean is_correct) and feedback count per Monday-started week."""
    return (
        ledger.where(F.col("timestamp").isNotNull())
        .groupBy(week_start("timestamp").alias("week"))
        .agg(F.avg("is_correct").alias("accuracy"), F.count(F.lit(1)).alias("feedbacks"))
    )


def reviewer_workload(ledger: DataFrame) -> DataFrame:
    """Verdicts, corrections and share of the week's verdicts per week and reviewer."""
    reviewer = F.when(F.col("user") != "", F.col("user")).otherwise(UNNAMED_REVIEWER)
    counts = (
        ledger.where(F.col("timestamp").isNotNull())
        .groupBy(week_start("timestamp").alias("week"), reviewer.alias("reviewer"))
        .agg(F.count(F.lit(1)).alias("verdicts"), F.count_if(F.col("is_correct") == 0).alias("corrections"))
    )
    in_week = F.sum("verdicts").over(Window.partitionBy("week"))  # one row per reviewer
    return counts.select("week", "reviewer", "verdicts", "corrections", (F.col("corrections") / F.col("verdicts")).alias("correction_share"),
                         (F.col("verdicts") / in_week).alias("week_share"))


def feedback_by_class(ledger: DataFrame) -> DataFrame:
    """Feedback count, confirmed count and accuracy per predicted label text."""
    agg = (
        ledger.where(F.col("predicted_label").isNotNull())
        .groupBy("predicted_label")
        .agg(F.count(F.lit(1)).alias("feedbacks"), F.sum("is_correct").cast("bigint").alias("correct"))
    )
    acc = F.col("correct") / F.col("feedbacks")
    return agg.select("predicted_label", "feedbacks", "correct", acc.alias("accuracy"),
                      F.bround(acc * 100, 1).alias("accuracy_pct"))


def critical_classes(by_class: DataFrame, threshold: float = CRITICAL_ACCURACY) -> DataFrame:
    return by_class.where(F.col("accuracy") < threshold)


def feedback_precision(ledger: DataFrame, now: dt.datetime, days: int = 7,
                       positive: str = "TP", negative: str = "FP") -> DataFrame:
    """Precision and false-positive rate of TP/FP marks, last ``days`` and overall."""
    marked = ledger.where(F.col("feedback").isin(positive, negative))
    since = F.lit(now - dt.timedelta(days=days)).cast("timestamp")
    recent = F.col("timestamp") >= since
    tp, fp = F.col("feedback") == positive, F.col("feedback") == negative
    agg = marked.agg(
        F.count_if(recent & tp).alias("r_tp"), F.count_if(recent & fp).alias("r_fp"),
        F.count_if(tp).alias("a_tp"), F.count_if(fp).alias("a_fp"),
    )
    rows = F.explode(F.array(
        F.struct(F.lit("last_7_days" if days == 7 else f"last_{days}_days").alias("period"),
                 F.col("r_tp").alias("tp"), F.col("r_fp").alias("fp")),
        F.struct(F.lit("overall").alias("period"), F.col("a_tp").alias("tp"), F.col("a_fp").alias("fp")),
    )).alias("r")
    out = agg.select(rows).select("r.*")
    total = F.col("tp") + F.col("fp")
    return out.select(
        "period", "tp", "fp", total.alias("total"),
        F.when(total > 0, F.col("tp") / total).alias("precision"),
        F.when(total > 0, F.col("fp") / total).alias("false_positive_rate"),
    )
