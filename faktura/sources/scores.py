"""Model outputs: the latest usable scoring of each line.

A line may be scored several times (newer model versions) and a scoring may
have failed (null outputs). Selecting the latest scoring is a max over a
struct ordered by (scored_at, score_id) per row_id, which Spark computes with
a partial aggregate before the shuffle, so only one struct per line and
partition crosses the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_by(df: DataFrame, key: str, order_cols: list[str], value_cols: list[str]) -> DataFrame:
    """Per ``key`` the row with the largest ``order_cols`` tuple."""
    packed = F.struct(*[F.col(c) for c in order_cols + value_cols])
    best = df.groupBy(key).agg(F.max(packed).alias("_best"))
    return best.select(key, *[F.col("_best." + c).alias(c) for c in order_cols + value_cols])


def latest_class_scores(scores: DataFrame) -> DataFrame:
    """(row_id, class_probabilities, score_id, scored_at, model_version, risk_score)
    of the latest scoring with non-null class probabilities."""
    ok = scores.where(F.col("class_probabilities").isNotNull())
    return latest_by(
        ok, "row_id", ["scored_at", "score_id"],
        ["model_version", "class_probabilities", "risk_score"],
    )


def latest_risk_scores(scores: DataFrame) -> DataFrame:
    """(row_id, risk_score) of the latest scoring with a non-null risk score."""
    ok = scores.where(F.col("risk_score").isNotNull())
    return latest_by(ok, "row_id", ["scored_at", "score_id"], ["risk_score"]).select("row_id", "risk_score")
