"""Training inputs: history free of later knowledge, and history with reviewed labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faktura.conf.constants import UNKNOWN_ACTION
from faktura.functions.labels import canonical_label
from faktura.functions.parsing import strip
from faktura.operators.past_history import history_known_before
from faktura.operators.prepare import prepared_lines
from faktura.plans.common import Inputs
from faktura.plans.feedback import verdict_rows
from faktura.sources.ledger import clean_ledger
from faktura.sources.sinks import append_feedback

RETRAIN_ABOVE = 100  # reviewed labels


def point_in_time_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """History features of every labelled line as known when it was issued, so that
    training never sees the line's own or later labels."""
    inp = Inputs(spark, base_dir)
    labelled = prepared_lines(inp.sheets()).withColumn("label", canonical_label("massnahme_2025", inp.catalog.labels))
    lines = labelled.select("row_id", "buk", "debitor", "belegdatum", "datum", "rueckmeldung_erhalten", "label")
    return history_known_before(lines, [*inp.catalog.labels, UNKNOWN_ACTION])


def write_point_in_time_history(spark: SparkSession, base_dir: str, out_dir: str) -> None:
    """Write the feature table."""
    point_in_time_history(spark, base_dir).write.mode("errorifexists").parquet(f"{out_dir}/point_in_time_history")


def ledger_with_pending(inp: Inputs) -> DataFrame:
    """The cleaned ledger and the pending verdicts that it does not hold yet."""
    ledger = clean_ledger(inp.table("review_ledger"))
    return ledger.unionByName(verdict_rows(inp)[0].join(ledger.select("id"), "id", "left_anti"))


def reviewed_labels(inp: Inputs, ledger: DataFrame) -> DataFrame:
    """(row_id, label, verdicts, contested) per batch line with a usable verdict: the
    label of the latest one, their number, and whether their labels differ."""
    blank = F.coalesce(strip("actual_label"), F.lit("")) == ""
    label = canonical_label(F.when(blank, F.col("predicted_label")).otherwise(F.col("actual_label")), inp.catalog.labels)
    usable = ledger.select(F.col("beleg_index").alias("row_id"), label.alias("label"), F.struct("timestamp", "id").alias("age")) \
        .where(F.col("label") != UNKNOWN_ACTION).join(inp.batch().select("row_id"), "row_id", "left_semi")
    return usable.groupBy("row_id").agg(
        F.max_by("label", "age").alias("label"), F.count(F.lit(1)).alias("verdicts"), (F.min("label") != F.max("label")).alias("contested"))


def training_labels(inp: Inputs, ledger: DataFrame) -> DataFrame:
    """One row per line of the training set: labelled history as it is, and reviewed batch lines."""
    history = inp.labelled_sheets().where(F.col("label") != UNKNOWN_ACTION).select(
        F.lit("history").alias("source"), "row_id", "label", F.lit(0).cast("bigint").alias("verdicts"), F.lit(False).alias("contested"))
    return history.unionByName(reviewed_labels(inp, ledger).withColumn("source", F.lit("feedback")))


def refresh_training_set(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labels of the next training: history, and the reviewers' final word on new lines."""
    inp = Inputs(spark, base_dir)
    return training_labels(inp, ledger_with_pending(inp))


def write_training_set(spark: SparkSession, base_dir: str, ledger_dir: str, out_dir: str) -> tuple[int, bool]:
    """Bring the stored ledger up to date and write the training set with all sheet columns.

    Only verdicts that ``ledger_dir`` lacks are appended, so a rerun gives the same ledger
    and training set. Returns the number of reviewed labels and whether they call for
    retraining.
    """
    inp = Inputs(spark, base_dir)
    append_feedback(ledger_with_pending(inp), ledger_dir)
    labels = training_labels(inp, spark.read.parquet(ledger_dir))
    sheets = inp.sheets().withColumn("source", F.lit("history")).unionByName(inp.batch().withColumn("source", F.lit("feedback")), allowMissingColumns=True)
    folder = f"{out_dir}/training_set"
    sheets.join(labels, ["source", "row_id"]).write.mode("errorifexists").parquet(folder)
    reviewed = spark.read.parquet(folder).where("source = 'feedback'").count()
    return reviewed, reviewed > RETRAIN_ABOVE
