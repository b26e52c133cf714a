"""Triage jobs: loading, preparation, rule cascade and hybrid scoring.

Each job takes the Spark session and the folder holding the tables and
returns a DataFrame; jobs that persist results also offer a ``write_*``
function taking an output folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faktura.conf.constants import TARGET_COL
from faktura.functions.formatting import confidence_text, format_currency_de
from faktura.functions.labels import canonical_label, label_array
from faktura.functions.parsing import clean_text, parse_amount, parse_money
from faktura.operators.evaluation import budget
from faktura.operators.history import apply_history, fit_history
from faktura.operators.history import rule_history_counts as count_history
from faktura.operators.ordered import global_rank
from faktura.operators.prepare import clean_strings
from faktura.operators.prepare import prepare_invoices as prepare_sheet
from faktura.operators.rules import condition_trace
from faktura.operators.scoring import SCORED_COLUMNS, top_k_labels
from faktura.plans.common import Inputs
from faktura.sources.tables import load_invoice_sheets as load_sources

SHEET_COLUMNS = [
    "row_id", "source_file", "land", "buk", "belegart", "deb_name", "rechnungsnummer", "belegdatum",
    "betrag", "faellig", "debitor", "ampel", "massnahme_2025", "ma_drm", "datum", "tage", "zahlbetr",
    "wv", "hinweise", "rueckmeldung_erhalten", "negativ", "ticketnummer",
]


def load_invoice_sheets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled and batch sheets stacked by column name, tagged by source."""
    Inputs(spark, base_dir)
    df, _, _ = load_sources(spark, base_dir)
    return df.select(*[c for c in SHEET_COLUMNS if c in df.columns])


def write_staging(spark: SparkSession, base_dir: str, out_dir: str) -> tuple[dict[str, dict[str, str]], list[str]]:
    """Write the unioned staging table; returns the header mapping per source
    and the sources that could not be read."""
    Inputs(spark, base_dir)
    df, mappings, failed = load_sources(spark, base_dir)
    df.select(*[c for c in SHEET_COLUMNS if c in df.columns]).write.mode("errorifexists").parquet(f"{out_dir}/staging")
    return mappings, failed


def prepare_invoices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned labelled sheet with parsed amount, dates and day difference."""
    inp = Inputs(spark, base_dir)
    return prepare_sheet(inp.sheets()).frame


def write_prepared(spark: SparkSession, base_dir: str, out_dir: str) -> list[str]:
    """Write the prepared sheet; returns the dropped all-null columns to reuse."""
    inp = Inputs(spark, base_dir)
    prepared = prepare_sheet(inp.sheets())
    prepared.frame.write.mode("errorifexists").parquet(f"{out_dir}/prepared_invoices")
    return prepared.dropped


def canonicalize_action_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines per distinct raw action text with its canonical action."""
    inp = Inputs(spark, base_dir)
    counts = inp.sheets().groupBy(F.col(TARGET_COL).alias("raw_label")).agg(F.count(F.lit(1)).alias("lines"))
    return counts.select("raw_label", canonical_label("raw_label", inp.catalog.labels).alias("canonical_label"), "lines")


def rule_history_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """State of the history rule: lines per raw buk, debitor and canonical action."""
    inp = Inputs(spark, base_dir)
    return count_history(inp.labelled_sheets())


def write_rule_history(spark: SparkSession, base_dir: str, out_dir: str) -> None:
    """Write the history-rule state; batch and streaming scoring can read it back."""
    rule_history_counts(spark, base_dir).write.mode("errorifexists").parquet(f"{out_dir}/rule_history_counts")


def apply_business_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """First matching rule per batch line with its label and confidence."""
    inp = Inputs(spark, base_dir)
    ruled = inp.ruled(inp.batch())
    return ruled.select("row_id", "rule_name", "rule_label", "rule_confidence")


def rule_outcome_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Batch lines decided or handed on by each rule."""
    return apply_business_rules(spark, base_dir).groupBy("rule_name").agg(F.count(F.lit(1)).alias("lines"))


def debtor_exposure(lines: DataFrame) -> DataFrame:
    """Concentration per debtor of ``(debitor, amount, rule_name)`` lines.

    Counts per debtor and rule come first, so a debtor with a large share of the
    lines is summed by many tasks. Ranks come from the different line counts:
    n lines allow fewer than sqrt(2 n) of them, which one task orders.
    """
    per_rule = lines.groupBy("debitor", "rule_name").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount"), F.count_if(F.col("amount").isNull()).alias("unread"))
    mix = F.array_sort(F.collect_list(F.struct((-F.col("n")).alias("most"), "rule_name")))
    per_debtor = per_rule.groupBy("debitor").agg(
        F.sum("n").alias("lines"), F.round(F.sum("amount"), 2).alias("open_amount"), F.sum("unread").alias("unread_amounts"),
        F.transform(mix, lambda m: F.struct(m["rule_name"].alias("rule_name"), (-m["most"]).alias("lines"))).alias("rule_mix"))
    sizes = per_debtor.groupBy("lines").agg(F.count(F.lit(1)).alias("debtors"))
    larger = Window.orderBy(F.col("lines").desc())
    ranks = sizes.select("lines", (F.sum("debtors").over(larger) - F.col("debtors") + 1).alias("exposure_rank"),
                         (F.col("lines") / F.sum(F.col("lines") * F.col("debtors")).over(Window.partitionBy())).alias("line_share"))
    return per_debtor.join(F.broadcast(ranks), "lines").select(
        "debitor", "exposure_rank", "lines", "line_share", "open_amount", "unread_amounts", "rule_mix")


def hot_debtor_exposure(spark: SparkSession, base_dir: str) -> DataFrame:
    """Open amount, line count and deciding rules per debtor of the new batch;
    lines exported again under a new id count once."""
    inp = Inputs(spark, base_dir)
    batch = inp.batch()
    once = batch.dropDuplicates([c for c in batch.columns if c != "row_id"])
    return debtor_exposure(inp.ruled(once).select(clean_text("debitor").alias("debitor"), parse_money(F.col("betrag")).alias("amount"), "rule_name"))


def rule_condition_trace(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each condition of the deciding rule per batch line, with value and outcome."""
    inp = Inputs(spark, base_dir)
    ruled = inp.ruled(inp.batch())
    return condition_trace(ruled, inp.rules)


def _history_state(inp: Inputs):
    # label from the raw text; keys and flags from the cleaned text
    history = clean_strings(inp.sheets()).withColumn(
        "label", canonical_label(F.col(TARGET_COL), inp.catalog.labels))
    return fit_history(history.select("buk", "debitor", "label", "ampel", "rueckmeldung_erhalten"))


HISTORY_FEATURES = [
    "row_id", "hist_most_frequent_action", "hist_action_diversity", "hist_gutschrift_count",
    "massnahme_success_rate_buk_debitor", "overall_response_rate", "massnahme_success_rate_ampel",
]


def build_history_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """History and response-rate features of every batch line."""
    inp = Inputs(spark, base_dir)
    state = _history_state(inp)
    lines = clean_strings(inp.batch()).select("row_id", "buk", "debitor", "ampel")
    return apply_history(lines, state).select(*HISTORY_FEATURES)


def write_history_features(spark: SparkSession, base_dir: str, out_dir: str) -> None:
    """Write the fitted group and light state tables and the batch features."""
    inp = Inputs(spark, base_dir)
    state = _history_state(inp)
    state.groups.write.mode("errorifexists").parquet(f"{out_dir}/history_state")
    state.lights.withColumn("overall_rate", F.lit(state.overall_rate)).write.mode("errorifexists") \
        .parquet(f"{out_dir}/response_rate_state")
    lines = clean_strings(inp.batch()).select("row_id", "buk", "debitor", "ampel")
    apply_history(lines, state).select(*HISTORY_FEATURES).write.mode("errorifexists").parquet(f"{out_dir}/history_features")


def score_invoice_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hybrid triage result of every batch line."""
    return Inputs(spark, base_dir).scored_batch().select(*SCORED_COLUMNS)


def write_scored_batch(spark: SparkSession, base_dir: str, out_dir: str) -> None:
    score_invoice_batch(spark, base_dir).write.mode("errorifexists").parquet(f"{out_dir}/scored_batch")


def rule_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines and share per rule source (null = plain model)."""
    scored = score_invoice_batch(spark, base_dir)
    counts = scored.groupBy("rule_source").agg(F.count(F.lit(1)).alias("lines"))
    # one row per rule source (a handful): the total over them is a tiny window
    total = F.sum("lines").over(Window.partitionBy(F.lit(1)))
    return counts.select("rule_source", "lines", (F.col("lines") / total).alias("share"))


def prediction_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scored batch lines per final action, most frequent first."""
    scored = score_invoice_batch(spark, base_dir).where(F.col("final_prediction").isNotNull())
    counts = scored.groupBy("final_prediction").agg(F.count(F.lit(1)).alias("lines"))
    ranked = global_rank(counts, [F.col("lines").desc(), F.col("final_prediction").asc()], "rank")
    return ranked.select("final_prediction", "lines", F.col("rank").cast("int").alias("rank"))


def top_predictions(spark: SparkSession, base_dir: str, n: int = 50) -> DataFrame:
    """The ``n`` most confident scored batch lines for the overview."""
    scored = score_invoice_batch(spark, base_dir)
    top = scored.orderBy(F.col("final_confidence").desc_nulls_last(), F.col("row_id").asc()).limit(n)
    w = Window.orderBy(F.col("final_confidence").desc_nulls_last(), F.col("row_id").asc())
    # at most n rows remain, so this window is small
    return top.select(
        F.row_number().over(w).alias("position"), "row_id", "final_prediction", "final_confidence",
        "ml_prediction", "ml_confidence", "rule_source", "rule_prediction",
    )


def review_queue_top_share(spark: SparkSession, base_dir: str, share: float = 0.2) -> DataFrame:
    """Least confident share of scored batch lines, ranked for review."""
    scored = score_invoice_batch(spark, base_dir).select("row_id", "review_score", "final_prediction")
    ranked = global_rank(scored, [F.col("review_score").desc(), F.col("row_id").desc()], "queue_position")
    limit = budget(ranked.count(), share)
    return ranked.where(F.col("queue_position") <= limit).select(
        "queue_position", "row_id", "review_score", "final_prediction")


def alternative_actions(spark: SparkSession, base_dir: str, k: int = 3) -> DataFrame:
    """Three most probable model actions other than the final one, per line."""
    inp = Inputs(spark, base_dir)
    scored = inp.scored_batch().where(F.col("class_probabilities").isNotNull())
    alts = top_k_labels(F.col("class_probabilities"), label_array(inp.catalog.labels), k,
                        exclude=F.col("final_prediction"))
    return scored.select("row_id", F.posexplode(alts).alias("pos", "a")).select(
        "row_id", (F.col("pos") + 1).alias("rank"), F.col("a.label").alias("label"),
        F.col("a.probability").alias("probability"))


def confidence_and_amount_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """German confidence label with percent and formatted amount per batch line."""
    inp = Inputs(spark, base_dir)
    scored = inp.scored_batch().select("row_id", "final_confidence")
    amounts = inp.batch().select("row_id", parse_amount(clean_text("betrag")).alias("betrag_parsed"))
    return scored.join(amounts, "row_id").select(
        "row_id", confidence_text("final_confidence").alias("confidence_text"),
        format_currency_de("betrag_parsed").alias("amount_text"))
