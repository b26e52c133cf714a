"""What an edited rule file would change, before it is released."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faktura.operators.rules import DEFAULT_RULES_PATH, apply_rule_sets, load_rules
from faktura.operators.scoring import decided
from faktura.plans.common import Inputs

DRAFT_RULES_PATH = DEFAULT_RULES_PATH.with_name("business_rules_draft.yaml")


def triage_both_ways(inp: Inputs, lines: DataFrame, edited_rules: str | Path = DRAFT_RULES_PATH) -> DataFrame:
    """Every line with its decision source and action under the current rules
    (``_before``) and under the edited ones (``_after``).

    Both rule files are compiled into one pass: lines, their history and their
    model scores are read and joined once.
    """
    before, after = inp.rules, load_rules(edited_rules)
    ruled = apply_rule_sets(inp.rule_lines(lines, before, after), {"before_": before, "after_": after}, inp.rule_history(before, after))
    scored = ruled.join(inp.class_scores().select("row_id", "class_probabilities"), "row_id", "left")
    labels = inp.catalog.labels
    both = decided(decided(scored, before, labels, "before_"), after, labels, "after_")
    return both.select("row_id", *[F.col(f"{side}_{part}").alias(f"{name}_{side}") for side in ("before", "after")
                                   for part, name in (("rule_source", "source"), ("final_prediction", "action"))])


def simulate_rule_change(spark: SparkSession, base_dir: str, edited_rules: str | Path = DRAFT_RULES_PATH) -> DataFrame:
    """Batch lines per decision source and action, before and after the change."""
    inp = Inputs(spark, base_dir)
    return triage_both_ways(inp, inp.batch(), edited_rules) \
        .groupBy("source_before", "action_before", "source_after", "action_after").agg(F.count(F.lit(1)).alias("lines"))


def write_changed_lines(spark: SparkSession, base_dir: str, out_dir: str, edited_rules: str | Path = DRAFT_RULES_PATH) -> None:
    """Write each batch line whose source or action changes, with both results."""
    inp = Inputs(spark, base_dir)
    changed = ~F.col("source_before").eqNullSafe(F.col("source_after")) | ~F.col("action_before").eqNullSafe(F.col("action_after"))
    triage_both_ways(inp, inp.batch(), edited_rules).where(changed).write.mode("errorifexists").parquet(f"{out_dir}/changed_lines")
