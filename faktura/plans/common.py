"""Shared inputs of the query plans: cleaned sheets, labels, rules, scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faktura.conf.constants import TARGET_COL
from faktura.functions.labels import canonical_label, label_array, pick
from faktura.functions.parsing import binary_light_label
from faktura.operators.columns import align_to_schema
from faktura.operators.history import HISTORY_KEYS, rule_history_counts
from faktura.operators.rules import RuleSet, apply_rules, load_rules
from faktura.operators.scoring import argmax_index, score_lines
from faktura.sources.scores import latest_class_scores, latest_risk_scores
from faktura.sources.tables import Catalog, prepare_session, read_catalog, read_sheet, read_table


# Line columns the rules and the scoring read, with their types.
RULE_INPUTS = {"row_id": "bigint", "ampel": "string", "betrag": "string", "buk": "string", "debitor": "string"}


class Inputs:
    """Lazy access to the tables of one folder, with the session prepared."""

    def __init__(self, spark: SparkSession, base_dir: str, rules_path: str | None = None):
        prepare_session(spark)
        self.spark = spark
        self.base_dir = base_dir
        self._catalog: Catalog | None = None
        self._rules: RuleSet | None = None
        self._rules_path = rules_path

    def sheets(self) -> DataFrame:
        return read_sheet(self.spark, self.base_dir, "invoice_sheets")

    def batch(self) -> DataFrame:
        return read_sheet(self.spark, self.base_dir, "invoice_batch")

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)

    @property
    def catalog(self) -> Catalog:
        if self._catalog is None:
            self._catalog = read_catalog(self.spark, self.base_dir)
        return self._catalog

    @property
    def rules(self) -> RuleSet:
        if self._rules is None:
            self._rules = load_rules(self._rules_path) if self._rules_path else load_rules()
        return self._rules

    def labelled_sheets(self) -> DataFrame:
        """Sheets with ``label``: the canonical action of the raw target text."""
        return self.sheets().withColumn("label", canonical_label(F.col(TARGET_COL), self.catalog.labels))

    def rule_history(self, *rule_sets: RuleSet) -> DataFrame:
        """Labelled lines per raw key and action, (keys..., label, lines), for all key
        columns that the rules look up."""
        keys = list(dict.fromkeys(key for rules in rule_sets or [self.rules] for key in rules.lookup_keys)) or HISTORY_KEYS
        return rule_history_counts(self.labelled_sheets().select(*keys, "label"), keys=keys)

    def rule_lines(self, lines: DataFrame, *rule_sets: RuleSet) -> DataFrame:
        """The columns that rules and scoring read; missing ones are null."""
        fields = {name: "string" for rules in rule_sets or [self.rules] for name in rules.fields}
        return align_to_schema(lines, fields | RULE_INPUTS).select(*(fields | RULE_INPUTS))

    def ruled(self, lines: DataFrame) -> DataFrame:
        return apply_rules(lines, self.rules, self.rule_history())

    def class_scores(self) -> DataFrame:
        return latest_class_scores(self.table("model_scores"))

    def score(self, lines: DataFrame) -> DataFrame:
        """Hybrid scoring of raw lines (rules first, then restricted model)."""
        ruled = self.ruled(self.rule_lines(lines))
        return score_lines(ruled, self.class_scores(), self.rules, self.catalog.labels)

    def scored_batch(self) -> DataFrame:
        return self.score(self.batch())

    def action_eval_rows(self) -> DataFrame:
        """Labelled history lines with a known canonical action and latest
        non-null class probabilities: row_id, actual, probabilities, predicted."""
        labels = label_array(self.catalog.labels)
        lab = self.labelled_sheets().where(F.col("label") != "Unbekannt").select("row_id", F.col("label").alias("actual"))
        probs = self.class_scores().select("row_id", "class_probabilities")
        joined = lab.join(probs, "row_id", "inner")
        return joined.withColumn(
            "predicted", pick(labels, argmax_index(F.col("class_probabilities")) + 1))

    def hybrid_eval_rows(self) -> DataFrame:
        """Action evaluation rows scored exactly like batch lines, with actual."""
        ev = self.action_eval_rows().select("row_id", "actual")
        lines = self.sheets().join(ev.select("row_id"), "row_id", "left_semi")
        scored = self.score(lines)
        return scored.join(ev, "row_id", "inner")

    def risk_eval_rows(self) -> DataFrame:
        """Sheet and batch lines with a latest non-null risk score: row_id, score, y."""
        lines = self.sheets().select("row_id", "ampel").unionByName(self.batch().select("row_id", "ampel"))
        risk = latest_risk_scores(self.table("model_scores"))
        return lines.join(risk, "row_id", "inner").select(
            "row_id", F.col("risk_score").alias("score"), binary_light_label("ampel").alias("y"))
