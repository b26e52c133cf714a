"""Edited rule files, and history rules with any lookup keys."""

import yaml

from pyspark.sql import functions as F

from faktura.operators.rules import DEFAULT_RULES_PATH, apply_rules, compile_rules
from faktura.plans import rule_changes, triage
from faktura.plans.common import Inputs


def counted(rows, *columns):
    return {tuple(r[c] for c in columns): r["lines"] for r in rows.groupBy(*columns).agg(F.sum("lines").alias("lines")).collect()}


def test_change_sums_to_the_batch_and_to_its_scoring(spark, sf01, tmp_path):
    change = rule_changes.simulate_rule_change(spark, sf01).cache()
    for rules, sides in ((None, ("source_before", "action_before")), (rule_changes.DRAFT_RULES_PATH, ("source_after", "action_after"))):
        scored = Inputs(spark, sf01, rules).scored_batch().groupBy("rule_source", "final_prediction").agg(F.count("*").alias("lines"))
        assert counted(change, *sides) == counted(scored, "rule_source", "final_prediction")
    moved = change.where("source_before <> source_after or action_before <> action_after").agg(F.sum("lines")).first()[0]
    assert moved > 0
    rule_changes.write_changed_lines(spark, sf01, str(tmp_path))
    assert spark.read.parquet(f"{tmp_path}/changed_lines").count() >= moved
    same = rule_changes.simulate_rule_change(spark, sf01, DEFAULT_RULES_PATH)
    assert same.where("not (source_before <=> source_after and action_before <=> action_after)").isEmpty()


def test_history_rule_with_another_key(spark, sf001, tmp_path):
    rule = {"name": "land_gutschrift", "condition": {"type": "feature_lookup", "lookup_key": "land", "historical_action": "Gutschriftsverfahren", "min_occurrences": 3},
            "action": {"value": "Gutschriftsverfahren"}, "confidence": 0.5}
    path = tmp_path / "rules.yaml"
    path.write_text(yaml.safe_dump({"rules": [rule]}), encoding="utf-8")
    inp = Inputs(spark, sf001, str(path))
    often = {r["land"] for r in inp.labelled_sheets().where("label = 'Gutschriftsverfahren' and land is not null").groupBy("land").count().where("count >= 3").collect()}
    expected = inp.batch().where(F.col("land").isin(often)).count()
    assert often and inp.scored_batch().where("rule_source = 'land_gutschrift'").count() == expected > 0


def test_rules_with_different_keys_share_one_history(spark):
    lookup = {"type": "feature_lookup", "historical_action": "x", "min_occurrences": 3}
    rules = compile_rules([
        {"name": "both", "priority": 1, "condition": lookup | {"lookup_key": ["buk", "land"]}, "action": {"value": "A"}},
        {"name": "one", "priority": 2, "condition": lookup | {"lookup_key": ["buk"]}, "action": {"value": "B"}},
        {"name": "more", "priority": 0, "condition": lookup | {"lookup_key": ["buk"], "min_occurrences": 9}, "action": {"value": "C"}}])
    history = spark.createDataFrame([("1", "de", "x", 3), ("1", "fr", "x", 1), ("2", "de", "x", 2), ("2", None, "x", 7), ("3", "de", "y", 9)],
                                    "buk string, land string, label string, lines long")
    lines = spark.createDataFrame([(1, "1", "de"), (2, "1", "fr"), (3, "2", None), (4, "3", "de"), (5, None, "de")], "row_id long, buk string, land string")
    assert {r.row_id: r.rule_name for r in apply_rules(lines, rules, history).collect()} == {1: "both", 2: "one", 3: "more", 4: "no_match", 5: "no_match"}
    assert rules.fields == ["buk", "land"]


def test_shipped_history_counts_keep_their_keys(spark, sf001):
    assert triage.rule_history_counts(spark, sf001).columns == ["buk", "debitor", "label", "lines"]
