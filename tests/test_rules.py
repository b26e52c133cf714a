"""Rule compilation, conditions and the cascade on small hand-built lines."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from faktura.operators.rules import (
    Condition, apply_rules, compile_rules, condition_column, default_value_of, load_rules,
)
from faktura.operators.scoring import restricted_choice

LINE_SCHEMA = "row_id bigint, ampel string, betrag string, buk string, debitor string"
HIST_SCHEMA = "buk string, debitor string, label string, lines bigint"


def _cond(spark, rows, cond, schema="x string"):
    df = spark.createDataFrame(rows, schema)
    value_of = default_value_of(df.columns)
    return [r[0] for r in df.select(condition_column(cond, value_of)).collect()]


def test_compile_defaults_and_order():
    rules = compile_rules({"rules": [
        {"name": "b", "priority": 5, "condition": {"type": "simple", "rules": [{"field": "x", "value": 1}]},
         "action": {"value": "B"}},
        {"name": "a", "action": {"value": "A"}},
        {"name": "c", "priority": 5, "condition": {"type": "and", "rules": [{"value": 3}]}, "action": {"value": "C"}},
    ]})
    assert [r.name for r in rules.rules] == ["b", "c", "a"]
    assert rules.by_name("a").priority == 100 and rules.by_name("a").kind == "always"
    assert rules.by_name("c").conditions == ()
    with pytest.raises(ValueError):
        compile_rules({"rules": [{"name": "x", "condition": {"type": "simple",
                                                              "rules": [{"field": "x", "operator": "like"}]}}]})


def test_equals_and_compare(spark):
    assert _cond(spark, [("1",), (" 1 ",), ("1.0",), ("Grün",), (None,), ("NaN",)],
                 Condition("x", "equals", 1)) == [True, True, True, False, False, False]
    assert _cond(spark, [("A",), ("a ",), (None,)], Condition("x", "equals", "a")) == [True, True, False]
    assert _cond(spark, [("50000",), ("50001",), ("49999",), ("abc",)],
                 Condition("x", "greater_than_or_equal", 50000)) == [True, True, False, False]
    assert _cond(spark, [("x",), (None,)], Condition("x", "in", None)) == [False, False]
    assert _cond(spark, [("x",), (None,)], Condition("x", "not_in", None)) == [True, False]
    assert _cond(spark, [(None,)], Condition("x", "not_equals", 1)) == [False]


def test_cascade_on_lines(spark):
    rules = load_rules()
    lines = spark.createDataFrame([
        (1, "1", "1.000,00", "A", "D1"),     # green, small amount
        (2, "1", "60.000,00", "A", "D1"),    # green, large amount
        (3, "2", "10,00", "A", "D1"),        # credit history beats yellow
        (4, "2", "10,00", "B", "D2"),        # yellow
        (5, "3", "10,00", None, "D1"),       # red; null key part never matches history
        (6, None, "10,00", "B", "D2"),       # missing light
        (7, "1", "5.00000,00", "B", "D2"),   # not a German amount: the fallback removes every dot
        (8, "1", "offen", "B", "D2"),        # amount unknown: neither green rule
    ], LINE_SCHEMA)
    history = spark.createDataFrame([
        ("A", "D1", "Gutschriftsverfahren", 2), ("B", "D2", "Gutschriftsverfahren", 1),
        (None, "D1", "Gutschriftsverfahren", 5),
    ], HIST_SCHEMA)
    got = {r.row_id: (r.rule_name, r.rule_label, r.rule_confidence)
           for r in apply_rules(lines, rules, history).collect()}
    assert got[1] == ("niedrig_betrag_gruene_ampel", "Rechnungsprüfung", 1.0)
    assert got[2] == ("hoher_betrag_gruene_ampel", "Freigabe gemäß Kompetenzkatalog", 1.0)
    assert got[3] == ("historische_gutschrift_muster", "Gutschriftsverfahren", 0.9)
    assert got[4] == ("gelbe_ampel_nachweise", None, None)
    assert got[5] == ("rote_ampel_intensive_pruefung", None, None)
    assert got[6] == ("ml_fallback", None, None)
    assert got[7] == ("hoher_betrag_gruene_ampel", "Freigabe gemäß Kompetenzkatalog", 1.0)
    assert got[8] == ("ml_fallback", None, None)


def test_restricted_renormalisation(spark):
    df = spark.createDataFrame([([0.05, 0.15, 0.8], [0, 1]), ([0.0, 0.0, 1.0], [0, 1]), (None, [0, 1])],
                               "p array<double>, a array<int>")
    idx, val = restricted_choice(F.col("p"), F.col("a"))
    got = [(r[0], r[1]) for r in df.select(idx, val).collect()]
    assert got[0][0] == 1 and got[0][1] == pytest.approx(0.75)
    assert got[1] == (0, 0.5)
    assert got[2] == (None, None)
