"""History features, response rates, alternatives and rule traces on built rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from faktura.conf.constants import CANONICAL_ACTIONS
from faktura.functions.labels import label_array
from faktura.operators.history import apply_history, fit_history
from faktura.operators.rules import apply_rules, condition_trace, load_rules
from faktura.operators.scoring import top_k_labels

HIST = "buk string, debitor string, label string, ampel string, rueckmeldung_erhalten string"


def test_history_features_and_rates(spark):
    history = spark.createDataFrame([
        ("a", "100", "Gutschriftsverfahren", "1", "x"),
        ("a", "100", "Gutschriftsverfahren", "2", "ja"),
        ("a", "100", "Rechnungsprüfung", "2", None),
        ("b", "200", "Rechnungsprüfung", "1", "x"),
        ("b", "200", "Freigabe gemäß Kompetenzkatalog", None, "nein"),
        (None, None, "Rechnungsprüfung", "3", "1"),
    ], HIST)
    state = fit_history(history)
    assert state.overall_rate == pytest.approx(4 / 6)
    lines = spark.createDataFrame([(1, "a", "100", "2"), (2, "b", "200", None), (3, "z", "999", "9"),
                                   (4, None, None, "3")], "row_id bigint, buk string, debitor string, ampel string")
    got = {r.row_id: r for r in apply_history(lines, state).collect()}
    assert (got[1].hist_most_frequent_action, got[1].hist_action_diversity, got[1].hist_gutschrift_count) == \
        ("Gutschriftsverfahren", 2, 2)
    assert got[1].massnahme_success_rate_buk_debitor == pytest.approx(2 / 3)
    assert got[1].overall_response_rate == got[1].massnahme_success_rate_buk_debitor
    assert got[1].massnahme_success_rate_ampel == pytest.approx(1 / 2)
    # tie between two labels: the smaller label wins; group below three rows: overall rate
    assert got[2].hist_most_frequent_action == "Freigabe gemäß Kompetenzkatalog"
    assert got[2].massnahme_success_rate_buk_debitor == pytest.approx(4 / 6)
    assert got[2].massnahme_success_rate_ampel == pytest.approx(4 / 6)
    assert (got[3].hist_most_frequent_action, got[3].hist_action_diversity, got[3].hist_gutschrift_count) == \
        ("unknown", 0, 0)
    # both keys null: matched null-safely for history, overall rate for the response share
    assert got[4].hist_most_frequent_action == "Rechnungsprüfung"
    assert got[4].massnahme_success_rate_buk_debitor == pytest.approx(4 / 6)


def test_alternatives_skip_final_and_break_ties(spark):
    labels = sorted(CANONICAL_ACTIONS)
    probs = [0.0] * 17
    probs[3], probs[5], probs[7], probs[9] = 0.4, 0.2, 0.2, 0.2
    df = spark.createDataFrame([(probs, labels[3])], "p array<double>, final string")
    alts = df.select(top_k_labels(F.col("p"), label_array(labels), 3, exclude=F.col("final")).alias("a")).first().a
    assert [a.label for a in alts] == [labels[5], labels[7], labels[9]]


def test_condition_trace(spark):
    rules = load_rules()
    lines = spark.createDataFrame([(1, "1", "60.000,00", "x", "y"), (2, "2", "10,00", "x", "y"),
                                   (3, None, "1,00", "x", "y")],
                                  "row_id bigint, ampel string, betrag string, buk string, debitor string")
    history = spark.createDataFrame([], "buk string, debitor string, label string, lines bigint")
    ruled = apply_rules(lines, rules, history)
    rows = sorted((r.row_id, r.cond_no, r.field, r.operator, r.target, r.value, r.matched)
                  for r in condition_trace(ruled, rules).collect())
    assert rows == [
        (1, 1, "ampel", "equals", "1", "1", True),
        (1, 2, "betrag_parsed", "greater_than_or_equal", "50000", "60000.0", True),
        (2, 1, "ampel", "equals", "2", "2", True),
    ]
