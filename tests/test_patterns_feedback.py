"""Pattern statistics and feedback reports on small hand-built frames."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from faktura.operators import feedback as fb
from faktura.operators import patterns as pt


def test_chi2_tail_closed_forms(spark):
    df = spark.createDataFrame([(0.5,), (3.84,), (10.0,), (0.0,)], "x double")
    for dof in (1, 2, 3, 4, 5):
        got = [r[0] for r in df.select(pt.chi2_sf(F.col("x"), dof)).collect()]
        for x, p in zip([0.5, 3.84, 10.0, 0.0], got):
            assert p == pytest.approx(_sf(x, dof), rel=1e-5, abs=1e-7)


def _sf(x, k):
    # series for the regularized upper incomplete gamma function
    if x == 0:
        return 1.0
    a, t = k / 2.0, x / 2.0
    term = 1.0 / a
    s = term
    for n in range(1, 500):
        term *= t / (a + n)
        s += term
    lower = s * math.exp(-t + a * math.log(t) - math.lgamma(a))
    return 1.0 - lower


def test_roundness_and_buckets(spark):
    df = spark.createDataFrame([(1, 100.0), (2, 100.004), (3, None), (4, 45000.4)], "row_id bigint, betrag_parsed double")
    edges = pt.AmountEdges({0.0: 1.0, 0.25: 2.0, 0.5: 3.0, 0.75: 4.0, 0.98: 100.0, 1.0: 200.0})
    cols = pt.amount_columns(edges)
    got = {r.row_id: r for r in df.select("row_id", *[v.alias(k) for k, v in cols.items()]).collect()}
    assert got[1].round_0 == "ja" and got[2].round_0 == "ja" and got[2].round_2 == "nein"
    assert got[3].round_0 == "nein" and got[3].quantile_bucket == "unbekannt" and got[3].zero_check == "ungleich 0"
    assert got[4].round_0 == "ja"  # relative tolerance makes large amounts round
    assert got[1].extreme_high == "ja"
    assert pt.AmountEdges({0.0: 1.0, 0.25: 2.0, 0.5: 2.0, 0.75: 4.0, 1.0: 5.0}).bucket_edges is None


def test_crosstab_and_conditional(spark):
    rows = [(i, 1 + (i % 3), "x" if i < 40 else "y") for i in range(90)]
    long = spark.createDataFrame(rows, "row_id bigint, target int, value string").withColumn("feature", F.lit("f"))
    ct = pt.crosstab(long, [1, 2, 3])
    assert ct.count() == 6 and sum(r["count"] for r in ct.collect()) == 90
    cp = pt.conditional_probability(ct, {1: 30, 2: 30, 3: 30})
    for r in cp.collect():
        assert r.baseline == pytest.approx(1 / 3) and r.population == 90
    chi = pt.chi_square_value_vs_rest(ct, cp, {1: 30, 2: 30, 3: 30}).collect()
    assert all(r.dof == 2 and 0 <= r.p_value <= 1 for r in chi)


def test_feedback_reports(spark):
    ledger = spark.createDataFrame([
        (1, dt.datetime(2025, 7, 7, 9), 1, "A", "TP"),    # Monday
        (2, dt.datetime(2025, 7, 13, 23), 0, "A", "FP"),  # Sunday, same week
        (3, dt.datetime(2025, 7, 14, 0), 1, "B", "correct"),
        (4, None, 1, None, "TP"),
    ], "id bigint, timestamp timestamp, is_correct int, predicted_label string, feedback string")
    s = fb.feedback_summary(ledger).first()
    assert (s.total, s.correct, s.incorrect) == (4, 3, 1)
    weeks = {r.week: (r.accuracy, r.feedbacks) for r in fb.weekly_trend(ledger).collect()}
    assert weeks == {dt.date(2025, 7, 7): (0.5, 2), dt.date(2025, 7, 14): (1.0, 1)}
    by = {r.predicted_label: r for r in fb.feedback_by_class(ledger).collect()}
    assert by["A"].accuracy_pct == 50.0 and set(by) == {"A", "B"}
    assert [r.predicted_label for r in fb.critical_classes(fb.feedback_by_class(ledger)).collect()] == ["A"]
    prec = {r.period: r for r in fb.feedback_precision(ledger, dt.datetime(2025, 7, 15)).collect()}
    assert (prec["last_7_days"].tp, prec["last_7_days"].fp) == (0, 1)
    assert (prec["overall"].tp, prec["overall"].fp, prec["overall"].precision) == (2, 1, 2 / 3)
