"""Risk and action metrics against closed forms and brute-force versions."""

from __future__ import annotations

import random

import pytest

from faktura.operators import evaluation as ev


def _ev(spark, ys, scores):
    return spark.createDataFrame([(i, float(s), int(y)) for i, (y, s) in enumerate(zip(ys, scores))],
                                 "row_id bigint, score double, y int")


def test_cost_at_k_literals(spark):
    df = _ev(spark, [1, 0, 1, 0, 0, 1], [0.9, 0.5, 0.8, 0.4, 0.2, 0.7])
    a = ev.cost_at_k(df, (0.5,), review_cost=10, miss_cost=100).first()
    b = ev.cost_at_k(df, (0.67,), review_cost=15, miss_cost=50).first()
    assert a.net_benefit == 300.0 and b.net_benefit == 120.0
    with pytest.raises(ValueError):
        ev.cost_at_k(df, (1.5,))


def test_precision_recall_bound_literals(spark):
    df = _ev(spark, [1, 0, 1, 0], [0.9, 0.8, 0.7, 0.1])
    got = {r.k: (r.precision, r.recall) for r in ev.precision_recall_at_k_bound(df, (0.5, 0.25)).collect()}
    assert got[0.5] == (1.0, 1.0) and got[0.25] == (1.0, 0.5)
    df2 = _ev(spark, [1, 0, 1, 0, 1], [0.9, 0.8, 0.7, 0.6, 0.1])
    r = ev.precision_recall_at_k_bound(df2, (0.4,)).first()
    assert r.precision == 1.0 and r.recall == pytest.approx(2 / 3)


def _brute_auc(ys, ss):
    pos = [s for y, s in zip(ys, ss) if y == 1]
    neg = [s for y, s in zip(ys, ss) if y == 0]
    tot = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return tot / (len(pos) * len(neg))


def _brute_ap(ys, ss):
    p_total = sum(ys)
    ap, prev_r = 0.0, 0.0
    for t in sorted(set(ss), reverse=True):
        sel = [y for y, s in zip(ys, ss) if s >= t]
        r = sum(sel) / p_total
        ap += (r - prev_r) * (sum(sel) / len(sel))
        prev_r = r
    return ap


def test_roc_and_average_precision(spark):
    rng = random.Random(11)
    ys = [rng.randint(0, 1) for _ in range(400)]
    ss = [round(rng.random() * 20) / 20 for _ in range(400)]  # many ties
    got = ev.roc_pr_auc(_ev(spark, ys, ss)).first()
    assert got.roc_auc == pytest.approx(_brute_auc(ys, ss))
    assert got.average_precision == pytest.approx(_brute_ap(ys, ss))
    curve = ev.pr_curve(_ev(spark, ys, ss)).collect()
    assert len(curve) == len(set(ss)) + 1
    assert any(r.threshold is None and r.precision == 1.0 and r.recall == 0.0 for r in curve)


def test_ranked_precision_breaks_ties_by_row_id(spark):
    df = _ev(spark, [1, 0, 0, 1], [0.5, 0.5, 0.5, 0.1])
    r = ev.precision_at_k_ranked(df, (0.5,)).first()
    assert r.limit == 2 and r.hits == 0  # rows 2 and 1 are reviewed first (larger row_id wins ties)


def _pava(xs, ys):
    pts = {}
    for x, y in zip(xs, ys):
        pts.setdefault(x, []).append(y)
    blocks = [[sum(v), len(v), [k]] for k, v in sorted(pts.items())]
    out = []
    for b in blocks:
        out.append(b)
        while len(out) > 1 and out[-2][0] / out[-2][1] > out[-1][0] / out[-1][1]:
            s, n, ks = out.pop()
            out[-1][0] += s
            out[-1][1] += n
            out[-1][2] += ks
    return {k: s / n for s, n, ks in out for k in ks}


def test_isotonic_matches_pool_adjacent_violators(spark):
    rng = random.Random(5)
    ss = [round(rng.random() * 10) / 10 for _ in range(300)]
    ys = [1 if rng.random() < s else 0 for s in ss]
    got = {r.score: r.calibrated for r in ev.isotonic_calibration(_ev(spark, ys, ss)).collect()}
    for k, v in _pava(ss, ys).items():
        assert got[k] == pytest.approx(v)


def test_multiclass_report(spark):
    rows = [("a", "a"), ("a", "b"), ("b", "b"), ("b", "b"), ("c", "a")]
    df = spark.createDataFrame(rows, "actual string, predicted string")
    pairs = ev.pair_counts(df, ["a", "b", "c", "d"])
    assert pairs.count() == 16 and sum(r["count"] for r in pairs.collect()) == 5
    rep = {r.label: r for r in ev.classification_report(pairs).collect()}
    assert rep["a"].precision == 0.5 and rep["a"].recall == 0.5 and rep["d"].f1 == 0.0
    assert rep["macro avg"].support == 5
    m = ev.multiclass_metrics(pairs).first()
    assert m.accuracy == pytest.approx(0.6)
    assert m.balanced_accuracy == pytest.approx((0.5 + 1.0 + 0.0) / 3)
    assert m.macro_recall == pytest.approx((0.5 + 1.0 + 0.0) / 3)
