"""Laws of splits, folds, balancing, target codes and scaling."""

from __future__ import annotations

import statistics

import pytest
from faktura.operators import encode


def _labelled(spark, sizes):
    rows, i = [], 0
    for lbl, n in sizes.items():
        for _ in range(n):
            rows.append((i, lbl))
            i += 1
    return spark.createDataFrame(rows, "row_id bigint, label string")


def test_stratified_holdout_laws(spark):
    sizes = {"A": 40, "B": 13, "C": 7}
    df = _labelled(spark, sizes)
    out = encode.stratified_holdout(df, 0.25).collect()
    hold = [r for r in out if r.split == "holdout"]
    assert len(hold) == round(60 * 0.25)
    for lbl, n in sizes.items():
        k = sum(1 for r in hold if r.label == lbl)
        assert abs(k - 15 * n / 60) < 1
    again = encode.stratified_holdout(df, 0.25).collect()
    assert sorted(r.row_id for r in hold) == sorted(r.row_id for r in again if r.split == "holdout")


def test_plain_holdout_when_a_class_is_single(spark):
    df = _labelled(spark, {"A": 9, "B": 1})
    out = encode.stratified_holdout(df, 0.25).collect()
    assert sum(r.split == "holdout" for r in out) == 2


def test_fold_laws(spark):
    df = _labelled(spark, {"0": 23, "1": 11})
    out = encode.stratified_folds(df, 5).collect()
    for lbl in ("0", "1"):
        counts = [sum(1 for r in out if r.label == lbl and r.fold == f) for f in range(5)]
        assert max(counts) - min(counts) <= 1
    totals = [sum(1 for r in out if r.fold == f) for f in range(5)]
    assert max(totals) - min(totals) <= 2


def test_balance_laws(spark):
    df = _labelled(spark, {"A": 2, "B": 5, "C": 5})
    out = encode.balance_classes(df).collect()
    for lbl in "ABC":
        assert sum(1 for r in out if r.label == lbl) == 5
    copies = [r for r in out if r.is_copy]
    assert len(copies) == 3 and all(r.label == "A" and r.row_id in (0, 1) for r in copies)


def test_encode_target_first_appearance(spark):
    df = spark.createDataFrame([(5, "b"), (2, "a"), (9, "b"), (7, None), (1, "c")], "row_id bigint, label string")
    got = {r.label: (r.code, r.first_row_id, r.rows) for r in encode.encode_target(df).collect()}
    assert got == {"c": (1, 1, 1), "a": (2, 2, 1), "b": (3, 5, 2)}


def test_impute_and_scale(spark):
    df = spark.createDataFrame([(1, 1.0, None), (2, 3.0, None), (3, None, None), (4, 10.0, None)],
                               "row_id bigint, x double, y double")
    out, fitted = encode.impute_and_scale(df, ["x", "y"])
    assert "y_scaled" not in out.columns and fitted["x"][0] == 3.0
    vals = [r.x_scaled for r in out.collect()]
    assert statistics.pstdev(vals) == pytest.approx(1.0)


def test_one_hot_positions(spark):
    fit = spark.createDataFrame([(1, "b"), (2, "a"), (3, "b"), (4, None)], "row_id bigint, c string")
    new = spark.createDataFrame([(10, "a"), (11, None), (12, "z")], "row_id bigint, c string")
    got = {r.row_id: (r.category, r.position) for r in encode.one_hot_positions(fit, new, ["c"]).collect()}
    assert got == {10: ("a", 0), 11: ("b", 1)}
    cw = {r.label: r.weight for r in encode.class_weights(
        spark.createDataFrame([("a",), ("a",), ("b",)], "label string")).collect()}
    assert cw["a"] == pytest.approx(3 / 4) and cw["b"] == pytest.approx(3 / 2)
