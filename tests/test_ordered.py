"""Distributed ranking, running totals and exact quantiles against brute force."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from faktura.operators.ordered import exact_quantiles, global_rank, rank_within, running_totals


def test_global_rank_matches_sort(spark):
    rng = random.Random(7)
    rows = [(i, rng.choice([0.1, 0.2, 0.3, None])) for i in range(500)]
    df = spark.createDataFrame(rows, "id bigint, s double")
    got = {r.id: r._rank for r in global_rank(df, [F.col("s").desc_nulls_last(), F.col("id").desc()]).collect()}
    expected = sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0), -r[0]))
    assert [got[r[0]] for r in expected] == list(range(1, 501))


def test_rank_within_groups(spark):
    rows = [(i, "hot" if i % 3 else f"g{i % 7}", float(i % 11)) for i in range(300)]
    df = spark.createDataFrame(rows, "id bigint, g string, v double")
    out = rank_within(df, ["g"], [F.col("v").asc(), F.col("id").asc()], "r").collect()
    by_group = {}
    for r in out:
        by_group.setdefault(r.g, []).append((r.v, r.id, r.r))
    for items in by_group.values():
        items.sort()
        assert [x[2] for x in items] == list(range(1, len(items) + 1))


def test_running_totals(spark):
    rows = [(i, i % 4) for i in range(200)]
    df = spark.createDataFrame(rows, "id bigint, x bigint")
    out = sorted(running_totals(df, [F.col("id").asc()], {"cum": F.col("x")}).collect(), key=lambda r: r.id)
    assert [r.cum for r in out] == list(np.cumsum([x for _, x in rows]))


def test_exact_quantiles(spark):
    rng = random.Random(3)
    vals = [rng.random() * 100 for _ in range(301)] + [None] * 5
    rows = [(i, v, "a" if i % 2 else "b") for i, v in enumerate(vals)]
    df = spark.createDataFrame(rows, "row_id bigint, x double, g string")
    probs = [0.0, 0.25, 0.5, 0.98, 1.0]
    got = {r.p: r.value for r in exact_quantiles(df, "x", probs).collect()}
    clean = [v for v in vals if v is not None]
    for p in probs:
        assert got[p] == pytest.approx(float(np.quantile(clean, p)))
    grouped = {(r.g, r.p): r.value for r in exact_quantiles(df, "x", [0.5], ["g"]).collect()}
    for g in ("a", "b"):
        sub = [v for i, v, gg in rows if gg == g and v is not None]
        assert grouped[(g, 0.5)] == pytest.approx(float(np.median(sub)))
