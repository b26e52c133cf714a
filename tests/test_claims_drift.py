"""Repeated claims, jumps in volume and drift, on small built tables."""

import datetime as dt
import math

import pytest

from faktura.plans import claims, drift

CLAIM = "row_id long, is_new boolean, digest string, debitor string, number string, amount double, month date"


def test_each_other_line_counts_once(spark):
    rows = [
        (1, True, "a", "d", "n1", 5.0, None), (2, True, "a", "d", "n1", 5.0, None),  # copies of each other
        (3, False, "a", "d", "n1", 7.0, None),   # history is never a copy; same number
        (4, False, "b", "d", "n2", 5.0, None),   # same amount under another number
        (5, True, "c", "d", None, 5.0, None),    # no number: only its amount is known
        (6, True, "e", None, "n1", 5.0, None), (7, True, "f", "d", "n9", 99.0, None),  # nothing in common
        (8, True, "g", None, None, None, None), (9, True, "g", None, None, None, None),  # copies without any key
    ]
    found = claims.resubmitted_claims(spark.createDataFrame(rows, CLAIM)).collect()
    assert {tuple(r) for r in found} == {(1, 1, 1, 2, 2), (2, 1, 1, 2, 1), (5, 0, 0, 3, 1), (8, 1, 0, 0, 9), (9, 1, 0, 0, 8)}
    assert claims.resubmitted_claims(spark.createDataFrame([], CLAIM)).isEmpty()


def test_history_lines_are_only_counted(spark):
    rows = [(i, i > 3, str(i), "d", "n1", 5.0, None) for i in (1, 2, 2, 4, 5)] + [(i, True, str(i), "e", "n1", float(i), None) for i in (7, 6, 8)] \
        + [(3, False, "x", "e", "n2", 6.0, None), (9, False, "x", "e", "n1", 1.0, None), (10, False, "y", "h", "n1", 1.0, None), (10, False, "y", "h", "n1", 1.0, None)]
    found = claims.resubmitted_claims(spark.createDataFrame(rows, CLAIM))
    assert {tuple(r) for r in found.collect()} == {(4, 0, 4, 0, 1), (5, 0, 4, 0, 1), (6, 0, 3, 1, 3), (7, 0, 3, 0, 6), (8, 0, 3, 0, 6)}
    ranked = [line for line in found._jdf.queryExecution().optimizedPlan().toString().splitlines() if "row_number()" in line and "Window [" in line]
    assert len(ranked) == 3  # copies, numbers and amounts of new lines; groups with both equal need no ids


def test_usual_month_counts_empty_months(spark):
    lines = [("d", 2023, 1)] + [("d", 2023, 6)] * 5 + [("d", 2024, 1)] * 3 + [("e", 2024, 2)]
    rows = [(i, False, str(i), debtor, None, None, dt.date(year, month, 1)) for i, (debtor, year, month) in enumerate(lines)]
    rows += [(90, False, "1", "d", None, None, dt.date(2023, 6, 1)), (91, True, "91", None, None, None, dt.date(2020, 1, 1))]  # an export repeated; no debtor
    found = {(r.debitor, r.month.year, r.month.month): (r.lines, r.usual_lines, r.jump) for r in claims.volume_jumps(spark.createDataFrame(rows, CLAIM)).collect()}
    assert found == {("d", 2023, 1): (1, None, None), ("d", 2023, 6): (5, None, None), ("d", 2024, 1): (3, 0.5, 6.0), ("e", 2024, 2): (1, 0.0, None)}


def test_drift_of_equal_moved_and_empty_tables(spark):
    history = spark.createDataFrame([("a", 1)] * 3 + [(None, 1)], "x string, y int")
    batch = spark.createDataFrame([("a", 1), ("b", 1)], "x string, y int")
    found = {r.feature: r for r in drift.value_drift(history, batch, ["x", "y"]).collect()}
    expected = (0.5 - 0.75) * math.log(0.5 / 0.75) + (0.5 - 0.0001) * math.log(0.5 / 0.0001) + (0.0001 - 0.25) * math.log(0.0001 / 0.25)
    assert found["x"].psi == pytest.approx(expected)
    assert (found["x"].new_share, found["x"].history_nulls, found["x"].batch_nulls) == (0.5, 0.25, 0.0)
    assert found["y"].psi == 0.0
    assert drift.value_drift(history.limit(0), batch.limit(0), ["x"]).isEmpty()


def test_band_edges_are_figures_of_the_table(spark):
    figures = spark.createDataFrame([(float(v),) for v in [1, 1, 1, 1, 5, 6, 7, 8, 9, 10]] + [(None,)], "v double")
    assert drift.band_edges(figures, "v") == [1.0, 1.0, 1.0, 1.0, 5.0, 6.0, 7.0, 8.0, 9.0]
    assert drift.band_edges(figures.limit(0), "v") == []


def test_lines_are_parsed_once_for_all_kinds_of_groups(spark, sf001):
    assert not claims.find_resubmitted_invoices(spark, sf001).inputFiles()  # nothing reads the sheets again
