"""Column-set helpers, idempotent ledger appends and verdict rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from faktura.operators import columns as cols


def test_aliases_select_align(spark):
    df = spark.createDataFrame([(1, "a", "1.234,50")], "row_id bigint, Manahme_2025 string, betrag string")
    df = cols.apply_aliases(df)
    assert "Massnahme_2025" in df.columns
    sel, missing = cols.select_lenient(df, ["betrag", "nope", "row_id"])
    assert sel.columns == ["betrag", "row_id"] and missing == ["nope"]
    assert cols.auto_exclude(["source_file", "x"]) == ["x"] and cols.auto_exclude(["source_file"]) == ["source_file"]
    aligned = cols.align_to_schema(df, {"row_id": "bigint", "ampel": "string"}).first()
    assert aligned.ampel is None and aligned.betrag_parsed == 1234.5 and aligned.negativ is False


def test_row_helpers(spark):
    df = spark.createDataFrame([(1, None, "T-1", 0.7, True), (2, "RE-2", None, 0.2, None)],
                               "row_id bigint, rechnungsnummer string, ticketnummer string, score double, ok boolean")
    got = df.select(cols.document_id(df).alias("d"), cols.above_threshold().alias("p"),
                    cols.success_flag(df, "ok").alias("s")).collect()
    assert [(r.d, r.p, r.s) for r in got] == [("T-1", 1, True), ("RE-2", 0, None)]
    assert cols.pick_row(df, 2).count() == 1
    d = spark.createDataFrame([(dt.date(2025, 2, 1),), (None,)], "d date")
    assert [r[0] for r in d.select(cols.format_date_de("d")).collect()] == ["01.02.2025", None]
    p = spark.createDataFrame([([0.2, 0.8],)], "p array<double>")
    assert p.select(cols.positive_score(F.col("p"), ["0", "1"])).first()[0] == 80.0
