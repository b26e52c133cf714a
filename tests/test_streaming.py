"""Structured Streaming jobs: restart from checkpoint, late rows, repeated ids."""

from __future__ import annotations

from pyspark.sql import functions as F

from faktura.operators.feedback import weekly_trend
from faktura.streaming.feedback_trend import LEDGER_SCHEMA
from faktura.streaming.scoring import run_scoring_stream, scored_output
from faktura.plans.triage import score_invoice_batch
from faktura.sources.tables import read_table


def _ledger_rows(spark, rows):
    return spark.createDataFrame(rows, LEDGER_SCHEMA)


def _row(i, ts, ok):
    return (i, None, None, ts, "u", None, None, "correct", None, None, "A", ok)


def test_scoring_stream_equals_batch(spark, sf001, tmp_path):
    batch = read_table(spark, sf001, "invoice_batch")
    src, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    cut = batch.approxQuantile("row_id", [0.5], 0.0)[0]
    batch.where(F.col("row_id") <= cut).write.mode("append").parquet(src)
    run_scoring_stream(spark, sf001, src, out, ckpt)
    batch.where(F.col("row_id") > cut).write.mode("append").parquet(src)
    run_scoring_stream(spark, sf001, src, out, ckpt)
    streamed = scored_output(spark, out)
    expected = score_invoice_batch(spark, sf001)
    assert streamed.count() == expected.count() == batch.count()
    assert streamed.select(*expected.columns).exceptAll(expected).count() == 0
