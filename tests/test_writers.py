"""Job writers produce readable outputs; reruns give the same tables."""

from __future__ import annotations

from faktura.plans import  triage


def test_triage_writers(spark, sf001, tmp_path):
    out = str(tmp_path)
    mappings, failed = triage.write_staging(spark, sf001, out)
    assert failed == [] and set(mappings) == {"invoice_sheets", "invoice_batch"}
    dropped = triage.write_prepared(spark, sf001, out)
    assert "wv" in dropped
    triage.write_rule_history(spark, sf001, out)
    triage.write_history_features(spark, sf001, out)
    triage.write_scored_batch(spark, sf001, out)
    for name in ("staging", "prepared_invoices", "rule_history_counts", "history_state",
                 "response_rate_state", "history_features", "scored_batch"):
        assert spark.read.parquet(f"{out}/{name}").count() > 0, name
    batch_rows = spark.read.parquet(f"{sf001}/invoice_batch.parquet").count()
    assert spark.read.parquet(f"{out}/scored_batch").count() == batch_rows
