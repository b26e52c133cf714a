"""Repeated exports, and the edges of shares taken inside groups."""

from pyspark.sql import functions as F

from faktura.operators.encode import pool_categories
from faktura.plans import monitoring, triage


def test_kept_lines_have_no_repeated_exports(spark, sf001, tmp_path):
    monitoring.write_without_reexports(spark, sf001, str(tmp_path))
    lines = triage.load_invoice_sheets(spark, sf001)
    kept, removed = spark.read.parquet(f"{tmp_path}/kept_lines"), spark.read.parquet(f"{tmp_path}/removed_lines")
    content = [c for c in lines.columns if c != "row_id"]
    assert kept.count() == kept.dropDuplicates(content).count() == lines.dropDuplicates(content).count()
    assert removed.count() == lines.count() - kept.count() > 0 and kept.exceptAll(lines).isEmpty()
    assert removed.join(kept, F.col("kept_row_id") == kept["row_id"]).count() == removed.count()


def test_top_share_takes_tied_scores_by_row_id(spark):
    rows = [("a", 0.9, 1, 1, 1)] + [("a", 0.5, int(i > 25), i, i) for i in range(2, 31)] + [("b", 0.1, 0, 1, 1)]
    found = monitoring.top_share_hits(spark.createDataFrame(rows, "g string, score double, y int, row_id long, score_id long"), ["g"])
    # three of 30 rows: the one with the highest score and the tied ones with the largest ids
    assert {r.g: (r.n, r.positives, r.budget, r.hits) for r in found.collect()} == {"a": (30, 6, 3, 3), "b": (1, 0, 1, 0)}


def test_pools_keep_their_names(spark):
    values = ["a"] * 50 + ["b"] * 30 + ["other"] * 1 + ["c"] * 1 + ["d"] * 1
    df = spark.createDataFrame([(v,) for v in values], "x string")
    found = {r.value: (r.lines, r.category) for r in pool_categories(df, ["x"], most=3, least_share=0.02).collect()}
    # c is the third most frequent value, and too rare alone; d joins the value spelled like the pool
    assert found == {"a": (50, "a"), "b": (30, "b"), "c": (1, "infrequent"), "other": (1, "other"), "d": (1, "other")}
