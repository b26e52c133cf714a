"""Terms of notes texts."""

import time

import pytest
from pyspark.sql import functions as F

from faktura.functions.labels import _fold_table, fold_ascii, fold_ascii_col


def test_texts_fold_by_a_small_table_and_as_in_python(spark):
    assert len(_fold_table()[0]) < 5_000  # compared anew for every text
    texts = ["".join(map(chr, range(i, i + 256))) for i in range(0, 0xD800, 256)] + ["Prüfung", "abc", "", "ﬁn ½ 漢 é"]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string").select("i", fold_ascii_col("text").alias("folded")).collect()
    assert {r["i"]: r["folded"] for r in rows} == {i: fold_ascii(t) for i, t in enumerate(texts)}
    assert spark.range(1).select(fold_ascii_col(F.lit(None).cast("string"))).first()[0] is None
