"""Labelled documents for fitting a text classifier."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_STEPS = 1 << 30


def held_out(doc_id: Column) -> Column:
    """Rows kept for measuring: crc32 of the id's text leaves 1 when divided by 3."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, limit: int) -> DataFrame:
    """``(doc_id, text, label)`` of about ``limit`` labelled documents at most,
    none of them held out, picked by a hash of the id.

    The sample's ids are broadcast (16 bytes each), so the documents are read
    once and never shuffled. Labels other than 0 and 1 are left out; an id with
    several labels takes the highest.
    """
    usable = (
        labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
        .groupBy("doc_id").agg(F.max(label).cast("double").alias("label"))
    )
    share = min(1.0, limit / max(1, usable.count()))
    chosen = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(_STEPS)) < int(share * _STEPS))
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
