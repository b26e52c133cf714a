"""Weekly reviewer-agreement trend maintained by Structured Streaming.

Ledger files are appended to a folder. Each micro-batch is typed like the
batch ledger, repeated rows are dropped by id (state kept until the watermark
passes), and the rows are counted into Monday-started weeks. A watermark of
``LATENESS`` keeps every week open for rows that arrive up to 30 days late.

The aggregation runs in update mode: every micro-batch emits the complete
running totals of the weeks it touched. Those rows are appended, tagged with
the batch id, to an update log; the current trend is the latest row per week.
A batch that is replayed after a restart writes the same rows again, which
the read side tolerates, and the checkpoint makes sure no input file is lost
or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType, LongType, StringType, StructField, StructType,
)

from faktura.sources.ledger import type_ledger

LATENESS = "31 days"   # rows may arrive up to 30 days late; one day of margin
WEEK = "7 days"
MONDAY_OFFSET = "4 days"  # epoch weeks start on Thursday; Monday is four days later

LEDGER_SCHEMA = StructType([
    StructField("id", LongType(), False),
    StructField("beleg_index", LongType()),
    StructField("beleg_id", StringType()),
    StructField("timestamp", StringType()),
    StructField("user", StringType()),
    StructField("score", DoubleType()),
    StructField("prediction", LongType()),
    StructField("feedback", StringType()),
    StructField("comment", StringType()),
    StructField("actual_label", StringType()),
    StructField("predicted_label", StringType()),
    StructField("is_correct", LongType(), False),
])


def weekly_counts_stream(raw_stream: DataFrame) -> DataFrame:
    """Streaming (week, correct, feedbacks) from a raw ledger stream."""
    typed = type_ledger(raw_stream).where(F.col("timestamp").isNotNull())
    deduped = typed.withWatermark("timestamp", LATENESS).dropDuplicates(["id", "timestamp"])
    weeks = deduped.groupBy(F.window("timestamp", WEEK, WEEK, MONDAY_OFFSET).alias("w")).agg(
        F.sum("is_correct").alias("correct"), F.count(F.lit(1)).alias("feedbacks"))
    return weeks.select(F.to_date(F.col("w.start")).alias("week"), "correct", "feedbacks")


def run_weekly_trend_stream(spark: SparkSession, input_dir: str, updates_dir: str, checkpoint_dir: str,
                            max_files_per_trigger: int | None = None) -> None:
    """Process every ledger file present in ``input_dir`` and stop (restartable)."""
    reader = spark.readStream.schema(LEDGER_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    counts = weekly_counts_stream(reader.parquet(input_dir))

    def write_updates(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(updates_dir)

    query = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(write_updates)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def current_trend(spark: SparkSession, updates_dir: str) -> DataFrame:
    """Latest totals per week from the update log: (week, accuracy, feedbacks)."""
    log = spark.read.parquet(updates_dir)
    latest = log.groupBy("week").agg(F.max(F.struct("batch_id", "correct", "feedbacks")).alias("r"))
    return latest.select("week", (F.col("r.correct") / F.col("r.feedbacks")).alias("accuracy"),
                         F.col("r.feedbacks").alias("feedbacks"))
