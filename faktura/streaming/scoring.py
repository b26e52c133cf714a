"""Batch lines scored as they arrive, with Structured Streaming.

Each line is scored exactly like the batch job: the rule cascade with the
credit-history lookup and the latest class probabilities, both static tables
read when the query starts and joined to the stream. Scoring is stateless, so
the result of a line does not depend on its micro-batch. The file sink with
a checkpoint writes every line exactly once, also across a stop and restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faktura.operators.rules import apply_rules
from faktura.operators.scoring import SCORED_COLUMNS, score_lines
from faktura.plans.common import Inputs


def scored_stream(inp: Inputs, lines_stream: DataFrame) -> DataFrame:
    """Streaming scored lines; static history and scores come from ``inp``."""
    ruled = apply_rules(inp.rule_lines(lines_stream), inp.rules, inp.rule_history())
    return score_lines(ruled, inp.class_scores(), inp.rules, inp.catalog.labels).select(*SCORED_COLUMNS)


def run_scoring_stream(spark: SparkSession, tables_dir: str, input_dir: str, output_dir: str,
                       checkpoint_dir: str, max_files_per_trigger: int | None = None) -> None:
    """Score every batch file present in ``input_dir`` and stop (restartable)."""
    inp = Inputs(spark, tables_dir)
    schema = inp.batch().schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (
        scored_stream(inp, reader.parquet(input_dir)).writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint_dir)
        .option("path", output_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def scored_output(spark: SparkSession, output_dir: str) -> DataFrame:
    """Rows written by the scoring stream (the sink's committed files only)."""
    return spark.read.parquet(output_dir)
