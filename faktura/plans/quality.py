"""Data-quality, masking and profiling jobs over the invoice sheets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faktura.operators import quality as q
from faktura.operators.prepare import prepared_lines
from faktura.plans.common import Inputs


def validate_invoices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Entry errors and warnings of every batch line, with the accept flag."""
    return q.validate_lines(Inputs(spark, base_dir).batch())


def write_validated(spark: SparkSession, base_dir: str, out_dir: str) -> None:
    """Write accepted lines and the quarantine of lines with error codes."""
    inp = Inputs(spark, base_dir)
    checked = q.validate_lines(inp.batch())
    lines = inp.batch().join(checked, "row_id")
    lines.where("accepted").drop("errors", "warnings", "accepted").write.mode("errorifexists").parquet(f"{out_dir}/accepted")
    lines.where(~F.col("accepted")).drop("accepted").write.mode("errorifexists").parquet(f"{out_dir}/quarantine")


def check_constraints(spark: SparkSession, base_dir: str) -> DataFrame:
    return q.check_constraints(prepared_lines(Inputs(spark, base_dir).sheets()))


def conditional_share(spark: SparkSession, base_dir: str) -> DataFrame:
    return q.conditional_share(prepared_lines(Inputs(spark, base_dir).sheets()))


def mask_sensitive_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    return q.mask_columns(Inputs(spark, base_dir).sheets())


def schema_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return q.schema_profile(Inputs(spark, base_dir).sheets())


def column_type_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return q.column_type_stats(Inputs(spark, base_dir).sheets()).drop("non_null")


def detect_feature_types(spark: SparkSession, base_dir: str) -> DataFrame:
    stats = q.column_type_stats(Inputs(spark, base_dir).sheets())
    return q.detect_feature_types(stats)
