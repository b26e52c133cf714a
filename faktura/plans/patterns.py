"""Pattern-mining jobs over the labelled sheet (target: traffic light)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faktura.conf.constants import TARGET_COL
from faktura.functions.parsing import clean_text
from faktura.operators import patterns as pt
from faktura.operators.ordered import ensure_checkpoint_dir
from faktura.operators.prepare import prepared_lines
from faktura.operators.quality import column_type_stats, detect_feature_types
from faktura.operators.typed_patterns import TypedFeatures, typed_values
from faktura.plans.common import Inputs


class PatternJob:
    """Pattern rows, fitted feature plan and feature counts of one folder."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.inp = Inputs(spark, base_dir)
        ensure_checkpoint_dir(spark)
        self._plan = None
        self._totals = None
        self._crosstab = None
        self.rows = self._read_rows()

    def _read_rows(self) -> DataFrame:
        # the pattern rows feed quantiles, top values, class totals and the
        # crosstab: the few needed columns are cleaned once and materialized
        rows = pt.pattern_rows(prepared_lines(self.inp.sheets()))
        return rows.select("row_id", "target", *pt.SOURCE_COLUMNS).checkpoint(eager=True)

    @property
    def plan(self) -> pt.FeaturePlan:
        if self._plan is None:
            self._plan = pt.fit_feature_plan(self.rows)
        return self._plan

    @property
    def totals(self) -> dict[int, int]:
        if self._totals is None:
            self._totals = pt.class_totals(self.rows)
        return self._totals

    def crosstab(self) -> DataFrame:
        """The crosstab feeds several statistics; it is small (features x values
        x classes) and materialized once per job."""
        if self._crosstab is None:
            ensure_checkpoint_dir(self.inp.spark)
            self._crosstab = pt.crosstab(pt.feature_counts(self.rows, self.plan.columns(), "target"), sorted(self.totals)).checkpoint(eager=True)
        return self._crosstab

    def conditional(self) -> DataFrame:
        return pt.conditional_probability(self.crosstab(), self.totals)

    def chi(self) -> DataFrame:
        return pt.chi_square_value_vs_rest(self.crosstab(), self.conditional(), self.totals)

    def significant(self) -> DataFrame:
        return pt.significant_patterns(self.conditional(), self.chi())


LIGHT_COL = "ampel"


def detected_types(inp: Inputs) -> dict[str, str]:
    """Type of each sheet column: one row per column reaches the driver."""
    types = detect_feature_types(column_type_stats(inp.sheets())).select("column", "feature_type").collect()
    return {r["column"]: r["feature_type"] for r in types}


class TypedPatternJob(PatternJob):
    """Patterns over every column that can give features, by its detected type. The
    target's own column is left out."""

    def _read_rows(self) -> DataFrame:
        self.types = TypedFeatures.usable(detected_types(self.inp), (TARGET_COL, LIGHT_COL))
        lines = pt.pattern_rows(self.inp.sheets().withColumn(LIGHT_COL, clean_text(LIGHT_COL)))
        return typed_values(lines, self.types, "row_id", "target").checkpoint(eager=True)

    @property
    def plan(self) -> TypedFeatures:
        if self._plan is None:
            self._plan = TypedFeatures.fit(self.rows, self.types)
        return self._plan


def _typed_lines(spark: SparkSession, base_dir: str) -> tuple[DataFrame, dict[str, Column]]:
    """Every labelled line with its typed values, and the features planned from them."""
    inp = Inputs(spark, base_dir)
    ensure_checkpoint_dir(spark)
    types = TypedFeatures.usable(detected_types(inp))
    values = typed_values(inp.sheets(), types, "row_id").checkpoint()
    return values, TypedFeatures.fit(values, types).columns()


def typed_feature_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """(row_id, feature, value) of every labelled line and planned feature."""
    values, features = _typed_lines(spark, base_dir)
    items = [F.struct(F.lit(name).alias("feature"), value.alias("value")) for name, value in features.items()]
    return values.select("row_id", F.explode(F.array(*items)).alias("f")).select("row_id", "f.*")


def typed_pattern_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines per feature value, for features of every column by its detected type."""
    return pt.feature_counts(*_typed_lines(spark, base_dir))


def write_typed_features(spark: SparkSession, base_dir: str, out_dir: str) -> None:
    """Write the feature table, one row per line and feature."""
    typed_feature_table(spark, base_dir).write.mode("errorifexists").parquet(f"{out_dir}/pattern_features")


def calendar_features(spark: SparkSession, base_dir: str) -> DataFrame:
    job = PatternJob(spark, base_dir)
    cols = pt.calendar_columns()
    return job.rows.select("row_id", *[v.alias(k) for k, v in cols.items()])


def amount_pattern_features(spark: SparkSession, base_dir: str) -> DataFrame:
    job = PatternJob(spark, base_dir)
    cols = pt.amount_columns(job.plan.edges)
    return job.rows.select("row_id", *[v.alias(k) for k, v in cols.items()])


def category_topk_features(spark: SparkSession, base_dir: str) -> DataFrame:
    job = PatternJob(spark, base_dir)
    cols = pt.category_columns(job.plan.top)
    items = F.array(*[F.struct(F.lit(k).alias("feature"), v.alias("value")) for k, v in cols.items()])
    return job.rows.select("row_id", F.explode(items).alias("f")).select("row_id", "f.feature", "f.value")


def text_presence_features(spark: SparkSession, base_dir: str) -> DataFrame:
    job = PatternJob(spark, base_dir)
    cols = pt.text_columns()
    return job.rows.select("row_id", *[v.alias(k) for k, v in cols.items()])


def pattern_crosstab(spark: SparkSession, base_dir: str) -> DataFrame:
    return PatternJob(spark, base_dir).crosstab()


def conditional_probability(spark: SparkSession, base_dir: str) -> DataFrame:
    return PatternJob(spark, base_dir).conditional()


def chi_square_value_vs_rest(spark: SparkSession, base_dir: str) -> DataFrame:
    return PatternJob(spark, base_dir).chi()


def significant_patterns(spark: SparkSession, base_dir: str) -> DataFrame:
    return PatternJob(spark, base_dir).significant()


def mine_patterns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole pattern job: column types detected, features planned from them, and the
    significant patterns with German insight sentences."""
    job = TypedPatternJob(spark, base_dir)
    sig = job.significant()
    return pt.insight_sentences(sig, job.plan.descriptions(), sum(job.totals.values()))


def write_insights(spark: SparkSession, base_dir: str, out_dir: str) -> None:
    mine_patterns(spark, base_dir).coalesce(1).write.mode("errorifexists").option("header", True) \
        .csv(f"{out_dir}/pattern_insights")
