"""How far a new batch has moved away from the history that the models learned from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faktura.operators.ordered import running_totals
from faktura.operators.prepare import prepared_lines
from faktura.plans.common import Inputs

TEXT_FEATURES = ["land", "buk", "belegart", "debitor", "ampel", "negativ", "rueckmeldung_erhalten"]
FIGURES = ["betrag_parsed", "tage_bis_faellig"]
BANDS = 10
LEAST_SHARE = 0.0001  # stands for a value that one side lacks


def band_edges(rows: DataFrame, figure: str, bands: int = BANDS) -> list[float]:
    """Figures that cut the non-null ones into ``bands`` of about equal size: edge j is the
    smallest that at least j of ``bands`` parts do not exceed. None without any figures."""
    counts = rows.dropna(subset=[figure]).groupBy(figure).agg(F.count(F.lit(1)).alias("n"))
    ordered = running_totals(counts, [F.col(figure)], {"upto": F.col("n")})
    total = ordered.agg(F.max("upto")).first()[0]
    if total is None:
        return []
    return list(ordered.agg(*[F.min(F.when(F.col("upto") * bands >= j * total, F.col(figure))).alias(str(j)) for j in range(1, bands)]).first())


def value_drift(history: DataFrame, batch: DataFrame, features: list[str]) -> DataFrame:
    """Population stability index, share of unseen values and shares of nulls per feature.

    Null is a value of its own. Both tables are reduced to counts per value before the
    shuffle. Without any rows on both sides there are no features to report.
    """
    sizes = {"h": max(history.count(), 1), "b": max(batch.count(), 1)}
    lines = history.select(*features, F.lit("h").alias("side")).unionByName(batch.select(*features, F.lit("b").alias("side")))
    values = F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("string").alias("value")) for f in features]))
    counts = lines.select("side", values.alias("v")).groupBy("v.feature", "v.value") \
        .agg(*[(F.count_if(F.col("side") == side) / n).alias(side) for side, n in sizes.items()])
    h, b = (F.greatest(F.col(side), F.lit(LEAST_SHARE)) for side in sizes)
    missing = F.col("value").isNull()
    return counts.groupBy("feature").agg(
        F.sum((b - h) * F.log(b / h)).alias("psi"), F.sum(F.when(F.col("h") == 0, F.col("b")).otherwise(0.0)).alias("new_share"),
        *[F.sum(F.when(missing, F.col(side)).otherwise(0.0)).alias(name) for side, name in (("h", "history_nulls"), ("b", "batch_nulls"))])


def report_batch_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Drift of every input feature of the new batch, to read before it is scored."""
    inp = Inputs(spark, base_dir)
    history, batch = prepared_lines(inp.sheets()), prepared_lines(inp.batch())
    bands = {}
    for figure in FIGURES:
        above = [(F.col(figure) > edge).cast("int") for edge in band_edges(history, figure)]
        bands[figure] = F.when(F.col(figure).isNotNull(), sum(above, F.lit(0)))
    return value_drift(history.withColumns(bands), batch.withColumns(bands), TEXT_FEATURES + FIGURES)
