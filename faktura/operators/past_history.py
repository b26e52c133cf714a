"""History features as they were known at a point in time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faktura.conf.constants import CREDIT_NOTE_ACTION
from faktura.operators.history import HISTORY_KEYS, MIN_RATE_SAMPLES, NEUTRAL_RATE, responded
from faktura.operators.ordered import running_totals


def _overall_before(points: DataFrame) -> DataFrame:
    """(at, all_rows, all_responded): outcomes of all groups known before each point in time."""
    daily = points.groupBy("at").agg(F.sum("rows").alias("rows"), F.sum("responded").alias("responded"))
    upto = running_totals(daily, [F.col("at")], {"all_rows": F.col("rows"), "all_responded": F.col("responded")})
    return upto.select("at", (F.col("all_rows") - F.col("rows")).alias("all_rows"),
                       (F.col("all_responded") - F.col("responded")).alias("all_responded"))


def history_known_before(lines: DataFrame, labels: list[str]) -> DataFrame:
    """History features of each line from the outcomes known before it was issued.

    ``lines`` holds row_id, cleaned keys and response text, the dates belegdatum and
    datum, and ``label``, one of ``labels``. An outcome is known from the later of its
    two dates, from the only one if the other is null, and never without both. A line
    without belegdatum has no history.

    Lines are reduced to counts per group and point in time before the shuffle. The
    running sums go over these points, so a debtor with a large share of all lines costs
    a task no more than the number of different dates.
    """
    labels = sorted(labels)  # of equally frequent labels the first counts
    known = F.struct(F.greatest("belegdatum", "datum").alias("at"), F.col("label"), responded().alias("responded"))
    asked = F.struct(F.col("belegdatum").alias("at"), F.lit(None).cast("string").alias("label"), F.lit(False).alias("responded"))
    points = lines.select(*HISTORY_KEYS, F.inline(F.array(known, asked))).where("at is not null").groupBy(*HISTORY_KEYS, "at").agg(
        F.count("label").alias("rows"), F.count_if("responded").alias("responded"),
        *[F.count_if(F.col("label") == label).alias(f"_{i}") for i, label in enumerate(labels)])
    before = Window.partitionBy(*HISTORY_KEYS).orderBy("at").rowsBetween(Window.unboundedPreceding, -1)

    def past(count: str):
        return F.coalesce(F.sum(count).over(before), F.lit(0))

    past_points = points.select(
        *HISTORY_KEYS, "at", past("rows").alias("hist_rows"), past("responded").alias("responded"),
        F.array(*[past(f"_{i}") for i in range(len(labels))]).alias("by_label")).join(_overall_before(points), "at")
    names = F.array(*[F.lit(label) for label in labels])
    own_rate = (F.col("hist_rows") >= MIN_RATE_SAMPLES) & ~(F.col("buk").isNull() & F.col("debitor").isNull())
    features = past_points.select(
        *[F.col(key).alias(f"_p_{key}") for key in HISTORY_KEYS], "at", "hist_rows",
        F.when(F.col("hist_rows") > 0, F.element_at(names, F.array_position("by_label", F.array_max("by_label")).cast("int"))).alias("mode"),
        F.size(F.filter("by_label", lambda n: n > 0)).cast("bigint").alias("diversity"),
        F.element_at("by_label", labels.index(CREDIT_NOTE_ACTION) + 1).alias("credit_count"),
        F.when(own_rate, F.try_divide("responded", "hist_rows")).otherwise(F.try_divide("all_responded", "all_rows")).alias("rate"))
    same = [F.col(key).eqNullSafe(F.col(f"_p_{key}")) for key in HISTORY_KEYS] + [F.col("belegdatum") == F.col("at")]
    return lines.select("row_id", *HISTORY_KEYS, "belegdatum").join(features, same, "left").select(
        "row_id", F.coalesce("hist_rows", F.lit(0)).alias("hist_rows"), F.coalesce("mode", F.lit("unknown")).alias("hist_most_frequent_action"),
        F.coalesce("diversity", F.lit(0)).alias("hist_action_diversity"), F.coalesce("credit_count", F.lit(0)).alias("hist_gutschrift_count"),
        F.coalesce("rate", F.lit(NEUTRAL_RATE)).alias("response_rate"))
