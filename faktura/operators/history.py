"""History state per (company code, debtor) and response rates.

The state is fitted on labelled lines and joined to new lines. Fitting reads
the lines once and reduces them per (buk, debitor, label, light) with a
map-side combine, so a hot debtor holding a large share of lines is reduced
before the shuffle; the group and light states come from that small table. Applying
the state is a left join on the keys; adaptive execution broadcasts the state
when its measured size allows and otherwise splits skewed key partitions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faktura.conf.constants import CREDIT_NOTE_ACTION, TRUTHY_FLAGS
from faktura.operators.ordered import ensure_checkpoint_dir

HISTORY_KEYS = ["buk", "debitor"]
MIN_RATE_SAMPLES = 3
NEUTRAL_RATE = 0.5


def responded(col: str = "rueckmeldung_erhalten"):
    """Response flag of a cleaned (trimmed, lower-cased) text column."""
    return F.coalesce(F.col(col).isin(TRUTHY_FLAGS), F.lit(False))


@dataclass
class HistoryState:
    groups: DataFrame       # buk, debitor, mode, diversity, credit_count, n, responded
    lights: DataFrame       # ampel, n, responded
    overall_rate: float


def fit_history(history: DataFrame, label_col: str = "label",
                credit_label: str = CREDIT_NOTE_ACTION) -> HistoryState:
    """Fit the per-group history and response-rate state.

    ``history`` holds cleaned keys, a label column, the cleaned traffic light
    and the cleaned response flag text. The lines are read once: they are
    reduced (map-side first) to counts per (buk, debitor, label, light), a
    table far smaller than the lines, which is materialized; the group state,
    the per-light state and the overall response rate all derive from it.
    """
    fine = history.groupBy(*HISTORY_KEYS, label_col, "ampel").agg(
        F.count(F.lit(1)).alias("cnt"),
        F.sum(responded().cast("long")).alias("resp"),
    )
    ensure_checkpoint_dir(history.sparkSession)
    fine = fine.checkpoint(eager=True)
    per_label = fine.groupBy(*HISTORY_KEYS, label_col).agg(F.sum("cnt").alias("cnt"), F.sum("resp").alias("resp"))
    groups = per_label.groupBy(*HISTORY_KEYS).agg(
        # smallest (-count, label): most frequent label, ties to the smallest label
        F.min(F.struct((-F.col("cnt")).alias("neg"), F.col(label_col).alias("lbl"))).alias("_mode"),
        F.count(F.col(label_col)).alias("diversity"),
        F.sum(F.when(F.col(label_col) == credit_label, F.col("cnt")).otherwise(0)).alias("credit_count"),
        F.sum("cnt").alias("n"),
        F.sum("resp").alias("responded"),
    ).select(*HISTORY_KEYS, F.col("_mode.lbl").alias("mode"), "diversity", "credit_count", "n", "responded")
    lights = fine.groupBy("ampel").agg(F.sum("cnt").alias("n"), F.sum("resp").alias("responded"))
    tot = fine.agg(F.sum("cnt").alias("n"), F.sum("resp").alias("r")).first()
    overall = (tot["r"] / tot["n"]) if tot["n"] else NEUTRAL_RATE
    return HistoryState(groups, lights, float(overall))


def apply_history(lines: DataFrame, state: HistoryState) -> DataFrame:
    """Attach history features to lines with cleaned keys (null-safe key match)."""
    g = state.groups.select(
        *[F.col(k).alias("_g_" + k) for k in HISTORY_KEYS], "mode", "diversity", "credit_count", "n", "responded",
    )
    cond = [F.col(k).eqNullSafe(F.col("_g_" + k)) for k in HISTORY_KEYS]
    joined = lines.join(g, on=cond, how="left")
    overall = F.lit(state.overall_rate)
    keys_null = F.col("buk").isNull() & F.col("debitor").isNull()
    group_rate = F.when(
        (F.coalesce(F.col("n"), F.lit(0)) >= MIN_RATE_SAMPLES) & ~keys_null,
        F.col("responded") / F.col("n"),
    ).otherwise(overall)
    lt = state.lights.where(F.col("ampel").isNotNull()).select(
        F.col("ampel").alias("_l_ampel"), (F.col("responded") / F.col("n")).alias("_light_rate"),
    )
    joined = joined.join(lt, on=F.col("ampel") == F.col("_l_ampel"), how="left")
    return joined.select(
        *lines.columns,
        F.coalesce(F.col("mode"), F.lit("unknown")).alias("hist_most_frequent_action"),
        F.coalesce(F.col("diversity"), F.lit(0)).cast("bigint").alias("hist_action_diversity"),
        F.coalesce(F.col("credit_count"), F.lit(0)).cast("bigint").alias("hist_gutschrift_count"),
        group_rate.alias("massnahme_success_rate_buk_debitor"),
        group_rate.alias("overall_response_rate"),
        F.coalesce(F.col("_light_rate"), overall).alias("massnahme_success_rate_ampel"),
    )


def rule_history_counts(sheet: DataFrame, label_col: str = "label", keys: list[str] = HISTORY_KEYS) -> DataFrame:
    """Lines per raw ``keys`` and label: the lookup state of history rules."""
    return sheet.groupBy(*keys, label_col).agg(F.count(F.lit(1)).alias("lines"))
