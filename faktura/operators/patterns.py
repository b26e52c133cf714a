"""Pattern mining: generated features, crosstab, conditional probabilities,
chi-square tests and significant patterns.

The values of all generated features are counted in a single aggregation
instead of one job per column, and every statistic comes from these counts. Quantile edges and top values are a handful of numbers per
feature; they are computed distributedly and passed to the driver only as
those few numbers.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faktura.functions.formatting import month_de, quarter_label, weekday_de, weekend_de
from faktura.functions.parsing import parse_traffic_light
from faktura.operators.ordered import exact_quantiles

ROUND_DECIMALS = (0, 2)
QUANTILES = (0.25, 0.5, 0.75)
EXTREME_P = 0.98
TOP_K = 10
LENGTH_BREAKS = (50, 200)
MIN_LIFT = 1.15
MIN_SAMPLES = 20
MAX_P_VALUE = 0.05
MAX_FEATURE_VALUES = 30
TOP_N = 40
CATEGORY_COLUMNS = ("land", "buk", "negativ")
# prepared columns the generated features are built from
SOURCE_COLUMNS = ["belegdatum", "betrag_parsed", *CATEGORY_COLUMNS, "hinweise"]


def pattern_rows(prepared: DataFrame) -> DataFrame:
    """Prepared lines whose traffic light is 1, 2 or 3, with ``target`` = light."""
    light = parse_traffic_light(F.col("ampel"))
    return prepared.withColumn("target", light).where(F.col("target").isin(1, 2, 3))


# ----------------------------------------------------------------------------
# Feature expressions.

def calendar_columns(ts: str = "belegdatum") -> dict[str, Column]:
    return {
        "weekday": weekday_de(ts), "is_weekend": weekend_de(ts),
        "month": month_de(ts), "quarter": quarter_label(ts),
    }


def is_round(x: Column, d: int) -> Column:
    r = F.bround(x, d)
    ok = F.abs(x - r) <= F.lit(10.0 ** -(d + 1)) + F.lit(1e-5) * F.abs(r)
    return F.when(F.coalesce(ok, F.lit(False)), "ja").otherwise("nein")


@dataclass
class AmountEdges:
    q: dict[float, float] = field(default_factory=dict)   # p -> value, p in 0, quantiles, extreme, 1

    @property
    def bucket_edges(self) -> list[float] | None:
        if not self.q or self.q.get(0.0) is None:
            return None
        edges = [self.q[0.0] - 1] + [self.q[p] for p in QUANTILES] + [self.q[1.0] + 1]
        if len(set(edges)) < len(edges):
            return None  # coinciding edges: the feature is left out
        return edges


def fit_amount_edges(rows: DataFrame, col: str = "betrag_parsed") -> AmountEdges:
    probs = [0.0, *QUANTILES, EXTREME_P, 1.0]
    q = exact_quantiles(rows, col, probs).collect()
    return AmountEdges({float(r["p"]): r["value"] for r in q})


def amount_columns(edges: AmountEdges, col: str = "betrag_parsed") -> dict[str, Column]:
    x = F.col(col)
    out = {f"round_{d}": is_round(x, d) for d in ROUND_DECIMALS}
    out["zero_check"] = F.when(F.coalesce(F.abs(x) < 1e-9, F.lit(False)), "gleich 0").otherwise("ungleich 0")
    e = edges.bucket_edges
    if e is None:
        out["quantile_bucket"] = F.lit(None).cast("string")
    else:
        labels = [f"<= P{int(p * 100)}" for p in QUANTILES] + [f"> P{int(QUANTILES[-1] * 100)}"]
        b = F.when(x.isNull(), "unbekannt")
        for i, lbl in enumerate(labels):
            b = b.when(x <= F.lit(e[i + 1]), lbl)
        out["quantile_bucket"] = b.otherwise(F.lit(None))
    q98 = edges.q.get(EXTREME_P)
    if q98 is None:
        out["extreme_high"] = F.lit("nein")
    else:
        out["extreme_high"] = F.when(F.coalesce(x >= F.lit(q98), F.lit(False)), "ja").otherwise("nein")
    return out


def fit_top_values(rows: DataFrame, cols=CATEGORY_COLUMNS, k: int = TOP_K) -> dict[str, list[str]]:
    """The k most frequent values per column (null as ``nan``; ties: smaller value)."""
    long = rows.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("c"), F.coalesce(F.col(c), F.lit("nan")).alias("v")) for c in cols
    ])).alias("kv")).select("kv.*")
    counts = long.groupBy("c", "v").agg(F.count(F.lit(1)).alias("n"))
    return top_k_per_column(counts, cols, k)


def top_k_per_column(counts: DataFrame, cols, k: int) -> dict[str, list[str]]:
    """The k most frequent values of each column from (c, v, n) counts (ties:
    smaller value), in one pass: tasks keep k values per column before they are
    ranked together, and only those reach the driver."""
    w = Window.partitionBy("c").orderBy(F.col("n").desc(), F.col("v").asc())
    best = counts.withColumn("place", F.row_number().over(w)).where(F.col("place") <= k)
    top = {c: [] for c in cols}
    for r in sorted(best.collect(), key=lambda r: (r["c"], r["place"])):
        top[r["c"]].append(r["v"])
    return top


def category_columns(top: dict[str, list[str]]) -> dict[str, Column]:
    out = {}
    for c, values in top.items():
        v = F.coalesce(F.col(c), F.lit("nan"))
        kept = F.when(v.isin(values), v).otherwise(F.lit("Other"))
        out[f"{c}_topk"] = F.when(kept == "nan", "unbekannt").otherwise(kept)
    return out


def text_columns(col: str = "hinweise") -> dict[str, Column]:
    t = F.coalesce(F.col(col), F.lit(""))
    n = F.length(t)
    return {
        "non_empty": F.when(F.trim(t) == "", "leer").otherwise("gefüllt"),
        "length_bucket": F.when(n <= LENGTH_BREAKS[0], f"<= {LENGTH_BREAKS[0]} Zeichen")
        .when(n <= LENGTH_BREAKS[1], f"<= {LENGTH_BREAKS[1]} Zeichen")
        .otherwise(f"> {LENGTH_BREAKS[1]} Zeichen"),
    }


@dataclass
class FeaturePlan:
    """Fitted parameters of the generated pattern features."""

    edges: AmountEdges
    top: dict[str, list[str]]

    def columns(self) -> dict[str, Column]:
        cols = {f"belegdatum_{k}": v for k, v in calendar_columns().items()}
        cols.update({f"betrag_parsed_{k}": v for k, v in amount_columns(self.edges).items()})
        cols.update(category_columns(self.top))
        cols.update({f"hinweise_{k}": v for k, v in text_columns().items()})
        if self.edges.bucket_edges is None:
            cols.pop("betrag_parsed_quantile_bucket")
        return cols


# German descriptions of the generated features, used in insight sentences.
def feature_descriptions() -> dict[str, str]:
    d = {
        "belegdatum_weekday": "Ausstellungstag",
        "belegdatum_is_weekend": "Ausstellung an",
        "belegdatum_month": "Ausstellungsmonat",
        "belegdatum_quarter": "Ausstellungsquartal",
        "betrag_parsed_zero_check": "Betrag gleich null oder nicht",
        "betrag_parsed_quantile_bucket": "Betragsviertel",
        "betrag_parsed_extreme_high": f"Betrag unter den höchsten {round((1 - EXTREME_P) * 100)} Prozent",
        "hinweise_non_empty": "Notiz vorhanden",
        "hinweise_length_bucket": "Umfang der Notiz",
    }
    for dec in ROUND_DECIMALS:
        d[f"betrag_parsed_round_{dec}"] = f"Betrag ohne Rest bei {dec} Nachkommastellen"
    for c in CATEGORY_COLUMNS:
        d[f"{c}_topk"] = f"Wert in Spalte {c}"
    return d


def fit_feature_plan(rows: DataFrame) -> FeaturePlan:
    return FeaturePlan(fit_amount_edges(rows), fit_top_values(rows))


FEATURES_AT_ONCE = 4


def feature_counts(rows: DataFrame, columns: dict[str, Column], *by: str) -> DataFrame:
    """(by..., feature, value, lines): how many lines have each value of each feature.

    Four features are counted together first: their values form few combinations, and
    a line then gives a quarter of the rows to count.
    """
    names = list(columns)
    sets = [names[i:i + FEATURES_AT_ONCE] for i in range(0, len(names), FEATURES_AT_ONCE)]
    values = F.array(*[F.array(*[columns[name] for name in names]) for names in sets])
    together = rows.select(*by, F.posexplode(values).alias("set", "values")).groupBy(*by, "set", "values").agg(F.count(F.lit(1)).alias("n"))
    features = F.get(F.array(*[F.array(*[F.lit(name) for name in names]) for names in sets]), F.col("set"))
    single = together.select(*by, "n", F.explode(F.arrays_zip(features.alias("feature"), F.col("values").alias("value"))).alias("f"))
    return single.groupBy(*by, F.col("f.feature").alias("feature"), F.col("f.value").alias("value")).agg(F.sum("n").alias("lines"))


# ----------------------------------------------------------------------------
# Statistics.

def crosstab(long: DataFrame, targets: list[int]) -> DataFrame:
    """Count per (feature, value, target), including zero cells for present targets.

    Rows of ``long`` count once, or as often as their column ``lines`` says.
    """
    lines = F.col("lines") if "lines" in long.columns else F.lit(1)
    counts = long.groupBy("feature", "value").agg(*[
        F.sum(F.when(F.col("target") == t, lines).otherwise(0)).cast("bigint").alias(f"n_{t}") for t in targets])
    cells = [F.struct(F.lit(t).cast("int").alias("target"), F.col(f"n_{t}").alias("count")) for t in targets]
    return counts.select("feature", "value", F.explode(F.array(*cells)).alias("cell")).select("feature", "value", "cell.*")


def class_totals(rows: DataFrame) -> dict[int, int]:
    """Rows per target class (a handful of classes)."""
    return {int(r["target"]): int(r["n"]) for r in rows.groupBy("target").agg(F.count(F.lit(1)).alias("n")).collect()}


def conditional_probability(ct: DataFrame, totals: dict[int, int],
                            max_values: int = MAX_FEATURE_VALUES, min_support: int = MIN_SAMPLES) -> DataFrame:
    n = sum(totals.values())
    base = F.create_map(*[x for t, c in totals.items() for x in (F.lit(t), F.lit(c / n if n else 0.0))])
    values = ct.groupBy("feature").agg(F.count_distinct("value").alias("_nv"))
    support = ct.groupBy("feature", "value").agg(F.sum("count").alias("support"))
    x = ct.join(values.where(F.col("_nv") <= max_values), "feature", "left_semi") \
        .join(support, ["feature", "value"]).where(F.col("support") >= min_support)
    baseline = F.try_element_at(base, F.col("target"))
    prob = F.col("count") / F.col("support")
    out = x.select(
        "feature", "value", "target", prob.alias("probability"), baseline.alias("baseline"),
        F.when(baseline > 0, prob / baseline).alias("lift"), (prob - baseline).alias("delta"),
        F.col("support").cast("bigint").alias("support"), F.lit(n).cast("bigint").alias("population"),
    )
    return out.where(~((F.col("baseline") == 0) & (F.col("probability") == 0)))


def erfc(z: Column) -> Column:
    """Complementary error function for z >= 0 (Chebyshev fit, relative error < 1.2e-7)."""
    t = F.lit(1.0) / (F.lit(1.0) + F.lit(0.5) * z)
    coeffs = [-1.26551223, 1.00002368, 0.37409196, 0.09678418, -0.18628806,
              0.27886807, -1.13520398, 1.48851587, -0.82215223, 0.17087277]
    poly = F.lit(coeffs[-1])
    for c in reversed(coeffs[:-1]):
        poly = F.lit(c) + t * poly
    return t * F.exp(-z * z + poly)


def chi2_sf(x: Column, dof: int) -> Column:
    """Upper tail of the chi-square distribution for integer ``dof``."""
    if dof <= 0:
        return F.lit(1.0)
    half = x / 2
    if dof % 2 == 0:
        term, total = F.lit(1.0), F.lit(1.0)
        for j in range(1, dof // 2):
            term = term * half / j
            total = total + term
        return F.exp(-half) * total
    base = erfc(F.sqrt(half))
    if dof == 1:
        return base
    term = F.sqrt(2 * x / math.pi) * F.exp(-half)
    total = term
    for j in range(2, (dof - 1) // 2 + 1):
        term = term * x / (2 * j - 1)
        total = total + term
    return base + total


def chi_square_value_vs_rest(ct: DataFrame, cp: DataFrame, totals: dict[int, int]) -> DataFrame:
    """2 x K chi-square of each kept feature value against all other rows."""
    n = sum(totals.values())
    k = len(totals)
    col_tot = F.create_map(*[x for t, c in totals.items() for x in (F.lit(t), F.lit(c))])
    kept = cp.select("feature", "value", "support").distinct()
    x = ct.join(kept, ["feature", "value"])
    ct_ = F.try_element_at(col_tot, F.col("target")).cast("double")
    o1 = F.col("count").cast("double")
    o2 = ct_ - o1
    e1 = F.col("support") * ct_ / n
    e2 = (F.lit(n) - F.col("support")) * ct_ / n
    term = F.when(e1 > 0, (o1 - e1) * (o1 - e1) / e1).otherwise(0.0) + \
        F.when(e2 > 0, (o2 - e2) * (o2 - e2) / e2).otherwise(0.0)
    stat = x.groupBy("feature", "value").agg(F.sum(term).alias("chi2"))
    return stat.select("feature", "value", "chi2", F.lit(k - 1).alias("dof"),
                       F.least(F.lit(1.0), chi2_sf(F.col("chi2"), k - 1)).alias("p_value"))


def significant_patterns(cp: DataFrame, chi: DataFrame, top_n: int = TOP_N, min_lift: float = MIN_LIFT,
                         max_p: float = MAX_P_VALUE) -> DataFrame:
    lift_cut = max(min_lift, 1.0)
    x = cp.join(chi.select("feature", "value", "p_value"), ["feature", "value"])
    keep = ((F.col("lift") >= lift_cut) | ((F.col("lift") <= 1 / lift_cut) & (F.col("lift") > 0))
            | (F.abs(F.col("delta")) >= 0.05)) & (F.col("p_value") <= max_p)
    order = [F.abs(F.col("delta")).desc(), F.col("support").desc(), F.col("feature"), F.col("value"), F.col("target")]
    top = x.where(keep).orderBy(*order).limit(top_n)
    # at most top_n rows remain, so a single ordered window is small
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).alias("rank"), "feature", "value", "target", "probability",
                      "baseline", "lift", "delta", "support", "p_value")


def insight_sentences(sig: DataFrame, descriptions: dict[str, str], population: int,
                      target_name: str = "ampel") -> DataFrame:
    """German sentence per significant pattern."""
    desc = F.create_map(*[x for k, v in descriptions.items() for x in (F.lit(k), F.lit(v))])
    condition = F.concat(F.coalesce(F.try_element_at(desc, F.col("feature")), F.col("feature")),
                         F.lit(": "), F.col("value"))
    outcome = F.concat(F.lit(f"{target_name} = "), F.col("target").cast("string"))
    change = F.col("delta") * 100
    sentence = F.format_string(
        "Bei Zeilen mit [%s] liegt der Anteil von %s um %s Prozentpunkte %s als im Durchschnitt, "
        "also beim %s-Fachen. Das betrifft %s Prozent aller Zeilen; p-Wert %s.",
        condition, outcome, F.format_number(F.bround(F.abs(change), 1), 1),
        F.when(change >= 0, "höher").otherwise("niedriger"), F.format_number(F.bround(F.col("lift"), 2), 2),
        F.format_number(F.bround(F.col("support") / F.lit(max(population, 1)) * 100, 1), 1),
        F.format_number(F.bround(F.col("p_value"), 3), 3),
    )
    return sig.withColumn("insight", sentence)
