"""Data-quality checks and column profiling of invoice sheets."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faktura.conf.constants import MASK_TOKEN, SENSITIVE_KEYWORDS
from faktura.functions.parsing import WS_CLASS, clean_text, parse_amount, parse_date, parse_traffic_light, strip

HIGH_AMOUNT = 1_000_000


def _codes(*pairs: tuple[Column, str]) -> Column:
    return F.filter(F.array(*[F.when(cond, F.lit(code)) for cond, code in pairs]), lambda x: x.isNotNull())


def _blank(c: str) -> Column:
    return F.col(c).isNull() | (strip(c) == "")


def validate_lines(lines: DataFrame) -> DataFrame:
    """Errors and warnings per line; accepted iff there is no error."""
    amount = parse_amount(clean_text("betrag"))
    light = parse_traffic_light(F.col("ampel"))
    issue = F.coalesce(F.try_to_timestamp(strip("belegdatum"), F.lit("yyyy-MM-dd")),
                       F.try_to_timestamp(strip("belegdatum"), F.lit("d.M.yyyy")))
    due = F.coalesce(F.try_to_timestamp(strip("faellig"), F.lit("yyyy-MM-dd")),
                     F.try_to_timestamp(strip("faellig"), F.lit("d.M.yyyy")))
    errors = _codes(
        (amount.isNull(), "amount_missing"),
        (F.coalesce(amount <= 0, F.lit(False)), "amount_not_positive"),
        (light.isNull(), "light_invalid"),
        (_blank("buk") | _blank("debitor"), "keys_missing"),
    )
    warnings = _codes(
        (F.coalesce(amount > HIGH_AMOUNT, F.lit(False)), "amount_high"),
        (F.coalesce(due < issue, F.lit(False)), "due_before_issue"),
    )
    return lines.select("row_id", errors.alias("errors"), warnings.alias("warnings")) \
        .withColumn("accepted", F.size("errors") == 0)


# Declared row rules: (name, condition, operand columns).
def declared_constraints() -> list[tuple[str, Column, list[str]]]:
    x = F.col("betrag_parsed")
    return [
        ("betrag muss positiv sein", x > 0, ["betrag_parsed"]),
        ("betrag im realistischen Bereich", (x >= 100) & (x <= 200000), ["betrag_parsed"]),
        ("Fälligkeitsdatum nach belegdatum", F.col("faellig") > F.col("belegdatum"), ["faellig", "belegdatum"]),
    ]


def check_constraints(prepared: DataFrame, rules=None) -> DataFrame:
    """Checked rows and violations per declared rule, in one aggregate pass."""
    rules = rules or declared_constraints()
    aggs = []
    for i, (_, cond, operands) in enumerate(rules):
        checked = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in operands])
        aggs += [F.count_if(checked).alias(f"c{i}"), F.count_if(checked & ~cond).alias(f"v{i}")]
    row = prepared.agg(*aggs)
    items = F.array(*[
        F.struct(F.lit(name).alias("rule"), F.col(f"c{i}").alias("checked"), F.col(f"v{i}").alias("violations"))
        for i, (name, _, _) in enumerate(rules)
    ])
    out = row.select(F.explode(items).alias("r")).select("r.*")
    return out.withColumn("violation_share",
                          F.when(F.col("checked") > 0, F.col("violations") / F.col("checked")))


def conditional_share(prepared: DataFrame, threshold: float = 50000, lights=(2, 3),
                      declared: float = 0.7) -> DataFrame:
    """Share of high-amount lines that carry one of ``lights``, versus the declared share."""
    light = parse_traffic_light(F.col("ampel"))
    cond = F.col("betrag_parsed") > threshold
    agg = prepared.agg(F.count_if(cond).alias("condition_rows"),
                       F.count_if(cond & light.isin(list(lights))).alias("matching_rows"))
    share = F.when(F.col("condition_rows") > 0, F.col("matching_rows") / F.col("condition_rows"))
    return agg.select("condition_rows", "matching_rows", share.alias("share"),
                      F.lit(float(declared)).alias("declared"),
                      F.coalesce(share >= declared, F.lit(False)).alias("holds"))


def sensitive_columns(columns: list[str], extra: list[str] | None = None) -> list[str]:
    keys = [k.lower() for k in SENSITIVE_KEYWORDS + list(extra or [])]
    return [c for c in columns if any(k in c.lower() for k in keys)]


def mask_columns(df: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Replace every non-null value of sensitive columns by the mask token."""
    cols = sensitive_columns(df.columns, extra)
    return df.withColumns({c: F.when(F.col(c).isNotNull(), F.lit(MASK_TOKEN)) for c in cols})


def schema_profile(df: DataFrame) -> DataFrame:
    """Per column: type, non-null count, null percentage and position (one pass)."""
    fields = df.schema.fields
    agg = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(f.name)).alias(f"n{i}") for i, f in enumerate(fields)])
    items = F.array(*[
        F.struct(F.lit(f.name).alias("column"), F.lit(f.dataType.simpleString()).alias("data_type"),
                 F.col(f"n{i}").alias("non_null"), F.lit(i + 1).alias("position"))
        for i, f in enumerate(fields)
    ])
    out = agg.select("_rows", F.explode(items).alias("c")).select("_rows", "c.*")
    pct = F.when(F.col("_rows") > 0, F.bround(100.0 * (F.col("_rows") - F.col("non_null")) / F.col("_rows"), 2)) \
        .otherwise(F.lit(0.0))
    return out.select("column", "data_type", "non_null", pct.alias("null_pct"), "position")


# Tests of raw texts, which may stand between white space. Most texts can't be dates by
# their first characters and need not be parsed.
NUMERIC_TEXT = rf"^{WS_CLASS}*[+-]?[0-9]+(\.[0-9]+)?{WS_CLASS}*$"
DATE_START = rf"^{WS_CLASS}*[0-9]{{1,4}}[./-][0-9]"


def column_type_stats(df: DataFrame, key: str = "row_id", first_len: int = 80) -> DataFrame:
    """Type statistics of every text column, from one long-format aggregation.

    Values are first reduced per (column, value) with a map-side combine, so
    the per-value tests (numeric, date) run once per distinct value and the
    distinct count needs no separate pass.
    """
    cols = [c for c in df.columns if c != key]
    long = df.select(key, F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in cols
    ])).alias("kv")).select(key, "kv.column", "kv.value")
    per_value = long.groupBy("column", "value").agg(
        F.count(F.lit(1)).alias("cnt"), F.min(key).alias("first_key"))
    v = F.col("value")
    nn = v.isNotNull()
    numeric = v.rlike(NUMERIC_TEXT)
    dated = v.rlike(DATE_START) & parse_date(v).isNotNull()
    agg = per_value.groupBy("column").agg(
        F.sum(F.when(~nn, F.col("cnt")).otherwise(0)).alias("nulls"),
        F.count(v).alias("distinct"),
        F.sum(F.when(nn, F.col("cnt")).otherwise(0)).alias("_nn"),
        F.sum(F.when(nn, F.length(v) * F.col("cnt"))).alias("_len"),
        F.sum(F.when(nn & numeric, F.col("cnt")).otherwise(0)).alias("_num"),
        F.sum(F.when(nn & dated, F.col("cnt")).otherwise(0)).alias("_date"),
        F.min(F.when(nn, F.struct(F.col("first_key"), v.alias("v")))).alias("_first"),
    )
    def share(c: str) -> Column:
        return F.when(F.col("_nn") > 0, F.col(c) / F.col("_nn"))
    return agg.select(
        "column", F.col("nulls").cast("bigint").alias("nulls"), F.col("distinct").cast("bigint").alias("distinct"),
        share("_len").alias("avg_length"), share("_num").alias("numeric_share"), share("_date").alias("date_share"),
        F.substring(F.col("_first.v"), 1, first_len).alias("first_value"),
        F.col("_nn").cast("bigint").alias("non_null"),
    )


# Configured column roles of pattern mining; later roles override earlier ones.
CONFIGURED_ROLES = [
    ("numeric", []),
    ("datetime", ["belegdatum", "faellig", "datum"]),
    ("categorical", ["land", "buk", "debitor", "ampel", "negativ"]),
    ("text", ["deb_name", "massnahme_2025", "hinweise"]),
    ("numeric", ["betrag"]),
    ("datetime", ["belegdatum", "faellig"]),
]


def detect_feature_types(stats: DataFrame, roles=CONFIGURED_ROLES) -> DataFrame:
    """Feature type per column: configured role first, then statistics.

    ``stats`` is the output of :func:`column_type_stats` (with ``non_null``).
    """
    configured = {}
    for kind, cols in roles:
        for c in cols:
            configured[c] = kind
    nn = F.col("non_null")
    ratio = F.when(nn > 0, F.col("distinct") / nn)
    avg_len = F.coalesce(F.col("avg_length"), F.lit(0.0))
    detected = (
        F.when(nn <= 0, "unknown")
        .when(F.col("numeric_share") > 0.95, "numeric")
        .when(F.col("date_share") > 0.9, "datetime")
        .when(F.col("distinct") <= 2, "boolean")
        .when((avg_len > 60) & (ratio > 0.3), "text")
        .when((ratio <= 0.2) | (F.col("distinct") <= 50), "categorical")
        .when(avg_len > 120, "text")
        .when(ratio < 0.6, "categorical")
        .otherwise("text")
    )
    conf_map = F.create_map(*[x for c, k in configured.items() for x in (F.lit(c), F.lit(k))])
    conf = F.try_element_at(conf_map, F.col("column"))
    return stats.select(
        "column", F.coalesce(conf, detected).alias("feature_type"),
        F.when(conf.isNotNull(), "config").otherwise("detected").alias("source"),
    )
