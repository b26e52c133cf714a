"""Column-set operators: aliases, lenient selection, schema alignment, small
per-row helpers of the scoring path."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import BooleanType, IntegralType
from pyspark.sql import functions as F

from faktura.functions.parsing import days_between, parse_amount, parse_traffic_light, strip

# Headers that mean the same column (alias -> canonical name).
COLUMN_ALIASES = {"Manahme_2025": "Massnahme_2025"}
# Columns left out of a default feature selection.
AUTO_EXCLUDE = ["Manahme", "source_file", "Ticketnummer", "2025"]
# Identifier columns of a line, in order of preference.
DOCUMENT_ID_COLUMNS = ["rechnungsnummer", "beleg_id", "belegnummer", "ticketnummer"]
# Labels treated as the positive class of a binary model.
POSITIVE_LABELS = ["1", "fraud", "Fraud", "True"]


def apply_aliases(df: DataFrame, aliases: dict[str, str] = COLUMN_ALIASES) -> DataFrame:
    """Rename an alias to its canonical name only if the canonical one is absent."""
    for alias, canonical in aliases.items():
        if alias in df.columns and canonical not in df.columns:
            df = df.withColumnRenamed(alias, canonical)
    return df


def select_lenient(df: DataFrame, wanted: list[str]) -> tuple[DataFrame, list[str]]:
    """Requested columns that exist, in requested order; also the missing names."""
    present = [c for c in wanted if c in df.columns]
    return df.select(*present), [c for c in wanted if c not in df.columns]


def auto_exclude(columns: list[str], excluded: list[str] = AUTO_EXCLUDE) -> list[str]:
    """Default feature selection: all columns but the excluded ones (all if none is left)."""
    kept = [c for c in columns if c not in excluded]
    return kept or list(columns)


def align_to_schema(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Columns in the given order and types; missing ones are null.

    Adds the rule inputs when absent: ``betrag_parsed`` from ``betrag`` and
    ``negativ`` as false.
    """
    cols = [F.col(c).cast(t).alias(c) if c in df.columns else F.lit(None).cast(t).alias(c)
            for c, t in columns.items()]
    out = df.select(*cols, *[c for c in df.columns if c not in columns])
    if "betrag_parsed" not in out.columns:
        src = F.col("betrag") if "betrag" in out.columns else F.lit(None).cast("string")
        out = out.withColumn("betrag_parsed", parse_amount(src))
    if "negativ" not in out.columns:
        out = out.withColumn("negativ", F.lit(False))
    return out


def schema_of(df: DataFrame) -> dict[str, str]:
    """Column name to Spark type name, as the alignment target of later batches."""
    return {f.name: f.dataType.simpleString() for f in df.schema.fields}


def drop_label(df: DataFrame, target: str = "massnahme_2025") -> DataFrame:
    return df.drop(target) if target in df.columns else df


def pick_row(df: DataFrame, row_id: int) -> DataFrame:
    """One line by its id."""
    return df.where(F.col("row_id") == F.lit(row_id))


def document_id(df: DataFrame, candidates: list[str] = DOCUMENT_ID_COLUMNS) -> Column:
    """First non-null identifier column of a line, as text."""
    present = [F.col(c).cast("string") for c in candidates if c in df.columns]
    return F.coalesce(*present) if present else F.lit(None).cast("string")


def above_threshold(score: str = "score", threshold: float = 0.5) -> Column:
    """Predicted positive when the score reaches the threshold (0/1)."""
    return F.when(F.col(score) >= threshold, 1).otherwise(0)


def positive_score(probs: Column, labels: list[str]) -> Column:
    """Score x 100: probability of the positive class for two classes, else the
    largest probability."""
    if len(labels) == 2:
        idx = next((i for i, lbl in enumerate(labels) if str(lbl) in POSITIVE_LABELS), 1)
        return F.element_at(probs, F.lit(idx + 1)) * 100
    return F.array_max(probs) * 100


def success_flag(df: DataFrame, col: str) -> Column:
    """Response flag by column type: null stays null; booleans and whole numbers as
    truth values; other values by their text, so that 1.0 is false; text true if trimmed lower-case is x, true, 1, ja or yes."""
    dtype = df.schema[col].dataType
    c = F.col(col)
    if isinstance(dtype, BooleanType):
        return c
    if isinstance(dtype, IntegralType):
        return F.when(c.isNull(), None).otherwise(c != 0)
    return F.when(c.isNull(), None).otherwise(F.lower(strip(c)).isin("x", "true", "1", "ja", "yes"))


def format_date_de(col) -> Column:
    """Date as dd.mm.yyyy; null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_format(c, "dd.MM.yyyy")


def derive_due_and_light(df: DataFrame) -> DataFrame:
    """Derived columns: days until due and the traffic light as a code."""
    out = df
    if {"belegdatum", "faellig"} <= set(df.columns):
        out = out.withColumn("tage_bis_faellig", days_between("belegdatum", "faellig"))
    if "ampel" in df.columns:
        out = out.withColumn("ampel_code", parse_traffic_light(F.col("ampel")))
    return out


def with_digest(lines: DataFrame, name: str = "_digest") -> DataFrame:
    """Add a 256-bit digest of all columns but the line id; null differs from empty text."""
    content = F.to_json(F.struct(*[c for c in lines.columns if c != "row_id"]), {"ignoreNullFields": "false"})
    return lines.withColumn(name, F.sha2(content, 256))
