"""Cleaning of raw invoice sheets into typed, model-ready columns."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from faktura.conf.constants import AMOUNT_COL, DATE_COLS, DUE_COL, ISSUE_COL, NULL_LIKE
from faktura.functions.parsing import (
    binary_light_label, clean_text, days_between, parse_amount, parse_date, parse_flag,
    parse_money, parse_date_month_first,
)
from faktura.functions.text import join_with_blanks


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]


def clean_strings(df: DataFrame, literals=NULL_LIKE) -> DataFrame:
    """Null-like literals to null, then every text column trimmed, empty to
    null and lower-cased (one projection, no data pass of its own)."""
    return df.withColumns({c: clean_text(c, literals) for c in string_columns(df)})


def parse_sheet_columns(df: DataFrame) -> DataFrame:
    """Add ``betrag_parsed``, type the date columns and add ``tage_bis_faellig``."""
    cols = {}
    if AMOUNT_COL in df.columns:
        cols["betrag_parsed"] = parse_amount(AMOUNT_COL)
    for c in DATE_COLS:
        if c in df.columns:
            cols[c] = parse_date(c)
    out = df.withColumns(cols)
    if ISSUE_COL in out.columns and DUE_COL in out.columns:
        out = out.withColumn("tage_bis_faellig", days_between(ISSUE_COL, DUE_COL))
    else:
        out = out.withColumn("tage_bis_faellig", F.lit(None).cast("bigint"))
    return out


def all_null_columns(df: DataFrame, keep=("row_id",)) -> list[str]:
    """Columns that are null in every row (one aggregate pass over all columns)."""
    cols = [c for c in df.columns if c not in keep]
    if not cols:
        return []
    row = df.agg(*[F.count(F.col(c)).alias(c) for c in cols]).first()
    return [c for c in cols if row[c] == 0]


@dataclass
class PreparedSheet:
    frame: DataFrame
    dropped: list[str] = field(default_factory=list)


def prepare_invoices(sheet: DataFrame, drop_columns: list[str] | None = None) -> PreparedSheet:
    """Clean a sheet: null-likes, trim/lower, amount, dates, day difference.

    ``drop_columns`` are the all-null columns found when the preparation was
    fitted; when not given they are found on this sheet (a fit).
    """
    prepared = parse_sheet_columns(clean_strings(sheet))
    if drop_columns is None:
        drop_columns = all_null_columns(prepared.select(*sheet.columns))  # unreadable dates count as null
    return PreparedSheet(prepared.drop(*drop_columns), list(drop_columns))


def prepared_lines(sheet: DataFrame) -> DataFrame:
    """Cleaned and parsed lines with every column kept.

    Jobs that read a few prepared columns skip the all-null detection, which
    would cost a pass of its own; an all-null column simply stays null.
    """
    return prepare_invoices(sheet, drop_columns=[]).frame


# ----------------------------------------------------------------------------
# Declared-schema typing of the binary risk trainer.

DECLARED_TEXT_COLUMNS = [
    "deb_name", "massnahme_2025", "hinweise", "land", "buk", "rechnungsnummer", "debitor", "ampel",
]
DECLARED_DATE_COLUMNS = ["belegdatum", "faellig"]
DECLARED_FLAG_COLUMNS = ["rueckmeldung_erhalten", "negativ"]
DAY_FIRST_MIN_SHARE = 0.6


def _blank_is_null(col: str):
    return F.when(~F.col(col).isin("", "-"), F.col(col))


def month_first_columns(sheet: DataFrame, date_cols=DECLARED_DATE_COLUMNS) -> list[str]:
    """Date columns where fewer than 60 % of the non-null values read day-first."""
    aggs = []
    for c in date_cols:
        v = _blank_is_null(c)
        aggs += [F.count(v).alias(c + "_n"), F.count(parse_date(v)).alias(c + "_ok")]
    row = sheet.agg(*aggs).first()
    return [c for c in date_cols if row[c + "_n"] and row[c + "_ok"] < DAY_FIRST_MIN_SHARE * row[c + "_n"]]


def apply_declared_schema(sheet: DataFrame, month_first: list[str] | None = None) -> DataFrame:
    """Type the raw sheet by the declared schema of the risk trainer."""
    if month_first is None:
        month_first = month_first_columns(sheet)
    cols = [F.col("row_id"), parse_money(F.col(AMOUNT_COL)).alias("betrag_parsed")]
    for c in DECLARED_DATE_COLUMNS:
        v = _blank_is_null(c)
        d = parse_date(v)
        if c in month_first:
            d = F.coalesce(d, parse_date_month_first(v))
        cols.append(d.alias(c))
    cols += [parse_flag(c).alias(c) for c in DECLARED_FLAG_COLUMNS]
    cols += [F.coalesce(F.col(c), F.lit("")).alias(c) for c in DECLARED_TEXT_COLUMNS]
    return sheet.select(*cols)


def engineer_risk_features(typed: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Model-ready risk features from the declared-schema rows, with the columns to keep."""
    days = days_between("belegdatum", "faellig")
    return typed.select(
        "row_id",
        binary_light_label("ampel").alias("label"),
        F.when(F.col("betrag_parsed").isNotNull(),
               F.log1p(F.greatest(F.col("betrag_parsed"), F.lit(0.0)))).alias("betrag_log"),
        days.alias("tage_bis_faellig"),
        F.when(F.coalesce(days, F.lit(0)) < 0, 1).otherwise(0).alias("ist_ueberfaellig"),
        F.col("negativ").cast("int").alias("negativ"),
        F.col("rueckmeldung_erhalten").cast("int").alias("rueckmeldung"),
        join_with_blanks("deb_name", "massnahme_2025", "hinweise").alias("notes_text"),
        *keep,
    )
