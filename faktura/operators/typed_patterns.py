"""Pattern features planned at run time from the detected type of each column.

Every column is read by its type (dates and amounts parsed, texts cleaned, flags as
they stand) and gives the parts that suit the type: calendar parts, roundness and
quantiles, most frequent values, presence, or whether a flag is set. All features
are expressions of one projection, so their number adds no pass over the lines.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faktura.conf.constants import AMOUNT_COL, TARGET_COL
from faktura.functions.formatting import daypart_de
from faktura.functions.parsing import clean_text, parse_amount, parse_date
from faktura.operators.ordered import exact_quantiles
from faktura.operators.patterns import (
    EXTREME_P, QUANTILES, AmountEdges, amount_columns, calendar_columns, category_columns, fit_top_values, text_columns,
)

# Dates and amounts are parsed from the raw text: the parsers skip white space, and
# texts that stand for null are neither.
READ_AS = {"datetime": parse_date, "numeric": parse_amount, "categorical": clean_text, "text": clean_text, "boolean": F.col}

# German descriptions of the parts, used in insight sentences.
PART_TEXTS = {
    "weekday": "Wochentag", "is_weekend": "Wochenende oder Werktag", "month": "Monat", "quarter": "Quartal", "daypart": "Tageszeit",
    "round_0": "ganzer Betrag", "round_2": "höchstens zwei Nachkommastellen", "zero_check": "gleich null oder nicht",
    "quantile_bucket": "Viertel der Werte", "extreme_high": f"unter den höchsten {round((1 - EXTREME_P) * 100)} Prozent",
    "topk": "Wert", "non_empty": "gefüllt oder leer", "length_bucket": "Textlänge", "bool": "gesetzt oder nicht",
}


def _name(column: str) -> str:
    return "betrag_parsed" if column == AMOUNT_COL else column


def typed_values(lines: DataFrame, types: dict[str, str], *keep: str) -> DataFrame:
    """The columns in ``types``, each read by its type, beside the columns to keep."""
    return lines.select(*keep, *[READ_AS[kind](column).alias(_name(column)) for column, kind in types.items()])


@dataclass(frozen=True)
class TypedFeatures:
    """Columns by type, with the quantiles and most frequent values that their
    features need."""

    types: dict[str, str]
    edges: dict[str, AmountEdges]
    top: dict[str, list[str]]

    @staticmethod
    def usable(types: dict[str, str], leave_out: tuple[str, ...] = (TARGET_COL,)) -> dict[str, str]:
        """The columns that can give features, by name."""
        return {column: kind for column, kind in sorted(types.items()) if kind in READ_AS and column not in leave_out}

    @classmethod
    def fit(cls, values: DataFrame, types: dict[str, str]) -> TypedFeatures:
        """``values`` come from ``typed_values`` with a ``row_id``."""
        numeric = [_name(c) for c, kind in types.items() if kind == "numeric"]
        categorical = [c for c, kind in types.items() if kind == "categorical"]
        edges: dict[str, dict[float, float]] = {}
        if numeric:
            long = values.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("x")) for c in numeric])).alias("v")).select("v.*")
            for r in exact_quantiles(long, "x", [0.0, *QUANTILES, EXTREME_P, 1.0], ["column"]).collect():  # six numbers per column
                edges.setdefault(r["column"], {})[float(r["p"])] = r["value"]
        top = fit_top_values(values, categorical) if categorical else {}
        return cls(types, {column: AmountEdges(q) for column, q in edges.items()}, top)

    def columns(self) -> dict[str, Column]:
        """Feature names and expressions; features that are null everywhere are left out."""
        out = category_columns(self.top)
        for column, kind in self.types.items():
            name, parts = _name(column), {}
            if kind == "datetime":
                parts = calendar_columns(name) | {"daypart": daypart_de(name)}
            elif kind == "numeric" and name in self.edges:
                parts = amount_columns(self.edges[name], name)
                if self.edges[name].bucket_edges is None:
                    del parts["quantile_bucket"]
            elif kind == "text":
                parts = text_columns(name)
            elif kind == "boolean":
                parts = {"bool": F.when(F.coalesce(F.col(name) != "", F.lit(False)), "wahr").otherwise("falsch")}
            out |= {f"{name}_{part}": value for part, value in parts.items()}
        return out

    def descriptions(self) -> dict[str, str]:
        """What each feature says, in German."""
        return {f"{_name(column)}_{part}": f"{text} in Spalte {column}" for column in self.types for part, text in PART_TEXTS.items()}
