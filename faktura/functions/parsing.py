"""Column expressions that clean and parse localized sheet values.

Every function takes and returns a ``Column`` so it stays inside whole-stage
codegen; nothing here runs Python per row.
"""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

from faktura.conf.constants import LIGHT_NAMES, NULL_LIKE, TRUTHY_FLAGS

# Every character Python's str.isspace() accepts, so trimming and white-space
# removal behave like Python's str.strip() and \s.
WHITESPACE = "".join(chr(c) for c in range(sys.maxunicode + 1) if chr(c).isspace())


def _class_escape(chars: str) -> str:
    return "".join("\\x{%x}" % ord(c) for c in chars)


WS_CLASS = "[" + _class_escape(WHITESPACE) + "]"
NOT_BLANK = "[^" + _class_escape(WHITESPACE) + "]"

# A plain signed decimal number: digits with an optional fraction.
PLAIN_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"
# Same, also with an exponent (what a plain float() conversion accepts).
FLOAT_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

DATE_PATTERNS = ["d.M.yyyy", "yyyy-MM-dd", "yyyy-MM-dd HH:mm:ss", "M/d/yyyy"]
# Shape of each pattern: a value is only handed to the parser when it has the
# right shape, so failed parses (costly exceptions in the JVM) stay rare.
DATE_SHAPES = {
    "d.M.yyyy": r"^[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}$",
    "yyyy-MM-dd": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$",
    "yyyy-MM-dd HH:mm:ss": r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$",
    "M/d/yyyy": r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$",
    "M.d.yyyy": r"^[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}$",
}


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def null_like_to_null(col, literals=NULL_LIKE) -> Column:
    """Values exactly equal to a null-like literal (before trimming) become null."""
    c = _c(col)
    return F.when(c.isin(list(literals)), F.lit(None).cast("string")).otherwise(c)


def strip(col) -> Column:
    """Trim white space on both ends (Python str.strip semantics)."""
    return F.trim(_c(col), F.lit(WHITESPACE))


def strip_lower(col) -> Column:
    """Trim, empty to null, lower-case."""
    c = _c(col)
    return F.when(c.rlike(NOT_BLANK), F.lower(strip(c)))


def clean_text(col, literals=NULL_LIKE) -> Column:
    """Null-like literals to null, then trim, empty to null and lower-case."""
    return strip_lower(null_like_to_null(col, literals))


def to_double(text: Column, pattern: str = PLAIN_DECIMAL) -> Column:
    """Text to double only if it matches ``pattern``; anything else is null."""
    return F.regexp_extract(text, pattern, 0).try_cast("double")


def parse_amount(col) -> Column:
    """German amount text to double.

    Deletes all white space, deletes each ``.`` followed by exactly three
    digits and then a non-digit or the end, turns ``,`` into ``.`` and keeps
    the result only if it is a plain signed decimal number.
    """
    s = F.regexp_replace(_c(col), WS_CLASS, "")
    s = F.regexp_replace(s, r"\.(?=[0-9]{3}([^0-9]|$))", "")
    s = F.regexp_replace(s, ",", ".")
    return to_double(s)


def parse_money(col, symbols=("€", "EUR", " ")) -> Column:
    """Money text: currency symbols and spaces removed, foreign characters
    dropped, then the amount rule of :func:`parse_amount`."""
    s = _c(col)
    for sym in symbols:
        s = F.replace(s, F.lit(sym), F.lit(""))
    s = F.regexp_replace(s, r"[^0-9,.\-]", "")
    return parse_amount(s)


def coerce_rule_amount(col) -> Column:
    """Fallback amount of the rule engine: trim, remove every dot, comma to dot."""
    s = F.replace(F.replace(strip(col), F.lit("."), F.lit("")), F.lit(","), F.lit("."))
    return to_double(s, FLOAT_TEXT)


def parse_date(col, patterns=DATE_PATTERNS) -> Column:
    """Text to UTC timestamp: d.m.yyyy, ISO date with optional time, m/d/yyyy.

    Impossible dates and other text give null.
    """
    # an array of one, so that the text is cleaned once and not again for each pattern
    return F.get(F.transform(F.array(strip(col)), lambda c: F.coalesce(*[_shaped_parse(c, p) for p in patterns])), F.lit(0))


def _shaped_parse(c: Column, pattern: str) -> Column:
    parsed = F.try_to_timestamp(c, F.lit(pattern))
    shape = DATE_SHAPES.get(pattern)
    return F.when(c.rlike(shape), parsed) if shape else parsed


def parse_date_month_first(col) -> Column:
    """d.m.yyyy values read as m.d.yyyy (the fallback reading)."""
    return _shaped_parse(strip(col), "M.d.yyyy")


def parse_iso_datetime(col) -> Column:
    """ISO 8601 date-time ``yyyy-mm-dd hh:mm:ss`` or with ``T``, optional
    fraction of up to six digits; anything else is null."""
    c = _c(col)
    ok = c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$")
    return F.when(ok, F.replace(c, F.lit("T"), F.lit(" ")).try_cast("timestamp"))


def days_between(start, end) -> Column:
    """Whole days from ``start`` to ``end`` rounded down; null if either is null."""
    micros = F.unix_micros(_c(end)) - F.unix_micros(_c(start))
    return F.floor(micros / F.lit(86_400_000_000)).cast("bigint")


def parse_flag(col) -> Column:
    """True if the trimmed lower-case text is x, ja, true, 1 or yes (null false)."""
    return F.lower(strip(F.coalesce(_c(col), F.lit("")))).isin(TRUTHY_FLAGS)


def parse_traffic_light(col) -> Column:
    """Traffic light as int: first digit run, else the colour name, else null."""
    c = _c(col)
    digits = F.regexp_extract(c, r"([0-9]+)", 1)
    name = F.lower(strip(c))
    by_name = F.coalesce(*[F.when(name == k, F.lit(v)) for k, v in LIGHT_NAMES.items()])
    return F.when(digits != "", digits.try_cast("int")).otherwise(by_name)


def binary_light_label(col) -> Column:
    """1 if the trimmed traffic light reads as a number >= 2, else 0."""
    v = to_double(strip(col), FLOAT_TEXT)
    return F.when(F.coalesce(v, F.lit(0.0)) >= 2, F.lit(1)).otherwise(F.lit(0))
