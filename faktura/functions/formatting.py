"""Reviewer-facing German texts and calendar labels as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from faktura.conf.constants import MONTHS_DE, UNKNOWN_ACTION, WEEKDAYS_DE
from faktura.functions.labels import pick


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def format_currency_de(col) -> Column:
    """Amount as ``12.345,50€`` (two decimals half-even), ``n/a`` when null."""
    x = F.bround(_c(col), 2)
    txt = F.translate(F.format_number(x, 2), ",.", ".,")
    return F.when(x.isNull(), F.lit("n/a")).otherwise(F.concat(txt, F.lit("€")))


def clip01(col, null_as: float = 1.0) -> Column:
    """Confidence clipped to [0, 1], null as ``null_as``."""
    return F.least(F.greatest(F.coalesce(_c(col), F.lit(null_as)), F.lit(0.0)), F.lit(1.0))


def confidence_text(col) -> Column:
    """``Sehr hoch`` / ``Hoch`` / ``Mittel`` / ``Niedrig`` plus whole percent."""
    p = clip01(col)
    label = (
        F.when(p >= 0.95, "Sehr hoch")
        .when(p >= 0.8, "Hoch")
        .when(p >= 0.6, "Mittel")
        .otherwise("Niedrig")
    )
    pct = F.bround(p * 100, 0).cast("bigint").cast("string")
    return F.concat(label, F.lit(" ("), pct, F.lit("%)"))


def weekday_de(ts) -> Column:
    names = F.array(*[F.lit(n) for n in WEEKDAYS_DE])
    return F.coalesce(pick(names, F.weekday(_c(ts)) + 1), F.lit(UNKNOWN_ACTION))


def weekend_de(ts) -> Column:
    wd = F.weekday(_c(ts))
    return F.when(wd.isNull(), UNKNOWN_ACTION).when(wd >= 5, "Wochenende").otherwise("Werktag")


def month_de(ts) -> Column:
    names = F.array(*[F.lit(n) for n in MONTHS_DE])
    return F.coalesce(pick(names, F.month(_c(ts))), F.lit(UNKNOWN_ACTION))


def quarter_label(ts) -> Column:
    q = F.quarter(_c(ts))
    return F.when(q.isNull(), UNKNOWN_ACTION).otherwise(F.concat(F.lit("Q"), q.cast("string")))


def daypart_de(ts) -> Column:
    """Part of the day that an hour belongs to."""
    hour = F.hour(_c(ts))
    return (
        F.when(hour.isNull(), UNKNOWN_ACTION).when(hour <= 6, "Nacht").when(hour <= 11, "Vormittag")
        .when(hour <= 15, "Nachmittag").when(hour <= 20, "Abend").otherwise("Spät")
    )


def slugify(col, default: str = "massnahme") -> Column:
    """File-name slug: non-alphanumerics to ``_``, trimmed of ``_``."""
    s = F.regexp_replace(F.translate(_c(col), "äöüÄÖÜß", "aouAOUs"), r"[^0-9A-Za-z]+", "_")
    s = F.regexp_replace(s, r"^_+|_+$", "")
    return F.when((s.isNull()) | (s == ""), F.lit(default)).otherwise(s)


def plain_number_text(col) -> Column:
    """A double as plain decimal text (``15000000.0``, ``1234.56``).

    Spark writes doubles of 1e7 and more in scientific notation; in that range
    the value is written from its decimal form instead, with trailing zeros
    trimmed to one decimal place.
    """
    x = _c(col)
    dec = x.cast("decimal(38,6)").cast("string")
    trimmed = F.regexp_replace(F.regexp_replace(dec, "0+$", ""), "\\.$", ".0")
    large = (F.abs(x) >= 1e7) & (F.abs(x) < 1e16)
    return F.when(large, trimmed).otherwise(x.cast("string"))
