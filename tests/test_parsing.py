"""Scalar parsing, label and text functions against literal expectations."""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import functions as F

from faktura.conf.constants import CANONICAL_ACTIONS
from faktura.functions.formatting import confidence_text, format_currency_de, plain_number_text
from faktura.functions.labels import canonical_label, label_key_py, normalize_header
from faktura.functions.parsing import (
    clean_text, coerce_rule_amount, parse_amount, parse_date, parse_flag, parse_iso_datetime,
    parse_money, parse_traffic_light,
)


def _one(spark, values, expr, schema="s string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col("s"))).collect()]


def test_parse_amount_literals(spark):
    got = _one(spark, ["1.234,56", "2,50", "3 000,75", "-", None, "1,234.56", "1000.125", "1.000.000,5", "1d", "NaN"],
               parse_amount)
    assert got == [1234.56, 2.5, 3000.75, None, None, None, 1000125.0, 1000000.5, None, None]


def test_parse_money_strips_currency(spark):
    assert _one(spark, ["EUR 1.234,56", "12,00 €", "1,234.56", "offen"], parse_money) == [1234.56, 12.0, None, None]


def test_coerce_rule_amount(spark):
    assert _one(spark, ["1.234,50", "abc", "NaN", "1,234.56"], coerce_rule_amount) == [1234.5, None, None, 1.23456]


def test_parse_date_formats(spark):
    got = _one(spark, ["01.02.2025", "2025-03-04", "not a date", "1.2.2025", "31.02.2025", "03/04/2025",
                       "2025-03-04 10:11:12"], parse_date)
    assert got == [dt.datetime(2025, 2, 1), dt.datetime(2025, 3, 4), None, dt.datetime(2025, 2, 1), None,
                   dt.datetime(2025, 3, 4), dt.datetime(2025, 3, 4, 10, 11, 12)]


def test_iso_datetime_only(spark):
    got = _one(spark, ["2025-07-01 10:00:00.123456", "2025-07-01T10:00:00", "01.07.2025 10:00", "invalid", "", None],
               parse_iso_datetime)
    assert got[0] == dt.datetime(2025, 7, 1, 10, 0, 0, 123456)
    assert got[1] == dt.datetime(2025, 7, 1, 10, 0, 0)
    assert got[2:] == [None, None, None, None]


def test_traffic_light(spark):
    got = _one(spark, ["Grün (1)", "Gelb (2)", "rot", "1", None, "2.0", " gruen ", "?"], parse_traffic_light)
    assert got == [1, 2, 3, 1, None, 2, 1, None]


def test_flags_and_null_like(spark):
    assert _one(spark, ["x", "ja", "X ", "nein", None, "True"], parse_flag) == [True, True, True, False, False, True]
    assert _one(spark, ["-", " - ", "n/a", "N/A", "  Abc "], clean_text) == [None, "-", None, "n/a", "abc"]


def test_label_key_and_canonical(spark):
    assert label_key_py("Freigabe gemäß Kompetenzkatalog") == "freigabegemakompetenzkatalog"
    raw = ["  rechnungsprüfung", "Rechnungspruefung", "Gutschrift", None, "",
           "telefonische Rechnungsbestätigung(vorgelagert)", "FREIGABE GEMÄSS KOMPETENZKATALOG"]
    got = _one(spark, raw, lambda c: canonical_label(c, CANONICAL_ACTIONS))
    assert got == ["Rechnungsprüfung", "Unbekannt", "Unbekannt", "Unbekannt", "Unbekannt",
                   "telefonische Rechnungsbestätigung (vorgelagert)", "Unbekannt"]


def test_normalize_header():
    assert normalize_header("Fällig") == "Fallig"
    assert normalize_header("Maßnahme 2025") == "Manahme_2025"
    assert normalize_header("DEB\nName") == "DEB_Name"
    assert normalize_header("row_id") == "row_id"


def test_german_texts(spark):
    assert _one(spark, [12345.5, -300.0, None], format_currency_de, "s double") == ["12.345,50€", "-300,00€", "n/a"]
    assert _one(spark, [0.85, None, 0.955, 0.5, 1.7], confidence_text, "s double") == [
        "Hoch (85%)", "Sehr hoch (100%)", "Sehr hoch (96%)", "Niedrig (50%)", "Sehr hoch (100%)"]


def test_plain_number_text(spark):
    got = _one(spark, [15000000.0, 1234.56, 50000.0, -25000000.5, None], plain_number_text, "s double")
    assert got == ["15000000.0", "1234.56", "50000.0", "-25000000.5", None]
