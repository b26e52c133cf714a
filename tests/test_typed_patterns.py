"""Pattern features by detected column type."""

from datetime import datetime

from pyspark.sql import functions as F

from faktura.conf.constants import NULL_LIKE
from faktura.functions.parsing import clean_text, parse_amount, parse_date, strip
from faktura.operators import patterns as pt
from faktura.operators.quality import column_type_stats
from faktura.operators.typed_patterns import TypedFeatures, typed_values
from faktura.plans import patterns

TYPES = {"betrag": "numeric", "tage": "numeric", "wann": "datetime", "land": "categorical", "notiz": "text", "marke": "boolean", "leer": "unknown"}


def test_features_follow_the_type(spark):
    rows = [(i, f"{i}00,50", None, f"0{i}.02.2025", " DE " if i < 4 else None, "x" * 60 * i, "false" if i % 2 else "", None) for i in range(1, 6)]
    rows += [(6, "offen", "-", "2025-02-08 21:30:00", "nan", None, None, None)]
    lines = spark.createDataFrame(rows, "row_id long, betrag string, tage string, wann string, land string, notiz string, marke string, leer string")
    types = TypedFeatures.usable(TYPES)
    assert "leer" not in types
    values = typed_values(lines, types, "row_id")
    assert values.where("row_id = 6").first().wann == datetime(2025, 2, 8, 21, 30)
    features = TypedFeatures.fit(values, types)
    found = {r.row_id: r.asDict() for r in values.select("row_id", *[v.alias(k) for k, v in features.columns().items()]).collect()}
    assert not any(name.startswith("tage") for name in found[1])  # no value can be read
    assert [found[i]["marke_bool"] for i in (1, 2, 6)] == ["wahr", "falsch", "falsch"]
    assert (found[1]["wann_daypart"], found[6]["wann_daypart"], found[6]["wann_is_weekend"]) == ("Nacht", "Spät", "Wochenende")
    assert [found[i]["land_topk"] for i in (1, 5, 6)] == ["de", "unbekannt", "unbekannt"]
    assert [found[i]["betrag_parsed_quantile_bucket"] for i in (1, 3, 5, 6)] == ["<= P25", "<= P50", "> P75", "unbekannt"]
    assert (found[6]["notiz_non_empty"], found[5]["notiz_length_bucket"]) == ("leer", "> 200 Zeichen")
    assert set(found[1]) - {"row_id"} <= set(features.descriptions())


# made up for the test: values between odd white space, and texts that only begin like one
ODD_TEXTS = [*NULL_LIKE, None, " \t", "\u00a01.2.2025\u2003", "2025-02-03\n", "2025-02-03 04:05:06 ", "2025-02-30", "2/3/2025\x1f", "12-13-2025", "1.2.25",
             "\u30007", "-7.5\r\n", "7\n7", "7.", "+", "1.234,5 ", " 1 234", "7 EUR", "2025-02-03 x", "x 2025-02-03"]


def test_dates_and_amounts_are_parsed_from_raw_texts(spark):
    lines = spark.createDataFrame([(i, x, x) for i, x in enumerate(ODD_TEXTS)], "row_id long, wann string, tage string")
    values = typed_values(lines, {"wann": "datetime", "tage": "numeric"}, "row_id")
    assert "lower(" not in values._jdf.queryExecution().optimizedPlan().toString()
    cleaned = lines.select("row_id", parse_date(clean_text("wann")).alias("wann"), parse_amount(clean_text("tage")).alias("tage"))
    assert sorted(values.collect()) == sorted(cleaned.collect()) and values.where("wann is not null").count() == 4


def test_types_are_told_from_raw_texts(spark):
    lines = spark.createDataFrame([(i, *[x if i == k else None for k, x in enumerate(ODD_TEXTS)]) for i in range(len(ODD_TEXTS))],
                                  "row_id long, " + ", ".join(f"c{k} string" for k in range(len(ODD_TEXTS))))
    stats = column_type_stats(lines)
    assert "lower(" not in stats._jdf.queryExecution().optimizedPlan().toString()
    text = spark.createDataFrame([(f"c{k}", x) for k, x in enumerate(ODD_TEXTS)], "column string, x string").where("x is not null")
    want = text.select("column", strip("x").rlike(r"^[+-]?[0-9]+(\.[0-9]+)?$").cast("double"), parse_date(clean_text("x")).isNotNull().cast("double"))
    assert sorted(stats.where("non_null > 0").select("column", "numeric_share", "date_share").collect()) == sorted(want.collect())


def test_every_feature_covers_every_line(spark, sf001):
    counts = patterns.typed_pattern_features(spark, sf001)
    n = patterns.Inputs(spark, sf001).sheets().count()
    assert {r[0] for r in counts.groupBy("feature").sum("lines").select("sum(lines)").collect()} == {n}
    names = {r.feature for r in counts.select("feature").distinct().collect()}
    assert {"betrag_parsed_round_0", "faellig_daypart", "land_topk", "hinweise_non_empty"} <= names
    assert not any(name.startswith(("row_id", "massnahme_2025")) for name in names) and counts.where("value is null").isEmpty()


def test_mined_patterns_use_planned_features(spark, sf001):
    found = patterns.mine_patterns(spark, sf001).collect()
    assert 0 < len(found) <= 40 and all(r.p_value <= 0.05 and "Spalte" in r.insight for r in found)
    assert not any(r.feature.startswith("ampel") for r in found)


def test_features_are_counted_in_sets(spark):
    rows = spark.createDataFrame([(i, i % 2, i % 3, None if i % 5 else "x") for i in range(60)], "row_id int, target int, a int, b string")
    columns = {f"f{k}": (F.col("a") + k).cast("string") for k in range(5)} | {"b": F.col("b")}
    got = {(r.target, r.feature, r.value): r.lines for r in pt.feature_counts(rows, columns, "target").collect()}
    want = {}
    for i in range(60):
        for feature, value in [*((f"f{k}", str(i % 3 + k)) for k in range(5)), ("b", None if i % 5 else "x")]:
            want[i % 2, feature, value] = want.get((i % 2, feature, value), 0) + 1
    assert got == want


def test_top_values_are_ranked_in_one_pass(spark):
    rows = spark.createDataFrame([("b", "x"), ("b", "y"), ("a", "y"), ("a", None), ("c", None)], "p string, q string")
    passes = spark.sparkContext.accumulator(0)

    def counted(parts):
        for part in parts:
            passes.add(part.num_rows)
            yield part

    assert pt.fit_top_values(rows.mapInArrow(counted, rows.schema), ["p", "q"], 2) == {"p": ["a", "b"], "q": ["nan", "y"]}
    assert passes.value == rows.count()
