"""Single cases that once gave wrong results."""

import pytest

from faktura.functions.labels import label_key
from faktura.operators.columns import success_flag
from faktura.operators.encode import holdout_quotas
from faktura.operators.rules import compile_rules


def test_label_keys_expand_characters_that_stand_for_several_letters(spark):
    texts = ["ﬁnal", "½ Pﬂicht", "𝐆utschrift", "Prüfung"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(label_key("t")).collect()
    assert [r[0] for r in rows] == ["final", "12pflicht", "gutschrift", "prufung"]


def test_one_labelled_row_is_never_held_out():
    assert holdout_quotas({"a": 1}, 0.25)[0] == 0


def test_lookup_key_may_be_a_single_text():
    rule = {"name": "r", "condition": {"type": "lookup", "lookup_key": "debitor"}, "ml_allowed_classes": "x"}
    rule = compile_rules({"rules": [rule]}).rules[0]
    assert rule.lookup_keys == ("debitor",) and rule.allowed == ("x",)


def test_a_fraction_is_no_success_flag(spark):
    df = spark.createDataFrame([(1.0, 1)], "d double, i int")
    assert tuple(df.select(success_flag(df, "d"), success_flag(df, "i")).first()) == (False, True)
