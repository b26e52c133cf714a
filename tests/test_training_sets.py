"""History rules tested on other lines, history without later knowledge, refreshed training sets."""

from itertools import combinations

from pyspark.sql import functions as F

from faktura.operators.past_history import history_known_before
from faktura.operators.rules import apply_rules, load_rules
from faktura.plans import rule_backtest, training_sets
from faktura.plans.common import Inputs


def test_rules_are_judged_on_other_lines(spark, tmp_path):
    rows = [("de", "1", "A")] * 3 + [("de", "2", "B"), ("de", None, "A"), (None, "1", "B")]
    tested = rule_backtest.tested_rules(spark.createDataFrame(rows, "land string, buk string, label string"), ["land", "buk"], [1, 3])
    expected = {}
    for keys in [c for size in (1, 2) for c in combinations((0, 1), size)]:
        for action in "AB":
            for least in (1, 3):
                hits = [rows[i][2] == action for i, line in enumerate(rows) if None not in [line[k] for k in keys] and sum(
                    other[2] == action and all(other[k] == line[k] for k in keys) for j, other in enumerate(rows) if j != i) >= least]
                if hits:
                    expected[",".join(("land", "buk")[k] for k in keys), action, least] = (len(hits), sum(hits))
    assert {(r.lookup_key, r.action, r.min_occurrences): (r.decided, r.correct) for r in tested.collect()} == expected


def test_written_rules_decide_lines(spark, sf001, tmp_path):
    path = str(tmp_path / "rules.yaml")
    number = rule_backtest.write_history_rules(rule_backtest.backtest_history_rules(spark, sf001), path, least_precision=0.4)
    rules, inp = load_rules(path), Inputs(spark, sf001)
    assert len(rules.rules) == number > 1 and len({rule.lookup_keys for rule in rules.rules}) > 1
    decided = apply_rules(inp.rule_lines(inp.sheets(), rules), rules, inp.rule_history(rules)).where("rule_name <> 'no_match'")
    assert decided.count() > 0


def test_only_outcomes_known_before_count(spark):
    rows = [  # row_id, buk, debitor, issued, acted, response, label
        (1, "1", "d", "2024-01-01", "2024-01-05", "ja", "B"), (2, "1", "d", "2024-01-02", None, None, "A"),
        (3, "1", "d", "2024-01-05", None, None, "C"),           # line 1 becomes known on this very day
        (4, "1", "d", "2024-01-06", None, "x", "Gutschriftsverfahren"),
        (5, "1", "d", None, None, "ja", "A"), (6, None, None, "2024-01-06", "2023-01-01", None, "A"),
        (7, None, None, "2024-02-01", None, None, "A"), (8, "1", "d", "2024-01-06", None, None, "B")]
    lines = spark.createDataFrame(rows, "row_id long, buk string, debitor string, belegdatum string, datum string, rueckmeldung_erhalten string, label string") \
        .withColumns({c: F.col(c).cast("timestamp") for c in ("belegdatum", "datum")})
    found = {r.row_id: tuple(r)[1:] for r in history_known_before(lines, ["C", "B", "A", "Gutschriftsverfahren"]).collect()}
    assert found == {
        1: (0, "unknown", 0, 0, 0.5), 2: (0, "unknown", 0, 0, 0.5), 3: (1, "A", 1, 0, 0.0), 4: (3, "A", 3, 0, 1 / 3), 8: (3, "A", 3, 0, 1 / 3),
        5: (0, "unknown", 0, 0, 0.5), 6: (0, "unknown", 0, 0, 1 / 3), 7: (1, "A", 1, 0, 2 / 6)}


def test_a_rerun_changes_nothing(spark, sf001, tmp_path):
    first = training_sets.write_training_set(spark, sf001, f"{tmp_path}/ledger", f"{tmp_path}/first")
    ledger = spark.read.parquet(f"{tmp_path}/ledger").count()
    assert training_sets.write_training_set(spark, sf001, f"{tmp_path}/ledger", f"{tmp_path}/second") == first
    assert spark.read.parquet(f"{tmp_path}/ledger").count() == ledger
    one, two = (spark.read.parquet(f"{tmp_path}/{run}/training_set") for run in ("first", "second"))
    assert one.exceptAll(two).isEmpty() and two.exceptAll(one).isEmpty()
    assert first == (one.where("source = 'feedback'").count(), first[0] > 100) and "betrag" in one.columns


def test_key_sets_of_history_rules_are_counted_one_by_one(spark, capsys):
    lines = spark.createDataFrame([("de", "1", "a"), ("de", "2", "a")], "land string, buk string, label string")
    rule_backtest.tested_rules(lines, ["land", "buk"]).explain()
    assert "Expand" not in capsys.readouterr().out


def test_each_set_of_keys_is_shuffled_once(spark, capsys):
    rows = [("de", "1", "a"), ("de", "1", "b"), (None, "1", "a"), ("de", None, "b"), (None, None, "a")]
    rule_backtest.tested_rules(spark.createDataFrame(rows, "land string, buk string, label string"), ["land", "buk"]).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange hashpartitioning") == 2 * 3 and "Window" not in plan  # by the keys, and of the few sums per action
