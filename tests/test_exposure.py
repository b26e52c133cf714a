from faktura.plans.triage import debtor_exposure, hot_debtor_exposure, rule_outcome_counts


def test_debtors_rank_by_lines_with_ties(spark):
    lines = spark.createDataFrame(
        [("a", 10.004, "r2"), ("a", None, "r1"), ("a", -3.0, "r2"), ("b", 1.0, None), ("c", None, "r1"), (None, 5.0, "r1"), (None, 5.0, "r0")],
        "debitor string, amount double, rule_name string")
    found = {r["debitor"]: r for r in debtor_exposure(lines).collect()}
    assert {k: (r["exposure_rank"], r["lines"]) for k, r in found.items()} == {"a": (1, 3), None: (2, 2), "b": (3, 1), "c": (3, 1)}
    assert found["a"]["open_amount"] == 7.0 and found["a"]["unread_amounts"] == 1 and found["c"]["open_amount"] is None
    assert [tuple(m) for m in found["a"]["rule_mix"]] == [("r2", 2), ("r1", 1)]
    assert [tuple(m) for m in found[None]["rule_mix"]] == [("r0", 1), ("r1", 1)]
    assert abs(sum(r["line_share"] for r in found.values()) - 1) < 1e-12
    assert debtor_exposure(lines.limit(0)).count() == 0


def test_batch_exposure_counts_repeated_exports_once(spark, sf01):
    rows = hot_debtor_exposure(spark, sf01).collect()
    lines = sum(r["lines"] for r in rows)
    assert len({r["debitor"] for r in rows}) == len(rows)
    assert 0 < lines <= sum(r["lines"] for r in rule_outcome_counts(spark, sf01).collect())
    assert all(sum(m["lines"] for m in r["rule_mix"]) == r["lines"] for r in rows)
