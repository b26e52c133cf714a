"""Which history rules would have decided labelled lines correctly."""

from __future__ import annotations

from functools import reduce
from itertools import combinations

import yaml
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faktura.conf.constants import UNKNOWN_ACTION
from faktura.functions.labels import label_array, pick
from faktura.operators.ordered import ensure_checkpoint_dir
from faktura.plans.common import Inputs

KEY_COLUMNS = ["land", "buk", "belegart", "debitor"]
OCCURRENCES = [2, 5]


def tested_rules(lines: DataFrame, key_columns: list[str] = KEY_COLUMNS, occurrences: list[int] = OCCURRENCES,
                 labels: list[str] | None = None) -> DataFrame:
    """Lines decided, and decided correctly, by each history rule on ``lines(keys..., label)``.

    A rule looks up some of ``key_columns`` and gives its action to a line if at least
    ``min_occurrences`` other lines with the same raw keys have it. A null key never matches.

    Rules are tested from counts per key and label: a line with the rule's action sees one
    such line less, itself. So no line is compared with another. Each set of keys is counted
    on its own, since a task that counts all of them at once holds many times the lines.
    """
    if labels is None:
        labels = sorted(r["label"] for r in lines.select("label").distinct().collect())  # one per action
    code = F.array_position(label_array(labels), F.col("label")).cast("int")
    ensure_checkpoint_dir(lines.sparkSession)
    fine = lines.groupBy(*key_columns, code.alias("code")).agg(F.count(F.lit(1)).alias("n")).checkpoint()
    right = F.when(F.col("same") > F.col("min_occurrences"), F.col("same")).otherwise(0)
    wrong = F.when(F.col("same") >= F.col("min_occurrences"), F.col("all") - F.col("same")).otherwise(0)

    # a column per action, so that a key's total needs no second shuffle
    by_action = [F.sum(F.when(F.col("code") == i, F.col("n"))).alias(f"same_{i}") for i in range(1, len(labels) + 1)]
    actions = F.array(*[f"same_{i}" for i in range(1, len(labels) + 1)])

    def tested(keys: tuple[str, ...]) -> DataFrame:
        counts = fine.dropna(subset=list(keys)).groupBy(*keys).agg(F.sum("n").alias("all"), *by_action)
        seen = counts.select("all", F.posexplode(actions).alias("place", "same")).where("same is not null") \
            .withColumn("code", F.col("place") + 1)
        return seen.withColumn("min_occurrences", F.explode(F.array(*[F.lit(n) for n in occurrences]))) \
            .groupBy(F.lit(",".join(keys)).alias("lookup_key"), "code", "min_occurrences") \
            .agg(F.sum(right + wrong).alias("decided"), F.sum(right).alias("correct")).where("decided > 0")

    key_sets = [c for size in range(1, len(key_columns) + 1) for c in combinations(key_columns, size)]
    return reduce(DataFrame.unionByName, map(tested, key_sets)) \
        .select("lookup_key", pick(label_array(labels), F.col("code")).alias("action"), "min_occurrences", "decided", "correct") \
        .withColumn("precision", F.col("correct") / F.col("decided"))


def backtest_history_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every possible history rule with the labelled lines it decides and how often it is right."""
    inp = Inputs(spark, base_dir)
    lines = inp.labelled_sheets().where(F.col("label") != UNKNOWN_ACTION)
    return tested_rules(lines.select(*KEY_COLUMNS, "label"), labels=inp.catalog.labels)


def write_history_rules(tested: DataFrame, path: str, least_precision: float = 0.0) -> int:
    """Write tested rules as a new rule file, most precise first; returns their number.

    There is one rule at most per set of keys, action and number of occurrences, so they
    fit on one machine whatever the number of lines.
    """
    best = tested.where(F.col("precision") >= least_precision) \
        .orderBy(F.desc("precision"), F.desc("decided"), "lookup_key", "action", "min_occurrences").collect()
    rules = [{
        "name": f"historie_{place}", "priority": place, "confidence": r["precision"], "action": {"value": r["action"]},
        "condition": {"type": "feature_lookup", "lookup_key": r["lookup_key"].split(","), "historical_action": r["action"],
                      "min_occurrences": r["min_occurrences"]},
    } for place, r in enumerate(best, start=1)]
    with open(path, "x", encoding="utf-8") as file:
        yaml.safe_dump({"rules": rules}, file, allow_unicode=True, sort_keys=False)
    return len(rules)
