"""Hybrid scoring: rule decisions first, model probabilities where rules defer.

Model class probabilities arrive as an array per line (element i belongs to
catalog class index i). Choosing the best class, restricting it to the classes
a rule allows and renormalising are array expressions evaluated per row in
the JVM; the only shuffle is the join of lines to their latest scores.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faktura.functions.formatting import clip01
from faktura.functions.labels import label_array, pick
from faktura.operators.rules import RuleSet

RESTRICTED_PREFIX = "ml_restricted_"

SCORED_COLUMNS = [
    "row_id", "ml_prediction", "ml_confidence", "rule_source", "rule_prediction",
    "rule_confidence", "final_prediction", "final_confidence", "review_score",
]


def argmax_index(probs: Column) -> Column:
    """0-based index of the largest probability, ties to the lowest index."""
    return F.when(F.size(probs) > 0, (F.array_position(probs, F.array_max(probs)) - 1).cast("int"))


def allowed_indices(rules: RuleSet, catalog_labels: list[str]) -> dict[str, list[int]]:
    """Per restricting rule, the catalog indices of its allowed classes.

    Class names are matched in a normalised form (case, spaces); a rule whose
    classes match none of the catalog restricts nothing.
    """
    def norm(s: str) -> str:
        s = " ".join(s.strip().lower().split())
        return s.replace("( ", "(")
    index = {norm(lbl): i for i, lbl in enumerate(catalog_labels)}
    out = {}
    for r in rules.rules:
        if r.defers_to_model and r.allowed:
            idx = sorted({index[norm(a)] for a in r.allowed if norm(a) in index})
            out[r.name] = idx
    return out


def restricted_choice(probs: Column, allowed: Column) -> tuple[Column, Column]:
    """Best allowed class index and its renormalised probability.

    All-zero allowed mass gives the uniform distribution (value 1/|allowed|,
    lowest allowed index).
    """
    masked = F.transform(probs, lambda p, i: F.when(F.array_contains(allowed, i), p).otherwise(F.lit(-1.0)))
    best = F.array_max(masked)
    idx = (F.array_position(masked, best) - 1).cast("int")
    total = F.aggregate(masked, F.lit(0.0), lambda acc, p: acc + F.greatest(p, F.lit(0.0)))
    n_allowed = F.size(allowed).cast("double")
    present = probs.isNotNull()
    value = F.when(present, F.when(total > 0, best / total).otherwise(F.lit(1.0) / n_allowed))
    first_allowed = F.array_min(allowed)
    idx = F.when(present, F.when(total > 0, idx).otherwise(first_allowed))
    return idx, value


def decided(lines: DataFrame, rules: RuleSet, catalog_labels: list[str], prefix: str = "") -> DataFrame:
    """Add the triage decision to lines that carry the cascade columns (their names
    begin with ``prefix``), the raw light and ``class_probabilities``. The added
    columns begin with ``prefix`` too."""
    def rule(part: str) -> Column:
        return F.col(prefix + part)

    labels = label_array(catalog_labels)
    allowed_col = None
    for name, idx in allowed_indices(rules, catalog_labels).items():
        arr = F.array(*[F.lit(i) for i in idx]).cast("array<int>")
        cond = rule("rule_name") == name
        allowed_col = F.when(cond, arr) if allowed_col is None else allowed_col.when(cond, arr)
    if allowed_col is None:
        allowed_col = F.lit(None).cast("array<int>")

    probs = F.col("class_probabilities")
    ml_idx = argmax_index(probs)
    restricting = F.col("_allowed").isNotNull() & (F.size(F.col("_allowed")) > 0)
    r_idx, r_val = restricted_choice(probs, F.col("_allowed"))
    defers = rule("rule_label").isNull()
    is_fallback = defers & ~restricting
    rule_source = (
        F.when(rule("rule_name") == "no_match", F.lit(None))
        .when(is_fallback, F.lit(None))
        .when(defers, F.concat(F.lit(RESTRICTED_PREFIX), F.coalesce(F.col("ampel"), F.lit(""))))
        .otherwise(rule("rule_name"))
    )
    rule_pred = F.when(defers, pick(labels, r_idx + 1)).otherwise(rule("rule_label"))
    rule_conf = F.when(defers, r_val).otherwise(rule("rule_confidence"))
    scored = lines.withColumn("_allowed", allowed_col).withColumns({
        prefix + "ml_prediction": pick(labels, ml_idx + 1),
        prefix + "ml_confidence": pick(probs, ml_idx + 1),
        prefix + "rule_source": rule_source,
        prefix + "rule_prediction": F.when(rule_source.isNotNull(), rule_pred),
        prefix + "rule_confidence": F.when(rule_source.isNotNull(), rule_conf),
    }).drop("_allowed")
    by_rule = rule("rule_source").isNotNull()
    return scored.withColumns({
        prefix + "final_prediction": F.when(by_rule, rule("rule_prediction")).otherwise(rule("ml_prediction")),
        prefix + "final_confidence": F.when(by_rule, rule("rule_confidence")).otherwise(rule("ml_confidence")),
    })


def score_lines(ruled: DataFrame, class_scores: DataFrame, rules: RuleSet,
                catalog_labels: list[str]) -> DataFrame:
    """Scored lines from rule results and the latest class probabilities.

    ``ruled`` carries row_id, raw ampel and the cascade columns; ``class_scores``
    has one row per row_id with ``class_probabilities``.
    """
    joined = ruled.join(class_scores.select("row_id", "class_probabilities"), "row_id", "left")
    scored = decided(joined, rules, catalog_labels).withColumn("review_score", F.lit(1.0) - clip01("final_confidence"))
    return scored.select(*SCORED_COLUMNS, "class_probabilities")


def scored_columns(df: DataFrame) -> DataFrame:
    return df.select(*SCORED_COLUMNS)


def top_k_labels(probs: Column, labels: Column, k: int, exclude: Column | None = None) -> Column:
    """Array of struct(label, probability, idx) of the k most probable classes
    (ties to the lower class index), optionally leaving out one label."""
    items = F.transform(probs, lambda p, i: F.struct((-p).alias("neg"), i.alias("idx"), p.alias("p")))
    if exclude is not None:
        items = F.filter(items, lambda s: F.coalesce(F.element_at(labels, s["idx"] + 1) != exclude, F.lit(True)))
    ranked = F.slice(F.array_sort(items), 1, k)
    return F.transform(ranked, lambda s: F.struct(
        F.element_at(labels, s["idx"] + 1).alias("label"), s["p"].alias("probability"), s["idx"].alias("idx")))
