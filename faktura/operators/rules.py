"""Business-rule cascade compiled from YAML into native column expressions.

Rules are read once per job on the driver and turned into one ``CASE WHEN``
per line: the first rule (by priority, stable) whose condition holds decides.
The history rule needs per-(buk, debitor) counts; those come from a
pre-aggregated state table joined to the lines, so the cascade itself is a
single projection inside whole-stage codegen, with no Python per row.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass, field
from functools import reduce
from pathlib import Path
from typing import Any

import yaml
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faktura.functions.formatting import plain_number_text
from faktura.functions.parsing import FLOAT_TEXT, coerce_rule_amount, parse_amount, strip, to_double

DEFAULT_RULES_PATH = Path(__file__).resolve().parent.parent / "conf" / "business_rules.yaml"
ML_PREDICTION = "ML_PREDICTION"
NO_MATCH = "no_match"
OPERATORS = {
    "equals", "not_equals", "less_than", "less_than_or_equal", "greater_than",
    "greater_than_or_equal", "in", "not_in",
}
CONDITION_TYPES = {"simple", "and", "or", "feature_lookup", "always"}


@dataclass(frozen=True)
class Condition:
    field: str
    operator: str
    value: Any


@dataclass(frozen=True)
class Rule:
    name: str
    priority: int
    kind: str
    conditions: tuple[Condition, ...]
    label: str | None
    confidence: float | None
    allowed: tuple[str, ...] = ()
    lookup_keys: tuple[str, ...] = ()
    lookup_action: str | None = None
    min_occurrences: int = 1
    description: str = ""

    @property
    def defers_to_model(self) -> bool:
        return self.label is None


@dataclass
class RuleSet:
    rules: list[Rule] = field(default_factory=list)

    def by_name(self, name: str) -> Rule:
        return next(r for r in self.rules if r.name == name)

    @property
    def lookup_rules(self) -> list[Rule]:
        return [r for r in self.rules if r.kind == "feature_lookup"]

    @property
    def lookup_keys(self) -> list[str]:
        """Every column that some history rule looks up, in order of mention."""
        return list(dict.fromkeys(key for rule in self.lookup_rules for key in rule.lookup_keys))

    @property
    def fields(self) -> list[str]:
        """Sheet columns that the rules read, besides the amount."""
        named = [c.field for rule in self.rules for c in rule.conditions if c.field != "betrag_parsed"]
        return list(dict.fromkeys([*named, *self.lookup_keys]))


def _parse_condition(raw: dict) -> Condition | None:
    if "field" not in raw:
        return None
    op = raw.get("operator", "equals")
    if op not in OPERATORS:
        raise ValueError(f"unknown operator: {op}")
    return Condition(raw["field"], op, raw.get("value"))


def _texts(value: str | list[str] | None) -> tuple[str, ...]:
    """A setting that may be one text or a list of them."""
    return (value,) if isinstance(value, str) else tuple(value or ())


def compile_rules(config: dict | list) -> RuleSet:
    """Rule config (mapping or list) to a priority-ordered rule set.

    Defaults: priority 100, type ``always``, operator ``equals``. Conditions
    without a field are skipped; an unknown operator is an error.
    """
    if isinstance(config, dict):
        config = config.get("business_rules", config).get("rules", [])
    rules = []
    for raw in config or []:
        cond = raw.get("condition") or {}
        kind = cond.get("type", "always")
        subs = tuple(c for c in (_parse_condition(x) for x in cond.get("rules", []) or []) if c)
        action = raw.get("action") or {}
        value = action.get("value")
        conf = raw.get("confidence")
        rules.append(Rule(
            name=raw.get("name", f"rule_{len(rules)}"),
            priority=int(raw.get("priority", 100)),
            kind=kind,
            conditions=subs,
            label=None if value in (None, ML_PREDICTION) else str(value),
            confidence=None if conf is None else float(conf),
            allowed=_texts(raw.get("ml_allowed_classes")),
            lookup_keys=_texts(cond.get("lookup_key")),
            lookup_action=cond.get("historical_action"),
            min_occurrences=int(cond.get("min_occurrences", 1)),
            description=raw.get("description", ""),
        ))
    rules.sort(key=lambda r: r.priority)  # stable: file order within a priority
    return RuleSet(rules)


def load_rules(path: str | Path = DEFAULT_RULES_PATH) -> RuleSet:
    with open(path, encoding="utf-8") as fh:
        return compile_rules(yaml.safe_load(fh))


# ----------------------------------------------------------------------------
# Conditions as columns.

def rule_amount(parsed: Column, raw: Column) -> Column:
    """Amount seen by the rules: the parsed amount, else the raw text with every
    dot removed and comma as decimal point."""
    return F.coalesce(parsed, coerce_rule_amount(raw))


def _as_number(c: Column, is_numeric: bool) -> Column:
    return c.cast("double") if is_numeric else to_double(strip(c), FLOAT_TEXT)


def condition_column(cond: Condition, value_of) -> Column:
    """Boolean column of one condition; a null operand makes it false."""
    c, is_numeric = value_of(cond.field)
    v = cond.value
    op = cond.operator
    if op in ("in", "not_in"):
        items = v if isinstance(v, (list, tuple)) else ([] if v is None else [v])
        member = c.isin(list(items)) if items else F.lit(False)
        out = member if op == "in" else ~member
        return F.coalesce(c.isNotNull() & out, F.lit(False))
    if op in ("equals", "not_equals"):
        if v is None:
            eq = F.lit(False)
        elif isinstance(v, (int, float)) and not isinstance(v, bool):
            num_eq = _as_number(c, is_numeric) == F.lit(float(v))
            text = c if is_numeric else F.lower(strip(c))
            txt_eq = text.cast("string") == F.lit(str(v).strip().lower())
            eq = F.coalesce(num_eq, F.lit(False)) | F.coalesce(txt_eq, F.lit(False))
        else:
            num = to_double(F.lit(str(v)).cast("string"), FLOAT_TEXT)
            num_eq = _as_number(c, is_numeric) == num
            text = c.cast("string") if is_numeric else F.lower(strip(c))
            eq = F.coalesce(num_eq, F.lit(False)) | F.coalesce(text == F.lit(str(v).strip().lower()), F.lit(False))
        out = eq if op == "equals" else ~eq
        return F.coalesce(c.isNotNull() & out, F.lit(False))
    x = _as_number(c, is_numeric)
    t = F.lit(float(v))
    cmp = {"less_than": x < t, "less_than_or_equal": x <= t,
           "greater_than": x > t, "greater_than_or_equal": x >= t}[op]
    return F.coalesce(cmp, F.lit(False))


def rule_condition(rule: Rule, value_of, lookup_flag) -> Column:
    if rule.kind == "always":
        return F.lit(True)
    if rule.kind == "feature_lookup":
        return lookup_flag(rule)
    conds = [condition_column(c, value_of) for c in rule.conditions]
    if rule.kind == "simple":
        return conds[0] if conds else F.lit(False)
    if rule.kind == "and":
        return reduce(lambda a, b: a & b, conds) if conds else F.lit(True)
    if rule.kind == "or":
        return reduce(lambda a, b: a | b, conds) if conds else F.lit(False)
    return F.lit(False)


def _count_column(rule: Rule) -> str:
    """Rules that look up the same columns and action share one count."""
    return f"_lookup_{zlib.crc32(repr((rule.lookup_keys, rule.lookup_action)).encode()):08x}"


def _lookup_holds(rule: Rule) -> Column:
    return F.coalesce(F.col(_count_column(rule)) >= rule.min_occurrences, F.lit(False))


def attach_lookup_counts(lines: DataFrame, rules: list[Rule], history_counts: DataFrame, label_col: str = "label") -> DataFrame:
    """Add how often history has the line's raw key parts with the looked-up action,
    one column per combination of key columns and action.

    ``history_counts`` is pre-aggregated: (keys..., label, lines) with at least the
    columns that ``rules`` look up. Rules with the same key columns share one join,
    whatever their actions. Only keys that can satisfy a rule are kept before it, and a
    null key part never matches (plain equality, not null-safe).
    """
    by_keys: dict[tuple[str, ...], list[Rule]] = {}
    for rule in rules:
        by_keys.setdefault(rule.lookup_keys, []).append(rule)
    out = lines
    for keys, sharing in by_keys.items():
        actions = {_count_column(rule): rule.lookup_action for rule in sharing}
        hits = (
            history_counts.where(F.col(label_col).isin(list(actions.values())))
            .groupBy(*[F.col(k).cast("string").alias("_h_" + k) for k in keys])
            .agg(*[F.sum(F.when(F.col(label_col) == action, F.col("lines"))).alias(name) for name, action in actions.items()])
            .where(reduce(lambda a, b: a | b, [_lookup_holds(rule) for rule in sharing]))
        )
        cond = reduce(lambda a, b: a & b, [F.col(k).cast("string") == F.col("_h_" + k) for k in keys])
        out = out.join(hits, on=cond, how="left").drop(*["_h_" + k for k in keys])
    return out


def default_value_of(df_columns: list[str]):
    """Field resolver: ``betrag_parsed`` is the rule amount, other fields raw columns."""
    def value_of(name: str):
        if name == "betrag_parsed":
            if "betrag_parsed" in df_columns:
                parsed = F.col("betrag_parsed")
            elif "betrag" in df_columns:
                parsed = parse_amount("betrag")
            else:
                parsed = F.lit(None).cast("double")
            raw = F.col("betrag") if "betrag" in df_columns else F.lit(None).cast("string")
            return rule_amount(parsed, raw), True
        if name in df_columns:
            return F.col(name), False
        return F.lit(None).cast("string"), False
    return value_of


def cascade_column(rules: RuleSet, value_of) -> Column:
    """Struct(rule_name, rule_label, rule_confidence, allowed) of the first rule that holds."""
    def outcome(r: Rule | None) -> Column:
        return F.struct(
            F.lit(r.name if r else NO_MATCH).alias("rule_name"),
            F.lit(r.label if r else None).cast("string").alias("rule_label"),
            F.lit(r.confidence if r else None).cast("double").alias("rule_confidence"),
            F.array(*[F.lit(a) for a in (r.allowed if r else ())]).cast("array<string>").alias("allowed"),
        )
    expr = None
    for r in rules.rules:
        cond = rule_condition(r, value_of, _lookup_holds)
        expr = F.when(cond, outcome(r)) if expr is None else expr.when(cond, outcome(r))
    return outcome(None) if expr is None else expr.otherwise(outcome(None))


def apply_rule_sets(lines: DataFrame, rule_sets: dict[str, RuleSet], history_counts: DataFrame) -> DataFrame:
    """Lines with the outcome of several rule sets, found in one pass.

    Each set adds rule_name, rule_label, rule_confidence and allowed classes, with
    its name in ``rule_sets`` as prefix. Equal look-ups are joined once for all.
    """
    counted = attach_lookup_counts(lines, [r for rules in rule_sets.values() for r in rules.lookup_rules], history_counts)
    value_of = default_value_of(lines.columns)
    out = counted.withColumns({f"_rule_{i}": cascade_column(rules, value_of) for i, rules in enumerate(rule_sets.values())})
    outcomes = [F.col(f"_rule_{i}.{part}").alias(prefix + part) for i, prefix in enumerate(rule_sets)
                for part in ("rule_name", "rule_label", "rule_confidence", "allowed")]
    return out.select(*lines.columns, *outcomes)


def apply_rules(lines: DataFrame, rules: RuleSet, history_counts: DataFrame) -> DataFrame:
    """Lines with rule_name, rule_label, rule_confidence and allowed classes."""
    return apply_rule_sets(lines, {"": rules}, history_counts)


def condition_trace(lines: DataFrame, rules: RuleSet) -> DataFrame:
    """One row per condition of the rule that decided each line (rules with
    listed conditions only): field, operator, target, the line's value, matched."""
    value_of = default_value_of(lines.columns)
    branches = []
    for r in rules.rules:
        if r.kind not in ("simple", "and", "or") or not r.conditions:
            continue
        conds = r.conditions[:1] if r.kind == "simple" else r.conditions
        items = []
        for i, c in enumerate(conds, start=1):
            val, numeric = value_of(c.field)
            text = plain_number_text(val) if numeric else val.cast("string")
            items.append(F.struct(
                F.lit(i).alias("cond_no"), F.lit(c.field).alias("field"), F.lit(c.operator).alias("operator"),
                F.lit(str(c.value)).alias("target"), text.alias("value"),
                condition_column(c, value_of).alias("matched"),
            ))
        branches.append((r.name, F.array(*items)))
    if not branches:
        return lines.sparkSession.createDataFrame(
            [], "row_id bigint, rule_name string, cond_no int, field string, operator string, "
                "target string, value string, matched boolean")
    expr = None
    for name, arr in branches:
        cond = F.col("rule_name") == name
        expr = F.when(cond, arr) if expr is None else expr.when(cond, arr)
    traced = lines.where(F.col("rule_name").isin([n for n, _ in branches]))
    return traced.select("row_id", "rule_name", F.explode(expr).alias("c")).select("row_id", "rule_name", "c.*")
