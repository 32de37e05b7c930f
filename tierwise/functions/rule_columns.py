"""Column expressions that resolve the ranking rules for each row's realm."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import asdict

from pyspark.sql import Column
from pyspark.sql.functions import array_position, coalesce, col, expr, lit

from tierwise.functions.literals import typed_literal, name_at
from tierwise.rules import ANY_REALM, OFF, RuleBook

_RULE_SCHEMA = (
    "struct<fixed_edges: array<double>, cut_pcts: array<int>, points_rule: string, "
    "bin_shift: int, divisor: int>"
)


def effective_rule(rules: RuleBook, metric: Column | None = None) -> Column:
    """Return the rule for the row's ``realm_code`` and ``metric`` as a struct."""
    rule_lookup = {
        name: {realm: asdict(rule) for realm, rule in rules.rules_for(name).items()}
        for name in rules.metrics
    }
    by_metric = typed_literal(rule_lookup, f"map<string, map<string, {_RULE_SCHEMA}>>")
    by_realm = by_metric[col("metric") if metric is None else metric]
    return coalesce(by_realm[col("realm_code")], by_realm[ANY_REALM])


def is_metric_enabled(rules: RuleBook, metric: str) -> Column:
    """Check whether the metric is enabled in the row's realm."""
    enabled_by_realm = {
        realm: rule.points_rule != OFF
        for realm, rule in rules.rules_for(metric).items()
    }
    override_realms = [
        realm
        for realm, enabled in enabled_by_realm.items()
        if enabled != enabled_by_realm[ANY_REALM]
    ]
    if not override_realms:
        return lit(enabled_by_realm[ANY_REALM])
    has_override = col("realm_code").isin(override_realms)
    return ~has_override if enabled_by_realm[ANY_REALM] else has_override


def enabled_metrics_mask(rules: RuleBook, metrics: Sequence[str]) -> Column:
    """Return a bitmask with one bit per given metric, set if it is enabled in the row's realm."""
    realms = sorted({rule.realm_code for rule in rules.metric_rules})
    masks = {
        realm: sum(
            1 << i
            for i, m in enumerate(metrics)
            if rules.rule(m, realm).points_rule != OFF
        )
        for realm in realms
    }
    by_realm = typed_literal(masks, "map<string, int>")
    return coalesce(by_realm[col("realm_code")], lit(masks[ANY_REALM]))


def any_enabled_metric(
    rules: RuleBook,
    predicate: Callable[[str], str],
    metrics: Sequence[str] | None = None,
) -> Column:
    """Check whether the SQL ``predicate(metric)`` holds for any metric enabled in the row's realm."""
    metrics = rules.metrics if metrics is None else metrics
    match_mask = " | ".join(
        f"IF({predicate(metric)}, {1 << i}, 0)" for i, metric in enumerate(metrics)
    )
    return expr(match_mask).bitwiseAND(enabled_metrics_mask(rules, metrics)) != 0


def has_disabled_metric(rules: RuleBook) -> Column:
    """Check whether any metric is disabled in the row's realm."""
    return enabled_metrics_mask(rules, rules.metrics) != (1 << len(rules.metrics)) - 1


def class_label(rules: RuleBook, number: Column | str) -> Column:
    """Map a class number to its label. Null maps to the lowest class."""
    return name_at(rules.labels, coalesce(number, lit(0)).cast("int"))


def class_number(rules: RuleBook, label_column: str) -> Column:
    """Map a class label to its ordinal class number."""
    labels = typed_literal(rules.labels, "array<string>")
    return (array_position(labels, col(label_column)) - 1).cast("int")
