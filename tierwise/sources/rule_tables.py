"""Load the three configuration tables into a ``RuleBook``."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tierwise.errors import RuleError
from tierwise.operators.bounded import collect_bounded
from tierwise.rules import MetricRule, RuleBook, Tier


def read_rules(
    metric_rules: DataFrame, score_weights: DataFrame, tier_rules: DataFrame
) -> RuleBook:
    """Build the rule book, raising ``RuleError`` if a row references an unknown metric or score."""
    return RuleBook(
        _read_metric_rules(metric_rules),
        _read_weights(score_weights),
        _tiers(tier_rules),
    )


def _read_metric_rules(df: DataFrame) -> frozenset[MetricRule]:
    return frozenset(
        MetricRule(
            metric=row.metric,
            fixed_edges=tuple(row.fixed_edges),
            cut_pcts=tuple(row.cut_pcts),
            divisor=row.divisor,
            points_rule=row.points_rule,
            bin_shift=row.bin_shift,
            realm_code=row.realm_code,
        )
        for row in collect_bounded(df, "metric rules")
    )


def _read_weights(df: DataFrame) -> dict[str, dict[str, float]]:
    rows = sorted(collect_bounded(df, "score weights"), key=lambda row: row.term_no)
    if len({row.term for row in rows}) < len(rows):
        raise RuleError("a term has two weights")
    weights: dict[str, dict[str, float]] = {}
    for row in rows:
        weights.setdefault(row.score_name, {})[row.term] = row.weight
    return weights


def _tiers(df: DataFrame) -> tuple[Tier, ...]:
    rows = sorted(collect_bounded(df, "tier rules"), key=lambda row: row.cs_class)
    if [row.cs_class for row in rows] != list(range(1, len(rows) + 1)):
        raise RuleError("tiers must be numbered from 1 without gaps")
    return tuple(Tier(row.priority_class, row.cut_pct) for row in rows)
