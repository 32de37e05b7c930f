"""Ranking configuration that maps metrics to points, points to scores, and scores to tiers."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import cached_property

from tierwise.columns import METRICS, OVERALL_SCORE, SCORES
from tierwise.errors import RuleError

ANY_REALM = "*"
NO_STATUS = "No Status"

LINEAR = "linear"
RECENCY = "recency"
OFF = "off"


@dataclass(frozen=True)
class MetricRule:
    """Binning and scoring rule for one metric, either realm-specific or the default.

    The metric's bin edges are ``fixed_edges`` plus the ``cut_pcts`` percentiles of its positive
    values. ``linear`` gives ``(bin - bin_shift) / divisor`` points; ``recency`` gives 0 for "never"
    and ``2 / bin`` for higher bins; ``off`` gives 0 points, for realms with no source data.
    """

    metric: str
    fixed_edges: tuple[float, ...] = ()
    cut_pcts: tuple[int, ...] = ()
    divisor: int = 1
    points_rule: str = LINEAR
    bin_shift: int = 0
    realm_code: str = ANY_REALM

    def __post_init__(self) -> None:
        name = f"rule for {self.metric!r} in realm {self.realm_code!r}"
        _require(self.metric in METRICS, f"{name} names an unknown metric")
        _require(
            self.points_rule in (LINEAR, RECENCY, OFF),
            f"{name} has an unknown points rule",
        )
        _require(
            self.points_rule != LINEAR or self.divisor != 0, f"{name} divides by zero"
        )
        _require(
            all(0 < pct <= 100 for pct in self.cut_pcts),
            f"{name} cuts outside 1 to 100",
        )
        _require(
            len(set(self.cut_pcts)) == len(self.cut_pcts),
            f"{name} repeats a percentile",
        )


@dataclass(frozen=True)
class Tier:
    """A support tier for scores at or above a given percentile of their slice."""

    label: str
    cut_pct: int


@dataclass(frozen=True)
class RuleBook:
    """A complete, validated set of ranking rules.

    ``weights`` maps each score to its terms and their weights. Terms are summed in the order given,
    which determines floating-point rounding and therefore which accounts tie at a tier cut.
    ``tiers`` are ordered from lowest to highest, with cuts computed on ``ranked_score``.
    """

    metric_rules: frozenset[MetricRule]
    weights: Mapping[str, Mapping[str, float]]
    tiers: tuple[Tier, ...]
    ranked_score: str = OVERALL_SCORE

    def __post_init__(self) -> None:
        keys = {(rule.metric, rule.realm_code) for rule in self.metric_rules}
        _require(
            len(keys) == len(self.metric_rules), "a metric has two rules for one realm"
        )
        for metric in self.metrics:
            _require((metric, ANY_REALM) in keys, f"{metric!r} has no default rule")
        for score, terms in self.weights.items():
            _require(score in SCORES, f"weights name the unknown score {score!r}")
            _require(bool(terms), f"{score!r} has no terms")
            valid_terms = self.group_scores if score == OVERALL_SCORE else self.metrics
            for term, weight in terms.items():
                _require(
                    term in valid_terms, f"{score!r} names the unknown term {term!r}"
                )
                _require(
                    math.isfinite(weight),
                    f"the weight of {term!r} is not a finite number",
                )
        _require(
            self.ranked_score in self.weights, f"{self.ranked_score!r} has no weights"
        )
        pcts = list(self.tier_pcts)
        _require(bool(pcts) and pcts == sorted(set(pcts)), "tier percentiles must rise")
        _require(
            pcts[0] > 0 and pcts[-1] <= 100, "tier percentiles must lie in 1 to 100"
        )
        _require(len(set(self.labels)) == len(self.labels), "two tiers share a label")

    @cached_property
    def metrics(self) -> tuple[str, ...]:
        """The metrics that have a rule, in profile column order."""
        configured_metrics = {rule.metric for rule in self.metric_rules}
        return tuple(metric for metric in METRICS if metric in configured_metrics)

    @cached_property
    def cut_metrics(self) -> tuple[str, ...]:
        """The metrics with percentile cuts in at least one realm."""
        return tuple(metric for metric in self.metrics if self.cut_pcts(metric))

    @cached_property
    def group_scores(self) -> tuple[str, ...]:
        """The scores whose terms are metrics."""
        return tuple(
            score
            for score in SCORES
            if score in self.weights and score != OVERALL_SCORE
        )

    @cached_property
    def group_of(self) -> dict[str, str]:
        """Mapping from each weighted metric to its group score."""
        return {
            metric: score
            for score in self.group_scores
            for metric in self.weights[score]
        }

    @property
    def weighted_metrics(self) -> tuple[str, ...]:
        """The metrics that contribute to a score."""
        return tuple(self.group_of)

    @property
    def tier_pcts(self) -> tuple[int, ...]:
        """The tier percentiles in ascending order."""
        return tuple(tier.cut_pct for tier in self.tiers)

    @property
    def labels(self) -> tuple[str, ...]:
        """Class labels indexed by class number, starting with ``NO_STATUS`` (below every tier)."""
        return (NO_STATUS, *(tier.label for tier in self.tiers))

    def class_number(self, label: str) -> int:
        """Return the class number for a label."""
        _require(label in self.labels, f"there is no tier {label!r}")
        return self.labels.index(label)

    def rules_for(self, metric: str) -> dict[str, MetricRule]:
        """Return the metric's default rule and overrides, keyed by realm."""
        by_realm = {
            rule.realm_code: rule for rule in self.metric_rules if rule.metric == metric
        }
        return dict(sorted(by_realm.items()))

    def rule(self, metric: str, realm: str = ANY_REALM) -> MetricRule:
        """Return the metric's rule for a realm, falling back to the default."""
        by_realm = self.rules_for(metric)
        return by_realm.get(realm, by_realm[ANY_REALM])

    def is_ever_off(self, metric: str) -> bool:
        """Return whether the metric is disabled in any realm for lack of source data."""
        return any(rule.points_rule == OFF for rule in self.rules_for(metric).values())

    def cut_pcts(self, metric: str) -> list[int]:
        """Return the metric's sorted, distinct cut percentiles across all realms."""
        return sorted(
            {pct for rule in self.rules_for(metric).values() for pct in rule.cut_pcts}
        )

    def most_edges(self, metric: str) -> int:
        """Return the maximum number of bin edges the metric can have in any realm."""
        return max(
            len(r.fixed_edges) + len(r.cut_pcts)
            for r in self.rules_for(metric).values()
        )

    def overall_weight(self, metric: str) -> float:
        """Return the metric's effective weight in the overall score."""
        group = self.group_of[metric]
        return self.weights[group][metric] * self.weights[OVERALL_SCORE].get(group, 0.0)

    def for_group(self, score: str) -> RuleBook:
        """Return a rule book that ranks on one group score, using only its default rules."""
        terms = self.weights[score]
        defaults = frozenset(self.rule(metric) for metric in terms)
        return RuleBook(defaults, {score: terms}, self.tiers, ranked_score=score)

    def with_points_rule(self, metric: str, points_rule: str) -> RuleBook:
        """Return a copy with the metric's points rule replaced, except where it is ``off``."""
        updated_rules = frozenset(
            (
                replace(rule, points_rule=points_rule)
                if rule.metric == metric and rule.points_rule != OFF
                else rule
            )
            for rule in self.metric_rules
        )
        return replace(self, metric_rules=updated_rules)


def _require(condition: bool, message: str) -> None:
    if not condition:
        raise RuleError(message)
