"""Rank online game players into support tiers per realm and day with Spark."""

from tierwise.plans.ranking import (
    APPROXIMATE,
    EXACT,
    Accuracy,
    Ranking,
    rank_profiles,
    standings,
)
from tierwise.rules import MetricRule, RuleBook, Tier
from tierwise.standard_rules import STANDARD_RULES

__all__ = [
    "APPROXIMATE",
    "EXACT",
    "STANDARD_RULES",
    "Accuracy",
    "MetricRule",
    "Ranking",
    "RuleBook",
    "Tier",
    "rank_profiles",
    "standings",
]
