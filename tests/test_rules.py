"""Test the scoring rules and their validation."""

from dataclasses import replace

import pytest
from pyspark.sql.functions import upper

from tierwise import STANDARD_RULES, Accuracy, MetricRule, Tier
from tierwise.errors import RuleError
from tierwise.sources.rule_tables import read_rules
from tierwise.sources.warehouse import Warehouse


def test_standard_rules_match_rule_tables(spark, samples):
    stored_rules = Warehouse(spark, str(samples / "sf0.001")).rules

    assert stored_rules.metric_rules == STANDARD_RULES.metric_rules
    assert stored_rules.tiers == STANDARD_RULES.tiers
    for score, terms in STANDARD_RULES.weights.items():
        assert list(stored_rules.weights[score].items()) == list(terms.items())


def test_realm_without_override_uses_default_rule():
    assert STANDARD_RULES.rule("post_total_cnt", "SEA").divisor == 5
    assert STANDARD_RULES.rule("post_total_cnt", "sea").divisor == 6


@pytest.mark.parametrize(
    "settings",
    [
        {"metric": "shoe_size"},
        {"metric": "tickets_7d", "points_rule": "cubic"},
        {"metric": "tickets_7d", "divisor": 0},
        {"metric": "tickets_7d", "cut_pcts": (0,)},
        {"metric": "tickets_7d", "cut_pcts": (50, 50)},
    ],
)
def test_rejects_invalid_metric_rules(settings):
    with pytest.raises(RuleError):
        MetricRule(**settings)


@pytest.mark.parametrize(
    "change",
    [
        {"weights": {**STANDARD_RULES.weights, "score_luck": {"tickets_7d": 1.0}}},
        {"weights": {**STANDARD_RULES.weights, "score_cs": {"shoe_size": 1.0}}},
        {
            "weights": {
                **STANDARD_RULES.weights,
                "score_cs": {"tickets_7d": float("nan")},
            }
        },
        {
            "metric_rules": STANDARD_RULES.metric_rules
            | {MetricRule("tickets_7d", divisor=9)}
        },
        {
            "metric_rules": STANDARD_RULES.metric_rules
            - {STANDARD_RULES.rule("post_total_cnt")}
        },
        {"tiers": (Tier("Gold", 75), Tier("Silver", 50))},
        {"tiers": (Tier("Gold", 50), Tier("Gold", 75))},
        {"tiers": ()},
    ],
)
def test_rejects_invalid_rule_sets(change):
    with pytest.raises(RuleError):
        replace(STANDARD_RULES, **change)


def test_rejects_rule_tables_with_unknown_metric(spark, samples):
    warehouse = Warehouse(spark, str(samples / "sf0.001"))
    weights = warehouse.table("score_weights").withColumn("term", upper("term"))

    with pytest.raises(RuleError, match="unknown term"):
        read_rules(
            warehouse.table("metric_rules"), weights, warehouse.table("tier_rules")
        )


def test_rejects_out_of_range_relative_error():
    with pytest.raises(RuleError):
        Accuracy(metric_error=1.5)
