"""What-if analysis of tier changes under alternative weights or rules."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, get, posexplode

from tierwise.columns import OVERALL_SCORE, SLICE_KEY, points_column
from tierwise.functions.formulas import double_literal, weighted_sum
from tierwise.functions.literals import typed_literal, name_at
from tierwise.operators.ladders import assign_bin_points
from tierwise.operators.percentiles import estimate_sort_size
from tierwise.operators.scorecard import Scorecard
from tierwise.operators.snapshot import filter_latest_day, prepare_snapshot
from tierwise.operators.tiers import TierCuts
from tierwise.plans.ranking import score_profiles
from tierwise.rules import RECENCY, RuleBook
from tierwise.sources.scratch import stage


def weight_sensitivity(
    profiles: DataFrame, rules: RuleBook, factors: Sequence[int]
) -> DataFrame:
    """Count the latest day's tier changes per realm when a single weight is scaled by each factor.

    Accounts with identical points are pre-aggregated into one row. Each trial recomputes only the
    affected group score, and the exploded trial rows are aggregated map-side.
    """
    points_cols = [points_column(metric) for metric in rules.weighted_metrics]
    scored = score_profiles(filter_latest_day(profiles), rules)
    grouped = stage(
        scored.groupBy(
            "realm_code", OVERALL_SCORE, *rules.group_scores, *points_cols
        ).count()
    )
    realm_sizes = grouped.groupBy("realm_code").agg(count("*").alias("size"))
    max_realm_rows, total_rows = (
        size or 0 for size in realm_sizes.agg(F.max("size"), F.sum("size")).first()
    )
    size = estimate_sort_size(max_realm_rows, total_rows)
    baseline = TierCuts.fit(
        grouped, rules, ["realm_code"], weight="count", size=size
    ).classify(grouped)

    trials = [
        (term, f) for terms in rules.weights.values() for term in terms for f in factors
    ]
    scores_sql = ", ".join(
        _trial_score_sql(rules, term, factor) for term, factor in trials
    )
    trial_scores = baseline.selectExpr(
        "realm_code",
        "count",
        "cs_class AS current_class",
        f"array({scores_sql}) AS scores",
    )
    trial_scores = stage(trial_scores).select(
        "*", posexplode("scores").alias("trial", OVERALL_SCORE)
    )
    size = estimate_sort_size(max_realm_rows, total_rows * len(trials))
    group_cols = ["realm_code", "trial"]
    outcomes = {"moved_up": ">", "moved_down": "<", "unchanged": "="}
    count_exprs = [
        expr(f"sum(IF(cs_class {operator} current_class, count, 0)) AS {name}")
        for name, operator in outcomes.items()
    ]
    tiers = TierCuts.fit(trial_scores, rules, group_cols, weight="count", size=size)
    tier_changes = tiers.classify(trial_scores).groupBy(*group_cols).agg(*count_exprs)
    return tier_changes.select(
        "realm_code",
        name_at([term for term, _ in trials], "trial").alias("term"),
        get(
            typed_literal([factor for _, factor in trials], "array<int>"), "trial"
        ).alias("factor"),
        *outcomes,
    )


def _trial_score_sql(rules: RuleBook, scaled_term: str, factor: int) -> str:
    """Build SQL for the overall score with one term's weight multiplied by ``factor``."""

    def build_term_sql(term: str) -> str:
        if term not in rules.weights:
            return points_column(term)
        return (
            f"({build_score_sql(term)})" if scaled_term in rules.weights[term] else term
        )

    def build_score_sql(score: str) -> str:
        return weighted_sum(
            (
                build_term_sql(term),
                double_literal(weight * factor if term == scaled_term else weight),
            )
            for term, weight in rules.weights[score].items()
        )

    return build_score_sql(OVERALL_SCORE)


def rule_change_impact(profiles: DataFrame, rules: RuleBook) -> DataFrame:
    """Count the class transitions per realm that each of two proposed rule fixes would cause.

    ``fitted_divisors`` derives divisors from the effective bin edges. ``login_recency`` stops
    rewarding long periods of inactivity. Both keep the bin edges and change only the points.
    """
    snapshot = prepare_snapshot(profiles, rules)
    current_scorecard = Scorecard.fit(snapshot, rules)
    recency_rules = rules.with_points_rule("days_since_last_login", RECENCY)
    scenarios = {
        "fitted_divisors": assign_bin_points(
            current_scorecard.ladders, rules, fitted_divisors=True
        ),
        "login_recency": assign_bin_points(current_scorecard.ladders, recency_rules),
    }
    scorecards = {
        name: Scorecard(bin_points, rules) for name, bin_points in scenarios.items()
    }

    df = snapshot.rows.select(*SLICE_KEY, *rules.metrics)
    for name, scorecard in {"current": current_scorecard, **scorecards}.items():
        df = scorecard.score(df).selectExpr(*df.columns, f"{OVERALL_SCORE} AS {name}")
    scores = stage(df.select(*SLICE_KEY, "current", *scenarios))

    baseline = TierCuts.fit(scores, rules, score="current").classify(
        scores, "current", "old_class"
    )
    scenario_scores = baseline.unpivot(
        [*SLICE_KEY, "old_class"], list(scenarios), "scenario", OVERALL_SCORE
    )
    return (
        TierCuts.fit(scenario_scores, rules, [*SLICE_KEY, "scenario"])
        .classify(scenario_scores, label="new_class")
        .groupBy("scenario", "realm_code", "old_class", "new_class")
        .agg(count("*").alias("row_count"))
    )
