"""Ranking variants: cross-realm ranking and reweighting for missing metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tierwise.columns import ACCOUNT_DAY_KEY, OVERALL_SCORE, bin_column, points_column
from tierwise.functions.formulas import double_literal, weighted_sum
from tierwise.operators.ladders import build_ladders, fit_pooled_cuts
from tierwise.operators.scorecard import Scorecard
from tierwise.operators.snapshot import prepare_snapshot
from tierwise.operators.tiers import TierCuts
from tierwise.plans.ranking import score_profiles, with_tiers
from tierwise.rules import RuleBook
from tierwise.sources.scratch import stage

_RECORD_KEY = ("record_id", *ACCOUNT_DAY_KEY)


def rank_across_realms(profiles: DataFrame, rules: RuleBook) -> DataFrame:
    """Rank each day's rows across all realms, returning both the global and per-realm class.

    Each row still uses its own realm's rules; only the percentiles are pooled across realms.
    """
    snapshot = prepare_snapshot(profiles, rules)
    pooled_ladders = build_ladders(
        snapshot.slices, fit_pooled_cuts(snapshot, rules), rules
    )
    realm_scores = (
        Scorecard.fit(snapshot, rules)
        .score(snapshot.rows)
        .selectExpr(*_RECORD_KEY, *rules.metrics, f"{OVERALL_SCORE} AS realm_score")
    )
    scores = stage(
        Scorecard(pooled_ladders, rules)
        .score(realm_scores)
        .selectExpr(*_RECORD_KEY, "realm_score", f"{OVERALL_SCORE} AS global_score")
    )
    realm_tiers = TierCuts.fit(scores, rules, score="realm_score")
    global_tiers = TierCuts.fit(scores, rules, ["day_id"], score="global_score")
    classified = realm_tiers.classify(scores, "realm_score", "realm_class")
    classified = global_tiers.classify(classified, "global_score", "global_class")
    return classified.select(
        *_RECORD_KEY, "global_score", "global_class", "realm_class"
    )


def rank_reweighted(profiles: DataFrame, rules: RuleBook) -> DataFrame:
    """Rank profiles without penalising missing metrics.

    The weight of a null or disabled metric is redistributed over the rest of its group. A group
    with no remaining metrics has a null score. ``missing_terms`` counts the excluded metrics.
    """
    # A disabled metric has points but no bin; an invalid recency has a bin but no points.
    points_exprs = [
        f"nvl2({bin_column(m)}, {points_column(m)}, NULL) {m}"
        for m in rules.weighted_metrics
    ]
    missing_count_sql = " + ".join(
        f"int({metric} IS NULL)" for metric in rules.weighted_metrics
    )
    group_exprs = [
        f"{_reweighted_score_sql(rules, score)} AS {score}"
        for score in rules.group_scores
    ]
    overall_sql = weighted_sum(
        (g, double_literal(w)) for g, w in rules.weights[OVERALL_SCORE].items()
    )
    scored = (
        score_profiles(profiles, rules)
        .selectExpr(*_RECORD_KEY, *points_exprs)
        .selectExpr(*_RECORD_KEY, f"{missing_count_sql} AS missing_terms", *group_exprs)
        .selectExpr("*", f"{overall_sql} AS {OVERALL_SCORE}")
    )
    return with_tiers(scored, rules).select(*scored.columns, "priority_class")


def _reweighted_score_sql(rules: RuleBook, score: str) -> str:
    weights = {
        metric: double_literal(weight)
        for metric, weight in rules.weights[score].items()
    }
    weighted_points = weighted_sum(
        (f"coalesce({metric}, 0D)", w) for metric, w in weights.items()
    )
    non_null_weight = " + ".join(
        f"nvl2({metric}, {w}, 0D)" for metric, w in weights.items()
    )
    return f"({weighted_points}) * try_divide({' + '.join(weights.values())}, {non_null_weight})"
