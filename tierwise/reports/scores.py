"""Reports on score distributions, score components and tier thresholds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, expr, get, isnull, lit

from tierwise.columns import (
    ACCOUNT_DAY_KEY,
    LOAD_ORDER,
    OVERALL_SCORE,
    SCORES,
    SLICE_KEY,
    points_column,
)
from tierwise.functions.literals import typed_literal, name_at
from tierwise.operators.latest import get_latest_records
from tierwise.operators.moments import compute_pairwise_moments
from tierwise.operators.percentiles import compute_exact_percentiles, is_sortable
from tierwise.operators.scorecard import Scorecard, unpivot_metrics
from tierwise.operators.snapshot import filter_latest_day, prepare_snapshot
from tierwise.operators.tiers import TierCuts, explode_tiers
from tierwise.plans.ranking import score_profiles
from tierwise.rules import RuleBook
from tierwise.sources.scratch import stage

WORKLOAD_MEASURES = ("tickets_7d", "purchased_30d_amt")


def score_breakdown(profiles: DataFrame, rules: RuleBook) -> DataFrame:
    """Break down each account's latest score into metric values, bins, points and contributions."""
    snapshot = prepare_snapshot(filter_latest_day(profiles), rules)
    records = snapshot.rows.select(*ACCOUNT_DAY_KEY, *LOAD_ORDER, *rules.metrics)
    latest_records = get_latest_records(records, ACCOUNT_DAY_KEY, LOAD_ORDER)
    binned = Scorecard.fit(snapshot, rules).with_points(latest_records)
    metrics = rules.weighted_metrics
    weights = typed_literal(
        [rules.overall_weight(metric) for metric in metrics], "array<double>"
    )
    return unpivot_metrics(binned, ACCOUNT_DAY_KEY, metrics).select(
        *ACCOUNT_DAY_KEY,
        name_at(metrics, "metric_no").alias("metric"),
        name_at([rules.group_of[metric] for metric in metrics], "metric_no").alias(
            "score_name"
        ),
        col("value").alias("metric_value"),
        "bin",
        "points",
        (col("points") * get(weights, "metric_no")).alias("contribution"),
    )


def score_summary(profiles: DataFrame, rules: RuleBook) -> DataFrame:
    """Compute the count, range, median and mean of each of the five scores per slice."""
    group_cols = [*SLICE_KEY, "score_name"]
    staged = stage(score_profiles(profiles, rules).select(*SLICE_KEY, *SCORES))
    scores = staged.unpivot(list(SLICE_KEY), list(SCORES), "score_name", "score")
    stats = scores.groupBy(*group_cols).agg(
        count("score").alias("scored_rows"),
        count_if(isnull("score")).alias("null_rows"),
        F.min("score").alias("min_score"),
        avg("score").alias("mean_score"),
        F.max("score").alias("max_score"),
    )
    medians = compute_exact_percentiles(
        scores, group_cols, "score", [50], most_values=staged.count()
    )
    return stats.join(medians, group_cols, "left").selectExpr(
        *group_cols,
        "scored_rows",
        "null_rows",
        "min_score",
        "value AS median_score",
        "mean_score",
        "max_score",
    )


def tier_cuts(profiles: DataFrame, rules: RuleBook) -> DataFrame:
    """Compute tier cuts per slice. A tier is ``unreachable`` if the next tier has the same cut."""
    snapshot = prepare_snapshot(profiles, rules)
    scores = (
        Scorecard.fit(snapshot, rules)
        .score(snapshot.rows)
        .select(*SLICE_KEY, OVERALL_SCORE)
    )
    if not is_sortable(snapshot.score_bound):
        scores = stage(scores)
    tiers = TierCuts.fit(scores, rules, size=snapshot.score_bound)
    cuts = tiers.lookup.join(snapshot.slices, "left")
    return explode_tiers(cuts, rules).selectExpr(
        *SLICE_KEY,
        "priority_class",
        "coalesce(scored_rows, 0) AS scored_rows",
        "get(tier_cuts, tier_no) AS cut_score",
        "(get(tier_cuts, tier_no) = get(tier_cuts, tier_no + 1)) IS TRUE AS unreachable",
    )


def weighted_tier_cuts(profiles: DataFrame, rules: RuleBook) -> DataFrame:
    """Compute tier cuts weighted by ticket volume or revenue instead of account count."""
    group_cols = [*SLICE_KEY, "basis"]
    decimal_casts = ", ".join(
        f"CAST({name} AS DECIMAL(18,2)) AS {name}" for name in WORKLOAD_MEASURES
    )
    scored = score_profiles(
        profiles.selectExpr("*", f"struct({decimal_casts}) AS workload"), rules
    )
    staged = stage(scored.select(*SLICE_KEY, OVERALL_SCORE, "workload.*"))
    weighted = staged.unpivot(
        [*SLICE_KEY, OVERALL_SCORE], list(WORKLOAD_MEASURES), "basis", "load"
    )
    positive_loads = weighted.filter("load > 0")
    cuts = compute_exact_percentiles(
        positive_loads,
        group_cols,
        OVERALL_SCORE,
        rules.tier_pcts,
        "load",
        staged.count(),
    )
    return (
        explode_tiers(weighted.select(*group_cols).distinct(), rules)
        .withColumn("pct", get(lit(list(rules.tier_pcts)), "tier_no"))
        .join(cuts, [*group_cols, "pct"], "left")
        .selectExpr(
            *group_cols,
            "priority_class",
            "CAST(coalesce(total, 0) AS DECIMAL(28,2)) AS total_weight",
            "value AS cut_score",
        )
    )


def points_correlation(profiles: DataFrame, rules: RuleBook) -> DataFrame:
    """Compute pairwise correlations of metric points per realm to identify redundant metrics."""
    metrics = sorted(rules.metrics)
    points_cols = [points_column(metric) for metric in metrics]
    moments = compute_pairwise_moments(
        score_profiles(profiles, rules), col("realm_code"), points_cols
    )
    correlation_sql = (
        "greatest(-1D, least(1D, try_divide(products, sqrt(squares_a * squares_b))))"
    )
    return moments.filter("a < b").select(
        col("group").alias("realm_code"),
        name_at(metrics, "a").alias("metric_a"),
        name_at(metrics, "b").alias("metric_b"),
        col("n").alias("pair_rows"),
        expr(f"IF(both_vary, {correlation_sql}, NULL) AS correlation"),
    )
