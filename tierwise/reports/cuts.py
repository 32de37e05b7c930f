"""Reports on metric cut points, bin edges and the distribution of accounts across bins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from tierwise.columns import SLICE_KEY
from tierwise.functions.literals import name_at
from tierwise.functions.rule_columns import effective_rule
from tierwise.operators.ladders import (
    CUT_KEY,
    fit_cuts,
    fit_ladders,
    list_required_cuts,
)
from tierwise.operators.scorecard import unpivot_metrics
from tierwise.operators.snapshot import prepare_snapshot
from tierwise.plans.ranking import score_profiles
from tierwise.rules import OFF, RuleBook

NO_BIN = -1


def compute_metric_cuts(
    profiles: DataFrame, rules: RuleBook, error: float = 0.0
) -> DataFrame:
    """Compute every cut the rules require, with the number of positive values used to fit it."""
    snapshot = prepare_snapshot(profiles, rules)
    return fill_missing_cuts(snapshot.slices, fit_cuts(snapshot, rules, error), rules)


def fill_missing_cuts(slices: DataFrame, cuts: DataFrame, rules: RuleBook) -> DataFrame:
    """Return each slice's cuts; a metric with no positive values gets null cuts and a 0 count."""
    all_cuts = list_required_cuts(slices, rules).join(cuts, list(CUT_KEY), "left")
    return all_cuts.fillna(0, ["positive_rows"])


def compute_metric_edges(profiles: DataFrame, rules: RuleBook) -> DataFrame:
    """Report bin edges, edges lost to duplicate cuts and top-bin points per slice and metric."""
    return (
        fit_ladders(prepare_snapshot(profiles, rules), rules)
        .withColumn("rule", effective_rule(rules))
        .filter(col("rule.points_rule") != OFF)
        .selectExpr(
            *SLICE_KEY,
            "metric",
            "edges",
            "size(edges) AS top_bin",
            "size(rule.fixed_edges) + size(rule.cut_pcts) - size(edges) AS lost_edges",
            "element_at(points, -1) AS top_points",
        )
    )


def build_bin_histogram(profiles: DataFrame, rules: RuleBook) -> DataFrame:
    """Return the row count, value range and points per non-empty bin; missing values use bin -1."""
    return count_bins(score_profiles(profiles, rules), rules)


def count_bins(binned: DataFrame, rules: RuleBook) -> DataFrame:
    """Build a histogram from rows that already have bins and points, excluding disabled metrics."""
    return (
        unpivot_metrics(binned, SLICE_KEY, rules.metrics)
        .groupBy(*SLICE_KEY, "metric_no", expr(f"coalesce(bin, {NO_BIN}) AS bin"))
        .agg(
            count("*").alias("row_count"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.max("points").alias("points"),
        )
        .withColumn("metric_no", name_at(rules.metrics, "metric_no"))
        .withColumnRenamed("metric_no", "metric")
        .filter(effective_rule(rules)["points_rule"] != OFF)
    )
