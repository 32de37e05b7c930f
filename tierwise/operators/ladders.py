"""Fit each slice's percentile cuts and build ladders: bin edges with the points per bin."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_list,
    explode,
    expr,
    get,
    when,
)

from tierwise.columns import SLICE_KEY
from tierwise.functions.formulas import bin_points, is_finite
from tierwise.functions.literals import typed_literal, name_at
from tierwise.functions.rule_columns import is_metric_enabled, effective_rule
from tierwise.operators.percentiles import compute_exact_percentiles, estimate_sort_size
from tierwise.operators.sketches import (
    MIN_RANK_ERROR,
    sketch_columns,
    sketch_percentiles,
)
from tierwise.operators.snapshot import Snapshot
from tierwise.rules import RuleBook

CUT_KEY = (*SLICE_KEY, "metric", "cut_pct")
_CUT_COLUMN_RENAMES = {"pct": "cut_pct", "total": "positive_rows", "value": "cut_value"}


def fit_ladders(
    snapshot: Snapshot, rules: RuleBook, rank_error: float = 0.0
) -> DataFrame:
    """Fit a ladder for every slice and metric from that slice's rows."""
    return build_ladders(snapshot.slices, fit_cuts(snapshot, rules, rank_error), rules)


def fit_cuts(snapshot: Snapshot, rules: RuleBook, rank_error: float = 0.0) -> DataFrame:
    """Compute percentiles of every metric's positive values, for all slices and metrics at once.

    Returns one row per slice, ``metric`` and ``cut_pct`` of its rule, with ``positive_rows`` and
    ``cut_value``, or none if there are no positive values. A cut's rank may be off by ``rank_error``
    times ``positive_rows``. Cuts are exact if ``rank_error`` is below what a sketch can guarantee.
    """
    if rank_error >= MIN_RANK_ERROR and rules.cut_metrics:
        return cuts_from_sketches(
            sketch_metrics(snapshot.rows, rules, rank_error), rules
        )
    rule = effective_rule(rules, name_at(rules.cut_metrics, "metric_no"))
    return _compute_exact_cuts(snapshot, rules, SLICE_KEY, rule["cut_pcts"])


def fit_pooled_cuts(snapshot: Snapshot, rules: RuleBook) -> DataFrame:
    """Like ``fit_cuts``, but each day's values are pooled over the realms that use the metric."""
    masked_cols = {
        metric: when(is_metric_enabled(rules, metric), col(metric))
        for metric in rules.cut_metrics
    }
    masked_snapshot = replace(snapshot, rows=snapshot.rows.withColumns(masked_cols))
    pcts = typed_literal(
        [rules.cut_pcts(m) for m in rules.cut_metrics], "array<array<int>>"
    )
    pooled_cuts = _compute_exact_cuts(
        masked_snapshot, rules, ["day_id"], get(pcts, "metric_no")
    )
    return list_required_cuts(snapshot.slices, rules).join(
        pooled_cuts, ["day_id", "metric", "cut_pct"]
    )


def sketch_metrics(metrics: DataFrame, rules: RuleBook, rank_error: float) -> DataFrame:
    """Build one mergeable sketch of the positive values per slice and ``metric``."""
    masked_cols = (
        f"IF({metric} > 0, {metric}, NULL) AS {metric}" for metric in rules.cut_metrics
    )
    positive_df = metrics.selectExpr(*SLICE_KEY, *masked_cols)
    return sketch_columns(
        positive_df, SLICE_KEY, rules.cut_metrics, "metric", rank_error
    )


def cuts_from_sketches(sketches: DataFrame, rules: RuleBook) -> DataFrame:
    """Extract the cuts required by the rules from one sketch per slice and metric."""
    pcts = sorted(
        {pct for metric in rules.cut_metrics for pct in rules.cut_pcts(metric)}
    )
    return (
        sketch_percentiles(sketches, [*SLICE_KEY, "metric"], pcts)
        .filter(array_contains(effective_rule(rules)["cut_pcts"], col("pct")))
        .withColumnsRenamed(_CUT_COLUMN_RENAMES)
    )


def unpivot_positive_values(
    metrics: DataFrame, rules: RuleBook, id_cols: Sequence[str] = SLICE_KEY
) -> DataFrame:
    """Unpivot to one row per positive ``value``; ``metric_no`` indexes ``rules.cut_metrics``."""
    values_sql = f"CAST(array({', '.join(rules.cut_metrics)}) AS ARRAY<DOUBLE>)"
    return metrics.selectExpr(
        *id_cols, f"posexplode({values_sql}) AS (metric_no, value)"
    ).filter("value > 0")


def build_slice_metric_grid(slices: DataFrame, rules: RuleBook) -> DataFrame:
    """Return one row per slice and ``metric``."""
    return slices.withColumn(
        "metric", explode(typed_literal(rules.metrics, "array<string>"))
    )


def list_required_cuts(slices: DataFrame, rules: RuleBook) -> DataFrame:
    """Return one row per slice, ``metric`` and ``cut_pct`` required by the rules."""
    pcts = effective_rule(rules)["cut_pcts"]
    return build_slice_metric_grid(slices, rules).withColumn("cut_pct", explode(pcts))


def build_ladders(slices: DataFrame, cuts: DataFrame, rules: RuleBook) -> DataFrame:
    """Build one row per slice and ``metric`` with ascending ``edges`` and each bin's ``points``.

    Equal cuts are deduplicated into one edge. Both arrays are null where the metric is disabled.
    """
    edges_sql = f"""
        IF(rule.points_rule = 'off', NULL, sort_array(array_distinct(
            filter(concat(rule.fixed_edges, cuts), edge -> {is_finite("edge")}))))"""
    grouped_cuts = (
        build_slice_metric_grid(slices, rules)
        .unionByName(
            cuts.select(*SLICE_KEY, "metric", "cut_value"), allowMissingColumns=True
        )
        .repartition(*SLICE_KEY)
        .groupBy(*SLICE_KEY, "metric")
        .agg(collect_list("cut_value").alias("cuts"))
        .withColumn("rule", effective_rule(rules))
    )
    return assign_bin_points(grouped_cuts.withColumn("edges", expr(edges_sql)), rules)


def assign_bin_points(
    ladders: DataFrame, rules: RuleBook, fitted_divisors: bool = False
) -> DataFrame:
    """Compute the ``points`` of every bin from the ``edges``.

    A rule's divisor stays fixed when duplicate cuts are dropped, so its top bin then gets less than
    full points. With ``fitted_divisors``, rules with cuts divide by their number of edges instead.
    """
    divisor_sql = "rule.divisor"
    if fitted_divisors:
        divisor_sql = "IF(size(rule.cut_pcts) > 0, size(edges), rule.divisor)"
    points_sql = f"transform(sequence(0, array_size(edges)), b -> {bin_points('b', 'rule', divisor_sql)})"
    ladders_with_rules = ladders.withColumn("rule", effective_rule(rules))
    return ladders_with_rules.selectExpr(
        *SLICE_KEY, "metric", "edges", f"{points_sql} AS points"
    )


def _compute_exact_cuts(
    snapshot: Snapshot, rules: RuleBook, group_cols: Sequence[str], pcts: Column
) -> DataFrame:
    values = unpivot_positive_values(snapshot.rows, rules, group_cols)
    max_group_size = (
        snapshot.largest_slice if group_cols == SLICE_KEY else snapshot.size
    )
    sort_size = estimate_sort_size(
        max_group_size, snapshot.size * len(rules.cut_metrics)
    )
    return (
        compute_exact_percentiles(
            values, [*group_cols, "metric_no"], "value", pcts, most_values=sort_size
        )
        .select(
            *group_cols,
            name_at(rules.cut_metrics, "metric_no").alias("metric"),
            *_CUT_COLUMN_RENAMES,
        )
        .withColumnsRenamed(_CUT_COLUMN_RENAMES)
    )
