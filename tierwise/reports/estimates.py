"""Sketch-based estimates, and the error of approximate cuts relative to exact ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    collect_set,
    count,
    expr,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    sort_array,
)

from tierwise.columns import OVERALL_SCORE, SLICE_KEY
from tierwise.functions.clock import explode_week
from tierwise.functions.literals import typed_literal
from tierwise.operators.ladders import (
    CUT_KEY,
    cuts_from_sketches,
    fit_cuts,
    unpivot_positive_values,
    sketch_metrics,
)
from tierwise.operators.lookup import lookup
from tierwise.operators.sketches import merge_sketches
from tierwise.operators.snapshot import prepare_snapshot, get_distinct_slices, with_dt
from tierwise.operators.tiers import TierCuts, explode_tiers
from tierwise.plans.ranking import score_profiles
from tierwise.reports.cuts import fill_missing_cuts
from tierwise.rules import RuleBook
from tierwise.sources.scratch import checkpoint, stage
from tierwise.sources.tables import FolderTable, overwrite_partitions_and_read

# 2 ** 15 HyperLogLog registers give distinct counts a standard error of 0.6%.
_REGISTER_BITS = 15


def estimate_metric_cuts(
    profiles: DataFrame, rules: RuleBook, error: float
) -> DataFrame:
    """Estimate metric cuts from sketches; ``rank_error`` is the distance from the target rank."""
    metric_keys = [*SLICE_KEY, "metric_no"]
    metric_no = (
        array_position(typed_literal(rules.cut_metrics, "array<string>"), col("metric"))
        - 1
    )
    snapshot = prepare_snapshot(profiles, rules)
    approx_cuts = fill_missing_cuts(
        snapshot.slices, fit_cuts(snapshot, rules, error), rules
    )
    cuts = checkpoint(approx_cuts.withColumn("metric_no", metric_no))
    probes = cuts.groupBy(*metric_keys).agg(
        sort_array(collect_set("cut_value")).alias("probes")
    )

    probe_indices = range(max(len(rule.cut_pcts) for rule in rules.metric_rules))

    def build_counts_sql(operator: str) -> str:
        return f"array({', '.join(f'count_if(value {operator} get(probes, {i}))' for i in probe_indices)})"

    ranks = (
        lookup(unpivot_positive_values(snapshot.rows, rules), probes, metric_keys)
        .groupBy(*metric_keys)
        .agg(
            expr(f"{build_counts_sql('<')} AS below"),
            expr(f"{build_counts_sql('<=')} AS through"),
        )
        .join(probes, metric_keys)
        .selectExpr(
            *metric_keys,
            "inline(arrays_zip(probes, below, through)) (cut_value, below, through)",
        )
    )
    target_rank_sql = "(cut_pct * positive_rows + 99) DIV 100"
    rank_error_sql = (
        f"greatest(below + 1 - {target_rank_sql}, {target_rank_sql} - through, 0)"
    )
    return cuts.join(ranks, [*metric_keys, "cut_value"], "left").selectExpr(
        *CUT_KEY,
        "positive_rows",
        "cut_value",
        f"nvl2(cut_value, {rank_error_sql}, NULL) AS rank_error",
    )


def estimate_tier_cuts(profiles: DataFrame, rules: RuleBook, error: float) -> DataFrame:
    """Compare approximate and exact tier cuts, counting the rows that fall between them."""
    scores = stage(score_profiles(profiles, rules).select(*SLICE_KEY, OVERALL_SCORE))
    exact_cuts = TierCuts.fit(scores, rules).table.selectExpr(
        *SLICE_KEY, "tier_cuts AS exact"
    )
    approx_cuts = TierCuts.fit(scores, rules, error=error).table.selectExpr(
        *SLICE_KEY, "tier_cuts approx"
    )
    cuts = exact_cuts.join(approx_cuts, list(SLICE_KEY))
    misclassified_sql = ", ".join(
        f"count_if(({OVERALL_SCORE} >= exact[{i}]) != ({OVERALL_SCORE} >= approx[{i}]))"
        for i in range(len(rules.tiers))
    )
    slice_counts = (
        lookup(scores, cuts, SLICE_KEY, "left")
        .groupBy(*SLICE_KEY)
        .agg(
            count(OVERALL_SCORE).alias("scored_rows"),
            expr(f"array({misclassified_sql}) misplaced"),
        )
    )
    return explode_tiers(
        slice_counts.join(cuts, list(SLICE_KEY), "left"), rules
    ).selectExpr(
        *SLICE_KEY,
        "priority_class",
        "scored_rows",
        "exact[tier_no] AS exact_cut",
        "approx[tier_no] AS approx_cut",
        "misplaced[tier_no] AS misplaced_rows",
    )


def store_daily_sketches(
    profiles: DataFrame, table: FolderTable, rules: RuleBook, error: float
) -> DataFrame:
    """Write one sketch per slice and metric, overwriting the matching ``dt`` partitions.

    ``profiles`` must contain complete days. Earlier days are neither read nor changed. A slice with
    no positive values is recorded as a row with a null sketch. Returns the whole table.
    """
    snapshot = prepare_snapshot(profiles, rules)
    sketches = sketch_metrics(snapshot.rows, rules, error)
    return overwrite_partitions_and_read(
        table, with_dt(snapshot.slices.join(sketches, list(SLICE_KEY), "left"))
    )


def estimate_weekly_cuts(
    daily_sketches: DataFrame, rules: RuleBook, error: float
) -> DataFrame:
    """Merge sketches over a rolling seven days to get more stable cuts in small or noisy realms."""
    windowed_sketches = daily_sketches.filter("total > 0").withColumn(
        "day_id", explode_week(col("day_id"))
    )
    pooled_cuts = cuts_from_sketches(
        merge_sketches(windowed_sketches, [*SLICE_KEY, "metric"], error), rules
    )
    cuts = fill_missing_cuts(get_distinct_slices(daily_sketches), pooled_cuts, rules)
    return cuts.withColumnRenamed("positive_rows", "pooled_rows")


def estimate_tier_reach(standings: DataFrame) -> DataFrame:
    """Estimate the distinct accounts in each class over the seven days ending on each slice."""
    group_keys = [*SLICE_KEY, "priority_class"]
    daily_sketches = checkpoint(
        standings.groupBy(*group_keys).agg(
            count("*").alias("account_days"),
            hll_sketch_agg("spa_key", _REGISTER_BITS).alias("accounts"),
        )
    )
    estimate = hll_sketch_estimate(hll_union_agg("accounts"))
    return (
        daily_sketches.withColumn("day_id", explode_week(col("day_id")))
        .join(get_distinct_slices(daily_sketches), list(SLICE_KEY), "semi")
        .groupBy(*group_keys)
        .agg(
            F.sum("account_days").alias("account_days"),
            least(
                greatest(estimate, F.max("account_days")), F.sum("account_days")
            ).alias("account_estimate"),
        )
    )
