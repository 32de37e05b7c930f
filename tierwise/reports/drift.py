"""Distribution drift of metrics and scores over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, first, isnotnull, lag, lead

from tierwise.columns import OVERALL_SCORE, SLICE_KEY
from tierwise.operators.ladders import fit_ladders
from tierwise.operators.lookup import Lookup
from tierwise.operators.running import with_preceding_sum
from tierwise.operators.scorecard import Scorecard
from tierwise.operators.snapshot import prepare_snapshot, semi_join_slices
from tierwise.plans.ranking import score_profiles
from tierwise.reports.cuts import NO_BIN, count_bins
from tierwise.rules import RuleBook
from tierwise.sources.scratch import checkpoint, stage


def compute_metric_drift(profiles: DataFrame, rules: RuleBook) -> DataFrame:
    """Compute each metric's population stability index (PSI) against its realm's first day.

    All days use the first day's bin edges, and missing values get their own bin. A pseudocount of
    0.5 is added to every bin so that none is empty.
    """
    snapshot = prepare_snapshot(profiles, rules)
    first_days = snapshot.slices.groupBy("realm_code").agg(
        F.min("day_id").alias("day_id")
    )
    ladders = checkpoint(
        fit_ladders(
            prepare_snapshot(semi_join_slices(profiles, first_days), rules), rules
        )
    )
    binned = Scorecard(ladders, rules, ["realm_code"]).with_points(snapshot.rows)
    histograms = (
        count_bins(binned, rules)
        .groupBy(*SLICE_KEY, "metric")
        .agg(
            expr("map_from_entries(collect_list((bin, row_count))) AS cells"),
            expr("sum(row_count) AS slice_rows"),
        )
    )
    baselines = ladders.selectExpr(
        "realm_code", "metric", "day_id base_day", "size(edges) top_bin"
    )
    shares_sql = f"""
        transform(sequence({NO_BIN}, top_bin),
            bin -> (coalesce(cells[bin], 0) + 0.5D) / (slice_rows + 0.5D * (top_bin + 2)))"""
    psi_sql = """
        aggregate(zip_with(shares, base_shares, (a, b) -> (a - b) * ln(a / b)), 0D,
            (total, part) -> total + part)"""
    metric_window = Window.partitionBy("realm_code", "metric").orderBy("day_id")
    return (
        histograms.join(baselines, ["realm_code", "metric"])
        .withColumn("shares", expr(shares_sql))
        .withColumn("base_shares", first("shares").over(metric_window))
        .filter("day_id > base_day")
        .selectExpr(*SLICE_KEY, "metric", "base_day", f"{psi_sql} AS drift")
    )


def compute_score_shift(profiles: DataFrame, rules: RuleBook) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov score distance between a realm's consecutive slices."""
    staged = stage(
        score_profiles(profiles, rules).groupBy(*SLICE_KEY, OVERALL_SCORE).count()
    )
    counts = staged.filter(isnotnull(OVERALL_SCORE))
    realm_window = Window.partitionBy("realm_code").orderBy("day_id")
    adjacent_slice_cols = {
        "previous_day": lag("day_id").over(realm_window),
        "previous_rows": lag("scored_rows").over(realm_window),
        "next_day": lead("day_id").over(realm_window),
    }
    sizes = counts.groupBy(*SLICE_KEY).agg(F.sum("count").alias("scored_rows"))
    slice_lookup = Lookup(sizes.withColumns(adjacent_slice_cols), SLICE_KEY)

    # Emit each score twice: for its own day's comparison, and as the baseline for the next one.
    stack_sql = (
        "stack(2, day_id, count, 0L, next_day, 0L, count) AS (day_id, present, past)"
    )
    paired_counts = (
        slice_lookup.join(counts)
        .selectExpr("realm_code", OVERALL_SCORE, stack_sql)
        .filter("day_id IS NOT NULL")
        .groupBy(*SLICE_KEY, OVERALL_SCORE)
        .agg(F.sum("present").alias("present"), F.sum("past").alias("past"))
    )
    cumulative_counts = with_preceding_sum(
        paired_counts,
        SLICE_KEY,
        [OVERALL_SCORE],
        present_below=col("present"),
        past_below=col("past"),
    )
    cdf_gap_sql = "abs((present_below + present) / scored_rows - (past_below + past) / previous_rows)"
    return (
        slice_lookup.join(cumulative_counts)
        .filter("previous_day IS NOT NULL")
        .groupBy(*SLICE_KEY, "previous_day", "scored_rows", "previous_rows")
        .agg(expr(f"max({cdf_gap_sql}) AS max_gap"))
    )
