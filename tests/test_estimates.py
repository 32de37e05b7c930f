"""Tests for the accuracy guarantees of approximate and sampled results."""

import math
from collections import defaultdict
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from tests.support import (
    SPEND_RULES,
    assert_same_rows,
    list_data_files,
    day,
    frame,
    percentile,
    percentile_rank_error,
    make_profile,
    run_reference_sql,
    collect_sorted,
)
from tierwise import APPROXIMATE, STANDARD_RULES, Accuracy, rank_profiles
from tierwise.columns import MEASURES
from tierwise.jobs import queries as jobs
from tierwise.operators.ladders import fit_cuts
from tierwise.operators.snapshot import prepare_snapshot
from tierwise.operators.tiers import TierCuts
from tierwise.plans.frozen import CutStore
from tierwise.plans.ranking import score_profiles
from tierwise.reports import estimates
from tierwise.reports.accounts import sample_tiers_for_audit
from tierwise.sources import schemas
from tierwise.sources.tables import FolderTable

ERROR = 0.02
SLICE_SIZE = 6000
MAX_RANK_ERROR = math.ceil(ERROR * SLICE_SIZE)


def spend_for_key(key):
    return key * 7919 % 4001 + 1


def make_large_slice(spark, day_offset=0, size=SLICE_SIZE):
    """Build a slice with far more rows than a quantile sketch retains at ERROR."""
    measure_exprs = {
        name: f"id * {31 + 6 * i} % 1009" for i, name in enumerate(MEASURES)
    }
    measure_exprs["purchased_total_amt"] = f"id * 7919 % 4001 + 1 + {1000 * day_offset}"
    return spark.range(size, numPartitions=3).selectExpr(
        "id AS spa_key",
        "'EU' AS realm_code",
        f"DATE '{day(day_offset)}' AS day_id",
        *(f"{expr} AS {name}" for name, expr in measure_exprs.items()),
    )


@pytest.mark.parametrize(
    ("query", "slices"),
    [
        (jobs.rank_realm_day, "realm_code = 'SEA' AND day_id = DATE '2017-10-01'"),
        (jobs.approx_rank_all_slices, "true"),
    ],
)
def test_ranking_is_exact_when_slice_fits_in_sketch(
    spark, odd_warehouse, query, slices
):
    expected = run_reference_sql("rank_all_slices", odd_warehouse).filter(slices)

    ranked_df = query(spark, odd_warehouse)

    assert ranked_df.columns == expected.columns
    assert_same_rows(collect_sorted(ranked_df), expected.fetchall())


def test_bins_and_tiers_match_stored_approximate_cuts(spark, tmp_path):
    ranking = rank_profiles(
        make_large_slice(spark), STANDARD_RULES, Accuracy(ERROR, ERROR)
    )
    store = CutStore(spark, str(tmp_path))
    store.save(ranking)

    edges = dict(collect_sorted(store.read(), "metric", "edges"))
    rows = collect_sorted(
        ranking.rows, "spa_key", "purchased_total_amt_bin", "score_overall", "cs_class"
    )
    for key, bin_index, score, tier_index in rows:
        assert bin_index == sum(
            edge <= spend_for_key(key) for edge in edges["purchased_total_amt"]
        )
        assert tier_index == sum(cut <= score for cut in edges["score_overall"])
    for pct, cut in zip(STANDARD_RULES.tier_pcts, edges["score_overall"], strict=True):
        assert (
            percentile_rank_error([row[2] for row in rows], pct, cut) <= MAX_RANK_ERROR
        )


def test_metric_cuts_report_actual_rank_error(spark):
    cuts = collect_sorted(
        estimates.estimate_metric_cuts(make_large_slice(spark), SPEND_RULES, ERROR)
    )

    values = [spend_for_key(key) for key in range(SLICE_SIZE)]
    assert len(cuts) == 11 and any(rank_error for *_, rank_error in cuts)
    for *_, pct, size, value, rank_error in cuts:
        assert size == SLICE_SIZE
        assert rank_error == percentile_rank_error(values, pct, value) <= MAX_RANK_ERROR


def test_misplaced_rows_counts_scores_between_exact_and_approximate_cuts(spark):
    cuts = estimates.estimate_tier_cuts(
        make_large_slice(spark), STANDARD_RULES, ERROR
    ).collect()

    scores = [
        s
        for (s,) in collect_sorted(
            score_profiles(make_large_slice(spark), STANDARD_RULES), "score_overall"
        )
    ]
    pct_by_tier = {tier.label: tier.cut_pct for tier in STANDARD_RULES.tiers}
    assert len(cuts) == 5
    for cut in cuts:
        assert cut.exact_cut == percentile(scores, pct_by_tier[cut.priority_class])
        assert (
            percentile_rank_error(
                scores, pct_by_tier[cut.priority_class], cut.approx_cut
            )
            <= MAX_RANK_ERROR
        )
        misplaced_scores = [
            s for s in scores if (s >= cut.exact_cut) != (s >= cut.approx_cut)
        ]
        assert cut.misplaced_rows == len(misplaced_scores)


def test_weekly_cuts_merge_daily_sketches_over_seven_day_window(spark, tmp_path):
    table = FolderTable(spark, str(tmp_path), ("dt",))
    estimates.store_daily_sketches(
        make_large_slice(spark).union(make_large_slice(spark, 1)),
        table,
        SPEND_RULES,
        ERROR,
    )
    files_before = list_data_files(tmp_path)
    inactive_df = frame(
        spark, [make_profile(1, day_id=day(offset)) for offset in (6, 7, 8)]
    )

    sketches_df = estimates.store_daily_sketches(inactive_df, table, SPEND_RULES, ERROR)
    cuts = collect_sorted(
        estimates.estimate_weekly_cuts(sketches_df, SPEND_RULES, ERROR)
    )

    assert files_before < list_data_files(tmp_path) and len(cuts) == 5 * 11
    for _, day_id, _, pct, size, value in cuts:
        window_offsets = [n for n in (0, 1) if 0 <= (day_id - day(n)).days < 7]
        values = [
            spend_for_key(key) + 1000 * n
            for n in window_offsets
            for key in range(SLICE_SIZE)
        ]
        assert size == len(values)
        assert (
            percentile_rank_error(values, pct, value) <= ERROR * size
            if values
            else value is None
        )


def test_tier_reach_estimates_weekly_distinct_accounts(spark):
    rows = [
        (key, "EU", day(offset), 0.5, "Gold" if (key + offset) % 4000 else "Diamond")
        for offset in (0, 3, 7)
        for key in range(offset * 1000, offset * 1000 + 9000)
    ]

    reach = collect_sorted(
        estimates.estimate_tier_reach(frame(spark, rows, schemas.STANDINGS))
    )

    assert len(reach) == 6
    for _, day_id, tier, account_days, estimate in reach:
        keys = [r[0] for r in rows if r[4] == tier and 0 <= (day_id - r[2]).days < 7]
        assert account_days == len(keys)
        assert estimate == pytest.approx(len(set(keys)), rel=0.03)


def test_audit_sample_is_uniform_and_deterministic(spark):
    rows = [
        (key, "EU", day(n), None, "No Status") for n in range(60) for key in range(40)
    ]
    standings_df = frame(
        spark, [*rows, (7, "NA", day(0), 0.5, "Gold")], schemas.STANDINGS
    )

    sample = collect_sorted(sample_tiers_for_audit(standings_df, size=10, seed=1))

    assert sample == collect_sorted(
        sample_tiers_for_audit(standings_df.repartition(7), size=10, seed=1)
    )
    assert sample != collect_sorted(
        sample_tiers_for_audit(standings_df, size=10, seed=2)
    )
    assert sample[-1] == ("NA", day(0), "Gold", 1, 7, 0.5, 1, 1.0)
    strata = defaultdict(list)
    for _, day_id, _, draw_no, key, _, stratum_size, weight in sample[:-1]:
        strata[day_id].append(key)
        assert (draw_no, stratum_size, weight) == (len(strata[day_id]), 40, 4.0)
    for keys in strata.values():
        assert len(keys) == 10 and all(a < b for a, b in pairwise(keys))
    draw_counts = [sum(key in keys for keys in strata.values()) for key in range(40)]
    assert 4 <= min(draw_counts) and max(draw_counts) <= 28


def test_default_error_bounds_hold_on_large_slice(spark):
    """The values are a permutation of 1 to 1,000,000, so each value equals its rank."""
    size = 1_000_000
    value_col = F.expr(f"double(spa_key * 7919 % {size} + 1)")
    profiles_df = make_large_slice(spark, size=size).withColumn(
        "purchased_total_amt", value_col
    )

    metric_cuts = fit_cuts(
        prepare_snapshot(profiles_df, SPEND_RULES),
        SPEND_RULES,
        APPROXIMATE.metric_error,
    ).collect()
    scored_df = profiles_df.withColumn("score_overall", value_col)
    tiers = TierCuts.fit(scored_df, SPEND_RULES, error=APPROXIMATE.tier_error)

    tier_cuts = zip(tiers.table.first().tier_cuts, SPEND_RULES.tier_pcts, strict=True)
    assert (
        0
        < max(abs(cut.cut_value - cut.cut_pct * size / 100) for cut in metric_cuts)
        <= 0.001 * size
    )
    assert (
        0 < max(abs(cut - pct * size / 100) for cut, pct in tier_cuts) <= 0.0001 * size
    )
