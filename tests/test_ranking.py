"""Test bins, points, scores and tiers on datasets small enough to verify by hand."""

import random
import re
from math import inf, nan

import pytest
from pyspark.ml.feature import Bucketizer
from pyspark.sql.functions import col, when

from tests.support import (
    SPEND_RULES,
    day,
    frame,
    append_parquet_file,
    make_profile,
    make_spender_profiles,
    run_reference_sql,
    collect_sorted,
)
from tierwise import STANDARD_RULES, rank_profiles, standings
from tierwise.columns import MEASURES, METRICS, SCORES, bin_column, points_column
from tierwise.jobs.validation import is_valid
from tierwise.operators.snapshot import select_slices
from tierwise.sources.warehouse import Warehouse

DOUBLE_MEASURES_SCHEMA = (
    "record_id bigint, spa_key bigint, realm_code string, day_id date, "
    + ", ".join(f"{measure} double" for measure in MEASURES)
)
METRICS_WITHOUT_SOURCE = (
    "post_total_cnt",
    "days_since_last_cs_interaction",
    "num_of_cs_inter_total",
    "rate_of_cs_inter_30d",
)
# The positive values are 1 to 99 and infinity, so percentile p is simply p.
VALUES = [None, nan, -inf, -2, -1, -0.5, 0, *range(1, 100), inf]


@pytest.fixture(scope="module")
def ranked(spark):
    """Return a function that looks up a realm's ranked row whose metrics all equal a value."""
    rows = [
        make_profile(key, realm, **dict.fromkeys(METRICS, value))
        for realm in ("EU", "SEA", "CN_N", None)
        for key, value in enumerate(VALUES)
    ]
    rows += [make_profile(VALUES.index(7), "SEVENS", **dict.fromkeys(METRICS, 7))] * 5
    rows += [make_profile(VALUES.index(0), "IDLE")] * 5
    result = rank_profiles(
        frame(spark, rows, DOUBLE_MEASURES_SCHEMA), STANDARD_RULES
    ).rows.collect()
    assert len(result) == len(rows) - len(VALUES)
    rows_by_key = {(row.realm_code, row.spa_key): row for row in result}
    return lambda value, realm="EU": rows_by_key[realm, VALUES.index(value)]


@pytest.mark.parametrize(
    ("metric", "value", "bin_no", "points"),
    [
        ("purchased_7d_amt", -inf, 0, 0),
        ("purchased_7d_amt", -0.5, 0, 0),
        ("purchased_7d_amt", 0, 1, 1 / 12),
        ("purchased_7d_amt", 1, 2, 2 / 12),
        ("purchased_7d_amt", 9, 2, 2 / 12),
        ("purchased_7d_amt", 10, 3, 3 / 12),
        ("purchased_7d_amt", 98, 11, 11 / 12),
        ("purchased_7d_amt", 99, 12, 1),
        ("purchased_7d_amt", inf, 12, 1),
        ("purchased_7d_amt", None, None, None),
        ("purchased_7d_amt", nan, None, None),
        ("days_since_last_purchase", -2, 0, None),
        ("days_since_last_purchase", -1, 1, 0),
        ("days_since_last_purchase", 0, 2, 1),
        ("days_since_last_purchase", 1, 3, 2 / 3),
        ("days_since_last_purchase", inf, 13, 2 / 13),
        ("days_since_last_login", -1, 1, 1 / 7),
        ("days_since_last_login", 19, 2, 2 / 7),
        ("days_since_last_login", 99, 7, 1),
        ("tickets_7d", -1, 0, 0),
        ("tickets_7d", 0, 1, 0.2),
        ("tickets_7d", 3, 4, 0.8),
        ("tickets_7d", 50, 5, 1),
        ("titles_played_30d_cnt", -1, 0, -0.25),
        ("titles_played_30d_cnt", 0, 1, 0),
        ("titles_played_30d_cnt", 4, 5, 1),
        ("rate_of_cs_inter_30d", 39, 1, 0.2),
        ("rate_of_cs_inter_30d", 40, 2, 0.4),
    ],
)
def test_bin_and_points(ranked, metric, value, bin_no, points):
    row = ranked(value)
    assert (row[bin_column(metric)], row[points_column(metric)]) == (bin_no, points)


def test_realm_override_can_award_points_above_one(ranked):
    assert ranked(99).post_total_cnt_points == 1
    assert ranked(99, "SEA").post_total_cnt_points == 1.2
    assert (ranked(22).post_total_cnt_bin, ranked(22, "SEA").post_total_cnt_bin) == (
        2,
        1,
    )


@pytest.mark.parametrize("value", [None, 50])
def test_metrics_without_source_have_null_bin_and_zero_points(ranked, value):
    row = ranked(value, "CN_N")
    assert {
        (row[bin_column(m)], row[points_column(m)]) for m in METRICS_WITHOUT_SOURCE
    } == {(None, 0.0)}


def test_missing_source_weight_is_not_redistributed(ranked):
    assert ranked(99).score_cs == pytest.approx(1.01)
    assert ranked(99, "CN_N").score_cs == 0.18


def test_duplicate_cuts_collapse_bin_edges_without_changing_divisor(ranked):
    assert ranked(7, "SEVENS").purchased_7d_amt_points == 2 / 12
    assert ranked(0, "IDLE").purchased_7d_amt_points == 1 / 12


def test_tier_cuts_are_not_deduplicated(ranked):
    assert (ranked(0, "IDLE").cs_class, ranked(0, "IDLE").priority_class) == (
        5,
        "Diamond",
    )


@pytest.mark.parametrize("value", [None, nan, -2])
def test_null_score_maps_to_no_status(ranked, value):
    row = ranked(value)
    assert (row.score_overall, row.cs_class, row.priority_class) == (
        None,
        None,
        "No Status",
    )


def test_bins_and_classes_match_approx_quantile_and_bucketizer(spark):
    rng = random.Random(5)
    rows = [
        make_profile(
            key, **{m: rng.choice([-1, 0, rng.randint(1, 60)]) for m in METRICS}
        )
        for key in range(397)
    ]
    profiles = frame(spark, rows, DOUBLE_MEASURES_SCHEMA)
    rules = [STANDARD_RULES.rule(metric) for metric in METRICS]
    positive_df = profiles.select([when(col(m) > 0, col(m)).alias(m) for m in METRICS])
    quantiles = positive_df.approxQuantile(
        list(METRICS), [pct / 100 for pct in range(101)], 0
    )
    splits = [
        sorted(
            {
                -inf,
                *rule.fixed_edges,
                *(metric_quantiles[pct] for pct in rule.cut_pcts),
                inf,
            }
        )
        for rule, metric_quantiles in zip(rules, quantiles)
    ]
    bin_cols = [bin_column(metric) for metric in METRICS]
    metric_bucketizer = Bucketizer(
        splitsArray=splits, inputCols=list(METRICS), outputCols=bin_cols
    )

    ranked_df = rank_profiles(profiles, STANDARD_RULES).rows

    assert collect_sorted(ranked_df, "spa_key", *bin_cols) == collect_sorted(
        metric_bucketizer.transform(profiles), "spa_key", *bin_cols
    )
    tier_cuts = ranked_df.approxQuantile(
        "score_overall", [0.25, 0.5, 0.75, 0.9, 0.99], 0
    )
    tier_bucketizer = Bucketizer(
        splits=[-inf, *tier_cuts, inf], inputCol="score_overall", outputCol="bucket"
    )
    assert all(
        a == b
        for a, b in collect_sorted(
            tier_bucketizer.transform(ranked_df), "cs_class", "bucket"
        )
    )


def test_scores_match_reference_sql_exactly(spark, odd_warehouse, any_size):
    columns = ["record_id", *SCORES, "priority_class"]
    ranked_df = rank_profiles(
        Warehouse(spark, odd_warehouse).profiles, STANDARD_RULES
    ).rows

    expected = (
        run_reference_sql("ranking", odd_warehouse)
        .select(", ".join(columns))
        .order("record_id")
    )
    assert collect_sorted(ranked_df, *columns) == expected.fetchall()


def test_non_numeric_string_is_treated_as_null(spark):
    profiles = frame(spark, make_spender_profiles(2))
    string_amount = when(col("spa_key") == 1, "n/a").otherwise("12.5")

    ranked_df = rank_profiles(
        profiles.withColumn("purchased_total_amt", string_amount), SPEND_RULES
    ).rows

    assert collect_sorted(ranked_df, "spa_key", "score_overall") == [
        (1, None),
        (2, 2 / 12),
    ]


def test_standings_keep_latest_record_but_cuts_use_all_records(spark):
    restated = [
        make_profile(1, purchased_total_amt=amount) for amount in (50, 60, 70, 1)
    ]

    result = standings(
        frame(spark, [*restated, make_profile(2, purchased_total_amt=2)]), SPEND_RULES
    )

    assert collect_sorted(result, "spa_key", "priority_class") == [
        (1, "No Status"),
        (2, "Bronze"),
    ]


def test_large_table_ranking_uses_pruned_scan_without_shuffle(
    spark, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr("tierwise.sources.scratch.FEW_ROWS", 0)
    append_parquet_file(tmp_path, make_spender_profiles(5))
    profiles = select_slices(spark.read.parquet(str(tmp_path)), ["EU"], [day(0)])

    rank_profiles(profiles, SPEND_RULES).rows.explain("formatted")

    plan = capsys.readouterr().out
    assert "EqualTo(realm_code,EU)" in plan and "EqualTo(day_id,2017-10-01)" in plan
    for unwanted in ("agent_note", " Exchange", "Python", "NestedLoop"):
        assert unwanted not in plan


@pytest.mark.parametrize(
    "rules", [STANDARD_RULES, STANDARD_RULES.for_group("score_monetization")]
)
def test_codegen_methods_stay_below_jit_size_limit(
    spark, tmp_path, monkeypatch, capsys, rules
):
    monkeypatch.setattr("tierwise.sources.scratch.FEW_ROWS", 0)
    append_parquet_file(tmp_path, make_spender_profiles(5))
    ranked_df = rank_profiles(
        spark.read.parquet(str(tmp_path)).filter(is_valid(rules)), rules
    ).rows

    ranked_df.collect()
    ranked_df.explain("codegen")

    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert method_sizes and max(map(int, method_sizes)) < 8000
