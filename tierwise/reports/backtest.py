"""Backtests of how well tiers and scores predict account behaviour in the following week."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from tierwise.columns import GROUP_SCORES, SCORES, SLICE_KEY
from tierwise.measures.outcomes import (
    next_week_sessions,
    next_week_spending,
    with_outcomes,
)
from tierwise.operators.auc import compute_auc
from tierwise.operators.snapshot import select_slices
from tierwise.plans.ranking import standings
from tierwise.rules import RuleBook


def backtest_tiers(
    profiles: DataFrame,
    purchases: DataFrame,
    sessions: DataFrame,
    rules: RuleBook,
    day: date,
) -> DataFrame:
    """Aggregate the following week's spending and sessions by realm and class as of ``day``."""
    outcomes = with_outcomes(
        standings(select_slices(profiles, days=[day]), rules),
        next_week_spending(purchases, day, day),
        next_week_sessions(sessions, day, day),
    )
    return outcomes.groupBy("realm_code", "priority_class").agg(
        expr("count(*) AS account_count"),
        expr("count_if(gross_spend > 0) AS paying_accounts"),
        expr("count_if(sessions > 0) AS active_accounts"),
        expr("sum(sessions) AS session_count"),
        expr("CAST(sum(net_spend) AS DECIMAL(28,2)) AS net_spend"),
    )


def compute_score_auc(
    profiles: DataFrame, purchases: DataFrame, rules: RuleBook, end_day: date
) -> DataFrame:
    """Compute each score's AUC for predicting next week's payers, per slice through ``end_day``."""
    outcomes = with_outcomes(
        standings(
            profiles.filter(col("day_id") <= lit(end_day)), rules, keep=GROUP_SCORES
        ),
        next_week_spending(purchases, None, end_day),
    )
    scores = outcomes.withColumn("pays", expr("gross_spend > 0")).unpivot(
        [*SLICE_KEY, "pays"], list(SCORES), "score_name", "score"
    )
    auc_results = compute_auc(scores, [*SLICE_KEY, "score_name"], "score", "pays")
    return auc_results.withColumnsRenamed(
        {"positives": "payers", "negatives": "non_payers"}
    )
