"""Report entry points. Each takes a Spark session and a warehouse folder."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tierwise.operators.snapshot import newest_day
from tierwise.plans.ranking import APPROXIMATE, standings
from tierwise.reports import (
    accounts,
    advice,
    backtest,
    cuts,
    desk_replay,
    drift,
    estimates,
    movement,
    quality,
    scores,
    tickets,
    what_if,
)
from tierwise.sources.scratch import create_scratch_folder
from tierwise.sources.tables import FolderTable
from tierwise.sources.warehouse import Warehouse


def profile_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Count profile rows with inconsistent measures."""
    return quality.check_profile_consistency(Warehouse(spark, folder).profiles)


def metric_health(spark: SparkSession, folder: str) -> DataFrame:
    """Count the values used to compute each metric's cuts, and categorise the excluded ones."""
    return quality.summarise_metric_health(Warehouse(spark, folder).profiles)


def source_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Find realms that have no source data for a metric and need a rule to disable it."""
    data = Warehouse(spark, folder)
    return quality.check_source_coverage(data.profiles, data.rules)


def snapshot_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Report each realm's missing and late snapshots, to decide which days can be ranked."""
    return quality.build_snapshot_calendar(Warehouse(spark, folder).profiles)


def latest_snapshot_day(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest snapshot day for each realm."""
    return quality.get_latest_day_per_realm(Warehouse(spark, folder).profiles)


def lifetime_total_drops(spark: SparkSession, folder: str) -> DataFrame:
    """Find lifetime totals that decrease between an account's snapshots."""
    return quality.find_lifetime_total_drops(Warehouse(spark, folder).profiles)


def metric_cuts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact percentile cuts for each slice and metric."""
    data = Warehouse(spark, folder)
    return cuts.compute_metric_cuts(data.profiles, data.rules)


def metric_edges(spark: SparkSession, folder: str) -> DataFrame:
    """List the effective bin edges, showing where duplicate cuts make full points unreachable."""
    data = Warehouse(spark, folder)
    return cuts.compute_metric_edges(data.profiles, data.rules)


def bin_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Report the distribution of accounts across each metric's bins."""
    data = Warehouse(spark, folder)
    return cuts.build_bin_histogram(data.profiles, data.rules)


def score_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Break down each account's latest score by metric."""
    data = Warehouse(spark, folder)
    return scores.score_breakdown(data.profiles, data.rules)


def best_next_step(
    spark: SparkSession, folder: str, without: Sequence[str] = ()
) -> DataFrame:
    """Recommend the single step that would increase each account's score the most."""
    data = Warehouse(spark, folder)
    return advice.recommend_next_step(data.profiles, data.rules, without)


def score_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compute summary statistics for the five scores per realm and day."""
    data = Warehouse(spark, folder)
    return scores.score_summary(data.profiles, data.rules)


def tier_cuts(spark: SparkSession, folder: str) -> DataFrame:
    """List the score threshold for each tier per realm and day."""
    data = Warehouse(spark, folder)
    return scores.tier_cuts(data.profiles, data.rules)


def weighted_tier_cuts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute tier cuts as score percentiles weighted by ticket volume or revenue."""
    data = Warehouse(spark, folder)
    return scores.weighted_tier_cuts(data.profiles, data.rules)


def points_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute pairwise correlations of metric points to identify redundant metrics."""
    data = Warehouse(spark, folder)
    return scores.points_correlation(data.profiles, data.rules)


def tier_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Report the account count, revenue and ticket volume of each tier."""
    data = Warehouse(spark, folder)
    return accounts.compute_tier_sizes(data.profiles, data.rules)


def top_accounts(spark: SparkSession, folder: str, count: int = 100) -> DataFrame:
    """List the highest-scoring accounts per realm and day, for account managers."""
    return accounts.get_top_accounts(_get_standings(Warehouse(spark, folder)), count)


def account_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each account's exact rank and its gap to the next tier."""
    data = Warehouse(spark, folder)
    return accounts.compute_account_positions(data.profiles, data.rules)


def account_best_tier(spark: SparkSession, folder: str) -> DataFrame:
    """Return each account's best tier per day across all realms it plays in."""
    data = Warehouse(spark, folder)
    return accounts.get_account_best_tier(_get_standings(data), data.accounts)


def lapsing_top_accounts(
    spark: SparkSession, folder: str, lowest_top_tier: str = "Gold", idle_days: int = 3
) -> DataFrame:
    """List accounts that were recently in a high tier and have stopped logging in."""
    data = Warehouse(spark, folder)
    return accounts.find_lapsing_top_accounts(
        data.profiles, data.rules, lowest_top_tier, idle_days
    )


def tier_audit_sample(
    spark: SparkSession, folder: str, size: int = 20, seed: int = 1
) -> DataFrame:
    """Draw a stratified random sample of equal size per realm, day and tier."""
    return accounts.sample_tiers_for_audit(
        _get_standings(Warehouse(spark, folder)), size, seed
    )


def tier_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Count day-over-day tier transitions."""
    return movement.count_tier_transitions(_get_standings(Warehouse(spark, folder)))


def tier_forecast(spark: SparkSession, folder: str, horizon: int = 30) -> DataFrame:
    """Forecast the tier distribution for each starting tier from the observed transitions."""
    data = Warehouse(spark, folder)
    return movement.forecast_tiers(
        movement.count_tier_transitions(_get_standings(data)), data.rules, horizon
    )


def tier_grace_period(spark: SparkSession, folder: str, patience: int = 3) -> DataFrame:
    """Apply a grace period to demotions to stabilise player-facing tiers."""
    data = Warehouse(spark, folder)
    return movement.apply_tier_grace_period(_get_standings(data), data.rules, patience)


def tier_change_causes(spark: SparkSession, folder: str) -> DataFrame:
    """Attribute tier changes to account behaviour or to a shift in the cuts."""
    data = Warehouse(spark, folder)
    return movement.attribute_tier_changes(data.profiles, data.rules)


def weight_sensitivity(
    spark: SparkSession, folder: str, factors: Sequence[int] = (0, 2)
) -> DataFrame:
    """Count the accounts that would change tier if a single weight were scaled by each factor."""
    data = Warehouse(spark, folder)
    return what_if.weight_sensitivity(data.profiles, data.rules, factors)


def rule_change_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Preview the tier transitions that two proposed rule fixes would cause."""
    data = Warehouse(spark, folder)
    return what_if.rule_change_impact(data.profiles, data.rules)


def metric_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each metric's drift from a realm's first day, to detect stale stored cuts."""
    data = Warehouse(spark, folder)
    return drift.compute_metric_drift(data.profiles, data.rules)


def score_shift(spark: SparkSession, folder: str) -> DataFrame:
    """Detect days on which a realm's score distribution shifts abruptly."""
    data = Warehouse(spark, folder)
    return drift.compute_score_shift(data.profiles, data.rules)


def tier_backtest(
    spark: SparkSession, folder: str, day: date = date(2017, 9, 28)
) -> DataFrame:
    """Check whether higher-tier accounts spend and play more in the following week."""
    data = Warehouse(spark, folder)
    return backtest.backtest_tiers(
        data.profiles, data.purchases, data.sessions, data.rules, day
    )


def score_auc(
    spark: SparkSession, folder: str, last: date = date(2017, 9, 28)
) -> DataFrame:
    """Compute each score's AUC for predicting which accounts pay in the following week."""
    data = Warehouse(spark, folder)
    return backtest.compute_score_auc(data.profiles, data.purchases, data.rules, last)


def ticket_priority(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich each ticket with its account's tier as of when the ticket was opened."""
    data = Warehouse(spark, folder)
    return tickets.ticket_priority(data.tickets, _ticket_account_standings(data))


def ticket_queue(
    spark: SparkSession, folder: str, at: datetime = datetime(2017, 10, 4)
) -> DataFrame:
    """Rank each realm's open tickets: highest tier first, then longest wait."""
    data = Warehouse(spark, folder)
    return tickets.ticket_queue(
        data.tickets, _ticket_account_standings(data), data.rules, at
    )


def reply_times_by_tier(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise time to first reply by tier, to check whether higher tiers get faster replies."""
    data = Warehouse(spark, folder)
    return tickets.reply_times_by_tier(data.tickets, _ticket_account_standings(data))


def priority_desk_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Simulate each ticket's change in wait time if the same replies went to higher tiers first."""
    data = Warehouse(spark, folder)
    return desk_replay.priority_desk_replay(
        data.tickets, _ticket_account_standings(data), data.rules
    )


def ticket_backlog_by_tier(
    spark: SparkSession,
    folder: str,
    first_hour: datetime = datetime(2017, 9, 24, 0),
    last_hour: datetime = datetime(2017, 10, 5, 23),
) -> DataFrame:
    """Report the hourly backlog of open tickets per realm and tier, for staffing."""
    data = Warehouse(spark, folder)
    return tickets.ticket_backlog_by_tier(
        data.tickets, _ticket_account_standings(data), first_hour, last_hour
    )


def approx_metric_cuts(
    spark: SparkSession, folder: str, error: float = APPROXIMATE.metric_error
) -> DataFrame:
    """Estimate each metric's cuts and report their rank error."""
    data = Warehouse(spark, folder)
    return estimates.estimate_metric_cuts(data.profiles, data.rules, error)


def approx_tier_cuts(
    spark: SparkSession, folder: str, error: float = APPROXIMATE.tier_error
) -> DataFrame:
    """Estimate the tier cuts and count the accounts misclassified by the approximation."""
    data = Warehouse(spark, folder)
    return estimates.estimate_tier_cuts(data.profiles, data.rules, error)


def approx_week_cuts(
    spark: SparkSession, folder: str, error: float = APPROXIMATE.metric_error
) -> DataFrame:
    """Store daily sketches (the latest day in a separate batch) and merge them into weekly cuts."""
    data = Warehouse(spark, folder)
    table = FolderTable(spark, create_scratch_folder(spark, "sketches"), ("dt",))
    is_latest_day = col("day_id") == lit(newest_day(data.profiles))
    estimates.store_daily_sketches(
        data.profiles.filter(~is_latest_day), table, data.rules, error
    )
    latest_profiles = data.profiles.filter(is_latest_day)
    sketches = estimates.store_daily_sketches(latest_profiles, table, data.rules, error)
    return estimates.estimate_weekly_cuts(sketches, data.rules, error)


def approx_tier_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct accounts in each tier over the last seven days."""
    return estimates.estimate_tier_reach(_get_standings(Warehouse(spark, folder)))


def _ticket_account_standings(data: Warehouse) -> DataFrame:
    """Return the standings of accounts with at least one ticket."""
    return standings(data.profiles, data.rules, of=data.tickets)


def _get_standings(data: Warehouse) -> DataFrame:
    return standings(data.profiles, data.rules)
