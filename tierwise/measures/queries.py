"""Entry points for the measure builders, each taking a Spark session and a warehouse folder."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tierwise.measures import logs, reconcile, referrals
from tierwise.measures.windows import Period
from tierwise.operators.snapshot import select_slices
from tierwise.sources.warehouse import Warehouse

_DEFAULT_FIRST_DAY = date(2017, 9, 24)
_DEFAULT_LAST_DAY = date(2017, 10, 3)


def purchase_measures(
    spark: SparkSession,
    folder: str,
    first: date = _DEFAULT_FIRST_DAY,
    last: date = _DEFAULT_LAST_DAY,
) -> DataFrame:
    """Build the daily profile's five spending measures from the purchase log."""
    return logs.build_purchase_measures(
        Warehouse(spark, folder).purchases, Period(first, last)
    )


def play_measures(
    spark: SparkSession,
    folder: str,
    first: date = _DEFAULT_FIRST_DAY,
    last: date = _DEFAULT_LAST_DAY,
) -> DataFrame:
    """Build the daily profile's session, battle and title measures from the session log."""
    return logs.build_play_measures(
        Warehouse(spark, folder).sessions, Period(first, last)
    )


def social_measures(
    spark: SparkSession,
    folder: str,
    first: date = _DEFAULT_FIRST_DAY,
    last: date = _DEFAULT_LAST_DAY,
) -> DataFrame:
    """Build the daily profile's post and referral counts from the forum log and accounts table."""
    warehouse = Warehouse(spark, folder)
    return logs.build_social_measures(
        warehouse.posts, warehouse.accounts, Period(first, last)
    )


def support_measures(
    spark: SparkSession,
    folder: str,
    first: date = _DEFAULT_FIRST_DAY,
    last: date = _DEFAULT_LAST_DAY,
) -> DataFrame:
    """Build the daily profile's four support measures from tickets and their replies."""
    return logs.build_support_measures(
        Warehouse(spark, folder).tickets, Period(first, last)
    )


def snapshot_versus_logs(
    spark: SparkSession, folder: str, day: date = date(2017, 10, 1)
) -> DataFrame:
    """Reconcile each of a day's snapshot measures against the activity logs."""
    warehouse = Warehouse(spark, folder)
    log_profiles = logs.build_profiles_from_logs(warehouse, Period(day, day))
    return reconcile.compare_with_logs(
        select_slices(warehouse.profiles, days=[day]), log_profiles
    )


def referral_downline_value(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the count and revenue of each player's direct and indirect referrals."""
    warehouse = Warehouse(spark, folder)
    return referrals.compute_downline_value(warehouse.accounts, warehouse.purchases)
