"""Rank profiles and publish the result, partitioned by day and realm.

Each job overwrites only the slices it ranks, so it is safe to rerun at any time, including after a
failure, and runs for different realms or days do not affect each other's results.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from tierwise.columns import ACCOUNT_DAY_KEY
from tierwise.errors import DataError
from tierwise.operators.snapshot import (
    check_columns,
    has_nan_metric,
    newest_day,
    select_slices,
    with_dt,
)
from tierwise.plans.frozen import CutStore
from tierwise.plans.ranking import EXACT, Accuracy, rank_profiles, standings
from tierwise.rules import RuleBook
from tierwise.sources.tables import (
    Table,
    validate_no_overlap,
    overwrite_partitions_and_read,
)


def read_profiles(source: Table, *targets: Table) -> DataFrame:
    """Read the profile table, validating its columns and that no target would overwrite it."""
    validate_no_overlap(source, *targets)
    return check_columns(source.read())


def publish_slices(
    source: Table,
    target: Table,
    rules: RuleBook,
    realms: Sequence[str] | None = None,
    days: Sequence[date] | None = None,
    *,
    accuracy: Accuracy = EXACT,
    stop_on_nan: bool = False,
    cut_store: CutStore | None = None,
) -> DataFrame:
    """Rank and publish the given realms and days (all by default), then read back the result.

    NaN metrics are treated as missing; with ``stop_on_nan`` they raise ``DataError`` before
    anything is written. The bin edges and tier cuts used are saved to ``cut_store``, if given.
    """
    profiles = select_slices(read_profiles(source, target), realms, days)
    if cut_store:
        validate_no_overlap(source, cut_store.table)
    if stop_on_nan:
        _check_no_nan_metrics(profiles, rules)
    ranking = rank_profiles(profiles, rules, accuracy)
    if cut_store:
        cut_store.save(ranking)
    ranking.publish(target)
    return select_slices(target.read(ranking.rows.schema), realms, days)


def publish_realm_day(
    source: Table,
    target: Table,
    rules: RuleBook,
    realm: str,
    day: date,
    *,
    accuracy: Accuracy = EXACT,
    stop_on_nan: bool = False,
) -> DataFrame:
    """Run the daily job: rank and publish one realm's accounts for one day.

    With exact cuts (the default), a retry on the same input assigns the same tiers.
    """
    return publish_slices(
        source,
        target,
        rules,
        [realm],
        [day],
        accuracy=accuracy,
        stop_on_nan=stop_on_nan,
    )


def publish_latest_day(
    source: Table, target: Table, rules: RuleBook, *, accuracy: Accuracy = EXACT
) -> DataFrame:
    """Run the nightly job: rank and publish all realms for the latest snapshot day."""
    day = newest_day(read_profiles(source, target))
    return publish_slices(
        source, target, rules, days=[day] if day else [], accuracy=accuracy
    )


def publish_standings(
    source: Table, target: Table, rules: RuleBook, days: Sequence[date] | None = None
) -> DataFrame:
    """Publish one score and class per account, realm and day, optionally limited to ``days``."""
    profiles = select_slices(read_profiles(source, target), days=days)
    return select_slices(
        overwrite_partitions_and_read(target, with_dt(standings(profiles, rules))),
        days=days,
    )


def _check_no_nan_metrics(profiles: DataFrame, rules: RuleBook) -> None:
    rankable = profiles.filter("realm_code IS NOT NULL")
    invalid_row = (
        rankable.filter(has_nan_metric(rules)).select(*ACCOUNT_DAY_KEY).first()
    )
    if invalid_row:
        raise DataError("account {} in {} has a NaN metric on {}".format(*invalid_row))
