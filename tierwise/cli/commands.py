"""Batch CLI commands.

A ``source`` or ``target`` is treated as a path if it contains a slash, otherwise as a catalog table.
``rules`` is a directory containing the three rule tables; if omitted, the standard rules apply.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tierwise.columns import ACCOUNT_DAY_KEY
from tierwise.errors import DataError
from tierwise.functions.clock import DAYS_PER_WEEK, inclusive_date_range
from tierwise.jobs import backfill as backfilling
from tierwise.jobs import feed, frozen_cuts, publish, tier_tables, validation
from tierwise.jobs.audit import audit_publication
from tierwise.jobs.compaction import compact_profiles
from tierwise.jobs.from_logs import publish_from_logs
from tierwise.jobs.late_rows import publish_new_loads
from tierwise.models import lapse
from tierwise.operators.snapshot import select_slices, with_dt
from tierwise.plans.frozen import CutStore
from tierwise.plans.ranking import APPROXIMATE, EXACT, Accuracy, standings
from tierwise.reports.estimates import store_daily_sketches, estimate_weekly_cuts
from tierwise.sources import schemas
from tierwise.sources.scratch import stage
from tierwise.sources.tables import (
    FolderTable,
    open_source,
    open_target,
    validate_no_overlap,
)
from tierwise.sources.versioned import VersionedTable
from tierwise.sources.warehouse import Warehouse, load_rules


def rank_realm_day(
    spark: SparkSession,
    realm: str,
    day: date,
    *,
    source: str,
    target: str,
    rules: str | None = None,
    approximate: bool = False,
    stop_on_nan: bool = False,
) -> None:
    """Rank and publish one realm for one day (the daily job).

    Cut points are exact unless ``--approximate`` is set. NaN metrics are treated as missing unless
    ``--stop-on-nan`` is set, in which case the job fails before writing any output.
    """
    publish.publish_realm_day(
        open_source(spark, source),
        open_target(spark, target),
        load_rules(spark, rules),
        realm,
        day,
        accuracy=APPROXIMATE if approximate else EXACT,
        stop_on_nan=stop_on_nan,
    )


def rank(
    spark: SparkSession,
    *,
    source: str,
    target: str,
    rules: str | None = None,
    realms: Sequence[str] | None = None,
    days: Sequence[date] | None = None,
    metric_error: float = 0.0,
    tier_error: float = 0.0,
    cuts: str | None = None,
) -> None:
    """Rank and publish the given realms and days (all by default) in one run.

    Cut points are exact unless a nonzero relative rank error is set. If ``--cuts`` is given, the
    bin edges and tier cut points used are saved to that directory.
    """
    publish.publish_slices(
        open_source(spark, source),
        open_target(spark, target),
        load_rules(spark, rules),
        realms,
        days,
        accuracy=Accuracy(metric_error, tier_error),
        cut_store=CutStore(spark, cuts) if cuts else None,
    )


def rank_latest_day(
    spark: SparkSession, *, source: str, target: str, rules: str | None = None
) -> None:
    """Rank and publish all realms for the latest snapshot day (the nightly job)."""
    tables = open_source(spark, source), open_target(spark, target)
    publish.publish_latest_day(*tables, load_rules(spark, rules))


def backfill(
    spark: SparkSession,
    first: date,
    last: date,
    *,
    source: str,
    target: str,
    ledger: str,
    rules: str | None = None,
    days_per_step: int = 7,
) -> None:
    """Backfill a date range, skipping slices marked as complete in the ledger directory."""
    tables = (
        open_source(spark, source),
        open_target(spark, target),
        FolderTable(spark, ledger, ()),
    )
    rule_book = load_rules(spark, rules)
    backfilling.backfill(*tables, rule_book, first, last, days_per_step=days_per_step)


def catch_up(
    spark: SparkSession,
    *,
    source: str,
    target: str,
    progress: str,
    rules: str | None = None,
    loaded_before: datetime | None = None,
) -> None:
    """Re-rank slices whose rows have changed since they were recorded in the progress directory."""
    progress_table = FolderTable(spark, progress, ())
    tables = open_source(spark, source), open_target(spark, target), progress_table
    publish_new_loads(*tables, load_rules(spark, rules), loaded_before)


def audit(
    spark: SparkSession, *, source: str, target: str, rules: str | None = None
) -> None:
    """Check that the target has an up-to-date ranking for every source slice, and fail if not."""
    profiles_df = publish.read_profiles(open_source(spark, source))
    published_df = open_target(spark, target).read(schemas.CLASSES)
    report_df = audit_publication(profiles_df, published_df, load_rules(spark, rules))
    failures_df = stage(report_df.filter("status != 'current'"))
    if failure_count := failures_df.count():
        failures_df.show(truncate=False)
        raise DataError(f"{failure_count} slices are not current")


def rank_strict(
    spark: SparkSession,
    *,
    source: str,
    target: str,
    reports: str,
    rules: str | None = None,
) -> None:
    """Publish only slices that pass validation, and append a report on all slices to a directory."""
    tables = (
        open_source(spark, source),
        open_target(spark, target),
        FolderTable(spark, reports, ()),
    )
    validation.publish_valid_slices(*tables, load_rules(spark, rules))


def rank_valid(
    spark: SparkSession,
    *,
    source: str,
    target: str,
    quarantine: str,
    rules: str | None = None,
) -> None:
    """Quarantine invalid rows with a rejection reason, and rank and publish the valid rows."""
    tables = open_source(spark, source), open_target(spark, target)
    quarantine_table = VersionedTable(
        spark, quarantine, validation.QUARANTINE_PARTITION_COLUMNS
    )
    validation.publish_valid_rows(*tables, quarantine_table, load_rules(spark, rules))


def fit_cuts(
    spark: SparkSession, day: date, *, source: str, cuts: str, rules: str | None = None
) -> None:
    """Fit each realm's bin edges and tier cut points on one day and save them to a directory."""
    cut_store = CutStore(spark, cuts)
    frozen_cuts.fit_and_store_cuts(
        open_source(spark, source), cut_store, load_rules(spark, rules), day
    )


def apply_cuts(
    spark: SparkSession,
    fitted_on: date,
    *,
    source: str,
    target: str,
    cuts: str,
    rules: str | None = None,
    days: Sequence[date] | None = None,
) -> None:
    """Score and publish days after the fit date (all by default) using the stored cut points."""
    tables = open_source(spark, source), open_target(spark, target)
    stored_cuts = CutStore(spark, cuts).load(
        fitted_on, load_rules(spark, rules), required=True
    )
    frozen_cuts.publish_with_stored_cuts(*tables, stored_cuts, fitted_on, days)


def compact(spark: SparkSession, *, source: str, target: str) -> None:
    """Deduplicate profiles, writing the most recently loaded row per account, realm and day."""
    compact_profiles(open_source(spark, source), open_target(spark, target))


def seed_profiles(spark: SparkSession, *, source: str, profiles: str) -> None:
    """Initialize the merged profile store from snapshots so the text feed can update it."""
    profile_store = feed.open_profile_store(spark, profiles)
    feed.seed_profiles(
        publish.read_profiles(open_source(spark, source), profile_store), profile_store
    )


def load_feed(spark: SparkSession, delivery: str, *, lines: str, archive: str) -> None:
    """Parse one named delivery of the text feed into accepted and rejected lines."""
    feed.load_feed(
        _read_feed_lines(spark, lines), feed.FeedArchive(spark, archive), delivery
    )


def rank_after_feed(
    spark: SparkSession,
    delivery: str,
    *,
    lines: str,
    archive: str,
    profiles: str,
    table: str,
    rules: str | None = None,
) -> None:
    """Load a feed delivery, merge it into the profiles and publish the affected slices."""
    feed.update_from_feed(
        _read_feed_lines(spark, lines),
        feed.FeedArchive(spark, archive),
        feed.open_profile_store(spark, profiles),
        open_target(spark, table),
        load_rules(spark, rules),
        delivery,
    )


def rank_from_logs(
    spark: SparkSession,
    day: date,
    *,
    logs: str,
    profiles: str,
    target: str,
    rules: str | None = None,
) -> None:
    """Build one day's profiles from a directory of activity logs, then rank and publish them."""
    tables = open_target(spark, profiles), open_target(spark, target)
    publish_from_logs(Warehouse(spark, logs), *tables, load_rules(spark, rules), day)


def publish_standings(
    spark: SparkSession,
    *,
    source: str,
    target: str,
    rules: str | None = None,
    days: Sequence[date] | None = None,
) -> None:
    """Publish one score and class per account, realm and day for ticket routing."""
    tables = open_source(spark, source), open_target(spark, target)
    publish.publish_standings(*tables, load_rules(spark, rules), days)


def update_tier_tables(
    spark: SparkSession,
    days: Sequence[date],
    *,
    source: str,
    current: str,
    history: str,
    rules: str | None = None,
) -> None:
    """Upsert standings for the given days into the current-tier and tier-history directories."""
    rule_book = load_rules(spark, rules)
    current_table = VersionedTable(
        spark, current, tier_tables.CURRENT_PARTITION_COLUMNS
    )
    history_table = VersionedTable(
        spark, history, tier_tables.HISTORY_PARTITION_COLUMNS
    )
    profiles_df = publish.read_profiles(
        open_source(spark, source), current_table, history_table
    )
    new_standings_df = stage(
        standings(select_slices(profiles_df, days=days), rule_book)
    )
    tier_tables.merge_current_tiers(new_standings_df, current_table, rule_book)
    tier_tables.upsert_tier_history(new_standings_df, history_table)


def export_changes(
    spark: SparkSession,
    *,
    source: str,
    export: str,
    rules: str | None = None,
    days: Sequence[date] | None = None,
) -> None:
    """Export tier changes for the given days (all by default), partitioned by day."""
    export_table = FolderTable(spark, export, ("dt",))
    profiles_df = publish.read_profiles(open_source(spark, source), export_table)
    tier_tables.export_tier_changes(
        profiles_df, export_table, load_rules(spark, rules), days
    )


def store_sketches(
    spark: SparkSession,
    days: Sequence[date],
    *,
    source: str,
    sketches: str,
    rules: str | None = None,
    error: float = APPROXIMATE.metric_error,
) -> None:
    """Store daily quantile sketches for the given days, used to estimate weekly cut points."""
    sketch_table = FolderTable(spark, sketches, ("dt",))
    profiles_df = select_slices(
        publish.read_profiles(open_source(spark, source), sketch_table), days=days
    )
    store_daily_sketches(profiles_df, sketch_table, load_rules(spark, rules), error)


def pool_week_cuts(
    spark: SparkSession,
    days: Sequence[date],
    *,
    sketches: str,
    target: str,
    rules: str | None = None,
    error: float = APPROXIMATE.metric_error,
) -> None:
    """Publish cut points estimated from the stored sketches for the week ending on each given day."""
    sketch_table = FolderTable(spark, sketches, ("dt",))
    target_table = open_target(spark, target)
    validate_no_overlap(sketch_table, target_table)
    window_days = inclusive_date_range(
        min(days) - timedelta(days=DAYS_PER_WEEK - 1), max(days)
    )
    weekly_cuts_df = estimate_weekly_cuts(
        select_slices(sketch_table.read(), days=window_days),
        load_rules(spark, rules),
        error,
    )
    target_table.replace(with_dt(select_slices(weekly_cuts_df, days=days)))


def train_lapse(spark: SparkSession, day: date, *, source: str, model: str) -> None:
    """Train a next-week churn model on one day's profiles and save it to a new directory."""
    profiles_df = publish.read_profiles(open_source(spark, source))
    lapse_model = lapse.LapseModel(spark, model)
    lapse_model.train(stage(lapse.build_lapse_examples(profiles_df, day)))
    lapse_model.quality().show()


def score_lapse(
    spark: SparkSession, day: date, *, source: str, model: str, target: str
) -> None:
    """Publish each account's churn probability for the week after a day, using a saved model."""
    target_table = open_target(spark, target)
    features_df = lapse.get_account_measures(
        publish.read_profiles(open_source(spark, source), target_table), day
    )
    scored_df = lapse.LapseModel(spark, model).score(features_df)
    target_table.replace(with_dt(scored_df.select(*ACCOUNT_DAY_KEY, "lapse_chance")))


def _read_feed_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.FEED).parquet(path)
