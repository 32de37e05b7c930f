"""Entry points that run the batch jobs end to end on a warehouse folder.

Each function takes a Spark session and the folder, writes its tables to a new scratch folder on
shared storage, and reads back the result. To write to your own tables, call the job directly.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from tierwise.columns import (
    ACCOUNT_DAY_KEY,
    OVERALL_SCORE,
    SCORES,
    SLICE_KEY,
    SLICE_PARTITION_COLUMNS,
)
from tierwise.jobs import feed, frozen_cuts, publish, tier_tables, validation
from tierwise.jobs.audit import audit_publication
from tierwise.jobs.backfill import backfill, read_completed_slices
from tierwise.jobs.compaction import compact_profiles
from tierwise.jobs.from_logs import publish_from_logs
from tierwise.jobs.late_rows import publish_new_loads, with_first_classes
from tierwise.operators.snapshot import newest_day
from tierwise.plans.frozen import CutStore
from tierwise.plans.ranking import APPROXIMATE, Accuracy, standings
from tierwise.sources import schemas
from tierwise.sources.scratch import stage, create_scratch_folder
from tierwise.sources.tables import CatalogTable, FolderTable
from tierwise.sources.versioned import VersionedTable
from tierwise.sources.warehouse import Warehouse

_RESULT_COLUMNS = (*SCORES, "cs_class", "priority_class")
_DELIVERY_NAME = "first"


def rank_realm_day(
    spark: SparkSession, folder: str, realm: str = "SEA", day: date = date(2017, 10, 1)
) -> DataFrame:
    """Run the daily job: rank one realm for one day, reading and writing through the catalog."""
    warehouse = Warehouse(spark, folder)
    source = CatalogTable(spark, f"profiles_{uuid4().hex}", partition_by=())
    warehouse.profiles.createTempView(source.name)
    try:
        with _temp_catalog_table(spark) as target:
            return stage(
                publish.publish_realm_day(source, target, warehouse.rules, realm, day)
            )
    finally:
        spark.catalog.dropTempView(source.name)


def rank_all_slices(spark: SparkSession, folder: str) -> DataFrame:
    """Rank every realm and day with exact cuts, and publish bins, points, scores and tiers."""
    warehouse = Warehouse(spark, folder)
    return publish.publish_slices(
        warehouse.profile_table, _temp_table(spark, "ranking"), warehouse.rules
    )


def approx_rank_all_slices(
    spark: SparkSession,
    folder: str,
    metric_error: float = APPROXIMATE.metric_error,
    tier_error: float = APPROXIMATE.tier_error,
) -> DataFrame:
    """Rank and publish every realm and day with approximate cuts, storing the cuts as well."""
    warehouse = Warehouse(spark, folder)
    return publish.publish_slices(
        warehouse.profile_table,
        _temp_table(spark, "ranking"),
        warehouse.rules,
        accuracy=Accuracy(metric_error, tier_error),
        cut_store=CutStore(spark, create_scratch_folder(spark, "cuts")),
    )


def rank_latest_day(spark: SparkSession, folder: str) -> DataFrame:
    """Run the nightly job: rank and publish all realms for the latest snapshot day."""
    warehouse = Warehouse(spark, folder)
    target = _temp_table(spark, "ranking")
    published = publish.publish_latest_day(
        warehouse.profile_table, target, warehouse.rules
    )
    return published.select("record_id", *ACCOUNT_DAY_KEY, *_RESULT_COLUMNS)


def backfill_with_restart(
    spark: SparkSession,
    folder: str,
    first: date = date(2017, 9, 25),
    stopped_on: date = date(2017, 9, 28),
    last: date = date(2017, 10, 2),
) -> DataFrame:
    """Simulate an interrupted backfill, resume it and summarize each slice.

    The first run leaves ``stopped_on`` written but not recorded in the ledger.
    """
    warehouse = Warehouse(spark, folder)
    source = warehouse.profile_table
    rules = warehouse.rules
    target = _temp_table(spark, "ranking")
    ledger = _temp_table(spark, "ledger", ())

    backfill(
        source, target, ledger, rules, first, stopped_on - timedelta(days=1), run=1
    )
    publish.publish_slices(source, target, rules, days=[stopped_on])
    backfill(source, target, ledger, rules, first, last, run=2)

    by_slice = target.read(schemas.CLASSES).groupBy(*SLICE_KEY)
    summary = by_slice.agg(
        count("*").alias("row_count"),
        count(OVERALL_SCORE).alias("scored_rows"),
        F.sum(OVERALL_SCORE).alias("score_sum"),
        count_if(col("priority_class") == rules.labels[-1]).alias("diamond_rows"),
    )
    return summary.join(read_completed_slices(ledger), list(SLICE_KEY), "left")


def republish_late_rows(
    spark: SparkSession, folder: str, first_run_at: datetime = datetime(2017, 10, 2)
) -> DataFrame:
    """Publish rows loaded before ``first_run_at``, process late arrivals and compare classes."""
    warehouse = Warehouse(spark, folder)
    source = warehouse.profile_table
    rules = warehouse.rules
    target = _temp_table(spark, "ranking")
    progress = _temp_table(spark, "progress", ())

    publish_new_loads(source, target, progress, rules, loaded_before=first_run_at)
    initial = stage(
        target.read(schemas.CLASSES).select("record_id", *SLICE_KEY, "priority_class")
    )
    changed_slices = publish_new_loads(source, target, progress, rules)
    return with_first_classes(
        target.read(schemas.CLASSES).drop("cs_class"), initial, changed_slices
    )


def publication_audit(
    spark: SparkSession, folder: str, published_at: datetime = datetime(2017, 10, 2)
) -> DataFrame:
    """Publish rows loaded before ``published_at``, then audit the result for out-of-date slices."""
    warehouse = Warehouse(spark, folder)
    target = _temp_table(spark, "ranking")
    progress = _temp_table(spark, "progress", ())
    publish_new_loads(
        warehouse.profile_table, target, progress, warehouse.rules, published_at
    )
    return audit_publication(
        warehouse.profiles, target.read(schemas.CLASSES), warehouse.rules
    )


def rank_strict_slices(spark: SparkSession, folder: str) -> DataFrame:
    """Publish only the slices that pass validation, and return a report on all slices."""
    warehouse = Warehouse(spark, folder)
    target = _temp_table(spark, "ranking")
    reports = _temp_table(spark, "reports", ())
    return validation.publish_valid_slices(
        warehouse.profile_table, target, reports, warehouse.rules
    )


def rank_with_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine invalid rows and rank the rest; return every input row with a reason or class."""
    warehouse = Warehouse(spark, folder)
    published, quarantined = validation.publish_valid_rows(
        warehouse.profile_table,
        _temp_table(spark, "ranking"),
        _temp_versioned_table(
            spark, "quarantine", validation.QUARANTINE_PARTITION_COLUMNS
        ),
        warehouse.rules,
    )
    return quarantined.select("record_id", *ACCOUNT_DAY_KEY, "reason").unionByName(
        published.select(
            "record_id", *ACCOUNT_DAY_KEY, OVERALL_SCORE, "priority_class"
        ),
        allowMissingColumns=True,
    )


def score_frozen_cuts(
    spark: SparkSession, folder: str, fitted_on: date = date(2017, 9, 30)
) -> DataFrame:
    """Fit and store cuts on one day, then score later days with the stored cuts."""
    warehouse = Warehouse(spark, folder)
    source = warehouse.profile_table
    rules = warehouse.rules
    store = CutStore(spark, create_scratch_folder(spark, "cuts"))
    target = _temp_table(spark, "scores")
    frozen_cuts.fit_and_store_cuts(source, store, rules, fitted_on)
    cuts = store.load(fitted_on, rules)
    return frozen_cuts.publish_with_stored_cuts(source, target, cuts, fitted_on)


def feed_load(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the text feed into typed rows, quarantining malformed lines."""
    return feed.load_feed(
        Warehouse(spark, folder).feed, _temp_feed_archive(spark), _DELIVERY_NAME
    ).drop("dt")


def feed_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the feed's upserts and deletes to the stored profiles."""
    warehouse = Warehouse(spark, folder)
    profiles = feed.open_profile_store(spark, create_scratch_folder(spark, "profiles"))
    feed.seed_profiles(warehouse.profiles, profiles)
    feed.merge_feed(
        feed.load_feed(warehouse.feed, _temp_feed_archive(spark), _DELIVERY_NAME),
        profiles,
        _DELIVERY_NAME,
    )
    return feed.read_merged_profiles(profiles)


def rank_after_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Load the feed, merge it into the profiles and publish the affected slices."""
    warehouse = Warehouse(spark, folder)
    profiles = feed.open_profile_store(spark, create_scratch_folder(spark, "profiles"))
    feed.seed_profiles(warehouse.profiles, profiles)
    with _temp_catalog_table(spark) as target:
        tables = _temp_feed_archive(spark), profiles, target
        published = feed.update_from_feed(
            warehouse.feed, *tables, warehouse.rules, _DELIVERY_NAME
        )
        return stage(published.select(*ACCOUNT_DAY_KEY, *_RESULT_COLUMNS))


def rank_from_logs(
    spark: SparkSession, folder: str, day: date = date(2017, 10, 1)
) -> DataFrame:
    """Build one day's profiles from the activity logs, then rank and publish them."""
    warehouse = Warehouse(spark, folder)
    profiles = _temp_table(spark, "profiles")
    ranking = _temp_table(spark, "ranking")
    published = publish_from_logs(warehouse, profiles, ranking, warehouse.rules, day)
    return published.select(*ACCOUNT_DAY_KEY, *_RESULT_COLUMNS)


def profile_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate snapshots by account, realm and day, and report version and delivery counts."""
    compacted = compact_profiles(
        Warehouse(spark, folder).profile_table, _temp_table(spark, "profiles")
    )
    return compacted.select(
        *ACCOUNT_DAY_KEY, "record_id", "loaded_at", "versions", "deliveries"
    )


def current_tier_upsert(
    spark: SparkSession, folder: str, loaded_through: date = date(2017, 10, 1)
) -> DataFrame:
    """Load the current tier table through ``loaded_through``, then upsert the later days."""
    warehouse = Warehouse(spark, folder)
    table = _temp_versioned_table(
        spark, "current-tiers", tier_tables.CURRENT_PARTITION_COLUMNS
    )
    all_standings = stage(standings(warehouse.profiles, warehouse.rules))
    is_initial_load = col("day_id") <= lit(loaded_through)
    for batch in (
        all_standings.filter(is_initial_load),
        all_standings.filter(~is_initial_load),
    ):
        tier_tables.merge_current_tiers(batch, table, warehouse.rules)
    return table.read()


def tier_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build the tier history for all days except the latest, then upsert that day."""
    warehouse = Warehouse(spark, folder)
    table = _temp_versioned_table(
        spark, "tier-history", tier_tables.HISTORY_PARTITION_COLUMNS
    )
    all_standings = stage(standings(warehouse.profiles, warehouse.rules))
    is_latest_day = col("day_id") == lit(newest_day(all_standings))
    for batch in (
        all_standings.filter(~is_latest_day),
        all_standings.filter(is_latest_day),
    ):
        tier_tables.upsert_tier_history(batch, table)
    return tier_tables.read_tier_history(table)


def tier_change_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export daily tier changes, including new and removed accounts, for the ticket system."""
    warehouse = Warehouse(spark, folder)
    target = _temp_table(spark, "tier-changes", ("dt",))
    return tier_tables.export_tier_changes(warehouse.profiles, target, warehouse.rules)


def _temp_table(
    spark: SparkSession,
    label: str,
    partition_by: tuple[str, ...] = SLICE_PARTITION_COLUMNS,
) -> FolderTable:
    return FolderTable(spark, create_scratch_folder(spark, label), partition_by)


def _temp_versioned_table(
    spark: SparkSession, label: str, partition_by: tuple[str, ...]
) -> VersionedTable:
    return VersionedTable(spark, create_scratch_folder(spark, label), partition_by)


@contextmanager
def _temp_catalog_table(spark: SparkSession) -> Iterator[CatalogTable]:
    """Yield a uniquely named catalog table and drop it on exit."""
    table = CatalogTable(
        spark, f"ranking_{uuid4().hex}", create_scratch_folder(spark, "ranking")
    )
    try:
        yield table
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table.name}")


def _temp_feed_archive(spark: SparkSession) -> feed.FeedArchive:
    return feed.FeedArchive(spark, create_scratch_folder(spark, "feed"))
