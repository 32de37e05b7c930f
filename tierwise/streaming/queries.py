"""Run the streaming jobs end to end on a warehouse folder.

Each function replays the stored tables through a job, which stops and resumes between deliveries,
and returns the job's output table. To stream from a landing folder, start the job directly.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tierwise.jobs.frozen_cuts import fit_and_store_cuts
from tierwise.jobs.publish import publish_standings
from tierwise.plans.frozen import CutStore, FrozenCuts
from tierwise.sources import schemas
from tierwise.sources.scratch import create_scratch_folder
from tierwise.sources.tables import FolderTable
from tierwise.sources.warehouse import Warehouse
from tierwise.streaming import activity, feed, routing, snapshots
from tierwise.streaming.replay import History, replay

_DEFAULT_FIT_DATE = date(2017, 9, 30)


def stream_frozen_scoring(
    spark: SparkSession, folder: str, fitted_on: date = _DEFAULT_FIT_DATE
) -> DataFrame:
    """Score feed lines against stored cuts as they arrive, without waiting for the nightly run."""
    warehouse = Warehouse(spark, folder)
    run = replay(
        feed.score_lines,
        [_feed_history(warehouse)],
        _load_frozen_cuts(warehouse, fitted_on),
    )
    return feed.read_scored_lines(run)


def stream_feed_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain a table of current profiles from the feed's upserts and deletes."""
    return feed.read_live_profiles(
        replay(feed.upsert_profiles, [_feed_history(Warehouse(spark, folder))])
    )


def stream_slice_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Update the published ranking as snapshot files arrive."""
    warehouse = Warehouse(spark, folder)
    run = replay(
        snapshots.rank_arriving_slices, [_profile_history(warehouse)], warehouse.rules
    )
    return snapshots.read_live_classes(run)


def stream_tier_alerts(
    spark: SparkSession, folder: str, fitted_on: date = _DEFAULT_FIT_DATE
) -> DataFrame:
    """Alert the support desk as soon as an incoming profile moves an account to another tier."""
    warehouse = Warehouse(spark, folder)
    cuts = _load_frozen_cuts(warehouse, fitted_on)
    run = replay(
        snapshots.alert_on_tier_changes, [_profile_history(warehouse)], cuts, fitted_on
    )
    return snapshots.read_tier_alerts(run)


def stream_load_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Count incoming rows that are late or missing a scored metric, per hour and realm."""
    warehouse = Warehouse(spark, folder)
    return snapshots.read_load_report(
        replay(snapshots.monitor_loads, [_profile_history(warehouse)], warehouse.rules)
    )


def stream_spend_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain each account's one-day and seven-day spending from the purchase stream."""
    purchases = _purchase_history(Warehouse(spark, folder))
    return activity.read_spending_windows(replay(activity.track_spending, [purchases]))


def stream_daily_play(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the session stream into daily account totals, storing late sessions separately."""
    sessions = History(
        Warehouse(spark, folder).sessions, schemas.SESSIONS, "received_at"
    )
    return activity.read_daily_play(replay(activity.total_daily_play, [sessions]))


def stream_ticket_routing(spark: SparkSession, folder: str) -> DataFrame:
    """Route incoming tickets by published tier and enrich them with recent purchases."""
    warehouse = Warehouse(spark, folder)
    standings_table = FolderTable(
        spark, create_scratch_folder(spark, "standings"), ("dt",)
    )
    publish_standings(warehouse.profile_table, standings_table, warehouse.rules)
    tickets = History(warehouse.tickets, schemas.TICKETS, "received_at")
    run = replay(
        routing.route_tickets, [tickets, _purchase_history(warehouse)], standings_table
    )
    return routing.read_routed_tickets(run)


def _load_frozen_cuts(warehouse: Warehouse, day: date) -> FrozenCuts:
    store = CutStore(warehouse.spark, create_scratch_folder(warehouse.spark, "cuts"))
    fit_and_store_cuts(warehouse.profile_table, store, warehouse.rules, day)
    return store.load(day, warehouse.rules)


def _profile_history(warehouse: Warehouse) -> History:
    return History(warehouse.profiles, schemas.PROFILES, "loaded_at")


def _feed_history(warehouse: Warehouse) -> History:
    return History(warehouse.feed, schemas.FEED, "received_at")


def _purchase_history(warehouse: Warehouse) -> History:
    return History(warehouse.purchases, schemas.PURCHASES, "received_at")
