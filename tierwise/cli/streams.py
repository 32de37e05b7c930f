"""Streaming CLI commands.

Each command streams Parquet files from ``landing`` and writes its tables and checkpoints under
``out``. With a trigger ``interval`` such as ``"5 minutes"``, it runs until stopped. Without one, it
processes the available files and exits, which suits scheduled runs.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import SparkSession

from tierwise.errors import TableError
from tierwise.plans.frozen import CutStore
from tierwise.sources import schemas
from tierwise.sources.tables import open_target
from tierwise.sources.warehouse import load_rules
from tierwise.streaming import activity, feed, routing, snapshots
from tierwise.streaming.runs import StreamRun, read_file_stream, await_queries


def stream_scores(
    spark: SparkSession,
    landing: str,
    out: str,
    *,
    cuts: str,
    fitted_on: date,
    rules: str | None = None,
    interval: str | None = None,
) -> None:
    """Score incoming feed lines using the cut points stored for the given fit date."""
    stored_cuts = CutStore(spark, cuts).load(
        fitted_on, load_rules(spark, rules), required=True
    )
    lines_df = read_file_stream(spark, landing, schemas.FEED)
    await_queries(
        feed.score_lines(lines_df, StreamRun(spark, out, interval), stored_cuts)
    )


def stream_profiles(
    spark: SparkSession, landing: str, out: str, *, interval: str | None = None
) -> None:
    """Upsert incoming feed lines into a live profile table."""
    lines_df = read_file_stream(spark, landing, schemas.FEED)
    await_queries(feed.upsert_profiles(lines_df, StreamRun(spark, out, interval)))


def stream_ranking(
    spark: SparkSession,
    landing: str,
    out: str,
    *,
    rules: str | None = None,
    interval: str | None = None,
) -> None:
    """Update the ranking as snapshot files arrive."""
    profiles_df = read_file_stream(spark, landing, schemas.PROFILES)
    run = StreamRun(spark, out, interval)
    await_queries(
        snapshots.rank_arriving_slices(profiles_df, run, load_rules(spark, rules))
    )


def stream_alerts(
    spark: SparkSession,
    landing: str,
    out: str,
    *,
    cuts: str,
    fitted_on: date,
    rules: str | None = None,
    interval: str | None = None,
) -> None:
    """Write an alert whenever an incoming snapshot row changes an account's tier."""
    stored_cuts = CutStore(spark, cuts).load(
        fitted_on, load_rules(spark, rules), required=True
    )
    profiles_df = read_file_stream(spark, landing, schemas.PROFILES)
    run = StreamRun(spark, out, interval)
    await_queries(
        snapshots.alert_on_tier_changes(profiles_df, run, stored_cuts, fitted_on)
    )


def stream_loads(
    spark: SparkSession,
    landing: str,
    out: str,
    *,
    rules: str | None = None,
    interval: str | None = None,
) -> None:
    """Maintain an hourly ingestion report for incoming snapshot rows."""
    profiles_df = read_file_stream(spark, landing, schemas.PROFILES)
    run = StreamRun(spark, out, interval)
    await_queries(snapshots.monitor_loads(profiles_df, run, load_rules(spark, rules)))


def stream_spending(
    spark: SparkSession, landing: str, out: str, *, interval: str | None = None
) -> None:
    """Maintain one-day and seven-day spending totals from incoming purchases."""
    purchases_df = read_file_stream(spark, landing, schemas.PURCHASES)
    await_queries(
        activity.track_spending(purchases_df, StreamRun(spark, out, interval))
    )


def stream_play(
    spark: SparkSession, landing: str, out: str, *, interval: str | None = None
) -> None:
    """Aggregate incoming sessions into daily play totals, storing late sessions separately."""
    sessions_df = read_file_stream(spark, landing, schemas.SESSIONS)
    await_queries(
        activity.total_daily_play(sessions_df, StreamRun(spark, out, interval))
    )


def stream_tickets(
    spark: SparkSession,
    landing: str,
    out: str,
    *,
    purchases: str,
    standings: str,
    interval: str | None = None,
) -> None:
    """Route incoming tickets using published standings and purchases from a second directory."""
    tickets_df = read_file_stream(spark, landing, schemas.TICKETS)
    purchases_df = read_file_stream(spark, purchases, schemas.PURCHASES)
    standings_table = open_target(spark, standings)
    if standings_table.read(schemas.STANDINGS).isEmpty():
        raise TableError(f"no standings were published in {standings}")
    await_queries(
        routing.route_tickets(
            tickets_df, purchases_df, StreamRun(spark, out, interval), standings_table
        )
    )
