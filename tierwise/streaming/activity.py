"""Streaming aggregations of account spending and play activity.

Each micro-batch appends partial daily aggregates to a table, and readers sum them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, to_date
from pyspark.sql.streaming import StreamingQuery

from tierwise.columns import ACCOUNT_KEY, ACCOUNT_DAY_KEY
from tierwise.functions.clock import (
    format_month_start,
    explode_week,
    whole_seconds_between,
)
from tierwise.operators.lookup import lookup
from tierwise.operators.snapshot import with_dt
from tierwise.sources import schemas
from tierwise.sources.scratch import stage
from tierwise.sources.tables import FolderTable
from tierwise.sources.versioned import VersionedTable
from tierwise.streaming.runs import (
    BATCH_COLUMN,
    StreamRun,
    deduplicate_by_key,
    write_batch,
)

LATE_AFTER_HOURS = 48

_PLAY_TOTAL_COLUMNS = ("session_count", "battles", "mplayer_battles", "play_seconds")


def track_spending(purchases: DataFrame, run: StreamRun) -> list[StreamingQuery]:
    """Maintain spending totals per account and payment date in the ``spending`` table.

    Purchases count no matter how late they arrive, so the state retains every ID, but nothing else.
    """

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        _spending_table(run).add(
            _aggregate_daily_spending(batch_df), _aggregate_daily_spending, batch_name
        )

    paid_df = purchases.filter("amount IS NOT NULL").select(
        "purchase_id", *ACCOUNT_KEY, "amount", to_date("paid_at").alias("paid_on")
    )
    deduplicated_df = deduplicate_by_key(paid_df, "purchase_id").withColumn(
        "purchase_count", lit(1)
    )
    return [run.each_batch("spending", deduplicated_df, process_batch)]


def read_spending_windows(run: StreamRun) -> DataFrame:
    """Compute one-day and rolling seven-day spending from the ``track_spending`` totals."""
    same_day_sum = "sum(IF(day_id = paid_on, amount, 0))"
    return (
        _spending_table(run)
        .read()
        .withColumn("day_id", explode_week(col("paid_on")))
        .groupBy(*ACCOUNT_DAY_KEY)
        .agg(
            expr("sum(purchase_count) AS purchase_count"),
            expr(f"CAST({same_day_sum} AS DECIMAL(28,2)) AS purchased_1d_amt"),
            expr("CAST(sum(amount) AS DECIMAL(28,2)) AS purchased_7d_amt"),
        )
    )


def total_daily_play(sessions: DataFrame, run: StreamRun) -> list[StreamingQuery]:
    """Aggregate sessions into daily account totals in ``play``, and route late ones to ``late``.

    A session is late if it was received over 48 hours after its start. Files may land in any order:
    sessions are deduplicated against the IDs in the ``seen`` table for the batch's dates, so the
    stream is stateless and needs no watermark.
    """
    seen_table = VersionedTable(run.spark, run.path("seen"), ("dt",))
    is_late = expr(f"received_at > started_at + INTERVAL {LATE_AFTER_HOURS} HOURS")
    measures = {
        "session_count": lit(1),
        "play_seconds": whole_seconds_between(col("started_at"), col("ended_at")),
    }

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        ids_df = batch_df.select("session_id", "dt")
        seen_df = seen_table.read(seen_table.partitions_of(ids_df), ids_df.schema)
        duplicates_df = lookup(
            seen_df, ids_df.select("session_id").distinct(), ["session_id"], "semi"
        )
        new_df = stage(batch_df.distinct().join(duplicates_df, "session_id", "anti"))
        write_batch(
            _late_sessions_table(run),
            new_df.filter(is_late).select(sessions.columns),
            batch_name,
        )
        totals_df = _aggregate_daily_play(new_df.filter(~is_late).withColumns(measures))
        _play_table(run).add(totals_df, _aggregate_daily_play, batch_name)
        # Record the IDs last, so that a retry of a failed batch treats the same sessions as new.
        seen_table.add(new_df.select(ids_df.columns), lambda rows: rows, batch_name)

    dated_df = with_dt(sessions.withColumn("day_id", to_date("started_at")))
    return [run.each_batch("play", dated_df, process_batch)]


def read_daily_play(run: StreamRun) -> DataFrame:
    """Read the totals maintained by ``total_daily_play``, including incomplete days."""
    return _aggregate_daily_play(_play_table(run).read()).drop("dt")


def read_late_sessions(run: StreamRun) -> DataFrame:
    """Read the deduplicated late sessions written by ``total_daily_play``."""
    return _late_sessions_table(run).read(schemas.SESSIONS)


def _aggregate_daily_spending(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*ACCOUNT_KEY, "paid_on").agg(
        format_month_start(col("paid_on")).alias("month"),
        F.sum("purchase_count").alias("purchase_count"),
        F.sum("amount").cast("decimal(28,2)").alias("amount"),
    )


def _aggregate_daily_play(rows: DataFrame) -> DataFrame:
    totals = (
        expr(f"coalesce(sum({name}), 0) AS {name}") for name in _PLAY_TOTAL_COLUMNS
    )
    return rows.groupBy(*ACCOUNT_DAY_KEY, "dt").agg(*totals)


def _spending_table(run: StreamRun) -> VersionedTable:
    return VersionedTable(run.spark, run.path("spending"), ("month",))


def _play_table(run: StreamRun) -> VersionedTable:
    return VersionedTable(run.spark, run.path("play"), ("dt",))


def _late_sessions_table(run: StreamRun) -> FolderTable:
    return FolderTable(run.spark, run.path("late"), (BATCH_COLUMN,))
