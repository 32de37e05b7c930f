"""Route incoming tickets by tier, enriched with the account's spend in the preceding 24 hours.

A stream-stream join would match every ticket with every purchase on the shared guest key, and its
state would grow without bound because purchases can arrive arbitrarily late. Instead, both streams
are written to tables. Each micro-batch recomputes only the tickets it can affect and writes only
those that changed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    col,
    collect_set,
    count,
    count_if,
    date_add,
    date_sub,
    expr,
    isnotnull,
    isnull,
    lit,
    to_date,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tierwise.columns import ACCOUNT_KEY
from tierwise.functions.clock import format_month_start
from tierwise.operators.latest import get_latest_records
from tierwise.operators.lookup import Lookup, lookup
from tierwise.operators.running import with_preceding_sum
from tierwise.reports.tickets import with_priority
from tierwise.sources import schemas
from tierwise.sources.scratch import measuring, stage
from tierwise.sources.tables import FolderTable, Table
from tierwise.sources.versioned import VersionedTable
from tierwise.streaming.runs import (
    BATCH_COLUMN,
    StreamRun,
    write_batch,
    pre_deduplicate,
)

_TICKET_COLUMNS = ("ticket_id", *ACCOUNT_KEY, "priority_class", "opened_at", "month")
_ROUTED_SCHEMA = """
    ticket_id bigint, spa_key bigint, realm_code string, priority_class string,
    opened_at timestamp_ntz, month string, recent_purchases bigint, recent_spend decimal(28,2)
"""
_LOOKBACK_DAYS = 3


def route_tickets(
    tickets: DataFrame, purchases: DataFrame, run: StreamRun, standings: Table
) -> list[StreamingQuery]:
    """Write each ticket to ``routed`` under its account's tier and keep its purchase totals current.

    ``standings`` is reloaded for every batch, so a newly published day takes effect immediately.
    The ``payments`` table accumulates the purchase history.
    """
    payments_table = FolderTable(
        run.spark, run.path("payments"), ("month", BATCH_COLUMN)
    )
    routed_table = _routed_tickets_table(run)

    def process_batch(events_df: DataFrame, batch_name: str) -> None:
        batch_df, batch_metrics = measuring(
            stage,
            events_df,
            first_day=F.min(to_date("opened_at")).cast("string"),
            last_day=F.max(to_date("opened_at")).cast("string"),
            reached=_collect_months("paid_at", days_away=1),
        )
        account_lookup = Lookup(batch_df.select(*ACCOUNT_KEY).distinct(), ACCOUNT_KEY)
        payments_df = batch_df.filter("purchase_id IS NOT NULL").select(
            *ACCOUNT_KEY, "paid_at", "amount"
        )
        payments_df = _with_month(payments_df, "paid_at")
        write_batch(payments_table, payments_df, batch_name)

        new_tickets_df = _with_month(
            batch_df.filter("ticket_id IS NOT NULL"), "opened_at"
        )
        first_day, last_day = (
            lit(batch_metrics[bound] or None) for bound in ("first_day", "last_day")
        )
        classified_df = _with_priority_class(
            new_tickets_df, standings.read(schemas.STANDINGS), first_day, last_day
        )
        partitions = {
            p
            for p in routed_table.version().commits
            if p[1] in (batch_metrics["reached"] or [])
        }
        existing_df = stage(
            account_lookup.join(
                routed_table.read(partitions, StructType.fromDDL(_ROUTED_SCHEMA)),
                "semi",
            )
        )
        affected_df, affected_metrics = measuring(
            stage,
            existing_df.select(*_TICKET_COLUMNS).unionByName(classified_df).distinct(),
            months=_collect_months("opened_at", days_away=-1),
        )

        payment_history_df = payments_table.read(payments_df.schema).filter(
            col("month").isin(affected_metrics["months"] or [])
        )
        updated_df = with_recent_payments(
            affected_df, account_lookup.join(payment_history_df, "semi")
        )
        changed_df = updated_df.join(
            existing_df, ["ticket_id", "recent_purchases"], "anti"
        )
        routed_table.add(
            changed_df.select(updated_df.columns),
            _get_latest_ticket_versions,
            batch_name,
        )

    ticket_events_df = tickets.select("ticket_id", *ACCOUNT_KEY, "opened_at")
    purchase_events_df = purchases.filter("amount > 0").select(
        "purchase_id", *ACCOUNT_KEY, "paid_at", "amount"
    )
    all_events_df = pre_deduplicate(ticket_events_df, "ticket_id").unionByName(
        pre_deduplicate(purchase_events_df, "purchase_id"), allowMissingColumns=True
    )
    deduplicated_df = all_events_df.dropDuplicates(["ticket_id", "purchase_id"])
    return [run.each_batch("routing", deduplicated_df, process_batch, reads_once=True)]


def read_routed_tickets(run: StreamRun) -> DataFrame:
    """Read the latest version of each ticket written by ``route_tickets``."""
    return _get_latest_ticket_versions(_routed_tickets_table(run).read()).drop(
        "opened_at", "month"
    )


def with_recent_payments(tickets: DataFrame, payments: DataFrame) -> DataFrame:
    """Add ``recent_purchases`` and ``recent_spend`` for the 24 hours up to ``opened_at``.

    Each is the difference between the account's running totals at the two window boundaries. Both
    boundaries are inclusive: on equal timestamps, the window start (``edge`` -1) sorts before
    payments (0), and the window end (1) sorts after them.
    """
    boundaries_df = tickets.selectExpr(
        "*",
        "stack(2, opened_at - INTERVAL 24 HOURS, -1, opened_at, 1) AS (moment, edge)",
    )
    payment_totals_df = payments.groupBy(
        *ACCOUNT_KEY, col("paid_at").alias("moment")
    ).agg(
        lit(0).alias("edge"),
        count("*").alias("payments"),
        F.sum("amount").alias("amount"),
    )
    running_totals_df = with_preceding_sum(
        boundaries_df.unionByName(payment_totals_df, allowMissingColumns=True),
        ACCOUNT_KEY,
        ["moment", "edge", "ticket_id"],
        payments_before=col("payments"),
        amount_before=col("amount"),
    )
    return (
        running_totals_df.filter("edge != 0")
        .groupBy(*tickets.columns)
        .agg(
            expr("sum(edge * payments_before) AS recent_purchases"),
            expr("CAST(sum(edge * amount_before) AS DECIMAL(28,2)) AS recent_spend"),
        )
    )


def _with_priority_class(
    tickets: DataFrame, standings: DataFrame, first_day: Column, last_day: Column
) -> DataFrame:
    """Add ``priority_class`` from recent standings, falling back to older ones if unmatched.

    The tickets were opened from ``first_day`` through ``last_day``. A standing takes effect the day
    after its date, so standings dated ``last_day`` or later are not read.
    """

    def classify_tickets(tickets_df: DataFrame, date_filter: Column) -> DataFrame:
        account_keys_df = tickets_df.select(*ACCOUNT_KEY).dropna().distinct()
        return with_priority(
            tickets_df,
            lookup(standings.filter(date_filter), account_keys_df, ACCOUNT_KEY, "semi"),
        )

    is_recent = col("day_id") >= date_sub(first_day.cast("date"), _LOOKBACK_DAYS)
    is_effective = col("day_id") < last_day.cast("date")
    is_unmatched = isnull("tier_day") & isnotnull("spa_key")
    first_pass_df = classify_tickets(tickets, is_recent & is_effective)
    classified_df, metrics = measuring(
        stage, first_pass_df, left=count_if(is_unmatched)
    )
    if metrics["left"] and not standings.filter(~is_recent).isEmpty():
        fallback_df = classify_tickets(
            classified_df.filter(is_unmatched).select(tickets.columns), ~is_recent
        )
        classified_df = classified_df.filter(~is_unmatched).unionByName(fallback_df)
    return classified_df.select(*_TICKET_COLUMNS)


def _get_latest_ticket_versions(filings: DataFrame) -> DataFrame:
    """Return each ticket's latest version, ordering by purchase count since it never decreases."""
    return get_latest_records(filings, ["ticket_id"], ["recent_purchases"])


def _routed_tickets_table(run: StreamRun) -> VersionedTable:
    return VersionedTable(run.spark, run.path("routed"), ("priority_class", "month"))


def _with_month(df: DataFrame, timestamp_col: str) -> DataFrame:
    return df.withColumn("month", format_month_start(to_date(timestamp_col)))


def _collect_months(timestamp_col: str, days_away: int) -> Column:
    """Aggregate the distinct months of the rows' dates and those dates offset by ``days_away``."""
    day = to_date(timestamp_col)
    offset_day = date_add(day, days_away)
    return array_union(
        collect_set(format_month_start(day)),
        collect_set(format_month_start(offset_day)),
    )
