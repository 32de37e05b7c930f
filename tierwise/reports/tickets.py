"""Support ticket reports by tier: priorities, queues, reply times and backlog."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    expr,
    greatest,
    isnull,
    least,
    lit,
    make_dt_interval,
    to_date,
)

from tierwise.columns import ACCOUNT_KEY, ACCOUNT_DAY_KEY, OVERALL_SCORE
from tierwise.functions.clock import (
    timestamp_literal,
    seconds_between,
    whole_seconds_between,
)
from tierwise.functions.rule_columns import class_number
from tierwise.operators.as_of import join_as_of
from tierwise.operators.percentiles import compute_exact_percentiles
from tierwise.operators.running import with_preceding_sum
from tierwise.rules import NO_STATUS, RuleBook
from tierwise.sources.scratch import checkpoint, stage

FIRST_REPLY_SQL = "array_min(filter(reply_times, reply -> reply >= opened_at))"

_TICKET_COLUMNS = ("ticket_id", *ACCOUNT_KEY, "opened_at")
_QUEUE_KEY = ("realm_code", "priority_class")
_SECONDS_PER_HOUR = 3600


def with_priority(
    tickets: DataFrame, standings: DataFrame, day: Column | None = None
) -> DataFrame:
    """As-of join each ticket to its account's latest standing before ``day``.

    ``day`` defaults to the date the ticket was opened. Adds ``tier_day``, ``score_overall`` and
    ``priority_class``. Unmatched tickets get the lowest class.
    """
    tier_history = standings.select(*ACCOUNT_DAY_KEY, OVERALL_SCORE, "priority_class")
    day = to_date("opened_at") if day is None else day
    joined = join_as_of(tickets, day, tier_history, ACCOUNT_KEY)
    return joined.withColumnRenamed("state_day", "tier_day").fillna(
        {"priority_class": NO_STATUS}
    )


def ticket_priority(tickets: DataFrame, standings: DataFrame) -> DataFrame:
    """Return each ticket with its account's tier as of when the ticket was opened."""
    classified = with_priority(tickets.select(*_TICKET_COLUMNS).distinct(), standings)
    return classified.select(
        *_TICKET_COLUMNS, "tier_day", OVERALL_SCORE, "priority_class"
    )


def ticket_queue(
    tickets: DataFrame, standings: DataFrame, rules: RuleBook, at: datetime
) -> DataFrame:
    """Rank each realm's open tickets as of ``at`` by highest current tier, then longest wait."""
    as_of = timestamp_literal(at)
    is_open = (col("opened_at") < as_of) & (
        isnull("closed_at") | (col("closed_at") > as_of)
    )
    open_tickets = tickets.filter(is_open).select(*_TICKET_COLUMNS).distinct()
    classified = with_priority(open_tickets, standings, to_date(as_of))
    with_level = classified.withColumn("level", class_number(rules, "priority_class"))
    order_by = [desc("level"), "opened_at", "ticket_id"]
    return with_preceding_sum(
        with_level, ["realm_code"], order_by, ahead=lit(1)
    ).select(
        "ticket_id",
        "realm_code",
        "spa_key",
        "priority_class",
        whole_seconds_between(col("opened_at"), as_of).alias("waited_seconds"),
        (col("ahead") + 1).alias("position"),
    )


def reply_times_by_tier(tickets: DataFrame, standings: DataFrame) -> DataFrame:
    """Compute the mean, median and p90 seconds to first reply per realm and class."""
    wait_seconds = whole_seconds_between(col("opened_at"), expr(FIRST_REPLY_SQL)).alias(
        "wait"
    )
    classified = with_priority(
        tickets.select(*_TICKET_COLUMNS, wait_seconds).distinct(), standings
    )
    wait_times = stage(classified.select(*_QUEUE_KEY, "wait"))
    stats = wait_times.groupBy(*_QUEUE_KEY).agg(
        count("*").alias("ticket_count"),
        count("wait").alias("answered"),
        avg("wait").alias("mean_wait"),
    )
    percentiles = (
        compute_exact_percentiles(
            wait_times, _QUEUE_KEY, "wait", [50, 90], most_values=wait_times.count()
        )
        .groupBy(*_QUEUE_KEY)
        .agg(F.min("value").alias("median_wait"), F.max("value").alias("p90_wait"))
    )
    return stats.join(percentiles, list(_QUEUE_KEY), "left")


def ticket_backlog_by_tier(
    tickets: DataFrame, standings: DataFrame, first_hour: datetime, last_hour: datetime
) -> DataFrame:
    """Count tickets open at the start of each hour and opened during it, per realm and class.

    The backlog is a running sum of open (+1) and close (-1) events, so the cost per ticket does
    not depend on how long it stays open.
    """
    start = timestamp_literal(first_hour)
    max_offset = (last_hour - first_hour) // timedelta(hours=1)

    def to_hour_offset(timestamp_col: str) -> Column:
        hours = seconds_between(start, col(timestamp_col)) / _SECONDS_PER_HOUR
        return greatest(least(hours, lit(max_offset + 1)), lit(-1))

    # ``least`` ignores a null ``closed_at``, so open tickets count as closing after the last hour.
    intervals = with_priority(
        tickets.select(*_TICKET_COLUMNS, "closed_at").distinct(), standings
    ).select(
        *_QUEUE_KEY,
        to_hour_offset("opened_at").alias("opened"),
        to_hour_offset("closed_at").alias("closed"),
    )
    events_sql = """
        stack(3, floor(opened), 1, 0,
                 ceil(opened), 0, 1,
                 ceil(greatest(opened, closed)), 0, -1) AS (hour, arrivals, change)"""
    sum_exprs = [F.sum("arrivals").alias("arrivals"), F.sum("change").alias("change")]
    hourly_events = checkpoint(
        intervals.selectExpr(*_QUEUE_KEY, events_sql)
        .groupBy(*_QUEUE_KEY, "hour")
        .agg(*sum_exprs)
    )
    cumulative_window = Window.partitionBy(*_QUEUE_KEY).orderBy("hour")
    hour_spine = (
        hourly_events.select(*_QUEUE_KEY)
        .distinct()
        .selectExpr(
            "*",
            f"explode(sequence(0, {max_offset})) AS hour",
            "0 AS arrivals",
            "0 AS change",
        )
    )
    return (
        hourly_events.unionByName(hour_spine)
        .groupBy(*_QUEUE_KEY, "hour")
        .agg(*sum_exprs)
        .withColumn("open_tickets", F.sum("change").over(cumulative_window))
        .filter(col("hour").between(0, max_offset))
        .select(
            *_QUEUE_KEY,
            (start + make_dt_interval(hours=col("hour").cast("int"))).alias(
                "hour_start"
            ),
            "open_tickets",
            col("arrivals").alias("new_tickets"),
        )
    )
