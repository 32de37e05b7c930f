"""Replay ticket history as a priority queue, serving higher tiers first at the same reply times.

Each historical first reply is a *slot* that serves one waiting ticket. The queue is not simulated
sequentially, since that would process a realm's entire history in a single task. Tickets at or
above a given class take every slot at which one of them is waiting, so the number of slots they
leave idle is the running maximum of cumulative slots minus their cumulative arrivals. Running sums
and maxima therefore determine the class and queue position that each slot serves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tierwise.columns import ACCOUNT_KEY
from tierwise.functions.clock import seconds_between
from tierwise.functions.rule_columns import class_number
from tierwise.operators.running import with_preceding_max, with_preceding_sum
from tierwise.reports.tickets import FIRST_REPLY_SQL, with_priority
from tierwise.rules import RuleBook
from tierwise.sources.scratch import stage

_TICKET_OUTPUT_COLUMNS = (
    "ticket_id",
    "realm_code",
    "opened_at",
    "priority_class",
    "first_reply_at",
)


def priority_desk_replay(
    tickets: DataFrame, standings: DataFrame, rules: RuleBook
) -> DataFrame:
    """Compute each ticket's reply time under priority and FIFO ordering within its realm.

    ``seconds_gained`` is the time saved relative to FIFO. Unanswered tickets are not queued.
    """
    ticket_replies = tickets.selectExpr(
        "ticket_id", *ACCOUNT_KEY, "opened_at", f"{FIRST_REPLY_SQL} AS first_reply_at"
    )
    classified = stage(
        with_priority(ticket_replies.distinct(), standings).select(
            *_TICKET_OUTPUT_COLUMNS
        )
    )
    queue_events = stage(
        _number_queue_events(classified.dropna(subset="first_reply_at"), rules)
    )

    def assign_reply_slots(output_col: str, *position_cols: str) -> DataFrame:
        join_keys = ["realm_code", *position_cols]
        slots = queue_events.filter("is_slot").select(
            *join_keys, col("moment").alias(output_col)
        )
        return (
            queue_events.filter("NOT is_slot")
            .join(slots, join_keys)
            .select("ticket_id", output_col)
        )

    seconds_gained = seconds_between(col("tier_reply_at"), col("fifo_reply_at")).cast(
        "bigint"
    )
    return (
        classified.join(
            assign_reply_slots("tier_reply_at", "level", "tier_turn"),
            "ticket_id",
            "left",
        )
        .join(assign_reply_slots("fifo_reply_at", "fifo_turn"), "ticket_id", "left")
        .withColumn("seconds_gained", seconds_gained)
    )


def _number_queue_events(answered_tickets: DataFrame, rules: RuleBook) -> DataFrame:
    """Assign each arrival and slot a queue position within its class ``level`` and its realm."""
    partition_cols = ["realm_code"]
    order_cols = ["moment", "is_slot", "ticket_id"]
    levels = range(len(rules.labels))
    events = answered_tickets.withColumn(
        "own", class_number(rules, "priority_class")
    ).selectExpr(
        "ticket_id",
        "realm_code",
        "stack(2, opened_at, false, own, first_reply_at, true, NULL) AS (moment, is_slot, own)",
    )
    arrival_flags = {f"opened_{k}": expr(f"int(own >= {k})") for k in levels}
    running_counts = stage(
        with_preceding_sum(
            events,
            partition_cols,
            order_cols,
            slots=expr("int(is_slot)"),
            **arrival_flags,
        )
    )
    slot_surplus = {
        f"idle_{k}": expr(f"IF(is_slot, slots + 1 - opened_{k}, 0)") for k in levels
    }

    # Count preceding tickets at or above each level: opened for an arrival, served for a slot.
    preceding_counts = (f"IF(is_slot, slots - idle_{k}, opened_{k})" for k in levels)
    backlog_flags = (f"int(opened_{k} > slots - idle_{k})" for k in levels)
    return (
        with_preceding_max(running_counts, partition_cols, order_cols, **slot_surplus)
        .withColumn("so_far", expr(f"array({', '.join(preceding_counts)}, 0)"))
        .withColumn(
            "level", expr(f"int(IF(is_slot, {' + '.join(backlog_flags)} - 1, own))")
        )
        .selectExpr(
            *partition_cols,
            *order_cols,
            "level",
            "so_far[level] - so_far[level + 1] AS tier_turn",
            "so_far[0] AS fifo_turn",
        )
    )
