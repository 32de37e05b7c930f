"""As-of join of events to the last known daily state of their key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, date_add, isnull, last, struct

from tierwise.operators.lookup import Lookup


def join_as_of(
    events: DataFrame, event_day: Column, states: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join each event to its key's latest state with a ``day_id`` before the event's day.

    ``states`` has one row per key and day; that day is added as ``state_day``. The lookup runs once
    per key and event day, so window size is bounded by the number of days, not of events.
    """
    value_cols = [name for name in states.columns if name not in (*keys, "day_id")]
    state = struct(col("day_id").alias("state_day"), *value_cols)
    effective_from = date_add("day_id", 1).alias("event_day")
    events = events.withColumn("event_day", event_day)
    event_keys = events.select(*keys, "event_day").dropna().distinct()
    timeline = states.select(*keys, effective_from, state.alias("state")).unionByName(
        event_keys, allowMissingColumns=True
    )
    forward_fill_window = (
        Window.partitionBy(*keys)
        .orderBy("event_day", isnull("state"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    as_of_states = (
        timeline.withColumn(
            "known", last("state", ignorenulls=True).over(forward_fill_window)
        )
        .filter("state IS NULL AND known IS NOT NULL")
        .select(*keys, "event_day", "known.*")
    )
    return (
        Lookup.staged(as_of_states, [*keys, "event_day"])
        .join(events, "left")
        .drop("event_day")
    )
