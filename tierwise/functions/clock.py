"""Date and ``timestamp_ntz`` arithmetic that is independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_add,
    explode,
    expr,
    hour,
    lit,
    make_dt_interval,
    sequence,
    to_date,
    trunc,
    when,
)

DAYS_PER_WEEK = 7


def timestamp_literal(timestamp: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal."""
    return lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact seconds from start to end, including fractional seconds."""
    return (end - start).cast("decimal(20,6)")


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Return whole seconds from start to end, or null if either is null or end precedes start."""
    return when(end >= start, (end - start).cast("bigint"))


def truncate_to_hour(column: str) -> Column:
    """Truncate a timestamp column to the hour."""
    return to_date(column).cast("timestamp_ntz") + make_dt_interval(hours=hour(column))


def format_month_start(day: Column) -> Column:
    """Return the first day of the month containing ``day`` as a string."""
    return trunc(day, "month").cast("string")


def explode_week(start_date: Column) -> Column:
    """Generate one row for each of the seven days beginning on ``start_date``."""
    return explode(sequence(start_date, date_add(start_date, DAYS_PER_WEEK - 1)))


def is_late_load() -> Column:
    """Check whether a profile row's load date is more than one day after its snapshot date."""
    return expr("datediff(to_date(loaded_at), day_id) > 1")


def inclusive_date_range(start_date: date, end_date: date) -> list[date]:
    """Return all dates from ``start_date`` to ``end_date``, inclusive."""
    return [
        start_date + timedelta(days=offset)
        for offset in range((end_date - start_date).days + 1)
    ]
