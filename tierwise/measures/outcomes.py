"""Account activity in the week after a snapshot, used to evaluate the ranking and train models."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, lit, to_date

from tierwise.columns import ACCOUNT_KEY, ACCOUNT_DAY_KEY
from tierwise.functions.clock import DAYS_PER_WEEK, explode_week


def next_week_spending(
    purchases: DataFrame, first_day: date | None, last_day: date
) -> DataFrame:
    """Compute the next week's ``net_spend`` (net of refunds) and ``gross_spend`` (payments only)."""
    events = purchases.select("purchase_id", *ACCOUNT_KEY, "paid_at", "amount")
    sum_exprs = {"net_spend": "amount", "gross_spend": "greatest(amount, 0)"}
    return _aggregate_next_week(events, "paid_at", first_day, last_day, sum_exprs)


def next_week_sessions(
    sessions: DataFrame, first_day: date | None, last_day: date
) -> DataFrame:
    """Count the ``sessions`` started in the week after each snapshot day."""
    events = sessions.select("session_id", *ACCOUNT_KEY, "started_at")
    return _aggregate_next_week(
        events, "started_at", first_day, last_day, {"sessions": "1"}
    )


def next_week_tickets(
    tickets: DataFrame, first_day: date | None, last_day: date
) -> DataFrame:
    """Count the ``tickets`` opened in the week after each snapshot day."""
    events = tickets.select("ticket_id", *ACCOUNT_KEY, "opened_at")
    return _aggregate_next_week(
        events, "opened_at", first_day, last_day, {"tickets": "1"}
    )


def with_outcomes(standings: DataFrame, *outcomes: DataFrame) -> DataFrame:
    """Left-join outcomes to standings on account and day, filling missing outcomes with 0."""
    for outcome in outcomes:
        outcome_cols = [name for name in outcome.columns if name not in ACCOUNT_DAY_KEY]
        standings = standings.join(outcome, list(ACCOUNT_DAY_KEY), "left").fillna(
            0, outcome_cols
        )
    return standings


def _aggregate_next_week(
    events: DataFrame,
    time_col: str,
    first_day: date | None,
    last_day: date,
    sum_exprs: dict[str, str],
) -> DataFrame:
    """Deduplicate events and sum them per account over the week after each snapshot day."""
    lower_bound = lit(str(first_day or date.min)).cast("date")
    event_day = to_date(time_col)
    is_in_range = (event_day > lower_bound) & (
        event_day <= lit(last_day + timedelta(days=DAYS_PER_WEEK))
    )
    return (
        events.filter(is_in_range)
        .distinct()
        .groupBy(*ACCOUNT_KEY, event_day.alias("event_day"))
        .agg(*(F.expr(f"sum({expr}) AS {name}") for name, expr in sum_exprs.items()))
        .withColumn("day_id", explode_week(date_sub("event_day", DAYS_PER_WEEK)))
        .filter(col("day_id").between(lower_bound, lit(last_day)))
        .groupBy(*ACCOUNT_DAY_KEY)
        .agg(*(F.sum(name).alias(name) for name in sum_exprs))
    )
