"""Build the daily profile measures from the activity logs.

Each builder returns one row per account, realm and snapshot day, starting from the account's first
event. Events delivered more than once are deduplicated, and arrival times are ignored.
"""

from __future__ import annotations

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, lower, trim

from tierwise.columns import (
    ACCOUNT_KEY,
    ACCOUNT_DAY_KEY,
    DAYS_SINCE_METRICS,
    MEASURES,
    NEVER,
)
from tierwise.functions.clock import whole_seconds_between
from tierwise.measures.windows import LONGEST_WINDOW_DAYS, Period, total
from tierwise.sources.warehouse import Warehouse

_MONEY_TYPE = "DECIMAL(28,2)"


def build_purchase_measures(purchases: DataFrame, period: Period) -> DataFrame:
    """Compute 1-, 7-, 30-day and lifetime spend net of refunds, and days since the last payment."""
    events = period.events(purchases, "paid_at", "purchase_id", "amount")
    daily_totals = period.per_day(
        events.filter("amount IS NOT NULL").distinct(),
        "sum(amount) AS amount",
        "max(event_day) FILTER (WHERE amount > 0) AS last_paid",
    )
    return period.roll_up(
        daily_totals,
        f"coalesce(datediff(day_id, max(last_paid)), {NEVER}) AS days_since_last_purchase",
        *(
            f"CAST({total('amount', n)} AS {_MONEY_TYPE}) AS purchased_{n}d_amt"
            for n in (1, 7, 30)
        ),
        f"CAST(sum(amount) AS {_MONEY_TYPE}) AS purchased_total_amt",
    )


def build_play_measures(sessions: DataFrame, period: Period) -> DataFrame:
    """Compute sessions, battles, titles, session duration and multiplayer share over 7 and 30 days.

    Sessions that have no end time, or end before they start, are excluded only from duration.
    """
    duration_seconds = whole_seconds_between(col("started_at"), col("ended_at")).alias(
        "seconds"
    )
    events = period.events(
        sessions,
        "started_at",
        "session_id",
        "battles",
        "mplayer_battles",
        duration_seconds,
    )
    daily_totals = period.per_day(
        events.distinct(),
        "max(event_day) AS last_played",
        "count(*) AS sessions",
        "count(seconds) AS timed_sessions",
        "count_if(mplayer_battles > 0) AS mplayer_sessions",
        "sum(seconds) AS seconds",
        "sum(battles) AS battles",
        "sum(mplayer_battles) AS mplayer_battles",
    )
    agg_exprs = [
        "datediff(day_id, max(last_played)) AS days_since_last_login",
        f"{total('mplayer_battles', 7)} AS mplayer_battles_7d_cnt",
        _ratio_sql(
            total("mplayer_sessions", 30),
            total("sessions", 30),
            "prop_of_mplayer_sessions_30d",
        ),
    ]
    for n in (7, 30):
        denominator = f"60 * {total('timed_sessions', n)}"
        agg_exprs += [
            f"{total('sessions', n)} AS sessions_{n}d_cnt",
            f"{total('battles', n)} AS battles_{n}d_cnt",
            _ratio_sql(
                total("seconds", n), denominator, f"avg_session_time_in_mins_{n}d"
            ),
        ]
    title_counts = _count_distinct_titles(sessions, period)
    play_measures = (
        period.roll_up(daily_totals, *agg_exprs)
        .join(title_counts, list(ACCOUNT_DAY_KEY), "left")
        .fillna(0)
    )
    return play_measures.select(
        *ACCOUNT_DAY_KEY, *(name for name in MEASURES if name in play_measures.columns)
    )


def build_social_measures(
    posts: DataFrame, accounts: DataFrame, period: Period
) -> DataFrame:
    """Count lifetime forum posts and referrals, crediting referrals to the referrer's home realm."""
    post_events = (
        period.events(posts, "posted_at", "post_id")
        .filter("spa_key IS NOT NULL")
        .distinct()
    )
    referred_accounts = accounts.filter("referrer_key != spa_key")
    referral_events = period.events(referred_accounts, "registered_at", "referrer_key")
    home_realms = accounts.filter("realm_code IS NOT NULL").select(*ACCOUNT_KEY)
    daily_referrals = (
        period.per_day(
            referral_events,
            "0L AS posts",
            "count(*) AS referrals",
            keys=["referrer_key"],
        )
        .withColumnRenamed("referrer_key", "spa_key")
        .join(home_realms, "spa_key")
    )
    daily_totals = period.per_day(
        post_events, "count(*) AS posts", "0L AS referrals"
    ).unionByName(daily_referrals)
    return period.roll_up(
        daily_totals,
        "sum(posts) AS post_total_cnt",
        "sum(referrals) AS num_referrals_total",
    )


def build_support_measures(tickets: DataFrame, period: Period) -> DataFrame:
    """Compute measures of recent tickets and support interactions (openings and later replies)."""
    valid_replies_sql = (
        "coalesce(filter(reply_times, reply -> reply >= opened_at), array())"
    )
    interactions = (
        tickets.filter("spa_key IS NOT NULL")
        .selectExpr(
            "ticket_id",
            *ACCOUNT_KEY,
            f"array_prepend({valid_replies_sql}, opened_at) AS times",
        )
        .distinct()
        .selectExpr(*ACCOUNT_KEY, "posexplode(times) AS (turn, happened_at)")
    )
    daily_totals = period.per_day(
        period.events(interactions, "happened_at", "turn"),
        "count_if(turn = 0) AS tickets",
        "count(*) AS interactions",
        "max(event_day) AS last_contact",
    )
    return period.roll_up(
        daily_totals,
        f"{total('tickets', 7)} AS tickets_7d",
        "datediff(day_id, max(last_contact)) AS days_since_last_cs_interaction",
        "sum(interactions) AS num_of_cs_inter_total",
        "count_if(age < 30) / 30 AS rate_of_cs_inter_30d",
    )


def build_profiles_from_logs(warehouse: Warehouse, period: Period) -> DataFrame:
    """Join all four builders' output into full profiles, filling nulls with ``NEVER`` or 0."""
    measure_dfs = (
        build_purchase_measures(warehouse.purchases, period),
        build_play_measures(warehouse.sessions, period),
        build_social_measures(warehouse.posts, warehouse.accounts, period),
        build_support_measures(warehouse.tickets, period),
    )
    joined = reduce(
        lambda left, right: left.join(right, list(ACCOUNT_DAY_KEY), "full"), measure_dfs
    )
    return (
        joined.fillna(NEVER, list(DAYS_SINCE_METRICS))
        .fillna(0)
        .select(*ACCOUNT_DAY_KEY, *MEASURES)
    )


def _count_distinct_titles(sessions: DataFrame, period: Period) -> DataFrame:
    """Count distinct titles per account without collecting them, as cardinality is unbounded."""
    keys = [*ACCOUNT_KEY, "title"]
    is_recent = col("event_day") > lit(
        period.first - timedelta(days=LONGEST_WINDOW_DAYS)
    )
    events = period.events(sessions, "started_at", lower(trim("title")).alias("title"))
    daily_titles = period.per_day(
        events.filter(is_recent).filter("title != ''"), "1 AS played", keys=keys
    )
    return (
        period.roll_up(daily_titles, "min(age) AS age", keys=keys)
        .groupBy(*ACCOUNT_DAY_KEY)
        .agg(*(expr(f"count_if(age < {n}) AS titles_played_{n}d_cnt") for n in (7, 30)))
    )


def _ratio_sql(numerator: str, denominator: str, alias: str) -> str:
    return f"coalesce(try_divide({numerator}, {denominator}), 0D) AS {alias}"
