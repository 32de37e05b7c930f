"""Estimate the causal effect of a higher tier on account activity using regression discontinuity.

Accounts just below and just above a tier cutoff are comparable except for their tier. The next
week's outcome is fitted with a linear regression on each side, and the effect is the difference
between the two fits at the cutoff. Comparing the means of the two sides instead would confound the
slope with the effect.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, lit, log1p, to_date

from tierwise.columns import OVERALL_SCORE
from tierwise.functions.clock import DAYS_PER_WEEK
from tierwise.functions.literals import name_at
from tierwise.measures import outcomes
from tierwise.operators.lookup import lookup
from tierwise.plans.ranking import compute_standings_and_tiers
from tierwise.rules import RuleBook
from tierwise.sources.scratch import stage

# Outcomes are transformed with ln(1 + x) so that a few huge accounts do not dominate the estimate.
_OUTCOMES = {
    "log_spend": "gross_spend",
    "log_sessions": "sessions",
    "log_tickets": "tickets",
}
_MIN_CASES_PER_SIDE = 5
_Z_SCORE_95 = 1.96


def estimate_priority_effect(
    profiles: DataFrame,
    purchases: DataFrame,
    sessions: DataFrame,
    tickets: DataFrame,
    rules: RuleBook,
    bandwidth: float,
) -> DataFrame:
    """Estimate the effect at each tier's cutoff per ``outcome``, pooled over all realms and days.

    Compares accounts in the tier and in the class below it whose scores are within ``bandwidth`` of
    their realm's cutoff. Accounts exactly at the cutoff are excluded: inactive accounts share one
    score, and a mass point at the cutoff has no comparable group on the other side. Uses every day
    whose following week is fully covered by the logs. An account's outcome windows overlap, so
    standard errors are clustered by account.
    """
    last_day = _get_last_logged_day(
        paid_at=purchases, started_at=sessions, opened_at=tickets
    )
    last_day -= timedelta(days=DAYS_PER_WEEK)
    standings, tiers = compute_standings_and_tiers(
        profiles.filter(col("day_id") <= lit(last_day)), rules
    )
    first_day = tiers.table.agg(F.min("day_id")).first()[0]
    standings_with_outcomes = outcomes.with_outcomes(
        standings,
        outcomes.next_week_spending(purchases, first_day, last_day),
        outcomes.next_week_sessions(sessions, first_day, last_day),
        outcomes.next_week_tickets(tickets, first_day, last_day),
    )
    near_cutoff_rows = (
        tiers.attach(standings_with_outcomes)
        .selectExpr("*", "posexplode(tier_cuts) AS (tier_no, cut)")
        .withColumn("margin", col(OVERALL_SCORE) - col("cut"))
        .filter("cs_class IN (tier_no, tier_no + 1) AND margin != 0")
        .filter(F.abs("margin") <= bandwidth)
        .select(
            name_at(rules.labels[1:], "tier_no").alias("priority_class"),
            "spa_key",
            "margin",
            *(log1p(column).alias(name) for name, column in _OUTCOMES.items()),
        )
    )
    id_cols = ["priority_class", "spa_key", "margin"]
    observations = stage(near_cutoff_rows).unpivot(
        id_cols, list(_OUTCOMES), "outcome", "y"
    )
    return fit_regression_discontinuity(observations, ["priority_class", "outcome"])


def fit_regression_discontinuity(
    observations: DataFrame, group_cols: list[str]
) -> DataFrame:
    """Estimate each group's discontinuity in ``y`` at ``margin`` 0.

    Standard errors are clustered by account. A side's level and the ``effect`` are null if that
    side has too few observations, or only one distinct margin, to fit a line.
    """
    side_keys = [*group_cols, "above"]
    observations = observations.withColumn("above", col("margin") >= 0)
    can_fit = f"count(*) >= {_MIN_CASES_PER_SIDE} AND max(margin) - min(margin) > 1e-9"
    linear_fits = observations.groupBy(*side_keys).agg(
        F.expr("count(*) AS size"),
        F.expr("avg(margin) AS centre"),
        F.expr("regr_sxx(y, margin) AS spread"),
        F.expr("regr_slope(y, margin) AS slope"),
        F.expr(f"IF({can_fit}, regr_intercept(y, margin), NULL) AS level"),
    )
    # An observation's influence on its side's intercept is its leverage times its residual.
    leverage_sql = "1 / size - try_divide(centre * (margin - centre), spread)"
    influence_sql = (
        f"IF(above, 1, -1) * ({leverage_sql}) * (y - level - slope * margin)"
    )
    return (
        lookup(observations, linear_fits, side_keys)
        .groupBy(*group_cols, "spa_key")
        .agg(
            F.expr("count_if(NOT above) AS cases_below"),
            F.expr("count_if(above) AS cases_above"),
            F.expr("max(level) FILTER (WHERE NOT above) AS level_below"),
            F.expr("max(level) FILTER (WHERE above) AS level_above"),
            F.expr(f"sum({influence_sql}) AS pull"),
        )
        .groupBy(*group_cols)
        .agg(
            count("*").alias("accounts"),
            *(F.sum(name).alias(name) for name in ("cases_below", "cases_above")),
            *(F.max(name).alias(name) for name in ("level_below", "level_above")),
            F.expr("sum(pull * pull) AS variance"),
        )
        .selectExpr("*", "level_above - level_below AS effect")
        .selectExpr(
            "* EXCEPT (variance)",
            "nvl2(effect, sqrt(variance), NULL) AS standard_error",
        )
        .selectExpr(
            "*",
            f"effect - {_Z_SCORE_95}D * standard_error AS low_95",
            f"effect + {_Z_SCORE_95}D * standard_error AS high_95",
        )
    )


def _get_last_logged_day(**logs: DataFrame) -> date:
    """Return the latest day with a received event. Each keyword names its log's time column."""
    max_day_exprs = [
        F.max(to_date(least(time_col, "received_at"))) for time_col in logs
    ]
    max_days = [
        log.agg(expr).first()[0]
        for log, expr in zip(logs.values(), max_day_exprs, strict=True)
    ]
    return max(filter(None, max_days), default=date(1970, 1, 1))
