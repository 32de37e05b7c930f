"""Rank trade customers into tiers per region, using spending metrics only."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, expr, lit, to_date

from tierwise.columns import NEVER, SLICE_KEY
from tierwise.functions.formulas import is_finite
from tierwise.operators.lookup import lookup
from tierwise.plans.ranking import score_profiles, with_tiers
from tierwise.rules import RuleBook
from tierwise.sources.scratch import stage

_SCORE_COLUMN = "score_monetization"
_SPEND_WINDOWS = {"purchased_1d_amt": 1, "purchased_7d_amt": 7, "purchased_30d_amt": 30}
_RECENT_DAYS = 365


def build_spending_profiles(
    customers: DataFrame,
    orders: DataFrame,
    nations: DataFrame,
    regions: DataFrame,
    day: date,
) -> DataFrame:
    """Build one profile per customer from orders before ``day``, using the region as the realm."""
    valid_orders = orders.filter(is_finite("o_totalprice")).select(
        col("o_custkey").alias("spa_key"),
        datediff(lit(day), to_date("o_orderdate")).alias("age"),
        col("o_totalprice").cast("decimal(28,2)").alias("amount"),
    )
    spending = (
        valid_orders.filter("age >= 1")
        .groupBy("spa_key")
        .agg(
            expr(
                f"min(age) FILTER (WHERE age <= {_RECENT_DAYS}) AS days_since_last_purchase"
            ),
            F.sum("amount").alias("purchased_total_amt"),
            *(
                expr(f"sum(amount) FILTER (WHERE age <= {days}) AS {name}")
                for name, days in _SPEND_WINDOWS.items()
            ),
        )
    )
    region_lookup = nations.join(
        regions, col("n_regionkey") == col("r_regionkey")
    ).selectExpr("n_nationkey AS c_nationkey", "r_name AS realm_code")
    return (
        lookup(customers, region_lookup, ["c_nationkey"])
        .select(
            col("c_custkey").alias("spa_key"), "realm_code", lit(day).alias("day_id")
        )
        .join(spending, "spa_key", "left")
        .fillna(NEVER, ["days_since_last_purchase"])
        .fillna(0, ["purchased_total_amt", *_SPEND_WINDOWS])
    )


def rank_by_spending(profiles: DataFrame, rules: RuleBook) -> DataFrame:
    """Assign tiers to spending profiles by monetization score, using the default rules."""
    spending_rules = rules.for_group(_SCORE_COLUMN)
    exact_total = col("purchased_total_amt").cast("decimal(28,2)")
    scored = score_profiles(
        stage(profiles.withColumn("total", exact_total)), spending_rules
    )
    projected = scored.select(
        "spa_key", *SLICE_KEY, "days_since_last_purchase", "total", _SCORE_COLUMN
    )
    return with_tiers(projected, spending_rules).selectExpr(
        "spa_key AS c_custkey",
        "realm_code AS r_name",
        "int(days_since_last_purchase) AS days_since_last_purchase",
        "total AS purchased_total_amt",
        _SCORE_COLUMN,
        "cs_class",
        "priority_class",
    )
