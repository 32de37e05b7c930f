"""Compute the value of each player's referral tree, beyond the direct count in the profile."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwise.operators.descendants import aggregate_descendants


def compute_downline_value(accounts: DataFrame, purchases: DataFrame) -> DataFrame:
    """Return the downline size, depth and total spend for every account with referrals."""
    spend_by_account = (
        purchases.select("purchase_id", "spa_key", "amount")
        .distinct()
        .groupBy("spa_key")
        .agg(F.sum("amount").alias("amount"))
    )
    nodes = accounts.join(spend_by_account, "spa_key", "left").selectExpr(
        "spa_key AS node", "referrer_key AS parent", "coalesce(amount, 0) AS amount"
    )
    return (
        aggregate_descendants(nodes)
        .filter("descendants > 0")
        .selectExpr(
            "node AS spa_key",
            "children AS direct_count",
            "descendants AS downline_count",
            "int(depth) AS max_depth",
            "CAST(amount AS DECIMAL(28,2)) AS downline_spend",
        )
    )
