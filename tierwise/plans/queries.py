"""Entry points for the ranking variants, each taking a Spark session and a warehouse folder."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tierwise.plans import imputed, trade, variants
from tierwise.sources.warehouse import Warehouse


def rank_across_realms(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each day's accounts across all realms, for a shared support desk."""
    warehouse = Warehouse(spark, folder)
    return variants.rank_across_realms(warehouse.profiles, warehouse.rules)


def rank_reweighted(spark: SparkSession, folder: str) -> DataFrame:
    """Rank with the weights of missing metrics redistributed over the rest of their group."""
    warehouse = Warehouse(spark, folder)
    return variants.rank_reweighted(warehouse.profiles, warehouse.rules)


def rank_imputed(spark: SparkSession, folder: str) -> DataFrame:
    """Rank with missing values imputed from the account's earlier snapshots or the slice median."""
    warehouse = Warehouse(spark, folder)
    return imputed.rank_imputed(warehouse.profiles, warehouse.rules)


def rank_order_customers(
    spark: SparkSession, folder: str, day: date = date(2001, 8, 2)
) -> DataFrame:
    """Assign tiers to trade customers within each region by their spending before ``day``."""
    warehouse = Warehouse(spark, folder)
    tables = (
        warehouse.table(name) for name in ("customer", "orders", "nation", "region")
    )
    return trade.rank_by_spending(
        trade.build_spending_profiles(*tables, day), warehouse.rules
    )
