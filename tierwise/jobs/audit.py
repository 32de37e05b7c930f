"""Audit a published ranking against the current profiles without recomputing it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, expr, lag

from tierwise.columns import SLICE_KEY
from tierwise.rules import RuleBook

_STATUS_SQL = """
    CASE
        WHEN published_rows = 0 THEN 'unpublished'
        WHEN source_rows = 0 THEN 'orphaned'
        WHEN source_rows != published_rows OR source_digest != published_digest THEN 'stale'
        WHEN classes_overlap THEN 'disordered'
        ELSE 'current'
    END"""

# Summing the hashes is order-independent and, unlike XOR, does not cancel out duplicate rows.
_CHECKSUM_SQL = "sum(CAST(xxhash64(record_id) AS DECIMAL(20,0)))"


def audit_publication(
    profiles: DataFrame, published: DataFrame, rules: RuleBook
) -> DataFrame:
    """Return the source and published row counts and a ``status`` for each slice in either table.

    A slice is ``unpublished`` or ``orphaned`` if it is missing from one table, ``stale`` if the
    records differ, ``disordered`` if a score has a lower class than a lower or equal score, and
    ``current`` otherwise. Both tables are only aggregated, so individual records are not shuffled.
    """
    source_stats = (
        profiles.filter("realm_code IS NOT NULL")
        .groupBy(*SLICE_KEY)
        .agg(expr("count(*) AS source_rows"), expr(f"{_CHECKSUM_SQL} AS source_digest"))
    )
    class_stats = published.groupBy(*SLICE_KEY, "cs_class").agg(
        expr("count(*) AS size"),
        expr(f"{_CHECKSUM_SQL} AS digest"),
        F.min(rules.ranked_score).alias("lowest"),
        F.max(rules.ranked_score).alias("highest"),
    )
    prev_class_max = lag("highest").over(
        Window.partitionBy(*SLICE_KEY).orderBy("cs_class")
    )
    published_stats = (
        class_stats.withColumn("overlaps", prev_class_max >= col("lowest"))
        .groupBy(*SLICE_KEY)
        .agg(
            F.sum("size").alias("published_rows"),
            F.sum("digest").alias("published_digest"),
            bool_or("overlaps").alias("classes_overlap"),
        )
    )
    return (
        source_stats.join(published_stats, list(SLICE_KEY), "full")
        .fillna(0, ["source_rows", "published_rows"])
        .selectExpr(
            *SLICE_KEY, "source_rows", "published_rows", f"{_STATUS_SQL} AS status"
        )
    )
