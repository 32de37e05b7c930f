"""Compact duplicate and restated snapshot rows to one per account, realm and day.

Rows are shuffled once, range-partitioned by day, realm and account. This co-locates each key's rows
and gives each task few slices, so the deduplicated rows are written without another shuffle. Skewed
keys, such as the one shared by all guests, are partially aggregated across all tasks instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, expr, lag, xxhash64

from tierwise.columns import ACCOUNT_DAY_KEY, LOAD_ORDER, SLICE_KEY
from tierwise.jobs.publish import read_profiles
from tierwise.operators.latest import get_latest_records
from tierwise.operators.snapshot import with_dt
from tierwise.sources.tables import (
    Table,
    rebalance_by_partition,
    overwrite_partitions_and_read,
)

MAX_SKEWED_KEYS = 5000
SKEW_TASK_FRACTION = 0.25

_WRITE_ORDER = ("day_id", "realm_code", "spa_key")


def compact_profiles(source: Table, target: Table) -> DataFrame:
    """Write the most recently loaded row for each key, with all columns, and return the target.

    ``versions`` is the key's distinct record count and ``deliveries`` its total row count. Rows
    with a null account, realm or day are dropped.
    """
    has_key = " AND ".join(f"{name} IS NOT NULL" for name in ACCOUNT_DAY_KEY)
    profiles = read_profiles(source, target).filter(has_key)
    is_skewed = _is_skewed_key(profiles)
    compacted = _compact_with_partial_aggregation(
        profiles.filter(is_skewed)
    ).unionByName(_compact_with_range_partitioning(profiles.filter(~is_skewed)))
    return overwrite_partitions_and_read(target, with_dt(compacted), gather=False)


def _is_skewed_key(profiles: DataFrame) -> Column:
    """Return a predicate matching skewed keys. The estimate affects the plan, not the result."""
    key_hash = xxhash64(*ACCOUNT_DAY_KEY)
    top_keys = expr(f"approx_top_k(key, {MAX_SKEWED_KEYS})")
    total_rows, key_counts = (
        profiles.select(key_hash.alias("key")).agg(F.count("*"), top_keys).first()
    )
    rows_per_task = total_rows / int(
        profiles.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return key_hash.isin(
        [key for key, count in key_counts if count > rows_per_task * SKEW_TASK_FRACTION]
    )


def _compact_with_range_partitioning(profiles: DataFrame) -> DataFrame:
    """Compact rows, reusing one shuffle and sort for the counts, deduplication and write."""
    record_window = Window.partitionBy(*_WRITE_ORDER).orderBy("record_id")
    key_window = record_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_duplicate = col("record_id").eqNullSafe(lag("record_id").over(record_window))
    with_counts = (
        profiles.repartitionByRange(*_WRITE_ORDER)
        .withColumn("_is_copy", is_duplicate)
        .withColumn("versions", count_if(~col("_is_copy")).over(key_window))
        .withColumn("deliveries", F.count("*").over(key_window))
    )
    return get_latest_records(with_counts.drop("_is_copy"), _WRITE_ORDER, LOAD_ORDER)


def _compact_with_partial_aggregation(profiles: DataFrame) -> DataFrame:
    """Compact rows so that each task shuffles one full row per key and only the IDs of the rest."""
    counts = profiles.groupBy(*ACCOUNT_DAY_KEY).agg(
        count_distinct("record_id").alias("versions"), F.count("*").alias("deliveries")
    )
    latest_records = get_latest_records(profiles, ACCOUNT_DAY_KEY, LOAD_ORDER)
    return rebalance_by_partition(
        latest_records.join(counts, list(ACCOUNT_DAY_KEY)), SLICE_KEY
    )
