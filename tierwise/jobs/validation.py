"""Validate profiles before publishing, by rejecting whole slices or quarantining invalid rows."""

from __future__ import annotations

import math
import sys
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    bool_or,
    count,
    current_timestamp,
    expr,
    isnotnull,
    isnull,
    when,
    zip_with,
)

from tierwise.columns import DAYS_SINCE_METRICS, NEVER, SHARE_METRICS, SLICE_KEY
from tierwise.errors import DataError
from tierwise.functions.formulas import as_double, double_literal
from tierwise.functions.literals import typed_literal, name_at
from tierwise.functions.rule_columns import is_metric_enabled
from tierwise.jobs.publish import read_profiles
from tierwise.operators.snapshot import (
    has_nan_metric,
    get_distinct_slices,
    with_dt,
    semi_join_slices,
)
from tierwise.plans.ranking import rank_profiles
from tierwise.rules import RuleBook
from tierwise.sources.scratch import checkpoint
from tierwise.sources.tables import FolderTable, Table, overwrite_partitions_and_read
from tierwise.sources.versioned import VersionedTable

# Not partitioned by realm, since a row may be quarantined for having a null realm.
QUARANTINE_PARTITION_COLUMNS = ("dt",)

_VIOLATION_TYPES = ("missing", "not_finite", "out_of_range")
_STATUS_SQL = """
    CASE
        WHEN has_nan THEN 'nan_metric'
        WHEN tier_cuts IS NULL THEN 'no_scores'
        WHEN size(array_distinct(tier_cuts)) < size(tier_cuts) THEN 'equal_cuts'
        ELSE 'published'
    END"""


def publish_valid_slices(
    source: Table, target: Table, reports: FolderTable, rules: RuleBook
) -> DataFrame:
    """Publish only the slices that have scores, distinct tier cutoffs and no NaN metrics.

    A rejected slice keeps its previously published data. The run's report, with each slice's
    ``status``, ``input_rows`` and the ``published_rows`` now in the target, is appended to
    ``reports`` and returned.
    """
    profiles = read_profiles(source, target, reports).filter("realm_code IS NOT NULL")
    ranking = rank_profiles(profiles, rules)
    slice_statuses = checkpoint(
        profiles.groupBy(*SLICE_KEY)
        .agg(
            count("*").alias("input_rows"),
            bool_or(has_nan_metric(rules)).alias("has_nan"),
        )
        .join(ranking.tiers.table, list(SLICE_KEY), "left")
        .selectExpr(*SLICE_KEY, f"{_STATUS_SQL} AS status", "input_rows")
    )
    valid_rows = semi_join_slices(
        ranking.rows, slice_statuses.filter("status = 'published'")
    )
    published = overwrite_partitions_and_read(
        target, valid_rows, gather=ranking.is_scattered
    )
    counts = published.groupBy(*SLICE_KEY).agg(count("*").alias("published_rows"))
    report = checkpoint(
        slice_statuses.join(counts, list(SLICE_KEY), "left").fillna(
            0, ["published_rows"]
        )
    )
    reports.append(report.withColumn("reported_at", current_timestamp()))
    return report


def publish_valid_rows(
    source: Table, target: Table, quarantine: VersionedTable, rules: RuleBook
) -> tuple[DataFrame, DataFrame]:
    """Rank and publish valid rows, quarantine the rest, and read back and return both outputs.

    The quarantine holds exactly this run's invalid rows, unchanged, with their ``reason``. A slice
    with no valid rows is removed from the target. Raises ``DataError`` if the output row counts do
    not add up to the input row count.
    """
    profiles = read_profiles(source, target, quarantine)
    is_valid_row = is_valid(rules)
    invalid_rows = profiles.filter(~is_valid_row.eqNullSafe(True)).withColumn(
        "reason", rejection_reason(rules)
    )
    quarantine.commit(with_dt(invalid_rows), replacing=quarantine.version().commits)

    ranking = rank_profiles(profiles.filter(is_valid_row), rules)
    ranking.publish(target)
    slices = checkpoint(get_distinct_slices(profiles))
    target.withdraw(with_dt(slices.subtract(get_distinct_slices(ranking.ladders))))
    published = semi_join_slices(target.read(ranking.rows.schema), slices)
    quarantined = quarantine.read()
    reconcile_row_counts(profiles, published=published, quarantined=quarantined)
    return published, quarantined


def is_valid(rules: RuleBook) -> Column:
    """True if a row has a realm and all metrics enabled for it are in range; else false or null.

    These simple predicates run on every row and are pushed down to the scan. Rejection reasons are
    computed only for the rows that fail.
    """
    checks = [isnotnull("realm_code")]
    for metric in rules.metrics:
        value, (low, high) = as_double(metric), map(
            double_literal, _allowed_range(metric)
        )
        checks.append(
            ~is_metric_enabled(rules, metric)
            | expr(f"{value} >= {low} AND {value} <= {high}")
        )
    return reduce(and_, checks)


def rejection_reason(rules: RuleBook) -> Column:
    """Return the first reason to quarantine a row, or null. Disabled metrics are ignored."""

    def violation_index(value: Column, bounds: Column) -> Column:
        return (
            when(value.isNull(), 0)
            .when(F.abs(value) >= math.inf, 1)
            .when(~value.between(bounds[0], bounds[1]), 2)
        )

    values = [
        when(is_metric_enabled(rules, m), expr(as_double(m))).otherwise(0.0)
        for m in rules.metrics
    ]
    ranges = typed_literal(
        [_allowed_range(metric) for metric in rules.metrics], "array<array<double>>"
    )
    first_violation = name_at(
        _VIOLATION_TYPES, array_min(zip_with(array(*values), ranges, violation_index))
    )
    return when(isnull("realm_code"), "no_realm").otherwise(first_violation)


def reconcile_row_counts(input_df: DataFrame, **outputs: DataFrame) -> None:
    """Raise ``DataError`` unless the output row counts add up to the input row count."""
    expected = input_df.count()
    counts = {name: df.count() for name, df in outputs.items()}
    if sum(counts.values()) != expected:
        raise DataError(f"{expected} rows went in, but these came out: {counts}")


def _allowed_range(metric: str) -> tuple[float, float]:
    low = NEVER if metric in DAYS_SINCE_METRICS else 0
    return low, 1 if metric in SHARE_METRICS else sys.float_info.max
