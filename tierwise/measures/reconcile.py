"""Reconcile the daily snapshot's measures against those derived from the activity logs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from tierwise.columns import (
    ACCOUNT_DAY_KEY,
    DAYS_SINCE_METRICS,
    LOAD_ORDER,
    MEASURES,
    NEVER,
    SLICE_KEY,
)
from tierwise.functions.formulas import as_double, is_finite
from tierwise.functions.literals import typed_literal, name_at
from tierwise.operators.latest import get_latest_records

# Values that differ by less than half a cent, or 0.005 for minutes and ratios, count as equal.
_TOLERANCE = "0.005D"
_INACTIVE_DEFAULTS = [
    NEVER if measure in DAYS_SINCE_METRICS else 0 for measure in MEASURES
]


def compare_with_logs(profiles: DataFrame, log_profiles: DataFrame) -> DataFrame:
    """Count accounts per slice and ``measure`` whose snapshot is equal to, above or below the logs.

    Uses each account's most recently loaded record and treats accounts missing from the logs as
    inactive. Null or non-finite snapshot values count as ``unknown``. ``mean_excess`` is the mean
    of the snapshot value minus the log-derived value.
    """
    measures_sql = f"array({', '.join(map(as_double, MEASURES))})"
    valid_profiles = profiles.filter("realm_code IS NOT NULL")
    snapshot_records = valid_profiles.selectExpr(
        *ACCOUNT_DAY_KEY, *LOAD_ORDER, f"{measures_sql} AS stated"
    )
    log_records = log_profiles.selectExpr(*ACCOUNT_DAY_KEY, f"{measures_sql} AS logged")
    diff_sql = f"IF({is_finite('value')}, value - logged[measure_no], NULL)"
    return (
        get_latest_records(snapshot_records, ACCOUNT_DAY_KEY, LOAD_ORDER)
        .join(log_records, list(ACCOUNT_DAY_KEY), "left")
        .withColumn(
            "logged",
            coalesce("logged", typed_literal(_INACTIVE_DEFAULTS, "array<double>")),
        )
        .selectExpr(*SLICE_KEY, "logged", "posexplode(stated) AS (measure_no, value)")
        .withColumn("excess", expr(diff_sql))
        .groupBy(*SLICE_KEY, name_at(MEASURES, "measure_no").alias("measure"))
        .agg(
            expr(f"count_if(abs(excess) < {_TOLERANCE}) AS equal_accounts"),
            expr(f"count_if(excess >= {_TOLERANCE}) AS higher_accounts"),
            expr(f"count_if(excess <= -{_TOLERANCE}) AS lower_accounts"),
            expr("count_if(excess IS NULL) AS unknown_accounts"),
            expr("avg(excess) AS mean_excess"),
        )
    )
