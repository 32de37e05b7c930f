"""Exact percentiles for groups of any size, without collecting a large group in one task.

The first pass builds a histogram of each group over narrow log-scale buckets. The histogram is
small for any input and identifies the bucket containing each percentile. The second pass sorts only
the values in those buckets. A bucket too large to sort is first split into finer buckets,
repeatedly if needed, using a staged copy of its values. The input is therefore read at most twice,
and only the histograms and about 1% of the values per percentile are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit

from tierwise.operators.lookup import Lookup, total_bytes
from tierwise.sources.scratch import checkpoint_with_metrics, stage

MAX_SORTED_VALUES = 1_000_000
MAX_SHUFFLED_VALUES = 50_000_000

# Buckets are 1.6% wide. The logarithm of any finite double is within 750 of zero, so the offset
# separates positive from negative values. Zero and each infinity get their own bucket.
_COARSE_BUCKET_SQL = (
    "CAST(signum(value) * least(ln(abs(value)) + 750, 1500) * 64 AS INT)"
)
_FINE_BUCKET_SQL = (
    "coalesce(CAST(try_divide(value - low, high - low) * 4096 AS INT), 0)"
)

# Uses integer or decimal arithmetic so that rounding cannot shift a percentile by one rank.
_CONTAINS_PERCENTILE_SQL = (
    "below * 100 < total * pct AND (below + weight) * 100 >= total * pct"
)


def compute_exact_percentiles(
    rows: DataFrame,
    group_cols: Sequence[str],
    value: str,
    percentiles: Column | Sequence[int],
    weight: str | None = None,
    most_values: int | None = None,
) -> DataFrame:
    """Return one row per group and percentile: ``group_cols``, ``pct``, ``total`` and ``value``.

    Percentile p is the smallest value whose cumulative weight reaches p percent of the group's
    ``total``, which is its non-null count or the sum of those values' ``weight`` (positive, of an
    exact numeric type). ``percentiles`` may be an array column derived from ``group_cols`` to give
    each group its own percentiles. Groups without values produce no rows. Keys must not be null
    and values must not be NaN. ``most_values`` is a known upper bound on group size; if it is
    small enough to sort the groups directly, the histogram pass is skipped.
    """
    pct_array = (
        percentiles if isinstance(percentiles, Column) else lit(list(percentiles))
    )
    # Give nulls zero weight. A null filter would be pushed down and evaluate every value twice.
    values = rows.selectExpr(
        *group_cols, f"{value} AS value", f"nvl2({value}, {weight or '1L'}, 0) weight"
    )
    if most_values is not None and is_sortable(most_values):
        value_weights = values.groupBy(*group_cols, "value").agg(
            F.sum("weight").alias("weight")
        )
        result = _locate_percentiles(
            _with_weight_below(value_weights, group_cols, "value"),
            group_cols,
            pct_array,
        )
        return result.select(*group_cols, "pct", "total", "value")

    values = values.withColumn("cell", expr(_COARSE_BUCKET_SQL))
    buckets, stats = _materialize_buckets(
        _locate_percentiles(_build_histogram(values, group_cols), group_cols, pct_array)
    )
    single_valued = buckets.filter("low = high").selectExpr(
        *group_cols, "pct", "total", "low AS value"
    )
    if stats["crowd"] == 0:
        return single_valued

    search_keys = [*group_cols, "pct", "total", "skipped"]
    candidates = (
        _select_values_in_buckets(
            values, buckets.filter("low < high"), group_cols, stats["size"]
        )
        .groupBy(*search_keys, "low", "high", "value")
        .agg(F.sum("weight").alias("weight"))
    )
    while stats["crowd"] > MAX_SORTED_VALUES:
        candidates = stage(candidates.withColumn("cell", expr(_FINE_BUCKET_SQL)))
        buckets, stats = _materialize_buckets(
            _filter_to_percentile(_build_histogram(candidates, search_keys))
        )
        candidates = _select_values_in_buckets(
            candidates, buckets, [*group_cols, "pct"], stats["size"]
        )

    cumulative = _with_weight_below(candidates, search_keys, "value")
    return single_valued.unionByName(
        _filter_to_percentile(cumulative).select(single_valued.columns)
    )


def estimate_sort_size(max_group_size: int, total_count: int) -> int:
    """Return the ``most_values`` bound to use when choosing a percentile strategy.

    Sorting shuffles every group, so the total count matters as well as the largest group.
    """
    return max_group_size if total_count <= MAX_SHUFFLED_VALUES else total_count


def is_sortable(most_values: int) -> bool:
    """Return whether groups up to this size can be sorted directly, in a single pass."""
    return most_values <= MAX_SORTED_VALUES


def _build_histogram(values: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    buckets = values.groupBy(*group_cols, "cell").agg(
        expr("sum(weight) AS weight"),
        expr("count(*) AS value_count"),
        expr("min(value) AS low"),
        expr("max(value) AS high"),
    )
    return _with_weight_below(buckets, group_cols, "cell")


def _with_weight_below(
    rows: DataFrame, group_cols: Sequence[str], order_col: str
) -> DataFrame:
    window = (
        Window.partitionBy(*group_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return rows.withColumn("below", F.sum("weight").over(window) - col("weight"))


def _locate_percentiles(
    histogram: DataFrame, group_cols: Sequence[str], percentiles: Column
) -> DataFrame:
    """Return the bucket or value containing each percentile, given each group's full histogram."""
    return (
        histogram.withColumn(
            "total", F.sum("weight").over(Window.partitionBy(*group_cols))
        )
        .withColumn("pct", explode(percentiles))
        .filter(_CONTAINS_PERCENTILE_SQL)
    )


def _filter_to_percentile(rows: DataFrame) -> DataFrame:
    """Keep the sub-bucket or value containing the percentile, offset by lower buckets' weight."""
    return rows.withColumn("below", expr("skipped + below")).filter(
        _CONTAINS_PERCENTILE_SQL
    )


def _materialize_buckets(buckets: DataFrame) -> tuple[DataFrame, dict[str, int]]:
    """Checkpoint the buckets, measuring their total bytes and the largest unresolved bucket."""
    max_unresolved_count = expr("max(IF(low < high, value_count, 0))")
    return checkpoint_with_metrics(
        buckets, size=total_bytes(buckets), crowd=max_unresolved_count
    )


def _select_values_in_buckets(
    values: DataFrame, buckets: DataFrame, group_cols: Sequence[str], size: int
) -> DataFrame:
    """Return the values in the given buckets, with each bucket's range and the weight below it."""
    join_keys = [*group_cols, "cell"]
    target_buckets = buckets.drop("weight", "value_count", "skipped").withColumnRenamed(
        "below", "skipped"
    )
    return Lookup(target_buckets, join_keys, size).join(
        values.select(*join_keys, "value", "weight")
    )
