"""Single-pass approximate percentiles using Spark's mergeable KLL quantile sketches."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    expr,
    inline,
    kll_sketch_get_quantile_double,
    lit,
    spark_partition_id,
)

# The published rank error of a KLL sketch of size k, at 99% confidence, is 2.296 / k ** 0.9723.
_ERROR_FACTOR = 2.296
_ERROR_EXPONENT = 0.9723
_MIN_SKETCH_SIZE = 8
_MAX_SKETCH_SIZE = 65_535

# Sketches are sized for half the allowed error, so exceeding it is extremely unlikely.
_SAFETY_FACTOR = 2
MIN_RANK_ERROR = _SAFETY_FACTOR * _ERROR_FACTOR / _MAX_SKETCH_SIZE**_ERROR_EXPONENT

_MERGE_SHARDS = 1024


def sketch_size(rank_error: float) -> int:
    """Return the sketch size k needed to stay within the given normalized rank error."""
    if not MIN_RANK_ERROR <= rank_error < 1:
        raise ValueError(
            f"a sketch's rank error must lie between {MIN_RANK_ERROR:.6f} and 1"
        )
    required_size = math.ceil(
        (_SAFETY_FACTOR * _ERROR_FACTOR / rank_error) ** (1 / _ERROR_EXPONENT)
    )
    return min(max(required_size, _MIN_SKETCH_SIZE), _MAX_SKETCH_SIZE)


def sketch_columns(
    df: DataFrame,
    group_cols: Sequence[str],
    value_cols: Sequence[str],
    name_col: str,
    rank_error: float,
) -> DataFrame:
    """Build per-group sketches of several double columns in one pass.

    The result has ``group_cols``, ``name_col`` (the source column's name), ``total`` (its exact
    non-null count) and ``sketch``. All-null columns produce no row. Partial sketches are merged in
    two stages so that no single task receives all the sketches of a skewed group.
    """
    size = sketch_size(rank_error)
    agg_exprs = [
        expr(
            f"struct(count({c}) AS total, kll_sketch_agg_double({c}, {size}) AS sketch) AS {c}"
        )
        for c in value_cols
    ]
    partial_sketches = (
        df.withColumn("shard", spark_partition_id() % _MERGE_SHARDS)
        .groupBy(*group_cols, "shard")
        .agg(*agg_exprs)
        .unpivot(list(group_cols), list(value_cols), name_col, "summary")
        .select(*group_cols, name_col, "summary.*")
        .filter("total > 0")
    )
    return merge_sketches(partial_sketches, [*group_cols, name_col], rank_error)


def merge_sketches(
    sketches: DataFrame, group_cols: Sequence[str], rank_error: float
) -> DataFrame:
    """Merge each group's sketches into one, preserving their rank error bound."""
    return sketches.groupBy(*group_cols).agg(
        F.sum("total").alias("total"),
        expr(f"kll_merge_agg_double(sketch, {sketch_size(rank_error)})").alias(
            "sketch"
        ),
    )


def sketch_percentiles(
    sketches: DataFrame, group_cols: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Estimate percentiles from sketches.

    The result has ``group_cols``, ``pct``, ``total`` and ``value``, which is always an input value.
    """
    values = kll_sketch_get_quantile_double(
        "sketch", lit([pct / 100 for pct in percentiles])
    )
    pairs = arrays_zip(lit(list(percentiles)).alias("pct"), values.alias("value"))
    return sketches.select(*group_cols, "total", inline(pairs)).select(
        *group_cols, "pct", "total", "value"
    )
