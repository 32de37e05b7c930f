"""Running totals and maxima over ordered groups that are too large for a window.

A window sends an entire group to one task. Instead, rows are range-partitioned into evenly sized
blocks regardless of skew, and windows run within each block. A group's aggregate over earlier
blocks is then joined in as a carry-over, which takes at most one row per block.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, spark_partition_id, zeroifnull

from tierwise.operators.lookup import lookup
from tierwise.sources.scratch import stage

SortOrder = Sequence[Column | str]


def with_preceding_sum(
    rows: DataFrame, group_cols: Sequence[str], order_cols: SortOrder, **sums: Column
) -> DataFrame:
    """Add the named sums over the preceding rows in each group; the first row gets 0.

    ``order_cols`` must be unique within a group, and ``group_cols`` must not be null.
    """
    return _with_preceding_aggregate(
        rows,
        group_cols,
        order_cols,
        sums,
        F.sum,
        lambda a, b: zeroifnull(a) + zeroifnull(b),
    )


def with_preceding_max(
    rows: DataFrame, group_cols: Sequence[str], order_cols: SortOrder, **maxima: Column
) -> DataFrame:
    """Like ``with_preceding_sum``, but add the maximum preceding value; the first row gets null."""
    return _with_preceding_aggregate(
        rows, group_cols, order_cols, maxima, F.max, greatest
    )


def _with_preceding_aggregate(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_cols: SortOrder,
    values: Mapping[str, Column],
    aggregate: Callable[[Column], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    # Range boundaries are sampled, so stage the blocks to keep them identical across both uses.
    blocks = stage(
        rows.repartitionByRange(*group_cols, *order_cols).withColumn(
            "block", spark_partition_id()
        )
    )
    block_keys = [*group_cols, "block"]
    carry_cols = {name: f"{name}_carried" for name in values}

    preceding_blocks = _preceding_rows_window(group_cols, ["block"])
    carry_df = (
        blocks.groupBy(*block_keys)
        .agg(*(aggregate(value).alias(name) for name, value in values.items()))
        .withColumns(
            {carry_cols[n]: aggregate(col(n)).over(preceding_blocks) for n in values}
        )
        .select(*block_keys, *carry_cols.values())
        .dropna("all", subset=list(carry_cols.values()))
    )
    preceding_rows = _preceding_rows_window(block_keys, order_cols)
    running_aggs = {
        name: combine(aggregate(value).over(preceding_rows), col(carry_cols[name]))
        for name, value in values.items()
    }
    result = lookup(blocks, carry_df, block_keys, "left").withColumns(running_aggs)
    return result.drop("block", *carry_cols.values())


def _preceding_rows_window(group_cols: Sequence[str], order_cols: SortOrder):
    return (
        Window.partitionBy(*group_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
