"""Means and covariances of many columns at once.

Hundreds of ``corr`` aggregates would be slow to plan and to run. Instead every task reduces its
partition to a few small matrices with NumPy, and Spark merges these partial aggregates.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, try_divide

from tierwise.operators.bounded import collect_bounded

_PARTIAL_MOMENTS_SCHEMA = """
    group string, a int, b int, n bigint, mean_a double, mean_b double, squares_a double,
    squares_b double, products double, low_a double, high_a double, low_b double, high_b double
"""


@dataclass(frozen=True)
class Moments:
    """Row count, column means and population covariance matrix (divisor ``count``)."""

    count: int
    mean: np.ndarray
    covariance: np.ndarray


def compute_moments(df: DataFrame, columns: Sequence[str]) -> Moments:
    """Compute the moments of ``columns`` over the rows in which none of them is null."""
    num_cols = len(columns)
    pairs = compute_pairwise_moments(df, lit("all"), columns, complete_only=True)
    count = 0
    mean = np.zeros(num_cols)
    covariance = np.zeros((num_cols, num_cols))
    for pair in collect_bounded(pairs, "pairs of columns", limit=num_cols * num_cols):
        count, mean[pair.a] = pair.n, pair.mean_a
        if pair.both_vary:
            covariance[pair.a, pair.b] = covariance[pair.b, pair.a] = (
                pair.products / pair.n
            )
    return Moments(count, mean, covariance)


def compute_pairwise_moments(
    df: DataFrame, group: Column, columns: Sequence[str], complete_only: bool = False
) -> DataFrame:
    """Compute moments per string ``group`` and column index pair ``a <= b``. Values must be finite.

    Over the ``n`` rows where both are non-null, returns their means, the centred sums ``squares_a``,
    ``squares_b`` and ``products``, and ``both_vary``, which, unlike the sums, has no rounding error.
    """
    partials = df.select(group.alias("group"), *columns).mapInPandas(
        _make_partition_aggregator(list(columns), complete_only),
        _PARTIAL_MOMENTS_SCHEMA,
    )
    pair_window = Window.partitionBy("group", "a", "b")
    total_count = F.sum("n").over(pair_window)
    overall_means = {
        f"all_{side}": try_divide(
            expr(f"sum(n * mean_{side})").over(pair_window), total_count
        )
        for side in "ab"
    }
    merge_exprs = (
        "sum(n) AS n",
        "max(all_a) AS mean_a",
        "max(all_b) AS mean_b",
        "sum(squares_a + n * pow(mean_a - all_a, 2)) AS squares_a",
        "sum(squares_b + n * pow(mean_b - all_b, 2)) AS squares_b",
        "sum(products + n * (mean_a - all_a) * (mean_b - all_b)) AS products",
        "min(low_a) < max(high_a) AND min(low_b) < max(high_b) AS both_vary",
    )
    return (
        partials.withColumns(overall_means)
        .groupBy("group", "a", "b")
        .agg(*map(expr, merge_exprs))
    )


def _make_partition_aggregator(columns: list[str], complete_only: bool):
    """Build a self-contained ``mapInPandas`` function, so executors need not import this package."""
    num_cols = len(columns)

    class MomentAccumulator:
        """Entry [a, b] of each matrix describes column a over the rows where b is also non-null."""

        def __init__(self, sample: np.ndarray):
            # Shift values by an approximate mean to avoid catastrophic cancellation.
            self.origin = np.nansum(sample, axis=0) / np.maximum(
                (sample == sample).sum(axis=0), 1
            )
            self.n, self.total, self.squares, self.products = np.zeros(
                (4, num_cols, num_cols)
            )
            self.low = np.full((num_cols, num_cols), np.inf)
            self.high = -self.low

        def add(self, values: np.ndarray) -> None:
            not_null = ~np.isnan(values)
            mask = not_null.astype(float)
            shifted = np.where(not_null, values - self.origin, 0)
            self.n += mask.T @ mask
            self.total += shifted.T @ mask
            self.squares += (shifted**2).T @ mask
            self.products += shifted.T @ shifted
            is_complete = not_null.all(axis=1)
            self.widen(values[is_complete], slice(None))
            incomplete_rows = values[~is_complete]
            for b in range(num_cols):
                self.widen(
                    incomplete_rows[~np.isnan(incomplete_rows[:, b])], slice(b, b + 1)
                )

        def widen(self, values: np.ndarray, b: slice) -> None:
            if len(values):
                self.low[:, b] = np.fmin(
                    self.low[:, b], np.fmin.reduce(values)[:, None]
                )
                self.high[:, b] = np.fmax(
                    self.high[:, b], np.fmax.reduce(values)[:, None]
                )

        def frame(self, group: str) -> pd.DataFrame:
            a, b = np.triu_indices(num_cols)
            offset = self.total / np.maximum(self.n, 1)
            column_stats = {
                "mean": offset + self.origin[:, None],
                "squares": self.squares - self.total * offset,
                "low": self.low,
                "high": self.high,
            }
            return pd.DataFrame(
                {"group": group, "a": a, "b": b, "n": self.n[a, b].astype(np.int64)}
                | {"products": (self.products - self.total * offset.T)[a, b]}
                | {f"{name}_a": matrix[a, b] for name, matrix in column_stats.items()}
                | {f"{name}_b": matrix[b, a] for name, matrix in column_stats.items()}
            )

    def aggregate_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        accumulators: dict[str, MomentAccumulator] = {}
        for batch in map(pd.DataFrame.dropna, batches) if complete_only else batches:
            values = batch[columns].to_numpy(dtype=float)
            for group, row_indices in batch.groupby("group").indices.items():
                if group not in accumulators:
                    accumulators[group] = MomentAccumulator(values[row_indices])
                accumulators[group].add(values[row_indices])
        for group, accumulator in accumulators.items():
            yield accumulator.frame(group)

    return aggregate_partition
