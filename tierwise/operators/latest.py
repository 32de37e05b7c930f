"""Deduplicate repeated and restated rows to one record per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the latest record for each key, as ordered by ``order_cols``.

    Partial aggregation keeps one row per key in every task before the shuffle, so a hot key
    costs no more than any other.
    """
    value_cols = [name for name in df.columns if name not in keys]
    latest_record = expr(
        f"max_by(struct({_quote_columns(value_cols)}), struct({_quote_columns(order_cols)})) AS winner"
    )
    return df.groupBy(*keys).agg(latest_record).select(*keys, "winner.*")


def _quote_columns(names: Sequence[str]) -> str:
    return ", ".join(f"`{name}`" for name in names)
