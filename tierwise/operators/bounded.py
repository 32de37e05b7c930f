"""Size-limited collection of settings, partition names and model statistics to the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row

from tierwise.errors import TableError

MAX_COLLECTED_ROWS = 100_000


def collect_bounded(
    df: DataFrame, description: str, limit: int = MAX_COLLECTED_ROWS
) -> list[Row]:
    """Collect a DataFrame expected to be small, raising ``TableError`` above ``limit`` rows."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise TableError(f"found more than {limit} {description}")
    return rows
