"""Roll up event logs to one row per account and snapshot day."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    datediff,
    explode,
    expr,
    greatest,
    lit,
    sequence,
    to_date,
)

from tierwise.columns import ACCOUNT_KEY

LONGEST_WINDOW_DAYS = 30


@dataclass(frozen=True)
class Period:
    """An inclusive range of snapshot days to build measures for."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise ValueError(
                f"the period begins on {self.first}, after its end on {self.last}"
            )

    def events(
        self, event_log: DataFrame, time_col: str, *columns: Column | str
    ) -> DataFrame:
        """Select the account key, ``event_day`` and ``columns`` for events through the last day."""
        dated_events = event_log.select(
            *ACCOUNT_KEY, to_date(time_col).alias("event_day"), *columns
        )
        return dated_events.filter(col("event_day") <= lit(self.last))

    def per_day(
        self, events: DataFrame, *agg_exprs: str, keys: Sequence[str] = ACCOUNT_KEY
    ) -> DataFrame:
        """Aggregate events per key and day, merging days too old for any window into one bucket.

        This bounds the number of rows per key, regardless of its event count.
        """
        history_cutoff = lit(self.first - timedelta(days=LONGEST_WINDOW_DAYS))
        bucket = greatest("event_day", history_cutoff).alias("bucket")
        return events.groupBy(*keys, bucket).agg(*map(expr, agg_exprs))

    def roll_up(
        self,
        daily_totals: DataFrame,
        *agg_exprs: str,
        keys: Sequence[str] = ACCOUNT_KEY,
    ) -> DataFrame:
        """For each ``day_id``, aggregate the ``per_day`` rows dated on or before it.

        ``age`` is the number of days from a row's bucket to ``day_id``, 0 on the same day. Rows are
        repartitioned by key before the explode, so the exploded rows are never shuffled.
        """
        snapshot_days = sequence(greatest("bucket", lit(self.first)), lit(self.last))
        return (
            daily_totals.repartition(*keys)
            .withColumn("day_id", explode(snapshot_days))
            .withColumn("age", datediff("day_id", "bucket"))
            .groupBy(*keys, "day_id")
            .agg(*map(expr, agg_exprs))
        )


def total(column: str, window_days: int) -> str:
    """Return ``roll_up`` SQL that sums a column over trailing calendar days, defaulting to 0."""
    return f"coalesce(sum({column}) FILTER (WHERE age < {window_days}), 0)"
