"""Select the top N rows per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, lit, pmod, row_number, xxhash64

_WINDOW_GROUP_LIMIT_KEY = "spark.sql.optimizer.windowGroupLimitThreshold"
_NUM_SHARDS = 256


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, with a 1-based row number in ``position``.

    Spark applies a small limit in each task before the shuffle, so no task receives all of a large
    group. If ``n`` is too large for that optimization, the limit is first applied per hash shard.
    """

    def take_top_n(candidates: DataFrame, *partition_cols: Column | str) -> DataFrame:
        position = row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_cols)
        )
        return candidates.withColumn("position", position).filter(col("position") <= n)

    if n > int(df.sparkSession.conf.get(_WINDOW_GROUP_LIMIT_KEY)):
        df = take_top_n(df, *group_cols, pmod(xxhash64(*df.columns), lit(_NUM_SHARDS)))
    return take_top_n(df, *group_cols)
