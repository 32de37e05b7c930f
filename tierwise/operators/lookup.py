"""Skew-tolerant joins of large DataFrames to a lookup table with few rows per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, ceil, col, count, expr, struct, xxhash64
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from tierwise.sources.scratch import checkpoint_with_metrics, measuring, stage

BROADCAST_BYTES = 32 * 1024 * 1024
ROWS_PER_SHARD = 250_000
_WORD_BYTES = 8


class Lookup:
    """A lookup table that is materialised and sized once, then reused across joins.

    The table is broadcast if its measured size allows. Otherwise the join shuffles, and each key
    with more than ``ROWS_PER_SHARD`` rows is salted across as many shards as it needs.
    """

    def __init__(
        self, table: DataFrame, on: Sequence[str], size_bytes: int | None = None
    ):
        """Pass ``size_bytes`` if the table is already materialised and its size is known."""
        if size_bytes is None:
            table, stats = checkpoint_with_metrics(table, size=total_bytes(table))
            size_bytes = stats["size"]
        self.table = table
        self.on = list(on)
        self.is_small = size_bytes <= BROADCAST_BYTES

    @classmethod
    def staged(cls, table: DataFrame, on: Sequence[str]) -> Lookup:
        """Create a lookup staged as Parquet, which suits tables that grow with the data."""
        table, stats = measuring(stage, table, size=total_bytes(table))
        return cls(table, on, stats["size"])

    def join(self, rows: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``rows`` to the table. ``how`` is inner, left, semi or anti."""
        if self.is_small:
            return rows.join(broadcast(self.table), self.on, how)
        if rows.isStreaming:
            return rows.join(self.table, self.on, how)
        return _salted_join(rows, self.table, self.on, how)


def lookup(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to ``table`` with a single-use ``Lookup``."""
    return Lookup(table, on).join(rows, how)


def total_bytes(table: DataFrame) -> Column:
    """Build an aggregate for the table's in-memory size, using actual string and array lengths."""
    sizes = [
        _estimate_column_size(f"`{field.name}`", field.dataType)
        for field in table.schema
    ]
    fixed_bytes = sum(words for words, _ in sizes) * _WORD_BYTES
    length_exprs = [
        f"coalesce({length}, 0)" for _, lengths in sizes for length in lengths
    ]
    return expr(f"sum({' + '.join([f'{fixed_bytes}L', *length_exprs])})")


def _estimate_column_size(column: str, kind: DataType) -> tuple[int, list[str]]:
    """Return a column's fixed-width word count and SQL for the sizes of its variable-length parts."""
    if isinstance(kind, StructType):
        sizes = [
            _estimate_column_size(f"{column}.`{field.name}`", field.dataType)
            for field in kind
        ]
        return 1 + sum(words for words, _ in sizes), [
            sql for _, lengths in sizes for sql in lengths
        ]
    if isinstance(kind, ArrayType):
        return 1, [f"array_size({column}) * {_WORD_BYTES}L"]
    if isinstance(kind, (StringType, BinaryType)):
        return 1, [f"octet_length({column})"]
    return 1, []


def _salted_join(
    rows: DataFrame, table: DataFrame, on: list[str], how: str
) -> DataFrame:
    salt_count = ceil(count("*") / ROWS_PER_SHARD).alias("_salts")
    hot_keys = rows.groupBy(*on).agg(salt_count).filter("_salts > 1")
    hot_keys, stats = checkpoint_with_metrics(hot_keys, size=total_bytes(hot_keys))
    if stats["size"] == 0:
        return rows.join(table, on, how)

    # Comparing the join keys as one struct is null-safe, so a hot null key is salted too.
    hot_keys = hot_keys.select(struct(*on).alias("_key"), "_salts")
    if stats["size"] <= BROADCAST_BYTES:
        hot_keys = broadcast(hot_keys)

    def with_salt_count(df: DataFrame) -> DataFrame:
        joined = df.join(hot_keys, struct(*on) == col("_key"), "left")
        return joined.drop("_key").fillna({"_salts": 1})

    # Derive the salt from a row counter so that even duplicate rows are spread across shards.
    # Sort first so that a task retried after executor loss assigns its rows to the same shards.
    salted_rows = (
        with_salt_count(rows)
        .sortWithinPartitions(xxhash64(*rows.columns), *rows.columns)
        .withColumn(
            "_salt", expr("pmod(xxhash64(monotonically_increasing_id()), _salts)")
        )
    )
    replicated_table = with_salt_count(table).withColumn(
        "_salt", expr("explode(sequence(0, _salts - 1))")
    )
    return (
        salted_rows.drop("_salts")
        .join(replicated_table, [*on, "_salt"], how)
        .drop("_salt", "_salts")
    )
