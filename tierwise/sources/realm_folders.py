"""Encoding of arbitrary realm codes as safe partition folder names.

Ordinary codes are used as is. A code that a file system would reject, or that would not round-trip
through Spark, gets a fixed-length hash alias, with the original stored in a separate column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr
from pyspark.sql.types import StringType, StructField

REALM_COLUMN = "realm_code"
EXACT_REALM_FIELD = StructField("exact_realm", StringType())

# Escaping can triple a name's length, and file systems limit names to 255 bytes.
_NEEDS_ALIAS_SQL = f"""
    octet_length({REALM_COLUMN}) > 80 OR contains({REALM_COLUMN}, chr(0)) OR startswith({REALM_COLUMN}, '~')
    OR {REALM_COLUMN} = '__HIVE_DEFAULT_PARTITION__'"""
_IS_ALIAS_SQL = f"startswith(coalesce({REALM_COLUMN}, ''), '~')"


def encode_partition_values(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Replace unsafe realm codes with aliases before writing to a table partitioned by realm."""
    if REALM_COLUMN not in partition_by:
        return df
    return df.withColumns(
        {
            REALM_COLUMN: expr(
                f"IF({_NEEDS_ALIAS_SQL}, '~' || sha2({REALM_COLUMN}, 256), {REALM_COLUMN})"
            ),
            EXACT_REALM_FIELD.name: expr(
                f"IF({_NEEDS_ALIAS_SQL}, {REALM_COLUMN}, NULL)"
            ),
        }
    )


def decode_partition_values(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Restore aliased realm codes and the empty partition values that Spark reads as null."""
    if EXACT_REALM_FIELD.name in df.columns:
        # A union, unlike a single expression, preserves partition pruning for realm filters.
        aliased = df.filter(_IS_ALIAS_SQL).withColumn(
            REALM_COLUMN, coalesce(EXACT_REALM_FIELD.name, REALM_COLUMN)
        )
        df = (
            df.filter(f"NOT {_IS_ALIAS_SQL}")
            .union(aliased)
            .drop(EXACT_REALM_FIELD.name)
        )
    string_cols = [
        name for name, dtype in df.dtypes if name in partition_by and dtype == "string"
    ]
    return df.withColumns(
        {c: expr(f"coalesce({c}, '')") for c in string_cols if c != "dt"}
    )
