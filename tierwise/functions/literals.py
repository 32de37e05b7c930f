"""Build literal columns from config values so they are never interpreted as SQL."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, from_json, get, inline, lit
from pyspark.sql.types import StructType


def typed_literal(value: object, data_type: str) -> Column:
    """Convert nested lists and dicts to a single typed literal."""
    return from_json(
        lit(json.dumps(value, default=str)), data_type, {"mode": "FAILFAST"}
    )


def name_at(names: Sequence[str], position: Column | str) -> Column:
    """Return the name at a zero-based position, matching ``posexplode`` indexing."""
    return get(typed_literal(list(names), "array<string>"), position)


def is_in_combinations(
    columns: Sequence[str], combinations: Iterable[Sequence[str]]
) -> Column:
    """Check whether the string columns match any of the value combinations, using a hash lookup."""
    key_expr = f"concat_ws('/', {', '.join(f'hex(`{column}`)' for column in columns)})"
    encoded_keys = [
        "/".join(value.encode().hex().upper() for value in values)
        for values in combinations
    ]
    return (
        expr(f"{key_expr} IN ({', '.join(map(repr, encoded_keys))})")
        if encoded_keys
        else lit(False)
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: str
) -> DataFrame:
    """Create a small DataFrame, e.g. of model weights, that can be read without a Python worker."""
    field_names = StructType.fromDDL(schema).names
    records = [dict(zip(field_names, row, strict=True)) for row in rows]
    records_array = typed_literal(records, f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(inline(records_array))
