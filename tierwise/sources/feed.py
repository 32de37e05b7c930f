"""Parser for the pipe-delimited profile export: op, realm, day and the 22 measures."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tierwise.columns import MEASURES
from tierwise.functions.formulas import as_double, is_finite

UPSERT = "U"
DELETE = "D"

# Deduplication order: the last line for each account, realm and day takes precedence.
LINE_ORDER = ("received_at", "line_id")

_LINE_COLUMNS = ("line_id", "spa_key", "raw_line", "received_at")
_KEY_FIELD_COUNT = 3
_NULL_MARKERS = r"('', r'\N')"
_NUMBER_PATTERN = r"r'^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z'"
_DATE_PATTERN = r"r'^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z'"

_FIELDS_SQL = "transform(split(raw_line, r'\\|'), field -> trim(field))"
_REJECTION_REASON_SQL = f"""
    CASE
        WHEN spa_key IS NULL THEN 'no_account'
        WHEN f IS NULL OR size(f) != {_KEY_FIELD_COUNT + len(MEASURES)} THEN 'wrong_field_count'
        WHEN f[0] NOT IN ('{UPSERT}', '{DELETE}') THEN 'unknown_op'
        WHEN f[1] IN {_NULL_MARKERS} THEN 'no_realm'
        WHEN f[2] NOT RLIKE {_DATE_PATTERN} OR try_cast(f[2] AS DATE) IS NULL THEN 'bad_day'
    END"""


def parse_valid_lines(lines: DataFrame) -> DataFrame:
    """Parse well-formed lines into typed rows.

    Measures that are not plain, finite numbers become null. ``bad_values`` counts them, excluding
    explicit null markers.
    """
    number_sql = f"IF(t RLIKE {_NUMBER_PATTERN}, {as_double('t')}, NULL)"
    finite_sql = f"IF({is_finite('n')}, n, NULL)"
    non_null_count_sql = f"size(filter(texts, t -> t NOT IN {_NULL_MARKERS}))"
    return (
        with_rejection_reason(lines)
        .filter("reason IS NULL")
        .selectExpr("*", f"{_FIELDS_SQL} AS fields")
        .selectExpr(
            "*", f"slice(fields, {_KEY_FIELD_COUNT + 1}, {len(MEASURES)}) AS texts"
        )
        .selectExpr(
            "*",
            f"transform(transform(texts, t -> {number_sql}), n -> {finite_sql}) AS numbers",
        )
        .selectExpr(
            "line_id",
            "spa_key",
            "get(fields, 0) AS op",
            "get(fields, 1) AS realm_code",
            "try_cast(get(fields, 2) AS DATE) AS day_id",
            *(
                f"get(numbers, {index}) AS {measure}"
                for index, measure in enumerate(MEASURES)
            ),
            f"{non_null_count_sql} - size(array_compact(numbers)) AS bad_values",
            "received_at",
        )
    )


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return malformed lines unchanged, with the first failed validation check as ``reason``."""
    return with_rejection_reason(lines).filter("reason IS NOT NULL")


def with_rejection_reason(lines: DataFrame) -> DataFrame:
    """Add a rejection ``reason`` column, null for valid lines. No-op if the column exists."""
    if "reason" in lines.columns:
        return lines
    # Binding the fields to a lambda variable splits each line once, even after predicate pushdown.
    reason_sql = f"transform(array({_FIELDS_SQL}), f -> {_REJECTION_REASON_SQL})[0]"
    return lines.selectExpr(*_LINE_COLUMNS, f"{reason_sql} AS reason")
