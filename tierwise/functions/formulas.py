"""Scoring formulas as Spark SQL expressions.

Expressions are built as strings because a scorecard has hundreds of terms, and parsing one
expression is much cheaper than making hundreds of JVM calls. Only validated column names and
numbers are interpolated.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence


def as_double(column: str) -> str:
    """Cast the column to double; non-numeric strings become null."""
    return f"try_cast({column} AS DOUBLE)"


def cast_metric(column: str) -> str:
    """Cast the column to double for ranking, replacing NaN with null."""
    return f"nanvl({as_double(column)}, NULL)"


def is_usable_number(column: str) -> str:
    """Check that the column casts to a non-NaN double; Spark orders NaN above infinity."""
    return f"{as_double(column)} <= double('Infinity')"


def is_finite(value: str) -> str:
    """Check that the value is neither NaN nor infinite; Spark orders NaN above infinity."""
    return f"abs({value}) < double('Infinity')"


def double_literal(number: float) -> str:
    """Format a full-precision double literal; without the suffix, Spark would parse a decimal."""
    return f"{float(number)!r}D"


def bin_number(value: str, edges: Sequence[str]) -> str:
    """Count the bin edges at or below the value; null if the value or the edges are null.

    Edges must be ascending. Trailing padding must be NaN, which sorts above every value.
    """
    lower_bins = " ".join(
        f"WHEN {value} < {edge} THEN {i}" for i, edge in enumerate(edges)
    )
    return f"CASE {lower_bins} WHEN {value} >= {edges[-1]} THEN {len(edges)} END"


def bin_points(bin_index: str, rule: str, divisor: str) -> str:
    """Compute a bin's points from a rule struct. For ``recency``, bin 1 is "never" and 0 is invalid."""
    return f"""
        CASE {rule}.points_rule
            WHEN 'linear' THEN try_divide({bin_index} - {rule}.bin_shift, {divisor})
            WHEN 'recency' THEN IF({bin_index} = 1, 0D, try_divide(2, {bin_index}))
        END"""


def weighted_sum(terms: Iterable[tuple[str, str]]) -> str:
    """Sum ``value * weight`` terms from left to right; the result is null if any value is null."""
    return " + ".join(f"{value} * {weight}" for value, weight in terms)


def linear_function(intercept: float, coefficients: Mapping[str, float]) -> str:
    """Build a linear expression from an intercept and a coefficient for each value."""
    terms = (
        (f"({value})", double_literal(coef)) for value, coef in coefficients.items()
    )
    return weighted_sum([("1D", double_literal(intercept)), *terms])


def tiers_reached(score: str, cuts: str, tier_count: int) -> str:
    """Count the tier cut points in the ``cuts`` array at or below the score, including duplicates."""
    return " + ".join(f"CAST({score} >= {cuts}[{i}] AS INT)" for i in range(tier_count))
