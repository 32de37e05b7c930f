"""Convert metric values to bins, points and scores using each slice's bin definitions."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, collect_list, sort_array, struct

from tierwise.columns import OVERALL_SCORE, SLICE_KEY, bin_column, points_column
from tierwise.functions.formulas import bin_number, double_literal, weighted_sum
from tierwise.functions.literals import typed_literal
from tierwise.operators.ladders import fit_ladders
from tierwise.operators.lookup import Lookup, total_bytes
from tierwise.operators.snapshot import Snapshot
from tierwise.rules import RuleBook
from tierwise.sources.scratch import checkpoint_with_metrics

# Default field count above which Spark splits a row's generated code into many short methods.
_WIDE_ROW_FIELDS = 100


class Scorecard:
    """Ladders (bin edges and points) packed into one struct per slice.

    Scoring is then a join and a projection. Storing each edge as a struct field is several times
    faster than searching an array per metric: Spark interprets higher-order functions, and a
    single generated method for all metrics is too long for the JVM to compile, whereas Spark
    generates many short methods for a row this wide. The ``ladders`` attribute is a checkpointed
    copy of the input ladders.
    """

    def __init__(
        self, ladders: DataFrame, rules: RuleBook, join_keys: Sequence[str] = SLICE_KEY
    ):
        self.rules = rules
        self._widths = {
            metric: max(rules.most_edges(metric), 1) for metric in rules.metrics
        }
        # Each metric's points start with the entry for a null bin, followed by bins 0 and up.
        self._stride = max(self._widths.values()) + 2
        packed = self._pack(ladders, join_keys)
        checkpointed, stats = checkpoint_with_metrics(
            packed, size=total_bytes(packed.drop("ladders"))
        )
        self._cards = Lookup(checkpointed.drop("ladders"), join_keys, stats["size"])
        self.ladders = checkpointed.selectExpr(*join_keys, "inline(ladders)").drop(
            "place"
        )

    @classmethod
    def fit(cls, snapshot: Snapshot, rules: RuleBook, error: float = 0.0) -> Scorecard:
        """Fit each slice's ladders on its own rows, with a rank error of at most ``error``."""
        return cls(fit_ladders(snapshot, rules, error), rules)

    @property
    def is_small(self) -> bool:
        """Whether the ladders are broadcast, so scoring needs no shuffle."""
        return self._cards.is_small

    def score(self, metrics_df: DataFrame) -> DataFrame:
        """Add the bin, points and score columns, which are null for rows without ladders."""
        return with_scores(self.with_points(metrics_df), self.rules)

    def with_points(self, metrics_df: DataFrame) -> DataFrame:
        """Add ``<metric>_bin`` and ``<metric>_points``.

        Both are null for a null value. A disabled metric gets a null bin and 0 points.
        """
        bin_exprs, points_exprs = {}, {}
        for metric_index, (metric, num_edges) in enumerate(self._widths.items()):
            bin_sql = bin_number(
                metric, [f"card.{metric}_{i}" for i in range(num_edges)]
            )
            # Referencing the whole struct prevents the optimizer from splitting it into columns.
            bin_exprs[bin_column(metric)] = f"IF(card IS NULL, NULL, {bin_sql})"
            index_sql = f"{metric_index * self._stride + 1} + coalesce({bin_column(metric)}, -1)"
            points_exprs[points_column(metric)] = f"get(card.points, {index_sql})"
        binned = _with_sql_columns(self._cards.join(metrics_df, "left"), bin_exprs)
        return _with_sql_columns(binned, points_exprs, dropping="card")

    def _pack(self, ladders: DataFrame, join_keys: Sequence[str]) -> DataFrame:
        stride = self._stride
        nan_padding = f"array_repeat(double('NaN'), {stride})"
        null_padding = f"array_repeat(double(NULL), {stride})"
        padded_exprs = {
            "edges": f"coalesce(concat(l.edges, {nan_padding}), {null_padding})",
            "points": f"concat(coalesce(array_prepend(l.points, NULL), array(0D)), {null_padding})",
        }
        flattened_exprs = [
            f"flatten(transform(ladders, l -> slice({array_sql}, 1, {stride}))) AS {name}"
            for name, array_sql in padded_exprs.items()
        ]
        fields = [
            f"get(edges, {metric_index * stride + i}) AS {metric}_{i}"
            for metric_index, (metric, num_edges) in enumerate(self._widths.items())
            for i in range(num_edges)
        ]
        fields += [f"false AS spare_{i}" for i in range(len(fields), _WIDE_ROW_FIELDS)]
        position = array_position(
            typed_literal(list(self._widths), "array<string>"), col("metric")
        )
        ladder = struct(position.alias("place"), "metric", "edges", "points")
        return (
            ladders.groupBy(*join_keys)
            .agg(sort_array(collect_list(ladder)).alias("ladders"))
            .selectExpr("*", *flattened_exprs)
            .selectExpr(
                *join_keys, "ladders", f"struct({', '.join(fields)}, points) AS card"
            )
        )


def with_scores(df: DataFrame, rules: RuleBook) -> DataFrame:
    """Add the group scores from the points, and the overall score from the group scores."""

    def build_score_sql(score: str, to_column_name: Callable[[str], str]) -> str:
        terms = rules.weights[score].items()
        return weighted_sum(
            (to_column_name(term), double_literal(weight)) for term, weight in terms
        )

    df = _with_sql_columns(
        df,
        {score: build_score_sql(score, points_column) for score in rules.group_scores},
    )
    if OVERALL_SCORE in rules.weights:
        df = _with_sql_columns(df, {OVERALL_SCORE: build_score_sql(OVERALL_SCORE, str)})
    return df


def unpivot_metrics(
    binned: DataFrame, keys: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    """Unpivot to one row per metric: ``keys``, ``metric_no``, ``value``, ``bin`` and ``points``."""

    def build_array_sql(to_column_name: Callable[[str], str]) -> str:
        return f"array({', '.join(map(to_column_name, metrics))})"

    # Explode the indices. Exploding an array of metrics would make Spark infer a filter on all of
    # them at once, from which the optimizer derives exponentially many constraints.
    array_exprs = {
        "value": build_array_sql(str),
        "bin": build_array_sql(bin_column),
        "points": build_array_sql(points_column),
    }
    return (
        binned.selectExpr(
            *keys, *(f"{sql} AS {name}" for name, sql in array_exprs.items())
        )
        .selectExpr("*", f"explode(sequence(0, {len(metrics) - 1})) AS metric_no")
        .selectExpr(
            *keys,
            "metric_no",
            *(f"get({name}, metric_no) AS {name}" for name in array_exprs),
        )
    )


def _with_sql_columns(
    df: DataFrame, exprs: dict[str, str], dropping: str | None = None
) -> DataFrame:
    passthrough_cols = [
        f"`{name}`" for name in df.columns if name not in exprs and name != dropping
    ]
    return df.selectExpr(
        *passthrough_cols, *(f"{sql} AS {name}" for name, sql in exprs.items())
    )
