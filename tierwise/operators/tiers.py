"""Assign support tiers by comparing scores with their group's percentile thresholds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, expr, posexplode, sort_array

from tierwise.columns import SLICE_KEY
from tierwise.functions.formulas import tiers_reached
from tierwise.functions.literals import typed_literal
from tierwise.functions.rule_columns import class_label
from tierwise.operators.lookup import Lookup
from tierwise.operators.percentiles import compute_exact_percentiles
from tierwise.operators.sketches import (
    MIN_RANK_ERROR,
    sketch_columns,
    sketch_percentiles,
)
from tierwise.rules import RuleBook


class TierCuts:
    """The minimum score for each tier, per group.

    ``table`` has one row per scored group, with ``scored_rows`` and the ascending ``tier_cuts``.
    """

    def __init__(
        self, table: DataFrame, rules: RuleBook, join_keys: Sequence[str] = SLICE_KEY
    ):
        self.rules = rules
        self.lookup = Lookup(table, join_keys)
        self.table = self.lookup.table

    @classmethod
    def fit(
        cls,
        scored: DataFrame,
        rules: RuleBook,
        group_cols: Sequence[str] = SLICE_KEY,
        *,
        score: str | None = None,
        weight: str | None = None,
        error: float = 0.0,
        size: int | None = None,
    ) -> TierCuts:
        """Fit each group's tier cuts on its non-null scores.

        ``weight`` names a column holding the number of accounts each row represents. ``error`` is
        the allowed normalized rank error; weighted cuts are always exact. ``size`` is an upper
        bound on the rows per group; if omitted, the rows are counted.
        """
        score = score or rules.ranked_score
        if error >= MIN_RANK_ERROR and weight is None:
            sketches = sketch_columns(scored, group_cols, [score], "score_name", error)
            cuts = sketch_percentiles(sketches, group_cols, rules.tier_pcts)
        else:
            size = scored.count() if size is None else size
            cuts = compute_exact_percentiles(
                scored, group_cols, score, rules.tier_pcts, weight, size
            )
        table = cuts.groupBy(*group_cols).agg(
            F.max("total").alias("scored_rows"),
            sort_array(collect_list("value")).alias("tier_cuts"),
        )
        return cls(table, rules, group_cols)

    def attach(self, df: DataFrame) -> DataFrame:
        """Left join ``tier_cuts`` onto each row; it is null if the row's group has no cuts."""
        return self.lookup.join(df, "left").drop("scored_rows")

    def classify(
        self, scored: DataFrame, score: str | None = None, label: str = "priority_class"
    ) -> DataFrame:
        """Add ``cs_class``, the number of cuts the score meets or exceeds, and the class label.

        Tied scores always share a class. Duplicate cuts each count, leaving the lower of their
        tiers empty. A row with a null score gets a null ``cs_class`` and the lowest label.
        """
        return self.classify_attached(self.attach(scored), score, label).drop(
            "tier_cuts"
        )

    def classify_attached(
        self, scored: DataFrame, score: str | None = None, label: str = "priority_class"
    ) -> DataFrame:
        """Like ``classify``, for rows that already have a ``tier_cuts`` column."""
        rules = self.rules
        class_sql = tiers_reached(
            score or rules.ranked_score, "tier_cuts", len(rules.tiers)
        )
        classified = scored.withColumn("cs_class", expr(f"CAST({class_sql} AS DOUBLE)"))
        return classified.withColumn(label, class_label(rules, "cs_class"))


def explode_tiers(df: DataFrame, rules: RuleBook) -> DataFrame:
    """Explode to one row per tier, adding ``priority_class`` and its cut index, ``tier_no``."""
    labels = typed_literal(rules.labels[1:], "array<string>")
    return df.select("*", posexplode(labels).alias("tier_no", "priority_class"))
