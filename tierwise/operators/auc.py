"""Exact area under the ROC curve, computed without materialising positive-negative pairs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tierwise.operators.running import with_preceding_sum


def compute_auc(
    df: DataFrame, group_cols: Sequence[str], score_col: str, label_col: str
) -> DataFrame:
    """Compute ``positives``, ``negatives`` and ``auc`` per group, ignoring rows with a null score.

    ``auc`` is the fraction of positive-negative pairs in which the positive scores higher, with
    ties counting as half. It is null if there are no such pairs.
    """
    counts_by_score = df.groupBy(*group_cols, score_col).agg(
        expr(f"count_if({score_col} IS NOT NULL AND {label_col}) AS positives"),
        expr(f"count_if({score_col} IS NOT NULL AND NOT {label_col}) AS negatives"),
    )
    u_statistic_sql = "sum(positives * (lower_negatives + negatives / 2))"
    return (
        with_preceding_sum(
            counts_by_score, group_cols, [score_col], lower_negatives=col("negatives")
        )
        .groupBy(*group_cols)
        .agg(
            F.sum("positives").alias("positives"),
            F.sum("negatives").alias("negatives"),
            expr(
                f"try_divide({u_statistic_sql}, double(sum(positives)) * sum(negatives)) AS auc"
            ),
        )
    )
