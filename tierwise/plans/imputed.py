"""Ranking with imputation, so that an account with a missing value can still get a tier."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, col, expr, lit

from tierwise.columns import (
    ACCOUNT_KEY,
    ACCOUNT_DAY_KEY,
    LOAD_ORDER,
    OVERALL_SCORE,
    SLICE_KEY,
)
from tierwise.functions.formulas import is_usable_number
from tierwise.functions.rule_columns import enabled_metrics_mask
from tierwise.operators.as_of import join_as_of
from tierwise.operators.latest import get_latest_records
from tierwise.operators.lookup import lookup
from tierwise.operators.percentiles import compute_exact_percentiles
from tierwise.operators.snapshot import prepare_snapshot
from tierwise.plans.ranking import score_profiles, with_tiers
from tierwise.rules import RuleBook
from tierwise.sources.scratch import stage

_RECORD_KEY = ("record_id", *ACCOUNT_DAY_KEY)
_IMPUTATION_OUTCOMES = ("from_history", "from_median", "unfilled")


def rank_imputed(profiles: DataFrame, rules: RuleBook) -> DataFrame:
    """Impute missing metrics, then fit the cuts on the imputed rows and rank them."""
    columns = [*_RECORD_KEY, *_IMPUTATION_OUTCOMES, OVERALL_SCORE]
    scored = score_profiles(impute_missing_metrics(profiles, rules), rules).select(
        *columns
    )
    return with_tiers(scored, rules).select(*columns, "priority_class")


def impute_missing_metrics(profiles: DataFrame, rules: RuleBook) -> DataFrame:
    """Impute null and NaN values in the metrics enabled for each row's realm.

    Values are forward-filled from the account's latest value on an earlier day, falling back to
    the slice median. ``from_history``, ``from_median`` and ``unfilled`` count each row's missing
    values by outcome. Complete rows pass through without a shuffle.
    """
    snapshot = prepare_snapshot(
        profiles.withColumn("gaps", _missing_metric_mask(rules)), rules
    )
    flagged = snapshot.rows.select(*_RECORD_KEY, "loaded_at", *rules.metrics, "gaps")
    metrics_df = flagged.drop("gaps")
    incomplete_df = stage(flagged.filter("gaps != 0"))
    missing_keys = stage(
        _unpivot_masked_values(incomplete_df, rules)
        .select(*ACCOUNT_DAY_KEY, "metric_no")
        .distinct()
    )

    history = get_latest_records(
        _get_imputation_candidates(metrics_df, incomplete_df, ACCOUNT_KEY, rules),
        missing_keys.columns,
        LOAD_ORDER,
    )
    prior_values = history.select(*missing_keys.columns, col("value").alias("earlier"))
    group_cols = [*SLICE_KEY, "metric_no"]
    slice_values = _get_imputation_candidates(
        metrics_df, incomplete_df, SLICE_KEY, rules
    )
    medians = compute_exact_percentiles(
        slice_values, group_cols, "value", [50], most_values=snapshot.largest_slice
    )
    candidates = join_as_of(
        missing_keys, col("day_id"), prior_values, [*ACCOUNT_KEY, "metric_no"]
    )
    candidates = lookup(
        candidates,
        medians.select(*group_cols, col("value").alias("median")),
        group_cols,
        "left",
    )

    metric_indices = range(len(rules.metrics))
    fill_values = candidates.groupBy(*ACCOUNT_DAY_KEY).agg(
        expr("bit_or(IF(earlier IS NULL, 0, shiftleft(1, metric_no))) AS in_history"),
        expr("bit_or(IF(median IS NULL, 0, shiftleft(1, metric_no))) AS has_median"),
        *(
            expr(f"max(IF(metric_no = {i}, nvl(earlier, median), NULL)) fill_{i}")
            for i in metric_indices
        ),
    )
    imputed_df = lookup(incomplete_df, fill_values, ACCOUNT_DAY_KEY).selectExpr(
        *_RECORD_KEY,
        *(
            f"coalesce({metric}, fill_{i}) AS {metric}"
            for i, metric in enumerate(rules.metrics)
        ),
        "bit_count(gaps & in_history) AS from_history",
        "bit_count(gaps & ~in_history & has_median) AS from_median",
        "bit_count(gaps & ~in_history & ~has_median) AS unfilled",
    )
    complete_df = flagged.filter("gaps = 0").withColumns(
        dict.fromkeys(_IMPUTATION_OUTCOMES, lit(0))
    )
    return stage(imputed_df).unionByName(complete_df.select(imputed_df.columns))


def _missing_metric_mask(rules: RuleBook) -> Column:
    """Return a bitmask of the enabled metrics a row is missing, in ``rules.metrics`` order."""
    bits = (
        f"IF({is_usable_number(metric)}, 0, {1 << i})"
        for i, metric in enumerate(rules.metrics)
    )
    return expr(" | ".join(bits)).bitwiseAND(enabled_metrics_mask(rules, rules.metrics))


def _unpivot_masked_values(df: DataFrame, rules: RuleBook) -> DataFrame:
    """Unpivot the metrics set in the ``gaps`` bitmask into ``metric_no`` and ``value`` columns."""
    explode_sql = f"posexplode(array({', '.join(rules.metrics)})) AS (metric_no, value)"
    unpivoted = df.selectExpr(*ACCOUNT_DAY_KEY, *LOAD_ORDER, "gaps", explode_sql)
    return unpivoted.filter("getbit(gaps, metric_no) = 1").drop("gaps")


def _get_imputation_candidates(
    metrics_df: DataFrame,
    incomplete_df: DataFrame,
    join_keys: tuple[str, ...],
    rules: RuleBook,
) -> DataFrame:
    """Return the non-null values of metrics that are missing in any row with the same join keys."""
    missing_masks = incomplete_df.groupBy(*join_keys).agg(bit_or("gaps").alias("gaps"))
    return _unpivot_masked_values(
        lookup(metrics_df, missing_masks, join_keys), rules
    ).filter("value IS NOT NULL")
