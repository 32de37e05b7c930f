"""Detect accounts that are multivariate outliers in their realm, such as bots and referral farms.

A high value is suspicious only when the metrics it normally correlates with do not match it. Each
account is therefore scored by its Mahalanobis distance from its realm's distribution, using
log-transformed metrics. Points are unsuitable because they saturate beyond the last cutoff.

A large farm would inflate the covariance enough to mask itself. To prevent this, the first fit
excludes accounts that are far from their realm's median in any metric, as the median is robust to a
minority of outliers. The second fit uses the accounts that the first did not flag.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    expr,
    lit,
    posexplode,
    when,
)

from tierwise.columns import ACCOUNT_DAY_KEY, NEVER
from tierwise.functions.rule_columns import class_number, is_metric_enabled
from tierwise.operators.lookup import Lookup, lookup
from tierwise.operators.moments import compute_pairwise_moments
from tierwise.operators.percentiles import compute_exact_percentiles
from tierwise.operators.snapshot import filter_latest_day
from tierwise.plans.ranking import standings
from tierwise.rules import RuleBook
from tierwise.sources.scratch import stage

ACCOUNTS_PER_SHARD = 100_000

# The logarithm of every finite double is below 710, so the cap only affects infinity.
_SIGNED_LOG_SQL = "signum({0}) * least(log1p(abs({0})), 710)"
# A value is an outlier if it is more than this many interquartile ranges (IQRs) from the median.
_OUTLIER_SPREAD_MULTIPLIER = 3
# When the median equals a quartile, most accounts share one value (e.g. non-payers) and the IQR says
# nothing about the rest. This minimum spread, about a factor of 7 on the raw scale, then applies.
_FALLBACK_SPREAD = 2.0
# Added to every variance so that a small change in a near-constant metric is not flagged.
_VARIANCE_FLOOR = 0.02
_STANDING_COLUMNS = [*ACCOUNT_DAY_KEY, "priority_class"]
_ANOMALY_SCHEMA = """
    spa_key bigint, realm_code string, day_id date, priority_class string,
    anomaly_score double, odd_metric string, odd_deviation double
"""


def detect_profile_anomalies(
    profiles: DataFrame, rules: RuleBook, threshold: float, min_review_tier: str
) -> DataFrame:
    """Compute anomaly scores for the latest day's standings.

    ``anomaly_score`` is the squared distance divided by the number of non-null metrics, about 1 for
    a typical account. ``is_anomaly`` is true if it exceeds ``threshold``. ``odd_metric`` is the
    metric least explained by the others, and ``odd_deviation`` is its signed residual in standard
    deviations. ``hold_for_review`` flags anomalies that would get ``min_review_tier`` or higher.
    """
    is_high_tier = class_number(rules, "priority_class") >= rules.class_number(
        min_review_tier
    )
    log_metrics = {
        m: when(is_metric_enabled(rules, m), expr(_SIGNED_LOG_SQL.format(m)))
        for m in rules.metrics
    }
    latest_standings = standings(filter_latest_day(profiles), rules, keep=rules.metrics)
    accounts = stage(
        latest_standings.withColumns(log_metrics).select(
            *_STANDING_COLUMNS, *rules.metrics
        )
    )

    shard_count = ceil(count("*") / ACCOUNTS_PER_SHARD).alias("shards")
    shards_per_realm = Lookup(
        accounts.groupBy("realm_code").agg(shard_count), ["realm_code"]
    )
    is_anomaly = coalesce(col("anomaly_score") > threshold, lit(False))
    initial_scores = _score_anomalies(
        accounts,
        _filter_inliers(accounts, rules.metrics),
        shards_per_realm,
        rules.metrics,
    )
    final_scores = _score_anomalies(
        accounts, initial_scores.where(~is_anomaly), shards_per_realm, rules.metrics
    ).drop(*rules.metrics)
    return final_scores.withColumns(
        {"is_anomaly": is_anomaly, "hold_for_review": is_anomaly & is_high_tier}
    )


def _filter_inliers(accounts: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Return the accounts with no outlier metric relative to their realm's median.

    Zero and the ``NEVER`` sentinel do not count as outliers, as inactivity is normal in any realm.
    """
    metric_values = accounts.select(
        "realm_code", posexplode(array(*metrics)).alias("no", "value")
    )
    q1, median, q3 = (f"max(IF(pct = {pct}, value, NULL))" for pct in (25, 50, 75))
    spread = (
        f"greatest({q3} - {q1}, IF({median} IN ({q1}, {q3}), {_FALLBACK_SPREAD}, 0))"
    )
    inlier_bands = (
        compute_exact_percentiles(
            metric_values, ["realm_code", "no"], "value", [25, 50, 75]
        )
        .groupBy("realm_code", "no")
        .agg(
            expr(
                f"struct({median} AS median, {_OUTLIER_SPREAD_MULTIPLIER} * {spread} AS reach) AS band"
            )
        )
        .groupBy("realm_code")
        .agg(expr("map_from_entries(collect_list(struct(no, band))) AS bands"))
    )
    is_active = f"value NOT IN (0, {_SIGNED_LOG_SQL.format(NEVER)})"
    is_outlier = f"(value, no) -> {is_active} AND abs(value - bands[no].median) > bands[no].reach"
    outliers_sql = f"filter(array({', '.join(metrics)}), {is_outlier})"
    return (
        lookup(accounts, inlier_bands, ["realm_code"], "left")
        .where(f"size({outliers_sql}) = 0")
        .drop("bands")
    )


def _score_anomalies(
    accounts: DataFrame,
    inliers: DataFrame,
    shards_per_realm: Lookup,
    metrics: Sequence[str],
) -> DataFrame:
    """Score accounts against their realm's inliers, replicating the moments to every shard."""
    moments = compute_pairwise_moments(inliers, col("realm_code"), metrics)
    shard_moments = shards_per_realm.join(
        moments.withColumnRenamed("group", "realm_code")
    )
    shard_moments = stage(
        shard_moments.withColumn("shard", expr("explode(sequence(0, shards - 1))"))
    )
    sharded_accounts = shards_per_realm.join(accounts).withColumn(
        "shard", expr("pmod(xxhash64(spa_key), shards)")
    )
    schema = ", ".join([_ANOMALY_SCHEMA, *(f"{metric} double" for metric in metrics)])
    cogrouped = sharded_accounts.groupBy("realm_code", "shard").cogroup(
        shard_moments.groupBy("realm_code", "shard")
    )
    return cogrouped.applyInPandas(_make_shard_scorer(list(metrics)), schema)


def _make_shard_scorer(metrics: list[str]):
    """Build a self-contained scoring function, so executors do not need to import this package."""
    n_metrics = len(metrics)

    def estimate_mean_and_covariance(
        moments: pd.DataFrame,
    ) -> tuple[np.ndarray, np.ndarray]:
        covariance = np.zeros((n_metrics, n_metrics))
        covariance[moments.b, moments.a] = (moments.products / moments.n).fillna(0)
        # Pairwise covariances use different rows, so the matrix may not be positive semidefinite.
        # Clip any negative eigenvalues.
        eigenvalues, eigenvectors = np.linalg.eigh(covariance)
        covariance = (
            eigenvectors * (eigenvalues.clip(0) + _VARIANCE_FLOOR) @ eigenvectors.T
        )
        mean = np.full(n_metrics, np.nan)
        diagonal = moments[moments.a == moments.b]
        mean[diagonal.a] = diagonal.mean_a
        return mean, covariance

    def score_shard(accounts: pd.DataFrame, moments: pd.DataFrame) -> pd.DataFrame:
        mean, covariance = estimate_mean_and_covariance(moments)
        centered = accounts[metrics].to_numpy(dtype=float) - mean
        scores, deviations = np.full((2, len(accounts)), np.nan)
        metric_names = np.full(len(accounts), None)
        # Group accounts by missing-value pattern and score each group on its observed metrics only.
        for rows in accounts.groupby(
            np.isnan(centered) @ (1 << np.arange(n_metrics))
        ).indices.values():
            observed = np.flatnonzero(~np.isnan(centered[rows[0]]))
            if observed.size:
                precision = np.linalg.inv(covariance[np.ix_(observed, observed)])
                centered_observed = centered[np.ix_(rows, observed)]
                precision_weighted = centered_observed @ precision
                std_residuals = precision_weighted / np.sqrt(np.diag(precision))
                max_residual_idx = np.abs(std_residuals).argmax(axis=1)
                scores[rows] = (centered_observed * precision_weighted).mean(axis=1)
                metric_names[rows] = np.array(metrics, dtype=object)[
                    observed[max_residual_idx]
                ]
                deviations[rows] = std_residuals[np.arange(len(rows)), max_residual_idx]
        score_cols = {
            "anomaly_score": scores,
            "odd_metric": metric_names,
            "odd_deviation": deviations,
        }
        return accounts[[*_STANDING_COLUMNS, *metrics]].assign(**score_cols)

    return score_shard
