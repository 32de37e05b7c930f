"""Linear models of the metric points, fitted from means and covariances aggregated in Spark."""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnotnull, lit, log1p, when

from tierwise.columns import ACCOUNT_KEY, OVERALL_SCORE, points_column
from tierwise.functions.formulas import linear_function
from tierwise.functions.literals import create_literal_df
from tierwise.functions.rule_columns import has_disabled_metric
from tierwise.measures.outcomes import next_week_spending, with_outcomes
from tierwise.models.holdout import TRAIN, holdout_role
from tierwise.operators.moments import compute_moments
from tierwise.operators.snapshot import select_slices
from tierwise.plans.ranking import get_latest_standings, score_profiles, score_records
from tierwise.rules import RuleBook
from tierwise.sources.scratch import stage

_ESTIMATE_COLUMNS = {"score_social": "social_estimate", "score_cs": "cs_estimate"}
_CONVERGENCE_TOLERANCE = 1e-12


def learn_score_weights(
    profiles: DataFrame,
    purchases: DataFrame,
    rules: RuleBook,
    day: date,
    penalty: float,
) -> DataFrame:
    """Fit non-negative weights that predict the next week's spending from one day's points.

    This is ridge regression on ln(1 + payments): the loss is the mean squared error plus ``penalty``
    times the sum of squared weights. Each ``term`` also lists its current overall score weight.
    """
    metrics = rules.weighted_metrics
    feature_cols = [points_column(metric) for metric in metrics]
    accounts = score_records(
        select_slices(profiles, days=[day]), rules, keep=feature_cols
    )
    training_df = with_outcomes(
        accounts.filter(isnotnull(OVERALL_SCORE)),
        next_week_spending(purchases, day, day),
    )
    moments = compute_moments(
        training_df.withColumn("target", log1p("gross_spend")),
        [*feature_cols, "target"],
    )

    terms = []
    if moments.count:
        gram = moments.covariance[:-1, :-1] + penalty * np.eye(len(feature_cols))
        weights = solve_nnls(gram, moments.covariance[:-1, -1])
        terms = [
            (m, w, rules.overall_weight(m))
            for m, w in zip(metrics, weights, strict=True)
        ]
        terms.append(
            ("intercept", moments.mean[-1] - moments.mean[:-1] @ weights, None)
        )
    schema = "term string, learned_weight double, current_weight double"
    return create_literal_df(profiles.sparkSession, terms, schema)


def solve_nnls(gram: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    """Return the w >= 0 that minimises ``w @ gram @ w / 2 - rhs @ w``, using coordinate descent."""
    weights = np.zeros(len(rhs))
    while True:
        prev_weights = weights.copy()
        for i in np.flatnonzero(np.diag(gram) > 0):
            weights[i] = max(
                0.0, weights[i] + (rhs[i] - gram[i] @ weights) / gram[i, i]
            )
        if np.allclose(
            weights,
            prev_weights,
            rtol=_CONVERGENCE_TOLERANCE,
            atol=_CONVERGENCE_TOLERANCE,
        ):
            return weights


def estimate_missing_sources(profiles: DataFrame, rules: RuleBook) -> DataFrame:
    """Estimate the latest day's social and support scores from metrics available in every realm.

    Fits least squares on the ``train`` accounts of realms with all sources. Their ``test`` accounts
    are held out for evaluation. Accounts in the other realms have the role ``estimate``.
    """
    feature_cols = [
        points_column(m) for m in rules.weighted_metrics if not rules.is_ever_off(m)
    ]
    role = when(has_disabled_metric(rules), "estimate").otherwise(holdout_role())
    accounts = stage(
        get_latest_standings(profiles, rules, keep=[*feature_cols, *_ESTIMATE_COLUMNS])
    )
    accounts = accounts.withColumn("role", role)
    moments = compute_moments(
        accounts.filter(col("role") == TRAIN), [*feature_cols, *_ESTIMATE_COLUMNS]
    )

    num_features = len(feature_cols)
    gram = moments.covariance[:num_features, :num_features]
    cross_cov = moments.covariance[:num_features, num_features:]
    slopes = np.linalg.lstsq(gram, cross_cov, rcond=1e-10)[0]
    intercepts = moments.mean[num_features:] - moments.mean[:num_features] @ slopes
    estimates = {
        name: expr(
            linear_function(
                intercepts[i], dict(zip(feature_cols, slopes[:, i], strict=True))
            )
        )
        for i, name in enumerate(_ESTIMATE_COLUMNS.values())
    }
    if not moments.count:
        estimates = dict.fromkeys(estimates, lit(None).cast("double"))
    return accounts.withColumns(estimates).select(
        *ACCOUNT_KEY, "role", *_ESTIMATE_COLUMNS, *estimates
    )


def compute_principal_components(
    profiles: DataFrame, rules: RuleBook, num_components: int
) -> DataFrame:
    """Compute the leading principal components of the points for realms with all sources.

    Each component has unit length, and its largest loading by magnitude is positive.
    """
    scored = score_profiles(profiles.filter(~has_disabled_metric(rules)), rules)
    moments = compute_moments(
        scored, [points_column(metric) for metric in rules.metrics]
    )

    loadings = []
    if moments.count > 1:
        covariance = moments.covariance * moments.count / (moments.count - 1)
        eigenvalues, eigenvectors = np.linalg.eigh(covariance)
        total_variance = np.trace(covariance)
        for component in range(1, min(num_components, len(eigenvalues)) + 1):
            variance, eigenvector = (
                max(eigenvalues[-component], 0.0),
                eigenvectors[:, -component],
            )
            eigenvector = eigenvector * np.sign(
                eigenvector[np.abs(eigenvector).argmax()]
            )
            variance_share = variance / total_variance if total_variance else None
            metric_loadings = zip(rules.metrics, eigenvector, strict=True)
            loadings += [
                (component, metric, loading, variance, variance_share)
                for metric, loading in metric_loadings
            ]
    schema = "component int, metric string, loading double, variance double, variance_share double"
    return create_literal_df(profiles.sparkSession, loadings, schema)
