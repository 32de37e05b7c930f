"""Churn model that predicts which accounts will not play in the next week, for early outreach."""

from __future__ import annotations

import math
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, exp, expr, greatest, least, lit

from tierwise.columns import (
    ACCOUNT_KEY,
    ACCOUNT_DAY_KEY,
    DAYS_SINCE_METRICS,
    LOAD_ORDER,
    MEASURES,
)
from tierwise.functions.clock import DAYS_PER_WEEK
from tierwise.functions.formulas import cast_metric, is_finite, linear_function
from tierwise.functions.literals import create_literal_df
from tierwise.models.holdout import TEST, TRAIN, holdout_role
from tierwise.operators.auc import compute_auc
from tierwise.operators.bounded import collect_bounded
from tierwise.operators.latest import get_latest_records
from tierwise.operators.snapshot import select_slices
from tierwise.sources.scratch import stage

_ACTIVITY_COLUMNS = ("sessions_7d_cnt", "sessions_30d_cnt", "days_since_last_login")

# Features are always finite; missing or infinite measures are imputed as 0.
FEATURES = {
    **{f"log_{m}": f"log1p(IF({m} > 0 AND {is_finite(m)}, {m}, 0))" for m in MEASURES},
    **{f"never_{m}": f"IF({m} < 0, 1D, 0D)" for m in DAYS_SINCE_METRICS},
    **{f"zero_{m}": f"IF({m} = 0, 1D, 0D)" for m in _ACTIVITY_COLUMNS},
    **{f"missing_{m}": f"IF({m} IS NULL, 1D, 0D)" for m in _ACTIVITY_COLUMNS},
}

_INTERCEPT = "intercept"
_WEIGHTS_SCHEMA = "term string, weight double"
# Ridge penalty strength as an equivalent number of examples, so it weakens as the data grows.
_PRIOR_EXAMPLES = 5
_MAX_LOG_ODDS = 15


@dataclass(frozen=True)
class LapseModel:
    """A logistic regression model, saved to a new folder as ``weights`` and ``quality`` tables."""

    spark: SparkSession
    folder: str

    def train(self, examples: DataFrame) -> None:
        """Fit on the train split, then save the weights and the test split's log loss and AUC."""
        weights = _fit_logistic_regression(examples.filter(col("role") == TRAIN))
        create_literal_df(self.spark, weights.items(), _WEIGHTS_SCHEMA).write.parquet(
            f"{self.folder}/weights"
        )
        test_predictions = self.score(examples.filter(col("role") == TEST))
        _evaluate_predictions(
            stage(test_predictions.select("role", "lapsed", "lapse_chance"))
        ).write.parquet(f"{self.folder}/quality")

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``lapse_chance`` to rows from ``get_account_measures`` using the saved weights."""
        weights = self.spark.read.schema(_WEIGHTS_SCHEMA).parquet(
            f"{self.folder}/weights"
        )
        return df.withColumn(
            "lapse_chance",
            _predict_probability(dict(collect_bounded(weights, "weights"))),
        )

    def quality(self) -> DataFrame:
        """Return the test split's ``examples`` count, ``log_loss`` and ``auc`` (no row if empty)."""
        return self.spark.read.parquet(f"{self.folder}/quality")


def get_account_measures(profiles: DataFrame, day: date) -> DataFrame:
    """Return each account's latest loaded measures for a day, as doubles with NaN set to null."""
    valid_profiles = select_slices(profiles, days=[day]).filter(
        "realm_code IS NOT NULL"
    )
    typed_profiles = valid_profiles.selectExpr(
        *ACCOUNT_DAY_KEY, *LOAD_ORDER, *(f"{cast_metric(m)} {m}" for m in MEASURES)
    )
    return get_latest_records(typed_profiles, ACCOUNT_DAY_KEY, LOAD_ORDER).drop(
        *LOAD_ORDER
    )


def build_lapse_examples(profiles: DataFrame, day: date) -> DataFrame:
    """Build labeled examples from a day's accounts whose next-week activity is known.

    ``lapsed`` is true if the account had no sessions that week. ``role`` is its train/test split.
    """
    next_week_measures = get_account_measures(
        profiles, day + timedelta(days=DAYS_PER_WEEK)
    )
    labels = next_week_measures.selectExpr(
        *ACCOUNT_KEY, "sessions_7d_cnt = 0 AS lapsed"
    ).dropna()
    return (
        get_account_measures(profiles, day)
        .join(labels, list(ACCOUNT_KEY))
        .withColumn("role", holdout_role())
    )


def _fit_logistic_regression(examples: DataFrame) -> dict[str, float]:
    n_examples, n_lapsed = examples.selectExpr("count(*)", "count_if(lapsed)").first()
    if n_lapsed in (0, n_examples):
        return {_INTERCEPT: math.log((n_lapsed + 1) / (n_examples - n_lapsed + 1))}
    features = array_to_vector(expr(f"array({', '.join(FEATURES.values())})"))
    training_data = examples.select(
        features.alias("features"), expr("double(lapsed) AS label")
    )
    model = LogisticRegression(regParam=_PRIOR_EXAMPLES / n_examples, tol=1e-5).fit(
        training_data
    )
    return {
        _INTERCEPT: model.intercept,
        **dict(zip(FEATURES, model.coefficients, strict=True)),
    }


def _predict_probability(weights: dict[str, float]) -> Column:
    coefficients = {
        FEATURES[term]: weight for term, weight in weights.items() if term != _INTERCEPT
    }
    log_odds = expr(linear_function(weights[_INTERCEPT], coefficients))
    clipped_log_odds = greatest(
        least(log_odds, lit(_MAX_LOG_ODDS)), lit(-_MAX_LOG_ODDS)
    )
    return 1 / (1 + exp(-clipped_log_odds))


def _evaluate_predictions(predictions: DataFrame) -> DataFrame:
    loss_by_role = predictions.groupBy("role").agg(
        expr("count(*) AS examples"),
        expr("avg(-ln(IF(lapsed, lapse_chance, 1 - lapse_chance))) AS log_loss"),
    )
    auc_by_role = compute_auc(predictions, ["role"], "lapse_chance", "lapsed")
    return loss_by_role.join(auc_by_role, "role").select("examples", "log_loss", "auc")
