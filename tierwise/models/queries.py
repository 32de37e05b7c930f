"""Model entry points, each taking a Spark session and a warehouse folder."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tierwise.columns import ACCOUNT_DAY_KEY
from tierwise.models import anomalies, effect, lapse, linear, segments
from tierwise.sources.scratch import stage, create_scratch_folder
from tierwise.sources.warehouse import Warehouse


def learn_score_weights(
    spark: SparkSession,
    folder: str,
    day: date = date(2017, 9, 28),
    penalty: float = 0.001,
) -> DataFrame:
    """Learn metric weights that predict next week's spending, listed with the configured weights."""
    warehouse = Warehouse(spark, folder)
    return linear.learn_score_weights(
        warehouse.profiles, warehouse.purchases, warehouse.rules, day, penalty
    )


def points_components(spark: SparkSession, folder: str, count: int = 4) -> DataFrame:
    """Run PCA on the metric points to validate the manually defined metric groups."""
    warehouse = Warehouse(spark, folder)
    return linear.compute_principal_components(
        warehouse.profiles, warehouse.rules, count
    )


def estimate_missing_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the social and support scores in realms without forum and support data."""
    warehouse = Warehouse(spark, folder)
    return linear.estimate_missing_sources(warehouse.profiles, warehouse.rules)


def behaviour_segments(spark: SparkSession, folder: str, count: int = 6) -> DataFrame:
    """Cluster accounts into behaviour segments to show differences within a tier."""
    warehouse = Warehouse(spark, folder)
    return segments.segment_accounts(warehouse.profiles, warehouse.rules, count)


def lookalike_accounts(
    spark: SparkSession, folder: str, slack: float = 0.1
) -> DataFrame:
    """Match each account below the top tier to its approximate nearest top-tier neighbour."""
    warehouse = Warehouse(spark, folder)
    return segments.find_lookalike_accounts(warehouse.profiles, warehouse.rules, slack)


def lapse_model(
    spark: SparkSession,
    folder: str,
    trained_on: date = date(2017, 9, 24),
    scored_on: date = date(2017, 10, 3),
) -> DataFrame:
    """Train, test and save a model that predicts next-week inactivity, then score a later day."""
    profiles = Warehouse(spark, folder).profiles
    model = lapse.LapseModel(spark, create_scratch_folder(spark, "lapse-model"))
    labelled_df = stage(lapse.build_lapse_examples(profiles, trained_on))
    model.train(labelled_df)
    unlabelled_df = lapse.get_account_measures(profiles, scored_on).withColumn(
        "role", lit("score")
    )
    predictions = model.score(
        labelled_df.unionByName(unlabelled_df, allowMissingColumns=True)
    )
    return predictions.select(*ACCOUNT_DAY_KEY, "role", "lapsed", "lapse_chance")


def profile_anomalies(
    spark: SparkSession,
    folder: str,
    threshold: float = 4.0,
    lowest_held_tier: str = "Gold",
) -> DataFrame:
    """Flag accounts whose mix of metrics is anomalous for their realm before they get a top tier."""
    warehouse = Warehouse(spark, folder)
    return anomalies.detect_profile_anomalies(
        warehouse.profiles, warehouse.rules, threshold, lowest_held_tier
    )


def priority_effect(
    spark: SparkSession, folder: str, bandwidth: float = 0.05
) -> DataFrame:
    """Estimate the causal effect of a higher tier on later spending, play and tickets."""
    warehouse = Warehouse(spark, folder)
    event_logs = warehouse.purchases, warehouse.sessions, warehouse.tickets
    return effect.estimate_priority_effect(
        warehouse.profiles, *event_logs, warehouse.rules, bandwidth
    )
