"""Behaviour segmentation and top-tier lookalike matching based on the four group scores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_min, array_position, col, expr, get

from tierwise.columns import ACCOUNT_KEY, ACCOUNT_DAY_KEY, GROUP_SCORES, SLICE_KEY
from tierwise.errors import DataError
from tierwise.functions.formulas import double_literal
from tierwise.functions.literals import typed_literal
from tierwise.operators.nearest import with_nearest_neighbour
from tierwise.plans.ranking import get_latest_standings
from tierwise.rules import RuleBook
from tierwise.sources.scratch import stage

_SEEDS = range(10)
_POINTS_PER_TASK = 250_000
# Round centroids to this many decimals to mask floating-point noise from task summation order.
_DECIMALS = 9

Centroid = Sequence[float]


def segment_accounts(
    profiles: DataFrame, rules: RuleBook, num_clusters: int
) -> DataFrame:
    """Cluster the latest day's scored accounts, across all realms, into segments with k-means.

    Segments are numbered in ascending order of the sum of their ``centre``. There are fewer than
    ``num_clusters`` only if there are fewer distinct points.
    """
    accounts = get_latest_standings(profiles, rules, keep=GROUP_SCORES).select(
        *ACCOUNT_KEY, *GROUP_SCORES
    )
    accounts = stage(accounts)
    centroids = fit_centroids(accounts, num_clusters)
    centroid = get(typed_literal(centroids, "array<array<double>>"), "segment")
    return accounts.withColumn(
        "segment", _nearest_centroid_index(centroids)
    ).withColumn("centre", centroid)


def fit_centroids(accounts: DataFrame, num_clusters: int) -> list[Centroid]:
    """Fit k-means centroids to the group scores, independent of row order and with no empty cluster."""
    points = stage(accounts.groupBy(*GROUP_SCORES).count())
    num_points = points.count()
    if num_points <= num_clusters:
        return sorted(
            (list(row) for row in points.select(*GROUP_SCORES).collect()),
            key=_centroid_sort_key,
        )

    # Initial centroids are sampled by row position, so partition and sort by value for determinism.
    training_df = (
        points.repartition(num_points // _POINTS_PER_TASK + 1, *GROUP_SCORES)
        .sortWithinPartitions(*GROUP_SCORES)
        .withColumn("features", array_to_vector(array(*GROUP_SCORES)))
    )
    for seed in _SEEDS:
        kmeans = KMeans(
            k=num_clusters,
            weightCol="count",
            initSteps=2 + seed,
            seed=seed,
            maxIter=500,
        )
        raw_centroids = kmeans.fit(training_df).clusterCenters()
        centroids = sorted(
            (centroid.round(_DECIMALS).tolist() for centroid in raw_centroids),
            key=_centroid_sort_key,
        )
        if (
            points.select(_nearest_centroid_index(centroids)).distinct().count()
            == num_clusters
        ):
            return centroids
    raise DataError(f"no start led to {num_clusters} segments that all have members")


def find_lookalike_accounts(
    profiles: DataFrame, rules: RuleBook, tolerance: float
) -> DataFrame:
    """Match the latest day's scored lower-tier accounts to similar top-tier accounts in their realm.

    A match's distance over the four group scores is at most ``1 + tolerance`` times the minimum.
    """
    accounts = stage(get_latest_standings(profiles, rules, keep=GROUP_SCORES))
    is_top_tier = col("priority_class") == rules.labels[-1]
    matched = with_nearest_neighbour(
        accounts.filter(~is_top_tier),
        accounts.filter(is_top_tier),
        SLICE_KEY,
        GROUP_SCORES,
        "spa_key",
        tolerance,
    )
    return matched.select(*ACCOUNT_DAY_KEY, "priority_class", "match_key", "distance")


def _centroid_sort_key(centre: Centroid) -> tuple[float, ...]:
    return (sum(centre), *centre)


def _nearest_centroid_index(centroids: Sequence[Centroid]) -> Column:
    def squared_distance_sql(centre: Centroid) -> str:
        differences = (
            f"{score} - {double_literal(coord)}"
            for score, coord in zip(GROUP_SCORES, centre)
        )
        return " + ".join(f"pow({diff}, 2)" for diff in differences)

    distances = expr(
        f"CAST(array({', '.join(map(squared_distance_sql, centroids))}) AS ARRAY<DOUBLE>)"
    )
    return (array_position(distances, array_min(distances)) - 1).cast("int")
