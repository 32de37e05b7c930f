"""Cuts fitted on one day and then reused, so that tiers stay comparable across days."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, lit

from tierwise.columns import SLICE_KEY
from tierwise.errors import RuleError, TableError
from tierwise.operators.scorecard import Scorecard
from tierwise.operators.snapshot import cast_metrics, select_slices, with_dt
from tierwise.operators.tiers import TierCuts
from tierwise.plans.ranking import Ranking
from tierwise.rules import RuleBook
from tierwise.sources.scratch import checkpoint_with_metrics
from tierwise.sources.tables import FolderTable

_LADDERS_SCHEMA = """
    realm_code string, day_id date, metric string, edges array<double>, points array<double>,
    dt string
"""


class FrozenCuts:
    """One day's ladders and tier cuts, applied by realm to batch or streaming rows of any day."""

    def __init__(self, ladders: DataFrame, tier_cuts: DataFrame, rules: RuleBook):
        self.rules = rules
        self._tiers = TierCuts(
            tier_cuts.select("realm_code", "tier_cuts"), rules, ["realm_code"]
        )
        self._card = Scorecard(
            ladders.join(tier_cuts, list(SLICE_KEY), "semi"), rules, ["realm_code"]
        )

    def apply(self, profiles: DataFrame) -> DataFrame:
        """Score and classify each row independently.

        If the row's realm is null or had no scores on the day the cuts were fitted, ``fitted`` is
        false and the row gets no score or class.
        """
        scored = self._tiers.attach(
            self._card.score(cast_metrics(profiles, self.rules))
        )
        flagged = scored.withColumn("fitted", col("tier_cuts").isNotNull())
        return self._tiers.classify_attached(flagged).drop("tier_cuts")


@dataclass(frozen=True)
class CutStore:
    """A queryable Parquet table of ``edges`` and ``points``, with one row per slice and metric.

    Each scored slice has an extra row for its tier cuts, with the ranked score as its ``metric``.
    """

    spark: SparkSession
    folder: str

    @property
    def table(self) -> FolderTable:
        """The underlying table, partitioned by day and realm."""
        return FolderTable(self.spark, self.folder)

    def save(self, ranking: Ranking) -> None:
        """Save a ranking's ladders and tier cuts, overwriting the matching slices."""
        score_name = lit(ranking.tiers.rules.ranked_score)
        tier_cuts = ranking.tiers.table.select(
            *SLICE_KEY, score_name, "tier_cuts", lit(None)
        )
        # There are few rows but many output files, so parallelize the write across all cores.
        num_partitions = self.spark.sparkContext.defaultParallelism
        cuts = with_dt(ranking.ladders.union(tier_cuts)).repartition(
            num_partitions, *SLICE_KEY
        )
        self.table.replace(cuts, gather=False)

    def read(self) -> DataFrame:
        """Read all stored rows."""
        return self.table.read(_LADDERS_SCHEMA)

    def load(self, day: date, rules: RuleBook, required: bool = False) -> FrozenCuts:
        """Load the cuts fitted on ``day``. ``rules`` must match the rules used to fit them.

        If that day has no cuts, raise ``TableError`` when ``required``; otherwise every realm is
        treated as unfitted.
        """
        cuts, stats = checkpoint_with_metrics(
            select_slices(self.read(), days=[day]), metrics=collect_set("metric")
        )
        if required and not stats["metrics"]:
            raise TableError(f"{self.folder} holds no cuts for {day}")
        if stats["metrics"] and set(stats["metrics"]) - {rules.ranked_score} != set(
            rules.metrics
        ):
            raise RuleError(
                f"the cuts of {day} were fitted for other metrics than the rules name"
            )
        is_score = col("metric") == rules.ranked_score
        tier_cuts = cuts.filter(is_score).selectExpr(*SLICE_KEY, "edges AS tier_cuts")
        return FrozenCuts(cuts.filter(~is_score), tier_cuts, rules)
