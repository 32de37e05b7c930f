"""Core ranking pipeline: compute profile scores and support tiers for all slices in one plan."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tierwise.columns import (
    ACCOUNT_KEY,
    ACCOUNT_DAY_KEY,
    LOAD_ORDER,
    SCORES,
    SLICE_KEY,
    UNSCORED_MEASURE,
    bin_column,
    points_column,
)
from tierwise.errors import RuleError
from tierwise.operators.latest import get_latest_records
from tierwise.operators.lookup import Lookup
from tierwise.operators.percentiles import is_sortable
from tierwise.operators.scorecard import Scorecard
from tierwise.operators.sketches import MIN_RANK_ERROR
from tierwise.operators.snapshot import filter_latest_day, prepare_snapshot
from tierwise.operators.tiers import TierCuts
from tierwise.rules import RuleBook
from tierwise.sources.scratch import is_small_enough_to_checkpoint, checkpoint, stage
from tierwise.sources.tables import Table, rebalance_by_partition


@dataclass(frozen=True)
class Accuracy:
    """Allowed rank error for metric cuts and tier cuts, as a fraction of the value count."""

    metric_error: float = 0.0
    tier_error: float = 0.0

    def __post_init__(self) -> None:
        if not (0 <= self.metric_error < 1 and 0 <= self.tier_error < 1):
            raise RuleError("allowed errors must be at least 0 and below 1")


EXACT = Accuracy()
APPROXIMATE = Accuracy(metric_error=0.001, tier_error=0.0001)


@dataclass(frozen=True)
class Ranking:
    """Ranked rows in the published schema, with the ladders and tier cuts that produced them.

    ``gathered`` holds the same rows, repartitioned by slice before scoring doubles their width.
    """

    rows: DataFrame
    ladders: DataFrame
    tiers: TierCuts
    is_scattered: bool
    gathered: DataFrame | None = None

    def publish(self, target: Table) -> None:
        """Overwrite the ranked slices in the target table.

        Rows are shuffled only if their current partitioning would produce many small files.
        """
        if self.gathered is None:
            target.replace(self.rows, gather=self.is_scattered)
        else:
            target.replace(self.gathered, gather=False)


def rank_profiles(
    profiles: DataFrame, rules: RuleBook, accuracy: Accuracy = EXACT
) -> Ranking:
    """Rank each slice independently, computing bins, points, scores and tiers.

    Rows with a null realm are dropped and duplicates are counted. The rows themselves are not
    shuffled. For large tables, at most the score is staged to fit the tier cuts, since rescoring a
    row is cheaper than writing all its bins and points twice.
    """
    snapshot = prepare_snapshot(profiles, rules)
    scorecard = Scorecard.fit(snapshot, rules, accuracy.metric_error)
    scored = select_published_columns(scorecard.score(snapshot.rows), rules)
    if is_small_enough_to_checkpoint(snapshot.size):
        scored = checkpoint(scored)
    scores = scored.select(*SLICE_KEY, rules.ranked_score)
    if accuracy.tier_error < MIN_RANK_ERROR and not is_sortable(snapshot.score_bound):
        scores = stage(scores)
    tiers = TierCuts.fit(
        scores, rules, error=accuracy.tier_error, size=snapshot.score_bound
    )
    ranked = tiers.classify(scored).select(
        *scored.columns, "cs_class", "priority_class"
    )
    ranked_by_slice = None
    uses_broadcast_joins = scorecard.is_small and tiers.lookup.is_small
    if (
        snapshot.is_scattered
        and uses_broadcast_joins
        and not is_small_enough_to_checkpoint(snapshot.size)
    ):
        scored_by_slice = select_published_columns(
            scorecard.score(rebalance_by_partition(snapshot.rows, SLICE_KEY)), rules
        )
        ranked_by_slice = tiers.classify(scored_by_slice).select(ranked.columns)
    return Ranking(
        ranked, scorecard.ladders, tiers, snapshot.is_scattered, ranked_by_slice
    )


def select_published_columns(scored: DataFrame, rules: RuleBook) -> DataFrame:
    """Select the published columns that precede the class; the schema is the same for all realms.

    Metrics binned by percentile appear only as bin and points; the others also keep their value.
    """
    columns = [
        name for name in ("record_id", *ACCOUNT_DAY_KEY) if name in scored.columns
    ]
    columns += ["CAST(day_id AS STRING) AS dt", UNSCORED_MEASURE]
    columns += [metric for metric in rules.metrics if metric not in rules.cut_metrics]
    for metric in rules.metrics:
        columns += [f"CAST({bin_column(metric)} AS DOUBLE)", points_column(metric)]
    columns += [score for score in SCORES if score in rules.weights]
    return scored.selectExpr(*columns)


def score_profiles(profiles: DataFrame, rules: RuleBook) -> DataFrame:
    """Return rows with a non-null realm, with bins, points and scores (exact cuts) but no tier."""
    snapshot = prepare_snapshot(profiles, rules)
    return Scorecard.fit(snapshot, rules).score(snapshot.rows)


def with_tiers(scored: DataFrame, rules: RuleBook) -> DataFrame:
    """Assign tiers to scored rows. The input is staged first, so pass only the required columns."""
    staged = stage(scored)
    return TierCuts.fit(staged, rules).classify(staged)


def compute_standings_and_tiers(
    profiles: DataFrame,
    rules: RuleBook,
    keep: Sequence[str] = (),
    of: DataFrame | None = None,
) -> tuple[DataFrame, TierCuts]:
    """Return the standings and the tier cuts used to classify them."""
    snapshot = prepare_snapshot(profiles, rules)
    scored = Scorecard.fit(snapshot, rules).score(snapshot.rows)
    materialize = checkpoint if is_small_enough_to_checkpoint(snapshot.size) else stage
    records = materialize(
        scored.select(*ACCOUNT_DAY_KEY, *LOAD_ORDER, rules.ranked_score, *keep)
    )
    tiers = TierCuts.fit(records, rules, size=snapshot.score_bound)
    if of is not None and is_small_enough_to_checkpoint(snapshot.size):
        records = records.join(
            of.select(*ACCOUNT_KEY).distinct(), list(ACCOUNT_KEY), "semi"
        )
    elif of is not None:
        records = Lookup.staged(of.select(*ACCOUNT_KEY).distinct(), ACCOUNT_KEY).join(
            records, "semi"
        )
    return (
        tiers.classify(
            get_latest_records(records, ACCOUNT_DAY_KEY, LOAD_ORDER).drop(*LOAD_ORDER)
        ),
        tiers,
    )


def standings(
    profiles: DataFrame,
    rules: RuleBook,
    keep: Sequence[str] = (),
    of: DataFrame | None = None,
) -> DataFrame:
    """Return the score and class of the last loaded record for each account, realm and day.

    The cuts are fitted on all records. ``keep`` lists additional input, bin, points or score
    columns to include; metrics are returned as doubles. If ``of`` is given, only the accounts in
    that DataFrame are shuffled and returned.
    """
    return compute_standings_and_tiers(profiles, rules, keep, of)[0]


def get_latest_standings(
    profiles: DataFrame, rules: RuleBook, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the standings for the latest snapshot day, excluding rows with a null score."""
    return standings(filter_latest_day(profiles), rules, keep).dropna(
        subset=rules.ranked_score
    )


def score_records(
    profiles: DataFrame, rules: RuleBook, keep: Sequence[str] = ()
) -> DataFrame:
    """Like ``standings``, but without the class, which avoids fitting the tier cuts."""
    scored = score_profiles(profiles, rules)
    records = scored.select(*ACCOUNT_DAY_KEY, *LOAD_ORDER, rules.ranked_score, *keep)
    return get_latest_records(records, ACCOUNT_DAY_KEY, LOAD_ORDER).drop(*LOAD_ORDER)
