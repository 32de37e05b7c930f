"""Recommendations that help support agents explain how an account can reach the next tier."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr, get, posexplode

from tierwise.columns import ACCOUNT_DAY_KEY, LOAD_ORDER, OVERALL_SCORE, SLICE_KEY
from tierwise.errors import RuleError
from tierwise.functions.literals import typed_literal, name_at
from tierwise.operators.latest import get_latest_records
from tierwise.operators.lookup import lookup
from tierwise.operators.scorecard import Scorecard
from tierwise.operators.snapshot import filter_latest_day, prepare_snapshot
from tierwise.operators.tiers import TierCuts
from tierwise.rules import RuleBook
from tierwise.sources.scratch import stage


def recommend_next_step(
    profiles: DataFrame, rules: RuleBook, exclude: Sequence[str] = ()
) -> DataFrame:
    """Find the metric whose next bin adds the most score, per scored account on the latest day.

    ``needed_value`` is that bin's lower edge, and ``lifts_tier`` indicates whether ``score_gain``
    would reach the next tier under the day's cuts. Accounts with no possible gain are omitted. All
    weighted metrics are considered except those in ``exclude``: for example, inactivity and support
    contacts can earn points, but a support desk may not want to recommend them.
    """
    candidate_metrics = [
        metric for metric in rules.weighted_metrics if metric not in exclude
    ]
    if not candidate_metrics or not set(exclude) <= set(rules.metrics):
        raise RuleError("only metrics can be left out, and a weighted one must remain")
    snapshot = prepare_snapshot(filter_latest_day(profiles), rules)
    scorecard = Scorecard.fit(snapshot, rules)
    scored = scorecard.score(snapshot.rows)
    records = stage(
        scored.select(*ACCOUNT_DAY_KEY, *LOAD_ORDER, OVERALL_SCORE, *candidate_metrics)
    )
    tiers = TierCuts.fit(records, rules, size=snapshot.score_bound)

    metric_values = (
        get_latest_records(records, ACCOUNT_DAY_KEY, LOAD_ORDER)
        .dropna(subset=OVERALL_SCORE)
        .select(*ACCOUNT_DAY_KEY, OVERALL_SCORE, posexplode(array(*candidate_metrics)))
        .withColumns(
            {"metric": name_at(candidate_metrics, "pos"), "metric_value": col("col")}
        )
    )
    weight = get(
        typed_literal(
            [rules.overall_weight(m) for m in candidate_metrics], "array<double>"
        ),
        "pos",
    )
    step_sql = (
        "struct(metric, metric_value, get(edges, bin) AS needed_value, score_gain)"
    )
    recommendations = (
        lookup(metric_values, scorecard.ladders, [*SLICE_KEY, "metric"])
        .withColumn(
            "bin", expr("array_size(filter(edges, edge -> edge <= metric_value))")
        )
        .withColumn(
            "score_gain", expr("get(points, bin + 1) - get(points, bin)") * weight
        )
        .filter("score_gain > 0")
        .groupBy(*ACCOUNT_DAY_KEY, OVERALL_SCORE)
        .agg(expr(f"min_by({step_sql}, struct(-score_gain, metric)) AS step"))
    )
    lifts_tier_sql = (
        f"({OVERALL_SCORE} + step.score_gain >= get(tier_cuts, int(cs_class))) IS TRUE"
    )
    classified = tiers.classify_attached(tiers.attach(recommendations))
    return classified.selectExpr(
        *ACCOUNT_DAY_KEY, "priority_class", "step.*", f"{lifts_tier_sql} AS lifts_tier"
    )
