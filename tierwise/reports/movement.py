"""Reports on day-to-day tier transitions.

These operate on standings, which have one row per account, realm and day. An account's window
partition is therefore bounded by the number of days, even for the key shared by all guests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    date_add,
    datediff,
    expr,
    lag,
    lead,
    sort_array,
    struct,
    when,
)

from tierwise.columns import (
    ACCOUNT_KEY,
    ACCOUNT_DAY_KEY,
    LOAD_ORDER,
    OVERALL_SCORE,
    SLICE_KEY,
)
from tierwise.functions.literals import name_at
from tierwise.functions.rule_columns import class_label, class_number
from tierwise.operators.latest import get_latest_records
from tierwise.operators.lookup import lookup
from tierwise.operators.scorecard import Scorecard
from tierwise.operators.snapshot import prepare_snapshot, get_distinct_slices
from tierwise.operators.tiers import TierCuts
from tierwise.rules import RuleBook
from tierwise.sources.scratch import stage


def count_tier_transitions(standings: DataFrame) -> DataFrame:
    """Count the accounts making each class-to-class transition since the previous calendar day."""
    origin_keys = [*SLICE_KEY, "from_class"]
    share = col("account_count") / F.sum("account_count").over(
        Window.partitionBy(*origin_keys)
    )
    return (
        standings.withColumn("from_class", _previous_day_value(col("priority_class")))
        .filter("from_class IS NOT NULL")
        .groupBy(*origin_keys, col("priority_class").alias("to_class"))
        .agg(count("*").alias("account_count"))
        .withColumn("from_share", share)
    )


def forecast_tiers(transitions: DataFrame, rules: RuleBook, horizon: int) -> DataFrame:
    """Forecast class probabilities 1 to ``horizon`` days ahead using a Markov chain.

    Each realm's observed transitions form one small transition matrix, in which a class with no
    observations is an absorbing state. The forecast consists of that matrix's powers.
    """
    classes_sql = f"sequence(0, {len(rules.labels) - 1})"
    transition_counts = transitions.groupBy(
        "realm_code",
        class_number(rules, "from_class").alias("origin"),
        class_number(rules, "to_class").alias("goal"),
    ).agg(F.sum("account_count").alias("moved"))
    origin_counts = transition_counts.groupBy("realm_code", "origin").agg(
        expr("map_from_entries(collect_list((goal, moved))) AS moved"),
        expr("sum(moved) AS seen"),
    )
    realm_counts = origin_counts.groupBy("realm_code").agg(
        expr("map_from_entries(collect_list((origin, (moved, seen)))) AS counts")
    )
    transition_matrix_sql = f"""
        transform({classes_sql}, i -> transform({classes_sql}, j ->
            coalesce(coalesce(counts[i].moved[j], 0) / counts[i].seen, double(i = j))))"""
    next_power_sql = f"""
        transform(element_at(powers, -1), chances -> transform({classes_sql}, j ->
            aggregate({classes_sql}, 0D, (chance, k) -> chance + chances[k] * one_day[k][j])))"""
    powers_sql = f"""
        aggregate(array_repeat(1, {int(horizon) - 1}), array(one_day),
            (powers, day) -> array_append(powers, {next_power_sql}))"""
    return (
        realm_counts.selectExpr("realm_code", f"{transition_matrix_sql} AS one_day")
        .selectExpr("realm_code", f"posexplode({powers_sql}) AS (power, matrix)")
        .selectExpr("realm_code", "power", "posexplode(matrix) AS (origin, chances)")
        .selectExpr(
            "realm_code", "power", "origin", "posexplode(chances) AS (goal, chance)"
        )
        .select(
            "realm_code",
            class_label(rules, "origin").alias("from_class"),
            (col("power") + 1).alias("days_ahead"),
            class_label(rules, "goal").alias("to_class"),
            "chance",
        )
    )


def build_realm_calendar(df: DataFrame) -> DataFrame:
    """Return each slice with the ``previous_day`` and ``next_day`` on which its realm has rows."""
    realm_window = Window.partitionBy("realm_code").orderBy("day_id")
    return get_distinct_slices(df).withColumns(
        {
            "previous_day": lag("day_id").over(realm_window),
            "next_day": lead("day_id").over(realm_window),
        }
    )


def detect_tier_changes(
    standings: DataFrame, calendar: DataFrame, rules: RuleBook
) -> DataFrame:
    """Find accounts added, removed, promoted or demoted since their realm's previous slice."""
    account_window = Window.partitionBy(*ACCOUNT_KEY).orderBy("day_id")
    level = class_number(rules, "priority_class")
    in_previous_slice = lag("day_id").over(account_window) == col("previous_day")
    in_next_slice = lead("day_id").over(account_window).eqNullSafe(col("next_day"))
    transitions_sql = """
        inline(array(
            struct(day_id, old, new),
            IF(stays, NULL, struct(next_day AS day_id, new AS old, int(NULL) AS new))))"""
    change_type_sql = """
        CASE WHEN old IS NULL THEN 'new' WHEN new IS NULL THEN 'gone'
             WHEN new > old THEN 'up' ELSE 'down' END AS change_type"""
    return (
        lookup(standings, calendar, SLICE_KEY)
        .withColumn("new", level)
        .withColumns(
            {
                "old": when(in_previous_slice, lag("new").over(account_window)),
                "stays": in_next_slice,
            }
        )
        .selectExpr(*ACCOUNT_KEY, transitions_sql)
        .filter("old IS DISTINCT FROM new")
        .select(
            *ACCOUNT_DAY_KEY,
            expr(change_type_sql),
            name_at(rules.labels, "old").alias("old_class"),
            name_at(rules.labels, "new").alias("new_class"),
        )
    )


def apply_tier_grace_period(
    standings: DataFrame, rules: RuleBook, grace_days: int
) -> DataFrame:
    """Promote immediately, but demote only after ``grace_days`` consecutive days in a lower class."""
    previous_state = "try_element_at(served, -1)"
    in_grace_period = f"day.earned < {previous_state}.level AND {previous_state}.low_streak + 1 < {int(grace_days)}"
    empty_history = "CAST(array() AS ARRAY<STRUCT<day_id DATE, earned INT, level INT, low_streak INT>>)"
    served_history = f"""
        aggregate(days, {empty_history}, (served, day) -> array_append(served, struct(
            day.day_id AS day_id,
            day.earned AS earned,
            IF({in_grace_period}, {previous_state}.level, day.earned) AS level,
            IF({in_grace_period}, {previous_state}.low_streak + 1, 0) AS low_streak)))"""
    daily_class = struct(
        "day_id", class_number(rules, "priority_class").alias("earned")
    )
    return (
        standings.groupBy(*ACCOUNT_KEY)
        .agg(sort_array(collect_list(daily_class)).alias("days"))
        .selectExpr(*ACCOUNT_KEY, f"inline({served_history})")
        .select(
            *ACCOUNT_DAY_KEY,
            class_label(rules, "earned").alias("priority_class"),
            class_label(rules, "level").alias("served_class"),
            "low_streak",
        )
    )


def attribute_tier_changes(profiles: DataFrame, rules: RuleBook) -> DataFrame:
    """Attribute each class change to account behaviour, shifted cuts, or both.

    Every row is scored twice in one pass: with its own day's cuts and with the previous day's.
    """
    snapshot = prepare_snapshot(profiles, rules)
    scorecard = Scorecard.fit(snapshot, rules)
    record_keys = [*ACCOUNT_DAY_KEY, *LOAD_ORDER]
    counterfactual = Scorecard(_shift_to_next_day(scorecard.ladders), rules).score(
        snapshot.rows
    )
    counterfactual = counterfactual.selectExpr(
        *record_keys, *rules.metrics, f"{OVERALL_SCORE} AS held_score"
    )
    scores = stage(
        scorecard.score(counterfactual).select(
            *record_keys, "held_score", OVERALL_SCORE
        )
    )

    tiers = TierCuts.fit(scores, rules)
    changed = (
        tiers.classify(get_latest_records(scores, ACCOUNT_DAY_KEY, LOAD_ORDER))
        .withColumn(
            "old",
            _previous_day_value(struct("cs_class", "priority_class", OVERALL_SCORE)),
        )
        .filter("old.cs_class != cs_class")
    )
    previous_tiers = TierCuts(_shift_to_next_day(tiers.table), rules)
    return previous_tiers.classify(changed, "held_score", "held_class").selectExpr(
        *ACCOUNT_DAY_KEY,
        "old.priority_class AS old_class",
        "held_class",
        "priority_class AS new_class",
        f"old.{OVERALL_SCORE} AS old_score",
        "held_score",
        f"{OVERALL_SCORE} AS new_score",
        """CASE held_class WHEN priority_class THEN 'behaviour'
                           WHEN old.priority_class THEN 'cuts' ELSE 'both' END AS cause""",
    )


def _previous_day_value(value: Column) -> Column:
    """Return the account's value on the previous calendar day, or null if it had no standing."""
    account_window = Window.partitionBy(*ACCOUNT_KEY).orderBy("day_id")
    is_consecutive_day = datediff("day_id", lag("day_id").over(account_window)) == 1
    return when(is_consecutive_day, lag(value).over(account_window))


def _shift_to_next_day(df: DataFrame) -> DataFrame:
    return df.withColumn("day_id", date_add("day_id", 1))
