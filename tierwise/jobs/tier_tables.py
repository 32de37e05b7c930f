"""Maintain the tables for downstream systems: current tiers, tier history and daily changes."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    date_add,
    datediff,
    expr,
    flatten,
    lag,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from tierwise.columns import ACCOUNT_KEY, OVERALL_SCORE, SLICE_KEY
from tierwise.functions.rule_columns import class_label, class_number
from tierwise.operators.lookup import lookup
from tierwise.operators.snapshot import select_slices, get_distinct_slices, with_dt
from tierwise.plans.ranking import standings
from tierwise.reports.movement import build_realm_calendar, detect_tier_changes
from tierwise.rules import RuleBook
from tierwise.sources.scratch import checkpoint, stage
from tierwise.sources.tables import FolderTable, overwrite_partitions_and_read
from tierwise.sources.versioned import VersionedTable

CURRENT_PARTITION_COLUMNS = ("realm_code",)
HISTORY_PARTITION_COLUMNS = ("dt",)
NO_CHANGES = "none"


def merge_current_tiers(
    new_standings: DataFrame, table: VersionedTable, rules: RuleBook
) -> None:
    """Upsert standings into the current tier table, which is partitioned by realm.

    The table holds each account's first and last day, latest score and class, and all-time best
    class. All are min or max aggregates, so merges are idempotent and days can arrive in any order.
    If an account's last day was re-ranked, the new score and class replace the stored ones.
    """

    def aggregate_by_account(df: DataFrame) -> DataFrame:
        latest_sql = (
            f"max_by(struct({OVERALL_SCORE}, priority_class), struct(last_day, is_new))"
        )
        summary = df.groupBy(*ACCOUNT_KEY).agg(
            F.min("first_day").alias("first_day"),
            F.max("last_day").alias("last_day"),
            expr(latest_sql).alias("newest"),
            class_label(rules, F.max(class_number(rules, "best_class"))).alias(
                "best_class"
            ),
        )
        return summary.select(
            *ACCOUNT_KEY, "first_day", "last_day", "newest.*", "best_class"
        )

    def with_is_new(df: DataFrame, is_new: bool) -> DataFrame:
        return df.withColumn("is_new", lit(is_new))

    daily_tiers = new_standings.selectExpr(
        "*", "day_id AS first_day", "day_id AS last_day", "priority_class AS best_class"
    )

    def merge_summaries(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        return aggregate_by_account(
            with_is_new(existing, False).unionByName(with_is_new(incoming, True))
        )

    table.merge(
        stage(aggregate_by_account(with_is_new(daily_tiers, True))), merge_summaries
    )


def upsert_tier_history(new_standings: DataFrame, table: VersionedTable) -> None:
    """Upsert complete slices of standings into the tier history. Days can arrive in any order.

    Slices already in the history are replaced. To support this, each period stores its daily scores
    so that it can be split. The table is partitioned by ``dt``, the period's end date, and periods
    that end too early to overlap or adjoin the given days are neither read nor written.
    """
    new_periods = stage(_to_single_day_periods(new_standings))
    start_date, end_date = new_periods.agg(
        F.min("valid_from"), F.max("valid_to")
    ).first()
    affected_partitions = {
        partition
        for partition in table.version().commits
        if start_date and partition[0] >= str(start_date - timedelta(days=1))
    }
    stored = table.read(affected_partitions, new_periods.schema)

    overlaps = (col("valid_from") <= lit(end_date)) & (
        col("valid_to") >= lit(start_date)
    )
    daily_rows = stored.filter(overlaps).select(
        "*", posexplode("scores").alias("nth", OVERALL_SCORE)
    )
    daily_rows = daily_rows.withColumn("day_id", date_add("valid_from", "nth"))
    incoming_slices = get_distinct_slices(
        new_periods.withColumnRenamed("valid_from", "day_id")
    )
    retained_periods = _to_single_day_periods(
        lookup(daily_rows, incoming_slices, SLICE_KEY, "anti")
    )
    periods = (
        stored.filter(~overlaps).unionByName(retained_periods).unionByName(new_periods)
    )
    table.commit(_merge_adjacent_periods(periods), affected_partitions)


def read_tier_history(table: VersionedTable) -> DataFrame:
    """Return the stored tier periods with their ``day_count``.

    ``is_current`` is true for periods that end on their realm's latest day.
    """
    periods = table.read()
    return lookup(periods, _latest_day_by_realm(periods), ["realm_code"]).selectExpr(
        *ACCOUNT_KEY,
        "valid_from",
        "valid_to",
        "priority_class",
        "datediff(valid_to, valid_from) + 1 AS day_count",
        "array_max(scores) AS max_score",
        "valid_to = reach AS is_current",
    )


def export_tier_changes(
    profiles: DataFrame,
    target: FolderTable,
    rules: RuleBook,
    days: Sequence[date] | None = None,
) -> DataFrame:
    """Write and return the tier changes for the given days (all by default), partitioned by day.

    Only those days and the immediately preceding slices are ranked. A day with no changes gets one
    marker row of type ``none``, which distinguishes it from a day not yet exported and overwrites
    any earlier export.
    """
    calendar = checkpoint(select_slices(build_realm_calendar(profiles), days=days))
    if days is not None:
        previous_days = calendar.agg(collect_set("previous_day")).first()[0]
        profiles = select_slices(profiles, days=[*days, *previous_days])
    changes = stage(
        select_slices(
            detect_tier_changes(
                standings(profiles, rules), build_realm_calendar(profiles), rules
            ),
            days=days,
        )
    )
    unchanged_days = calendar.select("day_id").subtract(
        changes.select("day_id").distinct()
    )
    markers = unchanged_days.withColumn("change_type", lit(NO_CHANGES))
    written = overwrite_partitions_and_read(
        target, with_dt(changes.unionByName(markers, allowMissingColumns=True))
    )
    return (
        select_slices(written, days=days)
        .filter(col("change_type") != NO_CHANGES)
        .drop("dt")
    )


def _to_single_day_periods(daily_rows: DataFrame) -> DataFrame:
    return daily_rows.selectExpr(
        *ACCOUNT_KEY,
        "day_id AS valid_from",
        "day_id AS valid_to",
        "priority_class",
        f"array({OVERALL_SCORE}) AS scores",
        "string(day_id) AS dt",
    )


def _latest_day_by_realm(periods: DataFrame) -> DataFrame:
    return periods.groupBy("realm_code").agg(F.max("valid_to").alias("reach"))


def _merge_adjacent_periods(periods: DataFrame) -> DataFrame:
    """Merge each account's contiguous periods of the same class (gaps and islands)."""
    account_window = Window.partitionBy(*ACCOUNT_KEY).orderBy("valid_from")
    is_contiguous = datediff("valid_from", lag("valid_to").over(account_window)) == 1
    is_same_class = lag("priority_class").over(account_window) == col("priority_class")
    sorted_periods = sort_array(collect_list(struct("valid_from", "scores")))
    return (
        periods.withColumn("opens", when(is_contiguous & is_same_class, 0).otherwise(1))
        .withColumn("period_no", F.sum("opens").over(account_window))
        .groupBy(*ACCOUNT_KEY, "priority_class", "period_no")
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.max("valid_to").alias("valid_to"),
            flatten(sorted_periods["scores"]).alias("scores"),
            F.max("valid_to").cast("string").alias("dt"),
        )
        .drop("period_no")
    )
