"""Streaming jobs on profile snapshot files: a live ranking, tier alerts and a load monitor."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    isnotnull,
    lit,
    struct,
    to_date,
)
from pyspark.sql.streaming import StreamingQuery

from tierwise.columns import (
    ACCOUNT_KEY,
    ACCOUNT_DAY_KEY,
    LOAD_ORDER,
    MEASURES,
    OVERALL_SCORE,
    SLICE_KEY,
)
from tierwise.functions.clock import truncate_to_hour, is_late_load
from tierwise.functions.formulas import cast_metric
from tierwise.functions.literals import create_literal_df
from tierwise.functions.rule_columns import any_enabled_metric
from tierwise.operators.lookup import lookup
from tierwise.operators.running import with_preceding_max
from tierwise.operators.snapshot import with_dt, semi_join_slices
from tierwise.plans.frozen import FrozenCuts
from tierwise.plans.ranking import rank_profiles
from tierwise.rules import RuleBook
from tierwise.sources import schemas
from tierwise.sources.scratch import stage
from tierwise.sources.tables import (
    FolderTable,
    ObservedTable,
    rebalance_by_partition,
    overwrite_partitions_and_read,
)
from tierwise.sources.versioned import VersionedTable
from tierwise.streaming.runs import (
    BATCH_COLUMN,
    StreamRun,
    deduplicate_by_key,
    write_batch,
)

MOST_SLICES_NOTED = 10_000

_LOAD_HOUR_KEY = ("realm_code", "load_hour")
_ALERTS_SCHEMA = """
    record_id bigint, spa_key bigint, realm_code string, day_id date, loaded_at timestamp_ntz,
    old_class string, new_class string, score_overall double
"""


def rank_arriving_slices(
    profiles: DataFrame, run: StreamRun, rules: RuleBook
) -> list[StreamingQuery]:
    """Re-rank every slice that receives a row, however late, and publish it to ``ranking``.

    The ``arrived`` table accumulates all rows, partitioned by day so that a batch reads only the
    days it affects. It holds the only copy of each batch and co-locates a slice's rows for
    publishing.
    """
    arrived_table = FolderTable(run.spark, run.path("arrived"), ("dt", BATCH_COLUMN))
    ranking_table = FolderTable(run.spark, run.path("ranking"))

    def process_batch(batch: DataFrame, batch_name: str) -> None:
        history_df, affected_slices_df = _write_batch_and_get_slices(
            arrived_table, batch, batch_name
        )
        rank_profiles(semi_join_slices(history_df, affected_slices_df), rules).publish(
            ranking_table
        )

    valid_df = profiles.filter("realm_code IS NOT NULL").select(
        "record_id", *ACCOUNT_DAY_KEY, *MEASURES
    )
    return [
        run.each_batch("ranking", with_dt(valid_df), process_batch, reads_once=True)
    ]


def read_live_classes(run: StreamRun) -> DataFrame:
    """Read each row's score and class from the ranking published by ``rank_arriving_slices``."""
    return FolderTable(run.spark, run.path("ranking")).read(schemas.CLASSES)


def alert_on_tier_changes(
    profiles: DataFrame, run: StreamRun, cuts: FrozenCuts, fitted_on: date
) -> list[StreamingQuery]:
    """Append to ``alerts`` whenever a record, processed in load order, changes its account's class.

    Records with no score or dated before the account's latest day are ignored. Each account's
    latest class is stored in the ``last_tiers`` table because keyed streaming state would send all
    records with the shared guest key to one task. A batch sorts and writes only that table's rows
    for its own accounts.
    """
    last_tiers_table = VersionedTable(
        run.spark, run.path("last_tiers"), ("realm_code",)
    )

    def process_batch(batch: DataFrame, batch_name: str) -> None:
        if last_tiers_table.version().tag == batch_name:
            return
        scored_df = batch.filter(isnotnull(OVERALL_SCORE))
        records_df = scored_df.withColumn(
            "mark", struct("day_id", *LOAD_ORDER, "priority_class")
        )
        batch_marks_df = _get_high_water_marks(records_df)
        stored_marks_df = last_tiers_table.read(
            last_tiers_table.partitions_of(scored_df), batch_marks_df.schema
        )
        previous_marks_df = stage(
            _get_high_water_marks(
                lookup(
                    stored_marks_df,
                    batch_marks_df.select(*ACCOUNT_KEY),
                    ACCOUNT_KEY,
                    "semi",
                )
            )
        )
        write_batch(
            _alerts_table(run),
            _detect_tier_changes(records_df.distinct(), previous_marks_df),
            batch_name,
        )
        last_tiers_table.add(batch_marks_df, _get_high_water_marks, batch_name)

    classified_df = cuts.apply(profiles.filter(col("day_id") > lit(fitted_on)))
    columns = [
        "record_id",
        *ACCOUNT_DAY_KEY,
        "loaded_at",
        OVERALL_SCORE,
        "priority_class",
    ]
    return [run.each_batch("alerts", classified_df.select(*columns), process_batch)]


def read_tier_alerts(run: StreamRun) -> DataFrame:
    """Read the alerts written by ``alert_on_tier_changes``."""
    return _alerts_table(run).read(_ALERTS_SCHEMA)


def monitor_loads(
    profiles: DataFrame, run: StreamRun, rules: RuleBook
) -> list[StreamingQuery]:
    """Track total, distinct, late and incomplete row counts per realm and load hour in ``loads``."""
    has_missing_metric = any_enabled_metric(
        rules, lambda metric: f"{cast_metric(metric)} IS NULL", rules.weighted_metrics
    )
    valid_df = profiles.filter("realm_code IS NOT NULL").withColumn(
        "load_hour", truncate_to_hour("loaded_at")
    )
    flags = is_late_load().alias("late"), has_missing_metric.alias("gap")
    # Streaming has no exact distinct count, so add each record's first occurrence as a separate row.
    distinct_records_df = deduplicate_by_key(
        valid_df.select(*_LOAD_HOUR_KEY, "record_id"), "record_id"
    )
    hourly_stats_df = (
        valid_df.select(*_LOAD_HOUR_KEY, "day_id", *flags)
        .unionByName(distinct_records_df, allowMissingColumns=True)
        .groupBy(*_LOAD_HOUR_KEY)
        .agg(
            count("day_id").alias("row_count"),
            count("record_id").alias("record_count"),
            count_if("late").alias("late_rows"),
            count_if("gap").alias("gap_rows"),
            F.max("day_id").alias("newest_day"),
        )
        .withColumn("dt", to_date("load_hour").cast("string"))
    )

    def upsert_batch(batch: DataFrame, batch_name: str) -> None:
        _loads_table(run).upsert(batch, _LOAD_HOUR_KEY, batch_name)

    return [
        run.each_batch("loads", hourly_stats_df, upsert_batch, output_mode="update")
    ]


def read_load_report(run: StreamRun) -> DataFrame:
    """Read the hourly load report maintained by ``monitor_loads``."""
    return _loads_table(run).read().drop("dt")


def _write_batch_and_get_slices(
    arrived_table: FolderTable, batch: DataFrame, batch_name: str
) -> tuple[DataFrame, DataFrame]:
    """Write the batch, then return all rows in the table and the slices the batch affects.

    The slices are collected as an observed metric during the write. The batch is read back to find
    them only if there are more than ``MOST_SLICES_NOTED``.
    """
    tagged_df = rebalance_by_partition(batch, SLICE_KEY).withColumn(
        BATCH_COLUMN, lit(batch_name)
    )
    capped_slices = F.slice(
        collect_set(struct("realm_code", "dt")), 1, MOST_SLICES_NOTED + 1
    )
    observation = Observation()
    observed_table = ObservedTable(
        arrived_table.spark,
        arrived_table.path,
        arrived_table.partition_by,
        observation=observation,
        figure=capped_slices.alias("slices"),
    )
    history_df = overwrite_partitions_and_read(observed_table, tagged_df, gather=False)
    slices = observation.get["slices"]
    if len(slices) > MOST_SLICES_NOTED:
        return history_df, history_df.filter(col(BATCH_COLUMN) == batch_name)
    return history_df, create_literal_df(
        arrived_table.spark, slices, "realm_code string, day_id date"
    )


def _alerts_table(run: StreamRun) -> FolderTable:
    return FolderTable(run.spark, run.path("alerts"), (BATCH_COLUMN,))


def _loads_table(run: StreamRun) -> VersionedTable:
    return VersionedTable(run.spark, run.path("loads"), ("dt",))


def _get_high_water_marks(records: DataFrame) -> DataFrame:
    """Return each account's maximum ``mark``: the last scored record of its latest day."""
    return records.groupBy(*ACCOUNT_KEY).agg(F.max("mark").alias("mark"))


def _detect_tier_changes(records: DataFrame, previous_marks_df: DataFrame) -> DataFrame:
    """Return the records that advance their account's high-water mark and change its class.

    Rows in ``previous_marks_df`` come from earlier batches and have a null load time, so they sort
    first.
    """
    timeline_df = records.unionByName(previous_marks_df, allowMissingColumns=True)
    return (
        with_preceding_max(timeline_df, ACCOUNT_KEY, LOAD_ORDER, before=col("mark"))
        .filter("mark > before AND priority_class != before.priority_class")
        .selectExpr(
            "record_id",
            *ACCOUNT_DAY_KEY,
            "loaded_at",
            "before.priority_class AS old_class",
            "priority_class AS new_class",
            OVERALL_SCORE,
        )
    )
