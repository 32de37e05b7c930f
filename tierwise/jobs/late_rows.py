"""Incrementally update a published ranking as late-arriving and restated profiles are loaded."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from tierwise.columns import SLICE_KEY
from tierwise.functions.clock import timestamp_literal
from tierwise.jobs.publish import read_profiles
from tierwise.operators.latest import get_latest_records
from tierwise.operators.lookup import Lookup, lookup
from tierwise.operators.snapshot import get_distinct_slices, semi_join_slices
from tierwise.plans.ranking import rank_profiles
from tierwise.rules import RuleBook
from tierwise.sources.scratch import checkpoint
from tierwise.sources.tables import FolderTable, Table

_PROGRESS_SCHEMA = """
    realm_code string, day_id date, row_count bigint, loaded_through timestamp_ntz, run_no int
"""


def publish_new_loads(
    source: Table,
    target: Table,
    progress: FolderTable,
    rules: RuleBook,
    loaded_before: datetime | None = None,
) -> DataFrame:
    """Re-rank every slice that received new rows since the last run, and return those slices.

    ``progress`` tracks each slice's ranked row count and latest load time, so new rows are detected
    regardless of their ``loaded_at``. It is updated only after the slices are written, so an
    interrupted run can be retried. Rows loaded at or after ``loaded_before`` are deferred to a
    later run, unless the high watermark already covers them.
    """
    profiles = read_profiles(source, target, progress).filter("realm_code IS NOT NULL")
    progress_log = progress.read(_PROGRESS_SCHEMA)
    high_watermark, last_run = progress_log.agg(
        F.max("loaded_through"), F.max("run_no")
    ).first()
    if loaded_before:
        is_eligible = col("loaded_at") < timestamp_literal(loaded_before)
        if high_watermark:
            is_eligible |= col("loaded_at") <= timestamp_literal(high_watermark)
        profiles = profiles.filter(is_eligible)

    slice_stats = profiles.groupBy("realm_code", col("day_id").cast("date")).agg(
        count("*").alias("row_count"),
        F.max("loaded_at").cast("timestamp_ntz").alias("loaded_through"),
    )
    changed_slices = checkpoint(
        slice_stats.subtract(
            get_latest_records(progress_log, SLICE_KEY, ["run_no"]).select(
                slice_stats.columns
            )
        )
    )
    if not changed_slices.isEmpty():
        rank_profiles(semi_join_slices(profiles, changed_slices), rules).publish(target)
        progress.append(changed_slices.withColumn("run_no", lit((last_run or 0) + 1)))
    return changed_slices.select(*SLICE_KEY)


def with_first_classes(
    final: DataFrame, initial: DataFrame, changed_slices: DataFrame
) -> DataFrame:
    """Add each row's ``first_class`` and a flag for whether its slice was ``republished``.

    ``initial`` is the ranking before ``changed_slices`` were published. Only overwritten slices
    need a record-level join: unchanged slices still have their initial classes, and new slices
    had none. Rows that share a ``record_id`` must be exact duplicates.
    """
    previous_rows = semi_join_slices(initial, changed_slices)
    overwritten_slices = checkpoint(get_distinct_slices(previous_rows))
    first_classes = previous_rows.selectExpr(
        "record_id", "priority_class AS first_class"
    ).distinct()
    joined = Lookup.staged(first_classes, ["record_id"]).join(
        semi_join_slices(final, overwritten_slices), "left"
    )

    remaining_rows = lookup(final, overwritten_slices, SLICE_KEY, "anti")
    flagged = lookup(
        remaining_rows,
        changed_slices.withColumn("republished", lit(True)),
        SLICE_KEY,
        "left",
    )
    return (
        flagged.fillna({"republished": False})
        .withColumn("first_class", expr("IF(republished, NULL, priority_class)"))
        .unionByName(joined.withColumn("republished", lit(True)))
        .select(*final.columns, "first_class", "republished")
    )


def get_high_watermark(progress: FolderTable) -> datetime | None:
    """Return the latest load time in the published ranking, or None before the first run."""
    return progress.read(_PROGRESS_SCHEMA).agg(F.max("loaded_through")).first()[0]
