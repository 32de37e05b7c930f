"""Backfill a date range in batches, so that an interrupted run resumes where it left off."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tierwise.columns import SLICE_KEY
from tierwise.functions.clock import inclusive_date_range
from tierwise.jobs.publish import read_profiles
from tierwise.operators.bounded import collect_bounded
from tierwise.operators.snapshot import (
    select_slices,
    get_distinct_slices,
    semi_join_slices,
)
from tierwise.plans.ranking import EXACT, Accuracy, rank_profiles
from tierwise.rules import RuleBook
from tierwise.sources.scratch import checkpoint
from tierwise.sources.tables import FolderTable, Table

_LEDGER_SCHEMA = "realm_code string, day_id date, finished_in_run int"


def backfill(
    source: Table,
    target: Table,
    ledger: FolderTable,
    rules: RuleBook,
    start_date: date,
    end_date: date,
    *,
    days_per_step: int = 7,
    accuracy: Accuracy = EXACT,
    run: int | None = None,
) -> list[date]:
    """Publish the slices from ``start_date`` through ``end_date`` that are not yet in the ledger.

    A slice is recorded in the ledger only after its rows are written, so an interrupted write is
    retried. Returns the days that had pending slices; if there are none, nothing is written.
    ``run`` is the run number to record in the ledger and defaults to the highest one plus one.
    """
    profiles = select_slices(
        read_profiles(source, target, ledger),
        days=inclusive_date_range(start_date, end_date),
    )
    completed = read_completed_slices(ledger)
    run = run or (completed.agg(F.max("finished_in_run")).first()[0] or 0) + 1
    pending = checkpoint(
        get_distinct_slices(profiles).join(completed, list(SLICE_KEY), "anti")
    )
    days = sorted(
        day for (day,) in collect_bounded(pending.select("day_id").distinct(), "days")
    )

    for offset in range(0, len(days), days_per_step):
        batch = select_slices(pending, days=days[offset : offset + days_per_step])
        rank_profiles(semi_join_slices(profiles, batch), rules, accuracy).publish(
            target
        )
        ledger.append(batch.withColumn("finished_in_run", lit(run)))
    return days


def read_completed_slices(ledger: FolderTable) -> DataFrame:
    """Return the completed slices, each with the number of the run that completed it."""
    return ledger.read(_LEDGER_SCHEMA)
