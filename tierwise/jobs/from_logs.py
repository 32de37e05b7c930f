"""Build one day's profiles from the raw activity logs and publish their tiers."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from tierwise.measures.logs import build_profiles_from_logs
from tierwise.measures.windows import Period
from tierwise.operators.snapshot import select_slices, with_dt
from tierwise.plans.ranking import rank_profiles
from tierwise.rules import RuleBook
from tierwise.sources.tables import (
    Table,
    validate_no_overlap,
    overwrite_partitions_and_read,
)
from tierwise.sources.warehouse import Warehouse


def publish_from_logs(
    warehouse: Warehouse, profiles: Table, ranking: Table, rules: RuleBook, day: date
) -> DataFrame:
    """Build, write and rank the day's profiles, leaving other days unchanged in both tables."""
    validate_no_overlap(profiles, ranking)
    daily_profiles = build_profiles_from_logs(warehouse, Period(day, day))
    stored = select_slices(
        overwrite_partitions_and_read(profiles, with_dt(daily_profiles)), days=[day]
    )
    ranked = rank_profiles(stored, rules)
    ranked.publish(ranking)
    return select_slices(ranking.read(ranked.rows.schema), days=[day])
