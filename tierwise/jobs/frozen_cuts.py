"""Fit cuts on one day and use them to score and publish later days."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit, when

from tierwise.columns import ACCOUNT_DAY_KEY, SCORES
from tierwise.jobs.publish import read_profiles
from tierwise.operators.snapshot import select_slices, with_dt
from tierwise.plans.frozen import CutStore, FrozenCuts
from tierwise.plans.ranking import EXACT, Accuracy, rank_profiles
from tierwise.rules import RuleBook
from tierwise.sources.tables import Table, overwrite_partitions_and_read


def fit_and_store_cuts(
    source: Table,
    store: CutStore,
    rules: RuleBook,
    day: date,
    accuracy: Accuracy = EXACT,
) -> None:
    """Fit each realm's bin edges and tier cuts on one day's profiles, and store them."""
    profiles = select_slices(read_profiles(source, store.table), days=[day])
    store.save(rank_profiles(profiles, rules, accuracy))


def publish_with_stored_cuts(
    source: Table,
    target: Table,
    cuts: FrozenCuts,
    fitted_on: date,
    days: Sequence[date] | None = None,
) -> DataFrame:
    """Score days after ``fitted_on`` with its stored cuts in one pass, optionally only ``days``.

    Rows with a null realm are published unscored to the blank realm partition, with ``has_realm``
    set to false. Returns the rows read back from the target, with null realms restored.
    """

    def filter_scoring_days(df: DataFrame) -> DataFrame:
        if "dt" in df.columns:
            df = df.filter(col("dt") > str(fitted_on))
        return select_slices(df.filter(col("day_id") > lit(fitted_on)), days=days)

    scored = cuts.apply(filter_scoring_days(read_profiles(source, target)))
    columns = [
        name for name in ("record_id", *ACCOUNT_DAY_KEY) if name in scored.columns
    ]
    columns += [
        "fitted",
        *(s for s in SCORES if s in scored.columns),
        "cs_class",
        "priority_class",
    ]
    output = scored.select(*columns, isnotnull("realm_code").alias("has_realm"))
    published = filter_scoring_days(
        overwrite_partitions_and_read(target, with_dt(output))
    )
    nullable_realm = when(col("has_realm"), col("realm_code"))
    return published.withColumn("realm_code", nullable_realm).select(*columns)
