"""Select the profile rows to rank and cast them to the types the ranking expects."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, spark_partition_id

from tierwise.columns import ACCOUNT_DAY_KEY, MEASURES, SLICE_KEY
from tierwise.errors import TableError
from tierwise.functions.formulas import as_double, cast_metric
from tierwise.functions.rule_columns import any_enabled_metric
from tierwise.operators.lookup import Lookup
from tierwise.operators.percentiles import estimate_sort_size
from tierwise.rules import RuleBook
from tierwise.sources.scratch import checkpoint_with_metrics

REQUIRED_COLUMNS = (*ACCOUNT_DAY_KEY, *MEASURES)
MIN_ROWS_PER_FILE = 50_000
MAX_REALMS_IN_FILTER = 1000


@dataclass(frozen=True)
class Snapshot:
    """Profile ``rows`` with metrics cast to double, and their checkpointed ``slices``.

    ``size`` is the total row count and ``largest_slice`` is the maximum row count of any slice.
    ``is_scattered`` is true if slices are fragmented into small pieces across input partitions.
    """

    rows: DataFrame
    slices: DataFrame
    size: int
    largest_slice: int
    is_scattered: bool

    @property
    def score_bound(self) -> int:
        """The size bound used to plan per-slice percentiles over one value per row."""
        return estimate_sort_size(self.largest_slice, self.size)


def check_columns(profiles: DataFrame) -> DataFrame:
    """Return the profiles, or raise ``TableError`` listing any missing required columns."""
    missing = [name for name in REQUIRED_COLUMNS if name not in profiles.columns]
    if missing:
        raise TableError(f"the profile table lacks the columns {', '.join(missing)}")
    return profiles


def select_slices(
    profiles: DataFrame,
    realms: Sequence[str] | None = None,
    days: Sequence[date] | None = None,
) -> DataFrame:
    """Filter by realms and days, if given. The filters are pushed down and prune partitions."""
    if realms is not None:
        profiles = profiles.filter(col("realm_code").isin(list(realms)))
    if days is not None:
        profiles = profiles.filter(col("day_id").isin(list(days)))
        if "dt" in profiles.columns:
            profiles = profiles.filter(col("dt").isin([str(day) for day in days]))
    return profiles


def semi_join_slices(profiles: DataFrame, slices: DataFrame) -> DataFrame:
    """Filter profiles to the given slices with a semi join, which scales to any number of slices.

    Other days are pruned at the scan, as are other realms unless more than
    ``MAX_REALMS_IN_FILTER`` are listed.
    """
    slice_lookup = Lookup(get_distinct_slices(slices), SLICE_KEY)
    capped_realms = F.slice(collect_set("realm_code"), 1, MAX_REALMS_IN_FILTER + 1)
    realms, days = slice_lookup.table.agg(capped_realms, collect_set("day_id")).first()
    realms = sorted(realms) if len(realms) <= MAX_REALMS_IN_FILTER else None
    return slice_lookup.join(select_slices(profiles, realms, sorted(days)), "semi")


def get_distinct_slices(df: DataFrame) -> DataFrame:
    """Return the distinct (realm, day) pairs, excluding rows with a null realm."""
    return df.filter("realm_code IS NOT NULL").select(*SLICE_KEY).distinct()


def newest_day(profiles: DataFrame) -> date | None:
    """Return the latest snapshot day, or None for an empty table."""
    return profiles.agg(F.max("day_id")).first()[0]


def filter_latest_day(profiles: DataFrame) -> DataFrame:
    """Return the rows for the latest snapshot day."""
    day = newest_day(profiles)
    return select_slices(profiles, days=[day] if day else [])


def cast_metrics(profiles: DataFrame, rules: RuleBook) -> DataFrame:
    """Cast only the metric columns to double, mapping NaN and unparseable strings to null."""
    return profiles.selectExpr(
        *(
            f"{cast_metric(c)} AS {c}" if c in rules.metrics else f"`{c}`"
            for c in profiles.columns
        )
    )


def prepare_snapshot(profiles: DataFrame, rules: RuleBook) -> Snapshot:
    """Build a snapshot of the rows with a non-null realm, in one scan of only realm and day."""
    valid_df = profiles.filter("realm_code IS NOT NULL")
    slice_counts = (
        valid_df.select(*SLICE_KEY, spark_partition_id().alias("task"))
        .groupBy(*SLICE_KEY)
        .agg(
            expr("count(*) AS size"),
            expr("approx_count_distinct(task, 0.2D) AS pieces"),
        )
    )
    slice_counts, stats = checkpoint_with_metrics(
        slice_counts,
        size=F.sum("size"),
        largest=F.max("size"),
        splits=expr("sum(pieces - 1)"),
    )
    return Snapshot(
        rows=cast_metrics(valid_df, rules),
        slices=slice_counts.select(*SLICE_KEY),
        size=stats["size"],
        largest_slice=stats["largest"],
        is_scattered=stats["splits"] * MIN_ROWS_PER_FILE > stats["size"],
    )


def has_nan_metric(rules: RuleBook) -> Column:
    """Return a predicate for input rows with NaN in any metric enabled for their realm."""
    return any_enabled_metric(rules, lambda metric: f"isnan({as_double(metric)})")


def with_dt(df: DataFrame) -> DataFrame:
    """Add the ``dt`` partition column, which is ``day_id`` cast to string."""
    return df.withColumn("dt", col("day_id").cast("string"))
