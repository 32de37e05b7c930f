"""Ingest a text feed delivery, merge it into the profiles and republish the affected tiers."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tierwise.columns import (
    ACCOUNT_DAY_KEY,
    LOAD_ORDER,
    MEASURES,
    SLICE_KEY,
    SLICE_PARTITION_COLUMNS,
)
from tierwise.functions.formulas import as_double
from tierwise.jobs.validation import reconcile_row_counts
from tierwise.operators.latest import get_latest_records
from tierwise.operators.lookup import lookup
from tierwise.operators.snapshot import get_distinct_slices, with_dt
from tierwise.plans.ranking import rank_profiles
from tierwise.rules import RuleBook
from tierwise.sources.feed import (
    LINE_ORDER,
    UPSERT,
    parse_valid_lines,
    get_rejected_lines,
    with_rejection_reason,
)
from tierwise.sources.scratch import checkpoint, stage
from tierwise.sources.tables import FolderTable, Table, overwrite_partitions_and_read
from tierwise.sources.versioned import VersionedTable

_MERGED_SCHEMA = f"""
    spa_key bigint, realm_code string, day_id date, {", ".join(f"{m} double" for m in MEASURES)},
    op string, received_at timestamp_ntz, line_id bigint, origin string, dt string, revision int
"""


@dataclass(frozen=True)
class FeedArchive:
    """Archive of ingested deliveries: the ``accepted`` and ``rejected`` tables under one folder."""

    spark: SparkSession
    folder: str

    @property
    def accepted(self) -> FolderTable:
        """Parsed, typed rows, partitioned by day, realm and delivery."""
        return FolderTable(
            self.spark,
            f"{self.folder}/accepted",
            (*SLICE_PARTITION_COLUMNS, "delivery"),
        )

    @property
    def rejected(self) -> FolderTable:
        """Quarantined raw lines with their rejection reason, partitioned by delivery."""
        return FolderTable(self.spark, f"{self.folder}/rejected", ("delivery",))


def load_feed(lines: DataFrame, archive: FeedArchive, delivery: str) -> DataFrame:
    """Deduplicate and archive a delivery's lines, then read back the accepted rows.

    Reloading a delivery under the same name is idempotent. Raises ``DataError`` if the accepted
    and rejected counts do not add up to the number of distinct input lines.
    """

    def write_delivery(table: FolderTable, rows: DataFrame) -> DataFrame:
        stored = overwrite_partitions_and_read(
            table, rows.withColumn("delivery", lit(delivery))
        )
        return stored.filter(col("delivery") == delivery).drop("delivery")

    staged_lines = stage(with_rejection_reason(lines.distinct()))
    accepted = write_delivery(
        archive.accepted, with_dt(parse_valid_lines(staged_lines))
    )
    rejected = write_delivery(archive.rejected, get_rejected_lines(staged_lines))
    reconcile_row_counts(
        staged_lines.select("line_id").distinct(), accepted=accepted, rejected=rejected
    )
    return accepted


def open_profile_store(spark: SparkSession, path: str) -> VersionedTable:
    """Open the merged profile table, versioned by day because realm cardinality is unbounded."""
    return VersionedTable(spark, path, ("dt",), split_by=("realm_code",))


def seed_profiles(snapshots: DataFrame, profiles: VersionedTable) -> None:
    """Seed the merged profile table with the most recently loaded snapshot row for each key."""
    typed = snapshots.filter("realm_code IS NOT NULL").selectExpr(
        *ACCOUNT_DAY_KEY,
        *LOAD_ORDER,
        *(f"{as_double(name)} AS {name}" for name in MEASURES),
    )
    latest_records = get_latest_records(typed, ACCOUNT_DAY_KEY, LOAD_ORDER).selectExpr(
        *ACCOUNT_DAY_KEY,
        *MEASURES,
        f"'{UPSERT}' AS op",
        "CAST(NULL AS TIMESTAMP_NTZ) AS received_at",
        "CAST(NULL AS BIGINT) AS line_id",
        "'kept' AS origin",
    )
    profiles.commit(_with_next_revision(latest_records, profiles))


def read_merged_profiles(
    profiles: VersionedTable, slices: DataFrame | None = None
) -> DataFrame:
    """Return the non-deleted profiles with their ``origin``, optionally limited to ``slices``."""
    active = _read_current_rows(profiles, slices).filter(col("op") == UPSERT)
    return active.select(*ACCOUNT_DAY_KEY, *MEASURES, "origin")


def merge_feed(accepted: DataFrame, profiles: VersionedTable, delivery: str) -> None:
    """Apply each key's latest change to the stored profiles, rewriting only the affected slices.

    Each key retains its latest change, including deletes as tombstones, so deliveries can arrive
    out of order or be replayed.
    """
    merged = apply_changes(
        _read_current_rows(profiles, accepted),
        get_latest_records(accepted, ACCOUNT_DAY_KEY, LINE_ORDER),
    )
    profiles.add(
        _with_next_revision(merged, profiles), _filter_latest_revisions, tag=delivery
    )


def apply_changes(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply changes that are newer than the stored rows, marking each as updated or inserted."""
    payload_sql = ", ".join([*MEASURES, "op", *LINE_ORDER])
    order_sql = f"struct({', '.join(LINE_ORDER)})"
    existing = stored.selectExpr(
        *ACCOUNT_DAY_KEY,
        f"struct({payload_sql}) AS old",
        f"{order_sql} AS held",
        "origin",
    )
    incoming = changes.selectExpr(
        *ACCOUNT_DAY_KEY, f"struct({payload_sql}) AS new", f"{order_sql} AS offered"
    )
    is_newer = "held IS NULL OR offered > held"
    origin_sql = (
        f"IF({is_newer}, IF(old.op = '{UPSERT}', 'updated', 'inserted'), origin)"
    )
    return (
        existing.join(incoming, list(ACCOUNT_DAY_KEY), "full")
        .selectExpr(
            *ACCOUNT_DAY_KEY,
            f"IF({is_newer}, new, old) AS winner",
            f"{origin_sql} AS origin",
        )
        .select(*ACCOUNT_DAY_KEY, "winner.*", "origin")
    )


def update_from_feed(
    lines: DataFrame,
    archive: FeedArchive,
    profiles: VersionedTable,
    ranking: Table,
    rules: RuleBook,
    delivery: str,
) -> DataFrame:
    """Load and merge a delivery, republish the affected slices and return the full ranking.

    Slices left empty by deletes are removed. The slices to publish are derived from the delivery
    rather than the merge result, so retrying a run that failed after merging gives the same output.
    """
    accepted = load_feed(lines, archive, delivery)
    merge_feed(accepted, profiles, delivery)
    ranked = rank_profiles(read_merged_profiles(profiles, accepted), rules)
    ranked.publish(ranking)
    ranking.withdraw(
        with_dt(
            get_distinct_slices(accepted).subtract(get_distinct_slices(ranked.ladders))
        )
    )
    return ranking.read(ranked.rows.schema)


def _read_current_rows(profiles: VersionedTable, slices: DataFrame | None) -> DataFrame:
    """Read the latest revision of the given slices, or of all slices, including tombstones."""
    if slices is None:
        return _filter_latest_revisions(profiles.read())
    slices = checkpoint(with_dt(get_distinct_slices(slices)))
    stored = profiles.read(
        profiles.partitions_of(slices), StructType.fromDDL(_MERGED_SCHEMA)
    )
    return _filter_latest_revisions(
        lookup(stored, slices.select(*SLICE_KEY), SLICE_KEY, "semi")
    )


def _with_next_revision(rows: DataFrame, profiles: VersionedTable) -> DataFrame:
    return with_dt(rows).withColumn("revision", lit(profiles.version().number + 1))


def _filter_latest_revisions(rows: DataFrame) -> DataFrame:
    """Keep only the latest revision of each slice, since slices are always written in full."""
    latest_revisions = rows.groupBy(*SLICE_KEY).agg(F.max("revision").alias("revision"))
    return lookup(rows, latest_revisions, latest_revisions.columns, "semi").select(
        rows.columns
    )
