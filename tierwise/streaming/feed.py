"""Streaming jobs on the text feed of profile upserts and deletes.

Malformed lines do not fail a job. They go to its ``quarantine`` folder with a rejection reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tierwise.columns import ACCOUNT_DAY_KEY, MEASURES, OVERALL_SCORE
from tierwise.operators.latest import get_latest_records
from tierwise.operators.snapshot import with_dt
from tierwise.plans.frozen import FrozenCuts
from tierwise.sources.feed import (
    LINE_ORDER,
    UPSERT,
    parse_valid_lines,
    get_rejected_lines,
)
from tierwise.sources.versioned import VersionedTable
from tierwise.streaming.runs import StreamRun, deduplicate_by_key


def score_lines(
    lines: DataFrame, run: StreamRun, cuts: FrozenCuts
) -> list[StreamingQuery]:
    """Score incoming upserts against stored cuts, deduplicate, and append them to ``scores``."""
    scored_df = cuts.apply(parse_valid_lines(lines).filter(col("op") == UPSERT)).select(
        "line_id",
        *ACCOUNT_DAY_KEY,
        "fitted",
        OVERALL_SCORE,
        "cs_class",
        "priority_class",
    )
    return [
        run.append("scores", deduplicate_by_key(scored_df, "line_id")),
        _quarantine_rejected_lines(lines, run),
    ]


def read_scored_lines(run: StreamRun) -> DataFrame:
    """Read the lines scored by ``score_lines``."""
    return run.spark.read.parquet(run.path("scores"))


def upsert_profiles(lines: DataFrame, run: StreamRun) -> list[StreamingQuery]:
    """Maintain the latest line per key in the ``profiles`` table, regardless of arrival order.

    Each micro-batch appends only its own lines, and readers select the latest per key. Deletes are
    retained as tombstones, so that an older upsert cannot restore a deleted key.
    """

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        _profiles_table(run).add(
            _get_latest_lines(batch_df), _get_latest_lines, batch_name
        )

    changes_df = with_dt(parse_valid_lines(lines).drop("bad_values"))
    return [
        run.each_batch("profiles", changes_df, process_batch),
        _quarantine_rejected_lines(lines, run),
    ]


def read_live_profiles(run: StreamRun) -> DataFrame:
    """Read the current profiles maintained by ``upsert_profiles``, with their source line IDs."""
    upserts_df = _get_latest_lines(_profiles_table(run).read()).filter(
        col("op") == UPSERT
    )
    return upserts_df.select(*ACCOUNT_DAY_KEY, "line_id", "received_at", *MEASURES)


def _get_latest_lines(lines: DataFrame) -> DataFrame:
    return get_latest_records(lines, ACCOUNT_DAY_KEY, LINE_ORDER)


def _profiles_table(run: StreamRun) -> VersionedTable:
    return VersionedTable(run.spark, run.path("profiles"), ("dt",))


def _quarantine_rejected_lines(lines: DataFrame, run: StreamRun) -> StreamingQuery:
    return run.append(
        "quarantine", deduplicate_by_key(get_rejected_lines(lines), "line_id")
    )
