"""Intermediate corpus tables, stored in the shared checkpoint folder to survive executor loss."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from threading import Lock
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, count, max_by, struct

from tierwise.operators.lookup import total_bytes
from tierwise.sources import files
from tierwise.sources.scratch import measuring, create_scratch_folder

BROADCAST_BYTES = 64 * 1024 * 1024

_HASH_TABLE_BYTES_PER_ROW = 48
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_settings_lock = Lock()


def temporary_folder(spark: SparkSession) -> AbstractContextManager[str]:
    """Return a context manager for a shared temporary folder that is deleted on exit."""
    return files.passing_folder(
        spark, create_scratch_folder(spark, "corpus"), "passing"
    )


def store(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Materialize the rows as Parquet and read them back.

    Without ``folder``, the files are kept until Spark exits. Upstream shuffle files are released
    immediately, so a multi-step job needs disk space for its largest step, not all steps combined.
    """
    spark = rows.sparkSession
    path = f"{folder or create_scratch_folder(spark, 'corpus')}/{uuid4().hex}"
    with _enable_shuffle_cleanup(spark):
        rows.write.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, folder: str | None = None, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize the rows and compute metrics in the same pass. Metrics are 0 for empty input."""
    return measuring(lambda observed: store(observed, folder), rows, **metrics)


def prepare_join_side(table: DataFrame, folder: str | None = None) -> DataFrame:
    """Prepare a table with few rows per key for joins against potentially skewed data.

    The table is broadcast if its measured size allows. Otherwise it feeds a sort-merge join
    directly from a scan, the plan shape that lets AQE split the other side's skewed partitions.
    """
    size_bytes = total_bytes(table) + count("*") * _HASH_TABLE_BYTES_PER_ROW
    stored, metrics = materialize_with_metrics(table, folder, size=size_bytes)
    return (
        broadcast(stored)
        if metrics["size"] <= BROADCAST_BYTES
        else stored.hint("merge")
    )


def prepare_shuffle_join_side(table: DataFrame, folder: str | None = None) -> DataFrame:
    """Like ``prepare_join_side``, but never broadcast. Use for tables that grow with word count."""
    return store(table, folder).hint("merge")


def row_struct() -> Column:
    """Wrap all columns in a struct to avoid name collisions with an operator's own columns."""
    return struct("*").alias("row")


def has_duplicates(rows: DataFrame, key: str) -> bool:
    """Return whether any value of ``key``, including null, appears in more than one row."""
    return rows.groupBy(key).count().filter("count > 1").count() > 0


def deduplicate_by_id(rows: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Drop null ids and keep the row with the greatest ``order_by`` values for each id.

    If the ids are already unique, as expected, only the id column is shuffled to verify that.
    """
    rows = rows.filter(col(key).isNotNull())
    if not has_duplicates(rows, key):
        return rows
    max_row = max_by("row", struct(*(col("row")[name] for name in order_by))).alias(
        "row"
    )
    return rows.select(key, row_struct()).groupBy(key).agg(max_row).select("row.*")


def get_unique_documents(documents: DataFrame) -> DataFrame:
    """Return one ``doc_id`` and ``text`` row per document, for results keyed by document id.

    Rows with a null id are dropped. For duplicate ids, the greatest text is kept.
    """
    texts = documents.select(col("doc_id").cast("long"), col("text").cast("string"))
    return deduplicate_by_id(texts, "doc_id", ["text"])


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup. Only the thread that enabled it disables it."""
    with _settings_lock:
        was_disabled = spark.conf.get(_SHUFFLE_CLEANUP_KEY) == "false"
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        if was_disabled:
            with _settings_lock:
                spark.conf.set(_SHUFFLE_CLEANUP_KEY, "false")
