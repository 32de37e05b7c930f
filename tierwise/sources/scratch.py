"""Intermediate results, stored in the shared checkpoint directory to survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tierwise.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
FEW_ROWS = 250_000

_stage_scope: ContextVar[ExitStack | None] = ContextVar("stage_scope", default=None)


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder on shared storage that exists until the application ends."""
    return files.create_temporary_folder(
        spark, _get_checkpoint_dir(spark), f"tierwise-{label}"
    )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize the rows and truncate their lineage. Cheaper than ``stage`` for small results."""
    _get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint the rows and compute aggregate metrics in the same pass. Null metrics become 0."""
    return measuring(checkpoint, rows, **metrics)


def measuring(
    keep: Callable[[DataFrame], DataFrame], rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like ``checkpoint_with_metrics``, but using ``keep``, which must compute the rows once."""
    observation = Observation()
    materialized_df = keep(
        rows.observe(observation, *(c.alias(name) for name, c in metrics.items()))
    )
    return materialized_df, {
        name: value or 0 for name, value in observation.get.items()
    }


def stage(rows: DataFrame) -> DataFrame:
    """Write the rows as Parquet and read them back. Use for results that scale with the input.

    Unlike a checkpoint, the copy is columnar, so later reads benefit from column pruning.
    """
    spark = rows.sparkSession
    scope = _stage_scope.get()
    if scope is None:
        folder = create_scratch_folder(spark, "stage")
    else:
        folder = scope.enter_context(
            files.passing_folder(spark, _get_checkpoint_dir(spark), "tierwise")
        )
    rows.write.parquet(f"{folder}/rows")
    return spark.read.schema(rows.schema).parquet(f"{folder}/rows")


def is_small_enough_to_checkpoint(row_count: int) -> bool:
    """Return whether checkpointing this many rows is cheaper than staging or recomputing them."""
    return row_count <= FEW_ROWS


@contextmanager
def short_lived_stages() -> Iterator[None]:
    """Delete data staged inside the block on exit, so that streaming jobs do not accumulate it."""
    with ExitStack() as scope:
        scope.callback(_stage_scope.reset, _stage_scope.set(scope))
        yield


def _get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, setting it if needed. Only local mode has a default."""
    context = spark.sparkContext
    current_dir = context.getCheckpointDir()
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or current_dir
    if not checkpoint_dir:
        if context.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tierwise-")
    if not current_dir:
        context.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir
