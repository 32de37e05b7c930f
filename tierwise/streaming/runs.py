"""Shared streaming utilities for reading file streams and managing the query lifecycle."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tierwise.sources.scratch import short_lived_stages, stage
from tierwise.sources.tables import FolderTable

BATCH_COLUMN = "batch"


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read the Parquet files arriving in a directory as a stream, oldest first."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def pre_deduplicate(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate each Arrow batch on a non-null integer key, ahead of global deduplication.

    Streaming ``dropDuplicates`` shuffles every row, so a heavily duplicated key would otherwise
    overload a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(batch[key].to_numpy(), return_index=True)
            yield batch.take(first_indices)

    return df.mapInArrow(deduplicate_batches, df.schema)


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Keep one row per key, however late duplicates arrive. All keys stay in state indefinitely."""
    return pre_deduplicate(df, key).dropDuplicates([key])


@dataclass(frozen=True)
class StreamRun:
    """A streaming job's directory for tables and checkpoints, and its trigger interval.

    Without an ``interval`` such as ``"5 minutes"``, the job processes all available data and stops.
    When restarted with the same directory, it resumes from its checkpoint.
    """

    spark: SparkSession
    folder: str
    interval: str | None = None

    def path(self, name: str) -> str:
        """Return the path of the named table in the job's directory."""
        return f"{self.folder}/{name}"

    def append(self, name: str, df: DataFrame) -> StreamingQuery:
        """Start a query that appends each row exactly once to the named Parquet directory."""
        return self._writer(name, df).format("parquet").start(self.path(name))

    def each_batch(
        self,
        name: str,
        df: DataFrame,
        handler: Callable[[DataFrame, str], None],
        output_mode: str = "append",
        reads_once: bool = False,
    ) -> StreamingQuery:
        """Start a query that calls ``handler(batch, batch_name)`` for each micro-batch.

        The handler must be idempotent because the last batch may be replayed. Each batch is staged
        first, so streaming state advances exactly once whether the handler reads it repeatedly or
        not at all. Set ``reads_once`` to skip staging if the handler reads the whole batch exactly
        once.
        """

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            with short_lived_stages():
                handler(batch if reads_once else stage(batch), f"{name}-{batch_id}")

        return (
            self._writer(name, df)
            .outputMode(output_mode)
            .foreachBatch(process_batch)
            .start()
        )

    def _writer(self, name: str, df: DataFrame) -> DataStreamWriter:
        writer = df.writeStream.option(
            "checkpointLocation", self.path(f"progress/{name}")
        )
        if self.interval:
            return writer.trigger(processingTime=self.interval)
        return writer.trigger(availableNow=True)


def await_queries(queries: Sequence[StreamingQuery]) -> None:
    """Wait for a job's queries to terminate. If one fails, all are stopped."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in queries:
            query.stop()


def write_batch(table: FolderTable, df: DataFrame, batch_name: str) -> None:
    """Write a batch idempotently to a table partitioned by ``BATCH_COLUMN``."""
    table.replace(df.withColumn(BATCH_COLUMN, lit(batch_name)))
