"""Replay stored tables through a streaming job to test it or rebuild its tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, percentile_approx
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tierwise.sources.scratch import create_scratch_folder
from tierwise.streaming.runs import StreamRun, read_file_stream, await_queries

DEFAULT_NUM_DELIVERIES = 3


@dataclass(frozen=True)
class History:
    """Historical rows to replay, with their stream schema and arrival timestamp column."""

    rows: DataFrame
    schema: str
    arrived_at: str


def replay(
    job: Callable[..., Sequence[StreamingQuery]],
    histories: Sequence[History],
    *job_args: object,
    deliveries: int = DEFAULT_NUM_DELIVERIES,
) -> StreamRun:
    """Write each history to a landing folder in arrival order, in deliveries of similar size.

    After each delivery, ``job(*streams, run, *job_args)`` resumes from its checkpoint. The run's
    folder exists until the application ends.
    """
    spark = histories[0].rows.sparkSession
    run = StreamRun(spark, create_scratch_folder(spark, "stream"))
    sources = [
        (
            h,
            create_scratch_folder(spark, "landing"),
            _assign_delivery_number(h, deliveries),
        )
        for h in histories
    ]
    streams = [
        read_file_stream(spark, folder, history.schema)
        for history, folder, _ in sources
    ]
    for index in range(deliveries):
        for history, folder, delivery_number in sources:
            delivery_df = history.rows.filter(delivery_number == index)
            delivery_df.to(StructType.fromDDL(history.schema)).write.parquet(
                folder, mode="append"
            )
        await_queries(job(*streams, run, *job_args))
    return run


def _assign_delivery_number(history: History, deliveries: int) -> Column:
    """Return each row's delivery number. Rows with the same arrival time share a delivery."""
    quantiles = [index / deliveries for index in range(1, deliveries + 1)]
    upper_bounds = percentile_approx(history.arrived_at, quantiles, accuracy=100).cast(
        "array<string>"
    )
    index = lit(0)
    for upper_bound in (history.rows.agg(upper_bounds).first()[0] or [])[:-1]:
        index += (
            col(history.arrived_at) > lit(upper_bound).cast("timestamp_ntz")
        ).cast("int")
    return index
