"""Pack documents into training windows that each mix the sources in target proportions.

Each source is a queue of token ids, with its documents in a seeded random order. A deficit
round-robin scheduler interleaves the queues, and every ``window`` tokens form a sequence. A queue's
deficit (its unspent credit) is never reset, so a source too small for one token per window still
gets its share. When a queue is exhausted, the others take over its share. Only the last sequence
can be partial.

Deficits can be computed directly from the round number, so each task resumes the schedule for its
partition of consecutive windows (the ``stretch`` column) without waiting for the previous one.
Within a partition, tokens are ordered by their scheduled round, which is computed independently of
other queues. This scales to any number of sources; the scheduler stores three numbers for each.

Every row is packed, even if its id is null or duplicated; identical rows are numbered by ``copy``
and shuffled independently. Null or empty text produces only the end token, and long text spans as
many windows as needed. Columns other than ``doc_id``, ``text`` and ``source`` are ignored. Empty
input produces no sequences. The result does not depend on how the input is partitioned.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    explode,
    lit,
    sequence,
    xxhash64,
    zeroifnull,
)

from tierwise.llm.support import arrays
from tierwise.llm.support.steps import has_duplicates, prepare_join_side, store
from tierwise.llm.support.tokens import (
    Vocabulary,
    compute_partition_offsets,
    tokenize_in_order,
)
from tierwise.llm.support.words import iter_chunks

TOKENS_PER_TASK = 2 * 1024 * 1024
ID_BYTES = 4

_METADATA_COLUMNS = ("doc_id", "copy", "source", "doc_tokens")
_METADATA_SCHEMA = "doc_id long, copy long, source string, doc_tokens long"
_SEGMENT_SCHEMA = f"{_METADATA_SCHEMA}, stretch long, position long, start long, length long, ids binary"
_PIECE_SCHEMA = f"struct<{_METADATA_SCHEMA}, start long, length long, offset long>"
_SEQUENCE_SCHEMA = (
    f"sequence_id long, n_tokens long, ids binary, pieces array<{_PIECE_SCHEMA}>"
)
# Sort key that defines the order in which tokens are scheduled.
_TURN_DTYPE = np.dtype([("rounds", np.int64), ("position", np.int64)])


@dataclass(frozen=True)
class DeficitRoundRobin:
    """Deficit round-robin scheduler over queues of known ``sizes``.

    In every round, each queue in turn is credited its quantum, emits as many whole tokens as its
    credit allows, and carries the remainder forward as its deficit.
    """

    sizes: np.ndarray
    quanta: np.ndarray

    @classmethod
    def weighted(cls, sizes: np.ndarray, weights: np.ndarray) -> DeficitRoundRobin:
        """Create a scheduler scaled so that the highest-weight queue emits one token per round."""
        # The lower bound keeps the number of rounds within 64 bits.
        return cls(sizes, np.maximum(weights / weights.max(), (sizes + 1) / 2.0**61))

    @cached_property
    def bounds(self) -> np.ndarray:
        """The global *position* at which each queue starts when all queues are concatenated."""
        return arrays.lengths_to_bounds(self.sizes)

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map global positions to queue indices and offsets within those queues."""
        queues = np.searchsorted(self.bounds, positions, "right") - 1
        return queues, positions - self.bounds[queues]

    def after_rounds(self, rounds: np.ndarray) -> np.ndarray:
        """Count the tokens emitted per queue after each given number of complete rounds."""
        credit = rounds[:, None] * self.quanta
        deficit = credit % 1
        return np.minimum((credit - deficit).astype(np.int64), self.sizes)

    def after_ids(self, totals: np.ndarray) -> np.ndarray:
        """Count the tokens emitted per queue after each given total number of tokens."""
        rounds = self._most_rounds(
            len(totals), lambda r: self.after_rounds(r).sum(1) <= totals
        )
        emitted = self.after_rounds(rounds)
        next_counts = self.after_rounds(rounds + 1) - emitted
        remaining = (totals - emitted.sum(1))[:, None] - (
            np.cumsum(next_counts, axis=1) - next_counts
        )
        return emitted + np.clip(remaining, 0, next_counts)

    def rounds_before(self, queues: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Count the complete rounds before the token at each (queue, offset) is emitted."""
        quanta = self.quanta[queues]
        required_credit = offsets + 1.0
        rounds = (required_credit / quanta).astype(np.int64)
        # Correct rounding error in the quotient by checking its low bits against the credit.
        error_margin = 1 + (int(rounds.max(initial=0)) >> 50)
        rounds -= error_margin
        for bit in reversed(range((2 * error_margin).bit_length())):
            rounds += ((rounds + (1 << bit)) * quanta < required_credit) * (1 << bit)
        return rounds

    def dealt_before(self, queues: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Count the tokens emitted by all queues before the token at each (queue, offset)."""
        rounds = self.rounds_before(queues, offsets)
        relative_order = np.arange(len(self.sizes)) - queues[:, None]
        other_counts = self.after_rounds(rounds + 1) * (
            relative_order < 0
        ) + self.after_rounds(rounds) * (relative_order > 0)
        return other_counts.sum(1) + offsets

    def _most_rounds(
        self, count: int, predicate: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        rounds = np.zeros(count, np.int64)
        for bit in reversed(
            range(int(np.max((self.sizes + 1) / self.quanta)).bit_length())
        ):
            rounds += predicate(rounds + (1 << bit)) * (1 << bit)
        return rounds


@dataclass(frozen=True)
class _PackingPlan:
    """The scheduler and the settings that split its output into windows and task partitions."""

    deal: DeficitRoundRobin
    window: int
    stretch_windows: int
    pad_id: int


def pack_mixture(
    documents: DataFrame,
    vocabulary: Vocabulary,
    shares: Mapping[str, float] | None = None,
    window: int = 4096,
    pad_id: int = 0,
    seed: int = 0,
) -> DataFrame:
    """Pack all documents into sequences. ``shares`` sets each source's target share of a window.

    A source without a target defaults to its share of all tokens; the shares are then normalised.
    Each source has its own queue, and documents with a null source go into one additional queue.

    A sequence has ``sequence_id``, ``n_tokens``, ``ids`` (little-endian unsigned 32-bit integers)
    and ``pieces``. Each piece maps ``length`` tokens from ``start`` of document ``doc_id`` to
    ``offset`` in the sequence, and includes its ``copy``, ``source`` and ``doc_tokens``. The last
    sequence is padded to the window size, unless its length is a power of two.
    """
    shares = shares or {}
    if window < 1 or not all(0 < share < np.inf for share in shares.values()):
        raise ValueError("the window and all shares must be positive")
    numbered = _number_duplicates(documents)
    sort_keys = [
        "source",
        xxhash64("doc_id", "source", "text", "copy", lit(seed)),
        "doc_id",
    ]
    tokenized = store(tokenize_in_order(numbered, vocabulary, sort_keys, True))

    plan = _PackingPlan(
        _build_scheduler(tokenized, shares),
        window,
        max(TOKENS_PER_TASK // window, 1),
        pad_id,
    )
    boundaries = _compute_partition_boundaries(documents.sparkSession, plan)

    positioned = tokenized.join(
        prepare_join_side(compute_partition_offsets(tokenized)), "part"
    ).withColumns(
        {"position": col("part_start") + col("offset"), "doc_tokens": col("n_tokens")}
    )
    segments = positioned.mapInArrow(
        partial(_split_at_partition_boundaries, plan, boundaries), _SEGMENT_SCHEMA
    )
    return segments.groupBy("stretch").applyInArrow(
        lambda rows: _fill_windows(plan, rows), _SEQUENCE_SCHEMA
    )


def _number_duplicates(documents: DataFrame) -> DataFrame:
    rows = documents.select(
        col("doc_id").cast("long"),
        col("source").cast("string"),
        col("text").cast("string"),
    )
    if not has_duplicates(rows, "doc_id"):
        return rows.withColumn("copy", lit(0).cast("long"))
    copy_index = explode(sequence(lit(0), col("count") - 1)).alias("copy")
    return rows.groupBy(rows.columns).count().select(*rows.columns, copy_index)


def _build_scheduler(
    tokenized: DataFrame, shares: Mapping[str, float]
) -> DeficitRoundRobin:
    """Create one queue per sorted source, prepending an empty queue so at least one exists."""
    share_idx = array_position(lit(list(shares)).cast("array<string>"), col("source"))
    sources = (
        tokenized.groupBy("source")
        .agg(F.sum("n_tokens").alias("size"))
        .orderBy("source")
    )
    sources = sources.select("size", zeroifnull(share_idx).alias("named")).toArrow()
    sizes, share_idx = (np.append(0, column.to_numpy()) for column in sources.columns)
    default_shares = np.maximum(sizes, 1) / max(sizes.sum(), 1)
    target_shares = np.array([0, *shares.values()])[share_idx]
    return DeficitRoundRobin.weighted(
        sizes, np.where(share_idx > 0, target_shares, default_shares)
    )


def _compute_turns(scheduler: DeficitRoundRobin, positions: np.ndarray) -> np.ndarray:
    return np.rec.fromarrays(
        [scheduler.rounds_before(*scheduler.locate(positions)), positions], _TURN_DTYPE
    )


def _compute_partition_boundaries(
    spark: SparkSession, plan: _PackingPlan
) -> np.ndarray:
    """Return the sort key of each partition's first token. Only this step needs all queues."""

    def find_position(n_emitted: int) -> int:
        before, after = plan.deal.after_ids(np.array([n_emitted, n_emitted + 1]))
        queue = np.argmax(after - before)
        return plan.deal.bounds[queue] + before[queue]

    def find_start_positions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start_positions = [
                find_position(n_emitted) for n_emitted in batch["id"].to_pylist()
            ]
            yield pa.record_batch({"position": pa.array(start_positions, pa.int64())})

    partition_starts = spark.range(
        0, int(plan.deal.sizes.sum()), plan.window * plan.stretch_windows
    )
    positions = (
        partition_starts.mapInArrow(find_start_positions, "position long")
        .toArrow()["position"]
        .to_numpy()
    )
    return np.sort(_compute_turns(plan.deal, positions))


def _split_at_partition_boundaries(
    plan: _PackingPlan, openings: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split each document into segments at the partition boundaries given by ``openings``.

    ``position`` is the token count of all earlier queues plus the offset within the current queue.
    """
    scheduler = plan.deal
    for chunk in iter_chunks(batches, column="ids"):
        positions = chunk["position"].to_numpy()
        sizes = chunk["doc_tokens"].to_numpy()
        first_partition = (
            np.searchsorted(openings, _compute_turns(scheduler, positions), "right") - 1
        )
        counts = (
            np.searchsorted(
                openings, _compute_turns(scheduler, positions + sizes - 1), "right"
            )
            - first_partition
        )
        rows, partitions = arrays.parent_indices(counts), arrays.concat_ranges(
            first_partition, counts
        )

        # A partition starts mid-round: queues before its first token have already been served.
        (queues, offsets), boundary = (
            scheduler.locate(positions[rows]),
            openings[partitions],
        )
        credits = ((boundary["rounds"] + [[0], [1]]) * scheduler.quanta[queues]).astype(
            np.int64
        )
        emitted = np.clip(boundary["position"] - scheduler.bounds[queues], *credits)
        starts = np.maximum(emitted - offsets, 0)
        segment_bounds = np.append(
            arrays.lengths_to_bounds(sizes)[rows] + starts, sizes.sum()
        )
        yield pa.record_batch(
            {name: chunk[name].take(rows) for name in _METADATA_COLUMNS}
            | {
                "stretch": partitions,
                "position": positions[rows] + starts,
                "start": starts,
                "length": np.diff(segment_bounds),
                "ids": arrays.to_binary_array(
                    _unpack_token_ids(chunk["ids"], segment_bounds[-1]), segment_bounds
                ),
            }
        )


def _fill_windows(plan: _PackingPlan, segments: pa.Table) -> pa.Table:
    """Pack one partition's segments into windows, grouping each window's tokens by queue."""
    segments = segments.sort_by("position")
    sizes = segments["length"].to_numpy()
    segment_bounds = arrays.lengths_to_bounds(sizes)
    total = segment_bounds[-1]
    window_bounds = np.append(np.arange(0, total, plan.window), total)
    first_window = segments["stretch"][0].as_py() * plan.stretch_windows

    # Segments are ordered by queue, so a stable sort by round puts the tokens in schedule order.
    queues, offsets = plan.deal.locate(segments["position"].to_numpy())
    rounds = plan.deal.rounds_before(
        np.repeat(queues, sizes), arrays.concat_ranges(offsets, sizes)
    )
    token_windows = np.empty(total, np.int32)
    token_windows[np.argsort(rounds, kind="stable")] = arrays.parent_indices(
        np.diff(window_bounds)
    )

    n_windows = len(window_bounds) - 1
    piece_bounds = np.union1d(segment_bounds, arrays.run_bounds(token_windows))
    piece_windows = token_windows[piece_bounds[:-1]]
    piece_order = np.argsort(piece_windows, kind="stable")
    starts = piece_bounds[piece_order]
    lengths = np.diff(piece_bounds)[piece_order]
    rows = np.searchsorted(segment_bounds, starts, "right") - 1

    pieces = {
        name: arrays.combine_chunks(segments[name]).take(rows)
        for name in _METADATA_COLUMNS
    } | {
        "start": segments["start"].to_numpy()[rows] + starts - segment_bounds[rows],
        "length": lengths,
        "offset": arrays.lengths_to_bounds(lengths)[:-1] % plan.window,
    }
    ids = _unpack_token_ids(segments["ids"], total)[
        arrays.concat_ranges(starts, lengths)
    ].astype(f"<u{ID_BYTES}")
    n_tokens = np.diff(window_bounds)
    if int(n_tokens[-1]).bit_count() > 1:
        ids = np.pad(ids, (0, plan.window - n_tokens[-1]), constant_values=plan.pad_id)
    return pa.table(
        {
            "sequence_id": first_window + np.arange(n_windows),
            "n_tokens": n_tokens,
            "ids": arrays.to_binary_array(ids, np.append(window_bounds[:-1], len(ids))),
            "pieces": arrays.to_list_array(
                pa.record_batch(pieces).to_struct_array(),
                arrays.lengths_to_bounds(np.bincount(piece_windows)),
            ),
        }
    )


def _unpack_token_ids(packed: pa.Array | pa.ChunkedArray, count: int) -> np.ndarray:
    data, _ = arrays.flatten_binary_array(packed)
    return data.view(f"u{len(data) // count}")
