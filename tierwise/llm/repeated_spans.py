"""Deduplicate repeated word spans across a corpus using a compacted de Bruijn graph.

Each n-gram of ``window`` words is an edge from the node for its first ``window - 1`` words to the
node for its last. A document is then a walk, and repeated text is a path traversed more than once.

1. A node can only repeat if its *minimizer*, the smallest fingerprint among its shorter n-grams,
   does. Adjacent nodes share a minimizer, so a small number of rows filters out most of the corpus
   with no false negatives.
2. The remaining nodes are listed with their incoming and outgoing edges. A node with more than one
   of either is a *junction*; per-document sentinel words mark document boundaries for this check.
3. Joining the junctions back to the walks compacts the graph: consecutive junctions bound a
   non-branching path, keyed by its first edge. A second join keeps the paths that repeat.
4. Fingerprints only identify candidates. Each occurrence is read from its document, and occurrences
   are duplicates only if their SHA-256 digests match. All but the earliest are removed.

Keys are pre-aggregated before the shuffle and their rows are never collected together, however
often a passage repeats.

Null and empty texts have no words, and long texts are not truncated. Rows with a null id are
dropped, and the rest are deduplicated by id, keeping the maximum text. Other columns are ignored,
and empty input produces empty results.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    lead,
    shiftleft,
    sort_array,
    struct,
    xxhash64,
)

from tierwise.llm.support import arrays
from tierwise.llm.support.shipping import ship_library
from tierwise.llm.support.steps import (
    get_unique_documents,
    temporary_folder,
    prepare_shuffle_join_side,
    store,
)
from tierwise.llm.support.words import Words, iter_chunks, find_word_starts

_RANGE_SCHEMA = "doc_id long, start int, length int"
_NODE_VISITS_SCHEMA = "doc_id long, start int, node long, word_in long, word_out long"
_CLEANED_SCHEMA = "doc_id long, n_words long, n_removed long, text string"


@dataclass(frozen=True)
class SpanRemovalResult:
    """The repeated spans and the documents with those spans removed.

    Each row of ``spans`` covers ``length`` words from word ``start`` of ``doc_id`` that first occur
    at word ``origin_start`` of ``origin_id``; spans may overlap. ``cleaned`` has ``doc_id``,
    ``n_words``, ``n_removed`` and ``text``, which omits removed words and their trailing whitespace.
    """

    spans: DataFrame
    cleaned: DataFrame


def remove_repeated_spans(documents: DataFrame, window: int = 20) -> SpanRemovalResult:
    """Remove every word covered by a ``window``-word span that also occurs earlier.

    An occurrence is earlier if it has a smaller document id, or a smaller start offset in the same
    document. Spans are matched against the original input, not the text remaining after removal.
    """
    if window < 2:
        raise ValueError("an edge needs at least two words")
    spark = documents.sparkSession
    texts = get_unique_documents(documents)
    width = window - 1
    ship_library(spark)
    with temporary_folder(spark) as folder:
        candidate_ranges = _find_candidate_ranges(texts, width, folder)
        occurrences = _find_repeated_path_occurrences(
            texts, candidate_ranges, width, folder
        )
        spans = store(_verify_repeats(texts, occurrences, folder))
    texts_with_ranges = texts.join(
        prepare_shuffle_join_side(_pack_ranges_by_document(spans)), "doc_id", "left"
    )
    return SpanRemovalResult(
        spans, texts_with_ranges.mapInArrow(_remove_word_ranges, _CLEANED_SCHEMA)
    )


def _find_candidate_ranges(texts: DataFrame, width: int, folder: str) -> DataFrame:
    """Return each document's node ranges whose minimizer occurs more than once in the corpus."""
    runs = texts.mapInArrow(
        partial(_find_minimizer_runs, width), f"{_RANGE_SCHEMA}, minimizer long"
    )
    with temporary_folder(texts.sparkSession) as temp_folder:
        runs = store(runs, temp_folder)
        repeated_runs = runs.join(
            _find_duplicate_keys(runs, "minimizer", temp_folder), "minimizer", "semi"
        )
        return prepare_shuffle_join_side(
            _pack_ranges_by_document(repeated_runs), folder
        )


def _find_repeated_path_occurrences(
    texts: DataFrame, candidate_ranges: DataFrame, width: int, folder: str
) -> DataFrame:
    """Return each document's word ranges whose compacted path occurs more than once."""
    node_visits = texts.join(candidate_ranges, "doc_id").mapInArrow(
        partial(_extract_node_visits, width), _NODE_VISITS_SCHEMA
    )
    edge_pair_hash = xxhash64("word_in", "word_out")
    with temporary_folder(texts.sparkSession) as temp_folder:
        node_visits = store(node_visits, temp_folder)
        nodes = node_visits.groupBy("node").agg(
            (F.min(edge_pair_hash) != F.max(edge_pair_hash)).alias("branches")
        )
        junctions = prepare_shuffle_join_side(
            nodes.filter("branches").select("node"), temp_folder
        )
        # A few hash bits distinguish a junction's outgoing edges; verification resolves collisions.
        projected = node_visits.selectExpr(
            "doc_id", "start", "node", "word_out & 255 AS way_out"
        )
        first_edge = xxhash64("node", "way_out").alias("first_edge")
        junction_visits = projected.join(junctions, "node", "semi").select(
            "doc_id", "start", first_edge
        )
        junction_visits = store(junction_visits, folder)

    next_start = lead("start").over(Window.partitionBy("doc_id").orderBy("start"))
    occurrences = junction_visits.withColumn(
        "length", next_start - col("start") + width
    ).dropna()
    repeated_paths = occurrences.join(
        _find_duplicate_keys(junction_visits, "first_edge", folder),
        "first_edge",
        "semi",
    )
    return prepare_shuffle_join_side(_pack_ranges_by_document(repeated_paths), folder)


def _verify_repeats(texts: DataFrame, occurrences: DataFrame, folder: str) -> DataFrame:
    """Return occurrences whose digest matches an earlier one, with the position of the earliest."""
    digests = texts.join(occurrences, "doc_id").mapInArrow(
        _extract_range_text, f"{_RANGE_SCHEMA}, digest binary"
    )
    digests = store(digests, folder)
    position = struct("doc_id", "start")
    origins = prepare_shuffle_join_side(
        digests.groupBy("digest").agg(F.min(position).alias("origin")), folder
    )
    duplicates = digests.join(origins, "digest").filter(position != col("origin"))
    spans = duplicates.select("doc_id", "start", "length", "origin.*")
    return spans.toDF("doc_id", "start", "length", "origin_id", "origin_start")


def _find_duplicate_keys(rows: DataFrame, key: str, folder: str) -> DataFrame:
    return prepare_shuffle_join_side(
        rows.groupBy(key).count().filter("count > 1").select(key), folder
    )


def _pack_ranges_by_document(ranges: DataFrame) -> DataFrame:
    """Collect each document's ranges into a sorted array of longs, with start in the high 32 bits."""
    packed = shiftleft(col("start").cast("long"), 32) + col("length")
    return ranges.groupBy("doc_id").agg(
        sort_array(collect_list(packed)).alias("ranges")
    )


def _unpack_ranges(chunk: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, start and length of each range from ``_pack_ranges_by_document``."""
    packed, bounds = arrays.flatten_list_array(chunk["ranges"])
    return arrays.parent_indices(np.diff(bounds)), *np.divmod(packed, 1 << 32)


def _find_minimizer_runs(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield runs of consecutive nodes whose minimizer is at the same word position."""
    minimizer_width = (width + 1) // 2
    for chunk in iter_chunks(batches):
        words = Words.of(chunk["text"])
        fingerprints = words.window_prints(minimizer_width).view(np.int64)
        nodes = words.window_starts(width)
        minimizers = _sliding_minimum(fingerprints, width - minimizer_width + 1)[nodes]
        rows = words.owners[nodes]

        is_run_start = np.ones(len(nodes), bool)
        is_evicted = fingerprints[nodes[:-1]] == minimizers[:-1]
        is_run_start[1:] = (
            is_evicted | (minimizers[1:] != minimizers[:-1]) | (rows[1:] != rows[:-1])
        )
        run_starts = np.flatnonzero(is_run_start)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(rows[run_starts]),
                "start": (nodes[run_starts] - words.bounds[rows[run_starts]]).astype(
                    np.int32
                ),
                "length": np.diff(run_starts, append=len(nodes)).astype(np.int32),
                "minimizer": minimizers[run_starts],
            }
        )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _extract_node_visits(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each node in the ranges with the fingerprints of its preceding and following words."""
    for chunk in iter_chunks(batches):
        words = Words.of(chunk["text"])
        rows, starts, lengths = _unpack_ranges(chunk)
        rows = np.repeat(rows, lengths)
        starts = arrays.concat_ranges(starts, lengths)
        nodes = words.bounds[rows] + starts
        doc_ids = chunk["doc_id"].to_numpy()[rows]
        fingerprints = words.prints.view(np.int64)
        is_last = starts + width == words.counts[rows]
        yield pa.record_batch(
            {
                "doc_id": doc_ids,
                "start": starts.astype(np.int32),
                "node": words.window_prints(width).view(np.int64)[nodes],
                "word_in": np.where(
                    starts == 0, doc_ids, fingerprints.take(nodes - 1, mode="clip")
                ),
                "word_out": np.where(
                    is_last, doc_ids, fingerprints.take(nodes + width, mode="clip")
                ),
            }
        )


def _extract_range_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        words = Words.of(chunk["text"])
        rows, starts, lengths = _unpack_ranges(chunk)
        flat_starts, data = words.bounds[rows] + starts, words.data.data
        byte_ranges = zip(
            words.offsets[flat_starts].tolist(),
            words.offsets[flat_starts + lengths].tolist(),
        )
        digests = [
            hashlib.sha256(data[start:end]).digest() for start, end in byte_ranges
        ]
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(rows),
                "start": starts.astype(np.int32),
                "length": lengths.astype(np.int32),
                "digest": pa.array(digests, pa.binary()),
            }
        )


def _remove_word_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        data, byte_bounds = arrays.flatten_binary_array(chunk["text"])
        offsets = np.append(find_word_starts(data, byte_bounds), len(data))
        word_bounds = np.searchsorted(offsets, byte_bounds)
        rows, starts, lengths = _unpack_ranges(chunk)
        flat_starts = word_bounds[rows] + starts
        is_removed = arrays.range_coverage_mask(
            len(offsets) - 1, flat_starts, flat_starts + lengths
        )

        removed_words = np.flatnonzero(is_removed)
        n_removed = arrays.count_true_per_list(is_removed, word_bounds)
        ends = np.minimum(
            offsets[removed_words + 1], np.repeat(byte_bounds[1:], n_removed)
        )
        removed_bytes = arrays.concat_ranges(
            offsets[removed_words], ends - offsets[removed_words]
        )
        new_bounds = byte_bounds - np.searchsorted(removed_bytes, byte_bounds)
        cleaned_texts = arrays.to_binary_array(
            np.delete(data, removed_bytes), new_bounds
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_words": np.diff(word_bounds),
                "n_removed": n_removed,
                "text": cleaned_texts.view(pa.string()),
            }
        )
