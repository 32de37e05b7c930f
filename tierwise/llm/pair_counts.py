"""Compute exact unigram and bigram counts for a corpus, stored as a tiled sparse matrix.

A text is tokenized into words, with ASCII letters lowercased, followed by an end token that also
serves as the context of the first word. The vocabulary is hash-partitioned into *buckets*, and a
*tile* holds the bigrams for one context bucket and one next-token bucket (next tokens, or targets,
are stored as ``dishes``). This spreads the bigrams of a very frequent word over a whole row and
column of tiles, and each tile needs only two vocabulary buckets. The bucket count scales with the
data, so both buckets and tiles stay bounded in size. If frequent words still skew a tile, it is
salted across several tasks (*lanes*).
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    octet_length,
    sequence,
    struct,
)

from tierwise.llm.support import arrays
from tierwise.llm.support.bundles import (
    KeyedColumns,
    map_to_bundles,
    serialize_column,
    unbundle,
    unpack,
)
from tierwise.llm.support.shipping import ship_library
from tierwise.llm.support.steps import temporary_folder, store, materialize_with_metrics
from tierwise.llm.support.words import Words, iter_chunks

TOKENS_PER_TILE = 4_000_000
BYTES_PER_BUCKET = 64 * 1024 * 1024

_CHUNK_BYTES = 4 * 1024 * 1024
_ENTRY_BYTES = 16
_END_TOKEN = b"\n"
_LEXICON_SCHEMA = "bucket long, n_tokens long, words binary, counts binary"
_TILE_SCHEMA = "tile long, n_tokens long, once binary, again binary, customers binary"


@dataclass(frozen=True)
class TokenBigrams:
    """Each token's document id, and the indices of its context and itself in ``words``."""

    words: pa.BinaryArray
    doc_ids: np.ndarray
    contexts: np.ndarray
    dishes: np.ndarray

    @classmethod
    def of(cls, batches: Iterator[pa.RecordBatch]) -> Iterator[TokenBigrams]:
        """Yield bigrams from batches of ``doc_id`` and ``text``, a few megabytes at a time."""
        for chunk in iter_chunks(batches, _CHUNK_BYTES):
            words = Words.of(chunk["text"], lower=True)
            encoded = arrays.to_binary_array(
                words.data, words.offsets
            ).dictionary_encode()
            without_spaces = pc.binary_slice(encoded.dictionary, 0, -1)
            vocabulary = pa.concat_arrays([without_spaces, pa.array([_END_TOKEN])])
            targets = np.insert(
                encoded.indices.to_numpy(), words.bounds[1:], len(vocabulary) - 1
            )
            doc_ids = np.repeat(chunk["doc_id"].to_numpy(), words.counts + 1)
            yield cls(vocabulary, doc_ids, np.roll(targets, 1), targets)

    @cached_property
    def lots(self) -> np.ndarray:
        """The hash of each entry in ``words``; its bucket is the hash modulo the bucket count."""
        fingerprints = Words.of(self.words[:-1]).prints
        return np.append((fingerprints >> np.uint64(33)).astype(np.int32), np.int32(0))

    def spelled(self, indices: np.ndarray) -> pa.DictionaryArray:
        """Return the words at the given indices as a dictionary-encoded array."""
        return pa.DictionaryArray.from_arrays(indices.astype(np.int32), self.words)

    def tiles(
        self, n_buckets: int, contexts: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the tile id of each (context, target) bigram."""
        buckets = self.lots.astype(np.int64) % n_buckets
        return buckets[contexts] * n_buckets + buckets[targets]


class TileSalting:
    """Salts skewed tiles across multiple tasks, based on each tile's expected token count."""

    def __init__(self, expected_tokens: np.ndarray):
        self.counts = np.ceil(
            np.maximum(expected_tokens, 1) / (2 * TOKENS_PER_TILE)
        ).astype(np.int64)
        self._bounds = arrays.lengths_to_bounds(self.counts)

    def keys(self, tiles: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Return the salted key for each tile and hash. Keys are unique across tiles."""
        return self._bounds[tiles] + hashes % self.counts[tiles]

    def run(
        self,
        tiles: DataFrame,
        texts: DataFrame,
        map_fn: Callable[[Iterator[pa.RecordBatch]], Iterator[KeyedColumns]],
        reduce_fn: Callable[[dict[str, Any], pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Map texts to bundles, cogroup them with tiles by salted key, and apply ``reduce_fn``."""
        n_keys = int(self._bounds[-1])
        tile_keys = pa.table(
            {"tile": arrays.parent_indices(self.counts), "key": np.arange(n_keys)}
        )
        salted_tiles = tiles.join(
            texts.sparkSession.createDataFrame(tile_keys), "tile"
        ).groupBy("key")
        cogrouped = salted_tiles.cogroup(
            map_to_bundles(texts, map_fn, n_keys).groupBy("key")
        )
        return cogrouped.applyInArrow(
            lambda tile, bundles: reduce_fn(*tile.to_pylist(), bundles), schema
        )


@dataclass(frozen=True)
class BigramCounts:
    """Tiled sparse matrix of bigram counts. Its binary columns are compressed vectors.

    ``lexicon`` has one row per ``bucket``, with its ``words`` and their ``counts``. ``tiles`` has
    one row per ``tile``, with singleton cells (``once``), repeated cells (``again``) and the counts
    of the repeated cells (``customers``). A *cell* is a bigram's row-major index within its tile.
    """

    n_tokens: int
    n_distinct: int
    n_bytes: int
    n_buckets: int
    lexicon: DataFrame
    tiles: DataFrame


def count_bigrams(texts: DataFrame) -> BigramCounts:
    """Count the unigrams and bigrams of all texts, with map-side aggregation before any shuffle."""
    spark = texts.sparkSession
    word_bytes = octet_length("word") + 1
    ship_library(spark)
    words = texts.mapInArrow(_count_words, "word binary, lot int, count long")
    with temporary_folder(spark) as folder:
        words, metrics = materialize_with_metrics(
            words.groupBy("word", "lot").agg(F.sum("count").alias("count")),
            folder,
            tokens=F.sum("count"),
            distinct=count("*"),
            text=F.sum(word_bytes * col("count")),
            vocabulary=F.sum(word_bytes + _ENTRY_BYTES),
        )
        bucket_estimates = (
            math.sqrt(metrics["tokens"] / TOKENS_PER_TILE),
            metrics["vocabulary"] / BYTES_PER_BUCKET,
        )
        n_buckets = math.ceil(max(*bucket_estimates, 1))
        words_by_bucket = words.withColumn(
            "bucket", col("lot").cast("long") % n_buckets
        ).groupBy("bucket")
        buckets = (
            spark.range(n_buckets, numPartitions=1).toDF("bucket").groupBy("bucket")
        )
        lexicon = store(
            buckets.cogroup(words_by_bucket).applyInArrow(
                _build_lexicon_bucket, _LEXICON_SCHEMA
            )
        )

    tiles = _count_tiles(texts, lexicon, n_buckets)
    return BigramCounts(
        metrics["tokens"],
        metrics["distinct"],
        metrics["text"],
        n_buckets,
        lexicon,
        tiles,
    )


def join_buckets_to_tiles(
    buckets: DataFrame, n_buckets: int, context_cols: list, target_cols: list
) -> DataFrame:
    """Return each ``tile`` with the given bucket columns as ``contexts`` and ``dishes`` structs."""
    bucket_pairs = buckets.withColumn(
        "other", explode(sequence(lit(0), lit(n_buckets - 1)))
    )
    bucket = col("bucket")
    other_bucket = col("other").cast("long")
    rows = bucket_pairs.select(
        bucket * n_buckets + other_bucket, struct(*context_cols)
    ).toDF("tile", "contexts")
    columns = bucket_pairs.select(
        other_bucket * n_buckets + bucket, struct(*target_cols)
    ).toDF("tile", "dishes")
    # Force a sort-merge join: Spark's size estimates do not account for the exploded rows.
    return rows.join(columns.hint("merge"), "tile").hint("merge")


class TileVocabulary:
    """The row and column vocabularies of a tile, from a row of ``join_buckets_to_tiles``."""

    def __init__(self, tile: dict[str, Any]):
        self.contexts = unpack(tile["contexts"]["words"])
        self.dishes = unpack(tile["dishes"]["words"])

    def cells(
        self, contexts: pa.DictionaryArray, targets: pa.DictionaryArray
    ) -> np.ndarray:
        """Return the cell index of each (context, target) bigram."""

        def lookup_indices(
            words: pa.DictionaryArray, vocabulary: pa.Array
        ) -> np.ndarray:
            indices = pc.index_in(words.dictionary, vocabulary).fill_null(
                len(vocabulary)
            )
            return indices.to_numpy()[words.indices.to_numpy()]

        width = np.int64(len(self.dishes) + 1)
        return lookup_indices(contexts, self.contexts) * width + lookup_indices(
            targets, self.dishes
        )


def cell_coordinates(
    cells: np.ndarray, n_targets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Convert cell indices to (row, column). Unknown words map to an extra last row and column."""
    return np.divmod(cells, n_targets + 1)


def decode_cells(packed: bytes) -> np.ndarray:
    """Decode a tile's delta-encoded cells into ascending cell indices."""
    return np.cumsum(unpack(packed))


def _count_tiles(texts: DataFrame, lexicon: DataFrame, n_buckets: int) -> DataFrame:
    sizes = (
        lexicon.select("bucket", "n_tokens")
        .toArrow()
        .sort_by("bucket")["n_tokens"]
        .to_numpy()
    )
    salting = TileSalting(np.outer(sizes, sizes / max(sizes.sum(), 1)).ravel())

    def aggregate_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[KeyedColumns]:
        for bigrams in TokenBigrams.of(batches):
            codes = (
                bigrams.contexts.astype(np.int64) * len(bigrams.words) + bigrams.dishes
            )
            codes, counts = np.unique(codes, return_counts=True)
            contexts, targets = np.divmod(codes, len(bigrams.words))
            hashes = bigrams.lots // n_buckets
            tiles = bigrams.tiles(n_buckets, contexts, targets)
            keys = salting.keys(tiles, hashes[contexts] ^ hashes[targets])
            yield keys, [bigrams.spelled(contexts), bigrams.spelled(targets), counts]

    tile_vocabularies = join_buckets_to_tiles(lexicon, n_buckets, ["words"], ["words"])
    tiles = salting.run(
        tile_vocabularies, texts, aggregate_bigrams, _count_salted_tile, _TILE_SCHEMA
    )
    if salting.counts.max() > 1:
        tiles = tiles.groupBy("tile").applyInArrow(_merge_salted_tiles, _TILE_SCHEMA)
    return store(tiles)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for bigrams in TokenBigrams.of(batches):
        counts = np.bincount(bigrams.dishes)
        yield pa.record_batch(
            {"word": bigrams.words, "lot": bigrams.lots, "count": counts}
        )


def _build_lexicon_bucket(bucket: pa.Table, words: pa.Table) -> pa.Table:
    """Build a lexicon row, sorting frequent words first to keep cell deltas small."""
    words = words.sort_by([("count", "descending"), ("word", "ascending")])
    counts = words["count"].to_numpy()
    packed = {
        "words": serialize_column(arrays.combine_chunks(words["word"])),
        "counts": serialize_column(counts),
    }
    return pa.Table.from_pylist(
        [bucket.to_pylist()[0] | {"n_tokens": counts.sum()} | packed]
    )


def _count_salted_tile(tile: dict[str, Any], bundles: pa.Table) -> pa.Table:
    vocabulary = TileVocabulary(tile)
    partial_counts = (
        (vocabulary.cells(*bigrams), counts) for *bigrams, counts in unbundle(bundles)
    )
    return _sum_tile_counts(tile["tile"], partial_counts)


def _merge_salted_tiles(lanes: pa.Table) -> pa.Table:
    def iter_partial_counts() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for row in lanes.to_pylist():
            singletons = decode_cells(row["once"])
            yield singletons, np.ones_like(singletons)
            yield decode_cells(row["again"]), unpack(row["customers"])

    return _sum_tile_counts(lanes["tile"][0].as_py(), iter_partial_counts())


def _sum_tile_counts(
    number: int, partial_counts: Iterable[tuple[np.ndarray, np.ndarray]]
) -> pa.Table:
    """Aggregate partial (cells, counts) batches into a single row for tile ``number``."""
    cells = np.empty(0, np.int64)
    counts = np.empty(0, np.int64)
    for batch_cells, batch_counts in partial_counts:
        unique_cells, inverse = np.unique(batch_cells, return_inverse=True)
        new_cells = unique_cells[arrays.find_sorted_indices(cells, unique_cells) < 0]
        insert_idx = np.searchsorted(cells, new_cells)
        cells = np.insert(cells, insert_idx, new_cells)
        counts = np.insert(counts, insert_idx, 0)
        np.add.at(counts, np.searchsorted(cells, unique_cells)[inverse], batch_counts)
    row = {
        "tile": number,
        "n_tokens": counts.sum(),
        "once": serialize_column(np.diff(cells[counts == 1], prepend=0)),
        "again": serialize_column(np.diff(cells[counts > 1], prepend=0)),
        "customers": serialize_column(counts[counts > 1]),
    }
    return pa.Table.from_pylist([row])
