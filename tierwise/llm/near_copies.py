"""Near-duplicate detection by Jaccard similarity of word shingle sets.

1. Compute a SuperMinHash signature per text, and collapse documents with identical shingle sets.
2. Split signatures into LSH bands. Documents that match on a band share a *bucket*.
3. Compare each bucket's representative (its smallest id) with the other members on the full shingle
   sets. This connects a large group of duplicates in linear time.
4. If a bucket's other members still span several groups, compare the cross-group pairs in tiles of
   bounded size. If there are many, an exact prefix filter first prunes documents that cannot
   match. No bucket is capped, so no pair that shares a bucket is missed.
5. Run union-find on the verified links to get the groups as connected components.

Shingles are compared by 64-bit fingerprints. Null and empty texts match nothing, and long texts are
never truncated. Rows are deduplicated by id, keeping the greatest text; rows with a null id are not
compared. Other columns are ignored, and empty input produces empty results.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from tierwise.llm.superminhash import (
    compute_band_keys,
    build_shingle_sets,
    compute_signatures,
)
from tierwise.llm.support import arrays
from tierwise.llm.support.components import find_connected_components
from tierwise.llm.support.shipping import ship_library
from tierwise.llm.support.steps import (
    get_unique_documents,
    prepare_join_side,
    deduplicate_by_id,
    temporary_folder,
    prepare_shuffle_join_side,
    store,
    materialize_with_metrics,
)
from tierwise.llm.support.words import iter_chunks

SHINGLES_PER_BLOCK = 250_000
MAX_UNFILTERED_CHALLENGERS = 200

# Fixed per-document overhead, in shingles, to limit how many very short documents fit in a tile.
_DOCUMENT_COST = 200
_SKETCH_SCHEMA = "doc_id long, n_shingles long, set_id binary, buckets array<long>"
_SHINGLE_SCHEMA = "doc_id long, group long, n_shingles long, shingle long"
_TILE_SORT_KEYS = [
    ("challenges", "descending"),
    ("block", "ascending"),
    ("doc_id", "ascending"),
]
_LINK_SCHEMA = "doc_id long, other_id long, similarity double"


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingling, similarity threshold and LSH settings.

    Documents match if their shingles of ``shingle_words`` words have a Jaccard similarity of at
    least ``min_percent`` percent. Bands are as long as possible while keeping the false negative
    probability for a pair at that threshold at or below ``max_miss``.
    """

    shingle_words: int = 5
    min_percent: int = 80
    signature_size: int = 192
    max_miss: float = 1e-6

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.signature_size) < 1
            or not 0 < self.min_percent <= 100
        ):
            raise ValueError(f"nothing can be compared with {self}")

    @property
    def band_size(self) -> int:
        """The number of signature values in a band."""
        n_hashes = self.signature_size
        threshold = self.min_percent / 100
        valid_sizes = (
            n
            for n in range(1, n_hashes + 1)
            if (1 - threshold**n) ** (n_hashes // n) <= self.max_miss
        )
        return max(valid_sizes, default=1)


@dataclass(frozen=True)
class NearDuplicateResult:
    """Near-duplicate groups, and enough verified links between distinct sets to connect each group.

    ``groups`` has ``doc_id``, ``n_shingles``, ``component_id`` (the group's smallest id), ``kept``
    and ``same_as`` (the smallest id with the same shingle set). ``links`` has ``doc_id``,
    ``other_id`` and ``similarity``.
    """

    groups: DataFrame
    links: DataFrame


def find_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> NearDuplicateResult:
    """Assign every document to a group of near-duplicates."""
    spark = documents.sparkSession
    texts = get_unique_documents(documents)
    ship_library(spark)
    sketches = _with_canonical_id(
        store(texts.mapInArrow(partial(_compute_sketches, similarity), _SKETCH_SCHEMA))
    )

    with temporary_folder(spark) as temp_dir:
        members = store(_find_shared_buckets(sketches, temp_dir), temp_dir)
        candidate_ids = prepare_join_side(members.select("doc_id").distinct(), temp_dir)
        texts = store(texts.join(candidate_ids, "doc_id", "semi"), temp_dir)

        links = store(
            _verify_candidate_pairs(
                _build_representative_pools(members), texts, similarity, temp_dir
            )
        )
        roots = find_connected_components(links.select("doc_id", "other_id"))
        cross_group_pools, metrics = materialize_with_metrics(
            _build_cross_group_pools(members, roots, temp_dir),
            temp_dir,
            size=count("*"),
        )
        if metrics["size"]:
            cross_group_pools = _prune_large_pools(
                cross_group_pools, texts, similarity, temp_dir
            )
            links = links.union(
                store(
                    _verify_candidate_pairs(
                        cross_group_pools, texts, similarity, temp_dir
                    )
                )
            )
            roots = find_connected_components(links.select("doc_id", "other_id"))

    component_id = coalesce("root", "same_as")
    groups = sketches.join(roots.toDF("same_as", "root"), "same_as", "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        (col("doc_id") == component_id).alias("kept"),
        "same_as",
    )
    return NearDuplicateResult(groups, links)


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the row with the smallest id in each group and all rows with a null id, unchanged."""
    duplicate_ids = (
        find_near_duplicates(documents, similarity)
        .groups.filter("NOT kept")
        .select("doc_id")
    )
    duplicate_ids = prepare_join_side(duplicate_ids)
    unique_docs = deduplicate_by_id(documents, "doc_id", ["text"])
    deduplicated = unique_docs.join(
        duplicate_ids, unique_docs["doc_id"] == duplicate_ids["doc_id"], "anti"
    )
    return deduplicated.union(documents.filter("doc_id IS NULL"))


def _compute_sketches(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        shingles, bounds = build_shingle_sets(chunk["text"], similarity.shingle_words)
        signatures = compute_signatures(shingles, bounds, similarity.signature_size)
        band_keys = compute_band_keys(signatures, similarity.band_size)
        sizes = np.diff(bounds)
        digests = [
            hashlib.sha256(shingles[a:b]).digest()[:16] for a, b in pairwise(bounds)
        ]
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_shingles": sizes,
                "set_id": pa.array(digests, pa.binary()),
                "buckets": arrays.to_list_array(
                    band_keys.ravel(), np.arange(len(bounds)) * band_keys.shape[1]
                ),
            }
        )


def _with_canonical_id(sketches: DataFrame) -> DataFrame:
    by_set = sketches.filter("n_shingles > 0").groupBy("set_id")
    duplicate_sets = by_set.agg(
        F.min("doc_id").alias("same_as"), count("*").alias("n")
    ).filter("n > 1")
    joined = sketches.join(
        prepare_join_side(duplicate_sets.drop("n")), "set_id", "left"
    )
    return joined.withColumn("same_as", coalesce("same_as", "doc_id"))


def _find_shared_buckets(sketches: DataFrame, temp_dir: str) -> DataFrame:
    """Return a row per distinct set in each shared bucket, with its smallest id as ``first``."""
    entries = sketches.filter("n_shingles > 0 AND doc_id = same_as").select(
        "doc_id", "n_shingles", explode("buckets").alias("bucket")
    )
    buckets = entries.groupBy("bucket").agg(
        F.min("doc_id").alias("first"), count("*").alias("n")
    )
    return entries.join(
        prepare_join_side(buckets.filter("n > 1").drop("n"), temp_dir), "bucket"
    )


def _build_representative_pools(members: DataFrame) -> DataFrame:
    """Build candidate pools that compare each representative with its buckets' other members."""
    entries = members.withColumns({"pool": col("first"), "group": col("doc_id")})
    return _build_candidate_pools(entries, col("doc_id") == col("pool"))


def _build_cross_group_pools(
    members: DataFrame, roots: DataFrame, temp_dir: str
) -> DataFrame:
    """Build candidate pools for buckets that may still contain a cross-group match.

    Buckets with the same largest group are merged into one pool, since their members mostly
    overlap. That group's own documents need not be compared with each other, so only the other
    documents are marked as probes (``challenges``).
    """
    entries = members.filter("doc_id != first").join(
        roots.toDF("doc_id", "root"), "doc_id", "left"
    )
    entries = entries.withColumn("group", coalesce("root", "doc_id"))
    largest_group = min_by("group", struct(-col("count"), "group")).alias("pool")
    mixed_buckets = entries.groupBy("bucket", "group").count().groupBy("bucket")
    mixed_buckets = (
        mixed_buckets.agg(largest_group, count("*").alias("n"))
        .filter("n > 1")
        .drop("n")
    )
    return _build_candidate_pools(
        entries.join(prepare_join_side(mixed_buckets, temp_dir), "bucket"),
        col("group") != col("pool"),
    )


def _build_candidate_pools(entries: DataFrame, is_probe: Column) -> DataFrame:
    buckets = collect_set("bucket").alias("buckets")
    members = entries.groupBy("pool", "doc_id", "group", "n_shingles").agg(buckets)
    return members.withColumn("challenges", is_probe)


def _prune_large_pools(
    pools: DataFrame, texts: DataFrame, similarity: SimilarityConfig, temp_dir: str
) -> DataFrame:
    """In pools with many probe documents, keep only the members that may match another group."""
    probe_counts = pools.filter("challenges").groupBy("pool").count()
    large_pools = prepare_join_side(
        probe_counts.filter(col("count") > MAX_UNFILTERED_CHALLENGERS), temp_dir
    )
    if large_pools.isEmpty():
        return pools
    members = pools.join(large_pools, "pool", "semi")
    candidates = (
        members.select("doc_id", "group", "n_shingles").distinct().join(texts, "doc_id")
    )
    filtered_ids = prepare_join_side(
        _apply_prefix_filter(candidates, similarity, temp_dir), temp_dir
    )
    small_pools = pools.join(large_pools, "pool", "anti")
    return members.join(filtered_ids, "doc_id", "semi").unionByName(small_pools)


def _apply_prefix_filter(
    candidates: DataFrame, similarity: SimilarityConfig, temp_dir: str
) -> DataFrame:
    """Return the ids that pass the prefix filter (Chaudhuri et al., 2006) against another group.

    A set's *prefix* is its k + 1 rarest shingles, where k is the most that a matching set can lack.
    Matching sets have overlapping prefixes. Documents that share only a common passage do not.
    """

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            fingerprints, bounds = build_shingle_sets(
                chunk["text"], similarity.shingle_words
            )
            rows = chunk.drop_columns("text").take(
                arrays.parent_indices(np.diff(bounds))
            )
            yield rows.append_column("shingle", pa.array(fingerprints.view(np.int64)))

    shingles = store(candidates.mapInArrow(explode_shingles, _SHINGLE_SCHEMA), temp_dir)
    rarity_rank = row_number().over(
        Window.partitionBy("doc_id").orderBy("count", "shingle")
    )
    prefixes = store(
        shingles.join(
            prepare_shuffle_join_side(shingles.groupBy("shingle").count(), temp_dir),
            "shingle",
        )
        .withColumn("rarer", (rarity_rank - 1).cast("long"))
        .filter(
            f"count > 1 AND 100 * rarer <= {100 - similarity.min_percent} * n_shingles"
        )
        .select("doc_id", "group", "shingle"),
        temp_dir,
    )
    shingle_stats = prefixes.groupBy("shingle").agg(
        (F.min("group") != F.max("group")).alias("differ")
    )
    cross_group_shingles = prepare_shuffle_join_side(
        shingle_stats.filter("differ"), temp_dir
    )
    return (
        prefixes.join(cross_group_shingles, "shingle", "semi")
        .select("doc_id")
        .distinct()
    )


def _verify_candidate_pairs(
    pools: DataFrame, texts: DataFrame, similarity: SimilarityConfig, temp_dir: str
) -> DataFrame:
    """Compare each probe document (``challenges``) with pool members that share a bucket with it.

    A pool's probes are hash-partitioned into the first blocks and its other members into the last,
    with one block in common. A *tile* pairs a probe block with itself or with a later block.
    """

    def count_blocks(condition: Column) -> Column:
        cost = F.sum(when(condition, col("n_shingles") + _DOCUMENT_COST))
        return greatest(
            least(ceil(cost / SHINGLES_PER_BLOCK), count_if(condition)), lit(1)
        )

    is_probe = col("challenges")
    n_probe_blocks = col("front")
    n_other_blocks = col("back")
    block_counts = pools.groupBy("pool").agg(
        count_blocks(is_probe).alias("front"), count_blocks(~is_probe).alias("back")
    )
    doc_hash = xxhash64("doc_id")
    block = when(is_probe, pmod(doc_hash, n_probe_blocks)).otherwise(
        n_probe_blocks - 1 + pmod(doc_hash, n_other_blocks)
    )
    last_partner = when(is_probe, n_probe_blocks + n_other_blocks - 2).otherwise(
        n_probe_blocks - 1
    )
    return (
        pools.join(
            prepare_join_side(block_counts.filter("front > 1 OR back > 1"), temp_dir),
            "pool",
            "left",
        )
        .fillna({"front": 1, "back": 1})
        .join(texts, "doc_id")
        .withColumn("block", block)
        .withColumn("partner", explode(sequence(lit(0), last_partner)))
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
        .groupBy("pool", "low", "high")
        .applyInArrow(lambda tile: _find_links_in_tile(similarity, tile), _LINK_SCHEMA)
    )


def _find_links_in_tile(similarity: SimilarityConfig, tile: pa.Table) -> pa.Table:
    """Return enough links to connect a tile's matches, skipping pairs already in the same group."""
    tile = tile.sort_by(_TILE_SORT_KEYS)
    ids, blocks, groups = (
        tile[name].to_numpy().copy() for name in ("doc_id", "block", "group")
    )
    probes = np.flatnonzero(
        tile["challenges"].to_numpy() & (blocks == tile["low"][0].as_py())
    )
    high_block_rows = np.flatnonzero(blocks == tile["high"][0].as_py())
    bucket_index = _SetIntersectionIndex(*arrays.flatten_list_array(tile["buckets"]))
    shingle_index = _SetIntersectionIndex(
        *build_shingle_sets(tile["text"], similarity.shingle_words)
    )

    links = []
    for probe in probes:
        candidates = high_block_rows[
            (high_block_rows > probe) & (groups[high_block_rows] != groups[probe])
        ]
        candidates = candidates[bucket_index.shared(probe, candidates) > 0]
        intersection_sizes = shingle_index.shared(probe, candidates)
        union_sizes = (
            shingle_index.sizes[probe]
            + shingle_index.sizes[candidates]
            - intersection_sizes
        )
        matches = np.flatnonzero(
            100 * intersection_sizes >= similarity.min_percent * union_sizes
        )
        matched_groups, first_indices = np.unique(
            groups[candidates[matches]], return_index=True
        )
        links += [
            (ids[probe], ids[candidates[i]], intersection_sizes[i] / union_sizes[i])
            for i in matches[first_indices]
        ]
        groups[np.isin(groups, matched_groups)] = groups[probe]

    link_records = np.array(
        links, [("doc_id", "i8"), ("other_id", "i8"), ("similarity", "f8")]
    )
    return pa.table({name: link_records[name] for name in link_records.dtype.names})


class _SetIntersectionIndex:
    """An index of integer sets for computing one-to-many intersection sizes."""

    def __init__(self, elements: np.ndarray | pa.Array, bounds: np.ndarray):
        self.sizes = np.diff(bounds)
        self._starts = bounds[:-1]
        self._codes = pa.array(elements).dictionary_encode().indices.to_numpy()
        self._holder = np.full(len(self._codes), -1)

    def shared(self, one: int, others: np.ndarray) -> np.ndarray:
        """Return the intersection size of the set at index ``one`` with each set in ``others``."""
        self._holder[self._codes[self._starts[one] :][: self.sizes[one]]] = one
        codes = self._codes[
            arrays.concat_ranges(self._starts[others], self.sizes[others])
        ]
        return arrays.count_true_per_list(
            self._holder[codes] == one, arrays.lengths_to_bounds(self.sizes[others])
        )
