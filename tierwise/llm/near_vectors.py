"""Group near-duplicate embeddings by cosine similarity, using a single-layer proximity graph.

1. Deduplicate identical vectors and assign each to its nearest cells (its *home cells*), so cells
   overlap. Large cells are split into multiple shards.
2. Build a robust-pruned graph per shard, then merge each vector's adjacency lists across shards.
3. For each vector, *probe* its nearest cells and the home cells of its in-range graph neighbours.
   The search traverses the merged graph from the medoids and the vector's own neighbours, and
   expands until no new node is in range. The probe count grows with the number of cells, so that an
   isolated pair right at the similarity threshold is still compared in some cell.
4. Verify candidates in double precision. Each pair is counted for both endpoints in one canonical
   cell, so tasks return counts and spanning edges rather than every pair of a large group.
5. Audit recall by comparing a sample against all other vectors. The sample grows until it has
   enough low-degree vectors, whose links are the easiest to miss, or covers all vectors. If overall
   or low-degree recall is below target, retry with twice the probe count and beam width.

Null vectors, zero vectors and vectors with null or non-finite elements are never linked. Only
vectors of the same dimension are compared. Rows with a null id are dropped, and duplicate ids are
deduplicated by keeping the greatest vector. Other columns are ignored, and empty input produces an
empty result.
"""

from __future__ import annotations

import math
import warnings
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_union,
    arrow_udf,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    exists,
    explode,
    flatten,
    forall,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    when,
    xxhash64,
    zeroifnull,
)

from tierwise.llm.proximity_graph import ProximityGraph, to_padded_matrix
from tierwise.llm.support import arrays
from tierwise.llm.support.components import find_connected_components, union_find
from tierwise.llm.support.shipping import ship_library
from tierwise.llm.support.steps import (
    prepare_join_side,
    deduplicate_by_id,
    store,
    materialize_with_metrics,
)
from tierwise.llm.vector_cells import ProductQuantizer

# Also expand nodes this far below the threshold, since they can lead to in-range nodes.
_SLACK = 0.03
_SENTINEL_ID = np.iinfo(np.int64).max
_SEARCH_RESULT_SCHEMA = "vec_id long, n_links long, root long"
_LOW_DEGREE_THRESHOLD = 3
_MIN_PROBES = 5
# Fraction of the allowed misses (1 - min_recall) budgeted for pairs that share no cell.
_CELL_MISS_BUDGET = 0.2
_CALIBRATION_PAIRS = 4096
_AUDIT_BATCH_SIZE = 16_384
_TILE_SIZE = 512


@dataclass(frozen=True)
class GraphIndexConfig:
    """Settings for building, searching and auditing the graph index.

    Cells are fitted on at most ``fit_sample`` vectors and target ``cell_size`` vectors each; shards
    hold up to about three times that. If ``probes`` is unset, it is tuned to the fitted cells. The
    audit samples at least ``audit_sample`` vectors and an ``audit_share`` fraction of the total,
    and continues until it has ``audit_evidence`` low-degree vectors; if the table has fewer, it
    compares all pairs. The search is widened up to ``max_widenings`` times to reach ``min_recall``.
    """

    cell_size: int = 1024
    homes: int = 2
    probes: int | None = None
    degree: int = 24
    alpha: float = 1.2
    build_beam: int = 32
    beam: int = 16
    fit_sample: int = 20_000
    audit_sample: int = 1000
    min_recall: float = 0.95
    max_widenings: int = 3
    audit_share: float = 0.01
    audit_evidence: int = 400


@dataclass(frozen=True)
class NearVectorResult:
    """Near-duplicate groups, with recall measured on a sufficient sample or the whole table.

    ``groups`` has ``vec_id``, ``n_links`` (number of directly linked vectors), ``component_id``
    (the smallest id in the connected component) and ``kept``. ``graph`` has the ``vec_id`` and the
    merged ``neighbours`` of each indexed vector.
    """

    groups: DataFrame
    graph: DataFrame
    recall: float


def find_near_vectors(
    embeddings: DataFrame,
    min_cosine: float = 0.9,
    index: GraphIndexConfig = GraphIndexConfig(),
) -> NearVectorResult:
    """Link ``embedding`` pairs by approximate search; pairs below ``min_cosine`` never link."""
    if not -1 <= min_cosine <= 1:
        raise ValueError("a cosine lies between -1 and 1")
    spark = embeddings.sparkSession
    ship_library(spark)
    rows = embeddings.select(
        col("vec_id").cast("long"), col("embedding").alias("vector")
    )
    rows = deduplicate_by_id(rows, "vec_id", ["vector"])
    is_finite = forall("vector", lambda x: F.abs(x.cast("double")) < float("inf"))
    valid = rows.filter(is_finite & exists("vector", lambda x: x != 0)).groupBy(
        "vector"
    )
    points = store(
        valid.agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
    )

    searches = [
        _search_with_recall_audit(
            points.filter(F.size("vector") == dim), n_points, min_cosine, index
        )
        for dim, n_points in points.groupBy(F.size("vector"))
        .count()
        .filter("count > 1")
        .collect()
    ]
    graphs, matches, recalls = zip(_empty_search_result(spark), *searches, strict=True)
    recall = min(recalls)
    if recall < index.min_recall:
        warnings.warn(
            f"recall is {recall:.3f} even with the widest search", stacklevel=2
        )
    groups = _assign_groups(rows, points, reduce(DataFrame.union, matches))
    return NearVectorResult(groups, reduce(DataFrame.union, graphs), recall)


def _empty_search_result(spark: SparkSession) -> tuple[DataFrame, DataFrame, float]:
    empty = spark.range(0).selectExpr(
        "id vec_id", "array(id) neighbours", "id n_links", "id root"
    )
    return empty.select("vec_id", "neighbours"), empty.drop("neighbours"), 1.0


def _assign_groups(rows: DataFrame, points: DataFrame, matches: DataFrame) -> DataFrame:
    duplicates = prepare_join_side(
        points.filter("copies > 1").withColumnRenamed("vec_id", "point")
    )
    counts = prepare_join_side(
        matches.groupBy("vec_id").agg(F.sum("n_links")).toDF("point", "found")
    )
    roots = find_connected_components(
        matches.filter("vec_id != root").select("vec_id", "root")
    )
    n_links = zeroifnull("found") + zeroifnull(col("copies") - 1)
    return (
        rows.join(duplicates, "vector", "left")
        .withColumn("point", coalesce("point", "vec_id"))
        .join(counts, "point", "left")
        .join(roots.toDF("point", "root"), "point", "left")
        .withColumns({"n_links": n_links, "component_id": coalesce("root", "point")})
        .selectExpr(
            "vec_id", "n_links", "component_id", "vec_id = component_id AS kept"
        )
    )


def _search_with_recall_audit(
    points: DataFrame, n_points: int, min_cosine: float, index: GraphIndexConfig
) -> tuple[DataFrame, DataFrame, float]:
    """Index and search distinct vectors of one dimension; return the graph, matches and recall."""
    n_cells = n_points * index.homes / index.cell_size
    quantizer = ProductQuantizer.fit(
        _sample_unit_vectors(points, n_points, index.fit_sample, xxhash64("vec_id")),
        n_cells,
    )
    if index.probes is None:
        # Sample independently: the training vectors fit their cells too well and would bias tuning.
        tuning_sample = _sample_unit_vectors(
            points, n_points, _CALIBRATION_PAIRS, xxhash64("vec_id", lit("probes"))
        )
        index = replace(
            index, probes=_tune_probe_count(quantizer, tuning_sample, min_cosine, index)
        )
    graph = store(_build_merged_graph(points, quantizer, min_cosine, index))
    ground_truth = _sample_ground_truth(points, n_points, min_cosine, index)

    for _ in range(index.max_widenings + 1):
        matches = store(_search(graph, quantizer, min_cosine, index))
        recall = _compute_recall(matches, ground_truth)
        if recall >= index.min_recall:
            break
        index = replace(index, probes=2 * index.probes, beam=2 * index.beam)
    return graph.select("vec_id", "neighbours"), matches, recall


def _sample_unit_vectors(
    points: DataFrame, n_points: int, size: int, row_hash: Column
) -> np.ndarray:
    """Return up to ``size`` unit vectors, sampled and ordered by ``row_hash``."""
    sample = (
        points.filter(pmod(row_hash, lit(n_points)) < 2 * size + 100)
        .orderBy(row_hash)
        .limit(size)
    )
    return _normalize_vectors(sample.toArrow()["vector"])


def _tune_probe_count(
    quantizer: ProductQuantizer,
    sample: np.ndarray,
    min_cosine: float,
    index: GraphIndexConfig,
) -> int:
    """Estimate the probe count needed to find random synthetic neighbours at ``min_cosine``."""
    if len(quantizer) <= _MIN_PROBES or sample.shape[1] == 1:
        return _MIN_PROBES
    anchors = sample[np.arange(_CALIBRATION_PAIRS) % len(sample)]
    orthogonal = np.random.default_rng(len(sample)).normal(size=anchors.shape)
    orthogonal -= anchors * (orthogonal * anchors).sum(axis=1, keepdims=True)
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    neighbours = min_cosine * anchors + math.sqrt(
        1 - min_cosine**2
    ) * orthogonal.astype(np.float32)

    def is_home_probed(
        queries: np.ndarray, targets: np.ndarray, n_probes: int
    ) -> np.ndarray:
        home_cells = quantizer.nearest(targets, index.homes)
        return (
            quantizer.nearest(queries, n_probes)[:, :, None] == home_cells[:, None, :]
        ).any(axis=(1, 2))

    n_probes = _MIN_PROBES
    while n_probes < len(quantizer):
        is_hit = is_home_probed(anchors, neighbours, n_probes) | is_home_probed(
            neighbours, anchors, n_probes
        )
        if np.mean(~is_hit) <= _CELL_MISS_BUDGET * (1 - index.min_recall):
            break
        n_probes += n_probes // 4
    return n_probes


def _build_merged_graph(
    points: DataFrame,
    quantizer: ProductQuantizer,
    min_cosine: float,
    index: GraphIndexConfig,
) -> DataFrame:
    """Add ``homes``, ``neighbours`` and ``onward`` (the home cells of in-range neighbours)."""
    assigned = store(points.withColumn("homes", _nearest_cells(quantizer, index.homes)))
    members = assigned.withColumn("cell", explode("homes"))
    shard_counts = members.groupBy("cell").agg(
        _parts(F.count("*"), 3 * index.cell_size).alias("shards")
    )
    adjacency_lists = (
        members.join(prepare_join_side(shard_counts), "cell")
        .withColumn("shard", pmod(xxhash64("vec_id"), "shards"))
        .groupBy("cell", "shard")
        .applyInArrow(
            lambda shard: _build_shard(shard, min_cosine, index),
            "vec_id long, neighbours array<long>, onward array<long>",
        )
    )
    merge_exprs = (
        sort_array(array_distinct(flatten(collect_list(name)))).alias(name)
        for name in ("neighbours", "onward")
    )
    return assigned.join(adjacency_lists.groupBy("vec_id").agg(*merge_exprs), "vec_id")


def _build_shard(
    shard: pa.Table, min_cosine: float, index: GraphIndexConfig
) -> pa.Table:
    shard = shard.sort_by("vec_id")
    ids = shard["vec_id"].to_numpy()
    vectors = _normalize_vectors(shard["vector"])
    graph = ProximityGraph.build(vectors, index.degree, index.build_beam, index.alpha)
    is_edge = graph.neighbours >= 0
    cosines = np.stack(
        [(vectors * vectors[targets]).sum(axis=1) for targets in graph.neighbours.T], 1
    )
    is_close = is_edge & (cosines >= min_cosine)
    home_cells = _to_matrix(shard["homes"])
    onward_bounds = arrays.lengths_to_bounds(is_close.sum(axis=1)) * home_cells.shape[1]
    neighbour_bounds = arrays.lengths_to_bounds(is_edge.sum(axis=1))
    return pa.table(
        {
            "vec_id": ids,
            "neighbours": arrays.to_list_array(
                ids[graph.neighbours[is_edge]], neighbour_bounds
            ),
            "onward": arrays.to_list_array(
                home_cells[graph.neighbours[is_close]].ravel(), onward_bounds
            ),
        }
    )


def _search(
    graph: DataFrame,
    quantizer: ProductQuantizer,
    min_cosine: float,
    index: GraphIndexConfig,
) -> DataFrame:
    """Search the probed cells, with one cell shard and one bounded batch of queries per task."""
    probes = array_union(
        concat("homes", "onward"), _nearest_cells(quantizer, index.probes)
    )
    probe_rows = store(graph.withColumn("probes", probes).drop("onward"))
    probe_rows = probe_rows.withColumn("cell", explode("probes"))
    is_home = array_contains("homes", col("cell"))
    id_hash = xxhash64("vec_id")
    split_counts = probe_rows.groupBy("cell").agg(
        _parts(count_if(is_home), 3 * index.cell_size).alias("shards"),
        _parts(F.count("*"), 8 * index.cell_size).alias("batches"),
    )
    probe_rows = probe_rows.join(
        prepare_join_side(split_counts.filter("shards > 0")), "cell"
    )

    def explode_range(count_col: str) -> Column:
        return explode(sequence(lit(0), col(count_col) - 1))

    members = probe_rows.filter(is_home).withColumn("batch", explode_range("batches"))
    members = members.withColumns(
        {"shard": pmod(id_hash, "shards"), "asks": lit(False)}
    )
    queries = probe_rows.withColumn("shard", explode_range("shards"))
    queries = queries.withColumns(
        {"batch": pmod(id_hash, "batches"), "asks": lit(True)}
    )
    tasks = members.unionByName(queries).groupBy("cell", "shard", "batch")
    return tasks.applyInArrow(
        lambda rows: _search_shard(rows, min_cosine, index.beam), _SEARCH_RESULT_SCHEMA
    )


def _search_shard(rows: pa.Table, min_cosine: float, beam_width: int) -> pa.Table:
    """Return the link count and union-find root of each vector with links counted in this task."""
    rows = rows.sort_by([("asks", "ascending"), ("vec_id", "ascending")])
    ids = rows["vec_id"].to_numpy()
    copies = rows["copies"].to_numpy()
    counts = np.zeros(len(rows), np.int64)
    roots = np.arange(len(rows))
    for queries, members in _iter_verified_pairs(rows, min_cosine, beam_width):
        np.add.at(counts, queries, copies[members])
        np.add.at(counts, members, copies[queries])
        roots = union_find(len(rows), roots[queries], roots[members])[roots]
    return pa.table({"vec_id": ids, "n_links": counts, "root": ids[roots]}).filter(
        counts > 0
    )


def _iter_verified_pairs(
    rows: pa.Table, min_cosine: float, beam_width: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of verified (query, member) pairs. Member rows must come first."""
    n_members = np.count_nonzero(~rows["asks"].to_numpy())
    if not n_members:
        return
    ids = rows["vec_id"].to_numpy()
    unit_vectors = _normalize_vectors(rows["vector"])
    exact_vectors = _rescale_vectors(rows["vector"])
    norms = np.linalg.norm(exact_vectors, axis=1)
    cell = rows["cell"][0].as_py()
    home_cells = _to_matrix(rows["homes"])
    probes = to_padded_matrix(*arrays.flatten_list_array(rows["probes"]))

    neighbour_ids, bounds = arrays.flatten_list_array(rows["neighbours"])
    indices = arrays.find_sorted_indices(ids[:n_members], neighbour_ids)
    adjacency = to_padded_matrix(
        indices[indices >= 0],
        arrays.lengths_to_bounds(arrays.count_true_per_list(indices >= 0, bounds)),
    )
    graph = ProximityGraph(unit_vectors[:n_members], adjacency[:n_members])

    queries = unit_vectors[n_members:]
    entry_points = adjacency[n_members:]
    for query_idx, member_idx in graph.range_search(
        queries, entry_points, beam_width, min_cosine - _SLACK
    ):
        query_idx = query_idx + n_members
        is_canonical = _is_canonical_search(
            cell, ids, home_cells, probes, query_idx, member_idx
        )
        query_idx = query_idx[is_canonical]
        member_idx = member_idx[is_canonical]
        dot_products = np.einsum(
            "nd,nd->n", exact_vectors[query_idx], exact_vectors[member_idx]
        )
        cosines = dot_products / (norms[query_idx] * norms[member_idx])
        yield query_idx[cosines >= min_cosine], member_idx[cosines >= min_cosine]


def _is_canonical_search(
    cell: int,
    ids: np.ndarray,
    home_cells: np.ndarray,
    probes: np.ndarray,
    query_idx: np.ndarray,
    member_idx: np.ndarray,
) -> np.ndarray:
    """Return a mask of the pairs this search should count, so that no pair is counted twice.

    Prefer a shared home cell, where searches are most reliable. Break ties by the lower cell, then
    the lower id.
    """
    unshared_penalty = 1 << 48

    def get_best_cell_rank(source: np.ndarray, target: np.ndarray) -> np.ndarray:
        target_cells = home_cells[target]
        is_probed = (target_cells[:, :, None] == probes[source][:, None, :]).any(axis=2)
        is_shared = (target_cells[:, :, None] == home_cells[source][:, None, :]).any(
            axis=2
        )
        return np.where(
            is_probed, target_cells + unshared_penalty * ~is_shared, _SENTINEL_ID
        ).min(axis=1)

    forward = get_best_cell_rank(query_idx, member_idx)
    reverse = get_best_cell_rank(member_idx, query_idx)
    return (forward % unshared_penalty == cell) & (
        (forward < reverse) | (forward == reverse) & (ids[query_idx] < ids[member_idx])
    )


def _sample_ground_truth(
    points: DataFrame, n_points: int, min_cosine: float, index: GraphIndexConfig
) -> DataFrame:
    """Compute exact link counts for random batches until the sample suffices or none remain."""
    hash_bucket = pmod(xxhash64("vec_id", lit("audit")), lit(n_points))
    min_sample_size = max(
        index.audit_sample, math.ceil(n_points * index.audit_share), 1
    )
    ground_truth, offset, n_low_degree = None, 0, 0
    while offset < n_points and (
        offset < min_sample_size or n_low_degree < index.audit_evidence
    ):
        batch_size = min(max(min_sample_size, 3 * offset), _AUDIT_BATCH_SIZE)
        batch = points.filter(
            hash_bucket.between(offset, offset + batch_size - 1)
        ).toArrow()
        offset += batch_size
        if len(batch):
            counts = _count_links_brute_force(points, batch, min_cosine)
            ground_truth, metrics = materialize_with_metrics(
                counts if ground_truth is None else ground_truth.union(counts),
                evidence=count_if("has_few"),
            )
            n_low_degree = metrics["evidence"]
        else:
            min_sample_size += batch_size
    return ground_truth


def _count_links_brute_force(
    points: DataFrame, sample: pa.Table, min_cosine: float
) -> DataFrame:
    """Compute ``true_links`` and ``has_few`` by brute force for each sampled vector with links."""
    ids = sample["vec_id"].to_numpy()
    targets = _normalize_vectors(sample["vector"], np.float64)

    def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        link_counts, degrees = np.zeros((2, len(ids)), np.int64)
        for tile in (
            b[offset : offset + _TILE_SIZE]
            for b in batches
            for offset in range(0, len(b), _TILE_SIZE)
        ):
            unit_vectors = _normalize_vectors(tile["vector"], np.float64)
            tile_ids = tile["vec_id"].to_numpy()
            copies = tile["copies"].to_numpy()
            for start in range(0, len(ids), _TILE_SIZE):
                is_near = (
                    targets[start : start + _TILE_SIZE] @ unit_vectors.T >= min_cosine
                )
                target_idx, row_idx = np.divmod(np.flatnonzero(is_near), len(tile))
                is_other = ids[start + target_idx] != tile_ids[row_idx]
                np.add.at(
                    link_counts, start + target_idx[is_other], copies[row_idx[is_other]]
                )
                np.add.at(degrees, start + target_idx[is_other], 1)
        result = pa.record_batch(
            {"vec_id": ids, "links": link_counts, "partners": degrees}
        )
        yield result.filter(link_counts > 0)

    counts = points.mapInArrow(count_links, "vec_id long, links long, partners long")
    return counts.groupBy("vec_id").agg(
        F.sum("links").alias("true_links"),
        (F.sum("partners") <= _LOW_DEGREE_THRESHOLD).alias("has_few"),
    )


def _compute_recall(matches: DataFrame, ground_truth: DataFrame) -> float:
    """Return the minimum of overall recall, mean per-vector recall and mean low-degree recall.

    An audit that found no links has covered the whole table, so nothing was missed and recall is 1.
    """
    counts = matches.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    true_positives = least(zeroifnull("n_links"), "true_links")
    vector_recall = true_positives / col("true_links")
    worst_recall = least(
        F.sum(true_positives) / F.sum("true_links"),
        avg(vector_recall),
        avg(when(col("has_few"), vector_recall)),
    )
    return (
        ground_truth.join(counts, "vec_id", "left")
        .agg(coalesce(worst_recall, lit(1.0)))
        .first()[0]
    )


def _nearest_cells(quantizer: ProductQuantizer, k: int) -> Column:
    @arrow_udf("array<long>")
    def nearest(vectors: pa.Array) -> pa.Array:
        cells = quantizer.nearest(_normalize_vectors(vectors), k)
        return arrays.to_list_array(
            cells.ravel(), np.arange(len(cells) + 1) * cells.shape[1]
        )

    return nearest("vector")


def _parts(count: Column, size: int) -> Column:
    return ceil(count / size)


def _to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return arrays.flatten_list_array(lists)[0].reshape(len(lists), -1)


def _rescale_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Cast to float64 and scale by a power of two to avoid overflow or underflow when squaring."""
    values = _to_matrix(vectors).astype(np.float64)
    return np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])


def _normalize_vectors(
    vectors: pa.Array | pa.ChunkedArray, dtype: type = np.float32
) -> np.ndarray:
    values = _rescale_vectors(vectors)
    return (values / np.linalg.norm(values, axis=1, keepdims=True)).astype(dtype)
