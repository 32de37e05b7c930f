"""A low-dimensional approximate nearest-neighbour join with an error bound and no cross join.

The targets are recursively split into a tree of bounding boxes, which every query traverses level
by level. Each box supplies one sample point as a candidate match, and is expanded only if it could
contain a point that improves on the best match so far by more than the tolerance. The number of
such boxes of a given size depends on the tolerance and the dimensionality, not on the row count,
but it can be hundreds. So only boxes that are too large for one task are expanded with joins. A
smaller box is cogrouped with the queries that reach it and searched in memory, so the rest of the
traversal produces no rows for Spark to sort and spill.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode_outer, expr, inline

from tierwise.functions.formulas import is_finite
from tierwise.operators.lookup import Lookup, total_bytes
from tierwise.sources.scratch import checkpoint_with_metrics, stage

POINTS_PER_TASK = 250_000
QUERIES_PER_SHARD = 10_000
_QUERY_BATCH_SIZE = 256


def with_nearest_neighbour(
    queries: DataFrame,
    targets: DataFrame,
    group_cols: Sequence[str],
    axes: Sequence[str],
    key: str,
    tolerance: float,
) -> DataFrame:
    """Add ``match_key`` and ``distance`` for an approximate nearest target in the query's group.

    ``match_key`` is the target's ``key``. ``distance`` is the exact Euclidean distance to it over
    the finite ``axes``, and is at most ``1 + tolerance`` times the distance to the nearest target.
    Both columns are null if the group has no target.
    """
    query_cols = [*axes, *group_cols]
    sample_distance_sql = _euclidean_norm_sql(
        [f"{axis} - sample.{axis}" for axis in axes]
    )
    box_distance_sql = _euclidean_norm_sql(
        [f"greatest({axis}_low - {axis}, {axis} - {axis}_high, 0D)" for axis in axes]
    )
    candidate_sql = f"IF(sample IS NULL, NULL, struct({sample_distance_sql} AS distance, sample.match_key))"
    unpruned_boxes_sql = (
        f"filter(boxes, b -> b.gap * {1 + tolerance!r}D < best.distance)"
    )
    no_match_sql = "CAST(NULL AS STRUCT<distance: DOUBLE, match_key: BIGINT>) AS best"

    search_state = (
        queries.select(*query_cols)
        .distinct()
        .selectExpr("*", no_match_sql, "array('') AS large")
    )
    candidate_dfs = []
    for level, points in _build_tree_levels(targets, group_cols, axes, key):
        frontier = search_state.select(
            *query_cols, "best", explode_outer("large").alias("parent")
        )
        search_state = stage(
            level.join(frontier if level.is_small else stage(frontier), "left")
            .groupBy(*query_cols)
            .agg(
                expr(f"min(least(best, {candidate_sql})) AS best"),
                expr(
                    f"collect_list(IF(size > 1, struct(box, size, {box_distance_sql} gap), NULL)) boxes"
                ),
            )
            .selectExpr(
                *query_cols,
                "best",
                f"filter({unpruned_boxes_sql}, b -> b.size > {POINTS_PER_TASK}).box AS large",
                f"filter({unpruned_boxes_sql}, b -> b.size <= {POINTS_PER_TASK}) AS small",
            )
        )
        box_queries = search_state.select(*query_cols, inline("small")).drop("gap")
        candidate_dfs.append(
            _search_boxes(box_queries, points, [*group_cols, "box"], axes, tolerance)
        )
    candidates = reduce(
        DataFrame.unionByName, candidate_dfs, search_state.select(*query_cols, "best")
    )
    best_candidates = candidates.groupBy(*query_cols).agg(F.min("best").alias("best"))
    matches = best_candidates.select(*query_cols, "best.match_key", "best.distance")
    return Lookup.staged(matches, query_cols).join(queries)


def _build_tree_levels(
    targets: DataFrame, group_cols: Sequence[str], axes: Sequence[str], key: str
) -> Iterator[tuple[Lookup, DataFrame]]:
    """Yield each level's boxes, keyed by ``parent``, and their points until every box fits in a task.

    A box's ID is its path from the root, encoding which half of each axis it takes at every split.
    """
    bounds_exprs = [f"min({axis}) AS {axis}_low" for axis in axes]
    bounds_exprs += [f"max({axis}) AS {axis}_high" for axis in axes]
    sample_sql = f"min(struct(match_key, {', '.join(axes)})) AS sample"
    split_exprs = [
        f"IF({axis} - {axis}_low > {axis}_high - {axis}, '1', '0')" for axis in axes
    ]

    finite_targets = targets.filter(" AND ".join(map(is_finite, axes)))
    points = finite_targets.groupBy(*group_cols, *axes).agg(
        F.min(key).cast("bigint").alias("match_key")
    )
    points = points.selectExpr("*", "'' AS parent", "'/' AS box")
    while True:
        points = stage(points)
        boxes = points.groupBy(*group_cols, "parent", "box").agg(
            *map(expr, ["count(*) AS size", sample_sql, *bounds_exprs])
        )
        boxes, stats = checkpoint_with_metrics(
            boxes, size=total_bytes(boxes), most=F.max("size")
        )
        yield Lookup(boxes, [*group_cols, "parent"], stats["size"]), points
        if stats["most"] <= POINTS_PER_TASK:
            return
        large_boxes = boxes.filter(col("size") > POINTS_PER_TASK).drop("parent")
        large_box_lookup = Lookup(large_boxes, [*group_cols, "box"], stats["size"])
        points = large_box_lookup.join(points).selectExpr(
            *group_cols,
            *axes,
            "match_key",
            "box AS parent",
            f"concat(box, {', '.join(split_exprs)}) AS box",
        )


def _search_boxes(
    box_queries: DataFrame,
    points: DataFrame,
    box_cols: Sequence[str],
    axes: Sequence[str],
    tolerance: float,
) -> DataFrame:
    """Find the ``best`` match for each query-box pair, for boxes that fit in one task.

    A box's queries are hashed into shards, and its points are replicated to each shard. Shard size
    grows with the box, so the extra replicas total fewer rows than ``box_queries``.
    """
    shard_count_sql = (
        f"ceil(count(*) / greatest(max(size), {QUERIES_PER_SHARD})) AS shards"
    )
    shard_counts = Lookup(
        box_queries.groupBy(*box_cols).agg(expr(shard_count_sql)), box_cols
    )
    hash_shard_sql = f"pmod(xxhash64({', '.join(axes)}), shards) AS shard"
    all_shards_sql = "explode(sequence(0L, shards - 1)) AS shard"
    sharded_queries = shard_counts.join(box_queries).selectExpr(
        *box_cols, *axes, hash_shard_sql
    )
    replicated_points = shard_counts.join(points).selectExpr(
        *box_cols, *axes, "match_key", all_shards_sql
    )
    null_match = expr("CAST(NULL AS STRUCT<distance: DOUBLE, match_key: BIGINT>)")
    return (
        sharded_queries.groupBy(*box_cols, "shard")
        .cogroup(replicated_points.groupBy(*box_cols, "shard"))
        .applyInArrow(
            _make_box_searcher(axes, tolerance),
            sharded_queries.withColumn("best", null_match).schema,
        )
        .drop("box", "shard")
    )


def _make_box_searcher(
    axes: Sequence[str], tolerance: float
) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Build the per-box search function. Helpers are nested so executors need not import this package."""

    def build_levels(points: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield, per level, each parent's child offsets and each box's sample index and bounds."""
        point_idx = np.arange(points.shape[1])
        paths = np.zeros((1, len(point_idx)), np.int64)
        while len(point_idx):
            order = np.lexsort(paths[::-1])
            point_idx = point_idx[order]
            paths = paths[:, order]
            is_box_start = np.diff(paths, prepend=-1).any(axis=0)
            box_starts, box_idx, coords = (
                np.flatnonzero(is_box_start),
                is_box_start.cumsum() - 1,
                points[:, point_idx],
            )
            low, high = (
                ufunc.reduceat(coords, box_starts, axis=1)
                for ufunc in (np.minimum, np.maximum)
            )
            yield np.r_[0, np.bincount(paths[0, box_starts]).cumsum()], point_idx[
                box_starts
            ], low, high
            needs_split = np.bincount(box_idx)[box_idx] > 1
            paths = np.vstack(
                [box_idx, coords - low[:, box_idx] > high[:, box_idx] - coords]
            )
            point_idx = point_idx[needs_split]
            paths = paths[:, needs_split]

    def traverse_tree(
        queries: np.ndarray, points: np.ndarray, levels: list
    ) -> tuple[np.ndarray, ...]:
        """Return each query's match distance and index, breaking ties by lowest point index."""
        num_queries = queries.shape[1]
        no_match_idx = points.shape[1]
        best_distance = np.full(num_queries, np.inf)
        match_idx = np.full(num_queries, no_match_idx)
        query_idx = np.arange(num_queries)
        box_idx = np.zeros(num_queries, np.int64)
        for child_offsets, samples, low, high in levels:
            child_counts = child_offsets[box_idx + 1] - child_offsets[box_idx]
            query_idx = query_idx.repeat(child_counts)
            box_idx = (child_offsets[box_idx + 1] - child_counts.cumsum()).repeat(
                child_counts
            ) + np.arange(len(query_idx))
            coords = queries.take(query_idx, 1)
            sample_idx = samples[box_idx]
            distance = np.sqrt(sum(np.square(coords - points.take(sample_idx, 1))))
            match_idx[query_idx[distance < best_distance[query_idx]]] = no_match_idx
            np.minimum.at(best_distance, query_idx, distance)
            is_best = distance == best_distance[query_idx]
            np.minimum.at(match_idx, query_idx[is_best], sample_idx[is_best])
            box_distance = np.sqrt(
                sum(
                    np.square(
                        coords
                        - coords.clip(low.take(box_idx, 1), high.take(box_idx, 1))
                    )
                )
            )
            should_expand = (
                box_distance * (1 + tolerance) < best_distance[query_idx]
            ) & (box_distance < distance)
            query_idx = query_idx[should_expand]
            box_idx = box_idx[should_expand]
        return best_distance, match_idx

    def search_box(box_queries: pa.Table, targets: pa.Table) -> pa.Table:
        sort_keys = [(name, "ascending") for name in ("match_key", *axes)]
        targets = targets.sort_by(sort_keys, null_placement="at_start")
        queries, points = (
            np.stack([table[axis].to_numpy() for axis in axes])
            for table in (box_queries, targets)
        )
        levels = list(build_levels(points))
        batches = np.array_split(
            queries, len(box_queries) // _QUERY_BATCH_SIZE + 1, axis=1
        )
        distance, match_idx = map(
            np.concatenate,
            zip(*(traverse_tree(batch, points, levels) for batch in batches)),
        )
        matches = pa.table(
            {"distance": distance, "match_key": targets["match_key"].take(match_idx)}
        )
        return box_queries.append_column("best", matches.to_struct_array())

    return search_box


def _euclidean_norm_sql(differences: Sequence[str]) -> str:
    return f"sqrt({' + '.join(f'({d}) * ({d})' for d in differences)})"
