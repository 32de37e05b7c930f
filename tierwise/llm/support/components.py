"""Connected components using union-find within tasks and pointer jumping across them."""

from __future__ import annotations

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, pmod, xxhash64

from tierwise.llm.support.shipping import ship_library
from tierwise.llm.support.steps import (
    prepare_join_side,
    store,
    materialize_with_metrics,
)

LINKS_PER_TASK = 1_000_000


def union_find(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of ``size`` nodes, return the smallest node in its connected component."""
    roots = np.arange(size)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        is_unmerged = roots[left] != roots[right]
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
    return roots


def find_connected_components(links: DataFrame, folder: str | None = None) -> DataFrame:
    """Map each non-root ``node`` to its component's smallest id, ``root``, with a join hint.

    ``links`` is an edge list with two id columns. Edges are hash-partitioned into shards of bounded
    size, where union-find points each node at its local root. Pointer jumping then advances each
    pointer to its grandparent, and the next iteration groups a node's pointers in one shard. This
    repeats until all trees are flat. No step collects a whole component, so even one containing a
    third of all nodes is not a bottleneck.
    """
    ship_library(links.sparkSession)
    pointers, metrics = materialize_with_metrics(
        links.toDF("node", "root"), folder, size=F.count("*")
    )
    for iteration in count():
        n_shards = max(-(-metrics["size"] // LINKS_PER_TASK), 1)
        # Node degree is unbounded at first; later a node has at most one edge per shard.
        shard_hash = xxhash64("node", lit(iteration) if iteration else "root")
        sharded = pointers.withColumn("shard", pmod(shard_hash, lit(n_shards))).groupBy(
            "shard"
        )
        local_roots = sharded.applyInArrow(_find_local_roots, "node long, root long")
        if n_shards == 1:
            return prepare_join_side(local_roots, folder)
        pointers, metrics = materialize_with_metrics(
            _jump_pointers(store(local_roots.distinct(), folder), folder),
            folder,
            size=F.count("*"),
            unsettled=count_if("is_unsettled"),
        )
        if not metrics["unsettled"]:
            return prepare_join_side(pointers.select("node", "root"), folder)


def _find_local_roots(links: pa.Table) -> pa.Table:
    endpoints = np.concatenate([links["node"].to_numpy(), links["root"].to_numpy()])
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    roots = nodes[union_find(len(nodes), *np.split(node_indices, 2))]
    return pa.table({"node": nodes, "root": roots}).filter(nodes != roots)


def _jump_pointers(pointers: DataFrame, folder: str | None) -> DataFrame:
    min_roots = prepare_join_side(pointers.groupBy("node").agg(F.min("root")), folder)
    is_unconverged = col("further").isNotNull() | (col("root") != col("lowest"))
    with_min_root = store(
        pointers.join(min_roots.toDF("node", "lowest"), "node"), folder
    )
    return with_min_root.join(min_roots.toDF("root", "further"), "root", "left").select(
        "node",
        coalesce("further", "root").alias("root"),
        is_unconverged.alias("is_unsettled"),
    )
