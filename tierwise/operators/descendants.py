"""Aggregation over each node's descendants in a graph where every node has at most one parent.

Listing ancestor-descendant pairs would be quadratic in chain length, so this uses pointer doubling.
Each node stores the totals of its descendants within some span and a pointer to the ancestor one
span up. Propagating the totals to that ancestor doubles the span, so a chain of length d takes
about log2(d) passes over one row per node. Finished nodes are excluded from later passes. Nodes on
a cycle never finish, which is how they are detected; their totals are aggregated separately.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tierwise.operators.lookup import lookup
from tierwise.operators.running import with_preceding_max
from tierwise.sources.scratch import stage

_IS_ACTIVE_SQL = "ancestor IS NOT NULL OR received"


def aggregate_descendants(nodes: DataFrame) -> DataFrame:
    """Aggregate the descendants of every ``node``, given its ``parent`` and non-null ``amount``.

    Returns ``node``, its ``children`` and ``descendants`` counts, and the descendants' maximum
    ``depth`` and total ``amount``. An unknown parent ends a chain. Nodes on a cycle are descendants
    of each other, but never of themselves.
    """
    state, has_cycles = _run_pointer_doubling(nodes)
    tree_nodes = state.filter("NOT received")
    totals = tree_nodes.selectExpr(
        "node", "children", "amount", "size", "total", "height AS depth"
    )
    if has_cycles:
        totals = totals.unionByName(
            _aggregate_cycles(state.filter("received"), tree_nodes)
        )
    return totals.selectExpr(
        "node",
        "children",
        "size - 1 AS descendants",
        "depth",
        "total - amount AS amount",
    )


def _run_pointer_doubling(nodes: DataFrame) -> tuple[DataFrame, bool]:
    """Return each node's final state and whether cycles exist. ``received`` marks cycle nodes."""
    state = stage(
        nodes.selectExpr(
            "node",
            "nullif(parent, node) AS parent",
            "nullif(parent, node) AS ancestor",
            "amount",
            "amount AS total",
            "bigint(NULL) AS children",
            "1L AS size",
            "0L AS height",
            "struct(node AS least, 0L AS steps) AS mark",
        )
    )
    finished_dfs = []
    span = 1
    prev_num_receivers = None
    while True:
        state = stage(_double_pointers(state, span))
        num_receivers, num_updated_marks = state.selectExpr(
            "count_if(received)", f"count_if(received AND mark.steps >= {span})"
        ).first()
        if num_receivers == 0 or (
            num_receivers == prev_num_receivers and num_updated_marks == 0
        ):
            return reduce(DataFrame.unionByName, finished_dfs, state), num_receivers > 0
        finished_dfs.append(state.filter(f"NOT ({_IS_ACTIVE_SQL})"))
        state = state.filter(_IS_ACTIVE_SQL)
        span = span * 2
        prev_num_receivers = num_receivers


def _double_pointers(state: DataFrame, span: int) -> DataFrame:
    """Double the span. ``mark`` holds the minimum node ID on the upward path and its distance."""
    propagated_totals = (
        state.filter("ancestor IS NOT NULL")
        .groupBy(col("ancestor").alias("node"))
        .agg(
            expr(
                "struct(try_sum(size) size, try_sum(total) total, max(height) height) AS got"
            )
        )
    )
    ancestors = state.selectExpr(
        "node AS ancestor", "ancestor AS next", "mark AS next_mark"
    )
    ancestor_mark_sql = (
        f"struct(next_mark.least AS least, next_mark.steps + {span} AS steps)"
    )
    return (
        lookup(state, ancestors, ["ancestor"], "left")
        .join(propagated_totals, "node", "left")
        .selectExpr(
            "node",
            "parent",
            "next AS ancestor",
            "amount",
            "try_add(total, coalesce(got.total, 0)) AS total",
            "coalesce(children, got.size, 0) AS children",
            "try_add(size, coalesce(got.size, 0)) AS size",
            f"coalesce(got.height + {span}, height) AS height",
            f"IF(next_mark.least < mark.least, {ancestor_mark_sql}, mark) AS mark",
            "got IS NOT NULL AS received",
        )
    )


def _aggregate_cycles(cycle_nodes: DataFrame, tree_nodes: DataFrame) -> DataFrame:
    """Compute each cycle node's totals over its whole cycle and all trees attached to that cycle."""
    subtree_totals = (
        tree_nodes.filter("parent IS NOT NULL")
        .groupBy(col("parent").alias("node"))
        .agg(
            expr(
                "struct(sum(size) size, sum(total) total, max(height) + 1 height) AS tree"
            )
        )
    )
    cycle_members = stage(
        cycle_nodes.join(subtree_totals, "node", "left").selectExpr(
            "node",
            "children",
            "amount",
            "tree",
            "mark.least AS loop",
            "mark.steps AS place",
            "mark.steps + coalesce(tree.height, 0) AS reach",
        )
    )
    cycle_totals = cycle_members.groupBy("loop").agg(
        expr("count(*) AS length"),
        expr("sum(1 + coalesce(tree.size, 0)) AS size"),
        expr("sum(amount + coalesce(tree.total, 0)) AS total"),
        expr("max(reach) AS farthest"),
    )
    # ``place`` is the distance to the cycle's minimum node. The path to a node from a higher
    # ``place`` is direct; from a lower one it wraps around the cycle through the minimum node.
    running_max_df = with_preceding_max(
        cycle_members, ["loop"], ["place"], farthest_behind=col("reach")
    )
    depth_sql = "greatest(farthest, farthest_behind + length) - place AS depth"
    return lookup(running_max_df, cycle_totals, ["loop"]).selectExpr(
        "node", "children", "amount", "size", "total", depth_sql
    )
