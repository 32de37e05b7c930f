"""Build and search a robust-pruned proximity graph over one shard of unit vectors.

Construction follows Vamana (Subramanya et al., 2019), inserting points in batches of increasing
size so that each step is vectorized. Node lists are stored as matrix rows padded with -1.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from tierwise.llm.support import arrays

N_MEDOIDS = 8

_QUERY_BATCH_SIZE = 256
_MAX_VALUES_PER_BATCH = 1 << 21
_SHORT_EDGE_RATIO = 0.25
# Floor on squared distances, so rounding errors cannot make near-duplicates prune each other.
_MIN_DISTANCE = 1e-5


@dataclass(frozen=True)
class ProximityGraph:
    """A directed graph over unit vectors, with adjacency lists in ``neighbours``."""

    vectors: np.ndarray
    neighbours: np.ndarray

    @classmethod
    def build(
        cls, vectors: np.ndarray, degree: int, beam: int, alpha: float
    ) -> ProximityGraph:
        """Insert each vector by searching for candidates, pruning them and adding reverse edges."""
        graph = cls(vectors, np.full((len(vectors), degree), -1))
        insert_order = np.random.default_rng(0).permutation(len(vectors))
        n_inserted = 0
        while n_inserted < len(vectors):
            nodes = insert_order[
                n_inserted : n_inserted
                + np.clip(n_inserted, N_MEDOIDS, _QUERY_BATCH_SIZE)
            ]
            candidates, _ = graph.greedy_search(
                vectors[nodes], graph.neighbours[nodes], beam
            )
            graph._prune(nodes, np.hstack([candidates, graph.neighbours[nodes]]), alpha)
            graph._link_back(nodes, alpha)
            n_inserted += len(nodes)
        return graph

    @cached_property
    def medoids(self) -> np.ndarray:
        """Medoids of well-separated clusters, used as entry points to avoid local optima."""
        seeds = [np.argmax(self.vectors @ self.vectors.mean(axis=0))]
        while len(seeds) < N_MEDOIDS:
            seeds.append(np.argmin((self.vectors @ self.vectors[seeds].T).max(axis=1)))
        labels = np.argmax(self.vectors @ self.vectors[seeds].T, axis=1)
        centroids = np.stack(
            [self.vectors[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
        return np.unique(np.argmax(self.vectors @ centroids.T, axis=0))

    def greedy_search(
        self, queries: np.ndarray, entry_points: np.ndarray, beam: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``beam`` nearest nodes found for each query and their cosine similarities.

        Each search starts from the medoids and the query's ``entry_points``, then expands the best
        unexpanded node until none remain in the beam.
        """
        nodes = np.full((len(queries), beam), -1)
        cosines = np.full(nodes.shape, -np.inf, np.float32)
        is_pending = np.zeros(nodes.shape, bool)
        is_visited = np.zeros((len(queries), len(self.vectors) + 1), bool)
        is_visited[:, -1] = True

        def update_beam(
            active: np.ndarray,
            candidates: np.ndarray,
            expanded_slots: np.ndarray | None = None,
        ) -> None:
            is_new = ~is_visited[active[:, None], candidates]
            is_visited[active[:, None], candidates] = True
            vectors = self.vectors[candidates]
            query_cosines = np.einsum("qnd,qd->qn", vectors, queries[active])
            if expanded_slots is not None:
                edge_cosines = np.einsum(
                    "qnd,qd->qn", vectors, self.vectors[nodes[active, expanded_slots]]
                )
                is_new &= _should_follow_edge(
                    edge_cosines,
                    cosines[active, expanded_slots, None],
                    query_cosines,
                    is_new,
                )
            merged_cosines = np.hstack(
                [cosines[active], np.where(is_new, query_cosines, -np.inf)]
            )
            top_k = np.argsort(-merged_cosines, axis=1, kind="stable")[:, :beam]
            cosines[active] = np.take_along_axis(merged_cosines, top_k, 1)
            nodes[active] = np.take_along_axis(
                np.hstack([nodes[active], candidates]), top_k, 1
            )
            merged_pending = np.hstack([is_pending[active], is_new])
            is_pending[active] = np.take_along_axis(merged_pending, top_k, 1)

        update_beam(np.arange(len(queries)), np.tile(self.medoids, (len(queries), 1)))
        update_beam(np.arange(len(queries)), entry_points)
        while len(active := np.flatnonzero(is_pending.any(axis=1))):
            next_slots = is_pending[active].argmax(axis=1)
            is_pending[active, next_slots] = False
            update_beam(active, self.neighbours[nodes[active, next_slots]], next_slots)
        return nodes, cosines

    def range_search(
        self,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam: int,
        min_cosine: float,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of query and node indices with similarity >= ``min_cosine``.

        After the greedy search, every node in range is expanded along both incoming and outgoing
        edges, so the number of matches per query is not limited by the beam width.
        """
        chunk_size = max(_MAX_VALUES_PER_BATCH // self.vectors.shape[1], 1)
        for offset in range(0, len(queries), _QUERY_BATCH_SIZE):
            batch = slice(offset, offset + _QUERY_BATCH_SIZE)
            nodes, cosines = self.greedy_search(
                queries[batch], entry_points[batch], beam
            )
            rows, slots = np.nonzero(cosines >= min_cosine)
            is_reached = np.zeros((len(nodes), len(self.vectors)), bool)
            is_reached[rows, nodes[rows, slots]] = True
            is_visited = np.zeros_like(is_reached)
            while len(frontier := np.flatnonzero(is_reached & ~is_visited)):
                is_visited |= is_reached
                for start in range(0, len(frontier), chunk_size):
                    rows, candidates = np.divmod(
                        frontier[start : start + chunk_size], len(self.vectors)
                    )
                    query_cosines = np.einsum(
                        "nd,nd->n", queries[offset + rows], self.vectors[candidates]
                    )
                    in_range = query_cosines >= min_cosine
                    if in_range.any():
                        yield offset + rows[in_range], candidates[in_range]
                        self._reach_from(
                            is_reached, rows[in_range], candidates[in_range]
                        )

    def _reach_from(
        self, is_reached: np.ndarray, rows: np.ndarray, nodes: np.ndarray
    ) -> None:
        starts = arrays.run_bounds(rows)[:-1]
        bits = np.bitwise_or.reduceat(self._adjacent_bits[nodes], starts).view(np.uint8)
        is_reached[rows[starts]] |= np.unpackbits(
            bits, axis=1, count=len(self.vectors)
        ).view(bool)

    @cached_property
    def _adjacent_bits(self) -> np.ndarray:
        sources, slots = np.nonzero(self.neighbours >= 0)
        targets = self.neighbours[sources, slots]
        is_adjacent = np.zeros(
            (len(self.vectors), -(-len(self.vectors) // 64) * 64), bool
        )
        is_adjacent[sources, targets] = is_adjacent[targets, sources] = True
        return np.packbits(is_adjacent, axis=1).view(np.uint64)

    def _prune(self, nodes: np.ndarray, candidates: np.ndarray, alpha: float) -> None:
        """Link each node to its nearest candidates, skipping those covered by a selected neighbour.

        The first pass prunes strictly, leaving room for long-range edges. The second fills the
        remaining slots with candidates that no selected neighbour is ``alpha`` times closer to.
        """
        degree = self.neighbours.shape[1]
        candidates = np.sort(candidates, axis=1)
        is_invalid = (np.diff(candidates, axis=1, prepend=-1) == 0) | (
            candidates == nodes[:, None]
        )
        distances = _pairwise_distances(
            self.vectors[candidates], self.vectors[nodes, None]
        )[..., 0]
        distances[is_invalid] = np.inf
        order = np.argsort(distances, axis=1)
        candidates, distances = (
            np.take_along_axis(a, order, 1) for a in (candidates, distances)
        )
        pair_distances = _pairwise_distances(
            self.vectors[candidates], self.vectors[candidates]
        )

        selected = np.full((len(nodes), degree), -1)
        counts = np.zeros(len(nodes), int)
        dist_to_selected = np.full_like(distances, np.inf)
        for slack in (1, alpha):
            for rank in range((~is_invalid).sum(axis=1).max()):
                is_needed = slack * dist_to_selected[:, rank] > distances[:, rank]
                rows = np.flatnonzero(is_needed & (counts < degree))
                selected[rows, counts[rows]] = candidates[rows, rank]
                counts[rows] += 1
                dist_to_selected[rows] = np.minimum(
                    dist_to_selected[rows], pair_distances[rows, rank]
                )
                distances[rows, rank] = np.inf
        self.neighbours[nodes] = selected

    def _link_back(self, nodes: np.ndarray, alpha: float) -> None:
        """Add and prune reverse edges to the new nodes, up to ``degree`` per neighbour at a time."""
        degree = self.neighbours.shape[1]
        rows, slots = np.nonzero(self.neighbours[nodes] >= 0)
        targets = self.neighbours[nodes[rows], slots]
        order = np.argsort(targets, kind="stable")
        sources = nodes[rows[order]]
        bounds = arrays.run_bounds(targets[order])
        targets = targets[order][bounds[:-1]]
        incoming = to_padded_matrix(sources, bounds)
        for column in range(0, incoming.shape[1], degree):
            active = np.flatnonzero(incoming[:, column] >= 0)
            for offset in range(0, len(active), _QUERY_BATCH_SIZE):
                batch = active[offset : offset + _QUERY_BATCH_SIZE]
                candidates = [
                    self.neighbours[targets[batch]],
                    incoming[batch, column : column + degree],
                ]
                self._prune(targets[batch], np.hstack(candidates), alpha)


def to_padded_matrix(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Convert flattened lists to matrix rows padded with -1, with at least one column."""
    lengths = np.diff(bounds)
    matrix = np.full((len(lengths), lengths.max(initial=1)), -1)
    matrix[arrays.parent_indices(lengths), arrays.concat_ranges(0, lengths)] = values
    return matrix


def _should_follow_edge(
    edge_cosines: np.ndarray,
    source_cosines: np.ndarray,
    target_cosines: np.ndarray,
    is_new: np.ndarray,
) -> np.ndarray:
    """Return a mask of edges to follow, given their endpoints' cosines to each other and the query.

    Among edges much shorter than the remaining distance to the query, only the best is followed,
    and only if it leads closer. Otherwise a cluster of near-duplicates along the search path would
    fill the entire beam.
    """
    is_short = 1 - edge_cosines < _SHORT_EDGE_RATIO**2 * (1 - source_cosines)
    best_short = np.where(is_short & is_new, target_cosines, -np.inf).max(
        axis=1, keepdims=True
    )
    return ~is_short | (target_cosines == best_short) & (
        target_cosines > source_cosines
    )


def _pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the Euclidean distance matrix for each pair of unit vector batches."""
    return np.sqrt(np.maximum(2 - 2 * (left @ right.swapaxes(1, 2)), _MIN_DISTANCE))
