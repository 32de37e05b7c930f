"""Tests for embedding grouping (checked against brute force) and the proximity graph."""

from dataclasses import replace

import numpy as np
import pytest

from tests.llm import corpus
from tierwise.llm.near_vectors import GraphIndexConfig, find_near_vectors
from tierwise.llm.proximity_graph import ProximityGraph

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>"


def normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def vectors_at_cosine(rng, vectors, cosine):
    """For each unit vector, generate a random vector with the given cosine similarity to it."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalize(
        noise - vectors * (noise * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def create_embeddings_df(spark, vectors):
    return corpus.table(spark, list(enumerate(vectors)), schema=EMBEDDING_SCHEMA)


def brute_force_groups(vectors):
    adjacency = normalize(vectors) @ normalize(vectors).T >= 0.9
    np.fill_diagonal(adjacency, False)
    return adjacency.sum(axis=1), corpus.reference_components(
        range(len(vectors)), np.argwhere(adjacency)
    )


def columns(groups_df, *names):
    rows = groups_df.orderBy("vec_id").collect()
    return (np.array([row[name] for row in rows]) for name in names)


def test_groups_clusters_chains_and_duplicates_across_shards(spark, without_broadcasts):
    rng = np.random.default_rng(0)
    base_vectors = normalize(rng.normal(size=(900, 32)))
    chain = [base_vectors[:1]]
    for _ in range(15):
        chain.append(vectors_at_cosine(rng, chain[-1], 0.97))
    cluster = vectors_at_cosine(rng, np.repeat(base_vectors[1:2], 500, axis=0), 0.995)
    duplicates = np.repeat(base_vectors[2:3], 40, axis=0) * rng.choice(
        [1, 1, 3, 0.1], size=(40, 1)
    )
    vectors = rng.permutation(np.vstack([base_vectors, *chain, cluster, duplicates]))
    true_counts, true_roots = brute_force_groups(vectors)

    result = find_near_vectors(
        create_embeddings_df(spark, vectors.tolist()),
        index=GraphIndexConfig(cell_size=60),
    )

    counts, roots, is_kept = columns(result.groups, "n_links", "component_id", "kept")
    assert (counts <= true_counts).all() and counts.sum() >= 0.999 * true_counts.sum()
    assert dict(enumerate(roots)) == true_roots
    assert (is_kept == (roots == np.arange(len(vectors)))).all()
    degrees = [len(row.neighbours) for row in result.graph.collect()]
    assert len(degrees) == len(np.unique(vectors, axis=0)) and 24 < max(degrees) <= 48


def test_recall_audit_widens_search_that_misses_pairs_at_threshold(spark):
    rng = np.random.default_rng(1)
    base_vectors = normalize(rng.normal(size=(1200, 48)))
    above_threshold = vectors_at_cosine(rng, base_vectors[:600], 0.9 + 1e-9)
    below_threshold = vectors_at_cosine(rng, base_vectors[600:], 0.9 - 1e-9)
    vectors = np.vstack([base_vectors, above_threshold, below_threshold])
    true_counts, _ = brute_force_groups(vectors)
    df = create_embeddings_df(spark, vectors.tolist())
    narrow_config = GraphIndexConfig(cell_size=100, probes=2, beam=4)

    with pytest.warns(UserWarning, match="recall"):
        baseline = find_near_vectors(df, index=replace(narrow_config, max_widenings=0))
    result = find_near_vectors(df, index=narrow_config)

    (counts,) = columns(result.groups, "n_links")
    assert baseline.recall < 0.95 <= result.recall
    assert (counts <= true_counts).all()
    assert counts.sum() / true_counts.sum() == pytest.approx(result.recall, abs=0.03)


def test_recall_audit_expands_sample_when_matches_are_rare(spark):
    rng = np.random.default_rng(3)
    base_vectors = normalize(rng.normal(size=(2000, 64)))
    df = create_embeddings_df(
        spark,
        np.vstack(
            [base_vectors, vectors_at_cosine(rng, base_vectors[:30], 0.901)]
        ).tolist(),
    )
    narrow_config = GraphIndexConfig(
        cell_size=60, homes=1, probes=1, audit_sample=4, max_widenings=0
    )

    with pytest.warns(UserWarning, match="recall"):
        result = find_near_vectors(df, index=narrow_config)

    (counts,) = columns(result.groups, "n_links")
    assert result.recall == pytest.approx(counts.sum() / 60)


def test_dense_cluster_does_not_mask_low_recall_on_isolated_pairs(spark):
    rng = np.random.default_rng(4)
    base_vectors = normalize(rng.normal(size=(1000, 64)))
    cluster = vectors_at_cosine(rng, np.repeat(base_vectors[-1:], 500, axis=0), 0.99999)
    vectors = np.vstack(
        [base_vectors, vectors_at_cosine(rng, base_vectors[:12], 0.901), cluster]
    )
    narrow_config = GraphIndexConfig(cell_size=300, homes=1, probes=1, max_widenings=0)

    with pytest.warns(UserWarning, match="recall"):
        result = find_near_vectors(
            create_embeddings_df(spark, vectors.tolist()), index=narrow_config
        )

    (counts,) = columns(result.groups, "n_links")
    assert result.recall == pytest.approx(counts[:12].mean())


def test_initial_probe_count_scales_with_cell_count(spark):
    rng = np.random.default_rng(5)
    base_vectors = normalize(rng.normal(size=(1500, 64)))
    df = create_embeddings_df(
        spark,
        np.vstack([base_vectors, vectors_at_cosine(rng, base_vectors, 0.901)]).tolist(),
    )

    result = find_near_vectors(
        df, index=GraphIndexConfig(cell_size=12, fit_sample=300, max_widenings=0)
    )

    (counts,) = columns(result.groups, "n_links")
    assert counts.mean() >= 0.97


def test_handles_edge_case_vectors_and_ids(spark):
    nan, inf = float("nan"), float("inf")
    invalid = [None, [], [0.0, -0.0], [1.0, None], [nan, 1.0], [-inf, 1.0]]
    matched = [[1e200, 1e200], [1e-200, 1e-200], [1.0, 1.1], [2.0], [5.0]]
    unmatched = [[-1.0, -1.0], [-3.0], [1.0, 1.0, 0.0]]
    rows = list(enumerate([*matched, *unmatched, *invalid, *invalid], start=-2))
    rows = corpus.table(
        spark, [*rows, rows[0], (None, [1.0, 1.0])], schema=EMBEDDING_SCHEMA
    )

    result = find_near_vectors(
        corpus.with_conflicting_columns(rows, "vector", "n_links", "cell")
    )

    counts, roots = columns(result.groups, "n_links", "component_id")
    assert counts.tolist() == [2, 2, 2, 1, 1] + [0] * 15
    assert roots.tolist() == [-2, -2, -2, 1, 1, *range(3, 18)]


def test_handles_empty_input(spark):
    result = find_near_vectors(create_embeddings_df(spark, []))

    assert (result.groups.count(), result.recall) == (0, 1)


def test_greedy_search_from_medoids_escapes_dense_cluster():
    rng = np.random.default_rng(2)
    base_vectors = normalize(rng.normal(size=(1000, 64)))
    cluster = vectors_at_cosine(rng, np.repeat(base_vectors[-1:], 1000, axis=0), 0.998)
    graph = ProximityGraph.build(
        np.vstack([base_vectors, cluster]).astype(np.float32), 24, 32, 1.2
    )
    queries = vectors_at_cosine(rng, base_vectors[:500], 0.9).astype(np.float32)

    nodes, _ = graph.greedy_search(queries, np.full((500, 1), -1), beam=16)

    assert (nodes[:, 0] == np.arange(500)).mean() > 0.95
    for node, neighbours in enumerate(graph.neighbours):
        assert len(set(neighbours) - {node, -1}) == (neighbours >= 0).sum()
