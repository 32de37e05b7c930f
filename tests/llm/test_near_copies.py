"""Tests for near-duplicate grouping (checked against brute force) and SuperMinHash signatures."""

from itertools import combinations

import numpy as np
import pytest

from tests.llm import corpus
from tierwise.llm import near_copies, queries, superminhash
from tierwise.llm.near_copies import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from tierwise.llm.support import arrays


def shingles(text, width):
    words = corpus.words(text, lower=True)
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def assert_matches_brute_force(groups_df, texts, config):
    shingle_sets = {
        doc_id: shingles(text, config.shingle_words) for doc_id, text in texts.items()
    }
    edges = [
        (left_id, right_id)
        for (left_id, a), (right_id, b) in combinations(shingle_sets.items(), 2)
        if not a.isdisjoint(b) and 100 * len(a & b) >= config.min_percent * len(a | b)
    ]
    roots = corpus.reference_components(shingle_sets, edges)

    assert {
        i: (r.n_shingles, r.component_id, r.kept)
        for i, r in corpus.index_by_id(groups_df).items()
    } == {
        doc_id: (len(shingle_sets[doc_id]), root, root == doc_id)
        for doc_id, root in roots.items()
    }
    return edges


def test_handles_transitive_matches_threshold_pairs_and_edge_cases(spark):
    base_text = corpus.generate_text("base", 300)
    long_text = corpus.generate_text("long", 60_000)
    chain = [base_text]
    for step in range(8):
        chain.append(corpus.replace_random_words(chain[-1], step, 5))
    boundary_words = corpus.words(corpus.generate_text("limit", 104))
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        *corpus.EDGE_CASE_TEXTS,
        "two words",
        *reversed(chain),
    ]
    texts += [
        long_text,
        corpus.replace_random_words(long_text, 1, 100),
        long_text.upper(),
    ]
    texts += [
        " ".join(boundary_words),
        " ".join(boundary_words[:84]),
        " ".join(boundary_words[21:]),
    ]
    docs = corpus.with_conflicting_columns(
        corpus.documents(spark, texts), "kept", "bucket", "pool"
    )

    result = find_near_duplicates(docs)

    edges = assert_matches_brute_force(
        result.groups, dict(enumerate(texts)), SimilarityConfig()
    )
    last_id = len(texts) - 1
    assert (last_id - 2, last_id - 1) in edges and (last_id - 2, last_id) not in edges
    assert {tuple(sorted(edge[:2])) for edge in result.links.collect()} <= set(edges)


@pytest.mark.parametrize("unfiltered", [0, 1000])
def test_finds_all_matches_in_skewed_bucket(
    spark, without_broadcasts, monkeypatch, unfiltered
):
    """Most bucket collisions fall below the threshold, but each document has a near-duplicate."""
    monkeypatch.setattr(near_copies, "SHINGLES_PER_BLOCK", 12_000)
    monkeypatch.setattr(near_copies, "MAX_UNFILTERED_CHALLENGERS", unfiltered)
    base_text = corpus.generate_text("crowd", 200)
    variants = [corpus.replace_random_words(base_text, seed, 5) for seed in range(60)]
    variant_duplicates = [
        corpus.replace_random_words(text, 100 + seed, 4)
        for seed, text in enumerate(variants)
    ]
    base_duplicates = [
        corpus.replace_random_words(base_text, 200 + seed, 1) for seed in range(120)
    ]
    texts = [*variants, *base_duplicates, *variant_duplicates]

    groups_df = find_near_duplicates(corpus.documents(spark, texts)).groups

    assert_matches_brute_force(groups_df, dict(enumerate(texts)), SimilarityConfig())
    assert groups_df.filter("kept").count() > 40


def test_prefix_filter_prunes_shared_passage_but_keeps_pair_at_threshold(
    spark, tmp_path
):
    passage = corpus.generate_text("passage", 100)
    boundary_words = corpus.words(corpus.generate_text("limit", 104))
    texts = [" ".join(boundary_words), " ".join(boundary_words[:84])]
    texts += [f"{passage} {corpus.generate_text(seed, 30)}" for seed in range(50)]
    rows = [(i, i, len(shingles(text, 5)), text) for i, text in enumerate(texts)]
    schema = "doc_id long, group long, n_shingles long, text string"

    candidates_df = near_copies._apply_prefix_filter(
        corpus.table(spark, rows, schema=schema), SimilarityConfig(), str(tmp_path)
    )

    assert corpus.index_by_id(candidates_df).keys() == {0, 1}


def test_keeps_one_unmodified_row_per_group(spark):
    text = corpus.generate_text(1, 100)
    other_text = corpus.generate_text(2, 100)
    rows = [
        (3, text, "a"),
        (3, text, "a"),
        (-4, corpus.replace_random_words(text, 0, 1), None),
    ]
    rows += [
        (5, other_text, "b"),
        (5, other_text, "b"),
        (6, None, None),
        (7, None, None),
        (None, text, "c"),
    ]
    docs = corpus.with_conflicting_columns(corpus.table(spark, rows), "kept")

    deduplicated_df = drop_near_duplicates(docs)

    assert deduplicated_df.columns == docs.columns
    assert corpus.index_by_id(deduplicated_df).keys() == {-4, 5, 6, 7, None}
    assert set(deduplicated_df.collect()) <= set(docs.collect())


def test_handles_empty_input(spark):
    assert drop_near_duplicates(corpus.documents(spark, [])).count() == 0


def test_query_matches_brute_force(spark, samples):
    sf_dir = f"{samples}/sf0.001"
    texts = {
        r.doc_id: r.text
        for r in spark.read.parquet(f"{sf_dir}/documents.parquet").collect()
    }

    assert assert_matches_brute_force(
        queries.near_copies(spark, sf_dir), texts, SimilarityConfig(3, 85)
    )


@pytest.mark.parametrize("size", [1, 16, 300])
def test_early_termination_matches_full_permutation_signatures(size):
    lengths = np.array([1, 2, 0, 30, 250])
    elements = arrays.splitmix64(np.arange(lengths.sum()))
    draws_by_rank = [superminhash.draws(elements, rank, size) for rank in range(size)]
    expected = np.full((len(lengths), size), np.iinfo(np.uint64).max)
    for i, set_idx in enumerate(arrays.parent_indices(lengths)):
        slots = list(range(size))
        for rank, (swap_indices, hash_values) in enumerate(draws_by_rank):
            slots[rank], slots[swap_indices[i]] = slots[swap_indices[i]], slots[rank]
            expected[set_idx, slots[rank]] = min(
                expected[set_idx, slots[rank]], hash_values[i]
            )

    signatures = superminhash.compute_signatures(
        elements, arrays.lengths_to_bounds(lengths), size
    )

    assert np.array_equal(signatures, expected)


def test_estimates_are_unbiased_with_lower_variance_than_minhash():
    elements = arrays.splitmix64(np.arange(2000 * 40)).reshape(2000, 40)
    left_signatures, right_signatures = (
        superminhash.compute_signatures(subset.ravel(), np.arange(2001) * 30, 192)
        for subset in (elements[:, :30], elements[:, 10:])
    )

    estimates = (left_signatures == right_signatures).mean(axis=1)

    assert estimates.mean() == pytest.approx(0.5, abs=0.003)
    assert estimates.var() < 0.65 * (0.5 * 0.5 / 192)
