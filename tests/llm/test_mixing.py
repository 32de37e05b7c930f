"""Tests for temperature-based mixing: source weights and sampling."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import col, length

from tests.llm import corpus
from tierwise.llm.mixing import MixTarget, mix_sources

SCHEMA = "doc_id long, source string, size long"
SOURCES = ["web"] * 1500 + ["books"] * 400 + [None] * 80 + ["rare"] * 20
ROWS = [(doc_id, source, 5 + doc_id * 7 % 16) for doc_id, source in enumerate(SOURCES)]
TOKENS_BY_SOURCE = {
    name: sum(size for _, source, size in ROWS if source == name)
    for name in set(SOURCES)
}


def run_mix(spark, target, partitions=3, seed=0):
    docs = corpus.table(spark, ROWS, partitions, SCHEMA)
    return mix_sources(docs, col("size"), target, block_tokens=200, seed=seed)


def test_meets_target_entropy_and_samples_budgets_by_block(spark, without_broadcasts):
    mixture = run_mix(spark, MixTarget(entropy=1.6, max_epochs=100, budget=30_000))

    sources = mixture.sources.collect()
    draws = mixture.draws.orderBy("drawn_before").collect()

    raw_weights = {
        name: size**mixture.exponent for name, size in TOKENS_BY_SOURCE.items()
    }
    assert -sum(row.weight * math.log2(row.weight) for row in sources) == pytest.approx(
        1.6
    )
    for source in sources:
        source_draws = [draw for draw in draws if draw.source == source.source]
        draw_counts = Counter(draw.row.doc_id for draw in source_draws)
        epochs = source.budget // TOKENS_BY_SOURCE[source.source]
        block_keys = [(draw.epoch, draw.block_no) for draw in source_draws]
        assert source.weight == pytest.approx(
            raw_weights[source.source] / sum(raw_weights.values())
        )
        assert sum(draw.n_tokens for draw in source_draws) == pytest.approx(
            30_000 * source.weight, abs=10.5
        )
        assert {draw_counts[i] for i, name, _ in ROWS if name == source.source} <= {
            epochs,
            epochs + 1,
        }
        assert all(
            a.drawn_before + a.n_tokens == b.drawn_before
            for a, b in zip(source_draws, source_draws[1:])
        )
        assert (
            sum(a != b for a, b in zip(block_keys, block_keys[1:]))
            == len(set(block_keys)) - 1
        )

    null_source_draws = [draw for draw in draws if draw.source is None]
    first_epoch, second_epoch = (
        [draw.block_no for draw in null_source_draws if draw.epoch == e] for e in (0, 1)
    )
    assert first_epoch != second_epoch and sorted(first_epoch) == sorted(second_epoch)


def test_max_epochs_overrides_entropy_and_sampling_is_partition_independent(spark):
    target = MixTarget(entropy=2, max_epochs=3)
    mixture = run_mix(spark, target)
    repartitioned = run_mix(spark, target, partitions=7)
    reseeded = run_mix(spark, target, seed=1)

    max_epochs = max(
        row.budget / row.source_tokens for row in mixture.sources.collect()
    )

    assert max_epochs == pytest.approx(3, abs=0.01) and 0 < mixture.exponent < 1
    draw_sets = [
        set(result.draws.collect()) for result in (mixture, repartitioned, reseeded)
    ]
    assert draw_sets[0] == draw_sets[1] != draw_sets[2]


def test_handles_edge_case_rows_and_caps_budget_at_max_epochs(spark):
    rows = [(None, None, None), (1, "a", 0), (1, "a", 0), (2, "", 10**12)]
    docs = corpus.with_conflicting_columns(
        corpus.table(spark, rows, schema=SCHEMA), "key", "epoch"
    )

    mixture = mix_sources(docs, col("size"), MixTarget(max_epochs=2, budget=10**15))

    assert mixture.exponent == pytest.approx(1)
    assert Counter(mixture.documents.collect()) == Counter(docs.collect() * 2)


def test_handles_empty_input(spark):
    assert (
        mix_sources(corpus.documents(spark, []), length("text")).documents.count() == 0
    )
