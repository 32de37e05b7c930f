"""Tests for packing: lossless round trips, per-window source shares and deficit round robin."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm import corpus
from tierwise.llm import packing, queries
from tierwise.llm.packing import DeficitRoundRobin, pack_mixture
from tierwise.llm.queries import WORD_BPE


def unpack_sequences(sequences):
    """Reconstruct each document's token IDs from the packed sequences."""
    pieces_by_doc = defaultdict(dict)
    for sequence in sequences:
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        offset = 0
        for piece in sequence.pieces:
            assert piece.offset == offset and piece.length > 0
            doc_pieces = pieces_by_doc[
                piece.doc_id, piece.source, piece.copy, piece.doc_tokens
            ]
            assert piece.start == sum(map(len, doc_pieces.values()))
            doc_pieces[piece.start], offset = (
                ids[offset : offset + piece.length],
                offset + piece.length,
            )
        assert offset == sequence.n_tokens
    return Counter(
        (key[0], *sum(doc_pieces.values(), []))
        for key, doc_pieces in pieces_by_doc.items()
    )


def expected_token_ids(rows):
    return Counter(
        (doc_id, *corpus.token_ids(WORD_BPE, text)) for doc_id, text, _ in rows
    )


@pytest.mark.parametrize("quanta", [(1, 0.375, 0.0625, 0.75), (5.5, 2.25, 0.125, 1)])
def test_scheduler_matches_reference_deficit_round_robin(quanta):
    sizes = [40, 70, 9, 0]
    deficits = [0.0] * 4
    order = []
    while len(order) < sum(sizes):
        for queue, quantum in enumerate(quanta):
            deficits[queue] += quantum
            while deficits[queue] >= 1 and order.count(queue) < sizes[queue]:
                deficits[queue] -= 1
                order.append(queue)
    expected_counts = np.array(
        [[order[:n].count(q) for q in range(4)] for n in range(len(order) + 1)]
    )
    scheduler = DeficitRoundRobin(np.array(sizes), np.array(quanta))
    positions = np.arange(len(order))

    assert np.array_equal(
        scheduler.after_ids(np.arange(len(order) + 1)), expected_counts
    )
    assert np.array_equal(
        scheduler.dealt_before(np.array(order), expected_counts[positions, order]),
        positions,
    )


def test_windows_match_target_shares_across_tasks(
    spark, without_broadcasts, monkeypatch
):
    rows = [
        (i, corpus.generate_text(i, 20 + i * 13 % 90), "aabc"[i % 4])
        for i in range(120)
    ]
    shares = {"a": 0.7, "b": 0.295, "c": 0.005}

    def run_packing(tokens_per_task, partitions):
        monkeypatch.setattr(packing, "TOKENS_PER_TASK", tokens_per_task)
        docs = corpus.table(spark, rows, partitions)
        return (
            pack_mixture(docs, WORD_BPE, shares, window=100)
            .orderBy("sequence_id")
            .collect()
        )

    sequences = run_packing(300, 5)

    assert sequences == run_packing(10**6, 1)
    assert unpack_sequences(sequences) == expected_token_ids(rows)
    assert [s.sequence_id for s in sequences] == list(range(len(sequences)))
    assert all(s.n_tokens == 100 for s in sequences[:-1])
    running_totals = Counter()
    for n_windows, sequence in enumerate(sequences[:100], start=1):
        for piece in sequence.pieces:
            running_totals[piece.source] += piece.length
        assert all(
            abs(running_totals[name] - 100 * n_windows * share) <= 2
            for name, share in shares.items()
        )


def test_windows_preserve_shares_with_many_sources(spark, monkeypatch):
    monkeypatch.setattr(packing, "TOKENS_PER_TASK", 5000)
    rows = [(i, corpus.generate_text(i, 5 + i % 17), f"s{i % 400}") for i in range(800)]
    rows += [
        (800, corpus.generate_text(800, 3000), "one long text"),
        (801, corpus.generate_text(801, 500), None),
    ]
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(corpus.token_ids(WORD_BPE, text))
    names = [None, *sorted(sizes.keys() - {None})]
    counts = np.array([sizes[name] for name in names])
    scheduler = DeficitRoundRobin.weighted(counts, counts / counts.sum())

    packed_df = pack_mixture(corpus.table(spark, rows), WORD_BPE, window=1000)

    sequences = packed_df.orderBy("sequence_id").collect()
    running_totals = Counter()
    assert unpack_sequences(sequences) == expected_token_ids(rows)
    for sequence in sequences:
        for piece in sequence.pieces:
            running_totals[piece.source] += piece.length
        packed_counts = np.array([running_totals[name] for name in names])
        progress = running_totals["one long text"] / sizes["one long text"]
        assert np.abs(packed_counts - progress * counts).max() <= 2
        assert np.array_equal(
            packed_counts, scheduler.after_ids(np.array([packed_counts.sum()]))[0]
        )


@pytest.mark.parametrize("quantum", [1, 0.1, 1 / 3, 0.7, 1e-9, 1e-13, 1e-15])
def test_token_is_scheduled_in_first_round_with_enough_credit(quantum):
    scheduler = DeficitRoundRobin(np.array([2000]), np.array([quantum]))
    positions = np.arange(2000)

    rounds = scheduler.rounds_before(np.zeros_like(positions), positions)

    assert np.array_equal(scheduler.after_rounds(rounds)[:, 0], positions)
    assert np.array_equal(scheduler.after_rounds(rounds + 1)[:, 0], positions + 1)


def test_handles_edge_case_rows_and_sources(spark, monkeypatch):
    monkeypatch.setattr(packing, "TOKENS_PER_TASK", 10_000)
    rows = [(i, text, f"s{i % 5}") for i, text in enumerate(corpus.EDGE_CASE_TEXTS)]
    rows += [
        (None, "no id", None),
        (-1, corpus.generate_text(0, 50_000), None),
        *[(99, "again", "")] * 3,
    ]
    docs = corpus.with_conflicting_columns(
        corpus.table(spark, rows), "queue", "copy", "ids"
    )

    sequences = (
        pack_mixture(docs, WORD_BPE, {"absent": 0.5}).orderBy("sequence_id").collect()
    )

    assert unpack_sequences(sequences) == expected_token_ids(rows)


@pytest.mark.parametrize(
    ("n_documents", "ids"), [(0, []), (3, [[2, 2, 2, 9, 9, 9]]), (4, [[2] * 4])]
)
def test_pads_last_sequence_unless_length_is_power_of_two(spark, n_documents, ids):
    docs = corpus.table(spark, [(i, None, None) for i in range(n_documents)])

    sequences = pack_mixture(docs, WORD_BPE, window=6, pad_id=9).collect()

    assert [
        np.frombuffer(sequence.ids, "<u4").tolist() for sequence in sequences
    ] == ids


def test_query_reports_piece_lengths_and_checksums(spark, samples):
    sf_dir = f"{samples}/sf0.001"
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").collect()
    ids = {
        row.doc_id: np.array(corpus.token_ids(WORD_BPE, row.text), "<u4")
        for row in documents
    }

    pieces = queries.mixture_packing(spark, sf_dir).collect()

    assert sum(piece.length for piece in pieces) == sum(map(len, ids.values()))
    for piece in pieces:
        assert piece.doc_tokens == len(ids[piece.doc_id])
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.doc_id][piece.start :][: piece.length]
        )
