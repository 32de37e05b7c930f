"""Test repeated span removal against a brute-force sliding window search."""

import hashlib
import random

import pytest
from pyspark.sql.functions import col

from tests.llm import corpus
from tierwise.llm import queries, repeated_spans
from tierwise.llm.repeated_spans import remove_repeated_spans


def reference_remaining_words(texts, window):
    """Return each document's words after removing repeated spans, scanning in ID order."""
    seen, remaining = set(), {}
    for doc_id, text in sorted(texts.items()):
        words, removed = corpus.words(text), set()
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            if ngram in seen:
                removed.update(range(start, start + window))
            seen.add(ngram)
        remaining[doc_id] = [
            word for index, word in enumerate(words) if index not in removed
        ]
    return remaining


def assert_matches_reference(result, texts, window):
    words = {doc_id: corpus.words(text) for doc_id, text in enumerate(texts)}
    expected = reference_remaining_words(dict(enumerate(texts)), window)
    cleaned = corpus.index_by_id(result.cleaned)

    assert {
        doc_id: corpus.words(row.text) for doc_id, row in cleaned.items()
    } == expected
    for doc_id, row in cleaned.items():
        assert (
            row.n_words == len(words[doc_id]) == row.n_removed + len(expected[doc_id])
        )
    for span in result.spans.collect():
        assert (span.origin_id, span.origin_start) < (span.doc_id, span.start)
        assert span.length >= window
        duplicate = words[span.doc_id][span.start :]
        origin = words[span.origin_id][span.origin_start :]
        assert duplicate[: span.length] == origin[: span.length]


def texts_with_repeated_spans():
    passage = corpus.generate_text("passage", 60)
    long_text = corpus.generate_text("long", 30_000)
    exact_window = corpus.generate_text("exact", 20)
    too_short = corpus.generate_text("short", 19)
    return [
        *corpus.EDGE_CASE_TEXTS,
        *(
            f"{corpus.generate_text(i, i)} {passage} {corpus.generate_text(-i - 100, 40 - i)}"
            for i in range(41)
        ),
        *(corpus.replace_random_words(passage, seed, 1) for seed in range(20)),
        *(
            long_text,
            long_text,
            corpus.replace_random_words(long_text, 0, 300),
            passage.upper(),
        ),
        *(
            exact_window,
            exact_window,
            too_short,
            too_short,
            f"{corpus.generate_text('loop', 7)} " * 12,
        ),
    ]


def test_matches_reference_on_injected_repeats_and_edge_cases(spark):
    docs = corpus.with_conflicting_columns(
        corpus.documents(spark, texts_with_repeated_spans()), "start", "ranges"
    )

    assert_matches_reference(
        remove_repeated_spans(docs), texts_with_repeated_spans(), 20
    )


@pytest.mark.parametrize(
    ("window", "alphabet"), [(2, "abcdefghijklmnopqrstuvwxyz"), (11, "ab")]
)
def test_matches_reference_on_highly_branching_graphs(
    spark, without_broadcasts, window, alphabet
):
    rng = random.Random(window)
    texts = [" ".join(rng.choices(alphabet, k=rng.randrange(45))) for _ in range(40)]

    result = remove_repeated_spans(corpus.documents(spark, texts), window)

    assert_matches_reference(result, texts, window)


def test_fingerprint_collisions_do_not_change_result(spark, monkeypatch):
    original_store = repeated_spans.store

    def store_with_collisions(df, folder=None):
        colliding_hashes = {
            name: col(name) % 97 for name in {"node", "minimizer"} & set(df.columns)
        }
        return original_store(df.withColumns(colliding_hashes), folder)

    monkeypatch.setattr(repeated_spans, "store", store_with_collisions)
    texts = [text for text in texts_with_repeated_spans() if len(text or "") < 10_000]

    assert_matches_reference(
        remove_repeated_spans(corpus.documents(spark, texts)), texts, 20
    )


def test_preserves_whitespace_and_handles_null_or_duplicate_ids(spark):
    rows = [
        (-5, "a b c"),
        (-5, "a b c"),
        (None, "a b c"),
        (7, "X\n\na  b\tc\nY  Z\n"),
        (7, ""),
    ]
    docs = corpus.table(spark, rows, schema="doc_id long, text string")

    cleaned = corpus.index_by_id(remove_repeated_spans(docs, window=3).cleaned)

    assert {doc_id: row.text for doc_id, row in cleaned.items()} == {
        -5: "a b c",
        7: "X\n\nY  Z\n",
    }


def test_handles_empty_input(spark):
    result = remove_repeated_spans(corpus.documents(spark, []))

    assert result.cleaned.count() == result.spans.count() == 0


def test_query_returns_sha256_of_remaining_words(spark, samples):
    data_dir = f"{samples}/sf0.01"
    texts = {
        r.doc_id: r.text
        for r in spark.read.parquet(f"{data_dir}/documents.parquet").collect()
    }

    actual = corpus.index_by_id(queries.repeated_spans(spark, data_dir))

    assert {doc_id: row.kept_sha256 for doc_id, row in actual.items()} == {
        doc_id: hashlib.sha256(" ".join(words).encode()).hexdigest()
        for doc_id, words in reference_remaining_words(texts, 20).items()
    }
