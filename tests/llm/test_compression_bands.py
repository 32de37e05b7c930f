"""Tests for the quality rules: metrics against a reference, and rejection of synthetic bad text."""

import base64
import random
import string
from collections import Counter

import pytest
import zstandard

from tests.llm import corpus
from tierwise.llm import queries
from tierwise.llm.compression_bands import (
    QualityRules,
    evaluate_quality,
    filter_by_quality,
)

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_counts(text):
    words = corpus.words(text)
    lines = [line for line in (text or "").split("\n") if corpus.words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated = {
        i + j for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for j in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 20 or 100 * len(repeated) > 30 * len(words),
    )


def random_base64(n_bytes):
    return base64.encodebytes(random.Random(n_bytes).randbytes(n_bytes)).decode()


def random_words(alphabet, n_bytes):
    # Synthetic noise for testing.
    rng = random.Random(n_bytes)
    words = (
        "".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(n_bytes // 3)
    )
    return " ".join(words)[:n_bytes]


def repetitive_lines(n_lines):
    status = "the_same_long_status_message: nothing_to_report"
    return "\n".join(f"row {n} {status}" for n in range(n_lines))


def test_counts_and_ratios_match_reference_on_edge_cases(spark):
    phrase = corpus.generate_text("run", 15)
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        "a|b <c>\n \n \na|b <c>\na|b <c>\r\n#",
        corpus.generate_text(1, 400_000),
    ]
    texts += [
        f"{phrase} {corpus.generate_text(2, n_words)} {phrase}" for n_words in (69, 70)
    ] + [phrase, phrase]

    results = corpus.index_by_id(
        evaluate_quality(corpus.documents(spark, texts, partitions=1))
    )

    for doc_id, text in enumerate(texts):
        raw = (text or "").encode()
        assert tuple(
            results[doc_id][name] for name in COUNT_COLUMNS
        ) == reference_counts(text)
        assert results[doc_id].ratio == (
            len(zstandard.compress(raw, 3)) / len(raw) if raw else None
        )


def test_reports_rejection_reason_for_each_rule(spark):
    cases = [(None, corpus.generate_text(n, n)) for n in (20, 60, 500, 50_000)] + [
        ("too_short", corpus.generate_text(0, 19)),
        ("repeated_words", f"{corpus.generate_text(0, 30)} " * 3),
        ("repetitive", repetitive_lines(200)),
        ("incompressible", random_base64(4000)),
        ("repetitive_chunks", f"{repetitive_lines(100)} {random_base64(4000)}"),
        (
            "incompressible_chunks",
            f"{corpus.generate_text(0, 1200)} {random_base64(5000)}",
        ),
    ]

    results = corpus.index_by_id(
        evaluate_quality(corpus.documents(spark, [text for _, text in cases]))
    )

    assert [(results[i].reason, results[i].kept) for i in range(len(cases))] == [
        (reason, reason is None) for reason, _ in cases
    ]


def test_rejects_random_letters_and_hex_digits(spark):
    min_sizes = {
        string.ascii_letters: 512,
        string.ascii_lowercase: 2048,
        "0123456789abcdef": 4096,
    }
    texts = [
        random_words(alphabet, n)
        for alphabet, min_size in min_sizes.items()
        for n in (min_size, 10**6)
    ]
    texts.append(
        f"{corpus.generate_text(0, 1200)} {random_words(string.ascii_letters, 6000)}"
    )

    results = corpus.index_by_id(evaluate_quality(corpus.documents(spark, texts)))

    reasons = [results[i].reason for i in range(len(texts))]
    assert reasons == ["incompressible"] * 6 + ["incompressible_chunks"]


def test_ratio_limits_are_interpolated_by_length():
    low, high = QualityRules(bands=((100, 0.4, 1.0), (10_000, 0.2, 0.6))).limits(
        [0, 1000, 10**9]
    )

    assert (list(low), list(high)) == (
        pytest.approx([0.4, 0.3, 0.2]),
        pytest.approx([1, 0.8, 0.6]),
    )


def test_filter_preserves_valid_rows_and_columns(spark):
    valid_text = corpus.generate_text(0, 100)
    rows = [
        (None, valid_text, None),
        (1, valid_text, "a"),
        (1, valid_text, "a"),
        (2, None, "a"),
    ]
    docs = corpus.with_conflicting_columns(corpus.table(spark, rows), "kept", "reason")

    filtered_df = filter_by_quality(docs)

    assert Counter(filtered_df.collect()) == Counter(
        docs.dropna(subset="text").collect()
    )
    assert evaluate_quality(docs).filter("kept").count() == 3
    assert filter_by_quality(corpus.documents(spark, [])).count() == 0


def test_query_keeps_documents_labelled_clean(spark, samples):
    labels_df = spark.read.parquet(f"{samples}/sf0.01/labels.parquet")

    quality_df = queries.compression_quality(spark, f"{samples}/sf0.01")

    assert quality_df.columns[:8] == ["doc_id", *COUNT_COLUMNS, "kept"]
    clean_rows = (
        quality_df.join(labels_df, "doc_id")
        .filter("quality = 1 AND NOT base_failed")
        .collect()
    )
    assert clean_rows and all(row.kept for row in clean_rows)
