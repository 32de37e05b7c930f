"""Tests for template line removal, using handwritten cases and a reference run on sample data."""

import math
import re
from collections import Counter, defaultdict

from tests.llm import corpus
from tierwise.llm import queries
from tierwise.llm.line_templates import TemplateTreeConfig, drop_template_lines

NAMES = ["Ana", "Bo", "Cy", "Di", "Ed", "Flo", "Gus", "Hal"]


def reference_template_removal(texts, config):
    """Remove template lines in pure Python (reference implementation)."""
    masked_lines = {
        (doc_id, line_no): [
            "<*>" if re.search("[0-9@/]", w) else w for w in corpus.words(line)
        ]
        for doc_id, text in texts.items()
        for line_no, line in enumerate(text.split("\n"))
    }

    def get_token_keys(words):
        return [
            (len(words), *words[: config.depth], *indexed_word)
            for indexed_word in enumerate(words)
        ]

    support = Counter(
        key for words in masked_lines.values() for key in get_token_keys(words)
    )
    occurrences = defaultdict(set)
    for line_key, words in masked_lines.items():
        counts = [support[key] for key in get_token_keys(words)]
        n_constant = max(math.ceil(len(words) * config.similarity), config.depth + 1)
        threshold = min(sorted(counts, reverse=True)[:n_constant], default=0)
        template = tuple(w if n >= threshold else "<*>" for w, n in zip(words, counts))
        if set(template) == {"<*>"}:
            template = tuple(words)
        if set(template) == {"<*>"}:
            template = tuple(corpus.words(texts[line_key[0]].split("\n")[line_key[1]]))
        if threshold >= config.min_documents:
            occurrences[template].add(line_key)
    dropped = set().union(
        *(
            keys
            for keys in occurrences.values()
            if len(dict(keys)) >= config.min_documents
        )
    )
    return {
        doc_id: "\n".join(
            x for i, x in enumerate(text.split("\n")) if (doc_id, i) not in dropped
        )
        for doc_id, text in texts.items()
    }


def test_variable_fields_become_wildcards(spark, without_broadcasts):
    bodies = [
        f"{corpus.generate_text(i, 30)}\n\n{i}{i}\nOf the {name}"
        for i, name in enumerate(NAMES)
    ]
    texts = [
        f"Posted by {name} in the forum on 2020-01-0{i}\n{body}\n"
        f"  Posted\tby {name.upper()} as  a guest  of {name.lower()}\r\n{i}:00 page was built"
        for i, (name, body) in enumerate(zip(NAMES, bodies))
    ]

    result = drop_template_lines(corpus.documents(spark, texts))

    assert sorted(map(tuple, result.templates.collect())) == [
        ("<*> page was built", 8, 8, 0),
        ("Posted by <*> as a guest of <*>", 8, 8, 0),
        ("Posted by <*> in the forum on <*>", 8, 8, 0),
    ]
    assert [row.text for row in result.documents.orderBy("doc_id").collect()] == bodies


def test_detects_variable_field_with_skewed_values(spark):
    texts = [f"Comments are now {state} here" for state in ["closed"] * 30 + ["open"]]

    result = drop_template_lines(corpus.documents(spark, texts))

    assert [row[:2] for row in result.templates.collect()] == [
        ("Comments are now <*> here", 31)
    ]


def test_all_wildcard_template_falls_back_to_masked_or_exact_line(spark):
    bodies = [f"{name}\n\nposts/{i}" for i, name in enumerate(NAMES[:5])]
    texts = [
        f"Home/About\n{body}\n2024-01-05 10:32 4{i} views"
        for i, body in enumerate(bodies)
    ]
    unmatched_texts = ["2024-01-06 09:00 7 comments", *["in/four"] * 4]

    result = drop_template_lines(corpus.documents(spark, texts + unmatched_texts))

    assert sorted(map(tuple, result.templates.collect())) == [
        ("<*> <*> <*> views", 5, 5, 0),
        ("Home/About", 5, 5, 0),
    ]
    assert [
        row.text for row in result.documents.orderBy("doc_id").collect()
    ] == bodies + unmatched_texts


def test_counts_distinct_documents_and_keeps_first(spark):
    long_line = corpus.generate_text("long", 20_000, line_words=20_000)
    rows = [
        (i, f"in five\n{long_line}" + "\nin four" * (i > 1), None) for i in range(1, 6)
    ]
    rows += [(6, "in one\n" * 9, "a"), *[(7, "in equal rows", "a")] * 5]

    result = drop_template_lines(
        corpus.table(spark, rows), TemplateTreeConfig(keep_first=True)
    )

    expected = [rows[0], *((i, "in four", None) for i in range(2, 6)), *rows[5:]]
    assert Counter(map(tuple, result.documents.collect())) == Counter(expected)


def test_preserves_edge_case_rows_and_schema(spark):
    rows = [(None, text, None) for text in corpus.EDGE_CASE_TEXTS]
    rows += [
        (doc_id, f"menu\n{name}", "a")
        for doc_id, name in zip([None, None, 1, 1, 2], NAMES)
    ]
    docs = corpus.with_conflicting_columns(
        corpus.table(spark, rows), "doc", "lines", "dropped"
    )

    cleaned_df = drop_template_lines(docs).documents

    texts = [row.text for row in cleaned_df.collect()]
    assert cleaned_df.dtypes == docs.dtypes
    assert Counter(texts) == Counter([*corpus.EDGE_CASE_TEXTS, *NAMES[:5]])


def test_handles_empty_input(spark):
    assert drop_template_lines(corpus.documents(spark, [])).documents.count() == 0


def test_query_matches_reference(spark, samples):
    sf_dir = f"{samples}/sf0.01"
    texts = {
        r.doc_id: r.text
        for r in spark.read.parquet(f"{sf_dir}/documents.parquet").collect()
    }

    cleaned = corpus.index_by_id(queries.template_lines(spark, sf_dir))

    assert {i: row.text for i, row in cleaned.items()} == reference_template_removal(
        texts, TemplateTreeConfig()
    )
    assert any(row.n_dropped for row in cleaned.values())
