"""Tests for URL filtering by host rules and vocabulary. All URLs are synthetic."""

import random
import re

import pytest

from tests.llm import corpus
from tierwise.llm.queries import HOST_RULES
from tierwise.llm.url_filter import HostRule, UrlVocabulary, classify_urls


def run_url_filter(spark, urls, *filter_args):
    pages = corpus.table(
        spark, list(enumerate(urls)), schema="page_id long, url string"
    )
    classified = classify_urls(
        corpus.with_conflicting_columns(pages, "host", "verdict"), *filter_args
    )
    return classified.orderBy("page_id").collect()


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "http://M.Example.ORG/es/1?q=/#y": (
            "m.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/12": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://notexample.org/es/casino": (
            "notexample.org",
            "/es/casino",
            "org/",
            "allow",
        ),
        "http://example.org?x=/es/": ("example.org", "", None, "allow"),
        "http://example.com:80/de/": ("example.com:80", "/de/", None, "allow"),
        "a://com/de/b://example.org/": (
            "com",
            "/de/b://example.org/",
            "com/de/",
            "block",
        ),
        "http://Ä.example.net/\ncasino": ("Ä.example.net", "/\ncasino", None, "block"),
        "example.com/de/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }

    rows = run_url_filter(spark, cases, HOST_RULES)

    assert [(row.host, row.path, row.rule, row.verdict) for row in rows] == list(
        cases.values()
    )


def test_blocks_on_one_strict_term_or_multiple_soft_terms(spark):
    cases = {
        "Casino888": "block",
        "c%61sino": "block",
        "x/" * 200_000 + "casino": "block",
        "specialist/occasinoal": "allow",
        "cheap-pills": "block",
        "pills/pills/pills": "allow",
        "free-hot-chocolate": "allow",
        "essex/adult-education": "allow",
    }

    rows = run_url_filter(spark, [f"http://example.net/{path}" for path in cases])

    assert [row.verdict for row in rows] == list(cases.values())


def test_term_hits_match_regex_reference(spark):
    vocabulary = UrlVocabulary(
        ["aba", "b-b"], {"a": 0.5, "ab": 1.0, "a-b": 2.0, "ba": 0.25}
    )
    rng = random.Random(0)
    urls = ["".join(rng.choices("aabb-1é", k=rng.randrange(25))) for _ in range(300)]

    for url, row in zip(urls, run_url_filter(spark, urls, (), vocabulary), strict=True):
        hits = {
            term: len(re.findall(rf"(?<![abé])(?={term}(?![abé]))", url))
            for term in (*vocabulary.strict, *vocabulary.soft)
        }
        assert row.terms == sorted(term for term in hits if hits[term])
        assert row.strict_hits == sum(hits[term] for term in vocabulary.strict)
        assert row.soft_weight == sum(
            w for term, w in vocabulary.soft.items() if hits[term]
        )


def test_handles_empty_inputs_and_duplicate_rows(spark):
    pages = corpus.table(
        spark, [(None, "casino")] * 2, schema="page_id long, url string"
    )

    without_terms = classify_urls(pages, (), UrlVocabulary([], {}))

    assert [row.verdict for row in without_terms.collect()] == ["allow"] * 2
    assert run_url_filter(spark, []) == []
    with pytest.raises(ValueError, match="allows or blocks"):
        HostRule("maybe", "org")
