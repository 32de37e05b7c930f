"""Classify pages by URL, using explicit host rules first and then a weighted term vocabulary.

A single Aho-Corasick pass over the percent-decoded, case-folded URL finds all terms. A match counts
only if it is not adjacent to a letter, so ``essex`` does not match ``sex``, but ``casino888``
matches ``casino``. One strict term blocks a page; soft terms block it only in combination.

Rows are classified independently, so ids may be null or duplicated. A URL that is null or lacks
``://`` has an empty host and path and matches no rule. A null or empty URL also matches no terms
and is allowed.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    regexp_extract,
    translate,
    when,
)

from tierwise.llm.support.shipping import ship_library

# Terms that are enough on their own to flag adult, gambling, drug-selling or piracy sites.
STRICT_TERMS = (
    "camgirl",
    "camgirls",
    "casino",
    "casinos",
    "cialis",
    "hentai",
    "keygen",
    "levitra",
    "porn",
    "porno",
    "sportsbook",
    "viagra",
    "warez",
    "xxx",
)

# Weights for terms that are common on such sites but also have legitimate uses.
SOFT_TERMS = {
    "ads": 0.5,
    "adult": 1.0,
    "bet": 0.75,
    "bets": 1.0,
    "betting": 1.0,
    "bonus": 0.5,
    "cams": 0.75,
    "cheap": 0.5,
    "click": 0.5,
    "crack": 0.75,
    "dating": 0.75,
    "escort": 1.0,
    "free": 0.5,
    "girls": 0.5,
    "hot": 0.5,
    "jackpot": 1.0,
    "loans": 0.75,
    "lottery": 0.75,
    "nude": 1.0,
    "payday": 1.0,
    "pharmacy": 0.75,
    "pills": 1.0,
    "poker": 1.0,
    "replica": 1.0,
    "roulette": 1.0,
    "sex": 1.0,
    "slots": 1.0,
    "spam": 1.0,
    "spins": 1.0,
    "torrent": 1.0,
    "win": 0.5,
}

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class HostRule:
    """An allow or block rule for a host and its subdomains, limited to the ``path`` prefix."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in ("allow", "block") or not self.host:
            raise ValueError(f"a rule allows or blocks a named host, unlike {self}")

    @property
    def name(self) -> str:
        """The rule's display name in the output."""
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        """Return whether the rule matches the given lowercase host and path."""
        rule_host = self.host.lower()
        return ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class UrlVocabulary:
    """Terms and thresholds for blocking URLs.

    Soft terms block a URL if at least ``min_soft_terms`` distinct terms match and their total
    weight is at least ``min_soft_weight``.
    """

    strict: Sequence[str] = STRICT_TERMS
    soft: Mapping[str, float] = field(default_factory=SOFT_TERMS.copy)
    min_soft_terms: int = 2
    min_soft_weight: float = 1.5

    def automaton(self) -> ahocorasick.Automaton:
        """Build a matcher that yields each match's term and weight (None for strict terms)."""
        matcher = ahocorasick.Automaton()
        for term, weight in {**self.soft, **dict.fromkeys(self.strict)}.items():
            matcher.add_word(term.casefold(), (term.casefold(), weight))
        matcher.make_automaton()
        return matcher


def classify_urls(
    pages: DataFrame,
    rules: Sequence[HostRule] = (),
    vocabulary: UrlVocabulary = UrlVocabulary(),
) -> DataFrame:
    """Classify each ``url`` without a shuffle, overwriting any existing output columns.

    Adds ``host``, ``path``, ``rule``, ``verdict`` (allow or block), ``strict_hits``, ``soft_hits``
    (distinct terms), ``soft_weight`` and ``terms``. The longest matching rule takes precedence,
    with ties going to the first listed. If no rule matches, the vocabulary determines the verdict.
    """
    ship_library(pages.sparkSession)
    url = coalesce(col("url").cast("string"), lit(""))
    host = regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)
    host = translate(host, string.ascii_uppercase, string.ascii_lowercase)
    parsed_pages = pages.withColumns(
        {"host": host, "path": regexp_extract(url, _HOST_AND_PATH_PATTERN, 2)}
    )

    sorted_rules = sorted(rules, key=lambda rule: -len(rule.name))
    rule_conditions = [
        (rule.fits(col("host"), col("path")), rule) for rule in sorted_rules
    ]
    hits = _count_term_matches(url, vocabulary)
    is_blocked_by_terms = (hits["strict_hits"] > 0) | (
        (hits["soft_hits"] >= vocabulary.min_soft_terms)
        & (hits["soft_weight"] >= vocabulary.min_soft_weight)
    )
    term_verdict = when(is_blocked_by_terms, "block").otherwise("allow")
    null_rule = lit(None).cast("string")
    return parsed_pages.withColumns(
        {
            "rule": coalesce(
                *(when(cond, rule.name) for cond, rule in rule_conditions), null_rule
            ),
            "verdict": coalesce(
                *(when(cond, rule.verdict) for cond, rule in rule_conditions),
                term_verdict,
            ),
        }
        | {
            name: hits[name]
            for name in ("strict_hits", "soft_hits", "soft_weight", "terms")
        }
    )


def _count_term_matches(url: Column, vocabulary: UrlVocabulary) -> Column:
    @arrow_udf(
        "strict_hits long, soft_hits long, soft_weight double, terms array<string>"
    )
    def count_terms(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = vocabulary.automaton()
        for urls in batches:
            hits_per_url = [
                list(_iter_whole_word_matches(matcher, url)) for url in urls.to_pylist()
            ]
            soft_weights = [
                [w for _, w in dict(hits).items() if w is not None]
                for hits in hits_per_url
            ]
            columns = {
                "strict_hits": pa.array(
                    [sum(w is None for _, w in hits) for hits in hits_per_url],
                    pa.int64(),
                ),
                "soft_hits": pa.array(map(len, soft_weights), pa.int64()),
                "soft_weight": pa.array(map(sum, soft_weights), pa.float64()),
                "terms": pa.array(
                    [sorted(dict(hits)) for hits in hits_per_url], pa.list_(pa.string())
                ),
            }
            yield pa.record_batch(columns).to_struct_array()

    return count_terms(url)


def _iter_whole_word_matches(
    matcher: ahocorasick.Automaton, url: str
) -> Iterator[tuple[str, float | None]]:
    if not len(matcher):
        return
    text = f"\n{unquote(url).casefold()}\n"
    for end_index, (term, weight) in matcher.iter(text):
        if (
            not text[end_index - len(term)].isalpha()
            and not text[end_index + 1].isalpha()
        ):
            yield term, weight
