"""Helpers for small test corpora. All texts are synthetic, and some are deliberately malformed."""

import os
import random
import re
from functools import cache

from tokenizers import Tokenizer

DOCUMENT_SCHEMA = "doc_id long, text string, source string"

_SYLLABLES = [
    "ka",
    "lo",
    "mi",
    "ter",
    "an",
    "sul",
    "é",
    "ob",
    "rith",
    "u",
    "ven",
    "dra",
    "is",
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two WORDS",
    "no break spaces\u0085stay\x1cinside words",
    "ÄÖÜ İ ΟΔΟΣ 語語語 😀 é \x00 nul",
    "  leading,  double  and trailing!  \n\n\tlines\r\n",
    "x" * 5000,
    "a " * 300,
    "stop <|endoftext|> here. It's 3.14, isn't it?!",
]


def generate_text(seed, n_words, line_words=12):
    """Generate lines of random pseudo-words. Texts with different seeds share no long n-grams."""
    rng = random.Random(seed)
    tokens = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(tokens[i : i + line_words]) for i in range(0, n_words, line_words)
    )


def replace_random_words(text, seed, n_edits):
    """Replace ``n_edits`` randomly chosen words in the text with new ones."""
    rng, tokens = random.Random(seed), words(text)
    for position in rng.sample(range(len(tokens)), n_edits):
        tokens[position] = f"edit{seed}at{position}"
    return " ".join(tokens)


def words(text, lower=False):
    """Split text into words on ASCII whitespace (reference implementation)."""
    text = text or ""
    return re.findall(r"[^ \t-\r]+", text.encode().lower().decode() if lower else text)


def documents(spark, texts, partitions=3):
    """Create a documents DataFrame from the texts, with sequential IDs starting at 0."""
    rows = [(doc_id, text, f"s{doc_id % 3}") for doc_id, text in enumerate(texts)]
    return table(spark, rows, partitions)


def table(spark, rows, partitions=3, schema=DOCUMENT_SCHEMA):
    """Create a repartitioned, checkpointed DataFrame from the rows."""
    return spark.createDataFrame(rows, schema).repartition(partitions).checkpoint()


def with_conflicting_columns(df, *names):
    """Add columns whose names collide with an operator's internal columns."""
    conflicting_names = ("row", "count", "a.b", *names)
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in conflicting_names))


def index_by_id(df, key="doc_id"):
    """Collect the rows into a dict keyed by ID, asserting that IDs are unique."""
    rows = df.collect()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def reference_components(nodes, edges):
    """Map each node to the smallest node in its connected component (reference implementation)."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def token_ids(vocabulary, text):
    """Encode text directly with the tokenizer and append the end-of-text token ID."""
    encoding = _tokenizer(vocabulary).encode(text or "", add_special_tokens=False)
    return [*encoding.ids, vocabulary.end_id]


@cache
def _tokenizer(vocabulary):
    tokenizer_dir = vocabulary.folder or os.environ["TOKENIZER_DIR"]
    return Tokenizer.from_file(os.path.join(tokenizer_dir, vocabulary.file))
