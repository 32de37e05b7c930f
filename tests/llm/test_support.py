"""Tests for the helpers shared by the corpus operators."""

import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from tests.llm import corpus
from tierwise.llm.queries import BYTE_BPE, WORD_BPE
from tierwise.llm.support import components, tokens
from tierwise.llm.support.bundles import serialize_column, unpack
from tierwise.llm.support.steps import temporary_folder, store
from tierwise.llm.support.words import Words
from tierwise.sources import files

FRAGMENTS = [*"ab Z9.,!:'<|>\n\r\t\x0b\x1c\x00\x85\xa0\u2003\u3000\u0301éΣ語😀"]
FRAGMENTS += ["'s", "  ", "<|endoftext|>"]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join)
)
FAST_SETTINGS = settings(
    max_examples=300, deadline=None, database=None, derandomize=True
)


@FAST_SETTINGS
@given(TEXTS, st.booleans(), st.integers(1, 5))
def test_fingerprints_match_iff_ngrams_match(texts, lower, width):
    doc_words = [corpus.words(text, lower) for text in texts]
    ngrams = [
        tuple(doc[i : i + width])
        for doc in doc_words
        for i in range(len(doc) - width + 1)
    ]

    words = Words.of(pa.array(["skipped", *texts], pa.string())[1:], lower)

    fingerprints = words.window_prints(width)[words.window_starts(width)].tolist()
    assert words.counts.tolist() == list(map(len, doc_words))
    assert words.data.tobytes().decode() == "".join(
        f"{word} " for doc in doc_words for word in doc
    )
    assert (
        len(set(ngrams))
        == len(set(fingerprints))
        == len(set(zip(ngrams, fingerprints, strict=True)))
    )


@pytest.fixture(scope="module", params=[BYTE_BPE, WORD_BPE], ids=["bytes", "words"])
def vocabulary_and_encoder(request):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], request.param.file).read_text(
        encoding="utf-8"
    )
    return request.param, tokens.CachingEncoder(tokenizer_json, request.param.end_id)


@FAST_SETTINGS
@given(TEXTS)
def test_caching_encoder_matches_tokenizer_ids(vocabulary_and_encoder, texts):
    vocabulary, encoder = vocabulary_and_encoder

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(tokens, "REMEMBERED_BYTES", 5000)
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))

    actual = [ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])]
    assert actual == [corpus.token_ids(vocabulary, text) for text in texts]


def test_encodes_whole_texts_when_tokenizer_merges_across_spaces():
    model = models.BPE(
        {"f": 0, " ": 1, "t": 2, "f ": 3, "f t": 70_000}, [("f", " "), ("f ", "t")]
    )

    ids, _ = tokens.CachingEncoder(Tokenizer(model).to_str(), end_id=4).encode(
        pa.array(["f t", "t"])
    )

    assert ids.tolist() == [70_000, 4, 2, 4]


@pytest.mark.parametrize(
    "values", [[], [0, 255, 256], [-(2**63), 2**63 - 1], [0.1, -np.inf]]
)
def test_numeric_column_serialization_round_trips(values):
    assert unpack(serialize_column(np.array(values))).tolist() == values


def test_finds_connected_components_across_many_shards(
    spark, without_broadcasts, monkeypatch
):
    monkeypatch.setattr(components, "LINKS_PER_TASK", 60)
    nodes = random.Random(0).sample(range(-500, 500), 200)
    edges = [*zip(nodes[:40], nodes[1:41]), *((999, node) for node in nodes[50:150])]
    edges += [*zip(nodes[150::2], nodes[151::2]), (nodes[45], nodes[45]), *edges[:5]]

    roots = components.find_connected_components(
        corpus.table(spark, edges, schema="a long, b long")
    )

    expected = corpus.reference_components([*nodes, 999], edges)
    assert sorted(map(tuple, roots.collect())) == sorted(
        (n, r) for n, r in expected.items() if n != r
    )


def test_intermediate_results_use_checkpoint_dir_and_preserve_config(spark):
    cleanup_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    with temporary_folder(spark) as temp_dir:
        assert store(spark.range(5).repartition(2), temp_dir).count() == 5

    assert temp_dir.startswith(spark.conf.get("spark.checkpoint.dir"))
    assert not files.exists(spark, temp_dir)
    assert spark.conf.get(cleanup_key) == "false"
