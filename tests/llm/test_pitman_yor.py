"""Tests for the Pitman-Yor language model: bigram counts, sampling and predictions."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from tests.llm import corpus
from tierwise.llm import pair_counts, queries, seating
from tierwise.llm.pair_counts import decode_cells, cell_coordinates
from tierwise.llm.pitman_yor import PitmanYorModel, fit_pitman_yor
from tierwise.llm.support import bundles
from tierwise.llm.support.bundles import unpack

END_TOKEN = "\n"


def generate_markov_text(seed, n_words):
    """Generate text from a Markov chain in which each word has three likely successors."""
    rng, word_ids = random.Random(seed), [seed % 40]
    for _ in range(n_words):
        likely_next = (7 * word_ids[-1] + rng.randrange(3)) % 40
        word_ids.append(likely_next if rng.random() < 0.9 else rng.randrange(40))
    return " ".join(f"W{word_id}" for word_id in word_ids)


def tokenize(text):
    return [*corpus.words(text, lower=True), END_TOKEN]


def bigrams(text):
    return list(zip([END_TOKEN, *tokenize(text)], tokenize(text)))


TRAINING_TEXTS = [
    *(generate_markov_text(seed, 150) for seed in range(60)),
    *corpus.EDGE_CASE_TEXTS,
]


def build_bigram_decoder(counts):
    """Return the words in each bucket and a function that decodes a tile's cells to bigrams."""
    lexicon = {
        row.bucket: [word.decode() for word in unpack(row.words).to_pylist()]
        for row in counts.lexicon.collect()
    }

    def decode(tile, packed):
        contexts, words = (lexicon[bucket] for bucket in divmod(tile, counts.n_buckets))
        coordinates = zip(
            *cell_coordinates(decode_cells(packed), len(words)), strict=True
        )
        return [(contexts[row], words[column]) for row, column in coordinates]

    return lexicon, decode


@pytest.fixture(scope="module")
def model(spark):
    """Fit a nine-tile model, forcing the multi-stage shuffle used for large tile counts."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(pair_counts, "TOKENS_PER_TILE", 1500)
        patch.setattr(bundles, "MAX_FAN_OUT", 4)
        yield fit_pitman_yor(
            corpus.documents(spark, TRAINING_TEXTS), burn_in=2, n_samples=2
        )


@pytest.fixture(scope="module")
def seatings(model):
    """Collect each sample's levels, per-bigram table counts and per-word parent table counts."""
    lexicon, decode = build_bigram_decoder(model.counts)
    results = []
    for sample in model.samples:
        tables, parent = Counter(), Counter()
        for row in model.counts.tiles.join(sample.tiles, "tile").collect():
            tables.update(decode(row.tile, row.once))
            tables.update(
                dict(zip(decode(row.tile, row.again), unpack(row.tables), strict=True))
            )
        for row in sample.buckets.collect():
            parent.update(
                dict(zip(lexicon[row.bucket], unpack(row.parent_tables), strict=True))
            )
        results.append((sample.levels, tables, parent))
    return results


def reference_predictor(levels, tables, parent_tables):
    """Return the textbook predictive probability function for one seating arrangement."""
    customers = Counter(bigram for text in TRAINING_TEXTS for bigram in bigrams(text))
    context_customers = Counter()
    context_tables = Counter()
    parent_customers = Counter()
    for (context, word), count in customers.items():
        context_customers[context] += count
        context_tables[context] += tables[context, word]
        parent_customers[word] += tables[context, word]

    def predict(context, word):
        d = levels.parent.discount
        s = levels.parent.strength
        base_mass = (s + d * parent_tables.total()) / (len(parent_customers) + 1)
        parent_prob = (parent_customers[word] - d * parent_tables[word] + base_mass) / (
            s + parent_customers.total()
        )
        d = levels.contexts.discount
        s = levels.contexts.strength
        discounted_count = customers[context, word] - d * tables[context, word]
        return (discounted_count + (s + d * context_tables[context]) * parent_prob) / (
            s + context_customers[context]
        )

    return predict


def test_table_counts_cover_all_bigrams_and_differ_between_samples(model, seatings):
    customers = Counter(bigram for text in TRAINING_TEXTS for bigram in bigrams(text))

    assert model.counts.n_buckets == 3
    for levels, tables, parent in seatings:
        assert tables.keys() == customers.keys()
        assert all(1 <= tables[bigram] <= count for bigram, count in customers.items())
        assert (levels.parent_customers, levels.parent_tables) == (
            tables.total(),
            parent.total(),
        )
    assert seatings[0][1] != seatings[1][1]


def test_counts_bigrams_in_tile_skewed_by_frequent_word(spark, monkeypatch):
    monkeypatch.setattr(pair_counts, "TOKENS_PER_TILE", 300)
    texts = [
        " the ".join(corpus.words(corpus.generate_text(seed % 15, 100)))
        for seed in range(20)
    ]

    counts = pair_counts.count_bigrams(corpus.documents(spark, texts))

    (_, decode), actual = build_bigram_decoder(counts), Counter()
    for row in corpus.index_by_id(counts.tiles, "tile").values():
        actual.update(decode(row.tile, row.once))
        actual.update(
            dict(zip(decode(row.tile, row.again), unpack(row.customers), strict=True))
        )
    assert actual == Counter(bigram for text in texts for bigram in bigrams(text))


def test_predicted_probabilities_sum_to_one(seatings):
    predict = reference_predictor(*seatings[0])
    vocabulary = {
        *(token for text in TRAINING_TEXTS for token in tokenize(text)),
        "unknown",
    }

    for context in ("w3", "a", END_TOKEN, "unknown"):
        assert sum(predict(context, word) for word in vocabulary) == pytest.approx(1)


def test_scores_use_mean_probability_across_samples(spark, model, seatings):
    texts = [
        *TRAINING_TEXTS[-15:],
        generate_markov_text(99, 40_000),
        "never seen w1 w7 before",
    ]
    counts = Counter(token for text in TRAINING_TEXTS for token in tokenize(text))
    predictors = [reference_predictor(*sample) for sample in seatings]
    docs = corpus.with_conflicting_columns(
        corpus.documents(spark, texts), "score", "tile", "key"
    )

    scored = corpus.index_by_id(model.score(docs))

    assert len(scored) == len(texts)
    for doc_id, text in enumerate(texts):
        row, smoothed_total = scored[doc_id], counts.total() + len(counts) + 1
        base_score = sum(
            math.log10((counts[token] + 1) / smoothed_total) for token in tokenize(text)
        )
        score = sum(
            count * math.log10(np.mean([predict(*bigram) for predict in predictors]))
            for bigram, count in Counter(bigrams(text)).items()
        )
        assert row.n_tokens == len(tokenize(text))
        assert row.n_known == sum(token in counts for token in tokenize(text))
        assert (row.base_score, row.score) == pytest.approx((base_score, score))
        assert row.perplexity == pytest.approx(10 ** (-score / row.n_tokens))


def test_reloaded_model_perplexity_is_close_to_source_perplexity(
    spark, model, tmp_path
):
    text = generate_markov_text(1000, 3000)
    shuffled = " ".join(random.Random(0).sample(text.split(), 3000))
    docs = corpus.documents(spark, [text, shuffled])
    model.save(str(tmp_path))

    scored = corpus.index_by_id(PitmanYorModel.load(spark, str(tmp_path)).score(docs))

    assert scored[0].score == pytest.approx(
        corpus.index_by_id(model.score(docs))[0].score
    )
    likely_prob, other_prob = 0.3 + 0.1 / 40, 0.1 / 40
    source_perplexity = likely_prob ** (-3 * likely_prob) * other_prob ** (
        -37 * other_prob
    )
    assert scored[0].perplexity < 1.1 * source_perplexity
    assert scored[1].perplexity > 40


def test_handles_empty_input_and_null_or_duplicate_ids(spark):
    model = fit_pitman_yor(corpus.documents(spark, []), burn_in=0, n_samples=1)
    rows = [
        (None, "x", None),
        *[(-1, "a b", None)] * 2,
        (2, "a", None),
        (2, "b c", None),
    ]

    scored = corpus.index_by_id(model.score(corpus.table(spark, rows)))

    assert model.score(corpus.documents(spark, [])).count() == 0
    assert {i: (r.n_tokens, r.n_known) for i, r in scored.items()} == {
        -1: (3, 0),
        2: (3, 0),
    }
    assert all(
        row.score == pytest.approx(0) == row.base_score for row in scored.values()
    )


def test_query_holds_out_one_seventh_and_beats_unigram_baseline(spark, samples):
    data_dir = f"{samples}/sf0.001"
    texts = {
        r.doc_id: r.text
        for r in spark.read.parquet(f"{data_dir}/documents.parquet").collect()
    }
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }

    scored = corpus.index_by_id(queries.pitman_yor_scores(spark, data_dir))

    assert scored.keys() == texts.keys()
    assert {doc_id for doc_id, row in scored.items() if row.held_out} == held_out_ids
    assert scored[0].train_tokens == sum(
        len(tokenize(texts[i])) for i in texts.keys() - held_out_ids
    )
    assert sum(scored[i].score for i in held_out_ids) > sum(
        scored[i].base_score for i in held_out_ids
    )


def exact_log_stirling(discount, customers):
    row = np.array([-np.inf, 0.0])
    for n_seated in range(1, customers):
        existing_table_terms = row + np.log(n_seated - discount * np.arange(len(row)))
        row = np.logaddexp(
            np.append(-np.inf, row), np.append(existing_table_terms, -np.inf)
        )
    return row[1:]


@pytest.mark.parametrize(
    ("discount", "customers", "weight"),
    [
        (0.5, 2, 1.0),
        (0.8, 40, 0.3),
        (0.3, 200, 20.0),
        (0.75, 3000, 900.0),
        (0.5, 3000, 40.0),
    ],
)
def test_sampled_table_counts_follow_conditional_distribution(
    discount, customers, weight
):
    table_counts = np.arange(1, customers + 1)
    log_weights = exact_log_stirling(discount, customers) + table_counts * np.log(
        weight
    )
    expected_cdf = np.cumsum(np.exp(log_weights - np.logaddexp.reduce(log_weights)))

    draws = seating.sample_table_counts(
        np.random.default_rng(0),
        discount,
        np.full(4000, customers),
        np.full(4000, weight),
    )

    assert (
        np.abs(
            np.searchsorted(np.sort(draws), table_counts, "right") / 4000 - expected_cdf
        ).max()
        < 0.04
    )


def test_recovers_prior_from_simulated_chinese_restaurant_process():
    rng = np.random.default_rng(1)
    true_prior = seating.PitmanYorPrior(0.6, 8.0)
    customers = np.full(2000, 200)
    tables = np.zeros(2000, int)
    for n_seated in range(200):
        tables += rng.random(2000) < true_prior.new_table_weight(tables) / (
            true_prior.strength + n_seated
        )

    log_likelihood = seating.dish_log_likelihood(customers, tables)
    log_likelihood += seating.restaurant_log_likelihood(customers, tables)

    assert seating.sample_prior(rng, log_likelihood) == true_prior
