"""Perplexity scoring with a hierarchical Pitman-Yor bigram language model.

The model uses the Chinese restaurant process representation. Each context word has a restaurant
whose customers are the tokens that follow it, and each predicted word is a dish. Every table sends
a customer to a parent restaurant shared by all contexts, whose base distribution is uniform over
the vocabulary plus one unknown word. No bigrams or words are pruned.

Each Gibbs sweep resamples the context restaurants given the parent (per tile), then the parent
given their table counts (per bucket), then each level's discount and strength. Every sample after
burn-in is retained, and a token's probability is its mean predictive probability across those
samples. Sampling is seeded per tile, so task retries are deterministic.

Null or empty text consists of only the end token, and long texts are not truncated. Rows with a
null id are dropped, and the rest are deduplicated by id, keeping the maximum text. Other columns
are ignored. A model trained on no documents contains only the unknown word and assigns every token
probability 1.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import astuple, dataclass
from functools import cache, reduce
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    octet_length,
    sort_array,
    struct,
    zeroifnull,
)

from tierwise.llm import seating
from tierwise.llm.pair_counts import (
    TileSalting,
    BigramCounts,
    TileVocabulary,
    TokenBigrams,
    join_buckets_to_tiles,
    decode_cells,
    count_bigrams,
    cell_coordinates,
)
from tierwise.llm.seating import PitmanYorPrior
from tierwise.llm.support import arrays, bundles
from tierwise.llm.support.bundles import serialize_column, unpack
from tierwise.llm.support.shipping import ship_library
from tierwise.llm.support.steps import (
    get_unique_documents,
    store,
    materialize_with_metrics,
)
from tierwise.sources import files

_CONTEXT_DRAWS, _DISH_DRAWS, _TILE_DRAWS, _PARENT_DRAWS, _SHARED_DRAWS = range(5)
_TOKEN_BATCH_SIZE = 1 << 17
_BYTES_PER_SUM_SHARD = 64 * 1024 * 1024

_METADATA_FILE = "figures.json"
_SEATED_TILE_SCHEMA = (
    "tile long, tables binary, by_context binary, by_dish binary, evidence binary"
)
_BUCKET_SCHEMA = (
    "bucket long, counts binary, context_tables binary, parent_customers binary, "
    "parent_tables binary, summary binary"
)
_SUM_COLUMN_TYPES = {
    "n_tokens": "long",
    "n_known": "long",
    "base_score": "double",
    "score": "double",
}


@dataclass(frozen=True)
class HierarchyParams:
    """Global parameters of one sample, shared by all tasks: both priors and the parent totals."""

    contexts: PitmanYorPrior
    parent: PitmanYorPrior
    parent_customers: int
    parent_tables: int


@dataclass(frozen=True)
class Seating:
    """One state of the Gibbs sampler.

    ``buckets`` holds each word's ``context_tables`` (in its own restaurant), ``parent_customers``
    and ``parent_tables``. ``tiles`` holds the ``tables`` of each bigram that occurs more than once.
    """

    levels: HierarchyParams
    buckets: DataFrame
    tiles: DataFrame | None = None


@dataclass(frozen=True)
class PitmanYorModel:
    """Training counts and retained Gibbs samples. Both are lost when Spark exits unless saved."""

    counts: BigramCounts
    samples: Sequence[Seating]

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PitmanYorModel:
        """Load a model from a directory written by ``save``."""
        metadata = json.loads(files.read_text(spark, f"{path}/{_METADATA_FILE}"))
        read = spark.read.parquet
        samples = [
            Seating(
                HierarchyParams(
                    PitmanYorPrior(*contexts), PitmanYorPrior(*parent), *totals
                ),
                read(f"{path}/sample-{sample_idx}/buckets"),
                read(f"{path}/sample-{sample_idx}/tiles"),
            )
            for sample_idx, (contexts, parent, *totals) in enumerate(
                metadata["samples"]
            )
        ]
        counts = BigramCounts(
            *metadata["sizes"], read(f"{path}/lexicon"), read(f"{path}/tiles")
        )
        return cls(counts, samples)

    def save(self, path: str) -> None:
        """Write the model to a new directory as Parquet tables, followed by a metadata file."""
        counts = self.counts
        counts.lexicon.write.parquet(f"{path}/lexicon")
        counts.tiles.write.parquet(f"{path}/tiles")
        for sample_idx, sample in enumerate(self.samples):
            sample.buckets.write.parquet(f"{path}/sample-{sample_idx}/buckets")
            sample.tiles.select("tile", "tables").write.parquet(
                f"{path}/sample-{sample_idx}/tiles"
            )
        metadata = {
            "sizes": [
                counts.n_tokens,
                counts.n_distinct,
                counts.n_bytes,
                counts.n_buckets,
            ],
            "samples": [astuple(sample.levels) for sample in self.samples],
        }
        files.create_file(
            counts.tiles.sparkSession,
            path,
            _METADATA_FILE,
            json.dumps(metadata).encode(),
        )

    def score(self, documents: DataFrame) -> DataFrame:
        """Score documents, which need not be in the training set.

        The result has ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``score``
        (log10 probability of the text), ``perplexity`` and ``base_score`` (log10 probability under
        a unigram baseline with add-one smoothing).
        """
        ship_library(documents.sparkSession)
        texts = get_unique_documents(documents)
        counts = self.counts
        n_bytes = texts.agg(F.sum(zeroifnull(octet_length("text")) + 2)).first()[0] or 1
        tile_sizes = (
            counts.tiles.select("tile", "n_tokens")
            .toArrow()
            .sort_by("tile")["n_tokens"]
        )
        salting = TileSalting(
            np.maximum(tile_sizes.to_numpy(), 1) * (n_bytes / max(counts.n_bytes, 1))
        )
        n_buckets = counts.n_buckets

        def iter_keyed_bigrams(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[bundles.KeyedColumns]:
            for bigrams in TokenBigrams.of(batches):
                tiles = bigrams.tiles(n_buckets, bigrams.contexts, bigrams.dishes)
                words = bigrams.spelled(bigrams.contexts), bigrams.spelled(
                    bigrams.dishes
                )
                yield salting.keys(tiles, _hash_doc_ids(bigrams.doc_ids)), [
                    *words,
                    bigrams.doc_ids,
                ]

        scorer = _TileScorer(
            [sample.levels for sample in self.samples],
            counts.n_tokens,
            counts.n_distinct,
            math.ceil(n_bytes / _BYTES_PER_SUM_SHARD),
        )
        return (
            salting.run(
                self._tiles(),
                texts,
                iter_keyed_bigrams,
                scorer.partial_sums,
                bundles.BUNDLE_SCHEMA,
            )
            .groupBy("key")
            .applyInArrow(
                _merge_partial_sums,
                f"doc_id long, {', '.join(map(' '.join, _SUM_COLUMN_TYPES.items()))}",
            )
            .withColumn("perplexity", F.pow(10.0, -col("score") / col("n_tokens")))
        )

    def _tiles(self) -> DataFrame:
        """Return each tile's scoring inputs, with per-sample values collected into arrays."""
        dish_columns = ["parent_customers", "parent_tables"]
        states = _collect_lists_by_key(
            [s.buckets for s in self.samples],
            "bucket",
            ["context_tables", *dish_columns],
        )
        tile_buckets = join_buckets_to_tiles(
            self.counts.lexicon.join(states, "bucket"),
            self.counts.n_buckets,
            ["words", "counts", "context_tables"],
            ["words", "counts", *dish_columns],
        )
        tables = _collect_lists_by_key(
            [sample.tiles for sample in self.samples], "tile", ["tables"]
        )
        return self.counts.tiles.join(tile_buckets, "tile").join(tables, "tile")


def fit_pitman_yor(
    documents: DataFrame, burn_in: int = 3, n_samples: int = 3, seed: int = 0
) -> PitmanYorModel:
    """Fit a model by counting bigrams and running ``burn_in + n_samples`` Gibbs sweeps."""
    if burn_in < 0 or n_samples < 1:
        raise ValueError("at least one seating must be kept")
    counts = count_bigrams(get_unique_documents(documents))

    # Initialize the sampler with one table per customer.
    initial_columns = dict.fromkeys(
        ["context_tables", "parent_customers", "parent_tables"], col("counts")
    )
    params = HierarchyParams(
        PitmanYorPrior(),
        PitmanYorPrior(discount=0.05),
        counts.n_tokens,
        counts.n_tokens,
    )
    states = [Seating(params, counts.lexicon.withColumns(initial_columns))]
    for sweep_idx in range(burn_in + n_samples):
        sweep = _GibbsSweep(
            states[-1].levels, counts.n_distinct, counts.n_buckets, (seed, sweep_idx)
        )
        states.append(
            _run_sweep(sweep, counts, states[-1].buckets, keep=sweep_idx >= burn_in)
        )
    return PitmanYorModel(counts, states[-n_samples:])


def _run_sweep(
    sweep: _GibbsSweep, counts: BigramCounts, buckets: DataFrame, keep: bool
) -> Seating:
    n_buckets = counts.n_buckets
    tile_buckets = join_buckets_to_tiles(
        buckets, n_buckets, ["context_tables"], ["parent_customers", "parent_tables"]
    )
    tiles = counts.tiles.select("tile", "again", "customers").join(tile_buckets, "tile")
    tiles = tiles.mapInArrow(sweep.reseat_tiles, _SEATED_TILE_SCHEMA)
    if keep:
        tiles = store(tiles)

    context_expr = (
        f"struct(tile DIV {n_buckets} AS bucket, by_context AS shared, evidence)"
    )
    dish_expr = (
        f"struct(tile % {n_buckets} AS bucket, by_dish AS shared, NULL AS evidence)"
    )
    marginals = tiles.selectExpr(f"inline(array({context_expr}, {dish_expr}))").groupBy(
        "bucket"
    )
    word_counts = counts.lexicon.select("bucket", "counts").groupBy("bucket")
    parent = word_counts.cogroup(marginals).applyInArrow(
        lambda a, b: sweep.reseat_parent(a, b), _BUCKET_SCHEMA
    )
    buckets, metrics = materialize_with_metrics(
        parent, summaries=collect_list("summary")
    )
    params = sweep.draw_levels(
        sum(map(unpack, sorted(map(bytes, metrics["summaries"]))))
    )
    return Seating(params, buckets, tiles if keep else None)


@dataclass(frozen=True)
class _GibbsSweep:
    """The steps of one Gibbs sweep, starting from the state with parameters ``levels``."""

    levels: HierarchyParams
    n_distinct: int
    n_buckets: int
    seed: tuple[int, int]

    def reseat_tiles(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Resample each tile's bigram table counts and sum ``customers - tables`` per word."""
        for batch in batches:
            for row_idx in range(len(batch)):
                (tile,) = batch.slice(row_idx, 1).to_pylist()
                yield pa.RecordBatch.from_pylist([self._reseat_tile(tile)])

    def reseat_parent(self, word_counts: pa.Table, marginals: pa.Table) -> pa.Table:
        """Aggregate the table counts of one bucket's words and resample their parent tables."""
        (bucket,) = word_counts.to_pylist()
        counts = unpack(bucket["counts"])
        context_tables = counts.copy()
        customers = counts.copy()
        log_likelihood = 0
        for marginal in marginals.sort_by("evidence").to_pylist():
            if marginal["evidence"] is None:
                customers -= unpack(marginal["shared"])
            else:
                context_tables -= unpack(marginal["shared"])
                log_likelihood += unpack(marginal["evidence"])

        prior = self.levels.parent
        weight = prior.draw_new_table_weight(
            self._rng(_SHARED_DRAWS, 0), self.levels.parent_tables
        )
        weights = np.full(len(counts), max(weight, 1e-12) / (self.n_distinct + 1))
        rng = self._rng(_PARENT_DRAWS, bucket["bucket"])
        tables = seating.sample_table_counts(rng, prior.discount, customers, weights)
        summary = [
            [customers.sum(), tables.sum()],
            log_likelihood
            + seating.restaurant_log_likelihood(counts, context_tables).ravel(),
            seating.dish_log_likelihood(customers, tables).ravel(),
        ]
        sampled = {
            "context_tables": context_tables,
            "parent_customers": customers,
            "parent_tables": tables,
            "summary": np.concatenate(summary),
        }
        return pa.Table.from_pylist(
            [bucket | {name: serialize_column(v) for name, v in sampled.items()}]
        )

    def draw_levels(self, summary: np.ndarray) -> HierarchyParams:
        """Sample both priors given the sum of the per-bucket summaries."""
        customers, tables = summary[:1], summary[1:2]
        context_loglik, parent_loglik = np.split(summary[2:], 2)
        parent_loglik = (
            parent_loglik + seating.restaurant_log_likelihood(customers, tables).ravel()
        )
        rng = self._rng(_SHARED_DRAWS, 1)
        priors = seating.sample_prior(rng, context_loglik), seating.sample_prior(
            rng, parent_loglik
        )
        return HierarchyParams(*priors, int(customers[0]), int(tables[0]))

    def _reseat_tile(self, tile: dict[str, Any]) -> dict[str, Any]:
        context_bucket, dish_bucket = divmod(tile["tile"], self.n_buckets)
        prior = self.levels.contexts
        customers = unpack(tile["customers"])
        # Seed by bucket so all tiles in a row or column sample the same value for a word.
        new_table_weights = prior.draw_new_table_weight(
            self._rng(_CONTEXT_DRAWS, context_bucket),
            unpack(tile["contexts"]["context_tables"]),
        )
        parent_probs = self._draw_parent_chances(
            self._rng(_DISH_DRAWS, dish_bucket), tile["dishes"]
        )
        contexts, dishes = cell_coordinates(
            decode_cells(tile["again"]), len(parent_probs)
        )
        weights = new_table_weights[contexts] * parent_probs[dishes]
        rng = self._rng(_TILE_DRAWS, tile["tile"])
        tables = seating.sample_table_counts(rng, prior.discount, customers, weights)
        sampled = {
            "tables": tables,
            "by_context": np.bincount(
                contexts, customers - tables, len(new_table_weights)
            ).astype(np.int64),
            "by_dish": np.bincount(
                dishes, customers - tables, len(parent_probs)
            ).astype(np.int64),
            "evidence": seating.dish_log_likelihood(customers, tables).ravel(),
        }
        return {"tile": tile["tile"]} | {
            name: serialize_column(values) for name, values in sampled.items()
        }

    def _draw_parent_chances(
        self, rng: np.random.Generator, bucket: dict[str, Any]
    ) -> np.ndarray:
        """Sample each dish's parent probability, using the mean new-table mass and total mass."""
        prior = self.levels.parent
        customers = unpack(bucket["parent_customers"])
        tables = unpack(bucket["parent_tables"])
        new_table_mass = prior.new_table_weight(self.levels.parent_tables) / (
            self.n_distinct + 1
        )
        masses = (
            rng.standard_gamma(customers - prior.discount * tables) + new_table_mass
        )
        return masses / (prior.strength + self.levels.parent_customers)

    def _rng(self, stream_id: int, index: int) -> np.random.Generator:
        return np.random.default_rng([*self.seed, stream_id, index])


@dataclass(frozen=True)
class _TileScorer:
    """Scores a tile's tokens and hash-partitions the per-document sums into ``n_shards``."""

    samples: Sequence[HierarchyParams]
    n_tokens: int
    n_distinct: int
    n_shards: int

    def partial_sums(self, tile: dict[str, Any], tokens: pa.Table) -> pa.Table:
        """Return this tile's partial sums per ``doc_id``, bundled by shard."""
        totals = _sum_by_document(self._sums(tile, tokens))
        doc_ids, *sums = (column.to_numpy() for column in totals.columns)
        return pa.table(
            bundles.bundle(_hash_doc_ids(doc_ids) % self.n_shards, [doc_ids, *sums])
        )

    def _sums(
        self, tile: dict[str, Any], tokens: pa.Table
    ) -> Iterator[list[np.ndarray]]:
        """Yield ``doc_id`` and the sums for each run of consecutive tokens from one document."""
        vocabulary = TileVocabulary(tile)
        predict = self._predictor(tile)
        smoothed_total = self.n_tokens + self.n_distinct + 1

        def score_batch(cells: np.ndarray, doc_ids: np.ndarray) -> list[np.ndarray]:
            unique_cells, inverse = np.unique(cells, return_inverse=True)
            counts, probs = predict(unique_cells)
            terms = (
                np.minimum(counts, 1),
                np.log10((counts + 1) / smoothed_total),
                np.log10(probs),
            )
            run_bounds = arrays.run_bounds(doc_ids)
            run_sums = (
                np.add.reduceat(term[inverse], run_bounds[:-1]) for term in terms
            )
            return [doc_ids[run_bounds[:-1]], np.diff(run_bounds), *run_sums]

        for contexts, dishes, doc_ids in bundles.unbundle(tokens):
            cells = vocabulary.cells(contexts, dishes)
            split_points = range(_TOKEN_BATCH_SIZE, len(doc_ids), _TOKEN_BATCH_SIZE)
            batch_sums = map(
                score_batch,
                np.split(cells, split_points),
                np.split(doc_ids, split_points),
            )
            yield [np.concatenate(column) for column in zip(*batch_sums, strict=True)]

    def _predictor(self, tile: dict[str, Any]) -> Callable[[np.ndarray], tuple]:
        """Build a function mapping cells to dish training counts and mean predictive probabilities."""
        context, dish = tile["contexts"], tile["dishes"]
        singleton_cells = decode_cells(tile["once"])
        repeated_cells = decode_cells(tile["again"])

        @cache
        def decode_counts(packed: bytes) -> np.ndarray:
            counts = np.append(unpack(packed), 0)
            return counts.astype(np.min_scalar_type(counts.max()))

        def get_counts(packed: bytes, indices: np.ndarray) -> np.ndarray:
            """Look up counts by index. The last index represents unseen entries and returns 0."""
            return decode_counts(packed)[indices].astype(np.int64)

        def predict(cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            rows, columns = cell_coordinates(
                cells, len(decode_counts(dish["counts"])) - 1
            )
            is_singleton = arrays.find_sorted_indices(singleton_cells, cells) >= 0
            repeated_idx = arrays.find_sorted_indices(repeated_cells, cells)
            customers = get_counts(tile["customers"], repeated_idx) + is_singleton
            context_customers = get_counts(context["counts"], rows)
            prob_sums = np.zeros(len(cells))
            for i, params in enumerate(self.samples):
                parent_probs = params.parent.predict(
                    [
                        get_counts(dish[name][i], columns)
                        for name in ("parent_customers", "parent_tables")
                    ],
                    (params.parent_customers, params.parent_tables),
                    1 / (self.n_distinct + 1),
                )
                prob_sums += params.contexts.predict(
                    (
                        customers,
                        get_counts(tile["tables"][i], repeated_idx) + is_singleton,
                    ),
                    (context_customers, get_counts(context["context_tables"][i], rows)),
                    parent_probs,
                )
            return get_counts(dish["counts"], columns), prob_sums / len(self.samples)

        return predict


def _collect_lists_by_key(
    dfs: Sequence[DataFrame], key: str, columns: Sequence[str]
) -> DataFrame:
    """Return one row per key, collecting each column into an array in the order of ``dfs``."""
    indexed_dfs = (
        df.select(key, struct(lit(i).alias("no"), *columns)) for i, df in enumerate(dfs)
    )
    grouped = reduce(DataFrame.union, indexed_dfs).toDF(key, "values").groupBy(key)
    collected = grouped.agg(sort_array(collect_list("values")).alias("values"))
    return collected.select(key, *(f"values.{name}" for name in columns))


def _hash_doc_ids(doc_ids: np.ndarray) -> np.ndarray:
    return arrays.splitmix64(doc_ids).view(np.int64)


def _merge_partial_sums(partial_sums: pa.Table) -> pa.Table:
    return _sum_by_document(bundles.unbundle(partial_sums))


def _sum_by_document(partial_sums: Iterator[Sequence[np.ndarray]]) -> pa.Table:
    dtypes = {"doc_id": "long"} | _SUM_COLUMN_TYPES
    totals = pa.table({name: np.empty(0, dtype) for name, dtype in dtypes.items()})
    for columns in partial_sums:
        combined = pa.concat_tables(
            [totals, pa.table(list(columns), totals.column_names)]
        )
        sums = combined.group_by("doc_id", use_threads=False).aggregate(
            [(n, "sum") for n in _SUM_COLUMN_TYPES]
        )
        totals = sums.rename_columns(totals.column_names)
    return totals
