"""Temperature sampling: upweight small sources and sample documents to match the weights.

A source's weight is its share of the tokens raised to an exponent, and then normalised. An exponent
of 1 gives the natural distribution, and 0 a uniform one. Bisection finds the largest exponent that
reaches a target entropy, or a higher one if a source would otherwise exceed the epoch limit.

Each source is hash-partitioned into blocks of roughly equal size, and the block order is permuted
every epoch. Blocks are sampled until the source's token budget is reached, the last one document
by document. Each budget is therefore met to within half a document, and sampling is without
replacement within an epoch. The sample depends on the rows and the seed, not on input partitioning.

Every row is a document, even if its id is null or duplicated. Null is treated as a separate source.
A document counts as at least one token and is never truncated. Empty input gives an empty sample.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
    zeroifnull,
)

from tierwise.llm.support.steps import prepare_join_side, store, row_struct
from tierwise.operators.running import with_preceding_sum

_POSITION_COLUMNS = ("epoch", "block_no", "drawn_before", "progress")


@dataclass(frozen=True)
class MixTarget:
    """Target entropy, token budget and epoch limit for a mixture.

    ``entropy`` is in bits. If unset, it is interpolated between the natural entropy (``evening`` of
    0) and the uniform entropy (``evening`` of 1). ``budget`` is in tokens and defaults to the corpus
    size. No source is sampled for more than ``max_epochs`` epochs, even if the entropy or budget
    target is missed as a result.
    """

    entropy: float | None = None
    evening: float = 0.75
    max_epochs: float = 4.0
    budget: int | None = None

    def __post_init__(self) -> None:
        if self.max_epochs <= 0 or (self.budget or 0) < 0:
            raise ValueError(
                "max_epochs must be positive and the budget must not be negative"
            )


@dataclass(frozen=True)
class Mixture:
    """The solved exponent, source weights and sampled documents.

    ``sources`` has ``source``, ``source_tokens``, ``weight`` and ``budget``. ``draws`` has a row
    for each time a document is sampled: ``row`` (all input columns, unchanged), ``source``,
    ``weight``, ``n_tokens``, ``epoch``, ``block_no``, ``drawn_before`` (tokens already sampled from
    its source) and ``progress``. Sorting by ``progress``, ``source`` and ``drawn_before``
    interleaves the blocks evenly.
    """

    exponent: float
    sources: DataFrame
    draws: DataFrame

    @property
    def documents(self) -> DataFrame:
        """The input rows, each appearing as many times as it was sampled."""
        return self.draws.select("row.*")


def mix_sources(
    documents: DataFrame,
    n_tokens: Column,
    target: MixTarget = MixTarget(),
    block_tokens: int = 65_536,
    seed: int = 0,
) -> Mixture:
    """Temperature-sample documents by ``source``. ``n_tokens`` is evaluated once per document."""
    # Wrap the source in a struct to get a null-safe join and grouping key.
    source_key = struct(col("source").cast("string").alias("source")).alias("key")
    sized_docs = store(
        documents.select(
            row_struct(), source_key, greatest(n_tokens, lit(1)).alias("n_tokens")
        )
    )
    source_sizes = store(
        sized_docs.groupBy("key").agg(F.sum("n_tokens").alias("source_tokens"))
    )

    exponent, normaliser, budget = _solve_mixture(source_sizes, target)
    weight = F.pow("source_tokens", lit(exponent)) / normaliser
    sources = source_sizes.withColumns(
        {"weight": weight, "budget": F.round(weight * budget).cast("long")}
    )

    doc_hash = xxhash64("row.doc_id", "n_tokens", lit(seed))
    docs_with_block = sized_docs.join(prepare_join_side(sources), "key").withColumns(
        {
            "lot": doc_hash,
            "block_no": pmod(doc_hash, ceil(col("source_tokens") / block_tokens)),
        }
    )
    summary = sources.select("key.source", "source_tokens", "weight", "budget")
    return Mixture(
        exponent,
        summary,
        _sample_documents(docs_with_block, _permute_blocks(docs_with_block, seed)),
    )


def _solve_mixture(
    source_sizes: DataFrame, target: MixTarget
) -> tuple[float, float, float]:
    """Return the exponent, the normalising constant for the weights, and the token budget."""
    # Safe to collect for any number of sources: n tokens allow at most sqrt(2n) distinct sizes.
    histogram = source_sizes.groupBy("source_tokens").count().toArrow()
    if not histogram.num_rows:
        return 1.0, 1.0, 0.0
    sizes, counts = (
        c.to_numpy().astype(float) for c in histogram.sort_by("source_tokens").columns
    )
    total_tokens = sizes @ counts
    budget = min(
        total_tokens if target.budget is None else target.budget,
        target.max_epochs * total_tokens,
    )

    def weights(exponent: float) -> np.ndarray:
        return sizes**exponent / (sizes**exponent @ counts)

    def entropy(exponent: float) -> float:
        return -(weights(exponent) * np.log2(weights(exponent))) @ counts

    target_entropy = target.entropy
    if target_entropy is None:
        target_entropy = entropy(1) + target.evening * (entropy(0) - entropy(1))
    exponent = max(
        _bisect(lambda e: entropy(e) >= target_entropy),
        _bisect(lambda e: np.max(weights(e) * budget / sizes) > target.max_epochs),
    )
    return exponent, float(sizes**exponent @ counts), float(budget)


def _bisect(predicate: Callable[[float], bool]) -> float:
    """Find the exponent in [0, 1] up to which the predicate is true."""
    low, high = 0.0, 1.0
    if not predicate(low):
        return low
    while high - low > 1e-12:
        middle = (low + high) / 2
        low, high = (middle, high) if predicate(middle) else (low, middle)
    return high


def _permute_blocks(docs_with_block: DataFrame, seed: int) -> DataFrame:
    """Return each epoch's sampled blocks, with ``block_start`` as their per-source token offset."""
    n_epochs = greatest(ceil(col("budget") / col("source_tokens")), lit(1))
    epoch_blocks = (
        docs_with_block.groupBy("key", "block_no", "source_tokens", "budget")
        .agg(F.sum("n_tokens").alias("size"))
        .withColumn("epoch", explode(sequence(lit(0), n_epochs - 1)))
        .withColumn("turn", xxhash64("key", "block_no", "epoch", lit(seed)))
    )
    block_offsets = with_preceding_sum(
        epoch_blocks, ["key"], ["epoch", "turn", "block_no"], block_start=col("size")
    )
    block_end = least(col("block_start") + col("size"), col("budget"))
    progress = ((col("block_start") + block_end) / 2 / col("budget")).alias("progress")
    within_budget = block_offsets.filter("block_start < budget")
    return within_budget.select("key", "block_no", "epoch", "block_start", progress)


def _sample_documents(docs_with_block: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return the documents in the sampled blocks whose midpoint falls within the token budget."""
    content_hash = xxhash64(col("row").cast("string"))
    block_window = Window.partitionBy("key", "block_no").orderBy("lot", content_hash)
    preceding_tokens = F.sum("n_tokens").over(
        block_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        docs_with_block.withColumn("offset", zeroifnull(preceding_tokens))
        .join(prepare_join_side(blocks), ["key", "block_no"])
        .withColumn("drawn_before", col("block_start") + col("offset"))
        .filter("2 * drawn_before + n_tokens <= 2 * budget")
        .select("row", "key.source", "weight", "n_tokens", *_POSITION_COLUMNS)
    )
