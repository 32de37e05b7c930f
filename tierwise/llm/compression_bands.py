"""Text quality filtering based on compression ratio.

Prose of a given length has a fairly stable zstandard compression ratio. Text far below that band
is repetitive, and text far above it is encoded or random data. The band is applied to both the
whole document and its chunks, because a repetitive half and a random half average out.

Rows are evaluated independently, so ids may be null or duplicated. A null or empty text has no
words and no ratio, and is rejected as too short. Long texts are never truncated.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, when

from tierwise.llm.support import arrays
from tierwise.llm.support.shipping import ship_library
from tierwise.llm.support.words import Words, iter_slices_by_size

# (length in bytes, min ratio, max ratio) for prose in an alphabetic script, where the ratio is
# compressed size divided by uncompressed size.
PROSE_BANDS = (
    (16, 0.50, 10.0),
    (128, 0.38, 1.10),
    (256, 0.33, 0.88),
    (1024, 0.26, 0.65),
    (4096, 0.22, 0.52),
    (65536, 0.17, 0.48),
)
SYMBOLS = b"#*$%&|<>"

_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))
_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_RATIO_COLUMNS = (
    "ratio",
    "low_limit",
    "high_limit",
    "low_chunk_share",
    "high_chunk_share",
)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds that a document must meet.

    Limits between the lengths in ``bands`` are interpolated on a logarithmic scale. A document is
    rejected if more than ``max_chunk_share`` of its bytes lie in chunks on one side of the band.
    Two word rules take precedence: ``min_words``, below which the ratio is unreliable, and at most
    ``max_repeat_percent`` of the words in repeated n-grams of ``repeat_window`` words.
    """

    bands: tuple[tuple[int, float, float], ...] = PROSE_BANDS
    level: int = 3
    chunk_bytes: int = 1024
    max_chunk_share: float = 0.3
    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30

    def limits(self, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum and maximum accepted compression ratio for each length in bytes."""
        band_lengths, low, high = np.array(sorted(self.bands)).T
        log_lengths = np.log(np.maximum(lengths, 1))
        return np.interp(log_lengths, np.log(band_lengths), low), np.interp(
            log_lengths, np.log(band_lengths), high
        )


def evaluate_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add quality metrics and the filter result, replacing columns of the same names. No shuffle.

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols``
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line
    - ``n_repeat_words``: words in an n-gram that occurs more than once in the text
    - ``ratio``, and ``low_limit`` and ``high_limit`` for the text's length
    - ``low_chunk_share`` and ``high_chunk_share``: fraction of bytes in chunks outside their band
    - ``base_failed`` (a word rule failed), ``reason`` (null if all rules passed) and ``kept``
    """
    measures = _compute_measures(documents, rules)
    reason = _rejection_reason(measures, rules)
    return documents.withColumns(
        {name: measures[name] for name in (*_COUNT_COLUMNS, *_RATIO_COLUMNS)}
        | {
            "base_failed": _word_rejection_reason(measures, rules).isNotNull(),
            "reason": reason,
            "kept": reason.isNull(),
        }
    )


def filter_by_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass the quality rules, with their columns unchanged."""
    return documents.filter(
        _rejection_reason(_compute_measures(documents, rules), rules).isNull()
    )


def _word_rejection_reason(measures: Column, rules: QualityRules) -> Column:
    too_repetitive = (
        100 * measures["n_repeat_words"]
        > rules.max_repeat_percent * measures["n_words"]
    )
    too_short = measures["n_words"] < rules.min_words
    return when(too_short, "too_short").when(too_repetitive, "repeated_words")


def _rejection_reason(measures: Column, rules: QualityRules) -> Column:
    # If only part of the text is noise, report the chunk-level reason, not the document-level one.
    noise_share = measures["high_chunk_share"]
    is_partly_noise = (noise_share > rules.max_chunk_share) & (
        noise_share < 1 - rules.max_chunk_share
    )
    return (
        _word_rejection_reason(measures, rules)
        .when(measures["ratio"] < measures["low_limit"], "repetitive")
        .when(
            (measures["ratio"] > measures["high_limit"]) & ~is_partly_noise,
            "incompressible",
        )
        .when(measures["low_chunk_share"] > rules.max_chunk_share, "repetitive_chunks")
        .when(noise_share > rules.max_chunk_share, "incompressible_chunks")
    )


def _compute_measures(documents: DataFrame, rules: QualityRules) -> Column:
    ship_library(documents.sparkSession)
    fields = [f"{name} long" for name in _COUNT_COLUMNS] + [
        f"{name} double" for name in _RATIO_COLUMNS
    ]

    @arrow_udf(", ".join(fields))
    def measure(texts: pa.Array) -> pa.Array:
        batches = [
            pa.record_batch(
                _compute_word_stats(texts[part], rules)
                | _compute_compression_ratios(texts[part], rules)
            )
            for part in iter_slices_by_size(texts)
        ]
        return pa.concat_batches(batches).to_struct_array()

    return measure(col("text").cast("string"))


def _compute_word_stats(texts: pa.Array, rules: QualityRules) -> dict[str, np.ndarray]:
    words = Words.of(texts)
    byte_bounds = words.offsets[words.bounds]
    continuation_bytes = arrays.count_true_per_list(
        (words.data & 0xC0) == 0x80, byte_bounds
    )

    starts = words.window_starts(rules.repeat_window)
    ngram_hashes = words.window_prints(rules.repeat_window)[starts] ^ arrays.splitmix64(
        words.owners[starts]
    )
    codes = pa.array(ngram_hashes).dictionary_encode().indices.to_numpy()
    repeat_starts = starts[np.bincount(codes)[codes] > 1]
    repeat_mask = arrays.range_coverage_mask(
        len(words), repeat_starts, repeat_starts + rules.repeat_window
    )

    raw_texts = texts.cast(pa.binary()).fill_null(b"").to_pylist()
    return {
        "n_words": words.counts,
        "word_chars": np.diff(byte_bounds) - continuation_bytes - words.counts,
        "n_symbols": arrays.count_true_per_list(_IS_SYMBOL[words.data], byte_bounds),
        "n_dup_lines": np.array(
            [_count_duplicate_lines(text) for text in raw_texts], np.int64
        ),
        "n_repeat_words": arrays.count_true_per_list(repeat_mask, words.bounds),
    }


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _compute_compression_ratios(
    texts: pa.Array, rules: QualityRules
) -> dict[str, pa.Array]:
    data, bounds = arrays.flatten_binary_array(texts)
    compress = zstandard.ZstdCompressor(level=rules.level).compress

    def compute_ratios(offsets: np.ndarray) -> np.ndarray:
        compressed_sizes = [
            len(compress(data[start:stop]))
            for start, stop in pairwise(offsets.tolist())
        ]
        return np.array(compressed_sizes) / np.maximum(np.diff(offsets), 1)

    lengths = np.diff(bounds)
    chunk_counts = -(-lengths // rules.chunk_bytes)
    doc_indices = arrays.parent_indices(chunk_counts)
    chunk_bounds = np.append(
        bounds[doc_indices] + rules.chunk_bytes * arrays.concat_ranges(0, chunk_counts),
        len(data),
    )
    chunk_ratios, (chunk_low, chunk_high) = compute_ratios(chunk_bounds), rules.limits(
        np.diff(chunk_bounds)
    )

    def compute_byte_share(is_outlier: np.ndarray) -> np.ndarray:
        outlier_bytes = np.bincount(
            doc_indices, np.diff(chunk_bounds) * is_outlier, len(lengths)
        )
        return outlier_bytes / np.maximum(lengths, 1)

    shares = compute_byte_share(chunk_ratios < chunk_low), compute_byte_share(
        chunk_ratios > chunk_high
    )
    columns = zip(
        _RATIO_COLUMNS,
        (compute_ratios(bounds), *rules.limits(lengths), *shares),
        strict=True,
    )
    return {name: pa.array(values, mask=lengths == 0) for name, values in columns}
