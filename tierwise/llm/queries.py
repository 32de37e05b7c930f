"""Queries that run the corpus operators on warehouse tables with production settings."""

from __future__ import annotations

import hashlib
import zlib
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, crc32, inline, lit, substring

from tierwise.llm.compression_bands import evaluate_quality
from tierwise.llm.line_templates import drop_template_lines
from tierwise.llm.mixing import mix_sources
from tierwise.llm.near_copies import SimilarityConfig, find_near_duplicates
from tierwise.llm.near_vectors import find_near_vectors
from tierwise.llm.packing import ID_BYTES, pack_mixture
from tierwise.llm.pitman_yor import fit_pitman_yor
from tierwise.llm.repeated_spans import remove_repeated_spans
from tierwise.llm.support import arrays
from tierwise.llm.support.tokens import Vocabulary, token_count
from tierwise.llm.support.words import Words, iter_slices_by_size
from tierwise.llm.token_store import TokenStore
from tierwise.llm.url_filter import HostRule, classify_urls
from tierwise.sources.scratch import create_scratch_folder
from tierwise.sources.warehouse import Warehouse

BYTE_BPE = Vocabulary("byte_bpe_50k.json", end_id=0)
WORD_BPE = Vocabulary("word_bpe_49k.json", end_id=2)

HOST_RULES = (
    HostRule("allow", "org", "/"),
    HostRule("block", "example.org", "/es/"),
    HostRule("block", "example.org", "/en/1"),
    HostRule("allow", "com", "/fr/"),
    HostRule("block", "com", "/de/"),
)


def pitman_yor_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Train a language model with one seventh of the documents held out, then score them all."""
    documents = _load_documents(spark, folder)
    held_out = crc32(col("doc_id").cast("string").cast("binary")) % 7 == 2
    model = fit_pitman_yor(documents.filter(~held_out))
    return model.score(documents).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.counts.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def template_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove boilerplate lines that match a template shared by many documents."""
    cleaned = drop_template_lines(_load_documents(spark, folder)).cleaned
    return cleaned.select("row.doc_id", "n_lines", "n_dropped", "text")


def orc_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write all token ids to ORC, then read back each document's offset and checksum."""
    token_store = TokenStore(spark, create_scratch_folder(spark, "tokens"))
    token_store.write(_load_documents(spark, folder), BYTE_BPE)
    checksum = arrow_udf(_compute_checksums, "long")("ids").alias("ids_crc32")
    return token_store.read().select("doc_id", "start", "n_tokens", checksum)


def near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Group embeddings with cosine similarity of at least 0.9 and report the audited recall."""
    result = find_near_vectors(Warehouse(spark, folder).table("embeddings"))
    return result.groups.withColumn("audited_recall", lit(result.recall))


def compression_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate each document's quality by repetition and length-adjusted compression ratio."""
    quality = evaluate_quality(
        _load_documents(spark, folder).select("doc_id", "text")
    ).drop("text")
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    leading_columns = ["doc_id", *count_columns, "base_failed", "kept"]
    return quality.select(
        *leading_columns,
        *(name for name in quality.columns if name not in leading_columns),
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page using the host rules, falling back to the terms in its URL."""
    pages = Warehouse(spark, folder).table("pages").select("page_id", "url")
    return classify_urls(pages, HOST_RULES).drop("url")


def repeated_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Remove every 20-word span that occurs earlier in the corpus and hash the remaining words."""
    cleaned = remove_repeated_spans(_load_documents(spark, folder)).cleaned
    digest = arrow_udf(_compute_word_digests, "string")("text").alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", digest)


def temperature_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Sample as many tokens as the corpus contains, using temperature-scaled source weights."""
    n_tokens = token_count(spark, WORD_BPE).alias("n_tokens")
    token_counts = _load_documents(spark, folder).select("doc_id", "source", n_tokens)
    mixture = mix_sources(token_counts, col("n_tokens"))
    exponent = lit(mixture.exponent).alias("exponent")
    return mixture.draws.select("row.doc_id", "*", exponent).drop("row")


def mixture_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences that match the corpus mixture and checksum each piece."""
    sequences = pack_mixture(_load_documents(spark, folder), WORD_BPE)
    piece_token_ids = substring(
        "ids", col("offset") * ID_BYTES + 1, col("length") * ID_BYTES
    )
    checksum = crc32(piece_token_ids).alias("ids_crc32")
    return sequences.select("sequence_id", "ids", inline("pieces")).select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents that share at least 85% of their three-word shingles."""
    config = SimilarityConfig(shingle_words=3, min_percent=85)
    return find_near_duplicates(_load_documents(spark, folder), config).groups.drop(
        "same_as"
    )


def _load_documents(spark: SparkSession, folder: str) -> DataFrame:
    return Warehouse(spark, folder).table("documents")


def _compute_checksums(ids: pa.Array) -> pa.Array:
    """Compute the CRC-32 of each id list, encoded as little-endian unsigned 32-bit integers."""
    values, bounds = arrays.flatten_list_array(ids)
    values = values.astype("<u4")
    return pa.array(
        [zlib.crc32(values[start:stop]) for start, stop in pairwise(bounds)], pa.int64()
    )


def _compute_word_digests(texts: pa.Array) -> pa.Array:
    """Compute the SHA-256 of each text's words joined by single spaces."""
    digests = []
    for chunk in iter_slices_by_size(texts):
        words = Words.of(texts[chunk])
        bounds = pairwise(words.offsets[words.bounds].tolist())
        digests += [
            hashlib.sha256(words.data[start:end][:-1]).hexdigest()
            for start, end in bounds
        ]
    return pa.array(digests, pa.string())
