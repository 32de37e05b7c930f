"""Encode whole texts as token ids, using a vocabulary file from the ``tokenizers`` library."""

from __future__ import annotations

import os
import string
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, spark_partition_id, zeroifnull
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from tierwise.llm.support import arrays
from tierwise.llm.support.shipping import ship_library
from tierwise.llm.support.words import iter_chunks, iter_slices_by_size

REMEMBERED_BYTES = 48 * 1024 * 1024

_CHUNK_BYTES = 4 * 1024 * 1024
_BYTES_PER_CALL = 96 * 1024
_PROBE_TEXT = (
    "It's  3.14, isn't it?!\n\n One\ttwo:\r\nthree ;   é ΟΔΟΣ. 語 x.y, of the "
)


def _byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


_VISIBLE = _byte_mask(bytes(range(0x21, 0x7F)))
_ALPHANUMERIC = _byte_mask((string.ascii_letters + string.digits).encode())
_PUNCTUATION = _byte_mask(b".,!?;:")
_WHITESPACE = _byte_mask(b" \t\r\n")
# Control characters, space, and the UTF-8 lead bytes of other whitespace characters.
_WHITESPACE_LEAD_BYTES = _byte_mask(bytes(range(0x21)) + b"\xc2\xe1\xe2\xe3")


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer file and the end token id appended to every document.

    ``folder`` defaults to the ``TOKENIZER_DIR`` environment variable. The file only needs to exist
    on the driver.
    """

    file: str
    end_id: int
    folder: str | None = None

    def on_executors(self, spark: SparkSession) -> Callable[[], CachingEncoder]:
        """Broadcast the tokenizer and return a function that gets the current worker's encoder."""
        ship_library(spark)
        path = Path(self.folder or os.environ["TOKENIZER_DIR"], self.file)
        definition = spark.sparkContext.broadcast(path.read_text(encoding="utf-8"))
        return lambda: _get_worker_encoder(definition.value, self.end_id)


class CachingEncoder:
    """Produces the same ids as the tokenizer, but only runs it on uncached text fragments.

    Texts are split before whitespace and punctuation, where common pre-tokenizers split anyway. If
    splitting changes the ids of a probe text, the encoder falls back to tokenizing whole texts.
    """

    def __init__(self, definition: str, end_id: int):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id = end_id
        max_id = max(end_id, *self._tokenizer.get_vocab().values())
        self.id_type = np.dtype(np.uint16 if max_id < 1 << 16 else np.uint32)
        self._known = self._known_ids = pa.array([], pa.binary())

        added_tokens = self._tokenizer.get_added_tokens_decoder()
        probe = _PROBE_TEXT.join(
            ["", *(token.content for token in added_tokens.values()), ""]
        ).encode()
        self._may_cut = True
        self._separator = max(added_tokens, default=None)
        if self._encode(pa.array([probe]))[0].tolist() != self._run([probe])[0]:
            self._known = self._known_ids = pa.array([], pa.binary())
            self._may_cut, self._separator = False, None

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and bounds, appending the end id to each text. Nulls count as empty."""
        ids, bounds = self._encode(texts)
        return np.insert(ids, bounds[1:], self._end_id), bounds + np.arange(len(bounds))

    def _encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_bounds = arrays.flatten_binary_array(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_bounds] = True
        if self._may_cut:
            is_boundary[_find_token_boundaries(data)] = True
        fragment_bounds = np.flatnonzero(is_boundary)
        fragments = arrays.to_binary_array(data, fragment_bounds).dictionary_encode()
        ids, bounds = arrays.flatten_binary_array(
            self._look_up(fragments.dictionary).take(fragments.indices)
        )
        bounds = (
            bounds[np.searchsorted(fragment_bounds, text_bounds)]
            // self.id_type.itemsize
        )
        return ids.view(self.id_type), bounds

    def _look_up(self, fragments: pa.Array) -> pa.Array:
        """Return the ids of distinct fragments. If the cache is full, evict all other entries."""
        matches = pc.index_in(self._known, fragments).fill_null(-1).to_numpy()
        cache_indices = np.full(len(fragments), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        misses = fragments.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(len(misses))

        id_chunks = [
            self._tokenize(misses[row_slice])
            for row_slice in iter_slices_by_size(misses, _BYTES_PER_CALL)
        ]
        self._known = pa.concat_arrays([self._known, misses])
        self._known_ids = pa.concat_arrays([self._known_ids, *id_chunks])
        ids = self._known_ids.take(cache_indices)
        if self._known.nbytes + self._known_ids.nbytes > REMEMBERED_BYTES:
            self._known, self._known_ids = fragments, ids
        return ids

    def _tokenize(self, fragments: pa.Array) -> pa.Array:
        """Tokenize the fragments, joining them into one text if a special token can delimit them."""
        raw_texts = fragments.to_numpy(zero_copy_only=False)
        if self._separator is not None:
            text = self._tokenizer.id_to_token(self._separator).encode().join(raw_texts)
            ids = np.array(self._run([text])[0], self.id_type)
            fragment_ends = np.flatnonzero(np.append(ids == self._separator, True))
            if len(fragment_ends) == len(raw_texts):
                bounds = np.append(0, fragment_ends - np.arange(len(fragment_ends)))
                return arrays.to_binary_array(ids[ids != self._separator], bounds)
        packed = [np.array(ids, self.id_type).tobytes() for ids in self._run(raw_texts)]
        return pa.array(packed, pa.binary())

    def _run(self, raw_texts: Iterable[bytes]) -> list[list[int]]:
        texts = [text.decode(errors="replace") for text in raw_texts]
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]


def token_count(
    spark: SparkSession, vocabulary: Vocabulary, text: Column | str = "text"
) -> Column:
    """Return a column with each text's token count, including the end token."""
    get_encoder = vocabulary.on_executors(spark)

    @arrow_udf("long")
    def count_ids(texts: pa.Array) -> pa.Array:
        counts = np.empty(len(texts), np.int64)
        for row_slice in iter_slices_by_size(texts, _CHUNK_BYTES):
            counts[row_slice] = np.diff(get_encoder().encode(texts[row_slice])[1])
        return pa.array(counts)

    return count_ids(text)


def tokenize_in_order(
    rows: DataFrame,
    vocabulary: Vocabulary,
    order_by: Sequence[Column | str],
    packed: bool = False,
) -> DataFrame:
    """Sort rows into balanced range partitions and replace ``text`` with ``ids`` and ``n_tokens``.

    ``part`` (the partition id) and ``offset`` (the token offset within the partition) locate each
    row in the global token stream. Partition boundaries are sampled, so materialize the result
    before reusing it. With ``packed``, ``ids`` holds the raw bytes of the narrowest integer type
    that fits, instead of an array.
    """
    get_encoder = vocabulary.on_executors(rows.sparkSession)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offset = 0
        for chunk in iter_chunks(batches, _CHUNK_BYTES):
            ids, bounds = get_encoder().encode(chunk["text"])
            if packed:
                ids_column = arrays.to_binary_array(ids, bounds)
            else:
                ids_column = arrays.to_list_array(ids.astype(np.int32), bounds)
            passthrough_columns = {
                name: chunk[name] for name in chunk.column_names if name != "text"
            }
            token_columns = {
                "offset": offset + bounds[:-1],
                "n_tokens": np.diff(bounds),
                "ids": ids_column,
            }
            yield pa.record_batch(passthrough_columns | token_columns)
            offset += len(ids)

    sorted_rows = rows.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    sorted_rows = sorted_rows.withColumn("part", spark_partition_id())
    token_ddl = (
        f"offset long, n_tokens long, ids {'binary' if packed else 'array<int>'}"
    )
    schema = StructType(
        [*sorted_rows.drop("text").schema, *StructType.fromDDL(token_ddl)]
    )
    return sorted_rows.mapInArrow(tokenize, schema.toNullable())


def compute_partition_offsets(tokenized: DataFrame) -> DataFrame:
    """Return one row per partition with ``part`` and its global token offset, ``part_start``."""
    preceding = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    partition_sizes = tokenized.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    return partition_sizes.select(
        "part", zeroifnull(F.sum("size").over(preceding)).alias("part_start")
    )


@lru_cache(maxsize=1)
def _get_worker_encoder(definition: str, end_id: int) -> CachingEncoder:
    # Disable tokenizer threads, since Spark already runs one task per core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return CachingEncoder(definition, end_id)


def _find_token_boundaries(data: np.ndarray) -> np.ndarray:
    """Return UTF-8 byte offsets that no token spans: the end of a word or its leading space."""
    offsets = np.flatnonzero(data[1:-1] <= ord("?")) + 1
    before = data[offsets - 1]
    current = data[offsets]
    after = data[offsets + 1]
    is_word_end = (
        _VISIBLE[before] & _WHITESPACE[current]
        | _ALPHANUMERIC[before] & _PUNCTUATION[current]
    )
    is_leading_space = (current == ord(" ")) & ~_WHITESPACE_LEAD_BYTES[after]
    return offsets[is_word_end | is_leading_space]
