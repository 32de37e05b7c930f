"""Compressed column bundles, for shuffles where one row per word would be mostly overhead."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import cache
from itertools import pairwise, starmap

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from tierwise.llm.support import arrays

BUNDLE_SCHEMA = "key long, n_rows long, columns array<binary>"
MAX_FAN_OUT = 4096
ROWS_PER_BATCH = 800_000

ColumnValues = np.ndarray | pa.BinaryArray | pa.DictionaryArray
KeyedColumns = tuple[np.ndarray, Sequence[ColumnValues]]

_STRINGS, _CODED = b"S", b"C"


def serialize_column(values: ColumnValues) -> bytes:
    """Serialize a numeric, binary or dictionary-encoded binary column to compressed bytes."""
    if isinstance(values, pa.DictionaryArray):
        compacted = values.indices.dictionary_encode()
        indices = compacted.indices.to_numpy()
        dictionary = values.dictionary.take(compacted.dictionary)
        return _encode_pair(
            _CODED, serialize_column(indices), serialize_column(dictionary)
        )
    if isinstance(values, pa.Array):
        data, bounds = arrays.flatten_binary_array(values)
        return _encode_pair(
            _STRINGS, serialize_column(np.diff(bounds)), serialize_column(data)
        )
    if values.dtype.kind in "iu" and values.min(initial=0) >= 0:
        values = values.astype(np.min_scalar_type(values.max(initial=0)))
    # Byte-shuffle the values to improve compression, since high-order bytes vary little.
    byte_planes = (
        np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T
    )
    return values.dtype.char.encode() + _get_compressor().compress(byte_planes.ravel())


def unpack(packed: bytes) -> ColumnValues:
    """Deserialize the output of ``serialize_column``. Integers are returned as int64."""
    if packed[:1] in (_STRINGS, _CODED):
        end = 5 + int.from_bytes(packed[1:5])
        first = _deserialize_numbers(packed[5:end])
        second = packed[end:]
        if packed[:1] == _CODED:
            return pa.DictionaryArray.from_arrays(
                first.astype(np.int32), unpack(second)
            )
        return arrays.to_binary_array(
            _deserialize_numbers(second), arrays.lengths_to_bounds(first)
        )
    values = _deserialize_numbers(packed)
    return values.astype(np.int64) if values.dtype.kind in "iu" else values


def bundle(keys: np.ndarray, columns: Sequence[ColumnValues]) -> pa.RecordBatch:
    """Serialize the columns into one ``BUNDLE_SCHEMA`` row per key, preserving order per key."""
    order = np.argsort(
        keys.astype(np.min_scalar_type(keys.max(initial=0))), kind="stable"
    )
    bounds = arrays.run_bounds(keys[order])
    columns = [column.take(order) for column in columns]
    packed = [
        [serialize_column(column[start:stop]) for column in columns]
        for start, stop in pairwise(bounds)
    ]
    return pa.record_batch(
        {
            "key": pa.array(keys[order[bounds[:-1]]], pa.int64()),
            "n_rows": np.diff(bounds),
            "columns": pa.array(packed, pa.list_(pa.binary())),
        }
    )


def unbundle(bundles: pa.Table | pa.RecordBatch) -> Iterator[list[ColumnValues]]:
    """Yield the deserialized columns in batches of about ``ROWS_PER_BATCH`` rows."""
    row_offsets = arrays.lengths_to_bounds(bundles["n_rows"].to_numpy())[:-1]
    for start, stop in pairwise(arrays.run_bounds(row_offsets // ROWS_PER_BATCH)):
        packed = zip(*bundles["columns"][start:stop].to_pylist(), strict=True)
        yield [_concat_arrays([unpack(chunk) for chunk in chunks]) for chunks in packed]


def map_to_bundles(
    rows: DataFrame,
    map_partition: Callable[[Iterator[pa.RecordBatch]], Iterator[KeyedColumns]],
    n_keys: int,
) -> DataFrame:
    """Apply ``map_partition`` to each partition and bundle the resulting columns by key.

    At high key cardinality, a task has too few rows per key to bundle efficiently. In that case
    the rows are first shuffled by key range, then bundled by key once they are co-located.
    """
    if n_keys <= MAX_FAN_OUT:
        return rows.mapInArrow(
            lambda batches: starmap(bundle, map_partition(batches)), BUNDLE_SCHEMA
        )

    def key_by_range(batches: Iterator[pa.RecordBatch]) -> Iterator[KeyedColumns]:
        return (
            (keys // MAX_FAN_OUT, [keys, *columns])
            for keys, columns in map_partition(batches)
        )

    def rebundle_by_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            bundle(keys, columns)
            for batch in batches
            for keys, *columns in unbundle(batch)
        )

    range_bundles = map_to_bundles(rows, key_by_range, -(-n_keys // MAX_FAN_OUT))
    return (
        range_bundles.hint("rebalance", "key")
        .sortWithinPartitions("key")
        .mapInArrow(rebundle_by_key, BUNDLE_SCHEMA)
    )


def _encode_pair(type_tag: bytes, first: bytes, second: bytes) -> bytes:
    return type_tag + len(first).to_bytes(4) + first + second


def _deserialize_numbers(packed: bytes) -> np.ndarray:
    dtype = np.dtype(packed[:1].decode())
    byte_planes = np.frombuffer(_get_decompressor().decompress(packed[1:]), np.uint8)
    return (
        np.stack(np.split(byte_planes, dtype.itemsize), axis=1).reshape(-1).view(dtype)
    )


def _concat_arrays(chunks: list[ColumnValues]) -> ColumnValues:
    return (
        pa.concat_arrays(chunks)
        if isinstance(chunks[0], pa.Array)
        else np.concatenate(chunks)
    )


@cache
def _get_compressor() -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(level=1)


@cache
def _get_decompressor() -> zstandard.ZstdDecompressor:
    return zstandard.ZstdDecompressor()
