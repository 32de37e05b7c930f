"""ORC storage for token ids, with stripe-level reads and lookups by document id.

``documents/`` holds one row per document, sorted by ascending ``doc_id`` within and across files.
ORC applies integer run-length encoding to the token ids, their list lengths and the increasing
``doc_id`` and ``offset`` columns. Each stripe can be read by a separate task, and has a row index
and Bloom filters on ``doc_id`` that let readers skip stripes and row groups. ``parts/`` is written
last and records each file's starting offset in the global token stream.

Every input row is stored. A null or empty text is encoded as just the end token, and long texts are
not truncated. Null ids sort first, and rows with duplicate ids are adjacent in a deterministic
order. Columns other than ``doc_id`` and ``text`` are ignored. Empty input produces a readable,
empty store.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from tierwise.llm.support.steps import prepare_join_side
from tierwise.llm.support.tokens import (
    Vocabulary,
    compute_partition_offsets,
    tokenize_in_order,
)

_DOCUMENTS_SCHEMA = "doc_id long, part int, offset long, n_tokens long, ids array<int>"
_PARTITIONS_SCHEMA = "part int, part_start long"


@dataclass(frozen=True)
class OrcLayout:
    """ORC settings that control read parallelism (stripes) and data skipping (row groups)."""

    stripe_bytes: int = 8 * 1024 * 1024
    rows_per_group: int = 1000
    bloom_false_positives: float = 0.01
    compression: str = "zstd"

    def options(self) -> dict[str, str | int | float]:
        """Return the layout as options for Spark's ORC writer."""
        return {
            "compression": self.compression,
            # This file version supports RLE v2, the more efficient integer run-length encoding.
            "orc.write.format": "0.12",
            "orc.stripe.size": self.stripe_bytes,
            # Rows are large, so the default of 5000 would let stripes far exceed their target size.
            "orc.rows.between.memory.checks": 1,
            "orc.create.index": "true",
            "orc.row.index.stride": self.rows_per_group,
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": self.bloom_false_positives,
        }


@dataclass(frozen=True)
class TokenStore:
    """Reads and writes tokenized documents under ``path``."""

    spark: SparkSession
    path: str

    def write(
        self,
        documents: DataFrame,
        vocabulary: Vocabulary,
        layout: OrcLayout = OrcLayout(),
    ) -> None:
        """Tokenize and write the documents with a single shuffle. Fails if the store exists."""
        texts = documents.select(col("doc_id").cast("long"), col("text").cast("string"))
        tokenized = tokenize_in_order(texts, vocabulary, ["doc_id", xxhash64("text")])
        tokenized.write.options(**layout.options()).orc(f"{self.path}/documents")
        compute_partition_offsets(self._rows).write.orc(f"{self.path}/parts")

    def read(self, doc_ids: Collection[int] | None = None) -> DataFrame:
        """Return ``doc_id``, ``start`` (the global token offset), ``n_tokens`` and ``ids``.

        The ``doc_ids`` filter, like any later filter on ``doc_id``, is pushed down and checked
        against the ORC metadata before any token ids are decoded.
        """
        rows = (
            self._rows
            if doc_ids is None
            else self._rows.filter(col("doc_id").isin(*doc_ids))
        )
        start = (col("part_start") + col("offset")).alias("start")
        return rows.join(self._parts, "part").select("doc_id", start, "n_tokens", "ids")

    @property
    def _rows(self) -> DataFrame:
        return self.spark.read.schema(_DOCUMENTS_SCHEMA).orc(f"{self.path}/documents")

    @cached_property
    def _parts(self) -> DataFrame:
        return prepare_join_side(
            self.spark.read.schema(_PARTITIONS_SCHEMA).orc(f"{self.path}/parts")
        )
