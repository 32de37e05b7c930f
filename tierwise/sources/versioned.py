"""A versioned Parquet table that supports atomic merges.

Overwriting files in place loses rows if the job fails midway, and a merged table, unlike a
ranking, cannot simply be recomputed. Each commit therefore writes its partitions to a new folder,
followed by a small version file that maps each partition to its folders. Until that file exists,
readers see the previous version. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, field
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from tierwise.columns import SLICE_PARTITION_COLUMNS
from tierwise.errors import TableError
from tierwise.functions.literals import is_in_combinations
from tierwise.operators.bounded import collect_bounded
from tierwise.sources import files
from tierwise.sources.realm_folders import (
    EXACT_REALM_FIELD,
    REALM_COLUMN,
    decode_partition_values,
)
from tierwise.sources.tables import FolderTable

MAX_ADDITIONS = 32

Partition = tuple[str, ...]

_COMMIT_FIELD = StructField("commit", StringType())


@dataclass(frozen=True)
class Version:
    """A table snapshot: the commits that make up each partition, and the writer's tag."""

    number: int = 0
    schema: StructType | None = None
    commits: dict[Partition, list[str]] = field(default_factory=dict)
    tag: str | None = None


@dataclass(frozen=True)
class VersionedTable:
    """A table under ``path``, partitioned by non-null string columns.

    ``split_by`` divides each partition into subfolders, which version files do not track.
    """

    spark: SparkSession
    path: str
    partition_by: tuple[str, ...] = SLICE_PARTITION_COLUMNS
    split_by: tuple[str, ...] = ()

    def locations(self) -> list[str]:
        """Return the table's storage locations."""
        return [files.qualify_path(self.spark, self.path)]

    def version(self) -> Version:
        """Return the latest committed version, or version 0 if there are no commits."""
        names = files.list_matching_names(self.spark, f"{self.path}/versions", "*.json")
        if not names:
            return Version()
        manifest = json.loads(
            files.read_text(self.spark, f"{self.path}/versions/{names[-1]}")
        )
        commits: dict[Partition, list[str]] = {}
        for commit, *partition in manifest["commits"]:
            commits.setdefault(tuple(partition), []).append(commit)
        schema = StructType.fromJson(manifest["schema"])
        return Version(manifest["number"], schema, commits, manifest["tag"])

    def read(
        self,
        partitions: Collection[Partition] | None = None,
        schema: StructType | None = None,
    ) -> DataFrame:
        """Read the given partitions (default: all). With ``schema``, a new table reads as empty."""
        version = self.version()
        schema = version.schema or schema
        if schema is None:
            raise TableError(f"nothing was committed to {self.path}")
        active_entries = [
            [commit, *partition]
            for partition, commits in version.commits.items()
            if partitions is None or partition in partitions
            for commit in commits
        ]
        hidden_fields = (
            [_COMMIT_FIELD, EXACT_REALM_FIELD]
            if REALM_COLUMN in self._folder_columns
            else [_COMMIT_FIELD]
        )
        reader = self.spark.read.schema(StructType([*schema, *hidden_fields]))
        folders = sorted({self._folder(commit) for commit, *_ in active_entries})
        if folders:
            reader = reader.option("basePath", f"{self.path}/data")
        rows = decode_partition_values(reader.parquet(*folders), self._folder_columns)
        return rows.filter(
            is_in_combinations([_COMMIT_FIELD.name, *self.partition_by], active_entries)
        ).select(schema.names)

    def commit(
        self,
        rows: DataFrame,
        replacing: Collection[Partition] = (),
        tag: str | None = None,
    ) -> None:
        """Overwrite the partitions present in ``rows``, and drop any others in ``replacing``."""
        previous = self.version()
        written = self._write(rows)
        retained = {
            p: commits for p, commits in previous.commits.items() if p not in replacing
        }
        self._record(Version(previous.number + 1, rows.schema, retained | written, tag))

    def add(
        self,
        rows: DataFrame,
        compact: Callable[[DataFrame], DataFrame],
        tag: str | None = None,
    ) -> None:
        """Append rows without touching existing data; readers apply ``compact`` (merge-on-read).

        To keep reads cheap, a partition is compacted once it exceeds ``MAX_ADDITIONS`` commits. A
        write with the same ``tag`` as the last commit is treated as a retry and skipped.
        """
        previous = self.version()
        if tag is not None and tag == previous.tag:
            return
        updated = {
            p: previous.commits.get(p, []) + new for p, new in self._write(rows).items()
        }
        self._record(
            Version(previous.number + 1, rows.schema, previous.commits | updated, tag)
        )
        to_compact = {
            partition
            for partition in updated
            if len(updated[partition]) > MAX_ADDITIONS
        }
        if to_compact:
            self.commit(compact(self.read(to_compact)), to_compact, tag)

    def merge(
        self,
        changes: DataFrame,
        combine: Callable[[DataFrame, DataFrame], DataFrame],
        tag: str | None = None,
    ) -> None:
        """Rewrite only the partitions affected by ``changes``, as ``combine(existing, changes)``.

        ``changes`` is evaluated twice, so materialize it first if it is expensive. A merge with the
        same ``tag`` as the last commit is treated as a retry and skipped.
        """
        version = self.version()
        if tag is not None and tag == version.tag:
            return
        affected = self.partitions_of(changes)
        if affected or version.schema is None:
            self.commit(
                combine(self.read(affected, changes.schema), changes), affected, tag
            )

    def upsert(
        self, rows: DataFrame, keys: Sequence[str], tag: str | None = None
    ) -> None:
        """Upsert the rows by ``keys``. A key must never move to another partition."""

        def apply_upserts(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
            return updates_df.unionByName(
                existing_df.join(updates_df.select(*keys), list(keys), "anti")
            )

        self.merge(rows, apply_upserts, tag)

    def partitions_of(self, rows: DataFrame) -> set[Partition]:
        """Return the distinct partitions present in ``rows``."""
        partition_rows = collect_bounded(
            rows.select(*self.partition_by).distinct(), "partitions"
        )
        return {tuple(row) for row in partition_rows}

    def unused_folders(self) -> list[str]:
        """List the data folders not referenced by the latest version, for the retention job."""
        referenced = {
            self._folder(c)
            for commits in self.version().commits.values()
            for c in commits
        }
        names = files.list_matching_names(self.spark, f"{self.path}/data", "commit=*")
        return sorted({f"{self.path}/data/{name}" for name in names} - referenced)

    def _write(self, rows: DataFrame) -> dict[Partition, list[str]]:
        """Write a new commit, not yet visible to readers, and map its partitions to its ID."""
        commit = uuid4().hex
        commit_table = FolderTable(
            self.spark, self._folder(commit), self._folder_columns
        )
        commit_table.append(rows)
        return {
            partition: [commit]
            for partition in self.partitions_of(commit_table.read(rows.schema))
        }

    def _record(self, version: Version) -> None:
        manifest = {
            "number": version.number,
            "tag": version.tag,
            "schema": version.schema.toNullable().jsonValue(),
            "commits": [
                [c, *p]
                for p, commits in sorted(version.commits.items())
                for c in commits
            ],
        }
        name = f"{version.number:010d}.json"
        files.create_file(
            self.spark, f"{self.path}/versions", name, json.dumps(manifest).encode()
        )

    @property
    def _folder_columns(self) -> tuple[str, ...]:
        return (*self.partition_by, *self.split_by)

    def _folder(self, commit: str) -> str:
        return f"{self.path}/data/commit={commit}"
