"""Path-based and catalog tables that support dynamic partition overwrite."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass
from threading import Lock
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import isnull, lit
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from tierwise.columns import SLICE_PARTITION_COLUMNS
from tierwise.errors import TableError
from tierwise.sources import files
from tierwise.sources.realm_folders import (
    EXACT_REALM_FIELD,
    REALM_COLUMN,
    encode_partition_values,
    decode_partition_values,
)

_WITHDRAWN_FIELD = StructField("is_withdrawn", BooleanType())
_OVERWRITE_MODE_KEY = "spark.sql.sources.partitionOverwriteMode"
_overwrite_mode_lock = Lock()
_UNSORTED_WRITE_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "16"}


@dataclass(frozen=True)
class FolderTable:
    """A Parquet table under a path, with one subfolder per partition."""

    spark: SparkSession
    path: str
    partition_by: tuple[str, ...] = SLICE_PARTITION_COLUMNS

    def locations(self) -> list[str]:
        """Return the table's storage locations."""
        return [files.qualify_path(self.spark, self.path)]

    def read(self, schema: StructType | str | None = None) -> DataFrame:
        """Read the table. If ``schema`` is given, a table that does not exist reads as empty."""
        if schema is None:
            inferred_df = self.spark.read.parquet(self.path)
            if not self.partition_by:
                return decode_partition_values(inferred_df, ())
            partition_fields = {
                name: StructField(name, StringType()) for name in self.partition_by
            }
            visible_fields = [
                field
                for field in inferred_df.schema
                if field not in (EXACT_REALM_FIELD, _WITHDRAWN_FIELD)
            ]
            schema = StructType(
                [partition_fields.get(field.name, field) for field in visible_fields]
            )
        schema = _as_struct(schema)
        hidden_fields = (
            [_WITHDRAWN_FIELD, EXACT_REALM_FIELD]
            if REALM_COLUMN in self.partition_by
            else [_WITHDRAWN_FIELD]
        )
        paths = [self.path] if files.exists(self.spark, self.path) else []
        rows = self.spark.read.schema(StructType([*schema, *hidden_fields])).parquet(
            *paths
        )
        rows = rows.filter(isnull(_WITHDRAWN_FIELD.name))
        return decode_partition_values(rows, self.partition_by).select(schema.names)

    def replace(self, rows: DataFrame, gather: bool = True) -> None:
        """Overwrite the partitions present in ``rows``.

        With ``gather=False``, each task writes its own rows in their existing order, which avoids
        both a shuffle and a sort.
        """
        if not self.partition_by:
            raise TableError(f"{self.path} has no partitions to replace")
        partition_cols = self.partition_by
        with (
            nullcontext(rebalance_by_partition(rows, partition_cols))
            if gather
            else _for_unsorted_write(rows)
        ) as output_df:
            writer = encode_partition_values(
                output_df, partition_cols
            ).write.partitionBy(*partition_cols)
            writer.option("partitionOverwriteMode", "dynamic").parquet(
                self.path, mode="overwrite"
            )

    def append(self, rows: DataFrame) -> None:
        """Append the rows to the table."""
        rows = encode_partition_values(
            rebalance_by_partition(rows, self.partition_by), self.partition_by
        )
        rows.write.partitionBy(*self.partition_by).parquet(self.path, mode="append")

    def withdraw(self, partitions: DataFrame) -> None:
        """Clear the given partitions.

        Dynamic overwrite only replaces partitions that receive rows, so each gets a tombstone: a
        row of nulls with ``is_withdrawn`` set. ``read`` filters these out.
        """
        if files.list_matching_names(
            self.spark, self.path, f"{self.partition_by[0]}=*"
        ):
            tombstones_df = partitions.select(
                *self.partition_by, lit(True).alias(_WITHDRAWN_FIELD.name)
            )
            self.replace(
                self.read()
                .limit(0)
                .unionByName(tombstones_df, allowMissingColumns=True)
            )


@dataclass(frozen=True, kw_only=True)
class ObservedTable(FolderTable):
    """A single-use folder table whose ``replace`` also records a metric in ``observation``.

    An observation only receives metrics from its own session, and an unsorted write runs in a
    separate one, so the caller cannot attach it beforehand.
    """

    observation: Observation
    figure: Column

    def replace(self, rows: DataFrame, gather: bool = True) -> None:
        """Overwrite the partitions present in ``rows``. See ``FolderTable.replace``."""
        if not self.partition_by:
            raise TableError(f"{self.path} has no partitions to replace")
        partition_cols = self.partition_by
        with (
            nullcontext(rebalance_by_partition(rows, partition_cols))
            if gather
            else _for_unsorted_write(rows)
        ) as output_df:
            observed_df = output_df.observe(self.observation, self.figure)
            writer = encode_partition_values(
                observed_df, partition_cols
            ).write.partitionBy(*partition_cols)
            writer.option("partitionOverwriteMode", "dynamic").parquet(
                self.path, mode="overwrite"
            )


@dataclass(frozen=True)
class CatalogTable:
    """A catalog table or view. A missing target is created as Parquet, under ``path`` if given."""

    spark: SparkSession
    name: str
    path: str | None = None
    partition_by: tuple[str, ...] = SLICE_PARTITION_COLUMNS

    def locations(self) -> list[str]:
        """Return the current or planned storage locations; for a view, those of its base tables."""
        if not self.spark.catalog.tableExists(self.name):
            return [files.qualify_path(self.spark, self.path)] if self.path else []
        details = self._sql("DESCRIBE TABLE EXTENDED IDENTIFIER(:table)").collect()
        catalog_locations = [
            row.data_type for row in details if row.col_name == "Location"
        ]
        if catalog_locations:
            return [files.qualify_path(self.spark, catalog_locations[-1])]
        return _get_root_paths(self.spark.table(self.name))

    def read(self, schema: StructType | str | None = None) -> DataFrame:
        """Refresh and read the table, selecting the columns of ``schema`` if one is given."""
        self.spark.catalog.refreshTable(self.name)
        rows = decode_partition_values(self.spark.table(self.name), self.partition_by)
        return rows.select(_as_struct(schema).names) if schema else rows

    def replace(self, rows: DataFrame, gather: bool = True) -> None:
        """Overwrite the partitions present in ``rows``. See ``FolderTable.replace``."""
        rows = encode_partition_values(rows, self.partition_by)
        if self.spark.catalog.tableExists(self.name):
            self._check_shape(rows)
        else:
            self._create_for(rows)
        if gather:
            rows = rebalance_by_partition(rows, self.partition_by)
        aligned_df = rows.select(self.spark.table(self.name).columns)
        with _dynamic_overwrite(rows.sparkSession):
            aligned_df.write.insertInto(self.name, overwrite=True)

    def withdraw(self, partitions: DataFrame) -> None:
        """Drop the given partitions from the catalog, so that reads no longer return them."""
        spec = ", ".join(f"{name} = :{name}" for name in self.partition_by)
        statement = f"ALTER TABLE IDENTIFIER(:table) DROP IF EXISTS PARTITION ({spec})"
        encoded_df = encode_partition_values(partitions, self.partition_by).select(
            *self.partition_by
        )
        for partition in encoded_df.toLocalIterator():
            self._sql(statement, **partition.asDict())

    def _check_shape(self, rows: DataFrame) -> None:
        """Validate the table's partitioning and columns. Add the exact realm column if missing."""
        table_columns = self.spark.catalog.listColumns(self.name)
        if {column.name for column in table_columns if column.isPartition} != set(
            self.partition_by
        ):
            raise TableError(
                f"{self.name} is not partitioned by {', '.join(self.partition_by)}"
            )
        mismatched_columns = {column.name for column in table_columns} ^ set(
            rows.columns
        )
        if mismatched_columns - {EXACT_REALM_FIELD.name}:
            raise TableError(
                f"{self.name} has other columns than the rows to be written"
            )
        if mismatched_columns:
            self._sql(
                f"ALTER TABLE IDENTIFIER(:table) ADD COLUMN {EXACT_REALM_FIELD.name} STRING"
            )

    def _create_for(self, rows: DataFrame) -> None:
        columns = ", ".join(f"`{name}` {data_type}" for name, data_type in rows.dtypes)
        location = "LOCATION :path" if self.path else ""
        self._sql(
            f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:table) ({columns}) USING parquet "
            f"PARTITIONED BY ({', '.join(self.partition_by)}) {location}",
            path=self.path,
        )

    def _sql(self, statement: str, **params: str | None) -> DataFrame:
        return self.spark.sql(statement, args={"table": self.name, **params})


Table = FolderTable | CatalogTable


def open_source(spark: SparkSession, name_or_path: str) -> Table:
    """Open a source table, by path if the argument contains a slash, otherwise by catalog name."""
    if "/" in name_or_path:
        return FolderTable(spark, name_or_path, partition_by=())
    return CatalogTable(spark, name_or_path, partition_by=())


def open_target(spark: SparkSession, name_or_path: str) -> Table:
    """Open a target partitioned by day and realm. A name containing a slash is treated as a path."""
    table_cls = FolderTable if "/" in name_or_path else CatalogTable
    return table_cls(spark, name_or_path)


def overwrite_partitions_and_read(
    table: Table, rows: DataFrame, gather: bool = True
) -> DataFrame:
    """Overwrite the partitions present in ``rows`` and read the whole table back."""
    table.replace(rows, gather)
    return table.read(rows.schema)


def validate_no_overlap(source: Table, *targets: Table) -> None:
    """Raise ``TableError`` if a target path equals, contains or is nested under a source path."""
    source_paths = [f"{path}/" for path in source.locations()]
    for target in targets:
        for target_path in (f"{path}/" for path in target.locations()):
            if any(
                path.startswith(target_path) or target_path.startswith(path)
                for path in source_paths
            ):
                raise TableError(f"the target {target_path} overlaps the source")


def rebalance_by_partition(rows: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance by the partition columns to get well-sized files; Spark splits large partitions."""
    return rows.hint("rebalance", *partition_by)


def _get_root_paths(rows: DataFrame) -> list[str]:
    """Return the root paths of a DataFrame's file sources without listing individual files."""
    leaves, paths = rows._jdf.queryExecution().analyzed().collectLeaves().iterator(), []
    while leaves.hasNext():
        leaf = leaves.next()
        if leaf.nodeName() == "HiveTableRelation":
            paths.append(leaf.tableMeta().location().toString())
        elif leaf.nodeName() == "LogicalRelation" and "location" in dir(
            leaf.relation()
        ):
            roots = leaf.relation().location().rootPaths()
            paths += [roots.apply(index).toString() for index in range(roots.size())]
    return [files.qualify_path(rows.sparkSession, path) for path in paths]


def _as_struct(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


@contextmanager
def _for_unsorted_write(rows: DataFrame) -> Iterator[DataFrame]:
    """Yield the rows in a new session whose tasks sort only past the concurrent writer limit.

    The caller's session is not modified: if this setting changed between the planning and the start
    of another thread's write, that write would fail.
    """
    spark = rows.sparkSession
    view = f"rows_{uuid4().hex}"
    write_session = spark.newSession()
    for name, value in (
        _UNSORTED_WRITE_CONF | spark.conf.getAll
    ).items() - write_session.conf.getAll.items():
        if write_session.conf.isModifiable(name) or not name.startswith("spark."):
            write_session.conf.set(name, value)
    rows.createGlobalTempView(view)
    try:
        yield write_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view)


@contextmanager
def _dynamic_overwrite(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable dynamic partition overwrite; catalog inserts only use the session config."""
    with _overwrite_mode_lock:
        previous_mode = spark.conf.get(_OVERWRITE_MODE_KEY, None)
        spark.conf.set(_OVERWRITE_MODE_KEY, "dynamic")
        try:
            yield
        finally:
            if previous_mode is None:
                spark.conf.unset(_OVERWRITE_MODE_KEY)
            else:
                spark.conf.set(_OVERWRITE_MODE_KEY, previous_mode)
