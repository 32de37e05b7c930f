"""Test folder, catalog and versioned tables, and the staging of intermediate results."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import expr

from tests.odd_rows import EDGE_CASE_REALMS
from tests.support import (
    INVALID_PARTITION_REALMS,
    Stop,
    list_data_files,
    frame,
    stop_at,
    collect_sorted,
)
from tierwise.errors import TableError
from tierwise.sources import files
from tierwise.sources.scratch import short_lived_stages, stage, create_scratch_folder
from tierwise.sources.tables import (
    CatalogTable,
    FolderTable,
    open_source,
    validate_no_overlap,
    overwrite_partitions_and_read,
)
from tierwise.sources.versioned import VersionedTable

SCHEMA = "key int, dt string, realm_code string, amount int"


@pytest.fixture
def rows(spark):
    return lambda *records: frame(spark, records, SCHEMA)


def test_single_task_writes_one_file_per_partition(spark, rows, tmp_path):
    table = FolderTable(spark, str(tmp_path))
    interleaved_records = [
        (key, "2017-10-01", f"R{key % 20}", key) for key in range(60)
    ]

    stored_df = overwrite_partitions_and_read(
        table, rows(*interleaved_records).coalesce(1), gather=False
    )

    assert collect_sorted(stored_df) == collect_sorted(rows(*interleaved_records))
    assert len(list_data_files(table.path)) == 20


@pytest.fixture(params=["folder", "catalog"])
def table(request, spark, tmp_path):
    if request.param == "folder":
        return FolderTable(spark, str(tmp_path / "table"))
    return CatalogTable(spark, tmp_path.name)


@pytest.fixture
def versioned(spark, tmp_path):
    return VersionedTable(spark, str(tmp_path))


def test_overwrite_replaces_only_written_partitions(table, rows):
    table.replace(rows((1, "d1", "EU", 1), (2, "d1", "NA", 1), (3, "d2", "EU", 1)))

    stored_df = overwrite_partitions_and_read(table, rows((4, "d1", "EU", 2)))

    assert collect_sorted(stored_df) == [
        (2, "d1", "NA", 1),
        (3, "d2", "EU", 1),
        (4, "d1", "EU", 2),
    ]
    assert collect_sorted(
        overwrite_partitions_and_read(table, rows())
    ) == collect_sorted(stored_df)


def test_edge_case_partition_values_round_trip(table, rows):
    realms = [*EDGE_CASE_REALMS, *INVALID_PARTITION_REALMS, "SEA", "sea"]
    records = [(i, "2017-10-01", realm, 0) for i, realm in enumerate(realms)]

    table.replace(rows(*records))

    assert collect_sorted(table.read(), "key", "dt", "realm_code", "amount") == records


def test_realm_filter_prunes_partitions(spark, tmp_path, rows):
    table = FolderTable(spark, str(tmp_path))
    table.replace(rows((1, "d1", "EU", 1), (2, "d1", "NA", 1), (3, "d1", "R" * 300, 1)))
    # Corrupt this partition so that the read fails unless it is pruned.
    next(tmp_path.glob("dt=d1/realm_code=NA/*.parquet")).write_bytes(b"broken")

    assert collect_sorted(table.read(SCHEMA).filter("realm_code = 'EU'"), "key") == [
        (1,)
    ]


def test_cleared_partitions_stay_empty_until_rewritten(table, rows):
    table.replace(rows((1, "d1", "EU", 1), (2, "d1", "NA", 1), (3, "d1", "R" * 300, 1)))

    table.withdraw(
        rows((0, "d1", "EU", 0), (0, "d1", "R" * 300, 0), (0, "d2", "EU", 0))
    )

    assert collect_sorted(table.read(), "key") == [(2,)]
    assert set(table.read().columns) == set(rows().columns)
    assert collect_sorted(
        overwrite_partitions_and_read(table, rows((4, "d1", "EU", 1))), "key"
    ) == [(2,), (4,)]


def test_manually_created_catalog_table_accepts_long_realm(spark, tmp_path, rows):
    storage_clause = "USING parquet PARTITIONED BY (dt, realm_code)"
    spark.sql(f"CREATE TABLE {tmp_path.name} ({SCHEMA}) {storage_clause}")

    stored_df = overwrite_partitions_and_read(
        CatalogTable(spark, tmp_path.name), rows((1, "d1", "R" * 300, 1))
    )

    assert collect_sorted(stored_df) == [(1, "d1", "R" * 300, 1)]


def test_catalog_table_rejects_schema_mismatch(spark, tmp_path, rows):
    table = CatalogTable(spark, tmp_path.name)
    table.replace(rows((1, "d1", "EU", 1)))

    with pytest.raises(TableError, match="other columns"):
        table.replace(rows().drop("amount"))
    assert (
        spark.conf.get("spark.sql.sources.partitionOverwriteMode").lower() == "static"
    )


@pytest.mark.parametrize(
    "target", ["{}/in", "file://{}/in/", "{}/x/../in", "{}/in/dt=1", "{}"]
)
def test_rejects_target_overlapping_source(spark, tmp_path, target):
    source = open_source(spark, f"{tmp_path}/in")

    validate_no_overlap(source, FolderTable(spark, f"{tmp_path}/in2"))
    with pytest.raises(TableError, match="overlaps"):
        validate_no_overlap(source, FolderTable(spark, target.format(tmp_path)))


def test_detects_overlap_via_table_name_view_or_path(spark, tmp_path, rows):
    folder = tmp_path / "with space"
    table = CatalogTable(spark, tmp_path.name, str(folder))
    overwrite_partitions_and_read(
        table, rows((1, "d1", "EU", 1))
    ).createOrReplaceTempView("same_rows")

    for name in (f"default.{table.name.upper()}", "same_rows", str(folder)):
        with pytest.raises(TableError, match="overlaps"):
            validate_no_overlap(open_source(spark, name), table)


def test_upsert_rewrites_only_affected_partitions(versioned, rows, tmp_path):
    versioned.commit(rows((1, "d1", "EU", 1), (2, "d1", "EU", 1), (3, "d1", "", 1)))
    files_before = list_data_files(tmp_path)

    versioned.upsert(rows((2, "d1", "EU", 5)), ["key"])

    assert collect_sorted(versioned.read()) == [
        (1, "d1", "EU", 1),
        (2, "d1", "EU", 5),
        (3, "d1", "", 1),
    ]
    assert {file.parent.name for file in list_data_files(tmp_path) - files_before} == {
        "realm_code=EU"
    }


def test_failed_upsert_preserves_previous_version(versioned, rows):
    versioned.commit(rows((1, "d1", "EU", 1)))

    with stop_at(files, "create_file"), pytest.raises(Stop):
        versioned.upsert(rows((1, "d1", "EU", 2)), ["key"])

    assert collect_sorted(versioned.read(), "amount") == [(1,)]
    assert len(versioned.unused_folders()) == 1


def test_merge_with_same_tag_is_idempotent(versioned, rows):
    for _ in range(2):
        versioned.merge(
            rows((1, "d1", "EU", 1)), lambda old, new: old.union(new), tag="batch-1"
        )

    assert versioned.read().count() == 1


def test_appends_are_compacted_only_above_threshold(versioned, rows, monkeypatch):
    monkeypatch.setattr("tierwise.sources.versioned.MAX_ADDITIONS", 2)

    def compact(df):
        return df.groupBy("key", "dt", "realm_code").agg(
            expr("int(sum(amount)) AS amount")
        )

    def append_and_read(tag):
        versioned.add(rows((1, "d1", "EU", 1)), compact, tag)
        return [amount for (amount,) in collect_sorted(versioned.read(), "amount")]

    assert [append_and_read(tag) for tag in "abccd"] == [[1], [1, 1], [3], [3], [1, 3]]


def test_version_file_is_never_overwritten(spark, tmp_path):
    files.create_file(spark, str(tmp_path), "1.json", b"first")

    with pytest.raises(FileExistsError):
        files.create_file(spark, str(tmp_path), "1.json", b"second")
    assert files.read_text(spark, f"{tmp_path}/1.json") == "first"


def test_staging_uses_checkpoint_dir_and_deletes_short_lived_files(spark):
    def create_staged_file():
        return Path(urlparse(stage(spark.range(1)).inputFiles()[0]).path)

    retained_file = create_staged_file()
    with short_lived_stages():
        temp_file = create_staged_file()
        assert temp_file.exists()

    assert retained_file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert retained_file.exists() and not temp_file.exists()


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(
            SimpleNamespace(sparkContext=spark_context, conf={}), "stage"
        )
