"""Tests for the CLI, run in-process with the shared test SparkSession."""

import pytest

from tests.support import (
    SPEND_RULES,
    day,
    feed_line,
    append_parquet_file,
    make_spender_profiles,
    collect_sorted,
)
from tierwise.cli.main import build_parser, main
from tierwise.sources import schemas
from tierwise.sources.versioned import VersionedTable


@pytest.fixture
def cli(spark, tmp_path, monkeypatch):
    """Return a command runner that expands ``~`` to the test's temporary directory."""
    monkeypatch.setattr("tierwise.cli.main.build_session", lambda name: spark)
    monkeypatch.setattr("tierwise.sources.warehouse.STANDARD_RULES", SPEND_RULES)
    append_parquet_file(
        tmp_path / "in",
        make_spender_profiles(3)
        + make_spender_profiles(2, "NA")
        + make_spender_profiles(4, day_id=day(1)),
    )
    return lambda command: main(
        [arg.replace("~", str(tmp_path)) for arg in command.split()]
    )


def test_parses_arguments_into_typed_values():
    command = (
        "rank --source a --target b --days 2017-10-01 2017-10-02 --tier-error 0.01"
    )

    args = build_parser().parse_args(command.split())

    assert (args.days, args.tier_error, args.realms) == ([day(0), day(1)], 0.01, None)


def test_rejects_invalid_date():
    with pytest.raises(SystemExit):
        build_parser().parse_args(
            "rank-realm-day EU yesterday --source a --target b".split()
        )


@pytest.mark.parametrize(
    ("command", "rows"),
    [
        ("rank-realm-day EU 2017-10-01 --approximate --stop-on-nan", 3),
        ("rank --realms EU --metric-error 0.01 --cuts ~/cuts", 7),
        ("rank-latest-day", 4),
        ("backfill 2017-09-01 2017-10-01 --ledger ~/ledger", 5),
        ("catch-up --progress ~/progress --loaded-before 2017-10-03T00:00", 5),
        ("rank-valid --quarantine ~/bad", 9),
        ("publish-standings --days 2017-10-02", 4),
        ("compact", 9),
    ],
)
def test_command_writes_expected_row_count(spark, cli, tmp_path, command, rows):
    assert cli(f"{command} --source ~/in --target ~/out") == 0
    assert spark.read.parquet(f"{tmp_path}/out").count() == rows


def test_validation_error_prints_message_and_returns_nonzero(cli, capsys):
    assert cli("rank --source ~/in --target ~/in") == 2
    assert "overlaps the source" in capsys.readouterr().err


def test_audit_fails_until_all_partitions_are_published(cli):
    assert cli("audit --source ~/in --target ~/out") == 2
    assert cli("rank --source ~/in --target ~/out") == 0
    assert cli("audit --source ~/in --target ~/out") == 0


def test_batch_and_streaming_commands_use_stored_cuts(spark, cli, tmp_path):
    append_parquet_file(
        tmp_path / "feed", [feed_line(8, purchased_total_amt=3)], schemas.FEED
    )

    assert cli("fit-cuts 2017-10-01 --source ~/in --cuts ~/cuts") == 0
    assert cli("apply-cuts 2017-10-01 --source ~/in --cuts ~/cuts --target ~/out") == 0
    assert cli("stream-scores ~/feed ~/live --cuts ~/cuts --fitted-on 2017-10-01") == 0

    assert spark.read.parquet(f"{tmp_path}/out").count() == 4
    assert collect_sorted(
        spark.read.parquet(f"{tmp_path}/live/scores"), "priority_class"
    ) == [("Diamond",)]


def test_feed_commands_load_raw_lines_into_catalog_table(spark, cli, tmp_path):
    append_parquet_file(tmp_path / "feed", [feed_line(8)], schemas.FEED)
    table_args = f"--lines ~/feed --archive ~/archive --profiles ~/merged --table {tmp_path.name}"

    assert cli("seed-profiles --source ~/in --profiles ~/merged") == 0
    assert cli(f"rank-after-feed monday {table_args}") == 0

    assert collect_sorted(spark.table(tmp_path.name), "spa_key") == [
        (1,),
        (2,),
        (3,),
        (8,),
    ]


def test_update_tier_tables_populates_current_table(spark, cli, tmp_path):
    command = (
        "update-tier-tables 2017-10-01 2017-10-02 --current ~/now --history ~/then"
    )

    assert cli(f"{command} --source ~/in") == 0

    assert VersionedTable(spark, f"{tmp_path}/now", ("realm_code",)).read().count() == 6


def test_weekly_cuts_are_pooled_from_stored_sketches(spark, cli, tmp_path):
    assert (
        cli("store-sketches 2017-10-01 2017-10-02 --source ~/in --sketches ~/sketches")
        == 0
    )
    assert cli("pool-week-cuts 2017-10-02 --sketches ~/sketches --target ~/out") == 0

    medians = spark.read.parquet(f"{tmp_path}/out").filter("cut_pct = 50")
    assert collect_sorted(medians, "realm_code", "pooled_rows", "cut_value") == [
        ("EU", 7, 2.0)
    ]


def test_query_writes_to_output_directory(spark, cli, samples, tmp_path):
    assert cli(f"query latest-snapshot-day {samples}/sf0.001 --output ~/out") == 0
    assert spark.read.parquet(f"{tmp_path}/out").columns == ["realm_code", "newest_day"]
