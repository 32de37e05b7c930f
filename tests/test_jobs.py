"""Tests for batch job output, failure recovery and idempotency."""

from math import nan

import pytest
from pyspark.sql.functions import bit_xor, count, expr, lit, xxhash64

from tests.support import (
    DAY,
    SPEND_RULES,
    INVALID_PARTITION_REALMS,
    Stop,
    at_hour,
    list_data_files,
    day,
    feed_line,
    frame,
    append_parquet_file,
    make_profile,
    raw_line,
    make_spender_profiles,
    stop_at,
    traffic,
    collect_sorted,
)
from tierwise import STANDARD_RULES, rank_profiles
from tierwise.errors import DataError, RuleError, TableError
from tierwise.jobs import feed, frozen_cuts, publish, queries, tier_tables, validation
from tierwise.jobs.audit import audit_publication
from tierwise.jobs.backfill import backfill, read_completed_slices
from tierwise.jobs.compaction import compact_profiles
from tierwise.jobs.late_rows import (
    get_high_watermark,
    publish_new_loads,
    with_first_classes,
)
from tierwise.plans.frozen import CutStore
from tierwise.sources import schemas, scratch
from tierwise.sources.tables import CatalogTable, FolderTable
from tierwise.sources.versioned import VersionedTable

CLASS_COLUMNS = ("record_id", "score_overall", "priority_class")


@pytest.fixture
def folder_table(spark, tmp_path):
    return lambda name, *partition_by: FolderTable(
        spark, str(tmp_path / name), partition_by
    )


@pytest.fixture
def source(folder_table):
    return folder_table("source")


@pytest.fixture
def target(folder_table):
    return folder_table("target", "dt", "realm_code")


def count_rows_by_slice(table):
    return collect_sorted(table.read().groupBy("realm_code", "day_id").count())


def rank_in_single_batch(source):
    return collect_sorted(
        rank_profiles(source.read(), SPEND_RULES).rows, *CLASS_COLUMNS
    )


def test_daily_job_overwrites_only_requested_slice(spark, source, tmp_path):
    target = CatalogTable(spark, tmp_path.name)
    append_parquet_file(
        source.path,
        make_spender_profiles(4)
        + make_spender_profiles(3, "NA")
        + make_spender_profiles(2, "EU", day(1)),
    )
    for realm in ("EU", "NA"):
        publish.publish_realm_day(source, target, SPEND_RULES, realm, DAY)
    append_parquet_file(source.path, [make_profile(9), make_profile(9, "NA")])

    published_df = publish.publish_realm_day(source, target, SPEND_RULES, "EU", DAY)

    assert published_df.count() == 5
    assert count_rows_by_slice(target) == [("EU", DAY, 5), ("NA", DAY, 3)]


def test_daily_job_assigns_same_tiers_on_rerun(spark, source, target):
    template_df = frame(spark, make_spender_profiles(1)).selectExpr(
        "*", "explode(sequence(1L, 200000L)) AS key"
    )
    amount_expr = "CAST(pmod(xxhash64(key), 10000000) / 100 AS DECIMAL(18,2))"
    column_exprs = {
        "record_id": "key",
        "spa_key": "key",
        "purchased_total_amt": amount_expr,
    }
    profiles_df = template_df.withColumns(
        {name: expr(sql) for name, sql in column_exprs.items()}
    )
    profiles_df.drop("key").repartition(4).write.parquet(source.path)

    first_run, second_run = (
        publish.publish_realm_day(source, target, SPEND_RULES, "EU", DAY)
        .agg(bit_xor(xxhash64(*CLASS_COLUMNS)), count("*"))
        .first()
        for _ in range(2)
    )

    assert first_run == second_run and first_run[1] == 200_000


def test_daily_query_leaves_catalog_unchanged(spark, samples):
    tables_before = spark.catalog.listTables()

    assert queries.rank_realm_day(spark, f"{samples}/sf0.001").count() > 0
    assert spark.catalog.listTables() == tables_before


def test_realm_filter_is_safe_from_sql_injection(source, target):
    append_parquet_file(source.path, make_spender_profiles(3))

    assert publish.publish_realm_day(
        source, target, SPEND_RULES, "x' OR '1'='1", DAY
    ).isEmpty()


def test_stop_on_nan_raises_before_writing(source, target):
    append_parquet_file(source.path, [make_profile(7, rate_of_cs_inter_30d=nan)])

    with pytest.raises(DataError, match="account 7 in EU"):
        publish.publish_realm_day(
            source, target, STANDARD_RULES, "EU", DAY, stop_on_nan=True
        )
    assert not list_data_files(target.path)


def test_source_missing_measure_column_is_rejected(spark, source, target):
    frame(spark, make_spender_profiles(1)).drop("tickets_7d").write.parquet(source.path)

    with pytest.raises(TableError, match="tickets_7d"):
        publish.publish_slices(source, target, SPEND_RULES)


def test_source_requires_only_key_and_measure_columns(spark, source, target):
    profiles_df = frame(
        spark, make_spender_profiles(2) + make_spender_profiles(3, day_id=day(1))
    )
    minimal_df = profiles_df.drop("record_id", "loaded_at", "agent_note")
    minimal_df.withColumn("day_id", minimal_df.day_id.cast("string")).write.parquet(
        source.path
    )

    assert (
        publish.publish_realm_day(source, target, SPEND_RULES, "EU", DAY).count() == 2
    )


def test_nightly_job_does_not_rewrite_earlier_days(source, target):
    append_parquet_file(source.path, make_spender_profiles(3))
    publish.publish_latest_day(source, target, SPEND_RULES)
    files_before = list_data_files(target.path)
    append_parquet_file(
        source.path, [make_profile(4), *make_spender_profiles(2, "NA", day(1))]
    )

    publish.publish_latest_day(source, target, SPEND_RULES)

    assert count_rows_by_slice(target) == [("EU", DAY, 3), ("NA", day(1), 2)]
    assert files_before < list_data_files(target.path)


def test_fragmented_slices_are_written_to_one_file_each(source, target):
    for _ in range(4):
        append_parquet_file(
            source.path, make_spender_profiles(3) + make_spender_profiles(3, "NA")
        )

    publish.publish_slices(source, target, SPEND_RULES)

    assert len(list_data_files(target.path)) == 2


def test_large_slices_are_rebalanced_before_scoring(
    source, target, monkeypatch, capsys
):
    monkeypatch.setattr(scratch, "FEW_ROWS", 0)
    for _ in range(4):
        append_parquet_file(
            source.path, make_spender_profiles(3) + make_spender_profiles(3, "NA")
        )
    ranking = rank_profiles(source.read(), SPEND_RULES)

    ranking.publish(target)
    ranking.gathered.explain()

    _, pre_shuffle_plan = capsys.readouterr().out.split("REBALANCE_PARTITIONS_BY_COL")
    assert "score_overall" not in pre_shuffle_plan
    assert len(list_data_files(target.path)) == 2
    assert collect_sorted(target.read(ranking.rows.schema)) == collect_sorted(
        ranking.rows
    )


def test_interrupted_backfill_resumes_and_rerun_is_noop(source, target, folder_table):
    progress = folder_table("ledger")
    append_parquet_file(
        source.path,
        [
            row
            for offset in (0, 1, 3)
            for row in make_spender_profiles(4, day_id=day(offset))
        ],
    )

    def run_backfill():
        return backfill(
            source, target, progress, SPEND_RULES, day(0), day(5), days_per_step=1
        )

    with stop_at(FolderTable, "append", call=2), pytest.raises(Stop):
        run_backfill()
    assert run_backfill() == [day(1), day(3)]
    written_files = list_data_files(target.path) | list_data_files(progress.path)

    assert run_backfill() == []
    assert (
        list_data_files(target.path) | list_data_files(progress.path) == written_files
    )
    assert collect_sorted(read_completed_slices(progress), "finished_in_run") == [
        (1,),
        (2,),
        (2,),
    ]
    assert collect_sorted(target.read(), *CLASS_COLUMNS) == rank_in_single_batch(source)


def test_late_rows_republish_only_affected_slices(source, target, folder_table):
    progress = folder_table("progress")
    append_parquet_file(
        source.path, make_spender_profiles(4) + make_spender_profiles(4, "NA")
    )
    publish_new_loads(source, target, progress, SPEND_RULES)
    files_before = list_data_files(target.path)
    append_parquet_file(
        source.path, [make_profile(9, purchased_total_amt=99, loaded_at=at_hour(100))]
    )

    affected_slices_df = publish_new_loads(source, target, progress, SPEND_RULES)
    files_after = list_data_files(target.path)

    assert collect_sorted(affected_slices_df) == [("EU", DAY)]
    assert {file.parent.name for file in files_before & files_after} == {
        "realm_code=NA"
    }
    assert get_high_watermark(progress) == at_hour(100)
    assert collect_sorted(target.read(), *CLASS_COLUMNS) == rank_in_single_batch(source)
    assert publish_new_loads(source, target, progress, SPEND_RULES).isEmpty()
    assert list_data_files(target.path) == files_after


def test_with_first_classes_shuffles_only_overwritten_slices(spark):
    def make_rows(realm, record_ids, tier):
        return [
            (record_id, record_id, realm, DAY, 0.5, 1.0, tier)
            for record_id in record_ids
        ]

    unchanged_rows = make_rows("NA", range(100, 600), "Gold")
    new_rows = make_rows("OCE", range(600, 1100), "Gold")
    initial_df = frame(
        spark, unchanged_rows + make_rows("EU", [1, 1], "Gold"), schemas.CLASSES
    )
    final_df = frame(
        spark,
        unchanged_rows + new_rows + make_rows("EU", [1, 1, 2], "Silver"),
        schemas.CLASSES,
    )
    affected_slices_df = frame(
        spark, [("EU", DAY), ("OCE", DAY)], "realm_code string, day_id date"
    )

    with traffic(spark) as io_metrics:
        comparison_df = with_first_classes(final_df, initial_df, affected_slices_df)
        actual = collect_sorted(
            comparison_df, "record_id", "first_class", "republished"
        )

    assert sorted(actual) == [
        *[(1, "Gold", True), (1, "Gold", True), (2, None, True)],
        *((row[0], "Gold", False) for row in unchanged_rows),
        *((row[0], None, True) for row in new_rows),
    ]
    assert io_metrics["shuffled"] < len(unchanged_rows)


def test_new_rows_are_published_regardless_of_load_time(source, target, folder_table):
    progress = folder_table("progress")
    append_parquet_file(
        source.path,
        make_spender_profiles(4)
        + make_spender_profiles(2, "NA")
        + make_spender_profiles(2, "OCE"),
    )
    publish_new_loads(source, target, progress, SPEND_RULES)
    append_parquet_file(
        source.path,
        [make_profile(5), make_profile(6), make_profile(3, "NA", loaded_at=at_hour(1))],
    )

    affected_slices_df = publish_new_loads(
        source, target, progress, SPEND_RULES, loaded_before=at_hour(2)
    )

    assert collect_sorted(affected_slices_df, "realm_code") == [("EU",), ("NA",)]
    assert collect_sorted(target.read(), *CLASS_COLUMNS) == rank_in_single_batch(source)


def test_audit_reports_publication_status_per_slice(spark):
    def make_rows(realm, *records):
        return [
            (record_id, 1, realm, DAY, score, tier_index, None)
            for record_id, score, tier_index in records
        ]

    source_rows = [
        make_profile(1, realm, record_id=record_id)
        for realm in "ABCD"
        for record_id in (1, 2)
    ]
    published_rows = [
        *make_rows("A", (1, 0.1, 0), (2, None, None)),
        *make_rows("B", (1, 0.1, 0), (1, 0.1, 0)),
        *make_rows("C", (1, 0.9, 1), (2, 0.2, 4)),
        *make_rows("E", (1, 0.1, 0)),
    ]

    report_df = audit_publication(
        frame(spark, source_rows),
        frame(spark, published_rows, schemas.CLASSES),
        SPEND_RULES,
    )

    statuses = ["current", "stale", "disordered", "unpublished", "orphaned"]
    assert collect_sorted(report_df, "realm_code", "status") == list(
        zip("ABCDE", statuses)
    )


def test_rejected_slice_keeps_previously_published_rows(source, target, folder_table):
    reports = folder_table("reports")
    append_parquet_file(source.path, make_spender_profiles(100))
    validation.publish_valid_slices(source, target, reports, SPEND_RULES)
    append_parquet_file(source.path, make_spender_profiles(900, purchased_total_amt=0))

    report_df = validation.publish_valid_slices(source, target, reports, SPEND_RULES)

    assert collect_sorted(report_df) == [("EU", DAY, "equal_cuts", 1000, 100)]
    assert collect_sorted(reports.read(), "status") == [("equal_cuts",), ("published",)]


def test_quarantine_is_idempotent(spark, source, target, tmp_path):
    quarantine = VersionedTable(
        spark, str(tmp_path / "bad"), validation.QUARANTINE_PARTITION_COLUMNS
    )
    invalid_rows = [
        make_profile(5, None, agent_note="kept"),
        make_profile(6, purchased_total_amt=-1),
    ]
    append_parquet_file(source.path, make_spender_profiles(3) + invalid_rows)

    for _ in range(2):
        valid_df, quarantined_df = validation.publish_valid_rows(
            source, target, quarantine, SPEND_RULES
        )

    assert valid_df.count() == 3
    assert collect_sorted(
        quarantined_df, "spa_key", "realm_code", "agent_note", "reason"
    ) == [
        (5, None, "kept", "no_realm"),
        (6, "EU", None, "out_of_range"),
    ]


def test_fully_quarantined_slice_is_removed_from_ranking(
    spark, folder_table, target, tmp_path
):
    quarantine = VersionedTable(
        spark, str(tmp_path / "bad"), validation.QUARANTINE_PARTITION_COLUMNS
    )

    for name, amount in [("before", 1), ("after", -1)]:
        source = folder_table(name)
        append_parquet_file(
            source.path,
            make_spender_profiles(3)
            + make_spender_profiles(2, "NA", purchased_total_amt=amount),
        )
        valid_df, quarantined_df = validation.publish_valid_rows(
            source, target, quarantine, SPEND_RULES
        )

    assert (valid_df.count(), quarantined_df.count()) == (3, 2)
    assert count_rows_by_slice(target) == [("EU", DAY, 3)]


def test_stored_cuts_can_be_applied_to_selected_days(spark, source, target, tmp_path):
    store = CutStore(spark, str(tmp_path / "cuts"))
    append_parquet_file(
        source.path,
        [
            row
            for offset in range(3)
            for row in make_spender_profiles(2, day_id=day(offset))
        ],
    )
    frozen_cuts.fit_and_store_cuts(source, store, SPEND_RULES, DAY)
    cuts = store.load(DAY, SPEND_RULES)

    frozen_cuts.publish_with_stored_cuts(source, target, cuts, DAY, [day(2)])

    assert count_rows_by_slice(target) == [("EU", day(2), 2)]


def test_stored_cuts_apply_without_data_from_fit_date(
    spark, source, target, folder_table, tmp_path
):
    store = CutStore(spark, str(tmp_path / "cuts"))
    later_source = folder_table("later")
    append_parquet_file(source.path, make_spender_profiles(100))
    frozen_cuts.fit_and_store_cuts(source, store, SPEND_RULES, DAY)
    append_parquet_file(
        later_source.path,
        [
            make_profile(1, realm, day(1), purchased_total_amt=55)
            for realm in ("EU", "NA")
        ],
    )

    scored_df = frozen_cuts.publish_with_stored_cuts(
        later_source, target, store.load(DAY, SPEND_RULES), DAY
    )

    assert collect_sorted(
        scored_df, "realm_code", "fitted", "score_overall", "priority_class"
    ) == [
        ("EU", True, 7 / 12, "Silver"),
        ("NA", False, None, "No Status"),
    ]
    with pytest.raises(RuleError, match="other metrics"):
        store.load(DAY, STANDARD_RULES)
    with pytest.raises(TableError, match="no cuts"):
        store.load(day(1), SPEND_RULES, required=True)


def test_feed_lines_are_accepted_or_rejected_with_reason(spark, tmp_path):
    # The malformed lines are synthetic.
    malformed_lines = {
        "no_account": feed_line(None),
        "wrong_field_count": raw_line(1, "U|EU"),
        "unknown_op": feed_line(1, op="X"),
        "no_realm": feed_line(1, realm=r"\N"),
        "bad_day": feed_line(1, day_id="2017-02-29"),
    }
    valid_line = feed_line(
        1, realm=" EU ", tickets_7d="1.5E1", sessions_7d_cnt="12,5", battles_7d_cnt=""
    )
    lines_df = frame(spark, [valid_line, *malformed_lines.values()] * 2, schemas.FEED)
    archive = feed.FeedArchive(spark, str(tmp_path))

    for _ in range(2):
        accepted_df = feed.load_feed(lines_df, archive, "monday")

    columns = (
        "realm_code",
        "tickets_7d",
        "sessions_7d_cnt",
        "battles_7d_cnt",
        "bad_values",
    )
    assert collect_sorted(accepted_df, *columns) == [("EU", 15.0, None, None, 1)]
    assert collect_sorted(archive.rejected.read(), "reason", "raw_line") == sorted(
        (reason, line["raw_line"]) for reason, line in malformed_lines.items()
    )


def test_feed_update_recovers_from_failure_after_merge(spark, tmp_path):
    profile_store = feed.open_profile_store(spark, str(tmp_path / "profiles"))
    target = CatalogTable(spark, tmp_path.name)
    archive = feed.FeedArchive(spark, str(tmp_path))
    feed.seed_profiles(
        frame(
            spark,
            make_spender_profiles(2)
            + make_spender_profiles(1, "NA")
            + make_spender_profiles(1, "OCE"),
        ),
        profile_store,
    )
    rank_profiles(feed.read_merged_profiles(profile_store), SPEND_RULES).publish(target)
    lines_df = frame(
        spark, [feed_line(2), feed_line(3), feed_line(1, "D", "NA")], schemas.FEED
    )

    with stop_at(CatalogTable, "replace"), pytest.raises(Stop):
        feed.update_from_feed(
            lines_df, archive, profile_store, target, SPEND_RULES, "monday"
        )
    feed.update_from_feed(
        lines_df, archive, profile_store, target, SPEND_RULES, "monday"
    )

    assert count_rows_by_slice(target) == [("EU", DAY, 3), ("OCE", DAY, 1)]
    eu_profiles_df = feed.read_merged_profiles(profile_store).filter(
        "realm_code = 'EU'"
    )
    assert collect_sorted(eu_profiles_df, "spa_key", "origin") == [
        (1, "kept"),
        (2, "updated"),
        (3, "inserted"),
    ]


def test_replaying_older_batch_does_not_overwrite_newer_changes(
    spark, tmp_path, target
):
    profile_store = feed.open_profile_store(spark, str(tmp_path / "profiles"))
    tables = feed.FeedArchive(spark, str(tmp_path / "archive")), profile_store, target
    batches = {
        "monday": [feed_line(1, realm="NA"), feed_line(2, tickets_7d=1)],
        "tuesday": [
            feed_line(1, "D", "NA", received_at=at_hour(24)),
            feed_line(2, tickets_7d=2, received_at=at_hour(24)),
        ],
    }

    for batch_id in ("monday", "tuesday", "monday"):
        lines_df = frame(spark, batches[batch_id], schemas.FEED)
        feed.update_from_feed(lines_df, *tables, SPEND_RULES, batch_id)

    merged_df = feed.read_merged_profiles(profile_store)
    assert collect_sorted(merged_df, "spa_key", "tickets_7d", "origin") == [
        (2, 2.0, "updated")
    ]
    assert count_rows_by_slice(target) == [("EU", DAY, 1)]


def test_feed_preserves_realms_that_are_invalid_partition_values(spark, tmp_path):
    lines_df = frame(
        spark,
        [feed_line(1, realm=realm) for realm in INVALID_PARTITION_REALMS],
        schemas.FEED,
    )
    archive = feed.FeedArchive(spark, str(tmp_path / "archive"))
    profile_store = feed.open_profile_store(spark, str(tmp_path / "profiles"))
    target = CatalogTable(spark, tmp_path.name)

    ranked_df = feed.update_from_feed(
        lines_df, archive, profile_store, target, SPEND_RULES, "monday"
    )

    expected = [(realm,) for realm in sorted(INVALID_PARTITION_REALMS)]
    assert (
        collect_sorted(ranked_df, "realm_code")
        == collect_sorted(archive.accepted.read(), "realm_code")
        == expected
    )


def make_standing_df(spark, day_offset, tier, score=0.5):
    return frame(spark, [(1, "EU", day(day_offset), score, tier)], schemas.STANDINGS)


def test_current_tiers_handle_out_of_order_days(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), tier_tables.CURRENT_PARTITION_COLUMNS)

    for standing in [(2, "No Status", None), (0, "Bronze"), (1, "Gold"), (0, "Bronze")]:
        tier_tables.merge_current_tiers(
            make_standing_df(spark, *standing), table, STANDARD_RULES
        )

    assert collect_sorted(table.read()) == [
        (1, "EU", day(0), day(2), None, "No Status", "Gold")
    ]


def test_reranked_day_overwrites_current_tier(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), tier_tables.CURRENT_PARTITION_COLUMNS)

    for tier in ("Silver", "Gold", "Bronze"):
        tier_tables.merge_current_tiers(
            make_standing_df(spark, 0, tier), table, STANDARD_RULES
        )
        assert collect_sorted(table.read(), "priority_class") == [(tier,)]


def test_tier_history_handles_late_and_restated_days(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), tier_tables.HISTORY_PARTITION_COLUMNS)

    def upsert_and_read(standings_df):
        tier_tables.upsert_tier_history(standings_df, table)
        history_df = tier_tables.read_tier_history(table).filter("spa_key = 1")
        return collect_sorted(
            history_df, "valid_from", "day_count", "priority_class", "max_score"
        )

    upsert_and_read(
        make_standing_df(spark, 0, "Gold", 0.6).union(
            make_standing_df(spark, 2, "Gold", 0.7)
        )
    )
    assert upsert_and_read(make_standing_df(spark, 1, "Gold", 0.9)) == [
        (day(0), 3, "Gold", 0.9)
    ]
    adjacent_intervals = [(day(0), 1, "Gold", 0.6), (day(2), 1, "Gold", 0.7)]
    assert upsert_and_read(make_standing_df(spark, 1, "Silver")) == sorted(
        [*adjacent_intervals, (day(1), 1, "Silver", 0.5)]
    )
    assert (
        upsert_and_read(
            make_standing_df(spark, 1, "Gold").withColumn(
                "spa_key", lit(2).cast("long")
            )
        )
        == adjacent_intervals
    )


def test_tier_history_updates_incrementally(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), tier_tables.HISTORY_PARTITION_COLUMNS)

    for standing in [
        (0, "Gold"),
        (1, "Gold"),
        (1, "Gold"),
        (2, "Silver"),
        (4, "Silver"),
    ]:
        tier_tables.upsert_tier_history(make_standing_df(spark, *standing), table)

    history_df = tier_tables.read_tier_history(table)
    assert collect_sorted(
        history_df, "valid_from", "day_count", "priority_class", "is_current"
    ) == [
        (day(0), 2, "Gold", False),
        (day(2), 1, "Silver", False),
        (day(4), 1, "Silver", True),
    ]


def test_reexport_overwrites_day_even_when_result_is_empty(spark, folder_table):
    export_table = folder_table("export", "dt")

    def run_export(num_accounts):
        profiles_df = frame(
            spark,
            make_spender_profiles(2)
            + make_spender_profiles(num_accounts, day_id=day(2)),
        )
        changes_df = tier_tables.export_tier_changes(
            profiles_df, export_table, SPEND_RULES, [day(2)]
        )
        return collect_sorted(changes_df, "spa_key", "change_type")

    assert run_export(1) == [(1, "up"), (2, "gone")]
    assert run_export(2) == []


def test_compaction_shuffles_once_and_limits_file_count(
    spark, source, target, many_tasks
):
    rows = (
        make_spender_profiles(500)
        + make_spender_profiles(500, "NA")
        + make_spender_profiles(500, day_id=day(1))
    )
    append_parquet_file(source.path, rows)

    with traffic(spark) as io_metrics:
        compacted_df = compact_profiles(source, target)

    assert collect_sorted(compacted_df, *source.read().columns) == collect_sorted(
        source.read()
    )
    assert len(rows) <= io_metrics["shuffled"] < 1.1 * len(rows)
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert (
        len(list_data_files(target.path))
        < len(count_rows_by_slice(target)) + shuffle_partitions
    )


def test_compaction_preaggregates_skewed_key_before_shuffle(
    spark, source, target, many_tasks
):
    duplicate_rows = [make_profile(0)] * 2000
    latest_row = make_profile(0, loaded_at=at_hour(99))
    append_parquet_file(
        source.path, [*make_spender_profiles(500), latest_row, *duplicate_rows]
    )

    with traffic(spark) as io_metrics:
        compacted_df = compact_profiles(source, target)

    guest_rows = collect_sorted(
        compacted_df.filter("spa_key = 0"), "record_id", "versions", "deliveries"
    )
    assert guest_rows == [(latest_row["record_id"], 2, 2001)]
    assert compacted_df.count() == 501
    assert io_metrics["shuffled"] < 550


@pytest.mark.parametrize("others", [0, 800], ids=["crowded", "ordinary"])
def test_compaction_handles_duplicates_ties_and_nulls(source, target, others):
    rows = [
        *[make_profile(1, record_id=5)] * 2,
        make_profile(1, record_id=4, loaded_at=at_hour(99), tickets_7d=3),
        *(make_profile(2, record_id=record_id) for record_id in (7, 6, None)),
        make_profile(2, record_id=8, loaded_at=None),
        *[make_profile(3, "", record_id=None)] * 2,
        make_profile(4, INVALID_PARTITION_REALMS[0], record_id=9),
        *(
            make_profile(None),
            make_profile(5, None),
            {**make_profile(6), "day_id": None},
        ),
    ]
    append_parquet_file(source.path, rows + make_spender_profiles(others, "NA"))

    compacted_df = compact_profiles(source, target).filter("realm_code != 'NA'")

    columns = (
        "spa_key",
        "realm_code",
        "record_id",
        "tickets_7d",
        "versions",
        "deliveries",
    )
    assert collect_sorted(compacted_df, *columns) == [
        (1, "EU", 4, 3, 2, 3),
        (2, "EU", 7, 0, 3, 4),
        (3, "", None, 0, 0, 2),
        (4, INVALID_PARTITION_REALMS[0], 9, 0, 1, 1),
    ]


def test_compaction_handles_empty_source(source, target):
    append_parquet_file(source.path, [])

    assert compact_profiles(source, target).isEmpty()
