"""Test the streaming jobs with late, duplicate and out-of-order data, and their failure recovery."""

from contextlib import contextmanager

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    DAY,
    SPEND_RULES,
    INVALID_PARTITION_REALMS,
    at_hour,
    list_data_files,
    day,
    feed_line,
    frame,
    append_parquet_file,
    make_profile,
    make_purchase,
    session,
    make_spender_profiles,
    stop_at,
    make_ticket,
    traffic,
    collect_sorted,
)
from tierwise import rank_profiles
from tierwise.plans.frozen import FrozenCuts
from tierwise.sources import files, schemas
from tierwise.sources.tables import open_source
from tierwise.streaming import activity, feed, routing, snapshots
from tierwise.streaming.runs import (
    StreamRun,
    read_file_stream,
    await_queries,
    pre_deduplicate,
)


@pytest.fixture
def run(spark, tmp_path):
    return StreamRun(spark, str(tmp_path / "out"))


@pytest.fixture
def deliver_to(spark, run, tmp_path):
    """Return a factory for functions that write a landing file and run a job to process it."""

    def make_ingester(job, schema, *job_args):
        def ingest(*rows):
            if rows:
                append_parquet_file(tmp_path / "landing", rows, schema)
            await_queries(
                job(
                    read_file_stream(spark, str(tmp_path / "landing"), schema),
                    run,
                    *job_args,
                )
            )

        return ingest

    return make_ingester


@pytest.fixture
def route(spark, run, tmp_path):
    """Return a function that writes tickets and purchases, then runs routing with ``standings``."""

    def ingest(tickets, purchases):
        append_parquet_file(tmp_path / "tickets", tickets, schemas.TICKETS)
        append_parquet_file(tmp_path / "purchases", purchases, schemas.PURCHASES)
        ticket_stream = read_file_stream(
            spark, str(tmp_path / "tickets"), schemas.TICKETS
        )
        purchase_stream = read_file_stream(
            spark, str(tmp_path / "purchases"), schemas.PURCHASES
        )
        standings = open_source(spark, f"{tmp_path}/standings")
        await_queries(
            routing.route_tickets(ticket_stream, purchase_stream, run, standings)
        )

    return ingest


@pytest.fixture(scope="module")
def cuts(spark):
    """Return cuts that map a lifetime spend of 1 to No Status, 55 to Silver and 100 to Diamond."""
    ranking = rank_profiles(frame(spark, make_spender_profiles(100)), SPEND_RULES)
    return FrozenCuts(ranking.ladders, ranking.tiers.table, SPEND_RULES)


@contextmanager
def writes_rows(count, folder):
    """Assert that the block writes exactly ``count`` rows to new files under ``folder``."""
    files_before = list_data_files(folder)
    yield
    new_files = list_data_files(folder) - files_before
    assert (
        sum(pq.read_metadata(f"{folder}/{file}").num_rows for file in new_files)
        == count
    )


def test_pre_deduplicate_removes_duplicates_within_partitions(spark):
    df = spark.range(30_000, numPartitions=3).selectExpr(
        f"{2**60} + IF(id < 100, id, 0) AS key"
    )

    deduplicated = collect_sorted(pre_deduplicate(df, "key"))

    assert len(deduplicated) == 102
    assert set(deduplicated) == {(2**60 + n,) for n in range(100)}


def test_each_line_is_scored_or_quarantined_once(spark, deliver_to, run, cuts):
    ingest = deliver_to(feed.score_lines, schemas.FEED, cuts)
    silver_line = feed_line(1, purchased_total_amt=55)
    invalid_line = feed_line(2, op="?")

    ingest(silver_line, invalid_line, feed_line(3, "D"))
    ingest(silver_line, invalid_line, feed_line(4, realm="NA"))

    scored = collect_sorted(
        feed.read_scored_lines(run), "spa_key", "fitted", "priority_class"
    )
    assert scored == [(1, True, "Silver"), (4, False, "No Status")]
    assert collect_sorted(spark.read.parquet(run.path("quarantine")), "reason") == [
        ("unknown_op",)
    ]


def test_stale_upsert_does_not_undo_delete(deliver_to, run):
    ingest = deliver_to(feed.upsert_profiles, schemas.FEED)

    ingest(
        feed_line(1, "D", received_at=at_hour(5)),
        feed_line(2, received_at=at_hour(5), tickets_7d=5),
    )
    ingest(
        feed_line(1, received_at=at_hour(4)),
        feed_line(2, received_at=at_hour(4), tickets_7d=4),
    )

    assert collect_sorted(feed.read_live_profiles(run), "spa_key", "tickets_7d") == [
        (2, 5.0)
    ]


def test_feed_handles_realms_that_are_invalid_partition_values(deliver_to, run):
    ingest = deliver_to(feed.upsert_profiles, schemas.FEED)

    ingest(*(feed_line(1, realm=realm) for realm in INVALID_PARTITION_REALMS))
    ingest(feed_line(1))

    realms = {
        realm for (realm,) in collect_sorted(feed.read_live_profiles(run), "realm_code")
    }
    assert realms == {*INVALID_PARTITION_REALMS, "EU"}


@pytest.mark.parametrize(
    ("job", "schema", "table", "event"),
    [
        (feed.upsert_profiles, schemas.FEED, "profiles", feed_line),
        (
            activity.track_spending,
            schemas.PURCHASES,
            "spending",
            lambda k: make_purchase(k, at_hour(1), 5),
        ),
        (
            activity.total_daily_play,
            schemas.SESSIONS,
            "play",
            lambda k: session(k, at_hour(1)),
        ),
    ],
    ids=["feed", "spending", "play"],
)
def test_one_event_writes_one_row(deliver_to, run, job, schema, table, event):
    ingest = deliver_to(job, schema)
    ingest(*map(event, range(2000)))

    with writes_rows(1, run.path(table)):
        ingest(event(7))


def test_one_profile_writes_one_last_tier_row(deliver_to, run, cuts):
    ingest = deliver_to(snapshots.alert_on_tier_changes, schemas.PROFILES, cuts, DAY)
    ingest(*make_spender_profiles(2000, day_id=day(1)))

    with writes_rows(1, run.path("last_tiers")):
        ingest(make_profile(7, day_id=day(2), purchased_total_amt=55))
    assert collect_sorted(snapshots.read_tier_alerts(run), "spa_key", "new_class") == [
        (7, "Silver")
    ]


def test_batch_is_stored_once_before_publishing(spark, deliver_to, run):
    ingest = deliver_to(snapshots.rank_arriving_slices, schemas.PROFILES, SPEND_RULES)
    rows = make_spender_profiles(4) + make_spender_profiles(2, "NA")

    with traffic(spark) as io_metrics:
        ingest(*rows)

    assert snapshots.read_live_classes(run).count() == len(rows)
    assert io_metrics["written"] == 2 * len(rows)


def test_batch_is_not_rescanned_to_find_slices(spark, deliver_to):
    ingest = deliver_to(snapshots.rank_arriving_slices, schemas.PROFILES, SPEND_RULES)
    rows = make_spender_profiles(300) + make_spender_profiles(200, "NA")

    with (
        traffic(spark) as io_metrics,
        stop_at(snapshots, "rank_profiles"),
        pytest.raises(StreamingQueryException, match="Stop"),
    ):
        ingest(*rows)

    assert len(rows) <= io_metrics["read"] < 1.1 * len(rows)


@pytest.mark.parametrize("most_noted", [100, 2], ids=["few", "many"])
def test_streaming_ranking_matches_batch_for_edge_case_slices(
    spark, deliver_to, run, monkeypatch, most_noted
):
    monkeypatch.setattr(snapshots, "MOST_SLICES_NOTED", most_noted)
    ingest = deliver_to(snapshots.rank_arriving_slices, schemas.PROFILES, SPEND_RULES)
    rows = [
        make_profile(None, realm)
        for realm in ("", "EU", "eu ", *INVALID_PARTITION_REALMS)
    ] * 2

    ingest(make_profile(1, None))
    ingest(*rows, {**make_profile(2), "day_id": None})

    live_df = snapshots.read_live_classes(run)
    expected_df = rank_profiles(frame(spark, rows), SPEND_RULES).rows
    assert collect_sorted(live_df) == collect_sorted(expected_df, *live_df.columns)


def test_partially_failed_batch_is_ranked_exactly_once(spark, deliver_to, run):
    ingest = deliver_to(snapshots.rank_arriving_slices, schemas.PROFILES, SPEND_RULES)
    initial_rows = make_spender_profiles(4) + make_spender_profiles(2, "NA")
    late_rows = [make_profile(9, purchased_total_amt=9)] * 2
    ingest(*initial_rows)
    files_before = list_data_files(run.path("ranking"))

    with stop_at(snapshots, "rank_profiles"), pytest.raises(StreamingQueryException):
        ingest(*late_rows)
    ingest()

    live_df = snapshots.read_live_classes(run)
    expected_df = rank_profiles(
        frame(spark, initial_rows + late_rows), SPEND_RULES
    ).rows
    assert collect_sorted(live_df) == collect_sorted(expected_df, *live_df.columns)
    unchanged_files = files_before & list_data_files(run.path("ranking"))
    assert {file.parent.name for file in unchanged_files} == {"realm_code=NA"}


@pytest.mark.parametrize("after", [False, True])
def test_each_tier_change_emits_one_alert(deliver_to, run, cuts, after):
    ingest = deliver_to(snapshots.alert_on_tier_changes, schemas.PROFILES, cuts, DAY)
    history = [(1, 1), (2, 55), (1, 100), (3, None), (2, 55), (3, 100)]
    initial, to_silver, stale, unscored, unchanged, to_diamond = (
        make_profile(
            1,
            day_id=day(offset),
            purchased_total_amt=spend,
            loaded_at=at_hour(100 + hour),
        )
        for hour, (offset, spend) in enumerate(history)
    )

    ingest(initial)
    with (
        stop_at(files, "create_file", after=after),
        pytest.raises(StreamingQueryException),
    ):
        ingest(to_silver, to_silver, stale)
    ingest(initial, to_silver, unscored, unchanged, to_diamond)

    assert collect_sorted(
        snapshots.read_tier_alerts(run), "record_id", "old_class", "new_class"
    ) == [
        (to_silver["record_id"], "No Status", "Silver"),
        (to_diamond["record_id"], "Silver", "Diamond"),
    ]


def test_load_report_distinguishes_duplicates_from_new_records(deliver_to, run):
    ingest = deliver_to(snapshots.monitor_loads, schemas.PROFILES, SPEND_RULES)
    on_time_profile = make_profile(1, loaded_at=at_hour(30.2))

    ingest(on_time_profile)
    ingest(
        on_time_profile,
        make_profile(
            2, day_id=day(-1), purchased_total_amt=None, loaded_at=at_hour(30.9)
        ),
    )

    assert collect_sorted(snapshots.read_load_report(run)) == [
        ("EU", at_hour(30), 3, 2, 1, 1, DAY)
    ]


def test_late_purchase_updates_seven_day_windows(deliver_to, run):
    ingest = deliver_to(activity.track_spending, schemas.PURCHASES)
    purchase = make_purchase(1, at_hour(24), 10)

    ingest(purchase)
    ingest(purchase, make_purchase(1, at_hour(-24), -3, received_at=at_hour(9000)))

    windows = activity.read_spending_windows(run)
    assert collect_sorted(windows, "day_id", "purchased_7d_amt") == [
        (day(offset), total)
        for offset, total in enumerate([-3] * 2 + [7] * 5 + [10] * 2, start=-1)
    ]


@pytest.mark.parametrize(("call", "after"), [(1, False), (1, True), (2, True)])
def test_sessions_are_counted_once_regardless_of_failure_point(
    deliver_to, run, call, after
):
    ingest = deliver_to(activity.total_daily_play, schemas.SESSIONS)
    first_session = session(1, at_hour(1), battles=2)
    late_session = session(1, at_hour(2), received_at=at_hour(50.1))

    ingest(first_session)
    with (
        stop_at(files, "create_file", call, after),
        pytest.raises(StreamingQueryException),
    ):
        ingest(
            first_session,
            session(1, at_hour(2), ended_at=at_hour(3), received_at=at_hour(50)),
            late_session,
        )
    ingest()

    assert collect_sorted(activity.read_daily_play(run)) == [
        (1, "EU", DAY, 2, 2, 0, 3600)
    ]
    assert collect_sorted(activity.read_late_sessions(run), "session_id") == [
        (late_session["session_id"],)
    ]


def test_far_out_of_order_session_is_counted_once(deliver_to, run):
    ingest = deliver_to(activity.total_daily_play, schemas.SESSIONS)
    out_of_order_session = session(1, at_hour(0))

    ingest(session(1, at_hour(1000)))
    ingest(out_of_order_session)
    ingest(out_of_order_session, out_of_order_session)

    assert collect_sorted(activity.read_daily_play(run), "day_id", "session_count") == [
        (DAY, 1),
        (day(41), 1),
    ]


def test_late_purchase_updates_routed_ticket(spark, run, tmp_path):
    standing_rows = [
        (1, "EU", day(-1), 0.5, "Gold"),
        (1, "EU", day(-40), 0.1, "Bronze"),
    ]
    append_parquet_file(
        tmp_path / "standings",
        [*standing_rows, (2, "EU", day(-40), 0.3, "Silver")],
        schemas.STANDINGS,
    )

    def ingest(tickets, purchases):
        append_parquet_file(tmp_path / "tickets", tickets, schemas.TICKETS)
        append_parquet_file(tmp_path / "purchases", purchases, schemas.PURCHASES)
        ticket_stream = read_file_stream(
            spark, str(tmp_path / "tickets"), schemas.TICKETS
        )
        purchase_stream = read_file_stream(
            spark, str(tmp_path / "purchases"), schemas.PURCHASES
        )
        standings = open_source(spark, f"{tmp_path}/standings")
        await_queries(
            routing.route_tickets(ticket_stream, purchase_stream, run, standings)
        )
        return collect_sorted(
            routing.read_routed_tickets(run).drop("ticket_id", "realm_code")
        )

    gold_ticket = make_ticket(1, at_hour(2))
    same_time_purchase = make_purchase(1, at_hour(2), 5)
    assert ingest(
        [gold_ticket, make_ticket(None, at_hour(2))], [same_time_purchase]
    ) == [
        (None, "No Status", 0, 0),
        (1, "Gold", 1, 5),
    ]
    prior_month_purchases = [
        make_purchase(1, at_hour(-22), 7),
        make_purchase(1, at_hour(-22.1), 100),
    ]
    assert ingest([gold_ticket], [same_time_purchase, *prior_month_purchases])[1] == (
        1,
        "Gold",
        2,
        12,
    )

    ingest(
        [make_ticket(key, at_hour(2)) for key in range(2, 2000)]
        + [make_ticket(2, at_hour(90))],
        [],
    )
    with writes_rows(1, run.path("routed")):
        routed = ingest([], [make_purchase(2, at_hour(1), 3)])
    assert routed[2:4] == [(2, "Silver", 0, 0), (2, "Silver", 1, 3)]


def test_routing_limits_batch_rescans_and_skips_later_standings(
    spark, route, run, tmp_path
):
    later_standings = [(key, "EU", DAY, 0.1, "Bronze") for key in range(5000)]
    append_parquet_file(
        tmp_path / "standings", [(1, "EU", day(-1), 0.5, "Gold")], schemas.STANDINGS
    )
    append_parquet_file(tmp_path / "standings", later_standings, schemas.STANDINGS)
    purchases = [make_purchase(1, at_hour(1), 2) for _ in range(1000)]

    with traffic(spark) as io_metrics:
        route([make_ticket(1, at_hour(2)) for _ in range(40)], purchases)

    routed = collect_sorted(
        routing.read_routed_tickets(run), "priority_class", "recent_spend"
    )
    assert routed == [("Gold", 2000)] * 40
    assert len(purchases) < io_metrics["read"] < 8 * len(purchases)


def test_routing_handles_nulls_duplicates_and_failure(route, run, tmp_path):
    append_parquet_file(
        tmp_path / "standings", [(1, "EU", day(-1), 0.5, "Gold")], schemas.STANDINGS
    )
    gold_ticket = make_ticket(1, at_hour(2))
    purchase = make_purchase(1, at_hour(-1), 5)

    route(
        [make_ticket(3, None)],
        [
            purchase,
            purchase,
            make_purchase(3, None, 7),
            make_purchase(None, at_hour(1), 9),
        ],
    )
    with stop_at(files, "create_file"), pytest.raises(StreamingQueryException):
        route(
            [
                gold_ticket,
                gold_ticket,
                make_ticket(None, at_hour(2)),
                make_ticket(2, at_hour(2), realm_code=None),
            ],
            [],
        )
    route([], [])

    assert collect_sorted(
        routing.read_routed_tickets(run).drop("ticket_id", "realm_code")
    ) == [
        (None, "No Status", 0, 0),
        (1, "Gold", 1, 5),
        (2, "No Status", 0, 0),
        (3, "No Status", 0, 0),
    ]


def test_job_with_trigger_interval_keeps_processing_new_files(spark, tmp_path):
    run = StreamRun(spark, str(tmp_path / "out"), interval="100 milliseconds")
    append_parquet_file(
        tmp_path / "landing", [make_purchase(1, at_hour(0), 2)], schemas.PURCHASES
    )
    purchase_stream = read_file_stream(
        spark, str(tmp_path / "landing"), schemas.PURCHASES, 1
    )

    (query,) = activity.track_spending(purchase_stream, run)
    try:
        query.processAllAvailable()
        append_parquet_file(
            tmp_path / "landing", [make_purchase(1, at_hour(1), 3)], schemas.PURCHASES
        )
        query.processAllAvailable()
    finally:
        query.stop()

    assert (
        collect_sorted(activity.read_spending_windows(run), "purchased_7d_amt")
        == [(5,)] * 7
    )
