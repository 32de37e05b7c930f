"""Test rankings, measures and reports on small datasets with hand-calculated results.

Under ``SPEND_RULES``, a slice with up to ten distinct amounts has a bin edge at each amount and at
0, so its k-th smallest amount scores (k + 1) / 12. Four distinct scores map to Bronze, Silver, Gold
and Diamond in ascending order.
"""

import math
from decimal import Decimal

import pytest

from tests.support import (
    DAY,
    SPEND_RULES,
    assert_same_rows,
    at_hour,
    day,
    frame,
    append_parquet_file,
    make_profile,
    make_purchase,
    session,
    make_spender_profiles,
    make_ticket,
    collect_sorted,
)
from tierwise import STANDARD_RULES, RuleBook
from tierwise.columns import MEASURES
from tierwise.jobs.from_logs import publish_from_logs
from tierwise.measures import logs, reconcile
from tierwise.measures.windows import Period
from tierwise.plans import imputed, trade, variants
from tierwise.reports import advice, drift, movement, quality, tickets, what_if
from tierwise.sources import schemas
from tierwise.sources.tables import FolderTable
from tierwise.sources.warehouse import Warehouse

TODAY = Period(DAY, DAY)
FOUR_CLASSES = ["Bronze", "Silver", "Gold", "Diamond"]


def make_rules(weights):
    """Build a subset of the standard rules with the given metric weights and group weights of 1."""
    metric_rules = frozenset(
        STANDARD_RULES.rule(term) for terms in weights.values() for term in terms
    )
    overall_weights = {"score_overall": dict.fromkeys(weights, 1)}
    return RuleBook(metric_rules, weights | overall_weights, STANDARD_RULES.tiers)


def make_spending_profiles(amounts, realm="EU", offset=0):
    return [
        make_profile(key, realm, day(offset), purchased_total_amt=amount)
        for key, amount in enumerate(amounts, 1)
    ]


def make_standings_df(spark, *rows):
    records = [(key, "EU", day(offset), 0.5, label) for key, offset, label in rows]
    return frame(spark, records, schemas.STANDINGS)


def test_imputes_missing_values_from_history_then_median(spark, any_size):
    rows = (
        make_spending_profiles([40], offset=-9)
        + make_spending_profiles([None], offset=-1)
        + make_spending_profiles([None], "NA")
    )
    rows += make_spending_profiles([None, None, 10, 20, 30, 35])

    ranked_df = imputed.rank_imputed(frame(spark, rows), SPEND_RULES).filter(
        f"day_id = '{DAY}'"
    )

    columns = (
        "realm_code",
        "spa_key",
        "from_history",
        "from_median",
        "unfilled",
        "score_overall",
    )
    assert collect_sorted(ranked_df.filter("spa_key <= 2"), *columns) == [
        ("EU", 1, 1, 0, 0, 6 / 12),
        ("EU", 2, 0, 1, 0, 3 / 12),
        ("NA", 1, 0, 0, 1, None),
    ]


def test_redistributes_missing_metric_weight_within_group(spark):
    rules = make_rules(
        {"score_play": {"titles_played_7d_cnt": 0.25, "titles_played_30d_cnt": 0.5}}
    )
    rows = [
        make_profile(
            key, titles_played_7d_cnt=titles_7d, titles_played_30d_cnt=titles_30d
        )
        for key, (titles_7d, titles_30d) in enumerate([(1, 3), (1, None), (None, None)])
    ]

    ranked_df = variants.rank_reweighted(frame(spark, rows), rules)

    expected = [(0, 0.4 * 0.25 + 0.75 * 0.5), (1, 0.4 * 0.75), (2, None)]
    assert_same_rows(
        collect_sorted(ranked_df, "missing_terms", "score_overall"), expected
    )


def test_top_account_in_low_spend_realm_ranks_mid_tier_globally(spark):
    rows = make_spending_profiles([1, 2]) + make_spending_profiles([3, 4], "NA")

    ranked_df = variants.rank_across_realms(frame(spark, rows), SPEND_RULES)

    assert collect_sorted(
        ranked_df, "global_score", "global_class", "realm_class"
    ) == list(
        zip([2 / 12, 3 / 12, 4 / 12, 5 / 12], FOUR_CLASSES, ["Silver", "Diamond"] * 2)
    )


def test_scores_trade_customers_on_orders_before_ranking_day(spark):
    orders = [
        (1, at_hour(-1), 10.005),
        (1, at_hour(0), 99.0),
        (1, at_hour(-2), math.nan),
        (2, at_hour(-24 * 366), 5.0),
    ]
    profiles_df = trade.build_spending_profiles(
        frame(spark, [(1, 0), (2, 0), (3, 9)], "c_custkey long, c_nationkey int"),
        frame(
            spark,
            orders,
            "o_custkey long, o_orderdate timestamp_ntz, o_totalprice double",
        ),
        frame(spark, [(0, 0)], "n_nationkey int, n_regionkey int"),
        frame(spark, [(0, "ASIA")], "r_regionkey int, r_name string"),
        DAY,
    )

    ranked_df = trade.rank_by_spending(profiles_df, STANDARD_RULES)

    assert_same_rows(
        collect_sorted(ranked_df.drop("r_name", "cs_class")),
        [
            (
                1,
                1,
                Decimal("10.01"),
                0.19 * 2 / 3 + 0.56 * 2 / 12 + 0.25 * 3 / 12,
                "Diamond",
            ),
            (2, -1, 5, 0.56 / 12 + 0.25 * 2 / 12, "Silver"),
        ],
    )


def test_ranks_accounts_present_in_any_log(spark, tmp_path):
    purchases = [make_purchase(1, at_hour(1), 5)] * 2 + [
        make_purchase(2, at_hour(1), 7),
        make_purchase(9, at_hour(24), 1),
    ]
    for name, schema, rows in [
        ("purchases", schemas.PURCHASES, purchases),
        ("game_sessions", schemas.SESSIONS, [session(3, at_hour(-900))]),
        ("support_tickets", schemas.TICKETS, []),
        ("forum_posts", schemas.POSTS, []),
        ("accounts", schemas.ACCOUNTS, []),
    ]:
        append_parquet_file(tmp_path / f"{name}.parquet", rows, schema)
    tables = (
        FolderTable(spark, str(tmp_path / name)) for name in ("profiles", "ranking")
    )

    ranked_df = publish_from_logs(
        Warehouse(spark, str(tmp_path)), *tables, SPEND_RULES, DAY
    )

    assert collect_sorted(ranked_df, "spa_key", "score_overall") == [
        (1, 2 / 12),
        (2, 3 / 12),
        (3, 1 / 12),
    ]


def test_spending_windows_end_on_snapshot_day(spark):
    amounts = {1: 1000, 0: -1, -6: 2, -7: 10, -29: 20, -30: 100, -2: None}
    rows = [
        make_purchase(1, at_hour(24 * offset + 23), amount)
        for offset, amount in amounts.items()
    ]

    measures_df = logs.build_purchase_measures(
        frame(spark, rows * 2, schemas.PURCHASES), TODAY
    )

    assert collect_sorted(measures_df) == [(1, "EU", DAY, 6, -1, 1, 31, 131)]


def test_play_measures_normalize_titles_and_ignore_invalid_durations(spark):
    rows = [
        session(
            1,
            at_hour(-48),
            ended_at=at_hour(-47),
            title="Tanks",
            battles=3,
            mplayer_battles=2,
        ),
        session(1, at_hour(-144), ended_at=at_hour(-145), title="TANKS ", battles=None),
        session(
            1,
            at_hour(-145),
            ended_at=at_hour(-144.5),
            title="Ships",
            battles=4,
            mplayer_battles=0,
        ),
        session(1, at_hour(-146), title=" "),
        session(1, at_hour(-697), title="Planes", battles=50),
    ]

    measures_df = logs.build_play_measures(
        frame(spark, rows * 2, schemas.SESSIONS), TODAY
    )

    assert collect_sorted(measures_df) == [
        (1, "EU", DAY, 2, 60.0, 2, 3, 1, 4, 45.0, 2, 7, 0.25, 2)
    ]


def test_counts_referrals_in_referrer_home_realm(spark):
    posts = [(1, 1, "NA", at_hour(0), "", at_hour(0))] * 2 + [
        (2, None, "NA", at_hour(0), "", at_hour(0))
    ]
    accounts = [
        (1, "EU", at_hour(0), 1),
        (2, "NA", at_hour(0), 1),
        (3, "NA", at_hour(24), 1),
        (4, "NA", None, 1),
    ]
    input_dfs = frame(spark, posts, schemas.POSTS), frame(
        spark, accounts, schemas.ACCOUNTS
    )

    measures_df = logs.build_social_measures(*input_dfs, TODAY)

    assert collect_sorted(measures_df) == [(1, "EU", DAY, 0, 1), (1, "NA", DAY, 1, 0)]


def test_counts_ticket_creation_and_later_replies_as_interactions(spark):
    old_ticket = make_ticket(
        1,
        at_hour(-24 * 30),
        reply_times=[at_hour(-24), at_hour(-24), None, at_hour(-9999), at_hour(30)],
    )
    rows = [
        old_ticket,
        old_ticket,
        make_ticket(1, at_hour(-24 * 6)),
        make_ticket(None, at_hour(0)),
    ]

    measures_df = logs.build_support_measures(
        frame(spark, rows, schemas.TICKETS), TODAY
    )

    assert collect_sorted(measures_df) == [(1, "EU", DAY, 1, 1, 4, 2 / 30)]


@pytest.fixture
def desk(spark):
    """Return four tickets plus one duplicate, and the standings of their accounts."""
    rows = [
        make_ticket(
            1,
            at_hour(1),
            ticket_id=1,
            reply_times=[at_hour(3), at_hour(0), at_hour(2)],
            closed_at=at_hour(3),
        ),
        make_ticket(1, at_hour(1.5), ticket_id=2, reply_times=[at_hour(4.5)]),
        make_ticket(2, at_hour(0.5), ticket_id=3, reply_times=[None]),
        make_ticket(None, at_hour(-100), ticket_id=4),
    ]
    standings_df = make_standings_df(
        spark, (1, -50, "Gold"), (1, 0, "Bronze"), (2, 0, "Silver")
    )
    return frame(spark, [*rows, rows[0]], schemas.TICKETS), standings_df


def test_ticket_priority_uses_tier_before_creation_day(desk):
    assert collect_sorted(
        tickets.ticket_priority(*desk), "ticket_id", "tier_day", "priority_class"
    ) == [
        (1, day(-50), "Gold"),
        (2, day(-50), "Gold"),
        (3, None, "No Status"),
        (4, None, "No Status"),
    ]


def test_ticket_queue_is_ordered_by_current_tier(desk, any_size):
    queue_df = tickets.ticket_queue(*desk, STANDARD_RULES, at_hour(24))

    expected = [(1, 3, 23.5 * 3600), (2, 2, 22.5 * 3600), (3, 4, 124 * 3600)]
    assert (
        collect_sorted(queue_df, "position", "ticket_id", "waited_seconds") == expected
    )


def test_reply_time_uses_first_reply_after_ticket_creation(desk):
    assert collect_sorted(tickets.reply_times_by_tier(*desk)) == [
        ("EU", "Gold", 2, 2, 7200, 3600, 10800),
        ("EU", "No Status", 2, 0, None, None, None),
    ]


def test_counts_backlog_at_start_of_each_hour(desk):
    backlog_df = tickets.ticket_backlog_by_tier(*desk, at_hour(0), at_hour(3))

    counts = collect_sorted(
        backlog_df, "priority_class", "hour_start", "open_tickets", "new_tickets"
    )
    assert [row[2:] for row in counts[:4]] == [(0, 0), (1, 2), (2, 0), (1, 0)]
    assert [row[2:] for row in counts[4:]] == [(1, 1), (2, 0), (2, 0), (2, 0)]


def test_forecast_applies_observed_transition_probabilities(spark):
    standings_df = make_standings_df(
        spark, (1, 0, "Gold"), (1, 1, "Gold"), (1, 2, "Silver"), (1, 4, "Bronze")
    )

    forecast_df = movement.forecast_tiers(
        movement.count_tier_transitions(standings_df), STANDARD_RULES, 3
    )

    nonzero_df = forecast_df.filter(
        "days_ahead = 3 AND chance > 0 AND from_class IN ('Gold', 'Silver')"
    )
    assert collect_sorted(nonzero_df, "from_class", "to_class", "chance") == [
        ("Gold", "Gold", 1 / 8),
        ("Gold", "Silver", 7 / 8),
        ("Silver", "Silver", 1),
    ]


def test_demotion_requires_three_consecutive_lower_standings(spark):
    earned_tiers = [
        "Gold",
        "Bronze",
        "Gold",
        "Bronze",
        "No Status",
        "Silver",
        "Diamond",
    ]
    standings_df = make_standings_df(
        spark, *((1, 2 * i, label) for i, label in enumerate(earned_tiers))
    )

    served_df = movement.apply_tier_grace_period(standings_df, STANDARD_RULES, 3)

    assert [
        row[1:]
        for row in collect_sorted(served_df, "day_id", "served_class", "low_streak")
    ] == list(zip(["Gold"] * 5 + ["Silver", "Diamond"], [0, 1, 0, 1, 2, 0, 0]))


def test_attributes_tier_changes_to_behaviour_cuts_or_both(spark):
    rows = make_spending_profiles([10, 20, 30, 40]) + make_spending_profiles(
        [50, 20, 35, 45], offset=1
    )
    rows += make_spending_profiles([10, 20, 30, 40], "NA") + make_spending_profiles(
        [35, 20, 38, 40], "NA", 1
    )

    causes_df = movement.attribute_tier_changes(frame(spark, rows), SPEND_RULES).filter(
        "spa_key <= 2"
    )

    assert collect_sorted(
        causes_df, "realm_code", "spa_key", "held_class", "new_class", "cause"
    ) == [
        ("EU", 1, "Diamond", "Diamond", "behaviour"),
        ("EU", 2, "Silver", "Bronze", "cuts"),
        ("NA", 1, "Gold", "Silver", "both"),
        ("NA", 2, "Silver", "Bronze", "cuts"),
    ]


def test_weight_sensitivity_detects_tier_swaps(spark, any_size):
    """At baseline, account 1 scores 1 + 0.2 (Diamond) and account 2 scores 0.2 + 0.8 (Silver)."""
    rules = make_rules(
        {"score_play": {"titles_played_7d_cnt": 1}, "score_cs": {"tickets_7d": 1}}
    )
    rows = [make_profile(1, titles_played_7d_cnt=4), make_profile(2, tickets_7d=3)]
    rows += [make_profile(3, tickets_7d=None)]

    sensitivity_df = what_if.weight_sensitivity(frame(spark, rows), rules, (0, 2))

    swaps = {
        ("titles_played_7d_cnt", 0),
        ("score_play", 0),
        ("tickets_7d", 2),
        ("score_cs", 2),
    }
    assert collect_sorted(sensitivity_df.drop("realm_code")) == sorted(
        (term, factor, *((1, 1, 0) if (term, factor) in swaps else (0, 0, 2)))
        for term, _ in swaps
        for factor in (0, 2)
    )


def test_login_recency_rule_reverses_tier_order(spark):
    rules = make_rules({"score_play": {"days_since_last_login": 1}})
    rows = [make_profile(key, days_since_last_login=key) for key in (1, 2, 3, 4)]

    transitions = collect_sorted(
        what_if.rule_change_impact(frame(spark, rows), rules).drop("realm_code")
    )

    assert transitions == sorted(
        [("fitted_divisors", label, label, 1) for label in FOUR_CLASSES]
        + [
            ("login_recency", *pair, 1)
            for pair in zip(FOUR_CLASSES, FOUR_CLASSES[::-1])
        ]
    )


def test_drift_compares_smoothed_proportions_using_baseline_edges(spark):
    """Edges 0 and 10 give three bins plus a null bucket. Two top-bin rows move to bin 1 and null."""
    rows = (
        make_spending_profiles([10, 10])
        + make_spending_profiles([5, None], offset=3)
        + make_spending_profiles([99, 99], offset=4)
    )

    drift_df = drift.compute_metric_drift(frame(spark, rows), SPEND_RULES)

    expected_drift = 2 * (1.5 - 0.5) / 4 * math.log(3) + (2.5 - 0.5) / 4 * math.log(5)
    assert_same_rows(
        collect_sorted(drift_df, "day_id", "drift"),
        [(day(3), expected_drift), (day(4), 0.0)],
    )


def test_score_shift_is_ks_statistic_between_days(spark):
    rows = (
        make_spending_profiles([1, 2, 3, 4])
        + make_spending_profiles([None], offset=1)
        + make_spending_profiles([7, 7, None], offset=2)
    )

    shifts_df = drift.compute_score_shift(frame(spark, rows), SPEND_RULES)

    assert collect_sorted(shifts_df) == [("EU", day(2), DAY, 2, 4, 0.75)]


def test_next_step_can_recommend_any_weighted_metric(spark):
    rules = make_rules(
        {"score_play": {"titles_played_7d_cnt": 1}, "score_cs": {"tickets_7d": 2}}
    )
    profiles_df = frame(spark, [make_profile(1), make_profile(2, tickets_7d=1)])

    def get_recommendation(*excluded_metrics):
        recommendation_df = advice.recommend_next_step(
            profiles_df, rules, excluded_metrics
        ).filter("spa_key = 1")
        return collect_sorted(
            recommendation_df, "metric", "needed_value", "score_gain", "lifts_tier"
        )

    assert_same_rows(get_recommendation(), [("tickets_7d", 1.0, 0.4, True)])
    assert_same_rows(
        get_recommendation("tickets_7d"), [("titles_played_7d_cnt", 1.0, 0.2, False)]
    )


def test_coverage_advice_reflects_metric_availability_per_realm(spark):
    rows = (
        make_spender_profiles(2, "CN_N")
        + make_spender_profiles(2, "OCE")
        + make_spender_profiles(2, "NA", post_total_cnt=None)
    )
    rows += make_spender_profiles(20) + make_spender_profiles(
        1, day_id=day(1), post_total_cnt=None
    )

    coverage_df = quality.check_source_coverage(frame(spark, rows), STANDARD_RULES)

    assert collect_sorted(
        coverage_df.filter("metric = 'post_total_cnt'"), "realm_code", "advice"
    ) == [
        ("CN_N", "turn_on"),
        ("EU", "check_loads"),
        ("NA", "turn_off"),
        ("OCE", None),
    ]


def test_reconciles_snapshot_with_logs_per_account(spark):
    snapshot_rows = make_spending_profiles([5, 9, 1, None, 3])
    log_rows = make_spending_profiles([5, 5, 2, 5])

    comparison_df = reconcile.compare_with_logs(
        frame(spark, snapshot_rows), frame(spark, log_rows)
    )

    total_spend_df = comparison_df.filter("measure = 'purchased_total_amt'")
    assert collect_sorted(total_spend_df.drop("realm_code", "day_id", "measure")) == [
        (1, 2, 1, 1, 1.5)
    ]
    assert comparison_df.count() == len(MEASURES)
