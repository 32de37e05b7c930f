"""Default ranking rules, used when no rule tables are provided."""

from tierwise.rules import OFF, RECENCY, MetricRule, RuleBook, Tier

# Fixed bin edges: zero only, the "never" sentinel (-1) and zero, and unit steps for small counts.
_ZERO_EDGES = (0.0,)
_NEVER_AND_ZERO_EDGES = (-1.0, 0.0)
_SMALL_COUNT_EDGES = (0.0, 1.0, 2.0, 3.0, 4.0)

# Percentiles of a metric's positive values, used as additional bin edges.
_DECILES = (1, 10, 20, 30, 40, 50, 60, 70, 80, 90, 99)
_QUINTILES = (20, 40, 60, 80, 99)

# Each metric's fixed edges, percentiles and divisor.
_DEFAULT_METRIC_RULES = (
    MetricRule(
        "days_since_last_purchase", _NEVER_AND_ZERO_EDGES, _DECILES, points_rule=RECENCY
    ),
    MetricRule("purchased_1d_amt", _ZERO_EDGES, _DECILES, 12),
    MetricRule("purchased_7d_amt", _ZERO_EDGES, _DECILES, 12),
    MetricRule("purchased_30d_amt", _ZERO_EDGES, _DECILES, 12),
    MetricRule("purchased_total_amt", _ZERO_EDGES, _DECILES, 12),
    MetricRule("days_since_last_login", _NEVER_AND_ZERO_EDGES, _QUINTILES, 7),
    MetricRule("sessions_7d_cnt", _ZERO_EDGES, _QUINTILES, 6),
    MetricRule("battles_7d_cnt", _ZERO_EDGES, _DECILES, 12),
    MetricRule("titles_played_7d_cnt", _SMALL_COUNT_EDGES, (), 5),
    MetricRule("sessions_30d_cnt", _ZERO_EDGES, _QUINTILES, 6),
    MetricRule("avg_session_time_in_mins_30d", _ZERO_EDGES, _DECILES, 12),
    MetricRule("titles_played_30d_cnt", _SMALL_COUNT_EDGES, (), 4, bin_shift=1),
    MetricRule("battles_30d_cnt", _ZERO_EDGES, _DECILES, 12),
    MetricRule("post_total_cnt", _ZERO_EDGES, _QUINTILES, 6),
    MetricRule("num_referrals_total", _SMALL_COUNT_EDGES, (), 5),
    MetricRule("prop_of_mplayer_sessions_30d", _ZERO_EDGES, _DECILES, 12),
    MetricRule("mplayer_battles_7d_cnt", _ZERO_EDGES, _QUINTILES, 6),
    MetricRule("tickets_7d", _SMALL_COUNT_EDGES, (), 5),
    MetricRule("days_since_last_cs_interaction", _ZERO_EDGES, _DECILES, 12),
    MetricRule("num_of_cs_inter_total", _ZERO_EDGES, _QUINTILES, 6),
    MetricRule("rate_of_cs_inter_30d", _ZERO_EDGES, (40, 60, 80, 99), 5),
)

# Realm overrides: SEA has custom forum post percentiles; CN realms have no forum or support data.
_REALM_OVERRIDES = (
    MetricRule(
        "post_total_cnt", _ZERO_EDGES, (25, 50, 75, 90, 99), 5, realm_code="SEA"
    ),
    *(
        MetricRule(metric, points_rule=OFF, realm_code=realm)
        for realm in ("CN_N", "CN_S")
        for metric in (
            "post_total_cnt",
            "days_since_last_cs_interaction",
            "num_of_cs_inter_total",
            "rate_of_cs_inter_30d",
        )
    ),
)

# Term weights for each score, in summation order.
_WEIGHTS = {
    "score_monetization": {
        "days_since_last_purchase": 0.19,
        "purchased_1d_amt": 0.24,
        "purchased_7d_amt": 0.19,
        "purchased_30d_amt": 0.13,
        "purchased_total_amt": 0.25,
    },
    "score_play": {
        "days_since_last_login": 0.159,
        "sessions_7d_cnt": 0.167,
        "battles_7d_cnt": 0.171,
        "titles_played_7d_cnt": 0.127,
        "sessions_30d_cnt": 0.114,
        "avg_session_time_in_mins_30d": 0.147,
        "titles_played_30d_cnt": 0.114,
    },
    "score_social": {
        "post_total_cnt": 0.29,
        "num_referrals_total": 0.24,
        "prop_of_mplayer_sessions_30d": 0.25,
        "mplayer_battles_7d_cnt": 0.22,
    },
    "score_cs": {
        "tickets_7d": 0.18,
        "days_since_last_cs_interaction": 0.22,
        "num_of_cs_inter_total": 0.30,
        "rate_of_cs_inter_30d": 0.31,
    },
    "score_overall": {
        "score_monetization": 0.33,
        "score_play": 0.30,
        "score_social": 0.22,
        "score_cs": 0.15,
    },
}

# Support tiers and their lower bounds, as percentiles of the overall score.
_TIERS = (
    Tier("Bronze", 25),
    Tier("Silver", 50),
    Tier("Gold", 75),
    Tier("Platinum", 90),
    Tier("Diamond", 99),
)

STANDARD_RULES = RuleBook(
    frozenset(_DEFAULT_METRIC_RULES + _REALM_OVERRIDES), _WEIGHTS, _TIERS
)
