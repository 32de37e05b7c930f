"""Schemas of the input tables and of the published columns that jobs read back."""

PROFILES = """
    record_id bigint, spa_key bigint, realm_code string, day_id date,
    days_since_last_purchase int, purchased_1d_amt decimal(18,2), purchased_7d_amt decimal(18,2),
    purchased_30d_amt decimal(18,2), purchased_total_amt decimal(18,2),
    days_since_last_login int, avg_session_time_in_mins_7d double, sessions_7d_cnt int,
    battles_7d_cnt int, titles_played_7d_cnt int, sessions_30d_cnt int,
    avg_session_time_in_mins_30d double, titles_played_30d_cnt int, battles_30d_cnt int,
    post_total_cnt int, num_referrals_total int, prop_of_mplayer_sessions_30d double,
    mplayer_battles_7d_cnt int, tickets_7d int, days_since_last_cs_interaction int,
    num_of_cs_inter_total int, rate_of_cs_inter_30d double,
    agent_note string, loaded_at timestamp_ntz
"""

FEED = "line_id bigint, spa_key bigint, raw_line string, received_at timestamp_ntz"

ACCOUNTS = "spa_key bigint, realm_code string, registered_at timestamp_ntz, referrer_key bigint"

SESSIONS = """
    session_id bigint, spa_key bigint, realm_code string, title string, started_at timestamp_ntz,
    ended_at timestamp_ntz, battles int, mplayer_battles int, received_at timestamp_ntz
"""

PURCHASES = """
    purchase_id bigint, spa_key bigint, realm_code string, paid_at timestamp_ntz,
    amount decimal(18,2), received_at timestamp_ntz
"""

POSTS = """
    post_id bigint, spa_key bigint, realm_code string, posted_at timestamp_ntz, post_text string,
    received_at timestamp_ntz
"""

TICKETS = """
    ticket_id bigint, spa_key bigint, realm_code string, opened_at timestamp_ntz,
    reply_times array<timestamp_ntz>, closed_at timestamp_ntz, ticket_text string,
    received_at timestamp_ntz
"""

METRIC_RULES = """
    metric string, realm_code string, fixed_edges array<double>, cut_pcts array<int>,
    points_rule string, bin_shift int, divisor int
"""

SCORE_WEIGHTS = "term string, score_name string, term_no int, weight double"

TIER_RULES = "priority_class string, cs_class bigint, cut_pct int"

CLASSES = """
    record_id bigint, spa_key bigint, realm_code string, day_id date, score_overall double,
    cs_class double, priority_class string
"""

STANDINGS = """
    spa_key bigint, realm_code string, day_id date, score_overall double, priority_class string
"""
