"""Profile table column names and the grouping keys used by the jobs."""

SLICE_KEY = ("realm_code", "day_id")
ACCOUNT_KEY = ("spa_key", "realm_code")
ACCOUNT_DAY_KEY = ("spa_key", "realm_code", "day_id")
SLICE_PARTITION_COLUMNS = ("dt", "realm_code")

# Deduplication keeps the last record in this order for each account, realm and day.
LOAD_ORDER = ("loaded_at", "record_id")

# The 22 daily profile measures, in the column order of the profile table and the text feed.
MEASURES = (
    "days_since_last_purchase",
    "purchased_1d_amt",
    "purchased_7d_amt",
    "purchased_30d_amt",
    "purchased_total_amt",
    "days_since_last_login",
    "avg_session_time_in_mins_7d",
    "sessions_7d_cnt",
    "battles_7d_cnt",
    "titles_played_7d_cnt",
    "sessions_30d_cnt",
    "avg_session_time_in_mins_30d",
    "titles_played_30d_cnt",
    "battles_30d_cnt",
    "post_total_cnt",
    "num_referrals_total",
    "prop_of_mplayer_sessions_30d",
    "mplayer_battles_7d_cnt",
    "tickets_7d",
    "days_since_last_cs_interaction",
    "num_of_cs_inter_total",
    "rate_of_cs_inter_30d",
)

# One measure is published unchanged; the other 21 are the scored metrics.
UNSCORED_MEASURE = "avg_session_time_in_mins_7d"
METRICS = tuple(measure for measure in MEASURES if measure != UNSCORED_MEASURE)

# Sentinel value for days_since_* metrics when the event has never occurred.
NEVER = -1
DAYS_SINCE_METRICS = tuple(
    metric for metric in METRICS if metric.startswith("days_since_")
)
SHARE_METRICS = ("prop_of_mplayer_sessions_30d", "rate_of_cs_inter_30d")

GROUP_SCORES = ("score_monetization", "score_play", "score_social", "score_cs")
OVERALL_SCORE = "score_overall"
SCORES = (*GROUP_SCORES, OVERALL_SCORE)


def bin_column(metric: str) -> str:
    """Return the name of the metric's bin column."""
    return f"{metric}_bin"


def points_column(metric: str) -> str:
    """Return the name of the metric's points column."""
    return f"{metric}_points"
