"""Tier membership reports: tier sizes, top accounts, exact ranks and lists for follow-up."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    isnotnull,
    isnull,
    least,
    lit,
    row_number,
    unix_date,
    when,
    xxhash64,
)

from tierwise.columns import ACCOUNT_KEY, ACCOUNT_DAY_KEY, OVERALL_SCORE, SLICE_KEY
from tierwise.functions.clock import DAYS_PER_WEEK
from tierwise.functions.formulas import tiers_reached
from tierwise.functions.literals import typed_literal, name_at
from tierwise.operators.lookup import lookup
from tierwise.operators.running import with_preceding_sum
from tierwise.operators.snapshot import get_distinct_slices
from tierwise.operators.top import top_n_per_group
from tierwise.plans.ranking import (
    score_profiles,
    standings,
    compute_standings_and_tiers,
    with_tiers,
)
from tierwise.rules import RuleBook
from tierwise.sources.scratch import checkpoint, stage


def compute_tier_sizes(profiles: DataFrame, rules: RuleBook) -> DataFrame:
    """Aggregate row count, revenue and tickets per slice and class, including empty classes."""
    group_keys = [*SLICE_KEY, "priority_class"]
    with_measures = profiles.selectExpr(
        "*", "purchased_30d_amt AS spend", "tickets_7d AS tickets"
    )
    scored = score_profiles(with_measures, rules).select(
        *SLICE_KEY, OVERALL_SCORE, "spend", "tickets"
    )
    sizes = checkpoint(
        with_tiers(scored, rules)
        .groupBy(*group_keys)
        .agg(
            count("*").alias("row_count"),
            count_if(isnull(OVERALL_SCORE)).alias("unscored_rows"),
            F.sum("spend").cast("decimal(28,2)").alias("spend_30d"),
            F.sum("tickets").alias("tickets"),
        )
    )
    share = col("row_count") / F.sum("row_count").over(Window.partitionBy(*SLICE_KEY))
    return (
        get_distinct_slices(sizes)
        .withColumn(
            "priority_class", explode(typed_literal(rules.labels, "array<string>"))
        )
        .join(sizes, group_keys, "left")
        .fillna(0)
        .select(
            *group_keys,
            "row_count",
            "unscored_rows",
            share.alias("row_share"),
            "spend_30d",
            "tickets",
        )
    )


def get_top_accounts(all_standings: DataFrame, top_n: int) -> DataFrame:
    """Return the highest-scoring accounts per slice, breaking ties by lowest account key."""
    scored = all_standings.filter(isnotnull(OVERALL_SCORE))
    top_accounts = top_n_per_group(
        scored, SLICE_KEY, [desc(OVERALL_SCORE), "spa_key"], top_n
    )
    return top_accounts.select(
        *SLICE_KEY, "position", "spa_key", OVERALL_SCORE, "priority_class"
    )


def compute_account_positions(profiles: DataFrame, rules: RuleBook) -> DataFrame:
    """Compute each scored account's exact rank in its slice and its score gap to the next tier.

    Ranks are computed once per distinct score, so tied accounts share a rank.
    """
    all_standings, tiers = compute_standings_and_tiers(profiles, rules)
    scored = stage(all_standings.filter(isnotnull(OVERALL_SCORE)))
    score_keys = [*SLICE_KEY, OVERALL_SCORE]
    cumulative_counts = with_preceding_sum(
        scored.groupBy(*score_keys).count(),
        SLICE_KEY,
        [desc(OVERALL_SCORE)],
        ahead=col("count"),
    )
    ranked = lookup(scored, cumulative_counts.drop("count"), score_keys)
    ranked = lookup(ranked, scored.groupBy(*SLICE_KEY).count(), SLICE_KEY)
    next_tier = expr(tiers_reached("next_cut", "tier_cuts", len(rules.tiers)))
    return (
        tiers.attach(ranked)
        .withColumn("next_cut", expr("get(tier_cuts, int(cs_class))"))
        .withColumn("next_class", name_at(rules.labels, next_tier))
        .selectExpr(
            *ACCOUNT_DAY_KEY,
            OVERALL_SCORE,
            "priority_class",
            "ahead + 1 AS position",
            "(count - ahead) / count AS share_at_or_below",
            "next_class",
            f"next_cut - {OVERALL_SCORE} AS score_gap",
        )
    )


def get_account_best_tier(all_standings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return each account's best daily standing across realms, along with its home realm class."""
    home_realms = accounts.selectExpr("spa_key", "realm_code AS home_realm")
    sort_key_sql = (
        f"struct({OVERALL_SCORE} IS NULL, -cs_class, -{OVERALL_SCORE}, realm_code)"
    )
    best_sql = f"struct(realm_code best_realm, priority_class best_class, {OVERALL_SCORE} best_score)"
    return (
        all_standings.join(home_realms, "spa_key", "left")
        .groupBy("spa_key", "day_id", "home_realm")
        .agg(
            expr("int(count(*)) AS realm_count"),
            expr(f"min_by({best_sql}, {sort_key_sql}) AS best"),
            expr(
                "max(priority_class) FILTER (WHERE realm_code = home_realm) AS home_class"
            ),
        )
        .select(
            "spa_key", "day_id", "realm_count", "best.*", "home_realm", "home_class"
        )
    )


def find_lapsing_top_accounts(
    profiles: DataFrame, rules: RuleBook, lowest_top_tier: str, idle_days: int
) -> DataFrame:
    """Find accounts inactive for at least ``idle_days`` that held a top tier in the prior week."""
    raw_metrics_sql = "struct(days_since_last_login, purchased_total_amt) AS own"
    top_standing = expr(
        "struct(day_id AS last_top_day, priority_class AS last_top_class)"
    )
    is_top = col("cs_class") >= rules.class_number(lowest_top_tier)
    account_window = Window.partitionBy(*ACCOUNT_KEY).orderBy(unix_date("day_id"))
    prior_week_window = account_window.rangeBetween(-DAYS_PER_WEEK, -1)
    return (
        standings(profiles.selectExpr("*", raw_metrics_sql), rules, keep=["own"])
        .withColumn("top", F.max(when(is_top, top_standing)).over(prior_week_window))
        .filter(isnotnull("top") & (col("own.days_since_last_login") >= idle_days))
        .select(*ACCOUNT_DAY_KEY, "priority_class", "top.*", "own.*")
    )


def sample_tiers_for_audit(all_standings: DataFrame, size: int, seed: int) -> DataFrame:
    """Draw a stratified sample of up to ``size`` accounts per slice and class for manual review.

    Accounts are ordered by a seeded hash of their key, so the sample is independent of row order
    and partitioning. ``sample_weight`` is the number of accounts each sampled account represents.
    """
    stratum_keys = [*SLICE_KEY, "priority_class"]
    staged = stage(all_standings)
    sampled = top_n_per_group(
        staged, stratum_keys, [xxhash64(lit(seed), *ACCOUNT_DAY_KEY), "spa_key"], size
    )
    sizes = staged.groupBy(*stratum_keys).agg(count("*").alias("stratum_size"))
    return sampled.join(sizes, stratum_keys).select(
        *stratum_keys,
        row_number()
        .over(Window.partitionBy(*stratum_keys).orderBy("spa_key"))
        .alias("draw_no"),
        "spa_key",
        OVERALL_SCORE,
        "stratum_size",
        (col("stratum_size") / least("stratum_size", lit(size))).alias("sample_weight"),
    )
