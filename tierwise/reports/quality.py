"""Data quality checks to run on the profile table before ranking."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    isnotnull,
    last,
    lit,
    sequence,
    struct,
    when,
)

from tierwise.columns import (
    ACCOUNT_KEY,
    ACCOUNT_DAY_KEY,
    LOAD_ORDER,
    METRICS,
    NEVER,
    SLICE_KEY,
)
from tierwise.functions.clock import is_late_load
from tierwise.functions.formulas import as_double, cast_metric, is_finite
from tierwise.functions.literals import name_at
from tierwise.functions.rule_columns import effective_rule
from tierwise.operators.latest import get_latest_records
from tierwise.rules import OFF, RuleBook

_MAJORITY_THRESHOLD = 0.5

# Measures that should be non-decreasing from left to right.
CONSISTENCY_CHAINS = {
    "spend": (
        "purchased_1d_amt",
        "purchased_7d_amt",
        "purchased_30d_amt",
        "purchased_total_amt",
    ),
    "sessions": ("sessions_7d_cnt", "sessions_30d_cnt"),
    "battles": ("mplayer_battles_7d_cnt", "battles_7d_cnt", "battles_30d_cnt"),
    "titles": ("titles_played_7d_cnt", "titles_played_30d_cnt"),
}

# Cumulative measures that should never decrease from one day to the next.
LIFETIME_TOTALS = (
    "purchased_total_amt",
    "post_total_cnt",
    "num_referrals_total",
    "num_of_cs_inter_total",
)


def check_profile_consistency(profiles: DataFrame) -> DataFrame:
    """Count passed, failed and unknown rows per slice and check, with an example failing record."""
    # AND is false if any adjacent pair is out of order, and otherwise null if any value is missing.
    check_exprs = [
        f"{' AND '.join(f'{low} <= {high}' for low, high in pairwise(chain))} AS {name}"
        for name, chain in CONSISTENCY_CHAINS.items()
    ]
    return (
        profiles.filter("realm_code IS NOT NULL")
        .selectExpr(*SLICE_KEY, "record_id", *check_exprs)
        .unpivot(
            [*SLICE_KEY, "record_id"], list(CONSISTENCY_CHAINS), "check_name", "holds"
        )
        .groupBy(*SLICE_KEY, "check_name")
        .agg(
            expr("count_if(holds) AS passed_rows"),
            expr("count_if(NOT holds) AS failed_rows"),
            expr("count_if(holds IS NULL) AS unknown_rows"),
            expr("min(record_id) FILTER (WHERE NOT holds) AS example_record"),
        )
    )


def summarise_metric_health(profiles: DataFrame) -> DataFrame:
    """Count values by category per slice and metric; only positive values are used to fit cuts."""
    predicates = {
        "null": "value IS NULL",
        "nan": "isnan(value)",
        "never": f"value = {NEVER}",
        "negative": f"value < 0 AND value != {NEVER}",
        "zero": "value = 0",
        "positive": "value > 0 AND NOT isnan(value)",
    }
    unpivot_sql = (
        f"posexplode(array({', '.join(map(as_double, METRICS))})) AS (metric_no, value)"
    )
    return (
        profiles.filter("realm_code IS NOT NULL")
        .selectExpr(*SLICE_KEY, unpivot_sql)
        .groupBy(*SLICE_KEY, "metric_no", "value")
        .count()
        .groupBy(*SLICE_KEY, name_at(METRICS, "metric_no").alias("metric"))
        .agg(
            *(
                expr(f"sum(IF({predicate}, count, 0)) AS {category}_rows")
                for category, predicate in predicates.items()
            ),
            expr(f"min(value) FILTER (WHERE {is_finite('value')}) AS min_value"),
            expr(f"max(value) FILTER (WHERE {is_finite('value')}) AS max_value"),
            expr(f"count_if({predicates['positive']}) AS distinct_positive"),
        )
    )


def check_source_coverage(profiles: DataFrame, rules: RuleBook) -> DataFrame:
    """Check, per realm and metric, whether the rule matches the coverage of the source data.

    An account that is missing a scored metric loses its tier. ``advice`` suggests disabling a rule
    if most values are missing, enabling it if most are present, or checking the loads if coverage
    is low only on some days (``thin_days``).
    """
    advice_sql = f"""
        CASE
            WHEN is_off THEN IF(known_share >= {_MAJORITY_THRESHOLD}, 'turn_on', NULL)
            WHEN known_share < {_MAJORITY_THRESHOLD} THEN 'turn_off'
            WHEN thin_days > 0 THEN 'check_loads'
        END"""
    non_null_counts = [
        expr(f"count({cast_metric(metric)}) AS {metric}") for metric in rules.metrics
    ]
    return (
        profiles.filter("realm_code IS NOT NULL")
        .groupBy(*SLICE_KEY)
        .agg(count("*").alias("size"), *non_null_counts)
        .unpivot([*SLICE_KEY, "size"], list(rules.metrics), "metric", "known")
        .withColumn("is_off", effective_rule(rules)["points_rule"] == OFF)
        .groupBy("realm_code", "metric", "is_off")
        .agg(
            expr("sum(known) / sum(size) AS known_share"),
            expr(f"count_if(known < size * {_MAJORITY_THRESHOLD}) AS thin_days"),
        )
        .withColumn("advice", expr(advice_sql))
    )


def build_snapshot_calendar(profiles: DataFrame) -> DataFrame:
    """Build a date spine per realm over the table's range, showing missing, late and latest days."""
    valid_profiles = profiles.filter("realm_code IS NOT NULL")
    start_day, end_day = valid_profiles.agg(F.min("day_id"), F.max("day_id")).first()
    load_stats = valid_profiles.groupBy(*SLICE_KEY).agg(
        count("*").alias("row_count"),
        count_distinct("spa_key").alias("account_count"),
        count_if(is_late_load()).alias("late_rows"),
        F.max("loaded_at").alias("last_loaded_at"),
    )
    date_spine = explode(
        sequence(lit(start_day).cast("date"), lit(end_day).cast("date"))
    )
    return (
        get_latest_day_per_realm(profiles)
        .withColumn("day_id", date_spine)
        .join(load_stats, list(SLICE_KEY), "left")
        .fillna(0)
        .selectExpr(*load_stats.columns, "day_id = newest_day AS is_newest")
    )


def get_latest_day_per_realm(profiles: DataFrame) -> DataFrame:
    """Return each realm's latest snapshot date as ``newest_day``."""
    realms = profiles.filter("realm_code IS NOT NULL").groupBy("realm_code")
    return realms.agg(F.max("day_id").alias("newest_day"))


def find_lifetime_total_drops(profiles: DataFrame) -> DataFrame:
    """Find lifetime totals below the account's last non-null value, indicating an upstream error."""
    totals = profiles.filter("realm_code IS NOT NULL").selectExpr(
        *ACCOUNT_DAY_KEY,
        *LOAD_ORDER,
        *(f"CAST({name} AS DECIMAL(18,2))" for name in LIFETIME_TOTALS),
    )
    account_window = Window.partitionBy(*ACCOUNT_KEY).orderBy("day_id")
    preceding_window = account_window.rowsBetween(Window.unboundedPreceding, -1)

    def build_change_struct(name: str):
        observed_day = when(isnotnull(name), col("day_id"))
        return struct(
            last(observed_day, ignorenulls=True)
            .over(preceding_window)
            .alias("previous_day"),
            last(name, ignorenulls=True).over(preceding_window).alias("previous_value"),
            col(name).alias("new_value"),
        )

    return (
        get_latest_records(totals, ACCOUNT_DAY_KEY, LOAD_ORDER)
        .select(
            *ACCOUNT_DAY_KEY,
            *(build_change_struct(name).alias(name) for name in LIFETIME_TOTALS),
        )
        .unpivot(list(ACCOUNT_DAY_KEY), list(LIFETIME_TOTALS), "metric", "step")
        .select(*ACCOUNT_DAY_KEY, "metric", "step.*")
        .filter("new_value < previous_value")
    )
