"""Test the generic operators against brute-force results, with ties, extremes and a skewed key."""

import math
import random
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, spark_partition_id

from tests.support import (
    assert_same_rows,
    day,
    frame,
    percentile,
    percentile_rank_error,
    traffic,
    collect_sorted,
)
from tierwise.errors import TableError
from tierwise.operators import nearest
from tierwise.operators.as_of import join_as_of
from tierwise.operators.auc import compute_auc
from tierwise.operators.bounded import collect_bounded
from tierwise.operators.descendants import aggregate_descendants
from tierwise.operators.lookup import Lookup, lookup
from tierwise.operators.moments import compute_moments
from tierwise.operators.nearest import with_nearest_neighbour
from tierwise.operators.percentiles import compute_exact_percentiles
from tierwise.operators.running import with_preceding_max, with_preceding_sum
from tierwise.operators.sketches import sketch_columns, sketch_percentiles
from tierwise.operators.snapshot import semi_join_slices
from tierwise.operators.top import top_n_per_group

PERCENTILES = [1, 7, 25, 50, 70, 99, 100]


@pytest.fixture
def chance():
    return random.Random(11)


@pytest.mark.parametrize("most_values", [None, 1000])
def test_percentiles_are_exact(spark, chance, any_size, most_values):
    groups = {
        "wide": [
            chance.choice([-1, 1]) * chance.lognormvariate(0, 20) for _ in range(300)
        ],
        "crowded": [1 + chance.random() ** 9 * 1e-6 for _ in range(500)],
        "tied": [chance.choice([0.0, -0.0, 3.0, 3.001]) for _ in range(100)],
        "extreme": [-math.inf, -1.7e308, -5e-324, 0.0, 5e-324, 1.7e308, math.inf],
        "single": [4.0],
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    df = frame(spark, [*rows, ("empty", None)], "key string, x double")

    result = compute_exact_percentiles(
        df, ["key"], "x", PERCENTILES, most_values=most_values
    )

    expected = [
        (k, pct, len(v), percentile(v, pct))
        for k, v in groups.items()
        for pct in PERCENTILES
    ]
    assert collect_sorted(result) == sorted(expected)


def test_weighted_percentiles_match_repeated_rows(spark, chance, any_size):
    rows = [
        ("all", 5 + chance.random() / 100, chance.randint(1, 9)) for _ in range(200)
    ]
    df = frame(spark, rows, "key string, x double, copies int")

    result = compute_exact_percentiles(df, ["key"], "x", PERCENTILES, weight="copies")

    repeated = [value for _, value, copies in rows for _ in range(copies)]
    assert collect_sorted(result, "pct", "value") == [
        (pct, percentile(repeated, pct)) for pct in PERCENTILES
    ]


def test_sketch_percentiles_stay_within_error_bound(spark):
    row_count, relative_error = 200_000, 0.005
    df = spark.range(row_count, numPartitions=7).selectExpr(
        "'all' key", "sqrt(id * 7919 % 50021) x"
    )

    result = sketch_percentiles(
        sketch_columns(df, ["key"], ["x"], "name", relative_error), ["key"], PERCENTILES
    )

    values = [math.sqrt(i * 7919 % 50021) for i in range(row_count)]
    for pct, total, value in collect_sorted(result, "pct", "total", "value"):
        assert total == row_count
        assert percentile_rank_error(values, pct, value) <= relative_error * row_count


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_lookup_matches_plain_join(spark, as_if_huge, how):
    keys = [1] * 200 + [None] * 60 + [9] * 60 + [2, 3, 4]
    df = frame(spark, [(key, 0) for key in keys], "key int, payload int")
    lookup_df = frame(
        spark, [(1, "a"), (1, "b"), (2, "c"), (None, "d")], "key int, name string"
    )

    assert collect_sorted(lookup(df, lookup_df, ["key"], how)) == collect_sorted(
        df.join(lookup_df, "key", how)
    )


def test_salted_lookup_spreads_duplicates_independently_of_row_order(
    spark, as_if_huge, many_tasks
):
    lookup_df = frame(spark, [(1, "a")], "key int, name string")
    rows = [(1, 0)] * 900 + [(1, payload) for payload in range(300)]

    def get_partition_assignments(input_rows):
        joined = lookup(
            frame(spark, input_rows, "key int, payload int").coalesce(1),
            lookup_df,
            ["key"],
        )
        return collect_sorted(joined, spark_partition_id(), "payload")

    assert (
        max(
            Counter(
                partition_id for partition_id, _ in get_partition_assignments(rows)
            ).values()
        )
        < len(rows) / 3
    )
    assert get_partition_assignments(rows) == get_partition_assignments(rows[::-1])


def test_lookup_size_uses_actual_string_lengths(spark, monkeypatch):
    monkeypatch.setattr("tierwise.operators.lookup.BROADCAST_BYTES", 1000)

    def is_small(text):
        return Lookup(
            frame(spark, [(1, text)], "key int, name string"), ["key"]
        ).is_small

    assert is_small("x" * 100) and not is_small("x" * 2000)


def test_running_sums_and_maxima_carry_across_blocks(spark, chance, many_tasks):
    group_sizes = {"hot": 400, "cold": 3, "single": 1}
    values = {
        key: [chance.randint(-9, 99) for _ in range(size)]
        for key, size in group_sizes.items()
    }
    rows = [(key, i, x) for key, xs in values.items() for i, x in enumerate(xs)]
    df = frame(spark, chance.sample(rows, len(rows)), "key string, place int, x int")

    summed = with_preceding_sum(df, ["key"], ["place"], total=col("x"))
    result = with_preceding_max(summed, ["key"], ["place"], most=col("x"))

    expected = [
        (key, i, x, sum(xs[:i]), max(xs[:i], default=None))
        for key, xs in values.items()
        for i, x in enumerate(xs)
    ]
    assert_same_rows(
        collect_sorted(result, "key", "place", "x", "total", "most"), expected
    )


@pytest.mark.parametrize("count", [3, 1500])
def test_top_n_returns_first_rows_per_group(spark, count):
    df = spark.range(4000).selectExpr("IF(id < 2, 'few', 'many') AS key", "id")

    result = top_n_per_group(df, ["key"], [desc("id")], count)

    expected_large_group = [
        ("many", position, 4000 - position) for position in range(1, count + 1)
    ]
    assert collect_sorted(result, "key", "position", "id") == [
        ("few", 1, 1),
        ("few", 2, 0),
        *expected_large_group,
    ]


def test_as_of_join_uses_latest_state_before_event_day(spark, any_size):
    state_rows = [(1, day(0), "a"), (1, day(3), None)]
    states_df = frame(spark, state_rows, "key int, day_id date, label string")
    event_rows = [(1, day(n)) for n in (0, 1, 3, 4)] + [(2, day(9)), (None, day(9))]

    events_df = frame(spark, event_rows, "key int, on date")
    result = join_as_of(events_df, col("on"), states_df, ["key"])

    assert collect_sorted(result, "key", "on", "state_day", "label") == [
        (None, day(9), None, None),
        (1, day(0), None, None),
        (1, day(1), day(0), "a"),
        (1, day(3), day(0), "a"),
        (1, day(4), day(3), None),
        (2, day(9), None, None),
    ]


def test_auc_counts_ties_as_half(spark, chance):
    rows = [
        ("mixed", float(chance.randint(0, 9)), chance.random() < 0.3)
        for _ in range(150)
    ]
    edge_cases = [("mixed", None, True), ("one-sided", 1.0, True)]
    df = frame(spark, rows + edge_cases, "key string, score double, pays boolean")

    result = compute_auc(df, ["key"], "score", "pays")

    pair_scores = [
        (a > b) + (a == b) / 2
        for _, a, label_a in rows
        if label_a
        for _, b, label_b in rows
        if not label_b
    ]
    assert_same_rows(
        collect_sorted(result, "key", "auc"),
        [("mixed", np.mean(pair_scores)), ("one-sided", None)],
    )


def test_moments_merge_across_partitions_without_losing_precision(spark):
    values = np.random.default_rng(3).normal([1e9, 0, 0.1], [1, 5, 0], size=(500, 3))
    rows = [*map(tuple, values.tolist()), (None, 1e6, 1e6)]

    moments = compute_moments(
        frame(spark, rows, "a double, b double, c double").repartition(5), list("abc")
    )

    assert moments.count == 500
    assert moments.mean == pytest.approx(values.mean(axis=0))
    assert moments.covariance == pytest.approx(np.cov(values.T, bias=True), abs=1e-6)
    assert not moments.covariance[2].any()


@pytest.mark.parametrize("slack", [0.0, 0.1])
def test_nearest_neighbour_distance_is_within_tolerance(spark, chance, any_size, slack):
    schema = "key bigint, realm string, x double, y double"
    targets = [(i, "EU", chance.random(), chance.random()) for i in range(60)]
    targets += [(100 + i, "EU", 0.5, 0.5) for i in range(40)] + [(200, "NA", 9.0, 9.0)]
    queries = [(i, "EU", chance.uniform(-1, 2), chance.random()) for i in range(150)]
    queries += [(150, "EU", 0.5, 0.5), (151, "NA", 0.0, 0.0), (152, "OCE", 0.0, 0.0)]

    matches = with_nearest_neighbour(
        frame(spark, queries, schema),
        frame(spark, targets, schema),
        ["realm"],
        "xy",
        "key",
        slack,
    ).collect()

    assert len(matches) == len(queries)
    for row in matches:
        distances = {
            t[0]: math.dist((row.x, row.y), t[2:]) for t in targets if t[1] == row.realm
        }
        if distances:
            assert row.distance == pytest.approx(distances[row.match_key])
            assert row.distance <= (1 + slack) * min(distances.values()) + 1e-12
        else:
            assert (row.match_key, row.distance) == (None, None)


def test_nearest_neighbour_writes_few_rows_with_many_candidate_boxes(
    spark, chance, as_if_huge
):
    schema = "key bigint, realm string, x double, y double"
    ring_targets = [(i, "EU", math.cos(i), math.sin(i)) for i in range(300)]
    queries = [
        (i, "EU", chance.gauss(0, 0.01), chance.gauss(0, 0.01)) for i in range(300)
    ]

    with traffic(spark) as io_metrics:
        matches = with_nearest_neighbour(
            frame(spark, queries, schema),
            frame(spark, ring_targets, schema),
            ["realm"],
            "xy",
            "key",
            0.0,
        ).collect()

    expected = {
        q[0]: min(ring_targets, key=lambda t: math.dist(q[2:], t[2:]))[0]
        for q in queries
    }
    assert {row.key: row.match_key for row in matches} == expected
    assert io_metrics["written"] <= 3 * (len(queries) + len(ring_targets))


def test_nearest_neighbour_searches_by_box_when_targets_exceed_task_limit(
    spark, chance, monkeypatch
):
    monkeypatch.setattr(nearest, "POINTS_PER_TASK", 20)
    monkeypatch.setattr(nearest, "QUERIES_PER_SHARD", 10)
    schema = "key bigint, realm string, x double, y double"
    targets = [
        (i, "EU" if i < 48 else "NA", chance.random(), chance.random())
        for i in range(60)
    ]
    queries = [
        (i, ("EU", "NA")[i % 2], chance.uniform(-1, 2), chance.random())
        for i in range(200)
    ]

    matches = with_nearest_neighbour(
        frame(spark, queries, schema),
        frame(spark, targets, schema),
        ["realm"],
        "xy",
        "key",
        0.0,
    )

    assert sorted(collect_sorted(matches, "key", "match_key")) == [
        (q[0], min((math.dist(q[2:], t[2:]), t[0]) for t in targets if t[1] == q[1])[1])
        for q in queries
    ]


def test_aggregate_descendants_handles_chains_stars_and_cycles(spark, chance):
    parents = {node: chance.randrange(150) for node in range(150)}
    parents |= {node: node - 1 for node in range(200, 270)}
    parents |= {node: 205 for node in range(300, 400)}
    parents |= {500 + i: 500 + (i + 1) % 37 for i in range(37)}
    parents |= dict(zip(range(600, 620), accumulate([510, 90] + [1] * 18)))
    parents |= {700: 700, 701: 700, 702: None, 703: 704, 704: 703}
    rows = [(node, parent, node % 7 - 2) for node, parent in parents.items()]

    result = aggregate_descendants(
        frame(spark, rows, "node bigint, parent bigint, amount bigint")
    )

    descendants = defaultdict(dict)
    for node in parents:
        ancestor, depth = parents[node], 1
        while (
            ancestor in parents
            and ancestor != node
            and node not in descendants[ancestor]
        ):
            descendants[ancestor][node] = depth
            ancestor, depth = parents[ancestor], depth + 1
    depths = {node: list(descendants[node].values()) for node in parents}
    assert collect_sorted(result) == sorted(
        (
            node,
            d.count(1),
            len(d),
            max(d, default=0),
            sum(n % 7 - 2 for n in descendants[node]),
        )
        for node, d in depths.items()
    )


def test_collect_bounded_raises_above_row_limit(spark):
    assert len(collect_bounded(spark.range(3), "things", limit=3)) == 3
    with pytest.raises(TableError, match="more than 3 things"):
        collect_bounded(spark.range(4), "things", limit=3)


def test_semi_join_scales_to_many_slices(spark):
    df = spark.range(220_000).selectExpr(
        "id", "string(id) realm_code", "DATE '2017' day_id"
    )

    assert semi_join_slices(df, df.filter("id % 2 = 0")).count() == 110_000
