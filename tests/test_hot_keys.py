"""Test joins and ordered operators against plain Python when a hot key has a third of the rows."""

import random
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from churnlens.operators.ordered import (
    as_of_join,
    with_row_numbers,
    with_running_sums,
    with_previous,
)
from churnlens.operators.quantiles import (
    compute_exact_cut_points,
    compute_exact_medians,
)
from churnlens.operators.skew import HotKeys, lookup_join, many_to_many_left_join
from churnlens.schemas import NUMERIC_FEATURES, to_ddl
from tests.support import assert_rows, make_df, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("as_if_large")

_rng = random.Random(1)
EVENTS = [
    (n, _rng.choice(["hot", None, f"key {n % 500}"]), _rng.randrange(300))
    for n in range(15_000)
]
SORTED_EVENTS = sorted(EVENTS, key=lambda event: (event[2], event[0]))


@pytest.fixture(scope="module")
def events(spark):
    return make_df(spark, "id bigint, key string, time bigint", EVENTS).checkpoint()


def assert_partitions_balanced(df):
    partition_sizes = Counter(
        row[0] for row in collect_sorted_rows(df.select(F.spark_partition_id(), "*"))
    )
    assert max(partition_sizes.values()) < 0.25 * partition_sizes.total()


def test_detects_hot_keys_including_null(events):
    assert set(HotKeys.of(events, "key").slices) == {"hot", None}
    assert not HotKeys.of(events, "id")


def test_lookup_join_salts_hot_keys_and_preserves_all_rows(spark, events):
    values_by_key = {"hot": 1, "key 7": 2}
    lookup_df = make_df(
        spark, "key string, value int", [*values_by_key.items(), (None, 3)]
    )
    joined_df = lookup_join(events, lookup_df, ["key"])
    assert_rows(
        joined_df, [(key, n, time, values_by_key.get(key)) for n, key, time in EVENTS]
    )
    assert_partitions_balanced(joined_df)


def test_lookup_join_balances_duplicate_rows_from_one_partition(spark):
    duplicates_df = spark.range(0, 5_000, numPartitions=1).selectExpr(
        "if(id < 0, null, 'hot') AS key"
    )
    assert_partitions_balanced(
        lookup_join(
            duplicates_df, make_df(spark, "key string, n int", [("hot", 1)]), ["key"]
        )
    )


def test_salting_is_independent_of_input_row_order(spark):
    hot_keys = HotKeys("key", "string", {"hot": 16, None: 16})
    attempts = [
        collect_sorted_rows(
            hot_keys.scatter(
                make_df(spark, "id bigint, key string", rows).coalesce(1), "slice"
            )
        )
        for rows in (EVENTS[:300], EVENTS[299::-1])
    ]
    assert attempts[0] == attempts[1]


def test_as_of_join_balances_events_with_same_key_and_time(spark, events):
    skewed_df = events.selectExpr(
        "id", "if(id < 0, key, 'hot') AS key", "time div 1000 AS time"
    )
    history_df = make_df(
        spark, "key string, time bigint, value int", [("hot", 0, 7), ("hot", 1, 8)]
    )
    joined_df = as_of_join(
        skewed_df, history_df, ["key"], "time", F.col("value"), "best"
    )
    assert collect_sorted_rows(joined_df.groupBy("best").count()) == [(7, len(EVENTS))]
    assert_partitions_balanced(joined_df)


def test_many_to_many_join_handles_hot_keys_on_both_sides(spark):
    left = [
        (key, n) for n, key in enumerate(["both", "left", None] * 9 + ["right", "lone"])
    ]
    right = [(key, n) for n, key in enumerate(["both", "right"] * 3 + ["left"])]
    joined_df = many_to_many_left_join(
        make_df(spark, "key string, a int", left),
        make_df(spark, "key string, b int", right),
        HotKeys("key", "string", {"both": 3, "left": 4, None: 2}),
        HotKeys("key", "string", {"both": 16, "right": 2}),
    )
    matches_by_key = {
        key: [b for right_key, b in right if right_key == key] for key, _ in left
    }
    assert_rows(
        joined_df,
        [(key, a, b) for key, a in left for b in matches_by_key[key] or [None]],
    )


def test_row_numbers_have_no_gaps_or_duplicates(events):
    expected = [
        (*event, row_number) for row_number, event in enumerate(SORTED_EVENTS, start=1)
    ]
    assert_rows(with_row_numbers(events, ["time", "id"], "place"), expected)


def test_running_sums_carry_across_block_boundaries(events):
    totals, running_sum_rows = Counter(), []
    for event in SORTED_EVENTS:
        totals[event[1]] += event[0]
        running_sum_rows.append((*event, totals[event[1]]))
    running_sums_df = with_running_sums(events, ["key"], ["time", "id"], ["id"])
    assert_rows(running_sums_df, [(*row, totals[row[1]]) for row in running_sum_rows])


def test_lag_values_carry_across_block_boundaries(events):
    last_id_by_key, expected = {}, []
    for n, key, _ in SORTED_EVENTS:
        expected.append((n, last_id_by_key.get(key)))
        last_id_by_key[key] = n
    lagged_df = with_previous(events, ["key"], ["time", "id"], [])
    assert_rows(
        lagged_df.select("id", F.col("previous.id").alias("previous")), expected
    )


def test_as_of_join_matches_history_at_or_before_event_time(spark, events):
    history = [(key, time, (n * 7919) % 1000) for n, key, time in EVENTS[:200] if key]
    history_by_key = defaultdict(list)
    for key, time, value in history:
        history_by_key[key].append((time, value))
    history_df = make_df(spark, "key string, time bigint, value int", history)
    assert_rows(
        as_of_join(events, history_df, ["key"], "time", F.col("value"), "best"),
        [
            (
                n,
                key,
                event_time,
                max(
                    (
                        value
                        for time, value in history_by_key[key]
                        if time <= event_time
                    ),
                    default=None,
                ),
            )
            for n, key, event_time in EVENTS
        ],
    )


def test_medians_and_deciles_are_exact(spark):
    rng = random.Random(2)
    values = {
        "age": [float(rng.choice([0, rng.randrange(90)])) for _ in range(501)],
        "total_secs_30d": [rng.gauss(0, 1e6) for _ in range(400)],
        "had_cancel": [1.0],
    }
    rows = [{name: value} for name, column in values.items() for value in column]
    features_df = make_df(
        spark, to_ddl(dict.fromkeys(NUMERIC_FEATURES, "double")), rows
    )

    medians = {name: statistics.median(column) for name, column in values.items()}
    assert compute_exact_medians(features_df) == pytest.approx(medians)
    cut_points = compute_exact_cut_points(features_df, 10)
    for name, column in values.items():
        ranks = [-(-k * len(column) // 10) for k in range(1, 10)]
        assert cut_points[name] == sorted({sorted(column)[rank - 1] for rank in ranks})
    assert cut_points["service_months"] == []
