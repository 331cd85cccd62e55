"""Tests comparing the generic operators to brute-force results, with and without skew handling."""

import random
import statistics
from collections import defaultdict
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tests.compare import assert_same_rows
from wakeledger.operators.clipping import clip_outliers
from wakeledger.operators.components import connected_components
from wakeledger.operators.ranking import compute_exact_median
from wakeledger.operators.sizes import get_shuffle_partitions
from wakeledger.operators.skew import fan_out_join, find_hot_keys, lookup_join
from wakeledger.operators.timeline import SLICE, Timeline
from wakeledger.operators.trip_counter import find_counter_trips

ROW_SCHEMA = "key bigint, time bigint, id bigint, amount bigint"


def skewed_rows(
    seed: int, count: int = 900, keys=(0, 0, 0, 0, 1, 1, None, None)
) -> list[tuple]:
    """Generate rows skewed towards ``keys``, including tied and null times."""
    rng = random.Random(seed)
    return [
        (
            rng.choice([*keys, rng.randrange(2, 40), rng.randrange(2, 40)]),
            rng.choice([None, *range(30)]),
            row_id,
            rng.choice([None, 0, 0, 1, 3, 7, 24]),
        )
        for row_id in range(count)
    ]


def group_timelines(rows: list[tuple]) -> list[list[tuple]]:
    by_key = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row[1] is None, row[1], row[2])):
        by_key[row[0]].append(row)
    return list(by_key.values())


def test_finds_hot_keys_above_skew_threshold(spark, large):
    df = spark.createDataFrame(skewed_rows(0), ROW_SCHEMA)
    hot_keys = find_hot_keys(df, ["key"])
    assert {row.key for row in df.filter(hot_keys.holds_row()).collect()} == {
        0,
        1,
        None,
    }
    assert not find_hot_keys(df, ["id"])


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, large, how):
    facts_df = spark.createDataFrame(skewed_rows(1), ROW_SCHEMA)
    lookup_df = spark.createDataFrame(
        [(0, "a"), (0, "a"), (5, "b"), (None, "c")], "key int, x string"
    )
    assert_same_rows(
        lookup_join(facts_df, lookup_df, ["key"], how),
        facts_df.join(lookup_df, "key", how),
    )


def test_fan_out_join_matches_plain_left_join(spark, any_size):
    details_df = spark.createDataFrame(skewed_rows(9), ROW_SCHEMA)
    keys = [0, 0, 5, 999, None] + [7] * 20
    facts_df = spark.createDataFrame(list(enumerate(keys)), "fact int, key int")
    assert_same_rows(
        fan_out_join(facts_df, (details_df, ["key"])),
        facts_df.join(details_df, "key", "left"),
    )


def test_timeline_matches_sequential_scan_per_key(spark, any_size):
    rows = skewed_rows(2)
    result_df = (
        Timeline.of(spark.createDataFrame(rows, ROW_SCHEMA), ["key"], ["time", "id"])
        .previous(last_amount="amount")
        .running_sum(total=col("last_amount"))
        .extremes(col("id"), "greatest", "least")
        .rows()
    )
    expected = []
    for group in group_timelines(rows):
        ids, lagged_amounts = [row[2] for row in group], [
            None,
            *(row[3] for row in group),
        ]
        totals = list(accumulate(amount or 0 for amount in lagged_amounts))
        for index, row in enumerate(group):
            extremes = max(ids[: index + 1]), min(ids[index:])
            expected.append((*row, lagged_amounts[index], totals[index], *extremes))
    assert_same_rows(result_df, expected)


def test_timeline_breaks_ties_across_slice_boundaries(spark, large):
    rows = skewed_rows(3)
    timeline = Timeline.of(spark.createDataFrame(rows, ROW_SCHEMA), ["key"], ["time"])
    result_df = timeline.previous(["id"], last_id="id").rows().select("id", "last_id")
    ids_per_key = ([row[2] for row in group] for group in group_timelines(rows))
    assert_same_rows(
        result_df, [pair for ids in ids_per_key for pair in zip(ids, [None, *ids])]
    )


def test_timeline_splits_heavily_duplicated_rows_across_slices(spark, large):
    rows = skewed_rows(8, count=200) + [(0, 9, 9, 5)] * 100 + [(0, 9, 9, 2)] * 100
    timeline = (
        Timeline.of(spark.createDataFrame(rows, ROW_SCHEMA), ["key"], ["time", "id"])
        .previous(["amount"], last_amount="amount")
        .tie_breaker("tie", ["amount"])
        .running_sum(["tie"], total=col("last_amount"))
    )
    expected = []
    for group in group_timelines(
        sorted(rows, key=lambda row: (row[3] is None, row[3]))
    ):
        lagged_amounts = [None, *(row[3] for row in group)]
        totals = accumulate(amount or 0 for amount in lagged_amounts)
        expected += [
            (*row, *window_values)
            for row, *window_values in zip(group, lagged_amounts, totals)
        ]
    assert_same_rows(timeline.rows().drop("tie"), expected)
    assert timeline.sliced.groupBy("key", SLICE).count().filter("count > 50").isEmpty()


def test_hot_key_slices_are_smaller_than_average_partition(spark, large):
    df = spark.range(60_000).selectExpr(
        "if(id % 3 = 0, -1, id % 500) AS key", "7 AS time", "id"
    )
    sliced_df = Timeline.of(df, ["key"], ["time", "id"]).sliced
    (max_slice_size,) = (
        sliced_df.groupBy("key", SLICE).count().agg(F.max("count")).first()
    )
    assert max_slice_size < 60_000 / get_shuffle_partitions(spark)


@pytest.mark.parametrize("limit", [1, 24, 100, 700, 10**6])
def test_counter_trips_match_sequential_scan_per_key(spark, any_size, limit):
    rows = [(*row[:3], row[3] or 0) for row in skewed_rows(4, keys=(0, 0, 0, 0, 1, 1))]
    expected = []
    for group in group_timelines(rows):
        counter = steps = trips = 0
        for row in group:
            counter, steps = counter + row[3], steps + 1
            if counter >= limit:
                trips += 1
                expected.append((*row[:3], trips, counter, steps))
                counter = steps = 0
    timeline = Timeline.of(
        spark.createDataFrame(rows, ROW_SCHEMA), ["key"], ["time", "id"]
    )
    assert_same_rows(find_counter_trips(timeline, col("amount"), limit), expected)


def test_counter_state_persists_across_arrow_batches(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "4")
    df = session.range(40).selectExpr("id div 20 AS key", "id")
    trips_df = find_counter_trips(
        Timeline.of(df, ["key"], ["id"]), lit(3).cast("bigint"), 25
    )
    expected = [(key, 20 * key + 9 * n - 1, n, 27, 9) for key in (0, 1) for n in (1, 2)]
    assert_same_rows(trips_df, expected)


def test_connected_components_of_chain_ring_and_star(spark, any_size):
    rng = random.Random(5)
    nodes = rng.sample(range(-500, 500), 240)
    chain = nodes[:60]
    ring = nodes[60:80]
    star = nodes[80:]
    edges = [*zip(chain, chain[1:]), *zip(ring, ring[1:] + ring[:1]), (999, 999)]
    edges += [(star[0], node) for node in star]
    rng.shuffle(edges)
    expected = [
        (n, min(component))
        for component in (chain, ring, star)
        for n in component
        if n != min(component)
    ]
    edges_df = spark.createDataFrame(edges, "a bigint, b bigint")
    assert_same_rows(connected_components(edges_df), expected)


def test_clip_outliers_matches_iterative_sigma_clipping(spark, any_size):
    rng = random.Random(6)
    groups = {
        0: [round(rng.lognormvariate(0, 1.2), 2) for _ in range(600)],
        1: [0.3] * 200,
        2: [1.0] * 9 + [11.0],
        3: [1.0] * 20 + [5.0, -100.0],
        4: [2.5],
    }
    expected = []
    for key, readings in groups.items():
        remaining, passes = readings, 0
        while True:
            mean, stddev = statistics.fmean(remaining), statistics.pstdev(remaining)
            inliers = [
                value for value in remaining if abs(value - mean) <= 3 * stddev + 1e-9
            ]
            if inliers == remaining:
                break
            remaining, passes = inliers, passes + 1
        expected.append((key, len(readings), len(remaining), passes, mean, stddev))
    rows = [(key, value) for key, readings in groups.items() for value in readings]
    clipped_df = clip_outliers(
        spark.createDataFrame(rows, "key bigint, x double"), "key", "x"
    )
    assert_same_rows(clipped_df, expected)
    assert expected[0][3] > 3


def test_exact_median(spark, any_size):
    rows = [row for row in skewed_rows(7) if row[0] is not None]
    groups = group_timelines([row for row in rows if row[3] is not None])
    expected = [
        (group[0][0], float(statistics.median(row[3] for row in group)))
        for group in groups
    ]
    medians_df = compute_exact_median(
        spark.createDataFrame(rows, ROW_SCHEMA), ["key"], "amount", "id"
    )
    assert_same_rows(medians_df, expected)
