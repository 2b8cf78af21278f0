"""Tests for generic operators against brute-force results. Tiny blocks and tiles put most rows on a boundary."""

import math
import random
from itertools import groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from routepulse.operators.components import connected_components
from routepulse.operators.dedupe import deduplicate_by_key
from routepulse.operators.joins import (
    MAX_BROADCAST_KEYS,
    join_as_of,
    without_stored_keys,
)
from routepulse.operators.neighbours import with_adjacent_rows, with_previous
from routepulse.operators.parallelism import run_concurrently, repartition_small_scan
from routepulse.operators.paths import find_shortest_paths
from routepulse.operators.runs import Measure, find_runs
from tests.builders import values

KEY_STRATEGY = st.sampled_from(["hot", "hot", "hot", "cold", None])
SERIES_STRATEGY = st.dictionaries(
    st.tuples(KEY_STRATEGY, st.integers(-40, 80)),
    st.sampled_from([1, 1, 1, 2, None]),
    min_size=30,
)
property_test_settings = settings(
    max_examples=6, deadline=None, derandomize=True, database=None
)


def timed(spark, series: dict, time_col="time", value_col="value"):
    df = spark.createDataFrame(
        [(*key, value) for key, value in series.items()],
        "key string, second long, value long",
    )
    return df.select(
        "key",
        F.timestamp_seconds("second").alias(time_col),
        F.col("value").alias(value_col),
    )


def select_paired_fields(paired_df, *prefixes: str):
    """Select the key, followed by the epoch seconds and value for each prefix."""
    fields = [
        field
        for prefix in prefixes
        for field in (F.unix_seconds(f"{prefix}time"), F.col(f"{prefix}value"))
    ]
    return paired_df.select(
        "key", *(field.alias(f"field_{index}") for index, field in enumerate(fields))
    )


def sort_series_by_key(series: dict):
    """Yield each key with its (second, value) pairs sorted by time, nulls first."""
    rows = sorted(
        series.items(),
        key=lambda row: (str(row[0][0]), -math.inf if row[0][1] is None else row[0][1]),
    )
    for key, group in groupby(rows, key=lambda row: row[0][0]):
        yield key, [(second, value) for (_, second), value in group]


@property_test_settings
@given(SERIES_STRATEGY, st.sampled_from([1, 7, 25, None]))
def test_previous_row_is_found_across_blocks_and_gaps(spark, series, block_sec):
    series = {**series, ("hot", None): 5, ("hot", 10**6): None}
    expected = set()
    for key, rows in sort_series_by_key(series):
        expected |= {(key, *row, *lag) for lag, row in zip([(None, None), *rows], rows)}

    paired_df = with_previous(
        timed(spark, series), ["key"], "time", ["value"], block_sec=block_sec
    )
    actual = values(select_paired_fields(paired_df, "", "previous."))
    assert len(actual) == len(expected) and set(actual) == expected


@property_test_settings
@given(SERIES_STRATEGY, st.sampled_from([1, 7, 25]), st.sampled_from([2, 6, 30]))
def test_adjacent_rows_within_max_gap_are_found_across_blocks(
    spark, series, block_sec, max_gap
):
    expected = set()
    for key, rows in sort_series_by_key(series):
        padded = [(-math.inf, None), *rows, (math.inf, None)]
        for lag, row, lead in zip(padded, rows, padded[2:]):
            lag, lead = (
                other if abs(other[0] - row[0]) <= max_gap else (None, None)
                for other in (lag, lead)
            )
            expected.add((key, *row, *lag, *lead))

    paired_df = with_adjacent_rows(
        timed(spark, series), ["key"], "time", max_gap, ["value"], block_sec
    )
    actual = values(select_paired_fields(paired_df, "", "previous.", "next."))
    assert len(actual) == len(expected) and set(actual) == expected


@property_test_settings
@given(
    SERIES_STRATEGY,
    st.sampled_from([1, 7, 25]),
    st.sampled_from([2, 6, 30]),
    st.sampled_from([1, 2]),
)
def test_runs_are_merged_across_blocks(spark, series, block_sec, max_gap, min_size):
    expected = set()
    for key, rows in sort_series_by_key(series):
        runs = []
        for second, value in rows:
            if runs and runs[-1][0] == value and second - runs[-1][1][-1] <= max_gap:
                runs[-1][1].append(second)
            else:
                runs.append((value, [second]))
        for (value, seconds), (next_value, next_seconds) in zip(
            runs, [*runs[1:], (None, [None])]
        ):
            if len(seconds) >= min_size:
                expected.add(
                    (
                        key,
                        value,
                        seconds[0],
                        seconds[-1],
                        len(seconds),
                        next_seconds[0],
                        next_value,
                    )
                )

    measures = {"size": Measure(F.sum, F.lit(1))}
    size_filter = F.col("size") >= min_size
    runs = find_runs(
        timed(spark, series),
        ["key"],
        "time",
        "value",
        max_gap,
        measures,
        size_filter,
        block_sec,
    )
    start, end, next_start = (
        F.unix_seconds(name) for name in ("run_start", "run_end", "next_run.run_start")
    )
    actual = values(
        runs.select(
            "key",
            "value",
            start,
            end,
            "size",
            next_start,
            F.col("next_run.value").alias("next"),
        )
    )
    assert len(actual) == len(expected) and set(actual) == expected


@property_test_settings
@given(SERIES_STRATEGY, SERIES_STRATEGY, st.sampled_from([1, 7, 25]))
def test_as_of_join_matches_version_effective_at_event_time(
    spark, events, versions, block_sec
):
    expected = set()
    for key, second in events:
        valid_from = max(
            (
                start
                for version_key, start in versions
                if version_key == key and start <= second
            ),
            default=None,
        )
        expected.add((key, second, valid_from, versions.get((key, valid_from))))

    history_df = timed(spark, versions, "since", "name")
    joined_df = join_as_of(
        timed(spark, events), history_df, ["key"], "time", "since", block_sec
    )
    actual = values(
        joined_df.select("key", F.unix_seconds("time"), F.unix_seconds("since"), "name")
    )
    assert len(actual) == len(expected) and set(actual) == expected


def test_deduplication_keeps_smallest_row_with_nulls_first_and_nan_last(spark):
    rows = [
        ("a", math.nan, "x"),
        ("a", 9.0, "z"),
        ("a", 9.0, "y"),
        (None, 1.0, "x"),
        (None, None, "z"),
    ]
    deduped_df = deduplicate_by_key(
        spark.createDataFrame(rows, "key string, first double, second string"), ["key"]
    )
    assert set(values(deduped_df)) == {("a", 9.0, "y"), (None, None, "z")}


@pytest.mark.parametrize("batch_size", [4, MAX_BROADCAST_KEYS + 1])
def test_stored_key_anti_join_is_null_safe_with_or_without_broadcast(spark, batch_size):
    batch_df = spark.createDataFrame(
        [(1, None), (None, 1), (None, None), (2, 2)], "a int, b int"
    )
    new_df = without_stored_keys(
        batch_df, batch_size, batch_df.filter("b IS NULL"), ["a", "b"]
    )
    assert set(values(new_df)) == {(None, 1), (2, 2)}


def test_connected_components_of_long_chain_star_and_cycle(spark):
    chain = [(node, node + 1) for node in range(300)]
    star = [(leaf, 1000) for leaf in range(1001, 1200)]
    edges = spark.createDataFrame(
        [*chain, *star, *star, (5000, 5000), (6000, 6001), (6001, 6000)],
        "a long, b long",
    )
    members = {}
    for node, component in values(connected_components(edges), "node", "component"):
        members.setdefault(component, []).append(node)
    assert sorted(map(sorted, members.values())) == [
        list(range(301)),
        list(range(1000, 1200)),
        [6000, 6001],
    ]
    assert all(component in nodes for component, nodes in members.items())


def test_shortest_paths_can_exit_and_reenter_a_tile(spark):
    rng = random.Random(3)
    cells = [(y, x) for y in range(-6, 6) for x in range(-6, 6)]
    edges = [
        (
            y,
            x,
            y + rng.randint(-2, 2),
            x + rng.randint(-2, 2),
            rng.choice([0, 1, 5, 60]),
        )
        for y, x in cells
        for _ in range(4)
    ]
    expected = {(0, 0): 0}
    for _ in cells:
        for y, x, to_y, to_x, cost in edges:
            if expected.get((y, x), math.inf) + cost < expected.get(
                (to_y, to_x), math.inf
            ):
                expected[to_y, to_x] = expected[y, x] + cost

    paths_df = find_shortest_paths(
        spark.createDataFrame(
            edges, "cell_y int, cell_x int, to_y int, to_x int, cost long"
        ),
        spark.createDataFrame([(0, 0)], "cell_y int, cell_x int"),
        tile_cells=5,
    )
    assert len(expected) > 100
    assert sorted(values(paths_df)) == sorted(
        (*cell, cost) for cell, cost in expected.items()
    )


def test_repartition_small_scan_shuffles_only_scans_with_few_splits(spark):
    df = spark.range(1000, numPartitions=200)
    assert repartition_small_scan(df) is df
    assert (
        repartition_small_scan(df.coalesce(1)).rdd.getNumPartitions()
        == spark.sparkContext.defaultParallelism
    )


def test_run_concurrently_preserves_order_and_propagates_exceptions(spark):
    assert run_concurrently(
        spark, lambda size: spark.range(size).count(), [3, 1, 2]
    ) == [3, 1, 2]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda size: 1 / size, [1, 0])
