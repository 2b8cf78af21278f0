"""Tests for derived speeds, hourly metrics and reports against hand-calculated values."""

import math

import pytest

from routepulse import schemas
from routepulse.transforms import reports
from routepulse.transforms.performance import (
    compute_latest_hour_performance,
    compute_route_performance,
)
from routepulse.transforms.speed import with_local_time_speed, with_speed
from tests.builders import at, make_df, make_reading, route, values
from tests.compare import assert_same_rows

MORNING_READINGS_WITH_SPEEDS = [
    (make_reading("A", "08:00", 0, delayed=False), None),
    (make_reading("A", "08:05", 5280, delayed=False), 12.0),
    (make_reading("A", "08:10", 5280, delayed=True), None),
    (make_reading("A", "08:15", 7920), 6.0),
    (make_reading("A", "08:55", 100, delayed=False), None),
    (make_reading("A", "09:00", 8020, delayed=True), 18.0),
    (make_reading("B", "08:30", 1000, delayed=False), None),
    (make_reading("B", "09:00", 27400, "36", delayed=False), 10.0),
    (make_reading("C", "09:10", 500, "9"), None),
]


@pytest.fixture(scope="module")
def positions(spark):
    return make_df(spark, [row for row, _ in MORNING_READINGS_WITH_SPEEDS])


@pytest.fixture(scope="module")
def routes(spark):
    return make_df(spark, [route("22", "Main"), route("9", "Lake")], schemas.ROUTE)


@pytest.fixture(scope="module")
def gold(spark, positions, routes):
    return spark.createDataFrame(compute_route_performance(positions, routes).toArrow())


def make_readings_for_distances(*distances_ft: float) -> list[dict]:
    """Build two readings five minutes apart for each distance, one bus per distance (440 feet equals 1 mph)."""
    return [
        make_reading(str(bus), *sample)
        for bus, feet in enumerate(distances_ft)
        for sample in [("08:00", 0), ("08:05", feet)]
    ]


def test_speed_is_null_for_first_stationary_and_backward_readings(positions):
    speeds_df = with_speed(positions).orderBy(*schemas.POSITION_KEY)
    assert values(speeds_df, "derived_speed_mph") == [
        speed for _, speed in MORNING_READINGS_WITH_SPEEDS
    ]


def test_invalid_distance_nulls_speed_of_current_and_next_reading(spark):
    distances = [0, None, 880, 1320, math.nan, 2200, math.inf, 3080]
    rows = [
        make_reading("A", f"08:{5 * step:02}", distance)
        for step, distance in enumerate(distances)
    ]
    speeds_df = with_speed(make_df(spark, rows)).orderBy("vehicle_timestamp")
    assert values(speeds_df, "derived_speed_mph") == [
        None,
        None,
        None,
        1.0,
        None,
        None,
        None,
        None,
    ]


def test_speed_rounds_half_up_and_is_not_capped(spark):
    speeds_df = with_speed(
        make_df(spark, make_readings_for_distances(22, 66, 1474, 440e200))
    ).dropna(subset="derived_speed_mph")
    assert sorted(values(speeds_df, "derived_speed_mph")) == [
        0.1,
        0.2,
        3.4,
        pytest.approx(1e200),
    ]


def test_local_time_speed_handles_spring_dst_transition(spark):
    rows = [
        make_reading("A", "03-10 01:57", 0),
        make_reading("A", "03-10 02:02", 440),
        make_reading("A", "03-10 03:02", 880),
    ]
    speeds_df = with_local_time_speed(make_df(spark, rows)).orderBy("vehicle_timestamp")
    assert values(speeds_df, "time_delta_sec", "derived_speed_mph") == [
        (None, None),
        (300, 1.0),
        (0, None),
    ]


def test_hourly_metrics(gold):
    assert values(gold.orderBy("hour", "route").drop("route_color")) == [
        (at("08:00"), "22", "Main", 6, 2, 9.0, 6.0, 16.7, 1),
        (at("09:00"), "22", "Main", 1, 1, 18.0, 18.0, 100.0, 1),
        (at("09:00"), "36", None, 1, 1, 10.0, 10.0, 0.0, 0),
        (at("09:00"), "9", "Lake", 1, 1, None, None, 0.0, 0),
    ]


@pytest.mark.parametrize(
    ("feet", "mean", "median"),
    [([440, 880, 1320, 4400], 4.0, 2.0), ([44, 88], 0.2, 0.1)],
)
def test_mean_rounds_half_up_and_median_uses_lower_middle_value(
    spark, routes, feet, mean, median
):
    metrics_df = compute_route_performance(
        make_df(spark, make_readings_for_distances(*feet)).repartition(3), routes
    )
    assert values(metrics_df, "avg_speed_mph", "median_speed_mph") == [(mean, median)]


def test_latest_hour_performance_derives_speeds_from_earlier_readings(
    positions, routes, gold
):
    assert_same_rows(
        compute_latest_hour_performance(positions, routes), reports.latest_hour(gold)
    )


def test_rankings_sort_null_speeds_first_and_break_ties_by_route(gold):
    latest_df = reports.latest_hour(gold)
    assert values(reports.slowest_routes(latest_df), "route") == ["9", "36", "22"]
    assert values(reports.busiest_routes(latest_df, limit=2), "route") == ["22", "36"]
    assert values(
        reports.most_delayed_routes(latest_df, limit=2, min_observations=1), "route"
    ) == ["22", "36"]
    ranking_df = reports.speed_ranking(latest_df, min_observations=1)
    assert values(ranking_df, "rank", "route") == [(1, "9"), (2, "36"), (3, "22")]


def test_sparse_latest_hour_does_not_fall_back_to_earlier_hour(gold):
    assert reports.speed_ranking(reports.latest_hour(gold)).isEmpty()
    assert reports.most_delayed_routes(reports.latest_hour(gold)).isEmpty()
    assert values(reports.speed_heatmap(gold)) == [(at("08:00"), "Main", 9.0, 16.7, 2)]


def test_network_metrics_are_unweighted_means_over_routes(gold):
    assert values(reports.network_trend(gold)) == [
        (at("08:00"), 9.0, 16.7, 2),
        (at("09:00"), 14.0, 33.3, 3),
    ]
    assert values(reports.network_overview(reports.latest_hour(gold))) == [
        (at("09:00"), 3, 3, 14.0, 33.3)
    ]
    assert values(reports.network_overview(gold.limit(0))) == [
        (None, 0, None, None, None)
    ]


def test_route_profile_distinguishes_null_delay_flags_from_zero_delays(positions):
    assert values(reports.route_profile(positions), "route", "delayed_count") == [
        ("22", 2),
        ("36", 0),
        ("9", None),
    ]
