"""Tests that sketch estimates stay within their error bounds, even for groups large enough to be compressed."""

import math
import random
from bisect import bisect_left, bisect_right
from datetime import timedelta

import pytest

from routepulse.queries import shared_sql as sql
from routepulse.queries import speeds
from tests.builders import at, make_reading, values, write_exports
from tests.compare import run_duckdb


@pytest.fixture(scope="module")
def crowded_exports(tmp_path_factory):
    """Write exports for 40,000 buses on one route, most of them reporting in the same hour."""
    rng = random.Random(2)
    rows = []
    for bus in range(40_000):
        start = at("08:00") + timedelta(days=rng.choice([0, 0, 0, 0, 0, 1, 6, 7, 20]))
        rows += [
            make_reading(str(bus), start, 0),
            make_reading(str(bus), start + timedelta(minutes=1), rng.expovariate(1e-6)),
        ]
    return write_exports(tmp_path_factory.mktemp("crowded"), vehicle_readings=rows)


@pytest.fixture(params=["crowded_exports", "awkward_exports", "empty_exports"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def get_sorted_speeds_by_key(source: str, group_keys: str, data_dir: str) -> dict:
    sorted_speeds_expr = (
        "list(derived_speed_mph ORDER BY tenths) FILTER (tenths IS NOT NULL)"
    )
    table = run_duckdb(
        f"SELECT {group_keys}, {sorted_speeds_expr} FROM {source} GROUP BY ALL",
        data_dir,
    )
    return {
        tuple(key): sorted_speeds or []
        for *key, sorted_speeds in zip(*table.to_pydict().values())
    }


def compute_rank_error(
    sorted_speeds: list[float], estimate: float, quantile: float
) -> int:
    min_rank = bisect_left(sorted_speeds, estimate) + 1
    max_rank = bisect_right(sorted_speeds, estimate)
    assert min_rank <= max_rank, "an estimate must be one of the speeds"
    target_rank = math.ceil(quantile * len(sorted_speeds))
    return max(min_rank - target_rank, target_rank - max_rank, 0)


def test_approx_hourly_medians_are_within_error_bound(spark, data_dir):
    speeds_by_key = get_sorted_speeds_by_key(
        sql.speeds(sql.POSITIONS),
        "date_trunc('hour', vehicle_timestamp), route",
        data_dir,
    )
    result = values(speeds.approx_median_speed(spark, data_dir))
    assert len(result) == len(speeds_by_key)
    for hour, route, count, median in result:
        sorted_speeds = speeds_by_key[hour and hour.replace(tzinfo=None), route]
        assert count == len(sorted_speeds)
        assert (
            compute_rank_error(sorted_speeds, median, 0.5) <= count / 5000
            if count
            else median is None
        )


def test_percentiles_from_daily_sketches_are_within_error_bound(spark, data_dir):
    speeds_by_key = get_sorted_speeds_by_key(
        f"{sql.SPEEDS} WHERE route IS NOT NULL AND tenths IS NOT NULL",
        "route",
        data_dir,
    )
    result = values(speeds.approx_speed_percentiles(spark, data_dir))
    assert len(result) == len(speeds_by_key)
    for route, count, *estimates in result:
        assert count == len(speeds_by_key[route,]) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.1, 0.5, 0.9), estimates):
            assert (
                compute_rank_error(speeds_by_key[route,], estimate, quantile)
                <= 0.02 * count + 1
            )


def test_fleet_sizes_from_hourly_sketches_are_within_error_bound(spark, data_dir):
    daily_vehicles = run_duckdb(
        f"SELECT vehicle_timestamp::DATE, list(vehicle_id) FROM {sql.IDENTIFIED_POSITIONS} GROUP BY 1",
        data_dir,
    )
    vehicles_by_day = dict(zip(*daily_vehicles.to_pydict().values()))
    result = values(speeds.approx_active_vehicles(spark, data_dir))
    assert sorted(day for day, _, _ in result) == sorted(vehicles_by_day)
    for day, *estimates in result:
        for window_days, estimate in zip((1, 7), estimates):
            exact_count = len(
                {
                    bus
                    for offset in range(window_days)
                    for bus in vehicles_by_day.get(day - timedelta(days=offset), ())
                }
            )
            assert abs(estimate - exact_count) <= 0.05 * exact_count
