"""Boundary tests for the service and data quality analytics, with hand-computed expected results."""

from datetime import date

import pytest

from routepulse import schemas
from routepulse.analytics import (
    crowding,
    feed_health,
    moves,
    quality,
    route_usage,
    service,
    trips,
)
from routepulse.analytics.city_map import with_connected_components
from tests.builders import (
    at,
    body,
    entry,
    make_envelope,
    make_df,
    make_reading,
    route,
    values,
)


def test_trip_spans_midnight_and_ends_on_long_gap_or_trip_id_change(spark):
    readings = [
        ("23:40", None, "1"),
        ("23:50", 100, "1"),
        ("23:55", 9, "N/A"),
        ("01-02 00:20", 900, "1"),
    ]
    readings += [("01-02 00:50", 0, "2"), ("01-02 01:21", 50, "2")]
    rows = [
        make_reading("A", time, distance, trip_id=trip_id)
        for time, distance, trip_id in readings
    ]
    trips_df = trips.trip_summaries(make_df(spark, rows)).orderBy("trip_start")
    assert values(
        trips_df, "trip_id", "trip_end", "readings", "distance_ft", "finished"
    ) == [
        ("1", at("01-02 00:20"), 3, 800, True),
        ("2", at("01-02 00:50"), 1, 0, False),
        ("2", at("01-02 01:21"), 1, 0, False),
    ]


def test_delay_recovery_requires_false_flag_within_max_gap(spark):
    flags = {
        "08:00": True,
        "08:15": True,
        "08:30": False,
        "08:35": True,
        "08:40": None,
        "08:45": True,
        "09:01": False,
    }
    episodes_df = trips.find_delay_episodes(
        make_df(
            spark,
            [make_reading("A", time, delayed=flag) for time, flag in flags.items()],
        )
    )
    actual = values(episodes_df.orderBy("episode_start"), "readings", "recovered_at")
    assert actual == [(2, at("08:30")), (1, None), (1, None)]


def test_standstill_requires_ten_minutes_at_same_distance(spark):
    distances = {"08:00": 5, "08:10": 5, "08:12": None, "08:14": 5, "08:23": 5}
    standstills_df = trips.find_standstills(
        make_df(
            spark,
            [make_reading("A", time, distance) for time, distance in distances.items()],
        )
    )
    assert values(standstills_df, "stand_start", "duration_sec") == [(at("08:00"), 600)]


def test_travel_speed_includes_stationary_time_and_excludes_spikes_and_gaps(spark):
    distances = {
        "08:00": 0,
        "08:05": 5280,
        "08:10": 5280,
        "08:11": 11281,
        "08:27": 12000,
    }
    rows = [
        make_reading("A", time, distance, destination="North")
        for time, distance in distances.items()
    ]
    assert values(moves.travel_speeds(make_df(spark, rows))) == [
        ("22", at("08:00"), 2, 5280, 600, 300, 6.0)
    ]


def test_headways_use_interpolated_crossing_times(spark):
    times_by_bus = {
        "A": ("08:00", "08:04"),
        "B": ("08:01", "08:03"),
        "C": ("08:10", "08:14"),
    }
    rows = [
        make_reading(bus, *reading, destination="North")
        for bus in times_by_bus
        for reading in zip(times_by_bus[bus], (5000, 5560))
    ]
    assert values(service.headways(make_df(spark, rows))) == [
        ("22", "North", 1, date(2024, 1, 1), 3, 300.0, 600, 300.0)
    ]


def test_bunching_pairs_only_adjacent_buses_using_latest_readings(spark):
    readings = [
        ("A", "08:00", 9000),
        ("A", "08:04", 1000),
        ("B", "08:01", 2320),
        ("C", "08:02", 3641),
    ]
    readings += [("next poll", "08:05", 1000)]
    rows = [make_reading(*reading, destination="North") for reading in readings]
    assert values(service.bunching(make_df(spark, rows))) == [
        ("22", at("08:00"), 2, 1, 1320)
    ]


def test_peak_fleet_drops_bus_after_ten_minutes_or_route_change(spark):
    rows = [
        make_reading("A", "08:00"),
        make_reading("B", "08:10"),
        make_reading("B", "08:12", route="9"),
    ]
    rows += [make_reading("C", "08:12"), make_reading("D", "08:21")]
    peaks_df = service.peak_fleet(make_df(spark, rows))
    assert sorted(values(peaks_df, "route", "peak_buses", "peak_at")) == [
        ("22", 2, at("08:21")),
        ("9", 1, at("08:12")),
    ]


def test_spring_dst_transition_is_not_a_service_gap(spark):
    rows = [
        make_reading("A", f"03-10 {time}")
        for time in ("01:55", "03:00", "03:30", "04:01")
    ]
    assert values(service.find_service_gaps(make_df(spark, rows))) == [
        ("22", at("03-10 03:30"), at("03-10 04:01"), 1860)
    ]


def test_poll_gaps_use_microsecond_precision(spark):
    polls = [
        make_envelope(time, "{}")
        for time in ("08:00", "08:07:30", "08:15:00.000001", "01-03 08:15")
    ]
    gaps_df = feed_health.find_poll_gaps(make_df(spark, polls, schemas.ENVELOPE))
    assert sorted(values(gaps_df, "gap_start", "missed_polls")) == [
        (at("08:07:30"), 1),
        (at("08:15:00.000001"), 575),
    ]


def test_diagonally_adjacent_cells_share_connected_component(spark):
    cells_df = spark.createDataFrame(
        [(-1, -1), (0, 0), (1, 1), (2, 0), (4, 0), (2, 3)], "cell_y int, cell_x int"
    )
    assert sorted(
        values(with_connected_components(cells_df).groupBy("patch").count(), "count")
    ) == [1, 1, 4]


def test_equipment_health_flags_only_frequent_anomalies_as_faults(spark):
    rows = []
    for minute in range(20):
        coords = {"latitude": 40 + minute / 100, "longitude": -90.0 if minute else None}
        rows.append(
            make_reading(
                "sound",
                f"08:{minute:02}",
                minute,
                delayed=False,
                ingested="15:00",
                **coords,
            )
        )
        rows.append(
            make_reading("broken", f"08:{minute:02}", 0, ingested="14:10", **coords)
        )
    health_df = quality.equipment_health(make_df(spark, rows))
    assert sorted(values(health_df)) == [
        ("broken", 20, 1, 18, 20, 9, "frozen_odometer,no_delay_flag,fast_clock"),
        ("sound", 20, 1, 0, 0, 0, ""),
    ]


def test_late_arriving_reading_restates_its_hour_and_next_hour(spark):
    rows = [
        make_reading("A", "08:53", 0, ingested="15:10"),
        make_reading("A", "09:03", 8800, ingested="15:05"),
    ]
    rows += [
        make_reading("A", "08:58", 2200, ingested="15:11"),
        make_reading("B", "10:00", ingested="16:00"),
    ]
    restated_df = quality.find_restatements(make_df(spark, rows)).orderBy("hour")
    assert values(restated_df, "first_avg_speed_mph", "final_avg_speed_mph") == [
        (None, 5.0),
        (10.0, 15.0),
    ]


def test_route_id_correction_requires_unambiguous_match(spark):
    positions_df = make_df(
        spark,
        [
            make_reading(route_id, "08:00", route=route_id)
            for route_id in ("14", "014", " x4", "1a ", "77")
        ],
    )
    routes_df = make_df(
        spark,
        [route(route_id, "") for route_id in ("14", "14", "X4", "1A", "1a")],
        schemas.ROUTE,
    )
    corrections = dict(
        values(
            route_usage.suggest_route_id_corrections(positions_df, routes_df),
            "route",
            "listed_id",
        )
    )
    assert corrections == {"014": "14", " x4": "X4", "1a ": None, "77": None}


def test_hourly_crowding_deduplicates_load_reports(spark):
    first_entries = [
        entry("A", "08:00", load="FULL"),
        entry("B", "08:00", load="LOW"),
        entry("C", "08:00"),
    ]
    second_entries = [
        entry("A", "08:00", load="HALF"),
        entry("A", "08:05", load="FULL"),
    ]
    polls = [
        make_envelope("08:01", body(vehicle=first_entries)),
        make_envelope("08:06", body(vehicle=second_entries)),
    ]
    raw_df = make_df(spark, polls, schemas.ENVELOPE)
    assert values(crowding.hourly_crowding(raw_df)) == [
        ("22", at("08:00"), 1, 0, 2, 0, pytest.approx(200 / 3))
    ]
