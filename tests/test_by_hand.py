"""Edge-case tests for the reports, using small inputs and hand-computed expected results.

Travelling 440 feet in five minutes, or 88 feet in one minute, equals 1 mph. 2024-01-01 is a Monday.
"""

import math
from datetime import date, timedelta

import pytest

from routepulse.queries import city_map, ingest, monitoring, operations, routes, speeds
from tests.builders import (
    at,
    body,
    entry,
    make_envelope,
    make_reading,
    route,
    make_snapshot,
    values,
    write_exports,
)

DAY = date(2024, 1, 1)
NEXT_DAY = date(2024, 1, 2)
MILES_PER_DEGREE = math.radians(3958.8)


@pytest.fixture
def check(spark, tmp_path):
    def assert_job_output(job, expected: list[tuple], **tables):
        def normalize(rows):
            return sorted(
                ([round(v, 6) if type(v) is float else v for v in row] for row in rows),
                key=str,
            )

        assert normalize(
            values(job(spark, write_exports(tmp_path, **tables)))
        ) == normalize(expected)

    return assert_job_output


def make_readings_at_speeds(
    bus: str, start: str, speeds_mph: list[float], **fields
) -> list[dict]:
    """Build an initial reading at ``start``, followed by one reading per speed at one-minute intervals."""
    distances = [88 * sum(speeds_mph[:minute]) for minute in range(len(speeds_mph) + 1)]
    return [
        make_reading(bus, at(start) + timedelta(minutes=minute), feet, **fields)
        for minute, feet in enumerate(distances)
    ]


def test_ingestion_summary_counts_failures_and_groups_endpoints_case_sensitively(check):
    rows = [
        make_envelope("08:00", "{"),
        make_envelope("08:00", "{"),
        make_envelope("09:00", ""),
        make_envelope("07:00", "", "GetVehicles"),
    ]
    expected = [("getvehicles", 3, at("09:00")), ("GetVehicles", 1, at("07:00"))]
    check(ingest.ingestion_summary, expected, raw_vehicles=rows)


def test_feed_health_assigns_envelope_to_first_matching_category(check):
    bus = entry("A", "08:00")
    payloads = [
        body(vehicle=[bus, bus], error=[]),
        body(vehicle=bus),
        body(vehicle=[], error=[]),
        '{"error": ""}',
    ]
    rows = [make_envelope("08:00", payload) for payload in payloads]
    rows += [
        make_envelope("08:59", payload) for payload in (body(error=None), "<html>")
    ]
    check(
        monitoring.feed_health_hourly,
        [(at("08:00"), 2, 6, 2, 1, 1, 2, 3)],
        raw_vehicles=rows,
    )


def test_poll_completeness_counts_retried_batch_as_answered(check):
    route_ids = [str(number) for number in range(21)]
    filters = [",".join(route_ids), " "]
    runs = [
        {"run_id": run_id, "started_at": at("08:00"), "routes_filter": routes_filter}
        for run_id, routes_filter in enumerate(filters)
    ]
    calls = [
        (route_ids[:10], None),
        (route_ids[:10], "{}"),
        (route_ids[10:20], None),
        (["99"], "{}"),
    ]
    base_call = {"run_id": 0, "requested_at": at("08:00"), "endpoint": "getvehicles"}
    responses = [
        base_call | {"requested_routes": ",".join(requested), "body": payload}
        for requested, payload in calls
    ]
    check(
        monitoring.poll_completeness,
        [(0, 3, 1, 1, 1), (1, 0, 0, 0, 0)],
        poll_runs=runs,
        api_responses=responses,
    )


def test_api_errors_include_non_array_errors_and_exclude_failed_calls(check):
    error = {"rt": "9", "msg": "No data"}
    rows = [
        make_envelope("08:00", body(error=[error, {}])),
        make_envelope("23:59", body(error=error)),
    ]
    rows.append(make_envelope("09:00", '{"error": 1}'))
    expected = [
        (DAY, "9", "No data", 2, at("08:00"), at("23:59")),
        (DAY, None, None, 1, at("08:00"), at("08:00")),
    ]
    check(monitoring.api_error_summary, expected, raw_vehicles=rows)


def test_field_drift_distinguishes_json_types_and_field_name_case(check):
    rows = [
        make_envelope(
            "08:00",
            body(
                vehicle=[{"spd": 1, "dly": None, "Spd": []}, {"spd": 1.5}, {"spd": "1"}]
            ),
        )
    ]
    fields = [
        ("spd", "number", 2, True),
        ("spd", "string", 1, True),
        ("dly", "null", 1, True),
    ]
    fields.append(("Spd", "array", 1, False))
    expected = [
        (*field_stats, at("08:00"), at("08:00"), is_declared)
        for *field_stats, is_declared in fields
    ]
    check(monitoring.payload_field_drift, expected, raw_vehicles=rows)


def test_latency_of_exactly_ten_minutes_is_not_late(check):
    # 08:30 local time is 14:30 UTC in winter.
    ingestion_times = ["14:29:59", "14:30:00", "14:40:00.900", "14:40:01"]
    rows = [
        make_reading(bus, "08:30", ingested=time)
        for bus, time in zip("ABCD", ingestion_times)
    ]
    check(
        monitoring.feed_latency,
        [(at("14:00"), 4, 1, 1, 0, 601, 601)],
        vehicle_readings=rows,
    )


def test_correction_requires_changed_value_not_just_new_ingestion_time(check):
    rows = [
        make_reading(bus, "08:00", 1, ingested=time)
        for bus in "AB"
        for time in ("08:05", "08:10")
    ]
    rows.append(make_reading("A", "08:00", None, route="9", ingested="08:15"))
    expected = [
        ("A", at("08:00"), 3, 2, at("08:05"), at("08:15"), "route,pattern_dist_ft")
    ]
    check(monitoring.ignored_corrections, expected, vehicle_readings=rows)


def test_quality_bounds_are_inclusive(check):
    valid_row = make_reading(
        "A",
        "08:00",
        0,
        delayed=False,
        latitude=-90.0,
        longitude=180.0,
        heading_degrees=359,
    )
    violations = [
        {"vehicle_id": None, "route": "22 "},
        {"latitude": 0.0, "longitude": 0.0},
        {"latitude": 90.1},
    ]
    violations += [
        {"heading_degrees": 360},
        *({"pattern_dist_ft": feet} for feet in (-1.0, math.nan, None)),
    ]
    rows = [valid_row, valid_row, *(valid_row | violation for violation in violations)]
    tables = {"vehicle_readings": rows, "stored_routes": [route("22", "")] * 2}
    check(monitoring.position_quality_daily, [(DAY, 9, 1, 1, 2, 1, 3, 0)], **tables)


def test_merge_audit_counts_duplicate_in_its_ingestion_hour(check):
    entries = [entry("A", "08:00"), entry("B", "08:00"), entry(None, None)]
    raw_rows = [
        make_envelope("08:05", body(vehicle=[*entries, entries[1]])),
        make_envelope("09:00", body(vehicle=entries[:1])),
    ]
    expected = [(at("08:00"), 4, 1, 2, 1), (at("09:00"), 1, 1, 0, 0)]
    stored_rows = [make_reading("A", "08:00"), make_reading(None, None)]
    check(
        monitoring.stage_merge_audit,
        expected,
        raw_vehicles=raw_rows,
        vehicle_readings=stored_rows,
    )


def test_speed_sources_are_compared_where_both_exist(check):
    reported_speeds = [5, 9, 13, math.inf, 0]
    rows = [
        row | {"speed_mph": mph}
        for row, mph in zip(
            make_readings_at_speeds("A", "08:00", [10, 10, 10, 0]), reported_speeds
        )
    ]
    check(
        monitoring.speed_source_comparison,
        [("22", 5, 3, 4, 2, -1.0, 2.0)],
        vehicle_readings=rows,
    )


def test_gps_jump_is_measured_from_last_valid_fix(check):
    # One degree of latitude per hour is about 69 mph.
    gps_fixes = [
        ("08:00", 10.0, 5.0),
        ("09:00", 11.0, 5.0),
        ("09:10", 0.0, 0.0),
        ("09:30", 12.0, 5.0),
    ]
    rows = [
        make_reading("A", time, latitude=latitude, longitude=longitude)
        for time, latitude, longitude in gps_fixes
    ]
    expected = [("A", at("09:30"), at("09:00"), MILES_PER_DEGREE, 2 * MILES_PER_DEGREE)]
    check(monitoring.gps_jumps, expected, vehicle_readings=rows)


def test_coverage_includes_idle_and_unlisted_routes(check):
    rows = [
        make_reading("A", "08:00"),
        make_reading("A", "08:05"),
        make_reading("B", "08:00", route="022"),
        make_reading(None, "09:00"),
    ]
    expected = [
        ("22", 2, 2, 1, at("08:05")),
        ("022", 0, 1, 1, at("08:00")),
        ("9", 1, 0, 0, None),
    ]
    stored_routes = [route(route_id, "") for route_id in ("22", "22", "9", None)]
    check(
        routes.route_coverage,
        expected,
        vehicle_readings=rows,
        stored_routes=stored_routes,
    )


def test_route_name_carries_forward_from_snapshot_through_outage(check):
    snapshots = [
        make_snapshot("08:00", r22="Old"),
        make_envelope("09:00", "{}", "getroutes"),
        make_snapshot("10:00", r22="New"),
    ]
    poll_times = ("07:59", "08:00", "09:59", "10:00")
    rows = [
        make_reading(time, "06:00", delayed=time == "10:00", ingested=time)
        for time in poll_times
    ]
    expected = [
        (DAY, "22", None, 1, 0),
        (DAY, "22", "Old", 2, 0),
        (DAY, "22", "New", 1, 1),
    ]
    check(
        routes.route_names_as_of, expected, vehicle_readings=rows, raw_routes=snapshots
    )


def test_interlined_groups_connect_transitively_through_listed_routes_only(check):
    routes_by_bus = {"A": ["9", "8"], "B": ["8", "10", "x"], "C": ["x", "7"]}
    rows = [
        make_reading(bus, f"08:0{minute}", route=route_id)
        for bus, route_ids in routes_by_bus.items()
        for minute, route_id in enumerate(route_ids)
    ]
    expected = [
        *((route_id, "10", 3, 2) for route_id in ("8", "9", "10")),
        ("7", "7", 1, 1),
    ]
    stored_routes = [route(str(number), "") for number in range(11)]
    check(
        routes.interlined_route_groups,
        expected,
        vehicle_readings=rows,
        stored_routes=stored_routes,
    )


def test_transfer_requires_different_bus_within_quarter_mile_and_30_minutes(check):
    def make_position(bus, time, route_id, miles_north=0.0, longitude=180.0):
        return make_reading(
            bus,
            time,
            route=route_id,
            latitude=miles_north / MILES_PER_DEGREE,
            longitude=longitude,
        )

    rows = [
        make_position("A", "23:45", "1"),
        make_position("A", "23:50", "2", 0.2),
        make_position("far", "23:46", "2", 0.251),
    ]
    rows += [
        make_position("B", "01-02 00:15", "2", miles_north=-0.249, longitude=-180.0),
        make_position("late", "01-02 00:21", "3", 0.2),
    ]
    check(
        routes.route_transfer_waits, [("1", "2", 1, 1800, 1800)], vehicle_readings=rows
    )


def test_rollup_counts_each_bus_once_per_level(check):
    rows = [
        make_reading("A", "23:55", 0, delayed=True),
        make_reading("A", "01-02 00:00", 4400, route=None),
    ]
    day1_metrics = (1, 1, None, 100.0)
    day2_metrics = (1, 1, 10.0, 0.0)
    expected = [
        ("route_day", at("00:00"), "22", *day1_metrics),
        ("route_day", at("01-02 00:00"), None, *day2_metrics),
        ("route", None, "22", *day1_metrics),
        ("route", None, None, *day2_metrics),
        ("network_hour", at("23:00"), None, *day1_metrics),
        ("network_hour", at("01-02 00:00"), None, *day2_metrics),
        ("network_day", at("00:00"), None, *day1_metrics),
        ("network_day", at("01-02 00:00"), None, *day2_metrics),
        ("network", None, None, 2, 1, 10.0, 50.0),
    ]
    check(speeds.performance_rollup, expected, vehicle_readings=rows)


def test_weekly_profile_aggregates_same_hour_across_weeks(check):
    rows = [
        *make_readings_at_speeds("A", "08:00", [10]),
        *make_readings_at_speeds("B", "01-08 08:00", [20], delayed=True),
        make_reading("C", "01-07 23:59"),
    ]
    expected = [("22", 1, 8, 2, 4, 10.0, 50.0), ("22", 7, 23, 1, 1, None, 0.0)]
    check(speeds.weekly_speed_profile, expected, vehicle_readings=rows)


def test_speed_change_uses_exact_hour_day_and_week_offsets(check):
    speed_by_hour = {
        "08:00": 10,
        "09:00": 12.5,
        "11:00": 5,
        "01-02 09:00": 11,
        "01-08 08:00": 10.1,
    }
    changes = [
        (None, None, None),
        (2.5, None, None),
        (None, None, None),
        (None, -1.5, None),
        (None, None, 0.1),
    ]
    expected = [
        ("22", at(hour), float(mph), *change)
        for (hour, mph), change in zip(speed_by_hour.items(), changes)
    ]
    rows = [
        row
        for hour, mph in speed_by_hour.items()
        for row in make_readings_at_speeds(hour, hour, [mph])
    ]
    check(speeds.route_speed_change, expected, vehicle_readings=rows)


def test_slow_routes_exclude_eleventh_tied_route_and_reset_streak_on_gap(check):
    route_hours = [(route_id, "08:00", 4) for route_id in "abcdefghijk"] + [
        ("a", "09:00", 4),
        ("a", "10:00", 3),
        ("a", "11:00", 4),
    ]
    rows = [
        row
        for route_id, hour, num_moves in route_hours
        for row in make_readings_at_speeds(
            route_id + hour, hour, [10] * num_moves, route=route_id
        )
    ]
    expected = [
        ("a", 3, 3, 2),
        *((route_id, 1, 1, 1) for route_id in "bcdefghij"),
        ("k", 1, 0, 0),
    ]
    check(speeds.chronic_slow_routes, expected, vehicle_readings=rows)


def test_slowdown_requires_five_samples_and_at_most_half_baseline_speed(check):
    speeds_by_hour = {
        "08:00": [20] * 20,
        "09:00": [10] * 5,
        "10:00": [10.1] * 5,
        "11:00": [1] * 4,
    }
    rows = [
        row
        for hour, mph in speeds_by_hour.items()
        for row in make_readings_at_speeds(hour, hour, mph)
    ]
    check(
        speeds.route_slowdowns,
        [("22", at("09:00"), 5, 10.0, 20.0)],
        vehicle_readings=rows,
    )


def test_move_is_assigned_to_segment_by_midpoint(check):
    readings = [
        ("08:00", 440),
        ("08:05", 4840),
        ("08:20", 4840),
        ("08:36", 5000),
        ("08:37", 11_000),
        ("08:38", 17_001),
    ]
    rows = [
        make_reading("A", time, feet, destination="Hub", delayed=time == "08:20")
        for time, feet in readings
    ]
    expected = [("22", "Hub", 1, 2, 1, 2.5), ("22", "Hub", 3, 1, 0, 6000 / 88)]
    check(operations.segment_speeds, expected, vehicle_readings=rows)


def test_move_spanning_midnight_is_attributed_to_end_date(check):
    rows = make_readings_at_speeds("A", "23:59", [60], destination="Hub")
    rows.append(make_reading("A", "01-02 00:05", 6000, route="9", destination="Hub"))
    expected = [
        ("A", DAY, at("23:59"), at("23:59"), 1, 0, 0.0),
        ("A", NEXT_DAY, at("01-02 00:00"), at("01-02 00:05"), 2, 60, 1.0),
    ]
    check(operations.vehicle_daily_use, expected, vehicle_readings=rows)


def test_runtimes_include_only_trips_followed_by_another_within_30_minutes(check):
    times_by_trip = {
        "1": ["08:00", "08:05"],
        "2": ["08:06"],
        "3": ["08:07", "08:17"],
        "4": ["08:47", "08:48"],
        "5": ["09:19"],
    }
    rows = [
        make_reading("A", time, trip_id=trip_id)
        for trip_id, times in times_by_trip.items()
        for time in times
    ]
    check(
        operations.trip_runtime_spread,
        [("22", None, 8, 2, 300, 600)],
        vehicle_readings=rows,
    )


def test_delay_carryover_requires_turnaround_within_30_minutes(check):
    trips = [
        ("08:00", True),
        ("08:30", True),
        ("08:35", None),
        ("08:40", True),
        ("09:11", True),
    ]
    rows = [
        make_reading("A", time, delayed=delayed, trip_id=time)
        for time, delayed in trips
    ]
    check(
        operations.delay_carryover,
        [("22", "22", 3, 2, 2, 1, 50.0)],
        vehicle_readings=rows,
    )


def test_crowding_counts_unknown_load_values(check):
    loads = ["FULL", "LOW", "PACKED", "", None]
    raw_rows = [
        make_envelope(
            "08:05",
            body(
                vehicle=[
                    entry(bus, "08:00", load=load) for bus, load in zip("ABCDE", loads)
                ]
            ),
        )
    ]
    check(
        operations.route_crowding,
        [("22", at("08:00"), 1, 0, 1, 2, 25.0)],
        raw_vehicles=raw_rows,
    )


def test_scorecard_continues_trip_across_stored_and_merged_readings(check):
    trip_fields = {"delayed": True, "destination": "Hub", "trip_id": "1"}
    stored_rows = [
        make_reading(bus, "08:00", feet, **trip_fields)
        for bus, feet in [("A", 1), ("B", 2)]
    ]
    new_entries = [entry("A", "08:05", 5281, des="Hub", dly=True, tatripid="1")]
    new_entries.append(entry("A", "08:10", tatripid="2", route="9"))
    routes_payload = body(
        routes=[{"rt": "22", "rtnm": name} for name in ("Main", "High", None)]
    )
    check(
        operations.daily_route_scorecard,
        [
            ("22", DAY, "High", 2, 2, 1, 2, 300, 1.0, 100.0),
            ("9", DAY, None, 1, 1, 0, 0, 0, 0.0, None),
        ],
        vehicle_readings=stored_rows,
        raw_vehicles=[make_envelope("08:15", body(vehicle=new_entries))],
        raw_routes=[make_envelope("08:15", routes_payload, "getroutes")],
    )


def test_congestion_zones_merge_diagonally_adjacent_slow_cells(check):
    speeds_by_cell = {
        (1, 1): [5, 5, 9],
        (2, 0): [1, 5.9, 7, 7],
        (3, 1): [6, 6, 6],
        (3, 0): [1, 1],
        (4, 0): [1, 1, 1],
    }
    centres = {
        cell: {"latitude": (cell[0] + 0.5) / 200, "longitude": (cell[1] + 0.5) / 200}
        for cell in speeds_by_cell
    }
    rows = [
        row
        for cell, mph in speeds_by_cell.items()
        for row in make_readings_at_speeds(str(cell), "08:00", mph, **centres[cell])
    ]
    expected = [
        (DAY, 1, 1, 3, 1, 1, 2),
        (DAY, 2, 0, 4, 1, 1, 2),
        (DAY, 4, 0, 3, 4, 0, 1),
    ]
    check(city_map.congestion_zones, expected, vehicle_readings=rows)


def test_hub_travel_times_use_shortest_directed_paths(check):
    edge_durations = {(0, 1): [1, 2, 15], (1, 4): [3, 3, 3], (0, 4): [6, 6, 6]}
    edge_durations |= {(0, 2): [1, 1, 16], (0, -5): [1] * 3, (3, 0): [1] * 3}
    rows = [
        make_reading(
            f"{edge}{n}",
            f"08:{minute:02}",
            latitude=10.005,
            longitude=(cell + 0.5) / 100,
        )
        for edge, durations in edge_durations.items()
        for n, minutes in enumerate(durations)
        for cell, minute in zip(edge, (0, minutes))
    ]
    check(
        city_map.hub_travel_times,
        [(1000, 0, 0), (1000, 1, 120), (1000, 4, 300)],
        vehicle_readings=rows,
    )
