"""Tests for parsing captured API calls into typed rows. The access keys and malformed bodies are synthetic."""

import json

import pytest

from routepulse import schemas
from routepulse.analytics.feed_health import (
    api_errors,
    detect_schema_drift,
    hourly_health,
)
from routepulse.transforms.envelopes import (
    build_route_envelopes,
    to_envelopes,
    build_vehicle_envelopes,
)
from routepulse.transforms.polling import build_request_batches, requested_routes
from routepulse.transforms.positions import (
    first_readings,
    parse_readings,
    find_untypable_values,
)
from routepulse.transforms.reports import route_profile, snapshot_history
from routepulse.transforms.routes import get_current_routes, build_route_versions
from tests.builders import (
    at,
    body,
    entry,
    make_envelope,
    make_df,
    make_reading,
    make_snapshot,
    values,
)
from tests.compare import assert_same_rows


def envelopes(spark, *bodies):
    return make_df(
        spark,
        [make_envelope("08:00", raw_json) for raw_json in bodies],
        schemas.ENVELOPE,
    )


def make_api_call(run_id, endpoint, **overrides):
    return {
        "run_id": run_id,
        "requested_at": at("08:01"),
        "endpoint": endpoint,
        **overrides,
    }


def test_calls_share_run_start_time_and_failures_preserve_status_code(spark):
    responses_df = make_df(
        spark,
        [
            make_api_call(
                1,
                "getvehicles",
                status_code=403,
                error_message='"no" from /v2?key=abc-1&rt=9',
            ),
            make_api_call(2, "getvehicles"),
            make_api_call(1, "getroutes", status_code=200, body="{cut"),
        ],
        schemas.RESPONSE,
    )
    runs_df = make_df(
        spark, [{"run_id": 1, "started_at": at("08:00")}], schemas.POLL_RUN
    )
    assert sorted(values(build_vehicle_envelopes(responses_df, runs_df))) == [
        (
            at("08:00"),
            "getvehicles",
            "403",
            r'{"error":"\"no\" from /v2?key=REDACTED&rt=9"}',
        ),
        (at("08:01"), "getvehicles", "unknown", '{"error":""}'),
    ]
    assert values(build_route_envelopes(responses_df)) == [
        (at("08:01"), "getroutes", "200", "{cut")
    ]
    assert len(set(values(to_envelopes(responses_df), "ingested_at"))) == 1


def test_route_filters_are_trimmed_and_routes_are_batched_by_ten(spark):
    filters = [" 22, ,\t36,", " ", None]
    runs = [
        {"run_id": run, "started_at": at("08:00"), "routes_filter": text}
        for run, text in enumerate(filters)
    ]
    snapshot = make_snapshot("07:00", **{f"r{index}": "" for index in range(25)})
    dfs = make_df(spark, runs, schemas.POLL_RUN), make_df(
        spark, [snapshot, make_snapshot("07:30")], schemas.ENVELOPE
    )
    assert values(requested_routes(*dfs).filter("run_id < 2")) == [
        (0, 0, "22"),
        (0, 1, "36"),
    ]
    batches = sorted(values(build_request_batches(*dfs)))
    assert [(run, index, size) for run, index, _, size in batches] == [
        (0, 0, 2),
        (2, 0, 10),
        (2, 1, 10),
        (2, 2, 5),
    ]
    assert batches[-1][2] == "20,21,22,23,24"


def test_readings_are_parsed_only_from_an_array_or_single_object(spark):
    raw_df = envelopes(
        spark,
        body(vehicle=[entry("cut", "08:00")])[:-2],
        json.dumps({"error": "down"}),
        body(vehicle=[]),
        body(vehicle=entry("lone", "08:00")),
        body(vehicle=[entry("first", "08:00"), 5, entry(7, "08:00")]),
    )
    assert values(parse_readings(raw_df), "vehicle_id") == ["lone", "first", None, "7"]


@pytest.mark.parametrize(
    ("field", "column", "cases"),
    [
        ("pdist", "pattern_dist_ft", [(12, 12.0), ("12", None), ("NaN", None)]),
        ("dly", "is_delayed", [(True, True), ("true", None)]),
        ("lat", "latitude", [(" 41.5 ", 41.5), (41.5, 41.5), ("-4e1", -40.0)]),
        ("lat", "latitude", [("x", None), ("NaN", None), ("1f", None)]),
        (
            "hdg",
            "heading_degrees",
            [
                (" -7 ", -7),
                (400, 400),
                ("12.5", None),
                ("12.0", None),
                ("4294967296", None),
            ],
        ),
        (
            "tmstmp",
            "vehicle_timestamp",
            [("20240229 23:59", at("02-29 23:59")), ("20240230 08:00", None)],
        ),
        (
            "tmstmp",
            "vehicle_timestamp",
            [("20240101 08:05:30", None), ("20240101 08:05\n", None)],
        ),
    ],
)
def test_invalid_value_becomes_null_without_affecting_other_fields(
    spark, field, column, cases
):
    raw_df = envelopes(
        spark,
        body(
            vehicle=[
                {"vid": "A", field: raw_value, "zone": "Yard"} for raw_value, _ in cases
            ]
        ),
    )
    assert values(parse_readings(raw_df), "vehicle_id", column, "zone") == [
        ("A", parsed, "Yard") for _, parsed in cases
    ]


def test_cast_failures_are_reported_but_missing_values_are_not(spark):
    raw_df = envelopes(
        spark,
        body(
            vehicle=[{"vid": "A", "lat": None, "hdg": "999"}, {"lat": "", "hdg": "1.5"}]
        ),
    )
    assert values(find_untypable_values(raw_df).drop("ingested_at")) == [
        (1, None, "lat", ""),
        (1, None, "hdg", "1.5"),
    ]


def test_source_time_zone_converts_local_times_to_utc(spark):
    raw_df = envelopes(
        spark, body(vehicle=[entry("A", "03-10 01:57"), entry("A", "03-10 03:02")])
    )
    assert values(parse_readings(raw_df, "US/Central"), "vehicle_timestamp") == [
        at("03-10 07:57"),
        at("03-10 08:02"),
    ]


def test_deduplication_keeps_earliest_ingested_reading(spark):
    readings_df = make_df(
        spark,
        [
            make_reading("A", "08:00", 1, ingested="08:10"),
            make_reading("A", "08:00", 2, ingested="08:05"),
        ],
    )
    assert values(first_readings(readings_df), "pattern_dist_ft") == [2.0]


def test_column_pruning_does_not_change_deduplication_result(spark, awkward_exports):
    readings_df = spark.read.parquet(f"{awkward_exports}/vehicle_readings.parquet")
    pruned_df = first_readings(readings_df.repartition(5), through="pattern_dist_ft")
    assert_same_rows(pruned_df, first_readings(readings_df).select(*pruned_df.columns))


def test_failed_snapshot_returns_no_routes_unless_skipped(spark):
    history = [
        make_snapshot("06:00", r9="Old"),
        make_snapshot("07:00", r9="Lake"),
        make_envelope("08:00", '{"error": "down"}'),
    ]
    raw_df = make_df(spark, history, schemas.ENVELOPE)
    assert values(get_current_routes(raw_df)) == []
    assert values(get_current_routes(raw_df, skip_failed=True)) == [
        (at("07:00"), "9", "Lake", None, None)
    ]
    assert values(get_current_routes(raw_df, as_of=at("06:00")), "route_name") == [
        "Old"
    ]


def test_route_version_stays_open_during_outage_and_closes_when_absent_from_snapshot(
    spark,
):
    history = [
        make_snapshot("01:00", r9="Lake", r22="Main"),
        make_envelope("02:00", "<html>"),
        make_snapshot("03:00", r9="Lake", r22="Main"),
        make_snapshot("04:00", r22="High"),
        make_snapshot("01-09 05:00", r9="Lake", r22="Main"),
    ]
    versions_df = build_route_versions(make_df(spark, history, schemas.ENVELOPE))
    assert set(
        values(versions_df, "route_id", "route_name", "valid_from", "valid_to")
    ) == {
        ("9", "Lake", at("01:00"), at("04:00")),
        ("9", "Lake", at("01-09 05:00"), None),
        ("22", "Main", at("01:00"), at("04:00")),
        ("22", "High", at("04:00"), at("01-09 05:00")),
        ("22", "Main", at("01-09 05:00"), None),
    }


RESPONSE_LISTS = {
    "vehicle": [entry("A", "08:00")],
    "routes": [{"rt": "9"}],
    "error": [{"msg": "none"}],
}


def count_parsed_rows(raw_df) -> list[int]:
    return [
        df.count()
        for df in (
            parse_readings(raw_df),
            get_current_routes(raw_df, skip_failed=True),
            api_errors(raw_df),
        )
    ]


def test_body_with_trailing_content_is_malformed(spark):
    suffixes = [
        "<html>502</html>",
        "}",
        "]",
        "] junk",
        ",",
        ",0]",
        ',"0"]',
        " null",
        body(**RESPONSE_LISTS),
        "," + body(**RESPONSE_LISTS),
    ]
    raw_df = envelopes(
        spark,
        *(
            payload + suffix
            for suffix in suffixes
            for payload in (body(**RESPONSE_LISTS), '{"error": "down"}')
        ),
    )
    assert (
        count_parsed_rows(raw_df) == [0, 0, 0] and detect_schema_drift(raw_df).isEmpty()
    )
    assert values(hourly_health(raw_df), "envelopes", "other", "readings") == [
        (20, 20, 0)
    ]
    assert set(values(snapshot_history(raw_df, limit=20), "route_count")) == {None}
    assert count_parsed_rows(envelopes(spark, f" {body(**RESPONSE_LISTS)}\r\n\t")) == [
        1,
        1,
        1,
    ]


def test_double_encoded_json_is_not_parsed_as_array_or_object(spark):
    encoded_bodies = (
        body(
            **{
                name: json.dumps(selector(items))
                for name, items in RESPONSE_LISTS.items()
            }
        )
        for selector in (list, min)
    )
    raw_df = envelopes(spark, *encoded_bodies)
    assert count_parsed_rows(raw_df) == [0, 0, 0]
    assert values(hourly_health(raw_df), "with_vehicles", "api_errors") == [(0, 2)]
    mixed_df = envelopes(
        spark,
        body(vehicle=[json.dumps(entry("quoted", "08:00")), entry("real", "08:00")]),
    )
    assert values(parse_readings(mixed_df), "vehicle_id") == [None, "real"]


def test_quarantined_numeric_literals_preserve_original_text(spark):
    vehicle_json = r'{"vid": "A", "hdg" : 12.50, "tmstmp":2.0240101E7, "lat": 1e0, "des": "\"hdg\":1.0"}'
    raw_df = envelopes(
        spark,
        *(
            body(vehicle=["?"]).replace('"?"', text)
            for text in (vehicle_json, '{"hdg": 012.5}')
        ),
    )
    assert values(find_untypable_values(raw_df), "field", "raw_value") == [
        ("tmstmp", "2.0240101E7"),
        ("hdg", "12.50"),
    ]


@pytest.mark.parametrize("partitions", [1, 7])
def test_mean_speed_rounds_half_up(spark, partitions):
    speeds = {str(tenths): [tenths / 10, (tenths + 1) / 10] for tenths in range(800)}
    speeds |= {"fine": [10.149, 10.151], "huge": [1e300, 3e300], "silent": [None]}
    rows = [
        make_reading("A", None, route=name, speed_mph=speed)
        for name, pair in speeds.items()
        for speed in pair
    ]
    actual = dict(
        values(
            route_profile(make_df(spark, rows).repartition(partitions), limit=999),
            "route",
            "avg_speed_mph",
        )
    )
    assert actual == {name: pair[-1] for name, pair in speeds.items()} | {
        "fine": 10.2,
        "huge": 2e300,
    }
