"""Generate a small test feed with a high rate of edge cases.

All data is synthetic, including the API keys and the malformed response bodies.
"""

import json
import math
import random
from datetime import datetime, timedelta

from tests.builders import at, body, make_envelope

# The last two sort differently by code point than by UTF-16 code unit.
ROUTES = ["1", "1", "1", "2", "2", "3", "10", "1 ", "", None, "Ａ", "\U0001f68c"]
VEHICLES = ["a", "A", "a ", "", None, *"bcdefghijk"]
# Shifts start shortly before midnight and before both DST transitions, with multi-day gaps between them.
SHIFTS = ["03-08 23:00", "03-10 01:00", "03-17 01:00", "11-03 00:30", "11-03 23:20"]
MINUTES_APART = [1, 2, 5, 5, 5, 5, 5, 5, 10, 15, 16, 30, 31]
EDGE_CASE_NUMBERS = [None, math.nan, math.inf, -math.inf, -5.0, 0.0, 1e6, 1e6 + 1, 1e12]

ERROR_MESSAGE = 'said "no"\tto https://feed.example.invalid/v2?key=made-up_1&x=é&key=two&KEY=kept&monkey=kept&key='
BODIES_WITHOUT_ENTRIES = [
    "",
    "<html>\nback soon ?key=made-up\r\n</html>",
    "[]",
    "null",
    json.dumps({"error": ERROR_MESSAGE}),
    json.dumps({"error": "already clean: &key=REDACTED"}),
    json.dumps({"error": None, "bustime-response": {"error": None}}),
    json.dumps({"bustime-response": 5, "error": {"code": 1}}),
    body(),
    body(vehicle=[], routes=[]),
    body(vehicle=None, routes=7, error="busy"),
    body(error=[]),
    body(error={"msg": "lone"}),
    body(error=[{"rt": 1, "msg": "No bus"}, {"msg": "no bus "}, None, "text"]),
    body(vehicle=[{"vid": "cut"}], routes=[{"rt": "cut"}], error=[{"msg": "cut"}])[:-1],
    body(vehicle=[{"vid": "quoted"}], routes=[{"rt": "quoted"}]).replace('"', "'"),
]
EDGE_CASE_FIELDS = {
    "vid": [7, None, ""],
    "tmstmp": [
        None,
        "",
        "20240230 08:00",
        "20240309 24:00",
        "20240309 08:00:30",
        " 20240309 08:00",
        "2024039 8:00",
    ],
    "lat": [None, "", "n/a", " 41.5 ", 41.5, "NaN", "1e1", "41.5d", "-.5"],
    "lon": [None, "Infinity", -87, "+87."],
    "hdg": [None, "12.0", 12, " 12 ", "-3", "99999999999", 12.5, True],
    "spd": [None, "12", "NaN", 12.5, [1], ""],
    "pdist": [None, "12", {"ft": 1}, -1, 0.5],
    "dly": [None, "true", 1],
    "zone": [None, "Bäy\n1", 3],
    "VID": ["other case"],
    "unit": [{"doors": [1, 2]}, [], None, False],
}


def tables(seed: int) -> dict[str, list[dict]]:
    """Generate the rows for every export table, keyed by table name."""
    rng = random.Random(seed)
    readings = _readings(rng)
    runs = _generate_poll_runs(rng)
    raw_vehicles = _generate_raw_vehicles(
        rng, [*rng.sample(readings, 100), *rng.sample(_readings(rng), 400)]
    )
    raw_routes = _generate_raw_routes(rng)
    return {
        "vehicle_readings": readings,
        "raw_vehicles": raw_vehicles[::2],
        "raw_routes": raw_routes,
        "stored_routes": [
            {
                "snapshot_at": at("00:00"),
                "route_id": route,
                "route_name": rng.choice(["Main", "Lake", "", None]),
            }
            for route in ROUTES
            if route != "10"
        ],
        "poll_runs": runs,
        "api_responses": _generate_responses(rng, runs, raw_vehicles[1::2], raw_routes),
    }


def _maybe_edge_case(
    rng: random.Random, default, edge_cases: list, probability: float = 0.05
):
    return rng.choice(edge_cases) if rng.random() < probability else default


def _readings(rng: random.Random) -> list[dict]:
    rows = [
        row
        for vehicle in VEHICLES
        for shift in SHIFTS
        for row in _generate_shift(rng, vehicle, at(shift))
    ]
    # Add enough readings in the latest hour to populate the rankings.
    rows += [
        {**row, "vehicle_timestamp": at(f"11-05 09:{rng.randrange(60):02}")}
        for row in rng.sample(rows, 120)
    ]
    for row in rng.choices(rows, k=200):
        other_row = rng.choice(rows)
        overrides = {
            name: other_row[name]
            for name in rng.sample(list(row)[3:], rng.randrange(3))
        }
        rows.append(
            {
                **row,
                **overrides,
                "ingested_at": row["ingested_at"]
                + timedelta(minutes=rng.choice([0, 0, 5])),
            }
        )
    rng.shuffle(rows)
    return rows


def _generate_shift(rng: random.Random, vehicle: str | None, event_time: datetime):
    route = rng.choice(ROUTES)
    trip = 1
    distance = 0.0
    delayed = False
    for _ in range(rng.randrange(25)):
        event_time += timedelta(minutes=rng.choice(MINUTES_APART))
        distance += rng.choice([0, 0, 22, 66, 1320, 2640, 5280, 5280.5, 11000])
        delayed = _maybe_edge_case(rng, delayed, [True, False], 0.4)
        if rng.random() < 0.15:
            route = _maybe_edge_case(rng, route, ROUTES, 0.2)
            trip = rng.randrange(3)
            distance = 0.0
        yield {
            "ingested_at": event_time
            + timedelta(
                hours=rng.choice([5, 6, 6, 6, 50]),
                microseconds=rng.choice([0, 999_999]),
            ),
            "vehicle_id": vehicle,
            "vehicle_timestamp": _maybe_edge_case(rng, event_time, [None], 0.02),
            "route": route,
            "destination": _maybe_edge_case(rng, "North", ["north", "South", None]),
            "latitude": _maybe_edge_case(
                rng,
                distance / 400_000 - 0.02,
                [None, math.nan, 0.0, 90.0, 91.0, 1e30, 3.0],
            ),
            "longitude": _maybe_edge_case(
                rng, rng.choice([-0.004, 0.0, 0.004]), [None, -180.0, math.inf]
            ),
            "heading_degrees": _maybe_edge_case(rng, 90, [None, -1, 0, 359, 360], 0.2),
            "speed_mph": (
                None
                if route == "3"
                else _maybe_edge_case(rng, float(rng.randrange(30)), [None, 0.25])
            ),
            "pattern_dist_ft": _maybe_edge_case(rng, distance, EDGE_CASE_NUMBERS),
            "is_delayed": (
                None if route == "10" else _maybe_edge_case(rng, delayed, [None])
            ),
            "trip_id": _maybe_edge_case(rng, str(trip), [None, "N/A", "n/a"]),
            "block_id": rng.choice(["B1", "B2", None]),
            "zone": rng.choice(["", "Yard", None]),
        }


def _generate_raw_vehicles(rng: random.Random, readings: list[dict]) -> list[dict]:
    entries = [_generate_entry(rng, row) for row in readings]
    bodies = [
        body(vehicle=entries[start : start + 8], error=[{"rt": "9"}])
        for start in range(8, len(entries), 8)
    ]
    bodies += [
        body(vehicle=entries[0]),
        body(vehicle={}),
        body(vehicle=[entries[1], None, 5, "x", [], entries[2]]),
    ] * 2
    bodies += [
        json.dumps(json.loads(bodies[0]), indent="\t"),
        *BODIES_WITHOUT_ENTRIES,
        "",
        *BODIES_WITHOUT_ENTRIES,
    ]
    ingested_at, rows = at("11-04 23:00"), []
    for raw_json in rng.sample(bodies[::2], len(bodies[::2])) + bodies[1::2]:
        ingested_at += timedelta(
            seconds=rng.choice([0, 0, 150, 225, 225.000001, 375, 90_000])
        )
        endpoint = _maybe_edge_case(rng, "getvehicles", ["GetVehicles"])
        rows.append(
            make_envelope(ingested_at, raw_json, endpoint, rng.choice(["200", None]))
        )
    return (
        rows
        + rows[:4]
        + [
            make_envelope(ingested_at, raw_json)
            for raw_json in BODIES_WITHOUT_ENTRIES
            for _ in range(2)
        ]
    )


def _generate_entry(rng: random.Random, row: dict) -> dict:
    event_time = row["vehicle_timestamp"]
    distance = row["pattern_dist_ft"]
    entry = {
        "vid": row["vehicle_id"],
        "tmstmp": event_time and f"{event_time:%Y%m%d %H:%M}",
        "lat": str(row["latitude"]),
        "lon": str(row["longitude"]),
        "hdg": "90",
        "rt": row["route"],
        "des": row["destination"],
        "pdist": distance if distance is not None and math.isfinite(distance) else None,
        "dly": row["is_delayed"],
        "tatripid": row["trip_id"],
        "load": rng.choice(["LOW", "HALF", "FULL", "full", None]),
    }
    if rng.random() < 0.6:
        field = rng.choice(list(EDGE_CASE_FIELDS))
        entry[field] = rng.choice(EDGE_CASE_FIELDS[field])
    return entry


def _generate_raw_routes(rng: random.Random) -> list[dict]:
    rows = []
    for shift in SHIFTS:
        for minutes in sorted(rng.choices(range(300, 480, 10), k=8)):
            entries = [
                {
                    "rt": route,
                    "rtnm": _maybe_edge_case(rng, "Main", ["Lake", None], 0.2),
                    "rtclr": "#123456",
                }
                for route in [*ROUTES, 4, "5"]
                if rng.random() < 0.9
            ]
            edge_cases = [
                *BODIES_WITHOUT_ENTRIES,
                *[body(routes=entries[0]), body(routes=[{"rtnm": "no id"}])] * 4,
            ]
            raw_json = _maybe_edge_case(rng, body(routes=entries), edge_cases, 0.25)
            for offset in range(rng.choice([1, 2])):
                rows.append(
                    make_envelope(
                        at(shift) + timedelta(minutes=minutes + offset),
                        raw_json,
                        "getroutes",
                    )
                )
    return rows


def _generate_poll_runs(rng: random.Random) -> list[dict]:
    filters = [
        None,
        "",
        " ",
        ",,",
        "1",
        " 1,\t2 , ,1",
        ",".join("1" * 20),
        ",".join(map(str, range(21))),
    ]
    return [
        {
            "run_id": run_id,
            "started_at": at("11-04 22:00") + timedelta(days=rng.randrange(30)),
            "routes_filter": routes_filter,
        }
        for run_id, routes_filter in enumerate(filters)
    ]


def _generate_responses(
    rng: random.Random,
    runs: list[dict],
    raw_vehicles: list[dict],
    raw_routes: list[dict],
) -> list[dict]:
    rows = [
        {
            "run_id": rng.randrange(len(runs) + 1),
            "requested_at": envelope["ingested_at"],
            "endpoint": envelope["endpoint"],
            "requested_routes": rng.choice(
                [None, "1", "1,2,1", ",".join("1" * 10), "20"]
            ),
            "status_code": rng.choice([200, 200, 503, None]),
            "body": _maybe_edge_case(rng, envelope["raw_json"], [None], 0.2),
            "error_message": rng.choice([None, ERROR_MESSAGE]),
        }
        for envelope in raw_vehicles + rng.sample(raw_routes, 10)
    ]
    return rows + rows[:5]
