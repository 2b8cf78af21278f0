"""SQL fragments shared by the DuckDB queries in this package. All output timestamps are timezone-naive UTC."""

from routepulse import schemas


def with_utc_timestamps(table: str, *timestamp_columns: str) -> str:
    """Build a subquery that converts the given columns to timezone-naive UTC timestamps."""
    replacements = ", ".join(
        f"make_timestamp(epoch_us({column})) AS {column}"
        for column in timestamp_columns
    )
    return f"(SELECT * REPLACE ({replacements}) FROM {table})"


READINGS = with_utc_timestamps("vehicle_readings", "ingested_at", "vehicle_timestamp")
RAW_VEHICLES = with_utc_timestamps("raw_vehicles", "ingested_at")
RAW_ROUTES = with_utc_timestamps("raw_routes", "ingested_at")
RESPONSES = with_utc_timestamps("api_responses", "requested_at")
POLL_RUNS = with_utc_timestamps("poll_runs", "started_at")

BY_VEHICLE = "(PARTITION BY vehicle_id ORDER BY vehicle_timestamp NULLS FIRST)"
HAS_FIX = "(abs(latitude) <= 90 AND abs(longitude) <= 180 AND NOT (latitude = 0 AND longitude = 0))"


def ascending(*columns: str) -> str:
    """Build an ascending ORDER BY list with nulls first."""
    return ", ".join(f"{column} NULLS FIRST" for column in columns)


def discrete_quantile(column: str, numerator: int, denominator: int) -> str:
    """Build a nearest-rank quantile aggregate: rank ceil(n * numerator / denominator) of n non-null values."""
    rank = f"(count({column}) * {numerator} + {denominator - 1}) // {denominator}"
    return f"(list({column} ORDER BY {column}) FILTER ({column} IS NOT NULL))[{rank}]"


def redact_access_keys(expr: str) -> str:
    """Build an expression that redacts API access keys from a string."""
    return rf"regexp_replace({expr}, '([?&]key=)[A-Za-z0-9_-]+', '\1REDACTED', 'g')"


def landed_envelopes(endpoint: str, ingested_at: str) -> str:
    """Build a subquery that converts an endpoint's captured API responses to envelopes."""
    error_json = f"""json_object('error', {redact_access_keys("coalesce(error_message, '')")})::VARCHAR"""
    return f"""(
        SELECT {ingested_at} AS ingested_at, endpoint, coalesce(status_code::VARCHAR, 'unknown') AS http_status,
               coalesce(body, {error_json}) AS raw_json
        FROM {RESPONSES} LEFT JOIN {POLL_RUNS} USING (run_id) WHERE endpoint = '{endpoint}')"""


LANDED_VEHICLES = landed_envelopes("getvehicles", "coalesce(started_at, requested_at)")
LANDED_ROUTES = landed_envelopes("getroutes", "requested_at")


def with_json_items(envelopes: str, array_field: str) -> str:
    """Build a subquery that adds ``doc`` (the body, if valid JSON) and ``items`` (the entries of ``array_field``)."""
    path = f'$."bustime-response".{array_field}'
    return f"""(
        SELECT *, CASE json_type(doc, '{path}') WHEN 'ARRAY' THEN json_extract(doc, '{path}[*]')
                  WHEN 'OBJECT' THEN [json_extract(doc, '{path}')] ELSE [] END AS items
        FROM (SELECT *, CASE WHEN json_valid(raw_json) THEN raw_json END AS doc FROM {envelopes}))"""


def entries(envelopes: str, array_field: str) -> str:
    """Build a subquery that explodes each envelope's ``array_field`` into one ``entry`` row per element."""
    return f"""(
        SELECT ingested_at, generate_subscripts(items, 1) - 1 AS pos, unnest(items) AS entry
        FROM {with_json_items(envelopes, array_field)})"""


def _cast_field(field: str, pattern: str, cast_template: str) -> str:
    raw_value = f"(entry->>'{field}')"
    return f"CASE WHEN regexp_full_match({raw_value}, '{pattern}') THEN {cast_template.format(raw_value)} END"


_NUMBER_PATTERN = r"\s*[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?\s*"
TYPED_FIELDS = {
    "tmstmp": _cast_field(
        "tmstmp", r"\d{8} \d\d:\d\d", "try_strptime({}, '%Y%m%d %H:%M')"
    ),
    "lat": _cast_field("lat", _NUMBER_PATTERN, "try_cast({} AS DOUBLE)"),
    "lon": _cast_field("lon", _NUMBER_PATTERN, "try_cast({} AS DOUBLE)"),
    "hdg": _cast_field("hdg", r"\s*[-+]?\d+\s*", "try_cast({} AS INTEGER)"),
}


def parse_envelopes(envelopes: str, extra_columns: str = "") -> str:
    """Build a subquery that parses vehicle envelopes into typed readings, plus ``extra_columns`` from ``entry``."""
    number_sql = "CASE WHEN json_type(entry, '$.{0}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (entry->>'{0}')::DOUBLE END"
    return f"""(
        SELECT ingested_at, entry->>'vid' AS vehicle_id, {TYPED_FIELDS["tmstmp"]} AS vehicle_timestamp,
               entry->>'rt' AS route, entry->>'des' AS destination,
               {TYPED_FIELDS["lat"]} AS latitude, {TYPED_FIELDS["lon"]} AS longitude,
               {TYPED_FIELDS["hdg"]} AS heading_degrees,
               {number_sql.format("spd")} AS speed_mph, {number_sql.format("pdist")} AS pattern_dist_ft,
               CASE WHEN json_type(entry, '$.dly') = 'BOOLEAN' THEN (entry->>'dly') = 'true' END AS is_delayed,
               entry->>'tatripid' AS trip_id, entry->>'tablockid' AS block_id, entry->>'zone' AS "zone", {extra_columns}
        FROM {entries(envelopes, "vehicle")})"""


def deduplicate(readings: str) -> str:
    """Build a subquery that keeps the first reading per vehicle and timestamp, ordered by all position columns."""
    order_by = ascending(*(f'"{name}"' for name in schemas.POSITION.fieldNames()))
    return f"""(
        SELECT * FROM {readings}
        QUALIFY row_number() OVER (PARTITION BY vehicle_id, vehicle_timestamp ORDER BY {order_by}) = 1)"""


POSITIONS = deduplicate(READINGS)
IDENTIFIED_POSITIONS = f"(SELECT * FROM {POSITIONS} WHERE vehicle_id IS NOT NULL AND vehicle_timestamp IS NOT NULL)"


def merged(envelopes: str) -> str:
    """Build a subquery for an insert-only merge of the envelopes' positions into the exported positions."""
    return f"""(
        SELECT * FROM (
            SELECT *, 0 AS arrival FROM {POSITIONS} UNION ALL SELECT *, 1 FROM {deduplicate(parse_envelopes(envelopes))})
        QUALIFY arrival = min(arrival) OVER (PARTITION BY vehicle_id, vehicle_timestamp))"""


def newest(envelopes: str) -> str:
    """Build a subquery that selects the most recently ingested envelope."""
    return f"(SELECT ingested_at, raw_json FROM {envelopes} ORDER BY ingested_at DESC, raw_json LIMIT 1)"


def route_rows(envelopes: str) -> str:
    """Build a subquery that parses route snapshots into route dimension rows."""
    return f"""(
        SELECT ingested_at AS snapshot_at, entry->>'rt' AS route_id, entry->>'rtnm' AS route_name,
               entry->>'rtclr' AS route_color, entry->>'rtdd' AS route_display
        FROM {entries(envelopes, "routes")})"""


SNAPSHOTS_WITH_IDS = f"""(
    SELECT ingested_at, raw_json FROM {with_json_items(RAW_ROUTES, "routes")}
    WHERE len([item FOR item IN items IF (item->>'rt') IS NOT NULL]) > 0)"""


def speeds(positions: str, time_column: str = "vehicle_timestamp") -> str:
    """Build a subquery that adds each position's derived speed, in mph and in whole ``tenths`` of a mph."""
    return f"""(
        SELECT *, CASE WHEN pattern_dist_ft > prev_pdist AND isfinite(pattern_dist_ft - prev_pdist)
                       THEN pattern_dist_ft - prev_pdist END AS pdist_delta_ft,
               date_diff('second', prev_tmstmp, {time_column}) AS time_delta_sec,
               floor(pdist_delta_ft * 36000 / (5280 * nullif(time_delta_sec, 0)) + 0.5) AS tenths,
               tenths / 10 AS derived_speed_mph
        FROM (SELECT *, lag(pattern_dist_ft) OVER bus AS prev_pdist, lag({time_column}) OVER bus AS prev_tmstmp
              FROM {positions}
              WINDOW bus AS (PARTITION BY vehicle_id ORDER BY {ascending(time_column, "vehicle_timestamp")})))"""


SPEEDS = speeds(IDENTIFIED_POSITIONS)
MEDIAN_SPEED = discrete_quantile("derived_speed_mph", 1, 2)

# Convert US/Central to UTC: add five hours (CDT) if that round-trips to the same local time, otherwise six (CST).
CENTRAL_INSTANT = """vehicle_timestamp + CASE
    WHEN timezone('US/Central', timezone('UTC', vehicle_timestamp + INTERVAL 5 HOUR)) = vehicle_timestamp
    THEN INTERVAL 5 HOUR ELSE INTERVAL 6 HOUR END"""


def mean_of_tenths(column: str) -> str:
    """Build an aggregate that averages one-decimal values to one decimal place using integer arithmetic."""
    return f"((2 * sum(round({column} * 10)::HUGEINT) + count({column})) // (2 * count({column}))) / 10"


def hourly_metrics(positions: str) -> str:
    """Build a subquery that aggregates metrics per hour and route, without route dimension attributes."""
    return f"""(
        SELECT date_trunc('hour', vehicle_timestamp) AS "hour", route, count(*) AS observation_count,
               count(DISTINCT vehicle_id) AS unique_vehicles, {mean_of_tenths("derived_speed_mph")} AS avg_speed_mph,
               {MEDIAN_SPEED} AS median_speed_mph,
               ((2000 * count(*) FILTER (is_delayed) + count(*)) // (2 * count(*))) / 10 AS delay_rate_pct,
               count(*) FILTER (is_delayed) AS delayed_obs_count
        FROM {speeds(positions)} GROUP BY ALL)"""


def gold(positions: str, routes: str) -> str:
    """Build the gold table subquery by left-joining hourly metrics to the route dimension."""
    return f"""(
        SELECT "hour", route, route_name, route_color, f.* EXCLUDE ("hour", route)
        FROM {hourly_metrics(positions)} f LEFT JOIN {routes} r ON route = route_id)"""


GOLD = gold(POSITIONS, "stored_routes")

WITH_MOVES = f"""(
    SELECT *, coalesce(seconds <= 900 AND same_way AND least(from_ft, pattern_dist_ft) >= 0
                       AND pattern_dist_ft <= 1e6 AND gain BETWEEN 0 AND 100 * seconds, false) AS is_move
    FROM (SELECT *, lag(vehicle_timestamp) OVER bus AS started, lag(pattern_dist_ft) OVER bus AS from_ft,
                 route = lag(route) OVER bus AND destination = lag(destination) OVER bus AS same_way,
                 date_diff('second', started, vehicle_timestamp) AS seconds, pattern_dist_ft - from_ft AS gain
          FROM {IDENTIFIED_POSITIONS} WINDOW bus AS {BY_VEHICLE}))"""
MOVES = f"(SELECT * FROM {WITH_MOVES} WHERE is_move)"


def with_run_number(readings: str, column: str, max_gap_sec: int) -> str:
    """Build a subquery that sessionizes each vehicle's readings and adds a ``run`` number.

    A new run starts when ``column`` changes or the gap between readings exceeds ``max_gap_sec``.
    """
    return f"""(
        SELECT *, sum(opens) OVER {BY_VEHICLE} AS run
        FROM (SELECT *, CASE WHEN {column} IS NOT DISTINCT FROM lag({column}) OVER bus
                              AND date_diff('second', lag(vehicle_timestamp) OVER bus, vehicle_timestamp)
                                  <= {max_gap_sec} THEN 0 ELSE 1 END AS opens
              FROM {readings} WINDOW bus AS {BY_VEHICLE}))"""
