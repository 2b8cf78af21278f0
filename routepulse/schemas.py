"""Explicit schemas for the feed and the warehouse layers. Schema inference is never used."""

from pyspark.sql.types import StructType

VEHICLES_ENDPOINT = "getvehicles"
ROUTES_ENDPOINT = "getroutes"

POLL_RUN = (
    StructType()
    .add("run_id", "long", nullable=False)
    .add("started_at", "timestamp", nullable=False)
    .add("routes_filter", "string")
)

RESPONSE = (
    StructType()
    .add("run_id", "long", nullable=False)
    .add("requested_at", "timestamp", nullable=False)
    .add("endpoint", "string", nullable=False)
    .add("requested_routes", "string")
    .add("status_code", "integer")
    .add("body", "string")
    .add("error_message", "string")
)

ENVELOPE = (
    StructType()
    .add("ingested_at", "timestamp", nullable=False)
    .add("endpoint", "string", nullable=False)
    .add("http_status", "string")
    .add("raw_json", "string", nullable=False)
)

# Element schemas for the vehicle, route and error arrays a response body may contain, using the feed's field names.
VEHICLE_FIELDS = {
    "vid": "string",
    "tmstmp": "string",
    "lat": "string",
    "lon": "string",
    "hdg": "string",
    "rt": "string",
    "des": "string",
    "spd": "double",
    "pdist": "double",
    "dly": "boolean",
    "tatripid": "string",
    "tablockid": "string",
    "zone": "string",
}
VEHICLE_ENTRY = (
    "struct<"
    + ", ".join(f"{name}: {data_type}" for name, data_type in VEHICLE_FIELDS.items())
    + ">"
)
ROUTE_ENTRY = "struct<rt: string, rtnm: string, rtclr: string, rtdd: string>"
ERROR_ENTRY = "struct<rt: string, msg: string>"

POSITION = (
    StructType()
    .add("ingested_at", "timestamp")
    .add("vehicle_id", "string")
    .add("vehicle_timestamp", "timestamp")
    .add("route", "string")
    .add("destination", "string")
    .add("latitude", "double")
    .add("longitude", "double")
    .add("heading_degrees", "integer")
    .add("speed_mph", "double")
    .add("pattern_dist_ft", "double")
    .add("is_delayed", "boolean")
    .add("trip_id", "string")
    .add("block_id", "string")
    .add("zone", "string")
)
POSITION_KEY = ("vehicle_id", "vehicle_timestamp")

ROUTE = (
    StructType()
    .add("snapshot_at", "timestamp")
    .add("route_id", "string")
    .add("route_name", "string")
    .add("route_color", "string")
    .add("route_display", "string")
)

ROUTE_PERFORMANCE = (
    StructType()
    .add("hour", "timestamp")
    .add("route", "string")
    .add("route_name", "string")
    .add("route_color", "string")
    .add("observation_count", "long")
    .add("unique_vehicles", "long")
    .add("avg_speed_mph", "double")
    .add("median_speed_mph", "double")
    .add("delay_rate_pct", "double")
    .add("delayed_obs_count", "long")
)

HANDOVER = StructType(
    [POSITION[name] for name in (*POSITION_KEY, "pattern_dist_ft")]
).add("next_hour", "timestamp")

CYCLE = (
    StructType()
    .add("load_id", "string")
    .add("finished_at", "timestamp")
    .add("envelopes_landed", "long")
    .add("positions_inserted", "long")
    .add("gold_rows", "long")
    .add("gold_rows_changed", "long")
    .add("as_of_hour", "timestamp")
    .add("routes_active", "long")
    .add("total_buses", "long")
    .add("network_avg_speed_mph", "double")
    .add("network_delay_rate_pct", "double")
)

DELAY_FLAG = StructType(
    [POSITION[name] for name in (*POSITION_KEY, "route", "is_delayed")]
)

DELAY_ALERT = (
    StructType()
    .add("route", "string")
    .add("window_start", "timestamp")
    .add("window_end", "timestamp")
    .add("observation_count", "long")
    .add("delayed_obs_count", "long")
)

SIGHTING = StructType([POSITION[name] for name in POSITION_KEY])

SERVICE_SESSION = (
    StructType()
    .add("vehicle_id", "string")
    .add("session_start", "timestamp")
    .add("session_end", "timestamp")
    .add("readings", "long")
    .add("load_id", "string")
)
