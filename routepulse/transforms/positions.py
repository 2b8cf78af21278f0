"""Parse raw vehicle envelopes into typed readings and deduplicate to one position per vehicle and timestamp."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from routepulse import schemas
from routepulse.functions.payloads import (
    entries,
    is_json_string,
    quote_numbers,
    to_integer,
    to_number,
    to_reading_time,
)
from routepulse.functions.times import wall_time_to_instant
from routepulse.operators.dedupe import (
    repartition_by_key_range,
    deduplicate_by_key,
    pre_reduce_hot_keys,
)

# Converters for the timestamp and numeric fields that the feed sends as strings.
_CONVERTERS = {
    "tmstmp": to_reading_time,
    "lat": to_number,
    "lon": to_number,
    "hdg": to_integer,
}

# Maps each position column to its source field in the feed.
_SOURCE_FIELDS = {
    "vehicle_id": "vid",
    "vehicle_timestamp": "tmstmp",
    "route": "rt",
    "destination": "des",
    "latitude": "lat",
    "longitude": "lon",
    "heading_degrees": "hdg",
    "speed_mph": "spd",
    "pattern_dist_ft": "pdist",
    "is_delayed": "dly",
    "trip_id": "tatripid",
    "block_id": "tablockid",
    "zone": "zone",
}


def flatten_vehicles(
    raw_vehicles: DataFrame, entry_schema: str = schemas.VEHICLE_ENTRY
) -> DataFrame:
    """Explode each envelope's vehicle list into rows of ``ingested_at``, array index ``pos`` and ``entry``."""
    vehicles = entries("raw_json", "vehicle", entry_schema)
    return raw_vehicles.select(
        "ingested_at", F.posexplode(vehicles).alias("pos", "entry")
    )


def parse_readings(
    raw_vehicles: DataFrame, source_time_zone: str | None = None
) -> DataFrame:
    """Parse envelopes into typed readings, one per vehicle per poll. Unparseable values become null.

    Feed timestamps have no time zone and are kept as wall-clock times. Pass ``source_time_zone``
    to convert them to UTC instants.
    """
    return flatten_vehicles(raw_vehicles).select(*_position_columns(source_time_zone))


def extract_undeclared_field(
    raw_vehicles: DataFrame, field: str, source_time_zone: str | None = None
) -> DataFrame:
    """Return the typed readings where the undeclared ``field`` is a string, with that string as ``value``."""
    if not field.isidentifier() or field.lower() in schemas.VEHICLE_FIELDS:
        raise ValueError(f"{field!r} is not the name of an undeclared field")
    value = F.col("entry")[field]
    return (
        flatten_vehicles(
            raw_vehicles,
            f"{schemas.VEHICLE_ENTRY.removesuffix('>')}, `{field}`: variant>",
        )
        .filter(is_json_string(value))
        .select(
            *_position_columns(source_time_zone), value.cast("string").alias("value")
        )
    )


def with_field_value(
    positions: DataFrame, field_values: DataFrame, output_col: str
) -> DataFrame:
    """Add ``output_col`` with the minimum matching value from ``extract_undeclared_field``, or null if none.

    Rows match on all position columns. Both inputs are scanned more than once, but are sorted
    together in a single shuffle.
    """
    position_cols = schemas.POSITION.fieldNames()
    value_count = field_values.count()
    field_values = pre_reduce_hot_keys(
        field_values,
        value_count,
        position_cols,
        lambda df: deduplicate_by_key(df, position_cols),
    )
    combined = positions.unionByName(
        field_values.withColumnRenamed("value", "_sent"), allowMissingColumns=True
    )
    reading_window = Window.partitionBy(
        *dict.fromkeys([*schemas.POSITION_KEY, *position_cols])
    )
    return (
        repartition_by_key_range(
            combined,
            value_count + positions.count(),
            ["vehicle_timestamp", "vehicle_id", "ingested_at"],
        )
        .withColumn(output_col, F.min("_sent").over(reading_window))
        .filter(F.col("_sent").isNull())
        .drop("_sent")
    )


def _position_columns(source_time_zone: str | None) -> list[Column]:
    entry = F.col("entry")
    typed_cols = {
        name: _CONVERTERS[field](entry[field]) if field in _CONVERTERS else entry[field]
        for name, field in _SOURCE_FIELDS.items()
    }
    if source_time_zone is not None:
        typed_cols["vehicle_timestamp"] = wall_time_to_instant(
            typed_cols["vehicle_timestamp"], source_time_zone
        )
    return [
        F.col("ingested_at"),
        *(column.alias(name) for name, column in typed_cols.items()),
    ]


def find_untypable_values(raw_vehicles: DataFrame) -> DataFrame:
    """Return one row per non-null value that ``parse_readings`` would convert to null, preserving its raw text."""
    entry = F.col("entry")
    parse_failures = [
        F.when(
            entry[field].isNotNull() & convert(entry[field]).isNull(),
            F.struct(F.lit(field).alias("field"), entry[field].alias("raw_value")),
        )
        for field, convert in _CONVERTERS.items()
    ]
    quoted = raw_vehicles.withColumn("raw_json", quote_numbers("raw_json", _CONVERTERS))
    return flatten_vehicles(quoted).select(
        "ingested_at",
        "pos",
        entry["vid"].alias("vehicle_id"),
        F.inline(F.array_compact(F.array(*parse_failures))),
    )


def first_readings(readings: DataFrame, through: str | None = None) -> DataFrame:
    """Deduplicate by vehicle and timestamp, keeping the earliest ingested reading, or the smallest row on a tie.

    ``through`` names the last column the caller needs. Later columns only break ties between
    readings that match on all earlier ones, so pruning them does not change the result.
    """
    # Timestamp is the leading key because it resolves sort comparisons sooner.
    return deduplicate_by_key(
        readings.select(*columns_through(through)), ["vehicle_timestamp", "vehicle_id"]
    )


def columns_through(last_col: str | None) -> list[str]:
    """Return the position columns in schema order, up to and including ``last_col``, or all of them if None."""
    names = schemas.POSITION.fieldNames()
    return names if last_col is None else names[: names.index(last_col) + 1]


def filter_identified(readings: DataFrame) -> DataFrame:
    """Keep readings with a non-null vehicle id and timestamp."""
    return readings.filter(
        F.col("vehicle_id").isNotNull() & F.col("vehicle_timestamp").isNotNull()
    )


def get_latest_readings(readings: DataFrame) -> DataFrame:
    """Return the latest reading for each vehicle, breaking ties the same way as staging."""
    return deduplicate_by_key(
        filter_identified(readings),
        ["vehicle_id"],
        first_by=-F.unix_micros("vehicle_timestamp"),
    )
