"""Helpers for building small inline test datasets."""

import json
from datetime import datetime, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from routepulse import schemas
from routepulse.sources.feed import FEED_TABLES


def at(time: str | datetime | None) -> datetime | None:
    """Parse "08:05" or "01-03 08:05" as a UTC datetime in 2024. The date defaults to 1 January."""
    if not isinstance(time, str):
        return time
    return datetime.fromisoformat(
        f"2024-{time if ' ' in time else '01-01 ' + time}"
    ).replace(tzinfo=timezone.utc)


def make_reading(
    vehicle,
    time,
    distance=None,
    route="22",
    delayed=None,
    ingested="00:00",
    **overrides,
) -> dict:
    return {
        "ingested_at": at(ingested),
        "vehicle_id": vehicle,
        "vehicle_timestamp": at(time),
        "route": route,
        "pattern_dist_ft": distance,
        "is_delayed": delayed,
        **overrides,
    }


def entry(vehicle, time, distance=None, route="22", **overrides) -> dict:
    """Build a vehicle entry in the feed's raw format."""
    return {
        "vid": vehicle,
        "tmstmp": time and f"{at(time):%Y%m%d %H:%M}",
        "pdist": distance,
        "rt": route,
        **overrides,
    }


def body(**fields) -> str:
    return json.dumps({"bustime-response": fields})


def make_envelope(time, raw_json: str, endpoint="getvehicles", status="200") -> dict:
    return {
        "ingested_at": at(time),
        "endpoint": endpoint,
        "http_status": status,
        "raw_json": raw_json,
    }


def make_snapshot(time, **route_names) -> dict:
    """Build a route list envelope. For example, ``r22="Main"`` adds route 22 with the name "Main"."""
    routes = [{"rt": key[1:], "rtnm": name} for key, name in route_names.items()]
    return make_envelope(time, body(routes=routes), "getroutes")


def route(route_id, name, color=None) -> dict:
    return {
        "snapshot_at": at("00:00"),
        "route_id": route_id,
        "route_name": name,
        "route_color": color,
    }


def make_df(
    spark: SparkSession, rows: list[dict], schema: StructType = schemas.POSITION
) -> DataFrame:
    return spark.createDataFrame(_to_arrow(rows, schema))


def values(df: DataFrame, *columns: str) -> list:
    """Collect rows as tuples, or as scalars for a single column. Timestamps are returned in UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    column_values = [column.to_pylist() for column in table.columns]
    return column_values[0] if len(column_values) == 1 else list(zip(*column_values))


def write_exports(output_dir: Path, **tables: list[dict]) -> str:
    """Write every export table as Parquet and return the directory path. Omitted tables are written empty."""
    for name, schema in FEED_TABLES.items():
        pq.write_table(
            _to_arrow(tables.get(name, []), schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def _to_arrow(rows: list[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(schema.toNullable()))
