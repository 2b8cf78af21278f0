"""Reader for Parquet exports from the poller and from earlier refreshes."""

from pyspark.sql import DataFrame, SparkSession

from routepulse import schemas
from routepulse.sources.warehouse import Warehouse

FEED_TABLES = {
    "poll_runs": schemas.POLL_RUN,
    "api_responses": schemas.RESPONSE,
    "raw_vehicles": schemas.ENVELOPE,
    "raw_routes": schemas.ENVELOPE,
    "vehicle_readings": schemas.POSITION,
    "stored_routes": schemas.ROUTE,
}


def read_feed(spark: SparkSession, source: str | Warehouse, table: str) -> DataFrame:
    """Read ``source``/``table``.parquet, a file or a folder of files, with its declared schema.

    If ``source`` is a warehouse, read the corresponding warehouse table instead.
    """
    if not isinstance(source, Warehouse):
        return spark.read.schema(FEED_TABLES[table]).parquet(
            f"{source}/{table}.parquet"
        )
    warehouse_tables = {
        "raw_vehicles": source.raw_vehicles,
        "raw_routes": source.raw_routes,
        "vehicle_readings": source.positions,
        "stored_routes": source.routes,
    }
    if table not in warehouse_tables:
        raise ValueError(f"A warehouse does not keep {table}; name a folder of exports")
    return warehouse_tables[table].read().select(*FEED_TABLES[table].fieldNames())
