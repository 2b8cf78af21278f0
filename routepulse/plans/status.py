"""Status reports for validating each warehouse layer after a refresh."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routepulse.sources.warehouse import Warehouse
from routepulse.transforms import reports


def read_latest_gold_hour(warehouse: Warehouse) -> DataFrame:
    """Return the gold rows for the latest hour, listing and reading only the latest day's files."""
    return reports.latest_hour(warehouse.performance.read_newest_day())


def table_status(warehouse: Warehouse) -> DataFrame:
    """Return the row count and latest timestamp for each of the five layer tables."""
    tables = {
        "raw_vehicles": (warehouse.raw_vehicles, "ingested_at"),
        "raw_routes": (warehouse.raw_routes, "ingested_at"),
        "positions": (warehouse.positions, "vehicle_timestamp"),
        "routes": (warehouse.routes, "snapshot_at"),
        "gold": (warehouse.performance, "hour"),
    }
    summaries = (
        table.read().agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.max(time_col).alias("newest"),
        )
        for name, (table, time_col) in tables.items()
    )
    return reduce(DataFrame.unionByName, summaries)


def build_layer_reports(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Build summary reports for the raw, staged and gold tables, keyed by report name."""
    latest_hour = read_latest_gold_hour(warehouse)
    return {
        "table_status": table_status(warehouse),
        "ingestion_summary": reports.ingestion_summary(warehouse.raw_vehicles.read()),
        "snapshot_history": reports.snapshot_history(warehouse.raw_routes.read()),
        "route_profile": reports.route_profile(warehouse.positions.read()),
        "route_listing": reports.route_listing(warehouse.routes.read()),
        "slowest_routes": reports.slowest_routes(latest_hour),
        "most_delayed_routes": reports.most_delayed_routes(latest_hour, limit=10),
        "network_trend": reports.network_trend(warehouse.performance.read()),
    }
