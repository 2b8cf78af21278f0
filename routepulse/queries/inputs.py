"""Input readers and warehouse setup shared by the predefined jobs."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from routepulse import schemas
from routepulse.operators.dedupe import reduce_in_partitions
from routepulse.operators.parallelism import run_concurrently, repartition_small_scan
from routepulse.sources.feed import read_feed
from routepulse.sources.warehouse import Warehouse
from routepulse.transforms.positions import columns_through, first_readings

# Load IDs for ingesting exported envelopes and newly captured responses.
EXPORT_LOAD_ID = "export"
CAPTURE_LOAD_ID = "capture"

IMPORTABLE_EXPORTS = ("raw_vehicles", "raw_routes", "vehicle_readings", "stored_routes")


def read_positions(
    spark: SparkSession, data_dir: str | Warehouse, through: str | None = None
) -> DataFrame:
    """Read positions deduplicated by vehicle and timestamp, with columns up to and including ``through``."""
    readings = read_feed(spark, data_dir, "vehicle_readings").select(
        *columns_through(through)
    )
    if isinstance(data_dir, Warehouse):
        return readings
    return reduce_in_partitions(
        readings,
        ["vehicle_timestamp", "vehicle_id"],
        partial(first_readings, through=through),
    )


def read_vehicle_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the exported vehicle envelopes, repartitioning small scans to parse the bodies in parallel."""
    return repartition_small_scan(read_feed(spark, data_dir, "raw_vehicles"))


def import_exports(
    warehouse: Warehouse, data_dir: str, *exports: str, load_id: str = EXPORT_LOAD_ID
) -> None:
    """Idempotently load the named exports into their original tables. Different exports need a new ``load_id``."""
    writers = {
        "raw_vehicles": lambda df: warehouse.raw_vehicles.append_once(df, load_id),
        "raw_routes": lambda df: warehouse.raw_routes.append_once(df, load_id),
        "vehicle_readings": lambda df: warehouse.positions.insert_new(
            df, schemas.POSITION_KEY, first_readings
        ),
        "stored_routes": warehouse.routes.replace,
    }
    spark = warehouse.spark
    run_concurrently(
        spark,
        lambda export: writers[export](read_feed(spark, data_dir, export)),
        exports,
    )


def create_scratch_warehouse(
    spark: SparkSession, data_dir: str, *exports: str
) -> Warehouse:
    """Create a scratch warehouse seeded with the named exports."""
    warehouse = Warehouse.scratch(spark)
    import_exports(warehouse, data_dir, *exports)
    return warehouse
