"""Table definitions for the raw, stage and gold layers."""

import uuid

from pyspark.sql import SparkSession

from routepulse import schemas
from routepulse.sources.daily import DailyTable
from routepulse.sources.folders import qualify_path
from routepulse.sources.logs import LoadTable, LogTable
from routepulse.sources.scratch import new_scratch_path
from routepulse.sources.tables import Namespace, Table


class Warehouse:
    """Registry of the tables shared by all jobs. Tables are created lazily on first write.

    Table data and metadata are stored under ``root``/schema/table. ``root`` defaults to Spark's warehouse
    directory and ``catalog`` to the session's current catalog.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        catalog: str | None = None,
        raw_schema: str = "raw",
        stage_schema: str = "stage",
        gold_schema: str = "gold",
        file_format: str = "parquet",
    ):
        if raw_schema.lower() == stage_schema.lower():
            raise ValueError(
                "The raw and stage schemas must differ: both have a table named bus_routes"
            )
        self.spark = spark
        self.root = qualify_path(
            spark, root or spark.conf.get("spark.sql.warehouse.dir")
        ).rstrip("/")
        catalog = catalog or spark.catalog.currentCatalog()
        self.raw, self.stage, self.gold = (
            Namespace(spark, catalog, schema, f"{self.root}/{schema}", file_format)
            for schema in (raw_schema, stage_schema, gold_schema)
        )

        self.raw_vehicles = LoadTable(
            self.raw, "bus_vehicles", schemas.ENVELOPE, "ingested_at"
        )
        self.raw_routes = LoadTable(
            self.raw, "bus_routes", schemas.ENVELOPE, "ingested_at"
        )
        self.positions = LogTable(
            self.stage, "bus_vehicle_positions", schemas.POSITION, "vehicle_timestamp"
        )
        self.routes = Table(self.stage, "bus_routes", schemas.ROUTE)
        self.performance = DailyTable(
            self.gold, "agg_route_performance", schemas.ROUTE_PERFORMANCE, "hour"
        )

        self.quarantine = Table(self.stage, "rejected_values")
        self.route_history = Table(self.stage, "bus_route_history")
        self.handovers = DailyTable(
            self.gold, "hour_handovers", schemas.HANDOVER, "next_hour"
        )
        self.scorecard = Table(self.gold, "daily_route_scorecard")
        self.cycle_log = LogTable(
            self.gold, "refresh_cycles", schemas.CYCLE, "finished_at"
        )
        self.speed_sketches = Table(self.gold, "daily_speed_sketches")
        self.vehicle_sketches = Table(self.gold, "hourly_vehicle_sketches")

        # Streaming output tables, and the state tables in which their streams track processed readings.
        self.last_positions = DailyTable(
            self.gold, "last_positions", schemas.POSITION, "vehicle_timestamp"
        )
        self.delay_alerts = DailyTable(
            self.gold, "delay_alerts", schemas.DELAY_ALERT, "window_start"
        )
        self.service_sessions = DailyTable(
            self.gold, "service_sessions", schemas.SERVICE_SESSION, "session_end"
        )
        self.delay_flags = LogTable(
            self.stage, "delay_flags", schemas.DELAY_FLAG, "vehicle_timestamp"
        )
        self.sightings = LogTable(
            self.stage, "sightings", schemas.SIGHTING, "vehicle_timestamp"
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Return a new, empty warehouse under the checkpoint directory, with unique schema names."""
        suffix = uuid.uuid4().hex[:12]
        return cls(
            spark,
            root=new_scratch_path(spark, "warehouse"),
            raw_schema=f"raw_{suffix}",
            stage_schema=f"stage_{suffix}",
            gold_schema=f"gold_{suffix}",
        )
