"""Passenger load metrics, based on a field that the feed added after the position schema was declared."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routepulse.functions.numbers import percent_true
from routepulse.functions.payloads import entries, to_reading_time
from routepulse.functions.times import hour_of
from routepulse.operators.dedupe import deduplicate_by_key
from routepulse.transforms.positions import filter_identified

# The feed's values for a bus's passenger load.
LOAD_LEVELS = ("LOW", "HALF", "FULL")

_VEHICLE_SCHEMA = "struct<vid: string, tmstmp: string, rt: string, load: string>"


def hourly_crowding(raw_vehicles: DataFrame) -> DataFrame:
    """Count readings at each load level per route and hour, and compute the percentage that were full.

    The raw layer retains full response bodies, so the field's entire history is available without a staging
    backfill. Deduplication keeps the first report. Unrecognized load values count as ``other_readings``.
    """
    load_reports = (
        raw_vehicles.select(
            "ingested_at", F.inline(entries("raw_json", "vehicle", _VEHICLE_SCHEMA))
        )
        .filter(F.col("load").isNotNull())
        .withColumn("tmstmp", to_reading_time(F.col("tmstmp")))
        .toDF("ingested_at", "vehicle_id", "vehicle_timestamp", "route", "load")
    )
    return (
        deduplicate_by_key(
            filter_identified(load_reports), ["vehicle_timestamp", "vehicle_id"]
        )
        .groupBy("route", hour_of("vehicle_timestamp").alias("hour"))
        .agg(
            *(
                F.count_if(F.col("load") == level).alias(f"{level.lower()}_readings")
                for level in LOAD_LEVELS
            ),
            F.count_if(~F.col("load").isin(*LOAD_LEVELS)).alias("other_readings"),
            percent_true(F.col("load") == "FULL").alias("full_pct"),
        )
    )
