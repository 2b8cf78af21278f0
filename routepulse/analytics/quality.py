"""Data quality checks for records that staging drops and suspect records that it accepts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from routepulse import schemas
from routepulse.analytics.moves import MAX_GAP_SEC
from routepulse.functions.geo import great_circle_miles, has_fix
from routepulse.functions.numbers import is_finite
from routepulse.functions.times import (
    HOUR_SEC,
    POLL_INTERVAL_SEC,
    day_of,
    hour_of,
    add_seconds,
    wall_time_to_instant,
)
from routepulse.operators.joins import join_null_safe
from routepulse.operators.neighbours import with_adjacent_rows, with_previous
from routepulse.transforms.performance import compute_hourly_metrics
from routepulse.transforms.positions import filter_identified
from routepulse.transforms.speed import with_speed

# Well above the error margin of a GPS fix.
_MIN_MOVEMENT_MILES = 0.1


def find_ignored_corrections(readings: DataFrame) -> DataFrame:
    """Find positions received in multiple versions and list the columns that differ between them.

    Both steps are aggregations, so a position can have any number of duplicates and versions.
    """
    value_cols = [
        name
        for name in schemas.POSITION.fieldNames()
        if name not in ("ingested_at", *schemas.POSITION_KEY)
    ]

    def has_multiple_values(col_name: str) -> Column:
        # Comparing 64-bit hashes handles nulls and avoids the sort that aggregating strings would require.
        return F.min(F.xxhash64(col_name)) != F.max(F.xxhash64(col_name))

    versions = (
        filter_identified(readings)
        .groupBy(*schemas.POSITION_KEY, *value_cols)
        .agg(
            F.count("*").alias("copies"),
            F.min("ingested_at").alias("first"),
            F.max("ingested_at").alias("last"),
        )
    )
    return (
        versions.groupBy(*schemas.POSITION_KEY)
        .agg(
            F.sum("copies").alias("copies"),
            F.count("*").alias("versions"),
            F.min("first").alias("first_ingested_at"),
            F.max("last").alias("last_ingested_at"),
            F.concat_ws(
                ",", *(F.when(has_multiple_values(name), name) for name in value_cols)
            ).alias("changed_columns"),
        )
        .filter(F.col("versions") > 1)
    )


def daily_quality(readings: DataFrame, routes: DataFrame) -> DataFrame:
    """Count the readings that fail each data quality check, per ingestion day."""
    pass_conditions = {
        "missing_key": F.col("vehicle_id").isNotNull()
        & F.col("vehicle_timestamp").isNotNull(),
        "bad_coordinates": has_fix(),
        "bad_heading": F.col("heading_degrees").between(0, 359),
        "bad_distance": (F.col("pattern_dist_ft") >= 0) & is_finite("pattern_dist_ft"),
        "missing_delay_flag": F.col("is_delayed").isNotNull(),
    }
    # Pre-aggregate by route to avoid joining the route list to individual readings.
    route_counts = readings.groupBy(day_of("ingested_at").alias("day"), "route").agg(
        F.count("*").alias("readings"),
        *(
            (F.count("*") - F.count_if(condition)).alias(name)
            for name, condition in pass_conditions.items()
        ),
    )
    listed_routes = routes.select(
        F.col("route_id").alias("route"), F.lit(True).alias("listed")
    ).distinct()
    count_cols = [
        "readings",
        "missing_key",
        "unknown_route",
        *list(pass_conditions)[1:],
    ]
    return (
        route_counts.join(listed_routes, "route", "left")
        .withColumn(
            "unknown_route", F.when(F.col("listed"), 0).otherwise(F.col("readings"))
        )
        .groupBy("day")
        .agg(*(F.sum(name).alias(name) for name in count_cols))
    )


def audit_merge(readings: DataFrame, target: DataFrame) -> DataFrame:
    """Count duplicate, already stored and inserted ``readings`` per ingestion hour for a merge into ``target``."""
    key_cols = schemas.POSITION_KEY
    incoming = readings.groupBy(*key_cols, hour_of("ingested_at").alias("hour")).agg(
        F.count("*").alias("copies")
    )
    existing_keys = target.select(*key_cols, F.lit(True).alias("stored")).distinct()
    is_first = F.col("is_first")
    return (
        join_null_safe(
            incoming.withColumn(
                "is_first",
                F.col("hour") == F.min("hour").over(Window.partitionBy(*key_cols)),
            ),
            existing_keys,
            key_cols,
            "left",
        )
        .groupBy("hour")
        .agg(
            F.sum("copies").alias("readings"),
            (F.sum("copies") - F.count_if(is_first)).alias("repeats"),
            F.count_if(is_first & F.col("stored")).alias("already_stored"),
            F.count_if(is_first & F.col("stored").isNull()).alias("inserted"),
        )
    )


def compare_speed_sources(positions: DataFrame) -> DataFrame:
    """Compare derived and reported speed per route. Only some buses report a speed."""
    derived = F.col("derived_speed_mph")
    reported = F.when(is_finite("speed_mph"), F.col("speed_mph"))
    return (
        with_speed(filter_identified(positions))
        .groupBy("route")
        .agg(
            F.count("*").alias("readings"),
            F.count(derived).alias("with_derived"),
            F.count(reported).alias("with_reported"),
            F.count(derived - reported).alias("with_both"),
            F.avg(derived - reported).alias("bias_mph"),
            F.avg(F.abs(derived - reported)).alias("mean_abs_diff_mph"),
        )
    )


def detect_gps_jumps(positions: DataFrame, max_mph: float = 80) -> DataFrame:
    """Find consecutive GPS fixes from the same bus that imply a speed above ``max_mph``."""
    gps_fixes = filter_identified(positions).filter(has_fix())
    paired = with_previous(
        gps_fixes, ["vehicle_id"], "vehicle_timestamp", carry=["latitude", "longitude"]
    )
    previous = F.col("previous")
    miles = great_circle_miles(
        previous["latitude"],
        previous["longitude"],
        F.col("latitude"),
        F.col("longitude"),
    )
    hours = (
        F.unix_micros("vehicle_timestamp") - F.unix_micros("previous_timestamp")
    ) / (HOUR_SEC * 1_000_000)
    return (
        paired.select(
            "vehicle_id",
            "vehicle_timestamp",
            previous["vehicle_timestamp"].alias("previous_timestamp"),
            miles.alias("distance_miles"),
        )
        .withColumn("implied_mph", F.col("distance_miles") / hours)
        .filter(F.col("implied_mph") > max_mph)
    )


def equipment_health(
    positions: DataFrame, min_readings: int = 20, min_fault_rate: float = 0.25
) -> DataFrame:
    """Count the readings that show each symptom of faulty onboard equipment, per bus.

    ``faults`` lists the symptoms seen in at least ``min_fault_rate`` of a bus's readings, which separates
    device failures from normal noise. It is empty for buses with fewer than ``min_readings`` readings.
    """
    readings = filter_identified(positions).withColumn(
        "fix", F.when(has_fix(), F.struct("latitude", "longitude"))
    )
    carry_cols = ["fix", "pattern_dist_ft"]
    paired = with_adjacent_rows(
        readings, ["vehicle_id"], "vehicle_timestamp", MAX_GAP_SEC, carry_cols
    )
    same_distance = F.col("pattern_dist_ft") == F.col("previous.pattern_dist_ft")
    curr_fix = F.col("fix")
    prev_fix = F.col("previous.fix")
    miles = great_circle_miles(
        prev_fix["latitude"],
        prev_fix["longitude"],
        curr_fix["latitude"],
        curr_fix["longitude"],
    )
    symptoms = {
        "no_fix": curr_fix.isNull(),
        "frozen_odometer": same_distance & (miles > _MIN_MOVEMENT_MILES),
        "no_delay_flag": F.col("is_delayed").isNull(),
        "fast_clock": wall_time_to_instant("vehicle_timestamp") > F.col("ingested_at"),
    }
    reading_count = F.col("readings")
    faults = (
        F.when(
            (reading_count >= min_readings)
            & (F.col(name) >= reading_count * min_fault_rate),
            name,
        )
        for name in symptoms
    )
    return (
        paired.groupBy("vehicle_id")
        .agg(
            F.count("*").alias("readings"),
            *(
                F.count_if(condition).alias(name)
                for name, condition in symptoms.items()
            ),
        )
        .withColumn("faults", F.concat_ws(",", *faults))
    )


def find_restatements(
    positions: DataFrame, grace_sec: int = 2 * POLL_INTERVAL_SEC
) -> DataFrame:
    """Return the initial and final gold metrics for each route and hour changed by late-arriving data.

    The cutoff for an hour is ``grace_sec`` after its end. Initial metrics use only the readings
    ingested by the cutoff for their own hour.
    """
    cutoff = add_seconds(
        hour_of(wall_time_to_instant("vehicle_timestamp")), HOUR_SEC + grace_sec
    )
    metric_cols = ["observation_count", "avg_speed_mph", "delay_rate_pct"]
    versions = ["first", "final"]

    def get_version_metrics(version: str) -> Column:
        return F.max(F.when(F.col("version") == version, F.struct(*metric_cols))).alias(
            version
        )

    applicable_versions = F.when(
        F.col("ingested_at") <= cutoff, F.lit(versions)
    ).otherwise(F.lit(["final"]))
    readings = filter_identified(positions).withColumn(
        "version", F.explode(applicable_versions)
    )
    output_cols = (
        F.col(version)[name].alias(f"{version}_{name}")
        for name in metric_cols
        for version in versions
    )
    return (
        compute_hourly_metrics(
            with_speed(readings, within=["version"]), within=["version"]
        )
        .groupBy("hour", "route")
        .agg(*map(get_version_metrics, versions))
        .filter(~F.col("first").eqNullSafe(F.col("final")))
        .select("hour", "route", *output_cols)
        .fillna(0, ["first_observation_count"])
    )
