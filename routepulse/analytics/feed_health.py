"""Health metrics for the poller and the feed, computed from the raw layer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routepulse import schemas
from routepulse.functions.numbers import round_half_up, discrete_percentile
from routepulse.functions.payloads import (
    entries,
    get_response_field,
    parse_json,
    single_json_or_null,
)
from routepulse.functions.times import (
    FEED_TIME_ZONE,
    POLL_INTERVAL_SEC,
    day_of,
    hour_of,
    seconds_between,
    wall_time_to_instant,
)
from routepulse.operators.neighbours import with_previous
from routepulse.transforms.polling import build_request_batches
from routepulse.transforms.positions import filter_identified


def hourly_health(raw_vehicles: DataFrame) -> DataFrame:
    """Count envelopes per hour by outcome: vehicle data, API error, HTTP error or other."""
    # Using a schema with none of the feed's fields counts the entries without decoding them.
    reading_count = F.coalesce(
        F.array_size(entries("raw_json", "vehicle", "struct<_: string>")), F.lit(0)
    )
    outcome = (
        F.when(F.col("readings") > 0, "with_vehicles")
        .when(get_response_field("raw_json", "error").isNotNull(), "api_errors")
        .when(
            parse_json(single_json_or_null("raw_json"), "struct<error: string>")[
                "error"
            ].isNotNull(),
            "http_errors",
        )
        .otherwise("other")
    )
    outcome_names = ("with_vehicles", "api_errors", "http_errors", "other")
    return (
        raw_vehicles.withColumn("readings", reading_count)
        .withColumn("kind", outcome)
        .groupBy(hour_of("ingested_at").alias("hour"))
        .agg(
            F.count_distinct("ingested_at").alias("polls"),
            F.count("*").alias("envelopes"),
            *(F.count_if(F.col("kind") == name).alias(name) for name in outcome_names),
            F.sum("readings").alias("readings"),
        )
    )


def find_poll_gaps(
    raw_vehicles: DataFrame, interval_sec: int = POLL_INTERVAL_SEC
) -> DataFrame:
    """Find gaps longer than 1.5 polling intervals and count the polls missed in each."""
    polls = with_previous(
        raw_vehicles.select("ingested_at").distinct(), [], "ingested_at"
    )
    intervals = (
        F.unix_micros("ingested_at") - F.unix_micros("previous.ingested_at")
    ) / (interval_sec * 1_000_000)
    return polls.filter(intervals > 1.5).select(
        F.col("previous.ingested_at").alias("gap_start"),
        F.col("ingested_at").alias("gap_end"),
        (round_half_up(intervals).cast("long") - 1).alias("missed_polls"),
    )


def poll_completeness(
    runs: DataFrame, raw_routes: DataFrame, responses: DataFrame
) -> DataFrame:
    """Count each run's planned requests that were answered, failed or were never sent."""
    requests = (
        responses.filter(F.col("endpoint") == schemas.VEHICLES_ENDPOINT)
        .groupBy("run_id", F.col("requested_routes").alias("rt"))
        .agg(F.bool_or(F.col("body").isNotNull()).alias("has_body"))
    )
    has_body = F.col("has_body")
    outcome_counts = (
        build_request_batches(runs, raw_routes)
        .join(requests, ["run_id", "rt"], "left")
        .groupBy("run_id")
        .agg(
            F.count("*").alias("planned"),
            F.count_if(has_body).alias("answered"),
            F.count_if(~has_body).alias("failed"),
            F.count_if(has_body.isNull()).alias("missing"),
        )
    )
    return runs.select("run_id").join(outcome_counts, "run_id", "left").fillna(0)


def api_errors(raw_vehicles: DataFrame) -> DataFrame:
    """Aggregate the errors in the feed's response bodies by day, route and message."""
    errors = raw_vehicles.select(
        "ingested_at", F.inline(entries("raw_json", "error", schemas.ERROR_ENTRY))
    )
    return errors.groupBy(
        day_of("ingested_at").alias("day"),
        F.col("rt").alias("route"),
        F.col("msg").alias("message"),
    ).agg(
        F.count("*").alias("errors"),
        F.min("ingested_at").alias("first_seen"),
        F.max("ingested_at").alias("last_seen"),
    )


def detect_schema_drift(raw_vehicles: DataFrame) -> DataFrame:
    """List every field name and JSON type seen in vehicle entries, and whether the schema declares the field.

    Staging silently drops undeclared fields and nulls those whose type changed; this shows when either began.
    """
    vehicle_entries = raw_vehicles.select(
        "ingested_at",
        F.explode(entries("raw_json", "vehicle", "map<string, variant>")).alias(
            "members"
        ),
    )
    fields = vehicle_entries.select(
        "ingested_at", F.explode("members").alias("field", "value")
    )
    spark_type = F.col("spark_type")
    json_type = (
        F.when(spark_type == "STRING", "string")
        .when(spark_type == "BOOLEAN", "boolean")
        .when(spark_type.isNull() | (spark_type == "VOID"), "null")
        .when(spark_type.startswith("OBJECT"), "object")
        .when(spark_type.startswith("ARRAY"), "array")
        .otherwise("number")
    )
    return (
        fields.withColumn("spark_type", F.schema_of_variant("value"))
        .groupBy("field", json_type.alias("json_type"))
        .agg(
            F.count("*").alias("occurrences"),
            F.min("ingested_at").alias("first_seen"),
            F.max("ingested_at").alias("last_seen"),
        )
        .withColumn("declared", F.col("field").isin(*schemas.VEHICLE_FIELDS))
    )


def hourly_latency(
    positions: DataFrame, late_after_sec: int = 600, time_zone: str = FEED_TIME_ZONE
) -> DataFrame:
    """Compute ingestion latency metrics per ingestion hour. A negative lag indicates a clock running fast."""
    lag = F.col("lag")
    return (
        filter_identified(positions)
        .withColumn(
            "lag",
            seconds_between(
                wall_time_to_instant("vehicle_timestamp", time_zone), "ingested_at"
            ),
        )
        .groupBy(hour_of("ingested_at").alias("hour"))
        .agg(
            F.count("*").alias("readings"),
            F.count_if(lag > late_after_sec).alias("late_readings"),
            F.count_if(lag < 0).alias("early_readings"),
            discrete_percentile("lag", 0.5).cast("long").alias("median_lag_sec"),
            discrete_percentile("lag", 0.99).cast("long").alias("p99_lag_sec"),
            F.max(lag).alias("max_lag_sec"),
        )
    )
