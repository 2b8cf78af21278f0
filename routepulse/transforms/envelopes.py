"""Wrap captured API responses in raw envelopes, retaining failed requests as records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routepulse import schemas
from routepulse.functions.payloads import redact_keys


def to_envelopes(
    responses: DataFrame, ingested_at: Column | None = None, extra: tuple[str, ...] = ()
) -> DataFrame:
    """Build one envelope per response. ``ingested_at`` defaults to the current timestamp.

    Response bodies are stored verbatim. A null body is replaced by ``{"error": message}``, with the
    API key redacted from any URL in the message. ``extra`` columns are passed through.
    """
    message = redact_keys(F.coalesce("error_message", F.lit("")))
    return responses.select(
        (F.current_timestamp() if ingested_at is None else ingested_at).alias(
            "ingested_at"
        ),
        "endpoint",
        F.coalesce(F.col("status_code").cast("string"), F.lit("unknown")).alias(
            "http_status"
        ),
        F.coalesce("body", F.to_json(F.struct(message.alias("error")))).alias(
            "raw_json"
        ),
        *extra,
    )


def build_vehicle_envelopes(responses: DataFrame, runs: DataFrame) -> DataFrame:
    """Build envelopes for vehicle responses, using the poller run's start time as the ingestion time."""
    vehicle_responses = responses.filter(F.col("endpoint") == schemas.VEHICLES_ENDPOINT)
    with_run_start = vehicle_responses.join(
        runs.select("run_id", "started_at"), "run_id", "left"
    )
    return to_envelopes(with_run_start, F.coalesce("started_at", "requested_at"))


def build_route_envelopes(responses: DataFrame) -> DataFrame:
    """Build envelopes for route list responses. Each is a snapshot as of its request time."""
    return to_envelopes(
        responses.filter(F.col("endpoint") == schemas.ROUTES_ENDPOINT),
        F.col("requested_at"),
    )
