"""Build the current and versioned (SCD Type 2) route dimension from raw route list snapshots."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from routepulse import schemas
from routepulse.functions.payloads import entries
from routepulse.operators.dedupe import deduplicate_by_key
from routepulse.operators.neighbours import with_previous

# Maps feed fields to dimension columns.
_COLUMNS = {
    "rt": "route_id",
    "rtnm": "route_name",
    "rtclr": "route_color",
    "rtdd": "route_display",
}


def listed_routes() -> Column:
    """Parse an envelope's route list into an array of entries."""
    return entries("raw_json", "routes", schemas.ROUTE_ENTRY)


def listed_route_ids() -> Column:
    """Return the non-null ids in an envelope's route list, preserving order."""
    return F.array_compact(listed_routes()["rt"])


def get_latest_snapshot(raw_routes: DataFrame) -> DataFrame:
    """Return the latest envelope, breaking ties by the smallest ``raw_json``."""
    return raw_routes.orderBy(F.desc("ingested_at"), "raw_json").limit(1)


def get_current_routes(
    raw_routes: DataFrame, skip_failed: bool = False, as_of: datetime | None = None
) -> DataFrame:
    """Return one row per entry in the latest snapshot, or the latest at or before ``as_of`` if given.

    The result is empty if that snapshot is an error or lists no routes. With ``skip_failed``, the
    latest non-empty snapshot is used instead, so an outage does not null out every route name.
    """
    if as_of is not None:
        raw_routes = raw_routes.filter(F.col("ingested_at") <= as_of)
    if skip_failed:
        raw_routes = raw_routes.filter(F.array_size(listed_routes()) > 0)
    snapshot = get_latest_snapshot(raw_routes)
    return snapshot.select("ingested_at", F.inline(listed_routes())).toDF(
        "snapshot_at", *_COLUMNS.values()
    )


def build_route_versions(raw_routes: DataFrame) -> DataFrame:
    """Build SCD Type 2 history: one row per route and run of consecutive snapshots with unchanged attributes.

    ``valid_to`` is exclusive, and null for the current version. Envelopes with no route ids are
    treated as outages and do not close any version.
    """
    route_cols = list(_COLUMNS.values())
    valid_snapshots = raw_routes.select("ingested_at", "raw_json").filter(
        F.array_size(listed_route_ids()) > 0
    )
    snapshots = with_previous(
        deduplicate_by_key(valid_snapshots, ["ingested_at"]),
        [],
        "ingested_at",
        carry=["raw_json"],
    )

    # Most snapshots match the previous one and are skipped. Each of the rest emits +1 for its own
    # entries and -1 for the previous snapshot's. Unchanged entries sum to zero, leaving only changes.
    open_event = F.struct(F.lit(1).alias("step"), "raw_json")
    close_event = F.struct(
        F.lit(-1).alias("step"), F.col("previous.raw_json").alias("raw_json")
    )
    route_events = (
        snapshots.filter(~F.col("raw_json").eqNullSafe(F.col("previous.raw_json")))
        .select(
            F.col("ingested_at").alias("at"), F.inline(F.array(open_event, close_event))
        )
        .select("at", "step", F.inline(listed_routes()))
        .withColumnsRenamed(_COLUMNS)
        .filter(F.col("route_id").isNotNull())
    )
    changes = (
        deduplicate_by_key(route_events, ["at", "step", "route_id"])
        .groupBy(*route_cols, "at")
        .agg(F.sum("step").alias("step"))
        .filter(F.col("step") != 0)
    )
    return (
        changes.withColumn(
            "valid_to", F.lead("at").over(Window.partitionBy(*route_cols).orderBy("at"))
        )
        .filter(F.col("step") > 0)
        .select(*route_cols, F.col("at").alias("valid_from"), "valid_to")
    )
