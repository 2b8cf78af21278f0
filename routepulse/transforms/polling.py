"""Plan the API requests for each poller run. Runs are processed row by row, without a shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routepulse.transforms.routes import get_latest_snapshot, listed_route_ids

# Maximum number of routes the API supports per request.
ROUTES_PER_REQUEST = 10


def requested_routes(runs: DataFrame, raw_routes: DataFrame) -> DataFrame:
    """Return one row per run and requested ``route_id``, with its index ``pos`` in the run's route list."""
    return _resolve_route_lists(runs, raw_routes).select(
        "run_id", F.posexplode("route_ids").alias("pos", "route_id")
    )


def build_request_batches(
    runs: DataFrame, raw_routes: DataFrame, batch_size: int = ROUTES_PER_REQUEST
) -> DataFrame:
    """Split each run's routes into consecutive request batches. ``rt`` holds the comma-separated route ids."""
    route_ids = F.col("route_ids")
    batches = F.transform(
        F.sequence(F.lit(1), F.array_size(route_ids), F.lit(batch_size)),
        lambda start: F.slice(route_ids, start, batch_size),
    )
    return (
        _resolve_route_lists(runs, raw_routes)
        .select(
            "run_id",
            F.posexplode(F.when(F.array_size(route_ids) > 0, batches)).alias(
                "batch_no", "ids"
            ),
        )
        .select(
            "run_id",
            "batch_no",
            F.array_join("ids", ",").alias("rt"),
            F.array_size("ids").alias("route_count"),
        )
    )


def _resolve_route_lists(runs: DataFrame, raw_routes: DataFrame) -> DataFrame:
    """Resolve each run's ``route_ids`` from its filter, or from the latest valid snapshot if it has no filter."""
    valid_snapshots = raw_routes.filter(F.array_size(listed_route_ids()) > 0)
    all_route_ids = (
        get_latest_snapshot(valid_snapshots).select(listed_route_ids()).scalar()
    )
    filter_ids = F.transform(
        F.split("routes_filter", ","),
        lambda item: F.regexp_replace(item, r"(?U)\A\s+|\s+\z", ""),
    )
    route_ids = F.when(
        F.col("routes_filter") != "", F.array_remove(filter_ids, "")
    ).otherwise(all_route_ids)
    return runs.select("run_id", route_ids.alias("route_ids"))
