"""Publish the dashboard datasets and the daily scorecard as tables in the gold layer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routepulse.analytics.scorecard import daily_scorecard
from routepulse.operators.parallelism import run_concurrently
from routepulse.sources.scratch import checkpoint_with_metrics, small_shuffle_partitions
from routepulse.sources.tables import Table
from routepulse.sources.warehouse import Warehouse
from routepulse.transforms import reports


def get_panel_table(warehouse: Warehouse, panel: str) -> Table:
    """Return the table that stores the dataset for a dashboard panel."""
    return Table(warehouse.gold, f"dashboard_{panel}")


def publish_dashboard(warehouse: Warehouse) -> DataFrame:
    """Overwrite the six dashboard tables and return ``panel``, ``row_count`` and ``as_of_hour`` for each.

    The gold table is read once, so all six use the same snapshot even if a refresh follows immediately.
    """
    gold, metrics = checkpoint_with_metrics(
        warehouse.performance.read(), hour=F.max(F.unix_seconds("hour"))
    )
    as_of_hour = F.timestamp_seconds(F.lit(metrics["hour"]).cast("long"))
    latest_gold, _ = checkpoint_with_metrics(
        gold.filter(F.col("hour") == as_of_hour).hint("rebalance")
    )
    panels = {
        "network_overview": reports.network_overview(latest_gold),
        "speed_ranking": reports.speed_ranking(latest_gold),
        "most_delayed_routes": reports.most_delayed_routes(latest_gold),
        "network_trend": reports.network_trend(gold),
        "busiest_routes": reports.busiest_routes(latest_gold),
        "speed_heatmap": reports.speed_heatmap(gold),
    }
    counts = run_concurrently(
        warehouse.spark,
        lambda panel: get_panel_table(warehouse, panel).replace(panels[panel]),
        panels,
    )

    counts_by_panel = F.map_from_arrays(
        F.lit(list(panels)), F.lit(counts).cast("array<long>")
    )
    return (
        warehouse.spark.tvf.explode(counts_by_panel)
        .toDF("panel", "row_count")
        .withColumn("as_of_hour", as_of_hour)
    )


def publish_scorecard(warehouse: Warehouse) -> DataFrame:
    """Rebuild the daily route scorecard table from the staged positions and routes, and return it."""
    with small_shuffle_partitions(warehouse.spark):
        warehouse.scorecard.replace(
            daily_scorecard(warehouse.positions.read(), warehouse.routes.read())
        )
    return warehouse.scorecard.read()
