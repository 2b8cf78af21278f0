"""Grid-based spatial analytics: congestion zones and travel times between cells."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routepulse.analytics.moves import MAX_GAP_SEC
from routepulse.functions.geo import grid_cell, has_fix
from routepulse.functions.numbers import lower_median
from routepulse.functions.times import day_of, seconds_between
from routepulse.operators.components import connected_components
from routepulse.operators.neighbours import with_adjacent_rows
from routepulse.operators.paths import find_shortest_paths
from routepulse.sources.scratch import checkpoint_with_metrics
from routepulse.transforms.positions import filter_identified
from routepulse.transforms.speed import with_speed


def with_connected_components(cells: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Add a ``patch`` component label, shared by cells with equal ``keys`` that are connected by sides or corners."""
    y, x = F.col("cell_y"), F.col("cell_x")
    # All cells in an aligned 2x2 block are adjacent, so they can be collapsed into one graph node.
    block = F.struct(
        *keys, F.shiftright(y, 1).alias("y"), F.shiftright(x, 1).alias("x")
    )
    cells, _ = checkpoint_with_metrics(cells.withColumn("node", block))

    # Cells are adjacent if they share a corner, and each corner belongs to at most four cells.
    corners = F.array(
        *(
            F.struct((y + dy).alias("y"), (x + dx).alias("x"))
            for dy in (0, 1)
            for dx in (0, 1)
        )
    )
    edges = (
        cells.select(*keys, "node", F.explode(corners).alias("corner"))
        .groupBy(*keys, "corner")
        .agg(F.collect_set("node").alias("nodes"))
        .select(F.array_min("nodes").alias("a"), F.explode("nodes").alias("b"))
    )
    labelled = cells.join(connected_components(edges), "node", "left")
    return checkpoint_with_metrics(
        labelled.withColumn("patch", F.coalesce("component", "node")).drop(
            "node", "component"
        )
    )[0]


def find_congestion_zones(
    positions: DataFrame,
    threshold_mph: float = 6,
    min_samples: int = 3,
    cells_per_degree: int = 200,
) -> DataFrame:
    """Find each day's cells with a low median speed and group adjacent ones into congestion zones."""
    slow_cells = (
        with_speed(filter_identified(positions))
        .filter(F.col("derived_speed_mph").isNotNull() & has_fix())
        .withColumns(grid_cell(cells_per_degree))
        .groupBy(day_of("vehicle_timestamp").alias("day"), "cell_y", "cell_x")
        .agg(
            F.count("*").alias("speed_count"),
            F.count_if(F.col("derived_speed_mph") < threshold_mph).alias("slow"),
        )
        # The lower median is below the threshold if and only if at least half of the speeds are.
        .filter(
            (F.col("speed_count") >= min_samples)
            & (2 * F.col("slow") >= F.col("speed_count"))
        )
    )
    cells = with_connected_components(slow_cells, ["day"])
    zones = cells.groupBy("patch").agg(
        F.min(
            F.struct(F.col("cell_y").alias("zone_y"), F.col("cell_x").alias("zone_x"))
        ).alias("zone"),
        F.count("*").alias("zone_cells"),
    )
    return cells.join(zones, "patch").select(
        "day", "cell_y", "cell_x", "speed_count", "zone.*", "zone_cells"
    )


def hub_travel_times(
    positions: DataFrame,
    min_hops: int = 3,
    max_hop_cells: int = 4,
    cells_per_degree: int = 100,
) -> DataFrame:
    """Compute the shortest travel time from the hub (the cell with the most readings) to every reachable cell.

    A directed edge connects two cells if at least ``min_hops`` hops were observed between them. Its
    weight is the median hop duration. Waiting time is excluded.
    """
    cell_cols = ["cell_y", "cell_x"]
    gps_fixes = (
        filter_identified(positions)
        .filter(has_fix())
        .withColumns(grid_cell(cells_per_degree))
    )
    elapsed_sec = seconds_between("vehicle_timestamp", "next.vehicle_timestamp")
    cell_distance = F.greatest(
        *(F.abs(F.col(f"next.{axis}") - F.col(axis)) for axis in cell_cols)
    )
    hop = F.when(
        cell_distance.between(1, max_hop_cells),
        F.struct(
            F.col("next.cell_y").alias("to_y"),
            F.col("next.cell_x").alias("to_x"),
            elapsed_sec.alias("seconds"),
        ),
    )
    # Keep readings without a hop (null target) so that one pass yields both the edges and the hub.
    hop_stats, _ = checkpoint_with_metrics(
        with_adjacent_rows(
            gps_fixes, ["vehicle_id"], "vehicle_timestamp", MAX_GAP_SEC, carry=cell_cols
        )
        .withColumn("hop", hop)
        .select(*cell_cols, "hop.*")
        .groupBy(*cell_cols, "to_y", "to_x")
        .agg(
            F.count("*").alias("readings"),
            lower_median("seconds").cast("long").alias("cost"),
        )
    )
    edges = hop_stats.filter(
        F.col("to_y").isNotNull() & (F.col("readings") >= min_hops)
    )
    hub = (
        hop_stats.groupBy(*cell_cols)
        .agg(F.sum("readings").alias("readings"))
        .orderBy(F.desc("readings"), *cell_cols)
        .limit(1)
    )
    return find_shortest_paths(edges, hub).withColumnRenamed("cost", "travel_sec")
