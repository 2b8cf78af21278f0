"""Shortest paths over a weighted graph whose nodes are map grid cells."""

import heapq
import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routepulse.sources.scratch import checkpoint_with_metrics

_CELL = ["cell_y", "cell_x"]
_TILE = ["tile_y", "tile_x"]


def find_shortest_paths(
    edges: DataFrame, origins: DataFrame, tile_cells: int = 32
) -> DataFrame:
    """Compute the minimum total ``cost`` from any of ``origins`` to every reachable cell.

    ``edges`` are directed from ``cell_y, cell_x`` to ``to_y, to_x`` and have a non-negative integer ``cost``.
    Returns ``cell_y``, ``cell_x`` and ``cost``.

    The grid is partitioned into square tiles to bound the work per task. In each iteration, tiles that
    received a lower cost run Dijkstra's algorithm locally and propagate updates across their boundaries.
    The number of iterations therefore depends on how many tiles a path crosses, not on its edge count.
    """

    # Nested so that it is pickled by value and executors do not need this package installed.
    def run_tile_dijkstra(tile: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        adjacency, min_costs = {}, {}
        for y, x, to_y, to_x, cost, is_edge in pdf.drop(columns=_TILE).itertuples(
            index=False
        ):
            if is_edge:
                adjacency.setdefault((y, x), []).append(((to_y, to_x), cost))
            else:
                min_costs[y, x] = cost
        queue = sorted((cost, cell) for cell, cost in min_costs.items())
        updated_cells = set()
        while queue:
            cost, cell = heapq.heappop(queue)
            if cost > min_costs[cell]:
                continue
            for target, edge_cost in adjacency.get(cell, ()):
                if cost + edge_cost < min_costs.get(target, math.inf):
                    min_costs[target] = cost + edge_cost
                    updated_cells.add(target)
                    heapq.heappush(queue, (cost + edge_cost, target))
        updates = [
            (y, x, min_costs[y, x], (y // tile_cells, x // tile_cells) != tile)
            for y, x in updated_cells
        ]
        return pd.DataFrame(updates, columns=[*_CELL, "cost", "unsettled"])

    edges = edges.select(*_CELL, "to_y", "to_x", "cost", F.lit(True).alias("is_link"))
    tile_cols = {
        name: F.floor(F.col(axis) / tile_cells) for name, axis in zip(_TILE, _CELL)
    }
    costs = origins.select(
        *_CELL, F.lit(0).cast("long").alias("cost"), F.lit(True).alias("unsettled")
    )
    while True:
        costs, metrics = checkpoint_with_metrics(
            costs, unsettled=F.count_if("unsettled")
        )
        if not metrics["unsettled"]:
            return costs.drop("unsettled")
        active_tiles = costs.where("unsettled").withColumns(tile_cols).select(*_TILE)
        updates = (
            edges.union(costs.select(*_CELL, *_CELL, "cost", F.lit(False)))
            .withColumns(tile_cols)
            .join(active_tiles, _TILE, "left_semi")
            .groupBy(*_TILE)
            .applyInPandas(run_tile_dijkstra, costs.schema)
        )
        costs = (
            costs.withColumn("unsettled", F.lit(False))
            .unionByName(updates)
            .groupBy(*_CELL)
            .agg(F.min(F.struct("cost", "unsettled")).alias("best"))
            .select(*_CELL, "best.*")
        )
