"""Connected components using alternating large-star and small-star operations.

Based on Kiveris et al., "Connected components in MapReduce and beyond" (2014). Edges point from a
``node`` to a smaller ``parent``. Each step needs only a node's minimum parent, which is an aggregate,
so a node's adjacency list is never collected in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routepulse.operators.skew import with_duplicate_key_aggregates
from routepulse.sources.scratch import stored


def find_connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each ``node`` in the two-column ``edge_list`` with the smallest node in its ``component``.

    The smallest node of each component is its own label and is omitted from the output. Null edges,
    duplicate edges and self-loops are ignored.
    """
    src, dst = edge_list.columns
    edges = edge_list.filter(F.col(src) != F.col(dst)).select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("parent")
    )
    edges = stored(edges.distinct(), "edges")
    while not _is_star_forest(edges):
        edges = stored(_small_star(stored(_large_star(edges), "edges")), "edges")
    return edges.withColumnRenamed("parent", "component")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and all its neighbours."""
    symmetric_edges = edges.union(edges.select("parent", "node")).toDF(
        "centre", "neighbour"
    )
    edges_with_min = with_duplicate_key_aggregates(
        symmetric_edges,
        ["centre"],
        "neighbour",
        keep_alone=True,
        lowest=F.min("neighbour"),
    )
    return (
        edges_with_min.filter("neighbour > centre")
        .select("neighbour", F.least("centre", "lowest"))
        .toDF(*edges.columns)
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    edges_with_min = with_duplicate_key_aggregates(
        edges, ["node"], "parent", keep_alone=True, lowest=F.min("parent")
    )
    child = F.when(F.col("parent") > F.col("lowest"), F.col("parent")).otherwise(
        F.col("node")
    )
    return (
        edges_with_min.select(child, F.least("parent", "lowest"))
        .toDF(*edges.columns)
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent appears in exactly one edge."""
    endpoints = edges.select(F.posexplode(F.array("node", "parent"))).groupBy("col")
    return (
        not endpoints.agg(((F.min("pos") == 0) & (F.count("*") > 1)).alias("inner"))
        .filter("inner")
        .count()
    )
