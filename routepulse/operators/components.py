"""Connected components by randomised contraction.

The method follows Bögeholz, Brand and Todor, "In-database connected component analysis" (2020).
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routepulse.sources.scratch import checkpoint_with_metrics


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of an undirected graph whose ``edges`` have the columns ``a`` and ``b``.

    Returns ``node`` and ``component`` for every node connected to another. The component id is one of
    its node ids, so an isolated node can use its own id as its label. Nodes may be of any orderable type.

    Each iteration maps every node to the node with the lowest hash among itself and its neighbours, then
    contracts the edges accordingly. The graph shrinks by a constant fraction per iteration regardless of
    its shape, so even a long chain needs a logarithmic number of iterations. Only aggregations and
    equi-joins are used; adjacency lists are never materialised.
    """
    a, b = F.col("a"), F.col("b")
    mappings = []
    for seed in count():
        distinct_edges = (
            edges.filter(a != b)
            .select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b"))
            .distinct()
        )
        edges, metrics = checkpoint_with_metrics(distinct_edges, links=F.count("*"))
        if not metrics["links"]:
            break
        mapping = _find_min_hash_neighbours(edges, seed)
        mappings.append(mapping)
        for side in ("a", "b"):
            edges = (
                edges.join(mapping.toDF(side, "_group"), side)
                .withColumn(side, F.col("_group"))
                .drop("_group")
            )

    # Compose the mappings in reverse, smallest first, to keep the total size of these joins linear.
    labels = edges.toDF("node", "component")
    for mapping in reversed(mappings):
        final_labels = labels.toDF("component", "_final")
        labels = mapping.join(final_labels, "component", "left").select(
            "node", F.coalesce("_final", "component").alias("component")
        )
    return labels


def _find_min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the lowest hash among itself and its neighbours."""
    ranked = [
        F.struct(F.xxhash64(F.lit(seed), side).alias("rank"), F.col(side).alias("node"))
        for side in "ab"
    ]
    return (
        edges.select(
            F.explode(F.array("a", "b")).alias("node"), F.least(*ranked).alias("lowest")
        )
        .groupBy("node")
        .agg(F.min("lowest")["node"].alias("component"))
    )
