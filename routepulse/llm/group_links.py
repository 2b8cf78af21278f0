"""Link similar members within each group without enumerating all pairs or loading a large group into one task.

A task compares the members of one tile and returns a spanning forest, so there are fewer edges than
members. A small group is a single tile. A large group is split into blocks, and each block forms a tile with
the first. Members linked to the first block's largest component are transitively connected, so their pairs
can be skipped; in a group of exact duplicates, that covers every member. Only the unmatched members (flagged
``stray``) are then tiled with every block, so no edge that would merge two components is missed.
"""

from collections.abc import Callable, Iterable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routepulse.llm.arrays import (
    Batches,
    change_mask,
    split_batches,
    align_batches_by_key,
)
from routepulse.operators.skew import lookup_join
from routepulse.sources.scratch import stored

# Takes a row index within a tile and an array of candidate indices; returns a mask of the similar candidates.
SimilarityPredicate = Callable[[int, np.ndarray], np.ndarray]
# Takes a batch of payloads and one slice per tile; returns a similarity predicate for each tile.
Comparer = Callable[[pa.Array, list[slice]], Iterable[SimilarityPredicate]]

BLOCK_BYTES = 2 << 20


def build_spanning_edges(
    members: DataFrame, comparer: Comparer, block_rows: int
) -> DataFrame:
    """Return (``node``, ``root``) edges with the same connected components as all similar pairs within groups.

    ``members`` must have long ``group`` and ``node`` columns and a string or binary ``payload``. Each block
    holds about ``block_rows`` rows or ``BLOCK_BYTES`` of payload.
    """
    block_share = F.least(
        F.greatest(F.octet_length("payload") / BLOCK_BYTES, F.lit(1 / block_rows)),
        F.lit(1.0),
    )
    members = stored(
        members.withColumns(
            {"share": block_share, "row": F.monotonically_increasing_id()}
        ),
        "members",
    )
    members = _assign_blocks(
        members,
        _count_blocks(members, "blocks").filter(F.col("blocks") > 1),
        "blocks",
        "block",
    )
    later_blocks = F.sequence(F.lit(1), F.greatest(F.col("blocks") - 1, F.lit(1)))
    tile_columns = F.when(F.col("block") == 0, later_blocks).otherwise(F.array("block"))
    tile_members = members.withColumn("column", F.explode(tile_columns)).withColumn(
        "line", F.lit(0)
    )
    first_pass = stored(
        _link_tiles(tile_members, comparer, report_strays=F.col("blocks") > 2), "links"
    )
    edges = first_pass.filter(F.col("node") != F.col("root")).select("node", "root")
    if first_pass.filter("stray").isEmpty():
        return edges

    # Split unmatched members into their own blocks ("line"); each tile pairs one with an original block ("column").
    unmatched = stored(
        members.join(first_pass.filter("stray").select("row"), "row", "left_semi"),
        "strays",
    )
    line_counts = _count_blocks(unmatched, "lines")
    probe_rows = _assign_blocks(unmatched, line_counts, "lines", "line").withColumn(
        "column", F.explode(later_blocks)
    )
    candidate_rows = (
        lookup_join(
            members.filter(F.col("block") > 0), line_counts, ["group"], "inner", "row"
        )
        .withColumn("line", F.explode(F.sequence(F.lit(0), F.col("lines") - 1)))
        .withColumn("column", F.col("block"))
    )
    second_pass = _link_tiles(
        probe_rows.unionByName(candidate_rows), comparer, report_strays=F.lit(False)
    )
    return edges.union(second_pass.select("node", "root"))


def _count_blocks(members: DataFrame, count_col: str) -> DataFrame:
    """Count the blocks needed per group, given each member's ``share`` of a block's capacity."""
    return stored(
        members.groupBy("group").agg(
            F.ceil(F.sum("share")).cast("int").alias(count_col)
        ),
        "blocks",
    )


def _assign_blocks(
    members: DataFrame, block_counts: DataFrame, count_col: str, block_col: str
) -> DataFrame:
    with_counts = lookup_join(members, block_counts, ["group"], "left", "row").fillna(
        {count_col: 1}
    )
    return with_counts.withColumn(
        block_col,
        F.pmod(F.xxhash64(F.lit(block_col), "row"), F.col(count_col)).cast("int"),
    )


def _link_tiles(
    tile_members: DataFrame, comparer: Comparer, report_strays: Column
) -> DataFrame:
    tile_id = F.xxhash64("group", "line", "column").alias("tile")
    tile_members = tile_members.select(
        tile_id, "row", "node", "payload", "block", report_strays.alias("report")
    )
    tiles = tile_members.repartition("tile").sortWithinPartitions(
        "tile", "block", "node", "row"
    )
    return tiles.mapInArrow(
        partial(_build_spanning_forests, comparer=comparer),
        "row long, node long, root long, stray boolean",
    )


def _build_spanning_forests(batches: Batches, comparer: Comparer) -> Batches:
    """Yield each tile's rows that link to an earlier row or are flagged outside the first block's largest component."""
    for batch in align_batches_by_key(
        split_batches(batches, "payload", BLOCK_BYTES), "tile"
    ):
        nodes, blocks, should_report = (
            batch[name].to_numpy(False) for name in ("node", "block", "report")
        )
        roots = nodes.copy()
        is_unmatched = should_report & (blocks > 0)
        starts = np.flatnonzero(change_mask(batch["tile"].to_numpy())).tolist()
        tiles = list(map(slice, starts, [*starts[1:], batch.num_rows]))
        for tile, is_similar in zip(tiles, comparer(batch["payload"], tiles)):
            components = _label_components(tile.stop - tile.start, is_similar)
            roots[tile] = nodes[tile][components]
            if should_report[tile.start] and blocks[tile.start] == 0:
                largest_component = np.bincount(
                    _label_components(np.sum(blocks[tile] == 0), is_similar)
                ).argmax()
                is_unmatched[tile] &= components != components[largest_component]
        result = pa.record_batch(
            {"row": batch["row"], "node": nodes, "root": roots, "stray": is_unmatched}
        )
        yield result.filter(is_unmatched | (nodes != roots))


def _label_components(n_rows: int, is_similar: SimilarityPredicate) -> np.ndarray:
    """Label the first ``n_rows`` rows with the lowest index in their connected component, visiting each only once."""
    roots = np.arange(n_rows)
    unvisited = np.arange(n_rows)
    while len(unvisited):
        root, unvisited = unvisited[0], unvisited[1:]
        frontier = [root]
        while frontier and len(unvisited):
            is_adjacent = is_similar(frontier.pop(), unvisited)
            roots[unvisited[is_adjacent]] = root
            frontier += unvisited[is_adjacent].tolist()
            unvisited = unvisited[~is_adjacent]
    return roots
