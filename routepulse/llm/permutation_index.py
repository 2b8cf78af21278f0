"""Approximate nearest neighbours with a permutation index.

Each vector is represented by a ranking of its nearest pivots. Each pivot has a posting list of the vectors
that rank it, with its position in each ranking. Nearby vectors rank the pivots similarly, so a small
Spearman footrule distance between rankings indicates a likely neighbour. The method follows Amato and Savino,
"Approximate similarity search in metric spaces using inverted files" (2008).
"""

import math
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from routepulse.llm.arrays import Batches, change_mask, to_list_array
from routepulse.sources.scratch import stored

# Search margin past the last top-k candidate, in standard deviations of the shard's footrule distances.
_LOOK_AHEAD = 0.7
# The array columns of a shard and their element types.
_SHARD_ARRAYS = {
    "ids": "long",
    "vectors": "double",
    "file_offsets": "long",
    "posted_rows": "int",
    "posted_positions": "short",
}
_SHARD_SCHEMA = "shard long, " + ", ".join(
    f"{name} array<{dtype}>" for name, dtype in _SHARD_ARRAYS.items()
)


@dataclass(frozen=True)
class PermutationIndex:
    """The ``pivots`` and a DataFrame with one row per shard, holding its vectors and posting lists."""

    pivots: np.ndarray
    listed_pivots: int
    shards: DataFrame
    n_shards: int


def build_index(
    vectors: DataFrame,
    n_pivots: int = 1_024,
    listed_pivots: int = 128,
    shard_rows: int = 4_096,
) -> PermutationIndex:
    """Index every valid row of ``vectors`` (``vec_id``, ``embedding``) by its ``listed_pivots`` nearest pivots.

    Up to ``n_pivots`` pivots are chosen from a sample of at most four times as many rows. Rows are
    hash-partitioned into shards of about ``shard_rows``, so identical vectors do not cause skew.

    A row is invalid if its id is null, or its vector is null, zero, has a null or non-finite component,
    or does not have the most common dimension (the smallest on ties). Duplicate rows are indexed once.
    Other columns are ignored. Empty input gives an empty index.
    """
    vectors = stored(_filter_valid_vectors(vectors), "vectors")
    dim_counts = vectors.groupBy(F.size("vector").alias("length")).count()
    dim, n_rows = dim_counts.orderBy(F.desc("count"), "length").first() or (1, 0)
    vectors = vectors.where(F.size("vector") == dim)
    sample_rows = 4 * n_pivots
    sample = (
        vectors.where(_hash_partition_id(max(n_rows // sample_rows, 1)) == 0)
        .orderBy(_row_hash(), "vector")
        .limit(sample_rows)
    )
    pivots = _sample_pivots(_to_matrix(sample.toArrow()["vector"], dim), n_pivots)

    listed = min(listed_pivots, len(pivots))
    n_shards = max(math.ceil(n_rows / shard_rows), 1)
    by_shard = vectors.withColumn("shard", _hash_partition_id(n_shards)).groupBy(
        "shard"
    )
    shards = by_shard.applyInArrow(
        lambda shard: _build_shard(shard, pivots, listed), _SHARD_SCHEMA
    )
    return PermutationIndex(
        pivots, listed, stored(shards, "permutation-index"), n_shards
    )


def search(
    index: PermutationIndex,
    queries: DataFrame,
    k: int = 10,
    shortlist: int = 128,
    block_rows: int = 4_096,
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each valid query, excluding rows with the query's own id.

    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and the exact Euclidean distance as ``score``. Ties go
    to the smaller id, and an id with multiple vectors appears once, at its minimum distance.

    The index is never shuffled: it is scanned once per block of about ``block_rows`` queries. In each shard,
    the top ``shortlist`` rows by footrule distance are reranked by exact distance, and the list is extended
    while it yields closer neighbours. A task emits ``k`` rows per query, however many shards it reads.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = stored(
        _filter_valid_vectors(queries).where(F.size("vector") == index.pivots.shape[1]),
        "queries",
    )
    n_blocks = max(math.ceil(queries.count() / block_rows), 1)
    search_fn = partial(
        _search_shards,
        pivots=index.pivots,
        listed=index.listed_pivots,
        k=k,
        shortlist=max(shortlist, k),
    )

    def search_block(block_id: int) -> DataFrame:
        query_block = queries.where(_hash_partition_id(n_blocks) == block_id).toArrow()
        candidates = index.shards.mapInArrow(
            partial(search_fn, queries=query_block),
            "query_id long, vec_id long, score double",
        )
        return stored(_rank_top_k(candidates, k), "neighbours")

    # Rank again to merge results for a query id whose vectors fall into different blocks.
    return _rank_top_k(reduce(DataFrame.union, map(search_block, range(n_blocks))), k)


def measure_recall(
    index: PermutationIndex, queries: DataFrame, k: int = 10, shortlist: int = 128
) -> float:
    """Return the recall@k of :func:`search` against brute-force search, or 1 if there are no true neighbours."""
    ground_truth = search(index, queries, k, shortlist=1 << 31)
    retrieved = search(index, queries, k, shortlist).select(
        "query_id", "vec_id", F.lit(1).alias("found")
    )
    recall = (
        ground_truth.join(retrieved, ["query_id", "vec_id"], "left")
        .agg(F.avg(F.zeroifnull("found")))
        .first()[0]
    )
    return 1.0 if recall is None else recall


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    vectors = vectors.select(
        F.col("vec_id").cast("long"),
        F.col("embedding").cast("array<double>").alias("vector"),
    )
    is_finite = F.forall("vector", lambda component: F.abs(component) < math.inf)
    is_nonzero = F.exists("vector", lambda component: component != 0)
    return vectors.where(
        F.col("vec_id").isNotNull() & is_finite & is_nonzero
    ).distinct()


def _rank_top_k(candidates: DataFrame, k: int) -> DataFrame:
    """Return each query's ``k`` nearest distinct ids among ``candidates``."""
    rank = (
        F.row_number()
        .over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
        .alias("rank")
    )
    min_scores = (
        candidates.repartition("query_id")
        .groupBy("query_id", "vec_id")
        .agg(F.min("score").alias("score"))
    )
    return min_scores.select("query_id", rank, "vec_id", "score").where(
        F.col("rank") <= k
    )


def _row_hash() -> Column:
    return F.xxhash64("vec_id", "vector")


def _hash_partition_id(n_partitions: int) -> Column:
    return F.pmod(_row_hash(), F.lit(n_partitions))


def _explode_partition_ids(n_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_partitions - 1)))


def _to_matrix(column: pa.ChunkedArray, dim: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().reshape(-1, dim)


def _sample_pivots(sample: np.ndarray, n_pivots: int) -> np.ndarray:
    """Select up to half of ``sample`` by k-means++ seeding, favouring vectors far from those already selected.

    Otherwise a cluster of near-duplicates would fill the rankings with pivots that cannot distinguish vectors.
    """
    rng = np.random.default_rng(0)
    selected = []
    min_sq_dists = np.ones(len(sample))
    sq_norms = (sample**2).sum(axis=1)
    while len(selected) < min(n_pivots, len(sample) / 2) and min_sq_dists.sum() > 0:
        selected.append(rng.choice(len(sample), p=min_sq_dists / min_sq_dists.sum()))
        sq_dists = np.maximum(
            sq_norms + sq_norms[selected[-1]] - 2 * (sample @ sample[selected[-1]]), 0
        )
        min_sq_dists = (
            np.minimum(min_sq_dists, sq_dists) if len(selected) > 1 else sq_dists
        )
    return sample[selected]


def _nearest_pivots(vectors: np.ndarray, pivots: np.ndarray, listed: int) -> np.ndarray:
    return np.argsort((pivots**2).sum(axis=1) - 2 * vectors @ pivots.T, axis=1)[
        :, :listed
    ].astype(np.int32)


def _build_shard(rows: pa.Table, pivots: np.ndarray, listed: int) -> pa.Table:
    """Build one shard, holding its rows sorted by id and the concatenated posting lists of all pivots."""
    rows = rows.sort_by("vec_id")
    vectors = _to_matrix(rows["vector"], pivots.shape[1])
    pivot_ids = _nearest_pivots(vectors, pivots, listed).ravel()
    postings = np.argsort(pivot_ids, kind="stable")
    arrays = {
        "ids": rows["vec_id"].to_numpy(),
        "vectors": vectors.ravel(),
        "file_offsets": np.searchsorted(
            pivot_ids[postings], np.arange(len(pivots) + 1)
        ),
        "posted_rows": (postings // listed).astype(np.int32),
        "posted_positions": (postings % listed).astype(np.int16),
    }
    columns = {
        name: to_list_array([0, len(values)], values) for name, values in arrays.items()
    }
    return pa.table({"shard": rows["shard"][:1], **columns})


def _search_shards(
    batches: Batches,
    queries: pa.Table,
    pivots: np.ndarray,
    listed: int,
    k: int,
    shortlist: int,
) -> Batches:
    """Yield the top ``k`` neighbours of each query across all shards in a task."""
    if not queries.num_rows:
        return
    query_ids = queries["vec_id"].to_numpy()
    query_vectors = _to_matrix(queries["vector"], pivots.shape[1])
    rankings = _nearest_pivots(query_vectors, pivots, listed)
    top_k = None
    for shard in (shard for batch in batches for shard in batch.to_struct_array()):
        ids, vectors, *postings = (
            shard[name].values.to_numpy() for name in _SHARD_ARRAYS
        )
        vectors = vectors.reshape(len(ids), -1)
        results = []
        for query_id, query, footrule in zip(
            query_ids, query_vectors, _footrule_distances(rankings, len(ids), *postings)
        ):
            ranked = np.argsort(footrule, kind="stable")
            ranked = ranked[ids[ranked] != query_id]
            rows, scores = _rerank(
                query, vectors, ids, ranked, footrule[ranked], k, shortlist
            )
            results.append((np.full(len(rows), query_id), ids[rows], scores))
        candidates = pd.DataFrame(
            dict(
                zip(["query_id", "vec_id", "score"], map(np.concatenate, zip(*results)))
            )
        )
        candidates = (
            pd.concat([top_k, candidates])
            .sort_values(["score", "vec_id"])
            .drop_duplicates(["query_id", "vec_id"])
        )
        top_k = candidates.groupby("query_id").head(k)
    if top_k is not None:
        yield pa.RecordBatch.from_pandas(top_k, preserve_index=False)


def _footrule_distances(
    rankings: np.ndarray,
    n_rows: int,
    file_offsets: np.ndarray,
    posted_rows: np.ndarray,
    posted_positions: np.ndarray,
) -> np.ndarray:
    """Compute half the footrule distance from each query ranking to each row, reading each posting list once.

    An unranked pivot is placed just past the end of the ranking. The distance therefore starts at that of
    two disjoint rankings and decreases with each shared pivot, by more the higher it ranks in both.
    """
    n_queries, listed = rankings.shape
    max_distance = listed * (listed + 1) // 2
    dtype = np.min_scalar_type(max_distance)
    query_weights = np.zeros((len(file_offsets) - 1, n_queries), dtype)
    query_weights[rankings, np.arange(n_queries)[:, None]] = listed - np.arange(listed)
    posting_weights = (listed - posted_positions).astype(dtype)
    distances = np.full((n_rows, n_queries), max_distance, dtype)
    for pivot in np.unique(rankings):
        postings = slice(file_offsets[pivot], file_offsets[pivot + 1])
        distances[posted_rows[postings]] -= np.minimum(
            posting_weights[postings, None], query_weights[pivot]
        )
    return np.ascontiguousarray(distances.T)


def _rerank(
    query: np.ndarray,
    vectors: np.ndarray,
    ids: np.ndarray,
    ranked: np.ndarray,
    footrule: np.ndarray,
    k: int,
    n: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Rerank candidates by exact distance and return the ``k`` nearest rows with their distances.

    Scores the first ``n`` of ``ranked``, then continues until a look-ahead window adds no closer rows. The window
    is measured in ``footrule`` distance rather than rows, so a run of duplicates cannot end the search early.
    """
    scores = np.empty(0)
    while True:
        candidates = ranked[:n]
        scores = np.append(
            scores, np.linalg.norm(vectors[candidates[len(scores) :]] - query, axis=1)
        )
        by_id = np.lexsort((scores, ids[candidates]))
        distinct = by_id[change_mask(ids[candidates[by_id]])]
        top_k = distinct[np.argsort(scores[distinct], kind="stable")[:k]]
        cutoff = (
            footrule[top_k.max()] + _LOOK_AHEAD * footrule.std()
            if len(top_k) == k
            else math.inf
        )
        n = np.searchsorted(footrule, cutoff, "right")
        if n <= len(candidates):
            return ranked[top_k], scores[top_k]
