"""Test the permutation index against brute-force nearest-neighbour search."""

import math
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from routepulse.llm.permutation_index import build_index, measure_recall, search
from routepulse.llm.queries import nearest_embeddings
from tests.llm.corpora import read_table_rows, with_clashing_columns

SCHEMA = "vec_id long, embedding array<float>"


def compute_recall(results: list, vectors: np.ndarray, query_ids: range) -> float:
    """Return recall@10, asserting that every query has ten correctly ranked results with exact distances."""
    hits = 0
    for query_id in query_ids:
        distances = np.sqrt(((vectors - vectors[query_id]) ** 2).sum(axis=1))
        distances[query_id] = math.inf
        rows = sorted(
            (row for row in results if row.query_id == query_id),
            key=lambda row: (row.score, row.vec_id),
        )
        assert [row.rank for row in rows] == list(range(1, 11))
        assert [row.score for row in rows] == pytest.approx(
            [distances[row.vec_id] for row in rows], rel=1e-14
        )
        hits += len(
            {row.vec_id for row in rows}
            & set(np.argsort(distances, kind="stable")[:10])
        )
    assert len(results) == 10 * len(query_ids)
    return hits / len(results)


def test_recall_across_shards_and_blocks_with_many_duplicates(spark):
    vectors = np.random.default_rng(1).normal(size=(9_000, 48))
    vectors[::3] = vectors[0] + vectors[::3] / 20
    vectors[::6] = vectors[0]
    embeddings_df = spark.createDataFrame(
        pa.table({"vec_id": np.arange(9_000), "embedding": list(vectors)})
    )
    index = build_index(embeddings_df)
    queries_df = embeddings_df.filter("vec_id % 100 = 0")
    recall = compute_recall(
        search(index, queries_df, block_rows=32).collect(),
        vectors,
        range(0, 9_000, 100),
    )
    assert index.n_shards == 3 and recall >= 0.9
    assert measure_recall(index, queries_df) == pytest.approx(recall)


def test_results_do_not_depend_on_block_size_or_shards_per_task(spark):
    # Integer coordinates produce many ties, and each id has three vectors spread across different shards and blocks.
    vectors = np.random.default_rng(2).integers(1, 5, size=(600, 4)).astype(float)
    ids = np.arange(600) // 3
    embeddings_df = spark.createDataFrame(
        pa.table({"vec_id": ids, "embedding": list(vectors)})
    )
    index = build_index(embeddings_df, shard_rows=50)
    queries_df = embeddings_df.filter("vec_id % 100 = 0")
    expected = []
    for query_id in (0, 100):
        distances = (
            np.linalg.norm(vectors[:, None] - vectors[ids == query_id], axis=2)
            .reshape(200, -1)
            .min(axis=1)
        )
        nearest_ids = [
            int(vec_id)
            for vec_id in np.argsort(distances, kind="stable")
            if vec_id != query_id
        ][:10]
        expected += [
            (query_id, rank, vec_id, distances[vec_id])
            for rank, vec_id in enumerate(nearest_ids, 1)
        ]
    single_partition_index = replace(index, shards=index.shards.coalesce(1))
    for result_df in (
        search(index, queries_df, block_rows=1),
        search(single_partition_index, queries_df),
    ):
        assert sorted(map(tuple, result_df.collect())) == expected


def test_handles_edge_case_rows_and_ties(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (5, [1.0, 2.0]),
        (5, [1.0, 2.0]),
        (5, [9.0, 9.0]),
        (3, [1.0, -2.0]),
        (7, [1.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
        [1.0, 0.0, 0.0],
    ]
    rows = [*valid_rows, (None, [1.0, 0.0]), *enumerate(invalid_vectors, 10)]
    embeddings_df = with_clashing_columns(spark.createDataFrame(rows, SCHEMA))
    result_df = search(
        build_index(embeddings_df),
        embeddings_df.filter("vec_id = 0 or vec_id >= 10 or vec_id is null"),
    )
    assert sorted(map(tuple, result_df.collect())) == [
        (0, 1, 7, 0.0),
        (0, 2, 3, 2.0),
        (0, 3, 5, 2.0),
    ]


def test_handles_empty_index_or_queries(spark):
    empty_df = spark.createDataFrame([], SCHEMA)
    single_row_df = spark.createDataFrame([(1, [1.0])], SCHEMA)
    assert (
        search(build_index(empty_df), single_row_df).count()
        == search(build_index(single_row_df), empty_df).count()
        == 0
    )
    assert search(build_index(single_row_df), single_row_df).count() == 0


def test_report_has_expected_schema_and_recall(spark, large_exports):
    rows = sorted(
        read_table_rows(large_exports, "embeddings"), key=lambda row: row["vec_id"]
    )
    report_df = nearest_embeddings(spark, large_exports)
    assert report_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert (
        compute_recall(
            report_df.collect(),
            np.array([row["embedding"] for row in rows]),
            range(0, len(rows), 100),
        )
        >= 0.9
    )
