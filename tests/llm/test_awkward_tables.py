"""Test every report and the pipeline on empty, all-null and edge-case tables."""

import math
import random
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from routepulse.llm.__main__ import REPORTS
from tests.llm.corpora import CLASHING_NAMES, generate_text

JOBS = {**REPORTS, "pipeline": corpus_pipeline.run}
ID, TEXT = pa.int64(), pa.string()
COLUMNS = {
    "documents": {
        "doc_id": ID,
        "text": pa.binary(),
        "lang": TEXT,
        "source": TEXT,
        "n_chars": ID,
    },
    "labels": {"doc_id": ID, "toxic": pa.int32()},
    "benchmark": {"item_id": ID, "text": pa.binary()},
    "embeddings": {"vec_id": ID, "embedding": pa.list_(pa.float32())},
}
EXTRA_COLUMNS = [
    *CLASHING_NAMES,
    "held_out",
    "Repetition",
    "a.b",
    "with `ticks`",
    "toxic",
    "vector",
    "fold",
    "shard",
]


def make_edge_case_rows() -> dict[str, list[tuple]]:
    rng = random.Random(1)
    # The last two texts are deliberately invalid UTF-8.
    texts = [
        None,
        "",
        " \n",
        "\0",
        "😀" * 200,
        "x" * 1_000_000,
        generate_text(rng, 90),
        "İ",
        b"\xff\xfe a\x80" * 99,
        b"\xc3",
    ]
    docs = [
        (i, text, [None, "und", "xx"][i % 3], [None, ""][i % 2], None)
        for i, text in enumerate(texts)
    ]
    docs += [
        *docs[3:7],
        (None, texts[6], "xx", "web", 1),
        (2**63 - 1, texts[6], "", "web", 1),
    ]
    docs.append((-(2**63), generate_text(rng, 30, "pe du wa"), "pd", "web", 1))
    vectors = [
        None,
        [],
        [0.0, 0.0],
        [math.nan, 1.0],
        [3e38, -3e38],
        [1e-45, 0.0],
        [1.0, 1.0],
        [1.0, 1.0],
    ]
    return {
        "documents": docs,
        "labels": [(i, i % 2) for i in range(10)] * 2 + [(None, 1), (3, None)],
        "benchmark": [*enumerate(texts), (None, "a"), (6, texts[6])],
        "embeddings": [(100 * i, vector) for i, vector in enumerate(vectors)] * 2
        + [(None, [1.0, 2.0])],
    }


TABLES = {
    "empty": dict.fromkeys(COLUMNS, []),
    "null": {name: [(None,) * len(columns)] * 2 for name, columns in COLUMNS.items()},
    "awkward": make_edge_case_rows(),
}


@pytest.fixture(scope="module", params=TABLES)
def outcome(request, spark, tmp_path_factory):
    """Yield the document count and a future per job. Jobs run concurrently because query planning dominates."""
    data_dir = tmp_path_factory.mktemp(request.param)
    tables = TABLES[request.param]
    for name, columns in COLUMNS.items():
        arrays = {
            extra_column: pa.array(["extra"] * len(tables[name]), TEXT)
            for extra_column in EXTRA_COLUMNS
        }
        for i, (column, dtype) in enumerate(columns.items()):
            values = pa.array([row[i] for row in tables[name]], dtype)
            arrays[column] = values.view(TEXT) if column == "text" else values
        pq.write_table(pa.table(arrays), data_dir / f"{name}.parquet")
    with ThreadPoolExecutor(6) as pool:
        futures = {
            name: pool.submit(lambda job=job: job(spark, str(data_dir)).toArrow())
            for name, job in JOBS.items()
        }
        yield len(tables["documents"]), futures


@pytest.mark.parametrize("name", JOBS)
def test_job_returns_complete_result(outcome, name):
    n_documents, futures = outcome
    result = futures[name].result()
    if name == "pipeline":
        assert set(COLUMNS["documents"]) | {"a.b"} <= set(result.column_names)
        assert bool(result.num_rows) == (n_documents > 2)
    elif name == "neighbours":
        assert result.num_rows == (4 * 3 if n_documents > 2 else 0)
    else:
        assert result.num_rows == n_documents
    if name != "pipeline":
        for column in set(result.column_names) - {"doc_id", "component_id", "source"}:
            assert all(
                isinstance(value, str) or math.isfinite(value)
                for value in result[column].to_pylist()
            )
