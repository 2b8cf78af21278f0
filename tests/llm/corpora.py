"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally, for testing name collisions.
CLASHING_NAMES = (
    "key row data offset size draw copies target weight epochs cutoff spans gaps blob rules score language "
    "lang_pred node group payload digest signature count word item_ids contaminated kept component_id _salt"
).split()


def documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    texts = list(texts)
    return spark.createDataFrame(
        list(zip(ids or range(len(texts)), texts)), "doc_id long, text string"
    ).coalesce(3)


def with_clashing_columns(rows: DataFrame) -> DataFrame:
    return rows.withColumns(
        {name: F.lit("extra") for name in CLASHING_NAMES if name not in rows.columns}
    )


def generate_text(
    rng: random.Random, n_words: int, syllables: str = "ba ko mi tu re sa no li"
) -> str:
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def read_table_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def collect_by_doc_id(df: DataFrame) -> dict:
    rows = df.collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: row for row in rows}


def uses_python_workers(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(keyword in plan for keyword in ("Python", "Pandas", "Arrow"))
