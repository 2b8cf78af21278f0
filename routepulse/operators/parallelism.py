"""Helpers for improving cluster utilisation through repartitioning and concurrent jobs."""

import re
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar
from urllib.parse import unquote

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")


def repartition_small_scan(scan: DataFrame) -> DataFrame:
    """Repartition a scan across all cores if it has few input splits; otherwise return it unchanged.

    JSON compresses so well that a single split of envelopes can take minutes to parse.
    """
    num_cores = scan.sparkSession.sparkContext.defaultParallelism
    return (
        scan.repartition(num_cores)
        if 2 * scan.rdd.getNumPartitions() <= num_cores
        else scan
    )


def estimate_row_count(df: DataFrame) -> int:
    """Estimate the row count of ``df`` for choosing a number of partitions.

    If all input files are Parquet, use their total row count from the footers, since an exact count
    would rerun every upstream shuffle. Otherwise fall back to an exact count.
    """
    files = df.inputFiles()
    if not files or not all(file.endswith(".parquet") for file in files):
        return df.count()
    # inputFiles() returns URLs, but the reader takes glob patterns, so decode and escape them.
    paths = (re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(file)) for file in files)
    return df.sparkSession.read.schema(StructType()).parquet(*paths).count()


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``job`` concurrently for a few independent ``items``. A failure is raised only after all jobs finish."""
    with ThreadPoolExecutor() as pool:
        # Wrap each call separately so that each thread gets its own copy of the caller's Spark local properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]
