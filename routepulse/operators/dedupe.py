"""Deterministic deduplication by key."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Reduction = Callable[[DataFrame], DataFrame]

ROWS_PER_TASK = 500_000
# Expected number of sampled rows for a key that has a tenth of ROWS_PER_TASK rows.
_HOT_KEY_SAMPLE_COUNT = 50


def deduplicate_by_key(
    rows: DataFrame, keys: Sequence[str], first_by: Column | None = None
) -> DataFrame:
    """Return one complete row per key, keeping the first in sort order. Null keys are treated as equal.

    Rows are ordered by ``first_by`` if given, then by their non-key columns in order, nulls first.
    Uses an aggregation rather than a ranking window: partial aggregation removes duplicates before
    the shuffle, so each task shuffles one row per key regardless of the number of duplicates.
    """
    value_cols = [name for name in rows.columns if name not in keys]
    order_cols = [] if first_by is None else [first_by.alias("_first_by")]
    deduplicated = rows.groupBy(*keys).agg(
        F.min(F.struct(*order_cols, *value_cols)).alias("_row")
    )
    return deduplicated.select(
        *(name if name in keys else f"_row.{name}" for name in rows.columns)
    )


def reduce_in_partitions(
    scan: DataFrame, keys: Sequence[str], reduction: Reduction
) -> DataFrame:
    """Apply ``reduction`` by ``keys`` to a file scan, limiting each task's sort to about ``ROWS_PER_TASK`` rows.

    Without repartitioning, each task would sort a whole input split, which can be many millions of rows if compressed.
    """
    row_count = scan.count()
    if row_count > ROWS_PER_TASK:
        scan = repartition_by_key_range(
            pre_reduce_hot_keys(scan, row_count, keys, reduction), row_count, keys
        )
    return reduction(scan)


def pre_reduce_hot_keys(
    rows: DataFrame, size: int, keys: Sequence[str], reduction: Reduction
) -> DataFrame:
    """Pre-aggregate hot keys with ``reduction``, leaving other rows unchanged. ``size`` is the input row count.

    The reduction must be safe to reapply to its own output, like ``deduplicate_by_key``. Hot keys are found by
    sampling, at most about one per 50,000 rows. The sample affects only where rows are reduced, not the final result.
    """
    if size <= ROWS_PER_TASK:
        return rows
    key_hash = F.xxhash64(*keys)
    sample = rows.select(key_hash.alias("key")).sample(
        min(1.0, 10 * _HOT_KEY_SAMPLE_COUNT / ROWS_PER_TASK), seed=0
    )
    hot_keys = (
        sample.groupBy("key")
        .count()
        .filter(F.col("count") >= _HOT_KEY_SAMPLE_COUNT)
        .collect()
    )
    is_hot_key = key_hash.isin([row.key for row in hot_keys])
    return (
        rows.filter(~is_hot_key).unionByName(reduction(rows.filter(is_hot_key)))
        if hot_keys
        else rows
    )


def repartition_by_key_range(
    rows: DataFrame, size: int, keys: Sequence[str]
) -> DataFrame:
    """Range-partition by ``keys``, with about ``ROWS_PER_TASK`` rows per partition, or fewer to use idle cores.

    ``size`` is an upper bound on the row count. Grouping by the same keys then needs no further shuffle,
    and sorts these partitions rather than whole input splits.
    """
    return rows.repartitionByRange(_choose_num_partitions(rows, size), *keys)


def repartition_by_key_hash(
    rows: DataFrame, size: int, keys: Sequence[str]
) -> DataFrame:
    """Hash-partition by ``keys``, unless the input fits in one task.

    Partitions are sized as in ``repartition_by_key_range``, but no sampling is needed. A window over the same
    keys then sorts these partitions. Spark's default shuffle uses a fixed number of partitions and coalesces
    them by compressed size, so its tasks grow with the input.
    """
    return (
        rows.repartition(_choose_num_partitions(rows, size), *keys)
        if size > ROWS_PER_TASK
        else rows
    )


def _choose_num_partitions(rows: DataFrame, size: int) -> int:
    num_tasks = size / ROWS_PER_TASK
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return math.ceil(max(num_tasks, min(10 * num_tasks, num_cores), 1))
