"""``lag`` and ``lead`` over a time series without shuffling a whole series to one task.

Each series is split into time blocks that are sorted independently. The few boundary rows that a
block needs from other blocks are copied into it and dropped after the window is evaluated. The
number of partitions scales with the input, so the number of rows sorted per task stays roughly constant.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from routepulse.functions.times import (
    DAY_SEC,
    add_seconds,
    seconds_between,
    time_bucket_index,
)
from routepulse.operators.dedupe import repartition_by_key_hash
from routepulse.operators.parallelism import estimate_row_count


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    carry: Sequence[str] = (),
    then_by: Sequence[str] = (),
    block_sec: int | None = DAY_SEC,
    only: Column | None = None,
) -> DataFrame:
    """Add a ``previous`` struct with the time and ``carry`` columns of the key's preceding row, with no gap limit.

    Its fields are null for a key's first row. Null timestamps sort first. If a key has several rows
    with the same timestamp, ``then_by`` must break the tie.

    Each block receives the last row of the preceding block. These boundary rows come from an aggregation,
    so the only window over a whole key holds one row per block. Pass ``block_sec=None`` to skip
    splitting for series that are known to be short.

    If ``only`` is given, only rows matching that condition are sorted and returned, though any row
    can still be their predecessor. The condition must hold for all or none of a block's rows.
    """
    order_cols = [time_col, *then_by]
    only = F.lit(True) if only is None else only
    key_window = Window.partitionBy(*keys)
    if block_sec is None:
        return df.withColumn(
            "previous",
            _lag_struct([time_col, *carry], 1, key_window.orderBy(*order_cols)),
        ).filter(only)

    blocks = df.withColumn("_block", time_bucket_index(time_col, block_sec))
    # A numeric sort key keeps this a hash aggregate. A row with a null timestamp is in its own block.
    sort_key = (
        F.struct(*order_cols)
        if then_by
        else F.coalesce(F.unix_micros(time_col), F.lit(0))
    )
    boundary_rows = (
        blocks.groupBy(*keys, "_block")
        .agg(*(F.max_by(name, sort_key).alias(name) for name in (*order_cols, *carry)))
        .withColumns(
            {
                "_block": F.lead("_block").over(key_window.orderBy("_block")),
                "_guest": F.lit(True),
            }
        )
        .filter(F.col("_block").isNotNull())
    )
    padded_blocks = blocks.filter(only).unionByName(
        boundary_rows, allowMissingColumns=True
    )
    return (
        repartition_by_key_hash(
            padded_blocks, estimate_row_count(df), [*keys, "_block"]
        )
        .withColumn(
            "previous",
            _lag_struct(
                [time_col, *carry],
                1,
                Window.partitionBy(*keys, "_block").orderBy(*order_cols),
            ),
        )
        .filter(F.col("_guest").isNull())
        .drop("_block", "_guest")
    )


def with_adjacent_rows(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    max_gap_sec: int,
    carry: Sequence[str] = (),
    block_sec: int = DAY_SEC,
) -> DataFrame:
    """Add ``previous`` and ``next`` structs for the key's adjacent rows, or null if the gap exceeds ``max_gap_sec``.

    Timestamps must be non-null and unique within a key. Rows within ``max_gap_sec`` of a block boundary
    are replicated across it, so this takes one pass and one shuffle.
    """
    first_block, last_block = (
        time_bucket_index(add_seconds(time_col, delta), block_sec)
        for delta in (-max_gap_sec, max_gap_sec)
    )
    block_window = Window.partitionBy(*keys, "_block").orderBy(time_col)

    def get_adjacent_row(offset: int) -> Column:
        within_max_gap = (
            F.abs(seconds_between(F.lag(time_col, offset).over(block_window), time_col))
            <= max_gap_sec
        )
        return F.when(
            within_max_gap, _lag_struct([time_col, *carry], offset, block_window)
        )

    padded_blocks = df.withColumn(
        "_block", F.explode(F.sequence(first_block, last_block))
    )
    return (
        repartition_by_key_hash(
            padded_blocks, estimate_row_count(df), [*keys, "_block"]
        )
        .withColumns({"previous": get_adjacent_row(1), "next": get_adjacent_row(-1)})
        .filter(F.col("_block") == time_bucket_index(time_col, block_sec))
        .drop("_block")
    )


def _lag_struct(columns: Sequence[str], offset: int, window: WindowSpec) -> Column:
    return F.struct(*(F.lag(name, offset).over(window).alias(name) for name in columns))
