"""Sessionisation of consecutive rows with the same value into runs, such as trips, delay episodes and standstills."""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from routepulse.functions.times import DAY_SEC, seconds_between, time_bucket_index


class Measure(NamedTuple):
    """A per-run aggregate. ``combine`` must also be able to merge partial results, as sum, min and max can."""

    combine: Callable[[str], Column]
    value: Column


def find_runs(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    label_col: str,
    max_gap_sec: int,
    measures: Mapping[str, Measure],
    keep: Column | None = None,
    block_sec: int = DAY_SEC,
) -> DataFrame:
    """Return one row per maximal run of a key's consecutive rows with the same label and no gap over ``max_gap_sec``.

    The output has the keys, the label, ``run_start``, ``run_end``, the measures, and ``next_run``: a
    struct with the start and label of the key's next run, or null. If ``keep`` is given, only runs
    matching that condition are returned. Null labels are treated as equal. Timestamps must be non-null
    and unique within a key.

    Runs are first detected within time blocks to spread a hot key across tasks. Only a block's first
    and last runs can cross a block boundary, so only those are regrouped by key alone.
    """
    keep = F.lit(True) if keep is None else keep
    measures = {
        "run_start": Measure(F.min, F.col(time_col)),
        "run_end": Measure(F.max, F.col(time_col)),
        **measures,
    }
    agg_exprs = [
        measure.combine(name).alias(name) for name, measure in measures.items()
    ]

    block_window = Window.partitionBy(*keys, "_block").orderBy("run_start")
    cumulative_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    within_max_gap = (
        seconds_between(F.lag("run_end").over(block_window), "run_start") <= max_gap_sec
    )
    continues_run = within_max_gap & F.col(label_col).eqNullSafe(
        F.lag(label_col).over(block_window)
    )
    next_run = F.lead(F.struct("run_start", label_col)).over(
        block_window.orderBy("_run")
    )

    def merge_segments(
        segments: DataFrame, merge_condition: Column, *extra_aggs: Column
    ) -> DataFrame:
        flagged = segments.withColumn("_opens", F.when(merge_condition, 0).otherwise(1))
        numbered = flagged.withColumn("_run", F.sum("_opens").over(cumulative_window))
        return numbered.groupBy(*keys, "_block", "_run", label_col).agg(
            *agg_exprs, *extra_aggs
        )

    # Project the measures after the shuffle because they duplicate input columns, especially the timestamp.
    blocks = df.withColumn(
        "_block", time_bucket_index(time_col, block_sec)
    ).repartition(*keys, "_block")
    row_segments = blocks.select(
        *keys,
        label_col,
        "_block",
        *(measure.value.alias(name) for name, measure in measures.items()),
    )
    block_runs = merge_segments(row_segments, continues_run).withColumn(
        "next_run", next_run
    )

    # Merge again, this time across blocks. Each key's boundary runs move to a shared null block, where the
    # first run of an original block can merge with the preceding run. Interior runs pass through unchanged.
    is_first_run = F.col("_run") == 1
    is_boundary = is_first_run | F.col("next_run").isNull()
    regrouped = block_runs.filter(is_boundary | keep).withColumn(
        "_block", F.when(~is_boundary, F.col("_block"))
    )
    return (
        merge_segments(
            regrouped, continues_run & is_first_run, F.max("next_run").alias("next_run")
        )
        .withColumn("next_run", F.coalesce("next_run", next_run))
        .filter(keep)
        .drop("_block", "_run")
    )
