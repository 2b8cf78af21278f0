"""Null-safe, anti and as-of join helpers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from routepulse.functions.times import DAY_SEC, time_bucket_index

# At eight bytes per hash, this limits the broadcast to 16 MB before overhead.
MAX_BROADCAST_KEYS = 2_000_000


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` using null-safe equality. Supports inner, left, semi and anti joins."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def without_stored_keys(
    batch: DataFrame, batch_size: int, stored: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``batch`` whose key is not in ``stored``. ``batch_size`` is the batch's row count.

    An anti join cannot broadcast its left side, so even a small batch would shuffle every stored key.
    If the batch is small enough, its key hashes are broadcast to filter ``stored`` before the shuffle.
    """
    stored = stored.select(*keys)
    if batch_size <= MAX_BROADCAST_KEYS:
        hashes = F.broadcast(batch.select(F.xxhash64(*keys).alias("_hash")))
        stored = stored.join(hashes, F.xxhash64(*keys) == F.col("_hash"), "left_semi")
    return join_null_safe(batch, stored, keys, "left_anti")


def join_as_of(
    events: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    event_time_col: str,
    version_time_col: str,
    block_sec: int = DAY_SEC,
) -> DataFrame:
    """Join each event to the latest version of its key at or before the event time.

    Events with no such version get nulls. Keys are compared null-safely. Timestamps must not be null.

    Each event matches at most one version. Both sides are unioned and sorted within time blocks,
    and each block is seeded with the version in effect at its start. This spreads a key with many
    events or many versions across tasks.
    """
    version_cols = [
        version_time_col,
        *(name for name in versions.columns if name not in (*keys, version_time_col)),
    ]
    version_rows = versions.select(
        *keys,
        F.col(version_time_col).alias("_time"),
        F.struct(*version_cols).alias("_version"),
    )
    version_rows, event_rows = (
        df.withColumn("_block", time_bucket_index("_time", block_sec))
        for df in (version_rows, events.withColumn("_time", F.col(event_time_col)))
    )

    prior_blocks_window = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    block_start_versions = (
        version_rows.groupBy(*keys, "_block")
        .agg(F.max("_version").alias("_newest"))
        .unionByName(
            event_rows.select(*keys, "_block").distinct(), allowMissingColumns=True
        )
        .withColumn("_version", F.max("_newest").over(prior_blocks_window))
        .filter(F.col("_newest").isNull() & F.col("_version").isNotNull())
        .drop("_newest")
    )

    is_event = F.col("_version").isNull()
    forward_fill_window = (
        Window.partitionBy(*keys, "_block")
        .orderBy(F.asc_nulls_first("_time"), is_event)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        event_rows.unionByName(version_rows, allowMissingColumns=True)
        .unionByName(block_start_versions, allowMissingColumns=True)
        .withColumn(
            "_in_force", F.last("_version", ignorenulls=True).over(forward_fill_window)
        )
        .filter(is_event)
        .select(*events.columns, "_in_force.*")
    )
