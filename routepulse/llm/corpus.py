"""Shared helpers for document tables with ``doc_id`` and ``text`` columns."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from routepulse.operators.skew import fits_broadcast
from routepulse.sources.scratch import stored

ROW_KEY_TYPE = "struct<doc_id: long, text_hash: long>"


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read ``folder``/``table``.parquet, which may be a single file or a directory."""
    return spark.read.parquet(f"{folder}/{table}.parquet")


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def sanitized_text() -> Column:
    """Return the ``text`` column, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8("text"), F.lit("")).alias("text")


def row_key() -> Column:
    """Return the join key between results and documents. It distinguishes texts even with null or duplicate ids."""
    return F.struct(doc_id(), F.xxhash64("text").alias("text_hash")).alias("key")


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold`` out of ``n_folds``. A null id belongs to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Drop the rows of ``docs`` whose row key matches a ``key`` in ``rejected``, preserving all columns."""
    keys = stored(rejected.select("key"), "rejected")
    keyed_docs = docs.select(F.struct("*").alias("row"), row_key())
    return keyed_docs.join(
        F.broadcast(keys) if fits_broadcast(keys) else keys, "key", "left_anti"
    ).select("row.*")


def unpack_row_with_column(packed: DataFrame, name: str, value: Column) -> DataFrame:
    """Expand the ``row`` struct, adding or replacing one column. The struct prevents column name collisions."""
    return packed.select(F.col("row").withField(name, value).alias("row")).select(
        "row.*"
    )


def min_count_threshold(histogram: Iterable[tuple[int, int]], limit: int) -> int:
    """Return the lowest count threshold that keeps at most ``limit`` entries, given ``(count, n_entries)`` pairs."""
    for count, n_entries in sorted(histogram, reverse=True):
        limit -= n_entries
        if limit < 0:
            return count + 1
    return 1


def keep_most_frequent(counts: DataFrame, limit: int) -> DataFrame:
    """Keep up to ``limit`` rows with the highest ``count``. Ties across the cutoff are all dropped to avoid a sort."""
    histogram = (
        counts.groupBy("count")
        .agg(F.count("*"))
        .orderBy(F.desc("count"))
        .take(limit + 1)
    )
    return counts.filter(F.col("count") >= min_count_threshold(histogram, limit))
