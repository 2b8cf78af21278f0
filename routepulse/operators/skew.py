"""Joins for skewed data. All join keys use null-safe equality."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routepulse.operators.joins import join_null_safe

MAX_BROADCAST_BYTES = 8 << 20
# One salt per bit of a long, so that a bitmask aggregate can track which salts a key uses.
NUM_SALTS = 64


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether ``table`` is small enough to broadcast. This scans it, so it should be stored or cheap to compute."""
    size_bytes = table.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
    return (size_bytes or 0) <= MAX_BROADCAST_BYTES


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str,
    salt_by: Column | str,
) -> DataFrame:
    """Join ``rows`` to ``table``, broadcasting it if it is small enough and using :func:`salted_join` otherwise."""
    if fits_broadcast(table):
        return join_null_safe(rows, F.broadcast(table), keys, how)
    return salted_join(rows, table, keys, how, salt_by)


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str,
    salt_by: Column | str,
) -> DataFrame:
    """Join skewed ``rows`` to a ``table`` with few rows per key. Supports inner, left, semi and anti joins.

    Rows are salted by a hash of ``salt_by``, and each table row is replicated only to the salts that its key uses.
    """
    salted = _add_salt(rows, salt_by)
    table = join_null_safe(
        table, salted.groupBy(*keys).agg(_salt_bitmask()), keys, "inner"
    )
    return _join_by_salt(salted, table, keys, how)


def with_duplicate_key_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    salt_by: Column | str,
    keep_alone: bool = False,
    **aggregates: Column
) -> DataFrame:
    """Return the ``rows`` with duplicate keys, adding the given per-key ``aggregates`` to each.

    With ``keep_alone``, rows with unique keys are also returned, with null aggregates. Unlike a window, this
    never shuffles a whole group to one task: it uses partial aggregation and a salted join.
    """
    salted = _add_salt(rows, salt_by)
    agg_exprs = (expr.alias(name) for name, expr in aggregates.items())
    groups = salted.groupBy(*keys).agg(
        F.count("*").alias("_rows"), _salt_bitmask(), *agg_exprs
    )
    return _join_by_salt(
        salted,
        groups.filter("_rows > 1").drop("_rows"),
        keys,
        "left" if keep_alone else "inner",
    )


def _add_salt(rows: DataFrame, salt_by: Column | str) -> DataFrame:
    return rows.withColumn(
        "_salt", F.pmod(F.xxhash64(salt_by), F.lit(NUM_SALTS)).cast("int")
    )


def _salt_bitmask() -> Column:
    return F.bit_or(F.expr("shiftleft(1L, _salt)")).alias("_salts")


def _join_by_salt(
    salted: DataFrame, table: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    salts = F.filter(
        F.sequence(F.lit(0), F.lit(NUM_SALTS - 1)),
        lambda salt: F.bit_get("_salts", salt) == 1,
    )
    replicated = table.withColumn("_salt", F.explode(salts)).drop("_salts")
    return join_null_safe(salted, replicated, [*keys, "_salt"], how).drop("_salt")
