"""Rounding and aggregate functions that are deterministic regardless of partitioning."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Doubles of this magnitude or greater have no fractional part.
_MIN_INTEGRAL_DOUBLE = float(2**52)


def is_finite(value: Column | str) -> Column:
    """Return whether ``value`` is neither NaN nor infinite. Null input returns null."""
    return F.abs(value) < float("inf")


def round_half_up(value: Column) -> Column:
    """Round to the nearest integer, returned as a double. Ties round away from zero.

    Avoids both the per-row decimal allocation of ``round`` and the overflow of an unguarded ``floor``.
    """
    magnitude = F.abs(value)
    return F.when(
        magnitude < _MIN_INTEGRAL_DOUBLE, F.signum(value) * F.floor(magnitude + 0.5)
    ).otherwise(value)


def round_to_tenths(value: Column) -> Column:
    """Round ``value`` half up to one decimal place."""
    return round_half_up(value * 10) / 10


def mean_of_tenths(col_name: str) -> Column:
    """Aggregate: return the mean of one-decimal values, rounded half up to one decimal place.

    Values are summed as integer tenths, which doubles represent exactly, so summation order cannot
    change how a tie is rounded.
    """
    return round_half_up(F.avg(F.rint(F.col(col_name) * 10))) / 10


def rounded_mean(col_name: str) -> Column:
    """Aggregate: return the mean of values of any scale, rounded half up to one decimal place.

    Values are summed as decimals matching their printed form, which is exact in any order. A group
    falls back to doubles only if one of its values, such as infinity, cannot be cast to decimal.
    """
    decimal_value = F.col(col_name).try_cast("decimal(28,18)")
    count = F.count(col_name)
    decimal_mean = F.when(
        F.count(decimal_value) == count,
        F.round(F.try_divide(F.try_sum(decimal_value), count), 1),
    )
    return F.coalesce(
        decimal_mean.cast("double"), rounded_ratio(F.sum(col_name), count)
    )


def rounded_ratio(numerator: Column, denominator: Column) -> Column:
    """Return the ratio rounded half up to one decimal place, or null if the denominator is 0."""
    return round_half_up(F.try_divide(numerator * 10, denominator)) / 10


def percent_true(flag: Column | str) -> Column:
    """Aggregate: return the unrounded percentage of all rows where ``flag`` is true."""
    return 100 * F.count_if(flag) / F.count("*")


def discrete_percentile(col_name: str, quantile: float) -> Column:
    """Aggregate: return the value at ascending rank ``ceil(quantile * n)`` among the n non-null values.

    The result is exact. Each task keeps a count per distinct value and only these histograms are
    shuffled, so it scales to any group size for discrete values such as tenths of a mph or seconds.
    """
    return F.expr(f"percentile_disc({quantile}) WITHIN GROUP (ORDER BY `{col_name}`)")


def lower_median(col_name: str) -> Column:
    """Aggregate: return the median, taking the lower middle value when the count is even."""
    return discrete_percentile(col_name, 0.5)
