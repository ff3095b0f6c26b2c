"""Numeric expressions shared by the statistics and the metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_BUCKETS_PER_LOG_UNIT = 2048
_SUM_UNITS = (2.0**20, 1.0, 2.0**-20)


def double(value: float | None) -> Column:
    """Return a literal of type double, even when ``value`` is None."""
    return F.lit(value).cast("double")


def is_finite(number: Column) -> Column:
    """Return false for both infinities and for NaN, which Spark sorts above infinity."""
    return F.abs(number) < float("inf")


def clip(number: Column, lower: Column, upper: Column) -> Column:
    """Clamp a number to the bounds, propagating nulls that ``least`` and ``greatest`` would skip."""
    return (
        F.when(number < lower, lower)
        .when(number > upper, upper)
        .when(lower <= upper, number.cast("double"))
    )


def magnitude_bucket(number: Column) -> Column:
    """Map a number to an order-preserving, log-scale bucket about 0.05% wide.

    Integers below 2048 each get their own bucket, and all 64-bit integers fit in 180,000 buckets.
    """
    value = number.cast("double")
    return (F.signum(value) * F.log1p(F.abs(value)) * _BUCKETS_PER_LOG_UNIT).cast(
        "bigint"
    )


def deterministic_sum(column: str) -> Column:
    """Sum doubles independently of row order, so equal inputs give identical results.

    Each value is split into multiples of a few powers of two, and each component is summed without rounding
    error (pre-rounding, after Demmel and Nguyen, "Fast Reproducible Floating-Point Summation", 2013).
    """
    quoted = f"`{column}`"
    partial_sums = []
    prev_rounded = "0D"
    for unit in _SUM_UNITS:
        rounded = f"if(abs({quoted}) < {unit * 2.0**52}D, rint({quoted} / {unit}D) * {unit}D, {quoted})"
        partial_sums.append(f"sum({rounded} - {prev_rounded})")
        prev_rounded = rounded
    return F.expr(" + ".join([*partial_sums, f"sum({quoted} - {prev_rounded})"]))
