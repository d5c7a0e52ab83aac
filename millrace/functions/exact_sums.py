"""Decompose doubles into an integer mantissa and a base-2 exponent for exact addition and retraction.

Keep one sum of mantissas per exponent. A running total of plain doubles would accumulate rounding error with
every correction, and adding a very large value would permanently lose the small ones.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MANTISSA_TYPE = "decimal(38, 0)"
# The exponent of the smallest positive double, and a sentinel exponent that overflows to infinity.
MIN_EXPONENT = -1074
INFINITE_EXPONENT = 2000


def exponent(value: Column) -> Column:
    """Return ``e`` such that ``2 ** e`` divides ``value``. +inf and -inf get different exponents so they cannot cancel."""
    finite_exp = F.greatest(F.floor(F.log2(F.abs(value))) - 54, F.lit(MIN_EXPONENT))
    return (
        F.when(F.abs(value) == float("inf"), INFINITE_EXPONENT + F.signum(value))
        .otherwise(finite_exp)
        .cast("int")
    )


def mantissa(value: Column) -> Column:
    scaled = F.when(F.abs(value) == float("inf"), F.signum(value)).otherwise(
        value / F.pow(2.0, exponent(value))
    )
    return scaled.cast("long").cast(MANTISSA_TYPE)


def to_double(mantissa_sum: Column, shared_exponent: Column) -> Column:
    return F.when(mantissa_sum == 0, 0.0).otherwise(
        mantissa_sum.cast("double") * F.pow(2.0, shared_exponent)
    )
