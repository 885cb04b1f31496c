"""Arithmetic expressions that remain accurate for very large values."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    floor,
    lit,
    log1p,
    log2,
    signum,
    when,
)

from kerbside.functions.parsing import is_finite

_FLOAT_SIGNIFICAND_BITS = 24
_BAND_BITS = 16


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide two non-negative integers, rounding down."""
    return call_function("div", dividend.cast("bigint"), lit(divisor))


def ceil_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide two non-negative integers, rounding up."""
    return floor_div(dividend + divisor - 1, divisor)


def signed_log(value: Column | str) -> Column:
    """Return ``sign(x) * log1p(abs(x))``, a log transform that supports zero and negative values.

    Spark's ``asinh`` is unsuitable because it returns negative infinity for large negative values.
    """
    return signum(value) * log1p(F.abs(value))


def decompose_float(col_name: str) -> tuple[Column, Column]:
    """Decompose a 32-bit float into a scale factor (``unit``) and an integer multiplier (``units``).

    Summing ``units`` by ``unit`` is exact, so a value can later be retracted without rounding error.
    Each unit covers a wide range of magnitudes. Zero, NaN and infinities are their own unit.
    """
    value = col(col_name).cast("double")
    band_exponent = floor(log2(F.abs(value)) / _BAND_BITS) * _BAND_BITS
    is_finite_nonzero = is_finite(value) & (value != 0)
    unit = when(
        is_finite_nonzero, F.pow(2, band_exponent - _FLOAT_SIGNIFICAND_BITS - 1)
    ).otherwise(value)
    units = (
        when(is_finite_nonzero, value / unit)
        .otherwise(1)
        .cast("bigint")
        .cast("decimal(20, 0)")
    )
    return unit.alias("unit"), units.alias("units")
