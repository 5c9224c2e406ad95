"""Numeric helpers that behave the same with ANSI mode on or off."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, coalesce, lit, try_divide, when

from cohortlens.functions import ColumnOrName, as_column


def is_finite(value: ColumnOrName) -> Column:
    """Return false for positive or negative infinity and NaN, which Spark orders above infinity."""
    return F.abs(value) < math.inf


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null so that aggregates skip them."""
    return when(is_finite(value), as_column(value))


def zero_if_null(value: ColumnOrName) -> Column:
    """Replace null with 0, preserving the data type."""
    return coalesce(value, lit(0))


def safe_ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide two columns, returning 0 if the denominator is 0 or either input is null."""
    return zero_if_null(try_divide(numerator, denominator))


def rounded_ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, scale: int = 2
) -> Column:
    """Divide two integer columns and round half to even.

    Uses decimal division because ties such as 0.075 are not exactly representable as doubles.
    """
    quotient = try_divide(
        as_column(numerator).cast("decimal(19,0)"),
        as_column(denominator).cast("decimal(19,0)"),
    )
    return bround(quotient, scale).cast("double")


def rounded_percent(count: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``count`` as a percentage of ``total``, rounded to two decimal places."""
    return rounded_ratio(as_column(count) * 100, total)
