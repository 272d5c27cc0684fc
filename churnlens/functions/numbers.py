"""Strict numeric parsing and safe division.

Spark's casts also accept ``NaN``, ``1d``, ``0x1p3`` and tabs, so strings are checked against the
allowed numeric characters before casting.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from churnlens.schemas import EXACT_DECIMAL

_NUMBER_PATTERN = r"\A[-+.0-9eE ]++\z"
_INTEGER_PATTERN = r"\A[-+0-9 ]++\z"


def number_from_text(text: Column) -> Column:
    """Parse a finite decimal number as a double; null for any other input."""
    # Modulo infinity preserves finite values and turns overflow into NaN, avoiding a second cast.
    finite = F.nanvl(text.try_cast("double") % math.inf, F.lit(None))
    return F.when(text.rlike(_NUMBER_PATTERN), finite)


def integer_from_text(text: Column) -> Column:
    """Parse optionally signed digits as a 32-bit integer; null for any other input."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("int"))


def decimal_from_text(text: Column) -> Column:
    """Parse an exact decimal, rounded half up to nine places; null if invalid or too large."""
    magnitude = F.abs(number_from_text(text))
    # Treat tiny values such as 1e-999999999 as zero so they are not expanded digit by digit.
    return (
        F.when(magnitude < 1e-10, F.lit("0"))
        .when(magnitude < 1e30, text)
        .try_cast(EXACT_DECIMAL)
    )


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return the ratio if the denominator is positive, otherwise 0."""
    return F.when(denominator > 0, numerator / denominator).otherwise(0.0)


def percent(part: Column, total: Column) -> Column:
    """Return a percentage rounded half to even to two decimals; 0 unless the total is positive."""
    return F.bround(ratio_or_zero(part * 100.0, total), 2)


def sum_or_zero(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(column), F.lit(0))
