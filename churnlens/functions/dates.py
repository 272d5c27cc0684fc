"""YYYYMMDD parsing and UTC day and hour truncation, independent of the session time zone."""

from datetime import date, datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.schemas import COMPACT_DATE_COLUMNS

_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 24 * _MICROS_PER_HOUR


def _parse_yyyymmdd(digits: Column, earliest: int) -> Column:
    """Build a date arithmetically, which is much cheaper than string parsing and never throws."""
    year = (digits / 10000).cast("int")
    month = (digits / 100).cast("int") % 100
    day = digits % 100
    in_range = digits.between(earliest, 99991231) & month.between(1, 12) & (day >= 1)
    in_month = (day <= 28) | (
        day <= F.dayofmonth(F.last_day(F.make_date(year, month, F.lit(1))))
    )
    return F.when(in_range, F.when(in_month, F.make_date(year, month, day)))


def date_from_integer(value: Column) -> Column:
    """Parse a YYYYMMDD integer; null unless it is a valid eight-digit date."""
    return _parse_yyyymmdd(value, earliest=10000101)


def date_from_text(text: Column) -> Column:
    """Parse a YYYYMMDD string; null unless it is a valid date of exactly eight digits."""
    return _parse_yyyymmdd(
        F.when(text.rlike(r"\A[0-9]{8}\z"), text.try_cast("int")), earliest=10101
    )


def date_from_iso_text(text: Column) -> Column:
    """Parse a YYYY-MM-DD string; null unless it is a valid date in exactly that format."""
    return F.when(
        text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )


def parse_date_columns(df: DataFrame) -> DataFrame:
    """Convert a raw table's YYYYMMDD columns to dates. Ingested tables are left unchanged."""
    return df.withColumns(
        {
            name: date_from_integer(F.col(name))
            for name, dtype in df.dtypes
            if name in COMPACT_DATE_COLUMNS and dtype != "date"
        }
    )


def filter_through_date(df: DataFrame, column: str, end_date: date) -> DataFrame:
    """Parse a raw table's dates and keep rows with a valid date on or before ``end_date``.

    Raw YYYYMMDD integers are also filtered directly so predicate pushdown can use file statistics.
    """
    if dict(df.dtypes)[column] != "date":
        df = df.filter(
            F.col(column)
            <= end_date.year * 10_000 + end_date.month * 100 + end_date.day
        )
    return parse_date_columns(df).filter(F.col(column) <= end_date)


def _floor_micros(moment: Column, unit: int) -> Column:
    micros = F.unix_micros(moment)
    return micros - F.pmod(micros, F.lit(unit))


def utc_date(moment: Column) -> Column:
    """Return the UTC date of a timestamp."""
    epoch_days = _floor_micros(moment, _MICROS_PER_DAY) / _MICROS_PER_DAY
    return F.date_from_unix_date(epoch_days.cast("int"))


def utc_hour(moment: Column) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_micros(_floor_micros(moment, _MICROS_PER_HOUR))


def timestamp_literal(moment: datetime) -> Column:
    """Return a timestamp literal, treating naive datetimes as UTC."""
    return F.lit(moment if moment.tzinfo else moment.replace(tzinfo=timezone.utc))


def month_number(date_col: Column) -> Column:
    """Return a sequential month index for computing month differences and ranges."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def month_start(month_index: Column) -> Column:
    """Return the first day of the month for an index produced by ``month_number``."""
    return F.make_date((month_index / 12).cast("int"), month_index % 12 + 1, F.lit(1))
