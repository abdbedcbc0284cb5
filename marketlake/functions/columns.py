"""Scalar column helpers: evaluation instants, UTC days, rounding, schemas."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructType

AsOf = "str | dt.datetime | Column"


def as_of_literal(as_of) -> Column:
    """The evaluation instant as a timestamp literal.

    Strings are read in the session zone (UTC); aware datetimes are converted
    to UTC first, so the literal never depends on the Python process's zone.
    """
    if isinstance(as_of, Column):
        return as_of
    if isinstance(as_of, dt.datetime):
        if as_of.tzinfo is not None:
            as_of = as_of.astimezone(dt.timezone.utc).replace(tzinfo=None)
        as_of = as_of.isoformat(sep=" ")
    return F.lit(str(as_of)).cast("timestamp")


def as_of_date(as_of) -> Column:
    """UTC date of the evaluation instant, the "today" of every mart."""
    return F.to_date(as_of_literal(as_of))


def days_before(as_of, days: int) -> Column:
    return as_of_literal(as_of) - F.make_dt_interval(F.lit(int(days)))


def hours_before(as_of, hours: int) -> Column:
    return as_of_literal(as_of) - F.make_dt_interval(F.lit(0), F.lit(int(hours)))


def lookback(df: DataFrame, time_col: str, as_of, days: int | None) -> DataFrame:
    """Rows with ``time_col >= as_of - days``; no upper bound, as in the marts.

    The predicate is a plain comparison with a literal, so it reaches the
    Parquet scan as a pushed filter.
    """
    if days is None:
        return df
    return df.where(F.col(time_col) >= days_before(as_of, days))


def day_of(col: str | Column) -> Column:
    """UTC calendar day of a timestamp (the session zone is fixed to UTC)."""
    return F.to_date(F.col(col) if isinstance(col, str) else col)


def half_up(col: str | Column, precision: int, scale: int) -> Column:
    """Round half away from zero to ``scale`` places and store as decimal.

    Spark's decimal cast rounds half up on the magnitude, which is the
    rounding PostgreSQL applies when a NUMERIC column receives a value.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.round(c, scale).cast(DecimalType(precision, scale))


def percent(part: Column, whole: Column, scale: int = 10, digits: int = 6) -> Column:
    """``part`` as a percentage of ``whole``, rounded once, half away from zero, to 2 places.

    One integral division of exact decimals does it: twice the wanted value in
    hundredths, plus one, halved.  Operands keep ``scale`` places and 30 digits
    in all.  NULL unless ``whole`` is positive and the result has at most
    ``digits`` integer digits.
    """
    p, w = part.try_cast(DecimalType(30, scale)), whole.try_cast(DecimalType(30, scale))
    fits = (w > 0) & (F.abs(p) < w * F.lit(10 ** (digits - 2)).cast(DecimalType(digits - 1, 0)))
    doubled = F.abs(p) * F.lit(20_000).cast(DecimalType(5, 0)) + w
    hundredths = F.call_function("div", doubled, w * F.lit(2).cast(DecimalType(1, 0)))
    return F.when(fits, (F.signum(p).cast("long") * hundredths).cast(DecimalType(20, 0)) / F.lit(100).cast(DecimalType(3, 0)))


def wide(col: str | Column, scale: int = 18) -> Column:
    """A decimal widened to ``decimal(38, scale)`` before averaging.

    Spark divides a decimal sum by the count at the sum's scale, so the scale
    of the averaged column is the precision of the mean.  At 18 places a mean
    (and a mean of such means) rounds to its stored scale as the exact value
    would, unless the digits in between are a run of 4s followed by 5 or more
    (about one chance in 10^10).  Sums keep ``38 - scale`` integer digits:
    20 at the default, enough for prices, percentages and seconds; volumes use
    ``scale=16``.
    """
    c = F.col(col) if isinstance(col, str) else col
    return c.cast(DecimalType(38, scale))


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns in order with their declared types.

    Absent columns become typed NULLs, extra columns are dropped, which is
    how the loaders map a batch onto a stored table.
    """
    present = set(df.columns)
    return df.select(
        *[
            (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )
