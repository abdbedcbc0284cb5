"""Evaluation instants taken from the data, never from the wall clock.

Jobs accept an explicit ``as_of``; when it is omitted they evaluate "as of the
newest record" of their main table, so reruns over the same data give the
same results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TS_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def newest(df: DataFrame, col: str) -> str | None:
    """Greatest value of a timestamp column as UTC text (one tiny aggregate)."""
    return df.agg(F.date_format(F.max(col), TS_FORMAT).alias("t")).first()["t"]


def month_start(instant: str) -> str:
    """First instant of the UTC month of ``instant`` (text in, text out)."""
    return instant[:7] + "-01 00:00:00"
