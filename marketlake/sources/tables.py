"""Readers of the landed Parquet tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.functions.columns import conform
from marketlake.schemas import LANDED


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_landed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One landed table under ``root`` (``<root>/<name>.parquet``).

    The declared schema is applied with ``conform``, so a file with extra or
    differently ordered columns still yields the documented shape, and the
    projection and filters of later operators reach the Parquet scan.
    """
    return conform(spark.read.parquet(table_path(root, name)), LANDED[name])
