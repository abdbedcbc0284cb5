"""Session settings the operators rely on."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings that change results or plans.  Days are UTC days, AQE re-plans
# joins and aggregations from measured sizes, and parquet partition columns
# keep their declared types.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionColumnTypeInference.enabled": "false",
}


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings every job in this package assumes."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    return spark
