"""marketlake: market-data ingestion, validation, incremental loads and daily
reporting marts, written as Spark DataFrame jobs.

Every operator is a function from DataFrames to a DataFrame; jobs in
``marketlake.plans`` and ``marketlake.streaming`` compose them and store the
results as Parquet tables under a caller-supplied warehouse path.
"""

from marketlake.session import configure_session

__all__ = ["configure_session"]
