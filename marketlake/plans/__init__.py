"""Batch jobs: loads, mart refreshes and the hourly run, over a Parquet warehouse."""
