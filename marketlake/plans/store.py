"""A Parquet warehouse: append, keyed upsert and partition replacement.

Tables are directories under one root, partitioned by a date column.  Parquet
has no MERGE or DELETE, so an upsert materialises the merged rows of the
touched partitions in a staging directory first and then overwrites only
those partitions; the files being replaced are never read lazily while they
are rewritten.  One writer per table is assumed.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketlake.functions.columns import conform
from marketlake.operators.loads import upsert


def work_root(spark: SparkSession) -> str:
    """The shared folder for tables and staging: the session's checkpoint dir.

    On a cluster ``spark.checkpoint.dir`` must name shared storage.  Only a
    local-mode session without the setting gets a fresh private folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if not current:
        current = sc.getConf().get("spark.checkpoint.dir", None)
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
    import tempfile

    local = tempfile.mkdtemp(prefix="marketlake-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def fresh_root(spark: SparkSession, label: str) -> str:
    """A new, empty warehouse folder for one run under the shared root."""
    return f"{work_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


class Warehouse:
    """Parquet tables under ``root``; every write goes through the file committer."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _fs(self, path: str):
        jvm = self.spark._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self, name: str) -> bool:
        p, fs = self._fs(self.path(name))
        return fs.exists(p)

    def _remove_own(self, path: str) -> None:
        """Delete a staging folder this warehouse created in the same run."""
        p, fs = self._fs(path)
        if fs.exists(p):
            fs.delete(p, True)

    def read(self, name: str, schema: StructType) -> DataFrame:
        """A stored table conformed to ``schema``, or an empty frame when absent.

        Partition columns are part of ``schema``; they are read back as text
        (type inference is off) and cast to their declared type.
        """
        if not self.exists(name):
            # The filter tells the optimizer that there are no rows, so a join with them moves nothing.
            return self.spark.createDataFrame([], schema).where(F.lit(False))
        # An explicit schema also reads a table whose writes were all empty.
        return conform(self.spark.read.schema(schema).parquet(self.path(name)), schema)

    def append(self, name: str, df: DataFrame, partition_col: str | None = None, balanced: bool = False) -> int:
        """Append rows and return how many were written, counted during the write.

        ``balanced`` rows lie together by ``partition_col`` already and are written where they are.
        ``df`` may read the same table: it sees the files that were there when it was defined.
        """
        if partition_col and not balanced:
            # Rebalance by the partition column: few files per partition, and
            # AQE splits a partition that is too large for one task.
            df = df.hint("rebalance", partition_col)
        return self._write_counted(df, self.path(name), "append", partition_col)

    @staticmethod
    def _write_counted(df: DataFrame, path: str, mode: str, partition_col: str | None = None) -> int:
        written = Observation()
        writer = df.observe(written, F.count(F.lit(1)).alias("rows")).write.mode(mode)
        if partition_col:
            writer = writer.partitionBy(partition_col)
        writer.parquet(path)
        return int(written.get["rows"])

    def stage(self, name: str, df: DataFrame) -> tuple[DataFrame, str]:
        """Materialise ``df`` under ``_staging`` and read it back (cuts lineage)."""
        path = f"{self.root}/_staging/{name}-{uuid.uuid4().hex[:12]}"
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path), path

    def overwrite_partitions(self, name: str, df: DataFrame, partition_col: str) -> None:
        """Replace exactly the partitions present in ``df`` (dynamic overwrite)."""
        (
            df.hint("rebalance", partition_col)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(partition_col)
            .parquet(self.path(name))
        )

    def replace_table(self, name: str, df: DataFrame, partition_col: str) -> None:
        """Replace the whole table; ``df`` must not read it."""
        (
            df.hint("rebalance", partition_col)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "static")
            .partitionBy(partition_col)
            .parquet(self.path(name))
        )

    def replace_partition(self, name: str, df: DataFrame, partition_col: str, value: str) -> int:
        """Static overwrite of one partition; an empty ``df`` clears it.

        Returns the number of rows now in the partition.
        """
        return self._write_counted(df.drop(partition_col), f"{self.path(name)}/{partition_col}={value}", "overwrite")

    def upsert(
        self,
        name: str,
        fresh: DataFrame,
        key: Sequence[str],
        partition_col: str,
        sticky: Sequence[str] = (),
        partition_value=None,
    ) -> int:
        """Keyed upsert touching only the partitions that ``fresh`` covers.

        ``partition_value`` (a Column) derives the partition column from the
        key, e.g. the month of ``snapshot_date``; it must be a function of the
        key so a key never moves between partitions.

        Returns the number of fresh rows.  The fresh rows are staged once, the
        stored rows of their partitions are merged with them (full outer join),
        the merge is staged, and only those partitions are overwritten.
        """
        if partition_value is not None:
            fresh = fresh.withColumn(partition_col, partition_value)
        schema = fresh.schema
        if not self.exists(name):
            self.overwrite_partitions(name, fresh, partition_col)
            return int(self.spark.read.schema(schema).parquet(self.path(name)).count())
        staged_fresh, fresh_path = self.stage(f"{name}-fresh", fresh)
        count = int(staged_fresh.count())
        stored = self.read(name, schema)
        touched = [r[0] for r in staged_fresh.select(partition_col).distinct().collect()]
        stored = stored.where(F.col(partition_col).isin(touched))  # only their files are read
        merged = upsert(stored, staged_fresh, key, sticky)
        staged_merge, merge_path = self.stage(f"{name}-merge", merged)
        self.overwrite_partitions(name, staged_merge, partition_col)
        self._remove_own(fresh_path)
        self._remove_own(merge_path)
        return count
