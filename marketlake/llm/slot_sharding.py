"""Shard records through a fixed number of virtual slots.

A record's id hashes to one of ``N_SLOTS`` slots for good.  Bytes are summed
per slot, and a small versioned map sends slots to shards.  Rebalancing edits
the map: slots stay where they are while their shard has room, so few records
move.

Defined cases: a NULL text has no bytes; a NULL id hashes like any value; rows
with equal ids share a slot; an empty table has an empty map; more shards than
used slots leaves shards empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.llm.common import read_table, staged

N_SLOTS = 4096
N_SHARDS = 40
#: Bytes that a stored record takes besides its text.
RECORD_OVERHEAD = 16
#: Pieces of a slot that are numbered apart, so that no task sorts a large slot.
PIECES = 16
#: A rebalanced shard may exceed the mean load by this share.
TOLERANCE = 0.01


def virtual_slot(key: str = "doc_id", n_slots: int = N_SLOTS):
    return F.pmod(F.xxhash64(F.col(key)), F.lit(n_slots)).cast("int")


def record_size(text: str = "text"):
    return (F.octet_length(F.coalesce(F.col(text), F.lit(""))) + RECORD_OVERHEAD).cast("long")


def assign_slots(loads: DataFrame, n_shards: int = N_SHARDS, previous: DataFrame | None = None,
                 version: int = 1) -> DataFrame:
    """A slot map (version, virtual_slot, shard) from bytes per slot (virtual_slot, bytes).

    Heaviest slot first, each slot keeps its shard of ``previous`` while that
    stays within the mean load and otherwise goes to the least loaded shard.
    The input has one row per slot, a fixed number, whatever the table's size.
    """
    if previous is None:
        current = loads.withColumn("old_shard", F.lit(-1))
    else:
        old = previous.select("virtual_slot", F.col("shard").cast("int").alias("old_shard"))
        current = loads.join(old, "virtual_slot", "left").withColumn(
            "old_shard", F.coalesce(F.when(F.col("old_shard") < n_shards, F.col("old_shard")), F.lit(-1)))
    heaviest_first = F.array_sort(F.collect_list(F.struct(
        (-F.col("bytes")).alias("minus"), F.col("virtual_slot"), F.col("old_shard"))))
    gathered = current.groupBy().agg(heaviest_first.alias("slots"), F.sum("bytes").alias("total")).select(
        "slots", (F.coalesce(F.col("total"), F.lit(0)) * ((1 + TOLERANCE) / n_shards)).alias("room"))
    picked = F.expr(f"""
        aggregate(slots,
          struct(array_repeat(0L, {int(n_shards)}) AS loads, cast(array() AS array<int>) AS shards),
          (acc, s) -> transform(array(if(
              s.old_shard >= 0 AND get(acc.loads, s.old_shard) - s.minus <= room,
              s.old_shard,
              cast(array_position(acc.loads, array_min(acc.loads)) - 1 AS int))),
            k -> struct(
              transform(acc.loads, (x, i) -> if(i = k, x - s.minus, x)) AS loads,
              array_append(acc.shards, k) AS shards))[0]).shards""")
    return gathered.select(F.explode(F.arrays_zip(F.col("slots.virtual_slot").alias("virtual_slot"),
                                                  picked.alias("shard"))).alias("m")).select(
        F.lit(version).alias("version"), "m.virtual_slot", "m.shard")


def save_slot_map(slot_map: DataFrame, path: str) -> None:
    """Store one version of the map under ``path``; other versions stay, and the same one is replaced."""
    writer = slot_map.coalesce(1).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("version").parquet(path)


def load_slot_map(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """A stored slot map: the given version, or the newest."""
    stored = spark.read.schema("virtual_slot int, shard int, version int").parquet(path)
    if version is None:
        version = stored.agg(F.max("version")).first()[0]
    return stored.where(F.col("version") == F.lit(version)).select("version", "virtual_slot", "shard")


def slot_loads(records: DataFrame) -> DataFrame:
    """Bytes per virtual slot of records with ``virtual_slot`` and ``size``."""
    return records.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"))


def shard_records(docs: DataFrame, n_shards: int = N_SHARDS, slot_map: DataFrame | None = None) -> DataFrame:
    """``docs`` with their ``shard``, which replaces a column of that name; texts are not shuffled, as the map has a fixed size."""
    docs = docs.drop("shard")
    if slot_map is None:
        slot_map = assign_slots(slot_loads(docs.select(virtual_slot().alias("virtual_slot"),
                                                       record_size().alias("size"))), n_shards)
    rows = docs.select(F.struct("*").alias("row"), virtual_slot().alias("virtual_slot"))
    return rows.join(F.broadcast(slot_map.select("virtual_slot", "shard")), "virtual_slot").select("row.*", "shard")


def shard_positions(docs: DataFrame, n_shards: int = N_SHARDS, map_path: str | None = None) -> DataFrame:
    """Per document its size, text checksum, shard and position (``slot``) within the shard.

    Positions are gapless from 0: rows are numbered inside pieces of virtual
    slots, and each piece starts where the pieces before it in the shard end.
    With ``map_path`` the map is stored there as version 1.
    """
    records = staged(docs.select(
        "doc_id", record_size().alias("size"),
        F.crc32(F.coalesce(F.col("text"), F.lit(""))).alias("text_crc32"),
        virtual_slot().alias("virtual_slot"),
        F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(PIECES)).cast("int").alias("piece")), "shard-records")
    slot_map = staged(assign_slots(slot_loads(records), n_shards), "slot-map")
    if map_path is not None:
        save_slot_map(slot_map, map_path)
    shards = F.broadcast(slot_map.select("virtual_slot", "shard"))
    before = Window.partitionBy("shard").orderBy("virtual_slot", "piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        records.groupBy("virtual_slot", "piece").agg(F.count("*").alias("rows")).join(shards, "virtual_slot")
        .select("virtual_slot", "piece", "shard", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start"))
    )
    within = Window.partitionBy("virtual_slot", "piece").orderBy("doc_id", "text_crc32", "size")
    return (
        records.withColumn("place", F.row_number().over(within))
        .join(F.broadcast(starts), ["virtual_slot", "piece"])  # N_SLOTS * PIECES rows at most
        .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                (F.col("start") + F.col("place") - 1).cast("long").alias("slot"),
                F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")
    )


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shards and positions of the whole ``documents`` table."""
    return shard_positions(read_table(spark, folder, "documents"))
