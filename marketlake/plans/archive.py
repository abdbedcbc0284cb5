"""An archive of landed responses that stores each distinct body once.

Feeds answer many requests with the same text, so bodies are most of what an
archive holds and much of it is repeated.  The archive therefore has two
tables: ``archived_entries`` with one row per response, by feed and day, and
``archived_bodies`` with one row per distinct body under its SHA-256.  A body
belongs to the first response that carries it.  Bodies are stored before the
entries that name them, so an archiving run that was cut off can run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from marketlake.functions.columns import day_of
from marketlake.plans.store import Warehouse
from marketlake.schemas import FEED_RESPONSES

ENTRIES, BODIES = "archived_entries", "archived_bodies"
#: Partition of an entry: its UTC day, a space and its feed.
PART = "feed_day"

ENTRY = StructType([
    *[f for f in FEED_RESPONSES.fields if f.name != "body"],
    StructField("body_key", StringType()), StructField(PART, StringType())])
BODY = StructType([
    StructField("body_key", StringType()), StructField("body", StringType()), StructField("n_bytes", LongType()),
    StructField("api_name", StringType()), StructField("fetch_date", DateType())])


def archive_responses(wh: Warehouse, responses: DataFrame) -> int:
    """Add the responses that the archive lacks, known by their id; returns how many were added."""
    keyed = responses.select(
        *FEED_RESPONSES.fieldNames(), F.sha2("body", 256).alias("body_key"), day_of("fetched_at").alias("fetch_date"))
    keyed = keyed.withColumn(PART, F.concat(F.col("fetch_date").cast("string"), F.lit(" "), "api_name"))
    first, last = keyed.agg(F.min(PART), F.max(PART)).first()
    if first is None:
        return 0
    held = wh.read(ENTRIES, ENTRY).where(F.col(PART).between(first, last))  # only the batch's days are read
    fresh = keyed.join(held.select(PART, "response_id"), [PART, "response_id"], "left_anti")
    owner = F.min(F.struct("fetched_at", "response_id", "api_name", "fetch_date", "body")).alias("_first")
    bodies = fresh.where(F.col("body").isNotNull()).groupBy("body_key").agg(owner)
    bodies = bodies.join(wh.read(BODIES, BODY).select("body_key"), "body_key", "left_anti")
    wh.append(BODIES, bodies.select(
        "body_key", "_first.body", F.octet_length("_first.body").cast("long").alias("n_bytes"),
        "_first.api_name", "_first.fetch_date"))
    return wh.append(ENTRIES, fresh.select(*ENTRY.fieldNames()), PART)


def restored_responses(wh: Warehouse) -> DataFrame:
    """Every archived response with all its columns."""
    bodies = wh.read(BODIES, BODY).select("body_key", "body")
    return wh.read(ENTRIES, ENTRY).join(bodies, "body_key", "left").select(*FEED_RESPONSES.fieldNames())


def _fingerprint(responses: DataFrame) -> tuple:
    """Number of rows and the sum of their hashes, whatever their order."""
    columns = [F.col(c) for c in FEED_RESPONSES.fieldNames()]
    row = F.xxhash64(*columns, *[c.isNull() for c in columns]).cast("decimal(20,0)")
    return tuple(responses.agg(F.count(F.lit(1)), F.sum(row)).first())


def check_archive(wh: Warehouse, responses: DataFrame) -> None:
    """Fail unless restoring the archive gives exactly ``responses``."""
    if _fingerprint(restored_responses(wh)) != _fingerprint(responses):
        raise RuntimeError("the archive does not restore the responses it was given")


def archive_summary(wh: Warehouse) -> DataFrame:
    """Per feed and day: responses, those without a body, and the bodies first seen then with their size."""
    entries = wh.read(ENTRIES, ENTRY).groupBy("api_name", day_of("fetched_at").alias("fetch_date")).agg(
        F.count(F.lit(1)).alias("responses"), F.count_if(F.col("body_key").isNull()).alias("without_body"))
    bodies = wh.read(BODIES, BODY).groupBy("api_name", "fetch_date").agg(
        F.count(F.lit(1)).alias("new_bodies"), F.sum("n_bytes").alias("new_bytes"))
    return entries.join(bodies, ["api_name", "fetch_date"], "left").fillna(0, ["new_bodies", "new_bytes"])
