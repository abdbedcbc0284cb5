"""Incremental ingestion with Structured Streaming.

A file stream over the landed folder feeds ``foreachBatch``, which runs the
same idempotent loads as the batch jobs:

* raw and processed rows are appended only for keys not stored yet, so a
  micro-batch replayed after a failure appends nothing twice;
* quarantined rows and audit rows are written to a partition named after the
  micro-batch id and replace it, so a replay rewrites the same rows;
* progress is tracked in the checkpoint folder, so a restart resumes after
  the last committed micro-batch.

There is no watermark: a late row is compared with everything stored, however
old, exactly as the batch loads do.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from marketlake.plans import jobs, loading
from marketlake.plans.clock import newest
from marketlake.plans.refresh import refresh_marts
from marketlake.plans.store import Warehouse
from marketlake.schemas import LANDED
from marketlake.sources import feeds


def _source(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """A file stream reads a folder: a single landed file becomes its folder
    plus a file-name filter, so new files of that name pattern are picked up."""
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return str(p.getParent().toString()), p.getName()
    return path, None


def _run(
    spark: SparkSession,
    source: str,
    schema: StructType,
    checkpoint: str,
    handle: Callable[[DataFrame, int], None],
    max_files_per_trigger: int | None = None,
    processing_time: str | None = None,
):
    """Start a file stream over ``source`` that hands each micro-batch to ``handle``.

    With no ``processing_time`` the query consumes what is available and
    stops (``availableNow``); otherwise it keeps polling at that interval and
    the running query is returned.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    folder, pattern = _source(spark, source)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    stream = reader.parquet(folder)
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    if processing_time:
        return writer.trigger(processingTime=processing_time).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def stream_table_load(
    spark: SparkSession,
    source: str,
    feed_name: str,
    wh: Warehouse,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    processing_time: str | None = None,
    on_batch: Callable[[DataFrame, int, loading.LoadResult], None] | None = None,
):
    """Stream flattened rows of one feed (market, candles or sentiment) into
    the raw and processed tables, first write wins, restartable."""
    feed = loading.FEEDS[feed_name]
    table = {"market": "market_snapshots", "candles": "candles", "sentiment": "sentiment_readings"}
    schema = LANDED[table[feed_name]]

    def handle(batch: DataFrame, batch_id: int) -> None:
        as_of = newest(batch, "created_at")
        if as_of is None:
            return
        result = loading.load_feed(wh, feed, batch, as_of, batch_label=f"b{batch_id}")
        if on_batch is not None:
            on_batch(batch, batch_id, result)

    return _run(spark, source, schema, checkpoint, handle, max_files_per_trigger, processing_time)


def stream_request_audit(
    spark: SparkSession,
    source: str,
    wh: Warehouse,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    processing_time: str | None = None,
):
    """Append one request-log row per streamed response, exactly once."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        label = f"b{batch_id}"
        rows = feeds.request_audit(batch).withColumn("batch", F.lit(label))
        wh.replace_partition("api_request_logs", rows, "batch", label)

    return _run(
        spark, source, LANDED["feed_responses"], checkpoint, handle,
        max_files_per_trigger, processing_time,
    )


def stream_responses(
    spark: SparkSession,
    source: str,
    watchlist: DataFrame,
    run_logs: DataFrame,
    wh: Warehouse,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    processing_time: str | None = None,
):
    """Run the hourly pipeline on every micro-batch of landed responses.

    Each micro-batch is parsed, validated and loaded against everything
    stored so far, marts are refreshed at the batch's newest fetch time, and
    audit rows are written under the micro-batch's run id.  Marts keep their days
    before the first one that the micro-batch touches.  When a feed fails to load
    or a mart to store, the stream stops without committing the micro-batch, and a
    restart runs it again: nothing is skipped, and stored keys add nothing.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        as_of = newest(batch, "fetched_at")
        if as_of is None:
            return
        jobs.hourly_run(
            spark, wh, batch, watchlist, run_logs, as_of, pipeline_id=f"stream-b{batch_id}",
            raise_on_failure=True, touched_days_only=True,
        )

    return _run(
        spark, source, LANDED["feed_responses"], checkpoint, handle,
        max_files_per_trigger, processing_time,
    )


REFRESH_LOG = StructType(
    [
        StructField("batch_id", LongType(), False),
        StructField("since", StringType(), True),
        StructField("mart", StringType(), False),
        StructField("rows", LongType(), False),
    ]
)


def stream_marts_refresh(
    spark: SparkSession,
    source: str,
    sentiment: DataFrame,
    run_logs: DataFrame,
    wh: Warehouse,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    processing_time: str | None = None,
):
    """Load streamed market rows, then refresh the marts for the days the
    micro-batch touched.

    ``since`` is the earliest snapshot date of the micro-batch's valid rows (not
    only of the rows inserted, so a replay still refreshes).  Keyed market marts are
    rewritten from that day on, because later days' row frames can include
    the new rows; the mover marts replace the day of the evaluation instant.
    The refresh log records (batch, since, mart, rows) per micro-batch.
    """

    def after_load(batch: DataFrame, batch_id: int, result: loading.LoadResult) -> None:
        as_of = newest(batch, "created_at")
        market = loading.stored_since(wh, "market", as_of)
        since = result.since
        done = refresh_marts(spark, wh, market, sentiment, run_logs, as_of, since={"market": since},
                             state=loading.stored_coin_state(wh))
        log = done.select(
            F.lit(int(batch_id)).cast("long").alias("batch_id"),
            F.lit(since).alias("since"),
            "mart",
            "rows",
        ).withColumn("batch", F.lit(f"b{batch_id}"))
        wh.replace_partition("refresh_log", log, "batch", f"b{batch_id}")

    return stream_table_load(
        spark, source, "market", wh, checkpoint, max_files_per_trigger, processing_time,
        on_batch=after_load,
    )
