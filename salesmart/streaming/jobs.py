"""Streaming jobs over the raw feeds.

Each ``start_*`` function takes a streaming DataFrame of raw feed rows (see
:func:`read_feed_stream`), the folders for its output and checkpoint, and a
trigger, and returns the started :class:`~pyspark.sql.streaming.StreamingQuery`.
Read appended rows with :func:`~salesmart.sources.batches.read_batches`, running
totals with :func:`~salesmart.sources.batches.read_result` and the latest state
per order line with :func:`~salesmart.plans.loads.latest_order_lines`.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from salesmart.plans import cleaning, domestic, export
from salesmart.plans.order_feed import latest_order_line_status
from salesmart.sources.batches import write_batch, write_result
from salesmart.sources.feeds import as_feed, feed_schema
from salesmart.sources.files import read_csv_text


def read_feed_stream(
    spark: SparkSession,
    path: str,
    name: str,
    max_files_per_trigger: int | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Read the files arriving under ``path`` as a stream of raw feed rows.

    ``file_format`` is ``parquet`` or ``csv``; CSV files need a header row and
    are read as text with ``"`` as the quote escape, empty fields as NULL and
    surrounding spaces kept, like the batch CSV reader.
    """
    reader = spark.readStream.schema(_stream_schema(spark, path, name, file_format))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_format == "csv":
        return as_feed(reader.option("header", True).option("escape", '"').option("enforceSchema", False).csv(path), name)
    return as_feed(reader.parquet(path), name)


def _stream_schema(spark: SparkSession, path: str, name: str, file_format: str) -> StructType:
    """The columns of the files that have arrived, in their own order; the declared ones if there are none yet."""
    if file_format not in ("csv", "parquet"):
        raise ValueError(f"unsupported feed format {file_format!r}")
    try:
        return (read_csv_text(spark, path) if file_format == "csv" else spark.read.parquet(path)).schema
    except AnalysisException:
        return feed_schema(name)


def stream_id(spark: SparkSession) -> str:
    """The id of the running stream, which it keeps in its checkpoint: a new checkpoint is a new stream."""
    return spark.sparkContext.getLocalProperty("sql.streaming.queryId")


def _start(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str = "append",
    available_now: bool = True,
    name: str | None = None,
) -> StreamingQuery:
    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(handler)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


# --------------------------------------------------------------- appends


def start_clean_order_lines(
    raw_stream: DataFrame, sink: str, quarantine: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Clean the domestic feed as it arrives: typed rows to ``sink``, dropped rows to ``quarantine``.

    Each micro-batch is read once, persisted, and split into the two outputs.
    """
    spark = raw_stream.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write_batch(cleaning.clean_order_lines(batch), sink, stream_id(spark), batch_id)
            write_batch(cleaning.quarantine_order_lines(batch), quarantine, stream_id(spark), batch_id)
        finally:
            batch.unpersist()

    return _start(raw_stream, handle, checkpoint, available_now=available_now)


def start_clean_export_lines(
    raw_stream: DataFrame, sink: str, quarantine: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Clean the export feed as it arrives: typed rows to ``sink``, dropped rows to ``quarantine``."""
    spark = raw_stream.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write_batch(cleaning.clean_export_lines(batch), sink, stream_id(spark), batch_id)
            write_batch(cleaning.quarantine_export_lines(batch), quarantine, stream_id(spark), batch_id)
        finally:
            batch.unpersist()

    return _start(raw_stream, handle, checkpoint, available_now=available_now)


def start_dedupe_order_lines(raw_stream: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Pass each feed row number to ``sink`` once, however late its copies come.

    The state store remembers every row number emitted, so memory grows with
    the number of distinct rows, held by the state store across executors.
    """
    spark = raw_stream.sparkSession
    deduped = raw_stream.dropDuplicates(["row_no"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, sink, stream_id(spark), batch_id)

    return _start(deduped, handle, checkpoint, available_now=available_now)


def start_daily_revenue_watermark(
    raw_stream: DataFrame, sink: str, checkpoint: str, lateness: str = "91 days", available_now: bool = True
) -> StreamingQuery:
    """Daily revenue of cleaned lines, each day emitted once it can no longer change.

    The event time is the parsed order date.  Rows arriving later than
    ``lateness`` behind the newest date seen are dropped by the watermark;
    every other row counts in its day.  Undated rows have no day.  Rows dated
    after today are left out, as one mistyped year would otherwise make every
    later row late.
    """
    spark = raw_stream.sparkSession
    sales = cleaning.clean_order_lines(raw_stream).where(F.col("Date") <= F.current_date())
    # The day itself (its midnight) is the event time and the grouping key, so
    # days do not depend on how the session's time zone aligns time windows.
    daily = (
        sales.withColumn("event_time", F.col("Date").cast("timestamp"))
        .withWatermark("event_time", lateness)
        .groupBy("event_time")
        .agg(F.sum("Amount").alias("_rev"), F.count(F.lit(1)).alias("Lines"))
        .select(F.to_date("event_time").alias("Day"), F.col("_rev").cast("double").alias("Revenue"), "Lines")
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, sink, stream_id(spark), batch_id)

    return _start(daily, handle, checkpoint, output_mode="append", available_now=available_now)


# ------------------------------------------------ tables replaced per batch


def _start_running_table(
    result: DataFrame, table: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    spark = result.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_result(batch, table, stream_id(spark), batch_id)

    return _start(result, handle, checkpoint, output_mode="complete", available_now=available_now)


def start_monthly_revenue_by_style(raw_stream: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Running monthly revenue and line count per style; every row counts, however late."""
    result = domestic.monthly_revenue_by_style(cleaning.clean_order_lines(raw_stream))
    return _start_running_table(result, table, checkpoint, available_now)


def start_sales_by_fulfilment(raw_stream: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Running revenue and line count per fulfilment channel."""
    result = domestic.sales_by_fulfilment(cleaning.clean_order_lines(raw_stream))
    return _start_running_table(result, table, checkpoint, available_now)


def start_export_customer_revenue(raw_stream: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Running export revenue per month label and customer (every group)."""
    result = export.monthly_sales_by_customer_all(cleaning.clean_export_lines(raw_stream))
    return _start_running_table(result, table, checkpoint, available_now)


def start_latest_order_status(raw_stream: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Merge each batch into a table of the latest state of each order line.

    A row replaces the kept row of its (order, SKU) only when its row number
    is larger, so an update that arrives before the row it supersedes still
    wins.  Each batch writes just its own newest row per order line; read the
    table with :func:`~salesmart.plans.loads.latest_order_lines`.
    """
    spark = raw_stream.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(latest_order_line_status(batch), table, stream_id(spark), batch_id)

    return _start(raw_stream, handle, checkpoint, available_now=available_now)
