"""Kept Parquet datasets that grow by one batch at a time.

A stream writes each micro-batch to a folder named after the stream and the
batch.  A batch that runs again after a stop replaces its own folder, so no row
is lost or doubled, and streams that share a dataset never meet.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

STREAM, BATCH, WRITTEN = "stored_stream", "stored_batch", "written_at"


def read_kept(spark: SparkSession, path: str, columns: StructType | None = None) -> DataFrame | None:
    """The rows kept under ``path`` with the columns they are stored by, or None if nothing is kept yet.

    Without ``columns``, a file is opened to learn them.
    """
    try:
        return (spark.read.schema(columns) if columns else spark.read).parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def write_batch(rows: DataFrame, path: str, stream: str, batch: int) -> None:
    """Store one batch of a stream, replacing an earlier attempt at it."""
    rows.write.mode("overwrite").parquet(f"{path}/{STREAM}={stream}/{BATCH}={batch}")


def read_batches(spark: SparkSession, path: str) -> DataFrame | None:
    """The rows of all batches under ``path``, or None if there are none."""
    kept = read_kept(spark, path)
    return None if kept is None else kept.drop(STREAM, BATCH)


def write_result(rows: DataFrame, path: str, stream: str, batch: int) -> None:
    """Store a batch that holds the whole result so far, to be read by :func:`read_result`."""
    write_batch(rows.withColumn(WRITTEN, F.current_timestamp()), path, stream, batch)


def read_result(spark: SparkSession, path: str) -> DataFrame | None:
    """The result that was stored last, or None if there is none."""
    kept = read_batches(spark, path)
    if kept is None:
        return None
    return kept.where(F.col(WRITTEN) == kept.agg(F.max(WRITTEN)).first()[0]).drop(WRITTEN)
