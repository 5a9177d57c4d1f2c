"""Load a folder of domestic deliveries whose headers differ into a kept table.

The target folder holds two datasets.  ``rows`` has the staged order lines,
stored by delivery; ``deliveries`` records which files were loaded and which
were refused, and why.  Rows are written before their record, and writing a
delivery again replaces its own rows only.  So a run that stopped anywhere is
finished by the next one, and a run over files that are all recorded adds
nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from salesmart.plans.cleaning import STAGED_COLUMNS, stage_order_lines
from salesmart.sources.deliveries import list_deliveries, read_by_header
from salesmart.sources.feeds import text_schema

RECORD = "delivery string, file string, refused string"


def _staged_schema(spark: SparkSession):
    return stage_order_lines(spark.createDataFrame([], text_schema([*STAGED_COLUMNS, "delivery"])), ["delivery"]).schema


def delivery_records(spark: SparkSession, target: str) -> DataFrame:
    """One row per file seen: ``delivery``, ``file`` and why it was ``refused`` (NULL if it was loaded)."""
    return spark.read.schema(RECORD).parquet(f"{target}/deliveries").distinct()


def delivered_order_lines(spark: SparkSession, target: str) -> DataFrame:
    """The staged order lines of all loaded deliveries; those of a stopped run only show once it is finished."""
    loaded = delivery_records(spark, target).where("refused is null")
    rows = spark.read.schema(_staged_schema(spark)).parquet(f"{target}/rows")
    return rows.join(loaded, "delivery", "left_semi").drop("delivery")


def ingest_deliveries(spark: SparkSession, folder: str, target: str, file_format: str = "csv") -> int:
    """Load every new file under ``folder`` into ``target``; returns how many were loaded.

    Each file is read by its own header, whatever the order, case and spacing of
    its names.  A file that lacks a column of the staged table, or names one
    twice, is refused whole and recorded with the reason.
    """
    spark.createDataFrame([], RECORD).write.mode("append").parquet(f"{target}/deliveries")
    files = list_deliveries(spark, folder, file_format, known=delivery_records(spark, target))
    refusals = {f: f.problem(STAGED_COLUMNS) for f in files}
    accepted = [f for f in files if refusals[f] is None]
    staged = [stage_order_lines(frame, ["delivery"]) for frame in read_by_header(spark, accepted, file_format)]
    rows = reduce(DataFrame.unionByName, staged, spark.createDataFrame([], _staged_schema(spark)))
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("delivery").parquet(f"{target}/rows")
    if files:
        records = [(f.delivery, f.path, refusals[f]) for f in files]
        spark.createDataFrame(records, RECORD).coalesce(1).write.mode("append").parquet(f"{target}/deliveries")
    return len(accepted)
