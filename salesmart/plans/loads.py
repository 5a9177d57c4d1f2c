"""Loading the domestic feed into kept tables: replace, append, incremental, upsert.

* :func:`load_sales` - the loader job: staged order lines replace a catalog
  table, published only when complete (a rerun or a restart after a stop
  leaves the same table).
* :func:`load_sales_jdbc` / :func:`append_sales_jdbc` - the same rows to an
  external database over JDBC.
* :func:`append_sales` - append-only load that creates the table when absent.
* :func:`append_new_rows` - idempotent incremental load keyed by feed row
  number.
* :func:`merge_delivery` - upsert of a delivery into a kept table of order
  lines, read by :func:`latest_order_lines`.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators.keyed import dedupe_by_key
from salesmart.plans.cleaning import stage_order_lines
from salesmart.plans.order_feed import latest_order_line_status
from salesmart.sources.batches import read_batches, read_kept
from salesmart.sources.jdbc import append_jdbc_table, replace_jdbc_table, validate_table_name
from salesmart.sources.tables import append_rows, staged_replace

KEY_RANGE, KEY_TEXT = "key_range", "key_text"


def load_sales(spark: SparkSession, feed: DataFrame, table: str, location: str | None = None) -> DataFrame:
    """Stage the domestic feed and replace catalog table ``table`` with it.

    The name is checked and the required columns resolved before anything is
    written, so a bad name or a feed missing a column leaves the existing
    table untouched.
    """
    validate_table_name(table)
    staged = stage_order_lines(feed)
    return staged_replace(spark, staged, table, location)


def append_sales(spark: SparkSession, feed: DataFrame, table: str, location: str | None = None) -> DataFrame:
    """Append the staged feed to catalog table ``table``, creating it when absent."""
    validate_table_name(table)
    return append_rows(spark, stage_order_lines(feed), table, location)


def load_sales_jdbc(feed: DataFrame, url: str, table: str, properties: Mapping[str, str] | None = None) -> None:
    """Stage the domestic feed and replace a database table over JDBC."""
    validate_table_name(table)
    replace_jdbc_table(stage_order_lines(feed), url, table, properties)


def append_sales_jdbc(feed: DataFrame, url: str, table: str, properties: Mapping[str, str] | None = None) -> None:
    """Append the staged domestic feed to a database table over JDBC."""
    validate_table_name(table)
    append_jdbc_table(stage_order_lines(feed), url, table, properties)


def not_yet_kept(delivery: DataFrame, kept: DataFrame | None, key: str) -> DataFrame:
    """One row of ``delivery`` for each ``key`` that ``kept`` lacks; a missing key is a key like any other.

    Copies are dropped and kept keys looked up by one text that also stands for
    a missing key, so whole rows are shuffled once for both.
    """
    key_text = F.coalesce(F.concat(F.lit("="), F.col(key)), F.lit(""))
    rows = dedupe_by_key(delivery.withColumn(KEY_TEXT, key_text), [KEY_TEXT])
    if kept is not None:
        rows = rows.join(kept.select(key_text.alias(KEY_TEXT)), KEY_TEXT, "left_anti")
    return rows.drop(KEY_TEXT)


def append_new_rows(spark: SparkSession, delivery: DataFrame, target: str, key: str = "row_no", range_size: int = 10_000_000) -> None:
    """Append the rows of ``delivery`` whose ``key`` the dataset ``target`` does not hold yet.

    Rows are stored by range of ``range_size`` keys, so a delivery is compared
    only with the ranges that it has rows in.  Keys that are no integers, and
    rows without a key, share a range of their own.  Copies within the delivery
    count once.  Sending a delivery again, also after a stopped attempt, adds
    only what is missing; one target takes one delivery at a time.
    """
    incoming = delivery.withColumn(KEY_RANGE, F.floor(F.col(key).try_cast("bigint") / range_size))
    kept = read_kept(spark, target, delivery.select(key).schema)
    if kept is not None:
        touched = [row[0] for row in incoming.select(KEY_RANGE).distinct().collect()]
        same_range = F.col(KEY_RANGE).isin([n for n in touched if n is not None])
        kept = kept.where(same_range | F.col(KEY_RANGE).isNull() if None in touched else same_range)
    incoming = not_yet_kept(incoming, kept, key)
    incoming.hint("rebalance", KEY_RANGE).write.mode("append").partitionBy(KEY_RANGE).parquet(target)


def appended_rows(spark: SparkSession, target: str) -> DataFrame | None:
    """The rows that :func:`append_new_rows` has kept in ``target``, or None if there are none."""
    kept = read_kept(spark, target)
    return None if kept is None else kept.drop(KEY_RANGE)


def merge_delivery(delivery: DataFrame, target: str) -> None:
    """Upsert ``delivery`` into the dataset ``target`` by order line, the newest row winning.

    Only the newest row of each order line in the delivery is added, whatever
    the size of the target; :func:`latest_order_lines` picks the winner.  So
    merging a delivery again changes nothing, and deliveries may be merged in any
    order or at once.
    """
    latest_order_line_status(delivery).write.mode("append").parquet(target)


def latest_order_lines(spark: SparkSession, target: str) -> DataFrame | None:
    """The latest state of each order line merged into ``target``, or None if there is none."""
    kept = read_batches(spark, target)
    return None if kept is None else latest_order_line_status(kept)
