"""The three raw feeds and their declared text schemas.

Every raw column is a nullable string holding the feed text unchanged; the
cleaning jobs do all typing.  Declaring the schema means no inference pass
and a stable column order whichever file format delivers the feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from salesmart.operators.frames import normalize_headers, quoted, select_required
from salesmart.sources.deliveries import require_in_every_file
from salesmart.sources.files import read_csv_text

ORDER_LINES = "order_lines_raw"
EXPORT_LINES = "export_lines_raw"
PRICE_LIST = "price_list_raw"

ORDER_LINE_COLUMNS = [
    "row_no", "order_id", "order_date", "status", "fulfilment", "sales_channel",
    "ship_service_level", "style", "sku", "category", "size", "asin",
    "courier_status", "qty", "currency", "amount", "ship_state",
    "ship_postal_code", "promotion_ids", "b2b",
]
EXPORT_LINE_COLUMNS = [
    "row_no", "sale_date", "month_label", "customer", "style", "sku", "size",
    "pcs", "rate", "gross_amt",
]
PRICE_LIST_COLUMNS = [
    "row_no", "sku", "style_id", "catalog_name", "category", "weight", "tp",
    "mrp_old", "final_mrp_old", "ajio_mrp", "amazon_mrp", "amazon_fba_mrp",
    "flipkart_mrp", "limeroad_mrp", "myntra_mrp", "paytm_mrp", "snapdeal_mrp",
]

FEED_COLUMNS = {
    ORDER_LINES: ORDER_LINE_COLUMNS,
    EXPORT_LINES: EXPORT_LINE_COLUMNS,
    PRICE_LIST: PRICE_LIST_COLUMNS,
}


def text_schema(columns: list[str]) -> StructType:
    """A schema of nullable string columns, in the given order."""
    return StructType([StructField(c, StringType(), True) for c in columns])


def feed_schema(name: str) -> StructType:
    """The declared text schema of one of the three feeds."""
    return text_schema(FEED_COLUMNS[name])


def feed_path(folder: str, name: str) -> str:
    """Location of a feed stored as ``<folder>/<name>.parquet``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def as_feed(df: DataFrame, name: str) -> DataFrame:
    """The columns of feed ``name`` as text, found in ``df`` by normalized header.

    Headers may differ in case, spaces and hyphens, and stand in any order.  A
    missing column is an error, so a bad file never reads as all NULL.
    """
    found = select_required(normalize_headers(df), FEED_COLUMNS[name])
    return found.select(*[quoted(c).cast("string").alias(c) for c in FEED_COLUMNS[name]])


def read_feed_at(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a raw feed from ``path``, by its own header: CSV text if it ends in ``.csv``, else Parquet."""
    return as_feed(read_csv_text(spark, path) if path.lower().endswith(".csv") else spark.read.parquet(path), name)


def read_whole_feed(spark: SparkSession, path: str, name: str) -> DataFrame:
    """:func:`read_feed_at`, once every file under ``path`` is known to hold all columns of the feed.

    For jobs that replace a table: Spark reads a column that only some files lack
    as NULL there.  This opens each file once, on top of the read.
    """
    require_in_every_file(spark, path, FEED_COLUMNS[name], "csv" if path.lower().endswith(".csv") else "parquet")
    return read_feed_at(spark, path, name)


def read_feed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one raw feed stored as Parquet under ``folder``."""
    return read_feed_at(spark, feed_path(folder, name), name)


def read_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The domestic order-line feed under ``folder``."""
    return read_feed(spark, folder, ORDER_LINES)


def read_export_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The export sale-line feed under ``folder``."""
    return read_feed(spark, folder, EXPORT_LINES)


def read_price_list(spark: SparkSession, folder: str) -> DataFrame:
    """The marketplace price-list feed under ``folder``."""
    return read_feed(spark, folder, PRICE_LIST)
