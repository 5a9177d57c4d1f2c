"""The whole batch jobs: publish the seven reports, or the three cleaned tables.

The domestic reports share one scan, summed and checkpointed; the others
re-read only the few Parquet columns they need from their feed, which at
scale costs less than caching whole cleaned tables (``persist=True``
caches them instead, for CSV feeds).  Every report is written with one
action that replaces its folder, several at a time so small jobs overlap.
The returned DataFrame counts the written folders lazily, by reading them
back.  Also here: single-report publishing, cleaning with a NULL profile,
and cleaning with a quarantine of the dropped rows.
"""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from salesmart.plans import cleaning, domestic, export, pricing, quality
from salesmart.session import checkpoint_root
from salesmart.sources.catalog import register_views
from salesmart.sources.feeds import EXPORT_LINES, ORDER_LINES, PRICE_LIST, read_feed_at
from salesmart.sources.files import row_count, write_parquet

REPORTS = [
    "monthly_sales_by_category",
    "top_product_sku_by_amount",
    "sales_by_fulfilment",
    "monthly_sales_by_customer",
    "top_intl_product_sku_by_amount",
    "pricing_across_platforms",
    "max_price_diff_across_platforms",
]


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def build_reports(
    spark: SparkSession,
    inputs: Mapping[str, str],
    out_dir: str,
    persist: bool = False,
    parallel_writes: int = 4,
    views: bool = True,
) -> DataFrame:
    """Profile and clean the three feeds, then write the seven report folders.

    ``inputs`` maps ``order_lines_raw``, ``export_lines_raw`` and
    ``price_list_raw`` to their locations.  Each report is written to
    ``<out_dir>/<report name>``, replacing earlier content.  The NULL profile
    of the raw and cleaned tables is written to ``<out_dir>/_profile``.
    Returns (report, row_count) rows read back from the written folders.

    The three domestic reports are summed from one checkpointed aggregate.  The
    others read only the columns they need, so by default nothing is persisted: re-scanning a few Parquet columns costs less than caching the
    whole cleaned table at scale.  ``persist=True`` caches the cleaned tables
    instead, which helps when the feeds are CSV text.  Up to
    ``parallel_writes`` report jobs are submitted at once, so small reports
    overlap instead of leaving executors idle between jobs.  With ``views``
    the cleaned tables are also registered as the session's temporary views
    ``sales``, ``international_sales`` and ``pricing`` for SQL.
    """
    raw_orders = read_feed_at(spark, inputs[ORDER_LINES], ORDER_LINES)
    raw_exports = read_feed_at(spark, inputs[EXPORT_LINES], EXPORT_LINES)
    raw_prices = read_feed_at(spark, inputs[PRICE_LIST], PRICE_LIST)

    sales = cleaning.clean_order_lines(raw_orders)
    intl = cleaning.clean_export_lines(raw_exports)
    prices = cleaning.clean_price_list(raw_prices)
    if persist:
        sales, intl, prices = (t.persist(StorageLevel.MEMORY_AND_DISK) for t in (sales, intl, prices))
    out = out_dir.rstrip("/")
    if views:
        register_views({"sales": sales, "international_sales": intl, "pricing": prices})
    try:
        profile = quality.feed_null_profiles(raw_orders, raw_exports, raw_prices)
        checkpoint_root(spark)
        totals = domestic.report_totals(sales).checkpoint()
        reports = {
            "monthly_sales_by_category": domestic.monthly_sales_by_category(totals),
            "top_product_sku_by_amount": domestic.top_product_sku_by_amount(totals, lines=domestic.TOTAL_LINES),
            "sales_by_fulfilment": domestic.sales_by_fulfilment(totals, lines=domestic.TOTAL_LINES),
            "monthly_sales_by_customer": export.monthly_sales_by_customer(intl),
            "top_intl_product_sku_by_amount": export.top_intl_product_sku_by_amount(intl),
            "pricing_across_platforms": pricing.pricing_across_platforms(prices),
            "max_price_diff_across_platforms": pricing.max_price_diff_across_platforms(prices),
        }
        with ThreadPoolExecutor(max_workers=max(1, parallel_writes)) as pool:
            done = [pool.submit(write_parquet, profile.coalesce(1), f"{out}/_profile")]
            done += [pool.submit(write_parquet, reports[name], f"{out}/{name}") for name in REPORTS]
            for f in done:
                f.result()
    finally:
        if persist:
            for t in (sales, intl, prices):
                t.unpersist()
    return _union_all([row_count(spark, f"{out}/{name}", "report", name) for name in REPORTS])


CLEANED_TABLES = ["sales", "international_sales", "pricing"]


def publish_cleaned_tables(spark: SparkSession, inputs: Mapping[str, str], out_dir: str) -> DataFrame:
    """Write the cleaned ``sales``, ``international_sales`` and ``pricing`` datasets.

    Column names (spaces included) and types are kept; each folder replaces
    earlier content.  Returns (table_name, row_count) read back from disk.
    """
    out = out_dir.rstrip("/")
    tables = {
        "sales": cleaning.clean_order_lines(read_feed_at(spark, inputs[ORDER_LINES], ORDER_LINES)),
        "international_sales": cleaning.clean_export_lines(read_feed_at(spark, inputs[EXPORT_LINES], EXPORT_LINES)),
        "pricing": cleaning.clean_price_list(read_feed_at(spark, inputs[PRICE_LIST], PRICE_LIST)),
    }
    for name in CLEANED_TABLES:
        write_parquet(tables[name], f"{out}/{name}")
    return _union_all([row_count(spark, f"{out}/{name}", "table_name", name) for name in CLEANED_TABLES])


def publish_report(spark: SparkSession, report: DataFrame, out_dir: str, name: str, order=()) -> DataFrame:
    """Write one report to ``<out_dir>/<name>`` (replacing it) and return it read back.

    A Parquet read does not keep the written order, so ``order`` (columns or
    column expressions) is applied again to the read-back rows.
    """
    path = f"{out_dir.rstrip('/')}/{name}"
    write_parquet(report, path)
    back = spark.read.parquet(path)
    return back.orderBy(*order) if order else back


def clean_and_profile(spark: SparkSession, raw: DataFrame, feed: str, out_dir: str) -> DataFrame:
    """Clean a sales feed after writing the NULL profile of the raw and cleaned columns.

    ``feed`` is ``order_lines_raw`` or ``export_lines_raw``.  The profile, one
    scan of the feed, goes to ``<out_dir>/profile`` (replacing earlier
    content) so the before/after NULL counts are kept with the run; the
    cleaned table is returned lazily.
    """
    if feed == ORDER_LINES:
        columns, kept, cleaned = cleaning.order_line_columns(), cleaning.order_line_kept(), cleaning.clean_order_lines(raw)
        name = "clean_order_lines"
    elif feed == EXPORT_LINES:
        columns, kept, cleaned = cleaning.export_line_columns(), cleaning.export_line_kept(), cleaning.clean_export_lines(raw)
        name = "clean_export_lines"
    else:
        raise ValueError(f"no typed sales table for feed {feed!r}")
    write_parquet(quality.profile_with_cleaned(raw, feed, name, columns, kept).coalesce(1), f"{out_dir.rstrip('/')}/profile")
    return cleaned


def clean_with_quarantine(spark: SparkSession, raw: DataFrame, feed: str, out_dir: str) -> DataFrame:
    """Write a feed's cleaned table and, next to it, the rows cleaning dropped.

    ``feed`` is ``order_lines_raw`` or ``export_lines_raw``; the folders are
    ``<out_dir>/sales`` or ``<out_dir>/international_sales`` and
    ``<out_dir>/quarantine_order_lines`` or ``<out_dir>/quarantine_export_lines``,
    each replacing earlier content.  Returns the written quarantine, read back.
    """
    out = out_dir.rstrip("/")
    if feed == ORDER_LINES:
        cleaned, dropped, names = (
            cleaning.clean_order_lines(raw), cleaning.quarantine_order_lines(raw), ("sales", "quarantine_order_lines")
        )
    elif feed == EXPORT_LINES:
        cleaned, dropped, names = (
            cleaning.clean_export_lines(raw),
            cleaning.quarantine_export_lines(raw),
            ("international_sales", "quarantine_export_lines"),
        )
    else:
        raise ValueError(f"no quarantine for feed {feed!r}")
    with ThreadPoolExecutor(max_workers=2) as pool:
        for f in [pool.submit(write_parquet, cleaned, f"{out}/{names[0]}"),
                  pool.submit(write_parquet, dropped, f"{out}/{names[1]}")]:
            f.result()
    return spark.read.parquet(f"{out}/{names[1]}")


# ------------------------------------------------- reference SQL (DuckDB)
# The returned rows: each written folder's name and row count.

_REPORT_SQL = {
    "monthly_sales_by_category": domestic.MONTHLY_SALES_BY_CATEGORY_SQL,
    "top_product_sku_by_amount": domestic.TOP_PRODUCT_SKU_BY_AMOUNT_SQL,
    "sales_by_fulfilment": domestic.SALES_BY_FULFILMENT_SQL,
    "monthly_sales_by_customer": export.MONTHLY_SALES_BY_CUSTOMER_SQL,
    "top_intl_product_sku_by_amount": export.TOP_INTL_PRODUCT_SKU_BY_AMOUNT_SQL,
    "pricing_across_platforms": pricing.PRICING_ACROSS_PLATFORMS_SQL,
    "max_price_diff_across_platforms": pricing.MAX_PRICE_DIFF_ACROSS_PLATFORMS_SQL,
}

BUILD_REPORTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS report, CAST(COUNT(*) AS BIGINT) AS row_count FROM ({_REPORT_SQL[name]}) r" for name in REPORTS
)

PUBLISH_CLEANED_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM ({sql}) t"
    for name, sql in [
        ("sales", cleaning.CLEAN_ORDER_LINES_SQL),
        ("international_sales", cleaning.CLEAN_EXPORT_LINES_SQL),
        ("pricing", cleaning.CLEAN_PRICE_LIST_SQL),
    ]
)
