"""Jobs over the raw domestic feed itself: re-deliveries, upserts, order counts.

The feed repeats rows: a re-delivered row carries the same ``row_no`` and
identical values, while a status update is a new row (new ``row_no``) for the
same order and SKU.  These jobs resolve both per key, on hash-partitioned
data (a first-row-per-key window that Spark also pre-filters before the
shuffle, or hash aggregates for the counts); nothing is sorted globally.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.parsing import parse_date
from salesmart.operators.keyed import dedupe_by_key, latest_by_key, merge_latest

ORDER_LINE_KEY = ["order_id", "sku"]


def row_number_value() -> Column:
    """The feed row number as an integer, for ordering deliveries."""
    return F.col("row_no").try_cast("bigint")


def dedupe_order_lines(raw: DataFrame) -> DataFrame:
    """One row per distinct ``row_no``; re-delivered copies are dropped."""
    return dedupe_by_key(raw, ["row_no"])


def latest_order_line_status(raw: DataFrame) -> DataFrame:
    """The latest delivered state of each order line (order and SKU).

    The row with the largest integer ``row_no`` wins; rows with a NULL SKU
    are not order lines and are left out.
    """
    return latest_by_key(raw, ORDER_LINE_KEY, row_number_value())


def merge_order_lines(target: DataFrame | None, delivery: DataFrame) -> DataFrame:
    """Upsert a delivery into a table of latest order lines.

    For each order line of the delivery its newest row replaces the target
    row when newer, or is inserted; other target rows stay.  Idempotent.
    """
    return merge_latest(target, delivery, ORDER_LINE_KEY, row_number_value())


def orders_per_month(raw: DataFrame) -> DataFrame:
    """Distinct orders and distinct feed rows per calendar month.

    Rows whose order date is not a zero-padded real ``MM-dd-yy`` date are
    left out.  Both distinct counts come from one aggregate: Spark expands
    each row once per counted column and de-duplicates map-side before the
    shuffle, which measured faster than nesting the counts.
    """
    dated = raw.select(
        F.trunc(parse_date("order_date"), "month").alias("Month"), "order_id", "row_no"
    ).where(F.col("Month").isNotNull())
    return dated.groupBy("Month").agg(
        F.count_distinct("order_id").alias("Orders"), F.count_distinct("row_no").alias("Lines")
    )


def lines_per_order_histogram(raw: DataFrame) -> DataFrame:
    """How many orders have each number of distinct lines (feed rows)."""
    per_order = raw.groupBy("order_id").agg(F.count_distinct("row_no").alias("Lines_Per_Order"))
    return per_order.groupBy(F.col("Lines_Per_Order").cast("bigint").alias("Lines_Per_Order")).agg(
        F.count(F.lit(1)).alias("Orders")
    )



def order_date_lateness(raw: DataFrame, bucket_rows: int = 1_000_000) -> DataFrame:
    """How many days each feed row's order date lags the newest date delivered before it.

    Rows are taken in arrival order (integer row number, copies once).  A
    row's lateness is the number of days its date lies before the largest
    date of all earlier rows (0 if not earlier); rows without a real date, and
    the first dated row, have none.  Returns the count of rows per lateness,
    the evidence for choosing a streaming watermark.

    The running maximum is computed without a single ordered partition: rows
    are cut into fixed ranges of ``bucket_rows`` row numbers, each range takes
    its running maximum in parallel, and the maxima of all earlier ranges (one
    row per range) are carried in by a small window.
    """
    n = row_number_value()
    lines = dedupe_by_key(raw, ["row_no"]).select(
        n.alias("_n"), parse_date("order_date").alias("_d")
    ).where(F.col("_n").isNotNull())
    lines = lines.withColumn("_b", F.floor(F.col("_n") / F.lit(bucket_rows)))
    per_bucket = lines.groupBy("_b").agg(F.max("_d").alias("_bmax"))
    carried = per_bucket.select(
        "_b", F.max("_bmax").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)).alias("_before")
    )
    within = F.max("_d").over(Window.partitionBy("_b").orderBy("_n").rowsBetween(Window.unboundedPreceding, -1))
    ranked = lines.withColumn("_within", within).join(carried, "_b")
    prev = F.greatest(F.col("_before"), F.col("_within"))
    late = ranked.select(
        F.when(F.col("_d") < prev, F.datediff(prev, F.col("_d"))).otherwise(F.lit(0)).alias("Lateness_Days"),
        prev.alias("_prev"),
        "_d",
    ).where(F.col("_d").isNotNull() & F.col("_prev").isNotNull())
    return late.groupBy(F.col("Lateness_Days").cast("int").alias("Lateness_Days")).agg(
        F.count(F.lit(1)).alias("Lines")
    )


# ------------------------------------------------- reference SQL (DuckDB)

_RAW_COLUMNS = (
    "row_no, order_id, order_date, status, fulfilment, sales_channel, ship_service_level, style, sku, "
    "category, size, asin, courier_status, qty, currency, amount, ship_state, ship_postal_code, promotion_ids, b2b"
)

DEDUPE_ORDER_LINES_SQL = f"SELECT DISTINCT ON (row_no) {_RAW_COLUMNS} FROM order_lines_raw"

LATEST_ORDER_LINE_STATUS_SQL = f"""
SELECT {_RAW_COLUMNS} FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY order_id, sku ORDER BY TRY_CAST(row_no AS BIGINT) DESC) AS rn
  FROM order_lines_raw WHERE sku IS NOT NULL
) t WHERE rn = 1
"""

ORDERS_PER_MONTH_SQL = """
SELECT CAST(date_trunc('month', d) AS DATE) AS "Month", CAST(COUNT(DISTINCT order_id) AS BIGINT) AS "Orders",
       CAST(COUNT(DISTINCT row_no) AS BIGINT) AS "Lines"
FROM (
  SELECT order_id, row_no, CASE WHEN regexp_matches(order_date, '^[0-9]{2}-[0-9]{2}-[0-9]{2}$')
    THEN CASE WHEN year(try_strptime(order_date, '%m-%d-%y')) < 2000
              THEN try_strptime(order_date, '%m-%d-%y') + INTERVAL 100 YEAR
              ELSE try_strptime(order_date, '%m-%d-%y') END END AS d
  FROM order_lines_raw
) t WHERE d IS NOT NULL GROUP BY 1
"""

LINES_PER_ORDER_HISTOGRAM_SQL = """
SELECT CAST(n AS BIGINT) AS "Lines_Per_Order", CAST(COUNT(*) AS BIGINT) AS "Orders"
FROM (SELECT order_id, COUNT(DISTINCT row_no) AS n FROM order_lines_raw GROUP BY order_id) t GROUP BY n
"""

ORDER_DATE_LATENESS_SQL = """
WITH l AS (SELECT DISTINCT ON (row_no) row_no, order_date FROM order_lines_raw),
t AS (
  SELECT TRY_CAST(row_no AS BIGINT) AS n,
         CASE WHEN regexp_matches(order_date, '^[0-9]{2}-[0-9]{2}-[0-9]{2}$')
              THEN CAST(CASE WHEN year(try_strptime(order_date, '%m-%d-%y')) < 2000
                             THEN try_strptime(order_date, '%m-%d-%y') + INTERVAL 100 YEAR
                             ELSE try_strptime(order_date, '%m-%d-%y') END AS DATE) END AS d
  FROM l),
m AS (SELECT n, d, MAX(d) OVER (ORDER BY n ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pm
      FROM t WHERE n IS NOT NULL)
SELECT CAST(CASE WHEN d < pm THEN date_diff('day', d, pm) ELSE 0 END AS INTEGER) AS "Lateness_Days",
       CAST(COUNT(*) AS BIGINT) AS "Lines"
FROM m WHERE d IS NOT NULL AND pm IS NOT NULL GROUP BY 1
"""
