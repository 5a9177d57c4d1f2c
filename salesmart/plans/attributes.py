"""Domestic revenue by feed attributes the ``sales`` table leaves out.

These reports clean the domestic feed with the batch rules and carry a few
raw attributes along: the shipping state, the sales channel and service
level, and the promotion codes of each line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.plans.cleaning import CLEAN_ORDER_LINES_SQL, clean_order_lines
from salesmart.plans.domestic import is_cancelled


def state_key() -> F.Column:
    """Shipping state with surrounding spaces removed and case folded; NULL or blank is ``UNKNOWN``."""
    return F.coalesce(F.nullif(F.upper(F.trim("ship_state")), F.lit("")), F.lit("UNKNOWN"))


def revenue_by_ship_state(raw: DataFrame) -> DataFrame:
    """Revenue, line count and distinct orders per shipping state.

    Spellings that differ only in case or surrounding spaces are one state.
    """
    sales = clean_order_lines(raw, keep=("ship_state", "order_id"))
    return sales.groupBy(state_key().alias("State")).agg(
        F.sum("Amount").cast("double").alias("Revenue"),
        F.count(F.lit(1)).alias("Lines"),
        F.count_distinct("order_id").alias("Orders"),
    )


def revenue_by_service_level(raw: DataFrame) -> DataFrame:
    """Revenue, line count and cancelled share per sales channel and service level."""
    sales = clean_order_lines(raw, keep=("sales_channel", "ship_service_level"))
    return (
        sales.groupBy("sales_channel", "ship_service_level")
        .agg(
            F.sum("Amount").alias("_rev"),
            F.count(F.lit(1)).alias("Lines"),
            F.count_if(F.coalesce(is_cancelled(), F.lit(False))).alias("Cancelled"),
        )
        .select(
            F.col("sales_channel").alias("Sales_Channel"),
            F.col("ship_service_level").alias("Service_Level"),
            F.col("_rev").cast("double").alias("Revenue"),
            "Lines",
            (F.col("Cancelled") / F.col("Lines")).alias("Cancelled_Share"),
        )
    )


def promotion_code_usage(raw: DataFrame) -> DataFrame:
    """Lines and revenue of the lines carrying each promotion code.

    Every code listed on a line is counted, however long the list; a line's
    full amount is credited to each of its codes.  Codes are trimmed and
    empty entries skipped.
    """
    sales = clean_order_lines(raw, keep=("promotion_ids",)).where(F.col("promotion_ids").isNotNull())
    codes = sales.select(F.explode(F.split("promotion_ids", ",")).alias("_code"), "Amount").select(
        F.trim("_code").alias("Promotion"), "Amount"
    )
    return (
        codes.where(F.col("Promotion") != "")
        .groupBy("Promotion")
        .agg(F.count(F.lit(1)).alias("Lines"), F.sum("Amount").cast("double").alias("Revenue"))
    )


# ------------------------------------------------- reference SQL (DuckDB)

_CLEAN_WITH = CLEAN_ORDER_LINES_SQL.replace(
    'currency AS "Currency"', 'currency AS "Currency", ship_state, order_id, sales_channel, ship_service_level, promotion_ids'
).replace('strftime("Date", \'%Y-%m\') AS "Month"', 'strftime("Date", \'%Y-%m\') AS "Month", ship_state, order_id, '
          'sales_channel, ship_service_level, promotion_ids')

REVENUE_BY_SHIP_STATE_SQL = f"""
SELECT COALESCE(NULLIF(upper(trim(ship_state)), ''), 'UNKNOWN') AS "State", CAST(SUM("Amount") AS DOUBLE) AS "Revenue",
       CAST(COUNT(*) AS BIGINT) AS "Lines", CAST(COUNT(DISTINCT order_id) AS BIGINT) AS "Orders"
FROM ({_CLEAN_WITH}) s GROUP BY 1
"""

REVENUE_BY_SERVICE_LEVEL_SQL = f"""
SELECT sales_channel AS "Sales_Channel", ship_service_level AS "Service_Level", CAST(SUM("Amount") AS DOUBLE) AS "Revenue",
       CAST(COUNT(*) AS BIGINT) AS "Lines",
       COUNT(*) FILTER (WHERE lower(trim("Status")) = 'cancelled') / COUNT(*) AS "Cancelled_Share"
FROM ({_CLEAN_WITH}) s GROUP BY 1, 2
"""

PROMOTION_CODE_USAGE_SQL = f"""
SELECT "Promotion", CAST(COUNT(*) AS BIGINT) AS "Lines", CAST(SUM("Amount") AS DOUBLE) AS "Revenue" FROM (
  SELECT trim(unnest(string_split(promotion_ids, ','))) AS "Promotion", "Amount"
  FROM ({_CLEAN_WITH}) s WHERE promotion_ids IS NOT NULL
) t WHERE "Promotion" <> '' GROUP BY 1
"""
