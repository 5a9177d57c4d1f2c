"""Reports over the loader's staged order lines, the only table keeping the product category."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.plans.cleaning import STAGE_ORDER_LINES_SQL


def revenue_by_product_category(staged: DataFrame) -> DataFrame:
    """Staged amount, units and line count per product category text (NULL is a group)."""
    return staged.groupBy("category").agg(
        F.sum("amount").alias("amount"),
        F.sum("qty").cast("bigint").alias("units"),
        F.count(F.lit(1)).alias("lines"),
    )


def size_mix_by_category(staged: DataFrame) -> DataFrame:
    """Units and lines per product category and size, with each size's share of its category's units.

    The share is a window over the aggregated rows of one category (one row
    per size), so no window partition grows with the data.
    """
    grouped = staged.groupBy("category", "size").agg(
        F.sum("qty").cast("bigint").alias("units"), F.count(F.lit(1)).alias("lines")
    )
    total = F.sum("units").over(Window.partitionBy("category"))
    return grouped.withColumn("unit_share", F.when(total != 0, F.col("units") / total))


# ------------------------------------------------- reference SQL (DuckDB)

REVENUE_BY_PRODUCT_CATEGORY_SQL = f"""
SELECT category, SUM(amount) AS amount, CAST(SUM(qty) AS BIGINT) AS units, CAST(COUNT(*) AS BIGINT) AS lines
FROM ({STAGE_ORDER_LINES_SQL}) s GROUP BY category
"""

SIZE_MIX_BY_CATEGORY_SQL = f"""
SELECT category, size, CAST(SUM(qty) AS BIGINT) AS units, CAST(COUNT(*) AS BIGINT) AS lines,
       CASE WHEN SUM(SUM(qty)) OVER (PARTITION BY category) <> 0
            THEN SUM(qty) / SUM(SUM(qty)) OVER (PARTITION BY category) END AS unit_share
FROM ({STAGE_ORDER_LINES_SQL}) s GROUP BY category, size
"""
