"""Reports that combine feeds: domestic with export, sales with the price list.

Each side is aggregated to one row per key *before* it is joined, so a hot
SKU or style is a single row on each side of the join and no key is skewed.
The joins are left to the planner: with adaptive execution a side that turns
out small at run time is broadcast, and a large one is shuffle-joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.plans.cleaning import with_cleaned


def domestic_vs_export_monthly(sales: DataFrame, intl: DataFrame) -> DataFrame:
    """Monthly revenue of both channels, on the calendar month of each line's date."""
    domestic = sales.where(F.col("Date").isNotNull()).select(
        F.trunc("Date", "month").alias("Month"), F.lit("domestic").alias("channel"), F.col("Amount").alias("amount")
    )
    export = intl.where(F.col("Date").isNotNull()).select(
        F.trunc("Date", "month").alias("Month"), F.lit("export").alias("channel"), F.col("Gross_Amount").alias("amount")
    )
    return (
        domestic.unionByName(export)
        .groupBy("Month", "channel")
        .agg(F.sum("amount").cast("double").alias("Revenue"))
    )


def style_revenue_by_channel(sales: DataFrame, intl: DataFrame) -> DataFrame:
    """All-time revenue per style in each feed; a style sold in one feed only has NULL for the other."""
    dom = sales.groupBy("Style").agg(F.sum("Amount").cast("double").alias("Domestic_Revenue"))
    exp = intl.groupBy("Style").agg(F.sum("Gross_Amount").cast("double").alias("Export_Revenue"))
    return dom.join(exp, "Style", "full_outer").select("Style", "Domestic_Revenue", "Export_Revenue")


def realized_price_vs_list(sales: DataFrame, pricing: DataFrame) -> DataFrame:
    """Average realized unit price per SKU against its smallest listed Amazon price.

    Sales with a positive quantity and a known SKU are summed per upper-cased
    SKU; listings are reduced to their smallest non-NULL ``Amazon MRP`` per
    upper-cased SKU; the two one-row-per-key sides are then inner-joined, so
    a sale counts once however many listings match it.  A zero list price
    gives no discount (NULL).
    """
    sold = (
        sales.where((F.col("Qty") > 0) & (F.col("SKU") != "Unknown"))
        .groupBy(F.upper("SKU").alias("SKU_Key"))
        .agg(F.sum("Qty").cast("bigint").alias("Units"), F.sum("Amount").alias("_rev"))
    )
    listed = (
        pricing.where(F.col("Sku").isNotNull() & F.col("`Amazon MRP`").isNotNull())
        .groupBy(F.upper("Sku").alias("SKU_Key"))
        .agg(F.min("`Amazon MRP`").alias("List_Price"))
    )
    joined = sold.join(listed, "SKU_Key", "inner")
    unit_price = F.col("_rev").cast("double") / F.col("Units")
    return joined.select(
        "SKU_Key",
        "Units",
        F.col("_rev").cast("double").alias("Revenue"),
        unit_price.alias("Unit_Price"),
        F.col("List_Price").cast("int"),
        (F.lit(1.0) - F.try_divide(unit_price, F.col("List_Price").cast("double"))).alias("Discount"),
    )


def unpriced_sold_skus(sales: DataFrame, price_list_raw: DataFrame) -> DataFrame:
    """Sold SKUs (other than ``Unknown``) that no listing names, ignoring case."""
    sold = (
        sales.where(F.col("SKU") != "Unknown")
        .groupBy("SKU")
        .agg(F.sum("Amount").cast("double").alias("Revenue"), F.count(F.lit(1)).alias("Lines"))
    )
    listed = price_list_raw.where(F.col("sku").isNotNull()).select(F.upper("sku").alias("_key")).distinct()
    return sold.join(listed, F.upper(sold["SKU"]) == listed["_key"], "left_anti")


def unsold_listed_skus(sales: DataFrame, intl: DataFrame, pricing: DataFrame) -> DataFrame:
    """Listings whose SKU sold in neither feed, ignoring case: catalogue dead stock.

    The sold SKUs of both feeds are reduced to one row per upper-cased key
    before the anti-join, so the join sees each key once.
    """
    sold = (
        sales.select(F.upper("SKU").alias("_key"))
        .unionByName(intl.select(F.upper("SKU").alias("_key")))
        .distinct()
    )
    listed = pricing.where(F.col("Sku").isNotNull()).select(
        "index", "Sku", "Category", F.upper("Sku").alias("_key")
    )
    return listed.join(sold, "_key", "left_anti").select("index", "Sku", "Category")


# ------------------------------------------------- reference SQL (DuckDB)

DOMESTIC_VS_EXPORT_MONTHLY_SQL = with_cleaned("""
SELECT CAST(date_trunc('month', "Date") AS DATE) AS "Month", channel, CAST(SUM(amount) AS DOUBLE) AS "Revenue" FROM (
  SELECT "Date", 'domestic' AS channel, "Amount" AS amount FROM sales WHERE "Date" IS NOT NULL
  UNION ALL
  SELECT "Date", 'export' AS channel, "Gross_Amount" AS amount FROM international_sales WHERE "Date" IS NOT NULL
) u GROUP BY 1, 2
""")

STYLE_REVENUE_BY_CHANNEL_SQL = with_cleaned("""
, d AS (SELECT "Style", CAST(SUM("Amount") AS DOUBLE) AS r FROM sales GROUP BY "Style"),
e AS (SELECT "Style", CAST(SUM("Gross_Amount") AS DOUBLE) AS r FROM international_sales GROUP BY "Style")
SELECT COALESCE(d."Style", e."Style") AS "Style", d.r AS "Domestic_Revenue", e.r AS "Export_Revenue"
FROM d FULL OUTER JOIN e ON d."Style" = e."Style"
""")

REALIZED_PRICE_VS_LIST_SQL = with_cleaned("""
, s AS (SELECT upper("SKU") AS k, SUM("Qty") AS units, SUM("Amount") AS rev
        FROM sales WHERE "Qty" > 0 AND "SKU" <> 'Unknown' GROUP BY 1),
l AS (SELECT upper("Sku") AS k, MIN("Amazon MRP") AS lp FROM pricing
      WHERE "Sku" IS NOT NULL AND "Amazon MRP" IS NOT NULL GROUP BY 1)
SELECT s.k AS "SKU_Key", CAST(units AS BIGINT) AS "Units", CAST(rev AS DOUBLE) AS "Revenue",
       CAST(rev AS DOUBLE) / units AS "Unit_Price", CAST(lp AS INTEGER) AS "List_Price",
       CASE WHEN lp <> 0 THEN 1 - (CAST(rev AS DOUBLE) / units) / lp END AS "Discount"
FROM s JOIN l ON s.k = l.k
""")

UNPRICED_SOLD_SKUS_SQL = with_cleaned("""
SELECT "SKU", CAST(SUM("Amount") AS DOUBLE) AS "Revenue", CAST(COUNT(*) AS BIGINT) AS "Lines"
FROM sales WHERE "SKU" <> 'Unknown'
  AND upper("SKU") NOT IN (SELECT upper(sku) FROM price_list_raw WHERE sku IS NOT NULL)
GROUP BY "SKU"
""")

UNSOLD_LISTED_SKUS_SQL = with_cleaned("""
SELECT "index", "Sku", "Category" FROM pricing
WHERE "Sku" IS NOT NULL
  AND upper("Sku") NOT IN (SELECT upper("SKU") FROM sales UNION SELECT upper("SKU") FROM international_sales)
""")
