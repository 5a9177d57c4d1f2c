"""The star schema: product, customer and date dimensions and one table of sales.

Every dimension numbers its members.  The partitions give out the numbers in
parallel, each from its own range, and the dimension is written before the sales
refer to it, so a number never stands for two members.  A build replaces all four
tables; one that stopped is made whole by running it again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.plans.cleaning import with_cleaned
from salesmart.sources.files import read_parquet, write_parquet


def _sku_key() -> F.Column:
    """The SKU in upper case; NULL for the placeholder."""
    return F.when(F.col("SKU") != "Unknown", F.upper("SKU"))


def sales_lines(sales: DataFrame, intl: DataFrame) -> DataFrame:
    """The lines of both channels in common columns, repeated ones included."""
    shared = [F.col("Date"), _sku_key().alias("SKU_Key")]
    domestic = sales.select(
        F.lit("domestic").alias("channel"), *shared, F.lit(None).cast("string").alias("CUSTOMER"), F.col("Qty").alias("Units"), F.col("Amount").alias("Revenue")
    )
    export = intl.select(F.lit("export").alias("channel"), *shared, "CUSTOMER", F.col("Pieces").alias("Units"), F.col("Gross_Amount").alias("Revenue"))
    return domestic.unionAll(export)


def _write_dimension(members: DataFrame, key: str, path: str) -> DataFrame:
    write_parquet(members.withColumn(key, F.monotonically_increasing_id()), path)
    return read_parquet(members.sparkSession, path)


def build_star_schema(sales: DataFrame, intl: DataFrame, pricing: DataFrame, out: str) -> None:
    """Write ``dim_product``, ``dim_customer``, ``dim_date`` and ``fact_sales`` under ``out``.

    Products are SKUs in upper case, from both sales tables and the price list,
    with the first category among their listings.  Customers are told apart by
    exact text.  A sale without a SKU, customer or date refers to no member.
    """
    spark = sales.sparkSession
    lines = sales_lines(sales, intl)
    listed = pricing.select(_sku_key().alias("SKU_Key"), "Category")
    products = lines.select("SKU_Key", F.lit(None).cast("string").alias("Category")).unionAll(listed).where("SKU_Key is not null")
    products = products.groupBy("SKU_Key").agg(F.min("Category").alias("Category"))
    customers = intl.where("CUSTOMER is not null").select("CUSTOMER").distinct()
    dates = lines.where("Date is not null").select("Date").distinct()
    dates = dates.withColumns({"Year": F.year("Date"), "Month": F.month("Date"), "Weekday": F.date_format("Date", "EEEE")})
    facts = lines
    for members, column, key, name in [
        (products, "SKU_Key", "product_id", "dim_product"),
        (customers, "CUSTOMER", "customer_id", "dim_customer"),
        (dates, "Date", "date_id", "dim_date"),
    ]:
        dimension = _write_dimension(members, key, f"{out}/{name}")
        facts = facts.join(dimension.select(column, key), column, "left")
    write_parquet(facts.select("channel", "product_id", "customer_id", "date_id", "Units", "Revenue"), f"{out}/fact_sales")


def read_star_schema(spark: SparkSession, out: str) -> DataFrame:
    """The sales with the values of their dimensions."""
    facts = read_parquet(spark, f"{out}/fact_sales")
    for name, key in [("dim_product", "product_id"), ("dim_customer", "customer_id"), ("dim_date", "date_id")]:
        facts = facts.join(read_parquet(spark, f"{out}/{name}"), key, "left")
    return facts.select("channel", "Date", "SKU_Key", "Category", "CUSTOMER", "Units", "Revenue")


STAR_SCHEMA_SALES_SQL = with_cleaned("""
, lines AS (
  SELECT 'domestic' AS channel, "Date", CASE WHEN "SKU" <> 'Unknown' THEN upper("SKU") END AS "SKU_Key",
         NULL::VARCHAR AS "CUSTOMER", "Qty" AS "Units", "Amount" AS "Revenue" FROM sales
  UNION ALL
  SELECT 'export', "Date", CASE WHEN "SKU" <> 'Unknown' THEN upper("SKU") END, "CUSTOMER", "Pieces", "Gross_Amount"
  FROM international_sales
), listed AS (
  SELECT upper("Sku") AS "SKU_Key", min("Category") AS "Category" FROM pricing WHERE "Sku" <> 'Unknown' GROUP BY 1
)
SELECT channel, "Date", lines."SKU_Key", "Category", "CUSTOMER", "Units", "Revenue"
FROM lines LEFT JOIN listed ON lines."SKU_Key" = listed."SKU_Key"
""")
