"""Reports over the cleaned export ``international_sales`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.operators.aggregates import first_n, roll_up, top_k
from salesmart.plans.cleaning import with_cleaned


def monthly_sales_by_customer_all(intl: DataFrame) -> DataFrame:
    """Revenue per month label and customer, every group (NULLs form groups)."""
    return intl.groupBy("Month", "CUSTOMER").agg(F.sum("Gross_Amount").cast("double").alias("Revenue"))


def monthly_sales_by_customer(intl: DataFrame, n: int | None = 10) -> DataFrame:
    """The first ``n`` (month label, customer) groups in label text order.

    This is the published month-customer report: groups are ordered by the
    label text (not the calendar), then customer, NULLs first, and cut to
    ``n`` rows.  ``n=None`` keeps every group.  Nothing ranks by revenue here;
    see :func:`top_customers_by_revenue` for that.
    """
    return first_n(monthly_sales_by_customer_all(intl), ["Month", "CUSTOMER"], n)


def customer_totals(month_customer: DataFrame) -> DataFrame:
    """Revenue per customer summed over month-customer rows; NULL customers dropped."""
    return roll_up(month_customer, "CUSTOMER", "Revenue")


def top_customers_by_revenue(intl: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customers with the highest revenue over all months, ranked."""
    grouped = (
        intl.where(F.col("CUSTOMER").isNotNull())
        .groupBy("CUSTOMER")
        .agg(F.sum("Gross_Amount").alias("_rev"))
    )
    top = top_k(grouped, "_rev", k, ties=["CUSTOMER"])
    # At most k rows remain, so numbering them in one partition is bounded.
    w = Window.orderBy(F.col("_rev").desc(), F.col("CUSTOMER").asc())
    return top.select(
        "CUSTOMER", F.col("_rev").cast("double").alias("Revenue"), F.row_number().over(w).cast("int").alias("rank_no")
    ).orderBy("rank_no")


def export_customer_cohorts(intl: DataFrame) -> DataFrame:
    """How many of the customers who first bought in a month buy again in each later month, and for how much.

    Customers are the same if their names are equal but for case and surrounding
    spaces; lines without a date or a name do not count.  Lines are summed per
    customer and month first, so that a customer of any size is a few rows.
    """
    customer = F.upper(F.trim("CUSTOMER"))
    monthly = (
        intl.where(F.col("Date").isNotNull() & (customer != ""))
        .groupBy(customer.alias("_customer"), F.trunc("Date", "month").alias("_month"))
        .agg(F.sum("Gross_Amount").alias("_rev"))
        .withColumn("Cohort", F.min("_month").over(Window.partitionBy("_customer")))
    )
    months = F.months_between("_month", "Cohort").cast("int")
    cohorts = monthly.groupBy("Cohort", months.alias("Months_Since")).agg(F.count(F.lit(1)).alias("Customers"), F.sum("_rev").alias("_rev"))
    # Everyone bought in the first month of their cohort, so that row holds its size.
    size = F.max(F.when(F.col("Months_Since") == 0, F.col("Customers"))).over(Window.partitionBy("Cohort"))
    return cohorts.select(
        "Cohort", "Months_Since", "Customers", (F.col("Customers") / size).alias("Retained"), F.col("_rev").cast("double").alias("Revenue")
    )


def top_intl_product_sku_by_amount(intl: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` export SKUs with the highest gross amount, ``Unknown`` excluded."""
    grouped = intl.where(F.col("SKU") != "Unknown").groupBy("SKU").agg(F.sum("Gross_Amount").alias("_total"))
    return top_k(grouped, "_total", k, ties=["SKU"]).select(
        "SKU", F.col("_total").cast("double").alias("Total_Gross_Amount")
    )


def monthly_top_customers(intl: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest-revenue customers of each month label, with position."""
    grouped = (
        intl.where(F.col("Month").isNotNull() & F.col("CUSTOMER").isNotNull())
        .groupBy("Month", "CUSTOMER")
        .agg(F.sum("Gross_Amount").alias("_rev"))
    )
    w = Window.partitionBy("Month").orderBy(F.col("_rev").desc(), F.col("CUSTOMER").asc())
    return (
        grouped.withColumn("rank_no", F.row_number().over(w))
        .where(F.col("rank_no") <= k)
        .select("Month", "CUSTOMER", F.col("_rev").cast("double").alias("Revenue"), F.col("rank_no").cast("int"))
    )


def export_revenue_by_size(intl: DataFrame) -> DataFrame:
    """Revenue, pieces and line count per garment size (``Unknown`` included)."""
    return intl.groupBy("Size").agg(
        F.sum("Gross_Amount").cast("double").alias("Revenue"),
        F.coalesce(F.sum("Pieces"), F.lit(0)).cast("bigint").alias("Pieces"),
        F.count(F.lit(1)).alias("Lines"),
    )


# ------------------------------------------------- reference SQL (DuckDB)

MONTHLY_SALES_BY_CUSTOMER_ALL_SQL = with_cleaned("""
SELECT "Month", "CUSTOMER", CAST(SUM("Gross_Amount") AS DOUBLE) AS "Revenue"
FROM international_sales GROUP BY "Month", "CUSTOMER"
""")

MONTHLY_SALES_BY_CUSTOMER_SQL = with_cleaned("""
SELECT "Month", "CUSTOMER", CAST(SUM("Gross_Amount") AS DOUBLE) AS "Revenue"
FROM international_sales GROUP BY "Month", "CUSTOMER"
ORDER BY "Month" COLLATE "C" ASC NULLS FIRST, "CUSTOMER" COLLATE "C" ASC NULLS FIRST LIMIT 10
""")

CUSTOMER_TOTALS_SQL = with_cleaned("""
, r5 AS (SELECT "Month", "CUSTOMER", CAST(SUM("Gross_Amount") AS DOUBLE) AS "Revenue"
         FROM international_sales GROUP BY "Month", "CUSTOMER"
         ORDER BY "Month" COLLATE "C" ASC NULLS FIRST, "CUSTOMER" COLLATE "C" ASC NULLS FIRST LIMIT 10)
SELECT "CUSTOMER", SUM("Revenue") AS "Revenue" FROM r5 WHERE "CUSTOMER" IS NOT NULL
GROUP BY "CUSTOMER" ORDER BY "CUSTOMER"
""")

TOP_CUSTOMERS_BY_REVENUE_SQL = with_cleaned("""
SELECT "CUSTOMER", CAST(SUM("Gross_Amount") AS DOUBLE) AS "Revenue",
       CAST(ROW_NUMBER() OVER (ORDER BY SUM("Gross_Amount") DESC, "CUSTOMER") AS INTEGER) AS rank_no
FROM international_sales WHERE "CUSTOMER" IS NOT NULL GROUP BY "CUSTOMER"
ORDER BY SUM("Gross_Amount") DESC, "CUSTOMER" LIMIT 10
""")

TOP_INTL_PRODUCT_SKU_BY_AMOUNT_SQL = with_cleaned("""
SELECT "SKU", CAST(SUM("Gross_Amount") AS DOUBLE) AS "Total_Gross_Amount"
FROM international_sales WHERE "SKU" <> 'Unknown' GROUP BY "SKU"
ORDER BY SUM("Gross_Amount") DESC, "SKU" LIMIT 10
""")

MONTHLY_TOP_CUSTOMERS_SQL = with_cleaned("""
SELECT "Month", "CUSTOMER", CAST(r AS DOUBLE) AS "Revenue", CAST(rank_no AS INTEGER) AS rank_no FROM (
  SELECT "Month", "CUSTOMER", SUM("Gross_Amount") AS r,
         ROW_NUMBER() OVER (PARTITION BY "Month" ORDER BY SUM("Gross_Amount") DESC, "CUSTOMER") AS rank_no
  FROM international_sales WHERE "Month" IS NOT NULL AND "CUSTOMER" IS NOT NULL GROUP BY "Month", "CUSTOMER"
) t WHERE rank_no <= 10
""")

EXPORT_REVENUE_BY_SIZE_SQL = with_cleaned("""
SELECT "Size", CAST(SUM("Gross_Amount") AS DOUBLE) AS "Revenue", CAST(COALESCE(SUM("Pieces"), 0) AS BIGINT) AS "Pieces",
       CAST(COUNT(*) AS BIGINT) AS "Lines"
FROM international_sales GROUP BY "Size"
""")

EXPORT_CUSTOMER_COHORTS_SQL = with_cleaned("""
, lines AS (
  SELECT upper(trim("CUSTOMER")) AS c, CAST(date_trunc('month', "Date") AS DATE) AS m, "Gross_Amount" AS amount
  FROM international_sales WHERE "Date" IS NOT NULL AND trim("CUSTOMER") <> ''
), first AS (SELECT c, min(m) AS cohort FROM lines GROUP BY c),
sizes AS (SELECT cohort, count(*) AS n FROM first GROUP BY cohort)
SELECT cohort AS "Cohort", CAST(datediff('month', cohort, m) AS INTEGER) AS "Months_Since",
       count(DISTINCT c) AS "Customers", count(DISTINCT c) / any_value(n) AS "Retained", CAST(sum(amount) AS DOUBLE) AS "Revenue"
FROM lines JOIN first USING (c) JOIN sizes USING (cohort) GROUP BY cohort, m
""")
