"""Reports over the cleaned domestic ``sales`` table.

Revenue is summed exactly over ``decimal(18,2)`` amounts and cast to double
only in the final projection, so rankings and ties are decided on exact
values.  Every report is a partial/final aggregate.  Windows run over
aggregated rows only: per month (top SKUs), per style (growth), or over the
calendar months and handful of groups of a share or running total.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions import month_start
from salesmart.operators.aggregates import top_k, top_keys
from salesmart.operators.ranking import dense_rank_desc
from salesmart.plans.cleaning import with_cleaned
from salesmart.session import checkpoint_root


def _money(c: str) -> F.Column:
    """An exact sum column cast to double for output."""
    return F.col(c).cast("double")


def _money_sum(c: str) -> F.Column:
    """The exact sum of a money column, cast to double for output."""
    return F.sum(c).cast("double")


def top_categories(sales: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` styles with the highest all-time revenue (undated rows count).

    The reports call a style a category.  Ties go to the smaller style text.
    """
    return top_keys(sales, "Style", "Amount", k, alias="Category")


def monthly_sales_by_category(sales: DataFrame, k: int = 5) -> DataFrame:
    """Monthly revenue of the top ``k`` styles, ordered by month and style.

    Undated rows count towards the top list but are not listed, and empty
    months are not filled in.  One pass sums by style and month; each style
    then gathers its months, of which the calendar holds few.
    """
    monthly = sales.groupBy("Style", "Month").agg(F.sum("Amount").alias("Revenue"))
    dated = F.when(F.col("Month").isNotNull(), F.struct("Month", "Revenue"))
    styles = monthly.groupBy("Style").agg(F.sum("Revenue").alias("_total"), F.collect_list(dated).alias("_months"))
    top = top_k(styles, "_total", k, ties=["Style"]).where(F.col("Style").isNotNull())
    return (
        top.select(F.col("Style").alias("Category"), F.inline("_months"))
        .select(month_start("Month").alias("Month"), "Category", _money("Revenue").alias("Revenue"))
        .orderBy("Month", "Category")
    )


def report_totals(sales: DataFrame) -> DataFrame:
    """Revenue (``Amount``) and ``Lines`` by month, style, SKU and fulfilment.

    The published domestic reports can all be summed from these rows, with
    :data:`TOTAL_LINES` as their line count, so the feed is scanned once.
    """
    return sales.groupBy("Month", "Style", "SKU", "Fulfilment").agg(F.sum("Amount").alias("Amount"), F.count("*").alias("Lines"))


#: Line count of a report over :func:`report_totals` rows.
TOTAL_LINES = "sum(Lines)"


def top_product_sku_by_amount(sales: DataFrame, k: int = 10, lines: str = "count(*)") -> DataFrame:
    """The ``k`` SKUs with the highest revenue and their line counts.

    ``Unknown`` is an ordinary SKU; ties go to the smaller SKU text.
    """
    grouped = sales.groupBy("SKU").agg(F.sum("Amount").alias("_total"), F.expr(lines).alias("Orders"))
    return top_k(grouped, "_total", k, ties=["SKU"]).select(
        "SKU", _money("_total").alias("Total_Gross"), "Orders"
    )


def sales_by_fulfilment(sales: DataFrame, lines: str = "count(*)") -> DataFrame:
    """Revenue and line count per fulfilment channel (unordered)."""
    return sales.groupBy("Fulfilment").agg(
        _money_sum("Amount").alias("Revenue"), F.expr(lines).alias("Orders")
    )


def fulfilment_share(by_channel: DataFrame) -> DataFrame:
    """Each channel's fraction of revenue, from :func:`sales_by_fulfilment` rows.

    The input has one row per channel, so the single-partition window that
    totals it is bounded by the number of channels.
    """
    total = F.sum("Revenue").over(Window.partitionBy())
    return by_channel.select(
        "Fulfilment", "Revenue", "Orders",
        F.when(total != 0, F.col("Revenue") / total).alias("Share"),
    )


def monthly_revenue_by_style(sales: DataFrame) -> DataFrame:
    """Revenue and line count per month and style (every style, dated rows)."""
    return (
        sales.where(F.col("Month").isNotNull())
        .groupBy("Month", "Style")
        .agg(F.sum("Amount").alias("_rev"), F.count(F.lit(1)).alias("Lines"))
        .select(month_start("Month").alias("Month"), "Style", _money("_rev").alias("Revenue"), "Lines")
    )


def monthly_revenue_by_fulfilment(sales: DataFrame) -> DataFrame:
    """Revenue and line count per month and fulfilment channel."""
    return (
        sales.where(F.col("Month").isNotNull())
        .groupBy("Month", "Fulfilment")
        .agg(F.sum("Amount").alias("_rev"), F.count(F.lit(1)).alias("Lines"))
        .select(month_start("Month").alias("Month"), "Fulfilment", _money("_rev").alias("Revenue"), "Lines")
    )


def revenue_by_status(sales: DataFrame) -> DataFrame:
    """Revenue and line count per status text exactly as delivered."""
    return sales.groupBy("Status").agg(_money_sum("Amount").alias("Revenue"), F.count(F.lit(1)).alias("Lines"))


def is_cancelled(status: str = "Status") -> F.Column:
    """True when the status, trimmed and case-folded, is ``cancelled``."""
    return F.lower(F.trim(F.col(status))) == F.lit("cancelled")


def cancelled_share_by_month(sales: DataFrame) -> DataFrame:
    """Per month, line count, cancelled line count and their ratio."""
    return (
        sales.where(F.col("Month").isNotNull())
        .groupBy("Month")
        .agg(F.count(F.lit(1)).alias("Lines"), F.count_if(F.coalesce(is_cancelled(), F.lit(False))).alias("Cancelled"))
        .select(
            month_start("Month").alias("Month"), "Lines", "Cancelled",
            (F.col("Cancelled") / F.col("Lines")).alias("Share"),
        )
    )


def b2b_revenue_share(sales: DataFrame) -> DataFrame:
    """Revenue, line count and revenue share of business vs consumer buyers.

    At most three groups (true, false, NULL), so the total is a window over
    a bounded handful of rows.
    """
    grouped = sales.groupBy("B2B").agg(F.sum("Amount").alias("_rev"), F.count(F.lit(1)).alias("Lines"))
    total = F.sum("_rev").over(Window.partitionBy())
    return grouped.select(
        "B2B", _money("_rev").alias("Revenue"), "Lines",
        F.when(total != 0, F.col("_rev").cast("double") / total.cast("double")).alias("Share"),
    )


def sku_units_sold(sales: DataFrame) -> DataFrame:
    """Units, revenue and line count per SKU."""
    return sales.groupBy("SKU").agg(
        F.sum("Qty").cast("bigint").alias("Units"),
        _money_sum("Amount").alias("Revenue"),
        F.count(F.lit(1)).alias("Lines"),
    )


def style_revenue_rank(sales: DataFrame) -> DataFrame:
    """Every style with its all-time revenue and dense rank (1 = highest).

    The ranking reads the revenues several times, so they are checkpointed first.
    """
    checkpoint_root(sales.sparkSession)
    grouped = sales.groupBy("Style").agg(F.sum("Amount").alias("_rev")).checkpoint()
    ranked = dense_rank_desc(grouped, "_rev")
    return ranked.select("Style", _money("_rev").alias("Revenue"), "rank_no")


def monthly_top_skus(sales: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest-revenue SKUs of each month, with their position.

    The rank filter lets Spark cut each month to ``k`` rows per partition
    before the shuffle (a window group limit).
    """
    grouped = sales.where(F.col("Month").isNotNull()).groupBy("Month", "SKU").agg(F.sum("Amount").alias("_rev"))
    w = Window.partitionBy("Month").orderBy(F.col("_rev").desc(), F.col("SKU").asc())
    return (
        grouped.withColumn("rank_no", F.row_number().over(w))
        .where(F.col("rank_no") <= k)
        .select(month_start("Month").alias("Month"), "SKU", _money("_rev").alias("Revenue"), F.col("rank_no").cast("int"))
    )


def monthly_revenue_growth(sales: DataFrame) -> DataFrame:
    """Month-over-month revenue change per style; gaps are not bridged.

    The window is partitioned by style over one row per month, so each
    window partition holds at most one row per calendar month.
    """
    monthly = monthly_revenue_by_style(sales)
    w = Window.partitionBy("Style").orderBy("Month")
    prev_month = F.lag("Month").over(w)
    prev_rev = F.lag("Revenue").over(w)
    with_prev = monthly.select(
        "Month", "Style", "Revenue",
        F.when(F.add_months(prev_month, 1) == F.col("Month"), prev_rev).alias("Prev_Revenue"),
    )
    return with_prev.withColumn(
        "Growth",
        F.when(
            F.col("Prev_Revenue").isNotNull() & (F.col("Prev_Revenue") != 0),
            (F.col("Revenue") - F.col("Prev_Revenue")) / F.col("Prev_Revenue"),
        ),
    )


def cumulative_monthly_revenue(sales: DataFrame) -> DataFrame:
    """Revenue per month and its running total since the first month.

    The running total is a window over the monthly rows, one per calendar
    month, so the single ordered partition it needs stays tiny.
    """
    monthly = sales.where(F.col("Month").isNotNull()).groupBy("Month").agg(F.sum("Amount").alias("_rev"))
    w = Window.orderBy("Month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.select(
        month_start("Month").alias("Month"),
        _money("_rev").alias("Revenue"),
        F.sum("_rev").over(w).cast("double").alias("Cumulative_Revenue"),
    )


def daily_revenue(sales: DataFrame) -> DataFrame:
    """Revenue and line count per order day (undated rows left out)."""
    return (
        sales.where(F.col("Date").isNotNull())
        .groupBy(F.col("Date").alias("Day"))
        .agg(F.sum("Amount").cast("double").alias("Revenue"), F.count(F.lit(1)).alias("Lines"))
    )


def forecast_style_revenue(monthly_by_style: DataFrame, origin: str = "2022-01-01", min_months: int = 3) -> DataFrame:
    """Next-month revenue forecast per style from a least-squares line.

    ``t`` counts months since ``origin``; only months with a row are points.
    The fit uses the closed-form sums (n, sum t, sum y, sum t^2, sum t*y) in
    one aggregate per style, so no style's points are ever gathered.
    """
    t = F.months_between(F.col("Month"), F.to_date(F.lit(origin))).cast("double")
    pts = monthly_by_style.select("Style", "Month", t.alias("t"), F.col("Revenue").cast("double").alias("y"))
    sums = pts.groupBy("Style").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("t").alias("st"),
        F.sum("y").alias("sy"),
        F.sum(F.col("t") * F.col("t")).alias("stt"),
        F.sum(F.col("t") * F.col("y")).alias("sty"),
        F.max("Month").alias("last"),
        F.max("t").alias("t_last"),
    ).where(F.col("n") >= min_months)
    slope = (F.col("n") * F.col("sty") - F.col("st") * F.col("sy")) / (F.col("n") * F.col("stt") - F.col("st") * F.col("st"))
    fitted = sums.withColumn("b", slope).withColumn("a", (F.col("sy") - F.col("b") * F.col("st")) / F.col("n"))
    return fitted.select(
        "Style",
        F.add_months(F.col("last"), 1).alias("Forecast_Month"),
        (F.col("a") + F.col("b") * (F.col("t_last") + 1)).alias("Forecast"),
        F.col("b").alias("Slope"),
    )


# ------------------------------------------------- reference SQL (DuckDB)
# Each constant states what the report of the same name returns, over the
# raw feed tables; tests compare the Spark report with it.

TOP_CATEGORIES_SQL = with_cleaned("""
SELECT "Style" AS "Category" FROM sales GROUP BY "Style"
ORDER BY SUM("Amount") DESC, "Style" ASC LIMIT 5
""")

MONTHLY_SALES_BY_CATEGORY_SQL = with_cleaned("""
, top AS (SELECT "Style" FROM sales GROUP BY "Style" ORDER BY SUM("Amount") DESC, "Style" LIMIT 5)
SELECT CAST(strptime("Month", '%Y-%m') AS DATE) AS "Month", "Style" AS "Category",
       CAST(SUM("Amount") AS DOUBLE) AS "Revenue"
FROM sales WHERE "Style" IN (SELECT "Style" FROM top) AND "Month" IS NOT NULL
GROUP BY "Month", "Style" ORDER BY 1, 2
""")

TOP_PRODUCT_SKU_BY_AMOUNT_SQL = with_cleaned("""
SELECT "SKU", CAST(SUM("Amount") AS DOUBLE) AS "Total_Gross", CAST(COUNT(*) AS BIGINT) AS "Orders"
FROM sales GROUP BY "SKU" ORDER BY SUM("Amount") DESC, "SKU" LIMIT 10
""")

SALES_BY_FULFILMENT_SQL = with_cleaned("""
SELECT "Fulfilment", CAST(SUM("Amount") AS DOUBLE) AS "Revenue", CAST(COUNT(*) AS BIGINT) AS "Orders"
FROM sales GROUP BY "Fulfilment"
""")

FULFILMENT_SHARE_SQL = with_cleaned("""
, f AS (SELECT "Fulfilment", CAST(SUM("Amount") AS DOUBLE) AS "Revenue", CAST(COUNT(*) AS BIGINT) AS "Orders"
        FROM sales GROUP BY "Fulfilment")
SELECT *, CASE WHEN SUM("Revenue") OVER () <> 0 THEN "Revenue" / SUM("Revenue") OVER () END AS "Share" FROM f
""")

MONTHLY_REVENUE_BY_STYLE_SQL = with_cleaned("""
SELECT CAST(strptime("Month", '%Y-%m') AS DATE) AS "Month", "Style",
       CAST(SUM("Amount") AS DOUBLE) AS "Revenue", CAST(COUNT(*) AS BIGINT) AS "Lines"
FROM sales WHERE "Month" IS NOT NULL GROUP BY "Month", "Style"
""")

MONTHLY_REVENUE_BY_FULFILMENT_SQL = with_cleaned("""
SELECT CAST(strptime("Month", '%Y-%m') AS DATE) AS "Month", "Fulfilment",
       CAST(SUM("Amount") AS DOUBLE) AS "Revenue", CAST(COUNT(*) AS BIGINT) AS "Lines"
FROM sales WHERE "Month" IS NOT NULL GROUP BY "Month", "Fulfilment"
""")

REVENUE_BY_STATUS_SQL = with_cleaned("""
SELECT "Status", CAST(SUM("Amount") AS DOUBLE) AS "Revenue", CAST(COUNT(*) AS BIGINT) AS "Lines"
FROM sales GROUP BY "Status"
""")

CANCELLED_SHARE_BY_MONTH_SQL = with_cleaned("""
SELECT CAST(strptime("Month", '%Y-%m') AS DATE) AS "Month", CAST(COUNT(*) AS BIGINT) AS "Lines",
       CAST(COUNT(*) FILTER (WHERE lower(trim("Status")) = 'cancelled') AS BIGINT) AS "Cancelled",
       COUNT(*) FILTER (WHERE lower(trim("Status")) = 'cancelled') / COUNT(*) AS "Share"
FROM sales WHERE "Month" IS NOT NULL GROUP BY "Month"
""")

B2B_REVENUE_SHARE_SQL = with_cleaned("""
, g AS (SELECT "B2B", SUM("Amount") AS r, COUNT(*) AS n FROM sales GROUP BY "B2B")
SELECT "B2B", CAST(r AS DOUBLE) AS "Revenue", CAST(n AS BIGINT) AS "Lines",
       CASE WHEN SUM(r) OVER () <> 0 THEN CAST(r AS DOUBLE) / CAST(SUM(r) OVER () AS DOUBLE) END AS "Share"
FROM g
""")

SKU_UNITS_SOLD_SQL = with_cleaned("""
SELECT "SKU", CAST(SUM("Qty") AS BIGINT) AS "Units", CAST(SUM("Amount") AS DOUBLE) AS "Revenue",
       CAST(COUNT(*) AS BIGINT) AS "Lines"
FROM sales GROUP BY "SKU"
""")

STYLE_REVENUE_RANK_SQL = with_cleaned("""
SELECT "Style", CAST(SUM("Amount") AS DOUBLE) AS "Revenue",
       CAST(DENSE_RANK() OVER (ORDER BY SUM("Amount") DESC) AS INTEGER) AS rank_no
FROM sales GROUP BY "Style"
""")

MONTHLY_TOP_SKUS_SQL = with_cleaned("""
SELECT "Month", "SKU", CAST(r AS DOUBLE) AS "Revenue", CAST(rank_no AS INTEGER) AS rank_no FROM (
  SELECT CAST(strptime("Month", '%Y-%m') AS DATE) AS "Month", "SKU", SUM("Amount") AS r,
         ROW_NUMBER() OVER (PARTITION BY "Month" ORDER BY SUM("Amount") DESC, "SKU") AS rank_no
  FROM sales WHERE "Month" IS NOT NULL GROUP BY "Month", "SKU"
) t WHERE rank_no <= 10
""")

MONTHLY_REVENUE_GROWTH_SQL = with_cleaned("""
, m AS (SELECT CAST(strptime("Month", '%Y-%m') AS DATE) AS "Month", "Style", CAST(SUM("Amount") AS DOUBLE) AS "Revenue"
        FROM sales WHERE "Month" IS NOT NULL GROUP BY "Month", "Style")
SELECT a."Month", a."Style", a."Revenue", b."Revenue" AS "Prev_Revenue",
       CASE WHEN b."Revenue" IS NOT NULL AND b."Revenue" <> 0
            THEN (a."Revenue" - b."Revenue") / b."Revenue" END AS "Growth"
FROM m a LEFT JOIN m b ON a."Style" = b."Style" AND b."Month" = CAST(a."Month" - INTERVAL 1 MONTH AS DATE)
""")

CUMULATIVE_MONTHLY_REVENUE_SQL = with_cleaned("""
SELECT CAST(strptime("Month", '%Y-%m') AS DATE) AS "Month", CAST(SUM("Amount") AS DOUBLE) AS "Revenue",
       CAST(SUM(SUM("Amount")) OVER (ORDER BY "Month" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE)
         AS "Cumulative_Revenue"
FROM sales WHERE "Month" IS NOT NULL GROUP BY "Month"
""")

FORECAST_STYLE_REVENUE_SQL = with_cleaned("""
, m AS (SELECT CAST(strptime("Month", '%Y-%m') AS DATE) AS "Month", "Style", CAST(SUM("Amount") AS DOUBLE) AS y
        FROM sales WHERE "Month" IS NOT NULL GROUP BY "Month", "Style"),
p AS (SELECT "Style", "Month", y, CAST(date_diff('month', DATE '2022-01-01', "Month") AS DOUBLE) AS t FROM m)
SELECT "Style", CAST(MAX("Month") + INTERVAL 1 MONTH AS DATE) AS "Forecast_Month",
       regr_intercept(y, t) + regr_slope(y, t) * (MAX(t) + 1) AS "Forecast",
       regr_slope(y, t) AS "Slope"
FROM p GROUP BY "Style" HAVING COUNT(*) >= 3
""")

DAILY_REVENUE_SQL = with_cleaned("""
SELECT "Date" AS "Day", CAST(SUM("Amount") AS DOUBLE) AS "Revenue", CAST(COUNT(*) AS BIGINT) AS "Lines"
FROM sales WHERE "Date" IS NOT NULL GROUP BY "Date"
""")
