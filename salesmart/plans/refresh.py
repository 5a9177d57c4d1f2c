"""Keep the monthly style revenue up to date, one delivery at a time.

Two datasets are stored by month.  ``lines`` keeps what the report needs of
every delivered order line, ``report`` is the published report.  A delivery
replaces the report of the months it has lines in, from all lines of those
months; Spark neither reads nor writes the files of other months.  Sending the
same delivery again replaces its lines by themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions import month_key
from salesmart.plans.cleaning import clean_order_lines
from salesmart.plans.domestic import monthly_revenue_by_style

LINES = "Style string, Amount decimal(18,2), Month string, Delivery string"
REPORT = "Month date, Style string, Revenue double, Lines bigint, Delivery string, Stored_Month string"


def _replace(rows: DataFrame, path: str, *stored_by: str) -> None:
    """Replace the parts of a dataset that ``rows`` has rows in."""
    # Each part gets few files, and a month with many rows is split over several tasks.
    spread = rows.hint("rebalance", *stored_by)
    spread.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*stored_by).parquet(path)


def published_months(spark: SparkSession, target: str) -> DataFrame:
    """The published report, with the ``Delivery`` that last refreshed each month."""
    return spark.read.schema(REPORT).parquet(f"{target}/report").drop("Stored_Month")


def refresh_monthly_revenue(spark: SparkSession, delivery: DataFrame, name: str, target: str) -> list[str]:
    """Publish the months that ``delivery`` touches; returns them as ``yyyy-MM``.

    ``delivery`` holds raw order lines and ``name`` tells it from others: the
    same name always stands for the same rows.  Lines without a date, amount or
    quantity do not count, as in the report of the whole feed.
    """
    lines = clean_order_lines(delivery).where(F.col("Month").isNotNull())
    _replace(lines.select("Style", "Amount", "Month", F.lit(name).alias("Delivery")), f"{target}/lines", "Month", "Delivery")
    stored = spark.read.schema(LINES).parquet(f"{target}/lines")
    # The calendar bounds this list, not the number of lines.
    touched = sorted(row[0] for row in stored.where(F.col("Delivery") == name).select("Month").distinct().collect())
    report = monthly_revenue_by_style(stored.where(F.col("Month").isin(touched)))
    report = report.withColumns({"Delivery": F.lit(name), "Stored_Month": month_key("Month")})
    _replace(report, f"{target}/report", "Stored_Month")
    return touched
