"""What customers order together, and how orders move from one status to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.operators.keyed import dedupe_by_key
from salesmart.plans.order_feed import row_number_value

#: Styles of one order that a task pairs with all its others; larger orders are split over tasks.
STYLES_PER_TASK = 500


def styles_bought_together(raw: DataFrame) -> DataFrame:
    """Pairs of styles that share an order, with how much more often than chance.

    ``Lift`` is the number of orders holding both, divided by what it would be if
    the two were ordered independently.  Re-delivered lines change nothing.
    """
    held = raw.where("order_id is not null and style is not null and style <> ''").select("order_id", "style").distinct()
    size = F.count(F.lit(1)).over(Window.partitionBy("order_id"))
    baskets = held.withColumn("parts", F.ceil(size / STYLES_PER_TASK).cast("int"))
    first = baskets.select("order_id", F.col("style").alias("Style_A"), F.expr("pmod(hash(style), parts)").alias("part"))
    second = baskets.select("order_id", F.col("style").alias("Style_B"), F.explode(F.expr("sequence(0, parts - 1)")).alias("part"))
    pairs = first.join(second, ["order_id", "part"]).where("Style_A < Style_B").groupBy("Style_A", "Style_B").agg(F.count(F.lit(1)).alias("Orders"))
    alone = held.groupBy("style").agg(F.count(F.lit(1)).alias("n"))
    orders = held.select("order_id").distinct().agg(F.count(F.lit(1)).alias("all_orders"))
    for side in ("A", "B"):
        pairs = pairs.join(alone.select(F.col("style").alias(f"Style_{side}"), F.col("n").alias(f"n_{side}")), f"Style_{side}")
    lift = F.col("Orders").cast("double") * F.col("all_orders") / (F.col("n_A").cast("double") * F.col("n_B"))
    # One row with the number of orders goes to every pair.
    return pairs.join(F.broadcast(orders)).select("Style_A", "Style_B", "Orders", lift.alias("Lift"))


def order_status_turnaround(raw: DataFrame, arrivals: DataFrame) -> DataFrame:
    """How often order lines go from one status to another, and how long that takes on average.

    A line is an order and a SKU; its history is its feed rows in the order of
    their numbers, each once.  ``arrivals`` tells when a feed row arrived.
    Changes without two readable times count, but are not timed.
    """
    rows = dedupe_by_key(raw.where("sku is not null").select("row_no", "order_id", "sku", "status"), ["row_no"])
    rows = rows.select("row_no", "order_id", "sku", row_number_value().alias("n"), F.lower(F.trim("status")).alias("To_Status"))
    before = Window.partitionBy("order_id", "sku").orderBy("n")
    changes = rows.withColumns({"From_Status": F.lag("To_Status").over(before), "earlier": F.lag("row_no").over(before)}).where("From_Status <> To_Status")
    seconds = F.try_to_timestamp("arrived_at", F.lit("yyyy-MM-dd HH:mm:ss")).cast("long")
    times = arrivals.select(F.col("row_no").alias("at"), seconds.alias("s")).where("s is not null")
    for row, name in (("row_no", "ended"), ("earlier", "began")):
        changes = changes.join(times.select(F.col("at").alias(row), F.col("s").alias(name)), row, "left")
    hours = (F.col("ended") - F.col("began")) / 3600
    return changes.groupBy("From_Status", "To_Status").agg(
        F.count(F.lit(1)).alias("Changes"), F.count(hours).alias("Timed"), F.avg(hours).alias("Avg_Hours")
    )


STYLES_BOUGHT_TOGETHER_SQL = """
WITH held AS (SELECT DISTINCT order_id, style FROM order_lines_raw WHERE style <> ''),
alone AS (SELECT style, count(*) AS n FROM held GROUP BY style)
SELECT a.style AS "Style_A", b.style AS "Style_B", count(*) AS "Orders",
       count(*)::DOUBLE * (SELECT count(DISTINCT order_id) FROM held) / (any_value(x.n)::DOUBLE * any_value(y.n)) AS "Lift"
FROM held a JOIN held b ON a.order_id = b.order_id AND a.style < b.style
JOIN alone x ON x.style = a.style JOIN alone y ON y.style = b.style
GROUP BY a.style, b.style
"""

ORDER_STATUS_TURNAROUND_SQL = """
WITH rows AS (SELECT DISTINCT row_no, order_id, sku, lower(trim(status)) AS status FROM order_lines_raw WHERE sku IS NOT NULL),
timed AS (
  SELECT rows.*, try_strptime(arrived_at, '%Y-%m-%d %H:%M:%S') AS arrived
  FROM rows LEFT JOIN order_arrivals USING (row_no)
), steps AS (
  SELECT status, lag(status) OVER w AS earlier, date_diff('second', lag(arrived) OVER w, arrived) / 3600 AS hours
  FROM timed WINDOW w AS (PARTITION BY order_id, sku ORDER BY CAST(row_no AS BIGINT))
)
SELECT earlier AS "From_Status", status AS "To_Status", count(*) AS "Changes", count(hours) AS "Timed", avg(hours) AS "Avg_Hours"
FROM steps WHERE status <> earlier GROUP BY earlier, status
"""
