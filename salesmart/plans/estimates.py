"""Approximate domestic summaries that stay cheap at any scale.

Each replaces an exact distinct count, sort or full group with a fixed-size
sketch per group, trading a small bounded error for memory that does not
grow with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions import month_start
from salesmart.functions.parsing import parse_date
from salesmart.operators.sketches import approx_distinct_by, approx_quantiles_by, heavy_hitters


def approx_distinct_orders_by_month(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct orders per month, on the months of :func:`orders_per_month`."""
    dated = raw.select(F.trunc(parse_date("order_date"), "month").alias("Month"), "order_id").where(
        F.col("Month").isNotNull()
    )
    return approx_distinct_by(dated, ["Month"], "order_id", "Orders_Estimate", rsd)


def approx_distinct_skus_by_month(sales: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct SKU texts per month of the cleaned sales."""
    dated = sales.where(F.col("Month").isNotNull()).select(month_start("Month").alias("Month"), "SKU")
    return approx_distinct_by(dated, ["Month"], "SKU", "SKUs_Estimate", rsd)


def approx_amount_quantiles_by_fulfilment(sales: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile line amount per channel."""
    return approx_quantiles_by(
        sales, ["Fulfilment"], F.col("Amount").cast("double"), [0.5, 0.9, 0.99], ["P50", "P90", "P99"], accuracy
    )


def approx_heavy_hitter_skus(sales: DataFrame, support: float = 0.01, error: float = 0.0005) -> DataFrame:
    """SKUs holding at least ``support`` of the cleaned lines, in one bounded pass."""
    return heavy_hitters(sales, "SKU", support, error, alias="Lines_Estimate")
