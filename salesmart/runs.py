"""Run each job over a folder that holds the raw feeds as Parquet tables.

The folder holds ``order_lines_raw.parquet``, ``export_lines_raw.parquet``
and ``price_list_raw.parquet``.  Every function here takes ``(spark,
folder)``, reads the feeds it needs with their declared text schemas, applies
the cleaning job and returns the report as a lazy ``DataFrame``.  Nothing is
collected; the caller decides where the result goes.  Functions that also write
files take the folder for them as ``out`` and replace what an earlier run wrote
there; without it they use a fresh folder in the session's checkpoint area.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.plans import (
    attributes,
    batch,
    cleaning,
    combined,
    domestic,
    estimates,
    export,
    models,
    order_behaviour,
    order_feed,
    pricing,
    quality,
    recommend,
    staged,
    star,
)
from salesmart.session import scratch_path
from salesmart.sources.feeds import EXPORT_LINES, ORDER_LINES, PRICE_LIST, feed_path, read_feed


def _orders(spark: SparkSession, folder: str) -> DataFrame:
    return read_feed(spark, folder, ORDER_LINES)


def _exports(spark: SparkSession, folder: str) -> DataFrame:
    return read_feed(spark, folder, EXPORT_LINES)


def _prices(spark: SparkSession, folder: str) -> DataFrame:
    return read_feed(spark, folder, PRICE_LIST)


def _sales(spark: SparkSession, folder: str) -> DataFrame:
    """Type the domestic feed into the ``sales`` table."""
    return cleaning.clean_order_lines(_orders(spark, folder))


def _intl(spark: SparkSession, folder: str) -> DataFrame:
    """Type the export feed into the ``international_sales`` table."""
    return cleaning.clean_export_lines(_exports(spark, folder))


def _pricing(spark: SparkSession, folder: str) -> DataFrame:
    """Type the price list into the ``pricing`` table; every row and column kept."""
    return cleaning.clean_price_list(_prices(spark, folder))


# ---------------------------------------------------------------- cleaning


def clean_order_lines(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The typed domestic ``sales`` table; rows whose amount or quantity does not parse are dropped.

    The NULL counts of the raw and cleaned columns are written first, under a
    fresh folder in the session's checkpoint area.
    """
    return batch.clean_and_profile(spark, _orders(spark, folder), ORDER_LINES, out or scratch_path(spark, "clean"))


def clean_export_lines(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The typed export ``international_sales`` table; shifted and unpriced rows are dropped.

    The NULL counts of the raw and cleaned columns are written first, under a
    fresh folder in the session's checkpoint area.
    """
    return batch.clean_and_profile(spark, _exports(spark, folder), EXPORT_LINES, out or scratch_path(spark, "clean"))


def clean_price_list(spark: SparkSession, folder: str) -> DataFrame:
    """The typed ``pricing`` table with guarded integer prices; every listing kept."""
    return _pricing(spark, folder)


def stage_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The loader's staging form of the domestic feed; every row is kept."""
    return cleaning.stage_order_lines(_orders(spark, folder))


def quarantine_order_lines(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The raw domestic rows the cleaning drops, with the reason, written next to the cleaned table."""
    return batch.clean_with_quarantine(spark, _orders(spark, folder), ORDER_LINES, out or scratch_path(spark, "quarantine"))


def quarantine_export_lines(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The raw export rows the cleaning drops, with the reason, written next to the cleaned table."""
    return batch.clean_with_quarantine(spark, _exports(spark, folder), EXPORT_LINES, out or scratch_path(spark, "quarantine"))


def profile_feed_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """NULL profiles of the three raw feeds and the two cleaned sales tables, one scan per feed."""
    return quality.feed_null_profiles(_orders(spark, folder), _exports(spark, folder), _prices(spark, folder))


def cleaning_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows read, kept and dropped by each batch cleaner, one pass per feed."""
    return quality.cleaning_row_counts(_orders(spark, folder), _exports(spark, folder), _prices(spark, folder))


def customer_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Export customers written more than one way (case or surrounding spaces)."""
    return quality.customer_spellings(_exports(spark, folder))


def sku_style_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Domestic feed rows whose SKU does not start with their style and a dash."""
    return quality.sku_style_mismatches(_orders(spark, folder))


def infer_feed_schema(spark: SparkSession, folder: str) -> DataFrame:
    """:func:`infer_types` for several tables, stacked."""
    return quality.infer_feed_schema(
        {ORDER_LINES: _orders(spark, folder), EXPORT_LINES: _exports(spark, folder), PRICE_LIST: _prices(spark, folder)}
    )


# ------------------------------------------------------------ domestic feed


def dedupe_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """One row per distinct ``row_no``; re-delivered copies are dropped."""
    return order_feed.dedupe_order_lines(_orders(spark, folder))


def latest_order_line_status(spark: SparkSession, folder: str) -> DataFrame:
    """The latest delivered state of each order line (order and SKU)."""
    return order_feed.latest_order_line_status(_orders(spark, folder))


def orders_per_month(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct orders and distinct feed rows per calendar month."""
    return order_feed.orders_per_month(_orders(spark, folder))


def order_date_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """How many days each feed row's order date lags the newest date delivered before it."""
    return order_feed.order_date_lateness(_orders(spark, folder))


def lines_per_order_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """How many orders have each number of distinct lines (feed rows)."""
    return order_feed.lines_per_order_histogram(_orders(spark, folder))


# --------------------------------------------------------- domestic reports


def top_categories(spark: SparkSession, folder: str) -> DataFrame:
    """The ``k`` styles with the highest all-time revenue (undated rows count)."""
    return domestic.top_categories(_sales(spark, folder))


def monthly_sales_by_category(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Monthly revenue of the top five styles, ordered by month and style; written to its report folder."""
    report = domestic.monthly_sales_by_category(_sales(spark, folder))
    return batch.publish_report(spark, report, out or scratch_path(spark, "reports"), "monthly_sales_by_category", ["Month", "Category"])


def top_product_sku_by_amount(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The ten SKUs with the highest revenue and their line counts; written to its report folder."""
    report = domestic.top_product_sku_by_amount(_sales(spark, folder))
    order = [F.col("Total_Gross").desc(), F.col("SKU").asc()]
    return batch.publish_report(spark, report, out or scratch_path(spark, "reports"), "top_product_sku_by_amount", order)


def sales_by_fulfilment(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Revenue and line count per fulfilment channel (unordered); written to its report folder."""
    report = domestic.sales_by_fulfilment(_sales(spark, folder))
    return batch.publish_report(spark, report, out or scratch_path(spark, "reports"), "sales_by_fulfilment")


def fulfilment_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each channel's fraction of revenue, from :func:`sales_by_fulfilment` rows."""
    return domestic.fulfilment_share(domestic.sales_by_fulfilment(_sales(spark, folder)))


def monthly_revenue_by_style(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and line count per month and style (every style, dated rows)."""
    return domestic.monthly_revenue_by_style(_sales(spark, folder))


def monthly_revenue_by_fulfilment(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and line count per month and fulfilment channel."""
    return domestic.monthly_revenue_by_fulfilment(_sales(spark, folder))


def revenue_by_status(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and line count per status text exactly as delivered."""
    return domestic.revenue_by_status(_sales(spark, folder))


def cancelled_share_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Per month, line count, cancelled line count and their ratio."""
    return domestic.cancelled_share_by_month(_sales(spark, folder))


def b2b_revenue_share(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, line count and revenue share of business vs consumer buyers."""
    return domestic.b2b_revenue_share(_sales(spark, folder))


def sku_units_sold(spark: SparkSession, folder: str) -> DataFrame:
    """Units, revenue and line count per SKU."""
    return domestic.sku_units_sold(_sales(spark, folder))


def style_revenue_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Every style with its all-time revenue and dense rank (1 = highest)."""
    return domestic.style_revenue_rank(_sales(spark, folder))


def monthly_top_skus(spark: SparkSession, folder: str) -> DataFrame:
    """The ``k`` highest-revenue SKUs of each month, with their position."""
    return domestic.monthly_top_skus(_sales(spark, folder))


def monthly_revenue_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Month-over-month revenue change per style; gaps are not bridged."""
    return domestic.monthly_revenue_growth(_sales(spark, folder))


def cumulative_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per month and its running total since the first month."""
    return domestic.cumulative_monthly_revenue(_sales(spark, folder))


def daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and line count per order day (undated rows left out)."""
    return domestic.daily_revenue(_sales(spark, folder))


def forecast_style_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Next-month revenue forecast per style from a least-squares line."""
    return domestic.forecast_style_revenue(domestic.monthly_revenue_by_style(_sales(spark, folder)))


def revenue_by_product_category(spark: SparkSession, folder: str) -> DataFrame:
    """Staged amount, units and line count per product category text (NULL is a group)."""
    return staged.revenue_by_product_category(cleaning.stage_order_lines(_orders(spark, folder)))


# ----------------------------------------------------------- export reports


def monthly_sales_by_customer(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The first ten (month label, customer) groups in label text order; written to its report folder."""
    report = export.monthly_sales_by_customer(_intl(spark, folder))
    return batch.publish_report(spark, report, out or scratch_path(spark, "reports"), "monthly_sales_by_customer", ["Month", "CUSTOMER"])


def monthly_sales_by_customer_all(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per month label and customer, every group (NULLs form groups)."""
    return export.monthly_sales_by_customer_all(_intl(spark, folder))


def customer_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per customer summed over month-customer rows; NULL customers dropped."""
    return export.customer_totals(export.monthly_sales_by_customer(_intl(spark, folder)))


def top_customers_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """The ``k`` customers with the highest revenue over all months, ranked."""
    return export.top_customers_by_revenue(_intl(spark, folder))


def top_intl_product_sku_by_amount(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The ten export SKUs with the highest gross amount, `Unknown` excluded; written to its report folder."""
    report = export.top_intl_product_sku_by_amount(_intl(spark, folder))
    order = [F.col("Total_Gross_Amount").desc(), F.col("SKU").asc()]
    return batch.publish_report(spark, report, out or scratch_path(spark, "reports"), "top_intl_product_sku_by_amount", order)


def monthly_top_customers(spark: SparkSession, folder: str) -> DataFrame:
    """The ``k`` highest-revenue customers of each month label, with position."""
    return export.monthly_top_customers(_intl(spark, folder))


def export_revenue_by_size(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, pieces and line count per garment size (``Unknown`` included)."""
    return export.export_revenue_by_size(_intl(spark, folder))


# ---------------------------------------------------------- pricing reports


def pricing_across_platforms(spark: SparkSession, folder: str) -> DataFrame:
    """The price list's SKU and eight platform prices, by SKU descending."""
    return pricing.pricing_across_platforms(_pricing(spark, folder))


def max_price_diff_across_platforms(spark: SparkSession, folder: str) -> DataFrame:
    """Each listing's price spread with its dearest and cheapest platform."""
    return pricing.max_price_diff_across_platforms(_pricing(spark, folder))


def search_prices(spark: SparkSession, folder: str, pattern: str | None = pricing.DEFAULT_GAP_PATTERN) -> DataFrame:
    """Search :func:`pricing_across_platforms` rows by SKU (regex, any case)."""
    return pricing.search_prices(pricing.pricing_across_platforms(_pricing(spark, folder)), pattern)


def search_price_gaps(spark: SparkSession, folder: str, pattern: str | None = pricing.DEFAULT_GAP_PATTERN) -> DataFrame:
    """Search :func:`max_price_diff_across_platforms` rows by SKU."""
    return pricing.search_price_gaps(pricing.max_price_diff_across_platforms(_pricing(spark, folder)), pattern)


def avg_price_per_sku(spark: SparkSession, folder: str) -> DataFrame:
    """Mean of all non-NULL platform prices per exact SKU text (NULL SKU is a group)."""
    return pricing.avg_price_per_sku(_pricing(spark, folder))


def avg_price_by_platform(spark: SparkSession, folder: str) -> DataFrame:
    """Per platform: listings with a price, listings without, and the mean price."""
    return pricing.avg_price_by_platform(_pricing(spark, folder))


def platform_extreme_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per platform, how many listings it is the dearest and the cheapest for."""
    return pricing.platform_extreme_counts(pricing.max_price_diff_across_platforms(_pricing(spark, folder)))


def price_gap_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Per category: listings, priced listings, mean and largest price spread."""
    return pricing.price_gap_by_category(_pricing(spark, folder))


def duplicate_price_listings(spark: SparkSession, folder: str) -> DataFrame:
    """SKUs listed more than once, matching case-insensitively."""
    return pricing.duplicate_price_listings(_prices(spark, folder))


def price_cell_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Price-list cells holding text that the integer guard turns into NULL."""
    return pricing.price_cell_rejects(_prices(spark, folder))


# ----------------------------------------------------------- cross-feed


def domestic_vs_export_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue of both channels, on the calendar month of each line's date."""
    return combined.domestic_vs_export_monthly(_sales(spark, folder), _intl(spark, folder))


def style_revenue_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """All-time revenue per style in each feed; a style sold in one feed only has NULL for the other."""
    return combined.style_revenue_by_channel(_sales(spark, folder), _intl(spark, folder))


def realized_price_vs_list(spark: SparkSession, folder: str) -> DataFrame:
    """Average realized unit price per SKU against its smallest listed Amazon price."""
    return combined.realized_price_vs_list(_sales(spark, folder), _pricing(spark, folder))


def unpriced_sold_skus(spark: SparkSession, folder: str) -> DataFrame:
    """Sold SKUs (other than ``Unknown``) that no listing names, ignoring case."""
    return combined.unpriced_sold_skus(_sales(spark, folder), _prices(spark, folder))


# ------------------------------------------------------------- estimates


def approx_distinct_orders_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct orders per month, on the months of :func:`orders_per_month`."""
    return estimates.approx_distinct_orders_by_month(_orders(spark, folder))


def approx_distinct_skus_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct SKU texts per month of the cleaned sales."""
    return estimates.approx_distinct_skus_by_month(_sales(spark, folder))


def approx_amount_quantiles_by_fulfilment(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile line amount per channel."""
    return estimates.approx_amount_quantiles_by_fulfilment(_sales(spark, folder))


def approx_heavy_hitter_skus(spark: SparkSession, folder: str) -> DataFrame:
    """SKUs holding at least ``support`` of the cleaned lines, in one bounded pass."""
    return estimates.approx_heavy_hitter_skus(_sales(spark, folder))


# ------------------------------------------------------------ batch jobs


def _feed_paths(folder: str) -> dict[str, str]:
    return {name: feed_path(folder, name) for name in (ORDER_LINES, EXPORT_LINES, PRICE_LIST)}


def build_reports(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the seven reports under a fresh folder in the session's checkpoint area."""
    return batch.build_reports(spark, _feed_paths(folder), out or scratch_path(spark, "reports"))


def publish_cleaned_tables(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the three cleaned tables under a fresh folder in the session's checkpoint area."""
    return batch.publish_cleaned_tables(spark, _feed_paths(folder), out or scratch_path(spark, "cleaned"))


# ----------------------------------------------------------------- models


def cancellation_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    """Score every order line's cancellation probability."""
    return models.cancellation_risk_model(_orders(spark, folder))


def sku_price_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each priced listing to one of ``k`` clusters of similar price profiles."""
    return models.sku_price_clusters(_pricing(spark, folder))


# ----------------------------------------------------- feed attributes


def revenue_by_ship_state(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, line count and distinct orders per shipping state."""
    return attributes.revenue_by_ship_state(_orders(spark, folder))


def revenue_by_service_level(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, line count and cancelled share per sales channel and service level."""
    return attributes.revenue_by_service_level(_orders(spark, folder))


def promotion_code_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Lines and revenue of the lines carrying each promotion code."""
    return attributes.promotion_code_usage(_orders(spark, folder))


def unsold_listed_skus(spark: SparkSession, folder: str) -> DataFrame:
    """Listings whose SKU sold in neither feed, ignoring case."""
    return combined.unsold_listed_skus(_sales(spark, folder), _intl(spark, folder), _pricing(spark, folder))


def size_mix_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Staged units and lines per product category and size, with each size's unit share."""
    return staged.size_mix_by_category(cleaning.stage_order_lines(_orders(spark, folder)))


def recover_shifted_export_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Export rows shifted one column to the right, realigned into the cleaned columns."""
    return cleaning.recover_shifted_export_lines(_exports(spark, folder))


# ------------------------------------------------------- customers and orders


def build_star_schema(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write product, customer and date dimensions and the sales of both channels; returns them joined."""
    out = out or scratch_path(spark, "star-schema")
    star.build_star_schema(_sales(spark, folder), _intl(spark, folder), _pricing(spark, folder), out)
    return star.read_star_schema(spark, out)


def export_customer_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Of the export customers who first bought in a month, how many buy again in each later month."""
    return export.export_customer_cohorts(_intl(spark, folder))


def styles_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of styles that share an order, with how much more often than chance."""
    return order_behaviour.styles_bought_together(_orders(spark, folder))


def order_status_turnaround(spark: SparkSession, folder: str) -> DataFrame:
    """How often order lines go from one status to another, and how long that takes."""
    return order_behaviour.order_status_turnaround(_orders(spark, folder), spark.read.parquet(feed_path(folder, "order_arrivals")))


def recommend_styles_to_customers(spark: SparkSession, folder: str) -> DataFrame:
    """For each export customer, styles they have not bought but are likely to want."""
    return recommend.recommend_styles_to_customers(_intl(spark, folder))
