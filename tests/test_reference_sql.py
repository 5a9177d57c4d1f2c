"""Every report against its reference SQL, run by DuckDB over the same raw feeds."""

from __future__ import annotations

import pytest

from salesmart import runs
from salesmart.plans import attributes, batch, cleaning, combined, domestic, export, order_behaviour, order_feed, pricing, quality, staged, star
from salesmart.sources.feeds import read_order_lines
from tests.compare import assert_same_rows, duck_rows, spark_rows

# (job, reference SQL, columns whose order is part of the result)
CASES = {
    "clean_order_lines": (runs.clean_order_lines, cleaning.CLEAN_ORDER_LINES_SQL, ()),
    "clean_export_lines": (runs.clean_export_lines, cleaning.CLEAN_EXPORT_LINES_SQL, ()),
    "clean_price_list": (runs.clean_price_list, cleaning.CLEAN_PRICE_LIST_SQL, ()),
    "stage_order_lines": (runs.stage_order_lines, cleaning.STAGE_ORDER_LINES_SQL, ()),
    "quarantine_order_lines": (runs.quarantine_order_lines, cleaning.QUARANTINE_ORDER_LINES_SQL, ()),
    "quarantine_export_lines": (runs.quarantine_export_lines, cleaning.QUARANTINE_EXPORT_LINES_SQL, ()),
    "profile_feed_nulls": (runs.profile_feed_nulls, quality.PROFILE_FEED_NULLS_SQL, ()),
    "cleaning_row_counts": (runs.cleaning_row_counts, quality.CLEANING_ROW_COUNTS_SQL, ()),
    "infer_feed_schema": (runs.infer_feed_schema, quality.INFER_FEED_SCHEMA_SQL, ()),
    "dedupe_order_lines": (runs.dedupe_order_lines, order_feed.DEDUPE_ORDER_LINES_SQL, ()),
    "latest_order_line_status": (runs.latest_order_line_status, order_feed.LATEST_ORDER_LINE_STATUS_SQL, ()),
    "orders_per_month": (runs.orders_per_month, order_feed.ORDERS_PER_MONTH_SQL, ()),
    "lines_per_order_histogram": (runs.lines_per_order_histogram, order_feed.LINES_PER_ORDER_HISTOGRAM_SQL, ()),
    "top_categories": (runs.top_categories, domestic.TOP_CATEGORIES_SQL, ('Category',)),
    "monthly_sales_by_category": (runs.monthly_sales_by_category, domestic.MONTHLY_SALES_BY_CATEGORY_SQL, ('Month', 'Category')),
    "top_product_sku_by_amount": (runs.top_product_sku_by_amount, domestic.TOP_PRODUCT_SKU_BY_AMOUNT_SQL, ('SKU',)),
    "sales_by_fulfilment": (runs.sales_by_fulfilment, domestic.SALES_BY_FULFILMENT_SQL, ()),
    "fulfilment_share": (runs.fulfilment_share, domestic.FULFILMENT_SHARE_SQL, ()),
    "monthly_revenue_by_style": (runs.monthly_revenue_by_style, domestic.MONTHLY_REVENUE_BY_STYLE_SQL, ()),
    "monthly_revenue_by_fulfilment": (runs.monthly_revenue_by_fulfilment, domestic.MONTHLY_REVENUE_BY_FULFILMENT_SQL, ()),
    "revenue_by_status": (runs.revenue_by_status, domestic.REVENUE_BY_STATUS_SQL, ()),
    "cancelled_share_by_month": (runs.cancelled_share_by_month, domestic.CANCELLED_SHARE_BY_MONTH_SQL, ()),
    "b2b_revenue_share": (runs.b2b_revenue_share, domestic.B2B_REVENUE_SHARE_SQL, ()),
    "sku_units_sold": (runs.sku_units_sold, domestic.SKU_UNITS_SOLD_SQL, ()),
    "style_revenue_rank": (runs.style_revenue_rank, domestic.STYLE_REVENUE_RANK_SQL, ()),
    "monthly_top_skus": (runs.monthly_top_skus, domestic.MONTHLY_TOP_SKUS_SQL, ()),
    "monthly_revenue_growth": (runs.monthly_revenue_growth, domestic.MONTHLY_REVENUE_GROWTH_SQL, ()),
    "cumulative_monthly_revenue": (runs.cumulative_monthly_revenue, domestic.CUMULATIVE_MONTHLY_REVENUE_SQL, ()),
    "forecast_style_revenue": (runs.forecast_style_revenue, domestic.FORECAST_STYLE_REVENUE_SQL, ()),
    "revenue_by_product_category": (runs.revenue_by_product_category, staged.REVENUE_BY_PRODUCT_CATEGORY_SQL, ()),
    "monthly_sales_by_customer": (runs.monthly_sales_by_customer, export.MONTHLY_SALES_BY_CUSTOMER_SQL, ('Month', 'CUSTOMER')),
    "monthly_sales_by_customer_all": (runs.monthly_sales_by_customer_all, export.MONTHLY_SALES_BY_CUSTOMER_ALL_SQL, ()),
    "customer_totals": (runs.customer_totals, export.CUSTOMER_TOTALS_SQL, ('CUSTOMER',)),
    "top_customers_by_revenue": (runs.top_customers_by_revenue, export.TOP_CUSTOMERS_BY_REVENUE_SQL, ('CUSTOMER',)),
    "top_intl_product_sku_by_amount": (runs.top_intl_product_sku_by_amount, export.TOP_INTL_PRODUCT_SKU_BY_AMOUNT_SQL, ('SKU',)),
    "monthly_top_customers": (runs.monthly_top_customers, export.MONTHLY_TOP_CUSTOMERS_SQL, ()),
    "export_revenue_by_size": (runs.export_revenue_by_size, export.EXPORT_REVENUE_BY_SIZE_SQL, ()),
    "pricing_across_platforms": (runs.pricing_across_platforms, pricing.PRICING_ACROSS_PLATFORMS_SQL, ('Sku',)),
    "max_price_diff_across_platforms": (runs.max_price_diff_across_platforms, pricing.MAX_PRICE_DIFF_ACROSS_PLATFORMS_SQL, ('Max_Channel_Diff', 'SKU')),
    "search_price_gaps": (runs.search_price_gaps, pricing.SEARCH_PRICE_GAPS_SQL, ('Max_Channel_Diff', 'SKU')),
    "avg_price_per_sku": (runs.avg_price_per_sku, pricing.AVG_PRICE_PER_SKU_SQL, ()),
    "avg_price_by_platform": (runs.avg_price_by_platform, pricing.AVG_PRICE_BY_PLATFORM_SQL, ()),
    "platform_extreme_counts": (runs.platform_extreme_counts, pricing.PLATFORM_EXTREME_COUNTS_SQL, ()),
    "price_gap_by_category": (runs.price_gap_by_category, pricing.PRICE_GAP_BY_CATEGORY_SQL, ()),
    "duplicate_price_listings": (runs.duplicate_price_listings, pricing.DUPLICATE_PRICE_LISTINGS_SQL, ()),
    "price_cell_rejects": (runs.price_cell_rejects, pricing.PRICE_CELL_REJECTS_SQL, ()),
    "domestic_vs_export_monthly": (runs.domestic_vs_export_monthly, combined.DOMESTIC_VS_EXPORT_MONTHLY_SQL, ()),
    "style_revenue_by_channel": (runs.style_revenue_by_channel, combined.STYLE_REVENUE_BY_CHANNEL_SQL, ()),
    "realized_price_vs_list": (runs.realized_price_vs_list, combined.REALIZED_PRICE_VS_LIST_SQL, ()),
    "unpriced_sold_skus": (runs.unpriced_sold_skus, combined.UNPRICED_SOLD_SKUS_SQL, ()),
    "revenue_by_ship_state": (runs.revenue_by_ship_state, attributes.REVENUE_BY_SHIP_STATE_SQL, ()),
    "revenue_by_service_level": (runs.revenue_by_service_level, attributes.REVENUE_BY_SERVICE_LEVEL_SQL, ()),
    "promotion_code_usage": (runs.promotion_code_usage, attributes.PROMOTION_CODE_USAGE_SQL, ()),
    "search_prices": (runs.search_prices, pricing.SEARCH_PRICES_SQL, ("Sku",)),
    "order_date_lateness": (runs.order_date_lateness, order_feed.ORDER_DATE_LATENESS_SQL, ()),
    "unsold_listed_skus": (runs.unsold_listed_skus, combined.UNSOLD_LISTED_SKUS_SQL, ()),
    "size_mix_by_category": (runs.size_mix_by_category, staged.SIZE_MIX_BY_CATEGORY_SQL, ()),
    "recover_shifted_export_lines": (runs.recover_shifted_export_lines, cleaning.RECOVER_SHIFTED_EXPORT_LINES_SQL, ()),
    "build_reports": (runs.build_reports, batch.BUILD_REPORTS_SQL, ()),
    "daily_revenue": (runs.daily_revenue, domestic.DAILY_REVENUE_SQL, ()),
    "customer_spellings": (runs.customer_spellings, quality.CUSTOMER_SPELLINGS_SQL, ()),
    "sku_style_mismatches": (runs.sku_style_mismatches, quality.SKU_STYLE_MISMATCHES_SQL, ()),
    "build_star_schema": (runs.build_star_schema, star.STAR_SCHEMA_SALES_SQL, ()),
    "export_customer_cohorts": (runs.export_customer_cohorts, export.EXPORT_CUSTOMER_COHORTS_SQL, ()),
    "styles_bought_together": (runs.styles_bought_together, order_behaviour.STYLES_BOUGHT_TOGETHER_SQL, ()),
    "order_status_turnaround": (runs.order_status_turnaround, order_behaviour.ORDER_STATUS_TURNAROUND_SQL, ()),
    "publish_cleaned_tables": (runs.publish_cleaned_tables, batch.PUBLISH_CLEANED_TABLES_SQL, ()),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(name, spark, mid_folder, duck_mid):
    job, sql, ordered = CASES[name]
    assert_same_rows(spark_rows(job(spark, mid_folder)), duck_rows(duck_mid, sql), ordered=ordered)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql_on_odd_rows(name, spark, odd_folder, duck_odd):
    """The same comparison on a copy of the feeds with extra NULLs and repeated keys."""
    job, sql, ordered = CASES[name]
    assert_same_rows(spark_rows(job(spark, odd_folder)), duck_rows(duck_odd, sql), ordered=ordered)


def test_lateness_does_not_depend_on_bucket_size(spark, mid_folder):
    raw = read_order_lines(spark, mid_folder)
    want = sorted(tuple(r) for r in order_feed.order_date_lateness(raw).collect())
    for rows in (7, 1000):
        assert sorted(tuple(r) for r in order_feed.order_date_lateness(raw, bucket_rows=rows).collect()) == want
