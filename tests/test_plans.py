"""Physical plans: no Python in the cleaners, pushed-down filters, bounded broadcasts."""

from __future__ import annotations

from salesmart import runs
from salesmart.__main__ import folder_jobs
from salesmart.operators.frames import keep_keys_in
from salesmart.plans import cleaning, domestic
from salesmart.sources.feeds import read_order_lines


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaners_stay_in_the_jvm_without_shuffle(spark, small_folder):
    for job in (runs.clean_order_lines, runs.clean_export_lines, runs.clean_price_list, runs.stage_order_lines):
        plan = plan_of(job(spark, small_folder))
        assert "Exchange" not in plan
        assert "Python" not in plan and "ArrowEval" not in plan
        assert "WholeStageCodegen" in plan or "*(" in plan


def test_cleaner_filters_reach_the_scan(spark, small_folder):
    plan = plan_of(runs.clean_order_lines(spark, small_folder))
    assert "PushedFilters: [IsNotNull(amount), IsNotNull(qty)]" in plan


def _sales(spark, folder):
    return cleaning.clean_order_lines(read_order_lines(spark, folder))


def test_narrow_report_reads_only_its_columns(spark, small_folder):
    plan = plan_of(domestic.sales_by_fulfilment(_sales(spark, small_folder)))
    scan = [line for line in plan.splitlines() if "FileScan" in line][0]
    assert "ReadSchema: struct<fulfilment:string,qty:string,amount:string>" in scan


def test_top_styles_are_broadcast_to_a_semi_join(spark, small_folder):
    sales = _sales(spark, small_folder)
    top = domestic.top_categories(sales).withColumnRenamed("Category", "Style")
    plan = plan_of(keep_keys_in(sales, top, "Style", small=True))
    assert "LeftSemi" in plan and "BroadcastExchange" in plan
    assert "TakeOrderedAndProject(limit=5" in plan


def test_top_k_avoids_a_global_sort(spark, small_folder):
    plan = plan_of(domestic.top_product_sku_by_amount(_sales(spark, small_folder)))
    assert "TakeOrderedAndProject(limit=10" in plan
    assert "rangepartitioning" not in plan


def test_per_month_top_k_limits_before_the_shuffle(spark, small_folder):
    df = runs.monthly_top_skus(spark, small_folder)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_keyed_jobs_sort_only_after_the_shuffle(spark, small_folder):
    for job in (runs.latest_order_line_status, runs.dedupe_order_lines):
        before_shuffle = plan_of(job(spark, small_folder)).split("Exchange", 1)[1]
        assert "Sort" not in before_shuffle and "WindowGroupLimit" not in before_shuffle


def test_aggregates_are_partial_before_shuffle(spark, small_folder):
    plan = plan_of(runs.sku_units_sold(spark, small_folder))
    assert "partial_sum" in plan


# Jobs that write or train before returning; their plans are checked elsewhere.
_SIDE_EFFECT_JOBS = {"build_reports", "publish_cleaned_tables", "cancellation_risk_model", "sku_price_clusters"}


def test_no_report_runs_python(spark, small_folder):
    for name in folder_jobs():
        if name in _SIDE_EFFECT_JOBS:
            continue
        plan = getattr(runs, name)(spark, small_folder)._jdf.queryExecution().executedPlan().toString()
        uses_python = any(k in plan for k in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"))
        assert not uses_python, name


def test_monthly_category_report_and_style_ranks_scan_the_feed_at_most_once(spark, small_folder):
    sales = _sales(spark, small_folder)
    assert plan_of(domestic.monthly_sales_by_category(sales)).count("FileScan parquet") == 1
    assert plan_of(domestic.style_revenue_rank(sales)).count("FileScan parquet") == 0
