"""Approximate summaries checked against exact answers computed by brute force."""

from __future__ import annotations

import math

import pytest

from pyspark.sql import functions as F

from salesmart import runs
from salesmart.operators.sketches import heavy_hitters


@pytest.fixture(params=["mid", "odd"])
def sample_folder(request, mid_folder, odd_folder):
    return mid_folder if request.param == "mid" else odd_folder


def test_distinct_orders_within_five_percent(spark, sample_folder):
    exact = {r["Month"]: r["Orders"] for r in runs.orders_per_month(spark, sample_folder).collect()}
    est = {r["Month"]: r["Orders_Estimate"] for r in runs.approx_distinct_orders_by_month(spark, sample_folder).collect()}
    assert set(est) == set(exact)
    for m, n in exact.items():
        assert abs(est[m] - n) <= 0.05 * n, (m, est[m], n)


def test_distinct_orders_single_order_month_and_repeats(spark):
    rows = [("1", "A-1", "01-05-22"), ("1", "A-1", "01-05-22"), ("2", "B-1", "02-01-22"), ("3", "B-2", "02-03-22")]
    raw = spark.createDataFrame(rows, "row_no string, order_id string, order_date string")
    from salesmart.plans.estimates import approx_distinct_orders_by_month

    got = {r["Month"].month: r["Orders_Estimate"] for r in approx_distinct_orders_by_month(raw).collect()}
    assert got == {1: 1, 2: 2}


def test_distinct_skus_within_five_percent(spark, mid_folder):
    sales = runs.clean_order_lines(spark, mid_folder).where(F.col("Month").isNotNull())
    exact = {r[0]: r[1] for r in sales.groupBy("Month").agg(F.count_distinct("SKU")).collect()}
    est = {r["Month"].strftime("%Y-%m"): r["SKUs_Estimate"] for r in runs.approx_distinct_skus_by_month(spark, mid_folder).collect()}
    assert set(est) == set(exact)
    for m, n in exact.items():
        assert abs(est[m] - n) <= 0.05 * n


def test_quantiles_rank_within_one_percent(spark, sample_folder):
    sales = runs.clean_order_lines(spark, sample_folder)
    values = {}
    for r in sales.select("Fulfilment", F.col("Amount").cast("double").alias("a")).collect():
        values.setdefault(r[0], []).append(r[1])
    got = runs.approx_amount_quantiles_by_fulfilment(spark, sample_folder).collect()
    assert {r["Fulfilment"] for r in got} == set(values)
    for r in got:
        xs = sorted(values[r["Fulfilment"]])
        n = len(xs)
        for q, name in [(0.5, "P50"), (0.9, "P90"), (0.99, "P99")]:
            v = r[name]
            assert v in xs
            target = math.ceil(q * n)
            lo = xs.index(v) + 1
            hi = n - xs[::-1].index(v)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (name, v, target, lo, hi)


def test_heavy_hitters_bounds(spark, sample_folder):
    sales = runs.clean_order_lines(spark, sample_folder)
    n = sales.count()
    exact = {r[0]: r[1] for r in sales.groupBy("SKU").count().collect()}
    got = {r["SKU"]: r["Lines_Estimate"] for r in runs.approx_heavy_hitter_skus(spark, sample_folder).collect()}
    for sku, c in exact.items():
        if c >= 0.01 * n:
            assert sku in got
        if c < 0.009 * n:
            assert sku not in got
    for sku, est in got.items():
        assert abs(est - exact[sku]) <= 0.001 * n


def test_heavy_hitters_with_many_distinct_keys_per_partition(spark):
    # Made-up keys: one hot key among many singletons forces counter pruning.
    rows = [("hot",)] * 300 + [(f"k{i}",) for i in range(5000)] + [(None,)] * 60
    df = spark.createDataFrame(rows, "SKU string").repartition(3)
    got = {r["SKU"]: r["Lines_Estimate"] for r in heavy_hitters(df, "SKU", support=0.01, error=0.001).collect()}
    assert set(got) == {"hot", None}
    assert abs(got["hot"] - 300) <= 0.001 * len(rows)
