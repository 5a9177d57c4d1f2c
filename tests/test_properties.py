"""Properties: cleaners never fail on arbitrary text and results do not depend on partitioning."""

from __future__ import annotations

import random
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from salesmart import runs
from salesmart.operators.ranking import dense_rank_desc
from salesmart.plans import cleaning, domestic, pricing
from salesmart.sources.feeds import ORDER_LINE_COLUMNS, PRICE_LIST_COLUMNS, read_order_lines

text = st.one_of(st.none(), st.text(max_size=12), st.sampled_from(["1", "2.9", "-5", "1,200.00", "NaN", "inf", " 1", "04-30-22", "true"]))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(*[text] * len(ORDER_LINE_COLUMNS)), min_size=1, max_size=20))
def test_order_cleaners_never_fail(spark, rows):
    raw = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in ORDER_LINE_COLUMNS))
    kept = cleaning.clean_order_lines(raw).count()
    dropped = cleaning.quarantine_order_lines(raw).count()
    assert kept + dropped == len(rows)
    assert cleaning.stage_order_lines(raw).count() == len(rows)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(*[text] * len(PRICE_LIST_COLUMNS)), min_size=1, max_size=20))
def test_price_cleaner_keeps_rows_and_spreads_are_not_negative(spark, rows):
    raw = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in PRICE_LIST_COLUMNS))
    prices = cleaning.clean_price_list(raw)
    assert prices.count() == len(rows)
    spreads = [r.Max_Channel_Diff for r in pricing.max_price_diff_across_platforms(prices).collect()]
    assert all(s is None or s >= 0 for s in spreads)


def test_fulfilment_revenue_sums_to_cleaned_total(spark, mid_folder):
    sales = runs.clean_order_lines(spark, mid_folder)
    total = float(sales.agg({"Amount": "sum"}).first()[0])
    by = sum(r.Revenue for r in domestic.sales_by_fulfilment(sales).collect())
    assert abs(by - total) < 1e-6


def test_reports_do_not_depend_on_partitioning(spark, mid_folder):
    raw = read_order_lines(spark, mid_folder)
    base = Counter(tuple(r) for r in domestic.monthly_revenue_by_style(cleaning.clean_order_lines(raw)).collect())
    for n in (1, 7):
        shuffled = cleaning.clean_order_lines(raw.repartition(n))
        assert Counter(tuple(r) for r in domestic.monthly_revenue_by_style(shuffled).collect()) == base


def test_distributed_dense_rank_matches_a_plain_rank(spark):
    rng = random.Random(11)
    # Made-up values with many ties, a NULL and negatives.
    rows = [(f"s{i}", rng.choice([None, *range(-5, 40)])) for i in range(400)]
    df = spark.createDataFrame(rows, "k string, v int")
    got = {r.k: r.rank_no for r in dense_rank_desc(df, "v", buckets=7).collect()}
    values = sorted({v for _, v in rows if v is not None}, reverse=True)
    want = {k: (values.index(v) + 1 if v is not None else None) for k, v in rows}
    assert got == want
