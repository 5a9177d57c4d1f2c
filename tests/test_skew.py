"""Results stay whole and exact when one key, or one group of copies, holds a third of the rows."""

from __future__ import annotations

import duckdb
import pandas as pd
import pytest

from salesmart.plans import cleaning, domestic, order_feed
from salesmart.operators.sketches import heavy_hitters
from salesmart.sources.feeds import EXPORT_LINE_COLUMNS, ORDER_LINE_COLUMNS, PRICE_LIST_COLUMNS
from tests.compare import assert_same_rows, duck_rows, spark_rows


def _feed(n: int = 3000):
    # Made-up domestic lines: a third are copies of one feed row, another
    # third belong to one hot style, the rest are spread out.
    rows = []
    hot_copy = {c: None for c in ORDER_LINE_COLUMNS}
    hot_copy.update(row_no="0", order_id="o0", order_date="01-02-22", status="Shipped", fulfilment="Amazon",
                    style="HOT1", sku="HOT1-M", qty="1", amount="10.00", b2b="False")
    for i in range(n):
        if i % 3 == 0:
            rows.append(dict(hot_copy))
            continue
        r = {c: None for c in ORDER_LINE_COLUMNS}
        style = "HOT2" if i % 3 == 1 else f"S{i % 40}"
        r.update(row_no=str(i), order_id=f"o{i // 4}", order_date=f"{1 + i % 12:02d}-{1 + i % 28:02d}-22",
                 status="Cancelled" if i % 7 == 0 else "Shipped", fulfilment="Merchant" if i % 5 else "Amazon",
                 style=style, sku=f"{style}-{'SML'[i % 3]}", qty=str(1 + i % 3), amount=f"{(i % 97) * 3.25:.2f}",
                 b2b="True" if i % 11 == 0 else "False")
        rows.append(r)
    return rows


@pytest.fixture(scope="module")
def skewed(spark):
    rows = _feed()
    raw = spark.createDataFrame([tuple(r[c] for c in ORDER_LINE_COLUMNS) for r in rows],
                                ", ".join(f"{c} string" for c in ORDER_LINE_COLUMNS)).repartition(6)
    con = duckdb.connect()
    con.register("order_lines_raw", pd.DataFrame(rows, columns=ORDER_LINE_COLUMNS))
    con.register("export_lines_raw", pd.DataFrame(columns=EXPORT_LINE_COLUMNS, dtype="object"))
    con.register("price_list_raw", pd.DataFrame(columns=PRICE_LIST_COLUMNS, dtype="object"))
    return raw, con


def test_dedupe_collapses_a_huge_group_of_copies(skewed):
    raw, con = skewed
    got = spark_rows(order_feed.dedupe_order_lines(raw))
    assert_same_rows(got, duck_rows(con, order_feed.DEDUPE_ORDER_LINES_SQL))
    assert sum(1 for r in got[1] if r[0] == "0") == 1


def test_reports_exact_with_a_hot_style(skewed):
    raw, con = skewed
    sales = cleaning.clean_order_lines(raw)
    for report, sql in [
        (domestic.monthly_revenue_by_style, domestic.MONTHLY_REVENUE_BY_STYLE_SQL),
        (domestic.top_product_sku_by_amount, domestic.TOP_PRODUCT_SKU_BY_AMOUNT_SQL),
        (domestic.sales_by_fulfilment, domestic.SALES_BY_FULFILMENT_SQL),
        (domestic.style_revenue_rank, domestic.STYLE_REVENUE_RANK_SQL),
    ]:
        assert_same_rows(spark_rows(report(sales)), duck_rows(con, sql))


def test_heavy_hitters_find_the_hot_keys(skewed):
    raw, _ = skewed
    got = {r["SKU"] for r in heavy_hitters(cleaning.clean_order_lines(raw), "SKU", support=0.2, error=0.001).collect()}
    assert {"HOT1-M"} <= got
