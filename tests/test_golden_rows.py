"""Golden rows: small hand-made feeds whose expected results are worked out by hand.

All values are invented for these tests.  They cover the cleaning quirks:
unpadded and impossible dates, junk and fractional quantities, amounts with
commas, odd flags, blank styles and SKUs, revenue ties, shifted export rows
and price cells that the integer guard rejects.
"""

from __future__ import annotations

import datetime
from decimal import Decimal

import pytest

from salesmart.plans import cleaning, domestic, export, pricing
from salesmart.sources.feeds import EXPORT_LINE_COLUMNS, ORDER_LINE_COLUMNS, PRICE_LIST_COLUMNS

# row_no, order_date, status, fulfilment, style, sku, category, size, asin, courier_status, qty, currency, amount, b2b
SALES = [
    ("0", "04-30-22", "Shipped", "Amazon", "ST1", "ST1-M", "Set", "M", "B01", "Shipped", "1", "INR", "647.62", "False"),
    ("1", "04-02-22", "Cancelled", "Merchant", "ST1", "ST1-M", "Set", "M", "B01", "", "0", "INR", "100.00", "True"),
    ("2", "05-01-22", "Shipped", "Amazon", "ST2", "ST2-L", "Top", "L", "B02", "Shipped", "2.9", "INR", "747.62", "true"),
    ("3", "05-03-22", "Shipped", "Amazon", "", None, "Top", "S", "B03", "Unshipped", "1", "INR", "50.00", None),
    ("4", "05-04-22", "Cancelled", "Merchant", "ST3", "ST3-S", "Set", "S", "B04", "Cancelled", "1", None, None, "False"),
    ("5", "05-05-22", "Shipped", "Amazon", "ST3", "ST3-S", "Set", "S", "B04", "Shipped", "x", "INR", "10.00", "False"),
    ("6", "02-30-22", "Shipped", "Merchant", "ST4", "ST4-S", "Set", "S", "B05", "Shipped", "1", "INR", "900.00", "False"),
    ("7", "6-5-22", "Shipped", "Amazon", "ST5", "ST5-S", "Top", "S", "B06", "NA", "1", "INR", "30.00", "1"),
    ("8", "06-06-22", "Shipped", "Amazon", "ST6", "ST6-S", "Top", "S", "B07", "Shipped", "1", "INR", "20.00", "maybe"),
    ("9", "06-07-22", "Shipped", "Amazon", "ST6", "ST6-S", "Top", "S", "B07", "Shipped", "1", "INR", "1,200.00", "False"),
]
SALES_FIELDS = ["row_no", "order_date", "status", "fulfilment", "style", "sku", "category", "size", "asin",
                "courier_status", "qty", "currency", "amount", "b2b"]

EXPORTS = [
    ("0", "06-05-21", "Jun-21", "ALPHA", "ST1", "ST1-M", "M", "1.00", "616.56", "617.00"),
    ("1", "06-09-21", "Jun-21", "ALPHA", "ST2", "ST2-L", "L", "2.00", "1,100.00", "2,200.00"),
    ("2", "04-01-22", "Apr-22", "ALPHA", "ST1", "ST1-M", "M", "1.00", "100.00", "100.00"),
    ("3", "08-15-21", "Aug-21", "BETA", None, None, None, "3.00", "1000.00", "3000.00"),
    ("4", "GAMMA", "08-15-21", "Aug-21", "ST1", "ST1-M", "1.00", "10.00", "10.00", "4"),
    ("5", "08-16-21", "Aug-21", "BETA", "ST1", "ST1-M", "M", "1.00", "10.00", "n/a"),
    ("6", "13-45-21", "Aug-21", None, "ST3", "ST3-S", "S", "1.00", "5.00", "5.00"),
]

# row_no, sku, catalog_name, category, weight, tp, mrp_old, final_mrp_old, then the platforms below
PRICE_PLATFORM_FIELDS = ["ajio_mrp", "amazon_mrp", "amazon_fba_mrp", "flipkart_mrp", "limeroad_mrp", "myntra_mrp",
                         "paytm_mrp", "snapdeal_mrp"]
PRICES = [
    ("0", "Ab1_S", "Mix", "Top", "0.3", "538", "2,178", "2295", *["2295"] * 8),
    ("1", "AB2_M", "Mix", "Top", "1", "-5", "2000", "2000", "2,500", "2000", "2000", "1800", "1800", "2500", "2000", "2000"),
    ("2", "Cd3_L", "Mix", "Set", "2", "3000000000", "900", "900", "none", None, "999.5", "900", None, None, "1000", None),
    ("3", None, "Mix", "Set", *["none"] * 12),
]
PRICE_FIELDS = ["row_no", "sku", "catalog_name", "category", "weight", "tp", "mrp_old", "final_mrp_old",
                *PRICE_PLATFORM_FIELDS]


def _frame(spark, rows, fields, columns, extra=None):
    full = []
    for r in rows:
        d = dict(zip(fields, r))
        if extra:
            d.update(extra(d))
        full.append(tuple(d.get(c) for c in columns))
    return spark.createDataFrame(full, ", ".join(f"`{c}` string" for c in columns))


@pytest.fixture()
def sales(spark):
    raw = _frame(spark, SALES, SALES_FIELDS, ORDER_LINE_COLUMNS, lambda d: {"order_id": f"o{d['row_no']}"})
    return cleaning.clean_order_lines(raw)


@pytest.fixture()
def intl(spark):
    return cleaning.clean_export_lines(_frame(spark, EXPORTS, EXPORT_LINE_COLUMNS, EXPORT_LINE_COLUMNS))


@pytest.fixture()
def prices(spark):
    columns = PRICE_LIST_COLUMNS[:2] + ["note"] + PRICE_LIST_COLUMNS[2:]
    raw = _frame(spark, PRICES, PRICE_FIELDS, columns, lambda d: {"note": "n" + d["row_no"], "style_id": "ST"})
    return cleaning.clean_price_list(raw)


def test_clean_order_lines_golden(sales):
    assert sales.count() == 7
    got = sorted(sales.collect(), key=lambda r: (r.Amount, r.Style))
    dates = {(r.Style, r.Amount): r.Date for r in got}
    assert dates[("ST4", Decimal("900.00"))] is None
    assert dates[("ST5", Decimal("30.00"))] is None
    flags = {(r.Style, r.Amount): r.B2B for r in got}
    assert flags[("ST1", Decimal("100.00"))] is True
    assert flags[("ST2", Decimal("747.62"))] is True
    assert flags[("ST5", Decimal("30.00"))] is True
    assert flags[("Unknown", Decimal("50.00"))] is None
    assert flags[("ST6", Decimal("20.00"))] is None
    courier = {(r.Style, r.Amount): r.Courier_Status for r in got}
    assert courier[("ST1", Decimal("100.00"))] == "Unknown"
    assert courier[("ST5", Decimal("30.00"))] == "NA"
    assert {r.Qty for r in got if r.Style == "ST2"} == {2}


def test_top_categories_and_monthly(sales):
    assert [r.Category for r in domestic.top_categories(sales).collect()] == ["ST4", "ST1", "ST2", "Unknown", "ST5"]
    got = [tuple(r) for r in domestic.monthly_sales_by_category(sales).collect()]
    assert got == [
        (datetime.date(2022, 4, 1), "ST1", 747.62),
        (datetime.date(2022, 5, 1), "ST2", 747.62),
        (datetime.date(2022, 5, 1), "Unknown", 50.0),
    ]


def test_top_skus_and_fulfilment(sales):
    got = [tuple(r) for r in domestic.top_product_sku_by_amount(sales).collect()]
    assert got == [("ST4-S", 900.0, 1), ("ST1-M", 747.62, 2), ("ST2-L", 747.62, 1), ("Unknown", 50.0, 1),
                   ("ST5-S", 30.0, 1), ("ST6-S", 20.0, 1)]
    by = domestic.sales_by_fulfilment(sales)
    assert sorted(tuple(r) for r in by.collect()) == [("Amazon", 1495.24, 5), ("Merchant", 1000.0, 2)]
    share = {r.Fulfilment: r.Share for r in domestic.fulfilment_share(by).collect()}
    assert share["Amazon"] == pytest.approx(0.599237, abs=1e-6)
    assert share["Merchant"] == pytest.approx(0.400763, abs=1e-6)


def test_export_golden(intl):
    rows = intl.collect()
    assert len(rows) == 5
    assert {r.Rate for r in rows if r.SKU == "ST2-L"} == {None}
    assert {r.Date for r in rows if r.SKU == "ST3-S"} == {None}
    r5 = [tuple(r) for r in export.monthly_sales_by_customer(intl).collect()]
    assert r5 == [("Apr-22", "ALPHA", 100.0), ("Aug-21", None, 5.0), ("Aug-21", "BETA", 3000.0), ("Jun-21", "ALPHA", 2817.0)]
    r6 = [tuple(r) for r in export.top_intl_product_sku_by_amount(intl).collect()]
    assert r6 == [("ST2-L", 2200.0), ("ST1-M", 717.0), ("ST3-S", 5.0)]
    d1 = [tuple(r) for r in export.customer_totals(export.monthly_sales_by_customer(intl)).collect()]
    assert d1 == [("ALPHA", 2917.0), ("BETA", 3000.0)]


def test_price_list_golden(prices):
    assert prices.columns[:6] == ["index", "Sku", "Catalog", "Category", "note", "Style Id"]
    rows = prices.orderBy("index").collect()
    assert [r.Weight for r in rows] == [None, 1, 2, None]
    assert [r.TP for r in rows] == [538, None, None, None]
    assert [r["MRP Old"] for r in rows] == [2178, 2000, 900, None]
    r7 = [r.Sku for r in pricing.pricing_across_platforms(prices).collect()]
    assert r7 == ["Cd3_L", "Ab1_S", "AB2_M", None]
    r8 = [(r.SKU, r.Max_Channel_Diff, r.Max_Platform, r.Min_Platform)
          for r in pricing.max_price_diff_across_platforms(prices).collect()]
    assert r8 == [("AB2_M", 700, "Myntra MRP", "Flipkart MRP"), ("Cd3_L", 100, "Paytm MRP", "Flipkart MRP"),
                  ("Ab1_S", 0, "Amazon MRP", "Amazon MRP"), (None, None, None, None)]
    r9 = {r.Sku: r.Avg_Price for r in pricing.avg_price_per_sku(prices).collect()}
    assert r9 == {"AB2_M": 2075.0, "Ab1_S": 2295.0, "Cd3_L": 950.0, None: None}


def test_price_searches(prices):
    gaps = pricing.max_price_diff_across_platforms(prices)
    assert [r.SKU for r in pricing.search_price_gaps(gaps, "ab").collect()] == ["AB2_M", "Ab1_S"]
    assert [r.SKU for r in pricing.search_price_gaps(gaps, "^c.3").collect()] == ["Cd3_L"]
    assert pricing.search_price_gaps(gaps, "").count() == 4
    assert pricing.search_price_gaps(gaps, "").columns == ["SKU", "Max_Channel_Diff", "Max_Platform", "Min_Platform"]
    listed = pricing.pricing_across_platforms(prices)
    assert [r.Sku for r in pricing.search_prices(listed, "AB").collect()] == ["Ab1_S", "AB2_M"]


def test_invalid_search_pattern_is_an_error(prices):
    gaps = pricing.max_price_diff_across_platforms(prices)
    with pytest.raises(Exception):
        pricing.search_price_gaps(gaps, "(unclosed").collect()


def test_platform_extremes_count_each_priced_row_once(prices):
    gaps = pricing.max_price_diff_across_platforms(prices)
    counts = {r.platform: (r.Dearest, r.Cheapest) for r in pricing.platform_extreme_counts(gaps).collect()}
    assert len(counts) == 8
    assert sum(d for d, _ in counts.values()) == 3 == sum(c for _, c in counts.values())
    assert counts["Myntra MRP"] == (1, 0) and counts["Flipkart MRP"] == (0, 2)


def test_shifted_export_row_is_recovered(spark):
    raw = _frame(spark, EXPORTS, EXPORT_LINE_COLUMNS, EXPORT_LINE_COLUMNS)
    got = [tuple(r) for r in cleaning.recover_shifted_export_lines(raw).collect()]
    assert got == [(datetime.date(2021, 8, 15), "Aug-21", "GAMMA", "ST1", "ST1-M", "M", 1, Decimal("10.00"), Decimal("10.00"))]
    assert cleaning.clean_export_lines_with_recovery(raw).count() == 6
