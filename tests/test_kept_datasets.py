"""Ingested folders, refreshed months, the star schema and recommendations, on rows made up for the tests."""

from __future__ import annotations

import glob
import os
import random
import re

import pytest
from pyspark.sql import functions as F

from salesmart.operators import number_rows
from salesmart.plans import ingest, order_behaviour, recommend, refresh, star
from salesmart.plans.cleaning import STAGED_COLUMNS, clean_order_lines
from salesmart.plans.domestic import monthly_revenue_by_style
from salesmart.sources.deliveries import require_in_every_file
from salesmart.sources.feeds import ORDER_LINE_COLUMNS
from tests.compare import spark_rows

LINE = dict.fromkeys(ORDER_LINE_COLUMNS) | {"status": "Shipped", "qty": "1", "amount": "10.00", "order_date": "01-02-22", "style": "KU1", "b2b": "True"}


def feed(spark, *rows):
    lines = [LINE | {"row_no": str(i)} | row for i, row in enumerate(rows)]
    return spark.createDataFrame([tuple(line.values()) for line in lines], ", ".join(f"{c} string" for c in LINE))


def write(path, header, *rows):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as file:
        file.write("\n".join([header, *rows]) + "\n")


@pytest.fixture()
def landing(tmp_folder):
    names = [c for c in STAGED_COLUMNS if c != "amount"]
    good = ",".join(STAGED_COLUMNS)
    write(f"{tmp_folder}/in/a/plain.csv", good, 'Set,M,1-2-22,"Shipped, ""late""",Amazon,KU1,KU1-M,B0,Shipped,2,5.50,True,INR')
    backwards = " , ".join(c.upper().replace("_", " ") for c in reversed(STAGED_COLUMNS))
    write(f"{tmp_folder}/in/backwards.csv", f" {backwards} ", 'INR,False,7,3,"two\nlines",B1,KU2-S,KU2,Merchant, Shipped ,02-03-22,S,Top')
    write(f"{tmp_folder}/in/no amount.csv", ",".join(names), "Set,M,1-2-22,Shipped,Amazon,KU3,KU3-M,B0,Shipped,2,True,INR")
    write(f"{tmp_folder}/in/twice.csv", f"{good},Qty", "Set,M,1-2-22,Shipped,Amazon,KU4,KU4-M,B0,Shipped,2,5.50,True,INR,2")
    return tmp_folder


def test_each_file_is_read_by_its_own_header_or_refused(spark, landing):
    target = f"{landing}/table"
    assert ingest.ingest_deliveries(spark, f"{landing}/in", target) == 2
    rows = {r["style"]: r for r in ingest.delivered_order_lines(spark, target).collect()}
    assert set(rows) == {"KU1", "KU2"}
    assert (rows["KU1"]["status"], rows["KU1"]["amount"], rows["KU1"]["qty"], rows["KU1"]["b2b"]) == ('Shipped, "late"', 5.5, 2, True)
    assert (rows["KU2"]["status"], rows["KU2"]["courier_status"], rows["KU2"]["amount"]) == (" Shipped ", "two\nlines", 7.0)
    refused = {os.path.basename(r["file"]): r["refused"] for r in ingest.delivery_records(spark, target).collect()}
    assert refused.pop("plain.csv") is None and refused.pop("backwards.csv") is None
    assert refused == {"no amount.csv": "missing: amount", "twice.csv": "named twice: qty"}


def test_a_repeated_or_stopped_run_adds_nothing_twice(spark, landing):
    target = f"{landing}/table"
    ingest.ingest_deliveries(spark, f"{landing}/in", target)
    before = spark_rows(ingest.delivered_order_lines(spark, target).orderBy("style"))
    assert ingest.ingest_deliveries(spark, f"{landing}/in", target) == 0
    assert spark_rows(ingest.delivered_order_lines(spark, target).orderBy("style")) == before
    # A run that wrote its rows but not its record: the next one loads the same files again.
    stopped = f"{landing}/stopped"
    spark.read.parquet(f"{target}/rows").write.partitionBy("delivery").parquet(f"{stopped}/rows")
    assert ingest.ingest_deliveries(spark, f"{landing}/in", stopped) == 2
    assert spark_rows(ingest.delivered_order_lines(spark, stopped).orderBy("style")) == before
    write(f"{landing}/in/later.csv", ",".join(STAGED_COLUMNS), "Set,M,1-2-22,Shipped,Amazon,KU9,KU9-M,B0,Shipped,2,5.50,True,INR")
    assert ingest.ingest_deliveries(spark, f"{landing}/in", target) == 1
    assert ingest.delivered_order_lines(spark, target).count() == 3


def test_files_lacking_a_column_are_named(spark, landing):
    with pytest.raises(ValueError, match=r"no%20amount.csv|no amount.csv \(missing: amount\)"):
        require_in_every_file(spark, f"{landing}/in", STAGED_COLUMNS, "csv")
    require_in_every_file(spark, f"{landing}/in/a", STAGED_COLUMNS, "csv")


def test_only_touched_months_are_rewritten(spark, tmp_folder):
    first = feed(spark, {}, {"order_date": "02-05-22"}, {"order_date": "03-05-22"}, {"order_date": None}, {"amount": "n/a", "order_date": "04-01-22"})
    second = feed(spark, {"order_date": "02-07-22", "amount": "2.25"}, {"order_date": "05-01-22", "style": "KU2"})
    assert refresh.refresh_monthly_revenue(spark, first, "first", tmp_folder) == ["2022-01", "2022-02", "2022-03"]
    files = {month: glob.glob(f"{tmp_folder}/report/Stored_Month={month}/*.parquet") for month in ("2022-01", "2022-02", "2022-03")}
    for _ in range(2):
        assert refresh.refresh_monthly_revenue(spark, second, "second", tmp_folder) == ["2022-02", "2022-05"]
        report = refresh.published_months(spark, tmp_folder)
        whole = monthly_revenue_by_style(clean_order_lines(first.unionAll(second)))
        assert spark_rows(report.drop("Delivery").orderBy("Month", "Style")) == spark_rows(whole.orderBy("Month", "Style"))
        for month in ("2022-01", "2022-03"):
            assert glob.glob(f"{tmp_folder}/report/Stored_Month={month}/*.parquet") == files[month]
    assert {str(r["Month"])[:7]: r["Delivery"] for r in report.collect()} == {
        "2022-01": "first", "2022-02": "second", "2022-03": "first", "2022-05": "second"
    }


def test_a_refresh_reads_only_the_months_it_touches(spark, tmp_folder, capsys):
    refresh.refresh_monthly_revenue(spark, feed(spark, {}, {"order_date": "02-05-22"}), "first", tmp_folder)
    stored = spark.read.schema(refresh.LINES).parquet(f"{tmp_folder}/lines")
    monthly_revenue_by_style(stored.where(F.col("Month").isin(["2022-02"]))).explain("formatted")
    assert re.search(r"PartitionFilters: \[[^\]]*Month", capsys.readouterr().out)


def test_star_schema_keys_occur_once_and_are_found(spark, tmp_folder):
    sales = spark.createDataFrame(
        [(None, "a-1", 1, 5), (None, "A-1", 2, 6), (None, "Unknown", 3, 7)], "Date date, SKU string, Qty int, Amount int"
    )
    intl = spark.createDataFrame([(None, "b-1", "X ", 1, 8), (None, "A-1", None, 1, 9), (None, None, "X", 1, 9)],
                                 "Date date, SKU string, CUSTOMER string, Pieces int, Gross_Amount int")
    pricing = spark.createDataFrame([("A-1", "Top"), ("a-1", "Set"), ("c", None), (None, "Set")], "Sku string, Category string")
    for _ in range(2):
        star.build_star_schema(sales.repartition(3), intl, pricing, tmp_folder)
    facts = spark.read.parquet(f"{tmp_folder}/fact_sales")
    assert facts.count() == 6
    for name, key, members in [("dim_product", "product_id", 3), ("dim_customer", "customer_id", 2), ("dim_date", "date_id", 0)]:
        dimension = spark.read.parquet(f"{tmp_folder}/{name}")
        assert dimension.count() == dimension.select(key).distinct().count() == members
        assert facts.where(f"{key} is not null").join(dimension, key, "left_anti").count() == 0
    found = {(r["channel"], r["SKU_Key"], r["Category"], r["CUSTOMER"]) for r in star.read_star_schema(spark, tmp_folder).collect()}
    assert found == {
        ("domestic", "A-1", "Set", None), ("domestic", None, None, None), ("export", "B-1", None, "X "), ("export", "A-1", "Set", None), ("export", None, None, "X"),
    }


def test_numbers_are_consecutive(spark):
    numbered = number_rows(spark.range(1000).repartition(7), "no").collect()
    assert sorted(r["no"] for r in numbered) == list(range(1000))


def test_recommendations_find_a_planted_taste(spark):
    # Invented customers of two tastes; each leaves out some styles of their own taste.
    rng = random.Random(4)
    left_out, rows = {}, []
    for c in range(60):
        own = [f"{'AB'[c % 2]}{i}" for i in range(20)]
        left_out[f"C{c}"] = set(rng.sample(own, 5))
        rows += [(f" c{c} " if rng.random() < 0.5 else f"C{c}", s) for s in own if s not in left_out[f"C{c}"]]
    odd = [(None, "A1"), (" ", "A2"), ("C1", "Unknown")]
    found = recommend.recommend_styles_to_customers(spark.createDataFrame(rows + odd, "CUSTOMER string, Style string"), k=5).collect()
    assert len(found) == 300 and {r["Customer"] for r in found} == set(left_out)
    bought = {(c.strip().upper(), s) for c, s in rows}
    assert not any((r["Customer"], r["Style"]) in bought for r in found)
    assert sum(r["Style"] in left_out[r["Customer"]] for r in found) >= 270


def test_recommendations_from_nothing(spark):
    assert recommend.recommend_styles_to_customers(spark.createDataFrame([], "CUSTOMER string, Style string")).count() == 0


def test_pairs_of_one_huge_order(spark, monkeypatch):
    monkeypatch.setattr(order_behaviour, "STYLES_PER_TASK", 7)
    rows = [{"order_id": "huge", "style": f"S{i:02}"} for i in range(40)] + [{"order_id": o, "style": s} for o in "xy" for s in ("S00", "S01", "", None)]
    found = {(r[0], r[1]): (r[2], r[3]) for r in order_behaviour.styles_bought_together(feed(spark, *rows, rows[0])).collect()}
    assert len(found) == 40 * 39 // 2
    assert found["S00", "S01"] == (3, 1.0) and found["S02", "S03"] == (1, 3.0) and found["S00", "S02"] == (1, 1.0)


def test_turnaround_by_hand(spark):
    def line(row_no, status, sku="K"):
        return {"row_no": row_no, "order_id": "o", "sku": sku, "status": status}

    raw = feed(spark, line("2", "Pending"), line("2", "Pending"), line("10", " shipped"), line("11", "SHIPPED "), line("12", "Cancelled"), line("3", "Shipped", None))
    arrivals = spark.createDataFrame([("2", "2022-01-01 00:00:00"), ("10", "2022-01-01 12:30:00"), ("11", "soon"), ("12", None)], "row_no string, arrived_at string")
    found = {tuple(r) for r in order_behaviour.order_status_turnaround(raw, arrivals).collect()}
    assert found == {("pending", "shipped", 1, 1, 12.5), ("shipped", "cancelled", 1, 0, None)}
