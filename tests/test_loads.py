"""Kept tables: staged replacement, appends, incremental loads and upserts."""

from __future__ import annotations

import glob
import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F

from salesmart import runs
from salesmart.plans import loads
from salesmart.plans.order_feed import merge_order_lines
from salesmart.sources.jdbc import validate_table_name
from salesmart.sources.feeds import read_order_lines


def rows(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.mark.parametrize("bad", ["a b", "t;drop table x", "1abc", "", "a.b.c", "x-y"])
def test_table_names_are_validated(bad):
    with pytest.raises(ValueError):
        validate_table_name(bad)


def test_load_replaces_and_reruns_identically(spark, small_folder, tmp_folder):
    feed = read_order_lines(spark, small_folder)
    name = f"t_{uuid.uuid4().hex[:8]}"
    want = rows(runs.stage_order_lines(spark, small_folder))
    assert rows(loads.load_sales(spark, feed, name, tmp_folder)) == want
    assert rows(loads.load_sales(spark, feed, name, tmp_folder)) == want


def test_bad_name_or_missing_column_leaves_table(spark, small_folder, tmp_folder):
    feed = read_order_lines(spark, small_folder)
    name = f"t_{uuid.uuid4().hex[:8]}"
    loads.load_sales(spark, feed, name, tmp_folder)
    before = rows(spark.table(name))
    with pytest.raises(ValueError):
        loads.load_sales(spark, feed, "bad name", tmp_folder)
    with pytest.raises(ValueError):
        loads.load_sales(spark, feed.drop("qty"), name, tmp_folder)
    assert rows(spark.table(name)) == before


def test_append_sales_doubles(spark, small_folder, tmp_folder):
    feed = read_order_lines(spark, small_folder)
    name = f"t_{uuid.uuid4().hex[:8]}"
    loads.append_sales(spark, feed, name, tmp_folder)
    got = rows(loads.append_sales(spark, feed, name, tmp_folder))
    assert got == Counter({k: 2 * v for k, v in rows(runs.stage_order_lines(spark, small_folder)).items()})


def test_append_new_rows_is_idempotent(spark, tmp_folder):
    schema = "row_no string, v string"
    d1 = spark.createDataFrame([("1", "a"), ("1", "a"), ("2", "b"), (None, "n"), ("x", "y")], schema)
    d2 = spark.createDataFrame([("2", "b"), ("3", "c"), ("25", "z"), (None, "n")], schema)
    for delivery in (d1, d2, d2, d1):
        loads.append_new_rows(spark, delivery, f"{tmp_folder}/kept", range_size=10)
    assert rows(loads.appended_rows(spark, f"{tmp_folder}/kept")) == Counter([("1", "a"), ("2", "b"), ("3", "c"), ("25", "z"), (None, "n"), ("x", "y")])


def test_new_rows_are_shuffled_once(spark):
    delivery = spark.createDataFrame([("1", "a"), ("1", "a"), (None, "n"), (None, "n"), ("3", "c")], "row_no string, v string")
    kept = spark.createDataFrame([("3",), ("4",)], "row_no string")
    new = loads.not_yet_kept(delivery.hint("merge"), kept.hint("merge"), "row_no")
    plan = new._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and plan.count("Exchange hashpartitioning") == 2  # the delivery's rows and the kept keys
    assert rows(new) == Counter([("1", "a"), (None, "n")])


def test_a_delivery_reads_only_the_key_ranges_it_touches(spark, tmp_folder):
    target = f"{tmp_folder}/kept"
    loads.append_new_rows(spark, spark.range(40).selectExpr("string(id) as row_no"), target, range_size=10)
    for file in glob.glob(f"{target}/key_range=[023]/*.parquet"):
        with open(file, "wb") as f:
            f.write(b"unreadable")  # made-up damage: reading any of these files fails
    loads.append_new_rows(spark, spark.range(12, 20).selectExpr("string(id) as row_no"), target, range_size=10)
    assert spark.read.schema("row_no string").parquet(f"{target}/key_range=1").count() == 10


def test_merge_keeps_newest_whatever_the_order(spark):
    schema = "row_no string, order_id string, sku string, status string"
    old = spark.createDataFrame([("1", "o1", "s1", "Pending"), ("2", "o2", "s2", "Shipped"), ("5", "o3", None, "x")], schema)
    new = spark.createDataFrame([("3", "o1", "s1", "Shipped"), ("4", "o4", "s4", "Pending")], schema)
    a = merge_order_lines(merge_order_lines(None, old), new)
    b = merge_order_lines(merge_order_lines(None, new), old)
    want = Counter({("3", "o1", "s1", "Shipped"): 1, ("2", "o2", "s2", "Shipped"): 1, ("4", "o4", "s4", "Pending"): 1})
    assert rows(a) == want == rows(b)
    assert rows(merge_order_lines(a, new)) == want


def test_merge_delivery_in_two_halves_equals_latest(spark, small_folder, tmp_folder):
    feed, target = read_order_lines(spark, small_folder), f"{tmp_folder}/latest"
    assert loads.latest_order_lines(spark, target) is None
    n = F.col("row_no").try_cast("bigint")
    for half in (1, 0, 1):
        loads.merge_delivery(feed.where(n % 2 == half), target)
    assert rows(loads.latest_order_lines(spark, target)) == rows(runs.latest_order_line_status(spark, small_folder))
