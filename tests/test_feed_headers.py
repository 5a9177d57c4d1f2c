"""Feeds are read by the header they come with, and commits keep every writer's rows.

All rows here are made up for the tests.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from salesmart.functions.parsing import number_or_zero, parse_date, truncate_to_int
from salesmart.plans import loads
from salesmart.sources.batches import read_batches, write_batch
from salesmart.sources.feeds import FEED_COLUMNS, ORDER_LINE_COLUMNS, ORDER_LINES, read_feed, read_whole_feed, text_schema
from salesmart.sources.jdbc import validate_table_name
from salesmart.streaming import jobs

ROW = {c: f"{c} text" for c in ORDER_LINE_COLUMNS} | {"row_no": "1", "qty": "1", "amount": "10.00", "order_date": "04-30-22"}


def write_feed(spark, folder, names):
    frame = spark.createDataFrame([tuple(ROW[n.strip().lower().replace(" ", "_")] for n in names)], ", ".join(f"`{n}` string" for n in names))
    frame.write.parquet(f"{folder}/{ORDER_LINES}.parquet")


def test_headers_may_be_spelled_and_ordered_otherwise(spark, tmp_folder):
    write_feed(spark, tmp_folder, [c.replace("_", " ").title() for c in reversed(ORDER_LINE_COLUMNS)])
    assert read_feed(spark, tmp_folder, ORDER_LINES).first().asDict() == ROW


def test_a_missing_column_is_an_error(spark, tmp_folder):
    write_feed(spark, tmp_folder, [c for c in ORDER_LINE_COLUMNS if c not in ("amount", "sku")])
    with pytest.raises(ValueError, match="amount"):
        read_feed(spark, tmp_folder, ORDER_LINES)


def test_streamed_csv_columns_are_bound_by_name(spark, tmp_folder):
    landing, sink = os.path.join(tmp_folder, "landing"), os.path.join(tmp_folder, "sink")
    os.makedirs(landing)
    names = [*ORDER_LINE_COLUMNS[:7], "sku", "style", *ORDER_LINE_COLUMNS[9:]]
    with open(os.path.join(landing, "a.csv"), "w", encoding="utf-8") as f:
        f.write(",".join(names) + "\n" + ",".join(ROW[n] for n in names) + "\n")
    stream = jobs.read_feed_stream(spark, landing, ORDER_LINES, file_format="csv")
    jobs.start_dedupe_order_lines(stream, sink, os.path.join(tmp_folder, "ckpt")).awaitTermination()
    assert read_batches(spark, sink).first()["sku"] == "sku text"


def test_a_new_checkpoint_loses_no_rows(spark, tmp_folder):
    for part in "ab":
        write_feed(spark, f"{tmp_folder}/{part}", ORDER_LINE_COLUMNS)
        stream = jobs.read_feed_stream(spark, f"{tmp_folder}/{part}/{ORDER_LINES}.parquet", ORDER_LINES)
        for _ in range(2):
            jobs.start_clean_order_lines(stream, f"{tmp_folder}/sink", f"{tmp_folder}/bad", f"{tmp_folder}/ckpt-{part}").awaitTermination()
    assert read_batches(spark, f"{tmp_folder}/sink").count() == 2


def test_a_repeated_batch_replaces_only_itself(spark, tmp_folder):
    assert read_batches(spark, f"{tmp_folder}/none") is None
    for stream, batch, n in (("one", 0, 3), ("two", 0, 4), ("one", 1, 5), ("one", 0, 3)):
        write_batch(spark.range(n), tmp_folder, stream, batch)
    assert read_batches(spark, tmp_folder).count() == 12


def test_text_that_only_looks_like_a_number_or_date(spark):
    frame = spark.createDataFrame([("2d",), ("0x1p3",), ("5D ",), ("2.9",), ("04-30-22\n",)], "t string")
    found = frame.select(truncate_to_int("t"), number_or_zero("t"), parse_date("t")).collect()
    assert [tuple(r) for r in found] == [(None, 0.0, None)] * 3 + [(2, 2.9, None), (None, 0.0, None)]


def test_table_names_end_where_they_seem_to():
    with pytest.raises(ValueError):
        validate_table_name("sales\n")


def test_an_impossible_year_does_not_make_later_rows_late(spark, tmp_folder):
    schema = ", ".join(f"`{c}` string" for c in ORDER_LINE_COLUMNS)
    incoming = f"{tmp_folder}/in"
    for date in ("01-01-99", "04-30-22", "05-01-22", "12-30-22"):
        row = ROW | {"order_date": date}
        spark.createDataFrame([tuple(row[c] for c in ORDER_LINE_COLUMNS)], schema).coalesce(1).write.mode("append").parquet(incoming)
        stream = jobs.read_feed_stream(spark, incoming, ORDER_LINES)
        jobs.start_daily_revenue_watermark(stream, f"{tmp_folder}/days", f"{tmp_folder}/ckpt").awaitTermination()
    days = read_batches(spark, f"{tmp_folder}/days").select(F.date_format("Day", "yyyy-MM-dd")).collect()
    assert sorted(d[0] for d in days) == ["2022-04-30", "2022-05-01"]


def test_loading_a_feed_without_a_column_keeps_the_table(spark, tmp_folder):
    write_feed(spark, f"{tmp_folder}/good", ORDER_LINE_COLUMNS)
    write_feed(spark, f"{tmp_folder}/bad", ORDER_LINE_COLUMNS[:-6])
    loads.load_sales(spark, read_feed(spark, f"{tmp_folder}/good", ORDER_LINES), "kept_sales", f"{tmp_folder}/table")
    before = spark.table("kept_sales").collect()
    with pytest.raises(ValueError):
        loads.load_sales(spark, read_feed(spark, f"{tmp_folder}/bad", ORDER_LINES), "kept_sales", f"{tmp_folder}/table")
    assert spark.table("kept_sales").collect() == before


def test_a_folder_with_one_incomplete_file_is_not_loaded(spark, tmp_folder):
    columns = FEED_COLUMNS[ORDER_LINES]
    whole = spark.createDataFrame([tuple("1" for _ in columns)], text_schema(columns))
    whole.write.parquet(f"{tmp_folder}/feed.parquet")
    assert read_whole_feed(spark, f"{tmp_folder}/feed.parquet", ORDER_LINES).count() == 1
    whole.drop("amount").write.mode("append").parquet(f"{tmp_folder}/feed.parquet")
    with pytest.raises(ValueError, match="missing: amount"):
        read_whole_feed(spark, f"{tmp_folder}/feed.parquet", ORDER_LINES)
