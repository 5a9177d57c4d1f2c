"""The whole batch jobs: folders written, replaced on rerun, and equal to the reports."""

from __future__ import annotations

import os

from salesmart import runs
from salesmart.plans import batch
from salesmart.sources.feeds import EXPORT_LINES, ORDER_LINES, PRICE_LIST, feed_path, read_export_lines
from salesmart.sources.files import write_csv
from tests.compare import assert_same_rows, spark_rows


def _inputs(folder):
    return {n: feed_path(folder, n) for n in (ORDER_LINES, EXPORT_LINES, PRICE_LIST)}


def test_build_reports_writes_seven_folders(spark, small_folder, tmp_folder):
    out = os.path.join(tmp_folder, "reports")
    first = {r["report"]: r["row_count"] for r in batch.build_reports(spark, _inputs(small_folder), out).collect()}
    assert set(first) == set(batch.REPORTS)
    for name in batch.REPORTS:
        written = spark.read.parquet(os.path.join(out, name))
        expected = getattr(runs, name)(spark, small_folder)
        assert first[name] == expected.count()
        assert_same_rows(spark_rows(written), spark_rows(expected))
    again = {r["report"]: r["row_count"] for r in batch.build_reports(spark, _inputs(small_folder), out).collect()}
    assert again == first
    assert spark.read.parquet(os.path.join(out, "_profile")).count() > 0
    assert spark.sql("SELECT COUNT(*) FROM sales").first()[0] == runs.clean_order_lines(spark, small_folder).count()


def test_publish_cleaned_tables_round_trip(spark, small_folder, tmp_folder):
    out = os.path.join(tmp_folder, "cleaned")
    counts = {r["table_name"]: r["row_count"] for r in batch.publish_cleaned_tables(spark, _inputs(small_folder), out).collect()}
    pairs = {
        "sales": runs.clean_order_lines,
        "international_sales": runs.clean_export_lines,
        "pricing": runs.clean_price_list,
    }
    for name, job in pairs.items():
        back = spark.read.parquet(os.path.join(out, name))
        want = job(spark, small_folder)
        assert back.schema == want.schema or [f.name for f in back.schema] == want.columns
        assert [f.dataType for f in back.schema] == [f.dataType for f in want.schema]
        assert counts[name] == want.count()
        assert_same_rows(spark_rows(back), spark_rows(want))
    assert "MRP Old" in spark.read.parquet(os.path.join(out, "pricing")).columns


def test_batch_jobs_from_folder(spark, small_folder):
    got = {r["report"] for r in runs.build_reports(spark, small_folder).collect()}
    assert got == set(batch.REPORTS)
    got = {r["table_name"] for r in runs.publish_cleaned_tables(spark, small_folder).collect()}
    assert got == {"sales", "international_sales", "pricing"}


def test_build_reports_from_csv_feeds(spark, small_folder, tmp_folder):
    """The whole job over CSV copies of the feeds gives the same report sizes."""
    csv_inputs = {}
    for name in (ORDER_LINES, EXPORT_LINES, PRICE_LIST):
        path = os.path.join(tmp_folder, f"{name}.csv")
        write_csv(spark.read.parquet(feed_path(small_folder, name)), path)
        csv_inputs[name] = path
    from_csv = {r["report"]: r["row_count"] for r in batch.build_reports(spark, csv_inputs, os.path.join(tmp_folder, "a")).collect()}
    from_parquet = {
        r["report"]: r["row_count"] for r in batch.build_reports(spark, _inputs(small_folder), os.path.join(tmp_folder, "b")).collect()
    }
    assert from_csv == from_parquet


def test_clean_and_profile_writes_both_profiles(spark, small_folder, tmp_folder):
    raw = read_export_lines(spark, small_folder)
    cleaned = batch.clean_and_profile(spark, raw, EXPORT_LINES, tmp_folder)
    profile = spark.read.parquet(os.path.join(tmp_folder, "profile"))
    tables = {r.table_name for r in profile.select("table_name").distinct().collect()}
    assert tables == {"export_lines_raw", "clean_export_lines"}
    nulls = {r.column_name: r.nulls for r in profile.where("table_name = 'clean_export_lines'").collect()}
    assert nulls["Gross_Amount"] == 0
    assert nulls["Date"] == cleaned.where("Date IS NULL").count()


def test_reports_go_to_the_folder_that_the_caller_names(spark, small_folder, tmp_folder):
    """A second run replaces what the first one wrote."""
    for name in ("monthly_sales_by_customer", "sales_by_fulfilment"):
        for _ in range(2):
            returned = getattr(runs, name)(spark, small_folder, tmp_folder)
            assert_same_rows(spark_rows(spark.read.parquet(os.path.join(tmp_folder, name))), spark_rows(returned))
