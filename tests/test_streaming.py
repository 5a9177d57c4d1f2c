"""Streaming jobs: results independent of batch boundaries, order and restarts."""

from __future__ import annotations

import datetime
import os
from collections import Counter

from salesmart import runs
from salesmart.plans import cleaning, loads
from salesmart.sources.batches import read_batches, read_result
from salesmart.sources.feeds import EXPORT_LINES, ORDER_LINE_COLUMNS, ORDER_LINES, read_export_lines, read_order_lines
from salesmart.streaming import jobs
import pytest
from pyspark.sql import functions as F


def rows(df, digits=4):
    return Counter(tuple(round(v, digits) if isinstance(v, float) else v for v in r) for r in df.collect())


def _stream_in_rounds(spark, work, slices, start, feed=ORDER_LINES):
    """Write each slice as a new file, then run the stream to the end of what has arrived."""
    incoming = os.path.join(work, "incoming")
    for df in slices:
        df.coalesce(1).write.mode("append").parquet(incoming)
        stream = jobs.read_feed_stream(spark, incoming, feed, max_files_per_trigger=1)
        start(stream).awaitTermination()


def _slices(raw, n, reverse=False):
    part = F.pmod(F.col("row_no").try_cast("bigint"), F.lit(n))
    order = range(n - 1, -1, -1) if reverse else range(n)
    return [raw.where(part == i) for i in order]


def test_latest_status_in_any_arrival_order(spark, small_folder, tmp_folder):
    raw = read_order_lines(spark, small_folder)
    want = rows(runs.latest_order_line_status(spark, small_folder))
    for reverse in (False, True):
        work = os.path.join(tmp_folder, f"latest-{reverse}")
        _stream_in_rounds(
            spark, work, _slices(raw, 3, reverse),
            lambda s: jobs.start_latest_order_status(s, f"{work}/table", f"{work}/ckpt"),
        )
        assert rows(loads.latest_order_lines(spark, f"{work}/table")) == want


def test_clean_and_quarantine_streams(spark, small_folder, tmp_folder):
    raw = read_order_lines(spark, small_folder)
    work = os.path.join(tmp_folder, "clean")
    _stream_in_rounds(
        spark, work, _slices(raw, 2),
        lambda s: jobs.start_clean_order_lines(s, f"{work}/sales", f"{work}/q", f"{work}/ckpt"),
    )
    assert rows(read_batches(spark, f"{work}/sales")) == rows(runs.clean_order_lines(spark, small_folder))
    assert rows(read_batches(spark, f"{work}/q")) == rows(runs.quarantine_order_lines(spark, small_folder))


def test_dedupe_stream_across_restarts(spark, small_folder, tmp_folder):
    raw = read_order_lines(spark, small_folder)
    work = os.path.join(tmp_folder, "dedupe")
    # Every slice is delivered twice, so copies arrive in different batches.
    slices = _slices(raw, 2)
    _stream_in_rounds(
        spark, work, slices + slices,
        lambda s: jobs.start_dedupe_order_lines(s, f"{work}/out", f"{work}/ckpt"),
    )
    assert rows(read_batches(spark, f"{work}/out")) == rows(runs.dedupe_order_lines(spark, small_folder))


def test_running_totals_match_batch(spark, small_folder, tmp_folder):
    raw = read_order_lines(spark, small_folder)
    work = os.path.join(tmp_folder, "totals")
    _stream_in_rounds(
        spark, work, _slices(raw, 3),
        lambda s: jobs.start_monthly_revenue_by_style(s, f"{work}/table", f"{work}/ckpt"),
    )
    assert rows(read_result(spark, f"{work}/table")) == rows(runs.monthly_revenue_by_style(spark, small_folder))


def _line(row_no: int, day: str, amount: str = "1.00") -> dict:
    """A made-up domestic feed row for the watermark tests."""
    base = {c: None for c in ORDER_LINE_COLUMNS}
    base.update(row_no=str(row_no), order_id=f"o{row_no}", order_date=day, status="Shipped",
                fulfilment="Amazon", sku="S-1", qty="1", amount=amount)
    return base


@pytest.mark.parametrize("zone", ["UTC", "Asia/Kolkata", "America/Los_Angeles"])
def test_daily_revenue_watermark_drops_only_too_late_rows(spark, tmp_folder, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        _check_daily_watermark(spark, tmp_folder)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def _check_daily_watermark(spark, tmp_folder):
    schema = ", ".join(f"{c} string" for c in ORDER_LINE_COLUMNS)
    first = [_line(i, f"01-{i:02d}-22") for i in range(1, 11)]
    second = [_line(20, "01-07-22"), _line(21, "01-02-22"), _line(22, "02-01-22")]
    third = [_line(30, "03-01-22")]
    work = os.path.join(tmp_folder, "daily")
    slices = [spark.createDataFrame(b, schema) for b in (first, second, third)]
    _stream_in_rounds(
        spark, work, slices,
        lambda s: jobs.start_daily_revenue_watermark(s, f"{work}/out", f"{work}/ckpt", lateness="5 days"),
    )
    got = {r["Day"]: r["Lines"] for r in read_batches(spark, f"{work}/out").collect()}
    want = {datetime.date(2022, 1, d): 1 for d in range(1, 11)}
    want[datetime.date(2022, 1, 7)] = 2
    want[datetime.date(2022, 2, 1)] = 1
    assert got == want


def test_finalized_days_equal_the_batch_daily_revenue(spark, small_folder, tmp_folder):
    """Rows arrive in feed order; with a lateness longer than any delay, every emitted day is complete."""
    raw = read_order_lines(spark, small_folder)
    n = F.col("row_no").try_cast("bigint")
    cut = raw.agg(F.percentile_approx(n, 0.5)).first()[0]
    work = os.path.join(tmp_folder, "daily-all")
    _stream_in_rounds(
        spark, work, [raw.where(n <= cut), raw.where(n > cut)],
        lambda s: jobs.start_daily_revenue_watermark(s, f"{work}/out", f"{work}/ckpt", lateness="400 days"),
    )
    got = {r.Day: (round(r.Revenue, 2), r.Lines) for r in read_batches(spark, f"{work}/out").collect()}
    want = {r.Day: (round(r.Revenue, 2), r.Lines) for r in runs.daily_revenue(spark, small_folder).collect()}
    assert got and all(want[d] == v for d, v in got.items())


def test_clean_stream_from_landing_csv_files(spark, small_folder, tmp_folder):
    raw = read_order_lines(spark, small_folder)
    landing = os.path.join(tmp_folder, "landing")
    work = os.path.join(tmp_folder, "csv-clean")
    for part in _slices(raw, 2):
        part.coalesce(1).write.mode("append").option("header", True).option("escape", '"') \
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(landing)
    stream = jobs.read_feed_stream(spark, landing, ORDER_LINES, max_files_per_trigger=1, file_format="csv")
    jobs.start_clean_order_lines(stream, f"{work}/sales", f"{work}/q", f"{work}/ckpt").awaitTermination()
    # CSV has no empty text distinct from NULL, so compare with the feed's empty text read as NULL.
    nulled = raw.select(*[F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c) for c in raw.columns])
    assert rows(read_batches(spark, f"{work}/sales")) == rows(cleaning.clean_order_lines(nulled))


def test_export_clean_and_quarantine_streams(spark, small_folder, tmp_folder):
    raw = read_export_lines(spark, small_folder)
    work = os.path.join(tmp_folder, "export-clean")
    _stream_in_rounds(
        spark, work, _slices(raw, 3),
        lambda s: jobs.start_clean_export_lines(s, f"{work}/intl", f"{work}/q", f"{work}/ckpt"),
        feed=EXPORT_LINES,
    )
    assert rows(read_batches(spark, f"{work}/intl")) == rows(runs.clean_export_lines(spark, small_folder))
    assert rows(read_batches(spark, f"{work}/q")) == rows(cleaning.quarantine_export_lines(raw))
