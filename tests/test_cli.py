"""The command line runs a job and writes its result."""

from __future__ import annotations

import os

from salesmart.__main__ import folder_jobs, main
from salesmart.session import cluster_settings


def test_report_command_writes_parquet(spark, small_folder, tmp_folder):
    out = os.path.join(tmp_folder, "r")
    assert main(["report", "sales_by_fulfilment", "--feeds", small_folder, "--out", out]) == 0
    assert spark.read.parquet(out).columns == ["Fulfilment", "Revenue", "Orders"]
    assert "monthly_sales_by_category" in folder_jobs()


def test_build_reports_command(spark, small_folder, tmp_folder):
    out = os.path.join(tmp_folder, "reports")
    feeds = {k: os.path.join(small_folder, f"{k}_raw.parquet") for k in ("order_lines", "export_lines", "price_list")}
    assert main(["build-reports", "--orders", feeds["order_lines"], "--exports", feeds["export_lines"],
                 "--prices", feeds["price_list"], "--out", out]) == 0
    assert os.path.isdir(os.path.join(out, "max_price_diff_across_platforms"))


def test_cluster_settings_scale_with_the_input():
    small = cluster_settings(10 * 1024**2, total_cores=8)
    big = cluster_settings(100 * 1024**4, total_cores=8000)
    assert small["spark.sql.shuffle.partitions"] == "16"
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * 1024**4 // (256 * 1024**2)
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"
