"""Readers and writers: CSV text, missing-value tokens, typed samples and Parquet round trips."""

from __future__ import annotations

import os

from salesmart.operators.frames import normalize_headers, select_required
from salesmart.sources.feeds import ORDER_LINES, feed_schema, read_order_lines
from salesmart.sources.files import read_csv_na, read_csv_text, read_parquet, sample_csv, write_csv, write_parquet
from salesmart.sources.catalog import define_view, register_views

import pytest

# A made-up three-row feed with a quoted comma, doubled quotes, a blank and an NA token.
CSV = 'index,Note,Amount\n0,"x ""q"", y",1.00\n1,,NA\n2,plain,"1,200.00"\n'


def _write(folder, text, name="feed.csv"):
    path = os.path.join(folder, name)
    with open(path, "w") as f:
        f.write(text)
    return path


def test_csv_text_keeps_quoted_commas_and_quotes(spark, tmp_folder):
    df = read_csv_text(spark, _write(tmp_folder, CSV))
    rows = df.orderBy("index").collect()
    assert [f.dataType.simpleString() for f in df.schema] == ["string"] * 3
    assert rows[0].Note == 'x "q", y'
    assert rows[1].Note is None and rows[1].Amount == "NA"
    assert rows[2].Amount == "1,200.00"


def test_csv_na_tokens_become_null(spark, tmp_folder):
    rows = read_csv_na(spark, _write(tmp_folder, CSV)).orderBy("index").collect()
    assert rows[1].Amount is None
    assert rows[0].Amount == "1.00"


def test_sample_csv_infers_types(spark, tmp_folder):
    df = sample_csv(spark, _write(tmp_folder, "a,b\n1,x\n2,y\n3,z\n"), n=2)
    assert df.count() == 2
    assert dict(df.dtypes)["a"] == "int"


def test_parquet_overwrite_twice_changes_nothing(spark, tmp_folder):
    df = spark.createDataFrame([(1, "a b"), (2, None)], "`id` int, `MRP Old` string")
    path = os.path.join(tmp_folder, "out")
    write_parquet(df, path)
    write_parquet(df, path)
    back = read_parquet(spark, path)
    assert back.columns == ["id", "MRP Old"]
    assert sorted(back.collect()) == sorted(df.collect())


def test_header_normalization_and_required_columns(spark):
    df = spark.createDataFrame([(1, 2)], "` Courier Status` int, `ship-state` int")
    norm = normalize_headers(df)
    assert norm.columns == ["courier_status", "ship_state"]
    with pytest.raises(ValueError):
        select_required(norm, ["courier_status", "qty"])
    clash = spark.createDataFrame([(1, 2)], "`a b` int, `a-b` int")
    with pytest.raises(ValueError):
        normalize_headers(clash)


def test_views_and_defined_queries(spark):
    register_views({"tiny_sales": spark.createDataFrame([("A", 1), ("B", 2), ("A", 3)], "Style string, n int")})
    top = define_view(spark, "tiny_top", "SELECT Style, SUM(n) AS total FROM tiny_sales GROUP BY Style")
    assert sorted(tuple(r) for r in spark.sql("SELECT * FROM tiny_top").collect()) == [("A", 4), ("B", 2)]
    assert top.count() == 2


def test_csv_round_trip_of_a_raw_feed(spark, small_folder, tmp_folder):
    raw = read_order_lines(spark, small_folder)
    path = os.path.join(tmp_folder, "orders_csv")
    write_csv(raw, path)
    write_csv(raw, path)
    back = read_csv_text(spark, path, schema=feed_schema(ORDER_LINES))
    assert back.columns == raw.columns
    # The reader treats an empty field as NULL, so empty text comes back as NULL.
    want = [tuple(None if v == "" else v for v in r) for r in raw.collect()]
    assert sorted(map(tuple, back.collect()), key=str) == sorted(want, key=str)
