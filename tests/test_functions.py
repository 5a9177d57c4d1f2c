"""Column functions on hand-picked text, including the awkward cases."""

from __future__ import annotations

import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from salesmart.functions import (
    digits_to_int,
    fill_blank,
    month_key,
    month_start,
    number_or_zero,
    parse_bool,
    parse_bool_exact,
    parse_date,
    parse_date_lenient,
    parse_money,
    row_argmax,
    row_argmin,
    row_spread,
    strip_thousands,
    truncate_to_int,
)


def one_column(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_fill_blank_keeps_whitespace(spark):
    assert one_column(spark, [None, "", " ", "A"], fill_blank) == ["Unknown", "Unknown", " ", "A"]


def test_strip_thousands(spark):
    assert one_column(spark, ["1,200,300.5", None, "7"], strip_thousands) == ["1200300.5", None, "7"]


def test_parse_date_needs_padding_and_a_real_day(spark):
    got = one_column(spark, ["04-30-22", "4-30-22", "02-30-22", "2022-04-30", "13-45-22", None, "01-01-99"], parse_date)
    assert got == [datetime.date(2022, 4, 30), None, None, None, None, None, datetime.date(2099, 1, 1)]


def test_parse_date_lenient_pivots_two_digit_years(spark):
    got = one_column(spark, ["4-5-22", "04-05-22", "1-2-69", "1-2-68", "2022-04-05", "02-30-22", "x"], parse_date_lenient)
    assert got == [
        datetime.datetime(2022, 4, 5), datetime.datetime(2022, 4, 5), datetime.datetime(1969, 1, 2),
        datetime.datetime(2068, 1, 2), None, None, None,
    ]


def test_month_helpers(spark):
    df = spark.createDataFrame([(datetime.date(2022, 3, 9),), (None,)], "d date")
    keys = [r[0] for r in df.select(month_key("d")).collect()]
    assert keys == ["2022-03", None]
    starts = [r[0] for r in spark.createDataFrame([("2022-03",)], "k string").select(month_start("k")).collect()]
    assert starts == [datetime.date(2022, 3, 1)]


def test_truncate_to_int(spark):
    got = one_column(spark, ["2.9", "-2.9", " 1", "x", None, "NaN", "1e3", "99999999999"], truncate_to_int)
    assert got == [2, -2, 1, None, None, None, 1000, None]


def test_parse_money_rounds_half_up_and_rejects_commas(spark):
    got = one_column(spark, ["647.625", "1,249.00", "n/a", "NaN", "inf", None, "10"], parse_money)
    assert got == [Decimal("647.63"), None, None, None, None, None, Decimal("10.00")]


def test_number_or_zero(spark):
    ints = one_column(spark, ["2.9", "x", None, "NaN", " 3"], lambda c: number_or_zero(c, "bigint"))
    assert ints == [2, 0, 0, 0, 3]
    doubles = one_column(spark, ["1,249.00", "12.5", None], lambda c: number_or_zero(c, "double"))
    assert doubles == [0.0, 12.5, 0.0]


def test_digits_to_int_guard(spark):
    got = one_column(spark, ["1,299", "-5", "0.3", "999.5", "Nill", "", "3000000000", None, "0012"], digits_to_int)
    assert got == [1299, None, None, None, None, None, None, None, 12]


def test_boolean_parsers(spark):
    texts = ["True", "true", "T", "yes", "y", "1", "False", "no", "0", "maybe", None]
    assert one_column(spark, texts, parse_bool) == [True] * 6 + [False] * 3 + [None, None]
    assert one_column(spark, texts, parse_bool_exact) == [True] + [None] * 5 + [False] + [None] * 4


@pytest.mark.parametrize(
    "prices, spread, dearest, cheapest",
    [
        ((5, 5, 5), 0, "a", "a"),
        ((1, 9, 9), 8, "b", "a"),
        ((None, 4, 2), 2, "b", "c"),
        ((None, None, None), None, None, None),
        ((None, 7, None), 0, "b", "b"),
    ],
)
def test_row_extremes(spark, prices, spread, dearest, cheapest):
    df = spark.createDataFrame([prices], "a int, b int, c int")
    row = df.select(row_spread(["a", "b", "c"]), row_argmax(["a", "b", "c"]), row_argmin(["a", "b", "c"])).first()
    assert tuple(row) == (spread, dearest, cheapest)
