"""Column functions: text parsing, typed coercion and row-wise extremes.

Each function takes and returns a ``pyspark.sql.Column`` built only from
Spark's built-in expressions, so it stays inside whole-stage code generation.
"""

from salesmart.functions.parsing import (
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
    strip_thousands,
    truncate_to_int,
)
from salesmart.functions.rows import (
    row_argmax,
    row_argmin,
    row_max,
    row_min,
    row_spread,
)

__all__ = [
    "digits_to_int",
    "fill_blank",
    "month_key",
    "month_start",
    "number_or_zero",
    "parse_bool",
    "parse_bool_exact",
    "parse_date",
    "parse_date_lenient",
    "parse_money",
    "row_argmax",
    "row_argmin",
    "row_max",
    "row_min",
    "row_spread",
    "strip_thousands",
    "truncate_to_int",
]
