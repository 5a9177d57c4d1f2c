"""Data-quality jobs: NULL profiles, row accounting and type inference.

Each is one aggregate pass per table; the handful of summary rows is then
unpivoted, so cost grows with the data only through the scan.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.operators.aggregates import null_profile_long
from salesmart.operators.frames import quoted
from salesmart.plans.cleaning import (
    CLEAN_EXPORT_LINES_SQL,
    CLEAN_ORDER_LINES_SQL,
    CLEAN_PRICE_LIST_SQL,
    INTERNATIONAL_COLUMNS,
    SALES_COLUMNS,
    export_line_columns,
    export_line_drop_reason,
    export_line_kept,
    order_line_columns,
    order_line_drop_reason,
    order_line_kept,
)
from salesmart.sources.feeds import (
    EXPORT_LINE_COLUMNS,
    EXPORT_LINES,
    ORDER_LINE_COLUMNS,
    ORDER_LINES,
    PRICE_LIST,
    PRICE_LIST_COLUMNS,
)


def profile_nulls(tables: Mapping[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, nulls) for every column of every table given."""
    frames = [null_profile_long(df, name) for name, df in tables.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def profile_with_cleaned(
    raw: DataFrame,
    raw_name: str,
    cleaned_name: str,
    cleaned_columns: list[tuple[str, Column]],
    kept: Column,
) -> DataFrame:
    """NULL profiles of a raw feed and of its cleaned table from one scan of the feed.

    The cleaned columns are evaluated as expressions on the raw rows and
    counted only where ``kept`` holds, which is exactly the cleaned table.
    """
    aggs = [F.count_if(quoted(c).isNull()).cast("bigint").alias(f"r__{i}") for i, c in enumerate(raw.columns)]
    aggs += [
        F.count_if(kept & expr.isNull()).cast("bigint").alias(f"c__{i}") for i, (_, expr) in enumerate(cleaned_columns)
    ]
    rows = [
        F.struct(F.lit(raw_name).alias("table_name"), F.lit(c).alias("column_name"), F.col(f"r__{i}").alias("nulls"))
        for i, c in enumerate(raw.columns)
    ] + [
        F.struct(F.lit(cleaned_name).alias("table_name"), F.lit(n).alias("column_name"), F.col(f"c__{i}").alias("nulls"))
        for i, (n, _) in enumerate(cleaned_columns)
    ]
    return raw.agg(*aggs).select(F.explode(F.array(*rows)).alias("p")).select("p.*")


def feed_null_profiles(order_lines: DataFrame, export_lines: DataFrame, price_list: DataFrame) -> DataFrame:
    """NULL profiles of the three raw feeds and the two cleaned sales tables, one scan per feed."""
    return (
        profile_with_cleaned(order_lines, ORDER_LINES, "clean_order_lines", order_line_columns(), order_line_kept())
        .unionByName(
            profile_with_cleaned(export_lines, EXPORT_LINES, "clean_export_lines", export_line_columns(), export_line_kept())
        )
        .unionByName(null_profile_long(price_list, PRICE_LIST))
    )


def cleaning_row_counts(order_lines: DataFrame, export_lines: DataFrame, price_list: DataFrame) -> DataFrame:
    """Rows read, kept and dropped by each batch cleaner, one pass per feed.

    The kept count uses the cleaners' own drop rules, evaluated in the same
    scan that counts the input.
    """

    def counts(feed: str, raw: DataFrame, dropped: Column) -> DataFrame:
        return raw.agg(
            F.count(F.lit(1)).alias("rows_in"), F.count_if(dropped).cast("bigint").alias("rows_dropped")
        ).select(
            F.lit(feed).alias("feed"), "rows_in",
            (F.col("rows_in") - F.col("rows_dropped")).alias("rows_kept"), "rows_dropped",
        )

    return (
        counts("order_lines", order_lines, order_line_drop_reason().isNotNull())
        .unionByName(counts("export_lines", export_lines, export_line_drop_reason().isNotNull()))
        .unionByName(counts("price_list", price_list, F.lit(False)))
    )


# Text shapes used by the type inference.
INT_TEXT = r"^-?[0-9]+$"
DECIMAL_TEXT = r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
BOOL_TEXT = r"^(?i)(true|false)$"


def _fails(c: Column, ok: Column) -> Column:
    return F.count_if(c.isNotNull() & ~F.coalesce(ok, F.lit(False))).cast("bigint")


def infer_types(df: DataFrame, table_name: str) -> DataFrame:
    """Infer int, bigint, double, boolean or string for each text column.

    Only non-NULL values count.  int needs an optional minus and digits that
    fit 32 bits, bigint 64 bits; double a plain or exponent decimal (commas
    fail); boolean true/false in any case; anything else, or a column with no
    value, is string.  One aggregate computes every column's failure counts.
    """
    aggs = []
    for i, name in enumerate(df.columns):
        c = quoted(name)
        is_int_text = c.rlike(INT_TEXT)
        aggs += [
            F.count(c).alias(f"nonnull__{i}"),
            _fails(c, is_int_text & c.try_cast("int").isNotNull()).alias(f"int__{i}"),
            _fails(c, is_int_text & c.try_cast("bigint").isNotNull()).alias(f"bigint__{i}"),
            _fails(c, c.rlike(DECIMAL_TEXT)).alias(f"double__{i}"),
            _fails(c, c.rlike(BOOL_TEXT)).alias(f"boolean__{i}"),
        ]
    wide = df.agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(name).alias("column_name"),
                    F.col(f"nonnull__{i}").alias("nonnull"),
                    F.when(F.col(f"nonnull__{i}") == 0, F.lit("string"))
                    .when(F.col(f"int__{i}") == 0, F.lit("int"))
                    .when(F.col(f"bigint__{i}") == 0, F.lit("bigint"))
                    .when(F.col(f"double__{i}") == 0, F.lit("double"))
                    .when(F.col(f"boolean__{i}") == 0, F.lit("boolean"))
                    .otherwise(F.lit("string"))
                    .alias("inferred_type"),
                )
                for i, name in enumerate(df.columns)
            ]
        )
    ).alias("r")
    return wide.select(rows).select(
        F.lit(table_name).alias("table_name"), "r.column_name", "r.inferred_type", "r.nonnull"
    )


def infer_feed_schema(tables: Mapping[str, DataFrame]) -> DataFrame:
    """:func:`infer_types` for several tables, stacked."""
    frames = [infer_types(df, name) for name, df in tables.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def customer_spellings(export_lines: DataFrame) -> DataFrame:
    """Export customers written more than one way (case or surrounding spaces).

    Groups the raw customer texts by their trimmed upper-case form and keeps
    groups with more than one spelling, with their line count.
    """
    return (
        export_lines.where(F.col("customer").isNotNull())
        .groupBy(F.upper(F.trim("customer")).alias("Customer_Key"))
        .agg(F.count_distinct("customer").alias("Spellings"), F.count(F.lit(1)).alias("Lines"))
        .where(F.col("Spellings") > 1)
    )


def sku_style_mismatches(order_lines: DataFrame) -> DataFrame:
    """Domestic feed rows whose SKU does not start with their style and a dash."""
    style, sku = F.col("style"), F.col("sku")
    return order_lines.where(
        style.isNotNull() & sku.isNotNull() & (style != "") & ~sku.startswith(F.concat(style, F.lit("-")))
    ).select("row_no", "order_id", "style", "sku")


# ------------------------------------------------- reference SQL (DuckDB)


def _duck_profile(table: str, source: str, columns: list[str]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, "
        f"CAST(COUNT(*) - COUNT(\"{c}\") AS BIGINT) AS nulls FROM {source}"
        for c in columns
    )


PROFILE_FEED_NULLS_SQL = " UNION ALL ".join(
    [
        _duck_profile(ORDER_LINES, ORDER_LINES, ORDER_LINE_COLUMNS),
        _duck_profile(EXPORT_LINES, EXPORT_LINES, EXPORT_LINE_COLUMNS),
        _duck_profile(PRICE_LIST, PRICE_LIST, PRICE_LIST_COLUMNS),
        _duck_profile("clean_order_lines", f"({CLEAN_ORDER_LINES_SQL}) s", SALES_COLUMNS),
        _duck_profile("clean_export_lines", f"({CLEAN_EXPORT_LINES_SQL}) s", INTERNATIONAL_COLUMNS),
    ]
)

CLEANING_ROW_COUNTS_SQL = f"""
SELECT 'order_lines' AS feed, (SELECT COUNT(*) FROM order_lines_raw) AS rows_in,
       (SELECT COUNT(*) FROM ({CLEAN_ORDER_LINES_SQL}) s) AS rows_kept
UNION ALL
SELECT 'export_lines', (SELECT COUNT(*) FROM export_lines_raw), (SELECT COUNT(*) FROM ({CLEAN_EXPORT_LINES_SQL}) s)
UNION ALL
SELECT 'price_list', (SELECT COUNT(*) FROM price_list_raw), (SELECT COUNT(*) FROM ({CLEAN_PRICE_LIST_SQL}) s)
"""
CLEANING_ROW_COUNTS_SQL = (
    "SELECT feed, CAST(rows_in AS BIGINT) AS rows_in, CAST(rows_kept AS BIGINT) AS rows_kept, "
    f"CAST(rows_in - rows_kept AS BIGINT) AS rows_dropped FROM ({CLEANING_ROW_COUNTS_SQL}) c"
)


def _duck_infer(table: str, columns: list[str]) -> str:
    parts = []
    for c in columns:
        v = f'"{c}"'
        nn = f"COUNT({v})"
        fails_int = f"COUNT(*) FILTER (WHERE {v} IS NOT NULL AND NOT (regexp_matches({v}, '^-?[0-9]+$') AND TRY_CAST({v} AS INTEGER) IS NOT NULL))"
        fails_big = f"COUNT(*) FILTER (WHERE {v} IS NOT NULL AND NOT (regexp_matches({v}, '^-?[0-9]+$') AND TRY_CAST({v} AS BIGINT) IS NOT NULL))"
        fails_dbl = (
            f"COUNT(*) FILTER (WHERE {v} IS NOT NULL AND NOT "
            f"regexp_matches({v}, '^-?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$'))"
        )
        fails_bool = f"COUNT(*) FILTER (WHERE {v} IS NOT NULL AND lower({v}) NOT IN ('true', 'false'))"
        parts.append(
            f"SELECT '{table}' AS table_name, '{c}' AS column_name, CASE WHEN {nn} = 0 THEN 'string' "
            f"WHEN {fails_int} = 0 THEN 'int' WHEN {fails_big} = 0 THEN 'bigint' "
            f"WHEN {fails_dbl} = 0 THEN 'double' WHEN {fails_bool} = 0 THEN 'boolean' ELSE 'string' END "
            f"AS inferred_type, CAST({nn} AS BIGINT) AS nonnull FROM {table}"
        )
    return " UNION ALL ".join(parts)


INFER_FEED_SCHEMA_SQL = " UNION ALL ".join(
    [
        _duck_infer(ORDER_LINES, ORDER_LINE_COLUMNS),
        _duck_infer(EXPORT_LINES, EXPORT_LINE_COLUMNS),
        _duck_infer(PRICE_LIST, PRICE_LIST_COLUMNS),
    ]
)

CUSTOMER_SPELLINGS_SQL = """
SELECT upper(trim(customer)) AS "Customer_Key", CAST(COUNT(DISTINCT customer) AS BIGINT) AS "Spellings",
       CAST(COUNT(*) AS BIGINT) AS "Lines"
FROM export_lines_raw WHERE customer IS NOT NULL GROUP BY 1 HAVING COUNT(DISTINCT customer) > 1
"""

SKU_STYLE_MISMATCHES_SQL = """
SELECT row_no, order_id, style, sku FROM order_lines_raw
WHERE style IS NOT NULL AND sku IS NOT NULL AND style <> '' AND NOT starts_with(sku, style || '-')
"""
