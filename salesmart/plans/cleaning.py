"""Cleaning jobs that type the raw feeds.

* :func:`clean_order_lines` - the batch job's typed ``sales`` table.  Rows
  whose amount or quantity does not parse are dropped (and can be kept aside
  with :func:`quarantine_order_lines`).
* :func:`stage_order_lines` - the loader's lenient staging table, which keeps
  every row and zero-fills bad numbers.
* :func:`clean_export_lines` - the typed ``international_sales`` table.
* :func:`clean_price_list` - the ``pricing`` table with guarded integers.

All four are single projections and filters: no shuffle, and Spark pushes
the NULL checks of the kept columns down to the scan where it can.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions import (
    digits_to_int,
    fill_blank,
    month_key,
    number_or_zero,
    parse_bool,
    parse_bool_exact,
    parse_date,
    parse_date_lenient,
    parse_money,
    strip_thousands,
    truncate_to_int,
)
from salesmart.functions.parsing import PADDED_DATE_PATTERN
from salesmart.operators.frames import convert_columns, normalize_headers, select_required
from salesmart.sources.files import NA_TOKENS, replace_na_tokens

# ---------------------------------------------------------------- domestic


def order_amount() -> Column:
    """Parsed line amount of a raw domestic row (NULL when it does not parse)."""
    return parse_money(F.col("amount"))


def order_qty() -> Column:
    """Parsed quantity of a raw domestic row (NULL when it does not parse)."""
    return truncate_to_int(F.col("qty"))


SALES_COLUMNS = [
    "Date", "Status", "Fulfilment", "Style", "SKU", "ASIN", "Courier_Status",
    "Qty", "Amount", "B2B", "Currency", "Month",
]


def order_line_columns() -> list[tuple[str, Column]]:
    """The typed ``sales`` columns as (name, expression) over a raw domestic row."""
    date = parse_date("order_date")
    return [
        ("Date", date),
        ("Status", F.col("status")),
        ("Fulfilment", F.col("fulfilment")),
        ("Style", fill_blank("style")),
        ("SKU", fill_blank("sku")),
        ("ASIN", F.col("asin")),
        ("Courier_Status", fill_blank("courier_status")),
        ("Qty", order_qty()),
        ("Amount", order_amount()),
        ("B2B", parse_bool("b2b")),
        ("Currency", F.col("currency")),
        ("Month", month_key(date)),
    ]


def order_line_kept() -> Column:
    """True when a raw domestic row survives cleaning: amount and quantity both parse."""
    return order_amount().isNotNull() & order_qty().isNotNull()


def clean_order_lines(raw: DataFrame, keep: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Type the domestic feed into the ``sales`` table.

    Dates must be zero-padded ``MM-dd-yy`` real dates, else NULL (the row
    stays).  Style, SKU and courier status fall back to ``Unknown`` when NULL
    or empty.  Quantity truncates toward zero; amount is exact
    ``decimal(18,2)``.  Rows whose amount or quantity does not parse are
    dropped; repeated feed rows are kept.  Raw columns named in ``keep`` are
    carried unchanged after the typed ones, for reports on feed attributes
    the ``sales`` table does not hold.
    """
    return raw.where(order_line_kept()).select(
        *[expr.alias(name) for name, expr in order_line_columns()], *[F.col(c) for c in keep]
    )


def order_line_drop_reason() -> Column:
    """Why :func:`clean_order_lines` drops a raw row; NULL when it is kept."""
    bad_amount = order_amount().isNull()
    bad_qty = order_qty().isNull()
    return (
        F.when(bad_amount & bad_qty, F.lit("bad_amount_and_qty"))
        .when(bad_amount, F.lit("bad_amount"))
        .when(bad_qty, F.lit("bad_qty"))
    )


def quarantine_order_lines(raw: DataFrame) -> DataFrame:
    """The raw domestic rows that :func:`clean_order_lines` drops, with the reason."""
    return raw.withColumn("reason", order_line_drop_reason()).where(F.col("reason").isNotNull())


STAGED_COLUMNS = [
    "category", "size", "order_date", "status", "fulfilment", "style", "sku",
    "asin", "courier_status", "qty", "amount", "b2b", "currency",
]


def stage_order_lines(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The loader's staging form of the domestic feed; every row is kept.

    Missing-value tokens become NULL, headers are normalized and thirteen
    columns kept (a missing one raises before any data is read).  Dates parse
    leniently to a midnight timestamp, quantity and amount fall back to 0,
    and only the exact texts ``True``/``False`` are booleans.  The columns in
    ``keep`` follow as text.
    """
    df = select_required(normalize_headers(raw), [*STAGED_COLUMNS, *keep])
    df = replace_na_tokens(df)
    return df.select(
        "category",
        "size",
        parse_date_lenient("order_date").alias("date"),
        "status",
        "fulfilment",
        "style",
        "sku",
        "asin",
        "courier_status",
        number_or_zero("qty", "bigint").alias("qty"),
        number_or_zero("amount", "double").alias("amount"),
        parse_bool_exact("b2b").alias("b2b"),
        "currency",
        *keep,
    )


# ------------------------------------------------------------------ export

INTERNATIONAL_COLUMNS = [
    "Date", "Month", "CUSTOMER", "Style", "SKU", "Size", "Pieces", "Rate", "Gross_Amount",
]


def export_gross_amount() -> Column:
    """Gross amount of a raw export row, commas removed, as exact money."""
    return parse_money(strip_thousands("gross_amt"))


def export_date_shaped() -> Column:
    """True when ``sale_date`` has the two-two-two digit shape (NULL is false)."""
    return F.coalesce(F.col("sale_date").rlike(PADDED_DATE_PATTERN), F.lit(False))


def export_line_columns() -> list[tuple[str, Column]]:
    """The typed ``international_sales`` columns as (name, expression) over a raw export row."""
    return [
        ("Date", parse_date("sale_date")),
        ("Month", F.col("month_label")),
        ("CUSTOMER", F.col("customer")),
        ("Style", fill_blank("style")),
        ("SKU", fill_blank("sku")),
        ("Size", fill_blank("size")),
        ("Pieces", truncate_to_int("pcs")),
        ("Rate", parse_money("rate")),
        ("Gross_Amount", export_gross_amount()),
    ]


def export_line_kept() -> Column:
    """True when a raw export row survives cleaning: date-shaped and a parsable gross amount."""
    return export_date_shaped() & export_gross_amount().isNotNull()


def clean_export_lines(raw: DataFrame) -> DataFrame:
    """Type the export feed into the ``international_sales`` table.

    Keeps rows whose sale date has the ``NN-NN-NN`` shape (shifted rows fail
    it) and whose gross amount parses once commas are removed.  The rate is
    parsed without removing commas, so ``1,100.00`` gives NULL.
    """
    return raw.where(export_line_kept()).select(*[expr.alias(name) for name, expr in export_line_columns()])


def export_line_shifted() -> Column:
    """True for a raw export row shifted one column to the right.

    Such a row carries the customer in ``sale_date``, the date in
    ``month_label``, the month label in ``customer``, the pieces in ``size``,
    the rate in ``pcs`` and the gross amount in ``rate``.
    """
    return (
        ~export_date_shaped()
        & F.coalesce(F.col("month_label").rlike(PADDED_DATE_PATTERN), F.lit(False))
        & parse_money(strip_thousands("rate")).isNotNull()
    )


def recover_shifted_export_lines(raw: DataFrame) -> DataFrame:
    """Realign the shifted export rows into the ``international_sales`` columns.

    The size, pushed out by the shift, is taken from the SKU's last
    ``-``-separated part (a SKU is style, dash, size), else ``Unknown``.
    The rules of :func:`clean_export_lines` apply to the realigned values.
    """
    size = F.element_at(F.split(F.col("sku"), "-"), -1)
    return raw.where(export_line_shifted()).select(
        parse_date("month_label").alias("Date"),
        F.col("customer").alias("Month"),
        F.col("sale_date").alias("CUSTOMER"),
        fill_blank("style").alias("Style"),
        fill_blank("sku").alias("SKU"),
        fill_blank(F.when(F.col("sku").contains("-"), size)).alias("Size"),
        truncate_to_int("size").alias("Pieces"),
        parse_money("pcs").alias("Rate"),
        parse_money(strip_thousands("rate")).alias("Gross_Amount"),
    )


def clean_export_lines_with_recovery(raw: DataFrame) -> DataFrame:
    """:func:`clean_export_lines` plus the realigned shifted rows."""
    return clean_export_lines(raw).unionByName(recover_shifted_export_lines(raw))


def export_line_drop_reason() -> Column:
    """Why :func:`clean_export_lines` drops a raw row; NULL when it is kept."""
    return F.when(~export_date_shaped(), F.lit("bad_date_shape")).when(
        export_gross_amount().isNull(), F.lit("bad_gross_amount")
    )


def quarantine_export_lines(raw: DataFrame) -> DataFrame:
    """The raw export rows that :func:`clean_export_lines` drops, with the reason."""
    return raw.withColumn("reason", export_line_drop_reason()).where(F.col("reason").isNotNull())


# ----------------------------------------------------------------- pricing

# Marketplace price columns of the cleaned price list, in the order used to
# break ties between equal prices.
PLATFORMS = [
    "Amazon MRP", "Amazon FBA MRP", "Myntra MRP", "Ajio MRP",
    "Flipkart MRP", "Snapdeal MRP", "Paytm MRP", "Limeroad MRP",
]

# Feed column names of the price list and the headings the cleaned table uses.
PRICE_LIST_HEADINGS = {
    "row_no": "index",
    "sku": "Sku",
    "style_id": "Style Id",
    "catalog_name": "Catalog",
    "category": "Category",
    "weight": "Weight",
    "tp": "TP",
    "mrp_old": "MRP Old",
    "final_mrp_old": "Final MRP Old",
    "ajio_mrp": "Ajio MRP",
    "amazon_mrp": "Amazon MRP",
    "amazon_fba_mrp": "Amazon FBA MRP",
    "flipkart_mrp": "Flipkart MRP",
    "limeroad_mrp": "Limeroad MRP",
    "myntra_mrp": "Myntra MRP",
    "paytm_mrp": "Paytm MRP",
    "snapdeal_mrp": "Snapdeal MRP",
}

PRICE_KEY_HEADINGS = ["index", "Sku", "Catalog", "Category"]

# Price-list headings holding whole numbers, guarded by digits_to_int.
PRICE_INT_HEADINGS = [
    "Weight", "TP", "MRP Old", "Final MRP Old", "Ajio MRP", "Amazon MRP",
    "Amazon FBA MRP", "Flipkart MRP", "Limeroad MRP", "Myntra MRP",
    "Paytm MRP", "Snapdeal MRP",
]

# Raw feed names of the guarded columns (the same twelve, as the feed spells them).
PRICE_INT_FEED_COLUMNS = [k for k, v in PRICE_LIST_HEADINGS.items() if v in PRICE_INT_HEADINGS]


def clean_price_list(raw: DataFrame, int_columns: list[str] | None = None) -> DataFrame:
    """Type the price list into the ``pricing`` table; every row and column kept.

    The key columns ``index, Sku, Catalog, Category`` come first, then the
    rest in feed order.  The guarded columns become int only when the text,
    commas removed, is digits only; a sign, fraction, ``Nill`` or overflow
    gives NULL.  Unknown extra columns pass through as text under their own
    names.
    """
    targets = list(int_columns if int_columns is not None else PRICE_INT_HEADINGS)
    renamed = raw.toDF(*[PRICE_LIST_HEADINGS.get(c, c) for c in raw.columns])
    missing = [k for k in PRICE_KEY_HEADINGS if k not in renamed.columns]
    if missing:
        raise ValueError(f"price list lacks key columns {missing}")
    return convert_columns(renamed, PRICE_KEY_HEADINGS, targets, digits_to_int)


# ------------------------------------------------- reference SQL (DuckDB)
#
# The same cleaning rules written as DuckDB SQL over the raw feed tables.
# Tests run these next to the Spark jobs and compare the results; the report
# modules wrap them in CTEs named like the Spark views (``sales``,
# ``international_sales``, ``pricing``).


def _duck_padded_date(c: str) -> str:
    # DuckDB reads two-digit years 69-99 as 19xx; the Spark parser gives 20xx.
    return (
        f"(CASE WHEN regexp_matches({c}, '^[0-9]{{2}}-[0-9]{{2}}-[0-9]{{2}}$') THEN "
        f"CAST(CASE WHEN year(try_strptime({c}, '%m-%d-%y')) < 2000 "
        f"THEN try_strptime({c}, '%m-%d-%y') + INTERVAL 100 YEAR "
        f"ELSE try_strptime({c}, '%m-%d-%y') END AS DATE) END)"
    )


def _duck_trunc_int(c: str, t: str = "INTEGER") -> str:
    return f"TRY_CAST(trunc(TRY_CAST({c} AS DOUBLE)) AS {t})"


def _duck_blank(c: str) -> str:
    return f"COALESCE(NULLIF({c}, ''), 'Unknown')"


CLEAN_ORDER_LINES_SQL = f"""
SELECT "Date", "Status", "Fulfilment", "Style", "SKU", "ASIN", "Courier_Status",
       "Qty", "Amount", "B2B", "Currency", strftime("Date", '%Y-%m') AS "Month"
FROM (
  SELECT {_duck_padded_date('order_date')} AS "Date",
         status AS "Status", fulfilment AS "Fulfilment",
         {_duck_blank('style')} AS "Style", {_duck_blank('sku')} AS "SKU",
         asin AS "ASIN", {_duck_blank('courier_status')} AS "Courier_Status",
         {_duck_trunc_int('qty')} AS "Qty",
         TRY_CAST(amount AS DECIMAL(18,2)) AS "Amount",
         TRY_CAST(trim(b2b) AS BOOLEAN) AS "B2B",
         currency AS "Currency"
  FROM order_lines_raw
) t
WHERE "Amount" IS NOT NULL AND "Qty" IS NOT NULL
"""

QUARANTINE_ORDER_LINES_SQL = f"""
SELECT * FROM (
  SELECT *, CASE
      WHEN TRY_CAST(amount AS DECIMAL(18,2)) IS NULL AND {_duck_trunc_int('qty')} IS NULL THEN 'bad_amount_and_qty'
      WHEN TRY_CAST(amount AS DECIMAL(18,2)) IS NULL THEN 'bad_amount'
      WHEN {_duck_trunc_int('qty')} IS NULL THEN 'bad_qty' END AS reason
  FROM order_lines_raw
) t WHERE reason IS NOT NULL
"""

_DUCK_NA = ", ".join("'" + t.replace("'", "''") + "'" for t in NA_TOKENS)


def _duck_na(c: str) -> str:
    return f"(CASE WHEN {c} IN ({_DUCK_NA}) THEN NULL ELSE {c} END)"


STAGE_ORDER_LINES_SQL = f"""
SELECT category, size,
       CASE WHEN regexp_matches(order_date, '^[0-9]{{1,2}}-[0-9]{{1,2}}-[0-9]{{2}}$')
            THEN CAST(try_strptime(order_date, '%m-%d-%y') AS TIMESTAMP) END AS date,
       status, fulfilment, style, sku, asin, courier_status,
       COALESCE(TRY_CAST(trunc(CASE WHEN isnan(TRY_CAST(qty AS DOUBLE)) THEN NULL
                                    ELSE TRY_CAST(qty AS DOUBLE) END) AS BIGINT), 0) AS qty,
       COALESCE(CASE WHEN isnan(TRY_CAST(amount AS DOUBLE)) THEN NULL
                     ELSE TRY_CAST(amount AS DOUBLE) END, 0.0) AS amount,
       CASE WHEN b2b = 'True' THEN TRUE WHEN b2b = 'False' THEN FALSE END AS b2b,
       currency
FROM (
  SELECT {", ".join(_duck_na(c) + " AS " + c for c in STAGED_COLUMNS)}
  FROM order_lines_raw
) t
"""

_DUCK_GROSS = "TRY_CAST(replace(gross_amt, ',', '') AS DECIMAL(18,2))"
_DUCK_SHAPED = "COALESCE(regexp_matches(sale_date, '^[0-9]{2}-[0-9]{2}-[0-9]{2}$'), FALSE)"

CLEAN_EXPORT_LINES_SQL = f"""
SELECT {_duck_padded_date('sale_date')} AS "Date",
       month_label AS "Month", customer AS "CUSTOMER",
       {_duck_blank('style')} AS "Style", {_duck_blank('sku')} AS "SKU", {_duck_blank('size')} AS "Size",
       {_duck_trunc_int('pcs')} AS "Pieces",
       TRY_CAST(rate AS DECIMAL(18,2)) AS "Rate",
       {_DUCK_GROSS} AS "Gross_Amount"
FROM export_lines_raw
WHERE {_DUCK_SHAPED} AND {_DUCK_GROSS} IS NOT NULL
"""

QUARANTINE_EXPORT_LINES_SQL = f"""
SELECT * FROM (
  SELECT *, CASE WHEN NOT {_DUCK_SHAPED} THEN 'bad_date_shape'
                 WHEN {_DUCK_GROSS} IS NULL THEN 'bad_gross_amount' END AS reason
  FROM export_lines_raw
) t WHERE reason IS NOT NULL
"""


def _duck_digits(c: str) -> str:
    return (
        f"(CASE WHEN regexp_matches(replace({c}, ',', ''), '^[0-9]+$') "
        f"THEN TRY_CAST(replace({c}, ',', '') AS INTEGER) END)"
    )


CLEAN_PRICE_LIST_SQL = (
    "SELECT row_no AS \"index\", sku AS \"Sku\", catalog_name AS \"Catalog\", category AS \"Category\", "
    "style_id AS \"Style Id\", "
    + ", ".join(
        f'{_duck_digits(c)} AS "{PRICE_LIST_HEADINGS[c]}"' for c in PRICE_INT_FEED_COLUMNS
    )
    + " FROM price_list_raw"
)


def with_cleaned(body: str) -> str:
    """Wrap ``body`` in CTEs naming the three cleaned tables as the Spark views do."""
    return (
        f"WITH sales AS ({CLEAN_ORDER_LINES_SQL}),\n"
        f"international_sales AS ({CLEAN_EXPORT_LINES_SQL}),\n"
        f"pricing AS ({CLEAN_PRICE_LIST_SQL})\n{body}"
    )

RECOVER_SHIFTED_EXPORT_LINES_SQL = f"""
SELECT {_duck_padded_date('month_label')} AS "Date", customer AS "Month", sale_date AS "CUSTOMER",
       {_duck_blank('style')} AS "Style", {_duck_blank('sku')} AS "SKU",
       COALESCE(NULLIF(CASE WHEN contains(sku, '-') THEN string_split(sku, '-')[-1] END, ''), 'Unknown') AS "Size",
       {_duck_trunc_int('size')} AS "Pieces",
       TRY_CAST(pcs AS DECIMAL(18,2)) AS "Rate",
       TRY_CAST(replace(rate, ',', '') AS DECIMAL(18,2)) AS "Gross_Amount"
FROM export_lines_raw
WHERE NOT {_DUCK_SHAPED}
  AND COALESCE(regexp_matches(month_label, '^[0-9]{{2}}-[0-9]{{2}}-[0-9]{{2}}$'), FALSE)
  AND TRY_CAST(replace(rate, ',', '') AS DECIMAL(18,2)) IS NOT NULL
"""
