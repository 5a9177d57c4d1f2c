"""Reports over the cleaned marketplace price list (``pricing``).

The price list has one row per listing and one column per marketplace.
Row-wise extremes use ``greatest``/``least`` inside one projection; the
per-platform summaries aggregate all eight columns in a single pass and only
then unpivot the one summary row, so no listing is multiplied by eight.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions import digits_to_int, row_argmax, row_argmin, row_spread
from salesmart.operators.frames import quoted, search
from salesmart.plans.cleaning import PLATFORMS, PRICE_INT_FEED_COLUMNS, with_cleaned


def pricing_across_platforms(pricing: DataFrame) -> DataFrame:
    """The price list's SKU and eight platform prices, by SKU descending.

    Listings of the same SKU text follow their row number.
    """
    ordered = pricing.orderBy(F.col("Sku").desc_nulls_last(), F.col("index").try_cast("bigint").asc_nulls_last())
    return ordered.select("Sku", *[quoted(p) for p in PLATFORMS])


def price_spread_columns() -> list:
    """Spread, dearest platform and cheapest platform of a price-list row."""
    return [
        row_spread(PLATFORMS).alias("Max_Channel_Diff"),
        row_argmax(PLATFORMS).alias("Max_Platform"),
        row_argmin(PLATFORMS).alias("Min_Platform"),
    ]


def max_price_diff_across_platforms(pricing: DataFrame) -> DataFrame:
    """Each listing's price spread with its dearest and cheapest platform.

    Ordered by spread descending (rows without any price last), then SKU,
    then the listing's row number.
    Equal prices go to the platform listed first, so a flat row names
    ``Amazon MRP`` as both dearest and cheapest.
    """
    ordered = pricing.select(
        F.col("index"), F.col("Sku").alias("SKU"), *[quoted(p) for p in PLATFORMS], *price_spread_columns()
    ).orderBy(
        F.col("Max_Channel_Diff").desc_nulls_last(),
        F.col("SKU").asc_nulls_first(),
        F.col("index").try_cast("bigint").asc_nulls_last(),
    )
    return ordered.drop("index")


def search_prices(prices: DataFrame, pattern: str | None) -> DataFrame:
    """Search :func:`pricing_across_platforms` rows by SKU (regex, any case)."""
    return search(prices, "Sku", pattern).orderBy(F.col("Sku").desc_nulls_last())


DEFAULT_GAP_PATTERN = "^ku0000001-"


def search_price_gaps(gaps: DataFrame, pattern: str | None = DEFAULT_GAP_PATTERN) -> DataFrame:
    """Search :func:`max_price_diff_across_platforms` rows by SKU.

    Keeps the SKU, spread and extreme platforms, in the report's order.
    """
    return (
        search(gaps, "SKU", pattern)
        .select("SKU", "Max_Channel_Diff", "Max_Platform", "Min_Platform")
        .orderBy(F.col("Max_Channel_Diff").desc_nulls_last(), F.col("SKU").asc_nulls_first())
    )


def avg_price_per_sku(pricing: DataFrame) -> DataFrame:
    """Mean of all non-NULL platform prices per exact SKU text (NULL SKU is a group).

    Each row contributes its price total and price count, so the average is
    one aggregate without unpivoting.
    """
    total = sum(F.coalesce(quoted(p).cast("bigint"), F.lit(0)) for p in PLATFORMS)
    present = sum(quoted(p).isNotNull().cast("int") for p in PLATFORMS)
    return (
        pricing.select("Sku", total.alias("_sum"), present.alias("_cnt"))
        .groupBy("Sku")
        .agg(F.sum("_sum").alias("_s"), F.sum("_cnt").alias("_c"))
        .select("Sku", F.when(F.col("_c") > 0, F.col("_s") / F.col("_c")).alias("Avg_Price"))
    )


def _unpivot_summary(wide: DataFrame, fields: list[str]) -> DataFrame:
    """Turn a one-row summary with ``<field>__<i>`` columns into one row per platform."""
    rows = F.explode(
        F.array(
            *[
                F.struct(F.lit(p).alias("platform"), *[F.col(f"{f}__{i}").alias(f) for f in fields])
                for i, p in enumerate(PLATFORMS)
            ]
        )
    ).alias("r")
    return wide.select(rows).select("r.*")


def avg_price_by_platform(pricing: DataFrame) -> DataFrame:
    """Per platform: listings with a price, listings without, and the mean price."""
    aggs = []
    for i, p in enumerate(PLATFORMS):
        c = quoted(p)
        aggs += [
            F.count(c).alias(f"Listed__{i}"),
            F.count_if(c.isNull()).cast("bigint").alias(f"Missing__{i}"),
            F.avg(c).alias(f"Avg_Price__{i}"),
        ]
    return _unpivot_summary(pricing.agg(*aggs), ["Listed", "Missing", "Avg_Price"])


def platform_extreme_counts(gaps: DataFrame) -> DataFrame:
    """Per platform, how many listings it is the dearest and the cheapest for.

    Listings without any price have no extreme and count nowhere.
    """
    aggs = []
    for i, p in enumerate(PLATFORMS):
        aggs += [
            F.count_if(F.col("Max_Platform") == p).cast("bigint").alias(f"Dearest__{i}"),
            F.count_if(F.col("Min_Platform") == p).cast("bigint").alias(f"Cheapest__{i}"),
        ]
    return _unpivot_summary(gaps.agg(*aggs), ["Dearest", "Cheapest"])


def price_gap_by_category(pricing: DataFrame) -> DataFrame:
    """Per category: listings, priced listings, mean and largest price spread."""
    spread = row_spread(PLATFORMS)
    return (
        pricing.select("Category", spread.alias("_d"))
        .groupBy("Category")
        .agg(
            F.count(F.lit(1)).alias("Rows"),
            F.count("_d").alias("Priced"),
            F.avg("_d").alias("Avg_Diff"),
            F.max("_d").cast("int").alias("Max_Diff"),
        )
    )


def duplicate_price_listings(raw: DataFrame) -> DataFrame:
    """SKUs listed more than once, matching case-insensitively.

    Groups the raw listings by upper-cased SKU and keeps groups with more
    than one row, with the number of distinct spellings and the first row.
    """
    return (
        raw.where(F.col("sku").isNotNull())
        .groupBy(F.upper("sku").alias("SKU_Key"))
        .agg(
            F.count(F.lit(1)).alias("Listings"),
            F.count_distinct("sku").alias("Spellings"),
            F.min(F.col("row_no").try_cast("bigint")).alias("Min_Index"),
        )
        .where(F.col("Listings") > 1)
    )


def price_cell_rejects(raw: DataFrame) -> DataFrame:
    """Price-list cells holding text that the integer guard turns into NULL.

    One row per rejected (listing, column), with the raw text unchanged, so
    the source list can be corrected.  The guard is the one
    :func:`~salesmart.plans.cleaning.clean_price_list` applies; each listing
    is checked in one projection and only its rejected cells are exploded.
    """
    cells = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(c).alias("raw_text"),
                (F.col(c).isNotNull() & digits_to_int(F.col(c)).isNull()).alias("bad"),
            )
            for c in PRICE_INT_FEED_COLUMNS
        ]
    )
    rejected = F.explode(F.filter(cells, lambda x: x["bad"])).alias("cell")
    return raw.select("row_no", "sku", rejected).select("row_no", "sku", "cell.column_name", "cell.raw_text")


# ------------------------------------------------- reference SQL (DuckDB)

_Q = [f'"{p}"' for p in PLATFORMS]
_GREATEST = f"GREATEST({', '.join(_Q)})"
_LEAST = f"LEAST({', '.join(_Q)})"


def _duck_first_equal(extreme: str) -> str:
    return "CASE " + " ".join(f"WHEN {q} = {extreme} THEN '{p}'" for q, p in zip(_Q, PLATFORMS)) + " END"


PRICING_ACROSS_PLATFORMS_SQL = with_cleaned(
    f'SELECT "Sku", {", ".join(_Q)} FROM pricing ORDER BY "Sku" COLLATE "C" DESC NULLS LAST'
)

MAX_PRICE_DIFF_ACROSS_PLATFORMS_SQL = with_cleaned(
    f'SELECT "Sku" AS "SKU", {", ".join(_Q)}, {_GREATEST} - {_LEAST} AS "Max_Channel_Diff", '
    f'{_duck_first_equal(_GREATEST)} AS "Max_Platform", {_duck_first_equal(_LEAST)} AS "Min_Platform" '
    f'FROM pricing ORDER BY "Max_Channel_Diff" DESC NULLS LAST, "SKU" COLLATE "C" ASC NULLS FIRST'
)

SEARCH_PRICE_GAPS_SQL = with_cleaned(
    f'SELECT "Sku" AS "SKU", {_GREATEST} - {_LEAST} AS "Max_Channel_Diff", '
    f'{_duck_first_equal(_GREATEST)} AS "Max_Platform", {_duck_first_equal(_LEAST)} AS "Min_Platform" '
    f"FROM pricing WHERE regexp_matches(\"Sku\", '{DEFAULT_GAP_PATTERN}', 'i') "
    f'ORDER BY "Max_Channel_Diff" DESC NULLS LAST, "SKU" COLLATE "C" ASC NULLS FIRST'
)

SEARCH_PRICES_SQL = with_cleaned(
    f'SELECT "Sku", {", ".join(_Q)} FROM pricing '
    f"WHERE regexp_matches(\"Sku\", '{DEFAULT_GAP_PATTERN}', 'i') "
    'ORDER BY "Sku" COLLATE "C" DESC NULLS LAST'
)

AVG_PRICE_PER_SKU_SQL = with_cleaned(
    'SELECT "Sku", AVG(price) AS "Avg_Price" FROM ('
    + " UNION ALL ".join(f'SELECT "Sku", {q} AS price FROM pricing' for q in _Q)
    + ') u GROUP BY "Sku"'
)

AVG_PRICE_BY_PLATFORM_SQL = with_cleaned(
    " UNION ALL ".join(
        f"SELECT '{p}' AS platform, CAST(COUNT({q}) AS BIGINT) AS \"Listed\", "
        f"CAST(COUNT(*) - COUNT({q}) AS BIGINT) AS \"Missing\", AVG({q}) AS \"Avg_Price\" FROM pricing"
        for q, p in zip(_Q, PLATFORMS)
    )
)

PLATFORM_EXTREME_COUNTS_SQL = with_cleaned(
    f", g AS (SELECT {_duck_first_equal(_GREATEST)} AS mx, {_duck_first_equal(_LEAST)} AS mn FROM pricing), "
    "names AS (SELECT * FROM (VALUES "
    + ", ".join(f"('{p}')" for p in PLATFORMS)
    + ") v(platform)) "
    'SELECT platform, CAST((SELECT COUNT(*) FROM g WHERE mx = platform) AS BIGINT) AS "Dearest", '
    'CAST((SELECT COUNT(*) FROM g WHERE mn = platform) AS BIGINT) AS "Cheapest" FROM names'
)

PRICE_GAP_BY_CATEGORY_SQL = with_cleaned(
    f'SELECT "Category", CAST(COUNT(*) AS BIGINT) AS "Rows", CAST(COUNT(d) AS BIGINT) AS "Priced", '
    f'AVG(d) AS "Avg_Diff", CAST(MAX(d) AS INTEGER) AS "Max_Diff" '
    f'FROM (SELECT "Category", {_GREATEST} - {_LEAST} AS d FROM pricing) t GROUP BY "Category"'
)

DUPLICATE_PRICE_LISTINGS_SQL = """
SELECT upper(sku) AS "SKU_Key", CAST(COUNT(*) AS BIGINT) AS "Listings",
       CAST(COUNT(DISTINCT sku) AS BIGINT) AS "Spellings", MIN(TRY_CAST(row_no AS BIGINT)) AS "Min_Index"
FROM price_list_raw WHERE sku IS NOT NULL GROUP BY upper(sku) HAVING COUNT(*) > 1
"""

PRICE_CELL_REJECTS_SQL = " UNION ALL ".join(
    f"SELECT row_no, sku, '{c}' AS column_name, {c} AS raw_text FROM price_list_raw "
    f"WHERE {c} IS NOT NULL AND NOT COALESCE(regexp_matches(replace({c}, ',', ''), '^[0-9]+$') "
    f"AND TRY_CAST(replace({c}, ',', '') AS INTEGER) IS NOT NULL, FALSE)"
    for c in PRICE_INT_FEED_COLUMNS
)
