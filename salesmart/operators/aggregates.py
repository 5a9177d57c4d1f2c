"""Aggregations, profiles and top-k selections.

Aggregates are declared with ``groupBy``/``agg`` so Spark runs a partial
(map-side) aggregate before the shuffle: a hot key costs one partial row per
input partition, not one row per input row.  Top-k selections keep ``orderBy``
next to ``limit`` so the planner uses ``TakeOrderedAndProject`` instead of a
global sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.operators.frames import quoted


def null_profile(df: DataFrame) -> DataFrame:
    """One row holding the NULL count of each column, in one pass."""
    return df.agg(*[F.count_if(quoted(c).isNull()).alias(c) for c in df.columns])


def null_profile_long(df: DataFrame, table_name: str) -> DataFrame:
    """The NULL profile as (table_name, column_name, nulls) rows.

    The aggregate is a single global row; the unpivot runs on that one row.
    """
    wide = null_profile(df)
    stacked = F.explode(
        F.array(
            *[
                F.struct(F.lit(c).alias("column_name"), quoted(c).cast("bigint").alias("nulls"))
                for c in df.columns
            ]
        )
    ).alias("p")
    return wide.select(stacked).select(
        F.lit(table_name).alias("table_name"), "p.column_name", "p.nulls"
    )


def sum_by(df: DataFrame, keys: Sequence[str], value: str, alias: str = "Revenue") -> DataFrame:
    """Sum ``value`` per group; NULL keys form a group of their own."""
    return df.groupBy(*[quoted(k) for k in keys]).agg(F.sum(quoted(value)).alias(alias))


def sum_count_by(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    alias: str = "Revenue",
    count_alias: str = "Orders",
) -> DataFrame:
    """Sum of ``value`` and row count per group, in one aggregate."""
    return df.groupBy(*[quoted(k) for k in keys]).agg(
        F.sum(quoted(value)).alias(alias), F.count(F.lit(1)).alias(count_alias)
    )


def roll_up(df: DataFrame, key: str, value: str, alias: str | None = None) -> DataFrame:
    """Re-aggregate at a coarser grain: NULL keys dropped, keys sorted."""
    return (
        df.where(quoted(key).isNotNull())
        .groupBy(quoted(key))
        .agg(F.sum(quoted(value)).alias(alias or value))
        .orderBy(quoted(key))
    )


def top_k(df: DataFrame, by: str | Column, k: int, ties: Sequence[str | Column] = ()) -> DataFrame:
    """The ``k`` largest rows by ``by``, ties broken by ``ties`` ascending."""
    by_col = quoted(by) if isinstance(by, str) else by
    tie_cols = [quoted(t).asc() if isinstance(t, str) else t for t in ties]
    return df.orderBy(by_col.desc(), *tie_cols).limit(k)


def top_keys(df: DataFrame, key: str, value: str, k: int = 5, alias: str | None = None) -> DataFrame:
    """Rank groups of ``key`` by the sum of ``value``; return the top ``k`` keys.

    Ties are broken by the key ascending so the result is deterministic.
    """
    ranked = df.groupBy(quoted(key)).agg(F.sum(quoted(value)).alias("_total"))
    top = top_k(ranked, "_total", k, ties=[key])
    return top.select(quoted(key).alias(alias or key))


def first_n(df: DataFrame, order: Sequence[str | Column], n: int | None = 10) -> DataFrame:
    """The first ``n`` rows in ascending key order (NULLs first); all if ``n`` is None."""
    cols = [quoted(c).asc_nulls_first() if isinstance(c, str) else c for c in order]
    ordered = df.orderBy(*cols)
    return ordered if n is None else ordered.limit(n)
