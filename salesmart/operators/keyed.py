"""Keyed deduplication and last-writer-wins upserts.

Each key is resolved on one reducer: rows are hash-partitioned by the key,
sorted within the partition and the first row per key is kept
(``row_number() = 1``).  Rows are dealt out before they are sorted: Spark would
otherwise also sort every input split whole to pre-filter it, which drops next
to nothing here and takes memory in proportion to the split.
This beats a ``first``/``max_by`` aggregate over string columns, which Spark
can only run as a sort-based aggregate on both sides of the shuffle.  Keys
here are near-unique (feed rows, order lines), so no key is hot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.operators.frames import quoted


def _first_of_each(df: DataFrame, keys: Sequence[str], *order: Column) -> DataFrame:
    columns = [quoted(k) for k in keys]
    number = F.row_number().over(Window.partitionBy(*columns).orderBy(*order))
    return df.repartition(*columns).withColumn("__rn", number).where(F.col("__rn") == 1).drop("__rn")


def dedupe_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per distinct key; use when rows sharing a key are identical."""
    return _first_of_each(df, keys, *[quoted(k) for k in keys])


def latest_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Column,
    *,
    drop_null_keys: bool = True,
) -> DataFrame:
    """For each key, the row with the largest ``order`` value, columns unchanged.

    Rows whose ``order`` is NULL never win over a row with a value.  With
    ``drop_null_keys`` rows with any NULL key column are excluded first.
    """
    if drop_null_keys:
        for k in keys:
            df = df.where(quoted(k).isNotNull())
    return _first_of_each(df, keys, order.desc_nulls_last())


def merge_latest(
    target: DataFrame | None,
    delivery: DataFrame,
    keys: Sequence[str],
    order: Column,
) -> DataFrame:
    """Upsert ``delivery`` into ``target`` by key, the larger ``order`` winning.

    Keys absent from the delivery keep their target row; keys absent from the
    target are inserted.  Merging the same delivery twice changes nothing, and
    the outcome does not depend on the order deliveries arrive in.
    """
    incoming = latest_by_key(delivery, keys, order)
    if target is None:
        return incoming
    return latest_by_key(target.unionByName(incoming), keys, order)
