"""Bounded-memory approximate aggregates.

* :func:`approx_distinct_by` - HyperLogLog++ distinct counts per group.
* :func:`approx_quantiles_by` - Greenwald-Khanna style quantile summaries per group.
* :func:`heavy_hitters` - keys holding at least a given share of rows, from a
  sketch that keeps a bounded number of counters however many keys it sees.

All three keep a fixed-size state per group and partition, so a hot key or a
huge month costs no more memory than a small one.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.operators.frames import quoted

#: The frequent-items sketch is off by at most this many parts of the rows over the counters it tracks.
SKETCH_ERROR = 3.5


def approx_distinct_by(df: DataFrame, keys: Sequence[str], col: str, alias: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct count of ``col`` per group (relative std. error ``rsd``).

    Small counts are exact in practice: HyperLogLog++ switches to linear
    counting while most registers are empty.
    """
    return df.groupBy(*[quoted(k) for k in keys]).agg(
        F.approx_count_distinct(quoted(col), rsd=rsd).cast("bigint").alias(alias)
    )


def approx_quantiles_by(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    probs: Sequence[float],
    names: Sequence[str],
    accuracy: int = 10_000,
) -> DataFrame:
    """Approximate quantiles of ``value`` per group, each an actual input value.

    The rank error is at most ``n / accuracy`` for a group of ``n`` rows.
    """
    q = F.percentile_approx(value, list(probs), accuracy).alias("_q")
    out = df.groupBy(*[quoted(k) for k in keys]).agg(q)
    return out.select(*[quoted(k) for k in keys], *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def heavy_hitters(
    df: DataFrame,
    key: str,
    support: float = 0.01,
    error: float = 0.0005,
    alias: str = "Lines_Estimate",
) -> DataFrame:
    """Keys whose row share is at least ``support``, with estimated row counts.

    One bounded sketch counts frequent keys, NULL among them.  An estimate
    overcounts by at most ``error * N``, so every key with share >= ``support``
    is returned and no key with share below ``support - error`` is.
    """
    tracked = math.ceil(SKETCH_ERROR / error)
    most = math.floor(1 / (support - error)) + 1
    top = df.agg(F.count(F.lit(1)).alias("_n"), F.call_function("approx_top_k", quoted(key), F.lit(most), F.lit(tracked)).alias("_top"))
    return top.select("_n", F.inline("_top")).where(F.col("count") >= F.lit(support) * F.col("_n")).select(
        F.col("item").alias(key), F.col("count").cast("bigint").alias(alias)
    )
