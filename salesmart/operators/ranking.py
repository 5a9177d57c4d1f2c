"""Global ranking without funnelling every row through one task.

A window with ``orderBy`` but no ``partitionBy`` moves the whole input to a
single partition.  :func:`dense_rank_desc` instead cuts the value range into
buckets at approximate quantiles (a small driver-side list of cut points),
ranks the distinct values inside each bucket in parallel, and adds to each
bucket the number of distinct values in the buckets above it.  The bucket is
a pure function of the value (a binary search over the cut points), so
recomputing any part of the plan gives the same buckets, and the rank stays
exact whatever the cut points are.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.operators.frames import quoted
from salesmart.session import checkpoint_root


def dense_rank_desc(
    df: DataFrame,
    value: str,
    rank_col: str = "rank_no",
    buckets: int | None = None,
) -> DataFrame:
    """Add ``rank_col``: dense rank of ``value`` in descending order (1 = largest).

    Equal values share a rank and the next distinct value gets the next
    integer.  Rows with a NULL value get a NULL rank.
    """
    spark = df.sparkSession
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    distinct = (
        df.select(quoted(value).alias("_v"))
        .where(F.col("_v").isNotNull())
        .distinct()
        .withColumn("_d", F.col("_v").cast("double"))
    )
    cuts: list[float] = []
    if n > 1:
        probs = [i / n for i in range(1, n)]
        cuts = sorted(set(distinct.approxQuantile("_d", probs, 0.001)))
    splits = [float("-inf"), *cuts, float("inf")]
    if len(splits) < 3:
        splits = [float("-inf"), 0.0, float("inf")]
    bucketed = Bucketizer(splits=splits, inputCol="_d", outputCol="_b").transform(distinct)
    local = bucketed.withColumn("_local", F.dense_rank().over(Window.partitionBy("_b").orderBy(F.col("_v").desc())))
    sizes = bucketed.groupBy("_b").agg(F.count(F.lit(1)).alias("_n"))
    # At most ``n`` rows: one per bucket, so this running total is tiny.
    above = Window.orderBy(F.col("_b").desc()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_b", F.sum("_n").over(above).alias("_off"))
    ranks = local.join(F.broadcast(offsets), "_b").select(
        "_v", (F.coalesce(F.col("_off"), F.lit(0)) + F.col("_local")).cast("int").alias(rank_col)
    )
    return df.join(ranks, quoted(value) == ranks["_v"], "left").drop("_v")


def number_rows(df: DataFrame, name: str) -> DataFrame:
    """Add ``name``: consecutive whole numbers from 0, given out by all partitions at once.

    The rows are checkpointed first, so that a repeated task cannot number them anew.
    """
    checkpoint_root(df.sparkSession)
    placed = df.withColumn("_place", F.monotonically_increasing_id()).checkpoint()
    # Spark's ids hold the partition above the lowest 33 bits and the row within it below.
    placed = placed.withColumns({"_part": F.shiftright("_place", 33), "_row": F.col("_place").bitwiseAND((1 << 33) - 1)})
    sizes = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition.
    before = F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")
    return placed.join(F.broadcast(sizes.select("_part", before.alias("_before"))), "_part").select(
        *map(quoted, df.columns), (F.col("_before") + F.col("_row")).alias(name)
    )
