"""Connected components of a link table, with every step distributed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.storage import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Label each node of the links ``(a, b)`` with the smallest node it is connected to.

    Every step takes the smallest label among a node and its neighbours and
    then follows that label to its own, so labels travel twice as far each
    time.  Returns ``node`` and ``label``; nodes without links are not listed.
    """
    both = links.where("a <> b").select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("l"))
    both = materialize(both.select("l.*").distinct(), "links")
    labels = both.groupBy(F.col("a").alias("node")).agg(F.least(F.first("a"), F.min("b")).alias("label"))
    labels = materialize(labels, "labels")
    while True:
        near = both.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("label").alias("near"))
        closer = labels.join(near, "node").select("node", F.col("label").alias("old"), F.least("label", "near").alias("label"))
        ahead = labels.select(F.col("node").alias("label"), F.col("label").alias("ahead"))
        jumped = closer.join(ahead, "label").select("node", "old", F.least("label", "ahead").alias("label"))
        step = materialize(jumped, "labels")
        labels = step.drop("old")
        if step.where("label <> old").isEmpty():
            return labels
