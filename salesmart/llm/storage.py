"""Reading text tables and writing intermediate results that outlive an executor."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.session import scratch_path

#: Whether Spark drops a query's shuffle files when it ends, not whenever the driver next collects its garbage.
DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def materialize(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` to the shared scratch folder and read it back.

    The plan behind it runs once, however often the result is used, and a lost
    executor cannot take the result with it.  So nothing needs the shuffle
    files of the write once it is over, and Spark drops them then.
    """
    spark = frame.sparkSession
    path = scratch_path(spark, name)
    before = spark.conf.get(DROP_SHUFFLES, None)
    spark.conf.set(DROP_SHUFFLES, "true")
    try:
        frame.write.parquet(path)
    finally:
        spark.conf.unset(DROP_SHUFFLES) if before is None else spark.conf.set(DROP_SHUFFLES, before)
    return spark.read.schema(frame.schema).parquet(path)


def document_key(id_column: str = "doc_id", text_column: str = "text"):
    """A join key that tells documents apart even where ids repeat or are null.

    Rows with equal id and equal text get equal keys, which is harmless: every
    result here depends on nothing else.
    """
    return F.struct(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("hash"))
