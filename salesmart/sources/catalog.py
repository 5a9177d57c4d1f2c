"""Named views so SQL can query the cleaned tables and derived reports."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def register_views(tables: Mapping[str, DataFrame]) -> None:
    """Register each DataFrame as a session temporary view under its key."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def define_view(spark: SparkSession, name: str, query: str) -> DataFrame:
    """Save a SQL query as a temporary view that later queries can use."""
    df = spark.sql(query)
    df.createOrReplaceTempView(name)
    return df
