"""Tables in the session catalog: validated names, staged replacement, appends.

A replacement is staged: the rows are first written to a new table with a
unique name, and only when that write has completed is the target dropped
and the staged table renamed to it.  A load stopped at any point leaves the
previous target untouched (or, between the drop and the rename, absent), so
readers never see a mix of old and new rows; running the load again
produces the same table.

With ``location`` the tables are external: their files live in fresh
folders under that root, dropping the old target only forgets it, and no
data is ever deleted here.  Without it they are managed tables in the
session's warehouse.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from salesmart.sources.jdbc import validate_table_name


def table_exists(spark: SparkSession, name: str) -> bool:
    """Whether the catalog holds table ``name`` (validated first)."""
    return spark.catalog.tableExists(validate_table_name(name))


def _create(df: DataFrame, name: str, location: str | None) -> None:
    writer = df.write.mode("errorifexists").format("parquet")
    if location is not None:
        writer = writer.option("path", f"{location.rstrip('/')}/{name.replace('.', '_')}-{uuid.uuid4().hex[:12]}")
    writer.saveAsTable(name)


def staged_replace(spark: SparkSession, df: DataFrame, name: str, location: str | None = None) -> DataFrame:
    """Replace table ``name`` with the rows of ``df``, publishing only when complete."""
    validate_table_name(name)
    short = name.split(".")[-1]
    staging = f"{short}__staging_{uuid.uuid4().hex[:12]}"
    if "." in name:
        staging = f"{name.rsplit('.', 1)[0]}.{staging}"
    _create(df, staging, location)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"ALTER TABLE {staging} RENAME TO {short}")
    return spark.table(name)


def append_rows(spark: SparkSession, df: DataFrame, name: str, location: str | None = None) -> DataFrame:
    """Create table ``name`` from ``df`` when absent, else append its rows."""
    validate_table_name(name)
    if spark.catalog.tableExists(name):
        df.write.mode("append").insertInto(name)
    else:
        _create(df, name, location)
    return spark.table(name)
