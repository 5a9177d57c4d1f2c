"""Loading tables into a database over JDBC.

Spark's JDBC writer creates the table from the DataFrame's types.  Writes are
batched (``batchsize``) and the number of concurrent connections is capped by
repartitioning to ``max_connections`` before the write.  The table name is
validated before anything is written, because the writer puts it into SQL
text as given.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame

_IDENTIFIER = re.compile(r"[A-Za-z_][A-Za-z0-9_]*(\.[A-Za-z_][A-Za-z0-9_]*)?")


def validate_table_name(name: str) -> str:
    """Return ``name`` if it is a plain (optionally schema-qualified) identifier, else raise."""
    if not isinstance(name, str) or not _IDENTIFIER.fullmatch(name):
        raise ValueError(f"not a plain table identifier: {name!r}")
    return name


def _write(df: DataFrame, url: str, table: str, mode: str, properties: Mapping[str, str] | None,
           batch_size: int, max_connections: int | None) -> None:
    validate_table_name(table)
    if max_connections is not None and df.rdd.getNumPartitions() > max_connections:
        df = df.repartition(max_connections)  # a shuffle, so that only the writing is limited
    df.write.option("batchsize", batch_size).jdbc(url, table, mode=mode, properties=dict(properties or {}))


def replace_jdbc_table(
    df: DataFrame,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    batch_size: int = 10_000,
    max_connections: int | None = 16,
) -> None:
    """Drop the table if present, recreate it from the frame's types and load every row.

    A rerun gives the same table.  The database sees the drop before the
    load, like any JDBC overwrite; use :func:`salesmart.sources.tables.staged_replace`
    where readers must never see a partial table.
    """
    _write(df, url, table, "overwrite", properties, batch_size, max_connections)


def append_jdbc_table(
    df: DataFrame,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    batch_size: int = 10_000,
    max_connections: int | None = 16,
) -> None:
    """Create the table if absent and append every row; a rerun appends again."""
    _write(df, url, table, "append", properties, batch_size, max_connections)
