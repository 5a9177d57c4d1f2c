"""CSV and Parquet readers and writers."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from salesmart.operators.frames import quoted

# Text that the common pandas CSV reader treats as missing by default; the
# loader job reads the domestic feed with the same list.
NA_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
]


def read_csv_text(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType | None = None,
    *,
    line_breaks: bool = False,
) -> DataFrame:
    """Read CSV with a header, every column as text; empty fields are NULL.

    Quotes inside quoted fields are escaped by doubling them, as spreadsheet
    exports write them.  When several files are read, their headers must name
    the same columns in the same order, or the read fails instead of binding
    columns by position.  With ``line_breaks`` quoted values may span lines; each
    file is then read by one task.
    """
    reader = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("multiLine", line_breaks)
        .option("enforceSchema", False)
        .option("inferSchema", False)
    )
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def replace_na_tokens(df: DataFrame, tokens: Iterable[str] = NA_TOKENS) -> DataFrame:
    """Turn every cell equal to one of ``tokens`` (exact, case-sensitive) into NULL."""
    tokens = list(tokens)
    return df.select(
        *[F.when(quoted(c).isin(tokens), F.lit(None)).otherwise(quoted(c)).alias(c) for c in df.columns]
    )


def read_csv_na(spark: SparkSession, path: str | list[str], tokens: Iterable[str] = NA_TOKENS) -> DataFrame:
    """Read CSV as text and treat the missing-value tokens as NULL too."""
    return replace_na_tokens(read_csv_text(spark, path), tokens)


def sample_csv(spark: SparkSession, path: str, n: int = 100) -> DataFrame:
    """A typed preview: column types inferred from the text, ``n`` rows."""
    return (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("inferSchema", True)
        .csv(path)
        .limit(n)
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write a table as CSV with a header, replacing earlier content.

    Leading and trailing spaces are kept (Spark's CSV writer trims them by
    default), so text such as ``'Shipped '`` reads back unchanged.
    """
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def write_parquet(df: DataFrame, path: str) -> None:
    """Write a table as a Parquet folder, replacing earlier content."""
    df.write.mode("overwrite").parquet(path)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet folder written by :func:`write_parquet`."""
    return spark.read.parquet(path)


def row_count(spark: SparkSession, path: str, label_col: str, label: str) -> DataFrame:
    """One row (label, row_count) counting a written Parquet folder, lazily."""
    return (
        spark.read.parquet(path)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(label).alias(label_col), "row_count")
    )
