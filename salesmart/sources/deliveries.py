"""Folders of delivered files, each with its own header.

Spark reads a folder by the header of one of its files.  Where a partner
reorders, renames or leaves out columns in some files, that binds values to the
wrong column or reads a missing one as NULL.  These functions look at every
header first: files with equal headers are then read together.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators.frames import normalize_header
from salesmart.sources.files import read_csv_text

#: Headers read at a time.
READERS = 16


@dataclass(frozen=True)
class DeliveredFile:
    """One file: its path, the id its rows carry, and its header as written."""

    path: str
    delivery: str
    header: tuple[str, ...]

    def problem(self, required: Sequence[str]) -> str | None:
        """Why the file cannot be read by name: required columns that it lacks or names twice."""
        names = [normalize_header(c) for c in self.header]
        missing = [c for c in required if c not in names]
        twice = sorted({c for c in names if names.count(c) > 1})
        if missing:
            return "missing: " + ", ".join(missing)
        return "named twice: " + ", ".join(twice) if twice else None


def delivery_id() -> Column:
    """Tells deliveries apart by path, size and time; a file that was replaced is a new one."""
    parts = ["file_path", "file_size", "file_modification_time"]
    return F.sha2(F.concat_ws("|", *[F.col(f"_metadata.{p}").cast("string") for p in parts]), 256)


def _read(spark: SparkSession, paths: list[str], file_format: str) -> DataFrame:
    return read_csv_text(spark, paths, line_breaks=True) if file_format == "csv" else spark.read.parquet(*paths)


def _header(spark: SparkSession, path: str, file_format: str) -> tuple[str, ...]:
    """The column names of one file as written; those of CSV are its first record, as Spark renames repeated ones."""
    if file_format != "csv":
        return tuple(spark.read.parquet(path).columns)
    first = spark.read.option("escape", '"').option("multiLine", True).csv(path).first()
    return tuple(name or "" for name in first or ())


def list_deliveries(spark: SparkSession, folder: str, file_format: str = "csv", known: DataFrame | None = None) -> list[DeliveredFile]:
    """The files under ``folder`` with their headers, without those whose ``delivery`` is in ``known``."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    files = files.select("path", delivery_id().alias("delivery"))
    if known is not None:
        files = files.join(known.select("delivery"), "delivery", "left_anti")
    found = [(row["path"], row["delivery"]) for row in files.select("path", "delivery").collect()]
    with ThreadPoolExecutor(READERS) as pool:
        headers = pool.map(lambda file: _header(spark, file[0], file_format), found)
        return [DeliveredFile(path, delivery, header) for (path, delivery), header in zip(found, headers)]


def read_by_header(spark: SparkSession, files: Sequence[DeliveredFile], file_format: str = "csv") -> list[DataFrame]:
    """One frame for each different header, its rows marked with their ``delivery``."""
    groups: dict[tuple[str, ...], list[str]] = {}
    for file in files:
        groups.setdefault(file.header, []).append(file.path)
    return [_read(spark, paths, file_format).withColumn("delivery", delivery_id()) for paths in groups.values()]


def require_in_every_file(spark: SparkSession, path: str, required: Sequence[str], file_format: str) -> None:
    """Raise ``ValueError`` naming the files under ``path`` that lack a required column."""
    problems = [f"{f.path} ({problem})" for f in list_deliveries(spark, path, file_format) if (problem := f.problem(required))]
    if problems:
        raise ValueError("unreadable deliveries: " + "; ".join(sorted(problems)))
