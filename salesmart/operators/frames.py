"""Projections, filters and the semi-join used by the reports.

All of these are narrow (no shuffle) except ``keep_keys_in``, whose key side
is expected to be small and bounded; see its docstring.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quoted(name: str) -> Column:
    """Column reference that tolerates spaces and dots in the name."""
    return F.col("`" + name.replace("`", "``") + "`")


def normalize_header(name: str) -> str:
    """Trim, lower-case and turn each space or hyphen into ``_``."""
    return re.sub(r"[ \-]", "_", name.strip().lower())


def normalize_headers(df: DataFrame) -> DataFrame:
    """Rename every column with :func:`normalize_header`.

    Raises ``ValueError`` if two columns collide once normalized.
    """
    names = [normalize_header(c) for c in df.columns]
    seen: dict[str, str] = {}
    for raw, new in zip(df.columns, names):
        if new in seen:
            raise ValueError(f"columns {seen[new]!r} and {raw!r} both normalize to {new!r}")
        seen[new] = raw
    return df.toDF(*names)


def select_required(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Keep the listed columns in the given order; a missing one is an error."""
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"required columns missing: {missing}; present: {df.columns}")
    return df.select(*[quoted(c) for c in cols])


def convert_columns(
    df: DataFrame,
    keys: Sequence[str],
    targets: Iterable[str],
    fn: Callable[[Column], Column],
) -> DataFrame:
    """Put ``keys`` first, convert the ``targets`` present with ``fn``, pass the rest.

    One projection built from ``df.columns``; unlisted columns keep their
    position after the keys.
    """
    targets = set(targets)
    rest = [c for c in df.columns if c not in keys]
    return df.select(
        *[quoted(k) for k in keys],
        *[fn(quoted(c)).alias(c) if c in targets else quoted(c) for c in rest],
    )


def require_not_null(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop a row if any listed column is NULL."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & quoted(c).isNotNull()
    return df.where(cond)


def keep_matching(df: DataFrame, col: str, regex: str) -> DataFrame:
    """Keep rows whose text matches ``regex`` (Java dialect); NULLs go."""
    return df.where(quoted(col).rlike(regex))


def exclude_value(df: DataFrame, col: str, value: str = "Unknown") -> DataFrame:
    """Drop rows holding a placeholder value; NULLs are dropped too."""
    return df.where(quoted(col) != F.lit(value))


def search(df: DataFrame, col: str, pattern: str | None) -> DataFrame:
    """Unanchored, case-insensitive regular-expression search on one column.

    Case folding is Unicode-aware.  NULLs never match; an empty pattern keeps
    every row.  An invalid pattern raises when the plan runs.
    """
    if not pattern:
        return df
    return df.where(quoted(col).rlike("(?iu)" + pattern))


def keep_keys_in(df: DataFrame, keys: DataFrame, on: str | Sequence[str], *, small: bool = False) -> DataFrame:
    """Equi semi-join: keep rows of ``df`` whose key appears in ``keys``.

    ``small=True`` broadcasts the key side; pass it only when the key side has
    a proven size bound (for example the output of a top-k).  Otherwise the
    planner chooses, with adaptive execution converting to a broadcast when
    the measured size allows.
    """
    right = F.broadcast(keys) if small else keys
    return df.join(right, on=on, how="left_semi")
