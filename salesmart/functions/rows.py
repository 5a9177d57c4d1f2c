"""Row-wise extremes across several numeric columns (one value per row)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _cols(names: Sequence[str]) -> list[Column]:
    return [F.col(f"`{n}`") for n in names]


def row_max(names: Sequence[str]) -> Column:
    """Largest non-NULL value across the columns; NULL only if all are."""
    return F.greatest(*_cols(names))


def row_min(names: Sequence[str]) -> Column:
    """Smallest non-NULL value across the columns; NULL only if all are."""
    return F.least(*_cols(names))


def row_spread(names: Sequence[str]) -> Column:
    """Maximum minus minimum; 0 when a single value is present."""
    return row_max(names) - row_min(names)


def _first_equal(names: Sequence[str], extreme: Column) -> Column:
    return F.coalesce(*[F.when(F.col(f"`{n}`") == extreme, F.lit(n)) for n in names])


def row_argmax(names: Sequence[str]) -> Column:
    """Name of the first column holding the row maximum; NULL if all are NULL.

    Ties go to the column listed first.
    """
    return _first_equal(names, row_max(names))


def row_argmin(names: Sequence[str]) -> Column:
    """Name of the first column holding the row minimum; NULL if all are NULL."""
    return _first_equal(names, row_min(names))
