"""Whitened embeddings: uncorrelated components of unit variance, the widest first.

Spark sums the vectors and their products; what remains is one covariance of
the size of a vector squared, whatever the number of vectors.  Its leading
eigenvalues are found by slicing the spectrum.  The signs in the LDL^T
factorization of the covariance less a shift tell how many eigenvalues lie
below that shift, so halving intervals isolates the eigenvalue of each number.
Rayleigh quotient iteration then finds it with its vector, and the same counts
certify that it has the number it was sought for.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.storage import materialize

COMPONENTS = 32
#: Vectors are read on a grid of so many steps to one, so that their sums are exact in any order.
GRID = 64
#: Entries from here on have no place on the grid and count as infinite.
LARGEST = 2.0**40


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a tridiagonal matrix with the eigenvalues of a symmetric one."""
    work = matrix.copy()
    for k in range(len(work) - 2):
        mirror = work[k + 1 :, k].copy()
        mirror[0] += np.copysign(np.linalg.norm(mirror), mirror[0])
        length = np.linalg.norm(mirror)
        if length == 0:
            continue
        mirror /= length
        work[k + 1 :] -= 2 * np.outer(mirror, mirror @ work[k + 1 :])
        work[:, k + 1 :] -= 2 * np.outer(work[:, k + 1 :] @ mirror, mirror)
    return np.diag(work).copy(), np.diag(work, -1).copy()


def count_above(diagonal: np.ndarray, beside: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    """How many eigenvalues lie above each shift: the positive pivots of LDL^T of the shifted matrix."""
    tiny = np.finfo(float).eps * max(np.abs(diagonal).max(), np.abs(beside).max(initial=0), 1e-300)
    pivot = np.full(len(shifts), np.inf)
    above = np.zeros(len(shifts), int)
    for entry, side in zip(diagonal, np.r_[0.0, beside]):
        pivot = entry - shifts - side * side / pivot
        pivot = np.where(np.abs(pivot) < tiny, -tiny, pivot)
        above += pivot > 0
    return above


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a covariance, falling, and their unit vectors as columns.

    Eigenvalues that are zero to double precision are left out.  Equal ones get
    some orthogonal vectors of their common space.
    """
    size = len(matrix)
    reach = np.abs(matrix).sum(axis=1).max(initial=0)
    if reach == 0:
        return np.empty(0), np.empty((size, 0))
    diagonal, beside = tridiagonal(matrix)
    precision = 4 * size * np.finfo(float).eps * reach
    count = min(count, int(count_above(diagonal, beside, np.array([precision]))[0]))
    number = np.arange(1, count + 1)
    low, high = np.zeros(count), np.full(count, reach * (1 + 1e-12))
    while True:
        # An interval is narrow enough once none of its width to either side holds another eigenvalue.
        width = high - low
        alone = (count_above(diagonal, beside, low - width) == number) & (count_above(diagonal, beside, high + width) == number - 1)
        narrow = alone | (width <= precision)
        if narrow.all():
            break
        middle = (low + high) / 2
        inside = count_above(diagonal, beside, middle) >= number
        low, high = np.where(~narrow & inside, middle, low), np.where(~narrow & ~inside, middle, high)

    values, vectors = np.empty(count), np.empty((size, count))
    starts = np.random.default_rng(1).standard_normal((count, size))
    for k in range(count):
        values[k], vectors[:, k] = _rayleigh(matrix, vectors[:, :k], starts[k], low[k], high[k], precision)
    order = np.argsort(-values, kind="stable")
    values, vectors = values[order], vectors[:, order]
    if (count_above(diagonal, beside, values + precision) >= number).any() or (count_above(diagonal, beside, values - precision) < number).any():
        raise ArithmeticError("an eigenvalue does not have the number it was sought for")
    return values, vectors


def _rayleigh(matrix, found, vector, low, high, precision):
    """The eigenpair in an interval, orthogonal to those found before."""
    size = len(matrix)
    shift, width = (low + high) / 2, high - low
    for _ in range(60):
        for nudge in (0, precision / size):
            try:
                vector = np.linalg.solve(matrix - (shift + nudge) * np.eye(size), vector)
                break
            except np.linalg.LinAlgError:
                continue
        vector = vector / np.linalg.norm(vector)
        for _ in range(2):
            vector = vector - found @ (found.T @ vector)
            vector /= np.linalg.norm(vector)
        value = vector @ matrix @ vector
        error = np.linalg.norm(matrix @ vector - value * vector)
        if error <= precision / 4:
            break
        # An eigenvalue lies within the error of the quotient: as soon as it must be the one sought, the quotient is the next shift.
        if low - width <= value - error and value + error <= high + width:
            shift = value
    return value, vector


def _on_grid(vectors: pd.Series) -> np.ndarray:
    return np.floor(np.stack(vectors.to_numpy()).astype(float) * GRID)


def _moments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Exact sums of all products of two entries, for each length of vector; entry 0 is always one."""
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for length, vectors in batch["vector"].groupby(batch["vector"].map(len)):
            entries = np.c_[np.ones(len(vectors)), _on_grid(vectors)]
            rows = int(2**53 // np.abs(entries).max() ** 2)
            if rows:
                parts = (entries[i : i + rows] for i in range(0, len(entries), rows))
                total = sum((part.T @ part).astype(np.int64).astype(object) for part in parts)
            else:
                whole = entries.astype(np.int64).astype(object)
                total = whole.T.dot(whole)
            totals[length] = totals.get(length, 0) + total
    for length, total in totals.items():
        i, j = np.triu_indices(length + 1)
        yield pd.DataFrame({"length": length, "i": i, "j": j, "total": [Decimal(int(t)) for t in total[i, j]]})


def _usable(vector: Column) -> Column:
    return vector.isNotNull() & ~F.exists(vector, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) >= LARGEST))


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Project each vector ``embedding`` on the leading components of all, scaled to unit variance.

    Returns ``vec_id``, ``n`` (the number of vectors), ``deviation`` (the exact
    sum of squares of ``n`` times the grid entries less their sums),
    ``whitened`` (an array, component 1 first), ``explained`` (the share of the
    whole variance that each component has) and ``identity_error`` (how far the
    covariance of ``whitened`` is from the identity at most).

    A vector that is null or holds a null, a NaN or an infinity is left out, and
    so is one shorter than the longest, as it lacks entries.  Repeated rows
    count each time.  Components without variance are left out, so that equal
    vectors, or a single one, have empty arrays.  An empty table gives an empty
    result; other columns are ignored.
    """
    usable = vectors.where(_usable(F.col("embedding"))).select("vec_id", F.col("embedding").alias("vector"))
    sums = usable.select("vector").mapInPandas(_moments, "length int, i int, j int, total decimal(38,0)")
    sums = materialize(sums.groupBy("length", "i", "j").agg(F.sum("total").cast("decimal(38,0)").alias("total")), "moments")
    length = sums.agg(F.max("length")).first()[0] or 0
    # One row for each pair of entries: the size depends on the length of the vectors alone.
    total = np.zeros((length + 1, length + 1), object)
    for i, j, value in sums.where(F.col("length") == length).select("i", "j", "total").collect():
        total[i, j] = total[j, i] = int(value)

    n, sum_of = total[0, 0], total[0, 1:]
    covariance = np.zeros((length, length))
    if n:
        # Whole numbers lose nothing when they are centred after multiplying.
        covariance = ((n * total[1:, 1:] - np.outer(sum_of, sum_of)) / (n * n)).astype(float)
    values, directions = leading_eigenpairs(covariance, components)
    scaled = directions / np.sqrt(values)
    error = float(np.abs(scaled.T @ covariance @ scaled - np.eye(len(values))).max(initial=0))
    explained = (values / np.trace(covariance)).tolist() if len(values) else []
    mean = (sum_of / max(n, 1)).astype(float)
    squares = int((sum_of * sum_of).sum())
    largest_sum = max((abs(s) for s in sum_of), default=0)

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if batch.empty:
                continue
            entries = _on_grid(batch["vector"])
            whole, sums_of = entries.astype(np.int64), sum_of
            peak = int(np.abs(whole).max(initial=0))
            if peak * max(peak, largest_sum) * length < 2**63:
                sums_of = sum_of.astype(np.int64)
            else:
                whole = whole.astype(object)
            own, shared = (whole * whole).sum(axis=1).tolist(), whole.dot(sums_of).tolist()
            deviation = [Decimal(n * n * a - 2 * n * b + squares) for a, b in zip(own, shared)]
            yield pd.DataFrame({"vec_id": batch["vec_id"], "deviation": deviation, "whitened": list((entries - mean) @ scaled)})

    id_type = vectors.schema["vec_id"].dataType.simpleString()
    fitted = usable.where(F.size("vector") == length)
    projected = fitted.mapInPandas(project, f"vec_id {id_type}, deviation decimal(38,0), whitened array<double>")
    shares = F.array(*map(F.lit, explained)).cast("array<double>")
    return projected.select(
        "vec_id", F.lit(n).cast("long").alias("n"), "deviation", "whitened", shares.alias("explained"), F.lit(error).alias("identity_error")
    )


def component_rows(whitened: DataFrame) -> DataFrame:
    """One row per vector and component, numbered from 1; a deviation beyond a long is null."""
    each = F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "c")
    return whitened.select("vec_id", "n", F.col("deviation").try_cast("long").alias("deviation"), "identity_error", each).select(
        "vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", "c.whitened", "c.explained", "identity_error"
    )
