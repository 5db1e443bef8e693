"""Whitening of embeddings: uncorrelated components of equal variance.

The tasks sum up vectors and, in a second pass, the products of their
deviations from the mean; only these sums reach the driver, whose size depends
on the number of dimensions alone.  There, Householder reflections make the
covariance tridiagonal, bisection by Sturm counts finds the leading
eigenvalues, and inverse iteration their vectors, kept orthogonal where
eigenvalues lie close together.  The projection goes back to the tasks, which
apply it to each vector where it is read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aspectra.llm.rows import map_rows

#: Eigenvalues below this part of the largest one are rounding errors.
NO_VARIANCE = 1e-13
#: Eigenvalues closer than this part of the matrix norm share a cluster.
CLUSTER = 1e-3


@dataclass
class Whitening:
    """Mean and leading components of a set of vectors.

    ``components`` has one column per component; ``values`` are their
    variances, ``total`` is that of all dimensions together.
    """

    n: int
    sums: np.ndarray
    values: np.ndarray
    components: np.ndarray
    total: float
    identity_error: float


def usable(vector: Column) -> Column:
    """Whether a vector has entries, all of them finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def fit_whitening(vectors: DataFrame, components: int = 32, *, vector_col: str = "vector") -> Whitening | None:
    """Fit to all usable vectors; ``None`` if there are none.

    If vectors differ in length, those of the most common one count (the
    longer one of two).  Components without variance are left out.
    """
    rows = vectors.where(usable(F.col(vector_col))).select(F.col(vector_col).alias("vector"))
    whole = dict(rows.dtypes)["vector"] in ("array<bigint>", "array<int>", "array<smallint>", "array<tinyint>")
    kind = "long" if whole else "double"

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, list] = {}
        for batch in batches:
            for size, group in batch["vector"].groupby(batch["vector"].map(len)):
                found = sums.setdefault(size, [0, 0])
                found[0] += len(group)
                found[1] = found[1] + np.stack(group).sum(axis=0)
        yield pd.DataFrame([(size, n, total) for size, (n, total) in sums.items()], columns=["size", "n", "sums"])

    added = (
        rows.mapInPandas(add_up, f"size int, n long, sums array<{kind}>")
        .select("size", "n", F.posexplode("sums").alias("i", "sum"))
        .groupBy("size", "i").agg(F.sum("n").alias("n"), F.sum("sum").alias("sum"))
    )
    found = added.toPandas()  # one short row for each dimension
    if found.empty:
        return None
    n, size = max(zip(found["n"].tolist(), found["size"].tolist()))
    sums = found[found["size"] == size].sort_values("i")["sum"].to_numpy()

    def multiply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        products = np.zeros((size, size))
        for batch in batches:
            away = deviations(np.stack(batch["vector"]), n, sums) / n
            products += away.T @ away
        yield pd.DataFrame({"i": range(size), "products": list(products)})

    summed = (
        rows.where(F.size("vector") == size).mapInPandas(multiply, "i int, products array<double>")
        .select("i", F.posexplode("products").alias("j", "product"))
        .groupBy("i", "j").agg(F.sum("product").alias("product"))
    ).toPandas()
    covariance = np.zeros((size, size))
    covariance[summed["i"], summed["j"]] = summed["product"] / n
    covariance = (covariance + covariance.T) / 2
    values, vectors_found = leading_eigenvectors(covariance, min(components, size))
    scaled = vectors_found / np.sqrt(values)
    # Whitening is linear, so the covariance of its results follows from that of the vectors.
    error = np.abs(scaled.T @ covariance @ scaled - np.eye(len(values))).max(initial=0.0)
    return Whitening(n, sums, values, vectors_found, float(np.trace(covariance)), float(error))


def deviations(vectors: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """``n`` times the difference of each vector from the mean: exact for whole numbers."""
    return n * vectors - sums


def squared_length(rows: np.ndarray) -> pd.array:
    """The sum of squares of each row as a whole number, missing where a long can't hold it."""
    about = (rows.astype(float) ** 2).sum(axis=1)
    fits = about < 2.0**63
    exact = (rows * rows).sum(axis=1) if rows.dtype.kind == "i" else np.where(fits, about.round(), 0)
    out = pd.array(exact.astype(np.int64), dtype="Int64")
    out[~fits] = pd.NA
    return out


def whiten(vectors: DataFrame, components: int = 32, *, id_col: str = "vec_id",
           vector_col: str = "vector") -> DataFrame:
    """One row per usable vector and component, numbered from 1 by falling variance.

    ``whitened`` is the vector's value in the component, with mean 0 and
    variance 1 over all rows; ``explained`` is the component's share of the
    variance.  ``n`` is the number of vectors, and ``deviation`` the squared
    distance of the vector from the mean times ``n`` squared: exact for whole
    numbers, null where a long can't hold it.  ``identity_error`` tells how far
    the covariance of the results is from the identity.

    Vectors that are null or empty, have null or non-finite entries, or don't
    have the common length are left out.  Without any vector, or if all are
    equal, there are no rows.  Ids can be null or repeat; other columns are
    ignored.
    """
    fit = fit_whitening(vectors, components, vector_col=vector_col)
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    size = 0 if fit is None else len(fit.sums)
    n = 1 if fit is None else fit.n
    sent = vectors.sparkSession.sparkContext.broadcast(fit)  # at most dimensions x components numbers

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fit = sent.value
        if fit is None:
            return
        scaled = fit.components / np.sqrt(fit.values)
        for batch in batches:
            if len(batch):
                away = deviations(np.stack(batch["vector"]), fit.n, fit.sums)
                yield pd.DataFrame({"id": batch["id"], "whitened": list((away / fit.n) @ scaled),
                                    "deviation": squared_length(away)})

    usable_rows = rows.where(usable(F.col("vector")) & (F.size("vector") == size))
    shares = F.lit([] if fit is None else (fit.values / fit.total).tolist()).cast("array<double>")
    return map_rows(usable_rows, project, "whitened array<double>, deviation long").select(
        "id", "deviation", F.posexplode("whitened").alias("place", "whitened")
    ).select(
        F.col("id").alias(id_col), (F.col("place") + 1).alias("component"), F.lit(n).cast("long").alias("n"),
        "deviation", "whitened", F.get(shares, F.col("place")).alias("explained"),
        F.lit(0.0 if fit is None else fit.identity_error).alias("identity_error"))


# -- eigenvectors of a symmetric matrix ------------------------------------------------------

def leading_eigenvectors(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues above rounding errors, falling, and their vectors as columns."""
    diagonal, beside, basis = tridiagonal(matrix)
    values = bisected(diagonal, beside, k)
    values = values[values > NO_VARIANCE * max(values[0], 0) if len(values) else []]
    if not len(values) or values[0] <= 0:
        return np.zeros(0), np.zeros((len(matrix), 0))
    vectors = basis @ inverse_iteration(diagonal, beside, values)
    return (vectors * (matrix @ vectors)).sum(axis=0), vectors


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a similar tridiagonal matrix, and the basis that leads there.

    Each Householder reflection clears one column below the off-diagonal.
    """
    a, size = matrix.astype(float).copy(), len(matrix)
    basis = np.eye(size)
    for i in range(size - 2):
        v = a[i + 1:, i].copy()
        length = np.linalg.norm(v)
        if length == 0:
            continue
        v[0] += np.copysign(length, v[0])
        v /= np.linalg.norm(v)
        a[i + 1:] -= 2 * np.outer(v, v @ a[i + 1:])
        a[:, i + 1:] -= 2 * np.outer(a[:, i + 1:] @ v, v)
        basis[:, i + 1:] -= 2 * np.outer(basis[:, i + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, -1).copy(), basis


def bisected(diagonal: np.ndarray, beside: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` largest eigenvalues of a tridiagonal matrix, all halved in at once.

    The signs of a Sturm sequence count how many eigenvalues lie below a number.
    """
    reach = np.abs(np.append(beside, 0)) + np.abs(np.append(0, beside))
    low = np.full(k, (diagonal - reach).min(initial=0.0))
    high = np.full(k, (diagonal + reach).max(initial=0.0))
    least = np.finfo(float).tiny ** 0.5 + np.finfo(float).eps ** 2 * max(np.abs(low).max(), np.abs(high).max())
    below = len(diagonal) - 1 - np.arange(k)  # eigenvalues that are smaller than the wanted one
    squares = np.append(0, beside**2)
    for _ in range(120):
        middle = (low + high) / 2
        count, pivot = np.zeros(k, int), np.ones(k)
        for d, b in zip(diagonal, squares):
            pivot = d - middle - b / pivot
            pivot[np.abs(pivot) < least] = -least
            count += pivot < 0
        above = count <= below
        low, high = np.where(above, middle, low), np.where(above, high, middle)
    return (low + high) / 2


def inverse_iteration(diagonal: np.ndarray, beside: np.ndarray, values: np.ndarray, rounds: int = 5) -> np.ndarray:
    """Unit eigenvectors of a tridiagonal matrix, one column for each of the falling ``values``."""
    size, k = len(diagonal), len(values)
    norm = np.abs(diagonal).max() + 2 * np.abs(beside).max(initial=0.0)
    vectors = np.random.default_rng(1).normal(size=(size, k))
    # Equal eigenvalues are moved apart a little, so that their systems differ.
    shifts = values - np.arange(k) * np.finfo(float).eps * norm
    for _ in range(rounds):
        vectors = solve_shifted(diagonal, beside, shifts, vectors, np.finfo(float).eps * norm)
        vectors /= np.linalg.norm(vectors, axis=0)
        start = 0
        for j in range(k):
            if j and values[j - 1] - values[j] > CLUSTER * norm:
                start = j
            for _ in range(2):
                vectors[:, j] -= vectors[:, start:j] @ (vectors[:, start:j].T @ vectors[:, j])
            vectors[:, j] /= np.linalg.norm(vectors[:, j])
    return vectors


def solve_shifted(diagonal: np.ndarray, beside: np.ndarray, shifts: np.ndarray, right: np.ndarray,
                  least: float) -> np.ndarray:
    """Solve (T - shift) x = right for each shift and column, by elimination with row exchanges."""
    size, k = right.shape
    x = right.copy()
    # Rows of the triangular factor: the diagonal and the two places right of it.
    upper = np.zeros((3, size, k))
    here = [diagonal[0] - shifts, np.full(k, beside[0]) if size > 1 else np.zeros(k), np.zeros(k)]
    for i in range(size - 1):
        after = beside[i + 1] if i + 2 < size else 0.0
        below = [np.full(k, beside[i]), diagonal[i + 1] - shifts, np.full(k, after)]
        swap = np.abs(below[0]) > np.abs(here[0])
        top = [np.where(swap, b, h) for b, h in zip(below, here)]
        rest = [np.where(swap, h, b) for b, h in zip(below, here)]
        top[0] = np.where(np.abs(top[0]) < least, least, top[0])
        factor = rest[0] / top[0]
        upper[:, i] = top
        first, second = np.where(swap, x[i + 1], x[i]), np.where(swap, x[i], x[i + 1])
        x[i], x[i + 1] = first, second - factor * first
        here = [rest[1] - factor * top[1], rest[2] - factor * top[2], np.zeros(k)]
    upper[0, -1] = np.where(np.abs(here[0]) < least, least, here[0])
    for i in range(size - 1, -1, -1):
        for step in (1, 2):
            if i + step < size:
                x[i] -= upper[step, i] * x[i + step]
        x[i] /= upper[0, i]
    return x
