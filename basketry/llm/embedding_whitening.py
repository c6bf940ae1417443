"""Whitening embeddings: principal components scaled to unit variance.

Entries are turned into whole numbers first, so that the sums behind the
covariance are exact and the same however the rows are spread over tasks.  One
pass over the vectors adds up their scatter, the components are found from it
(:mod:`basketry.llm.exact_spectrum`), and a second pass projects every vector.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.llm.exact_spectrum import largest_eigenpairs

#: Steps that one unit of an entry is divided into.
STEPS = 64
#: Partial sums that reach the driver; each has half the squared dimension of numbers.
PARTIAL_SUMS = 32


@dataclass(frozen=True)
class Whitening:
    """Components fitted to ``count`` vectors of whole numbers with sums ``sums``."""

    count: int
    sums: np.ndarray              # exact integers, one per dimension
    components: np.ndarray        # one unit column per component
    variances: np.ndarray         # falling
    explained: np.ndarray         # share of the total variance
    identity_error: float         # of the whitened vectors' covariance


def is_usable(vector: Column | str) -> Column:
    """The vector has entries, and all of them are finite and can be held in steps exactly."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    entry_fits = F.forall(vector, lambda c: F.coalesce(
        ~F.isnan(c) & (F.abs(c) < 2.0 ** 53 / STEPS), F.lit(False)))
    return F.coalesce((F.size(vector) > 0) & entry_fits, F.lit(False))


def _steps(column: pa.Array) -> np.ndarray:
    """Whole-number rows from a column of equally long vectors."""
    return np.floor(column.flatten().to_numpy(zero_copy_only=False)
                    .reshape(len(column), -1) * STEPS)


def _scatter(rows: np.ndarray) -> list[int]:
    """Count, sums and lower triangle of ``rows.T @ rows``, exactly."""
    d = rows.shape[1]
    largest = float(np.abs(rows).max())
    # Products of doubles are exact while no sum reaches 2 ** 53.
    block = int(2.0 ** 53 / max(largest, 1.0) ** 2)
    total = np.zeros((d, d), dtype=int).astype(object)
    if block == 0:
        rows, block = np.vectorize(int, otypes=[object])(rows), len(rows)
    for at in range(0, len(rows), block):
        part = rows[at:at + block]
        total = total + np.vectorize(int, otypes=[object])(part.T @ part)
    sums = np.vectorize(int, otypes=[object])(rows).sum(0)
    return [len(rows), *sums, *total[np.tril_indices(d)]]


def _add(batches: Iterator[pa.RecordBatch], sums_of) -> Iterator[pa.RecordBatch]:
    """One row per vector length: exact totals as text, whatever their size."""
    totals: dict[int, list[int]] = {}
    for batch in batches:
        for size, numbers in sums_of(batch):
            known = totals.get(size)
            totals[size] = numbers if known is None else [x + y for x, y in zip(known, numbers)]
    if totals:
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(totals), pa.int32()),
             pa.array([list(map(str, t)) for t in totals.values()], pa.list_(pa.string()))],
            names=["size", "totals"])


def _scatter_of_vectors(batch: pa.RecordBatch) -> Iterator[tuple[int, list[int]]]:
    sizes = batch.column(0).value_lengths().to_numpy()
    for size in np.unique(sizes):
        yield int(size), _scatter(_steps(batch.column(0).filter(pa.array(sizes == size))))


def _stored_sums(batch: pa.RecordBatch) -> Iterator[tuple[int, list[int]]]:
    for size, totals in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
        yield size, list(map(int, totals))


def fit_whitening(vectors: DataFrame, components: int = 32,
                  vector_column: str = "embedding") -> Whitening | None:
    """Fit up to ``components`` components to all usable vectors; ``None`` if there are none.

    Of vectors with different lengths, those of the most frequent length are
    fitted (the longer one of equally frequent lengths).  Components without
    variance don't exist, so constant or linearly dependent dimensions give
    fewer of them.
    """
    kind = "size int, totals array<string>"
    usable = vectors.filter(is_usable(vector_column)).select(
        F.col(vector_column).cast("array<double>"))
    rows = (usable.mapInArrow(lambda b: _add(b, _scatter_of_vectors), kind)
            .repartition(PARTIAL_SUMS)
            .mapInArrow(lambda b: _add(b, _stored_sums), kind).collect())
    by_size: dict[int, list[int]] = {}
    for size, totals in rows:
        numbers = list(map(int, totals))
        by_size[size] = [x + y for x, y in zip(by_size.get(size, [0] * len(numbers)), numbers)]
    if not by_size:
        return None
    d = max(by_size, key=lambda size: (by_size[size][0], size))
    n, sums = by_size[d][0], np.array(by_size[d][1:d + 1], object)
    products = np.zeros((d, d), dtype=int).astype(object)
    products[np.tril_indices(d)] = by_size[d][d + 1:]
    products = products + np.tril(products, -1).T
    # Equals the products of the centred vectors, times the count twice.
    scatter = n * products - np.outer(sums, sums)
    found = largest_eigenpairs(scatter, components)
    spread = np.sqrt(found.values)
    covariance = found.vectors.T @ scatter.astype(float) @ found.vectors / np.outer(spread, spread)
    error = np.abs(covariance - np.eye(len(spread))).max(initial=0.0)
    total = float(np.trace(scatter)) or 1.0
    return Whitening(n, sums, found.vectors, found.values / n / n, found.values / total, float(error))


def whiten(vectors: DataFrame, fitted: Whitening | None, id_column: str = "vec_id",
           vector_column: str = "embedding") -> DataFrame:
    """Project every usable vector on the fitted components, each scaled to unit variance.

    One row per vector that is not null, holds only finite entries and has the
    fitted length: the id, ``whitened`` (array of double, largest variance
    first) and ``deviation``, the exact sum over all dimensions of
    ``(count * x - sum of x) ** 2`` with ``x`` the entry in whole steps, as a
    decimal without fraction.  Repeated rows give repeated results, other
    columns are ignored, and without a fit there are no rows.
    """
    fitted = fitted or Whitening(0, np.zeros(0), np.zeros((0, 0)), np.zeros(0), np.zeros(0), 0.0)
    n, sums, d = fitted.count, fitted.sums, len(fitted.sums)
    scaled = fitted.components / np.sqrt(fitted.variances)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = _steps(batch.column(1))
            far = (float(np.abs(rows).max()) * n + float(np.abs(sums).max())) ** 2 * d
            kind = np.int64 if far < 2.0 ** 62 else object
            centred = rows.astype(np.int64).astype(kind) * n - sums.astype(kind)
            deviation = (centred ** 2).sum(1)
            whitened = (centred / n).astype(float) @ scaled
            offsets = np.arange(len(rows) + 1, dtype=np.int32) * whitened.shape[1]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(list(map(str, deviation.tolist())), pa.string()),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(whitened.ravel()))],
                names=[id_column, "deviation", "whitened"])

    usable = vectors.filter(is_usable(vector_column) & (F.size(vector_column) == d)).select(
        id_column, F.col(vector_column).cast("array<double>"))
    kind = usable.schema[id_column].dataType.simpleString()
    return usable.mapInArrow(project, f"`{id_column}` {kind}, deviation string,"
                                      " whitened array<double>").withColumn(
        "deviation", F.col("deviation").cast("decimal(38,0)"))


def whitened_components(vectors: DataFrame, components: int = 32, id_column: str = "vec_id",
                        vector_column: str = "embedding") -> DataFrame:
    """:func:`whiten` after :func:`fit_whitening`, one row per vector and component.

    Adds ``component`` (from 1), ``n`` (fitted vectors), ``explained`` (the
    component's share of all variance) and ``identity_error``, the largest
    difference between the whitened vectors' covariance and the identity.
    ``deviation`` is null where it is beyond a long.
    """
    fitted = fit_whitening(vectors, components, vector_column)
    shares = [] if fitted is None else fitted.explained.tolist()
    return whiten(vectors, fitted, id_column, vector_column).select(
        id_column, F.col("deviation").try_cast("bigint").alias("deviation"),
        F.posexplode("whitened").alias("place", "whitened")).select(
        id_column, (F.col("place") + 1).cast("int").alias("component"),
        F.lit(fitted.count if fitted else 0).cast("bigint").alias("n"), "deviation", "whitened",
        F.element_at(F.lit(shares).cast("array<double>"), F.col("place") + 1).alias("explained"),
        F.lit(fitted.identity_error if fitted else 0.0).alias("identity_error"))
