"""Whitening of embeddings: uncorrelated components of variance one.

Tasks sum up the vectors and their centred products; only these sums, whose size depends on the
vectors' length alone, reach the driver. There the components are found, and every vector is
then projected where it lies.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barstats.llm.spectral import EPS, principal_components
from barstats.llm.tables import matrix, widened

COMPONENTS = 32


def filled(column: pa.Array, width: int) -> np.ndarray:
    """The vectors of a batch, filled with zeros up to ``width``."""
    rows = matrix(column)
    return np.pad(rows, ((0, 0), (0, width - rows.shape[1])))


def sums(vectors: DataFrame, column: str) -> tuple[int, list[float]]:
    """How many vectors there are and the sum of each dimension; whole numbers are summed exactly."""
    kind = vectors.schema[column].dataType.elementType.simpleString()
    whole = kind in ("tinyint", "smallint", "int", "bigint")

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = matrix(batch[column])
            total = (rows.astype(np.int64) if whole else rows).sum(axis=0)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.r_[-1, np.arange(len(total))]), pa.array(np.r_[np.array([len(rows)], total.dtype), total])],
                ["dimension", "total"])

    found = vectors.select(column).mapInArrow(add, f"dimension long, total {'long' if whole else 'double'}")
    totals = dict(found.groupBy("dimension").agg(F.sum("total")).collect())
    return int(totals.pop(-1, 0)), [totals[i] for i in range(len(totals))]


def covariance(vectors: DataFrame, column: str, mean: np.ndarray, n: int) -> np.ndarray:
    """The covariance (divisor ``n``) of vectors around ``mean``, one sum of products a task."""
    width = len(mean)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            centred = filled(batch[column], width) - mean
            total += centred.T @ centred
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(width**2)), pa.array(total.ravel())], ["entry", "total"])

    found = vectors.select(column).mapInArrow(products, "entry long, total double").groupBy("entry").agg(F.sum("total")).collect()
    out = np.zeros(width**2)
    for entry, total in found:
        out[entry] = total
    return out.reshape(width, width) / max(1, n)


@dataclass(frozen=True)
class Whitening:
    """What whitens vectors like those it was fitted on, strongest component first."""

    n: int
    sums: list[float]
    variances: np.ndarray
    explained: np.ndarray
    directions: np.ndarray

    @property
    def mean(self) -> np.ndarray:
        return np.array([total / self.n for total in self.sums])

    def apply(self, vectors: DataFrame, column: str = "vector", whitened: str = "whitened") -> DataFrame:
        """``vectors`` with a column ``whitened``: each vector's place along every component."""
        mean, scaled, width = self.mean, self.directions / np.sqrt(self.variances), len(self.sums)

        def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                places = (filled(batch[column], width) - mean) @ scaled
                offsets = pa.array(np.arange(len(places) + 1, dtype=np.int32) * places.shape[1])
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.ListArray.from_arrays(offsets, pa.array(places.ravel()))], [*batch.schema.names, whitened])

        rows = vectors.drop(whitened)
        return rows.mapInArrow(project, widened(rows, f"`{whitened}` array<double>"))

    def identity_error(self, vectors: DataFrame, column: str = "vector") -> float:
        """How far the covariance of the whitened ``vectors`` is from the identity, at its worst entry."""
        found = covariance(self.apply(vectors, column), "whitened", np.zeros(len(self.variances)), self.n)
        return float(np.abs(found - np.eye(len(found))).max(initial=0.0))


def fit_whitening(vectors: DataFrame, column: str = "vector", components: int = COMPONENTS) -> Whitening:
    """The strongest ``components`` of the vectors in ``column``, which must be finite and not null.

    A shorter vector counts as filled with zeros. Repeated rows count each time. Components
    without variance beyond rounding can't be scaled to one and are left out, so equal vectors,
    a single one and an empty table give none.
    """
    n, totals = sums(vectors, column)
    mean = np.array([total / n for total in totals])
    found = covariance(vectors, column, mean, n)
    variances, directions = principal_components(found)
    rounding = EPS * len(mean) * variances.max(initial=0.0) + (EPS * np.abs(mean).max(initial=0.0)) ** 2
    usable = (variances > rounding)[:components]
    variances, directions = variances[:components][usable], directions[:, :components][:, usable]
    return Whitening(n, totals, variances, variances / np.trace(found) if usable.any() else variances, directions)


def deviation(vector: Column, model: Whitening) -> Column:
    """The squared distance of ``n`` times a vector of longs from the sum of all, exact within a long."""
    apart = F.zip_with(vector, F.lit(model.sums), lambda x, total: F.coalesce(x, F.lit(0)) * model.n - total)
    return F.aggregate(apart, F.lit(0).cast("long"), lambda found, x: found + x * x)
