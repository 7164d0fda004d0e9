"""Sufficient statistics for correlation and linear regression: count, means and covariances.

Spark computes the moments in one pass with partial aggregation. They are a few dozen numbers and merge
exactly, so fits on many overlapping sets of readings (folds, earlier months) can share a single pass.
"""

from collections.abc import Hashable, Iterable, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, covar_pop, struct

# Rounding error from merging partial means gives a constant column a standard deviation of a few ULPs.
VARIANCE_TOLERANCE = 1e-13


def moments(columns: Sequence[str]) -> Column:
    """Aggregate to a struct of ``rows``, ``means`` and the upper ``triangle`` of the population covariance matrix.

    In each row the columns must be either all numeric or all null. All-null rows are skipped.
    """
    pairs = combinations_with_replacement(columns, 2)
    return struct(
        F.count(columns[0]).alias("rows"),
        array(*(avg(name) for name in columns)).alias("means"),
        array(*(covar_pop(a, b) for a, b in pairs)).alias("triangle"),
    )


def covariance_from_moments(
    moments_col: Column, i: int, j: int, num_cols: int
) -> Column:
    """Extract the covariance of columns ``i`` and ``j`` from a moments struct over ``num_cols`` columns."""
    pairs = list(combinations_with_replacement(range(num_cols), 2))
    return moments_col["triangle"][pairs.index((min(i, j), max(i, j)))]


def to_symmetric_matrix(upper_triangle: Sequence[float], num_cols: int) -> np.ndarray:
    """Build a symmetric matrix from its flattened upper triangle."""
    matrix = np.empty((num_cols, num_cols))
    row_indices, col_indices = np.triu_indices(num_cols)
    matrix[row_indices, col_indices] = matrix[col_indices, row_indices] = upper_triangle
    return matrix


@dataclass(frozen=True)
class Moments:
    """Count, means and covariance matrix of a set of rows, collected to the driver."""

    count: int
    means: np.ndarray
    covariance: np.ndarray

    @classmethod
    def from_row(cls, row: Row) -> Self:
        """Create an instance from a result of the ``moments`` aggregate."""
        means = np.array(row.means, dtype=float)
        return cls(row.rows, means, to_symmetric_matrix(row.triangle, len(means)))

    @classmethod
    def merge(cls, partials: Iterable[Self], num_cols: int) -> Self:
        """Merge the moments of disjoint sets of rows with ``num_cols`` columns."""
        count = 0
        means = np.zeros(num_cols)
        scatter = np.zeros((num_cols, num_cols))
        for partial in partials:
            if partial.count:
                delta = partial.means - means
                weight = partial.count / (count + partial.count)
                scatter += (
                    partial.count * partial.covariance
                    + count * weight * np.outer(delta, delta)
                )
                means += weight * delta
                count += partial.count
        return cls(count, means, scatter / max(count, 1))

    def spreads(self) -> np.ndarray:
        """Return population standard deviations; exactly 0 if a column is constant or its variance overflows."""
        stddev = np.sqrt(np.maximum(self.covariance.diagonal(), 0))
        return np.where(
            np.isfinite(stddev) & (stddev > VARIANCE_TOLERANCE * np.abs(self.means)),
            stddev,
            0.0,
        )

    def inverse_spreads(self) -> np.ndarray:
        """Return the scale factors that standardise the columns; 0 where the standard deviation is 0."""
        stddev = self.spreads()
        return np.divide(1, stddev, out=np.zeros_like(stddev), where=stddev > 0)

    def correlation(self, i: int, j: int) -> float | None:
        """Return the Pearson correlation of columns ``i`` and ``j``, or None if either is constant."""
        stddev = self.spreads()
        if not (stddev[i] and stddev[j]):
            return None
        return float(np.clip(self.covariance[i, j] / stddev[i] / stddev[j], -1, 1))


def compute_moments(df: DataFrame, columns: Sequence[str]) -> Moments:
    """Compute the moments of ``columns`` over the entire DataFrame."""
    return Moments.from_row(df.agg(moments(columns)).first()[0])


def compute_moments_by_key(
    df: DataFrame, key: str, columns: Sequence[str]
) -> dict[Hashable, Moments]:
    """Compute the moments for each value of a low-cardinality ``key``, such as a fold or a month."""
    return {
        value: Moments.from_row(row)
        for value, row in df.groupBy(key).agg(moments(columns)).collect()
    }
