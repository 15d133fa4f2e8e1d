"""Single-pass means and cross-products of many columns.

These are sufficient statistics for least squares, elastic nets and correlations. Each batch is
centred on its own mean and batches are merged with the update of Chan, Golub and LeVeque (1979), so
large offsets cause no loss of precision.
"""

from __future__ import annotations

import operator
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame

from airloom.functions.sql import quoted
from airloom.operators.design import DesignMatrix
from airloom.operators.matrices import summarise, summarise_groups


@dataclass(frozen=True)
class Moments:
    """Row count, means, scatter matrix (centred cross-products), minima and maxima of named columns."""

    names: tuple[str, ...]
    n: int
    mean: np.ndarray
    scatter: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def of(cls, names: Sequence[str], matrix: np.ndarray) -> Moments:
        mean = matrix.mean(axis=0)
        centred = matrix - mean
        return cls(
            tuple(names),
            len(matrix),
            mean,
            centred.T @ centred,
            matrix.min(axis=0),
            matrix.max(axis=0),
        )

    def __add__(self, other: Moments) -> Moments:
        n = self.n + other.n
        delta = other.mean - self.mean
        return Moments(
            self.names,
            n,
            self.mean + delta * (other.n / n),
            self.scatter
            + other.scatter
            + np.outer(delta, delta) * (self.n * other.n / n),
            np.minimum(self.low, other.low),
            np.maximum(self.high, other.high),
        )

    def select(self, names: Sequence[str]) -> Moments:
        index_by_name = {name: i for i, name in enumerate(self.names)}
        idx = [index_by_name[name] for name in names]
        return Moments(
            tuple(names),
            self.n,
            self.mean[idx],
            self.scatter[np.ix_(idx, idx)],
            self.low[idx],
            self.high[idx],
        )

    @property
    def deviation(self) -> np.ndarray:
        """Population standard deviations; exactly 0 for a constant column, despite rounding error in the scatter."""
        return np.where(
            self.high > self.low, np.sqrt(np.diag(self.scatter) / self.n), 0.0
        )

    def sample_deviation(self, name: str) -> float | None:
        return (
            float(self.select([name]).deviation[0] * np.sqrt(self.n / (self.n - 1)))
            if self.n > 1
            else None
        )


def merge_moments(partials: Iterable[Moments]) -> Moments | None:
    partials = list(partials)
    return reduce(operator.add, partials) if partials else None


def merge_keyed(left: dict, right: dict) -> dict:
    """Merge two dictionaries of moments, combining the entries that share a key."""
    return (
        left
        | right
        | {key: left[key] + right[key] for key in left.keys() & right.keys()}
    )


def grouped_moments(
    df: DataFrame, design: DesignMatrix, group_expr: str
) -> dict[int, Moments]:
    """Compute the moments of the design's features for each value of ``group_expr``.

    ``group_expr`` is a low-cardinality integer SQL expression, such as a fold number.
    A null invalidates only the moments of its own column within its group.
    """

    def compute_moments(inputs: np.ndarray) -> Moments:
        return Moments.of(design.features, design.matrix(inputs))

    return summarise_groups(
        df, group_expr, design.inputs.values(), compute_moments, operator.add
    )


@dataclass(frozen=True)
class BivariateStats:
    """Statistics of two columns over the rows where both are non-null. Undefined statistics are ``None``."""

    n: int = 0
    mean_x: float | None = None
    mean_y: float | None = None
    r: float | None = None
    slope: float | None = None
    intercept: float | None = None

    @classmethod
    def of(cls, moments: Moments | None) -> BivariateStats:
        if moments is None:
            return cls()
        (mean_x, mean_y), (sd_x, sd_y) = (
            moments.mean.tolist(),
            moments.deviation.tolist(),
        )
        if not sd_x:
            return cls(moments.n, mean_x, mean_y)
        if not sd_y:
            return cls(moments.n, mean_x, mean_y, slope=0.0, intercept=mean_y)
        slope = float(moments.scatter[0, 1] / moments.scatter[0, 0])
        return cls(
            moments.n,
            mean_x,
            mean_y,
            max(-1.0, min(1.0, slope * sd_x / sd_y)),
            slope,
            mean_y - slope * mean_x,
        )


def complete_case_moments(
    df: DataFrame, column_sets: Sequence[tuple[str, ...]]
) -> dict[tuple[str, ...], Moments]:
    """Compute the moments of each column set over its complete rows. Sets with no complete rows are omitted."""
    names = list(dict.fromkeys(name for columns in column_sets for name in columns))
    indices_by_set = {
        columns: [names.index(name) for name in columns] for columns in column_sets
    }

    def compute_moments(matrix: np.ndarray) -> dict[tuple[str, ...], Moments]:
        by_column = np.ascontiguousarray(matrix.T)
        not_null = ~np.isnan(by_column)
        is_complete = not_null.all(axis=1)
        all_moments = Moments.of(names, by_column.T)
        moments_by_set = {}
        for columns, idx in indices_by_set.items():
            if is_complete[idx].all():
                moments_by_set[columns] = all_moments.select(columns)
            elif (
                complete_cases := by_column[idx].compress(
                    not_null[idx].all(axis=0), axis=1
                )
            ).size:
                moments_by_set[columns] = Moments.of(columns, complete_cases.T)
        return moments_by_set

    return summarise(df, map(quoted, names), compute_moments, merge_keyed) or {}
