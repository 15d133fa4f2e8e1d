"""Yeo-Johnson (2000) power transform, fitted to multiple columns at once by maximum likelihood.

With u = sign(x) ln(1 + |x|), the transform is expm1(rate * u) / rate, where the rate is the power
for x >= 0 and the power minus 2 otherwise. Far from zero, a negative power compresses all values into
the least significant bits of a double. To preserve precision, u is measured relative to an *anchor*,
the point in the column's range closest to zero. This only shifts and scales the result.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from airloom.functions.sql import double_literal, quoted
from airloom.operators.columns import with_sql_columns
from airloom.operators.matrices import summarise
from airloom.operators.scaling import column_stats

# Bound and per-pass step sizes of the coarse-to-fine grid search for the power, in thousandths.
# The likelihood is concave in the power (Marchand et al. 2022), so refining the grid cannot miss the optimum.
_MAX_POWER_THOUSANDTHS = 3000
_GRID_STEPS = (200, 14, 1)


@dataclass(frozen=True)
class PowerFit:
    """Fitted power transform parameters for one column.

    ``centre`` and ``spread`` are the mean and sample standard deviation of the anchored transform.
    A column with fewer than two distinct values has no power and is transformed to nulls.
    """

    n_values: int
    power: float | None = None
    anchor: float = 0.0
    centre: float | None = None
    spread: float | None = None

    @property
    def mean(self) -> float | None:
        """Mean of the unanchored transform."""
        return (
            None
            if self.power is None
            else self._at_anchor + self._stretch * self.centre
        )

    @property
    def deviation(self) -> float | None:
        """Sample standard deviation of the unanchored transform."""
        return None if self.power is None else self._stretch * self.spread

    @property
    def _at_anchor(self) -> float:
        return float(_yeo_johnson(np.array(self.anchor), self.power))

    @property
    def _stretch(self) -> float:
        return math.exp(_signed_exponent(self.anchor, self.power) * self.anchor)

    def z_score(self, column: str) -> str:
        """Return a SQL expression that transforms and standardises the column."""
        if self.power is None:
            return double_literal(None)
        positive = (f"log1p({column})", self.power)
        negative = (f"-log1p(-{column})", self.power - 2)
        (u, rate), opposite = (
            (positive, negative) if self.anchor >= 0 else (negative, positive)
        )
        anchor_side_sql = _yeo_johnson_sql(
            f"({u} - {double_literal(self.anchor)})", rate
        )
        opposite_side_sql = f"({_yeo_johnson_sql(*opposite)} - {double_literal(self._at_anchor)}) / {double_literal(self._stretch)}"
        on_anchor_side = f"{column} >= 0" if self.anchor >= 0 else f"{column} < 0"
        return f"(IF({on_anchor_side}, {anchor_side_sql}, {opposite_side_sql}) - {double_literal(self.centre)}) / {double_literal(self.spread)}"


def _signed_log(values: np.ndarray) -> np.ndarray:
    return np.sign(values) * np.log1p(np.abs(values))


def _yeo_johnson_sql(u: str, rate: float) -> str:
    return (
        f"expm1({double_literal(rate)} * {u}) / {double_literal(rate)}" if rate else u
    )


def _signed_exponent(u, power):
    return np.where(u >= 0, power, power - 2)


def _yeo_johnson(u: np.ndarray, power: float) -> np.ndarray:
    rate = _signed_exponent(u, power)
    return np.divide(np.expm1(rate * u), rate, out=u.copy(), where=rate != 0)


class _VarianceStats(NamedTuple):
    """Count per column, and mean and sum of squared deviations per column and candidate power."""

    n: np.ndarray
    mean: np.ndarray
    squares: np.ndarray


def _compute_variance_stats(
    matrix: np.ndarray, anchors: np.ndarray, powers: np.ndarray
) -> _VarianceStats:
    stats = _VarianceStats(
        np.zeros_like(anchors), np.zeros_like(powers), np.zeros_like(powers)
    )
    for i, column in enumerate(_signed_log(matrix).T):
        values, counts = np.unique(
            column[~np.isnan(column)] - anchors[i], return_counts=True
        )
        stats.n[i] = counts.sum()
        for j, power in enumerate(powers[i] if len(values) else ()):
            with np.errstate(over="ignore", invalid="ignore"):
                transformed = _yeo_johnson(values, power)
                stats.mean[i, j] = transformed @ counts / counts.sum()
                stats.squares[i, j] = np.square(transformed - stats.mean[i, j]) @ counts
    return stats


def _merge_variance_stats(
    left: _VarianceStats, right: _VarianceStats
) -> _VarianceStats:
    n = left.n + right.n
    delta = right.mean - left.mean
    right_weight = right.n / np.maximum(n, 1)
    return _VarianceStats(
        n,
        left.mean + delta * right_weight,
        left.squares + right.squares + delta * delta * left.n * right_weight,
    )


def fit_power_transforms(df: DataFrame, columns: Sequence[str]) -> dict[str, PowerFit]:
    """Find each column's maximum-likelihood power among the multiples of 0.001 in [-3, 3], ignoring nulls.

    The DataFrame is scanned four times regardless of the number of columns, and is never shuffled.
    """
    stats = column_stats(df, columns, of="signum(value) * log1p(abs(value))")
    fits = {name: PowerFit(stats[name].n) for name in columns}
    non_constant_cols = [name for name in columns if stats[name].varies]
    if not non_constant_cols:
        return fits

    anchors = np.array(
        [
            [min(max(0.0, stats[name].low), stats[name].high)]
            for name in non_constant_cols
        ]
    )
    mean_log = np.array([[stats[name].mean] for name in non_constant_cols])
    best = np.zeros((len(non_constant_cols), 1), dtype=int)
    radius = _MAX_POWER_THOUSANDTHS
    for step in _GRID_STEPS:
        candidates = np.clip(
            best + step * np.arange(-(radius // step), radius // step + 1),
            -_MAX_POWER_THOUSANDTHS,
            _MAX_POWER_THOUSANDTHS,
        )
        powers = candidates / 1000
        variance_stats = summarise(
            df,
            map(quoted, non_constant_cols),
            partial(_compute_variance_stats, anchors=anchors, powers=powers),
            _merge_variance_stats,
        )
        with np.errstate(divide="ignore", invalid="ignore"):
            log_stddev = (
                np.log(variance_stats.squares / variance_stats.n) / 2
                + _signed_exponent(anchors, powers) * anchors
            )
        log_likelihood = np.where(
            np.isfinite(log_stddev), (powers - 1) * mean_log - log_stddev, -np.inf
        )
        best_indices = log_likelihood.argmax(axis=1)
        best = np.take_along_axis(candidates, best_indices[:, None], axis=1)
        radius = step

    for i, (name, j) in enumerate(zip(non_constant_cols, best_indices, strict=True)):
        n = stats[name].n
        stddev = math.sqrt(variance_stats.squares[i, j] / (n - 1))
        fits[name] = PowerFit(
            n,
            float(powers[i, j]),
            float(anchors[i, 0]),
            float(variance_stats.mean[i, j]),
            stddev,
        )
    return fits


def apply_power_transforms(df: DataFrame, fits: Mapping[str, PowerFit]) -> DataFrame:
    """Transform and standardise the fitted columns, preserving nulls."""
    return with_sql_columns(
        df, {name: fit.z_score(quoted(name)) for name, fit in fits.items()}
    )


def power_fits_to_json(fits: Mapping[str, PowerFit]) -> dict:
    return {
        name: {
            "lambda": fit.power,
            "mean": fit.mean,
            "deviation": fit.deviation,
            "fit": vars(fit),
        }
        for name, fit in fits.items()
    }


def power_fits_from_json(document: Mapping[str, dict]) -> dict[str, PowerFit]:
    return {name: PowerFit(**entry["fit"]) for name, entry in document.items()}
