"""Imputation by chained equations (van Buuren and Groothuis-Oudshoorn 2011) with Bayesian ridge steps.

A naive implementation scans the table for every step of every round. Because each step is linear, rows
with the same null pattern affect the fit only through their cross-products. A single pass compresses each
pattern into at most p + 1 rows with the same cross-products (a QR factor), and the steps run on the
compressed rows. The result is equivalent to fitting on all rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass, replace
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    expr,
    isnull,
    lit,
    spark_partition_id,
    transform,
)

from airloom.functions.rowwise import any_null
from airloom.functions.seeded import seeded_uniform
from airloom.functions.sql import identity_expressions, quoted, double_array_sql
from airloom.operators.columns import column_name, select_columns, with_sql_columns
from airloom.operators.matrices import summarise, to_matrix, to_vectors
from airloom.operators.quantiles import column_medians
from airloom.operators.scaling import Scaler, column_stats
from airloom.session import run_concurrently
from airloom.workspace import materialize

# Compressed data up to this many values (128 MB) is collected to the driver; anything larger stays distributed.
MAX_GATHERED_CELLS = 1 << 24

# A task compresses and flushes its buffer once it exceeds this many values.
_TASK_CELLS = 1 << 22

# Number of masked cells imputed per chunk. Each cell needs its own copy of its row.
_HIDDEN_AT_ONCE = 4096

# The index of the column to impute, and the regression weights for the intercept and every column.
ImputationStep = tuple[int, list[float]]


@dataclass(frozen=True)
class ChainedImputer:
    """Fitted imputation steps, grouped by round. Each row is an intercept term of 1 followed by its z-scores."""

    scaler: Scaler
    start: list[float]
    rounds: list[list[ImputationStep]]

    @property
    def columns(self) -> list[str]:
        return list(self.scaler.means)

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        names: Sequence[str],
        max_rounds: int = 10,
        tolerance: float = 1e-3,
    ) -> ChainedImputer:
        """Fit a regression of each column on the others, excluding all-null columns.

        Nulls are initialized to the column medians. Each round visits the columns from fewest to most nulls.
        The fit converges when all imputed values change by less than ``tolerance`` times the largest absolute z-score.
        """
        if not names:
            return cls(Scaler({}, {}), [1.0], [])
        stats, medians = run_concurrently(
            df.sparkSession,
            [
                lambda: column_stats(df, names),
                lambda: column_medians(df, identity_expressions(names)),
            ],
        )
        scaler = Scaler.of({name: stats[name] for name in names if stats[name].n})
        columns = list(scaler.means)

        def z_score(name: str, value: float) -> float:
            return (value - scaler.means[name]) / scaler.deviations[name]

        unfitted = cls(
            scaler, [1.0, *(z_score(name, medians[name]) for name in columns)], []
        )
        if len(columns) < 2:
            return unfitted

        order = [
            1 + columns.index(name)
            for name in sorted(columns, key=lambda name: (-stats[name].n, name))
        ]
        cross_products = _make_cross_products_fn(
            _compress_by_null_pattern(df.select(unfitted._vector), unfitted._rows),
            unfitted.start,
        )
        steps: list[ImputationStep] = []
        for col_idx in order * max_rounds:
            steps.append(
                (
                    col_idx,
                    _fit_bayesian_ridge(
                        cross_products(steps, col_idx), col_idx
                    ).tolist(),
                )
            )
        rounds = [steps[i : i + len(order)] for i in range(0, len(steps), len(order))]

        max_abs_z = max(
            abs(z_score(name, bound))
            for name in columns
            for bound in (stats[name].low, stats[name].high)
        )
        full_imputer = replace(unfitted, rounds=rounds)
        max_deltas = summarise(
            df.filter(any_null(columns)),
            map(quoted, columns),
            full_imputer._largest_moves,
            np.maximum,
        )
        converged_rounds = (
            [0]
            if max_deltas is None
            else np.flatnonzero(max_deltas < tolerance * max_abs_z)
        )
        return replace(
            unfitted, rounds=rounds[: min(converged_rounds, default=max_rounds) + 1]
        )

    def to_json(self) -> dict:
        return asdict(self)

    @classmethod
    def from_json(cls, document: dict) -> ChainedImputer:
        rounds = [
            [(col_idx, weights) for col_idx, weights in steps]
            for steps in document["rounds"]
        ]
        return cls(Scaler(**document["scaler"]), document["start"], rounds)

    def fill(self, df: DataFrame) -> DataFrame:
        """Impute nulls in any DataFrame that has the fitted columns. Complete rows never leave the JVM."""
        schema = with_sql_columns(
            df, {name: f"double({quoted(name)})" for name in self.columns}
        ).schema

        def impute_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                values = self._values(batch)
                row_indices, col_indices, imputed = self._fills(values)
                values[row_indices, col_indices] = imputed
                imputed_columns = dict(zip(self.columns, values.T, strict=True))
                yield pa.record_batch(
                    {
                        name: imputed_columns.get(name, batch[name])
                        for name in batch.column_names
                    }
                )

        has_nulls = any_null(self.columns)
        return df.filter(~has_nulls).unionByName(
            df.filter(has_nulls).mapInArrow(impute_batches, schema)
        )

    def filled_cells(self, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Return one row per null cell, with the key, the column name as ``measure``, and the ``filled_value``."""

        def impute_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                row_indices, col_indices, imputed = self._fills(self._values(batch))
                keys = {name: batch[name].take(row_indices) for name in key}
                yield pa.record_batch(
                    keys
                    | {
                        "column_no": col_indices.astype(np.int32),
                        "filled_value": imputed,
                    }
                )

        return (
            select_columns(
                df.filter(any_null(self.columns)), dict.fromkeys([*key, *self.columns])
            )
            .mapInArrow(
                impute_cells,
                select_columns(df, key)
                .selectExpr("*", "0 AS column_no", "0D AS filled_value")
                .schema,
            )
            .select(*key, column_name(self.columns).alias("measure"), "filled_value")
        )

    def recover_hidden(
        self, df: DataFrame, key: Sequence[str], fraction: float, seed: int
    ) -> DataFrame:
        """Mask a fraction of the observed cells, one column at a time, and impute them.

        Returns each masked cell's ``measure`` with its ``actual`` and ``predicted`` values, in standard deviations.
        """

        def mask_and_impute(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            means, stddevs = self._means, self._deviations
            for batch in batches:
                values = to_matrix(batch["row"])
                row_indices, col_indices = np.nonzero(
                    to_matrix(batch["hidden"]) & ~np.isnan(values)
                )
                z_scores = self._rows(values)
                for offset in range(0, len(row_indices), _HIDDEN_AT_ONCE):
                    chunk_rows, chunk_cols = (
                        idx[offset : offset + _HIDDEN_AT_ONCE]
                        for idx in (row_indices, col_indices)
                    )
                    masked = z_scores[chunk_rows]
                    cells = (np.arange(len(chunk_rows)), 1 + chunk_cols)
                    masked[cells] = np.nan
                    imputed = (
                        _ImputationState(masked, self.start)
                        .run(chain.from_iterable(self.rounds))
                        .values[cells]
                    )
                    yield pa.record_batch(
                        {
                            "column_no": chunk_cols.astype(np.int32),
                            "actual": values[chunk_rows, chunk_cols]
                            / stddevs[chunk_cols],
                            "predicted": imputed
                            + means[chunk_cols] / stddevs[chunk_cols],
                        }
                    )

        holdout_mask = array(
            *(
                seeded_uniform(seed, *key, lit(i)) < fraction
                for i in range(len(self.columns))
            )
        )
        return (
            df.select(
                self._vector.alias("row"),
                holdout_mask.cast("array<boolean>").alias("hidden"),
            )
            .mapInArrow(
                mask_and_impute, "column_no int, actual double, predicted double"
            )
            .select(column_name(self.columns).alias("measure"), "actual", "predicted")
        )

    @property
    def _vector(self) -> Column:
        return expr(double_array_sql(map(quoted, self.columns)))

    def _rows(self, values: np.ndarray) -> np.ndarray:
        rows = np.ones((len(values), 1 + values.shape[1]))
        np.subtract(values, self._means, out=rows[:, 1:])
        rows[:, 1:] /= self._deviations
        return rows

    @property
    def _means(self) -> np.ndarray:
        return np.fromiter(self.scaler.means.values(), float)

    @property
    def _deviations(self) -> np.ndarray:
        return np.fromiter(self.scaler.deviations.values(), float)

    def _values(self, batch: pa.RecordBatch) -> np.ndarray:
        return np.array(
            [batch[name].to_numpy(zero_copy_only=False) for name in self.columns],
            dtype=float,
        ).T

    def _fills(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row index, column index and imputed value of each null."""
        state = _ImputationState(self._rows(values), self.start).run(
            chain.from_iterable(self.rounds)
        )
        rows, cols = np.nonzero(state.missing[:, 1:])
        return (
            rows,
            cols,
            state.values[rows, 1 + cols] * self._deviations[cols] + self._means[cols],
        )

    def _largest_moves(self, values: np.ndarray) -> np.ndarray:
        """Return the maximum absolute change in imputed z-scores per round, for a batch of incomplete rows."""
        state = _ImputationState(self._rows(values), self.start)
        max_deltas = []
        missing_indices = np.flatnonzero(state.missing)
        for steps in self.rounds:
            previous = state.values.take(missing_indices)
            max_deltas.append(
                np.abs(state.run(steps).values.take(missing_indices) - previous).max()
            )
        return np.array(max_deltas)


class _ImputationState:
    """Rows being imputed step by step. The first value is the intercept term, which need not be 1 in compressed rows."""

    def __init__(self, rows: np.ndarray, start: Sequence[float]):
        self.missing = np.isnan(rows)
        self.gaps = [np.flatnonzero(col_mask) for col_mask in self.missing.T]
        self.values = rows.copy()
        for col_idx, missing_rows in enumerate(self.gaps):
            self.values[missing_rows, col_idx] = rows[missing_rows, 0] * start[col_idx]

    def run(self, steps: Iterable[ImputationStep]) -> _ImputationState:
        for col_idx, weights in steps:
            if len(missing_rows := self.gaps[col_idx]):
                self.values[missing_rows, col_idx] = (
                    self.values.take(missing_rows, axis=0) @ weights
                )
        return self


def _compress_by_null_pattern(
    df: DataFrame, preprocess: Callable[[np.ndarray], np.ndarray] = np.asarray
) -> DataFrame:
    """Within each partition, replace rows that share a null pattern with their QR factor if it has fewer rows."""

    def compress(matrix: np.ndarray) -> np.ndarray:
        missing = np.isnan(matrix)
        bitmasks = np.packbits(missing, axis=1)
        order = np.lexsort(bitmasks.T)
        blocks = []
        for row_indices in np.split(
            order,
            1
            + np.flatnonzero((bitmasks[order[1:]] != bitmasks[order[:-1]]).any(axis=1)),
        ):
            block = matrix[row_indices]
            observed = ~missing[row_indices[0]]
            if len(block) > observed.sum():
                r_factor = np.linalg.qr(block[:, observed], mode="r")
                block = block[: len(r_factor)]
                block[:, observed] = r_factor
            blocks.append(block)
        return np.concatenate(blocks)

    def compress_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer: list[np.ndarray] = []
        for batch in batches:
            buffer.append(compress(preprocess(to_matrix(batch.column(0)))))
            if sum(block.size for block in buffer) > _TASK_CELLS:
                yield pa.record_batch(
                    {"row": to_vectors(compress(np.concatenate(buffer)))}
                )
                buffer = []
        if buffer:
            yield pa.record_batch({"row": to_vectors(compress(np.concatenate(buffer)))})

    return df.mapInArrow(compress_partition, "row array<double>")


def _make_cross_products_fn(
    df: DataFrame, start: Sequence[float]
) -> Callable[[Sequence[ImputationStep], int], np.ndarray]:
    """Build a function that applies the steps so far and returns cross-products over rows where a column is non-null."""
    null_pattern = transform("row", isnull)
    # Every task emits the most common pattern, so merge in two stages (salted first) to limit skew.
    for partition_exprs in (
        [],
        [null_pattern, spark_partition_id() % 256],
        [null_pattern],
    ):
        df = materialize(
            _compress_by_null_pattern(df.repartition(*partition_exprs))
            if partition_exprs
            else df
        )
        if df.count() * len(start) <= MAX_GATHERED_CELLS:
            return _IncrementalCrossProducts(to_matrix(df.toArrow()["row"]), start)

    def distributed_cross_products(
        steps: Sequence[ImputationStep], col_idx: int
    ) -> np.ndarray:
        def batch_cross_products(matrix: np.ndarray) -> np.ndarray:
            values = _ImputationState(matrix, start).run(steps).values
            return values.T @ values

        element_exprs = (f"row[{i}]" for i in range(len(start)))
        return summarise(
            df.filter(f"row[{col_idx}] IS NOT NULL"),
            element_exprs,
            batch_cross_products,
            np.add,
        )

    return distributed_cross_products


class _IncrementalCrossProducts:
    """Maintains the cross-products of all compressed rows, recomputing only the rows that each step changes."""

    def __init__(self, rows: np.ndarray, start: Sequence[float]):
        self.filling = _ImputationState(rows, start)
        self.total = self.filling.values.T @ self.filling.values
        self.steps_done = 0

    def __call__(self, steps: Sequence[ImputationStep], col_idx: int) -> np.ndarray:
        for step in steps[self.steps_done :]:
            self.total -= self._of_gaps(step[0])
            self.filling.run([step])
            self.total += self._of_gaps(step[0])
        self.steps_done = len(steps)
        return self.total - self._of_gaps(col_idx)

    def _of_gaps(self, col_idx: int) -> np.ndarray:
        rows = self.filling.values[self.filling.gaps[col_idx]]
        return rows.T @ rows


def _fit_bayesian_ridge(
    cross_products: np.ndarray, target_idx: int, prior: float = 1e-6
) -> np.ndarray:
    """Fit weights that predict one column from the others, tuning the penalty by evidence maximization (MacKay 1992)."""
    n = cross_products[0, 0]
    mean = cross_products[0] / n
    scatter = cross_products - n * np.outer(mean, mean)
    predictors = [i for i in range(1, len(mean)) if i != target_idx]
    eigenvalues, eigenvectors = np.linalg.eigh(scatter[np.ix_(predictors, predictors)])
    is_nonzero = eigenvalues > 1e-11 * n
    eigenvalues = eigenvalues[is_nonzero]
    eigenvectors = eigenvectors[:, is_nonzero]
    projected_xty = eigenvectors.T @ scatter[predictors, target_idx]

    penalty = max(scatter[target_idx, target_idx], 0.0) / n
    for _ in range(300):
        coefs = projected_xty / (eigenvalues + penalty)
        effective_dof = (eigenvalues / (eigenvalues + penalty)).sum()
        rss = max(
            scatter[target_idx, target_idx]
            - coefs @ (2 * projected_xty - eigenvalues * coefs),
            0.0,
        )
        weight_precision = (effective_dof + 2 * prior) / (coefs @ coefs + 2 * prior)
        noise_precision = (n - effective_dof + 2 * prior) / (rss + 2 * prior)
        penalty, prev_penalty = weight_precision / noise_precision, penalty
        if abs(penalty - prev_penalty) <= 1e-6 * prev_penalty:
            break

    weights = np.zeros(len(mean))
    weights[predictors] = eigenvectors @ (projected_xty / (eigenvalues + penalty))
    weights[0] = mean[target_idx] - mean @ weights
    return weights
