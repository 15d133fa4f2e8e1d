"""Simple exponential smoothing with a weight fitted per series, and lag features.

The one-step-ahead forecast of a series x is s[2] = x[1] and s[t] = a x[t-1] + (1 - a) s[t-1]. A
recurrence inside an optimisation cannot be expressed in SQL, so it is vectorised across series in NumPy
after one shuffle by entity. The input must have one row per entity and day, so the length of a series
is bounded by the date range. Gaps between dates are ignored.

Forecasts and their lags compress poorly and take many times the space of their measures. Jobs that store or join
them therefore split ``with_smoothed_lags`` into three steps: ``collect_series`` and ``with_smoothing_weights``
produce one compact row per entity, which ``explode_smoothed_series`` expands to daily rows without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    expr,
    inline,
    sort_array,
    struct,
)

from airloom.operators.columns import names_except, select_columns
from airloom.operators.matrices import to_doubles, to_matrix, to_vectors
from airloom.operators.partitioning import dealt_by, estimate_task_count

WEIGHT_GRID = np.arange(101) / 100

# Sums of squared errors (SSE) within this relative tolerance of the minimum are treated as ties.
TIE_TOLERANCE = 1e-10

# Column suffix for each lag of the forecast. The forecast itself already lags its measure by one day.
LAG_SUFFIXES = {0: "", 1: "_l2", 2: "_l3"}
WARM_UP_ROWS = 1 + max(LAG_SUFFIXES)

# Large enough to amortise NumPy call overhead, small enough for a block to fit in the CPU cache.
_ENTITIES_PER_BLOCK = 24

# Approximate number of daily rows that a task flattens from collected series at a time.
_DAYS_AT_ONCE = 20_000

# The continuous search starts from a grid that is denser near 0, where the error of a long series changes fastest.
_SEARCH_GRID = np.union1d(WEIGHT_GRID, np.geomspace(1e-4, 0.095, 24))
_VALLEYS = 3
_GOLDEN_STEPS = 28
_GOLDEN = (np.sqrt(5) - 1) / 2


def smoothed_names(measures: Sequence[str]) -> list[str]:
    return [
        f"smoothed_{measure}{suffix}"
        for measure in measures
        for suffix in LAG_SUFFIXES.values()
    ]


def with_lags(
    df: DataFrame, entity: str, day: str, lags: Mapping[str, tuple[str, int]]
) -> DataFrame:
    """Add a column for each ``name: (column, n)`` in ``lags``, lagging ``column`` by n rows within each entity."""
    window = Window.partitionBy(entity).orderBy(day)
    return df.withColumns(
        {name: F.lag(column, n).over(window) for name, (column, n) in lags.items()}
    )


def with_smoothed_lags(
    df: DataFrame,
    entity: str,
    day: str,
    measures: Sequence[str],
    tasks: int | None = None,
) -> DataFrame:
    """Add each measure's forecast and two lags of it, as the columns named by ``smoothed_names``.

    The weight is the multiple of 0.01 that minimises the SSE, with ties going to the smallest. A series containing
    a null gets only null forecasts. Input already partitioned by entity into ``tasks`` partitions is not shuffled.
    """
    smoothed_cols = smoothed_names(measures)

    def smooth(table: pa.Table, starts: np.ndarray) -> pa.Table:
        forecasts = _lagged_forecasts(
            table, starts, measures, _grid_search_weights(table, starts, measures)
        )
        return pa.table(
            [*table.columns, *forecasts], [*table.column_names, *smoothed_cols]
        )

    schema = ", ".join(
        [df.schema.toDDL(), *(f"{name} double" for name in smoothed_cols)]
    )
    return _map_series(df, entity, day, smooth, schema, tasks)


def collect_series(
    df: DataFrame,
    entity: str,
    day: str,
    measures: Sequence[str],
    tasks: int | None = None,
) -> DataFrame:
    """Return one row per entity, with the day and each measure collected into arrays in date order.

    Input already partitioned by entity into ``tasks`` partitions is not shuffled.
    """
    partitioned_df = dealt_by(
        select_columns(df, [entity, day, *measures]),
        [entity],
        tasks or estimate_task_count(df),
    )
    collected_df = partitioned_df.groupBy(entity).agg(
        sort_array(collect_list(struct(day, *measures))).alias("_days")
    )
    return collected_df.select(
        entity, *(col("_days")[name].alias(name) for name in (day, *measures))
    )


def with_smoothing_weights(
    series: DataFrame, day: str, measures: Sequence[str]
) -> DataFrame:
    """Add a ``weights`` array to collected series, with one weight per measure fitted as in ``with_smoothed_lags``.

    The weight is null for a measure that contains a null.
    """

    def fit_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entities, table, starts in _flatten_series_batches(
            batches, [day, *measures]
        ):
            yield entities.append_column(
                "weights", to_vectors(_grid_search_weights(table, starts, measures))
            )

    return series.mapInArrow(
        fit_weights, f"{series.schema.toDDL()}, weights array<double>"
    )


def explode_smoothed_series(
    series: DataFrame, day: str, measures: Sequence[str]
) -> DataFrame:
    """Explode the output of ``with_smoothing_weights`` into the daily rows of ``with_smoothed_lags``.

    An entity's other columns are repeated on each of its rows.
    """
    daily_cols = [day, *measures]
    smoothed_cols = smoothed_names(measures)
    entity_cols = names_except(series.columns, [*daily_cols, "weights"])

    def explode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entities, table, starts in _flatten_series_batches(batches, daily_cols):
            entity_indices = np.repeat(
                np.arange(len(starts)), np.diff(starts, append=table.num_rows)
            )
            forecasts = _lagged_forecasts(
                table, starts, measures, to_matrix(entities["weights"])
            )
            columns = [
                *entities.select(entity_cols).take(entity_indices).columns,
                *table.columns,
                *forecasts,
            ]
            yield from pa.table(
                columns, [*entity_cols, *daily_cols, *smoothed_cols]
            ).to_batches()

    daily_df = series.select(inline(arrays_zip(*daily_cols)))
    schema = [
        select_columns(series, entity_cols).schema.toDDL(),
        daily_df.schema.toDDL(),
        *(f"{name} double" for name in smoothed_cols),
    ]
    return series.mapInArrow(explode_batches, ", ".join(schema))


def with_forecasts(series: DataFrame, day: str, measures: Sequence[str]) -> DataFrame:
    """Add a ``smoothed_<measure>`` array of forecasts per measure to the output of ``with_smoothing_weights``."""
    forecast_cols = smoothed_names(measures)[:: len(LAG_SUFFIXES)]

    def add_forecasts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entities, table, starts in _flatten_series_batches(
            batches, [day, *measures]
        ):
            lagged = _lagged_forecasts(
                table, starts, measures, to_matrix(entities["weights"])
            )
            offsets = np.append(starts, table.num_rows).astype(np.int32)
            forecasts = [
                pa.ListArray.from_arrays(offsets, column)
                for column in lagged[:: len(LAG_SUFFIXES)]
            ]
            yield pa.record_batch(
                [*entities.columns, *forecasts],
                [*entities.column_names, *forecast_cols],
            )

    return series.mapInArrow(
        add_forecasts,
        ", ".join(
            [
                series.schema.toDDL(),
                *(f"{name} array<double>" for name in forecast_cols),
            ]
        ),
    )


def explode_after_warmup(
    series: DataFrame, keep: Sequence[str], day: str, measures: Sequence[str]
) -> DataFrame:
    """Explode the output of ``with_forecasts`` into one row per day after the warm-up period.

    Lags are computed by slicing the forecast array from an earlier offset.
    """

    def slice_sql(array_col: str, lag: int = 0) -> str:
        return f"slice({array_col}, {WARM_UP_ROWS + 1 - lag}, greatest(size({day}) - {WARM_UP_ROWS}, 0))"

    lag_exprs = (
        slice_sql(f"smoothed_{measure}", lag)
        for measure in measures
        for lag in LAG_SUFFIXES
    )
    daily_structs = arrays_zip(
        *map(expr, [*map(slice_sql, [day, *measures]), *lag_exprs])
    )
    return series.select(
        *keep, inline(daily_structs).alias(day, *measures, *smoothed_names(measures))
    )


def fit_smoothing_weights(
    df: DataFrame, entity: str, day: str, measures: Sequence[str]
) -> DataFrame:
    """Fit the continuous weight ``alpha`` in [0, 1] that minimises the squared error ``sse`` per entity and measure.

    Both are null if the series contains a null, or if it has fewer than three days, where the weight has no effect.
    """

    def fit_weights(table: pa.Table, starts: np.ndarray) -> pa.Table:
        lengths = np.diff(starts, append=table.num_rows)
        alpha, sse = np.empty((2, len(starts), len(measures)))
        for block in _iter_series_blocks(table, starts, measures):
            alpha[block.entities], sse[block.entities] = _minimise_sse(block)
        sse[lengths < 3] = np.nan
        alpha[np.isnan(sse)] = np.nan
        return pa.table(
            {
                entity: table[entity].take(np.repeat(starts, len(measures))),
                "measure": list(measures) * len(starts),
                "n_days": np.repeat(lengths, len(measures)),
                "alpha": to_doubles(alpha.ravel()),
                "sse": to_doubles(sse.ravel()),
            }
        )

    schema = f"{df.select(entity).schema.toDDL()}, measure string, n_days bigint, alpha double, sse double"
    return _map_series(
        df.select(entity, day, *measures), entity, day, fit_weights, schema
    )


def _map_series(
    df: DataFrame,
    entity: str,
    day: str,
    func: Callable[[pa.Table, np.ndarray], pa.Table],
    schema: str,
    tasks: int | None = None,
) -> DataFrame:
    """Apply ``func`` to batches of complete, date-ordered series, passing the start offset of each series."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending_batches: list[pa.RecordBatch] = []
        for batch in batches:
            table = pa.Table.from_batches([*pending_batches, batch]).combine_chunks()
            ends = pc.run_end_encode(table[entity].chunk(0)).run_ends.to_numpy()
            starts = np.concatenate([[0], ends[:-1]])
            if len(starts) > 1:
                yield from func(table.slice(0, starts[-1]), starts[:-1]).to_batches()
            pending_batches = table.slice(starts[-1]).to_batches()
        if pending_batches:
            yield from func(
                pa.Table.from_batches(pending_batches), np.array([0])
            ).to_batches()

    partitioned_df = df.repartition(tasks, entity) if tasks else df.repartition(entity)
    return partitioned_df.sortWithinPartitions(entity, day).mapInArrow(
        process_partition, schema
    )


def _flatten_series_batches(
    batches: Iterator[pa.RecordBatch], daily_cols: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, pa.Table, np.ndarray]]:
    """Yield collected series in chunks of (entity rows, flattened daily rows, start offset of each series)."""
    for batch in batches:
        lengths = pc.list_value_length(batch[daily_cols[0]]).to_numpy()
        starts = lengths.cumsum() - lengths
        for chunk_start, chunk_end in pairwise(
            [*np.flatnonzero(np.diff(starts // _DAYS_AT_ONCE, prepend=-1)), len(starts)]
        ):
            entities = batch.slice(chunk_start, chunk_end - chunk_start)
            table = pa.table({name: entities[name].flatten() for name in daily_cols})
            yield entities, table, starts[chunk_start:chunk_end] - starts[chunk_start]


def _grid_search_weights(
    table: pa.Table, starts: np.ndarray, measures: Sequence[str]
) -> np.ndarray:
    """Return the best weight in ``WEIGHT_GRID`` per entity and measure, or NaN for a series containing a null."""
    weights = np.empty((len(starts), len(measures)))
    for block in _iter_series_blocks(table, starts, measures):
        sse = block.squared_errors(WEIGHT_GRID)
        min_sse = sse.min(axis=-1, keepdims=True)
        best_weight = WEIGHT_GRID[
            (sse <= min_sse * (1 + TIE_TOLERANCE)).argmax(axis=-1)
        ]
        weights[block.entities] = np.where(
            np.isnan(min_sse[..., 0]) | np.isnan(block.values[0]), np.nan, best_weight
        )
    return weights


def _lagged_forecasts(
    table: pa.Table, starts: np.ndarray, measures: Sequence[str], weights: np.ndarray
) -> list[pa.Array]:
    """Compute the forecast and lag columns for the given weights, in ``smoothed_names`` order."""
    lagged = np.full((len(measures), len(LAG_SUFFIXES), table.num_rows), np.nan)
    for block in _iter_series_blocks(table, starts, measures):
        forecast = block.forecast(weights[block.entities])
        forecast[:, np.isnan(weights[block.entities])] = np.nan
        lagged[:, 0, block.rows[block.live]] = forecast[block.live].T
    for lag in range(1, len(LAG_SUFFIXES)):
        lagged[:, lag, 1:] = lagged[:, lag - 1, :-1]
        lagged[:, lag, starts] = np.nan
    return [to_doubles(column) for column in lagged.reshape(-1, table.num_rows)]


class _SeriesBlock(NamedTuple):
    """A block of series padded to equal length, longest first. Array axes are day, entity and measure."""

    entities: np.ndarray
    rows: np.ndarray
    live: np.ndarray
    values: np.ndarray

    def squared_errors(self, weights: np.ndarray) -> np.ndarray:
        """Return the sum of squared one-step-ahead errors per entity, measure and weight."""
        weights = np.broadcast_to(
            weights, (*self.values.shape[1:], weights.shape[-1])
        ).copy()
        error, sse, squared_error = np.zeros((3, *weights.shape))
        decay = 1 - weights
        for delta, n_active in zip(
            np.diff(self.values, axis=0), self.live[1:].sum(axis=1), strict=True
        ):
            active_error = error[:n_active]
            active_error *= decay[:n_active]
            active_error += delta[:n_active, :, None]
            sse[:n_active] += np.square(active_error, out=squared_error[:n_active])
        return sse

    def forecast(self, weight: np.ndarray) -> np.ndarray:
        forecast = np.full_like(self.values, np.nan)
        forecast[1:2] = self.values[0]
        for t in range(2, len(forecast)):
            forecast[t] = weight * self.values[t - 1] + (1 - weight) * forecast[t - 1]
        return forecast


def _iter_series_blocks(
    table: pa.Table, starts: np.ndarray, measures: Sequence[str]
) -> Iterator[_SeriesBlock]:
    values = np.column_stack(
        [table[measure].cast(pa.float64()).to_numpy() for measure in measures]
    )
    lengths = np.diff(starts, append=table.num_rows)
    by_length = np.argsort(-lengths)
    for block_start in range(0, len(starts), _ENTITIES_PER_BLOCK):
        entities = by_length[block_start : block_start + _ENTITIES_PER_BLOCK]
        day_offsets = np.arange(lengths[entities[0]])[:, None]
        row_indices = starts[entities] + np.minimum(day_offsets, lengths[entities] - 1)
        yield _SeriesBlock(
            entities, row_indices, day_offsets < lengths[entities], values[row_indices]
        )


def _minimise_sse(block: _SeriesBlock) -> tuple[np.ndarray, np.ndarray]:
    """Run a golden-section search around each of the grid's lowest local minima, since the SSE can have several."""
    grid_sse = block.squared_errors(_SEARCH_GRID)
    padded_sse = np.pad(grid_sse, ((0, 0), (0, 0), (1, 1)), constant_values=np.inf)
    is_local_min = (grid_sse <= padded_sse[..., :-2]) & (
        grid_sse <= padded_sse[..., 2:]
    )
    minima_indices = np.argsort(
        np.where(is_local_min, grid_sse, np.inf), axis=-1, kind="stable"
    )[..., :_VALLEYS]

    # Invariant: the best weight so far lies between the two bounds, closer to near_bound.
    near_bound = _SEARCH_GRID.take(minima_indices - 1, mode="clip")
    far_bound = _SEARCH_GRID.take(minima_indices + 1, mode="clip")
    best_weight = far_bound + _GOLDEN * (near_bound - far_bound)
    best_sse = block.squared_errors(best_weight)
    for _ in range(_GOLDEN_STEPS):
        probe = near_bound + _GOLDEN * (far_bound - near_bound)
        probe_sse = block.squared_errors(probe)
        improved = probe_sse < best_sse
        near_bound, far_bound = np.where(improved, best_weight, probe), np.where(
            improved, far_bound, near_bound
        )
        best_weight = np.where(improved, probe, best_weight)
        best_sse = np.where(improved, probe_sse, best_sse)

    weights = np.concatenate([_SEARCH_GRID[minima_indices], best_weight], axis=-1)
    sse = np.concatenate(
        [np.take_along_axis(grid_sse, minima_indices, axis=-1), best_sse], axis=-1
    )
    best_index = sse.argmin(axis=-1, keepdims=True)
    return np.take_along_axis(weights, best_index, axis=-1)[..., 0], sse.min(axis=-1)
