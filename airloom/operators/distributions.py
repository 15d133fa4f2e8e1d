"""Aggregations for distribution charts: summary statistics, histograms, density curves and binned scatter plots.

Most functions take a ``value`` column grouped by ``by``, join each group's statistics to its rows, and aggregate
before any shuffle. Statistics should be materialized or small tables, so that Spark knows their size when it
plans that join. The optional ``weight`` column holds integer frequency weights.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    isnull,
    stddev_samp,
    struct,
)

from airloom.functions.bins import HexAxis, equal_bin, hex_cells, hex_col, hex_row
from airloom.functions.sql import (
    array_sql,
    identity_expressions,
    double_literal,
    quoted,
    double_array_sql,
)
from airloom.operators.columns import column_name, melt
from airloom.operators.matrices import summarise, to_matrix
from airloom.operators.quantiles import column_quantiles, quantiles_from_counts
from airloom.session import run_concurrently
from airloom.workspace import materialize, create_small_table

QUARTILES = (0.25, 0.5, 0.75)

# Values are pre-binned at this many bins per bandwidth, which changes the density by well under 1%.
_BINS_PER_BANDWIDTH = 32

# Distance, in bandwidths, beyond which the Gaussian kernel is below double precision.
_KERNEL_CUTOFF = 9

# Up to this many column pairs, exploding to one row per pair is cheaper than passing the columns to NumPy.
_MAX_ROW_WISE_PAIRS = 4

# A task counts and flushes its buffer once it exceeds this many values.
_COUNT_BATCH_SIZE = 1 << 22


def _weighted_count(weight: str | None) -> Column:
    return F.sum(weight) if weight else count("*")


def basic_stats(values_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ``n_values``, ``n_missing``, ``minimum``, ``mean``, ``maximum`` and sample stddev ``sd`` per group."""
    return values_df.groupBy(*by).agg(
        count("value").alias("n_values"),
        count_if(isnull("value")).alias("n_missing"),
        F.min("value").alias("minimum"),
        avg("value").alias("mean"),
        F.max("value").alias("maximum"),
        stddev_samp("value").alias("sd"),
    )


def _weighted_stats(values_df: DataFrame, by: Sequence[str], weight: str) -> DataFrame:
    """Compute ``basic_stats`` for weighted rows, using a two-pass variance for numerical stability."""
    count_sql = f"sum(IF(value IS NULL, 0, {weight}))"
    mean_sql = f"IF(min(value) = max(value), min(value), try_divide(sum({weight} * value), {count_sql})) AS mean"
    means_df = materialize(values_df.groupBy(*by).agg(expr(mean_sql)))
    agg_exprs = (
        f"{count_sql} AS n_values",
        f"sum({weight}) - {count_sql} AS n_missing",
        "min(value) AS minimum",
        "min(mean) AS mean",
        "max(value) AS maximum",
        f"sqrt(try_divide(sum({weight} * pow(value - mean, 2)), {count_sql} - 1)) AS sd",
    )
    return values_df.join(means_df, list(by)).groupBy(*by).agg(*map(expr, agg_exprs))


def partial_value_counts(frame: DataFrame, names: Sequence[str]) -> DataFrame:
    """Unpivot like ``melt``, pre-aggregating equal values within each buffer into one row with count ``n_copies``.

    There is no shuffle, so the same value can appear in more than one output row.
    """

    def count_buffer(buffer: Sequence[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for col_idx, column in enumerate(pa.Table.from_batches(buffer).columns):
            values, counts = column.value_counts().flatten()
            col_indices = np.full(len(values), col_idx, dtype=np.int32)
            yield pa.record_batch(
                {"column_no": col_indices, "value": values, "n_copies": counts}
            )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer: list[pa.RecordBatch] = []
        for batch in batches:
            buffer.append(batch)
            if (
                sum(buffered.num_rows for buffered in buffer) * len(names)
                > _COUNT_BATCH_SIZE
            ):
                yield from count_buffer(buffer)
                buffer = []
        if buffer:
            yield from count_buffer(buffer)

    numeric_df = frame.selectExpr(
        *(f"double({quoted(name)}) AS _{i}" for i, name in enumerate(names))
    )
    return numeric_df.mapInArrow(
        count_partition, "column_no int, value double, n_copies bigint"
    )


def describe(
    frame: DataFrame,
    names: Sequence[str],
    weight: str | None = None,
    counted: DataFrame | None = None,
) -> DataFrame:
    """Compute ``basic_stats`` and exact ``q1``, ``median`` and ``q3`` per ``column_no``, indexed as in ``melt``.

    This takes several passes. If ``counted`` holds the materialized ``partial_value_counts`` of an unweighted
    frame, every pass reads it instead.
    """

    def compute_quartiles() -> dict[str, list[float | None]]:
        if counted is not None:
            return quantiles_from_counts(counted, names, QUARTILES)
        return column_quantiles(frame, identity_expressions(names), QUARTILES, weight)

    def compute_stats() -> DataFrame:
        if counted is not None:
            return _weighted_stats(counted, ["column_no"], "n_copies")
        if weight:
            return _weighted_stats(melt(frame, names, [weight]), ["column_no"], weight)
        return basic_stats(melt(frame, names), ["column_no"])

    stats, quartiles = run_concurrently(
        frame.sparkSession,
        [
            lambda: {row.column_no: row[1:] for row in compute_stats().collect()},
            compute_quartiles,
        ],
    )
    summary_df = create_small_table(
        frame.sparkSession,
        (
            (i, *stats.get(i, (0, 0, None, None, None, None)), *quartiles[name])
            for i, name in enumerate(names)
        ),
        "column_no int, n_values bigint, n_missing bigint, minimum double, mean double, maximum double, sd double, "
        "q1 double, median double, q3 double",
    )
    return summary_df.select(
        "column_no",
        "n_values",
        "n_missing",
        "minimum",
        "q1",
        "median",
        "mean",
        "q3",
        "maximum",
        "sd",
    )


def equal_width_histogram(
    values_df: DataFrame, by: Sequence[str], bins: int
) -> DataFrame:
    """Return ``bins`` rows spanning each group's range, including empty bins, with the group's ``basic_stats``."""
    non_null_df = values_df.filter("value IS NOT NULL")
    stats_df = materialize(basic_stats(non_null_df, by))
    counts_df = (
        non_null_df.join(stats_df, list(by))
        .groupBy(*by, equal_bin("value", "minimum", "maximum", bins).alias("bin_no"))
        .agg(count("*").alias("n_rows"))
    )
    return (
        stats_df.withColumn("bin_no", expr(f"explode(sequence(0, {bins - 1}))"))
        .withColumn("bin_low", expr(f"minimum + bin_no * (maximum - minimum) / {bins}"))
        .join(counts_df, [*by, "bin_no"], "left")
        .fillna(0, "n_rows")
    )


def density_histogram(
    values_df: DataFrame,
    by: Sequence[str],
    stats_df: DataFrame,
    width: float | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Return counts and densities for non-empty bins, starting at each group's minimum.

    ``stats_df`` is the output of ``describe``. The bin ``width`` defaults to the Freedman-Diaconis (1981) rule.
    That rule fails when the interquartile range is zero, so the range is then split into 30 bins instead.
    """
    auto_width_exprs = (
        "CASE WHEN q3 > q1 THEN 2 * (q3 - q1) / pow(n_values, 1D / 3) "
        "WHEN maximum > minimum THEN (maximum - minimum) / 30 ELSE 1 END AS bin_width",
        "IF(q3 > q1, NULL, 29L) AS last_bin",
    )
    fixed_width_exprs = (
        f"{double_literal(width)} AS bin_width",
        "CAST(NULL AS BIGINT) AS last_bin",
    )
    bin_spec_df = stats_df.selectExpr(
        *by,
        "n_values",
        "minimum",
        *(auto_width_exprs if width is None else fixed_width_exprs),
    )
    return (
        values_df.filter("value IS NOT NULL")
        .join(bin_spec_df, list(by))
        .groupBy(
            *by,
            expr("least(floor((value - minimum) / bin_width), last_bin)").alias(
                "bin_no"
            ),
        )
        .agg(_weighted_count(weight).alias("n_rows"))
        .join(bin_spec_df, list(by))
        .selectExpr(
            *by,
            "bin_no",
            "minimum + bin_no * bin_width AS bin_low",
            "bin_width",
            "n_rows",
            "n_rows / (n_values * bin_width) AS density",
        )
    )


def silverman_bandwidth(adjust: float = 1.0) -> Column:
    """Return the bandwidth by Silverman's (1986) rule of thumb, using the columns of ``describe``."""
    return expr(
        f"{double_literal(adjust)} * 0.9D * IF(q3 > q1, least(sd, (q3 - q1) / 1.34D), sd) * pow(n_values, -0.2D)"
    )


def scott_bandwidth() -> Column:
    """Return the bandwidth by Scott's (1992) rule, using the columns of ``basic_stats``."""
    return expr("sd * pow(n_values, -0.2D)")


def density_curve(
    values_df: DataFrame,
    by: Sequence[str],
    stats_df: DataFrame,
    bandwidth: Column,
    num_points: int,
    weight: str | None = None,
) -> DataFrame:
    """Evaluate a Gaussian kernel density estimate at ``num_points`` evenly spaced points over each group's range.

    Values are first aggregated into narrow bins, and each bin contributes only to points within the kernel
    cutoff, so the cost after the initial scan does not grow with the row count. Constant groups are skipped.
    """
    spacing = expr(f"(maximum - minimum) / {num_points - 1}")
    grid_df = stats_df.filter("maximum > minimum").withColumns(
        {"bandwidth": bandwidth, "spacing": spacing}
    )
    binned_df = (
        values_df.filter("value IS NOT NULL")
        .join(grid_df, list(by))
        .groupBy(
            *by, expr(f"floor((value - minimum) / bandwidth * {_BINS_PER_BANDWIDTH})")
        )
        .agg(
            _weighted_count(weight).alias("weight"),
            expr(f"sum({weight or 1} * (value - minimum))").alias("offset"),
        )
        .withColumn("offset", expr("offset / weight"))
    )
    first_point = (
        f"greatest(floor((offset - {_KERNEL_CUTOFF} * bandwidth) / spacing), 0)"
    )
    last_point = f"least(ceil((offset + {_KERNEL_CUTOFF} * bandwidth) / spacing), {num_points - 1})"
    kernel_sums_df = (
        binned_df.join(grid_df, list(by))
        .withColumn(
            "point_no",
            expr(
                f"explode(sequence(CAST({first_point} AS INT), CAST({last_point} AS INT)))"
            ),
        )
        .withColumn("z", expr("(point_no * spacing - offset) / bandwidth"))
        .groupBy(*by, "point_no")
        .agg(expr("sum(weight * exp(-z * z / 2))").alias("mass"))
    )
    return (
        grid_df.withColumn("point_no", expr(f"explode(sequence(0, {num_points - 1}))"))
        .join(kernel_sums_df, [*by, "point_no"], "left")
        .selectExpr(
            *by,
            "point_no",
            f"minimum + point_no * (maximum - minimum) / {num_points - 1} AS x",
            "bandwidth",
            f"coalesce(mass, 0) / (n_values * bandwidth * {double_literal(math.sqrt(2 * math.pi))}) AS density",
        )
    )


def grid_counts(
    points_df: DataFrame, by: Sequence[str], bounds_df: DataFrame, bins: int
) -> DataFrame:
    """Count the ``x``, ``y`` points in each non-empty cell of a square grid.

    ``bounds_df`` provides each group's ``x_low``, ``x_high``, ``y_low`` and ``y_high``.
    """
    bin_cols = (
        equal_bin(axis, f"{axis}_low", f"{axis}_high", bins).alias(f"{axis}_bin")
        for axis in "xy"
    )
    return (
        points_df.join(materialize(bounds_df), list(by))
        .groupBy(*by, *bin_cols)
        .agg(count("*").alias("n_rows"))
    )


def hexagon_counts(
    frame: DataFrame, pairs: Sequence[tuple[str, str]], across: int
) -> DataFrame:
    """Compute hexbin counts for each column pair (``x_name``, ``y_name``), using rows where both are non-null.

    Both axes are scaled to ``across`` cell widths. A pair with a constant column is skipped.
    """
    hexbin_fn = (
        _hexbin_by_row if len(pairs) <= _MAX_ROW_WISE_PAIRS else _hexbin_by_batch
    )
    return hexbin_fn(frame, pairs, across).select(
        column_name([x for x, _ in pairs], "pair_no").alias("x_name"),
        column_name([y for _, y in pairs], "pair_no").alias("y_name"),
        "hex_col",
        "hex_row",
        "n_rows",
    )


def _hexbin_by_row(
    frame: DataFrame, pairs: Sequence[tuple[str, str]], across: int
) -> DataFrame:
    points_sql = array_sql(
        f"struct(double({quoted(x)}) AS x, double({quoted(y)}) AS y)" for x, y in pairs
    )
    points_df = (
        frame.selectExpr(
            f"posexplode(CAST({points_sql} AS array<struct<x: double, y: double>>)) AS (pair_no, point)"
        )
        .select("pair_no", "point.*")
        .filter("x IS NOT NULL AND y IS NOT NULL")
    )
    extent_aggs = (
        struct(F.min(axis).alias("low"), F.max(axis).alias("high")).alias(axis)
        for axis in "xy"
    )
    extents_df = (
        points_df.groupBy("pair_no")
        .agg(*extent_aggs)
        .filter("x.high > x.low AND y.high > y.low")
    )
    extents = {row.pair_no: row for row in extents_df.collect()}

    def scale_axis_sql(axis: str) -> str:
        axis_extents = [
            extents[i][axis] if i in extents else None for i in range(len(pairs))
        ]
        low = double_array_sql(
            double_literal(extent and extent.low) for extent in axis_extents
        )
        span = double_array_sql(
            double_literal(extent and extent.high - extent.low)
            for extent in axis_extents
        )
        # Round to nine decimals so that floating-point error cannot move a value off a cell boundary.
        return f"floor({across} * ({axis} - {low}[pair_no]) / {span}[pair_no] * 1e9 + 0.5D) / 1e9"

    return (
        points_df.filter(col("pair_no").isin(list(extents)))
        .selectExpr(
            "pair_no", f"{scale_axis_sql('x')} AS u", f"{scale_axis_sql('y')} AS v"
        )
        .withColumn("hex_row", hex_row("u", "v"))
        .groupBy("pair_no", hex_col("u", "hex_row").alias("hex_col"), "hex_row")
        .agg(count("*").alias("n_rows"))
    )


def _pair_extents(
    frame: DataFrame, names: Sequence[str], pair_indices: Sequence[list[int]]
) -> dict[int, np.ndarray]:
    """Return the min and max of x and y over each pair's complete rows, skipping pairs with a constant column."""

    def batch_extents(matrix: np.ndarray) -> np.ndarray:
        columns = np.ascontiguousarray(matrix.T)
        not_null = ~np.isnan(columns)
        bounds = np.full((len(pair_indices), 2, 2), np.inf)
        is_complete = not_null.all(axis=1)
        min_max = np.stack([columns.min(axis=1), columns.max(axis=1)], axis=1)
        for pair_no, idx in enumerate(pair_indices):
            points = (
                min_max[idx]
                if is_complete[idx].all()
                else columns[idx].compress(not_null[idx].all(axis=0), axis=1)
            )
            if points.size:
                bounds[pair_no] = points.min(axis=1), -points.max(axis=1)
        return bounds

    # Maxima are negated so that a single np.minimum reduction merges both bounds.
    merged_bounds = summarise(frame, map(quoted, names), batch_extents, np.minimum)
    extents = [] if merged_bounds is None else merged_bounds * [[1], [-1]]
    return {
        pair_no: bounds
        for pair_no, bounds in enumerate(extents)
        if (bounds[1] > bounds[0]).all()
    }


def _hexbin_by_batch(
    frame: DataFrame, pairs: Sequence[tuple[str, str]], across: int
) -> DataFrame:
    """Like ``_hexbin_by_row``, but each task accumulates one grid per pair and emits only its non-empty cells."""
    names = list(dict.fromkeys(name for pair in pairs for name in pair))
    pair_indices = [[names.index(name) for name in pair] for pair in pairs]
    extents = _pair_extents(frame, names, pair_indices)
    width = across + 1
    n_cells = width * 2 * width

    def update_grids(grids: dict[int, np.ndarray], columns: np.ndarray) -> None:
        not_null = ~np.isnan(columns)

        @cache
        def build_axis(
            axis_factory: Callable[[np.ndarray], HexAxis],
            col_idx: int,
            low: float,
            high: float,
        ) -> HexAxis:
            # Clamping is safe: nulls and out-of-range values occur only in incomplete rows, which are not counted.
            values = np.fmin(np.fmax(columns[col_idx], low), high)
            return axis_factory(
                np.floor(across * (values - low) / (high - low) * 1e9 + 0.5) / 1e9
            )

        for pair_no, bounds in extents.items():
            x, y = pair_indices[pair_no]
            cells = hex_cells(
                build_axis(HexAxis.across, x, *bounds[:, 0]),
                build_axis(HexAxis.up, y, *bounds[:, 1]),
                width,
            )
            grids[pair_no] += np.bincount(
                cells[not_null[x] & not_null[y]], minlength=n_cells
            )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grids = {pair_no: np.zeros(n_cells, dtype=np.int64) for pair_no in extents}
        for batch in batches:
            if batch.num_rows:
                update_grids(grids, np.ascontiguousarray(to_matrix(batch.column(0)).T))
        for pair_no, grid in grids.items():
            cells = np.flatnonzero(grid).astype(np.int32)
            columns = [
                np.full_like(cells, pair_no),
                cells % width,
                cells // width,
                grid[cells],
            ]
            yield pa.record_batch(columns, ["pair_no", "hex_col", "hex_row", "n_rows"])

    return (
        frame.selectExpr(f"{double_array_sql(map(quoted, names))} AS vector")
        .mapInArrow(
            count_partition, "pair_no int, hex_col int, hex_row int, n_rows bigint"
        )
        .groupBy("pair_no", "hex_col", "hex_row")
        .agg(F.sum("n_rows").alias("n_rows"))
    )
