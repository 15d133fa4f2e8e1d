"""Quantile computation with bounded memory.

Spark's ``percentile`` collects all distinct values of a column in one task. Here each task builds a
fixed-capacity histogram instead, dropping as many low-order bits of the values as needed to fit. If a target
rank falls in a bin with dropped bits, the next pass builds a histogram of that bin only. A low-cardinality
column takes one pass, and each further pass narrows the search about a thousandfold. No rows are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, expr, inline, lit

from airloom.functions.sql import array_sql, double_literal, quoted, text
from airloom.operators.matrices import summarise

MAX_BINS = 2048


class _KeyRange(NamedTuple):
    """An inclusive range of sort keys within one column."""

    column: int
    low: int = -(1 << 63)
    high: int = (1 << 63) - 1


class _Histogram(NamedTuple):
    """Ascending sort keys with their lowest ``blur`` bits dropped, and the value count of each bin."""

    blur: int
    bins: np.ndarray
    counts: np.ndarray


def _flip_negative_bits(bits: np.ndarray) -> np.ndarray:
    """Convert the bit patterns of doubles to order-preserving integer keys, or vice versa."""
    return bits ^ ((bits >> 63) & ((1 << 63) - 1))


def _build_histogram(
    keys: np.ndarray, counts: np.ndarray | None, shift: int = 0
) -> _Histogram:
    if counts is None:
        keys, counts = np.sort(keys), np.ones_like(keys)
    else:
        order = keys.argsort(kind="stable")
        keys, counts = keys[order], counts[order]
    if len(keys) > MAX_BINS:
        # Adjacent keys stay in separate bins only if they differ in a retained bit.
        extra_shift = int(
            np.partition((keys[1:] ^ keys[:-1]).view(np.uint64), -MAX_BINS)[-MAX_BINS]
        ).bit_length()
        keys = keys >> extra_shift
        shift = shift + extra_shift
    starts = np.flatnonzero(np.diff(keys, prepend=keys[:1] - 1))
    return _Histogram(shift, keys[starts], np.add.reduceat(counts, starts))


def _merge_histograms(left: _Histogram, right: _Histogram) -> _Histogram:
    shift = max(left.blur, right.blur)
    bins = np.concatenate(
        [histogram.bins >> (shift - histogram.blur) for histogram in (left, right)]
    )
    return _build_histogram(bins, np.concatenate([left.counts, right.counts]), shift)


def _compute_range_histograms(
    frame: DataFrame, columns: Sequence[str], weight: str | None, ranges: set[_KeyRange]
) -> dict[_KeyRange, _Histogram]:
    column_indices = sorted({key_range.column for key_range in ranges})

    def build_batch_histograms(matrix: np.ndarray) -> dict[_KeyRange, _Histogram]:
        by_column = np.ascontiguousarray(matrix.T)
        histograms = {}
        for key_range in ranges:
            values = by_column[column_indices.index(key_range.column)]
            keys = _flip_negative_bits(values.view(np.int64))
            in_range = (
                ~np.isnan(values) & (keys >= key_range.low) & (keys <= key_range.high)
            )
            histograms[key_range] = _build_histogram(
                keys[in_range],
                by_column[-1][in_range].astype(np.int64) if weight else None,
            )
        return histograms

    def merge(
        left: dict[_KeyRange, _Histogram], right: dict[_KeyRange, _Histogram]
    ) -> dict[_KeyRange, _Histogram]:
        return {
            key_range: _merge_histograms(left[key_range], right[key_range])
            for key_range in ranges
        }

    return (
        summarise(
            frame,
            [*(columns[i] for i in column_indices), weight or "1"],
            build_batch_histograms,
            merge,
        )
        or {}
    )


def column_histograms(
    frame: DataFrame, columns: Mapping[str, str]
) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """Return the lower bounds and counts of at most ``MAX_BINS`` narrow bins for each named SQL expression."""
    names = list(columns)
    result = dict.fromkeys(columns, (np.empty(0), np.empty(0, int)))
    for key_range, histogram in _compute_range_histograms(
        frame, list(columns.values()), None, set(map(_KeyRange, range(len(names))))
    ).items():
        result[names[key_range.column]] = (
            _flip_negative_bits(histogram.bins << histogram.blur).view(np.float64),
            histogram.counts,
        )
    return result


def column_quantiles(
    frame: DataFrame,
    columns: Mapping[str, str],
    probabilities: Sequence[float],
    weight: str | None = None,
) -> dict[str, list[float | None]]:
    """Compute exact quantiles of named SQL expressions. Quantiles are ``None`` if there are no non-null values.

    Quantile p is linearly interpolated at the zero-based position p * (n - 1) of the sorted non-null values.
    If given, ``weight`` is a column of integer frequency weights.
    """
    return _compute_quantiles(
        partial(_compute_range_histograms, frame, list(columns.values()), weight),
        list(columns),
        probabilities,
    )


def quantiles_from_counts(
    counted: DataFrame, names: Sequence[str], probabilities: Sequence[float]
) -> dict[str, list[float | None]]:
    """Compute ``column_quantiles`` from a frequency table of ``column_no``, ``value`` and its count ``n_copies``."""

    def merge(
        left: dict[_KeyRange, _Histogram], right: dict[_KeyRange, _Histogram]
    ) -> dict[_KeyRange, _Histogram]:
        return (
            left
            | right
            | {
                key_range: _merge_histograms(left[key_range], right[key_range])
                for key_range in left.keys() & right.keys()
            }
        )

    def compute_histograms(ranges: set[_KeyRange]) -> dict[_KeyRange, _Histogram]:
        def build_batch_histograms(matrix: np.ndarray) -> dict[_KeyRange, _Histogram]:
            column_indices, values, counts = np.ascontiguousarray(
                matrix[~np.isnan(matrix[:, 1])].T
            )
            keys = _flip_negative_bits(values.view(np.int64))
            present_columns = set(np.unique(column_indices))
            histograms = {}
            for key_range in (
                key_range for key_range in ranges if key_range.column in present_columns
            ):
                in_range = (
                    (column_indices == key_range.column)
                    & (keys >= key_range.low)
                    & (keys <= key_range.high)
                )
                histograms[key_range] = _build_histogram(
                    keys[in_range], counts[in_range].astype(np.int64)
                )
            return histograms

        return (
            summarise(
                counted,
                ["column_no", "value", "n_copies"],
                build_batch_histograms,
                merge,
            )
            or {}
        )

    return _compute_quantiles(compute_histograms, names, probabilities)


def _compute_quantiles(
    compute_histograms: Callable[[set[_KeyRange]], dict[_KeyRange, _Histogram]],
    columns: Sequence[str],
    probabilities: Sequence[float],
) -> dict[str, list[float | None]]:
    histograms = compute_histograms(set(map(_KeyRange, range(len(columns)))))
    positions = {
        key_range.column: [p * (int(histogram.counts.sum()) - 1) for p in probabilities]
        for key_range, histogram in histograms.items()
        if histogram.counts.any()
    }
    ranks = {
        (column, round_fn(position))
        for column in positions
        for position in positions[column]
        for round_fn in (math.floor, math.ceil)
    }
    searches = {(column, rank): (_KeyRange(column), rank) for column, rank in ranks}

    values_by_rank: dict[tuple[int, int], float] = {}
    while searches:
        next_searches = {}
        for target, (key_range, rank) in searches.items():
            shift, bins, counts = histograms[key_range]
            bin_index = int(np.searchsorted(counts.cumsum(), rank, side="right"))
            if shift:
                low = int(bins[bin_index]) << shift
                next_searches[target] = _KeyRange(
                    key_range.column, low, low + (1 << shift) - 1
                ), rank - int(counts[:bin_index].sum())
            else:
                values_by_rank[target] = float(
                    _flip_negative_bits(bins[bin_index]).view(np.float64)
                )
        searches = next_searches
        if searches:
            histograms = compute_histograms(
                {key_range for key_range, _ in searches.values()}
            )

    def interpolate_quantiles(column: int) -> Iterator[float]:
        for position in positions[column]:
            lower = values_by_rank[column, math.floor(position)]
            upper = values_by_rank[column, math.ceil(position)]
            yield lower + (position - math.floor(position)) * (upper - lower)

    null_quantiles = [None] * len(probabilities)
    return {
        name: list(
            interpolate_quantiles(column) if column in positions else null_quantiles
        )
        for column, name in enumerate(columns)
    }


def column_medians(
    frame: DataFrame, columns: Mapping[str, str], weight: str | None = None
) -> dict[str, float | None]:
    """Compute exact medians, averaging the two middle values when the count is even."""
    return {
        name: median
        for name, (median,) in column_quantiles(frame, columns, [0.5], weight).items()
    }


def quantiles_from_ranked_rows(
    ranked_df: DataFrame,
    by: Sequence[str],
    value: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Compute exact quantiles for any number of groups from rows that ``with_row_numbers`` ranked by ``value``."""

    def quantile_sql(p: float) -> str:
        return f"sum({value} * greatest(1 - abs(row_no - 1 - {double_literal(p)} * (n_rows - 1)), 0))"

    return ranked_df.groupBy(*by).agg(
        *(expr(quantile_sql(p)).alias(name) for name, p in probabilities.items())
    )


def approximate_percentiles(
    frame: DataFrame,
    by: Sequence[str],
    names: Sequence[str],
    percents: Sequence[int],
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate percentiles in one pass, returning a row per group, non-empty ``measure`` and ``pct``.

    Each row has the exact ``n_values`` and an ``estimate``. The estimate is one of the group's values,
    at most ``rank_error * n_values`` ranks from the true percentile.
    """
    # Merging sketches from many tasks can double the nominal error.
    percentile_args = f"{array_sql(double_literal(pct / 100) for pct in percents)}, {round(2 / rank_error)}"
    # Use one sketch per column instead of unpivoting, so there are few enough groups to avoid sort-based aggregation.
    sketches = array_sql(
        f"struct({text(name)} AS measure, count({quoted(name)}) AS n_values, "
        f"percentile_approx(double({quoted(name)}), {percentile_args}) AS estimate)"
        for name in names
    )
    return (
        frame.groupBy(*by)
        .agg(expr(sketches).alias("sketches"))
        .select(*by, inline("sketches"), lit(list(percents)).alias("pct"))
        .select(*by, "measure", "n_values", inline(arrays_zip("pct", "estimate")))
    )
