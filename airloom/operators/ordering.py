"""Row numbers, moving averages and top-k rows for groups of any size.

A window partitioned by group sorts each group in a single task. These operators distribute a group over as many
tasks as it needs, and use windows only for bounded chunks of rows and for per-chunk totals.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)

from airloom.operators.columns import names_except, select_columns
from airloom.operators.partitioning import dealt_by
from airloom.workspace import materialize

# Maximum rows of one group per window partition when computing a running sum.
STRETCH_ROWS = 1 << 18


def latest_per_key(
    frame: DataFrame, key: Sequence[str], order: Sequence[str], *totals: Column
) -> DataFrame:
    """Return the row with the greatest ``order`` for each key, plus any extra aggregates in ``totals``.

    Using an aggregation lets Spark partially reduce hot keys before the shuffle.
    """
    return _select_extreme_rows(frame, key, order, max_by, totals)


def earliest_per_key(
    frame: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the row with the smallest ``order`` for each key."""
    return _select_extreme_rows(frame, key, order, min_by, ())


def deduplicate_within_batches(
    frame: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Keep the latest row for each key within each Arrow batch, using the same ordering as ``latest_per_key``.

    This shrinks hot keys before repartitioning, and holds only one batch in memory at a time.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sort_indices = pc.sort_indices(
                batch,
                [(name, "ascending") for name in order],
                null_placement="at_start",
            )
            keys = pa.table(batch.select(key).take(sort_indices)).append_column(
                "_row", sort_indices
            )
            latest = keys.group_by(list(key), use_threads=False).aggregate(
                [("_row", "last")]
            )
            yield batch.take(np.sort(latest["_row_last"].to_numpy()))

    return frame.mapInArrow(deduplicate, frame.schema)


def _select_extreme_rows(
    frame: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    agg_func: Callable,
    totals: Sequence[Column],
) -> DataFrame:
    selected_row = agg_func(
        struct(*names_except(frame.columns, key)), struct(*order)
    ).alias("_row")
    aggregated = frame.groupBy(*key).agg(selected_row, *totals)
    return aggregated.select(*key, "_row.*", *aggregated.columns[len(key) + 1 :])


def top_k_per_group(
    frame: DataFrame, by: Sequence[str | Column], order: Sequence[str | Column], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with their 1-based rank in ``place``.

    Spark applies the limit within each partition before the shuffle, so a large group is never sent whole to one task.
    """
    rank = row_number().over(Window.partitionBy(*by).orderBy(*order))
    return frame.withColumn("place", rank).filter(col("place") <= k)


def with_row_numbers(
    frame: DataFrame,
    order: Sequence[str | Column],
    by: Sequence[str] = (),
    tasks: int | None = None,
) -> DataFrame:
    """Add ``row_no``, the 1-based position by ``order`` within each group, and the group size ``n_rows``.

    Rows are range-partitioned and numbered within each partition; a table with one row per partition and
    group supplies the offsets. ``order`` must have no ties, and ``by`` must contain no nulls.
    ``tasks`` is the number of partitions, and defaults to the session's setting.
    """
    partitioned = (
        frame.repartitionByRange(tasks, *by, *order)
        if tasks
        else frame.repartitionByRange(*by, *order)
    )
    sorted_df = partitioned.sortWithinPartitions(*by, *order)
    # Range bounds are resampled on each evaluation, so the rows and their offsets must read one materialized copy.
    indexed = materialize(
        sorted_df.withColumns(
            {"_range": spark_partition_id(), "_id": monotonically_increasing_id()}
        )
    )
    group_window = Window.partitionBy(*by)
    offsets = materialize(
        indexed.groupBy(*by, "_range")
        .agg(count("*").alias("_size"), F.max("_id").alias("_last_id"))
        .select(
            *by,
            "_range",
            (
                F.sum("_size").over(group_window.orderBy("_range")) - col("_last_id")
            ).alias("_offset"),
            F.sum("_size").over(group_window).alias("n_rows"),
        )
    )
    numbered = indexed.join(offsets, [*by, "_range"]).withColumn(
        "row_no", col("_id") + col("_offset")
    )
    return select_columns(numbered, [*frame.columns, "row_no", "n_rows"])


def with_running_sum(
    numbered: DataFrame,
    value: str,
    by: Sequence[str],
    name: str,
    tasks: int | None = None,
) -> DataFrame:
    """Add the running sum of ``value`` to a DataFrame produced by ``with_row_numbers``."""
    chunked = numbered.withColumn("_stretch", expr(f"row_no div {STRETCH_ROWS}"))
    preceding_chunks = (
        Window.partitionBy(*by)
        .orderBy("_stretch")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    chunk_offsets = (
        chunked.groupBy(*by, "_stretch")
        .agg(F.sum(value).alias("_total"))
        .select(
            *by,
            "_stretch",
            coalesce(F.sum("_total").over(preceding_chunks), lit(0)).alias("_carried"),
        )
    )
    chunk_window = (
        Window.partitionBy(*by, "_stretch")
        .orderBy("row_no")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    joined = dealt_by(chunked, [*by, "_stretch"], tasks).join(
        chunk_offsets, [*by, "_stretch"]
    )
    summed = joined.withColumn(name, col("_carried") + F.sum(value).over(chunk_window))
    return select_columns(summed, [*numbered.columns, name])


def with_centred_mean(
    numbered: DataFrame,
    value: str,
    width: Column,
    by: Sequence[str],
    name: str,
    tasks: int | None = None,
) -> DataFrame:
    """Add a centred moving average over ``width`` rows to a DataFrame produced by ``with_row_numbers``.

    An even width includes one extra preceding row. The mean is null where the window would extend past either
    end of the group. It is computed from the difference of two running sums, so its cost is independent of the width.
    """
    with_width = numbered.withColumn("_width", width)
    preceding = "(_width div 2)"
    following = "((_width - 1) div 2)"
    boundary_sums = with_running_sum(
        with_width.select(*by, "row_no", "_width", value), value, by, "_sum", tasks
    ).selectExpr(
        *by,
        f"inline(array(named_struct('row_no', row_no - {following}, '_part', _sum), "
        f"named_struct('row_no', row_no + {preceding} + 1, '_part', -_sum)))",
    )
    window_sums = (
        dealt_by(boundary_sums, [*by, "row_no"], tasks)
        .groupBy(*by, "row_no")
        .agg(F.sum("_part").alias("_sum"))
    )
    mean = expr(
        f"IF(row_no > {preceding} AND row_no + {following} <= n_rows, _sum / _width, NULL)"
    )
    return select_columns(
        with_width.join(window_sums, [*by, "row_no"], "left").withColumn(name, mean),
        [*numbered.columns, name],
    )
