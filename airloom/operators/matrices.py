"""Process numeric columns as NumPy matrices on executors, one Arrow batch at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from airloom.functions.sql import double_array_sql

Summary = TypeVar("Summary")

# Maximum number of partial summaries collected to the driver, regardless of the input partition count.
MERGE_TASKS = 32


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length arrays to a matrix with one row per array and NaN for null."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return (
        vectors.flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(vectors), len(vectors[0]))
    )


def to_doubles(values: np.ndarray) -> pa.Array:
    """Convert values to an Arrow array of doubles, mapping NaN to null."""
    return pa.array(values, pa.float64(), from_pandas=True)


def to_vectors(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array; the inverse of ``to_matrix``."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, to_doubles(matrix.ravel()))


def summarise(
    df: DataFrame,
    expressions: Iterable[str],
    summarise_matrix: Callable[[np.ndarray], Summary],
    merge: Callable[[Summary, Summary], Summary],
) -> Summary | None:
    """Reduce a DataFrame to a summary whose size is independent of the row count, or ``None`` if it is empty.

    Each task reduces its batches to one partial summary, and a second stage merges the partial summaries.
    """

    def merge_and_serialize(summaries: Iterator[Summary]) -> Iterator[pa.RecordBatch]:
        first = next(summaries, None)
        if first is not None:
            yield pa.record_batch(
                {"summary": [cloudpickle.dumps(reduce(merge, summaries, first))]}
            )

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return merge_and_serialize(
            summarise_matrix(to_matrix(batch.column(0)))
            for batch in batches
            if batch.num_rows
        )

    def merge_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return merge_and_serialize(
            cloudpickle.loads(blob.as_py())
            for batch in batches
            for blob in batch.column(0)
        )

    partials = (
        df.selectExpr(f"{double_array_sql(expressions)} AS vector")
        .mapInArrow(summarise_partition, "summary binary")
        .repartition(spark_partition_id() % MERGE_TASKS)
        .mapInArrow(merge_partials, "summary binary")
        .collect()
    )
    return (
        reduce(merge, (cloudpickle.loads(row.summary) for row in partials))
        if partials
        else None
    )


def summarise_groups(
    df: DataFrame,
    group_expr: str,
    expressions: Iterable[str],
    summarise_matrix: Callable[[np.ndarray], Summary],
    merge: Callable[[Summary, Summary], Summary],
) -> dict[int, Summary]:
    """Like ``summarise``, but per value of ``group_expr``, a low-cardinality integer SQL expression.

    Partial summaries are shuffled by group, so only one summary per group is collected to the driver.
    """

    def merge_and_serialize(
        summaries: Iterator[tuple[int, Summary]],
    ) -> Iterator[pa.RecordBatch]:
        by_key: dict[int, Summary] = {}
        for key, summary in summaries:
            by_key[key] = merge(by_key[key], summary) if key in by_key else summary
        for key, summary in by_key.items():
            yield pa.record_batch(
                {"key": [key], "summary": [cloudpickle.dumps(summary)]}
            )

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        matrices = (to_matrix(batch.column(0)) for batch in batches if batch.num_rows)
        return merge_and_serialize(
            (int(key), summarise_matrix(m[m[:, 0] == key, 1:]))
            for m in matrices
            for key in np.unique(m[:, 0])
        )

    def merge_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.columns, strict=True))
        return merge_and_serialize(
            (key.as_py(), cloudpickle.loads(blob.as_py())) for key, blob in rows
        )

    group_summaries = (
        df.selectExpr(f"{double_array_sql([group_expr, *expressions])} AS vector")
        .mapInArrow(summarise_partition, "key bigint, summary binary")
        .repartition("key")
        .mapInArrow(merge_partials, "key bigint, summary binary")
        .collect()
    )
    return {key: cloudpickle.loads(blob) for key, blob in sorted(group_summaries)}
