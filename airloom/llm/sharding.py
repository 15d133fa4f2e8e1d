"""Split documents into contiguous shards of approximately equal byte size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, spark_partition_id, struct

from airloom.llm.documents import (
    ROW_OVERHEAD_BYTES,
    document_key,
    row_bytes,
    range_partition_with_salt,
)
from airloom.workspace import materialize


def assign_shards(
    docs: DataFrame, num_shards: int, row_overhead: int = ROW_OVERHEAD_BYTES
) -> DataFrame:
    """Add each row's ``size``, zero-based ``shard``, and zero-based position within the shard (``slot``).

    Rows are ordered by id, the total size is split into equal byte ranges, and each row is assigned to the shard
    containing its midpoint. A shard therefore deviates from the target size by at most the largest row. Prefix sums
    combine a running sum within each range partition with a table of per-partition totals. The texts are shuffled
    once, and both a shard and the duplicates of a row may span any number of tasks. Broadcast tables have one row
    per partition or per shard.

    A row's size is the UTF-8 byte length of its text (0 if null) plus ``row_overhead``. Texts larger than the target
    size are not split, so a shard can be empty. Null ids sort last, ties are broken by a fingerprint of the text,
    and duplicate rows get separate slots. Empty input returns no rows. Other columns are preserved unless their
    names collide with an output column.
    """
    if num_shards < 1 or row_overhead < 1:
        raise ValueError("shards and row_overhead must be at least 1.")
    columns = (
        struct("*").alias("row"),
        row_bytes(row_overhead).alias("size"),
        document_key().alias("key"),
    )
    partitioned = (
        range_partition_with_salt(
            docs.drop("size", "shard", "slot").select(*columns), "key"
        )
        .sortWithinPartitions("key")
        .select("row", "size", spark_partition_id().alias("part"))
    )
    output_schema = partitioned.selectExpr(
        "*", "0L AS bytes_before", "0L AS rows_before"
    ).schema
    with_local_offsets = materialize(
        partitioned.mapInArrow(_add_partition_offsets, output_schema)
    )

    partition_totals = with_local_offsets.groupBy("part").agg(
        F.sum("size").alias("bytes"), count("*").alias("rows")
    )
    cumulative_window = Window.orderBy("part")
    partition_offsets = materialize(
        partition_totals.select(
            "part",
            (F.sum("bytes").over(cumulative_window) - col("bytes")).alias(
                "byte_offset"
            ),
            (F.sum("rows").over(cumulative_window) - col("rows")).alias("row_offset"),
            F.sum("bytes").over(Window.partitionBy()).alias("total"),
        )
    )
    twice_midpoint = "CAST(2 * (byte_offset + bytes_before) + size AS decimal(20))"
    sharded = with_local_offsets.join(broadcast(partition_offsets), "part").selectExpr(
        "row",
        "size",
        f"CAST({twice_midpoint} * {num_shards} div (2 * total) AS int) AS shard",
        "row_offset + rows_before AS position",
    )
    shard_starts = sharded.groupBy("shard").agg(F.min("position").alias("start"))
    return sharded.join(broadcast(shard_starts), "shard").selectExpr(
        "row.*", "size", "shard", "position - start AS slot"
    )


def write_shards(sharded: DataFrame, path: str) -> DataFrame:
    """Write the output of ``assign_shards`` to a new directory, partitioned by shard, and return the manifest.

    The rows are already ordered, so the write needs no shuffle.
    """
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
    written = sharded.sparkSession.read.schema(sharded.schema).parquet(path)
    return written.groupBy("shard").agg(
        count("*").alias("n_rows"),
        F.sum("size").alias("size"),
        F.min("doc_id").alias("first_doc_id"),
        F.max("doc_id").alias("last_doc_id"),
    )


def _add_partition_offsets(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    bytes_seen = rows_seen = 0
    for batch in batches:
        sizes = batch["size"].to_numpy()
        with_byte_offsets = batch.append_column(
            "bytes_before", pa.array(bytes_seen + np.cumsum(sizes) - sizes)
        )
        yield with_byte_offsets.append_column(
            "rows_before", pa.array(rows_seen + np.arange(len(sizes)))
        )
        bytes_seen = bytes_seen + sizes.sum()
        rows_seen = rows_seen + len(sizes)
