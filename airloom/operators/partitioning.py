"""Scale shuffle partition counts with input size, so that the data per task stays bounded."""

from __future__ import annotations

import math
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame

from airloom.sources.files import Location

# Target on-disk bytes per task. Daily measures expand to about 30 times their Parquet size when sorted or hashed.
BYTES_PER_TASK = 4 << 20


def estimate_task_count(*dfs: DataFrame) -> int | None:
    """Estimate the task count for the largest DataFrame from its input file sizes; ``None`` if one per core is enough."""
    spark = dfs[0].sparkSession
    max_bytes = max(
        sum(Location(spark, unquote(uri)).size() for uri in df.inputFiles())
        for df in dfs
    )
    required = math.ceil(max_bytes / BYTES_PER_TASK)
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # With fewer partitions than the session default, a later join would reshuffle these rows instead of its other side.
    return (
        max(required, shuffle_partitions)
        if required > min(shuffle_partitions, spark.sparkContext.defaultParallelism)
        else None
    )


def dealt_by(df: DataFrame, key: Sequence[str], tasks: int | None) -> DataFrame:
    """Hash-partition by ``key`` into ``tasks`` partitions (see ``estimate_task_count``); a no-op if ``tasks`` is ``None``.

    Once repartitioned, grouping or joining by that key needs no further shuffle.
    """
    return df.repartition(tasks, *key) if tasks else df
