"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airloom.sources.buckets import write_bucketed_table
from airloom.sources.files import Location

# Stored as a Spark local property, so the scope is thread-local and inherited by the child threads Spark starts.
_ACTIVE_SCOPE_KEY = "airloom.scratch.scope"


def shared_root(spark: SparkSession) -> str:
    """Return the directory shared by all executors. A local session falls back to its warehouse directory."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    return f"{spark.conf.get('spark.sql.warehouse.dir')}/_airloom"


def new_unique_location(spark: SparkSession, prefix: str) -> Location:
    """Return a unique path under the shared root."""
    return Location(spark, shared_root(spark)) / f"{prefix}-{uuid.uuid4().hex}"


def enable_checkpoints(spark: SparkSession) -> None:
    """Set a checkpoint directory if none is set. Spark ML needs one to truncate the lineage of long fits."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_root(spark))


def new_scratch_location(spark: SparkSession) -> Location:
    """Return an unused path, deleted when the active ``scratch_scope`` exits or, without one, on application exit."""
    if scope := spark.sparkContext.getLocalProperty(_ACTIVE_SCOPE_KEY):
        return Location(spark, scope) / uuid.uuid4().hex
    folder = new_unique_location(spark, "scratch")
    folder.create_for_this_run()
    return folder / "content"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created in a block on exit. The block must write out or collect its own results.

    Scopes can be nested, and cover actions launched with ``run_concurrently``. Other threads are not affected.
    """
    sc = spark.sparkContext
    folder = new_unique_location(spark, "scratch")
    outer_scope = sc.getLocalProperty(_ACTIVE_SCOPE_KEY)
    cleanup = folder.create_for_this_run()
    sc.setLocalProperty(_ACTIVE_SCOPE_KEY, folder.uri)
    try:
        yield
    finally:
        sc.setLocalProperty(_ACTIVE_SCOPE_KEY, outer_scope)
        cleanup()


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back, so it is computed only once.

    Unlike a cache, the table survives executor loss, truncates the lineage, and gives the optimizer its actual size.
    """
    return _write_and_reload(df, new_scratch_location(df.sparkSession))


def materialize_bucketed(df: DataFrame, key: str, num_buckets: int | None) -> DataFrame:
    """Like ``materialize``, but preserve an existing partitioning by ``key`` into ``num_buckets``, if given."""
    return (
        write_bucketed_table(
            df, new_scratch_location(df.sparkSession), key, num_buckets
        )
        if num_buckets
        else materialize(df)
    )


def materialize_result(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the DataFrame that ``build`` returns, and delete its intermediate scratch tables."""
    location = new_scratch_location(spark)
    with scratch_scope(spark):
        return _write_and_reload(build(), location)


def iterate(
    state: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    is_final: Callable[[DataFrame], bool],
) -> DataFrame:
    """Apply ``step`` until ``is_final`` holds. Each new state is materialized, then deleted once the next is written."""
    cleanup_previous = None
    while not is_final(state):
        folder = new_scratch_location(state.sparkSession)
        cleanup = folder.create_for_this_run()
        state = _write_and_reload(step(state), folder / "content")
        if cleanup_previous:
            cleanup_previous()
        cleanup_previous = cleanup
    return state


def _write_and_reload(df: DataFrame, location: Location) -> DataFrame:
    df.write.parquet(location.uri)
    return df.sparkSession.read.schema(df.schema).parquet(location.uri)


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame of small results, such as fitted parameters, that needs no Python worker to scan."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
