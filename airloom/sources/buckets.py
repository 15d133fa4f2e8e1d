"""Parquet tables bucketed by a key column, so that aggregations and joins on that key avoid a shuffle.

Spark reads bucketing metadata only from the catalog, so each call registers an external table and then drops it.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from airloom.functions.sql import quoted, text
from airloom.sources.files import Location


@contextmanager
def _temp_catalog_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"airloom_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def write_bucketed_table(
    df: DataFrame, location: Location, key: str, n_buckets: int, mode: str = "error"
) -> DataFrame:
    """Write a DataFrame as a bucketed table and read it back.

    To get one file per bucket, repartition the input by ``key`` into ``n_buckets`` partitions first.
    """
    with _temp_catalog_table(location.spark) as table_name:
        df.write.bucketBy(n_buckets, key).saveAsTable(
            table_name, format="parquet", mode=mode, path=location.uri
        )
    return read_bucketed_table(location, df.schema.toNullable().toDDL(), key, n_buckets)


def read_bucketed_table(
    location: Location, schema: str, key: str, n_buckets: int
) -> DataFrame:
    """Read a table written by ``write_bucketed_table`` with the same ``key`` and ``n_buckets``."""
    storage_clause = f"CLUSTERED BY ({quoted(key)}) INTO {n_buckets} BUCKETS LOCATION {text(location.uri)}"
    with _temp_catalog_table(location.spark) as table_name:
        location.spark.sql(
            f"CREATE TABLE {table_name} ({schema}) USING parquet {storage_clause}"
        )
        return location.spark.table(table_name)
