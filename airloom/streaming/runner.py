"""Helpers for starting checkpointed streaming queries that can be stopped and resumed."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from airloom.sources.files import Location

# State grows with the data, so keep it on disk rather than on the heap and checkpoint only each batch's changes.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def _override_spark_conf(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def start(
    writer: DataStreamWriter, folder: Location, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a query that checkpoints under ``folder``, so it resumes where it stopped.

    The query processes all available data and stops, unless a ``trigger_interval`` such as ``"5 minutes"`` is given.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        writer.option("checkpointLocation", (folder / "checkpoint").uri)
        .trigger(**trigger)
        .start()
    )


def start_stateful_query(
    writer: DataStreamWriter,
    folder: Location,
    trigger_interval: str | None,
    num_partitions: int,
) -> StreamingQuery:
    """Start a stateful query in update mode. The state's ``num_partitions`` cannot change after the first start.

    A query copies the session config at startup, so the overrides are reverted once it has started.
    """
    with _override_spark_conf(
        folder.spark,
        {**_ROCKSDB_STATE_CONF, "spark.sql.shuffle.partitions": str(num_partitions)},
    ):
        return start(writer.outputMode("update"), folder, trigger_interval)
