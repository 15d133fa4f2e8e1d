"""Helpers for creating Spark sessions, broadcasting models and running independent actions concurrently."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import Broadcast, cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession


def create_local_session(cores: int = 8, memory: str = "8g") -> SparkSession:
    """Create a local SparkSession for tests and trial runs. On a cluster, configure your own session instead."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("airloom")
        .config("spark.driver.memory", memory)
        .config(
            "spark.driver.extraJavaOptions", "-XX:+UseParallelGC -XX:MetaspaceSize=512m"
        )
        .config("spark.sql.shuffle.partitions", cores)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


class _PickleWithClasses:
    """Wrapper that serializes a value and its library classes with cloudpickle, and unpickles as the value itself."""

    def __init__(self, value: Any):
        self.value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self.value),)


def broadcast_model(spark: SparkSession, model: Any) -> Broadcast:
    """Broadcast a model together with its class definitions.

    A plain broadcast pickles classes by reference, and executors may not be able to import them.
    """
    return spark.sparkContext.broadcast(_PickleWithClasses(model))


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Any]], max_workers: int = 8
) -> list[Any]:
    """Run independent actions in a thread pool to keep the cluster busy, and return the results in input order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)
