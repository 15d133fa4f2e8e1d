"""Next-day forecasts by exponential smoothing, updated incrementally as readings arrive.

A late reading or a correction can affect any point in a series, so each commune's state holds its latest
published reading per day. State size is bounded by the number of days, however often a day is republished.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from airloom.domain import OUTCOMES
from airloom.plans.readings import get_valid_readings
from airloom.sources.files import Location
from airloom.sources.incremental import ReplacingTable
from airloom.sources.landing import stream_delivered
from airloom.sources.outputs import OutputWriter
from airloom.sources.tables import FILES_PER_BATCH
from airloom.streaming.runner import start_stateful_query

_READING_DTYPE = np.dtype(
    [
        ("day", "<i4"),
        ("received", "<i8"),
        ("reading_id", "<i8"),
        *((name, "<f8") for name in OUTCOMES),
    ]
)


def _get_latest_per_day(readings: np.ndarray) -> np.ndarray:
    ordered = readings[
        np.lexsort((readings["reading_id"], readings["received"], readings["day"]))
    ]
    return ordered[np.append(ordered["day"][1:] != ordered["day"][:-1], True)]


def _pack_by_commune(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pre-aggregate each batch to one row per commune before the shuffle, to limit skew from high-volume communes."""
    for batch in batches:
        readings = np.rec.fromarrays(
            [batch[name] for name in _READING_DTYPE.names], dtype=_READING_DTYPE
        ).view(np.ndarray)
        group_indices = batch.groupby("ninsee").indices
        yield pd.DataFrame(
            {
                "ninsee": list(group_indices),
                "packed": [
                    _get_latest_per_day(readings[idx]).tobytes()
                    for idx in group_indices.values()
                ],
            }
        )


def _update_commune_state(
    key: tuple, arrivals: Iterator[pd.DataFrame], state: GroupState, weight: float
) -> Iterator[pd.DataFrame]:
    history = bytes(state.get[0]) if state.exists else b""
    for chunk in arrivals:
        history = _get_latest_per_day(
            np.frombuffer(b"".join([history, *chunk["packed"]]), _READING_DTYPE)
        ).tobytes()
    state.update((history,))

    readings = np.frombuffer(history, _READING_DTYPE)
    forecasts = []
    for outcome in OUTCOMES:
        series = readings[~np.isnan(readings[outcome])]
        decay_weights = (1 - weight) ** np.arange(len(series))[::-1]
        decay_weights[1:] *= weight
        forecasts.append(
            (
                *key,
                outcome,
                len(series),
                max(series["day"][-1:], default=0),
                decay_weights @ series[outcome],
            )
        )
    yield pd.DataFrame(
        np.array(forecasts, dtype=object),
        columns=["ninsee", "outcome", "n_days", "day", "forecast"],
    )


class LiveForecasts:
    """Maintain the exponentially smoothed level per commune and pollutant. ``weight`` applies to the latest day."""

    def __init__(self, folder: Location, weight: float = 0.5):
        self.folder, self.weight = folder, weight
        schema = "ninsee string, outcome string, n_days bigint, last_day date, forecast double"
        self.forecasts = ReplacingTable(folder / "forecasts", schema, ["ninsee"])

    def follow(
        self,
        deliveries: DataFrame,
        trigger_interval: str | None = None,
        num_partitions: int | None = None,
    ) -> StreamingQuery:
        """Start the query. By default, the state store gets one partition per core available at the first start."""
        updates = (
            get_valid_readings(deliveries)
            .selectExpr(
                "ninsee",
                "unix_date(obs_date) AS day",
                "unix_micros(received_at) AS received",
                "reading_id",
                *OUTCOMES,
            )
            .mapInPandas(_pack_by_commune, "ninsee string, packed binary")
            .groupBy("ninsee")
            .applyInPandasWithState(
                partial(_update_commune_state, weight=self.weight),
                "ninsee string, outcome string, n_days bigint, day int, forecast double",
                "history binary",
                "update",
                GroupStateTimeout.NoTimeout,
            )
            .selectExpr("*", "date_from_unix_date(day) AS last_day")
        )
        num_partitions = (
            num_partitions or deliveries.sparkSession.sparkContext.defaultParallelism
        )
        return start_stateful_query(
            updates.writeStream.foreachBatch(self.apply),
            self.folder,
            trigger_interval,
            num_partitions,
        )

    def apply(self, updates: DataFrame, batch_id: int) -> None:
        self.forecasts.commit_stateful(updates, batch_id)

    def read(self) -> DataFrame:
        # A correction can empty a series. Its row with n_days = 0 is a tombstone for the earlier forecast.
        return self.forecasts.read().filter("n_days > 0")


def stream_smoothing_state(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Publish a smoothed next-day forecast per commune and pollutant after every micro-batch of readings."""
    outputs = (
        OutputWriter.of(spark, out_dir, "stream_smoothing_state") / "live_forecasts"
    )
    live_forecasts = LiveForecasts(outputs.root)
    stream_df = stream_delivered(
        spark, data_dir, "air_readings", "parquet", outputs, files_per_batch
    )
    live_forecasts.follow(stream_df).awaitTermination()
    return live_forecasts.read()
