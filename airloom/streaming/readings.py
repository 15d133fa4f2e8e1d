"""Streaming jobs for pollution readings: the clean table, and readings joined with weather.

Previously seen rows are tracked in Parquet tables rather than in the state store. Lateness is unbounded,
so this history never expires; a table allows reads to be pruned to the range a batch touches, and
bursts of duplicates are reduced before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from airloom.domain import PANEL_KEY
from airloom.operators.ordering import latest_per_key
from airloom.plans.readings import (
    PUBLICATION_ORDER,
    get_invalid_readings,
    get_valid_readings,
)
from airloom.plans.weather import (
    get_department_layout,
    parse_daily_weather,
    filter_usable_weather,
)
from airloom.session import run_concurrently
from airloom.sources.files import Location
from airloom.sources.incremental import AppendTable, MergingTable, Span
from airloom.sources.landing import stream_delivered
from airloom.sources.outputs import OutputWriter
from airloom.sources.tables import FILES_PER_BATCH, SCHEMAS, WEATHER_FIELDS
from airloom.streaming.runner import start

_READING_FIELDS = "ninsee string, obs_date date, reading_id bigint, no2 double, o3 double, pm10 double"


def _get_latest_readings(readings: DataFrame) -> DataFrame:
    renamed_df = readings.withColumnRenamed("n_versions", "_versions")
    version_count = F.sum("_versions").alias("n_versions")
    return latest_per_key(renamed_df, PANEL_KEY, PUBLICATION_ORDER, version_count).drop(
        "_versions"
    )


class LiveReadings:
    """Maintain the latest published reading per commune and day, with the number of distinct publications."""

    def __init__(self, folder: Location):
        self.folder = folder
        self.publications = AppendTable(
            folder / "publications", f"{_READING_FIELDS}, received_at timestamp"
        )
        self.clean = MergingTable(
            folder / "clean",
            f"{_READING_FIELDS}, n_versions bigint, received_at timestamp",
            _get_latest_readings,
        )
        self.quarantine = AppendTable(
            folder / "quarantine", f"{SCHEMAS['air_readings']}, reason string"
        )

    def follow(
        self, deliveries: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        return start(
            deliveries.writeStream.foreachBatch(self.apply),
            self.folder,
            trigger_interval,
        )

    def apply(self, deliveries: DataFrame, batch_id: int) -> None:
        # A redelivery keeps its original arrival time, so only that time range needs checking for duplicates.
        arrival_span = Span(deliveries, "received_at")

        def upsert_valid() -> None:
            new_readings = self.publications.commit_missing(
                get_valid_readings(deliveries).distinct(),
                batch_id,
                ["reading_id"],
                arrival_span,
            )
            self.clean.commit(
                _get_latest_readings(new_readings.withColumn("n_versions", lit(1))),
                batch_id,
            )

        def quarantine_invalid() -> None:
            self.quarantine.commit_missing(
                get_invalid_readings(deliveries).distinct(),
                batch_id,
                ["reading_id"],
                arrival_span,
            )

        run_concurrently(deliveries.sparkSession, [upsert_valid, quarantine_invalid])

    def read(self) -> DataFrame:
        return self.clean.read().drop("received_at")


def stream_readings_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Upsert streamed readings into the clean table, handling redeliveries, corrections and late rows."""
    outputs = (
        OutputWriter.of(spark, out_dir, "stream_readings_upsert") / "live_readings"
    )
    live_readings = LiveReadings(outputs.root)
    stream_df = stream_delivered(
        spark, data_dir, "air_readings", "parquet", outputs, files_per_batch
    )
    live_readings.follow(stream_df).awaitTermination()
    return live_readings.read()


class LivePanel:
    """Join each valid publication with its day's weather, appending the result once when both sides have arrived."""

    def __init__(self, folder: Location):
        self.folder = folder
        layout = get_department_layout("ninsee")
        self.readings = AppendTable(folder / "readings", _READING_FIELDS, **layout)
        self.weather = AppendTable(
            folder / "weather",
            f"ninsee string, obs_date date, {WEATHER_FIELDS}",
            **layout,
        )
        self.pairs = AppendTable(
            folder / "pairs", f"{_READING_FIELDS}, {WEATHER_FIELDS}"
        )

    def follow(
        self,
        deliveries: DataFrame,
        weather_daily: DataFrame,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        weather = filter_usable_weather(parse_daily_weather(weather_daily))
        combined_df = get_valid_readings(deliveries).unionByName(
            weather, allowMissingColumns=True
        )
        return start(
            combined_df.writeStream.foreachBatch(self.apply),
            self.folder,
            trigger_interval,
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        readings = batch_df.filter("reading_id IS NOT NULL")
        weather = batch_df.filter("reading_id IS NULL")

        def append_new_rows(
            table: AppendTable, df: DataFrame, key: Sequence[str]
        ) -> tuple[DataFrame, Span]:
            span = Span(df, "obs_date", table.part)
            return (
                table.commit_missing(
                    df.select(*table.schema.names).distinct(), batch_id, key, span
                ),
                span,
            )

        (new_readings, readings_span), (new_weather, weather_span) = run_concurrently(
            batch_df.sparkSession,
            [
                lambda: append_new_rows(self.readings, readings, ["reading_id"]),
                lambda: append_new_rows(self.weather, weather, PANEL_KEY),
            ],
        )
        new_reading_matches = new_readings.join(
            self.weather.read(batch_id, readings_span), list(PANEL_KEY)
        )
        late_weather_matches = self.readings.read(batch_id - 1, weather_span).join(
            new_weather, list(PANEL_KEY)
        )
        self.pairs.commit(
            new_reading_matches.unionByName(late_weather_matches), batch_id
        )

    def read(self) -> DataFrame:
        pairs = self.pairs.read()
        return pairs.select("reading_id", *pairs.drop("reading_id").columns)


def stream_panel_join(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Join the readings and weather streams on commune and day, regardless of arrival order."""
    outputs = OutputWriter.of(spark, out_dir, "stream_panel_join") / "live_panel"
    streams = run_concurrently(
        spark,
        [
            lambda: stream_delivered(
                spark, data_dir, "air_readings", "parquet", outputs, files_per_batch
            ),
            lambda: stream_delivered(
                spark, data_dir, "weather_daily", "parquet", outputs, files_per_batch
            ),
        ],
    )
    live_panel = LivePanel(outputs.root)
    live_panel.follow(*streams).awaitTermination()
    return live_panel.read()
