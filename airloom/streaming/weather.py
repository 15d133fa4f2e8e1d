"""Streaming jobs for weather responses: the daily weather table, and pollution predictions for each response."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, when
from pyspark.sql.streaming import StreamingQuery

from airloom.domain import OUTCOMES, WEATHER_MEASURES
from airloom.functions.rowwise import any_null
from airloom.models.linear import LinearModel, load_models, require_features
from airloom.operators.ordering import latest_per_key
from airloom.plans.weather import FETCH_ORDER, WEATHER_KEY, explode_responses
from airloom.plans.weather_models import load_training_days, save_weather_models
from airloom.session import run_concurrently
from airloom.sources.files import Location
from airloom.sources.incremental import AppendTable, MergingTable
from airloom.sources.landing import stream_delivered
from airloom.sources.outputs import OutputWriter
from airloom.sources.tables import FILES_PER_BATCH, WEATHER_FIELDS
from airloom.streaming.runner import start


class LiveWeather:
    """Maintain daily weather from the latest response. A late-arriving older response never overwrites a newer one."""

    def __init__(self, folder: Location):
        self.folder = folder
        self.days = MergingTable(
            folder / "days",
            f"insee string, obs_date date, response_id bigint, {WEATHER_FIELDS}, fetched_at timestamp",
            partial(latest_per_key, key=WEATHER_KEY, order=FETCH_ORDER),
        )
        self.failed_calls = AppendTable(
            folder / "failed_calls",
            "response_id bigint, batch_id bigint, insee string, fetched_at timestamp, error_text string",
        )

    def follow(
        self, responses: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        return start(
            responses.writeStream.foreachBatch(self.apply),
            self.folder,
            trigger_interval,
        )

    def apply(self, responses: DataFrame, batch_id: int) -> None:
        run_concurrently(
            responses.sparkSession,
            [
                lambda: self.days.commit(
                    self.days.merge(explode_responses(responses)), batch_id
                ),
                lambda: self.failed_calls.commit(
                    responses.filter("daily IS NULL"), batch_id
                ),
            ],
        )

    def read(self) -> DataFrame:
        return self.days.read().drop("fetched_at")


def stream_weather_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Upsert the latest daily weather from streamed JSON responses, and quarantine failed API calls."""
    outputs = OutputWriter.of(spark, out_dir, "stream_weather_load") / "live_weather"
    live_weather = LiveWeather(outputs.root)
    stream_df = stream_delivered(
        spark, data_dir, "weather_responses", "json", outputs, files_per_batch
    )
    live_weather.follow(stream_df).awaitTermination()
    return live_weather.read()


def predict_from_responses(
    responses: DataFrame, models: Sequence[LinearModel]
) -> DataFrame:
    """Predict each pollutant per response and day. Predictions are null for days with incomplete weather."""
    daily_df = explode_responses(responses)
    models_by_target = {
        model.target: model for model in (*map(LinearModel.unfitted, OUTCOMES), *models)
    }
    for model in models:
        require_features(daily_df, model.features)
    prediction_cols = (
        when(~any_null(WEATHER_MEASURES), expr(model.prediction())).alias(
            f"predicted_{target}"
        )
        for target, model in models_by_target.items()
    )
    return daily_df.select("response_id", *WEATHER_KEY, *prediction_cols)


def stream_model_scoring(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Predict pollution for every streamed response. The models are fitted once and reloaded on every start."""
    outputs = (
        OutputWriter.of(spark, out_dir, "stream_model_scoring") / "live_predictions"
    )
    models_dir = outputs.root / "models"
    if not models_dir.is_complete():
        save_weather_models(load_training_days(spark, data_dir), models_dir)
    scored_df = predict_from_responses(
        stream_delivered(
            spark, data_dir, "weather_responses", "json", outputs, files_per_batch
        ),
        load_models(models_dir),
    )
    path = (outputs.root / "predictions").uri
    start(
        scored_df.writeStream.format("parquet").option("path", path), outputs.root
    ).awaitTermination()
    return spark.read.schema(scored_df.schema).parquet(path)
