"""An incremental feature refresh cleans only the late-arriving readings that were not in the initial load."""

from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import lit

from airloom.domain import OUTCOMES, WEATHER_MEASURES
from airloom.plans import features, readings
from tests.support import assert_same_rows, to_pandas, rows


@pytest.mark.parametrize("tasks", [None, 3])
def test_feature_refresh_cleans_each_reading_once(spark, tmp_path, monkeypatch, tasks):
    # The readings and weather data are synthetic.
    readings_df = spark.range(100).selectExpr(
        "id AS reading_id",
        "string(91000 + id % 3) AS ninsee",
        "concat(1 + id % 20, '/03/2017') AS date_text",
        *(f"double(id * id % 37) AS {outcome}" for outcome in OUTCOMES),
        "timestamp_seconds(IF(id % 7 = 0, NULL, id)) AS received_at",
    )
    weather_df = spark.range(60).selectExpr(
        "string(91000 + id % 3) AS insee",
        "make_timestamp(2017, 3, int(1 + id % 20), 0, 0, 0, 'UTC') AS date_utc",
        *(f"sin(id) AS {measure}" for measure in WEATHER_MEASURES),
    )
    readings_df.write.parquet(f"{tmp_path}/air_readings.parquet")
    weather_df.write.parquet(f"{tmp_path}/weather_daily.parquet")
    full_rebuild_df = features.smoothed_lag_features(spark, str(tmp_path)).withColumn(
        "refreshed", lit(True)
    )
    cleaned_ids = []

    def spy_clean_readings(df, *args, **kwargs):
        cleaned_ids.extend(row.reading_id for row in df.collect())
        return readings.clean_readings(df, *args, **kwargs)

    monkeypatch.setattr(features, "clean_readings", spy_clean_readings)
    monkeypatch.setattr(features, "panel_tasks", lambda *_: tasks)
    refreshed_df = features.feature_refresh(
        spark, str(tmp_path), since=datetime.fromtimestamp(80, UTC)
    )
    assert sorted(cleaned_ids) == list(range(100)) and refreshed_df.count() == 3 * 17
    assert_same_rows(
        refreshed_df, to_pandas(full_rebuild_df.select(*refreshed_df.columns))
    )
