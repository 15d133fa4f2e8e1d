"""The feature table stores one row per commune and expands it to daily rows without materializing or shuffling them."""

from airloom.operators import smoothing
from airloom.plans.linear_forecasts import TrainTestFeatures
from airloom.plans.readings import count_days_per_commune
from airloom.workspace import materialize
from tests.support import assert_same_rows, to_pandas, get_executed_plan


def test_materialized_series_match_direct_smoothing(spark, monkeypatch):
    monkeypatch.setattr(smoothing, "_DAYS_AT_ONCE", 16)
    daily_df = spark.range(400).selectExpr(
        "nullif(string(int(sqrt(id))), '7') AS station",
        "date_from_unix_date(int(id * 37 % 401)) AS day",
        "sin(id) AS flow",
        "IF(id % 90 = 0, NULL, double(id % 11)) AS level",
    )
    measures = ["flow", "level"]
    series_df = smoothing.collect_series(daily_df, "station", "day", measures)
    materialized_df = materialize(
        smoothing.with_smoothing_weights(series_df, "day", measures)
    )
    expected = to_pandas(
        smoothing.with_smoothed_lags(daily_df, "station", "day", measures)
    )
    assert materialized_df.count() == 20
    assert_same_rows(
        smoothing.explode_smoothed_series(materialized_df, "day", measures), expected
    )


def test_smoothed_features_are_not_materialized_or_joined(spark, tiny_dir):
    train_features = TrainTestFeatures.load(spark, tiny_dir).train
    daily_df = train_features.joined()
    assert "Join" not in get_executed_plan(
        daily_df
    ) and "Exchange" not in get_executed_plan(daily_df)
    assert not any(
        name.startswith("smoothed_")
        for name in spark.read.parquet(*daily_df.inputFiles()).columns
    )
    assert_same_rows(
        train_features.labels,
        to_pandas(daily_df.select(*train_features.labels.columns)),
    )
    assert_same_rows(
        train_features.communes.select("ninsee", "n_days"),
        to_pandas(count_days_per_commune(daily_df)),
    )
