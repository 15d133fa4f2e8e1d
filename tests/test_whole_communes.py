"""Large panels are partitioned by commune once, and their daily rows are not shuffled again downstream."""

import re

import pytest
from airloom.operators import partitioning
from airloom.plans import features, panel
from airloom.sources.buckets import write_bucketed_table
from airloom.sources.files import Location
from tests.support import assert_same_rows, to_pandas, get_executed_plan, setting


@pytest.fixture
def treat_as_large(spark, monkeypatch):
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):

        def reduce_task_size(data_dir: str) -> None:
            size_bytes = Location(spark, f"{data_dir}/air_readings.parquet").size()
            monkeypatch.setattr(partitioning, "BYTES_PER_TASK", size_bytes // 10)

        yield reduce_task_size


def count_shuffles(df) -> int:
    return len(re.findall(r"\bExchange ", get_executed_plan(df)))


def test_bucketed_table_preserves_rows_and_partitioning_without_catalog_entry(
    spark, tmp_path
):
    df = spark.range(500).selectExpr(
        "nullif(string(id % 37), '5') AS `the code`", "array(id, NULL) AS ids"
    )
    bucketed_df = write_bucketed_table(
        df.repartition(5, "the code"),
        Location(spark, f"{tmp_path}/l'été 100%"),
        "the code",
        5,
    )
    assert sorted(bucketed_df.collect(), key=lambda row: row.ids[0]) == df.collect()
    assert (
        len(bucketed_df.inputFiles()) == 5
        and count_shuffles(bucketed_df.groupBy("the code").count()) == 0
    )
    assert spark.sql("SHOW TABLES LIKE 'airloom_*'").isEmpty()


def test_attribute_join_does_not_shuffle_bucketed_daily_rows(
    spark, rough_dir, treat_as_large
):
    expected = to_pandas(panel.weather_panel(spark, rough_dir))
    treat_as_large(rough_dir)
    daily_df, attributes_df = panel.load_panel_inputs(spark, rough_dir)
    assert count_shuffles(daily_df.join(attributes_df, "ninsee")) == 1
    assert_same_rows(daily_df, expected, tolerance=0)


def test_series_aggregation_and_join_reuse_commune_partitioning(
    spark, tiny_dir, treat_as_large
):
    daily_df, attributes_df = panel.load_panel_inputs(spark, tiny_dir)
    static_df = attributes_df.select("ninsee", "n_population")
    expected = to_pandas(
        features.FeatureTable.of(
            features.collect_commune_series(daily_df), static_df
        ).joined()
    )
    treat_as_large(tiny_dir)
    num_tasks = panel.panel_tasks(spark, tiny_dir)
    series_df = features.collect_commune_series(
        panel.load_panel_inputs(spark, tiny_dir)[0], num_tasks
    )
    feature_table = features.FeatureTable.of(series_df, static_df, num_tasks)
    assert (
        count_shuffles(series_df),
        count_shuffles(feature_table.series.join(attributes_df, "ninsee")),
    ) == (0, 1)
    assert len(feature_table.series.inputFiles()) <= num_tasks
    assert_same_rows(feature_table.joined(), expected, tolerance=0)


def test_smoothing_large_panel_adds_no_extra_shuffle(spark, rough_dir, treat_as_large):
    expected = to_pandas(features.smoothed_lag_features(spark, rough_dir))
    treat_as_large(rough_dir)
    smoothed_df = features.smoothed_lag_features(spark, rough_dir)
    assert count_shuffles(smoothed_df) == 2
    assert_same_rows(smoothed_df, expected, tolerance=0)
