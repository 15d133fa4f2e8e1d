"""The partition count scales with input size, so the amount of data per task stays bounded."""

import re
from pathlib import Path

import pytest

from airloom.operators import partitioning
from airloom.plans import panel, readings, weather
from tests.support import assert_same_rows, to_pandas, get_executed_plan


@pytest.mark.parametrize(
    ("job", "n_sources"), [(weather.load_weather, 1), (panel.weather_panel, 2)]
)
def test_large_sources_are_repartitioned_once_by_size(
    spark, rough_dir, monkeypatch, job, n_sources
):
    expected = to_pandas(job(spark, rough_dir))
    monkeypatch.setattr(partitioning, "BYTES_PER_TASK", 20_000)
    daily_df = job(spark, rough_dir)
    assert (
        re.findall(r"Exchange .*\), (\w+)", get_executed_plan(daily_df))
        == ["REPARTITION_BY_NUM"] * n_sources
    )
    assert daily_df.rdd.getNumPartitions() > 16
    assert_same_rows(daily_df, expected)


def test_estimate_task_count_handles_special_characters_in_paths(
    spark, tmp_path, monkeypatch
):
    table_dir = tmp_path / "100% of the données"
    spark.range(1000).write.parquet(str(table_dir))
    monkeypatch.setattr(partitioning, "BYTES_PER_TASK", 1)
    total_bytes = sum(path.stat().st_size for path in table_dir.glob("part-*"))
    assert (
        partitioning.estimate_task_count(spark.read.parquet(str(table_dir)))
        == total_bytes
    )
    assert partitioning.estimate_task_count(spark.range(10)) is None


def test_large_export_writes_more_sorted_files_without_splitting_communes(
    spark, data_dir, tmp_path, monkeypatch
):
    expected = to_pandas(readings.readings_sorted_export(spark, data_dir))
    monkeypatch.setattr(partitioning, "BYTES_PER_TASK", 20_000)
    assert_same_rows(
        readings.readings_sorted_export(spark, data_dir, tmp_path), expected
    )
    lines_by_file = [
        path.read_text().splitlines()[1:]
        for path in (tmp_path / "series").rglob("part-*.csv")
    ]
    keys_by_file = [[line.split("\t")[:2] for line in lines] for lines in lines_by_file]
    assert len(lines_by_file) > 16 and all(
        keys == sorted(keys) for keys in keys_by_file
    )
    assert (
        sum(len({commune for commune, _ in keys}) for keys in keys_by_file)
        == expected.ninsee.nunique()
    )
