"""Jobs that fail around a commit and are restarted produce the same result as an uninterrupted run."""

import os
import shutil

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from airloom.catalog import JOBS
from airloom.plans import weather, weather_sql
from airloom.sources.files import Location
from airloom.sources.tables import SCHEMAS
from airloom.streaming import results_sql
from tests.support import assert_same_rows, to_pandas, query_duckdb


def run_with_injected_failure(
    monkeypatch, job, path_suffix: str, after_commit: bool
) -> None:
    mark_complete = Location.mark_complete

    def failing_mark_complete(location: Location) -> None:
        if after_commit or not location.uri.endswith(path_suffix):
            mark_complete(location)
        if location.uri.endswith(path_suffix):
            raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(Exception, match="power cut"):
        patch.setattr(Location, "mark_complete", failing_mark_complete)
        job()


@pytest.mark.parametrize(
    "name", [name.lower() for name in vars(results_sql) if name.startswith("STREAM_")]
)
def test_streams_resume_without_data_loss_or_duplicates(
    spark, tiny_dir, tmp_path, monkeypatch, name
):
    def run_job():
        return JOBS[name](spark, tiny_dir, tmp_path)

    run_with_injected_failure(monkeypatch, run_job, "1-increment", after_commit=False)
    run_with_injected_failure(monkeypatch, run_job, "1-increment", after_commit=True)
    assert_same_rows(
        run_job(), query_duckdb(tiny_dir, getattr(results_sql, name.upper()))
    )
    assert len(list(tmp_path.glob("*/checkpoint/commits/[0-9]"))) >= 3


@pytest.mark.parametrize(
    ("name", "table", "age"),
    [
        ("stream_readings_upsert", "air_readings", "received_at"),
        ("stream_panel_join", "air_readings", "received_at"),
        ("stream_smoothing_state", "air_readings", "received_at"),
        ("stream_feed_quality", "air_readings", "received_at"),
        ("stream_error_monitor", "forecast_log", "obs_date"),
        ("stream_weather_load", "weather_responses", "fetched_at"),
        ("stream_model_scoring", "weather_responses", "fetched_at"),
    ],
)
def test_restarted_streams_ingest_late_arriving_files_regardless_of_age(
    spark, tiny_dir, tmp_path, name, table, age
):
    source_dir = tmp_path / "data" / f"{table}.parquet"
    source_dir.mkdir(parents=True)
    for other_table in SCHEMAS.keys() - {table}:
        shutil.copy(f"{tiny_dir}/{other_table}.parquet", source_dir.parent)

    def run_job():
        return JOBS[name](spark, str(source_dir.parent), tmp_path, files_per_batch=2)

    assert run_job().count() == 0
    newest_first = pq.read_table(f"{tiny_dir}/{table}.parquet").sort_by(
        [(age, "descending")]
    )
    for file_number, row_indices in enumerate(
        np.array_split(np.arange(newest_first.num_rows), 5), start=1
    ):
        pq.write_table(
            newest_first.take(row_indices), source_dir / f"{file_number}.parquet"
        )
        os.utime(source_dir / f"{file_number}.parquet", (1e9, 1e9 - 1e7 * file_number))
        if file_number in (1, 2, 5):
            result_df = run_job()
    query = getattr(results_sql, name.upper(), None)
    assert_same_rows(
        result_df,
        (
            query_duckdb(tiny_dir, query)
            if query
            else to_pandas(JOBS[name](spark, tiny_dir))
        ),
    )
    assert len(list(tmp_path.glob("*/checkpoint/commits/[0-9]"))) >= 4


def test_weather_load_resumes_and_is_idempotent(spark, data_dir, tmp_path, monkeypatch):
    def run_job():
        return weather.weather_resume_load(spark, data_dir, tmp_path)

    run_with_injected_failure(monkeypatch, run_job, "1-increment", after_commit=True)
    assert_same_rows(run_job(), query_duckdb(data_dir, weather_sql.WEATHER_RESUME_LOAD))
    paths_before_rerun = set((tmp_path / "weather").rglob("*"))
    run_job()
    assert set((tmp_path / "weather").rglob("*")) == paths_before_rerun
    expected_failures = query_duckdb(
        data_dir,
        "SELECT batch_id, count(*) AS failed_calls FROM weather_responses WHERE daily IS NULL GROUP BY 1",
    )
    assert_same_rows(
        pd.read_parquet(tmp_path / "failed_batches")[expected_failures.columns],
        expected_failures,
    )


def test_revision_upsert_is_idempotent(spark, data_dir, tmp_path, monkeypatch):
    def run_job():
        return weather.weather_revision_upsert(spark, data_dir, tmp_path)

    run_with_injected_failure(monkeypatch, run_job, "1-increment", after_commit=False)
    for _ in range(2):
        assert_same_rows(
            run_job(), query_duckdb(data_dir, weather_sql.WEATHER_REVISION_UPSERT)
        )
