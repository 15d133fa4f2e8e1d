"""On empty or degenerate input, jobs return the results that are defined, and nulls or no rows for the rest."""

import numpy as np
import pytest

from airloom.catalog import JOBS
from airloom.plans import (
    weather_models,
)
from airloom.sources.tables import SCHEMAS
from tests.support import assert_same_rows, to_pandas, query_duckdb, write_variant
from tests.test_jobs_against_sql import STATEMENTS


@pytest.fixture(scope="module")
def empty_dir(tiny_dir, tmp_path_factory):
    return write_variant(
        tiny_dir,
        tmp_path_factory.mktemp("empty"),
        **{name: f"FROM {name} LIMIT 0" for name in SCHEMAS},
    )


@pytest.fixture(scope="module")
def scarce_dir(tiny_dir, tmp_path_factory):
    """Dataset with one training commune, null ozone and sunshine, constant PM10 and snow, and zero forecast error."""
    return write_variant(
        tiny_dir,
        tmp_path_factory.mktemp("scarce"),
        air_readings="SELECT * REPLACE (NULL::DOUBLE AS o3, 7.5::DOUBLE AS pm10) FROM air_readings",
        weather_daily="""
            SELECT * REPLACE (0.5::DOUBLE AS snowfall_sum, NULL::DOUBLE AS sunshine_duration) FROM weather_daily
        """,
        split_lists="SELECT commune, IF(commune = '75056', 'train', 'test') AS side FROM split_lists",
        forecast_log="SELECT * REPLACE (3::DOUBLE AS actual, 3::DOUBLE AS predicted) FROM forecast_log",
        land_zones="SELECT * REPLACE (0::DOUBLE AS hre) FROM land_zones",
    )


@pytest.mark.parametrize(
    "name",
    [
        "readings_clean",
        "socio_indicators",
        "chained_impute_weather",
        "hexbin_counts",
        "elastic_net_cv_path",
    ],
)
def test_empty_tables_give_empty_results(spark, empty_dir, name):
    assert JOBS[name](spark, empty_dir).count() == 0


@pytest.mark.parametrize(
    "name",
    [
        "weather_summary",
        "fd_histogram",
        "weather_correlations",
        "hexbin_counts",
        "outcome_summary",
        "feature_profile_report",
    ],
)
def test_constant_and_null_columns_match_reference_sql(spark, scarce_dir, name):
    assert_same_rows(
        JOBS[name](spark, scarce_dir), query_duckdb(scarce_dir, STATEMENTS[name])
    )


def test_single_fold_cv_has_row_counts_but_null_rmse(spark, tiny_dir, tmp_path):
    single_commune_dir = write_variant(
        tiny_dir, tmp_path, split_lists="SELECT '75056' AS commune, 'train' AS side"
    )
    cv_results = to_pandas(weather_models.ols_commune_cv(spark, single_commune_dir))
    assert (
        len(cv_results) == 3
        and (cv_results.n_rows > 0).all()
        and cv_results.rmse.isna().all()
    )
