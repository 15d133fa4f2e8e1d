"""Tests for jobs with randomized or approximate output, which check properties rather than exact values."""

import numpy as np
import pandas as pd
import pytest

from airloom.plans import exploration, readings, splits
from airloom.plans.exploration_sql import MODELLED_DAYS, WEATHER_VALUES
from airloom.plans.panel_sql import MERGED_PANEL
from airloom.plans.readings_sql import READINGS_CLEAN
from airloom.plans.splits_sql import SIDED_READINGS
from tests import by_hand
from tests.support import assert_same_rows, to_pandas, query_duckdb, read_text


def test_commune_split(spark, rough_dir, tmp_path):
    assignments = to_pandas(
        splits.commune_split(spark, rough_dir, tmp_path)
    ).sort_values("ninsee")
    assert_same_rows(
        assignments[["ninsee"]],
        query_duckdb(rough_dir, f"SELECT DISTINCT ninsee FROM ({MODELLED_DAYS})"),
    )
    assert (assignments.side == "train").sum() == 4 * len(assignments) // 5
    assert (
        abs(np.corrcoef(assignments.side == "test", np.arange(len(assignments)))[0, 1])
        < 0.2
    )
    assert set(read_text(tmp_path / "communes" / "side=test").split()) == {
        "ninsee",
        *assignments.ninsee[assignments.side == "test"],
    }


def test_commune_kfold(spark, rough_dir):
    folds = to_pandas(splits.commune_kfold(spark, rough_dir))
    expected = query_duckdb(
        rough_dir,
        f"SELECT ninsee, count(*) AS n_days FROM ({SIDED_READINGS}) WHERE side = 'train' GROUP BY 1",
    )
    assert_same_rows(folds.drop(columns="fold"), expected)
    assert np.bincount(folds.fold).tolist() == [
        len(part) for part in np.array_split(folds.index, 5)
    ]


def test_readings_sample(spark, rough_dir):
    sample = to_pandas(readings.readings_sample(spark, rough_dir))
    population = query_duckdb(rough_dir, READINGS_CLEAN)
    assert len(sample) == len(sample.drop_duplicates().merge(population)) == 10_000
    for get_group_key in (
        lambda df: pd.to_datetime(df.obs_date).dt.month,
        lambda df: df.ninsee.str[:2],
    ):
        frequency_diffs = get_group_key(sample).value_counts(
            normalize=True
        ) - get_group_key(population).value_counts(normalize=True)
        assert frequency_diffs.abs().max() < 0.025


def assert_within_rank_error(estimates, values, group_cols, value_col, count_col):
    groups = values.groupby(group_cols)[value_col]
    assert len(estimates) == len(groups) * estimates.pct.nunique()
    for row in estimates.to_dict("records"):
        group = groups.get_group(tuple(row[name] for name in group_cols))
        ranks = 1 + np.flatnonzero(np.sort(group) == row["estimate"])
        assert (
            row[count_col] == len(group)
            and np.abs(ranks - len(group) * row["pct"] / 100).min()
            <= 0.001 * len(group) + 1
        )


def test_weather_quantiles_approx(spark, rough_dir):
    monthly_sql = f"SELECT *, date_trunc('month', obs_date)::DATE AS month_start FROM ({WEATHER_VALUES})"
    values = query_duckdb(rough_dir, monthly_sql).dropna()
    estimates = to_pandas(exploration.weather_quantiles_approx(spark, rough_dir))
    assert_within_rank_error(
        estimates, values, ["measure", "month_start"], "value", "n_values"
    )


def assert_density_close(curve, values, bandwidth, n_points):
    curve = curve.sort_values("point_no")
    assert np.allclose(curve.x, np.linspace(values.min(), values.max(), n_points))
    assert curve.bandwidth.tolist() == pytest.approx([bandwidth] * n_points)
    expected = by_hand.kernel_density(values.to_numpy(), curve.x, bandwidth)
    assert (
        curve.density.min() >= 0
        and np.abs(curve.density - expected).max() <= 0.001 * expected.max()
    )


def silverman_bandwidth(values):
    spread = (
        min(values.std(), (values.quantile(0.75) - values.quantile(0.25)) / 1.34)
        or values.std()
    )
    return 1.2 * 0.9 * spread * len(values) ** -0.2


def test_kernel_density(spark, rough_dir):
    curves = to_pandas(exploration.kernel_density(spark, rough_dir)).groupby("measure")
    for measure, values in (
        query_duckdb(rough_dir, WEATHER_VALUES).dropna().groupby("measure").value
    ):
        assert_density_close(
            curves.get_group(measure), values, silverman_bandwidth(values), 512
        )


def test_commune_feature_densities(spark, tiny_dir):
    panel = query_duckdb(tiny_dir, MERGED_PANEL)
    curves = to_pandas(exploration.commune_feature_densities(spark, tiny_dir))
    assert {"n_population", "perc_tree"} < set(curves.measure)
    for measure, curve in curves.groupby("measure"):
        assert_density_close(
            curve,
            panel[measure].dropna(),
            silverman_bandwidth(panel[measure].dropna()),
            512,
        )
