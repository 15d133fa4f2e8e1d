import json

import numpy as np
import pandas as pd
import pytest

from airloom.domain import (
    DAILY_MEASURES,
    PANEL_KEY,
    UNDOCUMENTED_COMMUNES,
    WEATHER_MEASURES,
)
from airloom.operators.chained import ChainedImputer
from airloom.plans import exploration, features, imputation
from airloom.plans.dimensions import COVER_PERCENTAGES
from airloom.plans.panel import LAND_SHARES, LAND_SIZES
from airloom.plans.panel_sql import MERGED_PANEL, WEATHER_PANEL
from airloom.plans.readings_sql import VALID_READINGS
from airloom.plans.weather import WEATHER_KEY, load_weather
from airloom.plans.weather_sql import DISTINCT_WEATHER
from tests import by_hand
from tests.support import assert_same_rows, to_pandas, query_duckdb


@pytest.fixture(scope="module")
def panel(rough_dir):
    return query_duckdb(rough_dir, MERGED_PANEL)


@pytest.fixture(scope="module")
def statics(spark, rough_dir):
    return to_pandas(features.static_features(spark, rough_dir)).sort_values(
        "ninsee", ignore_index=True
    )


@pytest.fixture(scope="module")
def filled_statics(statics):
    documented = statics[~statics.ninsee.isin(UNDOCUMENTED_COMMUNES)]
    impute_cols = list(features.NEIGHBOUR_FILLED)
    feature_cols = [
        name
        for name in features.STATIC_FEATURES
        if name in impute_cols or documented[name].notna().all()
    ]
    return by_hand.knn_impute(documented, "ninsee", feature_cols, impute_cols, k=10)


@pytest.fixture(scope="module")
def smoothed(rough_dir):
    daily_df = query_duckdb(rough_dir, f"{WEATHER_PANEL} ORDER BY ALL")
    for measure in DAILY_MEASURES:
        forecast = daily_df.groupby("ninsee")[measure].transform(
            lambda values: by_hand.best_forecast(values.to_numpy())
        )
        for lag, suffix in enumerate(["", "_l2", "_l3"]):
            daily_df[f"smoothed_{measure}{suffix}"] = forecast.groupby(
                daily_df.ninsee
            ).shift(lag)
    return daily_df.dropna(subset="smoothed_temperature_2m_max_l3")


def test_static_features_transform_each_commune_once(statics, panel):
    communes = panel.drop_duplicates("ninsee").sort_values("ninsee", ignore_index=True)
    assert_same_rows(
        statics[["ninsee", "land_missing", *LAND_SHARES]],
        communes[["ninsee", "land_missing", *LAND_SHARES]],
    )
    raw_features = {
        "commune_area": communes.commune_area.replace(777, np.nan),
        "pop_0_29": communes[["n_age_0_14", "n_age_15_29"]].sum(axis=1),
        "nb_sites_inconnu": communes.nb_sites_inconnu,
        "conso_totale_tertiaire": communes.conso_totale_tertiaire,
    }
    for name, values in raw_features.items():
        observed = values.dropna().to_numpy()
        unscaled = by_hand.yeo_johnson(
            observed, by_hand.fit_yeo_johnson_power(observed)
        ).astype(float)
        assert statics[name].isna().equals(values.isna())
        assert statics[name].dropna().tolist() == pytest.approx(
            (unscaled - unscaled.mean()) / unscaled.std(ddof=1)
        )
    transformed = statics.drop(columns=["ninsee", "land_missing", *LAND_SHARES]).dropna(
        axis=1, how="all"
    )
    assert np.allclose(transformed.mean(), 0) and np.allclose(transformed.std(), 1)


def test_commune_null_profile(spark, rough_dir, statics):
    n_null = statics.isna().sum(axis=1)
    expected = pd.DataFrame(
        {"ninsee": statics.ninsee, "n_null": n_null, "null_pct": 100 * n_null / 48}
    )
    assert_same_rows(features.commune_null_profile(spark, rough_dir), expected)


def test_knn_imputed_statics_match_brute_force_reference(
    spark, rough_dir, filled_statics, tmp_path
):
    assert_same_rows(
        features.knn_imputed_statics(spark, rough_dir, tmp_path), filled_statics
    )
    report = json.loads((tmp_path / "imputed_statics_nulls.json").read_text())
    assert report["before"]["median_income"] > report["after"]["median_income"] == 0


def test_imputation_histograms(spark, rough_dir, statics, filled_statics):
    histograms = to_pandas(imputation.imputation_histograms(spark, rough_dir))
    groups = histograms.sort_values("bin_no").groupby(["measure", "stage"])
    assert (
        len(groups)
        == 2 * (statics[list(features.NEIGHBOUR_FILLED)].nunique() > 1).sum()
    )
    for (measure, stage), bins in groups:
        counts, edges = np.histogram(
            {"before": statics, "after": filled_statics}[stage][measure].dropna(), 30
        )
        assert bins.n_communes.tolist() == counts.tolist() and np.allclose(
            bins.bin_low, edges[:-1]
        )


def test_smoothed_lag_features(spark, rough_dir, smoothed):
    assert_same_rows(features.smoothed_lag_features(spark, rough_dir), smoothed)


def test_feature_table_joins_lag_calendar_and_static_features(
    spark, rough_dir, smoothed, filled_statics
):
    masked = filled_statics.assign(
        building_height_m=filled_statics.building_height_m.mask(
            filled_statics.land_missing == 1
        )
    )
    expected = pd.concat(
        [smoothed, by_hand.build_calendar_indicators(smoothed.obs_date)], axis=1
    )
    expected = expected.merge(
        masked.fillna(dict.fromkeys(LAND_SIZES, 777)), on="ninsee", how="left"
    )
    assert_same_rows(features.feature_table(spark, rough_dir), expected)


def test_incremental_refresh_matches_full_recompute_and_is_idempotent(
    spark, rough_dir, smoothed, tmp_path
):
    updated_communes = query_duckdb(
        rough_dir, f"FROM ({VALID_READINGS}) WHERE received_at >= '2017-12-01 00:00+00'"
    ).ninsee
    for _ in range(2):
        store_df = features.feature_refresh(spark, rough_dir, tmp_path)
        assert_same_rows(
            store_df,
            smoothed.assign(refreshed=smoothed.ninsee.isin(updated_communes))[
                store_df.columns
            ],
        )


def test_smoothing_alpha_fit_finds_global_minimum(spark, tiny_dir):
    by_commune = query_duckdb(tiny_dir, f"{WEATHER_PANEL} ORDER BY ALL").groupby(
        "ninsee"
    )
    fits = to_pandas(features.smoothing_alpha_fit(spark, tiny_dir))
    assert len(fits) == len(DAILY_MEASURES) * len(by_commune)
    for fit in fits.itertuples():
        series = by_commune.get_group(fit.ninsee)[fit.measure].to_numpy()
        assert np.isnan(fit.sse) == (
            len(series) < 3 or np.isnan(series).any()
        ) and fit.n_days == len(series)
        assert not fit.sse > by_hand.exponential_smoothing(
            series, np.linspace(0, 1, 2001)
        )[1].min() * (1 + 1e-10)


def test_chained_impute_weather_matches_least_squares_reference(
    spark, rough_dir, tmp_path
):
    weather = query_duckdb(rough_dir, DISTINCT_WEATHER).set_index(list(WEATHER_KEY))
    cells = to_pandas(imputation.chained_impute_weather(spark, rough_dir, tmp_path))
    expected = by_hand.impute_chained_least_squares(weather, rounds=10).stack()[
        pd.MultiIndex.from_frame(cells.iloc[:, :3])
    ]
    is_close = np.abs(
        cells.filled_value - expected.to_numpy()
    ) < 0.05 * cells.measure.map(weather.std())
    assert len(cells) == weather.isna().sum().sum() and is_close.mean() >= 0.98

    completed = (
        pd.read_parquet(tmp_path / "completed_weather")
        .set_index(list(WEATHER_KEY))
        .loc[weather.index]
    )
    assert completed.notna().all(axis=None) and completed.where(weather.notna()).equals(
        weather
    )
    saved_imputer = ChainedImputer.from_json(
        json.loads((tmp_path / "weather_imputer.json").read_text())
    )
    assert_same_rows(
        saved_imputer.filled_cells(load_weather(spark, rough_dir), WEATHER_KEY), cells
    )


def test_chained_impute_panel_imputes_columns_below_null_threshold(
    spark, rough_dir, panel, tmp_path
):
    cells = to_pandas(imputation.chained_impute_panel(spark, rough_dir, tmp_path))
    null_rate = panel.isna().mean()
    assert (
        cells.measure.value_counts().to_dict()
        == panel.isna().sum()[(null_rate > 0) & (null_rate < 0.15)].to_dict()
    )
    assert np.isfinite(cells.filled_value).all()
    min_temperatures = cells[cells.measure == "temperature_2m_min"].merge(
        panel, on=list(PANEL_KEY)
    )
    assert min_temperatures.filled_value.corr(min_temperatures.temperature_2m_max) > 0.6
    completed = pd.read_parquet(tmp_path / "completed_panel")
    assert list(completed) == list(
        null_rate[null_rate < 0.15].index
    ) and completed.notna().all(axis=None)
    assert json.loads((tmp_path / "panel_columns.json").read_text())["dropped"] == list(
        null_rate[null_rate >= 0.15].index
    )


def test_completed_panel_profile_matches_stored_panel(
    spark, rough_dir, panel, tmp_path
):
    profile = exploration.completed_panel_profile(spark, rough_dir, tmp_path).collect()
    completed = pd.read_parquet(tmp_path / "completed_panel")
    assert len(profile) == 3 * (completed.shape[1] - 5)
    for row in profile:
        x = completed[row.feature]
        y = completed[row.outcome]
        summary_stats = x.describe()[["min", "25%", "50%", "mean", "75%", "max", "std"]]
        expected = (
            len(panel),
            panel[row.feature].isna().sum(),
            *summary_stats,
            x.corr(y),
            *np.polyfit(x, y, 1),
        )
        assert row[2:] == pytest.approx(expected)
    for chart, group_cols in (
        ("histograms", "measure"),
        ("hexbins", ["feature", "outcome"]),
    ):
        assert set(
            pd.read_parquet(tmp_path / f"completed_{chart}")
            .groupby(group_cols)
            .n_rows.sum()
        ) == {len(panel)}
    assert (
        len(pd.read_parquet(tmp_path / "completed_densities")) == 512 * len(profile) / 3
    )


def test_weather_imputation_histograms_count_every_value(spark, rough_dir):
    weather = query_duckdb(rough_dir, DISTINCT_WEATHER)
    histograms = to_pandas(
        imputation.weather_imputation_histograms(spark, rough_dir)
    ).sort_values("bin_no")
    for measure in WEATHER_MEASURES:
        counts = histograms[histograms.measure == measure].groupby("stage").n_rows
        assert counts.size().tolist() == [30, 30]
        assert counts.sum().to_dict() == {
            "before": weather[measure].count(),
            "after": len(weather),
        }


def test_imputation_validation_r2_is_close_to_linear_regression(spark, data_dir):
    weather = query_duckdb(data_dir, DISTINCT_WEATHER)[list(WEATHER_MEASURES)]
    scores = to_pandas(imputation.imputation_validation(spark, data_dir))
    complete_rows = weather.dropna()
    assert len(scores) == len(WEATHER_MEASURES) and np.allclose(
        scores.mean_r2, scores.r2.mean()
    )
    for score in scores.itertuples():
        predictors = complete_rows.drop(columns=score.measure)
        target = complete_rows[score.measure]
        intercept, weights = by_hand.least_squares(predictors, target)
        assert score.n_observed == weather[score.measure].count()
        assert abs(score.points - score.n_observed / 10) < 5 * np.sqrt(
            0.09 * score.n_observed
        )
        assert score.r2 == pytest.approx(
            1 - (target - intercept - predictors @ weights).var() / target.var(),
            abs=0.1,
        )


def test_panel_imputation_validation_r2_is_high_for_totals_and_low_for_noise(
    spark, rough_dir, panel
):
    scores = to_pandas(
        imputation.panel_imputation_validation(spark, rough_dir)
    ).set_index("measure")
    null_rate = panel.isna().mean()
    assert (
        scores.n_observed.to_dict()
        == panel.count()[(null_rate > 0) & (null_rate < 0.15)].to_dict()
    )
    assert (
        scores.r2["n_population"] > 0.99
        and scores.r2["wind_direction_10m_dominant"] < 0.5
    )


def test_zone_heights_are_imputed_from_approximate_nearest_neighbours(spark, rough_dir):
    zones = (
        query_duckdb(rough_dir, "FROM land_zones")
        .dropna(subset=COVER_PERCENTAGES)
        .set_index("objectid")
    )
    donors = zones[zones.hre.fillna(0) != 0]
    cover_cols = list(COVER_PERCENTAGES)
    imputed_rows = imputation.zone_height_knn_approx(spark, rough_dir).collect()
    assert {row.objectid for row in imputed_rows} == set(zones.index) - set(
        donors.index
    )
    for row in imputed_rows:
        distances = np.sqrt(
            ((donors[cover_cols] - zones[cover_cols].loc[row.objectid]) ** 2).sum(
                axis=1
            )
        )
        neighbour_distances = distances[row.donor_ids].to_numpy()
        assert (
            len(set(row.donor_ids)) == 10
            and (np.diff(neighbour_distances) > -1e-9).all()
        )
        assert neighbour_distances[-1] <= 1.1 * distances.nsmallest(10).max()
        weights = (
            neighbour_distances == 0
            if neighbour_distances[0] == 0
            else 1 / neighbour_distances
        )
        assert row.filled_hre == pytest.approx(
            np.average(donors.hre[row.donor_ids], weights=weights)
        )
