import json

import numpy as np
import pandas as pd
import pytest

from airloom.domain import OUTCOMES, PANEL_KEY, WEATHER_MEASURES
from airloom.models.linear import MissingFeaturesError
from airloom.plans import linear_forecasts, weather_models
from airloom.plans.features import feature_table
from airloom.plans.panel import LAND_COLUMNS, weather_panel
from airloom.plans.panel_sql import WEATHER_PANEL
from airloom.plans.splits_sql import COMMUNE_SIDES
from airloom.plans.weather_sql import WEATHER_RESPONSE_EXPAND
from airloom.sources.files import Location
from airloom.streaming.weather import stream_model_scoring
from tests import by_hand
from tests.support import (
    assert_same_rows,
    to_pandas,
    query_duckdb,
    read_text,
    write_variant,
)

WEATHER_COLUMNS = list(WEATHER_MEASURES)


@pytest.fixture(scope="module")
def days(rough_dir):
    return query_duckdb(
        rough_dir, f"FROM ({WEATHER_PANEL}) JOIN ({COMMUNE_SIDES}) USING (ninsee)"
    ).dropna(subset=WEATHER_COLUMNS)


def get_training_days(days, target):
    train = days[days.side == "train"].dropna(subset=target)
    return train.assign(fold=train.groupby("ninsee").ngroup() % 5)


def reference_weather_prediction(train, target, test):
    intercept, weights = by_hand.least_squares(train[WEATHER_COLUMNS], train[target])
    return intercept + test[WEATHER_COLUMNS] @ weights


def standardize(train):
    features = pd.concat(
        [train[WEATHER_COLUMNS], by_hand.build_calendar_indicators(train.obs_date)],
        axis=1,
    )
    return ((features - features.mean()) / features.std(ddof=0)).fillna(0)


def test_ols_coefficients(spark, rough_dir, days, tmp_path):
    actual = to_pandas(
        weather_models.ols_coefficients(spark, rough_dir, tmp_path)
    ).sort_values(["target", "place"])
    for target in OUTCOMES:
        train = get_training_days(days, target)
        terms = actual[actual.target == target]
        intercept, weights = by_hand.least_squares(
            train[WEATHER_COLUMNS], train[target]
        )
        ranked_weights = weights.sort_values(key=abs, ascending=False)
        assert (
            terms.term.tolist() == ["intercept", *ranked_weights.index]
            and (terms.n_rows == len(train)).all()
        )
        assert terms.coefficient.tolist() == pytest.approx([intercept, *ranked_weights])
    assert [line.split("\t")[1] for line in read_text(tmp_path).splitlines()] == [
        "term",
        *actual.term,
    ]


def test_ols_commune_cv(spark, rough_dir, days):
    fold_metrics = weather_models.ols_commune_cv(spark, rough_dir).collect()
    assert len(fold_metrics) == 15
    for row in fold_metrics:
        train = get_training_days(days, row.target)
        held_out = train[train.fold == row.fold]
        errors = held_out[row.target] - reference_weather_prediction(
            train[train.fold != row.fold], row.target, held_out
        )
        mse = (errors**2).mean()
        assert row[2:] == pytest.approx(
            (
                len(errors),
                mse**0.5,
                errors.abs().mean(),
                1 - mse / held_out[row.target].var(ddof=0),
            )
        )


def test_saved_models_resolve_features_by_name_and_raise_on_missing_features(
    spark, rough_dir, days, tmp_path
):
    test = days[days.side == "test"]
    expected_parts = []
    for target in OUTCOMES:
        predicted = reference_weather_prediction(
            get_training_days(days, target), target, test
        )
        residual = test[target] - predicted
        expected_parts.append(
            test.assign(
                target=target,
                actual=test[target],
                predicted=predicted,
                residual=residual,
                abs_error=residual.abs(),
            )
        )
    scored = to_pandas(weather_models.saved_model_scoring(spark, rough_dir, tmp_path))
    assert_same_rows(scored, pd.concat(expected_parts)[scored.columns], 1e-7)

    panel_df = weather_panel(spark, rough_dir)
    models_location = Location(spark, str(tmp_path / "weather_models"))
    rescored = to_pandas(
        weather_models.score_saved_models(
            panel_df.select(*panel_df.columns[::-1]), models_location
        )
    )
    assert_same_rows(
        rescored.merge(scored[["target", *PANEL_KEY]]), scored, tolerance=0
    )
    with pytest.raises(MissingFeaturesError, match="rain_sum"):
        weather_models.score_saved_models(panel_df.drop("rain_sum"), models_location)


def test_rerun_does_not_score_stale_models(spark, tiny_dir, tmp_path):
    no_ozone_sql = "SELECT * REPLACE (NULL::DOUBLE AS o3) FROM air_readings"
    weather_models.saved_model_scoring(spark, tiny_dir, tmp_path)
    rerun_df = weather_models.saved_model_scoring(
        spark,
        write_variant(tiny_dir, tmp_path / "data", air_readings=no_ozone_sql),
        tmp_path,
    )
    assert set(to_pandas(rerun_df).target) == {"no2", "pm10"}


def test_stream_model_scoring_appends_each_prediction_once(
    spark, rough_dir, days, tmp_path
):
    expected = query_duckdb(rough_dir, WEATHER_RESPONSE_EXPAND)
    for target in OUTCOMES:
        expected[f"predicted_{target}"] = reference_weather_prediction(
            get_training_days(days, target), target, expected
        )
    for _ in range(2):
        actual_df = stream_model_scoring(spark, rough_dir, tmp_path)
        assert_same_rows(actual_df, expected[actual_df.columns], 1e-7)


def test_elastic_net_coefficients(spark, rough_dir, days):
    actual = (
        to_pandas(weather_models.elastic_net_coefficients(spark, rough_dir))
        .set_index(["target", "term"])
        .coefficient
    )
    for target, alpha in weather_models.SPARSE_ALPHAS.items():
        train = get_training_days(days, target)
        features = standardize(train)
        intercept, weights = by_hand.fit_elastic_net(
            features.to_numpy(), train[target].to_numpy(), alpha, 0.9
        )
        assert actual[target][["intercept", *features]].tolist() == pytest.approx(
            [intercept, *weights], abs=1e-6
        )


def test_elastic_net_cv_path(spark, rough_dir, days, tmp_path):
    cv_path = to_pandas(
        weather_models.elastic_net_cv_path(spark, rough_dir, tmp_path)
    ).sort_values(["target", "l1_ratio", "step_no"])
    best_params = cv_path[cv_path.chosen]
    assert (
        len(cv_path) == 450
        and best_params.index.tolist()
        == cv_path.groupby("target").cv_mse.idxmin().tolist()
    )
    saved_params = json.loads((tmp_path / "chosen_penalties.json").read_text())
    assert saved_params == best_params.set_index("target")[
        ["alpha", "l1_ratio"]
    ].to_dict("index")
    for row in cv_path.iloc[::67].itertuples():
        train = get_training_days(days, row.target)
        x = standardize(train).to_numpy()
        y = train[row.target].to_numpy()
        fold_mses = []
        for held_out in (train.fold == fold for fold in range(5)):
            intercept, weights = by_hand.fit_elastic_net(
                x[~held_out], y[~held_out], row.alpha, row.l1_ratio
            )
            fold_mses.append(((y - intercept - x @ weights)[held_out] ** 2).mean())
        alpha = (
            np.abs(x.T @ (y - y.mean())).max()
            / (len(y) * row.l1_ratio)
            * 0.001 ** (row.step_no / 49)
        )
        assert (row.alpha, row.cv_mse) == pytest.approx((alpha, np.mean(fold_mses)))


@pytest.fixture(scope="module")
def design(spark, data_dir):
    """Return the feature table's keys, labels and train/test assignment, along with its design matrix."""
    pdf = to_pandas(feature_table(spark, data_dir)).merge(
        query_duckdb(data_dir, COMMUNE_SIDES)
    )
    labels = pdf[[*PANEL_KEY, *OUTCOMES, "side"]]
    raw_features = pdf.drop(columns=labels.columns).replace(
        dict.fromkeys(LAND_COLUMNS, 777), np.nan
    )
    imputed = raw_features.fillna(raw_features[labels.side == "train"].median()).dropna(
        axis=1
    )
    return labels, pd.concat(
        [imputed, raw_features.isna().astype(int).add_suffix("_was_na")], axis=1
    )


def reference_forecast(labels, features):
    forecasts, weights = [], {}
    for target in OUTCOMES:
        train_mask, test_mask = (
            (labels.side == split) & labels[target].notna()
            for split in ("train", "test")
        )
        intercept, weights[target] = by_hand.least_squares(
            features[train_mask], labels[target][train_mask]
        )
        forecasts.append(
            labels[test_mask].assign(
                target=target,
                actual=labels[target],
                predicted=intercept + features @ weights[target],
            )
        )
    return (
        pd.concat(forecasts, ignore_index=True)[
            list(linear_forecasts.FORECAST_COLUMNS)
        ],
        weights,
    )


@pytest.fixture(scope="module")
def full_fit(design):
    return reference_forecast(*design)


def test_ols_forecast(spark, data_dir, full_fit, tmp_path):
    assert_same_rows(
        linear_forecasts.ols_forecast(spark, data_dir, tmp_path), full_fit[0], 1e-7
    )
    output_dir = tmp_path / "least_squares"
    assert sorted(path.name for path in output_dir.glob("predictions/target=*")) == [
        f"target={target}" for target in OUTCOMES
    ]
    assert json.loads((output_dir / "scores.json").read_text())["o3"][
        "test_rmse"
    ] == pytest.approx(by_hand.rmse(full_fit[0]).o3)
    assert read_text(output_dir).splitlines()[1].startswith("no2\tintercept\t")


def test_feature_means(spark, data_dir, design):
    labels, features = design
    expected = (
        features[labels.side == "train"]
        .mean()
        .rename_axis("feature")
        .reset_index(name="mean")
    )
    assert_same_rows(linear_forecasts.feature_means(spark, data_dir), expected)


def test_top_linear_features(spark, data_dir, full_fit):
    actual = to_pandas(
        linear_forecasts.top_linear_features(spark, data_dir)
    ).sort_values("place")
    for target, weights in full_fit[1].items():
        top_features = actual[actual.target == target]
        assert top_features.magnitude.tolist() == pytest.approx(
            weights.abs().nlargest(20).tolist()
        )
        assert top_features.coefficient.tolist() == pytest.approx(
            weights[top_features.feature].tolist()
        )


def test_ols_feature_ablation(spark, data_dir, design):
    labels, features = design
    actual = to_pandas(
        linear_forecasts.ols_feature_ablation(spark, data_dir)
    ).sort_values("target")
    train_labels = labels.loc[labels.side == "train", list(OUTCOMES)]
    for variant, excluded_cols in linear_forecasts.ABLATIONS.items():
        metrics, (forecast, _) = actual[actual.variant == variant], reference_forecast(
            labels, features.drop(columns=list(excluded_cols))
        )
        assert metrics.rmse.tolist() == pytest.approx(by_hand.rmse(forecast).tolist())
        assert metrics.n_test.tolist() == forecast.groupby("target").size().tolist()
        assert (
            metrics.n_train.tolist() == train_labels.count().tolist()
            and np.allclose(metrics.train_sd, train_labels.std())
        )
