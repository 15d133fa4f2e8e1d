import json

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from airloom.operators import chained, neighbours, power_transform, smoothing
from airloom.operators.chained import ChainedImputer
from airloom.operators.leaf_search import LeafIndex
from airloom.operators.moments import BivariateStats, complete_case_moments
from airloom.workspace import create_small_table
from tests import by_hand
from tests.support import assert_same_rows, to_pandas, rows


def to_spark(spark, pdf: pd.DataFrame):
    return spark.createDataFrame(pa.Table.from_pandas(pdf, preserve_index=False))


def test_bivariate_stats_are_numerically_stable_and_detect_constant_columns(spark):
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame({"x": 1e9 + rng.normal(size=5000), "flat": 0.1, "void": np.nan})
    pdf["y"] = (3 * (pdf.x - 1e9) + rng.normal(size=5000)).where(rng.random(5000) < 0.9)
    moments = complete_case_moments(
        to_spark(spark, pdf), [("x", "y"), ("flat", "y"), ("x", "flat"), ("x", "void")]
    )
    stats = BivariateStats.of(moments["x", "y"])
    assert (stats.n, stats.r) == (
        pdf.y.count(),
        pytest.approx((pdf.x - 1e9).corr(pdf.y)),
    )
    assert BivariateStats.of(moments["flat", "y"]).slope is None
    assert (
        BivariateStats.of(moments["x", "flat"]).slope,
        BivariateStats.of(moments["x", "flat"]).r,
    ) == (0, None)
    assert ("x", "void") not in moments


@pytest.fixture
def series():
    """Return time series ranging from one day to several Arrow batches long, some constant and some with a null."""
    rng = np.random.default_rng(2)
    entity_pdfs = [
        pd.DataFrame(
            {
                "id": f"e{i}",
                "day": np.arange(n) * 2,
                "x": rng.normal(size=n).cumsum() + rng.normal(size=n) * i,
                "y": 7.7,
            }
        )
        for i, n in enumerate([1, 2, 3, 4, 5, 2500, *rng.integers(3, 60, 40)])
    ]
    entity_pdfs[4].loc[4, "x"] = entity_pdfs[7].loc[0, "y"] = np.nan
    return pd.concat(entity_pdfs, ignore_index=True)


def test_smoothing_matches_reference_recurrence(spark, series):
    smoothed_df = smoothing.with_smoothed_lags(
        to_spark(spark, series.sample(frac=1, random_state=0)), "id", "day", ["x", "y"]
    )
    for measure in ("x", "y"):
        forecast = series.groupby("id")[measure].transform(
            lambda values: by_hand.best_forecast(values.to_numpy())
        )
        for lag, name in enumerate(smoothing.smoothed_names([measure])):
            series[name] = forecast.groupby(series.id).shift(lag)
    assert_same_rows(smoothed_df, series)
    lagged_df = smoothing.with_lags(
        smoothed_df, "id", "day", {"again": ("smoothed_x", 2)}
    )
    assert lagged_df.filter("again IS DISTINCT FROM smoothed_x_l3").count() == 0


def test_fitted_smoothing_weights_are_no_worse_than_fine_grid_search(spark, series):
    fits = to_pandas(
        smoothing.fit_smoothing_weights(to_spark(spark, series), "id", "day", ["x"])
    ).set_index("id")
    for entity, values in series.groupby("id").x:
        fit = fits.loc[entity]
        if len(values) < 3 or values.isna().any():
            assert np.isnan(fit.alpha) and np.isnan(fit.sse)
            continue
        errors = by_hand.exponential_smoothing(
            values.to_numpy(), np.append(np.linspace(0, 1, 5001), fit.alpha)
        )[1]
        assert (
            0 <= fit.alpha <= 1
            and fit.sse == pytest.approx(errors[-1])
            and fit.sse <= errors.min() * (1 + 1e-10)
        )


def test_power_transform_matches_exhaustive_grid_search(spark):
    rng = np.random.default_rng(3)
    pdf = pd.DataFrame(
        {
            "skewed": np.where(rng.random(200) < 0.1, np.nan, rng.lognormal(5, 2, 200)),
            "mixed": rng.normal(1, 3, 200) ** 3,
            "negative": -rng.lognormal(2, 1, 200),
            "mostly_zero": np.where(rng.random(200) < 0.95, 0, rng.random(200)),
        }
    )
    df = to_spark(spark, pdf)
    fits = power_transform.fit_power_transforms(df, list(pdf))
    reloaded = power_transform.power_fits_from_json(
        json.loads(json.dumps(power_transform.power_fits_to_json(fits)))
    )
    transformed = to_pandas(power_transform.apply_power_transforms(df, reloaded))
    for name, fit in fits.items():
        values = pdf[name].dropna().to_numpy()
        unscaled = by_hand.yeo_johnson(
            values, by_hand.fit_yeo_johnson_power(values)
        ).astype(float)
        assert (fit.n_values, fit.mean, fit.deviation) == pytest.approx(
            (len(values), unscaled.mean(), unscaled.std(ddof=1))
        )
        assert transformed[name].dropna().tolist() == pytest.approx(
            (unscaled - unscaled.mean()) / unscaled.std(ddof=1)
        )


def test_power_transform_handles_large_values_and_returns_null_for_constant_columns(
    spark,
):
    large_values = 1e9 * (1 + np.arange(50) ** 4 / 1e7)
    df = to_spark(
        spark, pd.DataFrame({"huge": large_values, "flat": 2.0, "void": np.nan})
    )
    fits = power_transform.fit_power_transforms(df, df.columns)
    transformed = to_pandas(power_transform.apply_power_transforms(df, fits))
    assert fits["huge"].power == -3
    assert (
        np.diff(transformed.huge) > 0
    ).all() and transformed.huge.std() == pytest.approx(1)
    assert transformed[["flat", "void"]].isna().all(axis=None)


@pytest.mark.parametrize("power", [0.0, 0.5, 2.0, -1.0])
@pytest.mark.parametrize("anchor", [0.0, 1.0, -1.0])
def test_power_transform_handles_positive_and_negative_values(spark, power, anchor):
    values = np.array([-3.0, 0.0, 0.5, 3.0])
    fit = power_transform.PowerFit(9, power, anchor, centre=0.25, spread=2.0)
    actual = to_pandas(
        power_transform.apply_power_transforms(
            to_spark(spark, pd.DataFrame({"x": values})), {"x": fit}
        )
    ).x
    assert (actual * fit.deviation + fit.mean).tolist() == pytest.approx(
        by_hand.yeo_johnson(values, power).astype(float)
    )


def test_knn_imputation_uses_inverse_distance_weights(spark):
    points = [
        (1.0, 10.0),
        (3.0, 40.0),
        (9.0, 99.0),
        (0.0, None),
        (3.0, None),
        (None, None),
    ]
    df = create_small_table(
        spark,
        [(i, *point, None) for i, point in enumerate(points)],
        "id int, x double, y double, z double",
    )
    imputed_df = neighbours.impute_from_neighbours(df, "id", ["x", "y", "z"], k=2)
    assert rows(imputed_df)[3:] == [
        (3, 0.0, pytest.approx(17.5), None),
        (4, 3.0, 40.0, None),
        (5, None, None, None),
    ]


@pytest.fixture
def small_cells(monkeypatch):
    monkeypatch.setattr(neighbours, "CELL_ROWS", 40)
    monkeypatch.setattr(neighbours, "TILE_ROWS", 100)
    monkeypatch.setattr(neighbours, "_PAIRS_AT_ONCE", 500)


def test_knn_cell_search_is_exact_with_duplicate_points(spark, small_cells):
    rng = np.random.default_rng(4)
    pdf = pd.DataFrame(
        rng.normal(size=(1500, 1)) * 3 + rng.normal(size=(1500, 5)),
        columns=list("abcde"),
    )
    pdf.loc[:499, ["a", "b", "c", "d"]] = 0.5
    pdf.loc[500:559, "a"] = 777.0
    pdf = pdf.mask(rng.random(pdf.shape) < [0, 0, 0, 0.2, 0.6]).assign(
        id=[f"k{i}" for i in rng.permutation(1500)]
    )
    expected = by_hand.knn_impute(pdf, "id", list("abcde"), list("de"), k=10)
    assert_same_rows(
        neighbours.impute_from_neighbours(to_spark(spark, pdf), "id", list("de"), k=10),
        expected,
    )


def generate_commune_statistics(n_rows: int) -> np.ndarray:
    """Generate 33 features from a shared size factor and six other latent factors. The last nine contain NaNs."""
    rng = np.random.default_rng(7)
    signal = rng.normal(size=(n_rows, 7)) @ np.vstack(
        [np.full(33, 0.9), rng.normal(0, 0.15, (6, 33))]
    )
    points = signal + rng.normal(0, 0.15, signal.shape)
    points[:, 24:][rng.random((n_rows, 9)) < 0.05] = np.nan
    return points


def test_knn_cell_search_is_exact_in_high_dimensions(spark, small_cells):
    pdf = (
        pd.DataFrame(generate_commune_statistics(900))
        .add_prefix("c")
        .assign(id=range(900))
    )
    feature_cols = list(pdf.columns[:33])
    expected = by_hand.knn_impute(pdf, "id", feature_cols, feature_cols[24:], k=10)
    assert_same_rows(
        neighbours.impute_from_neighbours(
            to_spark(spark, pdf), "id", feature_cols[24:]
        ),
        expected,
    )


def test_leaf_index_prunes_most_candidate_pairs(monkeypatch):
    points = generate_commune_statistics(16_000)
    screened_pairs = []
    original_screen = LeafIndex._screen
    monkeypatch.setattr(
        LeafIndex,
        "_screen",
        lambda *args: screened_pairs.append(result := original_screen(*args)) or result,
    )
    queries = points[np.isnan(points[:, 32])]
    index = LeafIndex(points, complete=np.arange(33) < 24)
    index.nearest(
        queries,
        np.full(len(queries), 32),
        np.full(len(queries), np.inf),
        ~np.isnan(points).T,
        k=10,
    )
    assert sum(pairs.size for pairs in screened_pairs) < 0.2 * len(queries) * len(
        points
    )


def test_approximate_knn_distances_are_within_slack_factor(spark, small_cells):
    rng = np.random.default_rng(5)
    pdf = pd.DataFrame(rng.random((1200, 3)), columns=list("abc")).assign(
        id=range(1200), h=[np.nan] * 200 + [1.0] * 1000
    )
    actual = to_pandas(
        neighbours.find_nearest_donors(
            to_spark(spark, pdf), "id", list("abc"), ["h"], k=5, slack=1.5
        )
    )
    points = pdf[list("abc")].to_numpy()
    exact_distances = np.sort(np.linalg.norm(points[:200, None] - points[200:], axis=2))
    assert (
        len(actual) == 1000
        and (
            actual.distance <= 1.5 * exact_distances[actual.id, actual.place - 1]
        ).all()
    )


@pytest.fixture
def gappy():
    rng = np.random.default_rng(6)
    pdf = pd.DataFrame(
        rng.normal(size=(4000, 1)) * [3, 2, 50]
        + rng.normal(size=(4000, 3)) * [1, 1, 30]
        + 1000,
        columns=list("abc"),
    )
    return pdf.mask(rng.random(pdf.shape) < [0.05, 0.1, 0.2])


@pytest.mark.parametrize("gathered_cells", [0, chained.MAX_GATHERED_CELLS])
def test_chained_imputer_matches_regressions_on_full_dataset(
    spark, gappy, monkeypatch, gathered_cells
):
    monkeypatch.setattr(chained, "MAX_GATHERED_CELLS", gathered_cells)
    df = to_spark(spark, gappy.assign(id=gappy.index, void=np.nan))
    imputer = ChainedImputer.fit(df, [*gappy, "void"], max_rounds=2)
    reloaded = ChainedImputer.from_json(json.loads(json.dumps(imputer.to_json())))
    imputed = (
        to_pandas(reloaded.fill(df)).set_index("id").sort_index().rename_axis(None)
    )
    assert imputed.void.isna().all() and imputed[list(gappy)].where(
        gappy.notna()
    ).equals(gappy)
    assert (
        (imputed[list(gappy)] - by_hand.impute_chained_least_squares(gappy, 2)).abs()
        < 0.005 * gappy.std()
    ).all(axis=None)


def test_chained_imputer_stops_on_convergence(spark, gappy):
    df = to_spark(spark, gappy)
    assert 1 < len(ChainedImputer.fit(df, list(gappy), tolerance=0.05).rounds) < 10
    univariate_df = ChainedImputer.fit(df, ["a"]).filled_cells(df, [])
    assert rows(univariate_df.distinct()) == [("a", pytest.approx(gappy.a.median()))]
