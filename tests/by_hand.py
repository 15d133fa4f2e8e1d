"""Unoptimized NumPy reference implementations of the fitted operators, written directly from their definitions."""

import numpy as np
import pandas as pd


def exponential_smoothing(
    x: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the forecasts per day and smoothing weight, and the sum of squared errors per weight."""
    forecasts = np.full((len(x), len(weights)), np.nan)
    for t in range(1, len(x)):
        forecasts[t] = (
            x[0] if t == 1 else weights * x[t - 1] + (1 - weights) * forecasts[t - 1]
        )
    return forecasts, ((x[1:, None] - forecasts[1:]) ** 2).sum(axis=0)


def best_forecast(x: np.ndarray) -> np.ndarray:
    if np.isnan(x).any():
        return np.full(len(x), np.nan)
    forecasts, errors = exponential_smoothing(x, np.arange(101) / 100)
    return forecasts[:, np.argmax(errors <= errors.min() * (1 + 1e-10))]


def yeo_johnson(x: np.ndarray, power: float) -> np.ndarray:
    base = np.abs(x).astype(np.longdouble) + 1
    positive = np.log(base) if power == 0 else (base**power - 1) / power
    negative = -np.log(base) if power == 2 else -(base ** (2 - power) - 1) / (2 - power)
    return np.where(x >= 0, positive, negative)


def yeo_johnson_log_likelihood(x: np.ndarray, power: float) -> float:
    return (
        -len(x) / 2 * np.log(yeo_johnson(x, power).var())
        + (power - 1) * (np.sign(x) * np.log1p(np.abs(x))).sum()
    )


def fit_yeo_johnson_power(x: np.ndarray) -> float:
    return max(
        np.arange(-3000, 3001) / 1000,
        key=lambda power: yeo_johnson_log_likelihood(x, power),
    )


def knn_impute(
    pdf: pd.DataFrame, key: str, coordinates: list, columns: list, k: int
) -> pd.DataFrame:
    pdf = pdf.sort_values(key, ignore_index=True)
    points = pdf[coordinates].to_numpy(float)
    imputed = pdf.copy()
    for column in columns:
        values = pdf[column].to_numpy(float)
        for row in np.flatnonzero(np.isnan(values)):
            squared_diffs = (points - points[row]) ** 2
            n_shared_dims = (~np.isnan(squared_diffs)).sum(axis=1)
            donors = np.flatnonzero(~np.isnan(values) & (n_shared_dims > 0))
            distances = np.sqrt(
                np.nansum(squared_diffs[donors], axis=1)
                * len(coordinates)
                / n_shared_dims[donors]
            )
            nearest = np.argsort(distances, kind="stable")[:k]
            if len(nearest):
                weights = (
                    distances[nearest] == 0
                    if distances[nearest[0]] == 0
                    else 1 / distances[nearest]
                )
                imputed.loc[row, column] = np.average(
                    values[donors[nearest]], weights=weights
                )
    return imputed


def impute_chained_least_squares(pdf: pd.DataFrame, rounds: int) -> pd.DataFrame:
    missing = pdf.isna()
    imputed = pdf.fillna(pdf.median())
    for column in (
        sorted(pdf.columns, key=lambda name: (missing[name].sum(), name)) * rounds
    ):
        design = np.column_stack([np.ones(len(pdf)), imputed.drop(columns=column)])
        weights = np.linalg.lstsq(design[~missing[column]], pdf[column].dropna())[0]
        imputed.loc[missing[column], column] = design[missing[column]] @ weights
    return imputed


def least_squares(features: pd.DataFrame, target: pd.Series) -> tuple[float, pd.Series]:
    """Return the intercept and weights of the minimum-norm solution on standardised features, computed by SVD."""
    non_constant = features.loc[:, features.nunique() > 1].astype(float)
    scaled = (non_constant - non_constant.mean()) / non_constant.std(ddof=0)
    solution = np.linalg.lstsq(scaled, target - target.mean(), rcond=1e-9)[0]
    weights = (solution / non_constant.std(ddof=0)).reindex(
        features.columns, fill_value=0.0
    )
    return target.mean() - features.mean() @ weights, weights


def fit_elastic_net(
    features: np.ndarray, target: np.ndarray, alpha: float, l1_ratio: float
) -> tuple[float, np.ndarray]:
    """Return the intercept and weights, fitted by coordinate descent."""
    centred = features - features.mean(axis=0)
    gram = centred.T @ centred / len(target)
    target_cov = centred.T @ target / len(target)
    weights = np.zeros(len(target_cov))
    prev_weights = np.ones(len(target_cov))
    while np.abs(weights - prev_weights).max() > 1e-10:
        prev_weights = weights.copy()
        for j in range(len(target_cov)):
            residual_cov = target_cov[j] - gram[j] @ weights + gram[j, j] * weights[j]
            weights[j] = (
                np.sign(residual_cov)
                * max(abs(residual_cov) - alpha * l1_ratio, 0)
                / (gram[j, j] + alpha * (1 - l1_ratio))
            )
    return target.mean() - features.mean(axis=0) @ weights, weights


def target_encode(
    categories: pd.Series, labels: pd.Series, fold: pd.Series
) -> pd.Series:
    """Encode categories as smoothed target means: out-of-fold for labelled rows, and from all folds for the rest."""

    def fit_encoding(train_labels: pd.Series) -> pd.Series:
        groups = train_labels.groupby(categories)
        variance = train_labels.var(ddof=0)
        category_weight = (
            groups.size() * variance / (groups.size() * variance + groups.var(ddof=0))
        )
        return categories.map(
            category_weight * groups.mean()
            + (1 - category_weight) * train_labels.mean()
        ).fillna(train_labels.mean())

    encoded = fit_encoding(labels)
    for fold_id, held_out in fold.groupby(fold):
        encoded[held_out.index] = fit_encoding(labels[fold != fold_id])[held_out.index]
    return encoded


def build_calendar_indicators(days: pd.Series) -> pd.DataFrame:
    dates = pd.to_datetime(days).dt
    weekdays = pd.date_range("2018-01-01", periods=7).day_name()
    months = pd.date_range("2018-01-01", periods=12, freq="MS").month_name()
    indicators = {name: dates.day_name() == name for name in weekdays} | {
        name: dates.month_name() == name for name in months
    }
    return pd.DataFrame(
        {
            f"is_{name.lower()}": column.astype(int)
            for name, column in indicators.items()
        }
    )


def kernel_density(
    values: np.ndarray, points: np.ndarray, bandwidth: float
) -> np.ndarray:
    kernel_means = np.array(
        [np.exp(-(((x - values) / bandwidth) ** 2) / 2).mean() for x in points]
    )
    return kernel_means / bandwidth / np.sqrt(2 * np.pi)


def rmse(pdf: pd.DataFrame) -> pd.Series:
    return ((pdf.actual - pdf.predicted) ** 2).groupby(pdf.target).mean() ** 0.5
