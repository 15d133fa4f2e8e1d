"""Small, interpretable linear models that predict pollution from same-day weather and can score live data."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from airloom.domain import OUTCOMES, PANEL_KEY, WEATHER_MEASURES
from airloom.functions.dates import calendar_indicators
from airloom.functions.sql import identity_expressions, double_literal
from airloom.models.elastic_net import Problem, cross_validate
from airloom.models.linear import (
    LinearModel,
    TrainingMoments,
    least_squares,
    load_models,
    predict_from_columns,
    save_models,
)
from airloom.models.metrics import compute_error_metrics, with_errors
from airloom.operators.columns import column_name, melt
from airloom.operators.design import DesignMatrix
from airloom.operators.moments import Moments, grouped_moments, merge_moments
from airloom.operators.splits import deal_folds
from airloom.plans.panel import weather_panel
from airloom.plans.splits import N_FOLDS, load_splits
from airloom.sources.delimited import TAB
from airloom.sources.files import Location
from airloom.sources.outputs import OutputWriter
from airloom.workspace import materialize, create_small_table

WEATHER_AND_CALENDAR = identity_expressions(WEATHER_MEASURES) | calendar_indicators(
    "obs_date"
)

# Elastic net regularization strength per pollutant, and the L1 ratio shared by all three models.
SPARSE_ALPHAS = {"no2": 0.0434, "o3": 0.0128, "pm10": 0.0218}
SPARSE_L1_RATIO = 0.9


def _load_complete_weather_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        weather_panel(spark, data_dir)
        .dropna(subset=WEATHER_MEASURES)
        .join(load_splits(spark, data_dir), "ninsee")
    )


def load_training_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the commune-days in the training split that have no missing weather measures."""
    return _load_complete_weather_days(spark, data_dir).filter("side = 'train'")


def fit_weather_models(train_df: DataFrame) -> list[LinearModel]:
    """Fit one OLS model per pollutant on the weather measures. Expects rows with complete weather."""
    moments_by_target = TrainingMoments(
        train_df, DesignMatrix(identity_expressions(WEATHER_MEASURES)), OUTCOMES
    ).by_target()
    return [
        least_squares(moments, WEATHER_MEASURES, target)
        for target, moments in moments_by_target.items()
    ]


def save_weather_models(train_df: DataFrame, model_dir: Location) -> None:
    save_models(fit_weather_models(train_df), model_dir)
    model_dir.mark_complete()


def build_coefficient_table(
    spark: SparkSession, models: Sequence[LinearModel]
) -> DataFrame:
    """Return each model's coefficients, ranked from 1 by descending magnitude, with the intercept at rank 0."""
    return create_small_table(
        spark,
        (
            (m.target, term, coef, rank, m.n_rows)
            for m in models
            for rank, term, coef in m.ranked_terms()
        ),
        "target string, term string, coefficient double, place int, n_rows bigint",
    )


def ols_coefficients(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each pollutant's OLS coefficients on the unscaled weather measures, and write them as a TSV report."""
    coefficients_df = build_coefficient_table(
        spark, fit_weather_models(load_training_days(spark, data_dir))
    )
    OutputWriter.of(spark, out_dir, "ols_coefficients").report(
        "coefficients", coefficients_df, TAB, ["target", "place"]
    )
    return coefficients_df


def score_saved_models(df: DataFrame, model_dir: Location) -> DataFrame:
    """Return predictions and errors for the models last saved in ``model_dir``. Fails if ``df`` lacks a feature."""
    return with_errors(
        predict_from_columns(df, load_models(model_dir), PANEL_KEY).drop("model_no")
    )


def saved_model_scoring(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and save the weather models, then reload them to score the test communes."""
    outputs = OutputWriter.of(spark, out_dir, "saved_model_scoring")
    daily_df = materialize(_load_complete_weather_days(spark, data_dir))
    model_dir = outputs.root / "weather_models"
    save_weather_models(daily_df.filter("side = 'train'"), model_dir)
    return outputs.table(
        "weather_predictions",
        score_saved_models(daily_df.filter("side = 'test'"), model_dir),
    )


class _CrossValidationFolds:
    """Training data unpivoted to one row per non-null pollutant ``value``, with folds assigned in commune code order.

    A commune that never reports a pollutant is excluded from that pollutant's fold assignment.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        train_df = materialize(load_training_days(spark, data_dir))
        labelled_df = melt(
            train_df, OUTCOMES, keep=[*PANEL_KEY, *WEATHER_MEASURES]
        ).filter("value IS NOT NULL")
        folds_df = deal_folds(
            labelled_df.select("column_no", "ninsee").distinct(),
            "ninsee",
            N_FOLDS,
            by=["column_no"],
        )
        fold_ids_df = materialize(
            folds_df.withColumn("part", expr(f"column_no * {N_FOLDS} + fold"))
        )
        self.rows = labelled_df.join(fold_ids_df, ["column_no", "ninsee"])

    def moments(self, features: Mapping[str, str]) -> dict[str, dict[int, Moments]]:
        """Compute moments keyed by target and then by ``part``, a fold ID that is unique across targets."""
        moments_by_target: dict[str, dict[int, Moments]] = {}
        for fold_id, moments in sorted(
            grouped_moments(
                self.rows, DesignMatrix({**features, "value": "value"}), "part"
            ).items()
        ):
            moments_by_target.setdefault(OUTCOMES[fold_id // N_FOLDS], {})[
                fold_id
            ] = moments
        return moments_by_target


def ols_commune_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-fold error metrics for the OLS models from five-fold cross-validation grouped by commune."""
    cv_folds = _CrossValidationFolds(spark, data_dir)
    prediction = expr(double_literal(None))
    for moments_by_fold in cv_folds.moments(
        identity_expressions(WEATHER_MEASURES)
    ).values():
        for holdout_id in moments_by_fold:
            train_moments = merge_moments(
                moments
                for fold_id, moments in moments_by_fold.items()
                if fold_id != holdout_id
            )
            if train_moments:
                model = least_squares(train_moments, WEATHER_MEASURES, "value")
                prediction = when(
                    col("part") == holdout_id, expr(model.prediction())
                ).otherwise(prediction)
    scored_df = cv_folds.rows.select(
        "column_no", "fold", col("value").alias("actual"), prediction.alias("predicted")
    )
    metrics_df = compute_error_metrics(
        scored_df, ["column_no", "fold"], ["n_actual", "rmse", "mae", "r2"]
    )
    target_metrics_df = metrics_df.select(
        column_name(OUTCOMES).alias("target"), *metrics_df.columns[1:]
    )
    return target_metrics_df.withColumnRenamed("n_actual", "n_rows")


def elastic_net_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pollutant's elastic net coefficients for z-scored weather and calendar features.

    The regularization strengths come from ``SPARSE_ALPHAS``.
    """
    train_df = load_training_days(spark, data_dir)
    models = []
    for target, moments in (
        TrainingMoments(train_df, DesignMatrix(WEATHER_AND_CALENDAR), OUTCOMES)
        .by_target()
        .items()
    ):
        target_moments = moments.select([*WEATHER_AND_CALENDAR, target])
        model = Problem([target_moments], target_moments.deviation[:-1]).fit(
            target, SPARSE_ALPHAS[target], SPARSE_L1_RATIO
        )
        models.append(model.on_scaled(WEATHER_AND_CALENDAR))
    return build_coefficient_table(spark, models).select(
        "target", "term", "coefficient"
    )


def elastic_net_cv_path(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cross-validate 150 elastic net penalty settings per pollutant, then flag and save the best one for each."""
    outputs = OutputWriter.of(spark, out_dir, "elastic_net_cv_path")
    problems = {
        target: Problem(
            list(moments_by_fold.values()),
            merge_moments(moments_by_fold.values()).deviation[:-1],
        )
        for target, moments_by_fold in _CrossValidationFolds(spark, data_dir)
        .moments(WEATHER_AND_CALENDAR)
        .items()
    }
    penalty_path_df = outputs.table("penalty_path", cross_validate(spark, problems))
    best_rows = penalty_path_df.filter("chosen").collect()
    outputs.json(
        "chosen_penalties",
        {
            row.target: {"alpha": row.alpha, "l1_ratio": row.l1_ratio}
            for row in best_rows
        },
    )
    return penalty_path_df
