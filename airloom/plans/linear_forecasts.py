"""Least-squares forecasts for held-out communes, trained on the full feature table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit

from airloom.domain import OUTCOMES, PANEL_KEY
from airloom.functions.sql import double_array_sql
from airloom.models.linear import (
    LinearModel,
    TrainingMoments,
    least_squares,
    load_models,
    predict,
    save_models,
)
from airloom.models.metrics import compute_error_metrics, with_errors
from airloom.operators.columns import names_except
from airloom.operators.design import DesignMatrix
from airloom.operators.nulls import flag_name
from airloom.operators.quantiles import column_medians
from airloom.plans.diagnostics import report_models
from airloom.plans.features import (
    DAILY_INPUTS,
    MODEL_INPUTS,
    OUTCOME_HISTORY,
    STATIC_INPUTS,
    FeatureTable,
)
from airloom.plans.panel import LAND_COLUMNS
from airloom.plans.splits import load_splits
from airloom.plans.weather_models import build_coefficient_table
from airloom.session import run_concurrently
from airloom.sources.delimited import TAB
from airloom.sources.files import Location
from airloom.sources.outputs import OutputWriter
from airloom.workspace import create_small_table

FORECAST_COLUMNS = ("target", *PANEL_KEY, "actual", "predicted")

# Features excluded from each variant of the ablation study.
ABLATIONS = {
    "full": (),
    "no_land_flag": ("land_missing", *map(flag_name, LAND_COLUMNS)),
    "no_outcome_lags": (*OUTCOME_HISTORY, *map(flag_name, OUTCOME_HISTORY)),
}


@dataclass(frozen=True)
class TrainTestFeatures:
    """Feature tables for the training and test communes."""

    train: FeatureTable
    test: FeatureTable

    @classmethod
    def of(cls, features: FeatureTable) -> TrainTestFeatures:
        """Split a feature table into training and test sets by its ``side`` column."""
        splits = (
            features.series.filter(col("side") == split) for split in ("train", "test")
        )
        return cls(*(replace(features, series=series) for series in splits))

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> TrainTestFeatures:
        return cls.of(
            FeatureTable.load(spark, data_dir, wanted=load_splits(spark, data_dir))
        )


def fit_design(train_features: FeatureTable) -> DesignMatrix:
    """Fit a design matrix of all features, with null flags and imputation by the training medians.

    Medians of static features are computed from one row per commune, weighted by its day count.
    """
    daily_medians, static_medians = run_concurrently(
        train_features.series.sparkSession,
        [
            lambda: column_medians(train_features.daily, DAILY_INPUTS),
            lambda: column_medians(
                train_features.communes, STATIC_INPUTS, weight="n_days"
            ),
        ],
    )
    return DesignMatrix(MODEL_INPUTS, daily_medians | static_medians)


@dataclass(frozen=True)
class LeastSquaresForecaster:
    """A shared design matrix, with a least-squares model and training standard deviation per pollutant."""

    design: DesignMatrix
    models: Sequence[LinearModel]
    train_sd: Mapping[str, float | None]

    @classmethod
    def fit(cls, train_features: FeatureTable) -> LeastSquaresForecaster:
        design = fit_design(train_features)
        moments_by_target = TrainingMoments(
            train_features.joined(), design, OUTCOMES
        ).by_target()
        models = [
            least_squares(moments, design.features, target)
            for target, moments in moments_by_target.items()
        ]
        return cls(
            design,
            models,
            {
                target: moments.sample_deviation(target)
                for target, moments in moments_by_target.items()
            },
        )

    def forecast(self, features: FeatureTable) -> DataFrame:
        """Return one prediction per pollutant, commune and day that has an observed value."""
        predictions = predict(features.joined(), self.models, PANEL_KEY, self.design)
        return predictions.filter("actual IS NOT NULL")

    def save(self, outputs: OutputWriter) -> None:
        outputs.json(
            "design",
            {
                "features": self.design.features,
                "medians": self.design.medians,
                "train_sd": self.train_sd,
            },
        )
        outputs.report(
            "coefficients",
            build_coefficient_table(outputs.root.spark, self.models),
            TAB,
            ["target", "place"],
        )
        save_models(self.models, outputs.root)

    @classmethod
    def load(cls, model_dir: Location) -> LeastSquaresForecaster:
        metadata = (model_dir / "design.json").read_json()
        return cls(
            DesignMatrix(MODEL_INPUTS, metadata["medians"]),
            load_models(model_dir),
            metadata["train_sd"],
        )


def publish_forecast(
    outputs: OutputWriter, forecast: DataFrame, metadata: Mapping[str, Mapping]
) -> DataFrame:
    """Write predictions and errors partitioned by target, and report each target's test metrics and ``metadata``."""
    predictions = outputs.table(
        "predictions", with_errors(forecast.select(*FORECAST_COLUMNS)), by=["target"]
    )
    report = {target: dict(fields) for target, fields in metadata.items()}
    for row in compute_error_metrics(predictions, ["target"]).collect():
        report[row.target].update(
            n_test=row.n_rows, test_rmse=row.rmse, test_mae=row.mae, test_r2=row.r2
        )
    outputs.json("scores", report)
    return predictions.select(*FORECAST_COLUMNS)


def ols_forecast(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit least squares on the training communes, save the models, and predict every day of the test communes."""
    outputs = OutputWriter.of(spark, out_dir, "ols_forecast") / "least_squares"
    features = TrainTestFeatures.load(spark, data_dir)
    forecaster = LeastSquaresForecaster.fit(features.train)
    forecaster.save(outputs / "models")
    metadata = {target: {"train_sd": sd} for target, sd in forecaster.train_sd.items()}
    return publish_forecast(outputs, forecaster.forecast(features.test), metadata)


def ols_diagnostics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run and evaluate ``ols_forecast``, writing its chart tables under the run names ``linear_<target>``."""
    outputs = OutputWriter.of(spark, out_dir, "ols_diagnostics")
    forecast = ols_forecast(spark, data_dir, outputs.root.uri)
    runs = forecast.withColumn("run_name", concat(lit("linear_"), "target"))
    return report_models(runs, outputs / "least_squares")


def get_top_coefficients(coefficients: DataFrame, top: int = 20) -> DataFrame:
    """Return the ``top`` highest-ranked features of each model in the output of ``build_coefficient_table``."""
    top_df = coefficients.filter(col("place").between(1, top))
    return top_df.selectExpr(
        "target",
        "place",
        "term AS feature",
        "coefficient",
        "abs(coefficient) AS magnitude",
    )


def top_linear_features(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """Return each least-squares model's largest coefficients by magnitude, in the features' original units."""
    models = LeastSquaresForecaster.fit(
        TrainTestFeatures.load(spark, data_dir).train
    ).models
    return get_top_coefficients(build_coefficient_table(spark, models), top)


def feature_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the training mean of each design matrix column, to show how much the feature scales differ."""
    train_features = TrainTestFeatures.load(spark, data_dir).train
    design = fit_design(train_features)
    means = {}
    for df, inputs, weight in (
        (train_features.daily, DAILY_INPUTS, "1"),
        (train_features.communes, STATIC_INPUTS, "n_days"),
    ):
        long_df = df.selectExpr(
            f"{weight} AS weight",
            f"posexplode({double_array_sql(inputs.values())}) AS (no, value)",
        )
        mean_exprs = (
            f"sum(weight * {expr}) / sum(weight)"
            for expr in ("coalesce(value, 0)", "int(value IS NULL)")
        )
        for index, zero_filled_mean, null_rate in (
            long_df.groupBy("no").agg(*map(F.expr, mean_exprs)).collect()
        ):
            name = list(inputs)[index]
            means |= {
                name: zero_filled_mean + null_rate * (design.medians[name] or 0),
                flag_name(name): null_rate,
            }
    return create_small_table(
        spark,
        ((name, means.get(name)) for name in design.features),
        "feature string, mean double",
    )


def ols_feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the least-squares models without each feature group in ``ABLATIONS`` and return their test errors.

    All variants are fitted in one pass over the training data and scored in one pass over the test data.
    """
    features = TrainTestFeatures.load(spark, data_dir)
    design = fit_design(features.train)
    moments_by_target = TrainingMoments(
        features.train.joined(), design, OUTCOMES
    ).by_target()
    fit_rows, models = [], []
    for target in OUTCOMES:
        for variant, excluded_features in ABLATIONS.items():
            moments = moments_by_target.get(target)
            fit_rows.append(
                (
                    len(models),
                    target,
                    variant,
                    moments.n if moments else 0,
                    moments and moments.sample_deviation(target),
                )
            )
            selected_features = names_except(design.features, excluded_features)
            models.append(
                least_squares(moments, selected_features, target)
                if moments
                else LinearModel.unfitted(target)
            )
    predictions = predict(features.test.joined(), models, [], design)
    return (
        create_small_table(
            spark,
            fit_rows,
            "model_no int, target string, variant string, n_train bigint, train_sd double",
        )
        .join(
            compute_error_metrics(
                predictions, ["model_no"], ["n_actual", "rmse", "mae", "r2"]
            ),
            "model_no",
            "left",
        )
        .selectExpr(
            "target",
            "variant",
            "n_train",
            "coalesce(n_actual, 0) AS n_test",
            "train_sd",
            "rmse",
            "mae",
            "r2",
        )
    )
