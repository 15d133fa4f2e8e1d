"""Missing-value imputation by chained regression and nearest neighbours, and validation of the results."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import avg, count, expr, lit

from airloom.domain import PANEL_KEY, WEATHER_MEASURES
from airloom.functions.rowwise import any_null
from airloom.models.metrics import compute_error_metrics
from airloom.operators.chained import ChainedImputer
from airloom.operators.columns import column_name, melt, select_columns
from airloom.operators.distributions import equal_width_histogram
from airloom.operators.neighbours import inverse_distance_mean, find_nearest_donors
from airloom.operators.nulls import NullProfile, sentinel_to_null
from airloom.plans.dimensions import COVER_PERCENTAGES
from airloom.plans.features import (
    NEIGHBOUR_FILLED,
    impute_static_features,
    load_static_features,
)
from airloom.plans.panel import load_panel
from airloom.plans.weather import WEATHER_KEY, load_weather
from airloom.sources.outputs import OutputWriter
from airloom.sources.tables import load
from airloom.workspace import materialize

HISTOGRAM_BINS = 30


@dataclass(frozen=True)
class CompletedPanel:
    """The persisted, fully imputed panel, with its imputed cells and its null profile before imputation."""

    table: DataFrame
    filled_cells: DataFrame
    nulls: NullProfile

    @classmethod
    def store(
        cls, spark: SparkSession, data_dir: str, writer: OutputWriter
    ) -> CompletedPanel:
        panel = load_panel(spark, data_dir)
        null_profile = panel.nulls()
        action_by_label = {
            "complete": "complete",
            "filled": "impute",
            "dropped": "drop",
        }
        column_groups = {
            label: null_profile.with_verdict(action)
            for label, action in action_by_label.items()
        }
        writer.json("panel_columns", column_groups)

        pruned_df = materialize(panel.wide().drop(*column_groups["dropped"]))
        imputer = ChainedImputer.fit(pruned_df, column_groups["filled"])
        imputed_df = writer.table("completed_panel", imputer.fill(pruned_df))
        if imputed_df.filter(any_null(imputed_df.columns)).count():
            raise ArithmeticError("The completed panel still has nulls.")
        return cls(imputed_df, imputer.filled_cells(pruned_df, PANEL_KEY), null_profile)


def chained_impute_panel(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the fully imputed panel and return the imputed cells.

    Columns with at least 15% nulls are dropped. The remaining incomplete columns are imputed from one another.
    """
    return CompletedPanel.store(
        spark, data_dir, OutputWriter.of(spark, out_dir, "chained_impute_panel")
    ).filled_cells


def chained_impute_weather(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Impute missing weather values from the same day's other measures, and return the imputed cells.

    Writes the imputed table and the fitted imputer, which can be reused on new rows.
    """
    writer = OutputWriter.of(spark, out_dir, "chained_impute_weather")
    weather_df = materialize(load_weather(spark, data_dir))
    imputer = ChainedImputer.fit(weather_df, WEATHER_MEASURES)
    writer.json("weather_imputer", imputer.to_json())
    writer.table("completed_weather", imputer.fill(weather_df))
    return imputer.filled_cells(weather_df, WEATHER_KEY)


def score_imputation(
    df: DataFrame,
    key: Sequence[str],
    columns: Sequence[str],
    mask_fraction: float = 0.1,
    seed: int = 99,
) -> DataFrame:
    """Fit a chained imputer and score it, in standardised units, on a masked sample of the observed cells.

    A column needs more than five masked cells to be scored. ``mean_r2`` is the mean R² across the scored columns.
    """
    predictions_df = ChainedImputer.fit(df, columns).recover_hidden(
        df, key, mask_fraction, seed
    )
    observed_counts_df = (
        melt(df, columns).groupBy("column_no").agg(count("value").alias("n_observed"))
    )
    return (
        compute_error_metrics(predictions_df, ["measure"], ["n_rows", "rmse", "r2"])
        .filter("n_rows > 5")
        .join(observed_counts_df.withColumn("measure", column_name(columns)), "measure")
        .selectExpr("measure", "n_observed", "n_rows AS points", "rmse", "r2")
        .withColumn("mean_r2", avg("r2").over(Window.partitionBy()))
    )


def imputation_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask 10% of each weather measure in turn, and score chained imputation on the masked values."""
    return score_imputation(
        materialize(load_weather(spark, data_dir)), WEATHER_KEY, WEATHER_MEASURES
    )


def panel_imputation_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask 10% of each imputable panel column in turn, and score chained imputation on the masked values."""
    panel = load_panel(spark, data_dir)
    imputable_cols = panel.nulls().with_verdict("impute")
    return score_imputation(
        materialize(select_columns(panel.wide(), [*PANEL_KEY, *imputable_cols])),
        PANEL_KEY,
        imputable_cols,
    )


def _build_stage_histograms(
    before_df: DataFrame, after_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    after_df = materialize(after_df).withColumn("stage", lit("after"))
    combined_df = before_df.withColumn("stage", lit("before")).unionByName(after_df)
    return (
        equal_width_histogram(
            melt(combined_df, columns, keep=["stage"]),
            ["column_no", "stage"],
            HISTOGRAM_BINS,
        )
        .filter("maximum > minimum")
        .select(
            column_name(columns).alias("measure"),
            "stage",
            "bin_no",
            "bin_low",
            "n_rows",
        )
    )


def imputation_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return histograms of the KNN-imputed features before and after imputation. The two should be similar."""
    static_df = materialize(load_static_features(spark, data_dir)[0])
    return _build_stage_histograms(
        static_df, impute_static_features(static_df), NEIGHBOUR_FILLED
    ).withColumnRenamed("n_rows", "n_communes")


def weather_imputation_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weather histograms before and after chained imputation. A widened range indicates implausible values."""
    weather_df = materialize(load_weather(spark, data_dir))
    return _build_stage_histograms(
        weather_df,
        ChainedImputer.fit(weather_df, WEATHER_MEASURES).fill(weather_df),
        WEATHER_MEASURES,
    )


def zone_height_knn_approx(
    spark: SparkSession, data_dir: str, neighbours: int = 10, slack: float = 1.1
) -> DataFrame:
    """Impute missing building heights from the zones with the most similar land cover, using approximate KNN.

    Each donor is at most ``slack`` times as far as the true neighbour of the same rank; 1 makes the search exact.
    """
    complete_cover_df = load(spark, data_dir, "land_zones").dropna(
        subset=COVER_PERCENTAGES
    )
    zones_df = sentinel_to_null(
        complete_cover_df.select("objectid", "hre", *COVER_PERCENTAGES), ["hre"], 0
    )
    imputed_df = (
        find_nearest_donors(
            zones_df, "objectid", COVER_PERCENTAGES, ["hre"], neighbours, slack
        )
        .groupBy("objectid")
        .agg(
            expr("sort_array(collect_list(struct(place, donor))).donor AS donor_ids"),
            inverse_distance_mean().alias("filled_hre"),
        )
    )
    missing_height_df = zones_df.filter("hre IS NULL").join(
        imputed_df, "objectid", "left"
    )
    return missing_height_df.selectExpr(
        "objectid", "coalesce(donor_ids, array()) AS donor_ids", "filled_hre"
    )
