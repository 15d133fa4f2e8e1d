"""Exploratory data analysis: summary statistics, distributions, and correlations with pollution."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import astuple
from itertools import combinations, product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import trunc

from airloom.domain import DAILY_MEASURES, OUTCOMES, PANEL_KEY, WEATHER_MEASURES
from airloom.functions.sql import identity_expressions
from airloom.operators import distributions
from airloom.operators.columns import (
    transform_columns,
    column_name,
    melt,
    names_except,
    select_columns,
)
from airloom.operators.moments import BivariateStats, complete_case_moments
from airloom.operators.nulls import NullProfile
from airloom.operators.quantiles import approximate_percentiles, column_quantiles
from airloom.plans.features import filter_modelled_days
from airloom.plans.imputation import CompletedPanel
from airloom.plans.panel import load_panel, weather_panel
from airloom.plans.weather import load_weather
from airloom.session import run_concurrently
from airloom.sources.delimited import COMMA
from airloom.sources.outputs import OutputWriter
from airloom.workspace import materialize, create_small_table

# KDE bandwidth multiplier, points per density curve, and hexbin cells per axis.
BANDWIDTH_ADJUST = 1.2
DENSITY_POINTS = 512
HEXBIN_GRID_SIZE = 60

# Row labels of the summary report, in display order.
REPORTED_STATISTICS = {
    "minimum": "Minimum",
    "q1": "1st Quartile",
    "median": "Median",
    "mean": "Mean",
    "q3": "3rd Quartile",
    "maximum": "Maximum",
    "sd": "Standard Deviation",
}


def _load_weather_measures(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Sequence[str]]:
    return (
        materialize(load_weather(spark, data_dir).select(*WEATHER_MEASURES)),
        WEATHER_MEASURES,
    )


def _with_measure_name(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.select(
        column_name(columns).alias("measure"), *names_except(df.columns, ["column_no"])
    )


class _Distributions:
    """Summary statistics for a set of columns, and the histograms and density curves derived from them."""

    def __init__(
        self, df: DataFrame, columns: Sequence[str], weight: str | None = None
    ):
        self.names, self.weight = columns, weight
        self.values = melt(df, columns, [weight] if weight else [])
        self.stats = distributions.describe(df, columns, weight)

    def histograms(self) -> DataFrame:
        bins_df = distributions.density_histogram(
            self.values, ["column_no"], self.stats, weight=self.weight
        )
        return _with_measure_name(bins_df, self.names)

    def densities(self) -> DataFrame:
        bandwidth = distributions.silverman_bandwidth(BANDWIDTH_ADJUST)
        curves_df = distributions.density_curve(
            self.values,
            ["column_no"],
            self.stats,
            bandwidth,
            DENSITY_POINTS,
            self.weight,
        )
        return _with_measure_name(curves_df, self.names)


class _PanelDistributions(_Distributions):
    """Distributions for a wide panel. Commune columns repeat daily, so all charts share pre-aggregated value counts."""

    def __init__(self, df: DataFrame, columns: Sequence[str]):
        self.names, self.weight = columns, "n_copies"
        self.values = materialize(distributions.partial_value_counts(df, columns))
        self.stats = distributions.describe(df, columns, counted=self.values)


def _feature_outcome_hexbins(
    df: DataFrame, features: Sequence[str], outcomes: Sequence[str] = OUTCOMES
) -> DataFrame:
    counts_df = distributions.hexagon_counts(
        df, list(product(features, outcomes)), HEXBIN_GRID_SIZE
    )
    return counts_df.withColumnsRenamed({"x_name": "feature", "y_name": "outcome"})


def weather_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counts, min, max, mean, standard deviation and exact quartiles of each weather measure."""
    return _with_measure_name(
        distributions.describe(*_load_weather_measures(spark, data_dir)),
        WEATHER_MEASURES,
    )


def weather_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly percentiles of each weather measure in a single pass, with at most 0.1% rank error."""
    monthly_df = load_weather(spark, data_dir).withColumn(
        "month_start", trunc("obs_date", "month")
    )
    percentiles_df = approximate_percentiles(
        monthly_df, ["month_start"], WEATHER_MEASURES, (5, 25, 50, 75, 95)
    )
    return percentiles_df.select(
        "measure", "month_start", "pct", "n_values", "estimate"
    )


def fd_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a density histogram of each weather measure, using Freedman-Diaconis bin widths."""
    return _Distributions(*_load_weather_measures(spark, data_dir)).histograms()


def kernel_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a kernel density estimate of each weather measure, using a slightly widened Silverman bandwidth."""
    return _Distributions(*_load_weather_measures(spark, data_dir)).densities()


def weather_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Pearson correlation of each pair of daily measures, over the days where both are non-null."""
    pairs = list(combinations(sorted(DAILY_MEASURES), 2))
    moments = complete_case_moments(weather_panel(spark, data_dir), pairs)
    stats_by_pair = {pair: BivariateStats.of(moments.get(pair)) for pair in pairs}
    return create_small_table(
        spark,
        ((*pair, stats.n, stats.r) for pair, stats in stats_by_pair.items()),
        "measure_a string, measure_b string, n_pairs bigint, r double",
    )


def hexbin_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hexbin counts of each weather measure against each pollutant, as an alternative to a scatter plot."""
    return _feature_outcome_hexbins(
        materialize(weather_panel(spark, data_dir).select(*DAILY_MEASURES)),
        WEATHER_MEASURES,
    )


def outcome_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write summary statistics for the three pollutants over the modelled days, rounded to one decimal place."""
    days_df = materialize(
        filter_modelled_days(weather_panel(spark, data_dir)).select(*OUTCOMES)
    )
    rounded_df = transform_columns(
        distributions.describe(days_df, OUTCOMES),
        REPORTED_STATISTICS,
        lambda column: f"bround({column}, 1)",
    )
    outcome_rows = sorted(rounded_df.collect())
    summary_df = create_small_table(
        spark,
        (
            (label, *(row[statistic] for row in outcome_rows))
            for statistic, label in REPORTED_STATISTICS.items()
        ),
        "statistic string, no2 double, o3 double, pm10 double",
    )
    OutputWriter.of(spark, out_dir, "outcome_summary").text(
        "outcome_summary", summary_df.coalesce(1), COMMA
    )
    return summary_df


def _columns_to_profile(columns: Sequence[str], null_profile: NullProfile) -> list[str]:
    return names_except(columns, [*null_profile.sparse(), *null_profile.empty()])


def feature_profile_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write summary statistics and a linear regression per pollutant for each non-sparse panel feature."""
    panel = load_panel(spark, data_dir)
    null_profile = panel.nulls()
    daily_cols = _columns_to_profile(WEATHER_MEASURES, null_profile)
    static_cols = _columns_to_profile(panel.attribute_names, null_profile)
    column_sets = [
        *((feature,) for feature in daily_cols + static_cols),
        *product(daily_cols + static_cols, OUTCOMES),
    ]
    moments, daily_quartiles, static_quartiles = run_concurrently(
        spark,
        [
            lambda: complete_case_moments(panel.wide(), column_sets),
            lambda: column_quantiles(
                panel.days, identity_expressions(daily_cols), distributions.QUARTILES
            ),
            lambda: column_quantiles(
                panel.communes,
                identity_expressions(static_cols),
                distributions.QUARTILES,
                weight="n_days",
            ),
        ],
    )

    rows = []
    for feature, (q1, median, q3) in (daily_quartiles | static_quartiles).items():
        univariate = moments[feature,]
        summary = (
            univariate.low[0],
            q1,
            median,
            univariate.mean[0],
            q3,
            univariate.high[0],
            univariate.sample_deviation(feature),
        )
        for outcome in OUTCOMES:
            bivariate = BivariateStats.of(moments.get((feature, outcome)))
            rows.append(
                (
                    feature,
                    outcome,
                    univariate.n,
                    null_profile.n_null[feature],
                    *summary,
                    *astuple(bivariate),
                )
            )
    profile_df = create_small_table(
        spark,
        rows,
        "feature string, outcome string, n_values bigint, n_missing bigint, minimum double, q1 double, "
        "median double, mean double, q3 double, maximum double, sd double, n_pairs bigint, "
        "pair_mean_x double, pair_mean_y double, r double, slope double, intercept double",
    )
    return OutputWriter.of(spark, out_dir, "feature_profile_report").table(
        "feature_profile", profile_df.coalesce(1)
    )


def completed_panel_profile(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Profile each feature after chained imputation, with summary statistics and a linear regression per pollutant.

    Also writes each feature's histogram, density curve and hexbin counts. Compare the profile with
    ``feature_profile_report`` to check whether imputation has distorted a distribution or a relationship.
    """
    writer = OutputWriter.of(spark, out_dir, "completed_panel_profile")
    completed_panel = CompletedPanel.store(spark, data_dir, writer)
    panel_df = completed_panel.table
    outcomes = [outcome for outcome in OUTCOMES if outcome in panel_df.columns]
    features = names_except(panel_df.columns, [*PANEL_KEY, *OUTCOMES])
    pairs = list(product(features, outcomes))
    feature_distributions, moments, _ = run_concurrently(
        spark,
        [
            lambda: _PanelDistributions(panel_df, features),
            lambda: complete_case_moments(panel_df, pairs),
            lambda: writer.table(
                "completed_hexbins",
                _feature_outcome_hexbins(panel_df, features, outcomes),
            ),
        ],
    )
    stats_by_pair = {
        pair: BivariateStats.of(pair_moments) for pair, pair_moments in moments.items()
    }
    regressions_df = create_small_table(
        spark,
        (
            (
                features.index(feature),
                feature,
                outcome,
                completed_panel.nulls.n_null[feature],
                fit.r,
                fit.slope,
                fit.intercept,
            )
            for (feature, outcome), fit in stats_by_pair.items()
        ),
        "column_no int, feature string, outcome string, n_filled bigint, r double, slope double, intercept double",
    )
    profile_df = regressions_df.join(feature_distributions.stats, "column_no").select(
        "feature",
        "outcome",
        "n_values",
        "n_filled",
        *REPORTED_STATISTICS,
        "r",
        "slope",
        "intercept",
    )
    write_jobs = [
        lambda: writer.table("completed_profile", profile_df.coalesce(1)),
        lambda: writer.table(
            "completed_histograms", feature_distributions.histograms()
        ),
        lambda: writer.table("completed_densities", feature_distributions.densities()),
    ]
    return run_concurrently(spark, write_jobs)[0]


def _commune_distributions(spark: SparkSession, data_dir: str) -> _Distributions:
    panel = load_panel(spark, data_dir)
    return _Distributions(
        panel.communes,
        _columns_to_profile(panel.attribute_names, panel.nulls()),
        weight="n_days",
    )


def commune_feature_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return histograms as in ``fd_histogram`` for the panel's commune columns, weighted by number of days."""
    return _commune_distributions(spark, data_dir).histograms()


def commune_feature_densities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return density curves as in ``kernel_density`` for the panel's commune columns, weighted by number of days."""
    return _commune_distributions(spark, data_dir).densities()


def commune_feature_hexbins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts as in ``hexbin_counts`` for each of the panel's commune columns against each pollutant."""
    panel = load_panel(spark, data_dir)
    features = _columns_to_profile(panel.attribute_names, panel.nulls())
    return _feature_outcome_hexbins(
        materialize(select_columns(panel.wide(), [*OUTCOMES, *features])), features
    )
