"""Feature engineering: smoothed daily lags, calendar indicators, and normalised commune statistics."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count, count_if, isnull, lit, row_number

from airloom.domain import (
    DAILY_MEASURES,
    LAND_SENTINEL,
    OUTCOMES,
    PANEL_KEY,
    UNDOCUMENTED_COMMUNES,
    WEATHER_MEASURES,
)
from airloom.functions.dates import calendar_indicators
from airloom.functions.rowwise import null_safe_not_in
from airloom.functions.sql import identity_expressions
from airloom.operators.columns import (
    sum_column_groups,
    names_except,
    select_columns,
    with_sql_columns,
)
from airloom.operators.neighbours import impute_from_neighbours
from airloom.operators.nulls import (
    NullProfile,
    fill_nulls,
    mask,
    row_null_profile,
    sentinel_to_null,
)
from airloom.operators.ordering import latest_per_key
from airloom.operators.partitioning import dealt_by
from airloom.operators.power_transform import (
    PowerFit,
    apply_power_transforms,
    fit_power_transforms,
    power_fits_to_json,
)
from airloom.operators.smoothing import (
    WARM_UP_ROWS,
    fit_smoothing_weights,
    collect_series,
    explode_smoothed_series,
    smoothed_names,
    explode_after_warmup,
    with_forecasts,
    with_smoothed_lags,
    with_smoothing_weights,
)
from airloom.plans.panel import (
    LAND_COLUMNS,
    LAND_SHARES,
    LAND_SIZES,
    join_weather,
    load_communes,
    load_panel_inputs,
    merge_communes,
    panel_tasks,
    weather_panel,
)
from airloom.plans.readings import (
    clean_readings,
    count_days_per_commune,
    get_valid_readings,
)
from airloom.plans.weather import load_weather
from airloom.session import run_concurrently
from airloom.sources.incremental import BucketedTable, ReplacingTable
from airloom.sources.outputs import OutputWriter
from airloom.sources.tables import load
from airloom.workspace import materialize, materialize_bucketed

# Census age-group columns summed into each age band.
AGE_BANDS = {
    "pop_0_29": ("n_age_0_14", "n_age_15_29"),
    "pop_30_74": ("n_age_30_44", "n_age_45_59", "n_age_60_74"),
    "pop_75_plus": ("n_age_75_79", "n_age_80_84", "n_age_85_89", "n_age_90_plus"),
}

_ELECTRICITY = tuple(
    f"{metric}_{sector}"
    for metric in ("conso_totale", "nb_sites")
    for sector in ("inconnu", "residentiel", "tertiaire")
)

# The panel's commune columns, excluding sparse columns and totals or duplicates of other columns.
STATIC_FEATURES = (
    *LAND_COLUMNS,
    "land_missing",
    "transport_autoroute",
    "transport_departementale",
    "transport_nationale",
    "transport_autres_routes",
    "airport_distance",
    *_ELECTRICITY,
    "n_population",
    "mortality_rate",
    "natality_rate",
    *AGE_BANDS,
    "n_firms_industry",
    "n_firms_services",
    "n_unemployed",
    "unemployment_rate",
    "n_jobs",
    "overcrowded_rate",
    "car_commute_rate",
    "median_income",
    "transit_commute_rate",
    "two_wheel_rate",
    "gas_total",
    "gas_residential",
    "gas_tertiary",
    "ghg_agriculture",
    "ghg_industry",
    "ghg_residential",
    "ghg_road",
)

# Static features whose nulls are imputed from the most similar communes (KNN).
NEIGHBOUR_FILLED = ("building_height_m", *_ELECTRICITY, "median_income", "gas_tertiary")

OUTCOME_HISTORY = tuple(smoothed_names(OUTCOMES))

# SQL expression for each model input, evaluated on ``FeatureTable.joined``. The land sentinel is read as null.
DAILY_INPUTS = identity_expressions(
    [*WEATHER_MEASURES, *smoothed_names(DAILY_MEASURES)]
) | calendar_indicators("obs_date")
STATIC_INPUTS = identity_expressions(STATIC_FEATURES) | {
    name: f"IF({name} = {LAND_SENTINEL}, NULL, {name})" for name in LAND_COLUMNS
}
MODEL_INPUTS = DAILY_INPUTS | STATIC_INPUTS

# A day is modelled only if the longest lag of this measure is non-null.
_PACING_MEASURE = "temperature_2m_max"


def select_static_features(communes_df: DataFrame) -> DataFrame:
    """Return the ``STATIC_FEATURES`` of the panel's communes in their original units."""
    banded_df = sum_column_groups(
        sentinel_to_null(communes_df, LAND_SIZES, LAND_SENTINEL), AGE_BANDS
    )
    return select_columns(banded_df, ["ninsee", *STATIC_FEATURES])


def normalise_static_features(
    communes_df: DataFrame,
) -> tuple[DataFrame, dict[str, PowerFit]]:
    """Return the normalised ``STATIC_FEATURES`` of the panel's communes and the fitted transforms.

    Commune statistics are heavily skewed, so each is power-transformed and standardised, with all
    communes weighted equally. Land shares and the ``land_missing`` flag are left unchanged.
    """
    raw_df = materialize(select_static_features(communes_df))
    fits = fit_power_transforms(
        raw_df, names_except(STATIC_FEATURES, [*LAND_SHARES, "land_missing"])
    )
    return apply_power_transforms(raw_df, fits), fits


def filter_documented_communes(static_df: DataFrame) -> DataFrame:
    return static_df.filter(null_safe_not_in(col("ninsee"), UNDOCUMENTED_COMMUNES))


def impute_static_features(static_df: DataFrame, n_neighbours: int = 10) -> DataFrame:
    """Impute ``NEIGHBOUR_FILLED`` by KNN, measuring distance over those columns and all features without nulls."""
    return impute_from_neighbours(
        filter_documented_communes(static_df), "ninsee", NEIGHBOUR_FILLED, n_neighbours
    )


def restore_land_sentinels(filled: DataFrame) -> DataFrame:
    """Discard the imputed building height and restore the sentinel for communes with no land data."""
    return fill_nulls(
        mask(filled, ["building_height_m"], "land_missing = 1"),
        dict.fromkeys(LAND_SIZES, LAND_SENTINEL),
    )


def prepare_static_features(communes_df: DataFrame) -> DataFrame:
    """Normalise and impute the static features for use as model inputs."""
    return restore_land_sentinels(
        impute_static_features(materialize(normalise_static_features(communes_df)[0]))
    )


def collect_commune_series(days_df: DataFrame, tasks: int | None = None) -> DataFrame:
    """Return one row per commune, with its dates and measures collected into arrays."""
    return collect_series(days_df, *PANEL_KEY, DAILY_MEASURES, tasks)


def fit_series_smoothing(series: DataFrame) -> DataFrame:
    """Fit each measure's smoothing weight on ``collect_commune_series`` output, keeping communes with modelled days.

    Wind direction is smoothed as a linear value, although it is an angle.
    """
    has_fitted_weight = f"weights[{DAILY_MEASURES.index(_PACING_MEASURE)}] IS NOT NULL"
    return with_smoothing_weights(series, "obs_date", DAILY_MEASURES).filter(
        f"size(obs_date) > {WARM_UP_ROWS} AND {has_fitted_weight}"
    )


def _drop_warmup_rows(smoothed_df: DataFrame) -> DataFrame:
    return smoothed_df.filter(f"{smoothed_names([_PACING_MEASURE])[-1]} IS NOT NULL")


def build_lag_features(days_df: DataFrame, tasks: int | None = None) -> DataFrame:
    """Return the modelled days with each measure's smoothed forecast and its two lags, for single-pass jobs."""
    return _drop_warmup_rows(
        with_smoothed_lags(days_df, *PANEL_KEY, DAILY_MEASURES, tasks)
    )


def filter_modelled_days(days_df: DataFrame) -> DataFrame:
    """Keep the same rows as ``build_lag_features``, for jobs that do not need the smoothed values."""
    commune_window = Window.partitionBy("ninsee")
    is_after_warmup = (
        row_number().over(commune_window.orderBy("obs_date")) > WARM_UP_ROWS
    )
    has_no_nulls = count_if(isnull(_PACING_MEASURE)).over(commune_window) == 0
    return (
        days_df.withColumn("_modelled", is_after_warmup & has_no_nulls)
        .filter("_modelled")
        .drop("_modelled")
    )


def get_modelled_communes(days_df: DataFrame) -> DataFrame:
    """Return the communes with at least one row in ``filter_modelled_days``."""
    counts_df = days_df.groupBy("ninsee").agg(
        count("*").alias("n_days"), count(_PACING_MEASURE).alias("n_known")
    )
    return counts_df.filter(f"n_days > {WARM_UP_ROWS} AND n_known = n_days").select(
        "ninsee"
    )


@dataclass(frozen=True)
class FeatureTable:
    """Features stored as one row per commune: static features, daily arrays and ``fit_series_smoothing`` weights.

    One row per day would be about twenty times larger, so daily rows are exploded inside the task that reads them
    and are never materialized or shuffled. Join any other commune-level data to ``series``, which needs
    no shuffle for the join if it is stored in ``tasks`` buckets.
    """

    series: DataFrame
    tasks: int | None = None

    @classmethod
    def of(
        cls, series: DataFrame, static_df: DataFrame, tasks: int | None = None
    ) -> FeatureTable:
        """Smooth and materialize ``collect_commune_series`` output. Undocumented communes get null static features."""
        return cls(
            materialize_bucketed(
                fit_series_smoothing(series.join(static_df, "ninsee", "left")),
                "ninsee",
                tasks,
            ),
            tasks,
        )

    @classmethod
    def load(
        cls, spark: SparkSession, data_dir: str, wanted: DataFrame | None = None
    ) -> FeatureTable:
        """Build and materialize the table, inner-joining the series to any ``wanted`` communes before smoothing."""
        days_df, attributes = load_panel_inputs(spark, data_dir)
        static_df = materialize(
            prepare_static_features(
                merge_communes(materialize(count_days_per_commune(days_df)), attributes)
            )
        )
        tasks = panel_tasks(spark, data_dir)
        series = collect_commune_series(days_df, tasks)
        return cls.of(
            series if wanted is None else series.join(wanted, "ninsee"),
            static_df,
            tasks,
        )

    @property
    def communes(self) -> DataFrame:
        """Each commune's static features, with its number of modelled days in ``n_days``."""
        return self.series.selectExpr(
            "ninsee", f"size(obs_date) - {WARM_UP_ROWS}L AS n_days", *STATIC_FEATURES
        )

    @property
    def labels(self) -> DataFrame:
        """The key and outcome columns of each modelled day."""
        days_expr = f"slice(arrays_zip(obs_date, {', '.join(OUTCOMES)}), {WARM_UP_ROWS + 1}, size(obs_date))"
        return self.series.selectExpr("ninsee", f"inline({days_expr})")

    @property
    def daily(self) -> DataFrame:
        """The modelled days, with each measure's smoothed forecast and its two lags."""
        return FeatureTable(self.series.drop(*STATIC_FEATURES)).joined()

    def joined(self) -> DataFrame:
        """Return the rows of ``daily`` with their commune's static features."""
        return _drop_warmup_rows(
            explode_smoothed_series(self.series, "obs_date", DAILY_MEASURES)
        )


def load_static_features(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, dict[str, PowerFit]]:
    return normalise_static_features(load_communes(spark, data_dir))


def static_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each commune's age-banded, power-transformed and standardised features, and the fitted transforms."""
    writer = OutputWriter.of(spark, out_dir, "static_features")
    static_df, fits = load_static_features(spark, data_dir)
    writer.json("static_transforms", power_fits_to_json(fits))
    return writer.table("static_features", static_df)


def commune_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null static features per commune, to identify communes too incomplete to impute."""
    return row_null_profile(load_static_features(spark, data_dir)[0], "ninsee")


def knn_imputed_statics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Impute nine static features from the ten most similar communes, and report null counts before and after."""
    writer = OutputWriter.of(spark, out_dir, "knn_imputed_statics")
    static_df = materialize(load_static_features(spark, data_dir)[0])
    imputed_df = writer.table("imputed_statics", impute_static_features(static_df))
    nulls_before, nulls_after = run_concurrently(
        spark, [lambda: NullProfile.of(static_df), lambda: NullProfile.of(imputed_df)]
    )
    writer.json(
        "imputed_statics_nulls",
        {"before": nulls_before.n_null, "after": nulls_after.n_null},
    )
    return imputed_df


def smoothed_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each commune's daily measures with their smoothed lags, excluding the three-day warm-up period."""
    return build_lag_features(
        weather_panel(spark, data_dir), panel_tasks(spark, data_dir)
    )


def smoothing_alpha_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the smoothing weight per commune and measure. Near 1, the previous day predicts better than any average."""
    return fit_smoothing_weights(
        weather_panel(spark, data_dir), *PANEL_KEY, DAILY_MEASURES
    )


def feature_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the training table for the forecast models: the outcomes and all 119 features per commune and day."""
    features_df = with_sql_columns(
        FeatureTable.load(spark, data_dir).joined(), calendar_indicators("obs_date")
    )
    output_df = select_columns(features_df, [*PANEL_KEY, *OUTCOMES, *MODEL_INPUTS])
    return OutputWriter.of(spark, out_dir, "feature_table").table("features", output_df)


def _build_feature_series(
    readings_df: DataFrame, weather_df: DataFrame, tasks: int | None
) -> DataFrame:
    """Build the feature store rows: one per commune, with its dates, measures and forecasts as arrays."""
    days_df = join_weather(readings_df, weather_df, whole_communes=bool(tasks))
    return with_forecasts(
        fit_series_smoothing(collect_commune_series(days_df, tasks)),
        "obs_date",
        DAILY_MEASURES,
    )


def read_stored_features(
    store: ReplacingTable, measures: Sequence[str] = DAILY_MEASURES
) -> DataFrame:
    """Read ``measures`` from the feature store as ``build_lag_features`` rows, with the ``refreshed`` flag."""
    return explode_after_warmup(
        store.read(), ["ninsee", "refreshed"], "obs_date", measures
    )


def _update_clean_readings(
    previous_df: DataFrame,
    raw_readings_df: DataFrame,
    since: datetime,
    tasks: int | None,
) -> DataFrame:
    """Return all cleaned readings, reusing ``previous_df`` for those received before ``since``."""
    undated_df, incremental_df = (
        clean_readings(raw_readings_df.filter(condition), tasks, whole_communes=True)
        for condition in (isnull("received_at"), col("received_at") >= since)
    )
    prioritised_dfs = (
        df.select(*PANEL_KEY, *OUTCOMES, lit(priority).alias("turn"))
        for priority, df in enumerate([undated_df, previous_df, incremental_df])
    )
    return latest_per_key(
        reduce(DataFrame.union, prioritised_dfs), PANEL_KEY, ["turn"]
    ).drop("turn")


def refresh_features(
    store: ReplacingTable,
    raw_readings_df: DataFrame,
    weather_df: DataFrame,
    since: datetime,
    tasks: int | None = None,
    previous_df: DataFrame | None = None,
) -> None:
    """Recompute and replace the stored series of communes with a reading received at or after ``since``.

    One new day can change a commune's fitted weights, so all its days are replaced. Each affected commune
    also gets a tombstone row with no dates, which clears its old days even if no modelled day remains.
    If ``previous_df`` supplies the cleaned readings from before ``since``, only the remaining readings are cleaned.
    """
    changed_keys_df = materialize(
        get_valid_readings(raw_readings_df.filter(col("received_at") >= since))
        .select("ninsee")
        .distinct()
    )
    if previous_df is None:
        readings_df = clean_readings(raw_readings_df, tasks, whole_communes=True)
    else:
        readings_df = _update_clean_readings(previous_df, raw_readings_df, since, tasks)
    readings_df = readings_df.join(changed_keys_df, "ninsee", "left_semi")
    weather_df = weather_df.join(
        changed_keys_df.withColumnRenamed("ninsee", "insee"), "insee", "left_semi"
    )
    tombstones_df = dealt_by(changed_keys_df, ["ninsee"], tasks)
    updates_df = _build_feature_series(readings_df, weather_df, tasks).unionByName(
        tombstones_df, allowMissingColumns=True
    )
    store.commit(updates_df.withColumn("refreshed", lit(True)), store.next_version())


def feature_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    since: datetime = datetime(2017, 12, 1, tzinfo=UTC),
) -> DataFrame:
    """Write daily features from the readings received before ``since``, then apply later readings incrementally.

    Each forecast is stored once rather than once per lag; ``read_stored_features`` expands the store to daily rows.
    Returns the store's pollution columns, with ``refreshed`` true for the communes that were recomputed.
    """
    raw_readings_df = load(spark, data_dir, "air_readings")
    tasks = panel_tasks(spark, data_dir)
    weather_df = materialize_bucketed(
        load_weather(spark, data_dir, tasks, whole_communes=True), "insee", tasks
    )
    previous_df = clean_readings(
        raw_readings_df.filter(col("received_at") < since), tasks, whole_communes=True
    )
    previous_df = materialize_bucketed(previous_df.drop("reading_id"), "ninsee", tasks)
    initial_df = _build_feature_series(previous_df, weather_df, tasks).withColumn(
        "refreshed", lit(False)
    )
    writer = OutputWriter.of(spark, out_dir, "feature_refresh")
    store = BucketedTable(
        writer.root / "feature_store" / "series", initial_df.schema, "ninsee", tasks
    )
    store.commit(initial_df, 0)
    refresh_features(store, raw_readings_df, weather_df, since, tasks, previous_df)
    return read_stored_features(store, OUTCOMES).select(
        *PANEL_KEY, *OUTCOMES, *OUTCOME_HISTORY, "refreshed"
    )
