"""The merged panel: daily pollution and weather joined with commune attributes."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lit, when

from airloom.domain import (
    CITY,
    CITY_DISTRICT_COUNT,
    DAILY_MEASURES,
    LAND_SENTINEL,
    OUTCOMES,
    PANEL_KEY,
)
from airloom.operators.columns import names_except, select_columns
from airloom.operators.grain import count_varying_entities, split_by_grain
from airloom.operators.joins import (
    inherit_from_parent,
    full_join_dimensions,
    join_tables,
)
from airloom.operators.nulls import NullProfile, fill_nulls, mask
from airloom.operators.partitioning import estimate_task_count
from airloom.plans.dimensions import (
    aggregate_electricity_by_sector,
    aggregate_land_cover,
    build_transport_access,
)
from airloom.plans.indicators import ENERGY, SOCIO_ECONOMIC
from airloom.plans.readings import (
    count_days_per_commune,
    load_clean_readings,
    load_monitored_days,
)
from airloom.plans.weather import load_weather, filter_usable_weather
from airloom.session import run_concurrently
from airloom.sources.outputs import OutputWriter
from airloom.sources.tables import load
from airloom.workspace import materialize, materialize_bucketed, create_small_table

# Water is excluded from the panel because it is the remainder of the other land cover types.
_COVERS = ("building", "mineral", "bare_soil", "tree", "non_tree")
LAND_SIZES = (
    "commune_area",
    "building_height_m",
    *(f"area_{cover}" for cover in _COVERS),
)
LAND_SHARES = tuple(f"perc_{cover}" for cover in _COVERS)
LAND_COLUMNS = LAND_SIZES + LAND_SHARES

# Prefixes of city-level columns that are divided among the districts. Other inherited columns are copied as is.
DIVIDED_PREFIXES = ("n_", "gas_", "ghg_")
_ELECTRICITY_PREFIXES = ("conso_totale_", "nb_sites_")


def join_weather(
    readings: DataFrame, weather: DataFrame, whole_communes: bool = False
) -> DataFrame:
    """Inner join clean readings with the same day's weather, dropping days without weather.

    Both inputs must have one row per commune and day. Set ``whole_communes`` to preserve partitioning by commune.
    """
    usable_weather = filter_usable_weather(weather)
    if not whole_communes:
        # Deduplication already partitioned both sides by the join key, so the sort-merge join needs no extra shuffle.
        return readings.join(usable_weather.hint("merge"), list(PANEL_KEY)).select(
            *PANEL_KEY, *DAILY_MEASURES
        )
    # Spark reshuffles join inputs unless they are partitioned by the full join key. For groupBy, a subset is enough.
    union_df = usable_weather.unionByName(readings, allowMissingColumns=True)
    measures = (F.max(name).alias(name) for name in DAILY_MEASURES)
    return (
        union_df.groupBy(*PANEL_KEY)
        .agg(F.count("*").alias("_sides"), *measures)
        .filter("_sides = 2")
        .drop("_sides")
    )


def panel_tasks(spark: SparkSession, data_dir: str) -> int | None:
    """Return the task count for partitioning a large panel by commune. Steps that reuse it avoid a shuffle."""
    return estimate_task_count(
        load(spark, data_dir, "air_readings"), load(spark, data_dir, "weather_daily")
    )


def weather_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all fourteen daily measures for each commune and day that has both a reading and weather."""
    tasks = panel_tasks(spark, data_dir)
    inputs = (
        loader(spark, data_dir, tasks, whole_communes=True)
        for loader in (load_clean_readings, load_weather)
    )
    return join_weather(*inputs, whole_communes=bool(tasks))


def get_dimension_builders(
    spark: SparkSession, data_dir: str
) -> dict[str, Callable[[], DataFrame]]:
    """Map each of the five commune dimensions to a function that builds it from its source tables."""
    load_table = partial(load, spark, data_dir)
    return {
        "land_cover": lambda: aggregate_land_cover(load_table("land_zones")),
        "transport": lambda: build_transport_access(
            load_table("road_lengths"), load_table("airport_distances")
        ),
        "electricity": lambda: aggregate_electricity_by_sector(
            load_table("electricity_use")
        ),
        "socio_economic": lambda: SOCIO_ECONOMIC.declared(
            SOCIO_ECONOMIC.load(spark, data_dir)
        ),
        "energy": lambda: ENERGY.declared(ENERGY.load(spark, data_dir)),
    }


def build_commune_attributes(dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """Full outer join all dimensions on the commune code, keeping the columns used by the panel."""
    tables = {
        **dimensions,
        "land_cover": select_columns(
            dimensions["land_cover"], ["ninsee", *LAND_COLUMNS]
        ),
    }
    return full_join_dimensions(list(tables.values()), "ninsee")


def find_sparse_attributes(day_counts: DataFrame, attributes: DataFrame) -> list[str]:
    """Return the non-land attributes that are null in more than 20% of the panel's daily rows."""
    non_land_columns = names_except(attributes.columns, ["ninsee", *LAND_COLUMNS])
    return NullProfile.of(
        day_counts.join(attributes, "ninsee", "left"), non_land_columns, weight="n_days"
    ).sparse()


def merge_communes(
    day_counts: DataFrame,
    attributes: DataFrame,
    pruned_columns: Sequence[str] | None = None,
    n_districts: int = CITY_DISTRICT_COUNT,
) -> DataFrame:
    """Join each panel commune's ``n_days`` with its attributes and apply three cleaning rules.

    1. ``land_missing`` flags communes without land data, and land nulls are filled with ``LAND_SENTINEL``.
    2. ``pruned_columns``, by default the result of ``find_sparse_attributes``, are set to null. They are not
       dropped, so the schema does not depend on the data.
    3. City districts with no population value inherit the city's electricity, socio-economic
       and energy values. Counts, gas and emissions are divided by ``n_districts``.
    """
    joined = day_counts.join(attributes, "ninsee", "left")
    non_land_columns = names_except(attributes.columns, ["ninsee", *LAND_COLUMNS])
    pruned_columns = (
        find_sparse_attributes(day_counts, attributes)
        if pruned_columns is None
        else pruned_columns
    )

    electricity_columns = [
        name for name in non_land_columns if name.startswith(_ELECTRICITY_PREFIXES)
    ]
    inherited = [*electricity_columns, *SOCIO_ECONOMIC.columns, *ENERGY.columns]
    divided = [name for name in inherited if name.startswith(DIVIDED_PREFIXES)]
    is_district = col("ninsee").startswith(CITY[:2]) & (col("ninsee") != CITY)
    parent_key = when(is_district & isnull("n_population"), CITY)
    city = attributes.filter(col("ninsee") == CITY)
    communes = inherit_from_parent(
        joined,
        city,
        "ninsee",
        parent_key,
        names_except(inherited, divided),
        divided,
        n_districts,
    )

    flagged = mask(communes, pruned_columns).withColumn(
        "land_missing", isnull("commune_area").cast("int")
    )
    filled = fill_nulls(flagged, dict.fromkeys(LAND_COLUMNS, LAND_SENTINEL))
    return select_columns(
        filled, ["ninsee", "n_days", *LAND_COLUMNS, "land_missing", *non_land_columns]
    )


@dataclass(frozen=True)
class Panel:
    """The panel at daily and commune grain, which avoids repeating commune attributes on every daily row.

    ``communes`` has one row per commune in ``days``, with its day count in ``n_days``.
    """

    days: DataFrame
    communes: DataFrame

    @property
    def attribute_names(self) -> list[str]:
        return names_except(self.communes.columns, ["ninsee", "n_days"])

    def nulls(self) -> NullProfile:
        """Compute the null counts of ``wide()`` without running the join."""
        daily_profile, static_profile = run_concurrently(
            self.days.sparkSession,
            [
                lambda: NullProfile.of(self.days, DAILY_MEASURES),
                lambda: NullProfile.of(
                    self.communes, self.attribute_names, weight="n_days"
                ),
            ],
        )
        return NullProfile(
            daily_profile.n_rows, daily_profile.n_null | static_profile.n_null
        )

    def wide(self) -> DataFrame:
        return self.days.join(self.communes.drop("n_days"), "ninsee")


def load_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    builders = get_dimension_builders(spark, data_dir)
    return materialize(
        build_commune_attributes(
            dict(zip(builders, run_concurrently(spark, builders.values()), strict=True))
        )
    )


def load_panel_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Materialize and return the weather panel and the commune attributes."""
    loaders = [
        lambda: materialize_bucketed(
            weather_panel(spark, data_dir), "ninsee", panel_tasks(spark, data_dir)
        ),
        lambda: load_attributes(spark, data_dir),
    ]
    return run_concurrently(spark, loaders)


def load_communes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result of ``merge_communes``, using only the key columns of the daily rows."""
    loaders = [
        lambda: materialize(count_days_per_commune(weather_panel(spark, data_dir))),
        lambda: load_attributes(spark, data_dir),
    ]
    return merge_communes(*run_concurrently(spark, loaders))


def load_panel(spark: SparkSession, data_dir: str) -> Panel:
    """Load the merged panel with both grains materialized. Sparse measures and attributes are set to null."""
    days, attributes = load_panel_inputs(spark, data_dir)
    builders = [
        lambda: mask(days, NullProfile.of(days, DAILY_MEASURES).sparse()),
        lambda: materialize(
            merge_communes(materialize(count_days_per_commune(days)), attributes)
        ),
    ]
    return Panel(*run_concurrently(spark, builders))


def merged_panel(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the panel as a wide table with one row per commune and day. See ``merge_communes`` for the rules."""
    return OutputWriter.of(spark, out_dir, "merged_panel").table(
        "panel", load_panel(spark, data_dir).wide()
    )


def panel_null_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the raw panel's columns by null count, and report which are pruned and which can be imputed."""
    days, attributes = load_panel_inputs(spark, data_dir)
    profile = Panel(
        days, count_days_per_commune(days).join(attributes, "ninsee", "left")
    ).nulls()
    sparse_columns = profile.sparse()
    return create_small_table(
        spark,
        (
            (
                name,
                profile.n_null[name],
                profile.pct(name),
                name in sparse_columns,
                profile.verdict(name),
                rank,
            )
            for rank, name in enumerate(profile.worst_first(), start=1)
        ),
        "measure string, n_null bigint, null_pct double, pruned boolean, verdict string, place int",
    )


def static_dynamic_split(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count the communes in which each panel column varies, and write static and daily columns separately."""
    outputs = OutputWriter.of(spark, out_dir, "static_dynamic_split")
    panel = load_panel(spark, data_dir)
    daily_counts, commune_counts = run_concurrently(
        spark,
        [
            lambda: count_varying_entities(panel.days, "ninsee", DAILY_MEASURES),
            lambda: count_varying_entities(
                panel.communes, "ninsee", panel.attribute_names
            ),
        ],
    )
    constant_df, daily_df = split_by_grain(
        panel.days,
        "ninsee",
        [name for name, count in daily_counts.items() if not count],
    )
    static_df = constant_df.join(panel.communes.drop("n_days"), "ninsee")
    run_concurrently(
        spark,
        [
            lambda: outputs.table("static_columns", static_df),
            lambda: outputs.table("daily_columns", daily_df),
        ],
    )
    return create_small_table(
        spark,
        (
            (name, count, count == 0)
            for name, count in (daily_counts | commune_counts).items()
        ),
        "measure string, varying_communes bigint, is_static boolean",
    )


def source_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each monitored commune's date range, missing days, days with weather, and presence in each source."""
    weather = filter_usable_weather(load_weather(spark, data_dir)).select(
        *PANEL_KEY, "temperature_2m_mean"
    )
    coverage = (
        load_monitored_days(spark, data_dir)
        .join(weather.hint("merge"), list(PANEL_KEY), "left")
        .groupBy("ninsee")
        .agg(
            F.count("*").alias("n_days"),
            F.min("obs_date").alias("first_day"),
            F.max("obs_date").alias("last_day"),
            expr("datediff(max(obs_date), min(obs_date)) + 1 - count(*)").alias(
                "gap_days"
            ),
            F.count("temperature_2m_mean").alias("weather_days"),
        )
    )
    sources = {
        "has_land": ("land_zones", "insee"),
        "has_electricity": ("electricity_use", "code_commune"),
        "has_roads": ("road_lengths", "ninsee"),
        "has_airport": ("airport_distances", "ninsee"),
    }
    presence_dfs = (
        load(spark, data_dir, table)
        .selectExpr(f"{key_column} AS ninsee")
        .distinct()
        .withColumn(flag, lit(True))
        for flag, (table, key_column) in sources.items()
    )
    return join_tables([coverage, *presence_dfs], ["ninsee"]).fillna(
        False, list(sources)
    )


def land_flag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and communes and average pollution by ``land_missing``, to check if missingness is informative."""
    zones = load(spark, data_dir, "land_zones")
    communes_with_land = (
        zones.filter("st_areasha IS NOT NULL").selectExpr("insee AS ninsee").distinct()
    )
    partial_aggs = (
        expr(f"{aggregate}({outcome}) AS {aggregate}_{outcome}")
        for outcome in OUTCOMES
        for aggregate in ("sum", "count")
    )
    return (
        weather_panel(spark, data_dir)
        .groupBy("ninsee")
        .agg(F.count("*").alias("n_days"), *partial_aggs)
        .join(communes_with_land.withColumn("mapped", lit(True)), "ninsee", "left")
        .groupBy(isnull("mapped").cast("int").alias("land_missing"))
        .agg(
            F.sum("n_days").alias("n_rows"),
            F.count("*").alias("n_communes"),
            *(
                expr(
                    f"try_divide(sum(sum_{outcome}), sum(count_{outcome})) AS mean_{outcome}"
                )
                for outcome in OUTCOMES
            ),
        )
    )
