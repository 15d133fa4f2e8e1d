"""Commune-level dimension tables for land cover, electricity and transport, and source data quality checks."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, lower, trim, when

from airloom.functions.parsing import parse_number
from airloom.functions.rowwise import (
    null_safe_not_in,
    sum_propagate_nulls,
    sum_ignore_nulls,
)
from airloom.operators.columns import (
    names_between,
    normalize_names,
    with_sql_columns,
    string_column_names,
)
from airloom.operators.nulls import NullProfile
from airloom.session import run_concurrently
from airloom.sources.delimited import SEMICOLON, read_delimited
from airloom.sources.landing import read_delivered
from airloom.sources.outputs import OutputWriter
from airloom.sources.tables import SCHEMAS, load
from airloom.workspace import create_small_table

# Area of each cover type in a zone, in square metres. Tree cover is given as a percentage of the vegetation.
COVER_AREAS = {
    "building": "area_m2 * bur / 100",
    "mineral": "area_m2 * ror / 100",
    "bare_soil": "area_m2 * bsr / 100",
    "water": "area_m2 * war / 100",
    "tree": "area_m2 * ver / 100 * vhr / 100",
    "non_tree": "area_m2 * ver / 100 * (1 - vhr / 100)",
}

# A zone's building, sealed surface, bare soil, water and vegetation percentages, which should sum to 100.
COVER_PERCENTAGES = ("bur", "ror", "bsr", "war", "ver")

# Sector codes in the electricity consumption records, lowercased.
SECTORS = ("agriculture", "inconnu", "industrie", "residentiel", "tertiaire")

# The ninsee value of the totals row in the road lengths spreadsheet.
ROAD_FOOTER = "Total"

RAW_COMMUNE_TABLES = (
    "electricity_use",
    "land_zones",
    "road_lengths",
    "airport_distances",
)


def aggregate_land_cover(zones_df: DataFrame) -> DataFrame:
    """Compute the area and area fraction of each cover type, and the mean known building height, per commune."""
    communes_df = (
        zones_df.filter("insee IS NOT NULL")
        .groupBy(col("insee").alias("ninsee"))
        .agg(
            F.max("nomcom").alias("nomcom"),
            F.max("st_areasha").alias("commune_area"),
            expr("avg(nullif(hre, 0)) AS building_height_m"),
            *(
                expr(f"coalesce(sum({area}), 0) AS area_{cover}")
                for cover, area in COVER_AREAS.items()
            ),
        )
    )
    share_exprs = {
        f"perc_{cover}": f"try_divide(area_{cover}, commune_area)"
        for cover in COVER_AREAS
    }
    return with_sql_columns(communes_df, share_exprs).withColumn(
        "share_sum", sum_propagate_nulls(share_exprs)
    )


def aggregate_electricity_by_sector(consumption_df: DataFrame) -> DataFrame:
    """Sum consumption (MWh) and metered sites per commune, by sector and in total.

    A sector whose values are all suppressed (null) sums to 0; only a sector with no rows is null.
    """
    metrics = {"conso_totale": "conso_totale_mwh", "nb_sites": "nb_sites"}
    by_sector_df = (
        consumption_df.filter("code_commune IS NOT NULL")
        .withColumn("sector", lower(trim("code_grand_secteur")))
        .groupBy(col("code_commune").alias("ninsee"))
        .agg(
            *(
                expr(
                    f"sum(coalesce({source_col}, 0)) FILTER (WHERE sector = '{sector}') AS {metric}_{sector}"
                )
                for metric, source_col in metrics.items()
                for sector in SECTORS
            )
        )
    )
    columns: list[str | Column] = ["ninsee"]
    for metric in metrics:
        sector_cols = [f"{metric}_{sector}" for sector in SECTORS]
        columns += [
            *sector_cols,
            sum_ignore_nulls(sector_cols).alias(f"{metric}_secteur_tous"),
        ]
    return by_sector_df.select(*columns)


def build_transport_access(roads_df: DataFrame, airports_df: DataFrame) -> DataFrame:
    """Return the length (km) of each road class and the nearest airport distance for communes in either source.

    A blank cell means no roads of that class (0), whereas an unparseable cell or a missing row means unknown (null).
    """

    def parse_road_length(name: str) -> Column:
        is_blank = coalesce(trim(name), lit("")) == ""
        return (
            when(is_blank, 0.0)
            .otherwise(parse_number(col(name), decimal_marks="."))
            .alias(name)
        )

    road_lengths_df = roads_df.select(
        "ninsee",
        *map(
            parse_road_length,
            names_between(roads_df.columns, "autoroute", "total_general"),
        ),
    )
    nearest_airport_df = (
        airports_df.dropna(subset="ninsee")
        .groupBy("ninsee")
        .agg(F.min("distance_km").alias("airport_distance"))
    )
    joined_df = normalize_names(
        road_lengths_df, prefix="transport_", keep=["ninsee"]
    ).join(nearest_airport_df, "ninsee", "full")
    return joined_df.filter(null_safe_not_in(col("ninsee"), [ROAD_FOOTER]))


def land_cover_dimension(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Read the land zones CSV and write each commune's area and share of every cover type."""
    writer = OutputWriter.of(spark, out_dir, "land_cover_dimension")
    return writer.table(
        "land_cover",
        aggregate_land_cover(
            read_delivered(spark, data_dir, "land_zones", "csv", writer)
        ),
    )


def electricity_dimension(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each commune's electricity consumption and metered site count, by sector and in total."""
    dimension_df = aggregate_electricity_by_sector(
        load(spark, data_dir, "electricity_use")
    )
    return OutputWriter.of(spark, out_dir, "electricity_dimension").table(
        "electricity", dimension_df
    )


def transport_dimension(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each commune's road lengths and its distance to the nearest airport."""
    dimension_df = build_transport_access(
        load(spark, data_dir, "road_lengths"),
        load(spark, data_dir, "airport_distances"),
    )
    return OutputWriter.of(spark, out_dir, "transport_dimension").table(
        "transport", dimension_df
    )


def land_share_closure(
    spark: SparkSession, data_dir: str, allowance: float = 0.025
) -> DataFrame:
    """Return the zones whose cover percentages are ``incomplete`` or sum to ``under`` or ``over`` 100.

    ``allowance`` is the rounding tolerance, in percentage points.
    """
    total = col("pct_sum")
    problem = (
        when(total.isNull(), "incomplete")
        .when(total < 100 - allowance, "under")
        .when(total > 100 + allowance, "over")
    )
    zones_df = load(spark, data_dir, "land_zones")
    totals_df = zones_df.select(
        "objectid", "insee", sum_propagate_nulls(COVER_PERCENTAGES).alias("pct_sum")
    )
    return totals_df.withColumn("problem", problem).filter("problem IS NOT NULL")


def decimal_comma_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the consumption records as French-style CSV (semicolons, decimal commas) and read them back."""
    writer = OutputWriter.of(spark, out_dir, "decimal_comma_round_trip")
    path = writer.text(
        "electricity_use", load(spark, data_dir, "electricity_use"), SEMICOLON
    )
    return read_delimited(spark, path, SCHEMAS["electricity_use"], SEMICOLON)


def empty_column_drop(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the raw commune tables without their all-null columns, and return a null count report per column."""
    writer = (
        OutputWriter.of(spark, out_dir, "empty_column_drop") / "without_empty_columns"
    )

    def prune_and_profile_table(name: str) -> list[tuple]:
        df = load(spark, data_dir, name)
        null_profile = NullProfile.of(df)
        string_cols = string_column_names(df)
        empty_cols = null_profile.empty()
        if len(empty_cols) < len(df.columns):
            writer.table(name, df.drop(*empty_cols))
        return [
            (
                name,
                column,
                "text" if column in string_cols else "number",
                null_profile.n_rows,
                n_null,
                column not in empty_cols,
            )
            for column, n_null in null_profile.n_null.items()
        ]

    reports = run_concurrently(
        spark, [partial(prune_and_profile_table, name) for name in RAW_COMMUNE_TABLES]
    )
    return create_small_table(
        spark,
        (row for report in reports for row in report),
        "table_name string, column_name string, kind string, n_rows bigint, n_null bigint, kept boolean",
    )
