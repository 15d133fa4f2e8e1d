"""Nationwide indicator sheets, filtered to the region, with columns renamed using the crosswalk."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import count, expr, lit

from airloom.domain import REGION_DEPARTMENTS
from airloom.functions.rowwise import any_null, count_nulls
from airloom.functions.sql import double_literal
from airloom.operators.columns import (
    move_to_front,
    names_containing,
    names_except,
    select_columns,
    rename_all,
    with_sql_columns,
)
from airloom.sources import sheets
from airloom.sources.delimited import SEMICOLON
from airloom.sources.outputs import OutputWriter
from airloom.sources.tables import load
from airloom.workspace import materialize


@dataclass(frozen=True)
class IndicatorSet:
    """A group of sheets merged into one table, and the canonical columns that downstream jobs depend on.

    The first sheet determines which communes are included.
    """

    name: str
    sheets: Sequence[str]
    columns: Sequence[str]

    def merged(self, sheet_rows_df: DataFrame, crosswalk_df: DataFrame) -> DataFrame:
        """Return one row per commune in the region, with the declared columns followed by any other measures."""
        wide_df = sheets.merge_sheets(
            sheet_rows_df, self.sheets, REGION_DEPARTMENTS, key="ninsee"
        )
        renamed_df = rename_all(wide_df, sheets.make_column_name_mapper(crosswalk_df))
        missing_col_exprs = dict.fromkeys(
            names_except(self.columns, renamed_df.columns), double_literal(None)
        )
        return move_to_front(
            with_sql_columns(renamed_df, missing_col_exprs), ["ninsee", *self.columns]
        )

    def load(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return self.merged(
            load(spark, data_dir, "sheet_rows"), load(spark, data_dir, "name_crosswalk")
        )

    def declared(self, merged_df: DataFrame) -> DataFrame:
        return select_columns(merged_df, ["ninsee", *self.columns])

    def publish(
        self, spark: SparkSession, data_dir: str, out_dir: str | None
    ) -> DataFrame:
        """Write all measures as French-style, semicolon-delimited CSV, and return the declared columns."""
        merged_df = materialize(self.load(spark, data_dir))
        OutputWriter.of(spark, out_dir, self.name).text(self.name, merged_df, SEMICOLON)
        return self.declared(merged_df)


SOCIO_ECONOMIC = IndicatorSet(
    "socio_indicators",
    sheets=(
        "demography",
        "economy",
        "employment",
        "housing",
        "mobility",
        "income",
        "transport",
    ),
    columns=(
        "n_population",
        "mortality_rate",
        "natality_rate",
        "n_age_0_14",
        "n_age_15_29",
        "n_age_30_44",
        "n_age_45_59",
        "n_age_60_74",
        "n_age_75_79",
        "n_age_80_84",
        "n_age_85_89",
        "n_age_90_plus",
        "n_firms_total",
        "n_firms_industry",
        "n_firms_services",
        "n_unemployed",
        "unemployment_rate",
        "n_jobs",
        "housing_starts",
        "housing_start_area",
        "overcrowded_rate",
        "car_commute_rate",
        "median_income",
        "poverty_rate",
        "transit_commute_rate",
        "two_wheel_rate",
        "car_commute_rate_2",
    ),
)

ENERGY = IndicatorSet(
    "energy_indicators",
    sheets=("resources", "emissions"),
    columns=(
        "gas_total",
        "gas_residential",
        "gas_tertiary",
        "gas_industry",
        "ghg_total",
        "ghg_agriculture",
        "ghg_industry",
        "ghg_residential",
        "ghg_road",
    ),
)


def socio_indicators(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write population, business, employment, housing, income and commuting indicators per commune in the region."""
    return SOCIO_ECONOMIC.publish(spark, data_dir, out_dir)


def energy_indicators(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write gas deliveries and greenhouse gas emissions per commune in the region."""
    return ENERGY.publish(spark, data_dir, out_dir)


def sheet_cells_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot every export into one typed row per measure cell, regardless of the file's schema."""
    sheet_rows_df = load(spark, data_dir, "sheet_rows")
    return sheets.unpivot_measures(sheets.get_data_lines(sheet_rows_df), sheet_rows_df)


def crosswalk_coverage(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report how the crosswalk maps each header, to detect schema drift in an export before a column goes missing.

    Headers within a sheet that normalise to the same name are written to a separate collision report.
    """
    writer = OutputWriter.of(spark, out_dir, "crosswalk_coverage")
    audit_df = sheets.audit_headers(
        load(spark, data_dir, "sheet_rows"), load(spark, data_dir, "name_crosswalk")
    )
    coverage_df = writer.table("crosswalk_coverage", audit_df)
    header_count = count("*").over(Window.partitionBy("sheet", "normal_name"))
    header_counts_df = coverage_df.select(
        "sheet", "normal_name", "header_text", header_count.alias("n_headers")
    )
    collisions_df = header_counts_df.filter("n_headers > 1")
    writer.report("name_collisions", collisions_df, SEMICOLON, collisions_df.columns)
    return coverage_df


def sheet_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each indicator's null count and percentage across the region's communes in its sheet."""
    sheet_rows_df = load(spark, data_dir, "sheet_rows")
    latest_lines_df = materialize(
        sheets.get_latest_lines(sheet_rows_df, REGION_DEPARTMENTS)
    )
    commune_counts_df = latest_lines_df.groupBy("sheet").agg(
        count("*").alias("n_communes")
    )
    non_null_counts_df = (
        sheets.unpivot_measures(latest_lines_df, sheet_rows_df)
        .groupBy("sheet", "header_text")
        .agg(count("amount").alias("n_known"))
    )
    return (
        sheets.get_measure_headers(sheet_rows_df)
        .join(commune_counts_df, "sheet")
        .join(non_null_counts_df, ["sheet", "header_text"], "left")
        .selectExpr(
            "sheet",
            "header_text",
            "n_communes",
            "n_communes - coalesce(n_known, 0) AS n_null",
        )
        .withColumn("null_pct", expr("100 * n_null / n_communes"))
    )


def housing_gap_rows(
    spark: SparkSession, data_dir: str, period: str = "2015-2019"
) -> DataFrame:
    """Return the region's communes with a null in any housing column for ``period``."""
    housing_df = sheets.merge_sheets(
        load(spark, data_dir, "sheet_rows"),
        ["housing"],
        REGION_DEPARTMENTS,
        key="ninsee",
    )
    period_cols = names_containing(housing_df.columns, period)
    return housing_df.filter(any_null(period_cols)).select(
        "ninsee",
        lit(len(period_cols)).alias("n_watched"),
        count_nulls(period_cols).alias("n_missing"),
    )
