"""Validate and deduplicate the raw pollution feed into one reading per commune and day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    row_number,
    substring,
    trim,
    when,
)

from airloom.domain import AREA_TOTAL_CODES, OUTCOMES, PANEL_KEY
from airloom.functions.dates import calendar_labels
from airloom.functions.parsing import parse_day_first_date
from airloom.operators.columns import column_name, melt, move_to_front
from airloom.operators.ordering import latest_per_key, deduplicate_within_batches
from airloom.operators.partitioning import dealt_by, estimate_task_count
from airloom.operators.splits import sample_rows
from airloom.session import run_concurrently
from airloom.sources.delimited import TAB, read_delimited
from airloom.sources.landing import read_delivered
from airloom.sources.outputs import OutputWriter
from airloom.sources.tables import load
from airloom.workspace import materialize

# Sort key for deduplication: for each commune and day, the reading with the highest values is the latest.
PUBLICATION_ORDER = ("received_at", "reading_id")


def department(code_column: str = "ninsee") -> Column:
    return substring(code_column, 1, 2)


def validate_deliveries(raw_df: DataFrame) -> DataFrame:
    """Add the trimmed ``code``, the parsed ``obs_date``, and a rejection ``reason`` that is null for valid rows."""
    # Wrap the date in a generator so it is parsed once. A plain column would be inlined into every downstream filter.
    obs_date = explode(array(parse_day_first_date(col("date_text"))))
    parsed = raw_df.select(
        "*", trim("ninsee").alias("code"), obs_date.alias("obs_date")
    )
    reason = (
        when(col("code").isNull() | (col("code") == ""), "no_code")
        .when(col("code").isin(*AREA_TOTAL_CODES), "area_total")
        .when(col("obs_date").isNull(), "bad_date")
    )
    return parsed.withColumn("reason", reason)


def get_valid_readings(raw_df: DataFrame) -> DataFrame:
    """Return readings with a valid commune code and date, including duplicates and superseded rows."""
    valid_df = validate_deliveries(raw_df).filter("reason IS NULL")
    return valid_df.selectExpr(
        "code AS ninsee", "obs_date", "reading_id", *OUTCOMES, "received_at"
    )


def get_invalid_readings(raw_df: DataFrame) -> DataFrame:
    """Return the raw rows that fail validation, with their rejection ``reason``."""
    return (
        validate_deliveries(raw_df)
        .filter("reason IS NOT NULL")
        .drop("code", "obs_date")
    )


def clean_readings(
    raw_df: DataFrame, tasks: int | None = None, whole_communes: bool = False
) -> DataFrame:
    """Return the latest valid reading per commune and day. Its nulls are never filled from earlier readings.

    If ``tasks`` is set, first repartition by commune and day, or by commune only if ``whole_communes`` is true.
    """
    valid_df = get_valid_readings(raw_df)
    if tasks:
        # Deduplicate before the shuffle to limit skew: all rows of a frequently republished commune go to one task.
        valid_df = deduplicate_within_batches(valid_df, PANEL_KEY, PUBLICATION_ORDER)
    partitioned_df = dealt_by(
        valid_df, ["ninsee"] if whole_communes else PANEL_KEY, tasks
    )
    return latest_per_key(partitioned_df, PANEL_KEY, PUBLICATION_ORDER).drop(
        "received_at"
    )


def load_clean_readings(
    spark: SparkSession,
    data_dir: str,
    tasks: int | None = None,
    whole_communes: bool = False,
) -> DataFrame:
    """Load the clean readings, keeping the commune, the date and the three outcomes."""
    return clean_readings(
        load(spark, data_dir, "air_readings"), tasks, whole_communes
    ).drop("reading_id")


def load_monitored_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the distinct keys of the clean readings, which does not require finding the latest record per key."""
    return (
        get_valid_readings(load(spark, data_dir, "air_readings"))
        .select(*PANEL_KEY)
        .distinct()
    )


def count_days_per_commune(days: DataFrame) -> DataFrame:
    return days.groupBy("ninsee").agg(count("*").alias("n_days"))


def readings_clean(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest the feed's CSV files, quarantine rows with an invalid code or date, and write the clean readings."""
    outputs = OutputWriter.of(spark, out_dir, "readings_clean")
    raw_df = materialize(
        read_delivered(spark, data_dir, "air_readings", "csv", outputs)
    )
    clean_df, _ = run_concurrently(
        spark,
        [
            lambda: outputs.table("clean_readings", clean_readings(raw_df)),
            lambda: outputs.table("rejected_readings", get_invalid_readings(raw_df)),
        ],
    )
    return clean_df


def readings_quarantine(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write every reading dropped by cleaning to a quarantine table partitioned by reason.

    The reason is the first of ``no_code``, ``area_total``, ``bad_date`` and ``superseded`` that applies.
    """
    raw_df = load(spark, data_dir, "air_readings")
    rejected_df = (
        validate_deliveries(
            raw_df.select("reading_id", "ninsee", "date_text").distinct()
        )
        .join(clean_readings(raw_df).select("reading_id"), "reading_id", "left_anti")
        .selectExpr(
            "reading_id",
            "ninsee",
            "date_text",
            "coalesce(reason, 'superseded') AS reason",
        )
    )
    return OutputWriter.of(spark, out_dir, "readings_quarantine").table(
        "quarantine", rejected_df, by=["reason"]
    )


def readings_sorted_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the readings as tab-separated time series for tools that read files sequentially.

    The output is partitioned by department. Each file is sorted by commune and date, and no commune spans
    multiple files. Returns the rows read back from the export.
    """
    outputs = OutputWriter.of(spark, out_dir, "readings_sorted_export")
    derived_columns = {
        "department": department(),
        "day_no": row_number().over(Window.partitionBy("ninsee").orderBy("obs_date")),
        **calendar_labels("obs_date"),
    }
    tasks = estimate_task_count(load(spark, data_dir, "air_readings"))
    readings = load_clean_readings(spark, data_dir, tasks)
    # Range partitioning by commune code limits each task to a few departments, which keeps the file count low.
    partitioned_df = (
        readings.repartitionByRange(tasks, "ninsee")
        if tasks
        else readings.repartitionByRange("ninsee")
    )
    enriched_df = partitioned_df.withColumns(derived_columns)
    series = move_to_front(
        enriched_df, [*PANEL_KEY, *derived_columns]
    ).sortWithinPartitions("department", *PANEL_KEY)
    path = outputs.text("series", series, TAB, by=["department"])
    exported = read_delimited(spark, path, series.schema.toDDL(), TAB).select(
        *series.columns
    )
    outputs.text("preview", exported.orderBy(*PANEL_KEY).limit(5), TAB)
    return exported


def outcome_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each index value per pollutant, and compute its share of that pollutant's non-null readings."""
    values = melt(load_clean_readings(spark, data_dir), OUTCOMES).filter(
        "value IS NOT NULL"
    )
    counts = materialize(
        values.groupBy("column_no", "value").agg(count("*").alias("n_rows"))
    )
    totals = counts.groupBy("column_no").agg(F.sum("n_rows").alias("total"))
    return counts.join(totals, "column_no").select(
        column_name(OUTCOMES).alias("outcome"),
        col("value").alias("index_value"),
        "n_rows",
        (col("n_rows") / col("total")).alias("row_share"),
    )


def readings_sample(
    spark: SparkSession, data_dir: str, size: int = 10_000, seed: int = 42
) -> DataFrame:
    """Draw a reproducible uniform sample of clean readings. Republished days are counted only once."""
    return sample_rows(
        materialize(load_clean_readings(spark, data_dir)), PANEL_KEY, size, seed
    )
