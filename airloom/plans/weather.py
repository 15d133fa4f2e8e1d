"""Weather ingestion: batch the API requests, explode the responses and maintain the daily weather table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    count,
    crc32,
    inline,
    isnull,
    lit,
    sort_array,
    struct,
    substring,
    when,
)

from airloom.domain import PANEL_KEY, WEATHER_MEASURES
from airloom.functions.dates import epoch_seconds_to_date, to_utc_date
from airloom.functions.geometry import centroid
from airloom.operators.ordering import (
    earliest_per_key,
    latest_per_key,
    with_row_numbers,
)
from airloom.operators.partitioning import dealt_by, estimate_task_count
from airloom.plans.readings import load_monitored_days
from airloom.session import run_concurrently
from airloom.sources.incremental import AppendTable, ReplacingTable, Span
from airloom.sources.landing import read_delivered
from airloom.sources.outputs import OutputWriter
from airloom.sources.tables import WEATHER_FIELDS, load

WEATHER_KEY = ("insee", "obs_date")

# Sort key that orders the responses for one commune and day from earliest to latest.
FETCH_ORDER = ("fetched_at", "response_id")

# Maximum number of locations per weather API request.
REQUEST_SIZE = 25


def get_department_layout(code_col: str) -> dict:
    """Return the partitioning and sort order for a commune-day table.

    The layout suits batches that cover either a few neighbouring commune codes or a few days.
    """
    return {"part": crc32(substring(code_col, 1, 2)), "order": ["obs_date"]}


def parse_daily_weather(weather_daily_df: DataFrame) -> DataFrame:
    """Select the commune, UTC date and weather measures. Series that were appended twice are not deduplicated."""
    return weather_daily_df.select(
        "insee", to_utc_date("date_utc").alias("obs_date"), *WEATHER_MEASURES
    )


def load_weather(
    spark: SparkSession,
    data_dir: str,
    tasks: int | None = None,
    whole_communes: bool = False,
) -> DataFrame:
    """Load daily weather, deduplicated to one row per commune and day.

    Duplicates are rare, so deduplicating before the shuffle would hold nearly all scanned rows in memory.
    A large table is therefore repartitioned first into ``tasks`` partitions, estimated from its size by
    default. The partition key is commune and day, or just the commune if ``whole_communes`` is set.
    """
    daily_df = parse_daily_weather(load(spark, data_dir, "weather_daily"))
    partition_key = ["insee"] if whole_communes else WEATHER_KEY
    return dealt_by(
        daily_df, partition_key, tasks or estimate_task_count(daily_df)
    ).dropDuplicates(list(WEATHER_KEY))


def filter_usable_weather(weather_df: DataFrame) -> DataFrame:
    """Keep the days with a mean temperature and rename the commune column to match the panel key."""
    return weather_df.filter("temperature_2m_mean IS NOT NULL").withColumnRenamed(
        "insee", "ninsee"
    )


def explode_responses(responses_df: DataFrame) -> DataFrame:
    """Explode each response into one row per day of its time range, keeping the response metadata.

    The time range determines the rows: missing array elements and NaNs become null, and extra elements are ignored.
    """
    instants_expr = (
        "sequence(daily.time_start, daily.time_end - 1, daily.interval_s) AS instant"
    )
    measure_exprs = [
        f"coalesce(daily.{measure}, array()) AS {measure}"
        for measure in WEATHER_MEASURES
    ]
    metadata_cols = ["response_id", "insee", "fetched_at", "latitude", "longitude"]
    return (
        responses_df.filter(
            "daily.interval_s >= 1 AND daily.time_start < daily.time_end"
        )
        .selectExpr(*metadata_cols, instants_expr, *measure_exprs)
        .select(*metadata_cols, inline(arrays_zip("instant", *WEATHER_MEASURES)))
        .filter("instant IS NOT NULL")
        .withColumn("obs_date", epoch_seconds_to_date(col("instant")))
        .selectExpr(
            *metadata_cols,
            "obs_date",
            *(f"nanvl({measure}, NULL) AS {measure}" for measure in WEATHER_MEASURES),
        )
    )


def commune_centroids(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute each commune's centroid, the location used in weather requests. It is null if the shape has no area."""
    shapes_df = load(spark, data_dir, "commune_shapes")
    centroids_df = shapes_df.select(
        "insee", centroid(col("polygons")).alias("centre")
    ).select("insee", "centre.*")
    return OutputWriter.of(spark, out_dir, "commune_centroids").table(
        "centroids", centroids_df
    )


def weather_request_batches(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Assign communes with a centroid to request batches in code order, and write one manifest record per batch."""
    outputs = OutputWriter.of(spark, out_dir, "weather_request_batches")
    centroids_df = commune_centroids(spark, data_dir, outputs.root.uri).filter(
        "lon IS NOT NULL"
    )
    assignments_df = with_row_numbers(centroids_df, ["insee"]).selectExpr(
        "insee",
        f"(row_no - 1) div {REQUEST_SIZE} AS batch_no",
        f"int((row_no - 1) % {REQUEST_SIZE}) AS slot",
        "lon",
        "lat",
    )
    manifest_df = (
        assignments_df.groupBy("batch_no")
        .agg(
            sort_array(collect_list(struct("slot", "insee", "lat", "lon"))).alias(
                "seats"
            )
        )
        .selectExpr(
            "batch_no",
            "seats.insee AS codes",
            "seats.lat AS latitudes",
            "seats.lon AS longitudes",
        )
    )
    outputs.table("manifest", manifest_df)
    return assignments_df


def weather_response_expand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily rows of every response. Overlapping responses are not deduplicated."""
    daily_df = explode_responses(load(spark, data_dir, "weather_responses"))
    return daily_df.select(
        "response_id", *WEATHER_KEY, "latitude", "longitude", *WEATHER_MEASURES
    )


def weather_refetch_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize, per commune, the monitored days with no stored or landed weather, and count its failed API calls."""
    responses_df = load(spark, data_dir, "weather_responses")
    stored_df = parse_daily_weather(load(spark, data_dir, "weather_daily"))
    landed_df = explode_responses(responses_df)
    covered_df = (
        filter_usable_weather(stored_df)
        .select(*PANEL_KEY)
        .union(filter_usable_weather(landed_df).select(*PANEL_KEY))
        .distinct()
    )
    failed_df = responses_df.filter("daily IS NULL")
    failure_counts_df = failed_df.groupBy(col("insee").alias("ninsee")).agg(
        count("*").alias("failed_calls")
    )
    return (
        load_monitored_days(spark, data_dir)
        .join(covered_df.hint("merge"), list(PANEL_KEY), "left_anti")
        .groupBy("ninsee")
        .agg(
            count("*").alias("missing_days"),
            F.min("obs_date").alias("first_missing"),
            F.max("obs_date").alias("last_missing"),
        )
        .join(failure_counts_df, "ninsee", "left")
        .fillna(0, "failed_calls")
    )


def append_responses(
    weather_table: AppendTable, load_log: AppendTable, responses_df: DataFrame
) -> None:
    """Append the days missing from the table, each from its earliest response, and log the responses as loaded.

    The load log acts as the checkpoint. If the job stops between the two commits, the same responses are
    reprocessed without adding any rows to the weather table.
    """
    pending_df = responses_df.join(load_log.read(), "response_id", "left_anti")
    if not pending_df.isEmpty():
        daily_df = explode_responses(pending_df)
        earliest_df = earliest_per_key(daily_df, WEATHER_KEY, FETCH_ORDER)
        weather_table.commit_missing(
            earliest_df,
            weather_table.next_version(),
            WEATHER_KEY,
            Span(daily_df, "obs_date", weather_table.part),
        )
        load_log.commit(
            pending_df.withColumn("failed", isnull("daily")), load_log.next_version()
        )


def weather_resume_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append landed JSON responses to the daily weather table and return it. Existing rows are never updated.

    A rerun with the same output directory resumes where the previous run stopped.
    """
    outputs = OutputWriter.of(spark, out_dir, "weather_resume_load")
    schema = f"insee string, obs_date date, {WEATHER_FIELDS}, response_id bigint"
    weather_table = AppendTable(
        outputs.root / "weather", schema, **get_department_layout("insee")
    )
    load_log = AppendTable(
        outputs.root / "loaded",
        "batch_id bigint, response_id bigint, failed boolean, error_text string",
    )
    history_df = load_weather(spark, data_dir).withColumn(
        "response_id", lit(None).cast("bigint")
    )
    responses_df, _ = run_concurrently(
        spark,
        [
            lambda: read_delivered(
                spark, data_dir, "weather_responses", "json", outputs
            ),
            lambda: weather_table.commit(history_df, 0),
        ],
    )
    append_responses(weather_table, load_log, responses_df)
    failures_by_batch = load_log.read().filter("failed").groupBy("batch_id")
    outputs.table(
        "failed_batches",
        failures_by_batch.agg(
            count("*").alias("failed_calls"), F.min("error_text").alias("error_text")
        ),
    )
    return weather_table.read()


def upsert_revisions(weather_table: ReplacingTable, responses_df: DataFrame) -> None:
    """Upsert each day's latest response if the day is new or a measure has changed, including to null."""
    measures_struct = struct(*WEATHER_MEASURES)
    daily_df = explode_responses(responses_df)
    stored_df = weather_table.read(
        span=Span(daily_df, "obs_date", weather_table.part)
    ).select(*WEATHER_KEY, measures_struct.alias("stored"))
    changes_df = (
        latest_per_key(daily_df, WEATHER_KEY, FETCH_ORDER)
        .join(stored_df, list(WEATHER_KEY), "left")
        .filter(~measures_struct.eqNullSafe(col("stored")))
        .withColumn(
            "change_kind", when(isnull("stored"), "inserted").otherwise("updated")
        )
    )
    weather_table.commit(changes_df, weather_table.next_version())


def weather_revision_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert refetched weather and return the table, with each row marked ``kept``, ``updated`` or ``inserted``."""
    table_dir = (
        OutputWriter.of(spark, out_dir, "weather_revision_upsert").root
        / "revised_weather"
    )
    schema = f"insee string, obs_date date, {WEATHER_FIELDS}, change_kind string"
    weather_table = ReplacingTable(
        table_dir, schema, WEATHER_KEY, **get_department_layout("insee")
    )
    weather_table.commit(
        load_weather(spark, data_dir).withColumn("change_kind", lit("kept")), 0
    )
    upsert_revisions(weather_table, load(spark, data_dir, "weather_responses"))
    return weather_table.read()
