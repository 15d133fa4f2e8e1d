"""Streaming monitors for model error metrics and feed data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, datediff, expr, isnull, lit
from pyspark.sql.streaming import StreamingQuery

from airloom.domain import OUTCOMES
from airloom.functions.dates import to_utc_date, week_start
from airloom.functions.rowwise import any_null
from airloom.models.metrics import compute_error_metrics
from airloom.plans.diagnostics import scored_rows
from airloom.plans.readings import validate_deliveries
from airloom.sources.files import Location
from airloom.sources.incremental import AppendTable, MergingTable, ReplacingTable, Span
from airloom.sources.landing import stream_delivered
from airloom.sources.outputs import OutputWriter
from airloom.sources.tables import FILES_PER_BATCH
from airloom.streaming.runner import start, start_stateful_query

# A reading is late if it arrives more than this many days after its observation date.
LATENESS_THRESHOLD_DAYS = 1

# Rows are partially aggregated per run and week before the shuffle, so this need not scale with input volume.
_WEEK_PARTITIONS = 4

_FEED_COUNT_COLUMNS = ("n_rows", "n_readings", "n_invalid", "n_late", "n_incomplete")


class ErrorMonitor:
    """Track weekly error and bias per model run. The state holds only a few sums per run and week."""

    def __init__(self, folder: Location):
        self.folder = folder
        self.weeks = ReplacingTable(
            folder / "weeks",
            "run_name string, week_start date, n_rows bigint, rmse double, mae double, mean_residual double",
            ["run_name", "week_start"],
        )

    def follow(
        self, forecast_log: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        scored_df = scored_rows(forecast_log).withColumn(
            "week_start", week_start("obs_date")
        )
        updates = compute_error_metrics(
            scored_df, self.weeks.key, ["n_rows", "rmse", "mae", "mean_residual"]
        )
        return start_stateful_query(
            updates.writeStream.foreachBatch(self.apply),
            self.folder,
            trigger_interval,
            _WEEK_PARTITIONS,
        )

    def apply(self, updates: DataFrame, batch_id: int) -> None:
        self.weeks.commit_stateful(updates, batch_id)

    def read(self) -> DataFrame:
        return self.weeks.read()


def stream_error_monitor(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Track each model run's weekly error and bias as scored rows arrive."""
    outputs = OutputWriter.of(spark, out_dir, "stream_error_monitor") / "error_monitor"
    monitor = ErrorMonitor(outputs.root)
    stream_df = stream_delivered(
        spark, data_dir, "forecast_log", "parquet", outputs, files_per_batch
    )
    monitor.follow(stream_df).awaitTermination()
    return monitor.read()


def _aggregate_daily_totals(counts: DataFrame) -> DataFrame:
    return counts.groupBy("arrival_day").agg(
        *(expr(f"coalesce(sum({name}), 0) AS {name}") for name in _FEED_COUNT_COLUMNS)
    )


class FeedMonitor:
    """Count deliveries and distinct readings per arrival day, and how many readings are invalid, late or incomplete."""

    def __init__(self, folder: Location):
        self.folder = folder
        self.seen = AppendTable(
            folder / "seen",
            "reading_id bigint, received_at timestamp, invalid boolean, late boolean, incomplete boolean",
        )
        count_fields = ", ".join(f"{name} bigint" for name in _FEED_COUNT_COLUMNS)
        self.days = MergingTable(
            folder / "days",
            f"arrival_day date, {count_fields}",
            _aggregate_daily_totals,
        )

    def follow(
        self, deliveries: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        return start(
            deliveries.writeStream.foreachBatch(self.apply),
            self.folder,
            trigger_interval,
        )

    def apply(self, deliveries: DataFrame, batch_id: int) -> None:
        arrival_day = to_utc_date("received_at").alias("arrival_day")
        is_valid = isnull("reason")
        flagged_df = validate_deliveries(deliveries).select(
            "reading_id",
            "received_at",
            (~is_valid).alias("invalid"),
            (
                is_valid & (datediff(arrival_day, "obs_date") > LATENESS_THRESHOLD_DAYS)
            ).alias("late"),
            (is_valid & any_null(OUTCOMES)).alias("incomplete"),
        )
        new_readings = self.seen.commit_missing(
            flagged_df.dropDuplicates(["reading_id"]),
            batch_id,
            ["reading_id"],
            Span(deliveries, "received_at"),
        )
        reading_counts = new_readings.select(
            arrival_day,
            lit(1).alias("n_readings"),
            *(
                col(flag).cast("int").alias(f"n_{flag}")
                for flag in ("invalid", "late", "incomplete")
            ),
        )
        delivery_counts = deliveries.select(arrival_day, lit(1).alias("n_rows"))
        self.days.commit(
            _aggregate_daily_totals(
                reading_counts.unionByName(delivery_counts, allowMissingColumns=True)
            ),
            batch_id,
        )

    def read(self) -> DataFrame:
        return self.days.read()


def stream_feed_quality(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Count the feed's redelivered, invalid, late and incomplete readings per arrival day."""
    outputs = OutputWriter.of(spark, out_dir, "stream_feed_quality") / "feed_monitor"
    monitor = FeedMonitor(outputs.root)
    stream_df = stream_delivered(
        spark, data_dir, "air_readings", "parquet", outputs, files_per_batch
    )
    monitor.follow(stream_df).awaitTermination()
    return monitor.read()
