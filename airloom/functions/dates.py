"""Date helpers and calendar indicators that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_format,
    date_from_unix_date,
    date_sub,
    floor,
    unix_seconds,
    weekday,
)

SECONDS_PER_DAY = 86_400

WEEKDAYS = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)
MONTHS = (
    "january",
    "february",
    "march",
    "april",
    "may",
    "june",
    "july",
    "august",
    "september",
    "october",
    "november",
    "december",
)
CALENDAR_INDICATORS = tuple(f"is_{name}" for name in WEEKDAYS + MONTHS)


def epoch_seconds_to_date(seconds: Column) -> Column:
    """Convert Unix epoch seconds to a UTC date."""
    return date_from_unix_date(floor(seconds / SECONDS_PER_DAY).cast("int"))


def to_utc_date(timestamp_col: str) -> Column:
    return epoch_seconds_to_date(unix_seconds(timestamp_col))


def week_start(date_col: str) -> Column:
    """Return the Monday on or before the given date."""
    return date_sub(date_col, weekday(date_col))


def calendar_labels(date_col: str) -> dict[str, Column]:
    return {
        "weekday_name": date_format(date_col, "EEEE"),
        "month_text": date_format(date_col, "MM"),
    }


def calendar_indicators(date_col: str) -> dict[str, str]:
    """Return SQL expressions that one-hot encode the weekday and month, without dropping a reference level."""
    conditions = [f"weekday({date_col}) = {i}" for i in range(7)] + [
        f"month({date_col}) = {i}" for i in range(1, 13)
    ]
    return {
        name: f"CAST({condition} AS INT)"
        for name, condition in zip(CALENDAR_INDICATORS, conditions, strict=True)
    }
