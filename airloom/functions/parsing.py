"""Parsers for numbers, dates and coordinates in manually entered text. Unparseable values become null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    get,
    lit,
    regexp_extract,
    replace,
    split,
    struct,
    substring_index,
    trim,
    when,
)


def parse_number(col: Column, decimal_marks: str = ".,") -> Column:
    """Parse a number with an optional minus sign and decimal separator, ignoring surrounding spaces.

    Stricter than a cast, which would also accept ``NaN``, ``1e5`` or ``12d``.
    """
    trimmed = trim(col)
    is_number = trimmed.rlike(rf"^-?[0-9]+([{decimal_marks}][0-9]+)?\z")
    return when(is_number, replace(trimmed, lit(","), lit(".")).try_cast("double"))


def parse_day_first_date(col: Column) -> Column:
    """Parse a valid day/month/year date with a four-digit year. Leading zeros in the day and month are optional."""
    trimmed = trim(col)
    is_well_formed = trimmed.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}\z")
    day = substring_index(trimmed, "/", 1)
    year = substring_index(trimmed, "/", -1)
    month = substring_index(substring_index(trimmed, "/", 2), "/", -1)
    return when(is_well_formed, concat_ws("-", year, month, day).try_cast("date"))


def parse_iso_date(col: Column) -> Column:
    """Parse a year-month-day date, ignoring any time component."""
    return regexp_extract(
        trim(col), r"^([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})([ T]|\z)", 1
    ).try_cast("date")


def parse_point(col: Column) -> Column:
    """A ``struct<lon, lat>`` out of a printed coordinate pair such as ``c(2.35, 48.85)``."""
    coords = split(regexp_extract(col, r"\(([^()]*)\)", 1), ",", 2)
    return struct(
        parse_number(get(coords, 0), ".").alias("lon"),
        parse_number(get(coords, 1), ".").alias("lat"),
    )
