"""Parse line-by-line exports of indicator spreadsheets, and map their headers to column names with a crosswalk.

Each sheet is split across many files. Each file has three preamble lines, then its own header line, then
data lines that start with a code and a label. The order of the measure columns varies between files.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    count,
    expr,
    get,
    lit,
    lower,
    replace,
    substring,
    translate,
    trim,
    when,
)

from airloom.functions.parsing import parse_number
from airloom.functions.rowwise import starts_with_any
from airloom.functions.sql import quoted, text
from airloom.operators.columns import CARRIAGE_RETURN_RESIDUE, DROP_MARKER
from airloom.operators.joins import COLLISION_SUFFIXES, joined_column_names
from airloom.operators.ordering import latest_per_key

HEADER_LINE = 4
N_KEY_CELLS = 2

# Each header becomes a column, so a count above this limit indicates a corrupt export rather than a wide one.
MAX_HEADERS = 10_000


def get_header_lines(sheet_rows_df: DataFrame) -> DataFrame:
    return sheet_rows_df.filter(col("line_no") == HEADER_LINE).selectExpr(
        "file_id", "sheet", "cells AS headers"
    )


def get_measure_headers(sheet_rows_df: DataFrame) -> DataFrame:
    """Return the distinct ``header_text`` values of each sheet's measure columns, across all its files."""
    headers_df = get_header_lines(sheet_rows_df).selectExpr(
        "sheet", "posexplode(headers) AS (position, header_text)"
    )
    return headers_df.filter(col("position") >= N_KEY_CELLS).drop("position").distinct()


def get_data_lines(sheet_rows_df: DataFrame) -> DataFrame:
    """Return the data lines with a ``code`` column, filtering out preambles, blank lines and footers."""
    lines_df = sheet_rows_df.filter(col("line_no") > HEADER_LINE).withColumn(
        "code", trim(get("cells", 0))
    )
    return lines_df.filter(substring("code", 1, 1).between("0", "9"))


def get_latest_lines(sheet_rows_df: DataFrame, prefixes: Sequence[str]) -> DataFrame:
    """Return the latest line per sheet and code, for codes matching a prefix. Later lines correct earlier ones."""
    matching_df = get_data_lines(sheet_rows_df).filter(
        starts_with_any(col("code"), prefixes)
    )
    return latest_per_key(matching_df, ["sheet", "code"], ["file_id", "line_no"])


def unpivot_measures(lines_df: DataFrame, sheet_rows_df: DataFrame) -> DataFrame:
    """Unpivot each line to one row per measure in its file, with ``header_text`` and the parsed ``amount``."""
    return (
        lines_df.join(get_header_lines(sheet_rows_df).drop("sheet"), "file_id")
        .selectExpr("*", "posexplode(headers) AS (position, header_text)")
        .filter(col("position") >= N_KEY_CELLS)
        .select(
            "file_id",
            "line_no",
            "header_text",
            "sheet",
            "code",
            parse_number(get("cells", "position")).alias("amount"),
        )
    )


def merge_sheets(
    sheet_rows_df: DataFrame, sheets: Sequence[str], prefixes: Sequence[str], key: str
) -> DataFrame:
    """Pivot the sheets to one row per code in the first sheet, with a numeric column per sheet and measure.

    Equivalent to a chain of left joins, including the suffixes on colliding headers, but uses a single aggregation.
    """
    selected_df = sheet_rows_df.filter(col("sheet").isin(*sheets))
    header_rows = _collect_headers(get_measure_headers(selected_df))
    headers_per_sheet = [
        sorted(row.header_text for row in header_rows if row.sheet == sheet)
        for sheet in sheets
    ]
    sheet_header_pairs = [
        (sheet, header)
        for sheet, headers in zip(sheets, headers_per_sheet, strict=True)
        for header in headers
    ]
    measure_aggs = (
        expr(
            f"max(IF(sheet = {text(sheet)} AND header_text = {text(header)}, amount, NULL)) AS {quoted(name)}"
        )
        for (sheet, header), name in zip(
            sheet_header_pairs, joined_column_names(headers_per_sheet), strict=True
        )
    )
    return (
        unpivot_measures(get_latest_lines(selected_df, prefixes), selected_df)
        .groupBy(col("code").alias(key))
        .agg(bool_or(col("sheet") == sheets[0]).alias("_in_first"), *measure_aggs)
        .filter("_in_first")
        .drop("_in_first")
    )


def _collect_headers(df: DataFrame) -> list[Row]:
    """Collect a DataFrame with one row per header to the driver, raising if it exceeds ``MAX_HEADERS`` rows."""
    rows = df.limit(MAX_HEADERS + 1).collect()
    if len(rows) > MAX_HEADERS:
        raise ValueError(
            f"More than {MAX_HEADERS} headers: the export or the crosswalk is damaged."
        )
    return rows


def make_column_name_mapper(crosswalk_df: DataFrame) -> Callable[[str], str]:
    """Return a function that maps a raw header to its clean column name.

    It tries an exact match, then retries without carriage return artifacts. Unmapped headers are returned unchanged.
    """
    name_map = dict(_collect_headers(crosswalk_df.select("raw_name", "clean_name")))
    return lambda header: name_map.get(
        header, name_map.get(header.replace(CARRIAGE_RETURN_RESIDUE, ""), header)
    )


def audit_headers(sheet_rows_df: DataFrame, crosswalk_df: DataFrame) -> DataFrame:
    """Report the file count, normalized name, clean name and ``verdict`` for each sheet and header.

    The verdict is ``renamed``, ``dropped``, ``unmapped``, or ``clash`` if it is mapped only with a collision suffix.
    """
    header = col("header_text")
    stripped_header = replace(header, lit(CARRIAGE_RETURN_RESIDUE))
    audit_df = (
        get_header_lines(sheet_rows_df)
        .selectExpr("sheet", "explode(array_distinct(headers)) AS header_text")
        .groupBy("sheet", "header_text")
        .agg(count("*").alias("n_files"))
    )
    join_keys = {
        "exact": header,
        "bare": stripped_header,
        "suffixed": concat(header, lit(COLLISION_SUFFIXES[0])),
    }
    for match_type, join_key in join_keys.items():
        lookup_df = crosswalk_df.selectExpr(
            f"raw_name AS {match_type}_raw", f"clean_name AS {match_type}"
        )
        audit_df = audit_df.join(
            lookup_df, join_key == col(f"{match_type}_raw"), "left"
        )
    clean_name = coalesce("exact", "bare")
    verdict = (
        when(clean_name == DROP_MARKER, "dropped")
        .when(clean_name.isNotNull(), "renamed")
        .when(col("suffixed").isNotNull(), "clash")
        .otherwise("unmapped")
    )
    normalized_name = translate(lower(stripped_header), " \n", "__").alias(
        "normal_name"
    )
    return audit_df.select(
        "sheet",
        header,
        "n_files",
        normalized_name,
        clean_name.alias("clean_name"),
        verdict.alias("verdict"),
    )
