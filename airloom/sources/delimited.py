"""Read and write delimited text in the CSV dialects used by the study's partners."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import FractionalType, StringType, StructField, StructType

from airloom.functions.sql import quoted, text
from airloom.operators.columns import (
    transform_columns,
    with_sql_columns,
    string_column_names,
)

# Spark's default pattern truncates to milliseconds, which would make distinct timestamps equal.
TIMESTAMP_PATTERN = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


@dataclass(frozen=True)
class Dialect:
    """Format options for UTF-8 delimited text with a header row. Quotes inside a field are escaped by doubling.

    With ``trim``, strings are stripped of leading and trailing spaces on read, and empty strings become null.
    ``multi_line`` allows line breaks inside fields, but prevents Spark from splitting a file across tasks.
    """

    separator: str
    null_token: str = "NA"
    decimal_comma: bool = False
    trim: bool = False
    multi_line: bool = False

    @property
    def options(self) -> dict[str, object]:
        return {
            "header": True,
            "sep": self.separator,
            "nullValue": self.null_token,
            "escape": '"',
            "multiLine": self.multi_line,
            "ignoreLeadingWhiteSpace": False,
            "ignoreTrailingWhiteSpace": False,
        }


COMMA = Dialect(",")
TAB = Dialect("\t", multi_line=True)
SEMICOLON = Dialect(";", decimal_comma=True, trim=True, multi_line=True)


def _get_decimal_comma_fields(
    schema: StructType, dialect: Dialect
) -> list[StructField]:
    return [
        field
        for field in schema
        if dialect.decimal_comma and isinstance(field.dataType, FractionalType)
    ]


def has_line_break(expr: str) -> str:
    return rf"(contains({expr}, '\n') OR contains({expr}, '\r'))"


def _format_decimal_comma(number: str) -> str:
    """Build a SQL expression that formats a number with a decimal comma and without scientific notation.

    It keeps the digits of Spark's string cast, so values round-trip exactly.
    """
    as_string = f"CAST({number} AS STRING)"
    digits = f"trim(TRAILING '0' FROM translate(substring_index({as_string}, 'E', 1), '-.', ''))"
    point_pos = f"(int(substring_index({as_string}, 'E', -1)) + 1)"
    padded = f"rpad({digits}, greatest(length({digits}), {point_pos} + 1), '0')"
    below_one = f"concat('0,', repeat('0', -{point_pos}), {digits})"
    at_least_one = f"overlay({padded} PLACING ',' FROM {point_pos} + 1 FOR 0)"
    fixed_point = f"concat(IF({number} < 0, '-', ''), IF({point_pos} > 0, {at_least_one}, {below_one}))"
    return f"IF(contains({as_string}, 'E'), {fixed_point}, translate({as_string}, '.', ','))"


def create_delimited_writer(df: DataFrame, dialect: Dialect) -> DataFrameWriter:
    """Return a CSV writer configured for the dialect. The caller sets the save mode, partitioning and path.

    Unless the dialect is ``multi_line``, the write fails on values with a line break, which could not be read back.
    """
    if not dialect.multi_line:
        error_expr = "raise_error('Text with a line break needs a multi_line dialect.')"
        df = transform_columns(
            df,
            string_column_names(df),
            lambda col: f"IF({has_line_break(col)}, {error_expr}, {col})",
        )
    formatted_df = transform_columns(
        df,
        [field.name for field in _get_decimal_comma_fields(df.schema, dialect)],
        _format_decimal_comma,
    )
    return formatted_df.write.format("csv").options(
        timestampFormat=TIMESTAMP_PATTERN, **dialect.options
    )


def read_delimited(
    spark: SparkSession, path: str, schema: str, dialect: Dialect
) -> DataFrame:
    """Read delimited files with an explicit schema, failing on any file whose header does not match it.

    The schema is never inferred, because inference strips leading zeros from codes and parses ``12,5`` as 125.
    """
    declared_schema = StructType.fromDDL(schema)
    decimal_fields = _get_decimal_comma_fields(declared_schema, dialect)
    read_schema = StructType(
        [
            StructField(f.name, StringType()) if f in decimal_fields else f
            for f in declared_schema
        ]
    )
    df = (
        spark.read.schema(read_schema)
        .options(enforceSchema=False, **dialect.options)
        .csv(path)
    )
    if dialect.trim:
        df = transform_columns(
            df,
            string_column_names(df),
            lambda col: f"nullif(nullif(trim({col}), ''), {text(dialect.null_token)})",
        )
    return with_sql_columns(
        df,
        {
            f.name: f"try_cast(translate({quoted(f.name)}, ',', '.') AS {f.dataType.simpleString()})"
            for f in decimal_fields
        },
    )
