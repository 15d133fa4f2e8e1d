"""Helpers for selecting, renaming and transforming columns by name, position and type."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import NumericType, StringType

from airloom.functions.rowwise import sum_ignore_nulls
from airloom.functions.sql import array_sql, quoted, text, double_array_sql

# Artifact that spreadsheet exports leave in place of a carriage return in a header.
CARRIAGE_RETURN_RESIDUE = "x000d"

# Target name that marks a column to be dropped in a crosswalk.
DROP_MARKER = "Drop"


def names_between(names: Sequence[str], first: str, last: str) -> list[str]:
    """Return the names from ``first`` to ``last``, inclusive."""
    return list(names[names.index(first) : names.index(last) + 1])


def names_containing(names: Iterable[str], substring: str) -> list[str]:
    return [name for name in names if substring in name]


def names_except(names: Iterable[str], excluded: Iterable[str]) -> list[str]:
    """Return the names not in ``excluded``, preserving order. Excluded names that are absent are ignored."""
    excluded = set(excluded)
    return [name for name in names if name not in excluded]


def numeric_column_names(df: DataFrame) -> list[str]:
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def string_column_names(df: DataFrame) -> list[str]:
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def select_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Select columns by literal name, quoting them so that special characters are safe."""
    return df.selectExpr(*map(quoted, names))


def move_to_front(df: DataFrame, names: Sequence[str]) -> DataFrame:
    return select_columns(df, [*names, *names_except(df.columns, names)])


def with_sql_columns(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Replace or append columns from SQL expressions, in one projection."""
    if not expressions:
        return df
    projection = {name: quoted(name) for name in df.columns}
    projection.update(
        {name: f"{sql} AS {quoted(name)}" for name, sql in expressions.items()}
    )
    return df.selectExpr(*projection.values())


def transform_columns(
    df: DataFrame, names: Iterable[str], expr_fn: Callable[[str], str]
) -> DataFrame:
    """Replace each named column with the SQL expression that ``expr_fn`` builds from its quoted name."""
    return with_sql_columns(df, {name: expr_fn(quoted(name)) for name in names})


def sum_column_groups(df: DataFrame, groups: Mapping[str, Sequence[str]]) -> DataFrame:
    """Replace each group of columns with its sum, treating nulls as 0."""
    summed_df = df.withColumns(
        {group: sum_ignore_nulls(names) for group, names in groups.items()}
    )
    return summed_df.drop(*(name for names in groups.values() for name in names))


def melt(df: DataFrame, names: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Unpivot numeric columns into rows of ``keep``, ``column_no`` and ``value``.

    Grouping by column index is cheaper than grouping by name; use ``column_name`` to restore the name afterwards.
    """
    return df.selectExpr(
        *keep,
        f"posexplode({double_array_sql(map(quoted, names))}) AS (column_no, value)",
    )


def column_name(names: Sequence[str], index_col: str = "column_no") -> Column:
    return expr(f"CAST({array_sql(map(text, names))} AS array<string>)[{index_col}]")


def normalize_name(name: str) -> str:
    """Strip export artifacts from a header, lowercase it, and replace spaces and newlines with underscores."""
    return (
        name.replace(CARRIAGE_RETURN_RESIDUE, "")
        .lower()
        .replace(" ", "_")
        .replace("\n", "_")
    )


def rename_all(df: DataFrame, rename_fn: Callable[[str], str]) -> DataFrame:
    """Rename every column, dropping those mapped to ``DROP_MARKER``. Raises ``ValueError`` on duplicate names."""
    renames = [
        (name, rename_fn(name)) for name in df.columns if rename_fn(name) != DROP_MARKER
    ]
    duplicates = [
        name
        for name, count in Counter(new.lower() for _, new in renames).items()
        if count > 1
    ]
    if duplicates:
        raise ValueError(f"Several columns would be named {duplicates}.")
    return df.selectExpr(*(f"{quoted(old)} AS {quoted(new)}" for old, new in renames))


def normalize_names(
    df: DataFrame, prefix: str = "", keep: Sequence[str] = ()
) -> DataFrame:
    """Normalize and optionally prefix all column names except those in ``keep``."""
    return rename_all(
        df, lambda name: name if name in keep else prefix + normalize_name(name)
    )
