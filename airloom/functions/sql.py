"""Helpers for building SQL expression strings.

Projections over hundreds of columns are written as SQL strings: each expression takes a single JVM
call, whereas the Column API makes several calls per expression node.
"""

from __future__ import annotations

from collections.abc import Iterable


def quoted(name: str) -> str:
    """Backtick-quote a column name, which may contain dots, spaces, accents or line breaks."""
    if "${" in name:
        raise ValueError(
            f"Spark would read part of the column name {name!r} as a variable."
        )
    return "`" + name.replace("`", "``") + "`"


def identity_expressions(columns: Iterable[str]) -> dict[str, str]:
    """Map each column name to a SQL expression that selects it unchanged."""
    return {name: quoted(name) for name in columns}


def double_literal(value: float | None) -> str:
    """Format a value as a SQL double literal that round-trips exactly."""
    return "CAST(NULL AS DOUBLE)" if value is None else f"({float(value)!r}D)"


def text(value: str) -> str:
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def array_sql(expressions: Iterable[str]) -> str:
    return f"array({', '.join(expressions)})"


def double_array_sql(expressions: Iterable[str]) -> str:
    """Build SQL that combines numeric expressions of any type into an ``array<double>``."""
    return f"CAST({array_sql(expressions)} AS array<double>)"
