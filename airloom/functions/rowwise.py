"""Row-wise sums and predicates across columns."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import expr

from airloom.functions.sql import quoted


def sum_ignore_nulls(columns: Iterable[str]) -> Column:
    """Sum the non-null values, returning 0 if all are null."""
    return expr(" + ".join(f"coalesce({quoted(name)}, 0)" for name in columns))


def sum_propagate_nulls(columns: Iterable[str]) -> Column:
    """Sum the values, returning null if any is null."""
    return expr(" + ".join(map(quoted, columns)))


def count_nulls(columns: Iterable[str]) -> Column:
    return expr(
        " + ".join(f"CAST({quoted(name)} IS NULL AS INT)" for name in columns) or "0"
    )


def any_null(columns: Iterable[str]) -> Column:
    return expr(" OR ".join(f"{quoted(name)} IS NULL" for name in columns) or "false")


def starts_with_any(col: Column, prefixes: Iterable[str]) -> Column:
    """Check whether the value starts with any prefix. Unlike a regex, this can be pushed down to a Parquet scan."""
    return reduce(operator.or_, (col.startswith(prefix) for prefix in prefixes))


def null_safe_not_in(col: Column, excluded: Iterable) -> Column:
    """Apply ``NOT IN``, but return true for null values."""
    return col.isNull() | ~col.isin(*excluded)
