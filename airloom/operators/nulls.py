"""Counting, flagging, masking and filling missing values."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from airloom.functions.rowwise import count_nulls
from airloom.functions.sql import double_literal, quoted
from airloom.operators.columns import transform_columns, with_sql_columns

# Null percentage thresholds: a column is too sparse to publish above the first, and to impute at or above the second.
PRUNE_ABOVE_PCT = 20
IMPUTE_BELOW_PCT = 15


@dataclass(frozen=True)
class NullProfile:
    """Row count and per-column null counts of a DataFrame."""

    n_rows: int
    n_null: dict[str, int]

    @classmethod
    def of(
        cls, df: DataFrame, names: Sequence[str] | None = None, weight: str = "1"
    ) -> NullProfile:
        """Count rows and nulls in a single aggregation, optionally weighting each row by a ``weight`` column."""
        names = df.columns if names is None else names
        count_exprs = [
            f"sum(IF({quoted(name)} IS NULL, {weight}, 0))" for name in names
        ]
        n_rows, *n_null = (
            count or 0
            for count in df.selectExpr(f"sum({weight})", *count_exprs).first()
        )
        return cls(n_rows, dict(zip(names, n_null, strict=True)))

    def pct(self, name: str) -> float:
        return 100 * self.n_null[name] / self.n_rows if self.n_rows else 0.0

    def worst_first(self) -> list[str]:
        return sorted(self.n_null, key=lambda name: (-self.n_null[name], name))

    def empty(self) -> list[str]:
        return [name for name, count in self.n_null.items() if count == self.n_rows]

    def complete(self) -> list[str]:
        return [name for name, count in self.n_null.items() if count == 0]

    def sparse(self, above_pct: float = PRUNE_ABOVE_PCT) -> list[str]:
        return [name for name in self.n_null if self.pct(name) > above_pct]

    def verdict(self, name: str, below_pct: float = IMPUTE_BELOW_PCT) -> str:
        """Classify a column as ``complete``, ``impute`` or ``drop`` by its null percentage."""
        if self.n_null[name] == 0:
            return "complete"
        return "impute" if self.pct(name) < below_pct else "drop"

    def with_verdict(self, verdict: str) -> list[str]:
        return [name for name in self.n_null if self.verdict(name) == verdict]


def row_null_profile(df: DataFrame, key: str) -> DataFrame:
    """Return each row's null count and its percentage of all columns, including the key."""
    null_counts = df.select(key, count_nulls(df.columns).alias("n_null"))
    return null_counts.withColumn("null_pct", 100 * col("n_null") / len(df.columns))


def flag_name(name: str) -> str:
    return f"{name}_was_na"


def with_null_flags(df: DataFrame, names: Iterable[str]) -> DataFrame:
    return with_sql_columns(
        df, {flag_name(name): f"CAST({quoted(name)} IS NULL AS INT)" for name in names}
    )


def fill_nulls(df: DataFrame, values: Mapping[str, float | None]) -> DataFrame:
    """Fill nulls in each named column with its value; a value of ``None`` leaves the nulls in place."""
    return with_sql_columns(
        df,
        {
            name: f"coalesce({quoted(name)}, {double_literal(value)})"
            for name, value in values.items()
        },
    )


def sentinel_to_null(df: DataFrame, names: Iterable[str], sentinel: float) -> DataFrame:
    return transform_columns(
        df, names, lambda column: f"nullif({column}, {double_literal(sentinel)})"
    )


def mask(df: DataFrame, names: Iterable[str], condition: str = "true") -> DataFrame:
    """Set the columns to null in rows that match a SQL condition, preserving their types."""
    return transform_columns(
        df, names, lambda column: f"IF({condition}, NULL, {column})"
    )
