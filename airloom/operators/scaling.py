"""Z-score standardisation with separate fit, transform and inverse transform steps."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, stddev_pop

from airloom.functions.sql import double_literal, quoted
from airloom.operators.columns import melt, with_sql_columns


@dataclass(frozen=True)
class ColumnStats:
    """Summary statistics of a column's non-null values. ``deviation`` is the population standard deviation."""

    n: int = 0
    mean: float | None = None
    deviation: float | None = None
    low: float | None = None
    high: float | None = None

    @property
    def varies(self) -> bool:
        return self.n > 0 and self.high > self.low


def column_stats(
    df: DataFrame, columns: Sequence[str], of: str = "value"
) -> dict[str, ColumnStats]:
    """Compute column statistics in one aggregation, after applying the SQL expression ``of`` to each ``value``."""
    values_df = (
        melt(df, columns)
        .selectExpr("column_no", f"{of} AS value")
        .filter("value IS NOT NULL")
    )
    agg_exprs = (agg_fn("value") for agg_fn in (count, avg, stddev_pop, F.min, F.max))
    stats_by_index = {
        row.column_no: ColumnStats(*row[1:])
        for row in values_df.groupBy("column_no").agg(*agg_exprs).collect()
    }
    return {
        name: stats_by_index.get(i, ColumnStats()) for i, name in enumerate(columns)
    }


@dataclass(frozen=True)
class Scaler:
    """Per-column mean and scale. Constant columns have a scale of 1; columns without a mean become null."""

    means: dict[str, float | None]
    deviations: dict[str, float]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str], ddof: int = 0) -> Scaler:
        """Fit a scaler using population standard deviations, or sample standard deviations with ``ddof=1``."""
        return cls.of(column_stats(df, columns), ddof)

    @classmethod
    def of(cls, stats: dict[str, ColumnStats], ddof: int = 0) -> Scaler:
        return cls(
            {name: s.mean for name, s in stats.items()},
            {
                name: s.deviation * math.sqrt(s.n / (s.n - ddof)) if s.varies else 1.0
                for name, s in stats.items()
            },
        )

    def z_score(self, name: str) -> str:
        return f"(({quoted(name)} - {double_literal(self.means[name])}) / {double_literal(self.deviations[name])})"

    def restored(self, name: str, z_score: str) -> str:
        return f"({z_score} * {double_literal(self.deviations[name])} + {double_literal(self.means[name])})"

    def transform(self, df: DataFrame) -> DataFrame:
        return with_sql_columns(df, {name: self.z_score(name) for name in self.means})

    def inverse(self, df: DataFrame) -> DataFrame:
        return with_sql_columns(
            df, {name: self.restored(name, quoted(name)) for name in self.means}
        )
