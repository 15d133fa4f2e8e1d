"""Helpers for separating a panel's time-invariant columns from its daily columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from airloom.operators.columns import melt, select_columns


def count_varying_entities(
    df: DataFrame, entity_col: str, names: Sequence[str]
) -> dict[str, int]:
    """For each numeric column, count the entities with more than one distinct value. Null counts as a value."""
    is_varying = expr("min(value) < max(value) OR count(value) NOT IN (0, count(*))")
    per_entity_df = (
        melt(df, names, keep=[entity_col])
        .groupBy(entity_col, "column_no")
        .agg(is_varying.alias("varies"))
    )
    counts = dict(per_entity_df.filter("varies").groupBy("column_no").count().collect())
    return {name: counts.get(i, 0) for i, name in enumerate(names)}


def split_by_grain(
    df: DataFrame, entity_col: str, static_cols: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return ``static_cols`` deduplicated to one row per entity, and the remaining columns at the original grain."""
    return select_columns(df, [entity_col, *static_cols]).distinct(), df.drop(
        *static_cols
    )
