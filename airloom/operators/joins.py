"""Helpers for multi-table joins and for inheriting attributes from parent entities."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import any_value, coalesce, col

from airloom.functions.sql import quoted
from airloom.operators.columns import names_except, select_columns, with_sql_columns

COLLISION_SUFFIXES = (".x", ".y")


def joined_column_names(column_lists: Sequence[Sequence[str]]) -> list[str]:
    """Return the column names after joining tables in order, suffixing collisions ``.x`` (left) and ``.y`` (right)."""

    def merge_names(left: list[str], right: Sequence[str]) -> list[str]:
        collisions = set(left) & set(right)
        sides = zip((left, right), COLLISION_SUFFIXES, strict=True)
        return [
            name + suffix if name in collisions else name
            for names, suffix in sides
            for name in names
        ]

    return reduce(merge_names, column_lists, [])


def join_tables(
    tables: Sequence[DataFrame], key: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join tables in order on a shared join key, naming the non-key columns with ``joined_column_names``."""
    joined_df = reduce(lambda left, right: left.join(right, list(key), how), tables)
    return joined_df.toDF(
        *key,
        *joined_column_names([names_except(table.columns, key) for table in tables]),
    )


def full_join_dimensions(tables: Sequence[DataFrame], key: str) -> DataFrame:
    """Full outer join tables that have one row per key, using a single shuffle instead of one per join."""
    struct_cols = [f"_part_{i}" for i in range(len(tables))]
    struct_dfs = (
        table.selectExpr(
            key,
            f"struct({', '.join(map(quoted, names_except(table.columns, [key])))}) AS {struct_col}",
        )
        for table, struct_col in zip(tables, struct_cols, strict=True)
    )
    union_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), struct_dfs
    )
    merged_df = union_df.groupBy(key).agg(
        *(any_value(struct_col, True).alias(struct_col) for struct_col in struct_cols)
    )
    return merged_df.select(key, *(f"{struct_col}.*" for struct_col in struct_cols))


def inherit_from_parent(
    entities_df: DataFrame,
    parents_df: DataFrame,
    key: str,
    parent_key: Column,
    copy_cols: Sequence[str],
    divide_cols: Sequence[str],
    num_children: int,
) -> DataFrame:
    """Overwrite each child entity's attributes with those of its parent.

    ``parent_key`` references ``key`` in ``parents_df`` and is null for entities without a parent. ``copy_cols``
    (such as rates) are copied as is. ``divide_cols`` (totals) are divided by the fixed ``num_children``, so that
    a child's share does not depend on which other children are present.
    """
    keyed_df = entities_df.withColumn("_parent", parent_key)
    attr_exprs = [
        *map(quoted, copy_cols),
        *(f"{quoted(name)} / {num_children} AS {quoted(name)}" for name in divide_cols),
    ]
    parent_attrs_df = parents_df.selectExpr(
        f"{quoted(key)} AS _owner", f"struct({', '.join(attr_exprs)}) AS _estate"
    )
    inherited_exprs = {
        name: f"IF(_parent IS NULL, {quoted(name)}, _estate.{quoted(name)})"
        for name in (*copy_cols, *divide_cols)
    }
    # Entities without a parent join on their own key to avoid skew: null keys would all land in one partition.
    joined_df = keyed_df.join(
        parent_attrs_df, coalesce("_parent", key) == col("_owner"), "left"
    )
    return select_columns(
        with_sql_columns(joined_df, inherited_exprs), entities_df.columns
    )
