"""The data materialized by the kNN search scales with the number of rows, not the number of cells they probe."""

import pytest

from airloom.operators import neighbours
from airloom.workspace import materialize
from tests.support import assert_same_rows, to_pandas


def test_query_rows_are_not_materialized_per_probed_cell(spark, monkeypatch):
    feature_cols = [f"x{i}" for i in range(6)]
    feature_exprs = (
        f"hash(id, {i}) / 1e9 AS {name}" for i, name in enumerate(feature_cols)
    )
    df = spark.range(600).selectExpr(
        "id", *feature_exprs, "IF(id % 3 = 0, NULL, double(id)) AS y"
    )
    expected = to_pandas(neighbours.find_nearest_donors(df, "id", feature_cols, ["y"]))
    materialized_dfs = []
    monkeypatch.setattr(neighbours, "CELL_ROWS", 25)
    monkeypatch.setattr(
        neighbours,
        "materialize",
        lambda input_df: materialized_dfs.append(table := materialize(input_df))
        or table,
    )
    assert_same_rows(
        neighbours.find_nearest_donors(df, "id", feature_cols, ["y"]), expected
    )
    assert (
        max(table.count() for table in materialized_dfs if "point" in table.columns)
        == 400
    )


@pytest.mark.parametrize(
    ("key", "tile_rows"), [("id", neighbours.TILE_ROWS), ("string(id)", 20)]
)
def test_query_rows_probing_many_cells_are_not_shuffled_per_cell(
    spark, monkeypatch, key, tile_rows
):
    feature_cols = [f"x{i}" for i in range(8)]
    impute_cols = ["y", "z"]
    feature_exprs = (
        f"hash(id % 250, {i}) / 1e9 AS {name}" for i, name in enumerate(feature_cols)
    )
    nullable_exprs = (
        "IF(id % 7 = 0, NULL, id / 300D) AS y",
        "IF(id % 11 = 0, NULL, double(id % 2)) AS z",
    )
    df = spark.range(300).selectExpr(f"{key} AS key", *feature_exprs, *nullable_exprs)
    expected = to_pandas(
        neighbours.find_nearest_donors(
            df, "key", feature_cols + impute_cols, impute_cols
        )
    )
    shuffled_counts = []
    original_compare_tiles = neighbours._compare_tiles

    def spy_compare_tiles(queries_df, donors_df, k):
        shuffled_counts.append(queries_df.count())
        return original_compare_tiles(queries_df, donors_df, k)

    monkeypatch.setattr(neighbours, "CELL_ROWS", 40)
    monkeypatch.setattr(neighbours, "TILE_ROWS", tile_rows)
    monkeypatch.setattr(neighbours, "_compare_tiles", spy_compare_tiles)
    assert_same_rows(
        neighbours.find_nearest_donors(
            df, "key", feature_cols + impute_cols, impute_cols
        ),
        expected,
    )
    assert sum(shuffled_counts) == expected.key.nunique()
