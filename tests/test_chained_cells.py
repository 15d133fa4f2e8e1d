"""Tests that the chained imputer returns only the imputed cells, rather than one row for every cell."""

import pytest
from pyspark.sql.functions import col, lit

from airloom.functions.seeded import seeded_uniform
from airloom.operators.chained import ChainedImputer
from tests.support import assert_same_rows, to_pandas, get_executed_plan


@pytest.fixture(scope="module")
def gappy(spark):
    df = spark.range(3000).selectExpr(
        "id",
        "IF(id % 9 = 0, NULL, sin(id)) AS a",
        "IF(id % 7 = 0, NULL, id % 13) AS b",
        "sin(id) + id % 13 AS c",
    )
    return df, ChainedImputer.fit(df, ["a", "b", "c"])


def test_masked_cells_are_imputed_like_nulls(gappy):
    df, imputer = gappy
    recovered_df = imputer.recover_hidden(df, ["id"], 0.3, seed=5)
    assert "Generate" not in get_executed_plan(recovered_df)
    for i, column in enumerate(imputer.columns):
        held_out_df = df.filter(
            col(column).isNotNull() & (seeded_uniform(5, "id", lit(i)) < 0.3)
        )
        imputed_df = imputer.fill(
            held_out_df.withColumns(
                {"actual": col(column), column: lit(None).cast("double")}
            )
        )
        expected = to_pandas(
            imputed_df.orderBy("id").selectExpr("actual", f"{column} AS predicted")
        )
        actual = to_pandas(
            recovered_df.filter(col("measure") == column).drop("measure")
        )
        assert_same_rows(
            actual.reset_index(),
            (expected / imputer.scaler.deviations[column]).reset_index(),
        )


def test_filled_cells_returns_only_cells_changed_by_fill(gappy):
    df, imputer = gappy
    cells_df = imputer.filled_cells(df, ["id"])
    assert "Generate" not in get_executed_plan(cells_df)
    before, after = (
        to_pandas(wide_df.orderBy("id")).melt(
            "id", var_name="measure", value_name="filled_value"
        )
        for wide_df in (df, imputer.fill(df))
    )
    is_missing = before.filled_value.isna()
    assert_same_rows(cells_df, after[is_missing])
    assert_same_rows(after[~is_missing], before[~is_missing], tolerance=0)
