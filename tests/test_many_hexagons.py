from itertools import product

import pandas as pd

from airloom.operators.distributions import hexagon_counts
from tests.support import assert_same_rows, to_pandas, get_executed_plan


def test_hexagon_counts_for_many_pairs_match_small_batches_without_explode(spark):
    df = spark.range(5000).selectExpr(
        "id % 121 AS on_edges",
        "IF(id % 7 = 0, NULL, sin(id) * id) AS gappy",
        "1D AS constant",
        "double(NULL) AS void",
        "IF(id > 4000, NULL, -double(id % 97)) AS y",
        "sqrt(3) / 4 * (id % 139) + IF(id = 0, 60, 0) AS between_rows",
    )
    x_cols, y_cols = df.columns[:4], df.columns[4:]
    counts_df = hexagon_counts(df, list(product(x_cols, y_cols)), 60)
    assert "Generate" not in get_executed_plan(counts_df)
    assert_same_rows(
        counts_df,
        pd.concat(
            to_pandas(hexagon_counts(df, list(product([x], y_cols)), 60))
            for x in x_cols
        ),
    )
    assert hexagon_counts(df.limit(0), list(product(x_cols, y_cols)), 60).count() == 0
