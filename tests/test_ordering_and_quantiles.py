import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import count, lit

from airloom.operators import distributions, ordering, quantiles
from airloom.operators.columns import melt
from airloom.workspace import create_small_table
from tests import by_hand
from tests.support import assert_same_rows, to_pandas, rows


@pytest.fixture
def skewed(spark):
    """Return pandas and Spark DataFrames in which one hot key has most of the rows and half the values are zero."""
    rng = np.random.default_rng(1)
    pdf = pd.DataFrame(
        {
            "id": np.arange(6000),
            "g": rng.choice(["hot", "warm", "cold"], 6000, p=[0.9, 0.099, 0.001]),
            "value": np.where(rng.random(6000) < 0.5, 0.0, rng.standard_cauchy(6000)),
        }
    )
    return pdf, spark.createDataFrame(pa.Table.from_pandas(pdf))


@pytest.fixture
def many_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_latest_and_earliest_per_key_take_all_columns_from_one_row(spark):
    df = create_small_table(
        spark,
        [("a", 1, 9, 5.0), ("a", 2, 1, 6.0), ("a", 2, 2, None)],
        "k string, t int, id int, x double",
    )
    assert rows(
        ordering.latest_per_key(df, ["k"], ["t", "id"], count("*").alias("n"))
    ) == [("a", 2, 2, None, 3)]
    assert rows(ordering.earliest_per_key(df, ["k"], ["t", "id"])) == [("a", 1, 9, 5.0)]


def test_row_numbers_are_consecutive_across_partitions(skewed, many_partitions):
    pdf, df = skewed
    sorted_pdf = pdf.sort_values(["value", "id"])
    expected = sorted_pdf.assign(
        row_no=sorted_pdf.groupby("g").cumcount() + 1,
        n_rows=sorted_pdf.groupby("g").id.transform("size"),
    )
    assert_same_rows(ordering.with_row_numbers(df, ["value", "id"], ["g"]), expected)


@pytest.mark.parametrize("width", [1, 4, 301])
def test_centred_rolling_mean_spans_chunk_boundaries(
    skewed, many_partitions, monkeypatch, width
):
    monkeypatch.setattr(ordering, "STRETCH_ROWS", 128)
    pdf, df = skewed
    means_df = ordering.with_centred_mean(
        ordering.with_row_numbers(df, ["id"], ["g"]), "value", lit(width), ["g"], "mean"
    )
    expected = pdf.groupby("g").value.transform(
        lambda values: values.rolling(width, center=True).mean()
    )
    assert_same_rows(
        means_df.select("id", "mean"), pd.DataFrame({"id": pdf.id, "mean": expected})
    )


PROBABILITIES = {"least": 0.0, "low": 0.123, "median": 0.5, "high": 0.95, "most": 1.0}


@pytest.mark.parametrize("max_bins", [8, quantiles.MAX_BINS])
def test_column_quantiles_are_exact_regardless_of_pass_count(
    skewed, monkeypatch, max_bins
):
    monkeypatch.setattr(quantiles, "MAX_BINS", max_bins)
    pdf, df = skewed
    column_exprs = {
        "plain": "value",
        "crowded": "value + 1e6",
        "tiny": "value * 1e-300",
    }
    for name, actual in quantiles.column_quantiles(
        df, column_exprs, list(PROBABILITIES.values())
    ).items():
        expected = pdf.eval(column_exprs[name]).quantile(list(PROBABILITIES.values()))
        assert actual == pytest.approx(expected.tolist(), rel=1e-14, abs=0)


def test_quantiles_by_group_are_exact(skewed, many_partitions):
    pdf, df = skewed
    actual_df = quantiles.quantiles_from_ranked_rows(
        ordering.with_row_numbers(df, ["value", "id"], ["g"]),
        ["g"],
        "value",
        PROBABILITIES,
    )
    expected = pd.DataFrame(
        {name: pdf.groupby("g").value.quantile(p) for name, p in PROBABILITIES.items()}
    )
    assert_same_rows(actual_df, expected.reset_index(), tolerance=1e-14)


def test_quantiles_interpolate_apply_weights_and_ignore_nulls(spark):
    df = create_small_table(
        spark,
        [(1.0, 1), (2.0, 1), (3.0, 1), (10.0, 3), (None, 9)],
        "x double, n bigint",
    )
    assert quantiles.column_quantiles(df, {"x": "x"}, distributions.QUARTILES) == {
        "x": [1.75, 2.5, 4.75]
    }
    assert quantiles.column_medians(df, {"x": "x", "void": "NULL"}, weight="n") == {
        "x": 6.5,
        "void": None,
    }
    assert quantiles.column_medians(df.limit(0), {"x": "x"}) == {"x": None}


def test_histograms_handle_zero_iqr_constant_and_all_null_columns(spark):
    df = create_small_table(
        spark,
        [(0.0, None, None)] * 9 + [(30.0, 4.0, None)],
        "flat double, one double, void double",
    )
    melted_df = melt(df, df.columns)
    group_cols = ["column_no"]
    stats = distributions.describe(df, df.columns)
    assert rows(distributions.density_histogram(melted_df, group_cols, stats)) == [
        (0, 0, 0.0, 1.0, 9, 0.9),
        (0, 29, 29.0, 1.0, 1, 0.1),
        (1, 0, 4.0, 1.0, 1, 1.0),
    ]
    assert [
        row[1]
        for row in rows(
            distributions.density_histogram(melted_df, group_cols, stats, width=0.5)
        )
    ] == [0, 60, 0]
    two_bins_df = distributions.equal_width_histogram(melted_df, group_cols, 2).select(
        *group_cols, "bin_no", "n_rows"
    )
    assert rows(two_bins_df) == [(0, 0, 9), (0, 1, 1), (1, 0, 1), (1, 1, 0)]


def test_density_curve_is_within_one_percent_of_exact_kde_on_heavy_tails(skewed):
    pdf, df = skewed
    groups = ["hot", "warm", "cold"]
    wide_df = df.selectExpr(
        *(f"IF(g = '{group}', value, NULL) AS {group}" for group in groups)
    )
    stats = distributions.describe(wide_df, groups)
    bandwidth = distributions.silverman_bandwidth()
    curves = to_pandas(
        distributions.density_curve(
            melt(wide_df, groups), ["column_no"], stats, bandwidth, 64
        )
    )
    for column_no, curve in curves.groupby("column_no"):
        expected = by_hand.kernel_density(
            pdf.value[pdf.g == groups[column_no]].to_numpy(),
            curve.x,
            curve.bandwidth.iloc[0],
        )
        assert (
            len(curve) == 64
            and np.abs(curve.density - expected).max() <= 0.01 * expected.max()
        )
