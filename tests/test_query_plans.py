"""Check physical plans for performance problems that comparing results on small inputs would not catch."""

import re

import pytest

from airloom.catalog import JOBS
from airloom.models.linear import LinearModel, predict, predict_from_columns
from airloom.operators import distributions, scaling
from airloom.operators.design import DesignMatrix
from airloom.plans import features, panel
from tests.support import get_executed_plan


@pytest.mark.parametrize(
    "name",
    [
        "weather_refetch_list",
        "source_coverage",
        "split_audit",
        "positional_holdout",
        "zone_height_knn_approx",
    ],
)
def test_plan_has_no_cross_join_row_wise_udf_or_single_partition(spark, tiny_dir, name):
    assert not re.search(
        "Cartesian|NestedLoop|BatchEvalPython|SinglePartition",
        get_executed_plan(JOBS[name](spark, tiny_dir)),
    )


def test_panel_shuffles_each_source_once_after_partial_aggregation(spark, tiny_dir):
    plan = get_executed_plan(panel.weather_panel(spark, tiny_dir))
    assert (
        plan.count("Exchange") == 2
        and "partial_max_by" in plan
        and "partial_first" in plan
    )
    assert plan.count("RLIKE") == 1 and "latitude" not in plan


def test_smoothing_and_lags_share_one_additional_shuffle(spark, tiny_dir):
    plan = get_executed_plan(features.smoothed_lag_features(spark, tiny_dir))
    assert (plan.count("Exchange"), plan.count("MapInArrow"), plan.count("Window")) == (
        3,
        1,
        0,
    )


def test_source_coverage_prunes_pollutant_columns(spark, tiny_dir):
    assert "no2" not in get_executed_plan(panel.source_coverage(spark, tiny_dir))


def test_all_models_are_scored_in_single_pass(spark, tiny_dir):
    models = [
        LinearModel(target, ["rain_sum"], [1.0], 0.0, 1) for target in ("no2", "o3")
    ]
    panel_df = panel.weather_panel(spark, tiny_dir)
    assert (
        get_executed_plan(
            predict(
                panel_df, models, ["ninsee"], DesignMatrix({"rain_sum": "rain_sum"})
            )
        ).count("ArrowEvalPython")
        == 1
    )
    assert "Python" not in get_executed_plan(
        predict_from_columns(panel_df, models, ["ninsee"])
    )


def test_basic_statistics_do_not_use_python_workers(spark, tiny_dir, monkeypatch):
    panel_df = panel.weather_panel(spark, tiny_dir)
    monkeypatch.setattr(type(panel_df), "mapInArrow", None)
    assert scaling.column_stats(panel_df, ["o3"])["o3"].varies
    assert distributions.hexagon_counts(panel_df, [("o3", "no2")], 10).count() > 10
