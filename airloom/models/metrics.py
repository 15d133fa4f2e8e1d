"""Regression error metrics. Residuals are defined as ``actual`` minus ``predicted``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr

from airloom.operators.ordering import top_k_per_group

_RESIDUAL = "(actual - predicted)"
_SCORED_ACTUAL = "IF(predicted IS NULL, NULL, actual)"

ERROR_METRICS = {
    "n_rows": f"count({_RESIDUAL})",
    "rmse": f"sqrt(avg({_RESIDUAL} * {_RESIDUAL}))",
    "mae": f"avg(abs({_RESIDUAL}))",
    "r2": f"1 - try_divide(avg({_RESIDUAL} * {_RESIDUAL}), var_pop({_SCORED_ACTUAL}))",
    "mean_residual": f"avg({_RESIDUAL})",
    "n_actual": "count(actual)",
    "n_skipped": f"count_if({_RESIDUAL} IS NULL)",
}


def with_errors(predictions: DataFrame) -> DataFrame:
    return predictions.selectExpr(
        "*", f"{_RESIDUAL} AS residual", f"abs({_RESIDUAL}) AS abs_error"
    )


def compute_error_metrics(
    predictions: DataFrame,
    group_cols: Sequence[str],
    metrics: Sequence[str] = ("n_rows", "rmse", "mae", "r2"),
) -> DataFrame:
    """Compute the named ``ERROR_METRICS`` per group.

    Errors are computed over rows where both ``actual`` and ``predicted`` are non-null. Undefined metrics are null.
    """
    return predictions.groupBy(*group_cols).agg(
        *(expr(ERROR_METRICS[name]).alias(name) for name in metrics)
    )


def top_entities_by_error(
    predictions: DataFrame, run_col: str, entity_col: str, k: int = 20
) -> DataFrame:
    """Return the ``k`` entities with the highest mean absolute error per run, breaking ties by ascending key."""
    entity_metrics = compute_error_metrics(
        predictions, [run_col, entity_col], ["n_rows", "mae"]
    ).filter("n_rows > 0")
    top_entities = top_k_per_group(
        entity_metrics, [run_col], [desc("mae"), entity_col], k
    )
    return top_entities.select(
        run_col, entity_col, "place", col("n_rows").alias("n_days"), "mae"
    )
