"""Linear models: single-pass distributed least squares fitting, and scoring."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr

from airloom.functions.sql import (
    identity_expressions,
    double_literal,
    quoted,
    double_array_sql,
)
from airloom.operators.columns import column_name, names_except
from airloom.operators.design import DesignMatrix
from airloom.operators.matrices import to_matrix, to_vectors
from airloom.operators.moments import Moments, grouped_moments, merge_moments
from airloom.sources.files import Location

# Eigenvalues below this fraction of the largest are treated as rounding error from exactly collinear features.
_RANK_TOLERANCE = 1e-12


class MissingFeaturesError(ValueError):
    """Raised when the DataFrame to score is missing features that the model requires."""


def require_features(df: DataFrame, features: Sequence[str]) -> None:
    missing = names_except(features, df.columns)
    if missing:
        raise MissingFeaturesError(f"The table lacks the features {missing}.")


@dataclass(frozen=True)
class LinearModel:
    """An intercept and one weight per feature, fitted for one target on ``n_rows`` rows."""

    target: str
    features: list[str]
    weights: list[float]
    intercept: float | None
    n_rows: int

    @classmethod
    def unfitted(cls, target: str) -> LinearModel:
        """Return a placeholder model that predicts null, for a target with no training rows."""
        return cls(target, [], [], None, 0)

    def prediction(self) -> str:
        """Return the prediction as a SQL expression. Use ``predict`` for models with many features."""
        terms = (
            f"{double_literal(w)} * {quoted(name)}"
            for name, w in zip(self.features, self.weights, strict=True)
        )
        return " + ".join([double_literal(self.intercept), *terms])

    def ranked_terms(self) -> list[tuple[int, str, float]]:
        """Return (rank, name, weight) tuples: the intercept at rank 0, then features by descending absolute weight."""
        ranked = sorted(
            zip(self.features, self.weights, strict=True),
            key=lambda term: (-abs(term[1]), term[0]),
        )
        return [
            (rank, *term)
            for rank, term in enumerate([("intercept", self.intercept), *ranked])
        ]

    def save(self, folder: Location) -> None:
        (folder / "model.json").write_json(asdict(self))
        folder.mark_complete()

    @classmethod
    def load(cls, folder: Location) -> LinearModel:
        return cls(**(folder / "model.json").read_json())


def write_target_manifest(folder: Location, targets: Iterable[str]) -> None:
    """Record which subfolders contain this run's models, so that stale ones from earlier runs are ignored."""
    (folder / "targets.json").write_json(sorted(targets))


def read_target_manifest(folder: Location) -> list[str]:
    return (folder / "targets.json").read_json()


def save_models(models: Sequence[LinearModel], folder: Location) -> None:
    for model in models:
        model.save(folder / model.target)
    write_target_manifest(folder, (model.target for model in models))


def load_models(folder: Location) -> list[LinearModel]:
    """Load the models that the most recent run saved in ``folder``."""
    return [
        LinearModel.load(folder / target) for target in read_target_manifest(folder)
    ]


def predict_from_columns(
    df: DataFrame, models: Sequence[LinearModel], keep_cols: Sequence[str]
) -> DataFrame:
    """Score like ``predict``, but in plain SQL. Intended for small models whose features are columns of ``df``."""
    require_features(df, [name for model in models for name in model.features])
    return _explode_predictions(
        df,
        models,
        keep_cols,
        expr(double_array_sql(model.prediction() for model in models)),
    )


def predict(
    df: DataFrame,
    models: Sequence[LinearModel],
    keep_cols: Sequence[str],
    design: DesignMatrix,
) -> DataFrame:
    """Return one row per input row and model, with ``model_no``, ``target``, ``keep_cols``, ``actual`` and ``predicted``.

    All models share one feature vector per row, so the query plan does not grow with the number of models times
    the number of features.
    """
    index_by_feature = {name: i for i, name in enumerate(design.features)}
    feature_indices = [
        [index_by_feature[name] for name in model.features] for model in models
    ]
    weights = [
        np.array([model.intercept, *model.weights], dtype=float) for model in models
    ]

    def score_batch(vectors):
        matrix = design.matrix(to_matrix(vectors))
        scores = [
            w[0] + np.einsum("ij,j->i", matrix.take(indices, axis=1), w[1:])
            for indices, w in zip(feature_indices, weights, strict=True)
        ]
        return to_vectors(np.reshape(scores, (len(weights), len(matrix))).T)

    input_vector = expr(double_array_sql(design.inputs.values()))
    return _explode_predictions(
        df, models, keep_cols, arrow_udf(score_batch, "array<double>")(input_vector)
    )


def _explode_predictions(
    df: DataFrame,
    models: Sequence[LinearModel],
    keep_cols: Sequence[str],
    scores: Column,
) -> DataFrame:
    targets = [model.target for model in models]
    # Use posexplode_outer: with posexplode, the optimizer adds a filter for empty arrays that scores every row twice.
    return (
        (df if models else df.limit(0))
        .select(
            *keep_cols,
            expr(double_array_sql(map(quoted, targets))).alias("actuals"),
            scores.alias("scores"),
        )
        .selectExpr(
            *keep_cols, "actuals", "posexplode_outer(scores) AS (model_no, predicted)"
        )
        .select(
            "model_no",
            column_name(targets, "model_no").alias("target"),
            *keep_cols,
            expr("actuals[model_no] AS actual"),
            "predicted",
        )
    )


class TrainingMoments:
    """Moments of a design matrix and multiple targets, computed in one pass even if the targets' nulls differ.

    Rows are grouped by fold and by a bitmask of their non-null targets. A target's moments are merged from the
    groups in which it is non-null.
    """

    def __init__(
        self,
        df: DataFrame,
        design: DesignMatrix,
        targets: Sequence[str],
        fold: str = "0",
    ):
        self.targets = list(targets)
        target_mask_sql = " + ".join(
            f"IF({quoted(target)} IS NULL, 0, {1 << i})"
            for i, target in enumerate(targets)
        )
        design_with_targets = replace(
            design, inputs={**design.inputs, **identity_expressions(targets)}
        )
        self._groups = grouped_moments(
            df,
            design_with_targets,
            f"({fold}) * {1 << len(targets)} + {target_mask_sql}",
        )

    def of_all_rows(self) -> Moments | None:
        return merge_moments(self._groups.values())

    def by_fold(self, target: str) -> dict[int, Moments]:
        """Return per-fold moments over the rows where ``target`` is non-null. Empty folds are omitted."""
        groups_by_fold: dict[int, list[Moments]] = {}
        for group_key in sorted(self._groups):
            if group_key >> self.targets.index(target) & 1:
                groups_by_fold.setdefault(group_key >> len(self.targets), []).append(
                    self._groups[group_key]
                )
        return {fold: merge_moments(groups) for fold, groups in groups_by_fold.items()}

    def by_target(self) -> dict[str, Moments]:
        """Return each target's moments over the rows where it is non-null. Targets with no such rows are omitted."""
        moments_by_target = {
            target: merge_moments(self.by_fold(target).values())
            for target in self.targets
        }
        return {
            target: moments for target, moments in moments_by_target.items() if moments
        }


def least_squares(
    moments: Moments, features: Sequence[str], target: str
) -> LinearModel:
    """Fit ordinary least squares with an intercept, taking the minimum-norm solution on standardized features.

    Full one-hot encodings and duplicate null indicators make rank deficiency common. Constant features get weight 0.
    """
    joint_moments = moments.select([*features, target])
    non_constant = np.flatnonzero(joint_moments.deviation[:-1])
    scale = joint_moments.deviation[non_constant]
    correlation = joint_moments.scatter[np.ix_(non_constant, non_constant)] / np.outer(
        scale, scale
    )
    weights = np.zeros(len(features))
    pseudoinverse = np.linalg.pinv(correlation, rcond=_RANK_TOLERANCE, hermitian=True)
    weights[non_constant] = (
        pseudoinverse @ (joint_moments.scatter[non_constant, -1] / scale) / scale
    )
    intercept = joint_moments.mean[-1] - joint_moments.mean[:-1] @ weights
    return LinearModel(
        target, list(features), weights.tolist(), float(intercept), joint_moments.n
    )
