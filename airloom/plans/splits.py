"""Train/test splits, folds and holdouts. Splits are grouped by commune to evaluate models on unseen locations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, col, explode, expr, when

from airloom.domain import OUTCOMES, PANEL_KEY
from airloom.operators.splits import deal_folds, hold_out_tail, split_entities
from airloom.plans.features import get_modelled_communes
from airloom.plans.panel import weather_panel
from airloom.plans.readings import (
    count_days_per_commune,
    load_clean_readings,
    load_monitored_days,
)
from airloom.sources.delimited import COMMA, read_delimited
from airloom.sources.outputs import OutputWriter
from airloom.sources.tables import load
from airloom.workspace import materialize

# Fold count and random seed shared by all cross-validation runs.
N_FOLDS = 5
FOLD_SEED = 42


def load_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each listed commune's split as ``side``. Communes in both lists go to test to prevent data leakage."""
    by_commune = load(spark, data_dir, "split_lists").groupBy(
        col("commune").alias("ninsee")
    )
    return by_commune.agg(expr("IF(bool_or(side = 'test'), 'test', 'train') AS side"))


def filter_by_split(df: DataFrame, splits: DataFrame, split: str) -> DataFrame:
    """Return the rows whose commune belongs to the given split."""
    return df.join(splits.filter(col("side") == split).select("ninsee"), "ninsee")


def commune_split(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, seed: int = 123
) -> DataFrame:
    """Randomly assign 80% of the modelled communes to training, write both lists, and validate the written files."""
    outputs = OutputWriter.of(spark, out_dir, "commune_split")
    communes = materialize(get_modelled_communes(weather_panel(spark, data_dir)))
    path = outputs.text(
        "communes", split_entities(communes, "ninsee", seed), COMMA, by=["side"]
    )

    splits = read_delimited(spark, path, "ninsee string, side string", COMMA)
    train, test = (
        splits.filter(col("side") == split).select("ninsee")
        for split in ("train", "test")
    )
    overlap = train.join(test, "ninsee")
    unassigned = communes.subtract(splits.select("ninsee"))
    if overlap.union(unassigned).count():
        raise RuntimeError(f"The lists in {path} share a commune or leave one out.")
    return splits


def split_apply(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the readings partitioned by split. A listed commune with no readings gets one row with a null date."""
    joined = load_clean_readings(spark, data_dir).join(
        load_splits(spark, data_dir), "ninsee", "right"
    )
    outputs = OutputWriter.of(spark, out_dir, "split_apply")
    return outputs.table(
        "readings_by_side", joined.select(*PANEL_KEY, "side", *OUTCOMES), by=["side"]
    )


def split_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the hand-edited split lists, flagging ``both_sides``, ``repeated``, ``no_data`` and ``unlisted`` communes."""
    split_counts = (
        load(spark, data_dir, "split_lists")
        .groupBy(col("commune").alias("ninsee"))
        .agg(
            expr("count_if(side = 'train') AS as_train"),
            expr("count_if(side = 'test') AS as_test"),
        )
    )
    checks = {
        "both_sides": "least(as_train, as_test) > 0",
        "repeated": "greatest(as_train, as_test) > 1",
        "no_data": "n_days IS NULL",
        "unlisted": "as_train IS NULL",
    }
    failed_checks = array_compact(
        array(*(when(expr(condition), name) for name, condition in checks.items()))
    )
    return (
        split_counts.join(
            count_days_per_commune(load_monitored_days(spark, data_dir)),
            "ninsee",
            "full",
        )
        .select("ninsee", explode(failed_checks).alias("problem"), "n_days")
        .fillna(0, "n_days")
    )


def commune_kfold(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Randomly assign the training communes to five folds, and persist them so every trial uses the same folds."""
    communes = filter_by_split(
        count_days_per_commune(load_monitored_days(spark, data_dir)),
        load_splits(spark, data_dir),
        "train",
    )
    return OutputWriter.of(spark, out_dir, "commune_kfold").table(
        "folds", deal_folds(communes, "ninsee", N_FOLDS, FOLD_SEED)
    )


def positional_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the training rows by commune and date, and mark the last 10% as the holdout for early stopping."""
    return hold_out_tail(
        filter_by_split(
            load_monitored_days(spark, data_dir), load_splits(spark, data_dir), "train"
        ),
        PANEL_KEY,
    )
