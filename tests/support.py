"""Shared test helpers."""

from contextlib import contextmanager
from functools import cache
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from airloom.sources.tables import SCHEMAS

# Table name -> (non-nullable columns, whether duplicate rows are allowed).
SOURCE_CONSTRAINTS = {
    "air_readings": (["reading_id", "received_at"], True),
    "weather_daily": (["insee", "date_utc", "latitude", "longitude"], True),
    "weather_responses": (["response_id", "batch_id", "insee", "fetched_at"], False),
    "land_zones": (["objectid"], False),
    "electricity_use": ([], True),
    "road_lengths": (["ninsee"], False),
    "airport_distances": ([], True),
    "sheet_rows": (["file_id", "line_no", "sheet", "cells"], False),
    "name_crosswalk": (["raw_name", "clean_name"], False),
    "commune_shapes": (["insee"], False),
    "split_lists": (["commune", "side"], True),
    "forecast_log": (["run_name", "ninsee", "obs_date"], False),
}


@cache
def _connect_duckdb(data_dir: str):
    connection = duckdb.connect()
    for table in {*SCHEMAS, *(path.stem for path in Path(data_dir).glob("*.parquet"))}:
        connection.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
    return connection


def query_duckdb(data_dir: str, sql: str) -> pd.DataFrame:
    """Run SQL in DuckDB against the source tables in ``data_dir``."""
    return _connect_duckdb(data_dir).sql(sql).to_arrow_table().to_pandas()


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def rows(df: DataFrame, *order: str) -> list[tuple]:
    return [tuple(row) for row in df.orderBy(*(order or df.columns)).collect()]


def assert_same_rows(actual, expected: pd.DataFrame, tolerance: float = 1e-9) -> None:
    """Assert that columns and rows match, ignoring row order and comparing floats within ``tolerance``."""
    actual = to_pandas(actual) if isinstance(actual, DataFrame) else actual
    assert list(actual.columns) == list(expected.columns)
    order = sorted(expected.columns, key=lambda name: expected[name].dtype.kind == "f")
    actual, expected = (
        df.sort_values(order, ignore_index=True) for df in (actual, expected)
    )
    pd.testing.assert_frame_equal(
        actual, expected, check_dtype=False, rtol=tolerance, atol=tolerance
    )


def read_text(directory: Path) -> str:
    """Return the concatenated contents of all CSV part files in a directory and its subdirectories."""
    return "".join(path.read_text() for path in sorted(directory.rglob("part-*.csv")))


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def setting(spark, key: str, value: str):
    original_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, original_value)


def write_variant(data_dir: str, output_dir: Path, **replacements: str) -> str:
    """Copy the source tables, replacing each one in ``replacements`` with the result of its SQL over the originals."""
    output_dir.mkdir(exist_ok=True)
    for table in SCHEMAS:
        result = (
            _connect_duckdb(data_dir)
            .sql(replacements.get(table, f"FROM {table}"))
            .to_arrow_table()
        )
        pq.write_table(result, output_dir / f"{table}.parquet")
    return str(output_dir)


def write_perturbed_copy(data_dir: str, output_dir: Path) -> str:
    """Copy the source tables with injected nulls, duplicates and random row order, respecting ``SOURCE_CONSTRAINTS``."""
    rng = np.random.default_rng(5)
    for name, (non_nullable, allows_duplicates) in SOURCE_CONSTRAINTS.items():
        table = (
            _connect_duckdb(data_dir)
            .sql(f"SELECT DISTINCT * FROM {name} ORDER BY ALL")
            .to_arrow_table()
        )
        null_rate = 0.003 if table.num_rows > 10_000 else 0.03
        columns = {
            column: (
                values
                if column in non_nullable
                else pc.if_else(
                    rng.random(table.num_rows) < null_rate,
                    pa.scalar(None, values.type),
                    values,
                )
            )
            for column, values in zip(table.column_names, table.columns, strict=True)
        }
        duplicate_indices = rng.integers(
            table.num_rows, size=table.num_rows // 20 if allows_duplicates else 0
        )
        order = rng.permutation(
            np.concatenate([np.arange(table.num_rows), duplicate_indices])
        )
        pq.write_table(pa.table(columns).take(order), output_dir / f"{name}.parquet")
    return str(output_dir)
