"""Write a job's tables, reports and fitted parameters to its output directory."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession

from airloom.operators.columns import select_columns
from airloom.sources.buckets import write_bucketed_table
from airloom.sources.delimited import Dialect, create_delimited_writer
from airloom.sources.files import Location
from airloom.workspace import new_unique_location


@dataclass(frozen=True)
class OutputWriter:
    """Writes named outputs to a directory. A rerun overwrites those outputs and leaves other files untouched."""

    root: Location

    @classmethod
    def of(
        cls, spark: SparkSession, out_dir: str | None, job_name: str
    ) -> OutputWriter:
        """Create a writer for ``out_dir``, defaulting to a new directory under the session's shared root."""
        return cls(
            Location(spark, str(out_dir))
            if out_dir
            else new_unique_location(spark, job_name)
        )

    def __truediv__(self, name: str) -> OutputWriter:
        return OutputWriter(self.root / name)

    def _replace(
        self,
        name: str,
        writer: DataFrameWriter,
        by: Sequence[str],
        scope: str = "static",
    ) -> str:
        path = self.root.claim(name).uri
        writer.mode("overwrite").option("partitionOverwriteMode", scope).partitionBy(
            *by
        ).save(path)
        return path

    def table(self, name: str, df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Write a Parquet table partitioned by the ``by`` columns, and read it back."""
        path = self._replace(name, df.write.format("parquet"), by)
        return select_columns(
            df.sparkSession.read.schema(df.schema).parquet(path), df.columns
        )

    def buckets(self, name: str, df: DataFrame, key: str, n_buckets: int) -> DataFrame:
        """Write a bucketed Parquet table with ``write_bucketed_table``, and read it back."""
        return write_bucketed_table(
            df, self.root.claim(name), key, n_buckets, mode="overwrite"
        )

    def partitions(self, name: str, df: DataFrame, by: Sequence[str]) -> None:
        """Overwrite only the partitions that have rows in ``df`` (dynamic partition overwrite)."""
        self._replace(name, df.write.format("parquet"), by, scope="dynamic")

    def text(
        self, name: str, df: DataFrame, dialect: Dialect, by: Sequence[str] = ()
    ) -> str:
        """Write delimited text, one file per task, and return the output path."""
        return self._replace(name, create_delimited_writer(df, dialect), by)

    def report(
        self, name: str, df: DataFrame, dialect: Dialect, order: Sequence[str | Column]
    ) -> None:
        """Write a single sorted, human-readable file. Use only for tables whose size does not grow with the input."""
        self.text(name, df.repartition(1).sortWithinPartitions(*order), dialect)

    def json(self, name: str, document: Any) -> None:
        (self.root / f"{name}.json").write_json(document)
