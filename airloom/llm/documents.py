"""Helpers for keying, sampling, partitioning and looking up corpus rows, using only built-in Spark functions."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    isnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    row_number,
    spark_partition_id,
    struct,
    to_json,
    translate,
    xxhash64,
    zeroifnull,
)

from airloom.functions.seeded import seeded_hash, seeded_uniform
from airloom.functions.sql import quoted
from airloom.workspace import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Row limit for broadcasting a narrow table, such as a table of keys.
MAX_BROADCAST_ROWS = 500_000

# Estimated size of a row, excluding its text.
ROW_OVERHEAD_BYTES = 16


def ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def document_key(*extra_cols: str) -> Column:
    """Build a composite key from the id and a content hash, to distinguish documents with duplicate or null ids.

    Keys sort by id, nulls last, and are never null themselves.
    """
    fingerprint = xxhash64("text", isnull("text"), *extra_cols)
    return struct(
        isnull("doc_id").alias("unnamed"),
        col("doc_id"),
        fingerprint.alias("fingerprint"),
    )


def row_bytes(overhead: int = ROW_OVERHEAD_BYTES) -> Column:
    """Return the text's UTF-8 size in bytes (0 if null) plus ``overhead``."""
    return zeroifnull(octet_length("text")).cast("long") + overhead


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized DataFrame if it is small. Larger ones use a shuffle join."""
    return broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def bounded_sample(df: DataFrame, max_rows: int, seed: int, *key: str) -> DataFrame:
    """Sample close to, and at most, ``max_rows`` rows by hashing ``key``. Smaller inputs are returned in full."""
    fraction = max_rows / max(df.count(), 1)
    return (
        df.filter(seeded_uniform(seed, *key) < fraction)
        .orderBy(seeded_hash(seed, *key))
        .limit(max_rows)
    )


def range_partition_with_salt(df: DataFrame, *order: str) -> DataFrame:
    """Range-partition by ``order`` plus a salt, so that a skewed key can span several partitions.

    The salt is the row's source partition id. Unlike a random salt or a row number, it is stable across task
    retries.
    """
    salt_col = unique_column_name(df, "origin")
    return (
        df.withColumn(salt_col, spark_partition_id())
        .repartitionByRange(*order, salt_col)
        .drop(salt_col)
    )


def assign_blocks(docs: DataFrame, n_blocks: int, max_repeated_bytes: int) -> DataFrame:
    """Add a zero-based ``block`` column that splits the rows into blocks of roughly equal size in bytes.

    Rows are assigned by a hash of their id and text. Rows whose duplicates exceed ``max_repeated_bytes`` are salted
    across all blocks instead. The salted rows are materialized so that later reads and retries see the same blocks.
    """
    hashed = docs.withColumn("block", xxhash64("doc_id", "text"))
    duplicate_bytes = hashed.groupBy("block").agg(
        (F.sum(row_bytes()) - F.max(row_bytes())).alias("bytes")
    )
    hot_keys = materialize(
        duplicate_bytes.filter(col("bytes") > max_repeated_bytes).select("block")
    )
    if not hot_keys.isEmpty():
        hot_keys = broadcast_if_small(hot_keys)
        salt = xxhash64(monotonically_increasing_id())
        salted = materialize(
            hashed.join(hot_keys, "block", "left_semi").withColumn("block", salt)
        )
        hashed = hashed.join(hot_keys, "block", "left_anti").union(salted)
    return hashed.withColumn("block", pmod("block", lit(n_blocks)).cast("int"))


def fetch_documents(docs: DataFrame, selection: DataFrame, key: Column) -> DataFrame:
    """Join each row of ``selection`` to one full row of ``docs`` on ``key``, keeping the selection's other columns.

    The texts are shuffled only once, and duplicate rows are dropped before that shuffle.
    """
    key_col = unique_column_name(docs, "key")
    row_number_col = unique_column_name(docs, "place")
    tiebreaker = to_json(struct(*map(quoted, docs.drop("text").columns)))
    # Match the key types exactly so that the join needs no cast and can reuse the window's partitioning.
    key_type = selection.schema["key"].dataType.simpleString()
    deduplicated = (
        docs.withColumn(key_col, key.cast(key_type))
        .withColumn(
            row_number_col,
            row_number().over(Window.partitionBy(key_col).orderBy(tiebreaker)),
        )
        .filter(col(row_number_col) == 1)
        .drop(row_number_col, *selection.drop("key").columns)
    )
    return deduplicated.join(selection.withColumnRenamed("key", key_col), key_col).drop(
        key_col
    )
