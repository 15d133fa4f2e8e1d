"""Groups of equal texts, found by naming blocks and then pairs of names (Karp, Miller and Rosenberg 1972).

Names are given by comparing contents in a sorted order, so two different texts can never get one identity.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat_ws,
    expr,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    when,
    xxhash64,
)

from airloom.llm.documents import (
    document_key,
    fetch_documents,
    range_partition_with_salt,
)
from airloom.workspace import materialize

BLOCK_BYTES = 4096

# Every run of ASCII whitespace that is not already a single space.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<!\x20))"


def find_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Each document's ``key``, ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal if they are identical once each run of ASCII whitespace is one space. Of equal texts, the one
    with the least id is kept. The checksum of the normalised text is reported, but decides nothing.

    A null text is an empty one, and a long text only takes more levels of pairs. A null id comes after all
    others, and ties between ids are broken by the key, so exactly one document of a group is kept. Rows with the
    same id and text are one document, but each counts in ``group_size``. An empty table gives no rows, and other
    columns are ignored.
    """
    named = materialize(assign_text_ids(docs, block_bytes))
    groups = named.groupBy("level", "name").agg(
        F.min("key").alias("keeper"), F.sum("repeats").alias("group_size")
    )
    # Joined straight to the aggregate, a very large group could not be split among tasks.
    return named.join(materialize(groups), ["level", "name"]).selectExpr(
        "key",
        "key.doc_id",
        "keeper.doc_id AS keep_id",
        "group_size",
        "key = keeper AS kept",
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One whole row of each group of ``exact_duplicates``, with all its columns untouched."""
    return fetch_documents(
        docs,
        find_exact_duplicates(docs, block_bytes).filter("kept").select("key"),
        document_key(),
    )


def assign_text_ids(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Each document's ``level`` and ``name``, which it shares with equal texts and with no others.

    Level 0 names the blocks, and each further level names pairs of adjacent names. A document leaves as soon as
    it is down to one name. The texts are shuffled once; the later levels move only integers.
    """
    names = _assign_symbol_ids(_split_into_blocks(docs, block_bytes))
    longest = names.agg(F.max("parts")).first()[0] or 1
    levels = [names]
    for _ in range((longest - 1).bit_length()):
        levels.append(
            _assign_symbol_ids(_pair_adjacent_ids(levels[-1].filter("parts > 1")))
        )
    finished = (
        names.filter("parts = 1").withColumn("level", lit(level))
        for level, names in enumerate(levels)
    )
    documents = reduce(DataFrame.unionByName, finished).groupBy(
        "key", "level", "name", "text_sha256"
    )
    return documents.agg(F.sum("repeats").alias("repeats"))


def _split_into_blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    normalised = regexp_replace(
        coalesce("text", lit("")), _IRREGULAR_WHITESPACE_PATTERN, " "
    ).cast("binary")
    starts = f"sequence(1, greatest(length(content), 1), {block_bytes})"
    blocks = f"transform({starts}, start -> substring(content, start, {block_bytes}))"
    return (
        docs.select(document_key().alias("key"), normalised.alias("content"))
        .selectExpr(
            "key",
            "sha2(content, 256) AS text_sha256",
            "1L AS repeats",
            f"{blocks} AS blocks",
        )
        .selectExpr("*", "CAST(size(blocks) AS long) AS parts")
        .selectExpr("* EXCEPT (blocks)", "posexplode_outer(blocks) AS (place, symbol)")
        .withColumn("text_sha256", expr("IF(place = 0, text_sha256, NULL)"))
    )


def _pair_adjacent_ids(names: DataFrame) -> DataFrame:
    """Adjacent names as the next level's symbols. An odd last name stands alone, which no pair can equal."""
    even = col("place") % 2 == 0
    halves = F.max(when(even, col("name"))), F.max(when(~even, col("name")))
    paired = names.groupBy(
        "key",
        expr("(parts + 1) div 2").alias("halved"),
        expr("place div 2").alias("pair"),
    )
    return paired.agg(
        F.max("text_sha256").alias("text_sha256"),
        F.sum(when(even, col("repeats"))).alias("repeats"),
        concat_ws(" ", *halves).cast("binary").alias("symbol"),
    ).withColumnsRenamed({"halved": "parts", "pair": "place"})


def _assign_symbol_ids(symbols: DataFrame) -> DataFrame:
    """Replace each ``symbol`` by an integer ``name``: the position at which it first stands once all are sorted.

    The order starts with a hash only to keep range bounds short and even. Ranges are also cut between documents and
    between a row's repeats, so a very common symbol is shared among tasks. Each cut can leave one second name, which a
    small table corrects.
    """
    ordered = (
        range_partition_with_salt(
            symbols.withColumn("lead", xxhash64("symbol")), "lead", "key"
        )
        .sortWithinPartitions("lead", "symbol")
        .withColumn("name", monotonically_increasing_id())
    )
    named = materialize(
        ordered.mapInArrow(_assign_run_ids, ordered.drop("lead").schema.toNullable())
    )
    at_cuts = named.filter("symbol IS NOT NULL").select("symbol", "name")
    firsts = at_cuts.groupBy("symbol").agg(F.min("name").alias("first_name"))
    aliases = materialize(
        at_cuts.join(firsts, "symbol").filter("name != first_name").drop("symbol")
    )
    corrected = named.drop("symbol").join(broadcast(aliases), "name", "left")
    return corrected.withColumn("name", coalesce("first_name", "name")).drop(
        "first_name"
    )


def _assign_run_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Give a run of equal symbols its first row's name. Symbols stay only where the run may go on in another task."""
    last_symbol, last_name = None, -1
    for batch in batches:
        symbol = batch["symbol"]
        lead = batch["lead"].to_numpy()
        changes = pc.not_equal(symbol[1:], symbol[:-1]).to_numpy(zero_copy_only=False)
        opens_run = np.concatenate([[symbol[0].as_py() != last_symbol], changes])
        name = np.maximum.accumulate(
            np.where(opens_run, batch["name"].to_numpy(), last_name)
        )
        last_symbol = symbol[-1].as_py()
        last_name = name[-1]
        at_cut = opens_run & ((lead == lead[0]) | (lead == lead[-1]))
        columns = {
            column: batch[column] for column in batch.column_names if column != "lead"
        }
        retained = symbol.take(pa.array(np.arange(len(batch)), mask=~at_cut))
        yield pa.record_batch(columns | {"symbol": retained, "name": name})
