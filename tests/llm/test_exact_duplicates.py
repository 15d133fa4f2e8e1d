import hashlib
import re

import duckdb
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from airloom.llm.exact_duplicates import drop_exact_duplicates, find_exact_duplicates
from airloom.llm.queries import EXACT_DUPLICATE_GROUPS_SQL, exact_duplicate_groups
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, rows, setting


def reference_exact_duplicates(texts):
    normalized = [re.sub(r"[\x20\x09-\x0D]+", " ", text or "") for text in texts]
    return [
        (
            doc_id,
            keep_id := normalized.index(text),
            normalized.count(text),
            keep_id == doc_id,
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for doc_id, text in enumerate(normalized)
    ]


def test_exact_duplicate_groups_matches_reference_sql(spark, tiny_dir):
    connection = duckdb.connect()
    connection.execute(f"CREATE VIEW documents AS FROM '{tiny_dir}/documents.parquet'")
    expected = connection.sql(EXACT_DUPLICATE_GROUPS_SQL).to_arrow_table().to_pandas()
    assert_same_rows(exact_duplicate_groups(spark, tiny_dir), expected)


def test_handles_edge_case_long_and_heavily_duplicated_texts(spark):
    long_text = generate_text(1, 12_000)
    whitespace_variants = [" a b", "a b", "a\tb", "a \r\n b", "a b ", "A b", "\n"]
    texts = [
        *EDGE_CASE_TEXTS,
        *whitespace_variants,
        long_text,
        long_text.replace(" ", "\n"),
        f"{long_text}.",
        *["common"] * 5000,
    ]
    assert rows(
        find_exact_duplicates(documents(spark, texts)).drop("key")
    ) == reference_exact_duplicates(texts)


@pytest.mark.parametrize("hashes_collide", [False, True])
def test_matching_respects_block_order_and_count_despite_hash_collisions(
    spark, monkeypatch, hashes_collide
):
    if hashes_collide:
        monkeypatch.setattr(
            F, "xxhash64", lambda first, *rest: pmod(F.hash(first), lit(2)).cast("long")
        )
    texts = [
        "aa",
        "aabb",
        "bbaa",
        "aabbaa",
        "aabbaabb",
        "aabbbbaa",
        "aaaa",
        "aaa",
        "aaaaaa",
        "aéé",
        "ééa",
        "0 1",
    ] * 30
    assert rows(
        find_exact_duplicates(documents(spark, texts), block_bytes=2).drop("key")
    ) == reference_exact_duplicates(texts)


def test_handles_null_ids_ties_duplicate_rows_and_conflicting_columns(spark):
    records = [
        (None, "a b c"),
        (5, "a b c"),
        (5, "a b c"),
        (5, "a  b c"),
        (5, "other"),
        (None, "alone"),
    ]
    docs = add_conflicting_columns(documents(spark, records))
    result_df = find_exact_duplicates(docs, block_bytes=2).select(
        "doc_id", "keep_id", "group_size", "kept"
    )
    assert rows(result_df) == [
        (None, None, 1, True),
        (None, 5, 4, False),
        (5, 5, 1, True),
        (5, 5, 4, False),
        (5, 5, 4, True),
    ]
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes and rows(
        deduplicated_df.select("doc_id")
    ) == [(None,), (5,), (5,)]


def test_empty_input_returns_no_groups(spark):
    assert find_exact_duplicates(documents(spark, [])).count() == 0


def test_duplicate_rows_collapse_to_one_document_across_partitions(spark):
    docs = documents(spark, [*[(1, "abc")] * 600, (2, "abc"), (3, "abd")])
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        actual = rows(
            find_exact_duplicates(docs, block_bytes=2).select(
                "doc_id", "keep_id", "group_size"
            )
        )
    assert actual == [(1, 1, 601), (2, 1, 601), (3, 3, 1)]
