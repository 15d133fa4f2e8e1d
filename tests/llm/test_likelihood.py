import math
import zlib
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, lit

from airloom.llm.likelihood import score_texts
from airloom.llm.queries import read_table, text_likelihoods
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    ascii_lower,
    generate_text,
    add_conflicting_columns,
    split_words,
)
from tests.support import get_executed_plan, rows


def get_bit_contexts(text, depth):
    """Yield ``(prefix, context, bit)`` for each bit of the text and its end marker.

    The prefix holds the earlier bits of the same byte; the context holds the preceding bytes, nearest first.
    """
    data = b"\xff" * depth + ascii_lower(text).encode() + b"\xff"
    for offset in range(depth, len(data)):
        bits = f"{data[offset]:08b}"
        yield from (
            (bits[:bit_idx], data[offset - depth : offset][::-1], bit)
            for bit_idx, bit in enumerate(bits)
        )


def weighted(events):
    """Compute the context tree weighting (CTW) probability of ``(context, bit)`` events from its definition."""
    kt_estimate = Fraction(1)
    counts = Counter()
    children = defaultdict(list)
    for context, bit in events:
        kt_estimate *= Fraction(2 * counts[bit] + 1, 2 * counts.total() + 2)
        counts[bit] += 1
        if context:
            children[context[0]].append((context[1:], bit))
    return (
        (kt_estimate + math.prod(map(weighted, children.values()))) / 2
        if children
        else kt_estimate
    )


def reference_score(train_texts, text, depth):
    trees = defaultdict(list)
    for prefix, context, bit in (
        event
        for train_text in train_texts
        for event in get_bit_contexts(train_text, depth)
    ):
        trees[prefix].append((context, bit))
    return sum(
        math.log10(weighted([*trees[prefix], (context, bit)]) / weighted(trees[prefix]))
        for prefix, context, bit in get_bit_contexts(text, depth)
    )


def assert_word_counts(results, texts, is_held_out):
    tokens_by_id = {
        doc_id: [*split_words(ascii_lower(text)), None] for doc_id, text in texts
    }
    counts = Counter(
        token
        for doc_id, tokens in tokens_by_id.items()
        if not is_held_out(doc_id)
        for token in tokens
    )
    total = counts.total()
    assert results.keys() == tokens_by_id.keys()
    for doc_id, tokens in tokens_by_id.items():
        row = results[doc_id]
        n_known = sum(token in counts for token in tokens)
        assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == (
            is_held_out(doc_id),
            len(tokens),
            n_known,
            total,
        )
        base_score = sum(
            math.log10((counts[token] + 0.1) / (total + 0.1 * (len(counts) + 1)))
            for token in tokens
        )
        assert row.base_score == pytest.approx(base_score) and -math.inf < row.score < 0


def test_text_likelihoods_counts_words_exactly_and_compresses_held_out_text(
    spark, tiny_dir
):
    results = collect_by_id(text_likelihoods(spark, tiny_dir))
    texts = read_table(spark, tiny_dir).select("doc_id", "text").collect()
    assert_word_counts(
        results, texts, lambda doc_id: zlib.crc32(str(doc_id).encode()) % 10 == 0
    )
    held_out_bpb = sorted(row.bits_per_byte for row in results.values() if row.held_out)
    assert held_out_bpb[len(held_out_bpb) // 2] < 2.6


@pytest.mark.parametrize("depth", [2, 3, 4])
def test_scores_match_context_tree_weighting_reference(spark, depth):
    texts = ["Abracadabra abra", "cadabra é abracad", "", "bracadabra", "zürich", None]
    results = collect_by_id(
        score_texts(documents(spark, texts), col("doc_id") >= 3, depth)
    )
    for doc_id, text in enumerate(texts):
        score = reference_score(texts[:3], text, depth)
        assert results[doc_id].score == pytest.approx(score)
        assert results[doc_id].bits_per_byte == pytest.approx(
            -score / math.log10(2) / (len(ascii_lower(text).encode()) + 1)
        )


def test_handles_edge_case_and_long_texts_across_blocks(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_text(0, 400_000),
        *(generate_text(n, 60) for n in range(40)),
    ]
    results = collect_by_id(
        score_texts(
            documents(spark, texts), col("doc_id") % 3 == 0, block_bytes=100_000
        )
    )
    assert_word_counts(results, enumerate(texts), lambda doc_id: doc_id % 3 == 0)


def test_handles_null_ids_duplicate_rows_and_conflicting_columns(spark):
    docs = add_conflicting_columns(
        documents(spark, [(1, "a b"), (1, "a b"), (None, "a c")])
    )
    result_df = score_texts(docs, col("doc_id") > 1).select(
        "doc_id", "held_out", "n_known", "train_tokens"
    )
    assert rows(result_df) == [(None, True, 2, 6), (1, False, 3, 6), (1, False, 3, 6)]


def test_untrained_model_scores_eight_bits_per_byte(spark):
    row = score_texts(documents(spark, ["abc"]), lit(True)).first()
    assert (row.base_score, row.bits_per_byte) == (0, pytest.approx(8))
    assert score_texts(documents(spark, []), lit(False)).collect() == []


def test_duplicate_rows_across_blocks_are_each_counted_and_scored(spark):
    records = [(1, "a b c")] * 500 + [(2, "a d")]
    single_block, multi_block = (
        rows(
            score_texts(documents(spark, records), col("doc_id") == 2, block_bytes=size)
        )
        for size in (1 << 20, 200)
    )
    assert len(multi_block) == 501 and multi_block == [
        pytest.approx(row) for row in single_block
    ]


def test_plan_shuffles_texts_once_with_one_task_per_block(spark, tiny_dir):
    scored_df = text_likelihoods(spark, tiny_dir)
    scored_df.collect()
    plan = get_executed_plan(scored_df).split("== Initial Plan ==")[0]
    assert (
        "hashpartitioning(block" not in plan and "ReusedExchange [doc_id" in plan
    ), plan
