import math
import re
from collections import Counter

import pytest

from airloom.llm.quality import QualityModel
from airloom.llm.queries import quality_verdicts, read_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    add_conflicting_columns,
    split_words,
)
from tests.support import to_pandas, rows

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols, base_failed = len(re.findall(r"[#*$%&|<>]", text or "")), len(
        words
    ) < 50 or 2 * n_repeat_words > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def extract_ngrams(text):
    tokens = re.findall(r"\w+|[^\w\s]+", text.lower())
    return [*tokens, *zip(tokens, [*tokens[1:], None])]


def test_quality_metrics_match_reference(spark, data_dir):
    texts = rows(read_table(spark, data_dir).select("doc_id", "text"))
    result_df = quality_verdicts(spark, data_dir)
    assert rows(result_df.select("doc_id", *METRIC_COLUMNS)) == [
        (doc_id, *reference_metrics(text)) for doc_id, text in texts
    ]
    assert result_df.filter("kept AND base_failed").count() == 0


@pytest.mark.parametrize("folder", ["tiny_dir", "data_dir"])
def test_drops_low_quality_and_keeps_high_quality_held_out_documents(
    spark, request, folder
):
    docs, labels = (
        read_table(spark, request.getfixturevalue(folder), name)
        for name in ("documents", "labels")
    )
    model = QualityModel.fit(docs, labels.filter("quality = 1 AND doc_id % 2 = 0"))
    predictions = to_pandas(
        model.judge(docs).join(labels, "doc_id").filter("NOT base_failed")
    )
    assert (
        predictions.kept[
            (predictions.quality == 1) & (predictions.doc_id % 2 == 1)
        ].mean()
        > 0.97
    )
    assert predictions.kept[predictions.quality == 0].mean() < 0.1


def test_score_is_mean_log_ratio_of_smoothed_ngram_frequencies(spark):
    texts = [
        "The cat sat, the cat ran.",
        "the dog sat",
        "buy!!! now!!! buy!!!",
        "cat $$$ dog",
    ]
    docs = documents(spark, texts)
    results = collect_by_id(
        QualityModel.fit(docs, docs.filter("doc_id < 2"), prior=0.5).judge(docs)
    )
    raw_counts, trusted_counts = (
        Counter(ngram for text in corpus for ngram in extract_ngrams(text))
        for corpus in (texts, texts[:2])
    )
    for doc_id, text in enumerate(texts):
        ratios = [
            (trusted_counts[ngram] + 0.5)
            / (raw_counts[ngram] * trusted_counts.total() / raw_counts.total() + 0.5)
            for ngram in extract_ngrams(text)
        ]
        assert results[doc_id].log_ratio == pytest.approx(
            sum(map(math.log, ratios)) / len(ratios)
        )


def test_handles_edge_case_and_long_texts_null_ids_duplicate_rows_and_conflicting_columns(
    spark,
):
    half_repeated = " ".join([*["a"] * 25, *map(str, range(25))])
    texts = [
        *EDGE_CASE_TEXTS,
        "a b",
        "c a b c",
        "<#>\r\n<#>\n<#>",
        half_repeated,
        half_repeated,
        generate_text(0, 250_000),
    ]
    docs = add_conflicting_columns(documents(spark, [(None, text) for text in texts]))
    results = QualityModel.fit(docs, docs).judge(docs, min_log_ratio=0).collect()
    assert len(results) == len(texts)
    for row in results:
        assert tuple(row[name] for name in METRIC_COLUMNS) == reference_metrics(
            row.text
        )
        assert (row.log_ratio, row.kept, row.computed) == (
            0,
            not row.base_failed,
            {"was": "computed"},
        )


def test_empty_input_returns_no_rows(spark):
    empty_df = documents(spark, [])
    assert QualityModel.fit(empty_df, empty_df).judge(empty_df).collect() == []
