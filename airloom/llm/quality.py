"""Quality filtering using the likelihood ratio of hashed n-grams (based on Xie et al. 2023) and two heuristic rules."""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, isnotnull, lit

from airloom.llm.documents import MAX_BROADCAST_ROWS, bounded_sample
from airloom.llm.texts import (
    WHITESPACE,
    Tokens,
    byte_lookup_table,
    chunks,
    split_bytes,
    extend_hashes,
    flatten_bytes,
    row_sums,
    split_words,
    with_text_columns,
)

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

_IS_WHITESPACE = byte_lookup_table(WHITESPACE)
_IS_SYMBOL = byte_lookup_table(b"#*$%&|<>")
_BYTE_CATEGORY = (
    _IS_WHITESPACE + 2 * byte_lookup_table(string.punctuation.encode())
).astype(np.uint8)


@dataclass(frozen=True)
class QualityModel:
    """Log ratio of each hash bucket's relative frequency in trusted text to its frequency in the raw corpus."""

    log_ratios: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        trusted_docs: DataFrame,
        num_buckets: int = 1 << 17,
        prior: float = 5.0,
        max_trusted: int = MAX_BROADCAST_ROWS,
        seed: int = 0,
    ) -> QualityModel:
        """Count unigrams and bigrams of words and punctuation runs in a single pass, without shuffling text.

        Raw counts include every row. Trusted counts include rows whose ``doc_id`` is in a seeded sample of at most
        ``max_trusted`` ids from ``trusted_docs``. Both frequencies are smoothed with a pseudocount of ``prior``
        trusted occurrences, so rare buckets have little influence. Without trusted text, every ratio is 1.
        """
        trusted_ids = bounded_sample(
            trusted_docs.select("doc_id").distinct(), max_trusted, seed, "doc_id"
        )
        joined = docs.select("doc_id", "text").join(
            broadcast(trusted_ids.withColumn("mark", lit(1))), "doc_id", "left"
        )

        def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            counts = {
                True: np.zeros(num_buckets, np.int64),
                False: np.zeros(num_buckets, np.int64),
            }
            for batch in batches:
                for is_trusted, bucket_counts in counts.items():
                    for texts in chunks(
                        batch["text"].filter(pc.equal(batch["trusted"], is_trusted))
                    ):
                        bucket_counts += np.bincount(
                            _hash_ngrams(texts, num_buckets)[0], minlength=num_buckets
                        )
            raw_counts = counts[True] + counts[False]
            yield pa.record_batch(
                {
                    "bucket": np.arange(num_buckets),
                    "raw": raw_counts,
                    "trusted": counts[True],
                }
            ).filter(raw_counts > 0)

        labeled = joined.select("text", isnotnull("mark").alias("trusted"))
        partial_counts = labeled.mapInArrow(
            count_ngrams, "bucket long, raw long, trusted long"
        )
        total_counts = partial_counts.groupBy("bucket").sum("raw", "trusted").toArrow()
        bucket_ids, raw_counts, trusted_counts = (
            column.to_numpy() for column in total_counts.columns
        )
        expected_counts = raw_counts * (trusted_counts.sum() / max(raw_counts.sum(), 1))
        log_ratios = np.zeros(num_buckets)
        log_ratios[bucket_ids] = np.log(
            (trusted_counts + prior) / (expected_counts + prior)
        )
        return cls(log_ratios)

    def judge(self, docs: DataFrame, min_log_ratio: float = -0.25) -> DataFrame:
        """Add text metrics, the mean ``log_ratio`` per n-gram, and the ``base_failed`` and ``kept`` flags.

        The metrics are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines`` (non-blank
        lines that duplicate an earlier line) and ``n_repeat_words`` (words in a trigram that occurs more than
        once). A text fails the base rules if it is too short or too repetitive. It is kept if it passes them and
        its ``log_ratio`` is at least ``min_log_ratio``.

        Null or empty texts get 0 for every metric and fail. Long texts are not truncated. Duplicate rows get the
        same result, and empty input returns no rows. Other columns are preserved, including nulls, unless their
        names collide with an output column.
        """
        broadcast_ratios = docs.sparkSession.sparkContext.broadcast(self.log_ratios)

        def score_chunk(texts: pa.Array) -> list[np.ndarray]:
            ngrams, offsets = _hash_ngrams(texts, len(broadcast_ratios.value))
            return [
                *_compute_text_metrics(texts),
                row_sums(broadcast_ratios.value[ngrams], offsets)
                / np.maximum(np.diff(offsets), 1),
            ]

        metrics_schema = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
        base_failed_sql = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
        return (
            with_text_columns(docs, score_chunk, f"{metrics_schema}, log_ratio double")
            .withColumn("base_failed", expr(base_failed_sql))
            .withColumn(
                "kept", ~col("base_failed") & (col("log_ratio") >= min_log_ratio)
            )
        )


def _hash_ngrams(texts: pa.Array, num_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the unigram and bigram bucket ids of each token, and the offsets of each text.

    A token's bigram pairs it with the next token, or with an end marker if it is the last in its text.
    """
    data, offsets = flatten_bytes(pc.ascii_lower(texts))
    categories = _BYTE_CATEGORY[data]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = categories[1:] != categories[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    tokens = Tokens.of(
        split_bytes(data, boundaries),
        np.searchsorted(boundaries, offsets),
        ~_IS_WHITESPACE[data[boundaries[:-1]]],
    )
    hashes = tokens.hashes()
    next_hashes = np.roll(hashes, -1)
    next_hashes[tokens.offsets[1:][tokens.lengths > 0] - 1] = 0
    ngrams = np.stack([hashes, extend_hashes(hashes, next_hashes)], axis=1).ravel()
    return (ngrams % np.uint64(num_buckets)).view(np.int64), 2 * tokens.offsets


def _compute_text_metrics(texts: pa.Array) -> list[np.ndarray]:
    words = split_words(texts)
    data, offsets = flatten_bytes(texts)
    word_chars = words.totals(pc.utf8_length(words.distinct).to_numpy())
    return [
        words.lengths,
        word_chars,
        row_sums(_IS_SYMBOL[data], offsets),
        _count_repeated_lines(texts),
        _count_repeated_words(words),
    ]


def _count_repeated_lines(texts: pa.Array) -> np.ndarray:
    raw_lines = pc.split_pattern(texts.fill_null(""), "\n")
    is_non_blank = (
        pc.binary_length(pc.ascii_trim_whitespace(raw_lines.values)).to_numpy() > 0
    )
    lines = Tokens.of(raw_lines.values, raw_lines.offsets.to_numpy(), is_non_blank)
    sorted_keys = np.sort(lines.rows * len(lines.distinct) + lines.codes)
    return row_sums(np.diff(sorted_keys, prepend=-1) == 0, lines.offsets)


def _count_repeated_words(words: Tokens) -> np.ndarray:
    """Count the words in each text that belong to a repeated trigram.

    Trigram ids are collision-free: they start from the row index and are dictionary-encoded one word at a time.
    """
    rows = words.rows
    starts = np.flatnonzero(rows[:-2] == rows[2:])
    ngram_ids = rows[starts]
    for step in range(3):
        ngram_keys = pa.array(
            ngram_ids * len(words.distinct) + words.codes[starts + step]
        )
        ngram_ids = ngram_keys.dictionary_encode().indices.to_numpy().astype(np.int64)
    repeated_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    is_repeated = np.zeros(len(rows), bool)
    is_repeated[repeated_starts[:, None] + np.arange(3)] = True
    return row_sums(is_repeated, words.offsets)
