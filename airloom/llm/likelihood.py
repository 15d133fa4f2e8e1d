"""Log-likelihood scoring of texts with a context-tree model of the corpus and a word unigram baseline."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, log10, when

from airloom.llm.context_weighting import DEPTHS, estimate_ngram_probabilities
from airloom.llm.documents import assign_blocks
from airloom.llm.texts import Tokens, byte_ngrams, chunks, split_words
from airloom.workspace import materialize

BLOCK_BYTES = 32 << 20
WORD_PRIOR = 0.1

# Words and byte n-grams share one table. Word entries have gram = _NO_NGRAM, and n-gram entries have an empty word.
# The entry with both placeholders is the end-of-text token.
_ENTRY_COLUMNS = ["word", "gram"]
_NO_NGRAM = -1
_CHUNK_BYTES = 2 << 20


def score_texts(
    docs: DataFrame, held_out: Column, depth: int = 3, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Train on the rows that are not ``held_out`` and score every row. ASCII letters are lowercased.

    ``score`` is the log10 probability of the text's bytes and end-of-text token under context-tree weighting with
    contexts of up to ``depth`` bytes, and ``bits_per_byte`` is the corresponding code length. ``base_score`` is the
    log10 probability of its words and end-of-text token under a smoothed unigram model. ``n_tokens`` counts those
    tokens, ``n_known`` counts the ones seen in training, and ``train_tokens`` is the training set's token count.
    To score one corpus against another, union them and hold out the one to be scored.

    Both models grow with the corpus, so neither is broadcast. Documents are partitioned into blocks of about
    ``block_bytes``, and each block is joined to only the model entries it uses. A frequent word therefore costs
    one row per block, and a heavily duplicated row is spread across all blocks.

    Null text is treated as empty and has only the end-of-text token. Long texts are not truncated. A null
    ``held_out`` is treated as true, ids may be null or non-unique, and each duplicate row is counted and scored.
    With no training rows, every bit has probability 0.5 and ``base_score`` is 0. Empty input returns no rows, and
    other columns are ignored.
    """
    if depth not in DEPTHS:
        raise ValueError(f"depth runs from {DEPTHS[0]} to {DEPTHS[-1]}.")
    corpus = docs.select(
        "doc_id", coalesce(held_out, lit(True)).alias("held_out"), "text"
    )
    partial_counts = corpus.drop("doc_id").mapInArrow(
        partial(_count_partition_entries, depth),
        "word string, gram long, n long, seen long",
    )
    counts = materialize(
        partial_counts.groupBy(*_ENTRY_COLUMNS).agg(
            F.sum("n").alias("n"), F.sum("seen").alias("seen")
        )
    )

    is_word = col("gram") == _NO_NGRAM
    n = col("n")
    size_aggs = (
        F.sum(when(is_word, n)),
        count_if(is_word & (n > 0)),
        F.sum(when(~is_word, col("seen"))),
    )
    train_tokens, vocab_size, corpus_bytes = (
        size or 0 for size in counts.agg(*size_aggs).first()
    )
    word_prob = (n + WORD_PRIOR) / (train_tokens + WORD_PRIOR * (vocab_size + 1))
    word_model = counts.filter(is_word).select(
        *_ENTRY_COLUMNS, log10(word_prob).alias("log10_p"), (n > 0).alias("known")
    )
    ngram_model = estimate_ngram_probabilities(
        counts.filter(~is_word).select("gram", "n"), depth
    )
    model = word_model.union(ngram_model.select(lit(""), "gram", "log10_p", lit(True)))

    n_blocks = max(
        math.ceil(corpus_bytes / block_bytes),
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    blocks = _group_by_block(
        assign_blocks(corpus, n_blocks, max_repeated_bytes=block_bytes // 8), n_blocks
    )

    def list_entries(block: pa.Table) -> pa.Table:
        entries = _count_entries(block["text"], depth).select(_ENTRY_COLUMNS)
        return entries.append_column(
            "block", pa.repeat(block["block"][0], len(entries))
        )

    def score_block(block: pa.Table, block_model: pa.Table) -> pa.Table:
        return _score_block(block, block_model, depth)

    block_models = blocks.applyInArrow(
        list_entries, "word string, gram long, block int"
    ).join(model, _ENTRY_COLUMNS)
    schema = (
        f"{corpus.drop('text').schema.toNullable().toDDL()}, "
        "n_tokens long, n_known long, base_score double, score double, bits_per_byte double"
    )
    scored = blocks.cogroup(_group_by_block(block_models, n_blocks)).applyInArrow(
        score_block, schema
    )
    return scored.withColumn("train_tokens", lit(train_tokens).cast("long"))


def _group_by_block(df: DataFrame, n_blocks: int) -> GroupedData:
    """Group with one block per partition. Hash partitioning would give some tasks several blocks and others none."""
    return df.repartitionById(n_blocks, "block").groupBy("block")


def _tokenize_chunks(
    texts: pa.Array | pa.ChunkedArray, depth: int
) -> Iterator[tuple[Tokens, Tokens]]:
    for chunk in chunks(texts, _CHUNK_BYTES):
        lowercased = pc.ascii_lower(chunk).cast(pa.string())
        words = split_words(lowercased)
        words_with_end = Tokens(
            np.insert(words.codes, words.offsets[1:], len(words.distinct)),
            pa.concat_arrays([words.distinct, pa.array([""])]),
            words.offsets + np.arange(len(words.offsets)),
        )
        yield words_with_end, byte_ngrams(lowercased, depth, with_end=True)


def _count_entries(texts: pa.Array | pa.ChunkedArray, depth: int) -> pa.Table:
    tables = []
    for words, ngrams in _tokenize_chunks(texts, depth):
        ngram_fill = np.full(len(words.distinct), _NO_NGRAM)
        word_fill = pa.repeat("", len(ngrams.distinct))
        tables.append(
            pa.table(
                {
                    "word": words.distinct,
                    "gram": ngram_fill,
                    "n": np.bincount(words.codes),
                }
            )
        )
        tables.append(
            pa.table(
                {
                    "word": word_fill,
                    "gram": ngrams.distinct,
                    "n": np.bincount(ngrams.codes),
                }
            )
        )
    counts = (
        pa.concat_tables(tables)
        .group_by(_ENTRY_COLUMNS, use_threads=False)
        .aggregate([("n", "sum")])
    )
    return counts.rename_columns({"n_sum": "seen"})


def _count_partition_entries(
    depth: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield partial counts of each entry in all rows (``seen``) and in training rows (``n``)."""
    for batch in batches:
        for held_out in batch["held_out"].unique():
            counts = _count_entries(
                batch["text"].filter(pc.equal(batch["held_out"], held_out)), depth
            )
            train_counts = pc.multiply(counts["seen"], int(not held_out.as_py()))
            yield from counts.append_column("n", train_counts).select(
                [*_ENTRY_COLUMNS, "n", "seen"]
            ).to_batches()


def _score_block(block: pa.Table, block_model: pa.Table, depth: int) -> pa.Table:
    is_word = pc.equal(block_model["gram"], _NO_NGRAM)
    word_model, ngram_model = (
        block_model.filter(mask).combine_chunks()
        for mask in (is_word, pc.invert(is_word))
    )
    tables = []
    for words, ngrams in _tokenize_chunks(block["text"], depth):
        word_idx = pc.index_in(words.distinct, word_model["word"])
        score = ngrams.totals(
            ngram_model["log10_p"]
            .take(pc.index_in(ngrams.distinct, ngram_model["gram"]))
            .to_numpy()
        )
        columns = {
            "n_tokens": words.lengths,
            "n_known": words.totals(word_model["known"].take(word_idx).to_numpy()),
            "base_score": words.totals(word_model["log10_p"].take(word_idx).to_numpy()),
            "score": score,
            "bits_per_byte": -score * math.log2(10) / ngrams.lengths,
        }
        tables.append(pa.table(columns))
    return (
        pa.concat_tables(tables)
        .add_column(0, "doc_id", block["doc_id"])
        .add_column(1, "held_out", block["held_out"])
    )
