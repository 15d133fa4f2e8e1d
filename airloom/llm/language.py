"""Language identification using prediction by partial matching (PPM; Cleary and Witten 1984; Moffat's method C, 1990).

Each language has a tree of byte contexts. A text is assigned to the language whose static tree would compress it
into the fewest bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, octet_length, struct

from airloom.functions.seeded import seeded_uniform
from airloom.llm.texts import byte_ngrams, chunks, ngram_mask, with_text_columns
from airloom.session import broadcast_model
from airloom.workspace import materialize

UNDETERMINED = "und"


def _lookup_keys(
    sorted_keys: np.ndarray, query_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.minimum(np.searchsorted(sorted_keys, query_keys), len(sorted_keys) - 1)
    return indices, sorted_keys[indices] == query_keys


@dataclass(frozen=True)
class _ContextLevel:
    """Statistics for all contexts of one length and the bytes that follow them.

    ``escapes`` is the number of distinct bytes seen after each context. ``excluded`` is the total count of those
    bytes in the next shorter context, where they are excluded after an escape.
    """

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    escapes: np.ndarray
    excluded: np.ndarray


@dataclass(frozen=True)
class ContextTree:
    """PPM statistics for one language, with levels ordered from the empty context to the longest."""

    levels: tuple[_ContextLevel, ...]

    @classmethod
    def of(
        cls, longest_ngrams: np.ndarray, longest_counts: np.ndarray, order: int
    ) -> ContextTree:
        levels = []
        for length in range(order + 1):
            ngrams, ngram_idx = np.unique(
                longest_ngrams & ngram_mask(length), return_inverse=True
            )
            counts = np.bincount(ngram_idx, longest_counts)
            contexts, context_idx, escapes = np.unique(
                ngrams >> 8, return_inverse=True, return_counts=True
            )
            excluded = escapes
            if levels:
                suffix_idx = np.searchsorted(
                    levels[-1].grams, ngrams & ngram_mask(length - 1)
                )
                excluded = np.bincount(context_idx, levels[-1].counts[suffix_idx])
            levels.append(
                _ContextLevel(
                    ngrams,
                    counts,
                    contexts,
                    np.bincount(context_idx, counts),
                    escapes,
                    excluded,
                )
            )
        return cls(tuple(levels))

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length, in bits, of each n-gram's last byte.

        Escapes to shorter contexts until one has seen the byte, then falls back to a uniform distribution over
        the bytes not yet excluded.
        """
        bits = np.zeros(len(ngrams))
        excluded = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        for length, level in reversed(list(enumerate(self.levels))):
            suffixes = ngrams[pending] & ngram_mask(length)
            context_idx, has_context = _lookup_keys(level.contexts, suffixes >> 8)
            ngram_idx, has_ngram = _lookup_keys(level.grams, suffixes)
            symbol_counts = np.where(
                has_ngram, level.counts[ngram_idx], level.escapes[context_idx]
            )
            total_counts = (
                level.totals[context_idx] + level.escapes[context_idx] - excluded
            )
            bits[pending[has_context]] += np.log2(
                total_counts[has_context] / symbol_counts[has_context]
            )
            pending = pending[~has_ngram]
            excluded = np.where(has_context, level.excluded[context_idx], 0)[~has_ngram]
        bits[pending] += np.log2(256 - excluded)
        return bits


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier with one context tree per language. ASCII is lowercased for training and prediction."""

    order: int
    trees: dict[str, ContextTree]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        order: int = 3,
        sample_bytes: int = 8 << 20,
        max_grams: int = 5_000_000,
        seed: int = 0,
    ) -> LanguageModel:
        """Train on ``text`` and ``lang``, skipping rows that lack either and counting duplicates once.

        A language with more than ``sample_bytes`` of text is downsampled to about that size, using a seeded sample
        of whole documents. The model is broadcast, so exceeding ``max_grams`` entries raises ``ValueError``.
        """
        if not 0 <= order <= 6:
            raise ValueError("order runs from 0 to 6.")
        labelled = docs.filter("lang IS NOT NULL AND text != ''")
        labelled = labelled.select(
            "lang", "text", seeded_uniform(seed, "doc_id", "text").alias("draw")
        )
        sample_rate = greatest(
            sample_bytes / F.sum(octet_length("text")), F.min("draw")
        )
        sample_rates = materialize(
            labelled.groupBy("lang").agg(sample_rate.alias("rate"))
        )
        sample = (
            labelled.join(sample_rates, "lang")
            .filter("draw <= rate")
            .select("lang", "text")
            .distinct()
        )

        def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for lang in batch["lang"].unique():
                    for texts in chunks(
                        batch["text"].filter(pc.equal(batch["lang"], lang))
                    ):
                        ngrams = byte_ngrams(pc.ascii_lower(texts), order)
                        counts = np.bincount(ngrams.codes)
                        yield pa.record_batch(
                            [pa.repeat(lang, len(counts)), ngrams.distinct, counts],
                            column_names,
                        )

        column_names = ["lang", "gram", "n"]
        partial_counts = sample.mapInArrow(
            count_ngrams, "lang string, gram long, n long"
        )
        ngram_counts = materialize(
            partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
        )
        if ngram_counts.count() > max_grams:
            raise ValueError(
                f"The model has over {max_grams} entries. Lower order or sample_bytes."
            )
        table = ngram_counts.toArrow()
        by_lang = {
            lang: table.filter(pc.field("lang") == lang)
            for lang in sorted(table["lang"].unique().to_pylist())
        }
        trees = {
            lang: ContextTree.of(t["gram"].to_numpy(), t["n"].to_numpy(), order)
            for lang, t in by_lang.items()
        }
        return cls(order, trees)

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred``, its posterior probability ``score`` under a uniform prior, and ``bits_per_byte``.

        The prediction depends only on the text, which is never truncated. A text that is null or has no letters
        gets ``und``, a score of 0 and a null code length, as does every text if the model is empty. Ties go to the
        first language by name. Duplicate rows get the same result, and empty input returns no rows. Other columns
        pass through, including nulls, unless their names collide with an output column.
        """
        model_bc = broadcast_model(docs.sparkSession, self)
        schema = "lang_pred string, score double, bits_per_byte double"
        return with_text_columns(
            docs, lambda texts: model_bc.value._identify(texts), schema
        )

    def keep_recognised(
        self, docs: DataFrame, min_score: float = 0.9, max_bits_per_byte: float = 8.0
    ) -> DataFrame:
        """Return, unchanged, the rows whose predicted language meets ``min_score`` and ``max_bits_per_byte``."""
        predictions = self.predict(docs.select(struct("*").alias("row"), "text"))
        is_confident = (col("score") >= min_score) & (
            col("bits_per_byte") <= max_bits_per_byte
        )
        return predictions.filter(
            is_confident & (col("lang_pred") != UNDETERMINED)
        ).select("row.*")

    def _identify(self, texts: pa.Array) -> list:
        if not self.trees:
            return [
                pa.repeat(UNDETERMINED, len(texts)),
                np.zeros(len(texts)),
                pa.nulls(len(texts), pa.float64()),
            ]
        ngrams = byte_ngrams(pc.ascii_lower(texts), self.order)
        bits = np.stack(
            [
                ngrams.totals(tree.code_lengths(ngrams.distinct.to_numpy()))
                for tree in self.trees.values()
            ]
        )
        min_bits = bits.min(axis=0)
        has_letter = (
            pc.match_substring_regex(texts, r"\pL")
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        return [
            pa.array([UNDETERMINED, *self.trees]).take(
                has_letter * (bits.argmin(axis=0) + 1)
            ),
            has_letter / np.exp2(min_bits - bits).sum(axis=0),
            pa.array(min_bits / np.maximum(ngrams.lengths, 1), mask=~has_letter),
        ]
