"""Batch jobs that run the corpus operators over full tables with production settings.

Each job takes a SparkSession and the directory containing the ``documents``, ``labels`` and ``pages`` Parquet tables.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit

from airloom.llm.exact_duplicates import find_exact_duplicates
from airloom.llm.forest import LSHForest
from airloom.llm.language import LanguageModel
from airloom.llm.likelihood import score_texts
from airloom.llm.mixing import MixturePlan, assign_cyclic_weights
from airloom.llm.near_duplicates import find_near_duplicates
from airloom.llm.personal_data import SpanModel
from airloom.llm.pieces import PieceModel
from airloom.llm.quality import QualityModel
from airloom.llm.sharding import assign_shards
from airloom.llm.spans import format_spans_sql
from airloom.llm.url_filter import ALLOW, BLOCK, classify_pages, build_rule_table

NUM_SHARDS = 40
SOURCE_WEIGHTS = (5, 2, 1)
PIECE_MODEL_FILE = "piece_bpe_32k.model"
URL_RULES = {
    "com/": ALLOW,
    "example.com/en/": BLOCK,
    "www.example.com/en/": ALLOW,
    "net/es/": BLOCK,
    "net/fr/": BLOCK,
}

EXACT_DUPLICATE_GROUPS_SQL = r"""
WITH normalised AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS content FROM documents
)
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = min(doc_id) OVER copies AS kept, sha256(content) AS text_sha256
FROM normalised
WINDOW copies AS (PARTITION BY content)
"""


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def build_training_mix(docs: DataFrame) -> MixturePlan:
    """Plan a mixture of 1.5x the corpus word count, with cyclic source weights of 5, 2 and 1 and at most 2 epochs."""
    return MixturePlan.plan(
        docs,
        assign_cyclic_weights(docs, SOURCE_WEIGHTS),
        budget_share=1.5,
        max_epochs=2,
    )


def load_piece_model(tokenizer_dir: str | None = None) -> PieceModel:
    """Load the production tokenizer from ``tokenizer_dir``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return PieceModel.load(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE)
    )


def _in_fold(fold: int, num_folds: int) -> Column:
    """Test fold membership by CRC32 of the id, so other tools can reproduce the split. Null ids are in every fold."""
    return coalesce(crc32(col("doc_id").cast("string")) % num_folds == fold, lit(True))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that share 80% of their two-word shingles, and flag the first in each group."""
    return find_near_duplicates(
        read_table(spark, data_dir), LSHForest(shingle_words=2)
    ).drop("key")


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of 40 shards balanced by byte size, and include a checksum of its text."""
    return assign_shards(
        read_table(spark, data_dir).select("doc_id", "text"), NUM_SHARDS
    ).selectExpr(
        "doc_id",
        "size",
        "crc32(coalesce(text, '')) AS text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
    )


def personal_data_report(docs: DataFrame, annotated_docs: DataFrame) -> DataFrame:
    """Fit a span model on annotated texts, then count, hash and list the PII spans of each document."""
    detected = (
        SpanModel.fit(annotated_docs)
        .find(docs)
        .selectExpr("doc_id", "spans", "filter(spans, s -> s.proven) AS proven")
    )
    counted_kinds = ("email", "ip", "card", "phone")
    return detected.selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(proven, s -> s.kind = '{kind}'))) AS n_{kind}"
            for kind in counted_kinds
        ),
        f"sha2({format_spans_sql('proven')}, 256) AS base_sha256",
        f"{format_spans_sql('spans')} AS spans",
    )


def piece_encoding(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as token ids, and check that they decode back to the original text."""
    encoded = load_piece_model(tokenizer_dir).encode(read_table(spark, data_dir))
    return encoded.select("doc_id", "token_ids", "n_tokens", "round_trip")


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on two thirds of the corpus."""
    docs = read_table(spark, data_dir).withColumn("held_out", _in_fold(1, 3))
    predictions = LanguageModel.fit(docs.filter("NOT held_out")).predict(docs)
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", "bits_per_byte"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to the training mixture."""
    return build_training_mix(read_table(spark, data_dir)).report()


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with models trained on 90% of the corpus."""
    return score_texts(read_table(spark, data_dir), _in_fold(0, 10)).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "bits_per_byte",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the URL rules, falling back to its host's link-based scores."""
    return classify_pages(
        read_table(spark, data_dir, "pages"), build_rule_table(spark, URL_RULES)
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that are identical after whitespace normalization, and flag the first in each group."""
    return find_exact_duplicates(read_table(spark, data_dir)).drop("key")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag as kept the documents that pass the base rules and resemble those labeled high quality and non-toxic.

    The decision uses a text's mean log ratio, so a few toxic words in otherwise good text do not get it rejected.
    """
    docs = read_table(spark, data_dir).select("doc_id", "text")
    trusted_docs = read_table(spark, data_dir, "labels").filter(
        "quality = 1 AND NOT toxic <=> 1"
    )
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return (
        QualityModel.fit(docs, trusted_docs)
        .judge(docs)
        .select("doc_id", *metric_cols, "base_failed", "kept", "log_ratio")
    )
