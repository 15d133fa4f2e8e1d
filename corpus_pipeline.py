"""Pipeline that turns raw documents into a tokenized training mixture.

Each stage consumes the full output of the previous one. All but the last preserve their input columns,
regardless of column names. Empty input produces empty output, and long texts are never truncated.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from airloom.llm.documents import unique_column_name
from airloom.llm.exact_duplicates import drop_exact_duplicates
from airloom.llm.language import LanguageModel
from airloom.llm.near_duplicates import drop_near_duplicates
from airloom.llm.queries import load_piece_model, read_table, build_training_mix
from airloom.workspace import materialize_result


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents confidently classified as one of the languages in the corpus's own ``lang`` labels.

    Null, empty and letterless texts are dropped, as are all rows if none has a label. Rows without a label or an
    id are classified like any other, and duplicate rows are all kept or all dropped.
    """
    return LanguageModel.fit(docs).keep_recognised(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the row with the lowest id.

    Null texts are treated as empty, null ids sort last, and only one of any tied or duplicate rows is kept.
    """
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest id in each cluster of near-duplicates, linked by 80% five-word shingle similarity.

    Null and wordless texts never match, null ids sort last, and only one of any tied or duplicate rows is kept.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample documents to match the source weights, and interleave the sources within each file.

    Null and wordless texts are dropped, null counts as its own source, and duplicate rows are separate documents.
    """
    position_col = unique_column_name(docs, "position")
    return (
        build_training_mix(docs)
        .documents(position_col)
        .sortWithinPartitions(position_col)
        .drop(position_col)
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, ``n_tokens`` and ``round_trip``, overwriting any columns with those names.

    Null text yields null token ids and empty text yields an empty array. Duplicate rows are preserved.
    """
    return load_piece_model().encode(docs).drop("text")


STAGES = [
    ("language_id", identify_languages),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("mix_sources", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the session's shared directory.

    A stage's scratch tables are deleted as soon as its result is written.
    """
    docs = read_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_result(spark, partial(stage, spark, docs, sf_dir))
    return docs
