import re

import pytest

import corpus_pipeline
from airloom.llm.documents import document_key, fetch_documents
from airloom.llm.queries import load_piece_model, read_table
from airloom.workspace import materialize
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    generate_text,
    add_conflicting_columns,
)
from tests.support import get_executed_plan, setting


def test_each_stage_processes_previous_stage_output(spark):
    clean = [
        (n, generate_text(n, 200, lang), lang, f"source{n % 4}")
        for n, lang in enumerate(["en", "de"] * 20)
    ]
    unlabelled = [
        (None, generate_text(50, 200), None, None),
        (51, generate_text(51, 9_000), None, "long"),
    ]
    unclassifiable = [
        (60, None, "en", "source0"),
        (61, "", "en", None),
        (62, "12 34", None, None),
    ]
    exact_duplicates = [clean[0], (70, clean[1][1].replace(" ", "\n"), "de", "source0")]
    near_duplicates = [(80, apply_random_edits(clean[2][1], 0, 2), "en", "source0")]
    docs = add_conflicting_columns(
        documents(
            spark,
            clean + unlabelled + unclassifiable + exact_duplicates + near_duplicates,
        )
    )

    results = [docs]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], "")))
    classified_ids, exact_dedup_ids, near_dedup_ids, mixed_ids, encoded_ids = (
        sorted(str(row.doc_id) for row in result.select("doc_id").collect())
        for result in results[1:]
    )

    def get_ids(*tables):
        return sorted(str(row[0]) for table in tables for row in table)

    assert classified_ids == get_ids(
        clean, unlabelled, exact_duplicates, near_duplicates
    )
    assert (exact_dedup_ids, near_dedup_ids) == (
        get_ids(clean, unlabelled, near_duplicates),
        get_ids(clean, unlabelled),
    )
    assert (
        encoded_ids == mixed_ids
        and set(mixed_ids) <= set(near_dedup_ids)
        and max(map(mixed_ids.count, mixed_ids)) == 2
    )
    assert all(result.dtypes == docs.dtypes for result in results[:-1])


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_empty_input_returns_empty_output(spark, stage):
    assert stage(spark, documents(spark, []), "").collect() == []


def test_pipeline_output_decodes_to_original_texts(spark, tiny_dir):
    decoded = (
        load_piece_model()
        .decode(corpus_pipeline.run(spark, tiny_dir))
        .join(read_table(spark, tiny_dir), "doc_id")
    )
    assert decoded.count() > 200 and decoded.filter("NOT decoded <=> text").count() == 0


def test_fetch_documents_shuffles_texts_once(spark, tiny_dir):
    docs = read_table(spark, tiny_dir)
    selected_keys = materialize(docs.select(document_key().alias("key")))
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        plan = get_executed_plan(fetch_documents(docs, selected_keys, document_key()))
    assert plan.count("Exchange") == 2 and re.search(
        "WindowGroupLimit.*Partial", plan
    ), plan
