"""Tests for PII detection and redaction. All addresses, numbers and keys are synthetic."""

import hashlib
import random
import re

import pytest

from airloom.llm.personal_data import SpanModel
from airloom.llm.queries import personal_data_report, read_table
from airloom.workspace import create_small_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tests.support import get_executed_plan, rows

ANNOTATED_SCHEMA = (
    "text string, spans array<struct<kind: string, start: int, end: int>>"
)


def extract_digits(value):
    return [int(character) for character in value if character.isdigit()]


def passes_luhn(value):
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(extract_digits(value)[::-1])
        )
        % 10
        == 0
    )


PII_VALIDATORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: all(int(part) <= 255 for part in value.split(".")),
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 12 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_report(doc_id, text):
    matches = sorted(
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, (pattern, is_valid)) in enumerate(PII_VALIDATORS.items())
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    )
    serialized_spans = ",".join(span for _, _, span in matches)
    counts = (
        sum(match_rank == rank for _, match_rank, _ in matches)
        for rank in range(len(PII_VALIDATORS))
    )
    return (
        doc_id,
        *counts,
        hashlib.sha256(serialized_spans.encode()).hexdigest(),
        serialized_spans,
    )


def generate_examples(seeds):
    """Yield annotated texts in which the same value format may or may not be PII, depending on the preceding text."""
    cases = [
        ("phone", "call ", "###-###-####"),
        (None, "order ", "###-###-####"),
        ("ssn", "", "###-##-####"),
        (None, "", "20##-0#-1#"),
        ("secret", "token = ", "a#b#" * 8),
        (None, "commit ", "a#b#" * 8),
    ]
    for seed in seeds:
        rng = random.Random(seed)
        kind, cue, template = cases[seed % len(cases)]
        prefix, value = f"{generate_text(seed, 8, 'fr')} {cue}", re.sub(
            "#", lambda _: str(rng.randrange(10)), template
        )
        spans = (
            [{"kind": kind, "start": len(prefix), "end": len(prefix + value)}]
            if kind
            else []
        )
        yield f"{prefix}{value} {generate_text(-seed, 4)}", spans


@pytest.fixture(scope="module")
def model(spark):
    return SpanModel.fit(
        create_small_table(
            spark, [*generate_examples(range(900)), (None, None)], ANNOTATED_SCHEMA
        ),
        n_trees=6,
    )


def test_rule_based_spans_match_regex_reference(spark, tiny_dir):
    rng = random.Random(0)
    fragments = [
        *"0123456789" * 3,
        *"...@@+ - ()_a😀\n",
        "4111 1111 1111 1111",
        "10.0.0.255",
        "+33 1 23 45 67",
        "a@b.c",
    ]
    edge_cases = [
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "256.1.1.1.1",
        "0000000000001.2.3.4",
        "+4111111111111111@x.y",
    ]
    texts = [row.text for row in read_table(spark, tiny_dir).collect()]
    texts += [
        *EDGE_CASE_TEXTS[:-1],
        *edge_cases,
        *("".join(rng.choices(fragments, k=60)) for _ in range(600)),
    ]
    report = personal_data_report(
        documents(spark, texts), create_small_table(spark, [], ANNOTATED_SCHEMA)
    )
    assert rows(report) == [reference_report(*row) for row in enumerate(texts)]


def test_distinguishes_held_out_pii_from_hard_negatives(spark, model):
    held_out = list(generate_examples(range(1000, 1300)))
    results = collect_by_id(
        model.find(documents(spark, [text for text, _ in held_out]))
    )
    is_correct = [
        [span[:3] for span in results[doc_id].spans]
        == [tuple(span.values()) for span in spans]
        for doc_id, (_, spans) in enumerate(held_out)
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)
    assert (
        model.thresholds.keys() == {"phone", "ssn", "secret"}
        and min(model.thresholds.values()) >= 0.5
    )


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark, model):
    expected = {
        "\ufeff😀 a@b.org, é 1.2.3.4\ufeff!": "\ufeff😀 [EMAIL], é [IP]\ufeff!",
        "to 1.2.3.4@host.org or +1 212-555-0100": "to [EMAIL] or [PHONE]",
        "then call 212-555-0100 about order 212-555-0100 now": "then call [PHONE] about order 212-555-0100 now",
        "nothing here": "nothing here",
        "": "",
        None: None,
    }
    redacted_df = model.redact(documents(spark, expected))
    assert dict(redacted_df.select("text", "redacted").collect()) == expected


def test_long_runs_and_many_spans_avoid_quadratic_runtime(spark, model):
    texts = [
        "7" * 300_000,
        "1 " * 100_000,
        f"{'a' * 300_000} @",
        f"a@b{'.c' * 100_000}",
        "é 10.0.0.1 " * 20_000,
    ]
    result_df = model.redact(documents(spark, texts)).selectExpr(
        "doc_id", "size(spans)", "length(redacted)"
    )
    assert rows(result_df) == [
        (0, 0, 300_000),
        (1, 0, 200_000),
        (2, 0, 300_002),
        (3, 1, 7),
        (4, 20_000, 140_000),
    ]


def test_handles_null_ids_duplicate_rows_conflicting_columns_and_empty_input(
    spark, model
):
    docs = add_conflicting_columns(
        documents(spark, [(None, "a@b.org")] * 2)
    ).selectExpr("*", "1 AS s", "2 AS x", "3 AS value")
    redacted_df = model.redact(docs).selectExpr(
        "doc_id", "redacted", "size(spans)", "x"
    )
    assert rows(redacted_df) == [(None, "[EMAIL]", 1, 2)] * 2
    assert model.redact(documents(spark, [])).collect() == []


def test_detection_plan_has_no_python_udf_or_shuffle(spark, tiny_dir, model):
    plan = get_executed_plan(model.find(read_table(spark, tiny_dir)))
    assert (
        not re.search("Python|Arrow|Pandas|Exchange|UDF", plan)
        and plan.count("RLIKE(text") == 1
    )
