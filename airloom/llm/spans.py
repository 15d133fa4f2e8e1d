"""SQL array expressions that extract candidate PII spans and compute their features.

All expressions are row-local and run in roughly linear time in the text length. Offsets are zero-based code
point positions, and end offsets are exclusive.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from airloom.functions.sql import array_sql, text, double_array_sql

PII_KINDS = ("email", "ip", "card", "phone", "ssn", "iban", "secret")

# Characters of context on each side of a span that are available to its features.
_CONTEXT_CHARS = 32


def bind_variable(name: str, value: str, body: str) -> str:
    """Return SQL that evaluates ``value`` once and binds it to ``name`` within ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def prefix_scan_sql(values: str, combine_fn: str) -> str:
    """Return SQL for a prefix scan with a binary SQL function, using stride doubling to avoid array appends."""
    strides = f"transform(sequence(0, int(log2(size({values}) + 1))), power -> shiftleft(1, power))"
    combined = f"IF(at < stride, total, {combine_fn}(total, totals[at - stride]))"
    return f"aggregate({strides}, {values}, (totals, stride) -> transform(totals, (total, at) -> {combined}))"


def _matches_sql(field: str, pattern: str) -> str:
    return f"(span.{field} RLIKE {text(pattern)})"


def _count_chars_sql(char_class: str) -> str:
    return f"length(regexp_replace(span.value, '[^{char_class}]+', ''))"


_DIGIT_COUNT = _count_chars_sql("0-9")
_LUHN_TERMS = (
    "transform(regexp_extract_all(reverse(span.value), '[0-9]', 0), "
    "(digit, at) -> IF(at % 2 = 0, int(digit), 2 * int(digit) - IF(digit > '4', 9, 0)))"
)
_IS_VALID_CARD = f"IF({_DIGIT_COUNT} BETWEEN 12 AND 19, aggregate({_LUHN_TERMS}, 0, (sum, term) -> sum + term) % 10 = 0, false)"
_IS_VALID_IP = "forall(split(span.value, '[.]'), part -> coalesce(try_cast(part AS int) <= 255, false))"


@dataclass(frozen=True)
class CandidateGenerator:
    """Generates candidate spans from regex matches of ``pattern``.

    ``needs`` is a SQL predicate that prefilters texts. ``proof`` is a SQL predicate that confirms a match as PII.
    """

    kind: str
    pattern: str
    proof: str = "false"
    needs: str = "has_digit"


# Possessive quantifiers and lookbehinds do not change the matches. They prevent long runs from being rescanned
# at every character and from overflowing the stack.
CANDIDATE_GENERATORS = (
    CandidateGenerator(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        proof="true",
        needs="contains(text, '@')",
    ),
    CandidateGenerator("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", proof=_IS_VALID_IP),
    CandidateGenerator("card", r"[0-9](?:[ -]?[0-9])++", proof=_IS_VALID_CARD),
    CandidateGenerator(
        "phone", r"\+[0-9][ ().0-9-]+[0-9]", proof=f"{_DIGIT_COUNT} BETWEEN 9 AND 15"
    ),
    CandidateGenerator(
        "email",
        r"(?<![\w.%+-])[\w.%+-]++ ?[\[(]at[\])] ?[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]++)++",
        needs="contains(text, '[at]') OR contains(text, '(at)')",
    ),
    CandidateGenerator(
        "ip", r"(?<![\w:])\p{XDigit}{1,4}+(?:::?\p{XDigit}{1,4}+){2,7}(?![\w:])"
    ),
    CandidateGenerator(
        "phone",
        r"(?<![0-9])(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ ./-]?)[0-9]{2,}+(?:[ ./-][0-9]{2,}+){0,4}",
    ),
    CandidateGenerator("ssn", r"(?<![0-9])[0-9]{3}[ -][0-9]{2}[ -][0-9]{4}(?![0-9])"),
    CandidateGenerator(
        "iban", r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?"
    ),
    CandidateGenerator("secret", r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])[\w-]{20,}+"),
)

# Context keywords that typically precede PII, and those that precede other kinds of numbers.
_PII_KEYWORDS = "tel|phone|call|mobile|fax|contact|card|visa|ssn|security|iban|account|ip|token|key|secret|password"
_NON_PII_KEYWORDS = "order|invoice|ref|part|serial|tracking|isbn|version|build|commit|checksum|sha|total|date|page"

FEATURES = {
    **{f"is_{kind}": f"span.kind = '{kind}'" for kind in PII_KINDS},
    "length": "length(span.value)",
    "digits": _DIGIT_COUNT,
    "lower_case": _count_chars_sql("a-z"),
    "upper_case": _count_chars_sql("A-Z"),
    "spaces": _count_chars_sql(" "),
    "dots": _count_chars_sql("."),
    "dashes": _count_chars_sql("-"),
    "colons": _count_chars_sql(":"),
    "brackets": _count_chars_sql("()"),
    "first_group": "length(regexp_extract(span.value, '[0-9]+', 0))",
    "leading_zero": _matches_sql("value", r"^\(?0"),
    "hexadecimal": _matches_sql("value", r"^\p{XDigit}++$"),
    "holds_year": _matches_sql("value", r"\b(?:19|20)[0-9]{2}\b"),
    "personal_cue": _matches_sql(
        "before", rf"(?i)(?<![a-z])(?:{_PII_KEYWORDS})(?:\W+\w+){{0,2}}\W*$"
    ),
    "other_cue": _matches_sql(
        "before", rf"(?i)(?<![a-z])(?:{_NON_PII_KEYWORDS})(?:\W+\w+)?\W*$"
    ),
    "assigned": _matches_sql("before", r"""[=:]\s*["']?$"""),
    "glued_before": _matches_sql("before", r"(?:[\w+]|[0-9][ .:/-])\z"),
    "glued_after": _matches_sql("after", r"^(?:[\w@]|[ .:/-][0-9])"),
}

# SQL for the feature vector. Expects a struct named ``span`` to be in scope.
FEATURE_VECTOR = double_array_sql(f"double({feature})" for feature in FEATURES.values())


def _candidate_spans_sql(generator: CandidateGenerator) -> str:
    """Return SQL for a generator's candidate spans.

    Offsets and context are derived from the matches and the gaps between them, to avoid searching the text again.
    """
    pattern = text(generator.pattern)
    span = (
        f"named_struct('kind', '{generator.kind}', 'start', ends[i] - length(value), 'end', ends[i], 'value', value, "
        f"'before', right(gaps[i], {_CONTEXT_CHARS}), 'after', left(gaps[i + 1], {_CONTEXT_CHARS}))"
    )
    spans = bind_variable(
        "ends",
        prefix_scan_sql("steps", "try_add"),
        f"transform(found, (value, i) -> {span})",
    )
    spans = bind_variable(
        "steps",
        "transform(found, (value, i) -> length(gaps[i]) + length(value))",
        spans,
    )
    spans = bind_variable(
        "gaps", f"IF(size(found) > 0, split(text, {pattern}), NULL)", spans
    )
    spans = bind_variable("found", f"regexp_extract_all(text, {pattern}, 0)", spans)
    candidates = f"transform({spans}, span -> named_struct('span', span, 'proven', {generator.proof}))"
    return f"IF({generator.needs}, {candidates}, array())"


def with_candidates(docs: DataFrame, output_col: str) -> DataFrame:
    """Add the candidates from all generators as an array of (``span``, ``proven``) structs. Spans may overlap."""
    candidates = f"concat({', '.join(map(_candidate_spans_sql, CANDIDATE_GENERATORS))})"
    return docs.withColumn(
        output_col, expr(bind_variable("has_digit", "text RLIKE '[0-9]'", candidates))
    )


def format_spans_sql(spans: str) -> str:
    """Return SQL that formats spans as comma-separated ``kind:start:end``, sorted by start, then ``PII_KINDS`` order."""
    kind_rank = f"array_position({array_sql(map(text, PII_KINDS))}, span.kind)"
    sorted_spans = f"sort_array(transform({spans}, span -> struct(span.start, {kind_rank} AS rank, span.end, span.kind)))"
    return f"array_join(transform({sorted_spans}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"
