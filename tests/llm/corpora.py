"""Small test corpora. All texts are synthetic."""

import random
import re
import string

from airloom.workspace import create_small_table

SCHEMA = "doc_id long, text string, lang string, source string"

SYLLABLES = {
    "en": "th er on an ing wh ou ea st ly".split(),
    "de": "sch ung ein ge ch keit ü ß tz ver".split(),
    "fr": "eau oi é que ment è le ç eux ai".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "word",
    "Two words",
    "two  WORDS\n",
    "École ÉCOLE école",
    "no\u00a0break\u2003or\x1cother\x85space",
    "nul\x00and 😀 beyond the basic plane 漢字",
    "a b c a b c a b c\n\na b c a b c a b c\n \n ",
    "x" * 70_000,
]

# Names that operators use for output and temporary columns.
CONFLICTING_COLUMNS = "key place row size shard slot position score kept spans computed rule node block token_ids".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def generate_text(seed: int, n_words: int, lang: str = "en") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
        for _ in range(n_words)
    )


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for idx in rng.sample(range(len(words)), n_edits):
        words[idx] = f"edit{rng.randrange(4)}"
    return " ".join(words)


def documents(spark, rows):
    """Create a multi-partition DataFrame from texts, or from tuples that start with an id and a text."""
    tuples = (
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    )
    return create_small_table(
        spark, [(*row, None, None)[:4] for row in tuples], SCHEMA
    ).repartition(3)


def add_conflicting_columns(df):
    return df.selectExpr(
        "*",
        *(f"map('was', '{name}') AS {name}" for name in CONFLICTING_COLUMNS),
        "1 AS `a.b`",
    )


def collect_by_id(df, key: str = "doc_id") -> dict:
    return {row[key]: row for row in df.collect()}
