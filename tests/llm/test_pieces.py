import os
import random

import pytest
import sentencepiece

from airloom.llm.pieces import PieceModel
from airloom.llm.queries import (
    PIECE_MODEL_FILE,
    piece_encoding,
    load_piece_model,
    read_table,
)
from airloom.workspace import create_small_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tests.support import rows


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE)
    )


def test_piece_encoding_matches_sentencepiece(spark, tiny_dir, library):
    texts = rows(read_table(spark, tiny_dir).select("doc_id", "text"))
    expected = [
        (doc_id, ids := library.encode(text), len(ids), True) for doc_id, text in texts
    ]
    assert rows(piece_encoding(spark, tiny_dir), "doc_id") == expected


def test_edge_case_texts_match_sentencepiece_and_round_trip(spark, library):
    rng, model = random.Random(0), load_piece_model()
    fragments = [
        *model.pieces,
        *[" ", "   ", "\n", "\r\n", "\t", "=", "aa", "𝔘"] * 2000,
    ]
    random_texts = ["".join(rng.choices(fragments, k=40)) for _ in range(400)]
    char_runs = [char * length + "end" for char in " -a" for length in range(1, 50)]
    texts = [
        *EDGE_CASE_TEXTS[1:],
        *random_texts,
        *char_runs,
        "<s> <unk> <0x41>",
        generate_text(0, 250_000),
        generate_text(1, 20_000).replace(" ", ""),
    ]
    for doc_id, row in collect_by_id(
        model.decode(model.encode(documents(spark, texts)))
    ).items():
        assert (row.token_ids, row.decoded, row.round_trip) == (
            library.encode(texts[doc_id]),
            texts[doc_id],
            True,
        )


def test_unigram_model_selects_highest_scoring_segmentation(spark):
    rng = random.Random(1)
    vocab = [" ", "a", "b", "ab", "ba", "aab", "bab", " a", " ba", "abab"]
    pieces = {piece: (256 + i, -rng.uniform(1, 5)) for i, piece in enumerate(vocab)}
    token_bytes = (*(bytes([value]) for value in range(256)), *map(str.encode, vocab))
    model = PieceModel(pieces, tuple(range(256)), token_bytes, by_merges=False)

    def iter_segmentation_scores(suffix):
        if not suffix:
            yield 0.0
        for piece in filter(suffix.startswith, pieces):
            yield from (
                pieces[piece][1] + tail_score
                for tail_score in iter_segmentation_scores(suffix[len(piece) :])
            )

    texts = ["".join(rng.choices("aabb ", k=11)) for _ in range(100)]
    for row in model.encode(documents(spark, texts)).collect():
        score = sum(pieces[vocab[token_id - 256]][1] for token_id in row.token_ids)
        assert row.round_trip and score == pytest.approx(
            max(iter_segmentation_scores(f" {row.text}"))
        )

    tied_model = PieceModel(
        {piece: (pieces[piece][0], -0.5 * len(piece)) for piece in vocab[:4]},
        (),
        token_bytes,
        False,
    )
    assert tied_model.encode(documents(spark, ["ab"])).first().token_ids == [
        pieces[" "][0],
        pieces["ab"][0],
    ]


def test_handles_nulls_duplicate_rows_whitespace_marker_and_conflicting_columns(spark):
    model = load_piece_model()
    docs = add_conflicting_columns(
        documents(spark, [(0, None), (1, ""), (None, "a▁b"), (None, "a▁b")])
    )
    result_df = model.decode(model.encode(docs)).selectExpr(
        "doc_id", "size(token_ids)", "n_tokens", "decoded", "key.was"
    )
    assert rows(result_df) == [(None, 5, 5, "a▁b", "key")] * 2 + [
        (0, None, 0, None, "key"),
        (1, 0, 0, "", "key"),
    ]
    assert model.decode(model.encode(documents(spark, []))).collect() == []


def test_decode_skips_control_and_invalid_ids_and_replaces_malformed_utf8(
    spark, library
):
    model = load_piece_model()
    ids = [1, *library.encode("a b"), None, -1, 10**6, model.byte_ids[0xC3], 2]
    assert (
        model.decode(create_small_table(spark, [(ids,)], "token_ids array<int>"))
        .first()
        .decoded
        == "a b\ufffd"
    )
