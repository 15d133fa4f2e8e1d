"""SentencePiece encoding and decoding. Encoding is a Viterbi pass driven by an Aho-Corasick automaton.

At each position in a word, the automaton's output links list the pieces that end there, and each one relaxes the
best score for that position. This is sufficient for a unigram vocabulary. In a BPE vocabulary the scores are merge
ranks, and maximizing their sum does not give the segmentation the language model was trained on. In that
segmentation, every adjacent pair of pieces is also what BPE produces from the pair's characters alone (Berglund and
van der Merwe 2023). The pass therefore allows only those transitions, which reproduces the model's token ids.
"""

from __future__ import annotations

import math
from array import array
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, lru_cache
from itertools import groupby, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, isnotnull, make_valid_utf8, when

from airloom.llm.texts import (
    Tokens,
    split_bytes,
    flatten_bytes,
    lengths_to_offsets,
    with_text_columns,
)
from airloom.session import broadcast_model

# Limits for the per-worker word and transition caches.
_MAX_CACHE_SIZE = 1 << 18
_MAX_CACHED_WORD_LENGTH = 64
_DECODE_BATCH_ROWS = 256

_SPACE_MARK = "▁"
_CONTINUATION_BYTES = slice(0x80, 0xC0)
_START = -1


@dataclass(frozen=True)
class PieceModel:
    """A vocabulary with byte fallback. ``pieces`` maps text to id and score, and ``spellings`` maps ids to bytes."""

    pieces: dict[str, tuple[int, float]]
    byte_ids: tuple[int, ...]
    spellings: tuple[bytes, ...]
    by_merges: bool

    @classmethod
    def load(cls, path: str) -> PieceModel:
        """Load a ``.model`` file. Raises ``ValueError`` if the model is lossy or has pieces that span words."""
        processor = sentencepiece.SentencePieceProcessor(model_file=str(path))
        pieces, byte_ids, id_to_bytes = {}, {}, []
        for token_id in range(processor.vocab_size()):
            piece, piece_bytes = (
                processor.id_to_piece(token_id).replace(_SPACE_MARK, " "),
                b"",
            )
            if processor.is_byte(token_id):
                piece_bytes = bytes([int(piece[1:-1], 16)])
                byte_ids[piece_bytes[0]] = token_id
            elif not (
                processor.is_control(token_id)
                or processor.is_unknown(token_id)
                or processor.is_unused(token_id)
            ):
                pieces[piece], piece_bytes = (
                    token_id,
                    processor.get_score(token_id),
                ), piece.encode()
            id_to_bytes.append(piece_bytes)
        probe = " Aﬁ  \n"
        is_lossless = (
            len(byte_ids) == 256
            and processor.normalize(probe).replace(_SPACE_MARK, " ") == f" {probe}"
        )
        if not is_lossless or any(" " in piece.lstrip(" ") for piece in pieces):
            raise ValueError(
                f"{path} must have byte fallback, leave text as it is, and keep pieces within words."
            )
        is_bpe = all(score.is_integer() for _, score in pieces.values())
        return cls(
            pieces,
            tuple(byte_ids[value] for value in range(256)),
            tuple(id_to_bytes),
            is_bpe,
        )

    def encode(self, docs: DataFrame) -> DataFrame:
        """Add ``token_ids``, ``n_tokens`` and ``round_trip``, which is true if the ids decode to exactly the text.

        Out-of-vocabulary characters fall back to bytes. So does U+2581, which would otherwise decode as a space.
        Null text gets null ids, empty text gets an empty array, and both have 0 tokens. Long texts and words are
        not truncated. Ties between segmentations go to the one with the longer last piece. Duplicate rows get the
        same ids, and empty input returns no rows. Other columns pass through, including nulls, unless their names
        collide with an output column.
        """
        codec_bc = broadcast_model(docs.sparkSession, _Codec(self))
        schema = "token_ids array<int>, n_tokens long, round_trip boolean"
        return with_text_columns(
            docs, lambda texts: codec_bc.value.encode_and_verify(texts), schema
        )

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Add or replace ``decoded``: the text decoded from ``token_ids``, or null if the array is null.

        Null, special and out-of-vocabulary ids are skipped. Invalid UTF-8 is replaced with U+FFFD.
        """
        codec_bc = broadcast_model(encoded.sparkSession, _Codec(self))

        @arrow_udf("binary")
        def decode_ids(ids: pa.Array) -> pa.Array:
            starts = range(0, len(ids), _DECODE_BATCH_ROWS)
            batches = [
                codec_bc.value.decode(ids.slice(start, _DECODE_BATCH_ROWS))
                for start in starts
            ]
            return (
                pa.chunked_array(batches, pa.large_binary())
                .combine_chunks()
                .cast(pa.binary())
            )

        text = make_valid_utf8(decode_ids("token_ids").cast("string"))
        return encoded.withColumn("decoded", when(isnotnull("token_ids"), text))


class _TransitionCache(dict):
    """A lazily populated cache of whether one piece may follow another, keyed by ``row(token_id) + previous_id``."""

    def __init__(self, model: PieceModel):
        self.model = model
        self.width = len(model.spellings) + 1

    def row(self, token_id: int) -> int:
        return token_id * self.width - _START

    def __missing__(self, key: int) -> bool:
        if len(self) >= _MAX_CACHE_SIZE:
            self.clear()
        token_id = key // self.width
        pair = [
            self.model.spellings[i].decode()
            for i in (key - self.row(token_id), token_id)
            if i != _START
        ]
        return self.setdefault(
            key, not self.model.by_merges or self._merged("".join(pair)) == pair
        )

    def _merged(self, text: str) -> list[str]:
        """Apply BPE merges to ``text``, highest score first and leftmost on ties, and return the resulting pieces."""
        pieces, symbols = self.model.pieces, list(text)
        while merges := [
            (-pieces[a + b][1], pos)
            for pos, (a, b) in enumerate(pairwise(symbols))
            if a + b in pieces
        ]:
            pos = min(merges)[1]
            symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
        return symbols


class _Codec:
    """The encoder and decoder for one Python worker. Its automaton and caches are built lazily on first use."""

    def __init__(self, model: PieceModel):
        self.model = model

    def encode_and_verify(self, texts: pa.Array) -> list:
        words = self._words(texts)
        encode_cached = self._remembered_ids
        packed_ids = [
            (
                encode_cached(word)
                if len(word) <= _MAX_CACHED_WORD_LENGTH
                else self._packed_ids(word)
            )
            for word in words.distinct.to_numpy(zero_copy_only=False)
        ]
        data, word_offsets = flatten_bytes(
            pa.array(packed_ids, pa.large_binary()).take(words.codes)
        )
        offsets = (word_offsets[words.offsets] // 4).astype(np.int32)
        ids = pa.ListArray.from_arrays(
            offsets, data.view(np.int32), mask=texts.is_null()
        )
        return [
            ids,
            np.diff(offsets),
            pc.equal(self.decode(ids), split_bytes(*flatten_bytes(texts))),
        ]

    def decode(self, ids: pa.Array) -> pa.Array:
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        empty_id = len(self.model.spellings)
        data, offsets = flatten_bytes(
            self._spellings.take(
                np.where(flat_ids < 0, empty_id, np.minimum(flat_ids, empty_id))
            )
        )
        decoded = split_bytes(
            data,
            offsets[lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())],
        )
        return pc.if_else(
            pc.starts_with(decoded, " "),
            pc.binary_replace_slice(decoded, 0, 1, ""),
            decoded,
        )

    def _words(self, texts: pa.Array) -> Tokens:
        """Pre-tokenize: prepend the space the model expects, then split at every boundary that no piece can span."""
        data, offsets = flatten_bytes(texts)
        non_empty = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][non_empty], ord(" "))
        offsets = offsets + lengths_to_offsets(non_empty)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._separable[data[:-1], data[1:]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return Tokens.of(
            split_bytes(data, boundaries), np.searchsorted(boundaries, offsets)
        )

    def _packed_ids(self, word: bytes) -> bytes:
        text = word.decode(errors="surrogateescape")
        ids = array("i")
        if self._alphabet.issuperset(text):
            return self._best_split(text).tobytes()
        for in_vocab, characters in groupby(text, self._alphabet.__contains__):
            segment = "".join(characters)
            fallback_ids = (
                self.model.byte_ids[value]
                for value in segment.encode(errors="surrogateescape")
            )
            ids.extend(self._best_split(segment) if in_vocab else fallback_ids)
        return ids.tobytes()

    def _best_split(self, text: str) -> array:
        """Return the token ids of the Viterbi segmentation of ``text``.

        ``best_scores`` and ``last_ids`` hold the score and last piece of the best segmentation ending at each
        character. An extra entry at index -1 represents the empty prefix.
        """
        best_scores = [-math.inf] * len(text) + [0.0]
        last_ids = [_START] * (len(text) + 1)
        transitions = self._transitions
        for end, (token_id, length, score, row_offset) in self._automaton.iter(text):
            path_score = best_scores[end - length] + score
            if (
                path_score > best_scores[end]
                and transitions[row_offset + last_ids[end - length]]
            ):
                best_scores[end] = path_score
                last_ids[end] = token_id
        ids = array("i")
        end = len(text) - 1
        lengths = self._lengths
        while end >= 0:
            ids.append(last_ids[end])
            end -= lengths[last_ids[end]]
        return ids[::-1]

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for piece, (token_id, score) in self.model.pieces.items():
            edge_weight = 0.0 if self.model.by_merges else score
            automaton.add_word(
                piece,
                (token_id, len(piece), edge_weight, self._transitions.row(token_id)),
            )
        automaton.make_automaton()
        return automaton

    @cached_property
    def _transitions(self) -> _TransitionCache:
        return _TransitionCache(self.model)

    @cached_property
    def _alphabet(self) -> frozenset[str]:
        return frozenset(piece for piece in self.model.pieces if len(piece) == 1)

    @cached_property
    def _lengths(self) -> dict[int, int]:
        return {
            token_id: len(piece) for piece, (token_id, _) in self.model.pieces.items()
        }

    @cached_property
    def _spellings(self) -> pa.Array:
        return pa.array([*self.model.spellings, b""], pa.large_binary())

    @cached_property
    def _separable(self) -> np.ndarray:
        """A byte-pair lookup table: true if the second byte starts a character and no piece contains the pair."""
        separable = np.ones((256, 256), bool)
        separable[:, _CONTINUATION_BYTES] = False
        for pair in {
            pair for piece in self.model.pieces for pair in pairwise(piece.encode())
        }:
            separable[pair] = False
        return separable

    @cached_property
    def _remembered_ids(self) -> Callable[[bytes], bytes]:
        return lru_cache(_MAX_CACHE_SIZE)(self._packed_ids)
