"""Flat-array text utilities for vectorized kernels that run on executors. Null texts are treated as empty."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airloom.llm.documents import unique_column_name

# Bytes of text per kernel call. A kernel's intermediate arrays are tens of times larger.
CHUNK_BYTES = 1 << 20

# Sentinel byte that never occurs in UTF-8. Used as left padding and as the end-of-text marker.
BOUNDARY_BYTE = 0xFF

WHITESPACE = b" \t\n\v\f\r"


def byte_lookup_table(members: bytes) -> np.ndarray:
    """Return a boolean lookup table, indexed by byte value, that is true for the bytes in ``members``."""
    return np.isin(np.arange(256), list(members))


def chunks(
    texts: pa.Array | pa.ChunkedArray, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.Array]:
    """Yield consecutive slices of about ``chunk_bytes`` bytes each, without splitting any text."""
    for array in texts.chunks if isinstance(texts, pa.ChunkedArray) else [texts]:
        chunk_ids = (
            np.cumsum(pc.binary_length(array).fill_null(0).to_numpy(), dtype=np.int64)
            // chunk_bytes
        )
        for start, end in pairwise(
            [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)), len(array)]
        ):
            yield array[start:end]


def with_text_columns(
    docs: DataFrame, kernel: Callable[[pa.Array], Sequence], schema: str
) -> DataFrame:
    """Add or replace the columns in ``schema`` by applying ``kernel`` to each chunk of texts."""
    output_schema = StructType.fromDDL(schema)
    row_type = pa.struct(to_arrow_schema(output_schema))

    @arrow_udf(output_schema)
    def apply_kernel(texts: pa.Array) -> pa.Array:
        results = [
            pa.StructArray.from_arrays(kernel(chunk), output_schema.names).cast(
                row_type
            )
            for chunk in chunks(texts)
        ]
        return pa.chunked_array(results, row_type).combine_chunks()

    # Mark the UDF nondeterministic so that filtering on its output does not evaluate the kernel twice.
    temp_col = unique_column_name(docs, "computed")
    with_struct = docs.withColumn(temp_col, apply_kernel.asNondeterministic()("text"))
    return with_struct.withColumns(
        {name: col(temp_col)[name] for name in output_schema.names}
    ).drop(temp_col)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row's slice of ``values``, as delimited by ``offsets``. Empty rows sum to 0."""
    sums = np.zeros(len(offsets) - 1, np.result_type(values, np.int64))
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the texts, and their start offsets followed by the final end offset."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data_buffer = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(binary) + 1, 8 * binary.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return the slices of ``data`` between consecutive offsets as a zero-copy binary array."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


@dataclass(frozen=True)
class Tokens:
    """Dictionary-encoded tokens: ``codes`` index into ``distinct``, and text ``i`` starts at ``offsets[i]``."""

    codes: np.ndarray
    distinct: pa.Array
    offsets: np.ndarray

    @classmethod
    def of(
        cls, values: pa.Array, offsets: np.ndarray, mask: np.ndarray | None = None
    ) -> Tokens:
        if mask is not None:
            values = values.filter(mask)
            offsets = lengths_to_offsets(row_sums(mask, offsets))
        encoded = values.dictionary_encode()
        return cls(
            encoded.indices.to_numpy().astype(np.int64), encoded.dictionary, offsets
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def rows(self) -> np.ndarray:
        """The row index of the text that each token belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    def totals(self, values_by_code: np.ndarray) -> np.ndarray:
        """Sum the token values of each text, given one value per distinct token."""
        return row_sums(values_by_code[self.codes], self.offsets)

    def hashes(self) -> np.ndarray:
        """Return each token's 64-bit hash. Unlike codes, hashes are stable across chunks."""
        token_bytes = self.distinct.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, token_bytes), np.uint64, len(token_bytes)
        )[self.codes]


def extend_hashes(prefix_hashes: np.ndarray, token_hashes: np.ndarray) -> np.ndarray:
    """Compute n-gram hashes by combining the hash of each prefix with the hash of the final token."""
    mixed = prefix_hashes * np.uint64(0x9E3779B97F4A7C15)
    return (mixed ^ (mixed >> np.uint64(32))) + token_hashes


def split_words(texts: pa.Array) -> Tokens:
    """Tokenize texts on ASCII whitespace, dropping empty tokens."""
    parts = pc.ascii_split_whitespace(texts.fill_null(""))
    return Tokens.of(
        parts.values,
        parts.offsets.to_numpy(),
        pc.binary_length(parts.values).to_numpy() > 0,
    )


def ngram_mask(order: int) -> int:
    """Return the bitmask that selects the current byte and the ``order`` preceding bytes of a packed n-gram."""
    return (1 << 8 * (order + 1)) - 1


def byte_ngrams(texts: pa.Array, order: int, with_end: bool = False) -> Tokens:
    """Pack each byte and the ``order`` bytes before it into one integer, with the current byte least significant.

    Contexts never cross text boundaries. ``with_end`` appends one ``BOUNDARY_BYTE`` to each text.
    """
    data, offsets = flatten_bytes(texts)
    if with_end:
        data = np.insert(data, offsets[1:], BOUNDARY_BYTE)
        offsets = offsets + np.arange(len(offsets))
    padded = np.concatenate([np.full(8, BOUNDARY_BYTE, np.uint8), data])
    ngrams = np.ndarray(len(data), ">i8", padded, offset=1, strides=1) & ngram_mask(
        order
    )
    for position in range(order):
        indices_to_pad = offsets[:-1][np.diff(offsets) > position] + position
        ngrams[indices_to_pad] |= ngram_mask(order) ^ ngram_mask(position)
    return Tokens.of(pa.array(ngrams), offsets)
