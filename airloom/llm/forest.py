"""An LSH forest of MinHash signatures (Bawa, Condie and Ganesan 2005), stored as sorted tables.

Each tree assigns a shingle set a path of eight one-byte MinHash labels, packed into one integer. Sorting by path makes
the sets in any subtree contiguous, so a tree can be traversed by scanning a sorted table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import posexplode

from airloom.llm.texts import (
    extend_hashes,
    lengths_to_offsets,
    split_words,
    with_text_columns,
)
from airloom.workspace import materialize

FULL_DEPTH = 8


@dataclass(frozen=True)
class LSHForest:
    """Near-duplicate criteria and the LSH forest used to find candidate pairs.

    Two sets with Jaccard similarity ``s`` share a region (a node at ``min_depth``) in some tree with probability
    ``1 - (1 - s ** min_depth) ** trees``. With the defaults, the false negative rate is three pairs per million at
    80% similarity, and much lower above that.
    """

    shingle_words: int = 5
    min_percent: int = 80
    trees: int = 32
    min_depth: int = 5
    leaf_size: int = 8
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            1 <= self.min_depth <= FULL_DEPTH
            and 0 < self.min_percent <= 100
            and self.leaf_size >= 2
        ):
            raise ValueError(
                f"min_depth runs from 1 to {FULL_DEPTH}, min_percent from 1 to 100, leaf_size from 2."
            )

    def with_sketches(self, docs: DataFrame) -> DataFrame:
        """Add each text's distinct shingle count, a 128-bit ``digest`` of its shingle set, and its tree ``paths``."""
        return with_text_columns(
            docs, self._sketch, "n_shingles long, digest binary, paths array<long>"
        )

    def with_shingles(self, docs: DataFrame) -> DataFrame:
        """Add a ``shingles`` column containing each text's full shingle set as 64-bit hashes."""

        def compute_shingles(texts: pa.Array) -> list[pa.Array]:
            return [
                pa.array(
                    [shingles.view(np.int64) for shingles in self._sets(texts)],
                    pa.list_(pa.int64()),
                )
            ]

        return with_text_columns(docs, compute_shingles, "shingles array<long>")

    def search(self, sketches: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return candidate pairs ``(node, other, depth)`` and overflow region members ``(tree, region, node)``.

        In each tree, a set's candidates are the adjacent sets in sort order and the sets in its leaf: the shallowest
        node at or below ``min_depth`` with at most ``leaf_size`` sets. A region that fits in one leaf is therefore
        searched exhaustively. All other regions, and those at a batch boundary, are reported as overflow regions.
        Range partitioning splits large regions across tasks.
        """
        sort_cols = ["tree", "path", "node"]
        entries = sketches.select(
            "node", "n_shingles", posexplode("paths").alias("tree", "path")
        )
        ordered = entries.repartitionByRange(*sort_cols).sortWithinPartitions(
            *sort_cols
        )
        hits = materialize(
            ordered.mapInArrow(
                self._walk, "node long, other long, depth long, tree int, region long"
            )
        )
        candidate_pairs = hits.filter("other IS NOT NULL").select(
            "node", "other", "depth"
        )
        return candidate_pairs, hits.filter("other IS NULL").select(
            "tree", "region", "node"
        )

    def _sets(self, texts: pa.Array) -> list[np.ndarray]:
        words = split_words(pc.ascii_lower(texts))
        hashes, rows = words.hashes(), words.rows
        shingles = hashes.copy()
        for step in range(1, self.shingle_words):
            extended = extend_hashes(shingles[:-step], hashes[step:])
            np.copyto(shingles[:-step], extended, where=rows[:-step] == rows[step:])
        counts = np.maximum(words.lengths - self.shingle_words + 1, words.lengths > 0)
        sorted_shingles = (
            np.sort(shingles[start : start + count])
            for start, count in zip(words.offsets, counts)
        )
        return [
            np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])
            for values in sorted_shingles
        ]

    def _sketch(self, texts: pa.Array) -> list:
        shingle_sets = self._sets(texts)
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        non_empty = np.flatnonzero(sizes)
        values = np.concatenate(shingle_sets).astype(np.uint32) | 1
        starts = lengths_to_offsets(sizes)[non_empty]
        factors = np.random.default_rng(self.seed).integers(
            1 << 32, size=self.trees * FULL_DEPTH, dtype=np.uint32
        )
        minhashes = np.stack(
            [np.minimum.reduceat(values * factor, starts) for factor in factors | 1],
            axis=1,
        )
        labels = np.zeros((len(shingle_sets), len(factors)), np.uint8)
        labels[non_empty] = (minhashes >> 1).astype(np.uint8)
        paths = pa.FixedSizeListArray.from_arrays(
            labels.view(">i8").astype(np.int64).ravel(), self.trees
        )
        return [
            sizes,
            pa.array(
                [
                    xxhash.xxh3_128_digest(shingles.tobytes())
                    for shingles in shingle_sets
                ]
            ),
            paths,
        ]

    def _walk(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            node, size, tree, path = (column.to_numpy() for column in batch.columns)
            shifts = {
                depth: 8 * (FULL_DEPTH - depth) for depth in range(1, FULL_DEPTH + 1)
            }
            diff_bits = path[:-1] ^ path[1:]
            prefix_len = sum((diff_bits >> shift) == 0 for shift in shifts.values()) * (
                tree[:-1] == tree[1:]
            )

            leaf_depth = np.full(len(node), FULL_DEPTH + 1)
            for depth in range(FULL_DEPTH, self.min_depth - 1, -1):
                subtree = lengths_to_offsets(prefix_len < depth)
                leaf_depth[np.bincount(subtree)[subtree] <= self.leaf_size] = depth

            pairs = []
            region = lengths_to_offsets(prefix_len < self.min_depth)
            for offset in range(1, self.leaf_size):
                idx = np.flatnonzero(
                    prefix_len
                    >= (leaf_depth[:-offset] if offset > 1 else self.min_depth)
                )
                smaller, larger = np.sort([size[idx], size[idx + offset]], axis=0)
                idx = idx[100 * smaller >= self.min_percent * larger]
                pairs.append(
                    pa.table(
                        {
                            "node": node[idx],
                            "other": node[idx + offset],
                            "depth": prefix_len[idx],
                        }
                    )
                )
                prefix_len = np.minimum(prefix_len[:-1], prefix_len[1:])

            overflow = (
                (leaf_depth > self.min_depth) | (region == 0) | (region == region[-1])
            )
            members = pa.table(
                {"node": node, "tree": tree, "region": path >> shifts[self.min_depth]}
            ).filter(overflow)
            yield from pa.concat_tables(
                [*pairs, members], promote_options="default"
            ).combine_chunks().to_batches()
