"""Distributed byte-level context-tree weighting (Willems, Shtarkov and Tjalkens 1995).

Each byte is decomposed into eight binary decisions, identified by their bit prefix. Every decision has its own tree
of byte contexts. A node averages its Krichevsky-Trofimov (KT) estimate and the product of its children's
probabilities, so the root is a mixture over trees of all depths. Bytes are scored with that mixture using fixed counts.

The subtrees under the two most recent context bytes are independent and are fitted on the executors. Only the two
levels above them, of at most 257 x 255 nodes, are collected to the driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from airloom.llm.texts import ngram_mask

_BRANCH_DEPTH = 2

# A branch holds up to 256 ** (depth - 1) n-grams, which limits the supported depth.
DEPTHS = range(_BRANCH_DEPTH, 5)


def _log_gamma(values: np.ndarray) -> np.ndarray:
    distinct, inverse = np.unique(values, return_inverse=True)
    return np.array([math.lgamma(value) for value in distinct])[inverse]


@dataclass(frozen=True)
class _TreeLevel:
    """The nodes at one depth, with their bit counts, weighted log probabilities and KT mixture weights."""

    depth: int
    nodes: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    log_weighted: np.ndarray
    own_share: np.ndarray

    @classmethod
    def above(
        cls,
        depth: int,
        nodes: np.ndarray,
        zeros: np.ndarray,
        ones: np.ndarray,
        log_weighted: np.ndarray | None,
    ) -> _TreeLevel:
        """Aggregate deeper nodes into the level at ``depth``, which is a leaf level if ``log_weighted`` is None."""
        nodes, parent = np.unique(nodes & ngram_mask(depth), return_inverse=True)
        zeros = np.bincount(parent, zeros)
        ones = np.bincount(parent, ones)
        log_kt = (
            _log_gamma(zeros + 0.5)
            + _log_gamma(ones + 0.5)
            - _log_gamma(zeros + ones + 1)
            - math.log(math.pi)
        )
        if log_weighted is None:
            return cls(depth, nodes, zeros, ones, log_kt, np.ones(len(nodes)))
        log_total = np.logaddexp(log_kt, np.bincount(parent, log_weighted))
        return cls(
            depth,
            nodes,
            zeros,
            ones,
            log_total - math.log(2),
            np.exp(log_kt - log_total),
        )

    def up_to(self, depth: int) -> list[_TreeLevel]:
        """Return this level and its ancestors up to ``depth``, deepest first."""
        if depth == self.depth:
            return [self]
        return [
            self,
            *self.above(
                self.depth - 1, self.nodes, self.zeros, self.ones, self.log_weighted
            ).up_to(depth),
        ]

    def mix(
        self, nodes: np.ndarray, bits: np.ndarray, child_probability: np.ndarray
    ) -> np.ndarray:
        """Mix each bit's KT estimate at this depth with its probability from the next deeper level."""
        idx = np.searchsorted(self.nodes, nodes & ngram_mask(self.depth))
        estimate = (np.where(bits, self.ones[idx], self.zeros[idx]) + 0.5) / (
            self.zeros[idx] + self.ones[idx] + 1
        )
        return (
            self.own_share[idx] * estimate
            + (1 - self.own_share[idx]) * child_probability
        )


def _fit_branch(
    branch: pa.Table, depth: int
) -> tuple[np.ndarray, np.ndarray, list[_TreeLevel]]:
    """Return the eight leaf nodes and bits of each n-gram, and the branch's fitted levels.

    A node id encodes a byte context and a binary decision.
    """
    ngrams = branch["gram"].to_numpy()[:, None]
    counts = np.repeat(branch["n"].to_numpy(), 8)
    bit_prefixes = ((ngrams & 0xFF) | 0x100) >> np.arange(7, -1, -1)
    nodes = ((ngrams & ~0xFF) | (bit_prefixes >> 1)).ravel()
    bits = (bit_prefixes & 1).ravel()
    return (
        nodes,
        bits,
        _TreeLevel.above(depth, nodes, counts * (1 - bits), counts * bits, None).up_to(
            _BRANCH_DEPTH
        ),
    )


def estimate_ngram_probabilities(counts: DataFrame, depth: int) -> DataFrame:
    """Estimate ``(gram, log10_p)`` from the training counts ``(gram, n)`` of distinct byte n-grams, including zeros."""
    branches = counts.withColumn(
        "branch", expr(f"(gram & {ngram_mask(_BRANCH_DEPTH)}) >> 8")
    ).groupBy("branch")

    def summarise(branch: pa.Table) -> pa.Table:
        top = _fit_branch(branch, depth)[2][-1]
        parents = top.nodes & ngram_mask(_BRANCH_DEPTH - 1)
        return pa.table(
            {
                "node": parents,
                "zeros": top.zeros,
                "ones": top.ones,
                "log_weighted": top.log_weighted,
            }
        )

    summaries = branches.applyInArrow(
        summarise, "node long, zeros double, ones double, log_weighted double"
    )
    sums = summaries.groupBy("node").sum("zeros", "ones", "log_weighted").toArrow()
    upper_levels = _TreeLevel.above(
        _BRANCH_DEPTH - 1, *(column.to_numpy() for column in sums.columns)
    ).up_to(0)

    def predict(branch: pa.Table) -> pa.Table:
        nodes, bits, levels = _fit_branch(branch, depth)
        probability = np.zeros(len(nodes))
        for level in [*levels, *upper_levels]:
            probability = level.mix(nodes, bits, probability)
        return pa.table(
            {
                "gram": branch["gram"],
                "log10_p": np.log10(probability).reshape(-1, 8).sum(axis=1),
            }
        )

    return branches.applyInArrow(predict, "gram long, log10_p double")
