"""Exact k-nearest-neighbour search within one tile of donors.

The tile's donors are split into small leaves, each with a tight bounding box along the principal axes. A query scans
leaves in batches, nearest boxes first, and prunes those that lie beyond its current k-th nearest distance.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np

LEAF_ROWS = 32

# Cumulative number of leaves, nearest first, that a query has considered at the end of each batch.
_SEARCH_BATCH_SIZES = (2, 8, 32, 128)

_PAIRS_AT_ONCE = 100_000


class LeafIndex:
    """Spatial index of donor points, which must be sorted by key and use NaN for null.

    ``complete`` masks the coordinates that are non-null in every donor and query.
    """

    def __init__(self, points: np.ndarray, complete: np.ndarray):
        self.points, self.complete = points, complete
        centred = points[:, complete] - points[:, complete].mean(axis=0)
        axes = np.linalg.eigh(centred.T @ centred)[1]
        projected = points[:, complete] @ axes

        self.members = []
        stack = [np.arange(len(points))]
        is_split_axis = np.zeros(len(axes), bool)
        while stack:
            rows = stack.pop()
            if len(rows) <= LEAF_ROWS:
                self.members.append(rows)
                continue
            if len(axes):
                axis = projected[rows].var(axis=0).argmax()
                rows, is_split_axis[axis] = rows[projected[rows, axis].argsort()], True
            stack += np.array_split(rows, 2)
        self.axes, projected = axes[:, is_split_axis], projected[:, is_split_axis]
        self.boxes = [
            (projected[rows].min(axis=0), projected[rows].max(axis=0))
            for rows in self.members
        ]

        # The squared distance over shared coordinates is the dot product of these terms with a query's terms.
        filled = np.nan_to_num(points)
        not_null = self._pooled(~np.isnan(points), np.any)
        self.terms = np.hstack([not_null, self._pooled(filled**2, np.sum), -2 * filled])
        self.largest = (filled**2).sum(axis=1).max()

    def nearest(
        self,
        queries: np.ndarray,
        columns: np.ndarray,
        radii: np.ndarray,
        has_value: np.ndarray,
        k: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the distances and indices of each query's ``k`` nearest donors within its search radius.

        Indices are padded with -1 when fewer than ``k`` donors are found. ``columns`` holds each query's target
        column, and ``has_value`` is a column-by-donor mask of non-null values.
        """
        distances = np.repeat(radii[:, None], k, axis=1)
        donors = np.full((len(queries), k), len(self.points))

        def update_top_k(pairs: list[np.ndarray]) -> None:
            rows, candidates = np.concatenate(pairs, axis=1)
            rows, candidates = (
                indices[has_value[columns[rows], candidates]]
                for indices in (rows, candidates)
            )
            all_distances = np.concatenate(
                [
                    distances.ravel(),
                    _nan_euclidean_distance(queries[rows], self.points[candidates]),
                ]
            )
            donor_idx = np.append(donors, candidates)
            query_idx = np.append(np.arange(len(queries)).repeat(k), rows)
            order = np.lexsort((donor_idx, all_distances, query_idx))
            top_k = order[
                np.searchsorted(query_idx[order], np.arange(len(queries)))[:, None]
                + np.arange(k)
            ]
            distances[:], donors[:] = all_distances[top_k], donor_idx[top_k]

        lower_bounds = self._least_distances(queries)
        cutoffs = np.sort(lower_bounds.T.copy())[
            :, [n - 1 for n in _SEARCH_BATCH_SIZES if n < len(lower_bounds)]
        ].T
        for start, end in pairwise([-np.inf, *cutoffs, np.inf]):
            terms = self._terms(queries, distances[:, -1])
            in_range = lower_bounds <= np.minimum(end, distances[:, -1])
            pairs, n_buffered = [], 0
            for members, rows in zip(
                self.members,
                map(np.flatnonzero, in_range & (lower_bounds > start)),
                strict=True,
            ):
                if n_buffered > _PAIRS_AT_ONCE:
                    update_top_k(pairs)
                    pairs, n_buffered = [], 0
                query_pos, member_pos = np.divmod(
                    np.flatnonzero(self._screen(terms[rows], members)), len(members)
                )
                pairs.append(np.stack([rows[query_pos], members[member_pos]]))
                n_buffered += len(query_pos)
            update_top_k(pairs)
        return distances, np.where(donors < len(self.points), donors, -1)

    def _pooled(self, values: np.ndarray, agg_func) -> np.ndarray:
        """Aggregate the complete coordinates into one column, and keep one column for each of the others."""
        return np.column_stack(
            [agg_func(values[:, self.complete], axis=1), values[:, ~self.complete]]
        ).astype(float)

    def _least_distances(self, queries: np.ndarray) -> np.ndarray:
        """Return a leaf-by-query matrix of distance lower bounds.

        The bounds hold because projecting onto orthogonal axes never increases a distance.
        """
        projected = np.ascontiguousarray((queries[:, self.complete] @ self.axes).T)
        offsets = (
            projected - np.clip(projected, low[:, None], high[:, None])
            for low, high in self.boxes
        )
        squared = np.stack(
            [np.einsum("ij,ij->j", offset, offset) for offset in offsets]
        )
        scale = queries.shape[1] / np.maximum((~np.isnan(queries)).sum(axis=1), 1)
        return np.sqrt(squared * (scale - 1e-9)) - 1e-9 * np.nansum(
            np.abs(queries), axis=1
        )

    def _terms(self, queries: np.ndarray, radii: np.ndarray) -> np.ndarray:
        """Build query terms whose dot product with a donor's terms is non-positive if it is within the radius.

        The threshold includes a margin for rounding error.
        """
        filled = np.nan_to_num(queries)
        not_null = ~np.isnan(queries)
        max_sq_distance = 2 * ((filled**2).sum(axis=1) + self.largest)
        threshold = (
            np.minimum(radii**2 / queries.shape[1], max_sq_distance)
            + 1e-13 * max_sq_distance
        )
        query_terms = self._pooled(filled**2 - threshold[:, None] * not_null, np.sum)
        return np.hstack([query_terms, self._pooled(not_null, np.any), filled])

    def _screen(self, terms: np.ndarray, members: np.ndarray) -> np.ndarray:
        return terms @ self.terms[members].T <= 0


def _nan_euclidean_distance(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Compute row-wise Euclidean distances over shared coordinates, scaled up to the total coordinate count.

    Points that share no coordinate get NaN, which sorts last.
    """
    diffs = x - y
    n_shared = (~np.isnan(diffs)).sum(axis=1)
    return np.sqrt(
        np.nansum(diffs * diffs, axis=1)
        * (diffs.shape[1] / np.where(n_shared, n_shared, np.nan))
    )
