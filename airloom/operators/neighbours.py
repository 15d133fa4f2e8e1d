"""Nearest-neighbour imputation (Troyanskaya et al. 2001) without an all-pairs comparison.

Query rows (``seekers``) have nulls to fill, and donor rows supply the values. Space is partitioned into cells with
roughly equal donor counts. Each query first searches its own cell, which bounds the distance to its k-th nearest
donor, and then searches only the cells within that radius (``reach``). Cells are large, so that a query is
replicated to few of them, and ``leaf_search`` prunes further within each.

The splits affect only performance; the result is exact wherever they fall. They use the coordinates without nulls,
and prune less as the intrinsic dimensionality of those coordinates grows. When queries would search many cells,
they are not replicated at all: both sides are materialized once, as serialized blocks that tasks read in pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import broadcast, col, expr, isnull, transform

from airloom.functions.rowwise import any_null, count_nulls
from airloom.functions.seeded import seeded_uniform
from airloom.functions.sql import array_sql, quoted, double_array_sql
from airloom.operators.columns import (
    names_except,
    numeric_column_names,
    select_columns,
    with_sql_columns,
)
from airloom.operators.leaf_search import LeafIndex
from airloom.operators.matrices import to_matrix
from airloom.operators.nulls import NullProfile
from airloom.operators.ordering import top_k_per_group
from airloom.session import run_concurrently
from airloom.workspace import materialize

# Target number of donors per cell. Cells grow beyond this once there are 2 ** MAX_DEPTH of them.
CELL_ROWS = 16_384
MAX_DEPTH = 16

# Larger cells are compared in tiles of about this many rows per side, which bounds task memory.
TILE_ROWS = 32_768

# Maximum average number of copies per query to shuffle to other cells.
MAX_COPIES = 3

# Splits are fitted on this many sampled donors per cell, along the sample's principal axes.
_SAMPLE_PER_CELL = 8
_MIN_SAMPLE = 4096

_PAIRS_AT_ONCE = 50_000
_SEARCHES_AT_ONCE = 4096

_UNBOUNDED = "CAST('Infinity' AS DOUBLE)"

_ProfiledFrame = tuple[DataFrame, NullProfile]


def find_nearest_donors(
    df: DataFrame,
    key: str,
    coordinates: Sequence[str],
    columns: Sequence[str],
    k: int = 10,
    slack: float = 1.0,
) -> DataFrame:
    """For each null in ``columns``, find the ``k`` nearest rows with a value there, breaking ties by smaller key.

    Returns the row's key, ``column_no``, ``place``, ``donor``, ``distance`` and the donor's ``value``.
    Distance is Euclidean over the coordinates that are non-null in both rows, scaled up to the total coordinate count.
    A ``slack`` above 1 makes the search approximate: it scans fewer cells, and guarantees that each returned donor
    is at most ``slack`` times as far as the true neighbour of the same rank.
    """
    null_profile = NullProfile.of(df, list(dict.fromkeys([*coordinates, *columns])))
    return _find_nearest_donors(
        (df, null_profile), (df, null_profile), key, coordinates, columns, k, slack
    )


def inverse_distance_mean() -> Column:
    """Aggregate donor values into a mean weighted by 1 / distance. If any donors are at distance 0, use only those."""
    weighted_mean = "sum(try_divide(value, distance)) / sum(try_divide(1, distance))"
    return expr(f"coalesce(avg(value) FILTER (WHERE distance = 0), {weighted_mean})")


def distance_columns(
    df: DataFrame,
    key: str,
    columns: Sequence[str],
    null_profile: NullProfile | None = None,
) -> list[str]:
    """Return the ``columns`` to impute, followed by all other non-key numeric columns without nulls."""
    null_profile = null_profile or NullProfile.of(
        df, names_except(numeric_column_names(df), [key])
    )
    return [*columns, *names_except(null_profile.complete(), columns)]


def impute_from_neighbours(
    df: DataFrame, key: str, columns: Sequence[str], k: int = 10
) -> DataFrame:
    """Impute nulls in ``columns`` from the nearest rows of the same DataFrame, measured over ``distance_columns``.

    Columns are not rescaled, and a null with no donor stays null.
    """
    null_profile = NullProfile.of(df, names_except(numeric_column_names(df), [key]))
    return _impute(
        (df, null_profile),
        (df, null_profile),
        key,
        distance_columns(df, key, columns, null_profile),
        columns,
        k,
    )


def impute_from_donors(
    df: DataFrame,
    donors: DataFrame,
    key: str,
    coordinates: Sequence[str],
    columns: Sequence[str],
    k: int = 10,
) -> DataFrame:
    """Impute nulls in ``columns`` from the nearest rows of ``donors``, so rows of ``df`` do not affect each other."""
    names = list(dict.fromkeys([*coordinates, *columns]))
    return _impute(
        *((side, NullProfile.of(side, names)) for side in (df, donors)),
        key,
        coordinates,
        columns,
        k,
    )


def _impute(
    target: _ProfiledFrame,
    source: _ProfiledFrame,
    key: str,
    coordinates: Sequence[str],
    columns: Sequence[str],
    k: int,
) -> DataFrame:
    fill_values = (
        _find_nearest_donors(target, source, key, coordinates, columns, k, slack=1.0)
        .groupBy(key, "column_no")
        .agg(inverse_distance_mean().alias("fill"))
        .groupBy(key)
        .agg(_pivot_by_column("fill", len(columns)).alias("_fills"))
    )
    df = target[0]
    fill_exprs = {
        name: f"coalesce({quoted(name)}, _fills[{i}])" for i, name in enumerate(columns)
    }
    return select_columns(
        with_sql_columns(df.join(fill_values, key, "left"), fill_exprs), df.columns
    )


def _find_nearest_donors(
    target: _ProfiledFrame,
    source: _ProfiledFrame,
    key: str,
    coordinates: Sequence[str],
    columns: Sequence[str],
    k: int,
    slack: float,
) -> DataFrame:
    (target_df, target_nulls), (source_df, source_nulls) = target, source
    fillable = [
        name
        for name in columns
        if target_nulls.n_null[name] and source_nulls.n_null[name] < source_nulls.n_rows
    ]
    point_exprs = [
        f"{quoted(key)} AS id",
        f"{double_array_sql(map(quoted, coordinates))} AS point",
    ]
    radius_exprs = (
        (
            f"IF({quoted(name)} IS NULL, {_UNBOUNDED}, NULL)"
            if name in fillable
            else "NULL"
        )
        for name in columns
    )
    seekers = target_df.filter(any_null(fillable)).selectExpr(
        *point_exprs, f"{double_array_sql(radius_exprs)} AS reach"
    )
    donors = source_df.filter(count_nulls(fillable) < len(fillable)).selectExpr(
        *point_exprs, f"{double_array_sql(map(quoted, columns))} AS offer"
    )

    n_donors = max(
        (source_nulls.n_rows - source_nulls.n_null[name] for name in fillable),
        default=0,
    )
    complete_idx = [
        i
        for i, name in enumerate(coordinates)
        if target_nulls.n_null[name] == source_nulls.n_null[name] == 0
    ]
    if n_donors > CELL_ROWS and complete_idx:
        cells = _SpatialPartitioner.fit(donors, n_donors, complete_idx)
        candidates = _search_cells(
            seekers,
            _drop_excess_duplicate_donors(donors, k),
            cells,
            len(columns),
            k,
            slack,
        )
    else:
        single_cell = {
            "cell": "0",
            "seeker_tiles": _tiles(str(target_nulls.n_rows)),
            "donor_tiles": _tiles(str(n_donors)),
        }
        candidates = _compare_tiles(
            with_sql_columns(seekers, single_cell),
            with_sql_columns(donors, single_cell),
            k,
        )
    return _top_k_candidates(candidates, k).withColumnRenamed("id", key)


def _top_k_candidates(candidates: DataFrame, k: int) -> DataFrame:
    """Keep the ``k`` nearest candidates per query and column.

    The result is partitioned by query id, so downstream aggregations need no further shuffle.
    """
    return top_k_per_group(
        candidates.repartition("id"), ["id", "column_no"], ["distance", "donor"], k
    )


def _pivot_by_column(value: str, width: int) -> Column:
    return expr(
        array_sql(f"max(IF(column_no = {i}, {value}, NULL))" for i in range(width))
    )


def _tiles(count_expr: str) -> str:
    return f"greatest(ceil({count_expr} / {TILE_ROWS}), 1)"


def _drop_excess_duplicate_donors(donors: DataFrame, k: int) -> DataFrame:
    """Keep the ``k`` smallest keys among donors with the same point and null pattern; the rest can never be chosen."""
    with_null_mask = donors.withColumn("_gaps", transform("offer", isnull))
    return top_k_per_group(with_null_mask, ["point", "_gaps"], ["id"], k).drop(
        "_gaps", "place"
    )


def _search_cells(
    seekers: DataFrame,
    donors: DataFrame,
    cells: _SpatialPartitioner,
    width: int,
    k: int,
    slack: float,
) -> DataFrame:
    donors, seekers = run_concurrently(
        donors.sparkSession,
        [
            lambda: materialize(cells.housed(donors)),
            lambda: materialize(cells.housed(seekers)),
        ],
    )
    local_top_k = materialize(
        _top_k_candidates(_search_assigned_cell(seekers, donors, k), k)
    )
    bounds = (
        local_top_k.filter(col("place") == k)
        .groupBy("id")
        .agg(_pivot_by_column("distance", width).alias("bound"))
    )
    bounded = seekers.join(bounds, "id", "left").selectExpr(
        "id",
        "point",
        f"{array_sql(f'coalesce(bound[{i}], reach[{i}])' for i in range(width))} AS reach",
        "cell",
    )
    return local_top_k.drop("place").unionByName(
        _search_other_cells(materialize(bounded), donors, cells, k, slack)
    )


def _search_other_cells(
    seekers: DataFrame,
    donors: DataFrame,
    cells: _SpatialPartitioner,
    k: int,
    slack: float,
) -> DataFrame:
    """Find each query's nearest donors in every other cell within its search radius.

    The number of cells per query grows with the table, so shuffling a copy to each would scale superlinearly.
    Above ``MAX_COPIES``, nearby queries are serialized into blocks, and each block is joined to the donor tiles
    that it needs to search.
    """
    replicas = cells.visits(seekers, slack)
    n_replicas, n_queries, n_donors = run_concurrently(
        seekers.sparkSession, [replicas.count, seekers.count, donors.count]
    )
    if n_replicas <= MAX_COPIES * n_queries:
        return _search_assigned_cell(replicas, donors, k)

    def serialize_queries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if buffered := [batch for batch in batches if batch.num_rows]:
            target_cells = {
                cell
                for batch in buffered
                for _, cell_ids in cells.trips(batch, slack)
                for cell in np.unique(cell_ids).tolist()
            }
            cell_array = pa.array([sorted(target_cells)], pa.list_(pa.int32()))
            yield pa.record_batch(
                {
                    "route": cell_array,
                    "seekers": [_serialize_table(pa.Table.from_batches(buffered))],
                }
            )

    def serialize_donors(tile: pa.Table) -> pa.Table:
        return pa.table(
            {
                "cell": tile["cell"][:1],
                "donors": [_serialize_table(tile.select(["id", "point", "offer"]))],
            }
        )

    def search_block_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for cell, query_block, donor_block in zip(*batch.columns, strict=True):
                cell_queries = cells.visitors(
                    _deserialize_table(query_block), cell.as_py(), slack
                )
                yield from _find_nearest_in_tile(
                    cell_queries, _deserialize_table(donor_block), k
                ).to_batches()

    partitioned_queries = seekers.repartitionByRange(
        math.ceil(n_queries / TILE_ROWS), "cell", "id"
    )
    tiles = (
        donors.join(broadcast(_tiles_per_cell(donors, "donor")), "cell")
        .withColumn("tile", expr("pmod(xxhash64(id), donor_tiles)"))
        .repartition(math.ceil(n_donors / CELL_ROWS), "cell", "tile")
        .groupBy("cell", "tile")
    )
    query_blocks = materialize(
        partitioned_queries.mapInArrow(
            serialize_queries, "route array<int>, seekers binary"
        )
    )
    donor_blocks = materialize(
        tiles.applyInArrow(serialize_donors, "cell int, donors binary")
    )
    block_pairs = query_blocks.join(
        donor_blocks.hint("shuffle_replicate_nl"), expr("array_contains(route, cell)")
    )
    return block_pairs.select("cell", "seekers", "donors").mapInArrow(
        search_block_pairs, _candidate_schema(donors)
    )


def _serialize_table(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table.combine_chunks())
    return sink.getvalue().to_pybytes()


def _deserialize_table(packed: pa.BinaryScalar) -> pa.Table:
    return pa.ipc.open_stream(packed.as_py()).read_all()


def _candidate_schema(donors: DataFrame) -> str:
    key_type = donors.schema["id"].dataType.simpleString()
    return (
        f"id {key_type}, column_no int, donor {key_type}, distance double, value double"
    )


def _tiles_per_cell(df: DataFrame, side: str) -> DataFrame:
    """Count the tiles needed for each cell. The result has one row per cell, so at most 2 ** MAX_DEPTH rows."""
    return df.groupBy("cell").agg(expr(_tiles("count(*)")).alias(f"{side}_tiles"))


def _search_assigned_cell(seekers: DataFrame, donors: DataFrame, k: int) -> DataFrame:
    """Find each query's nearest donors in its assigned cell."""
    tile_counts = broadcast(
        _tiles_per_cell(seekers, "seeker").join(
            _tiles_per_cell(donors, "donor"), "cell"
        )
    )
    return _compare_tiles(
        seekers.join(tile_counts, "cell"), donors.join(tile_counts, "cell"), k
    )


def _compare_tiles(seekers: DataFrame, donors: DataFrame, k: int) -> DataFrame:
    """Search every pair of query and donor tiles within each cell.

    Cells are salted: each row is hashed to one tile on its own side and replicated to every tile on the other.
    """

    def salt_and_group(df: DataFrame, side: str, other_side: str) -> GroupedData:
        return df.selectExpr(
            *names_except(df.columns, ["seeker_tiles", "donor_tiles"]),
            f"pmod(xxhash64(id), {side}_tiles) AS {side}_tile",
            f"explode(sequence(0L, {other_side}_tiles - 1)) AS {other_side}_tile",
        ).groupBy(col("cell"), col("seeker_tile"), col("donor_tile"))

    return (
        salt_and_group(seekers, "seeker", "donor")
        .cogroup(salt_and_group(donors, "donor", "seeker"))
        .applyInArrow(
            lambda left, right: _find_nearest_in_tile(left, right, k),
            _candidate_schema(donors),
        )
    )


def _find_nearest_in_tile(seekers: pa.Table, donors: pa.Table, k: int) -> pa.Table:
    rows, columns, donor_rows = np.empty((3, 0), dtype=int)
    distance = value = np.empty(0)
    if seekers.num_rows and donors.num_rows:
        donors = donors.sort_by("id")
        query_points = to_matrix(seekers["point"])
        donor_points = to_matrix(donors["point"])
        donor_values = to_matrix(donors["offer"])
        index = LeafIndex(
            donor_points,
            complete=~(
                np.isnan(query_points).any(axis=0) | np.isnan(donor_points).any(axis=0)
            ),
        )
        radii = to_matrix(seekers["reach"])
        searches = np.stack(np.nonzero(~np.isnan(radii)))
        chunks = np.array_split(
            searches, math.ceil(searches.shape[1] / _SEARCHES_AT_ONCE), axis=1
        )
        results = [
            index.nearest(
                query_points[idx], cols, radii[idx, cols], ~np.isnan(donor_values).T, k
            )
            for idx, cols in chunks
        ]
        distances, indices = (
            np.concatenate(arrays) for arrays in zip(*results, strict=True)
        )
        rows, columns = searches[:, np.nonzero(indices >= 0)[0]]
        distance = distances[indices >= 0]
        donor_rows = indices[indices >= 0]
        value = donor_values[donor_rows, columns]
    return pa.table(
        {
            "id": seekers["id"].take(rows),
            "column_no": columns.astype(np.int32),
            "donor": donors["id"].take(donor_rows),
            "distance": distance,
            "value": value,
        }
    )


@dataclass(frozen=True)
class _SpatialPartitioner:
    """A k-d tree of median splits along principal axes. The root is node 1, and node i has children 2i and 2i + 1.

    Projecting onto orthogonal axes never increases a distance, so a cell's bounding box gives a valid lower bound.
    """

    coordinates: list[int]
    axes: np.ndarray
    depth: int
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def fit(
        cls, donors: DataFrame, n_donors: int, coordinates: list[int]
    ) -> _SpatialPartitioner:
        depth = min(MAX_DEPTH, math.ceil(math.log2(n_donors / CELL_ROWS)))
        sample_size = max(_MIN_SAMPLE, _SAMPLE_PER_CELL << depth)
        sampled_df = donors.withColumn("draw", seeded_uniform(0, "id")).filter(
            col("draw") < sample_size / n_donors
        )
        sample = to_matrix(
            sampled_df.orderBy("draw")
            .limit(sample_size)
            .select("point")
            .toArrow()["point"]
        )[:, coordinates]
        # Deduplicate: a repeated point would be split many times, forcing every nearby search to scan many cells.
        sample = np.unique(sample, axis=0)
        depth = min(depth, len(sample).bit_length() - 1)
        axes = np.linalg.svd(sample - sample.mean(axis=0), full_matrices=False)[2].T

        high = np.full((2 << depth, axes.shape[1]), np.inf)
        low = -high
        points_by_node = {1: sample @ axes}
        for node in range(1, 1 << depth):
            points = points_by_node.pop(node)
            children = [2 * node, 2 * node + 1]
            axis = np.abs(points - np.median(points, axis=0)).mean(axis=0).argmax()
            points = points[points[:, axis].argsort()]
            middle = len(points) // 2
            low[children], high[children] = low[node], high[node]
            high[children[0], axis] = low[children[1], axis] = points[
                middle - 1 : middle + 1, axis
            ].mean()
            points_by_node.update(
                zip(children, (points[:middle], points[middle:]), strict=True)
            )
        return cls(coordinates, axes, depth, low, high)

    def _project(self, batch: pa.RecordBatch | pa.Table) -> np.ndarray:
        return to_matrix(batch["point"])[:, self.coordinates] @ self.axes

    def _balls(
        self, seekers: pa.RecordBatch | pa.Table, slack: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's projected point and the radius within which cells must be searched."""
        points = self._project(seekers)
        tolerance = 1e-9 * np.abs(points).sum(axis=1)
        return (
            points,
            np.nanmax(to_matrix(seekers["reach"]), axis=1) * (1 + 1e-9) / slack
            + tolerance,
        )

    def _gaps(self, points: np.ndarray, nodes: np.ndarray | int) -> np.ndarray:
        return np.linalg.norm(
            points - np.clip(points, self.low[nodes], self.high[nodes]), axis=1
        )

    def housed(self, df: DataFrame) -> DataFrame:
        """Add the ``cell`` that contains each row's point."""

        def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                points = self._project(batch)
                nodes = np.ones(batch.num_rows, dtype=np.int32)
                for _ in range(self.depth):
                    nodes = 2 * nodes + (points > self.high[2 * nodes]).any(axis=1)
                yield batch.append_column("cell", pa.array(nodes))

        return df.mapInArrow(assign_cells, f"{df.schema.toDDL()}, cell int")

    def visits(self, seekers: DataFrame, slack: float) -> DataFrame:
        """Replicate each query to every cell within its search radius, excluding its own."""

        def replicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for rows, cells in self.trips(batch, slack):
                    yield batch.drop_columns("cell").take(rows).append_column(
                        "cell", pa.array(cells)
                    )

        return seekers.mapInArrow(replicate, seekers.schema.toDDL())

    def trips(
        self, seekers: pa.RecordBatch, slack: float
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield chunks of row indices and the cells that ``visits`` replicates them to, for one batch."""
        for rows, cells in self._within(*self._balls(seekers, slack)):
            is_other_cell = cells != seekers["cell"].to_numpy()[rows]
            yield rows[is_other_cell], cells[is_other_cell]

    def visitors(self, seekers: pa.Table, cell: int, slack: float) -> pa.Table:
        """Return the queries from other cells whose search radius overlaps ``cell``."""
        points, radii = self._balls(seekers, slack)
        return seekers.filter(
            (self._gaps(points, cell) <= radii) & (seekers["cell"].to_numpy() != cell)
        )

    def _within(
        self, points: np.ndarray, radii: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield point indices paired with the cells within their search radius, in chunks of bounded size."""
        stack = [(0, np.arange(len(points)), np.ones(len(points), dtype=np.int32))]
        while stack:
            level, rows, nodes = stack.pop()
            if level == self.depth:
                yield rows, nodes
                continue
            rows = np.tile(rows, 2)
            nodes = np.concatenate([2 * nodes, 2 * nodes + 1])
            in_range = np.flatnonzero(self._gaps(points[rows], nodes) <= radii[rows])
            for chunk in np.array_split(in_range, 1 + len(in_range) // _PAIRS_AT_ONCE):
                stack.append((level + 1, rows[chunk], nodes[chunk]))
