"""Near-duplicate clustering: an LSH forest generates candidate pairs, which are verified on their full shingle sets.

Aggregates are materialized before being joined back to their rows. Spark cannot otherwise split a skewed group
across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    count,
    desc,
    explode,
    first,
    greatest,
    least,
    monotonically_increasing_id,
    row_number,
    size,
)

from airloom.llm.components import connected_components
from airloom.llm.documents import broadcast_if_small, document_key, fetch_documents
from airloom.llm.forest import LSHForest
from airloom.workspace import materialize

# Nearest neighbours per set to verify first. These resolve most clusters, so most other pairs can be skipped.
_INITIAL_CANDIDATES = 2


def find_near_duplicates(docs: DataFrame, forest: LSHForest = LSHForest()) -> DataFrame:
    """Cluster near duplicates and return each row's ``key``, ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Each text is represented by its set of word shingles, with ASCII letters lowercased; a text shorter than the
    shingle size is a single shingle. Documents are linked if their Jaccard similarity is at least
    ``forest.min_percent``. Each component is identified by its smallest id, and that document is kept.

    Identical sets are deduplicated before the search. Edges are then found in three passes, each comparing only
    sets that are not yet connected: nearest neighbours, all remaining neighbours, and an exact search of the dense
    regions. No matching pair that shares a region is missed, and the pairs within a large cluster are never
    enumerated.

    A text that is null or has no words has an empty set and matches nothing. Long texts are not truncated. Null
    ids sort last, and ties between ids are broken by the key. Duplicate rows get the same result. Empty input
    returns no rows, and other columns are ignored.
    """
    keyed_docs = docs.select(document_key().alias("key"), "text")
    sketches = materialize(forest.with_sketches(keyed_docs).drop("text"))
    nodes = materialize(
        sketches.filter("n_shingles > 0")
        .groupBy("digest", "n_shingles")
        .agg(F.min("key").alias("key"), first("paths").alias("paths"))
        .withColumn("node", monotonically_increasing_id())
    )
    clustered = materialize(
        _with_root(
            nodes.select("digest", "key", "node"),
            _cluster_similar_sets(keyed_docs, nodes, forest),
        )
    )
    canonical_keys = materialize(
        clustered.groupBy("root").agg(F.min("key").alias("keeper"))
    )
    canonical_sql = "coalesce(keeper, key)"
    return sketches.join(
        clustered.join(canonical_keys, "root").select("digest", "keeper"),
        "digest",
        "left",
    ).selectExpr(
        "key",
        "key.doc_id",
        "n_shingles",
        f"{canonical_sql}.doc_id AS component_id",
        f"{canonical_sql} = key AS kept",
    )


def drop_near_duplicates(docs: DataFrame, forest: LSHForest = LSHForest()) -> DataFrame:
    """Keep one row per component of ``find_near_duplicates``, with all columns unchanged."""
    return fetch_documents(
        docs,
        find_near_duplicates(docs, forest).filter("kept").select("key").distinct(),
        document_key(),
    )


def _cluster_similar_sets(
    keyed_docs: DataFrame, nodes: DataFrame, forest: LSHForest
) -> DataFrame:
    """Return the component ``root`` of every distinct set that is connected to one with a smaller node id."""
    neighbours, dense_regions = forest.search(nodes)
    pairs = materialize(_rank_candidate_pairs(neighbours))
    candidate_nodes = (
        pairs.select(explode(array("node", "other")).alias("node"))
        .union(dense_regions.select("node"))
        .distinct()
    )
    candidate_keys = materialize(
        nodes.join(candidate_nodes, "node").select("key", "node")
    )
    texts = (
        keyed_docs.join(broadcast_if_small(candidate_keys), "key")
        .select("node", "text")
        .dropDuplicates(["node"])
    )
    shingle_sets = materialize(forest.with_shingles(texts).drop("text"))

    is_nearest = col("place") <= _INITIAL_CANDIDATES
    roots = connected_components(
        _verify_pairs(pairs.filter(is_nearest), shingle_sets, forest.min_percent)
    )

    remaining_pairs = _with_root(
        _with_root(pairs.filter(~is_nearest), roots), roots, "other", "other_root"
    )
    edges = _verify_pairs(
        remaining_pairs.filter("root != other_root"), shingle_sets, forest.min_percent
    )
    roots = connected_components(edges.union(roots))

    region_members = _with_root(dense_regions, roots)
    mixed_regions = _find_multi_component_groups(region_members, "tree", "region")
    unresolved = materialize(
        region_members.join(mixed_regions, ["tree", "region"])
        .select("node", "root")
        .distinct()
    )
    if unresolved.isEmpty():
        return roots
    edges = _verify_pairs(
        _find_cross_component_candidates(
            shingle_sets.join(unresolved, "node"), forest.min_percent
        ),
        shingle_sets,
        forest.min_percent,
    )
    return connected_components(edges.union(roots))


def _with_root(
    df: DataFrame, roots: DataFrame, node_col: str = "node", root_col: str = "root"
) -> DataFrame:
    return df.join(roots.toDF(node_col, root_col), node_col, "left").withColumn(
        root_col, coalesce(root_col, node_col)
    )


def _find_multi_component_groups(df: DataFrame, *group_cols: str) -> DataFrame:
    """Return the groups that span more than one component, with their row count as ``holders``."""
    groups = df.groupBy(*group_cols).agg(
        count("*").alias("holders"), (F.min("root") != F.max("root")).alias("several")
    )
    return materialize(groups.filter("several").drop("several"))


def _rank_candidate_pairs(neighbours: DataFrame) -> DataFrame:
    """Deduplicate pairs and add ``place``, the better of the ranks that the two nodes give each other.

    A node's neighbours are ranked by common prefix length, summed over all trees.
    """
    nearest_first = Window.partitionBy("one").orderBy(desc("depth"), "two")
    return (
        neighbours.selectExpr(
            "stack(2, node, other, other, node) AS (one, two)", "depth"
        )
        .repartition("one")
        .groupBy("one", "two")
        .agg(F.sum("depth").alias("depth"))
        .withColumn("place", row_number().over(nearest_first))
        .groupBy(
            greatest("one", "two").alias("node"), least("one", "two").alias("other")
        )
        .agg(F.min("place").alias("place"))
    )


def _verify_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, min_percent: int
) -> DataFrame:
    joined = (
        pairs.select("node", "other")
        .join(shingle_sets, "node")
        .join(shingle_sets.toDF("other", "others"), "other")
    )
    overlap = size(array_intersect("shingles", "others")).cast("long")
    total_size = size("shingles").cast("long") + size("others")
    return joined.filter(
        (100 + min_percent) * overlap >= min_percent * total_size
    ).select("node", "other")


def _find_cross_component_candidates(
    shingle_sets: DataFrame, min_percent: int
) -> DataFrame:
    """Return every pair of sets from different components that passes the prefix and positional filters.

    Shingles that occur in only one component are dropped, and the rest are sorted rarest first. The overlap of two
    sets cannot exceed the number of shingles either has left from their first shared one, which bounds the size of
    a matching set (``room``). A set is joined to a component's members only after it passes that component's
    loosest bounds.
    """
    postings = shingle_sets.select(
        "node", "root", size("shingles").cast("long").alias("size"), "shingles"
    )
    postings = postings.select(
        "node", "root", "size", explode("shingles").alias("shingle")
    )
    n_remaining = (
        row_number()
        .over(Window.partitionBy("node").orderBy(desc("holders"), "shingle"))
        .cast("long")
    )
    prefixes = materialize(
        postings.join(_find_multi_component_groups(postings, "shingle"), "shingle")
        .withColumn("left", n_remaining)
        .filter(100 * col("left") >= min_percent * col("size"))
        .selectExpr(
            "shingle",
            "root",
            "node",
            "size",
            f"left * {100 + min_percent} div {min_percent} - size AS room",
        )
    )
    smaller_side = prefixes.filter("size <= room").toDF(
        "shingle", "other_root", "other", "other_size", "other_room"
    )
    component_bounds = smaller_side.groupBy("shingle", "other_root").agg(
        F.min("other_size").alias("other_size"), F.max("other_room").alias("other_room")
    )
    pair_filter = (
        "root != other_root AND other_size <= least(size, room) AND size <= other_room"
    )
    prefiltered = (
        prefixes.join(component_bounds, "shingle")
        .filter(pair_filter)
        .drop("other_size", "other_room")
    )
    return (
        prefiltered.join(smaller_side, ["shingle", "other_root"])
        .filter(pair_filter)
        .select("node", "other")
        .distinct()
    )
