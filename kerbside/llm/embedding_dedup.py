"""Find all embedding pairs that meet a cosine similarity threshold by dual cover tree traversal.

Identical vectors are deduplicated into one point. The points of each label are sorted for locality
and split into tiles of bounded size, each indexed by a cover tree. Spark uses the roots' covering
radii to resolve tile pairs in which no points or all points match, such as those in a dense cluster
of near-duplicates. Tasks traverse the trees of the remaining pairs in blocks of neighbouring
pairs, so that a tree is shuffled once per block rather than once per partner.

Pruning relies on structure in the data. For uniformly distributed high-dimensional vectors, the
work is quadratic in a label's size, though it is still balanced across tasks.
"""

import math
from collections.abc import Iterator
from io import BytesIO

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    coalesce,
    col,
    count,
    exists,
    explode,
    expr,
    forall,
    isnotnull,
    lit,
    sequence,
    sha2,
    sqrt,
    struct,
    to_json,
    transform,
    unhex,
    when,
    zeroifnull,
    zip_with,
)

from kerbside.llm.arrays import expand_ranges, spanning_forest
from kerbside.llm.corpus import with_component_ids
from kerbside.llm.cover_tree import (
    TOLERANCE,
    CoverTree,
    build_tree,
    find_similar_node_pairs,
    distance,
    normalise_vectors,
)
from kerbside.operators.joins import lookup
from kerbside.operators.ranking import add_global_row_number
from kerbside.sources.scratch import ScratchTable, checkpoint, materialize

_TILE = ["space", "tile"]
# A band is a range of consecutive tiles, and a block holds the tile pairs between two bands.
_BLOCK = ["space", "band", "other_band"]
_BAND_BYTES = 32 * 2**20
# ``root`` is the point at a tile's ``centre``, and ``rows`` is its row count including duplicates.
_TILE_SCHEMA = (
    "space binary, tile bigint, root bigint, rows bigint, centre array<double>, radius double,"
    " bytes bigint, tree binary"
)
_ORTHANT_AXES = 32


def similar_vector_groups(
    vectors: DataFrame,
    *,
    threshold: float = 0.93,
    tile_rows: int = 8192,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
) -> DataFrame:
    """Group similar vectors, returning each row's id, ``n_links``, ``component_id`` and ``kept``.

    Two rows are linked if their labels and dimensions are equal and their cosine similarity, in
    double precision, is at least ``threshold``. ``n_links`` counts the other rows linked directly.
    ``component_id`` is the minimum id in the connected component, and ``kept`` marks rows with
    that id.

    A row has no links if its label is null, or its vector is null, empty or zero or contains a null
    or non-finite value. Duplicate rows link to each other. A component with only null ids has a
    null ``component_id``. Empty input returns an empty result. ``tile_rows`` affects only the plan.
    """
    if not -1 <= threshold <= 1 or tile_rows < 1:
        raise ValueError("threshold must be a cosine, and tile_rows must be positive")
    selected = vectors.select(id_column, label_column, vector_column)
    rows = _with_dedup_keys(selected.toDF("id", "label", "vector"))
    points = _deduplicate_points(rows).withColumn(
        "tile", expr(f"point DIV {tile_rows}")
    )
    by_tile = points.select(*_TILE, "point", "copies", "vector").groupBy(_TILE)
    tiles = checkpoint(by_tile.applyInArrow(_build_tile, _TILE_SCHEMA))
    pairs = _find_candidate_tile_pairs(tiles, threshold)
    full_match_links = _link_fully_matching_tiles(pairs.filter("wholly_close"), points)
    traversal_links = _traverse(pairs.filter("NOT wholly_close"), tiles, threshold)
    with ScratchTable(full_match_links.union(traversal_links)) as links:
        neighbour_counts = links.groupBy(col("src").alias("point")).agg(
            F.sum("near").alias("near")
        )
        vertices = points.join(neighbour_counts, "point", "left").selectExpr(
            "point AS id",
            "key",
            "first_member",
            "copies - 1 + zeroifnull(near) AS n_links",
        )
        components = with_component_ids(vertices.filter("n_links > 0"), links)
    linked = materialize(components.select("key", "n_links", "component_id"))
    component = coalesce("component_id", "id")
    return lookup(rows.select("id", "key"), linked, "key", "left").select(
        col("id").alias(id_column),
        zeroifnull("n_links").alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(col("id")).alias("kept"),
    )


def _with_dedup_keys(rows: DataFrame) -> DataFrame:
    """Add ``space``, the blocking key for comparisons, and ``key``, shared by exact duplicates.

    The key is null for rows with a null label or an invalid vector.
    """
    is_valid = (
        isnotnull("label")
        & forall("vector", lambda value: F.abs(value) < float("inf"))
        & exists("vector", lambda value: value != 0)
    )
    space = _digest("label", array_size("vector"))
    return rows.withColumns(
        {"space": space, "key": when(is_valid, _digest("label", "vector"))}
    )


def _digest(*values: Column | str) -> Column:
    return unhex(sha2(to_json(struct(*values)), 256))


def _deduplicate_points(rows: DataFrame) -> DataFrame:
    """Return one row per key, with a ``point`` index ordered by space, then coordinate signs."""
    distinct = (
        rows.groupBy("key")
        .agg(F.first("space"), F.first("vector"), F.min("id"), count("key"))
        .toDF("key", "space", "vector", "first_member", "copies")
        .filter("copies > 0")
    )
    orthant = transform(F.slice("vector", 1, _ORTHANT_AXES), lambda value: value > 0)
    sort_keys = ["space", "orthant", "vector", "key"]
    return add_global_row_number(
        distinct.withColumn("orthant", orthant), sort_keys, "point"
    ).drop("orthant")


def _find_candidate_tile_pairs(tiles: DataFrame, threshold: float) -> DataFrame:
    """Pair each tile with itself and later tiles in its space whose bounding balls are in range."""
    balls = materialize(tiles.drop("tree"))
    last_tiles = balls.groupBy("space").agg(F.max("tile").alias("last"))
    partners = balls.toDF(
        "space", "partner", *(f"other_{name}" for name in balls.columns[2:])
    )
    squared_diffs = zip_with(
        "centre", "other_centre", lambda value, other: (value - other) ** 2
    )
    centre_dist = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    radius_sum = col("radius") + col("other_radius")
    max_dist = float(distance(threshold))
    return materialize(
        balls.join(last_tiles, "space")
        .repartition(*_TILE)
        .withColumn("partner", explode(sequence("tile", "last")))
        .join(partners, ["space", "partner"])
        .filter(centre_dist - radius_sum <= max_dist + TOLERANCE)
        .withColumn(
            "wholly_close",
            expr("partner > tile") & (centre_dist + radius_sum <= max_dist - TOLERANCE),
        )
        .drop("centre", "other_centre")
    )


def _link_fully_matching_tiles(pairs: DataFrame, points: DataFrame) -> DataFrame:
    """Build links for tile pairs in which all points match, without shuffling any vectors."""
    both_directions = "stack(2, tile, other_root, other_rows, partner, root, rows) AS (tile, dst, near)"
    tile_links = (
        pairs.selectExpr("space", both_directions)
        .groupBy(_TILE)
        .agg(F.min("dst"), F.sum("near"))
    )
    point_links = lookup(
        points.select(*_TILE, "point"), tile_links.toDF(*_TILE, "dst", "near"), _TILE
    )
    root_links = pairs.selectExpr("root AS src", "other_root AS dst", "0L AS near")
    return root_links.union(point_links.drop(*_TILE))


def _traverse(pairs: DataFrame, tiles: DataFrame, threshold: float) -> DataFrame:
    def find_links(block: pa.Table, trees: pa.Table) -> pa.Table:
        return _link_block(block, trees, threshold)

    blocks = _assign_blocks(pairs)
    trees = materialize(_get_block_tiles(blocks)).join(
        tiles.select(*_TILE, "tree").hint("merge"), _TILE
    )
    cogrouped = blocks.groupBy(_BLOCK).cogroup(trees.groupBy(_BLOCK))
    return cogrouped.applyInArrow(find_links, "src bigint, dst bigint, near bigint")


def _assign_blocks(pairs: DataFrame) -> DataFrame:
    """Assign both tiles to bands, as wide as memory allows while leaving a block for every core."""
    pair_count, max_tile_bytes = pairs.agg(count("*"), F.max("bytes")).first()
    pairs_per_core = pair_count // pairs.sparkSession.sparkContext.defaultParallelism
    width = max(
        min(math.isqrt(pairs_per_core), _BAND_BYTES // (max_tile_bytes or 1)), 1
    )
    bands = f"tile DIV {width} AS band", f"partner DIV {width} AS other_band"
    return pairs.selectExpr(*_TILE, "partner", *bands)


def _get_block_tiles(blocks: DataFrame) -> DataFrame:
    return blocks.select(
        *_BLOCK, explode(array("tile", "partner")).alias("tile")
    ).distinct()


def _build_tile(points: pa.Table) -> pa.Table:
    points = points.sort_by("point")
    vectors = (
        points["vector"].combine_chunks().flatten().to_numpy().reshape(len(points), -1)
    )
    unit_vectors = normalise_vectors(vectors)
    tree = build_tree(unit_vectors)
    ids, copies = (points[name].to_numpy()[tree.order] for name in ("point", "copies"))
    buffer = BytesIO()
    np.savez(buffer, vectors=vectors, ids=ids, copies=copies, **tree._asdict())
    return pa.table(
        {name: points[name][:1] for name in _TILE}
        | {
            "root": ids[:1],
            "rows": [copies.sum()],
            "centre": [unit_vectors[tree.order[0]]],
        }
        | {
            "radius": tree.radius[:1],
            "bytes": [buffer.tell()],
            "tree": [buffer.getvalue()],
        }
    )


class _Tile:
    """A deserialised tile and its accumulated traversal results, with points in tree order.

    ``first`` is the offset of its point indices within the block.
    """

    def __init__(self, serialised: bytes, first: int):
        arrays = np.load(BytesIO(serialised))
        self.first = first
        self.ids = arrays["ids"]
        self.copies = arrays["copies"]
        self.points = normalise_vectors(arrays["vectors"])
        self.tree = CoverTree(*(arrays[name] for name in CoverTree._fields))
        prefix_sums = np.cumulative_sum(self.copies, include_initial=True)
        self.rows_under = prefix_sums[self.tree.stop] - prefix_sums[self.tree.start]
        self.rows_near = np.zeros_like(self.rows_under)
        self.counted_itself = np.zeros(len(self.ids), bool)

    def meet(
        self, other: "_Tile", threshold: float
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Update both tiles' neighbour counts and yield links between matching nodes' centres."""
        traversal = find_similar_node_pairs(
            self.tree, self.points, other.tree, other.points, threshold
        )
        for nodes, other_nodes in traversal:
            is_self_pair = (nodes == other_nodes) & (self is other)
            np.add.at(self.rows_near, nodes, other.rows_under[other_nodes])
            np.add.at(
                other.rows_near,
                other_nodes[~is_self_pair],
                self.rows_under[nodes[~is_self_pair]],
            )
            self.counted_itself[self._members(nodes[is_self_pair])[1]] = True
            yield self.first + self.tree.start[nodes], other.first + other.tree.start[
                other_nodes
            ]

    def inner_links(self) -> tuple[np.ndarray, np.ndarray]:
        """Link the centre of every matched node to the points in its subtree."""
        nodes, members = self._members(np.flatnonzero(self.rows_near))
        return self.first + self.tree.start[nodes], self.first + members

    def near(self) -> np.ndarray:
        """Return the number of rows matched to each point, excluding its own duplicates."""
        nodes, members = self._members(np.flatnonzero(self.rows_near))
        counts = np.bincount(members, self.rows_near[nodes], len(self.ids)).astype(
            np.int64
        )
        return counts - self.copies * self.counted_itself

    def _members(self, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays pairing each node with every point in its subtree."""
        start = self.tree.start[nodes]
        stop = self.tree.stop[nodes]
        node_indices, members = expand_ranges(start, stop - start)
        return nodes[node_indices], members


def _link_block(pairs: pa.Table, trees: pa.Table, threshold: float) -> pa.Table:
    """Find links between each ``tile`` in a block and its ``partner``, which may be the same tile.

    Return one row per linked point, regardless of partner count, with its neighbour count ``near``
    and an edge to one point in its component. Tiles are sorted to keep the output deterministic.
    """
    tiles = {}
    point_count = 0
    trees = trees.sort_by("tile")
    for tile_id, tree in zip(trees["tile"].to_pylist(), trees["tree"]):
        tiles[tile_id] = _Tile(tree.as_py(), first=point_count)
        point_count += len(tiles[tile_id].ids)

    def iter_links() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for tile, partner in zip(
            pairs["tile"].to_pylist(), pairs["partner"].to_pylist()
        ):
            yield from tiles[tile].meet(tiles[partner], threshold)
        yield from (tile.inner_links() for tile in tiles.values())

    parents = spanning_forest(point_count, iter_links())
    ids = np.concatenate([tile.ids for tile in tiles.values()])
    neighbour_counts = np.concatenate([tile.near() for tile in tiles.values()])
    return pa.table({"src": ids, "dst": ids[parents], "near": neighbour_counts}).filter(
        neighbour_counts > 0
    )
