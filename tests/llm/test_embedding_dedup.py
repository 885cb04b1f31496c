import math
from unittest.mock import patch

import numpy as np
import pytest

from kerbside.llm import embedding_dedup, queries
from kerbside.llm.cover_tree import (
    build_tree,
    find_similar_node_pairs,
    distance,
    normalise_vectors,
)
from kerbside.llm.embedding_dedup import similar_vector_groups
from tests.llm.corpora import reference_connected_components, with_conflicting_columns
from tests.support import assert_matches_sql, assert_rows_equal, table

SCHEMA = "vec_id bigint, embedding array<double>, label int"


def make_clustered_vectors(size: int, dimensions: int, seed: int) -> np.ndarray:
    """Generate clustered vectors with varying spread, from exact duplicates to mostly noise."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(12, dimensions))[rng.integers(12, size=size)]
    noise_scales = rng.choice([0, 1e-9, 0.01, 0.2, 0.3, 3], size=(size, 1))
    return centres + noise_scales * rng.normal(size=(size, dimensions))


def subtree_indices(tree, node):
    return tree.order[tree.start[node] : tree.stop[node]]


def test_tree_satisfies_nesting_covering_and_separation_invariants():
    points = normalise_vectors(make_clustered_vectors(2000, 3, seed=0))
    tree = build_tree(points)
    assert sorted(tree.order) == list(range(len(points)))
    for node in np.flatnonzero(tree.stop - tree.start > 1):
        members = subtree_indices(tree, node)
        children = tree.child[node] + np.arange(tree.children[node])
        assert np.array_equal(
            np.concatenate([subtree_indices(tree, child) for child in children]),
            members,
        )
        assert (
            distance(points[members] @ points[members[0]]).max()
            <= tree.radius[node] + 1e-7
        )
        if len(members) > 16 and tree.radius[node] > 1e-4:
            child_radius = 2.0 ** (math.ceil(math.log2(tree.radius[node])) - 1)
            centres = points[tree.order[tree.start[children]]]
            assert tree.radius[children].max() <= child_radius + 1e-7
            assert (
                distance(centres @ centres.T)[np.triu_indices(len(centres), 1)].min()
                > child_radius
            )


@pytest.mark.parametrize("dimensions", [1, 3, 64])
@pytest.mark.parametrize("threshold", [-0.5, 0.93, 0.9999])
def test_traversal_finds_each_similar_pair_exactly_once(dimensions, threshold):
    left_points, right_points = np.split(
        normalise_vectors(make_clustered_vectors(500, dimensions, seed=1)), [300]
    )
    left = build_tree(left_points)
    right = build_tree(right_points)
    pair_counts = np.zeros((300, 200), int)
    for batch in find_similar_node_pairs(
        left, left_points, right, right_points, threshold
    ):
        for left_node, right_node in zip(*batch):
            pair_counts[
                np.ix_(
                    subtree_indices(left, left_node), subtree_indices(right, right_node)
                )
            ] += 1
    assert np.array_equal(pair_counts, left_points @ right_points.T >= threshold)


def test_tight_cluster_yields_single_node_pair():
    points = normalise_vectors(1 + np.random.default_rng(2).normal(0, 0.01, (3000, 16)))
    tree = build_tree(points)
    assert [
        len(left_nodes)
        for left_nodes, _ in find_similar_node_pairs(tree, points, tree, points, 0.93)
    ] == [1]


@pytest.mark.parametrize(("dimensions", "tile_rows"), [(5, 4), (32, 100)])
def test_groups_match_brute_force(spark_at_scale, dimensions, tile_rows):
    vectors = make_clustered_vectors(400, dimensions, seed=3)
    labels = np.arange(400) % 5 // 3
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(400, dtype=bool)
    )
    groups = reference_connected_components(range(400), np.argwhere(adjacency).tolist())
    df = table(
        spark_at_scale, zip(range(400), vectors.tolist(), labels.tolist()), SCHEMA
    )
    expected = [
        (n, int(adjacency[n].sum()), groups[n], groups[n] == n) for n in range(400)
    ]
    assert_rows_equal(similar_vector_groups(df, tile_rows=tile_rows), expected)


def test_large_near_duplicate_clusters_are_grouped_without_shuffling_trees(spark):
    vectors = np.random.default_rng(5).normal(0, 0.01, (300, 8)) + np.repeat(
        [[1], [-1]], 150, 0
    )
    df = table(
        spark, [(n, vector, 0) for n, vector in enumerate(vectors.tolist())], SCHEMA
    )
    with patch.object(
        embedding_dedup, "_traverse", wraps=embedding_dedup._traverse
    ) as traverse:
        groups = similar_vector_groups(df, tile_rows=10)
    assert_rows_equal(
        groups, [(n, 149, n // 150 * 150, n % 150 == 0) for n in range(300)]
    )
    # Each of the 31 tiles is paired with itself, and the one spanning both clusters with the rest.
    assert traverse.call_args.args[0].count() == 31 + 30


@pytest.mark.parametrize(("megabytes", "width"), [(8, 4), (100, 1)])
def test_trees_are_shuffled_once_per_band_and_blocks_fit_in_memory(
    spark, megabytes, width
):
    tiles = spark.range(200).selectExpr(
        "0 AS space", "id AS tile", f"{megabytes << 20} AS bytes"
    )
    pairs = tiles.selectExpr("*", "explode(sequence(tile, 199)) AS partner")
    block_tiles = embedding_dedup._get_block_tiles(
        embedding_dedup._assign_blocks(pairs)
    ).toPandas()
    assert set(block_tiles.groupby("tile").size()) == {200 // width}
    assert block_tiles.groupby(["band", "other_band"]).size().max() == 2 * width


def test_query_matches_reference_sql(spark, data_dir, tmp_path):
    rows = [
        (n, vector, n % 2)
        for n, vector in enumerate(make_clustered_vectors(200, 16, seed=4).tolist())
    ]
    synthetic_df = table(spark, rows, SCHEMA.replace("double", "float"))
    synthetic_df.write.parquet(str(tmp_path / "embeddings.parquet"))
    for input_dir in (data_dir, str(tmp_path)):
        result = queries.similar_embeddings(spark, input_dir)
        assert_matches_sql(result, queries.SIMILAR_EMBEDDINGS_SQL, input_dir)


def test_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    singletons = [(10 + n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    singletons += [(30, [1.0, 0.0], None), (31, [1.0, 0.0], None), (32, [1.0, 0.0], 2)]
    singletons += [(33, [1.0, 0.0, 0.0], 1), (34, [-1.0, 0.0], 1)]
    duplicates = [
        (2, [1.0, 0.0], 1),
        (2, [1.0, 0.0], 1),
        (1, [1e300, 0.0], 1),
        (None, [1e-300, 0.0], 1),
    ]
    result = similar_vector_groups(
        with_conflicting_columns(table(spark, singletons + duplicates, SCHEMA))
    )
    expected = [(vec_id, 0, vec_id, True) for vec_id, *_ in singletons]
    assert_rows_equal(
        result, expected + [(vec_id, 3, 1, vec_id == 1) for vec_id, *_ in duplicates]
    )


def test_empty_table(spark):
    assert similar_vector_groups(table(spark, [], SCHEMA)).count() == 0
