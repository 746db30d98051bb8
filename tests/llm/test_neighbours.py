"""Tests for the k-means tree nearest-neighbour search against brute-force search."""

import numpy as np
import pytest

from feedmill.llm import neighbours
from feedmill.llm.kmeans_tree import KMeansTree
from feedmill.llm.neighbours import SearchConfig
from tests.builders import collect_sorted
from tests.llm.corpus import create_documents_df

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def generate_clustered_vectors(count: int, noise_std: float) -> np.ndarray:
    rng = np.random.default_rng(0)
    return rng.normal(size=(40, 16))[
        rng.integers(0, 40, count)
    ] + noise_std * rng.normal(size=(count, 16))


def search(
    spark, rows: list[tuple], config: SearchConfig = SearchConfig()
) -> list[tuple]:
    vectors_df = create_documents_df(spark, rows, VECTORS_SCHEMA)
    return collect_sorted(
        neighbours.find_nearest_neighbours(
            vectors_df, vectors_df.filter("vec_id % 10 = 0"), config
        )
    )


def test_traversal_starts_at_assigned_leaf_and_visits_each_leaf_once():
    points = generate_clustered_vectors(2000, 0.3)
    tree = KMeansTree.fit(points, branching=4, leaf_size=30, seed=0)
    traversals = [list(traversal) for traversal in tree.traversals(points[:50])]
    assert np.bincount(tree.assign(points)).max() < 60
    assert [traversal[0] for traversal in traversals] == tree.assign(
        points[:50]
    ).tolist()
    assert all(
        sorted(traversal) == list(range(tree.n_leaves)) for traversal in traversals
    )


def test_leaf_visits_increase_to_meet_recall_beyond_calibration_sample(spark):
    config = SearchConfig(
        max_fitted_vectors=1500,
        max_calibration_queries=120,
        shard_vectors=500,
        tile_queries=150,
    )
    leaf_visits = []
    for points in (
        generate_clustered_vectors(4000, 0.2),
        generate_clustered_vectors(4000, 5.0),
    ):
        results = search(spark, list(enumerate(points.tolist())), config)
        unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
        cosines = unit_vectors @ unit_vectors.T - 3 * np.eye(len(points))
        ground_truth = {
            (query, neighbour)
            for query in range(0, 4000, 10)
            for neighbour in np.argsort(-cosines[query])[:5]
        }
        assert [row[:2] for row in results] == [
            (query, rank) for query in range(0, 4000, 10) for rank in range(1, 6)
        ]
        assert [row[3] for row in results] == pytest.approx(
            [cosines[row[0], row[2]] for row in results], abs=1e-14
        )
        assert len(ground_truth & {(row[0], row[2]) for row in results}) >= 0.9 * len(
            ground_truth
        )
        leaf_visits.append(results[0][4])
    assert leaf_visits[0] <= 8 < leaf_visits[1]


def test_ties_between_identical_vectors_are_broken_by_smallest_id(spark):
    points = generate_clustered_vectors(900, 1.0)
    points[300:] = points[300]
    results = search(
        spark, list(enumerate(points.tolist()))[::-1], SearchConfig(shard_vectors=100)
    )
    assert [row[2] for row in results if row[0] == 300] == [301, 302, 303, 304, 305]
    assert [row[2] for row in results if row[0] == 890] == [300, 301, 302, 303, 304]


def test_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [None, 1.0],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
    ]
    rows = [
        (0, [3.0, 0.0]),
        (0, [3.0, 0.0]),
        (1, [1e300, 1e300]),
        (2, [-1e-300, 0.0]),
        (2, [-1e-300, 0.0]),
    ]
    rows += [(None, [1.0, 0.0]), (10, [1.0, 0.0, 0.0]), (20, [1.0]), (21, [5.0])]
    rows += [(100 + 10 * i, vector) for i, vector in enumerate(invalid_vectors)]
    expected = [
        (0, 1, 1, pytest.approx(0.5**0.5)),
        (0, 2, 2, -1),
        (0, 3, 2, -1),
        (20, 1, 21, 1),
    ]
    assert [row[:4] for row in search(spark, rows)] == expected


def test_empty_table(spark):
    assert search(spark, []) == []
