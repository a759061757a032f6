"""Tests for embedding near-duplicate detection, with recall measured against a brute-force reference."""

import math

import numpy as np
import pytest

from tests.llm.corpora import with_conflicting_columns
from tests.llm.plainly import connected_components
from tickloom.llm.multi_index import MultiIndex, measure_recall, find_near_duplicates


def make_embeddings(spark, rows):
    return spark.createDataFrame(
        list(rows), "vec_id long, embedding array<double>"
    ).coalesce(2)


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def exact_adjacency_matrix(vectors):
    return (normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.9) & ~np.eye(
        len(vectors), dtype=bool
    )


def test_visits_each_cell_once_in_ascending_distance_order():
    rng = np.random.default_rng(0)
    points = normalize_vectors(rng.normal(size=(200, 7)))
    index = MultiIndex.fit(points, 5, rng)
    visited = np.column_stack(list(index.traverse(points)))
    centroids = np.array(
        [np.r_[first, second] for first in index.first for second in index.second]
    )
    assert (np.sort(visited, axis=1) == np.arange(25)).all()
    assert (
        np.diff(np.linalg.norm(centroids[visited] - points[:, None], axis=2), axis=1)
        > -1e-12
    ).all()


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(1)
    base_vectors = normalize_vectors(rng.normal(size=(2000, 64)))
    orthogonal = rng.normal(size=(2000, 64))
    orthogonal = normalize_vectors(
        orthogonal
        - (orthogonal * base_vectors).sum(axis=1, keepdims=True) * base_vectors
    )
    cosines = np.where(np.arange(2000) % 4, 0.9001, 0.8999)[:, None]
    vectors = rng.permutation(
        np.vstack(
            [
                base_vectors,
                3 * (cosines * base_vectors + np.sqrt(1 - cosines**2) * orthogonal),
            ]
        )
    )
    embeddings = make_embeddings(spark, enumerate(vectors.tolist()))
    result = find_near_duplicates(embeddings, tile_values=64_000)
    actual = np.array([row.n_links for row in result.orderBy("vec_id").collect()])
    expected = exact_adjacency_matrix(vectors).sum(axis=1)
    assert (actual <= expected).all() and actual.sum() / expected.sum() >= 0.95
    assert (
        measure_recall(embeddings, result, every=5)
        == actual[::5].sum() / expected[::5].sum()
    )


@pytest.mark.parametrize("tile_values", [2**19, 64 * 40])
def test_counts_are_exact_for_skewed_cell_with_duplicates_and_chains(
    spark, tile_values
):
    rng = np.random.default_rng(2)
    dense_cluster = np.ones(6) + rng.normal(size=(120, 6)) * 0.3
    vectors = rng.permutation(
        np.vstack([dense_cluster, dense_cluster[[0] * 30], rng.normal(size=(150, 6))])
    )
    adjacency = exact_adjacency_matrix(vectors)
    roots = connected_components(range(len(vectors)), np.argwhere(adjacency).tolist())
    result = find_near_duplicates(
        make_embeddings(spark, enumerate(vectors.tolist())),
        target_recall=1,
        tile_values=tile_values,
    )
    assert sorted(map(tuple, result.collect())) == [
        (i, adjacency[i].sum(), root, i == root) for i, root in roots.items()
    ]


def test_handles_edge_case_vectors_duplicate_rows_and_conflicting_columns(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    rows = [
        *enumerate(invalid_vectors),
        (20, [1e300, 1e300]),
        (21, [1e-300, 1e-300]),
        (21, [1e-300, 1e-300]),
        (None, [1.0, 1.0]),
    ]
    rows += [(30, [2.0]), (31, [5.0]), (32, [-5.0])]
    result = (
        find_near_duplicates(with_conflicting_columns(make_embeddings(spark, rows)))
        .orderBy("vec_id")
        .collect()
    )
    assert list(map(tuple, result)) == [
        (None, 0, None, True),
        *((i, 0, i, True) for i in range(len(invalid_vectors))),
        (20, 1, 20, True),
        *[(21, 1, 20, False)] * 2,
        (30, 1, 30, True),
        (31, 1, 30, False),
        (32, 0, 32, True),
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(make_embeddings(spark, [])).collect() == []
