"""Test approximate nearest neighbour search for high recall, exact scores and early pruning of candidates."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.llm.support import with_clashing_columns
from tipscope.llm.adaptive_scan import TopKNeighbours, Vectors
from tipscope.llm.neighbours import (
    build_index,
    measure_recall,
    search,
    filter_valid_vectors,
)

SCHEMA = "vec_id bigint, embedding array<double>"


def table(spark, rows):
    return filter_valid_vectors(
        with_clashing_columns(spark.createDataFrame(list(rows), SCHEMA).coalesce(2))
    )


def pairwise_cosine_similarity(matrix):
    normalized = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    return normalized @ normalized.T - 9 * np.eye(len(matrix))


def make_clustered_vectors(num_rows, dimensions, spread):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(40, dimensions))
    return centroids[rng.integers(40, size=num_rows)] + rng.normal(
        0, spread, (num_rows, dimensions)
    )


@pytest.mark.parametrize(("spread", "most_probed"), [(0.4, 0.2), (100, 0.9)])
def test_recall_against_brute_force(spark, spread, most_probed):
    matrix = make_clustered_vectors(3000, 40, spread)
    vectors = table(spark, enumerate(matrix.tolist()))
    index = build_index(vectors)
    queries = vectors.filter(col("vec_id") % 25 == 0)
    neighbours_df = search(index, queries, 5, segment_rows=500)
    rows = neighbours_df.collect()
    cosines = pairwise_cosine_similarity(matrix)

    assert len(rows) == 120 * 5 and index.list_sizes.sum() == 3000
    assert [row.score for row in rows] == pytest.approx(
        [cosines[row.query_id, row.vec_id] for row in rows], abs=1e-12
    )
    recall = np.mean(
        [row.vec_id in np.argsort(-cosines[row.query_id])[:5] for row in rows]
    )
    assert recall >= 0.95
    assert measure_recall(index, queries, neighbours_df, 5) == pytest.approx(recall)
    assert index.probes <= most_probed * len(index.centroids)


def test_scan_prunes_most_candidates_without_losing_true_neighbours():
    matrix = make_clustered_vectors(4000, 128, 0.5)
    rotation, _ = np.linalg.qr(np.random.default_rng(1).normal(size=(128, 128)))
    vectors = Vectors.rotate(np.arange(4000), matrix, rotation, block_width=16)
    top_k = TopKNeighbours(vectors[:20], k=5, epsilon=2.1)
    num_fully_scored = sum(
        top_k.scan(np.arange(20), vectors[start : start + 100])
        for start in range(0, 4000, 100)
    )
    assert num_fully_scored < 0.05 * 20 * 4000
    assert (
        top_k.results()[1].reshape(20, 5)
        == np.argsort(-pairwise_cosine_similarity(matrix)[:20])[:, :5]
    ).all()


def test_breaks_ties_by_smallest_id_across_list_segments(spark):
    matrix = make_clustered_vectors(900, 8, 1.0)
    matrix[::3] = matrix[0]
    vectors = table(spark, enumerate(matrix.tolist()))
    rows = search(
        build_index(vectors), vectors.filter("vec_id = 6"), 4, segment_rows=50
    ).collect()
    assert [(row["rank"], row.vec_id) for row in sorted(rows)] == [
        (1, 0),
        (2, 3),
        (3, 9),
        (4, 12),
    ]


def test_excludes_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_embeddings = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    valid_rows = [
        (0, [1e300, 0.0]),
        (1, [1e-300, 1e-300]),
        (2, [-1.0, 0.0]),
        (2, [-1.0, 0.0]),
    ]
    vectors = table(
        spark,
        [*valid_rows, (None, [1.0, 0.0]), *enumerate(invalid_embeddings, start=10)],
    )
    rows = sorted(search(build_index(vectors), vectors, 5).collect())
    pairs = [(row.query_id, row.vec_id) for row in rows]
    assert pairs == [(0, 1), (0, 2), (0, 2), (1, 0), (1, 2), (1, 2), (2, 1), (2, 0)]
    assert [row.score for row in rows[:2]] == pytest.approx([0.5**0.5, -1])


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_no_neighbours_for_empty_or_single_vector_input(spark, rows):
    vectors = table(spark, rows)
    assert search(build_index(vectors), vectors, 5).count() == 0
