"""Multi-index probing has no false negatives, and vector search agrees with brute force."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderloom.llm import queries
from orderloom.llm.multi_index import HammingBall, MultiIndex, Quantizer
from orderloom.llm.neighbours import VectorIndex
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import make_docs_df, read_rows

pytestmark = pytest.mark.side_by_side

SCHEMA = "vec_id long, embedding array<double>"


def compute_recall(results, rows, query_stride):
    """Validate the ranks and scores in `results` and return recall@5 against brute force."""
    ids = np.array([row[0] for row in rows])
    vectors = np.array([row[1] for row in rows])
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = []
    for query_idx in np.flatnonzero(ids % query_stride == 0):
        cosines = dict(zip(ids, unit_vectors @ unit_vectors[query_idx], strict=True))
        del cosines[ids[query_idx]]
        matches = sorted(row[1:] for row in results if row[0] == ids[query_idx])
        assert [rank for rank, *_ in matches] == [1, 2, 3, 4, 5]
        assert matches == sorted(matches, key=lambda row: (-row[2], row[1]))
        assert all(
            score == pytest.approx(cosines[vec_id], abs=1e-12)
            for _, vec_id, score in matches
        )
        nearest = sorted(
            cosines, key=lambda vec_id: (-round(cosines[vec_id], 12), vec_id)
        )[:5]
        hits += [vec_id in nearest for _, vec_id, _ in matches]
    return np.mean(hits)


@pytest.mark.parametrize(("count", "words"), [(1, 1), (300, 1), (2000, 2), (40, 4)])
def test_hamming_ball_contains_exactly_the_codes_within_radius(count, words):
    codes = np.random.default_rng(count).integers(0, 2**64, (count, words), np.uint64)
    for query in (codes[0], ~codes[0]):
        ball = HammingBall(MultiIndex(codes), query)
        distances = np.bitwise_count(codes ^ query).sum(axis=1)
        for radius in (*range(0, 64 * words, 3), 64 * words):
            expected = np.flatnonzero(
                (distances.astype(int) > ball.radius) & (distances <= radius)
            )
            np.testing.assert_array_equal(ball.grow(radius), expected)


def test_quantizer_rotation_aligns_data_with_hypercube_vertices():
    rng = np.random.default_rng(1)
    noisy_vertices = rng.choice([-1.0, 1.0], (2000, 4)) + rng.normal(0, 0.05, (2000, 4))
    points = noisy_vertices @ np.linalg.qr(rng.normal(size=(4, 4)))[0] / 2
    quantizer = Quantizer.fit(points, 64)
    # The mean absolute component is 0.42 for a random rotation and 0.5 for the optimal one.
    assert abs((points - quantizer.centre) @ quantizer.projection).mean() > 0.45


def test_recall_across_blocks_with_one_third_duplicate_vectors(strained):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(1500, 24)) + 0.5
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist()))
    index = VectorIndex.build(make_docs_df(strained, rows, SCHEMA), sample_rows=300)
    is_query = F.col("vec_id") % 10 == 0
    neighbours_df = index.search(is_query, 5, block_values=24 * 100)
    recall = compute_recall(collect_rows(neighbours_df), rows, 10)
    assert recall >= 0.97 and index.recall(neighbours_df, is_query, 5) == pytest.approx(
        recall
    )
    assert index.recall(neighbours_df.where("rank > 1"), is_query, 5) <= 0.8


def test_search_skips_invalid_rows_and_breaks_ties_by_lowest_id(spark):
    invalid = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [np.nan, 1.0],
        [np.inf, 1.0],
        [1.0, 0.0, 0.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (9, [3e200, 4e200]),
        (8, [3.0, 4.0]),
        (7, [-1e-200, 0.0]),
    ] * 2
    rows += [
        (None, [1.0, 0.0]),
        (8, [5.0, 0.0]),
        (6, [3.0, 4.0]),
        *enumerate(invalid, start=50),
    ]
    index = VectorIndex.build(make_docs_df(spark, rows, SCHEMA))
    results = sorted(collect_rows(index.search(F.col("vec_id") % 50 == 0, 5)))
    assert_same_rows(
        [row[2:] for row in results], [(6, 0.6), (8, 0.6), (9, 0.6), (7, -1.0)]
    )
    assert [row[2] for row in results if row[2] != 9] == [6, 8, 7]


def test_nearest_neighbours_query_on_sample_embeddings(spark, samples):
    rows = read_rows(samples / "sf0.1", "embeddings", "vec_id", "embedding")
    results = collect_rows(queries.nearest_neighbours(spark, samples / "sf0.1"))
    assert compute_recall(results, rows, 50) >= 0.97
