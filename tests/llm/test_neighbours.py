import math
from collections import defaultdict

import numpy as np
import pytest

from tests.llm.support import table, with_conflicting_columns
from tests.support import read_input_rows
from vigilake.llm import queries
from vigilake.llm.hamming import MultiProbeIndex, hamming_distances
from vigilake.llm.neighbours import BinaryCoder, NeighbourSearch


def vectors(spark, rows):
    return with_conflicting_columns(
        table(spark, rows, "vec_id long, embedding array<float>")
    )


def recall(hits: list, matrix: np.ndarray, query_ids: range, k: int) -> float:
    """Validate the ranks and scores of the hits and return recall@k against brute-force search."""
    hits_by_query = defaultdict(list)
    for hit in sorted(hits, key=lambda hit: hit.rank):
        assert hit.score == pytest.approx(
            matrix[hit.query_id] @ matrix[hit.vec_id], rel=1e-12
        )
        hits_by_query[hit.query_id].append(hit)
    true_positives = 0
    for query_id in query_ids:
        query_hits = hits_by_query[query_id]
        assert [hit.rank for hit in query_hits] == list(range(1, k + 1))
        assert query_hits == sorted(
            query_hits, key=lambda hit: (-hit.score, hit.vec_id)
        )
        ranked_ids = np.argsort(-(matrix * matrix[query_id]).sum(axis=1), kind="stable")
        true_positives += len(
            set(ranked_ids[ranked_ids != query_id][:k])
            & {hit.vec_id for hit in query_hits}
        )
    return true_positives / (k * len(query_ids))


@pytest.mark.parametrize("count", [500, 40_000])
def test_multi_probe_index_returns_all_codes_within_radius(count):
    codes = np.random.default_rng(0).integers(0, 2**64, (count, 2), np.uint64)
    index = MultiProbeIndex(codes)
    for radius in (0, 7, 47, 55, 200):
        expected = np.flatnonzero(hamming_distances(codes, codes[3]) <= radius)
        assert np.array_equal(index.within(codes[3], radius), expected)


def test_learned_rotation_quantises_better_than_random_rotation():
    rng = np.random.default_rng(1)
    sample = (
        rng.normal(size=(8, 63))[rng.integers(0, 8, 400)]
        + rng.normal(size=(400, 63)) / 4
    )
    sample /= np.linalg.norm(sample, axis=1, keepdims=True)
    learned_rotation = BinaryCoder.fit(sample, 1.0, 64).rotation
    random_rotation = np.linalg.qr(rng.normal(size=(64, 64)))[0]
    assert np.allclose(learned_rotation @ learned_rotation.T, np.eye(64))
    assert (
        abs(sample @ learned_rotation[:-1]).mean()
        > 1.1 * abs(sample @ random_rotation[:-1]).mean()
    )


def test_recall_across_shards_with_varying_norms_and_duplicate_vectors(spark):
    rng = np.random.default_rng(0)
    matrix = (rng.normal(size=(1_500, 24)) * rng.lognormal(0, 0.4, (1_500, 1))).astype(
        np.float32
    )
    matrix[::3] = matrix[0]
    vectors_df = vectors(spark, enumerate(matrix.tolist()))
    search = NeighbourSearch(k=10, shard_rows=400, block_rows=60, sample_queries=50)
    hits = search.nearest(vectors_df, vectors_df.where("vec_id % 10 = 0")).collect()
    assert recall(hits, matrix.astype(float), range(0, 1_500, 10), 10) >= 0.9


def test_nearest_embeddings_query_meets_recall_threshold(spark, sample_dir):
    rows = sorted(
        read_input_rows(sample_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    matrix = np.array([row["embedding"] for row in rows])
    hits = queries.nearest_embeddings(spark, sample_dir).collect()
    assert recall(hits, matrix, range(0, len(rows), 20), 20) >= 0.9


def test_skips_invalid_vectors_and_returns_all_neighbours_when_fewer_than_k(spark):
    valid_rows = [
        (0, [1, 0]),
        (2, [3, 0]),
        (1, [3, 0]),
        (1, [3, 0]),
        (3, [-1, 0]),
        (3, [5, 5]),
    ]
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [math.nan, 1],
        [math.inf, 1],
        [1, 2, 3],
    ]
    vectors_df = vectors(
        spark, [*valid_rows, *enumerate(invalid_vectors, 10), (None, [9, 9])]
    )
    hits_df = NeighbourSearch().nearest(
        vectors_df, vectors_df.where("vec_id = 0 OR vec_id >= 10")
    )
    assert sorted(map(tuple, hits_df.collect())) == [
        (0, 1, 1, 3.0),
        (0, 2, 2, 3.0),
        (0, 3, 3, -1.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0, 2.0])]])
def test_empty_or_single_row_input_returns_no_hits(spark, rows):
    assert (
        NeighbourSearch().nearest(vectors(spark, rows), vectors(spark, rows)).isEmpty()
    )
