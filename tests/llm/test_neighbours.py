"""Tests for exact probing in Hamming space and approximate nearest neighbour recall."""

import math

import numpy as np
import pytest

from claimloom.llm import queries
from claimloom.llm.hamming import MultiIndex, Quantizer
from claimloom.llm.neighbours import HashIndex
from tests.helpers import read_stored_rows


def table(spark, rows):
    schema = "vec_id long, embedding array<double>, code int, shard int, score int"
    return spark.createDataFrame([(*row, 0, 0, 0) for row in rows], schema)


def compute_recall(result_df, ids, vectors, query_ids):
    """Return recall@10, asserting that each query has ten results sorted by exact distance."""
    rows, hits = sorted(result_df.collect()), 0
    assert [row[:2] for row in rows] == [
        (q, rank) for q in query_ids for rank in range(1, 11)
    ]
    for i, query_id in enumerate(query_ids):
        distances = dict(
            zip(ids, np.linalg.norm(vectors - vectors[ids.index(query_id)], axis=1))
        )
        del distances[query_id]
        retrieved = [(row.score, row.vec_id) for row in rows[10 * i : 10 * i + 10]]
        assert retrieved == sorted(retrieved)
        assert all(
            score == pytest.approx(distances[vec_id], rel=1e-12)
            for score, vec_id in retrieved
        )
        nearest_ids = sorted(distances, key=lambda vec_id: (distances[vec_id], vec_id))[
            :10
        ]
        hits += len(set(nearest_ids) & {vec_id for _, vec_id in retrieved})
    return hits / len(rows)


@pytest.mark.parametrize("bits, rows", [(64, 5000), (64, 0), (37, 300), (3, 50)])
def test_probing_is_exact_for_every_radius(bits, rows):
    rng = np.random.default_rng(bits)
    query = int(rng.integers(2**bits, dtype=np.uint64))
    flips = rng.random((rows, bits)) < rng.random((rows, 1))
    codes = flips @ (np.uint64(1) << np.arange(bits, dtype=np.uint64)) ^ np.uint64(
        query
    )
    index = MultiIndex(codes, bits)
    for radius in range(bits + 1):
        assert np.array_equal(
            index.within(query, radius), np.flatnonzero(flips.sum(1) <= radius)
        )


def test_rotation_is_orthogonal_and_quantizes_better_than_pca():
    sample = np.random.default_rng(0).normal(size=(2000, 16)) * np.linspace(0.1, 3, 16)
    centre, directions = Quantizer.fit(sample, seed=0)
    assert np.allclose(directions.T @ directions, np.eye(16))
    assert (
        np.abs((sample - centre) @ directions).sum()
        > 1.1 * np.abs(sample - centre).sum()
    )


def test_small_radius_gives_high_recall_on_clusters_across_shards_and_blocks(spark):
    rng = np.random.default_rng(0)
    vectors = np.repeat(rng.normal(size=(50, 96)), 30, 0) + rng.normal(
        0, 0.2, (1500, 96)
    )
    vectors[1000:] = vectors[1000]
    embeddings_df = table(spark, enumerate(vectors.tolist()))
    index = HashIndex.build(embeddings_df, shard_values=96 * 400)
    assert index.shards == 4 and index.radius < 16
    result_df = index.search(embeddings_df.filter("vec_id % 25 = 0"), block_rows=25)
    assert (
        compute_recall(result_df, list(range(1500)), vectors, range(0, 1500, 25)) >= 0.9
    )

    outlier_df = table(spark, [(-1, rng.normal(size=96).tolist())])
    assert index.search(outlier_df).count() == 10


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    valid_rows = [
        (0, [1.0, 0.0]),
        (3, [1.0, 2.0]),
        (2, [1.0, -2.0]),
        (1, [4.0, 4.0]),
        (4, [1.0, 0.0]),
    ]
    df = table(
        spark,
        [
            *valid_rows,
            *valid_rows[:2],
            (None, [1.0, 0.0]),
            *enumerate(invalid_vectors, 100),
        ],
    )
    result_df = HashIndex.build(df).search(df.filter("vec_id = 0 OR vec_id >= 100"))
    assert sorted(result_df.collect()) == [
        (0, 1, 4, 0),
        (0, 2, 2, 2),
        (0, 3, 3, 2),
        (0, 4, 1, 5),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_search_is_empty_when_no_neighbours_exist(spark, rows):
    assert HashIndex.build(table(spark, rows)).search(table(spark, rows)).isEmpty()


@pytest.mark.parametrize("folder", ["tables", "large_tables"])
def test_nearest_neighbours_query_recall(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = read_stored_rows(data_dir, "embeddings")
    ids = [row["vec_id"] for row in rows]
    vectors = np.array([row["embedding"] for row in rows])
    query_ids = sorted(vec_id for vec_id in ids if vec_id % 100 == 0)
    assert (
        compute_recall(
            queries.nearest_neighbours(spark, data_dir), ids, vectors, query_ids
        )
        >= 0.9
    )
