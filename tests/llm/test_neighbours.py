import math

import numpy as np
import pytest

from fraudmart.llm.neighbours import (
    CollisionHashing,
    CollisionIndex,
    nearest_neighbours,
)
from fraudmart.llm.queries import embedding_neighbours
from tests.llm.corpus import read_sample_rows, with_clashing_columns
from tests.support import rows

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>"


def recall(neighbours: list[tuple], vectors: np.ndarray, k: int) -> float:
    """Return recall@k, asserting that results are complete, exactly scored and sorted. IDs index into ``vectors``."""
    hits, query_ids = 0, range(0, len(vectors), 20)
    assert [row[:2] for row in neighbours] == [
        (query_id, rank) for query_id in query_ids for rank in range(1, k + 1)
    ]
    for i, query_id in enumerate(query_ids):
        scores = vectors @ vectors[query_id]
        scores[query_id] = -np.inf
        _, _, ids, actual_scores = zip(*neighbours[i * k : (i + 1) * k])
        assert actual_scores == pytest.approx(
            sorted(scores[list(ids)], reverse=True), rel=1e-12
        )
        hits += len(set(ids) & set(np.argsort(-scores)[:k]))
    return hits / len(neighbours)


def test_query_recall_is_at_least_90_percent(spark, large_corpus):
    embeddings = sorted(
        read_sample_rows(large_corpus, "embeddings"), key=lambda row: row["vec_id"]
    )
    vectors = np.array([row["embedding"] for row in embeddings])
    assert recall(rows(embedding_neighbours(spark, large_corpus)), vectors, 20) >= 0.9


def test_recall_across_shards_and_blocks_with_varying_norms(spark):
    rng = np.random.default_rng(0)
    vectors = rng.standard_normal((1_500, 24)) * rng.lognormal(0, 1, (1_500, 1))
    df = spark.createDataFrame(list(enumerate(vectors.tolist())), EMBEDDING_SCHEMA)
    hashing = CollisionHashing(shard_rows=400, block_rows=30)
    assert (
        recall(
            rows(nearest_neighbours(df, df.filter("vec_id % 20 = 0"), 10, hashing)),
            vectors,
            10,
        )
        >= 0.9
    )


def test_collision_counting_prunes_distant_vectors_before_verification(monkeypatch):
    rng = np.random.default_rng(1)
    vectors = np.repeat(rng.standard_normal((100, 64)), 40, axis=0) + rng.normal(
        0, 0.3, (4_000, 64)
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    index = CollisionIndex(np.arange(4_000), vectors, CollisionHashing())
    candidate_counts = []
    verify = index._verify
    monkeypatch.setattr(
        index,
        "_verify",
        lambda mask, *args: candidate_counts.append(mask.sum()) or verify(mask, *args),
    )
    assert all(
        set(ids) < set(range(40))
        for ids, _ in index.search(np.arange(10), vectors[:10], 20)
    )
    assert max(candidate_counts) < 100


def test_ignores_invalid_and_duplicate_vectors(spark):
    valid = [
        (0, [1.0, 0.0]),
        (3, [2.0, 1.0]),
        (1, [2.0, 5.0]),
        (2, [-1.0, 0.0]),
        (2, [-1.0, 0.0]),
        (4, [1.0] * 3),
    ]
    invalid = [
        None,
        [],
        [0.0, 0.0],
        [9.0, None],
        [9.0, math.nan],
        [math.inf, 1.0],
        [-math.inf, 1.0],
    ]
    df = spark.createDataFrame(
        [*valid, *enumerate(invalid, 10), (None, [9.0, 9.0])], EMBEDDING_SCHEMA
    )
    df = with_clashing_columns(df, "score", "rank")
    neighbours = nearest_neighbours(df, df.filter("vec_id = 0 OR vec_id > 3"))
    assert rows(neighbours) == [(0, 1, 1, 2.0), (0, 2, 3, 2.0), (0, 3, 2, -1.0)]


def test_breaks_ties_between_identical_vectors_by_id(spark):
    df = spark.createDataFrame(
        [(vec_id, [0.1, 0.7, 0.3]) for vec_id in range(900)], EMBEDDING_SCHEMA
    )
    neighbours = nearest_neighbours(
        df, df.filter("vec_id = 1"), 3, CollisionHashing(shard_rows=300)
    )
    assert rows(neighbours, "rank", "vec_id") == [(1, 0), (2, 2), (3, 3)]


def test_handles_empty_input(spark):
    empty_df = spark.createDataFrame([], EMBEDDING_SCHEMA)
    assert nearest_neighbours(empty_df, empty_df).collect() == []
