"""Nearest neighbour search by inner product, using collision-counting LSH (Gan et al., 2012; Huang et al., 2015).

The index holds one sorted array per random projection. A window is centred on the query's projection in each array,
and a vector *collides* with the query once for each window it falls in. Vectors with enough collisions are scored
exactly. If too few are within the search radius, all windows widen, which is equivalent to rehashing into wider
buckets without rebuilding the index.

Vectors are hash-partitioned into shards and queries into blocks, both of bounded size, and each task searches one
shard for one block. There is no training or sampling: every vector is indexed.
"""

import math
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

NEIGHBOUR_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)

# Windows cover whole pages of a sorted array, so a vector's position can be stored as a one-byte page number.
PAGES = 256
# Distances between unit vectors lie between 0 and 2.
INITIAL_RADIUS = 0.5
MAX_RADIUS = 2.0
# Window half-width as a multiple of the radius. This value best separates near from far when distances are similar.
WINDOW_WIDTH_FACTOR = 1.2


@dataclass(frozen=True)
class CollisionHashing:
    """LSH parameters. ``recall`` is the probability that a vector at the k-th neighbour's distance is a candidate."""

    projections: int = 128
    recall: float = 0.95
    growth: float = 2.0
    shard_rows: int = 8_192
    block_rows: int = 4_096
    seed: int = 0

    def threshold(self) -> int:
        """Return the collision count that a vector exactly at the search radius reaches with probability ``recall``."""
        collision_prob = 2 * NormalDist().cdf(WINDOW_WIDTH_FACTOR) - 1
        stddev = math.sqrt(self.projections * collision_prob * (1 - collision_prob))
        return math.floor(
            self.projections * collision_prob
            - NormalDist().inv_cdf(self.recall) * stddev
        )


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    hashing: CollisionHashing = CollisionHashing(),
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return ``query_id``, 1-based ``rank``, ``vec_id`` and ``score`` for each query's approximate top ``k``.

    Scores are exact double-precision inner products, with ties broken by the smaller id. A query never matches its
    own id and is compared only with vectors of the same dimension. If there are fewer than ``k``, all are returned.

    Rows are skipped if the id is null, or if the vector is null, empty, all zeros, or has a null or non-finite
    component. Duplicate ids keep the lexicographically greatest vector. Other columns are not read. Empty input
    returns an empty result.
    """
    if k < 1 or hashing.growth <= 1:
        raise ValueError("k must be at least 1, and windows must grow")
    vectors, queries = (
        _select_valid_vectors(df, id_col, vector_col) for df in (vectors, queries)
    )
    num_shards = max(1, math.ceil(vectors.count() / hashing.shard_rows))
    num_blocks = max(1, math.ceil(queries.count() / hashing.block_rows))

    def group_by_tile(
        df: DataFrame,
        partition_col: str,
        num_partitions: int,
        replica_col: str,
        num_replicas: int,
    ):
        partitioned = df.withColumn(
            partition_col, pmod(xxhash64("id"), lit(num_partitions)).cast("int")
        )
        replicated = partitioned.withColumn(
            replica_col, explode(sequence(lit(0), lit(num_replicas - 1)))
        )
        return replicated.withColumn("length", size("vector")).groupBy(
            "length", "shard", "block"
        )

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        if not shard.num_rows or not block.num_rows:
            return NEIGHBOUR_SCHEMA.empty_table()
        index = CollisionIndex(*_ids_and_matrix(shard), hashing)
        query_ids, matrix = _ids_and_matrix(block)
        ids, scores = zip(*index.search(query_ids, matrix, k))
        return pa.table(
            [
                np.repeat(query_ids, list(map(len, ids))),
                np.concatenate(ids),
                np.concatenate(scores),
            ],
            NEIGHBOUR_SCHEMA,
        )

    tiles = group_by_tile(vectors, "shard", num_shards, "block", num_blocks).cogroup(
        group_by_tile(queries, "block", num_blocks, "shard", num_shards)
    )
    candidates = tiles.applyInArrow(search_shard, from_arrow_schema(NEIGHBOUR_SCHEMA))
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )


class CollisionIndex:
    """Index of sorted random projections for one shard. ``ids`` must be in ascending order.

    An extra coordinate gives all vectors the same norm (Neyshabur and Srebro, 2015), so a larger inner product
    with a query corresponds to a smaller distance from it.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, hashing: CollisionHashing):
        self.ids = ids
        self.vectors = vectors
        self.hashing = hashing
        norms = np.hypot.reduce(vectors, axis=1, initial=0)
        self.longest = norms.max()
        augmented = np.column_stack(
            [vectors / self.longest, np.sqrt(1 - (norms / self.longest) ** 2)]
        )

        self.directions = np.random.default_rng(hashing.seed).standard_normal(
            (hashing.projections, augmented.shape[1])
        )
        projected = self.directions @ augmented.T
        self.page_starts = np.sort(projected, axis=1)[
            :, np.arange(1, PAGES) * len(ids) // PAGES
        ]
        self.pages = self._pages_of(projected)

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the top ``k`` ids and scores per query, expanding its search radius until it contains all of them."""
        norms = np.hypot.reduce(queries, axis=1, initial=0)
        centres = self.directions[:, :-1] @ (queries / norms[:, None]).T
        results = [None] * len(queries)
        threshold = self.hashing.threshold()

        active, radii = np.arange(len(queries)), np.full(len(queries), INITIAL_RADIUS)
        while len(active):
            half_widths = np.where(
                radii < MAX_RADIUS, WINDOW_WIDTH_FACTOR * radii, np.inf
            )
            low_pages, high_pages = (
                self._pages_of(centres[:, active] + sign * half_widths)
                for sign in (-1, 1)
            )
            kth_cosines = np.full(len(active), -1.0)
            for i, query_idx in enumerate(active):
                is_candidate = (
                    self._collisions(low_pages[:, i, None], high_pages[:, i, None])
                    >= threshold
                )
                ids, scores = results[query_idx] = self._verify(
                    is_candidate & (self.ids != query_ids[query_idx]),
                    queries[query_idx],
                    k,
                )
                if len(ids) == k:
                    kth_cosines[i] = scores[-1] / norms[query_idx] / self.longest
            kth_distances = np.sqrt(2 - 2 * np.clip(kth_cosines, -1, 1))
            should_expand = kth_distances > radii
            active, radii = (
                active[should_expand],
                np.minimum(kth_distances, radii * self.hashing.growth)[should_expand],
            )
        return results

    def _pages_of(self, projected: np.ndarray) -> np.ndarray:
        return np.array(
            [
                np.searchsorted(*pair, side="right")
                for pair in zip(self.page_starts, projected)
            ],
            np.uint8,
        )

    def _collisions(self, low_pages: np.ndarray, high_pages: np.ndarray) -> np.ndarray:
        # uint8 subtraction wraps around, so one comparison rejects pages both below and above the window.
        in_window = self.pages - low_pages <= high_pages - low_pages
        return in_window.view(np.uint8).sum(
            axis=0, dtype=np.min_scalar_type(len(low_pages))
        )

    def _verify(
        self, is_candidate: np.ndarray, query: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        rows = np.flatnonzero(is_candidate)
        # Unlike a matrix product, einsum sums every row in the same order, so equal vectors tie exactly.
        scores = np.einsum("ij,j->i", self.vectors.take(rows, axis=0), query)
        if len(rows) > k:
            below_cutoff = scores < np.partition(scores, -k)[-k]
            rows = rows[~below_cutoff]
            scores = scores[~below_cutoff]
        top_k = np.argsort(-scores, kind="stable")[:k]
        return self.ids[rows[top_k]], scores[top_k]


def _select_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    vectors = df.select(
        col(id_col).cast("long").alias("id"), col(vector_col).alias("vector")
    )
    is_finite = forall("vector", lambda value: F.abs(value.cast("double")) < math.inf)
    valid_vectors = vectors.where(
        col("id").isNotNull() & is_finite & exists("vector", lambda value: value != 0)
    )
    return valid_vectors.groupBy("id").agg(F.max("vector").alias("vector"))


def _ids_and_matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    table = table.sort_by("id")
    values = table["vector"].combine_chunks().flatten().cast(pa.float64(), safe=False)
    return table["id"].to_numpy(), values.to_numpy().reshape(table.num_rows, -1)
