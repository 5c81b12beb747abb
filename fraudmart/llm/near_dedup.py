"""Near-duplicate document clustering: Order MinHash generates candidate pairs and banded alignment verifies them.

Texts that share a sketch fall into one bucket. Buckets can be huge (thousands of variants of one page, or unrelated
pages with one passage in common), so an all-pairs comparison is never run within a bucket.

1. Exact duplicates are collapsed into one *node*, keyed by the text digest.
2. Each member of a bucket is aligned with the shortest member, which resolves nearly all buckets.
3. A node that still shares several buckets with other clusters may have a match in them. These nodes are joined on
   their rarest k-mers, which finds every sufficiently similar pair and skips those that only share a common passage.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from fraudmart.llm.alignment import is_similar
from fraudmart.llm.arrays import list_array, sizes_to_offsets
from fraudmart.llm.frames import text_digest, apply_text_udf, sanitize_utf8, pack_row
from fraudmart.llm.order_minhash import OrderMinHash
from fraudmart.llm.rare_kmers import ROUNDING_TOLERANCE, select_rarest_kmers
from fraudmart.operators.graphs import connected_components
from fraudmart.operators.joins import skew_aware_join
from fraudmart.storage.scratch import materialize

FIRST_PIVOTS = 16
PIVOT_GROWTH_FACTOR = 32


def near_duplicate_classes(
    docs: DataFrame,
    similarity: float = 0.8,
    hashing: OrderMinHash = OrderMinHash(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each input row's id, ``class_id`` (the smallest id in its cluster) and ``class_size`` (in rows).

    Two texts are linked only if their edit similarity over lowercased words, ``1 - distance / longer length``, is at
    least ``similarity``. Clusters are the connected components of these links. If the Jaccard similarity of their
    k-mers also meets the threshold, the probability of missing the pair is at most one in a million, regardless of
    bucket size. When scattered edits leave fewer shared k-mers, recall drops with the Jaccard similarity.

    Null text is treated as empty. Texts with fewer than k words match only exact duplicates. Repeated rows count as
    duplicates, and rows that share only an id are clustered by their own text. ``class_id`` is null only if every id
    in the cluster is null. Other columns are not read. Empty input returns an empty result.
    """
    members = _NearDuplicateSearch(hashing, similarity).members(docs, id_col, text_col)
    clusters = members.groupBy("component").agg(
        F.min("id").alias("class_id"), count("*").alias("class_size")
    )
    return skew_aware_join(members, clusters, "component").select(
        col("id").alias(id_col), "class_id", "class_size"
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: float = 0.8,
    hashing: OrderMinHash = OrderMinHash(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one unmodified row, with the smallest id, per :func:`near_duplicate_classes` cluster."""
    members = _NearDuplicateSearch(hashing, similarity).members(docs, id_col, text_col)
    min_key = F.min(struct(isnull("id"), struct("id", "node").alias("key")))["key"]
    canonical_keys = members.groupBy("component").agg(min_key.alias("key"))
    key = struct(col(id_col).alias("id"), text_digest(text_col).alias("node")).alias(
        "key"
    )
    return (
        docs.select(key, pack_row())
        .dropDuplicates(["key"])
        .join(canonical_keys, "key", "left_semi")
        .select("row.*")
    )


@dataclass(frozen=True)
class _NearDuplicateSearch:
    hashing: OrderMinHash
    similarity: float

    def members(self, docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
        """Return the ``id``, ``node`` and ``component`` of every row."""
        if not 0 < self.similarity <= 1:
            raise ValueError("similarity must be above 0 and at most 1")
        keyed_docs = docs.select(
            col(id_col).alias("id"),
            text_digest(text_col).alias("node"),
            col(text_col).alias("text"),
        )
        sketched = materialize(self._sketched(keyed_docs))
        buckets = materialize(_find_shared_buckets(sketched))

        length_filter = (
            col("first_size") >= self.similarity * col("size") - ROUNDING_TOLERANCE
        )
        candidate_pairs = materialize(
            buckets.filter(length_filter)
            .filter("first != node")
            .select("first", "node")
            .distinct()
        )
        candidate_nodes = candidate_pairs.select(
            explode(array("first", "node")).alias("node")
        ).union(self._often_in(buckets))
        distinct_texts = keyed_docs.select(
            "node", sanitize_utf8("text").alias("text")
        ).dropDuplicates(["node"])
        texts = materialize(
            distinct_texts.join(candidate_nodes.distinct(), "node", "left_semi")
        )
        components = connected_components(self._aligned(candidate_pairs, texts))

        unresolved = materialize(
            texts.join(
                self._often_in(_filter_cross_component_buckets(buckets, components)),
                "node",
                "left_semi",
            )
        )
        return _with_component(
            sketched.select("id", "node"), self._settle(unresolved, components)
        )

    def _sketched(self, docs: DataFrame) -> DataFrame:
        hashing = self.hashing

        def sketch_batch(texts: pa.Array) -> dict:
            words = hashing.words(texts)
            has_kmer = words.counts >= hashing.k
            buckets = list_array(
                hashing.sketch(words)[has_kmer].ravel(),
                sizes_to_offsets(has_kmer * hashing.sketches),
            )
            return {"size": words.counts, "buckets": buckets}

        fields = {"size": pa.int64(), "buckets": pa.list_(pa.int64())}
        return docs.select(
            "id", "node", apply_text_udf(sketch_batch, fields, "text").alias("s")
        ).select("id", "node", "s.*")

    def _often_in(self, buckets: DataFrame) -> DataFrame:
        """Return the nodes that appear in at least as many of these buckets as a near-duplicate pair would share."""
        counts = buckets.groupBy("node").count()
        return counts.filter(
            col("count") >= self.hashing.fewest_shared(self.similarity)
        ).select("node")

    def _aligned(self, pairs: DataFrame, texts: DataFrame) -> DataFrame:
        """Return the (``first``, ``node``) pairs whose texts meet the edit similarity threshold."""
        hashing = self.hashing
        similarity = self.similarity

        def align_batch(left: pa.Array, right: pa.Array) -> dict:
            words = hashing.words(pa.concat_arrays([left, right]))
            sequences = np.split(words.hashes(), words.offsets[1:-1])
            return {
                "similar": [
                    is_similar(*pair, similarity)
                    for pair in zip(sequences, sequences[len(left) :])
                ]
            }

        text_pairs = skew_aware_join(
            skew_aware_join(pairs, texts, "node"), texts.toDF("first", "other"), "first"
        )
        alignment = apply_text_udf(
            align_batch, {"similar": pa.bool_()}, "text", col("other")
        )
        return materialize(
            text_pairs.filter(alignment["similar"]).select("first", "node")
        )

    def _settle(self, texts: DataFrame, components: DataFrame) -> DataFrame:
        """Find the remaining links among ``texts`` and merge the components they connect.

        Each round picks pivots from the nodes containing a rare k-mer and aligns them with that k-mer's nodes in
        other components. The first few pivots merge groups that form a single cluster. The pivot count then grows
        geometrically until every node has been a pivot or the k-mer belongs to a single component.
        """
        if texts.isEmpty():
            return components
        holders = materialize(select_rarest_kmers(texts, self.hashing, self.similarity))
        pivot_start, pivot_end = 0, FIRST_PIVOTS
        while not (
            unresolved := materialize(
                _filter_cross_component_kmers(holders, components, pivot_start)
            )
        ).isEmpty():
            pairs = materialize(self._pivot_pairs(unresolved, pivot_start, pivot_end))
            if (
                not pairs.isEmpty()
                and not (edges := self._aligned(pairs, texts)).isEmpty()
            ):
                components = connected_components(
                    edges.union(components.select("component", "node"))
                )
            holders = unresolved.select(holders.columns)
            pivot_start = pivot_end
            pivot_end = pivot_end * PIVOT_GROWTH_FACTOR
        return components

    def _pivot_pairs(
        self, unresolved: DataFrame, pivot_start: int, pivot_end: int
    ) -> DataFrame:
        """Build candidate pairs. Pivots in a k-mer's largest component join only nodes outside it, avoiding internal pairs."""
        is_pivot = pmod(xxhash64("node"), col("holders")).between(
            pivot_start, pivot_end - 1
        )
        sides = when(col("in_largest"), lit([False])).otherwise(lit([False, True]))
        pivots = unresolved.filter(is_pivot).select(
            "kmer", struct("*").alias("pivot"), explode(sides).alias("side")
        )
        joined = skew_aware_join(
            unresolved.withColumnRenamed("in_largest", "side"), pivots, ["kmer", "side"]
        )

        min_overlap = (
            self.similarity
            / (1 + self.similarity)
            * (col("kmers") + col("pivot.kmers"))
            - ROUNDING_TOLERANCE
        )
        candidates = joined.filter("component != pivot.component").filter(
            least("rest", "pivot.rest") >= min_overlap
        )
        return candidates.selectExpr(
            "least(node, pivot.node) AS first", "greatest(node, pivot.node) AS node"
        ).distinct()


def _find_shared_buckets(sketched: DataFrame) -> DataFrame:
    """Return the members of buckets with multiple nodes, with each bucket's shortest node as ``first``."""
    nodes = sketched.select("node", "size", "buckets").dropDuplicates(["node"])
    members = nodes.select("node", "size", explode("buckets").alias("bucket"))
    shared = materialize(
        skew_aware_join(
            members,
            members.groupBy("bucket").count().filter("count > 1"),
            "bucket",
            "left_semi",
        )
    )
    shortest = F.min(
        struct(col("size").alias("first_size"), col("node").alias("first"))
    )
    return skew_aware_join(
        shared,
        shared.groupBy("bucket").agg(shortest.alias("s")).select("bucket", "s.*"),
        "bucket",
    )


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    return skew_aware_join(df, components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )


def _filter_cross_component_buckets(
    buckets: DataFrame, components: DataFrame
) -> DataFrame:
    members = buckets.select("bucket", "node")
    is_mixed = F.min("component") != F.max("component")
    mixed_buckets = (
        _with_component(members, components)
        .groupBy("bucket")
        .agg(is_mixed.alias("is_mixed"))
        .filter("is_mixed")
    )
    return skew_aware_join(members, mixed_buckets, "bucket", "left_semi")


def _filter_cross_component_kmers(
    holders: DataFrame, components: DataFrame, pivot_start: int
) -> DataFrame:
    """Keep the rows of ``holders`` whose k-mer spans multiple components and still has unprocessed pivots."""
    labelled = _with_component(holders, components)
    component_counts = labelled.groupBy("kmer", "component").count()
    kmer_stats = component_counts.groupBy("kmer").agg(
        F.sum("count").alias("holders"),
        F.max(struct("count", "component")).alias("largest"),
    )
    unresolved_kmers = kmer_stats.filter(
        col("holders") > greatest("largest.count", lit(pivot_start))
    )
    in_largest = col("component") == col("largest.component")
    return (
        skew_aware_join(labelled, unresolved_kmers, "kmer")
        .withColumn("in_largest", in_largest)
        .drop("largest")
    )
