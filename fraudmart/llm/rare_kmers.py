"""Prefix filtering (Xiao et al., 2008): select each text's rarest k-mers, one of which any similar text must contain.

With k-mers sorted by ascending document frequency, the first k-mer two texts share must be followed by enough others
to reach the similarity threshold. Only a prefix is therefore needed, which skips passages common to many texts.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from fraudmart.llm.arrays import (
    factorize,
    row_indices,
    positions_in_row,
    row_sums,
    run_lengths,
)
from fraudmart.llm.blocks import (
    BLOCK_BYTES,
    partition_by_bucket,
    assign_blocks,
    pack_arrays,
    unpack_arrays,
    cogroup_with_responses,
)
from fraudmart.llm.order_minhash import OrderMinHash

ROUNDING_TOLERANCE = 1e-9

KMER_COUNT_SCHEMA = pa.schema(
    {
        "bucket": pa.int64(),
        "block": pa.int64(),
        "kmers": pa.binary(),
        "holders": pa.binary(),
    }
)
RANKED_KMER_SCHEMA = pa.schema(
    {"kmer": pa.int64(), "node": pa.binary(), "kmers": pa.int64(), "rest": pa.int64()}
)


def select_rarest_kmers(
    texts: DataFrame,
    hasher: OrderMinHash,
    min_similarity: float,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the prefix k-mers of each (``node``, ``text``) row: those that could be the first shared with a match.

    ``kmers`` is the node's total k-mer count, and ``rest`` is the count from this ``kmer`` onward. K-mers that occur
    in only one text are dropped.
    """
    blocks, num_buckets = assign_blocks(texts, "node", block_bytes)
    count_schema = from_arrow_schema(KMER_COUNT_SCHEMA)
    ranked_schema = from_arrow_schema(RANKED_KMER_SCHEMA)
    block_counts = blocks.groupBy("block").applyInArrow(
        lambda rows: _count_block_kmers(hasher, num_buckets, rows), count_schema
    )
    totals = block_counts.groupBy("bucket").applyInArrow(
        _sum_shared_kmer_counts, count_schema
    )
    return cogroup_with_responses(blocks, totals).applyInArrow(
        lambda rows, responses: _rank_kmers(hasher, min_similarity, rows, responses),
        ranked_schema,
    )


def _extract_kmers(
    hasher: OrderMinHash, rows: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    return hasher.kmers(hasher.words(rows["text"].combine_chunks()))


def _count_block_kmers(
    hasher: OrderMinHash, num_buckets: int, rows: pa.Table
) -> pa.Table:
    """Compute the document frequency of each k-mer within one block."""
    kmers, doc_freqs = np.unique(_extract_kmers(hasher, rows)[0], return_counts=True)
    order, bucket_ids, sizes = partition_by_bucket(kmers, num_buckets)
    block_ids = pa.repeat(rows["block"][0], len(bucket_ids))
    return pa.table(
        [
            bucket_ids,
            block_ids,
            pack_arrays(kmers[order], sizes),
            pack_arrays(doc_freqs[order], sizes),
        ],
        KMER_COUNT_SCHEMA,
    )


def _sum_shared_kmer_counts(tallies: pa.Table) -> pa.Table:
    """Sum one bucket's document frequencies across blocks and return the k-mers that occur in multiple texts."""
    kmers, offsets = unpack_arrays(tallies["kmers"], np.uint64)
    codes = factorize(kmers)
    totals = np.bincount(codes, unpack_arrays(tallies["holders"], np.int64)[0]).astype(
        np.int64
    )[codes]
    is_shared = totals > 1
    sizes = row_sums(is_shared, offsets)
    response_columns = [
        tallies["bucket"],
        tallies["block"],
        pack_arrays(kmers[is_shared], sizes),
        pack_arrays(totals[is_shared], sizes),
    ]
    return pa.table(response_columns, KMER_COUNT_SCHEMA).filter(sizes > 0)


def _rank_kmers(
    hasher: OrderMinHash, min_similarity: float, rows: pa.Table, totals: pa.Table
) -> pa.Table:
    if not totals.num_rows:
        return RANKED_KMER_SCHEMA.empty_table()
    shared_kmers = unpack_arrays(totals["kmers"], np.uint64)[0]
    doc_freqs = unpack_arrays(totals["holders"], np.int64)[0]
    kmers_by_freq_desc = pa.array(shared_kmers[np.lexsort((shared_kmers, -doc_freqs))])

    kmers, sizes = _extract_kmers(hasher, rows)
    ranks = pc.index_in(kmers, kmers_by_freq_desc).fill_null(-1).to_numpy()
    shared_indices = np.flatnonzero(ranks >= 0)
    doc_indices = row_indices(sizes)[shared_indices]
    shared_indices = shared_indices[np.lexsort((ranks[shared_indices], doc_indices))]
    remaining_counts = positions_in_row(run_lengths(doc_indices)) + 1
    ranked = pa.table(
        [
            kmers[shared_indices].view(np.int64),
            rows["node"].take(doc_indices),
            sizes[doc_indices],
            remaining_counts,
        ],
        RANKED_KMER_SCHEMA,
    )
    return ranked.filter(
        remaining_counts >= min_similarity * sizes[doc_indices] - ROUNDING_TOLERANCE
    )
