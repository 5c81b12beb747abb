"""Corpus-wide fingerprint comparison without creating a Spark row per fingerprint.

Documents are hash-partitioned into *blocks* by key, and fingerprints into *buckets* by value; both counts scale with
the corpus. A block sends each bucket one request row of packed fingerprints and receives one response row. Fingerprints
are deduplicated within each block, so even a passage found in a third of all documents causes no bucket skew.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, octet_length, pmod, xxhash64
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from fraudmart.llm.arrays import sizes_to_offsets, run_lengths
from fraudmart.llm.texts import binary_array, flatten_bytes

BLOCK_BYTES = 4 << 20
BLOCKS_PER_BUCKET = 2
BYTES_PER_DOCUMENT = 64


def assign_blocks(
    docs: DataFrame, key_col: str, block_bytes: int
) -> tuple[DataFrame, int]:
    """Assign documents to a ``block`` of about ``block_bytes`` of ``text``, and return them with the bucket count."""
    num_rows, text_bytes = docs.agg(count("*"), F.sum(octet_length("text"))).first()
    num_blocks = max(
        1, math.ceil((num_rows * BYTES_PER_DOCUMENT + (text_bytes or 0)) / block_bytes)
    )
    return docs.withColumn(
        "block", pmod(xxhash64(key_col), lit(num_blocks))
    ), math.ceil(num_blocks / BLOCKS_PER_BUCKET)


def cogroup_with_responses(
    blocks: DataFrame, responses: DataFrame
) -> PandasCogroupedOps:
    """Cogroup blocks with their responses. Requests use the same grouping, so Spark reuses the shuffled texts."""
    return blocks.groupBy("block").cogroup(responses.groupBy("block"))


def partition_by_bucket(
    hashes: np.ndarray, num_buckets: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices that sort the hashes by bucket, the ids of the non-empty buckets, and their sizes."""
    bucket_ids = (hashes % np.uint64(num_buckets)).astype(
        np.min_scalar_type(num_buckets)
    )
    order = np.argsort(bucket_ids, kind="stable")
    sizes = run_lengths(bucket_ids[order])
    return (
        order,
        bucket_ids[order[sizes_to_offsets(sizes)[:-1]]].astype(np.int64),
        sizes,
    )


def pack_arrays(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Split ``values`` into chunks of the given ``sizes`` and pack each chunk into one binary value."""
    return binary_array(
        values.view(np.uint8), sizes_to_offsets(sizes) * values.itemsize
    ).cast(pa.binary())


def unpack_arrays(
    packed: pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack binary values into a flat array and its row offsets. Nulls are treated as empty arrays."""
    data, offsets = flatten_bytes(packed.fill_null(b"").combine_chunks())
    return data.view(dtype), offsets // np.dtype(dtype).itemsize
