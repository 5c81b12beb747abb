"""Substring deduplication by level-wise window doubling.

A window of words can only repeat if both its halves do. The first level counts all short windows. Each later level
doubles the length and counts only windows whose halves both repeated at the previous level.

Each level is one request/response exchange between the blocks and buckets of :mod:`fraudmart.llm.blocks`, in which a
block receives one bit for each window it sent.
"""

from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.pandas.types import from_arrow_schema

from fraudmart.llm.arrays import (
    ahead,
    factorize,
    list_array,
    sizes_to_offsets,
    flag_duplicates,
    row_sums,
    mix64,
)
from fraudmart.llm.blocks import (
    BLOCK_BYTES,
    partition_by_bucket,
    assign_blocks,
    pack_arrays,
    unpack_arrays,
    cogroup_with_responses,
)
from fraudmart.llm.frames import unpack_row, sanitize_utf8, pack_row
from fraudmart.llm.texts import WordBatch, binary_array, window_hashes
from fraudmart.storage.scratch import materialize

MAX_ID = np.iinfo(np.int64).max

# Along with its requests, each block sends its local state in ``memo``, which the bucket returns unchanged.
REQUEST_SCHEMA = pa.schema(
    {
        "bucket": pa.int64(),
        "block": pa.int64(),
        "memo": pa.binary(),
        "prints": pa.binary(),
        "ids": pa.binary(),
    }
)
RESPONSE_SCHEMA = pa.schema(
    {
        "bucket": pa.int64(),
        "block": pa.int64(),
        "memo": pa.binary(),
        "bits": pa.binary(),
    }
)
SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64()})
DEDUP_RESULT_SCHEMA = pa.schema(
    {
        "text": pa.string(),
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "removed_spans": pa.list_(SPAN_TYPE),
    }
)


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 20,
    first_window: int = 5,
    *,
    block_bytes: int = BLOCK_BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also starts earlier in the corpus.

    Occurrences are ordered by id, then by position in the text. Adds ``n_words``, ``n_removed`` and
    ``removed_spans`` (zero-based word offsets, end exclusive). Whitespace before a removed span is preserved.

    Doubling starts at the shortest exact halving of ``window`` with at least ``first_window`` words. It stops at
    ``window``, since longer repeats consist of repeats of that length; :func:`find_longest_repeats` goes further.
    Intermediate levels only filter, so short fingerprints suffice. The last level compares 64 bits within each bucket.

    Null text stays null and, like empty text, has no words. Null ids sort last. Ties on id are broken by text, and
    only one copy of a duplicate row keeps its words. Empty input returns an empty result.
    """
    if min(window, first_window) < 1:
        raise ValueError("a window needs at least one word")
    lengths = [window]
    while lengths[0] % 2 == 0 and lengths[0] // 2 >= first_window:
        lengths.insert(0, lengths[0] // 2)

    passthrough = pack_row().withField(text_col, lit("")).alias("row")
    blocks, num_buckets = assign_blocks(
        docs.select(*_id_and_text(id_col, text_col), passthrough), "id", block_bytes
    )
    level, responses = None, None
    for length in lengths:
        is_last = length == window
        prev_level, level = level, WindowPass(
            length,
            num_buckets,
            np.uint64 if is_last else np.uint32,
            spare_first=is_last,
        )
        responses = _count_windows(blocks, level, prev_level, responses)

    schema = from_arrow_schema(DEDUP_RESULT_SCHEMA).add(blocks.schema["row"])
    rows = cogroup_with_responses(blocks, responses).applyInArrow(
        lambda block, block_responses: _remove_repeated_spans(
            level, block, block_responses
        ),
        schema,
    )
    return unpack_row(
        rows,
        {text_col: col("text")}
        | {name: col(name) for name in DEDUP_RESULT_SCHEMA.names[1:]},
    )


def find_longest_repeats(
    docs: DataFrame,
    first_window: int = 5,
    *,
    block_bytes: int = BLOCK_BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the longest repeated window length for each id, doubling the window until no candidates remain.

    ``longest_repeat`` is within a factor of two of the document's longest passage that occurs twice in the corpus,
    including first occurrences, or 0 if that is under ``first_window`` words. Each level reads only the documents
    that still have candidates. Rows with the same id produce one output row.
    """
    active_docs = docs.select(
        *_id_and_text(id_col, text_col), lit(None).cast("binary").alias("candidates")
    )
    level_results = [active_docs.select("id", lit(0).alias("length"))]
    length = first_window
    while not active_docs.isEmpty():
        blocks, num_buckets = assign_blocks(active_docs, "id", block_bytes)
        level = WindowPass(length, num_buckets, np.uint64, spare_first=False)
        grouped = cogroup_with_responses(blocks, _count_windows(blocks, level))
        docs_with_repeats = materialize(
            grouped.applyInArrow(
                partial(_filter_docs_with_repeats, level), active_docs.schema
            )
        )
        level_results.append(
            docs_with_repeats.select("id", lit(length).alias("length"))
        )
        active_docs = docs_with_repeats.where("candidates IS NOT NULL")
        length = 2 * length
    longest = F.max("length").cast("long").alias("longest_repeat")
    return (
        reduce(DataFrame.union, level_results)
        .groupBy(col("id").alias(id_col))
        .agg(longest)
    )


class DocumentBlock:
    """The documents of one block, sorted in corpus order and tokenized into words."""

    def __init__(self, rows: pa.Table):
        order = pc.sort_indices(rows, [("id", "ascending"), ("text", "ascending")])
        self.rows = rows.take(order).combine_chunks().to_batches()[0]
        self.number = self.rows["block"][0].as_py()
        self.words = WordBatch(self.rows["text"])
        self.hashes = self.words.hashes()


@dataclass(frozen=True)
class WindowPass:
    """One block/bucket exchange that flags repeated windows. ``spare_first`` leaves first occurrences unflagged."""

    length: int
    buckets: int
    print_type: type
    spare_first: bool

    def ask(self, block: DocumentBlock, candidates: np.ndarray) -> pa.Table:
        """Deduplicate candidate windows within a block and build per-bucket requests for the distinct ones."""
        starts = np.flatnonzero(candidates & block.words.starts_window(self.length))
        fingerprints = window_hashes(mix64(block.hashes), self.length)
        is_repeated, seen_before = flag_duplicates(fingerprints[starts])
        sent_mask, duplicate_mask = local_state = np.zeros((2, len(block.words)), bool)
        sent_mask[starts], duplicate_mask[starts] = ~seen_before, (
            seen_before if self.spare_first else is_repeated
        )

        starts, bucket_ids, sizes = self._by_bucket(block, sent_mask)
        requests = {
            "bucket": bucket_ids,
            "block": np.full(len(bucket_ids), block.number),
        }
        requests["prints"] = pack_arrays(
            fingerprints[starts].astype(self.print_type), sizes
        )
        if self.spare_first:
            ids = block.rows["id"].fill_null(MAX_ID).to_numpy()
            requests["ids"] = pack_arrays(ids[block.words.owners[starts]], sizes)
        state_row = {
            "bucket": block.number % self.buckets,
            "block": block.number,
            "memo": np.packbits(local_state).tobytes(),
        }
        return pa.concat_tables(
            [pa.Table.from_pylist([state_row], REQUEST_SCHEMA), pa.table(requests)],
            promote_options="default",
        )

    def answer(self, requests: pa.Table) -> pa.Table:
        """Flag duplicate fingerprints across all requests to one bucket."""
        fingerprints, offsets = unpack_arrays(requests["prints"], self.print_type)
        codes = factorize(fingerprints)
        if self.spare_first:
            ids = unpack_arrays(requests["ids"], np.int64)[0]
            first_ids = np.full(len(codes), MAX_ID)
            np.minimum.at(first_ids, codes, ids)
            duplicate_mask = ids > first_ids[codes]
        else:
            duplicate_mask = np.bincount(codes)[codes] > 1
        bits = [
            np.packbits(part).tobytes()
            for part in np.split(duplicate_mask, offsets[1:-1])
        ]
        return requests.select(["bucket", "block", "memo"]).append_column(
            "bits", pa.array(bits, pa.binary())
        )

    def marks(self, block: DocumentBlock, answers: pa.Table) -> np.ndarray:
        """Return a mask of the block's words that start a window flagged as a duplicate."""
        local_state = _unpack_bits(
            answers["memo"].drop_null()[0].as_py(), 2 * len(block.words)
        )
        sent_mask, duplicate_mask = local_state.reshape(2, len(block.words))
        starts, _, sizes = self._by_bucket(block, sent_mask)
        bitmaps = (
            answers.filter(answers["memo"].is_null())
            .sort_by("bucket")["bits"]
            .to_pylist()
        )
        for bitmap, requested_starts in zip(
            bitmaps, np.split(starts, np.cumsum(sizes))[:-1], strict=True
        ):
            duplicate_mask[requested_starts] |= _unpack_bits(
                bitmap, len(requested_starts)
            )
        return duplicate_mask

    def doubled(self, duplicate_mask: np.ndarray) -> np.ndarray:
        """Return the next level's candidate mask: windows whose halves are both flagged."""
        return duplicate_mask & ahead(duplicate_mask, self.length)

    def _by_bucket(
        self, block: DocumentBlock, sent_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sent window starts in request order, the non-empty bucket ids, and the count per bucket."""
        starts = np.flatnonzero(sent_mask)
        order, bucket_ids, sizes = partition_by_bucket(
            window_hashes(block.hashes, self.length)[starts], self.buckets
        )
        return starts[order], bucket_ids, sizes


def _id_and_text(id_col: str, text_col: str) -> list:
    return [col(id_col).cast("long").alias("id"), sanitize_utf8(text_col).alias("text")]


def _count_windows(
    blocks: DataFrame,
    level: WindowPass,
    prev_level: WindowPass | None = None,
    prev_responses: DataFrame | None = None,
) -> DataFrame:
    """Compute a level's bucket responses, taking candidates from ``prev_level`` if given, else from the documents."""

    def build_initial_requests(rows: pa.Table) -> pa.Table:
        block = DocumentBlock(rows)
        return level.ask(block, _load_candidate_mask(block))

    def build_next_requests(rows: pa.Table, answers: pa.Table) -> pa.Table:
        block = DocumentBlock(rows)
        return level.ask(block, prev_level.doubled(prev_level.marks(block, answers)))

    if prev_level is None:
        requests = blocks.groupBy("block").applyInArrow(
            build_initial_requests, from_arrow_schema(REQUEST_SCHEMA)
        )
    else:
        requests = cogroup_with_responses(blocks, prev_responses).applyInArrow(
            build_next_requests, from_arrow_schema(REQUEST_SCHEMA)
        )
    return requests.groupBy("bucket").applyInArrow(
        lambda bucket_requests: level.answer(bucket_requests),
        from_arrow_schema(RESPONSE_SCHEMA),
    )


def _load_candidate_mask(block: DocumentBlock) -> np.ndarray:
    """Load the candidate mask stored by :func:`_filter_docs_with_repeats`, defaulting to all windows."""
    if (
        "candidates" not in block.rows.schema.names
        or block.rows["candidates"].null_count
    ):
        return np.ones(len(block.words), bool)
    return np.concatenate(
        list(
            map(_unpack_bits, block.rows["candidates"].to_pylist(), block.words.counts)
        )
    )


def _filter_docs_with_repeats(
    level: WindowPass, rows: pa.Table, answers: pa.Table
) -> pa.Table:
    """Return documents with a repeated window, along with their next-level candidates (null if there are none)."""
    block = DocumentBlock(rows)
    duplicate_mask = level.marks(block, answers)
    candidates = level.doubled(duplicate_mask) & block.words.starts_window(
        2 * level.length
    )
    doc_masks = np.split(candidates, block.words.offsets[1:-1])
    bits = pa.array(
        [np.packbits(mask).tobytes() if mask.any() else None for mask in doc_masks],
        pa.binary(),
    )
    table = pa.table(
        {"id": block.rows["id"], "text": block.rows["text"], "candidates": bits}
    )
    return table.filter(row_sums(duplicate_mask, block.words.offsets) > 0)


def _remove_repeated_spans(
    level: WindowPass, rows: pa.Table, answers: pa.Table
) -> pa.Table:
    block = DocumentBlock(rows)
    words = block.words
    starts = np.flatnonzero(level.marks(block, answers))

    # Merge overlapping or adjacent windows within a document into one span.
    is_span_start = (np.diff(starts, prepend=0) > level.length) | (
        np.diff(words.owners[starts], prepend=-1) > 0
    )
    span_starts = starts[is_span_start]
    span_ends = starts[np.roll(is_span_start, -1)] + level.length
    doc_indices = words.owners[span_starts]
    span_offsets = np.searchsorted(span_starts, words.offsets)
    spans = pa.StructArray.from_arrays(
        [
            span_starts - words.offsets[doc_indices],
            span_ends - words.offsets[doc_indices],
        ],
        type=SPAN_TYPE,
    )

    text_ends = words.byte_offsets[1:] - 1
    byte_starts = words.starts[span_starts]
    byte_ends = np.minimum(
        np.append(words.starts, len(words.data))[span_ends], text_ends[doc_indices]
    )
    segment_lengths = np.diff(
        np.column_stack([byte_starts, byte_ends]).ravel(),
        prepend=0,
        append=len(words.data),
    )
    keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    keep_mask[text_ends] = False
    sizes = (
        np.diff(words.byte_offsets)
        - 1
        - row_sums(byte_ends - byte_starts, span_offsets)
    )
    texts = binary_array(words.data[keep_mask], sizes_to_offsets(sizes)).cast(
        pa.string()
    )

    return pa.table(
        {
            "text": pc.if_else(block.rows["text"].is_valid(), texts, None),
            "n_words": words.counts,
            "n_removed": row_sums(span_ends - span_starts, span_offsets),
            "removed_spans": list_array(spans, span_offsets),
            "row": block.rows["row"],
        }
    )


def _unpack_bits(packed: bytes, count: int) -> np.ndarray:
    return np.unpackbits(np.frombuffer(packed, np.uint8), count=count).view(bool)
