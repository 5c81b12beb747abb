"""Vectorized text processing on flat arrays, avoiding Python loops over rows or words."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fraudmart.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    row_indices,
    positions_in_row,
    row_sums,
    salt_hashes,
    mix64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITE_SPACE = " \t\n\v\f\r"

# Intermediate arrays use tens of bytes per byte of text, plus a per-row overhead.
SLICE_BYTES = 1 << 20
BYTES_PER_ROW = 512

LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def slices(sizes: pa.Array) -> Iterator[slice]:
    """Group rows of the given sizes into slices of about ``SLICE_BYTES``, without splitting any row."""
    ends = np.cumsum(sizes.fill_null(0).to_numpy() + BYTES_PER_ROW, dtype=np.int64)
    boundaries = np.flatnonzero(np.diff(ends // SLICE_BYTES)) + 1
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *boundaries.tolist(), len(ends)])
        if start < stop
    )


def byte_class(members: bytes, invert: bool = False) -> bytes:
    """Build a byte lookup table for :func:`in_byte_class`."""
    return bytes((byte in members) != invert for byte in range(256))


def in_byte_class(data: np.ndarray, table: bytes) -> np.ndarray:
    return np.frombuffer(data.tobytes().translate(table), bool)


WORD_BYTES = byte_class(WHITE_SPACE.encode(), invert=True)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and value offsets of a string or binary array, which must not contain nulls."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets. Inverse of :func:`flatten_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def wrap_texts(texts: pa.Array, prefix: str, suffix: str) -> pa.Array:
    """Add a prefix and suffix to each text, treating null as empty."""
    return pc.binary_join_element_wise(
        prefix, texts.cast(pa.string()).fill_null(""), suffix, ""
    )


class WordBatch:
    """A batch of texts tokenized into words, in order. Each text in ``data`` is followed by a newline."""

    def __init__(self, texts: pa.Array, word_bytes: bytes = WORD_BYTES):
        self.data, self.byte_offsets = flatten_bytes(wrap_texts(texts, "", "\n"))
        boundaries = np.flatnonzero(
            np.diff(in_byte_class(self.data, word_bytes), prepend=False)
        )
        self.starts = boundaries[::2].copy()
        self.ends = boundaries[1::2].copy()
        self.offsets = np.searchsorted(self.starts, self.byte_offsets)
        self.counts = np.diff(self.offsets)
        self.owners = row_indices(self.counts)

    def __len__(self) -> int:
        return len(self.starts)

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends - self.starts)

    def starts_window(self, length: int) -> np.ndarray:
        """Return a mask of the positions where a window of ``length`` words fits within its text."""
        return np.arange(length, len(self) + length) <= np.repeat(
            self.offsets[1:], self.counts
        )


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each span, reading eight bytes at a time."""
    uint64_view = np.ndarray(
        len(data) + 1,
        "<u8",
        np.concatenate([data, np.zeros(8, np.uint8)]),
        strides=(1,),
    )
    hashes = salt_hashes(
        mix64(uint64_view[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]), lengths
    )

    long_spans = np.flatnonzero(lengths > 8)
    chunk_counts = (lengths[long_spans] - 1) // 8
    span_indices = np.repeat(long_spans, chunk_counts)
    chunk_offsets = 8 * (positions_in_row(chunk_counts) + 1)
    chunks = (
        uint64_view[starts[span_indices] + chunk_offsets]
        & LOW_BYTE_MASKS[np.minimum(lengths[span_indices] - chunk_offsets, 8)]
    )
    hashes[long_spans] += row_sums(
        mix64(salt_hashes(mix64(chunks), chunk_offsets)),
        sizes_to_offsets(chunk_counts),
        np.uint64,
    )
    return hashes


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash the ``length``-word window starting at each word. Undefined for windows that run past the end of a text."""
    if length == 1:
        return hashes
    half_hashes = window_hashes(hashes, length // 2)
    combined = _combine_hashes(half_hashes, half_hashes[length // 2 :])
    return _combine_hashes(combined, hashes[length - 1 :]) if length % 2 else combined


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    combined = left * GOLDEN_GAMMA
    combined ^= combined >> np.uint64(29)
    combined[: len(right)] += right
    return combined
