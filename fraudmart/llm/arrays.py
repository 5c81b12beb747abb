"""NumPy helpers for ragged arrays: variable-length rows stored as a flat array of values plus offsets."""

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of 64-bit integers."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> np.uint64(30)
    mixed *= FIRST_MULTIPLIER
    mixed ^= mixed >> np.uint64(27)
    mixed *= SECOND_MULTIPLIER
    mixed ^= mixed >> np.uint64(31)
    return mixed


def salt_hashes(hashes: np.ndarray, salts: np.ndarray) -> np.ndarray:
    """Combine each hash with a small integer salt."""
    return hashes + salts.astype(np.uint64) * GOLDEN_GAMMA


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def row_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(sizes)), sizes)


def positions_in_row(sizes: np.ndarray) -> np.ndarray:
    """Return the 0-based position of each element within its row."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def row_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Return the sum of each row. Empty rows sum to 0."""
    sums = np.zeros(len(offsets) - 1, dtype)
    is_nonempty = offsets[:-1] < offsets[1:]
    sums[is_nonempty] = np.add.reduceat(values, offsets[:-1][is_nonempty], dtype=dtype)
    return sums


def run_lengths(values: np.ndarray) -> np.ndarray:
    """Return the length of each run of consecutive equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.diff(np.flatnonzero(is_run_start), append=len(values))


def ahead(values: np.ndarray, offset: int) -> np.ndarray:
    """Shift the values left by ``offset``, like SQL ``LEAD``, padding the end with zeros."""
    shifted = values[offset:]
    return np.concatenate([shifted, np.zeros(len(values) - len(shifted), values.dtype)])


def factorize(values: np.ndarray | pa.Array) -> np.ndarray:
    """Encode the values as 0-based integer codes, in order of first appearance."""
    return (
        (values if isinstance(values, pa.Array) else pa.array(values))
        .dictionary_encode()
        .indices.to_numpy()
    )


def flag_duplicates(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two boolean masks: whether each value occurs more than once, and whether it has occurred before."""
    codes = factorize(values)
    seen_before = np.zeros(len(codes), bool)
    seen_before[1:] = codes[1:] <= np.maximum.accumulate(codes)[:-1]
    return np.bincount(codes)[codes] > 1, seen_before


def list_array(
    values: np.ndarray | pa.Array,
    offsets: np.ndarray,
    null_mask: pa.Array | None = None,
) -> pa.ListArray:
    """Build an Arrow list array from flat values and row offsets."""
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), values, mask=null_mask
    )
