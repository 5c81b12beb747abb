"""Edit similarity between two word sequences, computed with banded alignment."""

import math
from collections.abc import Sequence

import numpy as np

TILE_WORDS = 1024
INITIAL_BAND_WIDTH = 32
BAND_GROWTH_FACTOR = 16


def is_similar(first: np.ndarray, second: np.ndarray, threshold: float) -> bool:
    """Return whether ``1 - edit distance / longer length`` is at least ``threshold``. The result is exact."""
    shorter, longer = sorted((first, second), key=len)
    max_distance = math.floor((1 - threshold) * len(longer) + 1e-9)
    length_diff = len(longer) - len(shorter)
    if length_diff > max_distance:
        return False
    # Fast path: the diagonal alone (Hamming distance) handles near-duplicates that differ only by substitutions.
    if (
        length_diff + np.count_nonzero(shorter != longer[: len(shorter)])
        <= max_distance
    ):
        return True

    # Any path that leaves this band exceeds the maximum distance on insertions and deletions alone.
    max_band = (max_distance - length_diff) // 2
    rows = shorter.tolist()
    columns = longer.tolist()
    band = INITIAL_BAND_WIDTH
    while banded_distance(rows, columns, min(band, max_band)) > max_distance:
        if band >= max_band or len(rows) <= TILE_WORDS:
            return False
        band *= BAND_GROWTH_FACTOR
    return True


def banded_distance(
    shorter: Sequence, longer: Sequence, band: int, tile_size: int = TILE_WORDS
) -> int:
    """Return an upper bound on edit distance, exact if an optimal path stays within ``band`` of the corner diagonals.

    The matrix is computed in tiles of ``tile_size`` rows, restricted to the columns that intersect the band. Each
    tile column is encoded as bit vectors of deltas (Myers, 1999), so memory is linear in the sequence lengths.
    """
    deltas = [1] * len(longer)
    prev_start = 0
    corner_cost = 0
    for row_start in range(0, len(shorter), tile_size):
        rows = shorter[row_start : row_start + tile_size]
        start = max(0, row_start - band)
        stop = row_start + len(rows) + len(longer) - len(shorter) + band
        corner_cost += sum(deltas[prev_start:start]) + len(rows)
        deltas[start:stop] = _compute_last_row_deltas(
            rows, longer[start:stop], deltas[start:stop]
        )
        prev_start = start
    return corner_cost + sum(deltas[prev_start:])


def _compute_last_row_deltas(
    rows: Sequence, columns: Sequence, prev_deltas: list[int]
) -> list[int]:
    """Compute the horizontal deltas of a tile's last row from those of the row just above the tile."""
    match_masks: dict = {}
    for position, word in enumerate(rows):
        match_masks[word] = match_masks.get(word, 0) | 1 << position
    full_mask = (1 << len(rows)) - 1
    last_bit = len(rows) - 1

    vert_pos, vert_neg, deltas = full_mask, 0, []
    for word, delta in zip(columns, prev_deltas):
        matches = match_masks.get(word, 0) | (delta < 0)
        diag_zero = (
            (((matches & vert_pos) + vert_pos) ^ vert_pos) | matches | vert_neg
        ) & full_mask
        horiz_pos = vert_neg | (full_mask ^ (diag_zero | vert_pos))
        horiz_neg = vert_pos & diag_zero
        deltas.append((horiz_pos >> last_bit) - (horiz_neg >> last_bit))
        horiz_pos = horiz_pos << 1 | (delta > 0)
        horiz_neg = horiz_neg << 1 | (delta < 0)
        vert_pos = (horiz_neg | ~(diag_zero | horiz_pos)) & full_mask
        vert_neg = horiz_pos & diag_zero
    return deltas
