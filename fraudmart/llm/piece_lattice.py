"""Array-backed SentencePiece vocabulary, with sampling from the lattice of a text's possible segmentations.

No piece spans a word and the spaces after it, so a text's lattice splits into independent lattices, one per
*segment* (a word with its leading spaces). Forward filtering runs once per distinct segment in a batch, and
backward sampling runs once per occurrence.
"""

from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fraudmart.llm.arrays import (
    list_array,
    sizes_to_offsets,
    positions_in_row,
    salt_hashes,
    mix64,
)
from fraudmart.llm.texts import binary_array, wrap_texts, flatten_bytes

SPACE = ord(" ")


@dataclass
class Vocabulary:
    """The bytes and log-weight of each piece id, plus a trie of the reversed pieces.

    Trie nodes are numbered breadth first: nodes 0 to 255 are the single bytes, and siblings are contiguous.
    """

    spellings: pa.Array
    log_weights: np.ndarray
    node_pieces: np.ndarray
    node_parents: np.ndarray
    node_bytes: np.ndarray

    @classmethod
    def of(
        cls, pieces: list[bytes], log_weights: np.ndarray, piece_to_id: dict[bytes, int]
    ) -> "Vocabulary":
        """Build a vocabulary. ``piece_to_id`` maps piece bytes to the id to emit and must cover all 256 single bytes."""
        suffixes = {
            piece[::-1][:length]
            for piece in piece_to_id
            for length in range(1, len(piece) + 1)
        }
        nodes = {
            suffix: node
            for node, suffix in enumerate(
                sorted(suffixes, key=lambda suffix: (len(suffix), suffix))
            )
        }
        return cls(
            pa.array(pieces, pa.large_binary()),
            log_weights,
            np.array([piece_to_id.get(suffix[::-1], -1) for suffix in nodes], np.int32),
            np.array([nodes.get(suffix[:-1], -1) for suffix in nodes], np.int32),
            np.array([suffix[-1] for suffix in nodes], np.uint8),
        )

    @cached_property
    def _children(self) -> tuple[np.ndarray, np.ndarray]:
        """Trie transitions: each node's base index (first child - 1) and the child offset per (node, byte), 0 if none."""
        child_bases = (
            np.searchsorted(self.node_parents, np.arange(len(self.node_parents))) - 1
        )
        children = np.arange(256, len(self.node_parents))
        parents = self.node_parents[256:].astype(np.int64)
        transitions = np.zeros(256 * len(self.node_parents), np.uint8)
        transitions[parents << 8 | self.node_bytes[256:]] = (
            children - child_bases[parents]
        )
        return child_bases, transitions

    def matches(
        self, data: np.ndarray, ends: np.ndarray, depths: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return matches as (indices into ``ends``, piece ids) for each length from 1. ``depths`` must be ascending."""
        child_bases, transitions = self._children
        indices = np.arange(len(ends))
        nodes = data[ends].astype(np.int64)
        matches_by_length = []
        while len(indices):
            pieces = self.node_pieces[nodes]
            hits = np.flatnonzero(pieces >= 0)
            matches_by_length.append((indices[hits], pieces[hits]))
            first_extendable = np.searchsorted(
                indices, np.searchsorted(depths, len(matches_by_length))
            )
            indices = indices[first_extendable:]
            nodes = nodes[first_extendable:]
            child_offsets = transitions[
                nodes << 8 | data[ends[indices] - len(matches_by_length)]
            ]
            active = np.flatnonzero(child_offsets > 0)
            indices = indices[active]
            nodes = child_bases[nodes[active]] + child_offsets[active]
        return matches_by_length

    def sample(self, texts: pa.Array, seeds: np.ndarray) -> pa.ListArray:
        """Sample one segmentation per text. Each random draw depends only on the text's seed and the position in it."""
        prefixed = pc.if_else(
            pc.greater(pc.binary_length(texts), 0), wrap_texts(texts, " ", ""), ""
        )
        data, offsets = flatten_bytes(prefixed.fill_null(""))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (data[1:] == SPACE) & (data[:-1] != SPACE)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = binary_array(data, boundaries).dictionary_encode()
        distinct_data, distinct_offsets = flatten_bytes(segments.dictionary)
        lattice = Lattice(self, distinct_data, distinct_offsets)

        # Backward sampling is vectorized across all segments, from each one's last byte to its first.
        starts = boundaries[:-1]
        positions = boundaries[1:] - 1
        lattice_shifts = distinct_offsets[segments.indices.to_numpy()] - starts
        segment_seeds = np.repeat(
            salt_hashes(mix64(seeds), -offsets[:-1]),
            np.diff(np.searchsorted(boundaries, offsets)),
        )
        sampled_ids = np.full(len(data), -1, np.int32)
        while len(positions):
            uniform = (
                mix64(salt_hashes(segment_seeds, positions)) >> np.uint64(11)
            ) * 2.0**-53
            edges = lattice.draw(positions + lattice_shifts, uniform)
            sampled_ids[positions] = lattice.pieces[edges]
            positions = positions - lattice.lengths[edges]
            active = np.flatnonzero(positions >= starts)
            positions = positions[active]
            starts = starts[active]
            lattice_shifts = lattice_shifts[active]
            segment_seeds = segment_seeds[active]

        piece_ends = np.flatnonzero(sampled_ids >= 0)
        return list_array(
            sampled_ids[piece_ends],
            np.searchsorted(piece_ends, offsets),
            texts.is_null(),
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode piece ids to text, removing the leading space added during encoding."""
        data, piece_offsets = flatten_bytes(
            self.spellings.take(ids.flatten()).fill_null(b"")
        )
        offsets = piece_offsets[
            sizes_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
        ]
        raw_texts = binary_array(data, offsets).to_pylist()
        texts = pa.array(
            [text.removeprefix(b" ").decode(errors="replace") for text in raw_texts],
            pa.string(),
        )
        return pc.if_else(ids.is_valid(), texts, None)


class Lattice:
    """Segmentation lattice: the pieces ending at each byte, each with its probability of being that prefix's last piece.

    A byte's incoming edges are stored contiguously, longest piece first. Bytes are sorted by depth (position within
    the segment), so each step of the forward pass processes one depth across all segments.
    """

    def __init__(self, vocabulary: Vocabulary, data: np.ndarray, offsets: np.ndarray):
        depths = positions_in_row(np.diff(offsets))
        ends = np.argsort(
            depths.astype(np.min_scalar_type(depths.max(initial=0))), kind="stable"
        )
        depths = depths[ends]
        matches = vocabulary.matches(data, ends, depths)

        counts = np.zeros(len(ends), np.int64)
        for indices, _ in matches:
            counts[indices] += 1
        edge_offsets = sizes_to_offsets(counts)
        self.pieces = np.empty(edge_offsets[-1], np.int32)
        self.lengths = np.empty(edge_offsets[-1], np.int16)
        write_offsets = edge_offsets[1:].copy()
        for length, (indices, pieces) in enumerate(matches, 1):
            edges = write_offsets[indices] = write_offsets[indices] - 1
            self.pieces[edges], self.lengths[edges] = pieces, length
        self.first_edges = np.empty(len(ends), np.int64)
        self.first_edges[ends] = edge_offsets[:-1]

        # ``log_alpha[i]`` is the log of the total weight of all segmentations of the segment prefix before byte i.
        log_alpha = np.zeros(len(data) + 1)
        self.chances = np.empty(edge_offsets[-1])
        next_positions = np.arange(1, len(data) + 1)
        next_positions[offsets[1:] - 1] = len(data)
        for start, stop in pairwise(sizes_to_offsets(np.bincount(depths)).tolist()):
            edges = slice(edge_offsets[start], edge_offsets[stop])
            sizes = counts[start:stop]
            piece_starts = np.repeat(ends[start:stop] + 1, sizes) - self.lengths[edges]
            path_scores = (
                log_alpha[piece_starts] + vocabulary.log_weights[self.pieces[edges]]
            )
            log_totals = np.logaddexp.reduceat(
                path_scores, edge_offsets[start:stop] - edges.start
            )
            log_alpha[next_positions[ends[start:stop]]] = log_totals
            self.chances[edges] = np.exp(path_scores - np.repeat(log_totals, sizes))

    def draw(self, ends: np.ndarray, uniform: np.ndarray) -> np.ndarray:
        """Sample an incoming edge per byte from a uniform value in [0, 1). A byte's last edge always has length 1."""
        edges = self.first_edges[ends]
        pending, candidates = np.arange(len(ends)), edges
        while len(pending):
            uniform = uniform - self.chances[candidates]
            rejected = np.flatnonzero((uniform >= 0) & (self.lengths[candidates] > 1))
            pending = pending[rejected]
            uniform = uniform[rejected]
            candidates = candidates[rejected] + 1
            edges[pending] = candidates
        return edges
