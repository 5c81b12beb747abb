"""Order MinHash (Marçais, DeBlasio, Pandey and Kingsford, 2019): locality-sensitive hashing for edit distance.

Each k-mer (k consecutive words) is labelled with its occurrence number, so repeats are distinct. A sketch consists
of the few k-mers that a hash function ranks lowest, kept in text order. Two texts share a sketch only if they
select the same k-mers in the same order.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fraudmart.llm.arrays import (
    sizes_to_offsets,
    row_indices,
    positions_in_row,
    flag_duplicates,
    row_sums,
    run_lengths,
    salt_hashes,
    mix64,
)
from fraudmart.llm.texts import WordBatch, window_hashes

# Only k-mers that hash below a threshold are sorted. The threshold admits about this multiple of the sketch size.
OVERSAMPLING_FACTOR = 4
MISS_PROBABILITY = 1e-6


@dataclass(frozen=True)
class OrderMinHash:
    """Computes ``sketches`` sketches per text, each with ``picks`` k-mers of ``k`` words, ignoring case and whitespace."""

    k: int = 5
    picks: int = 3
    sketches: int = 32
    seed: int = 0

    def words(self, texts: pa.Array) -> WordBatch:
        return WordBatch(pc.utf8_lower(texts))

    def kmers(self, words: WordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the occurrence-labelled k-mer hashes in text order, and the k-mer count per text."""
        starts = np.flatnonzero(words.starts_window(self.k))
        kmers = window_hashes(words.hashes(), self.k)[starts]
        text_kmer_keys = salt_hashes(kmers, words.owners[starts])
        repeats = np.flatnonzero(flag_duplicates(text_kmer_keys)[1])
        repeats = repeats[np.argsort(text_kmer_keys[repeats], kind="stable")]
        kmers[repeats] = salt_hashes(
            kmers[repeats], positions_in_row(run_lengths(text_kmer_keys[repeats])) + 1
        )
        return mix64(kmers), np.maximum(words.counts - self.k + 1, 0)

    def sketch(self, words: WordBatch) -> np.ndarray:
        """Return one row of sketch hashes per text. Rows for texts with fewer than k words are not meaningful."""
        kmers, counts = self.kmers(words)
        text_indices = row_indices(counts)
        sketch_sizes = np.minimum(counts, self.picks)
        positions = positions_in_row(sketch_sizes)
        offsets = sizes_to_offsets(sketch_sizes)
        sample_rates = np.minimum(
            1, OVERSAMPLING_FACTOR * self.picks / np.maximum(counts, 1)
        )
        thresholds = np.repeat(
            (sample_rates * np.iinfo(np.uint32).max).astype(np.uint32), counts
        )

        short_hashes = kmers.astype(np.uint32)
        multipliers = (
            np.random.default_rng(self.seed).integers(
                1 << 32, size=self.sketches, dtype=np.uint32
            )
            | 1
        )
        sketches = np.empty((len(counts), self.sketches), np.uint64)
        for sketch_idx, multiplier in enumerate(multipliers):
            ranks = short_hashes * multiplier
            candidates = np.flatnonzero(ranks <= thresholds)
            is_undersampled = (
                np.bincount(text_indices[candidates], minlength=len(counts))
                < sketch_sizes
            )
            if is_undersampled.any():
                candidates = np.flatnonzero(
                    (ranks <= thresholds) | is_undersampled[text_indices]
                )
            ranked = candidates[
                np.argsort(
                    text_indices[candidates] << 32 | ranks[candidates], kind="stable"
                )
            ]
            selected = np.sort(
                ranked[positions_in_row(run_lengths(text_indices[ranked])) < self.picks]
            )
            positional_hashes = mix64(
                salt_hashes(kmers[selected], positions + sketch_idx * self.picks)
            )
            sketches[:, sketch_idx] = row_sums(positional_hashes, offsets, np.uint64)
        return sketches.view(np.int64)

    def fewest_shared(self, jaccard: float) -> int:
        """Return a high-probability lower bound on shared sketches, assuming the common k-mers are in the same order."""
        match_prob = jaccard**self.picks
        cumulative_prob = 0.0
        for shared in range(self.sketches):
            cumulative_prob += (
                math.comb(self.sketches, shared)
                * match_prob**shared
                * (1 - match_prob) ** (self.sketches - shared)
            )
            if cumulative_prob > MISS_PROBABILITY:
                return max(shared, 1)
        return self.sketches
