"""Min-max hash signatures (Ji et al., 2013) of word shingles, with exact Jaccard verification."""

from __future__ import annotations

import itertools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from seriesflow.llm.text_arrays import (
    lengths_to_offsets,
    mix64,
    hash_word_windows,
    hash_words,
)


@dataclass(frozen=True)
class SimilarityConfig:
    """LSH settings for linking texts whose shingle Jaccard similarity is at least `min_percent`.

    Each permutation of the shingles contributes its minimum and maximum. Each value matches between
    two sets with probability equal to their Jaccard similarity, so 144 permutations fill 48 bands
    of 6 values (288 in total). At 80% similarity, only one in two million pairs shares no band.
    """

    shingle_words: int = 5
    min_percent: int = 80
    bands: int = 48
    permutations_per_band: int = 3

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct 64-bit shingle hashes, along with their offsets."""
        words = hash_words(pc.ascii_lower(texts))
        window_hashes, _ = hash_word_windows(words, self.shingle_words)
        sets = [
            _sorted_unique(
                window_hashes[
                    start : max(end - self.shingle_words + 1, min(start + 1, end))
                ]
            )
            for start, end in itertools.pairwise(words.offsets.tolist())
        ]
        return np.concatenate(sets), lengths_to_offsets(
            np.fromiter(map(len, sets), np.int64)
        )

    def signatures(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the minimum and maximum hash per set and permutation. Empty sets get zeros."""
        n_permutations = self.bands * self.permutations_per_band
        seeds = mix64(np.arange(1, 2 * n_permutations + 1, dtype=np.uint64)).astype(
            np.uint32
        )
        non_empty = np.flatnonzero(np.diff(offsets))
        values = shingles.astype(np.uint32)
        starts = offsets[non_empty]
        min_max = np.zeros((len(offsets) - 1, n_permutations, 2), np.uint32)
        for i, (multiplier, increment) in enumerate(seeds.reshape(n_permutations, 2)):
            permuted = values * (multiplier | 1) + increment
            min_max[non_empty, i, 0] = np.minimum.reduceat(permuted, starts)
            min_max[non_empty, i, 1] = np.maximum.reduceat(permuted, starts)
        return min_max

    def band_keys(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of the band index and signature values for each set and band."""
        pairs = self.signatures(shingles, offsets).view(np.uint64)
        pairs = pairs.reshape(len(pairs), self.bands, self.permutations_per_band)
        keys = mix64(np.arange(1, self.bands + 1, dtype=np.uint64))
        for i in range(self.permutations_per_band):
            keys = mix64(keys + pairs[:, :, i])
        return keys.view(np.int64)

    def is_linked(self, overlap: np.ndarray, size_sum: np.ndarray) -> np.ndarray:
        """Check the Jaccard threshold exactly, given the intersection size and sum of set sizes."""
        return 100 * overlap >= self.min_percent * (size_sum - overlap)

    def components(
        self, shingles: np.ndarray, offsets: np.ndarray, keys: np.ndarray
    ) -> np.ndarray:
        """Label connected components, linking sets that share a band and pass the exact check.

        A pair is skipped if it is already connected, or if either set has too many shingles found
        in no other set. Starting with the highest fraction of shared shingles prunes most pairs.
        """
        sizes = np.diff(offsets)
        _, shingle_ids, counts = np.unique(
            shingles, return_inverse=True, return_counts=True
        )
        is_shared = counts[shingle_ids] > 1
        shared_offsets = lengths_to_offsets(is_shared)[offsets]
        shared_ids = shingle_ids[is_shared]
        n_shared = np.diff(shared_offsets)

        labels = np.arange(len(sizes))
        in_current = np.zeros(len(counts), bool)
        linkable = np.flatnonzero(self.is_linked(n_shared, sizes + n_shared))
        queue = linkable[
            np.argsort(-n_shared[linkable] / sizes[linkable], kind="stable")
        ]
        for next_position, current in enumerate(queue[:-1], start=1):
            candidates = queue[next_position:]
            max_overlap = np.minimum(n_shared[current], n_shared[candidates])
            can_match = self.is_linked(max_overlap, sizes[current] + sizes[candidates])
            candidates = candidates[can_match & (labels[candidates] != labels[current])]
            candidates = candidates[(keys[candidates] == keys[current]).any(axis=1)]
            if not len(candidates):
                continue
            current_shingles = shared_ids[
                shared_offsets[current] : shared_offsets[current + 1]
            ]
            in_current[current_shingles] = True
            overlap = _count_marked(
                in_current, shared_ids, shared_offsets[candidates], n_shared[candidates]
            )
            in_current[current_shingles] = False
            matches = candidates[
                self.is_linked(overlap, sizes[current] + sizes[candidates])
            ]
            labels[np.isin(labels, labels[matches])] = labels[current]
        return labels


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return np.concatenate(
        [sorted_values[:1], sorted_values[1:][sorted_values[1:] != sorted_values[:-1]]]
    )


def _count_marked(
    is_marked: np.ndarray, values: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Count the marked values in each segment of `values`. Segments must be non-empty."""
    offsets = lengths_to_offsets(lengths)
    indices = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)
    return np.add.reduceat(is_marked[values[indices]], offsets[:-1], dtype=np.int64)
