"""MinHash LSH bands and odd sketches (Mitzenmacher, Pagh and Pham 2014) over the word shingles of a batch of texts."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from tieout.llm.arrays import (
    run_start_mask,
    sizes_to_offsets,
    concat_ranges,
    rolling_hashes,
    mix64,
    segment_sums,
)
from tieout.llm.texts import TextBatch, make_list_array, make_struct_array

SIGNATURE_SCHEMA = "n_shingles long, digest binary, sketch binary, bands array<long>"
SKETCH_BITS = 1024
MIN_SIMILARITY_PERCENT = 20

_MAX_BAND_ROWS = 8
_FALSE_NEGATIVE_RATE = 1e-6
_MARGIN_DEVIATIONS = 5.5


class SimilarityConfig:
    """Near-duplicate criteria: a Jaccard similarity of at least ``percent`` over shingles of ``words`` words.

    ASCII letters are lowercased. A shorter text forms a single shingle, and a text without words has none. LSH bands
    are sized for a false negative rate of one in a million at the threshold, and far lower above it. Using more rows
    per band keeps texts that share only a passage out of the same bucket.
    """

    def __init__(self, percent: int = 80, words: int = 5, max_bands: int = 80):
        if not MIN_SIMILARITY_PERCENT <= percent <= 100:
            raise ValueError(
                f"the similarity is {MIN_SIMILARITY_PERCENT} to 100 percent, not {percent}"
            )
        self.percent, self.words = percent, words
        threshold = min(percent, 95) / 100
        layouts = (
            (
                rows,
                math.ceil(
                    math.log(_FALSE_NEGATIVE_RATE) / math.log1p(-(threshold**rows))
                ),
            )
            for rows in range(_MAX_BAND_ROWS, 0, -1)
        )
        self.band_rows, self.bands = next(
            layout for layout in layouts if layout[1] <= max_bands
        )
        self.samples = self.band_rows * self.bands
        self.least_estimate = threshold - _MARGIN_DEVIATIONS * math.sqrt(
            threshold * (1 - threshold) / self.samples
        )

    def shingle_sets(self, strings: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes."""
        words = TextBatch.of(strings).lowered().words()
        word_hashes = words.hashes()
        window_hashes = rolling_hashes(word_hashes, self.words)
        sets = []
        for start, end in pairwise(words.offsets.tolist()):
            if end - start < self.words:
                sets.append(rolling_hashes(word_hashes[start:end], end - start))
            else:
                shingles = np.sort(window_hashes[start : end - self.words + 1])
                sets.append(shingles[run_start_mask(shingles)])
        return sets

    def shingle_lists(self, strings: pa.Array) -> pa.Array:
        sets = self.shingle_sets(strings)
        return make_list_array(
            np.concatenate(sets).astype(np.int64),
            sizes_to_offsets([len(shingles) for shingles in sets]),
        )

    def _sample(self, sets: list[np.ndarray], sizes: np.ndarray) -> np.ndarray:
        """Compute the MinHash value for each set (row) and permutation (column), hashed with the permutation ID."""
        elements = np.concatenate(sets).astype(np.uint32)
        starts = sizes_to_offsets(sizes)[:-1][sizes > 0]
        permuted = np.empty_like(elements)
        permutation_ids = np.arange(1, self.samples + 1, dtype=np.uint64)
        multipliers = mix64(permutation_ids).astype(np.uint32) | 1
        min_hashes = np.zeros((len(sets), self.samples), np.uint64)
        min_hashes[sizes > 0] = np.transpose(
            [
                np.minimum.reduceat(np.multiply(elements, factor, out=permuted), starts)
                for factor in multipliers
            ]
        )
        return mix64(min_hashes | permutation_ids << 32)

    def _banded(self, signatures: np.ndarray) -> pa.Array:
        keys = signatures.reshape(-1, self.band_rows).sum(axis=1).astype(np.int64)
        return make_list_array(keys, self.bands * np.arange(len(signatures) + 1))

    def band_keys(self, sets: list[np.ndarray]) -> pa.Array:
        """Compute the LSH band keys for arbitrary sets of hashes."""
        return self._banded(
            self._sample(sets, np.array([len(elements) for elements in sets]))
        )

    def sign(self, strings: pa.Array) -> pa.Array:
        """Compute each text's shingle count, shingle set digest (null if empty), odd sketch and LSH band keys."""
        sets = self.shingle_sets(strings)
        n_texts = len(sets)
        sizes = np.array([len(shingles) for shingles in sets])
        signatures = self._sample(sets, sizes)
        bit_indices = (signatures % SKETCH_BITS).astype(
            np.int64
        ) + SKETCH_BITS * np.arange(n_texts)[:, None]
        parity = (
            np.bincount(bit_indices.ravel(), minlength=n_texts * SKETCH_BITS).astype(
                np.uint8
            )
            & 1
        )
        return make_struct_array(
            n_shingles=sizes,
            digest=pa.array(
                [
                    xxhash.xxh128_digest(shingles) if len(shingles) else None
                    for shingles in sets
                ],
                pa.binary(),
            ),
            sketch=pa.array(
                [
                    bitmap.tobytes()
                    for bitmap in np.packbits(parity).reshape(n_texts, -1)
                ],
                pa.binary(),
            ),
            bands=self._banded(signatures),
        )

    def estimate(self, hamming_distances: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarity from the Hamming distance between two odd sketches."""
        parity_bias = np.maximum(
            1 - 2 * hamming_distances / SKETCH_BITS, 1 / SKETCH_BITS
        )
        return np.maximum(1 + SKETCH_BITS / (4 * self.samples) * np.log(parity_bias), 0)

    def _reached(
        self, intersection_sizes: np.ndarray, size_sums: np.ndarray
    ) -> np.ndarray:
        return 100 * intersection_sizes >= self.percent * (
            size_sums - intersection_sizes
        )

    def _screen(
        self, sketches: list[bytes], components: np.ndarray, sides: np.ndarray
    ) -> np.ndarray:
        """Return an upper-triangular mask of the cross-component, cross-side pairs that pass the sketch filter."""
        bitmaps = (
            np.frombuffer(b"".join(sketches), np.uint64)
            .reshape(len(sketches), -1)
            .T.copy()
        )
        candidate_mask = np.zeros((len(sketches), len(sketches)), bool)
        for i in range(len(sketches) - 1):
            rest = slice(i + 1, None)
            is_eligible = (components[rest] != components[i]) & (
                sides[rest] != sides[i]
            )
            hamming_distances = np.bitwise_count(
                bitmaps[:, rest] ^ bitmaps[:, [i]]
            ).sum(axis=0, dtype=np.int32)
            candidate_mask[i, rest] = is_eligible & (
                self.estimate(hamming_distances) >= self.least_estimate
            )
        return candidate_mask

    def spanning_links(
        self,
        strings: pa.Array,
        sketches: list[bytes],
        components: np.ndarray,
        sides: np.ndarray,
    ) -> Iterator[tuple[int, int]]:
        """Yield the edges of a spanning forest of the near-duplicate graph, as pairs of text indices.

        Pairs in the same component are already connected, and pairs on the same side are compared elsewhere. The
        remaining pairs are prefiltered by sketch, then verified by exact Jaccard similarity.
        """
        candidate_mask = self._screen(sketches, components, sides)
        candidates = np.flatnonzero(
            candidate_mask.any(axis=0) | candidate_mask.any(axis=1)
        )
        if not len(candidates):
            return
        sets = self.shingle_sets(strings.take(candidates))
        sizes = np.array([len(shingles) for shingles in sets])
        _, shingle_ids, doc_freqs = np.unique(
            np.concatenate(sets), return_inverse=True, return_counts=True
        )

        # A shingle unique to one text is in no intersection, so a text's shared shingle count bounds its overlap.
        is_shared = doc_freqs[shingle_ids] > 1
        shingle_ids = shingle_ids[is_shared]
        shared_counts = segment_sums(is_shared, sizes_to_offsets(sizes))
        offsets = sizes_to_offsets(shared_counts)
        in_current = np.zeros(len(doc_freqs), bool)
        labels = components[candidates]
        for i, text_idx in enumerate(candidates):
            can_match = self._reached(
                np.minimum(shared_counts, shared_counts[i]), sizes + sizes[i]
            )
            neighbours = np.flatnonzero(
                candidate_mask[text_idx, candidates] & (labels != labels[i]) & can_match
            )
            if not len(neighbours):
                continue
            current_shingles = shingle_ids[offsets[i] : offsets[i + 1]]
            in_current[current_shingles] = True
            hits = in_current[
                shingle_ids[
                    concat_ranges(offsets[neighbours], shared_counts[neighbours])
                ]
            ]
            in_current[current_shingles] = False
            intersection_sizes = segment_sums(
                hits, sizes_to_offsets(shared_counts[neighbours])
            )
            for j in neighbours[
                self._reached(intersection_sizes, sizes[neighbours] + sizes[i])
            ]:
                if labels[j] != labels[i]:
                    labels[labels == labels[j]] = labels[i]
                    yield text_idx, candidates[j]
