"""Weighted word shingles and their DartMinHash signatures (Christiani, 2020).

Each element has a weight-rank plane on which darts are placed by a hash-seeded Poisson process. A
dart hits a weighted set if it falls below its element's weight. Each dart maps to one signature
coordinate, which stores the lowest-ranked hit. The probability that two sets match in a coordinate
equals their weighted Jaccard similarity.

The plane is divided into regions that double in size along both axes. Only regions below the
element's weight and the rank needed to fill all coordinates are visited, so a set of n elements
needs about n + k log k darts for k coordinates, compared with n * k hashes for standard MinHash.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gustline.llm.arrays import enumerate_segments, lengths_to_offsets, concat_ranges
from gustline.llm.hashing import derive_hashes, mix64, rolling_hashes
from gustline.llm.words import Words

SHINGLE_BITS = 47

# The Poisson(1) CDF scaled to 16 bits, and a lookup table from 16-bit values to Poisson samples.
_POISSON_STEPS = np.cumsum([65536 / math.e / math.factorial(n) for n in range(9)])
_POISSON = np.searchsorted(_POISSON_STEPS, np.arange(65536) + 0.5).astype(np.uint8)


@dataclass(frozen=True)
class Shingles:
    """Distinct shingles of up to 2**17 texts. Keys are sorted and pack a text index and a hash."""

    keys: np.ndarray
    weights: np.ndarray
    n_texts: int

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> "Shingles":
        """Build shingles of `width` lowercase words, weighted by frequency.

        Shorter texts, including empty ones, produce a single zero-padded shingle.
        """
        words = Words.between_blanks(pc.utf8_lower(texts))
        offsets = lengths_to_offsets(np.maximum(words.counts, width))
        padded = np.zeros(offsets[-1], np.uint64)
        padded[concat_ranges(offsets[:-1], words.counts)] = words.hashes()
        text_idx, positions = enumerate_segments(np.diff(offsets) - width + 1)
        hashes = rolling_hashes(padded, width)[offsets[text_idx] + positions]
        keys = text_idx.view(np.uint64) << SHINGLE_BITS | hashes >> 64 - SHINGLE_BITS
        return cls(*np.unique(keys, return_counts=True), len(texts))

    @property
    def owners(self) -> np.ndarray:
        return (self.keys >> SHINGLE_BITS).view(np.int64)

    @property
    def hashes(self) -> np.ndarray:
        return derive_hashes(self.keys & (1 << SHINGLE_BITS) - 1, 0)

    @property
    def sizes(self) -> np.ndarray:
        """The total shingle weight of each text."""
        return np.bincount(self.owners, self.weights, self.n_texts)

    def parities(self, n_words: int) -> np.ndarray:
        """Return a bitmap per text marking which of 64 * `n_words` hash bins have odd weight.

        The Hamming distance between two bitmaps is a lower bound on the L1 distance between the
        texts' shingle weights.
        """
        n_bins = 64 * n_words
        bins = self.owners * n_bins + (self.hashes % n_bins).view(np.int64)
        weights = np.bincount(bins, self.weights, self.n_texts * n_bins)
        return (
            np.packbits(weights % 2 == 1).view(np.int64).reshape(self.n_texts, n_words)
        )

    def similarity(self, other: "Shingles") -> np.ndarray:
        """Return each text's weighted Jaccard similarity to the text at its index in `other`."""
        _, self_idx, other_idx = np.intersect1d(
            self.keys, other.keys, True, return_indices=True
        )
        min_weights = np.minimum(self.weights[self_idx], other.weights[other_idx])
        overlap = np.bincount(self.owners[self_idx], min_weights, self.n_texts)
        return overlap / (self.sizes + other.sizes - overlap)


def compute_signatures(shingles: Shingles, n_hashes: int) -> np.ndarray:
    """Compute a signature of `n_hashes` values per text. A dart's rank also serves as its id."""
    text_idx = shingles.owners
    elements = shingles.hashes
    min_ranks = np.full((shingles.n_texts, n_hashes), np.inf)
    rank_limits = n_hashes * (math.log(n_hashes) + 2) / shingles.sizes
    while (is_incomplete := np.isinf(min_ranks).any(axis=1)).any():
        active_idx = np.flatnonzero(is_incomplete[text_idx])
        for hit_idx, ranks, hashes in _generate_darts(
            elements[active_idx],
            shingles.weights[active_idx],
            rank_limits[text_idx[active_idx]],
        ):
            coordinates = ((hashes & 0xFFFFFFFF) * n_hashes >> 32).view(np.int64)
            np.minimum.at(
                min_ranks.reshape(-1),
                text_idx[active_idx[hit_idx]] * n_hashes + coordinates,
                ranks,
            )
        rank_limits *= 2
    return min_ranks.view(np.uint64)


def _generate_darts(
    elements: np.ndarray, weights: np.ndarray, rank_limits: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the element indices, ranks and hashes of each region's hits below the rank limits."""
    for weight_level in count():
        weight_start = 2**weight_level - 1
        active_idx = np.flatnonzero(weights > weight_start)
        if not len(active_idx):
            return
        for rank_level in count():
            rank_start = 2**rank_level - 1
            active_idx = active_idx[rank_limits[active_idx] > rank_start]
            if not len(active_idx):
                break
            # The region is a grid of unit-area cells, each with a Poisson(1) number of darts.
            width = 2.0 ** (weight_level - rank_level)
            x_limits = np.minimum(
                (weights[active_idx] - weight_start) / width, 2**rank_level
            )
            y_limits = np.minimum(
                (rank_limits[active_idx] - rank_start) * width, 2**weight_level
            )
            n_columns = np.ceil(x_limits).astype(np.int64)
            element_idx, cell = enumerate_segments(
                n_columns * np.ceil(y_limits).astype(np.int64)
            )
            row, column = np.divmod(cell, n_columns[element_idx])
            region_hashes = derive_hashes(
                elements[active_idx], weight_level << 8 | rank_level
            )
            cell_hashes = derive_hashes(region_hashes[element_idx], row << 32 | column)

            cell, dart_idx = enumerate_segments(_POISSON[cell_hashes.astype(np.uint16)])
            darts = derive_hashes(cell_hashes[cell], dart_idx)
            y_coords = row[cell] + (darts >> 11) * 2.0**-53
            candidate_idx = np.flatnonzero(y_coords < y_limits[element_idx[cell]])
            cell = cell[candidate_idx]
            hashes = mix64(darts[candidate_idx])
            is_hit = (
                column[cell] + (hashes >> 32) * 2.0**-32 < x_limits[element_idx[cell]]
            )
            yield active_idx[element_idx[cell[is_hit]]], rank_start + y_coords[
                candidate_idx[is_hit]
            ] / width, hashes[is_hit]


def compute_band_keys(shingles: Shingles, n_bands: int, band_size: int) -> np.ndarray:
    """Compute `n_bands` LSH band keys per text. Equal keys indicate a matching signature band."""
    hashes = derive_hashes(
        compute_signatures(shingles, n_bands * band_size),
        np.arange(n_bands * band_size),
    )
    return (
        hashes.reshape(shingles.n_texts, n_bands, band_size).sum(axis=2).view(np.int64)
    )
