"""Indexes for exact search of many short word sequences (queries) within a long sequence.

The results for each query are independent of the other queries, regardless of their number.
"""

from dataclasses import dataclass

import numpy as np

from gustline.llm.arrays import enumerate_segments, lengths_to_offsets, concat_ranges

# Each hit is packed into an integer that sorts by query and position; the low bits hold the score.
PLACE_BITS, SCORE_BITS = 32, 12
MAX_SCORE = (1 << SCORE_BITS) - 1

NGRAM_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
FILTER_BITS = 20


@dataclass(frozen=True)
class WeightIndex:
    """Inverted index that finds all windows containing a given fraction of a query's weight.

    A query's most common terms, up to half of that fraction, are assumed to occur in every window.
    This prunes most hits and may add false positives, but never false negatives.
    """

    offsets: np.ndarray
    postings: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(
        cls,
        terms: np.ndarray,
        lengths: np.ndarray,
        idf: np.ndarray,
        min_fraction: float,
    ) -> "WeightIndex":
        pairs = enumerate_segments(lengths)[0] * len(idf) + terms
        pairs, term_counts = np.unique(pairs, return_counts=True)
        query_ids, terms = np.divmod(pairs, len(idf))
        idf_order = np.lexsort((idf[terms], query_ids))
        terms = terms[idf_order]
        weights = idf[terms] * term_counts[idf_order]
        totals = np.bincount(query_ids, weights)
        cum_weights = np.cumsum(weights) - (np.cumsum(totals) - totals)[query_ids]
        is_pruned = cum_weights <= min_fraction / 2 * totals[query_ids]
        thresholds = np.maximum(
            min_fraction * totals - np.bincount(query_ids, weights * is_pruned), 1e-9
        )
        scores = np.minimum(
            weights / thresholds[query_ids] * MAX_SCORE + 1, MAX_SCORE
        ).astype(np.int64)
        postings = (query_ids << PLACE_BITS + SCORE_BITS | scores)[~is_pruned]
        terms = terms[~is_pruned]
        offsets = lengths_to_offsets(np.bincount(terms, minlength=len(idf)))
        return cls(offsets, postings[np.argsort(terms)], lengths)

    def windows(
        self, terms: np.ndarray, starts: np.ndarray, width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the window and query indices of all pairs that may reach the weight threshold.

        Each window spans `width` words from a position in `starts`, extended by the query length
        on both sides. `starts` must be in ascending order.
        """
        counts = np.diff(self.offsets)[terms]
        positions = np.flatnonzero(counts)
        counts = counts[positions]
        hits = self.postings[concat_ranges(self.offsets[terms[positions]], counts)]
        hits = np.sort(hits | np.repeat(positions << SCORE_BITS, counts))
        keys = hits >> SCORE_BITS
        cum_scores = lengths_to_offsets(hits & MAX_SCORE)

        right = np.searchsorted(
            keys, keys + (2 * self.lengths + width)[keys >> PLACE_BITS]
        )
        query_ids, positions = np.divmod(
            keys[cum_scores[right] - cum_scores[:-1] >= MAX_SCORE], 1 << PLACE_BITS
        )
        left = np.searchsorted(
            starts, positions - self.lengths[query_ids] - width, "right"
        )
        counts = (
            np.searchsorted(starts, positions + self.lengths[query_ids], "right") - left
        )
        pairs = np.unique(concat_ranges(query_ids * len(starts) + left, counts))

        query_ids, window_ids = np.divmod(pairs, len(starts))
        start_keys = (query_ids << PLACE_BITS) + starts[window_ids]
        margins = self.lengths[query_ids]
        left, right = np.searchsorted(
            keys, [start_keys - margins, start_keys + width + margins]
        )
        meets_threshold = cum_scores[right] - cum_scores[left] >= MAX_SCORE
        return window_ids[meets_threshold], query_ids[meets_threshold]


@dataclass(frozen=True)
class RunIndex:
    """Hash index that maps n-grams of `length` words to their query indices."""

    length: int
    hashes: np.ndarray
    queries: np.ndarray
    taken: np.ndarray

    @classmethod
    def of(
        cls, words: np.ndarray, starts: np.ndarray, query_ids: np.ndarray, length: int
    ) -> "RunIndex":
        entries = [_ngram_hashes(words, length)[starts], query_ids.astype(np.uint64)]
        hashes, query_ids = np.unique(entries, axis=1).copy()
        prefix_filter = np.zeros(1 << FILTER_BITS, bool)
        prefix_filter[hashes >> 64 - FILTER_BITS] = True
        return cls(length, hashes, query_ids.astype(np.int64), prefix_filter)

    def hits(self, words: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the text index, word position and query index of each match within one text."""
        hashes = _ngram_hashes(words, self.length)
        positions = np.flatnonzero(self.taken[hashes >> 64 - FILTER_BITS])
        text_ids = np.searchsorted(offsets, positions, "right") - 1
        left = np.searchsorted(self.hashes, hashes[positions])
        counts = np.searchsorted(self.hashes, hashes[positions], "right") - left
        counts[positions + self.length > offsets[text_ids + 1]] = 0
        text_ids, positions = np.repeat(
            [text_ids, positions - offsets[text_ids]], counts, axis=1
        )
        return text_ids, positions, self.queries[concat_ranges(left, counts)]


def _ngram_hashes(words: np.ndarray, length: int) -> np.ndarray:
    hashes = np.zeros(max(len(words) - length + 1, 0), np.uint64)
    for shift in range(length):
        hashes ^= hashes >> 32
        hashes += words[shift : shift + len(hashes)]
        hashes *= NGRAM_HASH_MULTIPLIER
    return hashes
