"""Vectorised 64-bit hashes. They are deterministic, so retried tasks produce the same values."""

import numpy as np

from gustline.llm.arrays import concat_ranges

# The increment and the two multipliers of SplitMix64.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer, so every output bit depends on every input bit."""
    values = values ^ (values >> 30)
    values *= MULTIPLIERS[0]
    values ^= values >> 27
    values *= MULTIPLIERS[1]
    values ^= values >> 31
    return values


def derive_hashes(hashes: np.ndarray, salts: np.ndarray | int) -> np.ndarray:
    """Derive a new hash from each pair of a hash and a non-negative salt."""
    return mix64(
        hashes + (np.atleast_1d(salts) + 1).astype(np.uint64) * GOLDEN_RATIO_64
    )


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=1).copy()


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each byte span by summing the hashes of its 8-byte blocks."""
    blocks = sliding_uint64(data)

    def hash_blocks(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return derive_hashes(
            blocks.take(offsets) & _LOW_BYTE_MASKS.take(remaining, mode="clip"),
            remaining,
        )

    lengths = ends - starts
    hashes = hash_blocks(starts, lengths)
    long_idx = np.flatnonzero(lengths > 8)
    n_tail_blocks = (lengths[long_idx] - 1) >> 3
    offsets = concat_ranges(starts[long_idx] + 8, n_tail_blocks, step=8)
    tail_hashes = hash_blocks(
        offsets, np.repeat(ends[long_idx], n_tail_blocks) - offsets
    )
    hashes[long_idx] += np.diff(
        np.cumsum(tail_hashes)[np.cumsum(n_tail_blocks) - 1], prepend=np.uint64(0)
    )
    return hashes


def rolling_hashes(
    values: np.ndarray, width: int, base: int = GOLDEN_RATIO_64
) -> np.ndarray:
    """Compute a polynomial hash of each window of `width` values, zero-padding past the end."""
    padded = np.concatenate([values, np.zeros(width - 1, np.uint64)])
    sums, current_width = padded, 1
    for bit in bin(width)[3:]:
        sums = (
            sums[:-current_width] * pow(base, current_width, 1 << 64)
            + sums[current_width:]
        )
        current_width *= 2
        if bit == "1":
            sums = sums[:-1] * base + padded[current_width:]
            current_width += 1
    return mix64(sums)
