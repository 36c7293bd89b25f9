"""Vectorised word tokenisation for Arrow text columns."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gustline.llm.arrays import unpack_binary_column
from gustline.llm.hashing import span_hashes

# Lookup tables marking the byte values that can be part of a word.
NON_WHITESPACE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
ALPHANUMERIC = bytes(byte > 0x7F or chr(byte).isalnum() for byte in range(256))


@dataclass(frozen=True)
class Words:
    """A tokenised batch of texts. Word i is `data[starts[i]:ends[i]]`.

    Text t starts at byte `text_offsets[t]` and at word index `offsets[t]`.
    """

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def between_blanks(cls, texts: pa.Array) -> "Words":
        """Split on ASCII whitespace without normalising. Null texts produce no words."""
        data, text_offsets = unpack_binary_column(texts)
        return cls._runs(data, text_offsets, _byte_mask(data, NON_WHITESPACE))

    @classmethod
    def normalised(cls, texts: pa.Array) -> "Words":
        """Split into lowercase words, dropping ASCII, Latin-1 and typographic punctuation."""
        data, text_offsets = unpack_binary_column(pc.utf8_lower(texts))
        word_mask = _byte_mask(data, ALPHANUMERIC)
        # In UTF-8, U+0080 to U+00BF start with C2, and U+2000 to U+203F with E2 80.
        latin_punct = np.flatnonzero(data == 0xC2)
        general_punct = np.flatnonzero((data[:-1] == 0xE2) & (data[1:] == 0x80))
        word_mask[
            np.concatenate(
                [
                    latin_punct,
                    latin_punct + 1,
                    general_punct,
                    general_punct + 1,
                    general_punct + 2,
                ]
            )
        ] = False
        return cls._runs(data, text_offsets, word_mask)

    @classmethod
    def _runs(
        cls, data: np.ndarray, text_offsets: np.ndarray, word_mask: np.ndarray
    ) -> "Words":
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = word_mask[:-1] & word_mask[1:]
        continues_word[text_offsets] = False
        starts = np.flatnonzero(word_mask & ~continues_word[:-1])
        ends = np.flatnonzero(word_mask & ~continues_word[1:]) + 1
        return cls(
            data, text_offsets, starts, ends, np.searchsorted(starts, text_offsets)
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        return span_hashes(self.data, self.starts, self.ends)


def _byte_mask(data: np.ndarray, table: bytes) -> np.ndarray:
    return np.frombuffer(bytearray(data).translate(table), bool)
