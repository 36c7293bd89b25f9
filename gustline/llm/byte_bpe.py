"""A byte-level BPE tokenizer that can be shipped to executors and applied to chunks of text.

The byte-level pre-tokenizer always splits before a space or newline that follows a non-whitespace
character. Text on one side of such a *word boundary* does not affect the tokens on the other.
"""

import json
import os
import re
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from gustline.errors import SettingsError
from gustline.llm.arrays import unpack_binary_column

# The regex used by the byte-level pre-tokenizer.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Latin, Greek, Cyrillic, punctuation, kana, Han, Hangul and full-width forms: blocks that all
# regex engines classify identically, regardless of Unicode version.
STABLE_UNICODE_BLOCKS = "\x00-\u052f\u1e00-\u1eff\u2000-\u20bf\u3000-\u30ff\u4e00-\u9fa5\uac00-\ud7a3\uff01-\uff9f"
_UNSTABLE_CHAR_RE = re.compile(f"[^{STABLE_UNICODE_BLOCKS}]")

SLICE_CHARS = 16_384
_SLICE_RE = re.compile(rf".{{1,{SLICE_CHARS}}}.*?(?:(?<=\S)(?=[ \n])|\Z)", re.DOTALL)


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a `tokenizers` JSON file. Only the driver needs access to the file.

    `tokens` holds the bytes for each token id. If `n_ranked` is nonzero, using the first `n_ranked`
    ids as merge ranks produces the same tokens as the file's merge list.
    """

    definition: str
    tokens: list[bytes]
    special: list[str]
    n_ranked: int


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """By default, byte_bpe_50k.json in the folder that TOKENIZER_DIR names."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        definition = file.read()
    config = json.loads(definition)
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_lossless = pre_tokenizer.get("type") == "ByteLevel" and not config["normalizer"]
    has_match_flags = any(
        t["lstrip"] or t["rstrip"] or t["single_word"] for t in config["added_tokens"]
    )
    is_standard = pre_tokenizer.get("use_regex", True) and not pre_tokenizer.get(
        "add_prefix_space"
    )
    if has_match_flags or not (is_lossless and is_standard):
        raise SettingsError(
            f"{path} is no byte-level BPE that leaves its text unchanged"
        )

    # The file stores printable Latin-1 bytes as is and maps the rest to code points from U+0100 up.
    printable_bytes = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    unicode_to_byte = dict(
        enumerate(sorted(set(range(256)) - set(printable_bytes)), 0x100)
    )
    tokens = {
        token_id: token.translate(unicode_to_byte).encode("latin-1", "replace")
        for token, token_id in config["model"]["vocab"].items()
    }
    special_ids = {token["content"]: token["id"] for token in config["added_tokens"]}
    tokens |= {token_id: token.encode() for token, token_id in special_ids.items()}
    ordered_tokens = [tokens.get(token_id, b"") for token_id in range(max(tokens) + 1)]
    return Vocabulary(
        definition,
        ordered_tokens,
        [*special_ids],
        _count_ranked_tokens(definition, config["model"]),
    )


def _count_ranked_tokens(definition: str, model: dict) -> int:
    """Return the number of token ids usable as merge ranks, or 0 if they cannot be used.

    Ids must follow the merge order, and each merged token's text must tokenize to that one token.
    """
    merged = ["".join(merge).replace(" ", "") for merge in model["merges"]]
    ids = [model["vocab"][token] for token in merged]
    tokenize = Tokenizer.from_str(definition).model.tokenize
    is_sequential = ids == list(range(256, 256 + len(ids)))
    return (
        256 + len(ids)
        if is_sequential and all(len(tokenize(t)) == 1 for t in merged)
        else 0
    )


def find_context_bounds(
    data: bytes, position: int, n_words: int, min_start: int
) -> tuple[int, int]:
    """Return the `n_words`-th word boundary before and after `position`.

    The bounds are clamped to `min_start` and the end of `data`.
    """
    start = end = position
    for _ in range(n_words):
        start = data.rfind(b" ", min_start, start)
        while start > min_start and not _is_word_boundary(data, start):
            start = data.rfind(b" ", min_start, start)
        end = data.find(b" ", end + 1)
        while end > 0 and not _is_word_boundary(data, end):
            end = data.find(b" ", end + 1)
        start = max(start, min_start)
        end = end if end > 0 else len(data)
    return start, end


def _is_word_boundary(data: bytes, space_index: int) -> bool:
    return (
        not data[max(space_index - 4, 0) : space_index]
        .decode(errors="ignore")[-1]
        .isspace()
    )


class Encoder:
    """Encodes text to the same token ids as the `tokenizers` library.

    Uses `tiktoken`, which is several times faster, when both are guaranteed to give the same ids.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary

    def encode(self, text: str) -> np.ndarray:
        """Encode `text`, splitting long input at word boundaries to limit memory use."""
        if len(text) <= SLICE_CHARS:
            return self._encode_slice(text)
        return np.concatenate(
            [self._encode_slice(match[0]) for match in _SLICE_RE.finditer(text)]
        )

    def _encode_slice(self, text: str) -> np.ndarray:
        if (
            self._vocabulary.n_ranked
            and len(text) <= 2 * SLICE_CHARS
            and not _UNSTABLE_CHAR_RE.search(text)
            and not any(
                special_token in text for special_token in self._vocabulary.special
            )
        ):
            return np.array(self._by_ranks.encode_ordinary(text), np.int32)
        return np.array(
            self._by_merges.encode(text, add_special_tokens=False).ids, np.int32
        )

    @cached_property
    def _by_ranks(self) -> tiktoken.Encoding:
        ranks = dict(zip(self._vocabulary.tokens, range(self._vocabulary.n_ranked)))
        return tiktoken.Encoding(
            "byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )

    @cached_property
    def _by_merges(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._vocabulary.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


class Decoder:
    """Decodes token ids using a byte lookup table that includes special tokens."""

    def __init__(self, vocabulary: Vocabulary):
        self._tokens = pa.array(vocabulary.tokens, pa.binary())
        self.lengths = np.diff(unpack_binary_column(self._tokens)[1])

    def decode(self, ids: pa.ListArray) -> list[str]:
        """Decode each list of ids to text, replacing invalid UTF-8 with U+FFFD."""
        data, offsets = unpack_binary_column(self._tokens.take(ids.flatten()))
        ends = offsets[np.cumsum(ids.value_lengths().fill_null(0).to_numpy())].tolist()
        return [
            str(data[start:end], "utf-8", "replace")
            for start, end in zip([0, *ends], ends)
        ]
