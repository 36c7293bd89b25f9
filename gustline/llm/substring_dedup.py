"""Word-level substring deduplication using fixed-size blocks as anchors.

Each text is split into non-overlapping blocks of half a window, so every window contains a full
block. If a window is duplicated, so is its block, though at an unknown alignment.

1. *Index and probe.* Index the blocks, then probe the index with the block-length n-gram starting
   at each word. A block that matches anywhere other than its own position is an anchor.
2. *Extend.* Comparing an anchor with each of its hits would be quadratic for a passage shared by a
   third of the corpus. Instead, extend each anchor to window length at every alignment, from
   leftmost to rightmost, and match the extensions by a 128-bit fingerprint.
3. *Merge.* Merge overlapping or adjacent confirmed extensions into maximal repeats and remove them.

The texts are shuffled once. Each word adds four bytes, and each word near an anchor twelve more.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gustline.llm.arrays import (
    merge_spans,
    lengths_to_offsets,
    concat_ranges,
    to_span_column,
)
from gustline.llm.batches import iter_text_slices
from gustline.llm.hashing import MULTIPLIERS, mix64, rolling_hashes
from gustline.llm.lookup import (
    REQUESTS_SCHEMA,
    SHARD_BYTES,
    FingerprintLookup,
    cogroup_by_shard,
    choose_shard_count,
)
from gustline.llm.words import Words

RESULT_SCHEMA = "text string, n_words long, n_removed long, repeats array<struct<start: long, end: long>>"


def remove_repeated_passages(
    docs: DataFrame, window_words: int = 35, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove from `text` every window of `window_words` words that occurs elsewhere in the input.

    Words are split on ASCII whitespace and compared without normalisation. All occurrences are
    removed, including those within one text. Returns every row with the deduplicated `text`,
    `n_words` (before removal), `n_removed` and `repeats`, the removed word ranges. Whitespace
    between retained words is preserved, so a text without repeats is unchanged.

    A null text stays null and has no words. Ids do not affect matching: a null id gets no special
    handling, and duplicate rows match each other, which empties both. Other columns pass through
    unless their name collides with a result column. Empty input gives an empty result.
    """
    if window_words < 1:
        raise ValueError("A window needs at least one word")
    n_bytes = (
        docs.selectExpr("sum(coalesce(octet_length(text), 0) + 64)").first()[0] or 0
    )
    n_shards = choose_shard_count(docs.sparkSession, n_bytes, shard_bytes)
    finder = _RepeatFinder(
        window_words,
        FingerprintLookup("blocks", n_bytes // 6),
        FingerprintLookup("extensions", n_bytes // 6, n_hashes=2),
    )

    result_schema = StructType.fromDDL(RESULT_SCHEMA)
    passthrough_columns = [
        f"`{name.replace('`', '``')}`"
        for name in docs.drop(*result_schema.names).columns
    ]
    shards = docs.select(
        expr(f"int(pmod(xxhash64(doc_id, text), {n_shards})) AS shard"),
        expr("string(text) AS text"),
        struct(*passthrough_columns).alias("others"),
    ).repartition("shard")

    # All three passes reuse one shuffle of the shards; the last two also share one of the hits.
    probes = shards.groupBy("shard").applyInArrow(
        lambda shard: finder.probe(shard), REQUESTS_SCHEMA
    )
    hits = finder.blocks.replies(probes).repartition("shard")
    extensions = cogroup_by_shard(
        shards,
        hits,
        lambda shard, shard_replies: finder.extend(shard, shard_replies),
        REQUESTS_SCHEMA,
    )
    replies = hits.unionByName(finder.extensions.replies(extensions))
    schema = StructType([shards.schema["others"], *result_schema])
    arrow_schema = to_arrow_schema(schema)

    def remove_repeats(shard: pa.Table, shard_replies: pa.Table) -> pa.Table:
        # Input timestamps carry the session time zone, but output timestamps must carry UTC.
        return finder.cut(shard, shard_replies).cast(arrow_schema)

    return cogroup_by_shard(shards, replies, remove_repeats, schema).select(
        "others.*", *result_schema.names
    )


class _Shard:
    """The word hashes of all texts in a shard, concatenated in row order."""

    def __init__(self, rows: pa.Table):
        word_batches = (
            Words.between_blanks(text_slice)
            for _, text_slice in iter_text_slices(rows["text"])
        )
        hashed_batches = [(words.hashes(), words.counts) for words in word_batches]
        self.hashes, self.counts = map(np.concatenate, zip(*hashed_batches))
        self.offsets = lengths_to_offsets(self.counts)

    def row_of(self, word_indices: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, word_indices, "right") - 1


@dataclass(frozen=True)
class _RepeatFinder:
    window: int
    blocks: FingerprintLookup
    extensions: FingerprintLookup

    @property
    def block(self) -> int:
        return (self.window + 1) // 2

    def probe(self, rows: pa.Table) -> pa.Table:
        shard = _Shard(rows)
        ngram_hashes = rolling_hashes(shard.hashes, self.block)
        ngram_starts = concat_ranges(
            shard.offsets[:-1], np.maximum(shard.counts - self.block + 1, 0)
        )
        return self.blocks.request(
            rows, ngram_hashes[self._block_starts(shard)], ngram_hashes[ngram_starts]
        )

    def extend(self, rows: pa.Table, replies: pa.Table) -> pa.Table:
        _, fingerprints = self._extensions(_Shard(rows), replies)
        return self.extensions.request(rows, fingerprints)

    def cut(self, rows: pa.Table, replies: pa.Table) -> pa.Table:
        shard = _Shard(rows)
        starts, fingerprints = self._extensions(shard, replies)
        starts = starts[self.extensions.counts(replies, fingerprints) > 1]
        row_indices = shard.row_of(starts)
        starts -= shard.offsets[row_indices]
        row_indices, starts, ends = merge_spans(
            row_indices, starts, starts + self.window
        )
        repeats = to_span_column(len(rows), row_indices, starts, ends)
        texts = map(_remove_word_ranges, rows["text"].to_pylist(), repeats.to_pylist())
        return pa.table(
            {
                "others": rows["others"],
                "text": pa.array(texts, pa.string()),
                "n_words": shard.counts,
                "n_removed": np.bincount(row_indices, ends - starts, len(rows)).astype(
                    np.int64
                ),
                "repeats": repeats,
            }
        )

    def _block_starts(self, shard: _Shard) -> np.ndarray:
        return concat_ranges(shard.offsets[:-1], shard.counts // self.block, self.block)

    def _extensions(
        self, shard: _Shard, replies: pa.Table
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the starting word index and fingerprint of each window around an anchor."""
        block_starts = self._block_starts(shard)
        n_hits = self.blocks.counts(
            replies, rolling_hashes(shard.hashes, self.block)[block_starts]
        )
        anchors = block_starts[n_hits > 1]
        row_indices = shard.row_of(anchors)
        min_starts = np.maximum(anchors - self.block + 1, shard.offsets[row_indices])
        max_starts = np.minimum(anchors, shard.offsets[row_indices + 1] - self.window)
        starts = concat_ranges(min_starts, np.maximum(max_starts - min_starts + 1, 0))
        primary_hashes = rolling_hashes(shard.hashes, self.window)[starts]
        secondary_hashes = rolling_hashes(
            mix64(shard.hashes), self.window, MULTIPLIERS[1]
        )[starts]
        return starts, np.stack([primary_hashes, secondary_hashes])


def _remove_word_ranges(text: str | None, repeats: list[dict]) -> str | None:
    """Remove the given word ranges and their trailing whitespace from `text`."""
    if not repeats:
        return text
    words = Words.between_blanks(pa.array([text]))
    starts = np.append(words.starts, len(words.data))
    keep_mask = np.ones(len(words.data), bool)
    for repeat in repeats:
        keep_mask[starts[repeat["start"]] : starts[repeat["end"]]] = False
    return words.data[keep_mask].tobytes().decode()
