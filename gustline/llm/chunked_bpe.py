"""BPE encoding with chunk-level deduplication, and BPE decoding.

Texts are split by content-defined chunking with a rolling hash, so a passage gets the same
boundaries wherever it appears. Chunks are counted by digest across the corpus. Duplicate chunks are
encoded once and their token ids are joined back to the texts that contain them. Only the remaining
content is encoded per text.

A chunk boundary may fall inside a word, so nearby token ids can differ from those of the whole
text. The context around each boundary is therefore re-encoded until the ids stop changing.
"""

import hashlib
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from gustline.functions.sql import summarize
from gustline.llm.arrays import (
    to_list_column,
    lengths_to_offsets,
    pack_binary_column,
    unpack_binary_column,
)
from gustline.llm.batches import with_text_columns, iter_text_slices
from gustline.llm.byte_bpe import Decoder, Encoder, Vocabulary, find_context_bounds
from gustline.llm.hashing import rolling_hashes
from gustline.sources.scratch import Workspace

HASH_WINDOW = 16
DIGEST_BYTES = 16

CHUNKS_SCHEMA = "chunk binary, text_key binary, start int, end int"


def encode_documents(
    docs_df: DataFrame, vocabulary: Vocabulary, chunk_bytes: int = 512
) -> DataFrame:
    """Return each row's `doc_id` and token `ids`, matching `tokenizers` output for the whole text.

    Special tokens are not added, but are recognised if they appear in the text. `chunk_bytes` is
    the average chunk size and does not affect the token ids.

    Null text is treated as empty. `doc_id` is passed through, so null ids, duplicate ids and
    duplicate rows are allowed. Extra columns are ignored. Empty input returns an empty DataFrame.
    """
    return _with_shared_chunks(docs_df, vocabulary, chunk_bytes).mapInArrow(
        lambda batches: _assemble_token_ids(batches, vocabulary),
        "doc_id long, ids array<int>",
    )


def decode_documents(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add or replace `text` by decoding `ids`, keeping special tokens. Null `ids` decode to ''."""

    @arrow_udf("string")
    def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = Decoder(vocabulary)
        for ids in batches:
            parts = (
                decoder.decode(ids[start : start + 256])
                for start in range(0, len(ids), 256)
            )
            yield pa.array(chain.from_iterable(parts), pa.string())

    return encoded_df.withColumn("text", decode_ids("ids"))


def encode_and_decode(
    docs_df: DataFrame, vocabulary: Vocabulary, chunk_bytes: int = 512
) -> DataFrame:
    """Encode and decode in one Python worker, using half the memory of chaining the two steps.

    Returns `doc_id`, the token ids as little-endian uint32 in `packed_ids`, and the `decoded` text.
    """

    def round_trip_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(vocabulary)
        for batch in _assemble_token_ids(batches, vocabulary):
            ids = batch["ids"]
            packed = pack_binary_column(
                ids.offsets.to_numpy(), ids.values.to_numpy().astype("<u4")
            )
            columns = [
                batch["doc_id"],
                packed,
                pa.array(decoder.decode(ids), pa.string()),
            ]
            yield pa.record_batch(columns, ["doc_id", "packed_ids", "decoded"])

    chunked_df = _with_shared_chunks(docs_df, vocabulary, chunk_bytes)
    return chunked_df.mapInArrow(
        round_trip_partition, "doc_id long, packed_ids binary, decoded string"
    )


def _with_shared_chunks(
    docs_df: DataFrame, vocabulary: Vocabulary, chunk_bytes: int
) -> DataFrame:
    """Return each row's compressed text with the offsets and token ids of its shared `chunks`."""
    texts_df = docs_df.selectExpr(
        "bigint(doc_id) AS doc_id", "coalesce(string(text), '') AS text"
    )
    compressed_df = with_text_columns(
        texts_df, _compress_texts, "text_key binary, n_bytes int, packed binary"
    ).drop("text")

    workspace = Workspace(docs_df.sparkSession, "shared-chunks")
    chunks_df = workspace.keep(
        texts_df.select("text").mapInArrow(
            lambda b: _split_into_chunks(b, chunk_bytes), CHUNKS_SCHEMA
        )
    )
    shared_df = workspace.keep(
        summarize(chunks_df, ["chunk"], n="count(*)").filter("n > 1").drop("n")
    )
    chunks_df = workspace.keep(chunks_df.join(shared_df, "chunk").distinct())

    sources_df = summarize(chunks_df, ["chunk"], at="min(struct(text_key, start, end))")
    sources_df = sources_df.select("chunk", "at.*")
    spans_df = summarize(
        sources_df, ["text_key"], chunks="collect_list(struct(chunk, start, end))"
    )
    source_texts_df = (
        compressed_df.drop("doc_id")
        .dropDuplicates(["text_key"])
        .join(spans_df, "text_key")
    )
    encoded_df = source_texts_df.mapInArrow(
        lambda batches: _encode_chunks(batches, vocabulary), "chunk binary, ids binary"
    )
    encoded_df = workspace.keep(encoded_df)
    chunks_by_text_df = summarize(
        chunks_df.join(encoded_df, "chunk"),
        ["text_key"],
        chunks="sort_array(collect_list(struct(start, end, ids)))",
    )
    chunks_by_text_df = workspace.keep(chunks_by_text_df)
    workspace.release_all_but(chunks_by_text_df)
    # A broadcast join would compress and encode in one task, running two Python workers per core.
    return compressed_df.join(chunks_by_text_df.hint("merge"), "text_key", "left")


def _digest(data: bytes | np.ndarray) -> bytes:
    return hashlib.sha256(data).digest()[:DIGEST_BYTES]


def _compress_texts(texts: pa.Array) -> tuple[list, list, list]:
    """Compress texts for the shuffle. Zstandard output is two thirds the size of LZ4 output."""
    codec = pa.Codec("zstd", 1)
    contents = texts.cast(pa.binary()).to_pylist()
    compressed = [codec.compress(content, asbytes=True) for content in contents]
    return list(map(_digest, contents)), list(map(len, contents)), compressed


def _decompress_texts(batch: pa.RecordBatch) -> Iterator[tuple[bytes, dict]]:
    codec = pa.Codec("zstd")
    for row in batch.to_pylist():
        yield codec.decompress(row["packed"], row["n_bytes"], asbytes=True), row


def _split_into_chunks(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split texts into content-defined chunks.

    Very short chunks are skipped because re-encoding both boundaries costs more than reuse saves.
    """
    for batch in batches:
        for _, texts in iter_text_slices(batch["text"], 64 << 10):
            data, offsets = unpack_binary_column(texts)
            hashes = rolling_hashes(data.astype(np.uint64), HASH_WINDOW)
            splits = np.flatnonzero(hashes < ((1 << 64) - 1) // chunk_bytes)
            within_text = (
                splits + HASH_WINDOW
                <= offsets[np.searchsorted(offsets, splits, "right")]
            )
            splits = np.union1d(
                splits[within_text & (data[splits] & 0xC0 != 0x80)], offsets
            )
            is_long = np.diff(splits) >= chunk_bytes // 4
            starts, ends = splits[:-1][is_long], splits[1:][is_long]
            text_idx = np.searchsorted(offsets, starts, "right") - 1
            text_keys = pa.array(
                [_digest(data[a:b]) for a, b in pairwise(offsets)], pa.binary()
            )
            digests = [
                _digest(data[a:b]) for a, b in zip(starts.tolist(), ends.tolist())
            ]
            yield pa.record_batch(
                {
                    "chunk": pa.array(digests, pa.binary()),
                    "text_key": text_keys.take(text_idx),
                    "start": (starts - offsets[text_idx]).astype(np.int32),
                    "end": (ends - offsets[text_idx]).astype(np.int32),
                }
            )


def _encode_chunks(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary
) -> Iterator[pa.RecordBatch]:
    encoder = Encoder(vocabulary)
    for batch in batches:
        ids = {}
        for data, row in _decompress_texts(batch):
            for chunk in row["chunks"]:
                text = data[chunk["start"] : chunk["end"]].decode()
                ids[chunk["chunk"]] = encoder.encode(text).tobytes()
        columns = [
            pa.array(values, pa.binary()) for values in (ids.keys(), ids.values())
        ]
        yield pa.record_batch(columns, ["chunk", "ids"])


def _assemble_token_ids(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary
) -> Iterator[pa.RecordBatch]:
    joiner = ChunkJoiner(vocabulary)
    for batch in batches:
        for start, compressed in iter_text_slices(batch["packed"]):
            sub_batch = batch[start : start + len(compressed)]
            ids = [
                joiner.encode(data, row["chunks"] or [])
                for data, row in _decompress_texts(sub_batch)
            ]
            column = to_list_column(
                lengths_to_offsets([len(row_ids) for row_ids in ids]),
                np.concatenate(ids),
            )
            yield pa.record_batch({"doc_id": sub_batch["doc_id"], "ids": column})


class ChunkJoiner:
    """Assembles a text's token ids from pre-encoded chunks and the gaps between them."""

    def __init__(self, vocabulary: Vocabulary):
        self._encoder = Encoder(vocabulary)
        self._token_lengths = Decoder(vocabulary).lengths

    def encode(self, data: bytes, chunks: list[dict]) -> np.ndarray:
        """Encode `data`, reusing the token ids of pre-encoded chunks.

        `chunks` must be sorted by position. Each has `start` and `end` in bytes, and packed `ids`.
        """
        parts, boundaries = [], [0]
        for chunk in chunks:
            parts += [
                self._ids(data, boundaries[-1], chunk["start"]),
                np.frombuffer(chunk["ids"], "i4"),
            ]
            boundaries += [chunk["start"], chunk["end"]]
        ids = np.concatenate([*parts, self._ids(data, boundaries[-1], len(data))])
        inner_boundaries = sorted(set(boundaries) - {0, len(data)})
        return self._repaired(data, ids, inner_boundaries) if inner_boundaries else ids

    def _ids(self, data: bytes, start: int, end: int) -> np.ndarray:
        return self._encoder.encode(data[start:end].decode())

    def _repaired(
        self, data: bytes, ids: np.ndarray, boundaries: list[int]
    ) -> np.ndarray:
        """Re-encode a growing window around each chunk boundary until the token ids stop changing.

        Windows start and end at safe split points, where tokens on either side are independent.
        """
        n_words = 1
        while boundaries:
            token_starts = lengths_to_offsets(self._token_lengths[ids])
            parts, pending, byte_pos, token_pos = [], [], 0, 0
            for boundary in boundaries:
                if boundary < byte_pos:
                    continue
                start, end = find_context_bounds(data, boundary, n_words, byte_pos)
                start_idx, end_idx = token_starts.searchsorted((start, end))
                window_ids = self._ids(data, start, end)
                if window_ids.tobytes() != ids[start_idx:end_idx].tobytes():
                    pending.append(boundary)
                parts += [ids[token_pos:start_idx], window_ids]
                byte_pos, token_pos = end, end_idx
            ids = np.concatenate([*parts, ids[token_pos:]])
            boundaries = pending
            n_words = 2 * n_words
        return ids
