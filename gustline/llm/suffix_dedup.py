"""Byte-level deduplication of substrings that occur in an earlier document, using suffix sorting.

Prefix doubling (`prefix_doubling.py`) sorts one row per byte in every round, which is too expensive
for clearly unique content and for heavily duplicated pages. Two lossless steps, applied from coarse
to fine, therefore reduce the texts to candidate *pieces* first:

- *Prefilter.* Each substring of threshold length has a minimizer, a shorter substring determined
  only by its content. A substring is dropped if its minimizer occurs in no other document.
- *Deduplicate.* The rest is split by content-defined chunking. Among identical pieces, only those
  from the earliest document are processed further; the others are marked as duplicates in full.

Pieces overlap by one byte less than the threshold, so each such substring lies in exactly one.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, monotonically_increasing_id, xxhash64

from gustline.functions.sql import union_all
from gustline.llm.arrays import (
    run_start_mask,
    merge_spans,
    lengths_to_offsets,
    pack_binary_column,
    concat_ranges,
    to_span_column,
    unpack_binary_column,
)
from gustline.llm.batches import iter_text_slices
from gustline.llm.hashing import GOLDEN_RATIO_64, sliding_uint64, mix64
from gustline.llm.lookup import (
    REQUESTS_SCHEMA,
    SHARD_BYTES,
    FingerprintLookup,
    cogroup_by_shard,
    choose_shard_count,
)
from gustline.llm.prefix_doubling import find_duplicate_spans
from gustline.sources.scratch import Workspace

# Per pass: the threshold minus the minimizer length in bytes, the approximate maximum number of
# substrings per piece, and how many minimizer runs become separate pieces at each end of a match.
PREFILTER_PASSES = ((18, 1024, 0), (4, 32, 2), (2, 64, 0))
CUT_INTERVAL = 16

MAX_THRESHOLD = 1000

# `row` is a hash of the input row. Null `bytes` marks a piece as a confirmed duplicate.
PIECES_SCHEMA = "row long, doc_id long, start long, end long, bytes binary"
RESULT_SCHEMA = (
    "doc_id long, n_bytes long, n_removed long, "
    "removed array<struct<start: long, end: long>>, kept binary"
)


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 50, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every substring of `min_bytes` bytes that also occurs in a text with a smaller doc_id.

    Texts are compared as UTF-8, before any removal. Returns, per input row, `doc_id`, `n_bytes`,
    `n_removed`, the maximal `removed` byte ranges and the `kept` bytes, which are binary because a
    removed range may split a multi-byte character.

    A null text is treated as empty. Rows with the same id, including duplicate rows, are not
    deduplicated against each other, and null ids sort last. Other columns are ignored. Empty input
    gives an empty result.
    """
    if not 1 <= min_bytes <= MAX_THRESHOLD:
        raise ValueError(f"min_bytes must be from 1 to {MAX_THRESHOLD}")
    spark = docs.sparkSession
    texts = docs.selectExpr(
        "bigint(doc_id) AS doc_id", "binary(coalesce(text, '')) AS bytes"
    )
    n_bytes = texts.selectExpr("sum(length(bytes) + 64)").first()[0] or 0
    n_shards = choose_shard_count(spark, n_bytes, shard_bytes)
    texts = texts.withColumn("row", xxhash64("doc_id", "bytes"))

    workspace = Workspace(spark, "suffix-dedup")
    pieces = texts.filter(f"length(bytes) >= {min_bytes}").selectExpr(
        "row",
        f"coalesce(doc_id, {np.iinfo(np.int64).max}) AS doc_id",
        "0L AS start",
        "bytes",
    )
    duplicate_spans = []
    for pass_params in PREFILTER_PASSES:
        prefilter = _Screen.of(min_bytes, n_bytes, *pass_params)
        # Co-locate identical pieces, except in the first pass: full texts are not yet deduplicated.
        shard_key = "bytes" if duplicate_spans else "row"
        shards = _assign_shards(
            pieces, shard_key, choose_shard_count(spark, n_bytes, shard_bytes)
        )
        # Materialise the ids so they stay stable across later steps and task retries.
        filtered = prefilter.apply(shards).withColumn(
            "piece_id", monotonically_increasing_id()
        )
        filtered, metrics = workspace.keep_measured(filtered, n="sum(length(bytes))")
        pieces = filtered.filter("bytes IS NOT NULL")
        n_bytes = metrics["n"] or 0
        duplicate_spans.append(
            filtered.filter("bytes IS NULL").select("row", "start", "end")
        )

    piece_locations = pieces.selectExpr("piece_id", "row", "start AS base")
    spans = find_duplicate_spans(pieces, min_bytes, workspace).join(
        piece_locations, "piece_id"
    )
    spans = spans.selectExpr("row", "base + start AS start", "base + end AS end")
    spans = workspace.keep(union_all(*duplicate_spans, spans))
    workspace.release_all_but(spans)
    return cogroup_by_shard(
        _assign_shards(texts, "row", n_shards),
        _assign_shards(spans, "row", n_shards),
        _remove_spans,
        RESULT_SCHEMA,
    )


def _assign_shards(df: DataFrame, shard_key: str, n_shards: int) -> DataFrame:
    return df.withColumn("shard", expr(f"int(pmod(xxhash64({shard_key}), {n_shards}))"))


def _deduplicate_pieces(pieces: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Return the pieces no smaller doc_id in the table has, and the rest as spans without bytes."""
    doc_ids = pieces["doc_id"].to_numpy()
    encoded = pieces["bytes"].combine_chunks().dictionary_encode()
    min_doc_ids = np.full(len(encoded.dictionary), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, encoded.indices.to_numpy(), doc_ids)
    is_duplicate = doc_ids > min_doc_ids[encoded.indices.to_numpy()]
    ends = pc.add(pieces["start"], pc.binary_length(pieces["bytes"]))
    spans = pieces.select(["row", "doc_id", "start"]).append_column("end", ends)
    deduplicated = spans.append_column("bytes", pieces["bytes"]).filter(~is_duplicate)

    duplicates = spans.filter(is_duplicate)
    row_keys, key_indices = np.unique(duplicates["row"].to_numpy(), return_inverse=True)
    key_indices, *bounds = merge_spans(
        key_indices, duplicates["start"].to_numpy(), duplicates["end"].to_numpy()
    )
    columns = [
        row_keys[key_indices],
        pa.nulls(len(key_indices)),
        *bounds,
        pa.nulls(len(key_indices)),
    ]
    return deduplicated, pa.table(columns, names=deduplicated.column_names).cast(
        deduplicated.schema
    )


@dataclass(frozen=True)
class _Screen:
    length: int
    slack: int
    max_strings: int
    edge_runs: int
    lookup: FingerprintLookup

    @classmethod
    def of(
        cls, length: int, n_bytes: int, slack: int, *chunking_params: int
    ) -> "_Screen":
        slack = min(slack, length // 2)
        return cls(
            length,
            slack,
            *chunking_params,
            FingerprintLookup("minimizers", 2 * n_bytes // (slack + 2)),
        )

    def apply(self, pieces: DataFrame) -> DataFrame:
        """Deduplicate, filter, split and deduplicate again so a shard emits each new piece once."""
        shards = pieces.select("shard", "row", "doc_id", "start", "bytes").repartition(
            "shard"
        )
        requests = shards.groupBy("shard").applyInArrow(
            lambda shard: self._ask(shard), REQUESTS_SCHEMA
        )
        replies = self.lookup.replies(requests)
        return cogroup_by_shard(
            shards,
            replies,
            lambda shard, shard_replies: self._narrow(shard, shard_replies),
            PIECES_SCHEMA,
        )

    def _ask(self, shard: pa.Table) -> pa.Table:
        pieces, _ = _deduplicate_pieces(shard)
        piece_indices, _, _, minimizers = self._runs(pieces)
        return self.lookup.request(
            shard, minimizers, holders=pieces["doc_id"].to_numpy()[piece_indices]
        )

    def _narrow(self, shard: pa.Table, replies: pa.Table) -> pa.Table:
        pieces, duplicates = _deduplicate_pieces(shard)
        runs = self._runs(pieces)
        doc_counts = self.lookup.counts(replies, runs[-1])
        shared_indices = np.flatnonzero(doc_counts > 1)
        piece_indices, starts, n_substrings, minimizers = (
            column[shared_indices] for column in runs
        )
        ends = starts + n_substrings

        is_piece_start = run_start_mask(piece_indices)
        is_piece_start[1:] |= starts[1:] != ends[:-1]
        if self.edge_runs and len(is_piece_start):
            # A match ends where the document count changes. Only its ends differ across documents.
            edges = np.flatnonzero(
                is_piece_start | run_start_mask(doc_counts[shared_indices])
            )
            split_indices = edges[:, None] + np.arange(
                1 - self.edge_runs, self.edge_runs
            )
            is_piece_start[split_indices.clip(0, len(is_piece_start) - 1)] = True
        is_piece_start |= run_start_mask(minimizers) & (
            (minimizers >> 32) % CUT_INTERVAL == 0
        )
        is_piece_start |= run_start_mask(
            (starts - starts[is_piece_start][np.cumsum(is_piece_start) - 1])
            // self.max_strings
        )
        piece_indices = piece_indices[is_piece_start]
        starts = starts[is_piece_start]
        sizes = ends[np.roll(is_piece_start, -1)] + self.length - 1 - starts

        data, offsets = unpack_binary_column(pieces["bytes"])
        content = pack_binary_column(
            lengths_to_offsets(sizes),
            data[concat_ranges(offsets[piece_indices] + starts, sizes)],
        )
        candidates = pieces.select(["row", "doc_id"]).take(piece_indices)
        candidates = candidates.append_column(
            "start", [pieces["start"].to_numpy()[piece_indices] + starts]
        )
        return pa.concat_tables(
            [
                *_deduplicate_pieces(candidates.append_column("bytes", content)),
                duplicates,
            ]
        )

    def _runs(self, pieces: pa.Table) -> list[np.ndarray]:
        """Return (piece, start, length, fingerprint) for runs of substrings sharing a minimizer."""
        runs_by_slice = [
            self._runs_in(text_slice, first_row)
            for first_row, text_slice in iter_text_slices(pieces["bytes"], 32 << 10)
        ]
        return [np.concatenate(column) for column in zip(*runs_by_slice)]

    def _runs_in(self, pieces: pa.Array, first_row: int) -> tuple[np.ndarray, ...]:
        data, offsets = unpack_binary_column(pieces)
        minimizer_length = self.length - self.slack
        prefixes = sliding_uint64(data) << 8 * max(8 - minimizer_length, 0)
        # Order candidates by prefix hash. The low bits hold the position, as tie-breaker and id.
        window_minima = (prefixes * GOLDEN_RATIO_64) & 0xFFFFFFFF00000000 | np.arange(
            len(prefixes), dtype=np.uint64
        )
        window_size = 1
        while window_size <= self.slack:
            step = min(window_size, self.slack + 1 - window_size)
            window_minima = np.minimum(window_minima[:-step], window_minima[step:])
            window_size = window_size + step

        is_run_start = run_start_mask(window_minima)
        is_run_start[offsets[offsets < len(is_run_start)]] = True
        starts = np.flatnonzero(is_run_start[: len(data)])
        piece_indices = np.repeat(
            np.arange(len(pieces)), np.diff(np.searchsorted(starts, offsets))
        )
        ends = np.minimum(
            np.append(starts, len(data))[1:],
            offsets[piece_indices + 1] - self.length + 1,
        )
        is_nonempty = starts < ends
        piece_indices = piece_indices[is_nonempty]
        starts = starts[is_nonempty]
        ends = ends[is_nonempty]

        minimizer_starts = (window_minima[starts] & 0xFFFFFFFF).astype(np.int64)
        fingerprints = np.zeros(len(minimizer_starts), np.uint64)
        for byte_offset in [
            *range(0, minimizer_length - 8, 8),
            max(minimizer_length - 8, 0),
        ]:
            fingerprints = mix64(
                fingerprints + prefixes.take(minimizer_starts + byte_offset)
            )
        return (
            first_row + piece_indices,
            starts - offsets[piece_indices],
            ends - starts,
            fingerprints,
        )


def _remove_spans(texts: pa.Table, spans: pa.Table) -> pa.Table:
    """Remove the spans from a shard's texts. Duplicate rows share the same key and spans."""
    row_keys, text_key_indices = np.unique(texts["row"].to_numpy(), return_inverse=True)
    span_key_indices = np.searchsorted(row_keys, spans["row"].to_numpy())
    span_key_indices, starts, ends = merge_spans(
        span_key_indices, spans["start"].to_numpy(), spans["end"].to_numpy()
    )
    removed = to_span_column(len(row_keys), span_key_indices, starts, ends).take(
        text_key_indices
    )
    n_removed = np.bincount(span_key_indices, ends - starts, len(row_keys)).astype(
        np.int64
    )[text_key_indices]

    data, offsets = unpack_binary_column(texts["bytes"])
    base_offsets = offsets[removed.value_parent_indices().to_numpy()]
    span_bounds = np.stack(
        [base_offsets + bound.to_numpy() for bound in removed.flatten().flatten()],
        axis=1,
    )
    segment_lengths = np.diff(span_bounds.ravel(), prepend=0, append=len(data))
    retained_bytes = data[
        np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    ]
    return pa.table(
        {
            "doc_id": texts["doc_id"],
            "n_bytes": np.diff(offsets),
            "n_removed": n_removed,
            "removed": removed,
            "kept": pack_binary_column(
                offsets - lengths_to_offsets(n_removed), retained_bytes
            ),
        }
    )
