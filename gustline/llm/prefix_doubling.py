"""Suffix sorting of byte strings by prefix doubling, up to a threshold length.

The initial rank of a position is its next eight bytes. Each round pairs that rank with the rank at
a fixed offset and sorts all pairs in Spark. A pair's dense rank becomes the new rank, which covers
up to twice as many bytes. A position with a unique rank cannot start a duplicate and is pruned.
Iteration stops when no positions remain or the ranks cover the threshold length.

The range partitioning key includes the position, so a skewed pair is spread across tasks. The ranks
it gets in those tasks are reconciled afterwards, using the first and last pair of each partition.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from gustline.llm.arrays import (
    run_start_mask,
    enumerate_segments,
    merge_spans,
    pack_binary_column,
    unpack_binary_column,
)
from gustline.llm.batches import iter_text_slices, rebatch
from gustline.llm.hashing import sliding_uint64
from gustline.sources.scratch import Workspace

# A position packs the piece id into the high bits and the byte offset into this many low bits.
OFFSET_BITS = 12
MAX_PIECE_BYTES = 1 << OFFSET_BITS - 1
# Between rounds, the ranks of 16,384 consecutive pieces are packed and processed as one block.
BLOCK_BITS = OFFSET_BITS + 14

PAIRS_PER_TASK = 1_000_000
MAX_TASKS = 100_000

PAIRS_SCHEMA = "first long, second long, doc_id long, position long"

# A row holds either the packed ranks of a block, or the first or last pair of a sorted partition.
_EDGE_TYPE = pa.struct(
    [(name, pa.int64()) for name in ("first", "second", "rank", "first_doc")]
)
_PACKED_COLUMNS = ("positions", "doc_ids", "ranks", "is_later")
_RANKED_SCHEMA = pa.schema(
    [
        ("block", pa.int64()),
        *((name, pa.binary()) for name in _PACKED_COLUMNS),
        ("edge", _EDGE_TYPE),
    ]
)


def doubling_offsets(length: int) -> tuple[int, list[int]]:
    """Return the initial rank width in bytes and each round's offset: 50 gives (8, [8, 16, 18])."""
    width = prefix_length = min(8, length)
    offsets = []
    while prefix_length < length or not offsets:
        offsets.append(min(prefix_length, length - prefix_length))
        prefix_length += offsets[-1]
    return width, offsets


def find_duplicate_spans(
    pieces: DataFrame, length: int, workspace: Workspace
) -> DataFrame:
    """Return spans (piece_id, start, end) of `length`-byte substrings also in a smaller doc_id.

    `pieces` must be materialised, with a unique `piece_id` below 2**51, a `doc_id`, and a `bytes`
    value whose size is between `length` and MAX_PIECE_BYTES inclusive.
    """
    width, offsets = doubling_offsets(length)
    parallelism = workspace.spark.sparkContext.defaultParallelism
    pairs = pieces.select("piece_id", "doc_id", "bytes").mapInArrow(
        lambda batches: _build_initial_pairs(batches, length, width, offsets),
        PAIRS_SCHEMA,
    )
    n_positions_expr = f"least(length(bytes), {1 << len(offsets) - 1} * (length(bytes) - {length - 1}))"
    n_positions = pieces.selectExpr(f"sum({n_positions_expr})").first()[0] or 0
    ranked = None
    for next_offset in [*offsets[1:], None]:
        n_tasks = min(
            max(parallelism, math.ceil(n_positions / PAIRS_PER_TASK)), MAX_TASKS
        )
        sorted_pairs = pairs.repartitionByRange(n_tasks, *pairs.columns)
        sorted_pairs = sorted_pairs.sortWithinPartitions(*pairs.columns)
        previous_ranked = ranked
        ranked, metrics = workspace.keep_measured(
            sorted_pairs.mapInArrow(_rerank, from_arrow_schema(_RANKED_SCHEMA)),
            n="sum(length(is_later))",
        )
        workspace.release(previous_ranked)
        n_positions, boundary_ranks = metrics["n"] or 0, _Seams.of(ranked)
        blocks = ranked.where("block IS NOT NULL").drop("edge").groupBy("block")
        if next_offset is None or not n_positions:
            break
        pairs = blocks.applyInArrow(
            _make_rank_pairs_fn(boundary_ranks, next_offset), PAIRS_SCHEMA
        )
    return blocks.applyInArrow(
        lambda block: _extract_duplicate_spans(block, boundary_ranks, length),
        "piece_id long, start long, end long",
    )


def _build_initial_pairs(
    batches: Iterator[pa.RecordBatch], length: int, width: int, offsets: list[int]
) -> Iterator[pa.RecordBatch]:
    """Yield first-round rank pairs for the positions needed to rank a full-length substring."""
    shifts = {0}
    for offset in offsets[1:]:
        shifts |= {shift + offset for shift in shifts}
    for batch in batches:
        piece_ids = batch["piece_id"].to_numpy()
        doc_ids = batch["doc_id"].to_numpy()
        for first_row, text_slice in iter_text_slices(batch["bytes"]):
            data, piece_offsets = unpack_binary_column(text_slice)
            piece_indices, local_offsets = enumerate_segments(np.diff(piece_offsets))
            last_start = np.diff(piece_offsets)[piece_indices] - length
            is_required = np.zeros(len(data), bool)
            for shift in shifts:
                is_required |= (local_offsets >= shift) & (
                    local_offsets <= last_start + shift
                )
            indices = np.flatnonzero(is_required)
            # Read as big-endian and flip the sign bit so int64 order matches lexicographic order.
            ranks = (
                (sliding_uint64(data).byteswap() >> 64 - 8 * width) ^ (1 << 63)
            ).view(np.int64)
            row_indices = first_row + piece_indices[indices]
            yield pa.record_batch(
                {
                    "first": ranks[indices],
                    "second": ranks[indices + offsets[0]],
                    "doc_id": doc_ids[row_indices],
                    "position": piece_ids[row_indices] << OFFSET_BITS
                    | local_offsets[indices],
                }
            )


def _rerank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Dense-rank the pairs of a sorted partition and pack the positions with non-unique pairs."""
    base_rank = TaskContext.get().partitionId() << 40
    first_edge = last_edge = None
    for chunk in rebatch(batches, PAIRS_PER_TASK):
        first, second, doc_ids, positions = (
            column.to_numpy() for column in chunk.columns
        )
        is_group_start = run_start_mask(first, second)
        group_indices = np.cumsum(is_group_start) - 1
        min_doc_ids = doc_ids[is_group_start]
        if last_edge and (last_edge["first"], last_edge["second"]) == (
            first[0],
            second[0],
        ):
            base_rank, min_doc_ids[0] = last_edge["rank"], last_edge["first_doc"]
        elif last_edge:
            base_rank = last_edge["rank"] + 1
        ranks, min_doc_ids = base_rank + group_indices, min_doc_ids[group_indices]
        chunk_first_edge, last_edge = (
            dict(zip(_EDGE_TYPE.names, (first[i], second[i], ranks[i], min_doc_ids[i])))
            for i in (0, -1)
        )
        first_edge = first_edge or chunk_first_edge

        # Always keep the first and last row, since their pairs may also occur in adjacent chunks.
        keep_mask = ~(is_group_start & np.roll(is_group_start, -1))
        keep_mask[[0, -1]] = True
        keep_indices = np.flatnonzero(keep_mask)
        keep_indices = keep_indices[np.argsort(positions[keep_indices])]
        block_ids = positions[keep_indices] >> BLOCK_BITS
        starts = np.flatnonzero(run_start_mask(block_ids))
        packed_columns = [
            pack_binary_column(
                np.append(starts, len(keep_indices)), values[keep_indices]
            )
            for values in (positions, doc_ids, ranks, doc_ids > min_doc_ids)
        ]
        yield pa.record_batch(
            [block_ids[starts], *packed_columns, pa.nulls(len(starts), _EDGE_TYPE)],
            _RANKED_SCHEMA,
        )
    if first_edge:
        yield pa.RecordBatch.from_pylist(
            [{"edge": first_edge}, {"edge": last_edge}], _RANKED_SCHEMA
        )


@dataclass(frozen=True)
class _Seams:
    """Lookup from a rank at a partition boundary to its canonical rank and minimum doc_id.

    Holds at most two entries per task (2 * MAX_TASKS), plus a final sentinel that matches no rank.
    """

    ranks: np.ndarray
    united: np.ndarray
    first_docs: np.ndarray

    @classmethod
    def of(cls, ranked: DataFrame) -> "_Seams":
        edges = sorted(ranked.where("block IS NULL").select("edge.*").collect())
        mappings = []
        for _, group in groupby(edges, lambda edge: edge[:2]):
            canonical, *rest = group
            mappings += [
                (edge.rank, canonical.rank, canonical.first_doc) for edge in rest
            ]
        return cls(
            *np.array([*mappings, (np.iinfo(np.int64).max, 0, 0)], np.int64).T.copy()
        )

    def apply(self, block: pa.Table) -> tuple[np.ndarray, ...]:
        """Return positions, doc_ids, canonical ranks and whether a smaller doc_id has each rank."""
        positions, doc_ids, ranks = (
            unpack_binary_column(block[name], np.int64)[0]
            for name in _PACKED_COLUMNS[:3]
        )
        indices = np.searchsorted(self.ranks, ranks)
        is_boundary = self.ranks[indices] == ranks
        is_duplicate = unpack_binary_column(block["is_later"], bool)[
            0
        ] | is_boundary & (doc_ids > self.first_docs[indices])
        return (
            positions,
            doc_ids,
            np.where(is_boundary, self.united[indices], ranks),
            is_duplicate,
        )


def _make_rank_pairs_fn(boundary_ranks: _Seams, offset: int):
    def build_rank_pairs(block: pa.Table) -> pa.Table:
        """Pair ranks `offset` apart. A position whose target was pruned is unique, so drop it."""
        positions, doc_ids, ranks, _ = boundary_ranks.apply(block)
        order = np.argsort(positions)
        target_positions = positions[order] + offset
        right_indices = order[
            np.searchsorted(positions[order], target_positions) % len(order)
        ]
        has_match = positions[right_indices] == target_positions
        left_indices = order[has_match]
        right_indices = right_indices[has_match]
        return pa.table(
            {
                "first": ranks[left_indices],
                "second": ranks[right_indices],
                "doc_id": doc_ids[left_indices],
                "position": positions[left_indices],
            }
        )

    return build_rank_pairs


def _extract_duplicate_spans(
    block: pa.Table, boundary_ranks: _Seams, length: int
) -> pa.Table:
    positions, _, _, is_duplicate = boundary_ranks.apply(block)
    piece_ids, starts = np.divmod(positions[is_duplicate], 1 << OFFSET_BITS)
    base_piece_id = block["block"][0].as_py() << BLOCK_BITS - OFFSET_BITS
    piece_indices, starts, ends = merge_spans(
        piece_ids - base_piece_id, starts, starts + length
    )
    return pa.table(
        {"piece_id": base_piece_id + piece_indices, "start": starts, "end": ends}
    )
