"""NumPy helpers for ragged arrays, stored as a flat value array plus segment offsets."""

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def enumerate_segments(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's segment id and position within that segment, given segment lengths."""
    segment_ids = np.repeat(np.arange(len(lengths)), lengths)
    return (
        segment_ids,
        np.arange(len(segment_ids)) - lengths_to_offsets(lengths)[segment_ids],
    )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray, step: int = 1) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths) * step
    return np.arange(0, offsets[-1], step) + np.repeat(starts - offsets[:-1], lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment along the first axis. Empty segments sum to zero."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), values.dtype)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty])
    return sums


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first element and wherever any column changes value."""
    mask = np.zeros(len(columns[0]), bool)
    mask[:1] = True
    for column in columns:
        mask[1:] |= column[1:] != column[:-1]
    return mask


def merge_spans(
    group_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge adjacent or overlapping half-open spans per group. Bounds must be below 2**32."""
    group_offsets = group_ids.astype(np.int64) << 32
    starts = np.sort(group_offsets + starts)
    ends = np.sort(group_offsets + ends)
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = starts[1:] > ends[:-1]
    starts = starts[is_new_span]
    ends = ends[np.roll(is_new_span, -1)]
    return starts >> 32, starts & 0xFFFFFFFF, ends & 0xFFFFFFFF


def to_list_column(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_span_column(
    n_rows: int, row_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Build a column with a list of (start, end) spans per row. Spans must be sorted by row id."""
    bounds = [pa.array(starts, pa.int64()), pa.array(ends, pa.int64())]
    spans = pa.StructArray.from_arrays(bounds, ["start", "end"])
    return to_list_column(np.searchsorted(row_ids, np.arange(n_rows + 1)), spans)


def pack_binary_column(offsets: np.ndarray, values: np.ndarray) -> pa.Array:
    """Pack each segment into a binary value, which Spark transfers far faster than an array."""
    element_bytes = values.itemsize * int(np.prod(values.shape[1:]))
    buffers = [
        offsets.astype(np.int64) * element_bytes,
        np.ascontiguousarray(values).reshape(-1),
    ]
    packed = pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, *map(pa.py_buffer, buffers)]
    )
    return packed.cast(pa.binary())


def unpack_binary_column(
    column: pa.Array | pa.ChunkedArray, dtype=np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a binary or string column, treating nulls as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize
