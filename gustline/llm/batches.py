"""Running NumPy code over texts in portions of bounded size."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gustline.llm.arrays import run_start_mask, lengths_to_offsets

# Array code makes many temporaries per byte. At this size they stay in the processor's cache.
SLICE_BYTES = 128 << 10


def iter_text_slices(
    texts: pa.Array, size: int = SLICE_BYTES
) -> Iterator[tuple[int, pa.Array]]:
    """Slices of about `size` bytes, each with its first row number. No text is cut.

    An empty column gives one empty slice.
    """
    lengths = pc.binary_length(texts).fill_null(0).to_numpy() + 16
    firsts = np.flatnonzero(
        run_start_mask(lengths_to_offsets(lengths)[:-1] // size)
    ).tolist() or [0]
    for first, end in pairwise([*firsts, len(texts)]):
        yield first, texts[first:end]


def rebatch(batches: Iterable[pa.RecordBatch], n_rows: int) -> Iterator[pa.Table]:
    """The rows of a task in order, in tables of about `n_rows` rows. None of them is empty."""
    waiting, n_waiting = [], 0
    for batch in batches:
        waiting.append(batch)
        n_waiting += len(batch)
        if n_waiting >= n_rows:
            yield pa.Table.from_batches(waiting)
            waiting, n_waiting = [], 0
    if n_waiting:
        yield pa.Table.from_batches(waiting)


def unique_column_name(rows: DataFrame, name: str) -> str:
    """A name for a working column that clashes with none of the caller's."""
    taken = {column.lower() for column in rows.columns}
    while name in taken:
        name += "_"
    return name


def with_text_columns(
    docs: DataFrame,
    compute: Callable[[pa.Array], tuple],
    schema: str,
    portion_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns of `schema`, which `compute` makes from a portion of the column `text`.

    Only the text goes to Python and nothing is shuffled. Every row stays, and so does every column
    but those that have the name of a new one.
    """
    struct = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(struct))

    def as_struct(columns: tuple) -> pa.Array:
        arrays = [
            pa.array(column, field.type) for column, field in zip(columns, fields)
        ]
        return pa.StructArray.from_arrays(arrays, fields=fields)

    @arrow_udf(struct)
    def annotation(texts: pa.Array) -> pa.Array:
        parts = iter_text_slices(texts, portion_bytes)
        return pa.concat_arrays([as_struct(compute(part)) for _, part in parts])

    # Marked as non-deterministic, the function is not run a second time for a filter on its result.
    result = unique_column_name(docs, "result")
    rows = docs.withColumn(
        result, annotation.asNondeterministic()(col("text").cast("string"))
    )
    return rows.withColumns({name: col(result)[name] for name in struct.names}).drop(
        result
    )
