"""Latent semantic analysis using the top right singular vectors of a passage TF-IDF matrix.

The matrix A has one row per corpus passage and is never materialized. The first pass counts the
passages containing each term. The second multiplies a random matrix R by A and then by its
transpose; each task computes a partial sketch, and the partials are summed in a shuffle. The
singular vectors are recovered from the sketch with the Nystrom method (Halko, Martinsson and
Tropp, 2011).

The sizes of each task's output and of the collected result depend only on the vocabulary size and
the rank.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gustline.llm.arrays import (
    lengths_to_offsets,
    pack_binary_column,
    concat_ranges,
    segment_sums,
    unpack_binary_column,
)
from gustline.llm.batches import iter_text_slices
from gustline.llm.words import Words
from gustline.sources.scratch import Workspace

PASSAGE_WORDS = 32
OVERSAMPLING = 8

# Words are hashed to slots. Slot 0 and term 0 are reserved for padding and out-of-vocabulary words.
SLOT_BITS = 20
SUM_BLOCKS = 512


def hashes_to_slots(word_hashes: np.ndarray) -> np.ndarray:
    return np.maximum(word_hashes >> 64 - SLOT_BITS, 1).astype(np.int32)


def to_padded_rows(
    values: np.ndarray, lengths: np.ndarray, width: int
) -> tuple[np.ndarray, ...]:
    """Split segments into zero-padded rows of `width`; return them with per-segment row offsets."""
    offsets = lengths_to_offsets(-(-lengths // width))
    rows = np.zeros(offsets[-1] * width, values.dtype)
    rows[concat_ranges(offsets[:-1] * width, lengths)] = values
    return rows.reshape(-1, width), offsets


def sum_embeddings(embeddings: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Sum the embeddings selected by each row of `indices` (a sparse-dense matrix product)."""
    sums = np.empty((len(indices), embeddings.shape[1]), embeddings.dtype)
    step = 1024 // indices.shape[1]
    for start in range(0, len(indices), step):
        embeddings.take(indices[start : start + step].T, axis=0).sum(
            axis=0, out=sums[start : start + step]
        )
    return sums


@dataclass(frozen=True)
class LatentSpace:
    """A fitted latent semantic space.

    `terms` maps hash slots to term ids. A text's embedding is the sum of its words' `vectors`.
    """

    terms: np.ndarray
    idf: np.ndarray
    vectors: np.ndarray
    singular_values: np.ndarray

    def embed(self, word_hashes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        rows, offsets = to_padded_rows(
            self.terms[hashes_to_slots(word_hashes)], lengths, 8
        )
        return segment_sums(sum_embeddings(self.vectors, rows), offsets)


def fit_latent_space(
    docs: DataFrame,
    query_hashes: np.ndarray,
    query_lengths: np.ndarray,
    rank: int = 120,
    min_terms: int = 1 << 13,
    seed: int = 0,
) -> LatentSpace:
    """Fit a latent space jointly on the passages of `docs` and the query passages.

    The queries, given as word hashes, are scaled to the same total weight as the corpus. Otherwise
    the corpus would dominate and the space would not distinguish between queries. The vocabulary
    includes every query word and is filled up to `min_terms` with the most frequent corpus words.
    """
    texts = docs.selectExpr("string(text) AS text")
    frequencies = _sum_over_partitions(
        texts, _count_passages, (1 << SLOT_BITS,), np.int64
    )
    n_passages = frequencies[0]
    query_slots = hashes_to_slots(query_hashes)
    priority = frequencies.copy()
    priority[query_slots], priority[0] = n_passages + 1, n_passages + 2
    n_terms = max(min_terms, len(np.unique(query_slots)) + 1)
    vocab_slots = np.argsort(-priority, kind="stable")[:n_terms]
    slot_to_term = np.zeros(1 << SLOT_BITS, np.min_scalar_type(n_terms))
    slot_to_term[vocab_slots] = np.arange(n_terms)
    idf = (
        np.log((n_passages + 1) / (frequencies[vocab_slots] + 1)).astype(np.float32) + 1
    )
    idf[0] = 0

    projection = np.random.default_rng(seed).standard_normal(
        (n_terms, rank + OVERSAMPLING), np.float32
    )
    weighted_projection = projection * idf[:, None]

    def add_to_sketch(sketch: np.ndarray, passages: np.ndarray) -> None:
        rows = slot_to_term[passages]
        row_indices = np.repeat(np.arange(len(rows), dtype=np.int32), PASSAGE_WORDS)
        projected = sum_embeddings(weighted_projection, rows)
        sketch += _transposed_product(rows.ravel(), row_indices, projected, n_terms)

    sketch = _sum_over_partitions(texts, add_to_sketch, projection.shape, np.float32)
    sketch /= max(frequencies[vocab_slots] @ idf**2, 1)

    query_terms = slot_to_term[query_slots]
    offsets = lengths_to_offsets(query_lengths)
    rows, row_offsets = to_padded_rows(query_terms, query_lengths, 8)
    projected = segment_sums(sum_embeddings(weighted_projection, rows), row_offsets)
    projected /= segment_sums(idf[query_terms] ** 2, offsets)[:, None] * len(projected)
    row_indices = np.repeat(np.arange(len(projected)), query_lengths)
    sketch += _transposed_product(query_terms, row_indices, projected, n_terms)

    basis, singular_values = nystrom(sketch * idf[:, None], projection, rank)
    vectors = (basis * idf[:, None]).astype(np.float32)
    return LatentSpace(slot_to_term, idf, vectors, singular_values)


def nystrom(
    sketch: np.ndarray, projection: np.ndarray, rank: int
) -> tuple[np.ndarray, np.ndarray]:
    """Approximate A's top right singular vectors and values from `sketch` = A'A `projection`."""
    sketch = sketch.astype(np.float64)
    core = projection.T @ sketch
    eigenvalues, eigenvectors = np.linalg.eigh((core + core.T) / 2)
    is_significant = eigenvalues > 1e-6 * eigenvalues[-1]
    factor = sketch @ (
        eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])
    )
    basis, singular_values, _ = np.linalg.svd(factor, full_matrices=False)
    return basis[:, :rank], singular_values[:rank]


def _transposed_product(
    term_ids: np.ndarray, row_indices: np.ndarray, projected: np.ndarray, n_terms: int
) -> np.ndarray:
    """For each term, sum the `projected` vectors of the rows it occurs in, once per occurrence."""
    counts = np.bincount(term_ids, minlength=n_terms)
    rows_by_term = row_indices[np.argsort(term_ids, kind="stable")[counts[0] :]]
    counts[0] = 0
    rows, offsets = to_padded_rows(rows_by_term + 1, counts, 8)
    return segment_sums(
        sum_embeddings(np.pad(projected, ((1, 0), (0, 0))), rows), offsets
    )


def _count_passages(frequencies: np.ndarray, passages: np.ndarray) -> None:
    """Update each slot's passage count in place. Slot 0 holds the total number of passages."""
    passages = np.sort(passages, axis=1)
    np.add.at(frequencies, passages[np.diff(passages, axis=1, prepend=0) > 0], 1)
    frequencies[0] += len(passages)


def _split_into_passages(texts: pa.Array) -> np.ndarray:
    tokenized = (Words.normalised(chunk) for _, chunk in iter_text_slices(texts))
    return np.concatenate(
        [
            to_padded_rows(
                hashes_to_slots(words.hashes()), words.counts, PASSAGE_WORDS
            )[0]
            for words in tokenized
        ]
    )


def _sum_over_partitions(
    texts: DataFrame,
    accumulate: Callable[[np.ndarray, np.ndarray], None],
    shape: tuple,
    dtype: type,
) -> np.ndarray:
    """Accumulate each partition's passages into a zeroed array, then sum the arrays blockwise."""
    schema = "block long, values binary"
    block_offsets = np.linspace(0, np.prod(shape), SUM_BLOCKS + 1).astype(np.int64)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape, dtype)
        for batch in batches:
            for _, chunk in iter_text_slices(batch["text"], 8 << 20):
                accumulate(total, _split_into_passages(chunk))
        if total.any():
            values = pack_binary_column(block_offsets, total.ravel())
            yield pa.record_batch({"block": np.arange(SUM_BLOCKS), "values": values})

    def sum_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in batches:
            for block, values in zip(*batch.to_pydict().values()):
                totals[block] = totals.get(block, 0) + np.frombuffer(values, dtype)
        for block, total in totals.items():
            yield pa.record_batch({"block": [block], "values": [total.tobytes()]})

    blocks = texts.mapInArrow(aggregate_partition, schema).repartition("block")
    with Workspace(texts.sparkSession, "latent-space") as workspace:
        blocks = (
            workspace.keep(blocks.mapInArrow(sum_blocks, schema))
            .toArrow()
            .sort_by("block")
        )
    total = unpack_binary_column(blocks["values"], dtype)[0]
    return total.reshape(shape).copy() if len(total) else np.zeros(shape, dtype)
