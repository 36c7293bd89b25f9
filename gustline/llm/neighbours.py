"""Approximate nearest neighbour search by inner product, using multi-probe LSH.

Every row is indexed in every hash table (`stable_hashing.py`). Buckets are hash-partitioned into
*cells*, and a query is sent once to each cell in which it probes a bucket. Each cell merges the
candidates from those buckets, scores them exactly and emits only the top k. A cell with too many
rows or queries is split into *tiles*, which bounds task size without truncating skewed buckets.

The number of probes required depends on the data, so it is tuned first on a bounded sample of the
queries, using their exact neighbours among all rows as ground truth.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr, lit, size, xxhash64

from gustline.functions.sql import summarize
from gustline.llm.arrays import (
    run_start_mask,
    enumerate_segments,
    lengths_to_offsets,
    pack_binary_column,
    concat_ranges,
    unpack_binary_column,
)
from gustline.llm.batches import rebatch
from gustline.llm.hashing import mix64
from gustline.llm.stable_hashing import HashTables
from gustline.operators.joins import Summary
from gustline.sources.scratch import Workspace

RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"
INDEX_ENTRIES_SCHEMA = "cell long, bucket long, vec_id long, vector binary"
PROBES_SCHEMA = "cell long, buckets binary, vec_id long, vector binary"
CANDIDATES_SCHEMA = "query_id long, scores binary, vec_ids binary"


@dataclass(frozen=True)
class SearchPlan:
    """Search settings. Up to `sample_queries` queries tune the probe count for `target_recall`."""

    n_tables: int = 12
    bucket_rows: int = 16
    max_probes: int = 256
    target_recall: float = 0.97
    sample_queries: int = 200
    tile_rows: int = 32_768
    seed: int = 0


def find_nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 20, plan: SearchPlan = SearchPlan()
) -> DataFrame:
    """Find the approximate top `k` rows by inner product for each query, excluding its own id.

    Both inputs need `vec_id` and `embedding`. Returns `query_id`, a 1-based `rank`, `vec_id`, the
    exact `score` and `sample_recall`, the recall measured on the sample. Ties go to the smaller id.
    A query with fewer than `k` candidates in its buckets falls back to brute-force search.

    Rows with a null id are dropped, as are vectors that are null, all zero, contain non-finite
    values or differ from the most common length. Rows are deduplicated by id, keeping the smallest
    vector. Other columns are ignored. If either input is empty, the result is empty.
    """
    spark = vectors.sparkSession
    length_counts = (
        _filter_valid_vectors(vectors).groupBy(size("vector").alias("length")).count()
    )
    most_common = length_counts.orderBy(desc("count"), "length").first()
    if most_common is None:
        return spark.createDataFrame([], f"{RESULT_SCHEMA}, sample_recall double")

    def filter_and_deduplicate(df: DataFrame) -> DataFrame:
        valid_df = _filter_valid_vectors(df).filter(
            size("vector") == most_common.length
        )
        return summarize(valid_df, ["vec_id"], vector="min(vector)")

    workspace = Workspace(spark, "neighbours")
    norm_expr = "aggregate(vector, 0D, (norm, x) -> hypot(norm, x))"
    rows, metrics = workspace.keep_measured(
        filter_and_deduplicate(vectors), n="count(*)", max_norm=f"max({norm_expr})"
    )
    queries = workspace.keep(filter_and_deduplicate(queries))
    n_projections = max(0, round(math.log2(metrics["n"] / plan.bucket_rows)))
    tables = HashTables.random(
        plan.n_tables, n_projections, most_common.length, metrics["max_norm"], plan.seed
    )
    index = _Index(rows, metrics["n"], k, plan, workspace)
    tables, n_probes, recall = index.tune(tables, queries)

    top_k = workspace.keep(index.search(queries, tables, n_probes))
    complete_ids = top_k.filter(f"rank = {k}").selectExpr("query_id AS vec_id")
    fallback_queries, metrics = workspace.keep_measured(
        queries.join(complete_ids, "vec_id", "left_anti"), n="count(*)"
    )
    if metrics["n"]:
        complete_results = top_k.join(
            fallback_queries.selectExpr("vec_id AS query_id"), "query_id", "left_anti"
        )
        top_k = workspace.keep(
            complete_results.union(index.search(fallback_queries, tables.coarser(0), 1))
        )
    workspace.release_all_but(top_k)
    return top_k.withColumn("sample_recall", lit(recall))


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    vectors = df.selectExpr(
        "bigint(vec_id) AS vec_id", "embedding::array<double> AS vector"
    )
    is_finite = "forall(vector, x -> abs(x) < double('Infinity'))"
    return vectors.filter(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(vector, x -> x != 0)"
    )


@dataclass(frozen=True)
class _Index:
    rows: DataFrame
    n_rows: int
    k: int
    plan: SearchPlan
    work: Workspace

    def tune(
        self, tables: HashTables, queries: DataFrame
    ) -> tuple[HashTables, int, float]:
        """Return the finest tables and fewest probes that meet the target, and their recall."""
        plan = self.plan
        sample = self.work.keep(
            queries.orderBy(xxhash64("vec_id")).limit(plan.sample_queries)
        )
        ground_truth = self.search(sample, tables.coarser(0), 1)
        ground_truth = ground_truth.join(sample.toDF("query_id", "query"), "query_id")
        ground_truth = broadcast(ground_truth.select("query", "vec_id"))
        pairs = self.rows.join(ground_truth, "vec_id").toArrow()
        if not len(pairs):
            return tables.coarser(0), 1, 1.0
        query_vectors, query_indices = np.unique(
            _to_matrix(pairs["query"]), axis=0, return_inverse=True
        )
        neighbours = _to_matrix(pairs["vector"])
        while True:
            probes, neighbour_buckets = tables.probes(
                query_vectors, plan.max_probes
            ), tables.buckets(neighbours)
            hits = [
                (probes[i] == buckets[:, None]).any(axis=0)
                for i, buckets in zip(query_indices, neighbour_buckets)
            ]
            recalls = np.maximum.accumulate(hits, axis=1).mean(axis=0)
            if recalls[-1] >= plan.target_recall:
                probe_index = int(np.searchsorted(recalls, plan.target_recall))
                return tables, probe_index + 1, float(recalls[probe_index])
            tables = tables.coarser(tables.shifts.shape[1] - 1)

    def search(
        self, queries: DataFrame, tables: HashTables, n_probes: int
    ) -> DataFrame:
        """Return the ranked top-k candidates for each query."""
        k, tile_rows = self.k, self.plan.tile_rows
        n_cells = math.ceil(2 * self.n_rows * len(tables.shifts) / tile_rows)
        entries = self.rows.mapInArrow(
            lambda batches: _build_index_entries(batches, tables, n_cells),
            INDEX_ENTRIES_SCHEMA,
        )
        probes = queries.mapInArrow(
            lambda batches: _visits(batches, tables, n_cells, n_probes), PROBES_SCHEMA
        )
        cell_sizes = summarize(
            entries.selectExpr("cell", "true AS is_row").union(
                probes.selectExpr("cell", "false")
            ),
            ["cell"],
            group_rows="count(*)",
            row_parts=f"ceil(count_if(is_row) / {tile_rows})",
            query_parts=f"ceil(count_if(NOT is_row) * 8 / {tile_rows})",
        )
        cells = Summary.of(
            cell_sizes.filter("row_parts > 0 AND query_parts > 0"), ["cell"]
        )

        def group_by_tile(df: DataFrame, salted_side: str, replicated_side: str):
            tile_columns = {
                f"{salted_side}_part": expr(
                    f"pmod(xxhash64(vec_id), {salted_side}_parts)"
                ),
                f"{replicated_side}_part": expr(
                    f"explode(sequence(0L, {replicated_side}_parts - 1))"
                ),
            }
            return (
                cells.join_to(df)
                .withColumns(tile_columns)
                .groupBy("cell", "row_part", "query_part")
            )

        tiles = group_by_tile(entries, "row", "query").cogroup(
            group_by_tile(probes, "query", "row")
        )
        dimensions = tables.directions.shape[2] - 1
        candidates = tiles.applyInArrow(
            lambda tile_entries, tile_probes: _rerank(
                tile_entries, tile_probes, k, dimensions
            ),
            CANDIDATES_SCHEMA,
        )
        by_query = candidates.repartition("query_id").sortWithinPartitions("query_id")
        return by_query.mapInArrow(
            lambda batches: _merge_tiles(batches, k), RESULT_SCHEMA
        )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)


def _iter_vector_blocks(
    batches: Iterator[pa.RecordBatch], block_size: int
) -> Iterator[tuple[np.ndarray, ...]]:
    for batch in batches:
        for start in range(0, len(batch), block_size):
            block = batch[start : start + block_size]
            yield block["vec_id"].to_numpy(), _to_matrix(block["vector"])


def _buckets_to_cells(buckets: np.ndarray, n_cells: int) -> np.ndarray:
    return (mix64(buckets.view(np.uint64)) % n_cells).view(np.int64)


def _build_index_entries(
    batches: Iterator[pa.RecordBatch], tables: HashTables, n_cells: int
) -> Iterator[pa.RecordBatch]:
    for ids, vectors in _iter_vector_blocks(batches, 4096):
        packed_vectors = pack_binary_column(np.arange(len(ids) + 1), vectors)
        for buckets in tables.buckets(vectors).T.copy():
            key_columns = {
                "cell": _buckets_to_cells(buckets, n_cells),
                "bucket": buckets,
            }
            yield pa.record_batch(
                key_columns | {"vec_id": ids, "vector": packed_vectors}
            )


def _visits(
    batches: Iterator[pa.RecordBatch], tables: HashTables, n_cells: int, n_probes: int
) -> Iterator[pa.RecordBatch]:
    for ids, vectors in _iter_vector_blocks(batches, 64):
        buckets = tables.probes(vectors, n_probes).reshape(len(ids), -1)
        order = np.argsort(_buckets_to_cells(buckets, n_cells), axis=1, kind="stable")
        query_indices = np.repeat(np.arange(len(ids)), buckets.shape[1])
        buckets = np.take_along_axis(buckets, order, 1).ravel()
        cells = _buckets_to_cells(buckets, n_cells)
        starts = np.flatnonzero(run_start_mask(query_indices, cells))
        yield pa.record_batch(
            {
                "cell": cells[starts],
                "buckets": pack_binary_column(np.append(starts, len(buckets)), buckets),
                "vec_id": ids[query_indices[starts]],
                "vector": pack_binary_column(
                    np.arange(len(starts) + 1), vectors[query_indices[starts]]
                ),
            }
        )


def _scale_to_float32(values: np.ndarray) -> np.ndarray:
    return (values / np.abs(values).max(initial=0)).astype(np.float32)


def _rerank(entries: pa.Table, probes: pa.Table, k: int, dimensions: int) -> pa.Table:
    """Merge each query's candidates within a tile, score them exactly and keep the top `k`."""
    entries = entries.sort_by("bucket")
    buckets = entries["bucket"].to_numpy()
    ids, first_indices, vector_indices = np.unique(
        entries["vec_id"], return_index=True, return_inverse=True
    )
    vectors = unpack_binary_column(entries["vector"].take(first_indices), np.float64)[
        0
    ].reshape(-1, dimensions)
    queries = unpack_binary_column(probes["vector"], np.float64)[0].reshape(
        -1, dimensions
    )
    probed_buckets, probe_offsets = unpack_binary_column(probes["buckets"], np.int64)
    bucket_starts = np.searchsorted(buckets, probed_buckets)
    bucket_sizes = np.searchsorted(buckets, probed_buckets, "right") - bucket_starts

    # Prefilter in float32 for speed. Allowing for its error bound safely prunes most candidates.
    approx_vectors = _scale_to_float32(vectors)
    tolerance = 4 * dimensions**2 * np.finfo(np.float32).eps

    top_scores, top_ids = [np.empty(0)], [ids[:0]]
    for query_id, query, start, end in zip(
        probes["vec_id"].to_numpy(), queries, probe_offsets, probe_offsets[1:]
    ):
        is_candidate = np.zeros(len(ids), bool)
        is_candidate[
            vector_indices[
                concat_ranges(bucket_starts[start:end], bucket_sizes[start:end])
            ]
        ] = True
        candidates = np.flatnonzero(is_candidate)
        if len(candidates) > k:
            approx_scores = approx_vectors.take(candidates, axis=0) @ _scale_to_float32(
                query
            )
            candidates = candidates[
                approx_scores >= np.partition(approx_scores, -k - 1)[-k - 1] - tolerance
            ]
        candidates = candidates[ids[candidates] != query_id]
        # Unlike a BLAS product, einsum does not depend on row position, so identical vectors tie.
        scores = np.einsum("ij,j->i", vectors.take(candidates, axis=0), query)
        top_k = np.argsort(-scores, kind="stable")[:k]
        top_scores.append(scores[top_k])
        top_ids.append(ids[candidates[top_k]])
    offsets = lengths_to_offsets([len(neighbour_ids) for neighbour_ids in top_ids[1:]])
    return pa.table(
        {
            "query_id": probes["vec_id"],
            "scores": pack_binary_column(offsets, np.concatenate(top_scores)),
            "vec_ids": pack_binary_column(offsets, np.concatenate(top_ids)),
        }
    )


def _merge_tiles(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Merge and rank per-tile results. A query spanning chunks carries over only its top `k`."""
    carryover = [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)]
    pending_batch = None
    for chunk in rebatch(batches, 4096):
        vec_ids, offsets = unpack_binary_column(chunk["vec_ids"], np.int64)
        query_ids = np.repeat(chunk["query_id"].to_numpy(), np.diff(offsets))
        incoming = (
            query_ids,
            vec_ids,
            unpack_binary_column(chunk["scores"], np.float64)[0],
        )
        query_ids, vec_ids, scores = map(np.concatenate, zip(carryover, incoming))
        order = np.lexsort([vec_ids, -scores, query_ids])
        order = order[run_start_mask(query_ids[order], vec_ids[order])]
        _, positions = enumerate_segments(
            np.unique(query_ids[order], return_counts=True)[1]
        )
        order, ranks = (
            order[positions < k],
            positions[positions < k].astype(np.int32) + 1,
        )
        columns = [query_ids[order], ranks, vec_ids[order], scores[order]]
        ranked = pa.record_batch(columns, ["query_id", "rank", "vec_id", "score"])
        is_last_query = query_ids[order] == chunk["query_id"][-1].as_py()
        carryover = [
            column[order[is_last_query]] for column in (query_ids, vec_ids, scores)
        ]
        pending_batch = ranked.filter(is_last_query)
        yield ranked.filter(~is_last_query)
    if pending_batch is not None:
        yield pending_batch
