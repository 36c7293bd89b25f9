"""Near-duplicate document clustering using LSH over banded DartMinHash signatures.

Two texts share an edge if the weighted Jaccard similarity of their word shingles meets a threshold,
and clusters are the connected components. Every edge is verified against the texts. Buckets are
never capped or expanded into all pairs:

1. Exact duplicates are linked to the copy with the smallest id, and only that copy is added to the
   LSH buckets.
2. Each document is compared with the most common pivot (smallest id) among its buckets. This
   resolves buckets that contain a single cluster, regardless of their size.
3. The remaining buckets contain several clusters, mostly due to shared boilerplate. Their documents
   are regrouped by their rarest shingles (prefix filtering), which gives an exact bound on pairwise
   overlap (Xiao et al., 2008). Each is compared with its group's hub, the member most likely to
   match. The only candidates left are then cross-cluster pairs that neither the overlap bound nor a
   parity sketch (Sandes et al., 2020) can prune. Large groups are searched with a tiled self-join.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, struct

from gustline.functions.sql import double_literal, extend, comma_join, summarize
from gustline.llm.arrays import to_list_column
from gustline.llm.batches import with_text_columns, iter_text_slices
from gustline.llm.components import connected_components
from gustline.llm.dart_minhash import Shingles, compute_band_keys
from gustline.llm.lookup import (
    REQUESTS_SCHEMA,
    SHARD_BYTES,
    FingerprintLookup,
    cogroup_by_shard,
    choose_shard_count,
)
from gustline.sources.scratch import Workspace

# `reach` is the maximum size of a matching document if this is the pair's rarest shared shingle.
RARE_SHINGLES_SCHEMA = "shingle long, doc_id long, size long, reach long"

PARITY_COLUMNS = [f"parity_{word}" for word in range(16)]
TILE_SIDE = 100
PAIRS_PER_TASK = 5_000


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, shingle size and LSH banding parameters.

    With the defaults, the probability that a pair at the threshold shares no band is 5e-8.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    n_bands: int = 32
    band_size: int = 4


def cluster_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row per `doc_id` with `class_id` (its cluster's smallest id) and `is_duplicate`.

    Null text is treated as empty, and texts with no words are duplicates of each other. Rows that
    share an id, including duplicate rows, form one document with the union of their edges. Rows
    with a null id and any other columns are ignored. Empty input produces empty output.
    """
    doc_ids = (
        docs.filter("doc_id IS NOT NULL")
        .selectExpr("bigint(doc_id) AS doc_id")
        .distinct()
    )
    clusters = _with_cluster_id(doc_ids, _find_duplicates(docs, similarity))
    return clusters.withColumn("is_duplicate", expr("class_id != doc_id"))


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate to one row per cluster, preserving all columns.

    Keeps the row with the smallest id, breaking ties by smallest text. Rows with a null id are not
    clustered and are always kept.
    """
    duplicates = _find_duplicates(docs, similarity).selectExpr("node AS doc_id")
    keyed_docs = docs.select("doc_id", struct("*").alias("row")).filter(
        "doc_id IS NOT NULL"
    )
    deduplicated = keyed_docs.join(duplicates, "doc_id", "left_anti").groupBy("doc_id")
    deduplicated = deduplicated.agg(
        expr("min_by(row, coalesce(string(row.text), '')) AS row")
    )
    return deduplicated.select("row.*").union(docs.filter("doc_id IS NULL"))


def _find_duplicates(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return materialized (node, root) pairs for all documents other than cluster roots."""
    texts = docs.filter("doc_id IS NOT NULL").selectExpr(
        "bigint(doc_id) AS doc_id", "coalesce(string(text), '') AS text"
    )
    with Workspace(docs.sparkSession, "near-duplicates") as workspace:
        exact_edges, members = _build_lsh_buckets(texts, similarity, workspace)
        candidates = workspace.keep(
            texts.join(members.select("doc_id").distinct(), "doc_id")
        )
        clusters = _DuplicateClusters(candidates, similarity, workspace)

        pivot_counts = (
            members.filter("doc_id != pivot").groupBy("doc_id", "pivot").count()
        )
        top_pivots = summarize(
            pivot_counts, ["doc_id"], b="max_by(pivot, struct(count, -pivot))"
        )
        clusters.start(exact_edges, top_pivots.withColumnRenamed("doc_id", "a"))

        buckets = summarize(
            clusters.label(members), ["band"], mixed="min(class_id) < max(class_id)"
        )
        unresolved = members.join(workspace.keep(buckets.filter("mixed")), "band")
        _settle(
            candidates.join(unresolved.select("doc_id").distinct(), "doc_id"), clusters
        )
        return Workspace(docs.sparkSession, "duplicates").keep(clusters.roots)


def _build_lsh_buckets(
    texts: DataFrame, similarity: SimilarityConfig, workspace: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Return exact-duplicate edges (a, b) and bucket members (band, doc_id, pivot).

    Buckets with only one document are dropped.
    """

    def compute_bands(chunk: pa.Array) -> tuple[pa.Array]:
        shingles = Shingles.of(chunk, similarity.shingle_words)
        band_keys = compute_band_keys(
            shingles, similarity.n_bands, similarity.band_size
        )
        return (
            to_list_column(
                np.arange(len(chunk) + 1) * similarity.n_bands, band_keys.ravel()
            ),
        )

    signatures = with_text_columns(texts, compute_bands, "bands array<long>", 256 << 10)
    signatures = workspace.keep(
        signatures.selectExpr("doc_id", "unhex(sha2(text, 256)) AS digest", "bands")
    )
    unique_docs = summarize(
        signatures, ["digest"], first="min(doc_id)", n="count(*)", bands="first(bands)"
    )
    unique_docs = workspace.keep(unique_docs)
    exact_edges = signatures.join(unique_docs.filter("n > 1"), "digest").selectExpr(
        "doc_id AS a", "first AS b"
    )
    members = unique_docs.selectExpr("explode(bands) AS band", "first AS doc_id")
    buckets = summarize(members, ["band"], pivot="min(doc_id)", last="max(doc_id)")
    buckets = workspace.keep(buckets.filter("pivot < last").drop("last"))
    return exact_edges, workspace.keep(members.join(buckets, "band"))


def _with_cluster_id(
    df: DataFrame,
    roots: DataFrame,
    join_key: str = "doc_id",
    output_col: str = "class_id",
) -> DataFrame:
    labelled = df.join(roots.toDF(join_key, output_col), join_key, "left")
    return labelled.withColumn(output_col, coalesce(output_col, join_key))


class _DuplicateClusters:
    """Track cluster assignments as (node, root) rows, merging clusters as pairs are verified."""

    def __init__(
        self, texts: DataFrame, similarity: SimilarityConfig, workspace: Workspace
    ):
        self.texts = texts
        self.similarity = similarity
        self.work = workspace
        self.roots: DataFrame | None = None

    def label(
        self, df: DataFrame, join_key: str = "doc_id", output_col: str = "class_id"
    ) -> DataFrame:
        return _with_cluster_id(df, self.roots, join_key, output_col)

    def start(self, exact_edges: DataFrame, pairs: DataFrame) -> None:
        pairs = pairs.selectExpr("a", "b", "a AS a_class", "b AS b_class")
        edges = self._verified(*self._counted(pairs)).union(exact_edges)
        self.roots = connected_components(*self._counted(edges), self.work)

    def merge(self, pairs: DataFrame) -> None:
        """Verify candidate pairs (a, b, a_class, b_class) and merge the clusters of each match."""
        pairs = (
            pairs.toDF("a", "b", "a_class", "b_class")
            .filter("a_class != b_class")
            .distinct()
        )
        pairs, n_pairs = self._counted(pairs)
        if not n_pairs:
            return
        merged = connected_components(
            *self._counted(self._verified(pairs, n_pairs)), self.work
        )
        reassigned = _with_cluster_id(self.roots, merged, "root").selectExpr(
            "node", "class_id AS root"
        )
        self.roots = self.work.keep(reassigned.union(merged))

    def _counted(self, df: DataFrame) -> tuple[DataFrame, int]:
        df, metrics = self.work.keep_measured(df, n="count(*)")
        return df, metrics["n"]

    def _verified(self, pairs: DataFrame, n_pairs: int) -> DataFrame:
        """Return edges (a, b) between the clusters of pairs that meet the similarity threshold.

        Many pairs may share the same b, so its text is joined last.
        """
        width = self.similarity.shingle_words
        threshold = self.similarity.threshold

        def filter_similar_pairs(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start, texts in iter_text_slices(batch["a_text"]):
                    chunk = batch[start : start + len(texts)]
                    scores = Shingles.of(texts, width).similarity(
                        Shingles.of(chunk["b_text"], width)
                    )
                    yield chunk.select(["a_class", "b_class"]).filter(
                        scores >= threshold
                    )

        for side in "ab":
            pairs = pairs.join(self.texts.toDF(side, f"{side}_text"), side)
        parallelism = self.work.spark.sparkContext.defaultParallelism
        repartitioned = pairs.repartition(max(parallelism, n_pairs // PAIRS_PER_TASK))
        return repartitioned.mapInArrow(
            filter_similar_pairs, "a_class long, b_class long"
        ).toDF("a", "b")


def _settle(texts: DataFrame, clusters: _DuplicateClusters) -> None:
    """Find all remaining cross-cluster edges among `texts` and merge the clusters they connect."""
    workspace = clusters.work
    texts, metrics = workspace.keep_measured(
        texts, n_bytes="sum(octet_length(text) + 64)"
    )
    if not metrics["n_bytes"]:
        return
    rare_shingles = workspace.keep(
        _select_rare_shingles(texts, metrics["n_bytes"], clusters.similarity)
    )
    groups = summarize(
        clusters.label(rare_shingles),
        ["shingle"],
        hub="max(named_struct('reach', reach, 'lightness', -size, 'doc_id', doc_id))",
        smallest="min(size)",
        mixed="min(class_id) < max(class_id)",
    )
    groups = workspace.keep(
        groups.filter("mixed AND hub.reach >= smallest").drop("mixed")
    )
    candidates = rare_shingles.join(groups, "shingle").filter(
        "reach >= smallest AND size <= hub.reach"
    )
    candidates = workspace.keep(candidates.withColumn("hub_id", col("hub.doc_id")))

    def label_candidates() -> DataFrame:
        return clusters.label(clusters.label(candidates), "hub_id", "hub_class")

    hub_pairs = label_candidates().filter("reach >= -hub.lightness")
    clusters.merge(hub_pairs.select("doc_id", "hub_id", "class_id", "hub_class"))

    sketches = _compute_parity_sketches(texts, clusters.similarity.shingle_words)
    members = workspace.keep(
        label_candidates().drop("hub").join(sketches, ["doc_id", "size"])
    )
    clusters.merge(
        _remaining_candidate_pairs(members, clusters.similarity.threshold, workspace)
    )


def _compute_parity_sketches(texts: DataFrame, shingle_words: int) -> DataFrame:
    def compute_sketches(chunk: pa.Array) -> tuple[np.ndarray, ...]:
        shingles = Shingles.of(chunk, shingle_words)
        return (
            shingles.sizes.astype(np.int64),
            *shingles.parities(len(PARITY_COLUMNS)).T,
        )

    schema = comma_join(f"{name} long" for name in ["size", *PARITY_COLUMNS])
    return with_text_columns(texts, compute_sketches, schema, 32 << 10).drop("text")


def _remaining_candidate_pairs(
    members: DataFrame, threshold: float, workspace: Workspace
) -> DataFrame:
    """Pair each member outside its hub's cluster with its possible matches in other clusters."""
    grids = summarize(
        members,
        ["shingle"],
        n_rows=f"ceil(count_if(class_id != hub_class) / {TILE_SIDE})",
        n_columns=f"ceil(count(*) / {TILE_SIDE})",
    )
    members = members.join(workspace.keep(grids.filter("n_rows > 0")), "shingle")
    # The input is small but the join is CPU-heavy, so Spark must not coalesce partitions by size.
    n_partitions = int(workspace.spark.conf.get("spark.sql.shuffle.partitions"))

    def partition_by_tile(
        df: DataFrame, split_axis: str, replicated_axis: str
    ) -> DataFrame:
        tile_exprs = {
            split_axis: f"pmod(xxhash64(doc_id), n_{split_axis}s)",
            replicated_axis: f"explode(sequence(0L, n_{replicated_axis}s - 1))",
        }
        return extend(df, **tile_exprs).repartition(
            n_partitions, "shingle", "row", "column"
        )

    a = partition_by_tile(members.filter("class_id != hub_class"), "row", "column")
    b = partition_by_tile(members, "column", "row")
    hamming_distance = " + ".join(
        f"bit_count(a.{name} ^ b.{name})" for name in PARITY_COLUMNS
    )
    join_condition = f"""a.shingle = b.shingle AND a.row = b.row AND a.column = b.column
        AND (b.class_id = b.hub_class OR a.class_id < b.class_id)
        AND a.size <= b.reach AND b.size <= a.reach
        AND {hamming_distance} <= (a.size + b.size) * {double_literal((1 - threshold) / (1 + threshold))} + 1e-6"""
    pairs = a.alias("a").join(b.alias("b"), expr(join_condition))
    return pairs.select("a.doc_id", "b.doc_id", "a.class_id", "b.class_id")


def _select_rare_shingles(
    texts: DataFrame, n_bytes: int, similarity: SimilarityConfig
) -> DataFrame:
    """Return each text's prefix shingles: those that could be its rarest shared with a match."""
    threshold = similarity.threshold
    lookup = FingerprintLookup("shingles", n_bytes // 6)

    def extract_shingles(shard: pa.Table) -> list[np.ndarray]:
        parts = []
        for start, chunk in iter_text_slices(shard["text"]):
            shingles = Shingles.of(chunk, similarity.shingle_words)
            parts.append((start + shingles.owners, shingles.hashes, shingles.weights))
        return [np.concatenate(column) for column in zip(*parts)]

    def build_requests(shard: pa.Table) -> pa.Table:
        return lookup.request(shard, extract_shingles(shard)[1])

    def select_prefix_shingles(shard: pa.Table, responses: pa.Table) -> pa.Table:
        doc_indices, hashes, weights = extract_shingles(shard)
        doc_freqs = lookup.counts(responses, hashes)
        order = np.lexsort([hashes, doc_freqs, doc_indices])
        hashes = hashes[order]
        weights = weights[order]
        doc_freqs = doc_freqs[order]
        sizes = np.bincount(doc_indices, weights).astype(np.int64)
        # A pair's overlap is bounded by the suffix weight starting at its rarest shared shingle.
        suffix_weights = np.cumsum(sizes)[doc_indices] - np.cumsum(weights) + weights
        max_match_sizes = (suffix_weights * (1 + 1 / threshold) + 1e-6).astype(
            np.int64
        ) - sizes[doc_indices]
        columns = {
            "shingle": hashes.view(np.int64),
            "doc_id": shard["doc_id"].take(doc_indices),
            "size": sizes[doc_indices],
            "reach": max_match_sizes,
        }
        return pa.table(columns).filter(
            (doc_freqs > 1) & (suffix_weights + 1e-6 >= threshold * sizes[doc_indices])
        )

    n_shards = choose_shard_count(texts.sparkSession, n_bytes, SHARD_BYTES)
    shards = texts.withColumn("shard", expr(f"int(pmod(xxhash64(doc_id), {n_shards}))"))
    shards = shards.repartition("shard")
    responses = lookup.replies(
        shards.groupBy("shard").applyInArrow(build_requests, REQUESTS_SCHEMA)
    )
    return cogroup_by_shard(
        shards, responses, select_prefix_shingles, RARE_SHINGLES_SCHEMA
    )
