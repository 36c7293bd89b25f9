"""Connected components of an edge list, using hooking and pointer jumping."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gustline.functions.sql import summarize
from gustline.llm.batches import rebatch
from gustline.sources.scratch import Workspace

LINKS_PER_TASK = 500_000


def connected_components(
    input_edges_df: DataFrame, n_edges: int, workspace: Workspace
) -> DataFrame:
    """Compute (node, root) rows from materialized edges (a, b).

    The root is the smallest node in its component and has no row of its own. Each task first
    contracts a bounded subset of the edges. In each iteration, a node then selects its smallest
    neighbour as its parent and is repointed to its grandparent, while its other edges move to the
    parents of their endpoints. This halves the tree height and never increases the edge count.
    No task needs a whole component: edges of high-degree nodes are partially aggregated, and the
    joins read materialized tables, whose skewed keys Spark splits.
    """
    coalesced_df = input_edges_df.coalesce(max(1, math.ceil(n_edges / LINKS_PER_TASK)))
    edges_df = workspace.keep(
        coalesced_df.mapInArrow(_contract_edges, "node long, root long")
    )
    while not _is_star_forest(edges_df):
        parents_df = workspace.keep(summarize(edges_df, ["node"], parent="min(root)"))
        updated_df = (
            edges_df.join(parents_df, "node")
            .join(parents_df.toDF("root", "above"), "root", "left")
            .selectExpr(
                "if(root = parent, node, parent) AS a", "coalesce(above, root) AS b"
            )
            .filter("a != b")
            .selectExpr("greatest(a, b) AS node", "least(a, b) AS root")
        )
        previous_df = edges_df
        edges_df = workspace.keep(updated_df.distinct())
        workspace.release(previous_df, parents_df)
    return edges_df


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each non-root node to the smallest node in its component within each batch of edges."""
    for batch in rebatch(batches, LINKS_PER_TASK):
        nodes, endpoints = np.unique(
            [batch["a"].to_numpy(), batch["b"].to_numpy()], return_inverse=True
        )
        roots = np.arange(len(nodes))
        while np.any((endpoint_roots := roots[endpoints])[0] != endpoint_roots[1]):
            np.minimum.at(roots, endpoint_roots.max(axis=0), endpoint_roots.min(axis=0))
            while np.any(roots != roots[roots]):
                roots = roots[roots]
        yield pa.record_batch({"node": nodes, "root": nodes[roots]}).filter(
            nodes != nodes[roots]
        )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node points to exactly one root and no root points to another node."""
    endpoints_df = edges_df.selectExpr("posexplode(array(node, root)) AS (side, id)")
    invalid_df = summarize(
        endpoints_df, ["id"], is_faulty="min(side) = 0 AND count(*) > 1"
    ).filter("is_faulty")
    return not invalid_df.count()
