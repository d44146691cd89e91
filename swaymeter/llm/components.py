"""Connected components of an edge list, by repeated contraction (Łącki, Mirrokni and Włodarczyk, 2018)."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from swaymeter.llm.joins import SideTable
from swaymeter.sources.scratch import materialize

EDGE_SCHEMA = "a bigint, b bigint"
# Once the graph is contracted to at most this many edges, a single task can finish it in under 100 MB.
MAX_EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, task_links: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Label each ``doc_id`` in the edge list with a ``component_id``, the minimum ID in its connected component.

    Each round merges every node into the neighbour with the lowest hash, which shrinks the graph by a constant
    factor regardless of its topology. No task needs to hold an entire component or a node's adjacency list.
    """
    return _contract_components(materialize(edges), task_links, 0)


def local_connected_components(
    n_nodes: int, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """Return the minimum ID in the component of each node in ``range(n_nodes)``, given edges from ``a`` to ``b``."""
    roots = np.arange(n_nodes)
    while len(a):
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        a, b = roots[a], roots[b]
        a, b = a[a != b], b[a != b]
    return roots


def _contract_components(edges: DataFrame, task_links: int, round_no: int) -> DataFrame:
    if edges.count() <= task_links:
        return edges.coalesce(1).mapInArrow(
            _resolve_components_locally, "doc_id bigint, component_id bigint"
        )

    def hash_node(node_col: str):
        return xxhash64(lit(round_no), node_col)

    node_heads = SideTable(
        edges.withColumn(
            "head", when(hash_node("a") < hash_node("b"), col("a")).otherwise(col("b"))
        )
        .select(explode(array("a", "b")).alias("node"), "head")
        .groupBy("node")
        .agg(min_by("head", hash_node("head")).alias("head"))
    )
    for _ in range(2):
        edges = node_heads.attach(
            edges.withColumnRenamed("a", "node"), ["node"], salt=col("b")
        )
        edges = edges.select(col("b").alias("a"), col("head").alias("b"))
    contracted = (
        edges.where("a != b")
        .select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
        .distinct()
    )
    head_roots = SideTable(
        _contract_components(materialize(contracted), task_links, round_no + 1).toDF(
            "head", "root"
        )
    )
    roots = head_roots.attach(node_heads.rows, ["head"], "left", salt=col("node"))
    roots = materialize(roots.select("node", coalesce("root", "head").alias("root")))
    min_ids = SideTable(roots.groupBy("root").agg(F.min("node").alias("component_id")))
    return min_ids.attach(roots, ["root"], salt=col("node")).select(
        col("node").alias("doc_id"), "component_id"
    )


def _resolve_components_locally(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    edge_arrays = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if edge_arrays:
        nodes, edges = np.unique(
            np.concatenate(edge_arrays, axis=1), return_inverse=True
        )
        yield pa.record_batch(
            {
                "doc_id": nodes,
                "component_id": nodes[local_connected_components(len(nodes), *edges)],
            }
        )
