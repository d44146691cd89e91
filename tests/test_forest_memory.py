import tracemalloc
from unittest.mock import patch

import numpy as np
import pyarrow as pa

from swaymeter.functions.arrays import from_matrix, to_matrix
from swaymeter.learning import node_table
from swaymeter.learning.node_table import NODE_SCHEMA, PruningParams, NodeTable
from swaymeter.learning.trees import LEAF
from tests.support import collect_sorted_rows


def make_full_trees(n_trees: int, depth: int) -> pa.Table:
    rng = np.random.default_rng(0)
    nodes_per_tree = 2 ** (depth + 1) - 1
    tree_no, node_no = np.divmod(
        rng.permutation(n_trees * nodes_per_tree), nodes_per_tree
    )
    is_split = node_no < nodes_per_tree // 2
    columns = {
        "forest_no": 0 * tree_no,
        "tree_no": tree_no,
        "node_no": node_no,
        "n_windows": nodes_per_tree // (node_no + 1),
    }
    columns |= {
        "feature": np.where(is_split, 0, LEAF),
        "left": is_split * (node_no + 1),
        "right": is_split * (node_no + 2),
    }
    return pa.table(
        columns
        | {name: rng.random(len(is_split)) for name in ("threshold", "gain", "value")},
        NODE_SCHEMA,
    )


def score_with_peak_memory(nodes: pa.Table) -> tuple[pa.Table, int]:
    windows = pa.table(
        {
            "window_id": np.arange(50),
            "features": from_matrix(np.linspace(0, 1, 50)[:, None]),
        }
    )
    schema = pa.schema({"window_id": pa.int64(), "sums": pa.list_(pa.int64())})
    tracemalloc.start()
    try:
        return (
            node_table._sum_group(
                [PruningParams(60), PruningParams(40, 5)], schema, windows, nodes
            ),
            tracemalloc.get_traced_memory()[1],
        )
    finally:
        tracemalloc.stop()


def test_task_peak_memory_is_below_node_table_size(monkeypatch):
    nodes = make_full_trees(60, depth=13)
    sums, peak_bytes = score_with_peak_memory(nodes)
    assert peak_bytes < nodes.nbytes
    monkeypatch.setattr(node_table, "WORKING_NODES", len(nodes))
    assert score_with_peak_memory(nodes)[0] == sums


def test_task_never_buffers_all_nodes_in_group(spark, monkeypatch, setting):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "40")
    nodes = make_full_trees(60, depth=4)
    pruning_params = [PruningParams(60), PruningParams(40, 5)]
    original_sum_group = node_table._sum_group
    expected = (
        to_matrix(score_with_peak_memory(nodes)[0]["sums"])
        / node_table._FIXED_POINT_SCALE
        / [60, 40]
    )

    def sum_group_with_limit(pruning_params, schema, windows, buffered_nodes):
        if len(buffered_nodes) > 100:
            raise MemoryError(f"a task holds {len(buffered_nodes)} nodes")
        return original_sum_group(pruning_params, schema, windows, buffered_nodes)

    monkeypatch.setattr(node_table, "WORKING_NODES", 50)
    monkeypatch.setattr(node_table, "_sum_group", sum_group_with_limit)
    windows = spark.range(50).selectExpr(
        "0 AS forest_no", "id AS window_id", "array(id / 49) AS features"
    )
    scores = NodeTable(spark.createDataFrame(nodes)).scores(windows, 50, pruning_params)
    assert [row[-1] for row in collect_sorted_rows(scores)] == expected.ravel().tolist()
