from dataclasses import replace

import numpy as np
import pytest

from swaymeter.learning import blocks
from swaymeter.learning.data import TrainOnlyData
from swaymeter.learning.forest import ForestTrainer
from swaymeter.learning.node_table import nodes_to_trees
from swaymeter.sources.tables import create_small_dataframe
from tests.support import collect_sorted_rows

WINDOWS_SCHEMA = "window_id bigint, label int, features array<double>"


def to_nested_tuples(table) -> list[tuple]:
    """Convert each tree to nested tuples that are independent of node numbering."""
    trees, n_windows = nodes_to_trees(table.nodes.toArrow())

    def convert_subtree(node: int) -> tuple:
        children = (
            convert_subtree(node + offsets[node])
            for offsets in (trees.left, trees.right)
            if offsets[node]
        )
        return (
            trees.feature[node],
            trees.threshold[node],
            trees.value[node],
            n_windows[node],
            *children,
        )

    return list(map(convert_subtree, trees.roots()))


def test_fits_two_windows_despite_empty_bootstrap_samples(spark):
    windows = create_small_dataframe(
        spark, [(1, 0, [0.0]), (2, 1, [1.0])], WINDOWS_SCHEMA
    )
    model = ForestTrainer(TrainOnlyData(windows)).fit({"trees": 40})
    (_, sober_score), (_, intoxicated_score) = collect_sorted_rows(
        model.transform(windows).select("window_id", "score")
    )
    assert 0 <= sober_score < intoxicated_score <= 1
    assert not model.table.nodes.where("n_windows = 0").isEmpty()
