import numpy as np
import pytest
from swaymeter.learning.trees import LEAF, Trees
from swaymeter.plans import saved_models
from tests.support import assert_tables_equal


def make_random_tree(rng: np.random.Generator, tree_no: int, depth: int) -> list[tuple]:
    if depth == 0 or rng.random() < 0.15:
        return [(tree_no, LEAF, 0, 0, 0.0, 0.0, rng.normal())]
    left, right = (make_random_tree(rng, tree_no, depth - 1) for _ in range(2))
    return [
        (tree_no, rng.integers(4), 1, 1 + len(left), float(rng.integers(4)), 0.0, 99.0),
        *left,
        *right,
    ]


def expected_value(
    trees: Trees,
    node: int,
    train: np.ndarray,
    window: np.ndarray,
    known_features: tuple,
) -> float:
    if (feature := trees.feature[node]) == LEAF:
        return trees.value[node]
    left_mask = train[:, feature] <= trees.threshold[node]
    left_weight = left_mask.mean() if len(train) else 0.5
    left_weight = (
        float(window[feature] <= trees.threshold[node])
        if feature in known_features
        else left_weight
    )
    branches = (
        (left_weight, trees.left, left_mask),
        (1 - left_weight, trees.right, ~left_mask),
    )
    return sum(
        weight
        * expected_value(
            trees, node + offsets[node], train[mask], window, known_features
        )
        for weight, offsets, mask in branches
    )


@pytest.mark.parametrize("tables", ["study_tables", "odd_tables", "empty_tables"])
def test_contributions_sum_to_each_window_score(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    score_expr = (
        "aggregate(contributions, base_value, (sum, part) -> sum + part) AS score"
    )
    reconstructed_scores = saved_models.explain_window_scores(
        spark, data_dir
    ).selectExpr("model_file", "window_id", score_expr)
    assert_tables_equal(
        reconstructed_scores,
        saved_models.score_tree_models(spark, data_dir).drop("prediction"),
    )
