import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql.functions import col

from swaymeter.learning import blocks
from swaymeter.learning.data import TrainingData
from swaymeter.learning.families import by_impurity
from swaymeter.learning.forest import ForestClassifier, ForestTrainer, random_forest
from swaymeter.learning.mllib import (
    MllibClassifier,
    MllibTrainer,
    repartition_deterministically,
)
from swaymeter.learning.node_table import PruningParams, NodeTable, nodes_to_trees
from swaymeter.learning.scoring import Scorer
from swaymeter.learning.trees import LEAF, Trees
from swaymeter.operators.feature_table import filter_usable_windows
from tests.support import (
    collect_arrays,
    mean_recall,
    make_synthetic_features,
    collect_sorted_rows,
)


def get_decision_path(trees: Trees, root: int, features: np.ndarray) -> list[int]:
    path = [root]
    while trees.feature[node := path[-1]] != LEAF:
        path.append(
            node
            + (
                trees.left
                if features[trees.feature[node]] <= trees.threshold[node]
                else trees.right
            )[node]
        )
    return path


def collect_forest_scorer(model: ForestClassifier) -> Scorer:
    return Scorer("forest", trees=nodes_to_trees(model.table.nodes.toArrow())[0])


def make_checkerboard_windows(spark, n_windows: int, first_id: int = 0):
    """Generate windows with a pseudorandom label per cell of a fine grid, which takes many rows and leaves to learn."""
    cells_df = spark.range(first_id, first_id + n_windows).selectExpr(
        "id", *[f"pmod(xxhash64(id, {k}), 28) AS f{k}" for k in range(3)]
    )
    return cells_df.selectExpr(
        "id AS window_id",
        "f0",
        "f1",
        "f2",
        "int(pmod(xxhash64(f0, f1, f2), 2)) AS label",
    )


def test_pruned_forest_scores_match_mllib_forest_of_same_depth(
    spark, planted, tmp_path
):
    train_df = repartition_deterministically(planted.train)
    deep_model, shallow_model = (
        MllibClassifier.fit(random_forest(5, depth), train_df) for depth in (None, 3)
    )
    deep_model.pipeline.stages[0].save(str(tmp_path / "deep"))
    windows_df = planted.test.selectExpr("0 AS forest_no", "window_id", "features")
    node_table = NodeTable.of_mllib(spark, str(tmp_path / "deep"), forest_no=0)
    score_rows = collect_sorted_rows(
        node_table.scores(
            windows_df, 122, [PruningParams(5), PruningParams(5, depth=3)]
        )
    )
    for pruning_idx, model in enumerate((deep_model, shallow_model)):
        margins = [
            margin
            for _, margin in collect_sorted_rows(
                model.transform(planted.test).select("window_id", "score")
            )
        ]
        assert [
            5 * (2 * prob - 1) for *_, idx, prob in score_rows if idx == pruning_idx
        ] == pytest.approx(margins)


def test_forest_leaf_count_and_recall_increase_with_training_size(spark):
    holdout_df = filter_usable_windows(
        make_checkerboard_windows(spark, 5_000, first_id=10**9)
    )
    results = []
    for n_windows in (16_000, 300_000):
        with ForestTrainer(
            TrainingData(make_checkerboard_windows(spark, n_windows))
        ) as trainer:
            model = trainer.fit({"trees": 3})
        results.append(
            (
                model.table.nodes.where(col("feature") == LEAF).count(),
                mean_recall(model.transform(holdout_df)),
            )
        )
    (small_leaf_count, small_recall), (large_leaf_count, large_recall) = results
    assert large_leaf_count > 2 * small_leaf_count
    assert large_recall > small_recall + 0.15


def test_pruned_forest_matches_independently_trained_forest(planted):
    small_params = {"trees": 7, "depth": 3, "min_split": 30}
    _, features, _ = collect_arrays(planted.test)
    with ForestTrainer(planted) as trainer:
        (standalone,), (pruned, _) = trainer.try_out(
            [small_params], [0, 1]
        ), trainer.try_out([small_params, {"trees": 20}], [0, 1])
        assert pruned.cv_accuracy == standalone.cv_accuracy
        scorer = collect_forest_scorer(pruned.model())
        assert scorer(features) == pytest.approx(
            collect_forest_scorer(standalone.model())(features)
        )
    trees = scorer.trees
    assert (len(trees.roots()), len(trees.levels())) == (7, 3)


def test_forest_identifies_informative_features_and_matches_mllib_recall(
    spark, planted
):
    with ForestTrainer(planted) as trainer:
        model = trainer.fit({"trees": 60, "depth": 8})
    baseline_model = MllibTrainer(planted, RandomForestClassifier).fit(
        {"numTrees": 60, "maxDepth": 8, "seed": 1}
    )
    holdout_df = filter_usable_windows(make_synthetic_features(spark, 10_000, seed=9))
    assert mean_recall(model.transform(holdout_df)) > max(
        0.88, mean_recall(baseline_model.transform(holdout_df)) - 0.02
    )
    importances = dict(collect_sorted_rows(by_impurity(model, planted)))
    assert sum(importances.values()) == pytest.approx(1)
    assert importances["a"] + importances["b"] > 0.8
    assert importances["constant"] == 0


def test_balanced_class_weights_increase_minority_class_scores(planted):
    _, features, _ = collect_arrays(planted.test)
    # Class weights only affect the scores of impure leaves, and a fully grown tree has none.
    shallow_params = {"trees": 20, "depth": 3}
    with ForestTrainer(planted) as trainer:
        unweighted, balanced = (
            collect_forest_scorer(
                trainer.fit(shallow_params | {"class_weight": class_weight})
            )
            for class_weight in (None, "balanced")
        )
    assert balanced(features).mean() > unweighted(features).mean()
    assert balanced.trees.value[balanced.trees.roots()].mean() == pytest.approx(
        0.5, abs=0.02
    )
