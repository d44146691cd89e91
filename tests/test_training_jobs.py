import json
from dataclasses import replace
from functools import partial
from math import log

import numpy as np
import pytest
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.sql.functions import col, lit, when
from swaymeter.jobs.training import train
from swaymeter.learning import families, saved
from swaymeter.learning.data import TrainingData
from swaymeter.learning.families import FAMILIES, ModelFamily, by_permutation
from swaymeter.learning.mllib import MllibTrainer
from swaymeter.learning.search import generate_candidates
from swaymeter.plans import fits, saved_models
from tests.support import (
    collect_arrays,
    assert_tables_equal,
    mean_recall,
    make_synthetic_features,
    read_report,
    collect_sorted_rows,
    shuffle_key,
)

MLLIB_TREE = ModelFamily(
    "mllib_tree",
    partial(MllibTrainer, estimator=DecisionTreeClassifier),
    {},
    {},
    partial(by_permutation, repeats=2),
)

# The last candidate in each search space is the one that best fits the synthetic labels.
SEARCH_SPACES = {
    "random_forest": {"trees": [30], "depth": [1, None]},
    "balanced_forest": {
        "trees": [30],
        "min_split": [1, 2],
        "class_weight": ["balanced"],
    },
    "logistic_regression": {"penalty": ["l1"], "c": [0.001, 1]},
    "knn": {"k": [0, 9], "weights": ["distance"], "p": [1]},
    "svm": {"kernel": ["gaussian", "linear"]},
    "depth_boosting": {"depth": [3], "trees": [1, 15]},
    "leaf_boosting": {"leaves": [4], "min_leaf": [400, 5], "trees": [15]},
    "early_stop_boosting": {"depth": [3], "trees": [1, 15]},
    "neural_network": {"hidden": [[0], [8]], "passes": [8]},
    "mllib_tree": {"maxDepth": [4]},
}


@pytest.mark.parametrize("name", SEARCH_SPACES)
def test_train_selects_best_params_and_writes_reports(planted, tmp_path, name):
    result = train(
        FAMILIES.get(name, MLLIB_TREE), planted, str(tmp_path), SEARCH_SPACES[name]
    )

    predictions = result.predictions.toArrow().to_pandas()
    assert sorted(predictions.window_id) == list(collect_arrays(planted.test)[0])
    assert set(predictions.best_params) == {
        json.dumps(generate_candidates(SEARCH_SPACES[name])[-1].params)
    }
    assert predictions.cv_accuracy[0] > 0.85
    assert mean_recall(result.predictions) > 0.8

    accuracy = (predictions.label == predictions.prediction).mean()
    assert read_report(f"{result.report_dir}/metrics").accuracy[0] == pytest.approx(
        accuracy
    )
    assert read_report(f"{result.report_dir}/confusion_matrix").n_windows.sum() == len(
        predictions
    )
    assert set(read_report(f"{result.report_dir}/top_features").feature[:2]) == {
        "a",
        "b",
    }
    if name == "early_stop_boosting":
        assert list(read_report(f"{result.report_dir}/loss_curve").iter) == list(
            range(15)
        )


@pytest.mark.parametrize(
    "name",
    ["random_forest", "logistic_regression", "svm", "depth_boosting", "neural_network"],
)
def test_held_out_data_does_not_leak_into_training(spark, planted, name, spoiled):
    params = (
        {"kernel": "gaussian"}
        if name == "svm"
        else generate_candidates(SEARCH_SPACES[name])[-1].params
    )
    scores = []
    for data in (planted, spoiled):
        with FAMILIES[name].trainer(data) as trainer:
            scored_df = trainer.fit(params).transform(planted.test)
            scores.append(scored_df.orderBy("window_id").toArrow()["score"].to_numpy())
    assert scores[0] == pytest.approx(scores[1], abs=1e-4)


@pytest.fixture(scope="module")
def spoiled(spark, planted) -> TrainingData:
    """Return the synthetic dataset with feature `a` and the label corrupted in the test split."""
    is_test_row = col("window_id").isin(collect_arrays(planted.test)[0].tolist())
    overrides = {
        "a": when(is_test_row, 1e6).otherwise(col("a")),
        "label": when(is_test_row, 1).otherwise(col("label")),
    }
    return TrainingData(make_synthetic_features(spark).withColumns(overrides))


def test_train_rejects_single_class_data(spark, tmp_path):
    with pytest.raises(ValueError, match="both labels"):
        train(
            families.RANDOM_FOREST,
            make_synthetic_features(spark, 20).withColumn("label", lit(0)),
            str(tmp_path),
        )


def test_scores_are_unchanged_when_models_exceed_size_limit(
    spark, odd_tables, monkeypatch
):
    expected = saved_models.score_tree_models(spark, odd_tables).toArrow()
    monkeypatch.setattr(saved, "MAX_SHIPPED_NUMBERS", 1)
    assert_tables_equal(saved_models.score_tree_models(spark, odd_tables), expected)


@pytest.fixture(scope="module")
def larger_tables(data_root) -> str:
    return str(data_root / "sf0.01")


def test_forest_generalizes_to_unseen_participants(spark, larger_tables):
    predictions_df = fits.unseen_participant_forest(spark, larger_tables)
    folds = collect_sorted_rows(predictions_df.select("pid", "fold_no").distinct())
    participant_ids = sorted({pid for pid, _ in folds}, key=shuffle_key)
    assert folds == sorted(
        (pid, index % 5) for index, pid in enumerate(participant_ids)
    )
    assert mean_recall(predictions_df) > 0.7


def test_forest_top_features_include_most_correlated_feature(spark, larger_tables):
    data = TrainingData(spark.read.parquet(f"{larger_tables}/training_windows.parquet"))
    _, features, labels = collect_arrays(data.train)
    ranks, names, importances = zip(
        *collect_sorted_rows(fits.forest_top_features(spark, larger_tables))
    )
    assert ranks == tuple(range(1, 11))
    assert list(importances) == sorted(importances, reverse=True)
    assert 10 / 33 <= sum(importances) <= 1
    assert (
        data.names[np.abs(np.corrcoef(features.T, labels)[-1, :-1]).argmax()] in names
    )


def test_kernel_svm_exceeds_minimum_recall_on_study_windows(spark, larger_tables):
    assert mean_recall(fits.approx_kernel_svm(spark, larger_tables)) > 0.7


def test_boosting_reduces_loss_well_below_random_baseline(spark, larger_tables):
    iterations, train_loss, test_loss, is_best = zip(
        *collect_sorted_rows(fits.boosting_early_stop_curve(spark, larger_tables))
    )
    best_iteration = int(np.argmin(test_loss))
    assert np.flatnonzero(is_best).tolist() == [best_iteration]
    assert iterations == tuple(range(min(best_iteration + 50, 99) + 1))
    assert train_loss[-1] < train_loss[0] < log(2)
    assert test_loss[best_iteration] < 0.4
