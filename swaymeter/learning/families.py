"""Model family definitions: hyperparameter spaces, search strategies and feature importance methods."""

from collections.abc import Callable
from dataclasses import dataclass
from enum import Enum
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from swaymeter.learning.attribution import node_covers, prediction_changes
from swaymeter.learning.boosting import BoostingTrainer, EarlyStoppingTrainer
from swaymeter.learning.classifier import Classifier, ParametricClassifier
from swaymeter.learning.data import TrainingData
from swaymeter.learning.forest import ForestClassifier, ForestTrainer
from swaymeter.learning.knn import NeighbourTrainer
from swaymeter.learning.logistic import LogisticTrainer
from swaymeter.learning.network import NetworkTrainer
from swaymeter.learning.search import CHECKPOINT_INTERVAL, Space
from swaymeter.learning.svm import SvmTrainer
from swaymeter.learning.trainer import Params, Trainer
from swaymeter.learning.trees import LEAF
from swaymeter.sources.tables import create_small_dataframe


class ExistingModelPolicy(Enum):
    """How a training job handles a model that already exists in the output folder."""

    LOAD = "use it instead of training"
    DEFEND = "search, but replace it only by a strictly better one"
    REPLACE = "search, and save the winner as a new version"


@dataclass(frozen=True)
class ModelFamily:
    """Training and hyperparameter search configuration for a model family.

    Setting ``draws`` enables random search, and setting ``wave`` enables checkpointing in batches.
    ``typical`` holds the default hyperparameters, used when the search is skipped.
    """

    name: str
    trainer: Callable[[TrainingData], Trainer]
    space: Space
    typical: Params
    explain: Callable[[Classifier, TrainingData], DataFrame | None]
    when_saved: ExistingModelPolicy = ExistingModelPolicy.LOAD
    draws: int | None = None
    wave: int | None = None
    stratified: bool = True
    reported_features: int | None = 10


def _build_importance_table(data: TrainingData, importances: np.ndarray) -> DataFrame:
    rows = zip(data.names, map(float, importances), strict=True)
    return create_small_dataframe(data.spark, rows, "feature string, importance double")


def by_impurity(model: ForestClassifier, data: TrainingData) -> DataFrame:
    """Return each feature's fraction of the forest's total impurity decrease."""
    gain_by_feature = model.table.gains()
    gains = np.array([gain_by_feature.get(i, 0.0) for i in range(len(data.names))])
    return _build_importance_table(data, gains / (gains.sum() or 1))


def by_prediction_change(model: ParametricClassifier, data: TrainingData) -> DataFrame:
    """Return each feature's percentage of the total score change caused by splits on the training set."""
    changes = prediction_changes(
        model.scorer.trees,
        node_covers(data.train, {"": model.scorer})[""],
        len(data.names),
    )
    return _build_importance_table(data, 100 * changes / (changes.sum() or 1))


def by_gain(model: ParametricClassifier, data: TrainingData) -> DataFrame:
    """Return each feature's fraction of the total split gain (loss reduction)."""
    trees = model.scorer.trees
    gains = np.bincount(
        trees.feature[trees.feature != LEAF],
        trees.gain[trees.feature != LEAF],
        len(data.names),
    )
    return _build_importance_table(data, gains / (gains.sum() or 1))


def by_split_count(model: ParametricClassifier, data: TrainingData) -> DataFrame:
    features = model.scorer.trees.feature
    return _build_importance_table(
        data, np.bincount(features[features != LEAF], minlength=len(data.names))
    )


def by_weight(model: ParametricClassifier, data: TrainingData) -> DataFrame | None:
    """Return the absolute coefficients, or None if the model has a non-linear kernel."""
    return (
        None
        if model.scorer.kernel
        else _build_importance_table(data, np.abs(model.scorer.layers[0].weights[0]))
    )


def by_permutation(model: Classifier, data: TrainingData, repeats: int) -> DataFrame:
    """Return permutation importance: the drop in accuracy when each feature is shuffled."""
    return model.permutation_importance(data.permuted, data.names, repeats)


# Hyperparameter search spaces used in the study.

RANDOM_FOREST = ModelFamily(
    "random_forest",
    ForestTrainer,
    space={"trees": [50, 100, 200], "depth": [None, 10, 20], "min_split": [2, 5, 10]},
    typical={"trees": 100, "depth": None, "min_split": 2},
    explain=by_impurity,
    when_saved=ExistingModelPolicy.REPLACE,
)

BALANCED_FOREST = ModelFamily(
    "balanced_forest",
    ForestTrainer,
    space={
        "trees": [200, 300, 500],
        "depth": [20, 30, 40],
        "min_split": [2, 5],
        "class_weight": ["balanced"],
    },
    typical={"trees": 200, "depth": 20, "min_split": 2, "class_weight": "balanced"},
    explain=by_impurity,
    when_saved=ExistingModelPolicy.REPLACE,
    reported_features=None,
)

LOGISTIC_REGRESSION = ModelFamily(
    "logistic_regression",
    LogisticTrainer,
    space={
        "penalty": ["l2", "l1", "elasticnet", "none"],
        "c": [0.001, 0.01, 0.1, 1, 10, 100],
        "class_weight": ["balanced", None],
    },
    typical={"penalty": "l2", "c": 1, "class_weight": None},
    explain=by_weight,
    draws=20,
)

KNN = ModelFamily(
    "knn",
    NeighbourTrainer,
    space={"k": range(1, 30, 2), "weights": ["uniform", "distance"], "p": [1, 2, 3]},
    typical={"k": 5, "weights": "uniform", "p": 2},
    explain=partial(by_permutation, repeats=5),
    draws=20,
)

SVM = ModelFamily(
    "svm",
    SvmTrainer,
    space={
        "c": [0.1, 1, 10, 100],
        "kernel": ["linear", "gaussian", "cubic"],
        "gamma": ["scale", "auto", 0.1, 0.01],
    },
    typical={"c": 1, "kernel": "linear", "gamma": "scale"},
    explain=by_weight,
    draws=20,
)

SVM_EXHAUSTIVE = ModelFamily(
    "svm_exhaustive",
    SvmTrainer,
    # Vary the kernel slowest so that the expensive cubic fits do not delay every batch.
    space={name: SVM.space[name] for name in ("kernel", "gamma", "c")},
    typical=SVM.typical,
    explain=by_weight,
    wave=CHECKPOINT_INTERVAL,
    stratified=False,
)

DEPTH_BOOSTING = ModelFamily(
    "depth_boosting",
    BoostingTrainer,
    # Vary the number of trees fastest so that candidates sharing a fit stay in the same batch.
    space={
        "depth": [3, 5, 7],
        "learning_rate": [0.01, 0.1, 0.2],
        "row_share": [0.7, 0.8, 1.0],
        "feature_share": [0.7, 0.8, 1.0],
        "trees": [50, 100, 150],
    },
    typical={
        "depth": 5,
        "learning_rate": 0.1,
        "row_share": 1.0,
        "feature_share": 1.0,
        "trees": 50,
    },
    explain=by_gain,
    when_saved=ExistingModelPolicy.DEFEND,
    wave=CHECKPOINT_INTERVAL,
    stratified=False,
)

LEAF_BOOSTING = ModelFamily(
    "leaf_boosting",
    BoostingTrainer,
    space={
        "trees": [100, 200, 300, 500],
        "learning_rate": [0.01, 0.05, 0.1, 0.2],
        "leaves": [20, 31, 50, 100],
        "min_leaf": [5, 10, 20, 50],
        "row_share": [0.7, 0.8, 0.9, 1.0],
        "feature_share": [0.7, 0.8, 0.9, 1.0],
    },
    typical={
        "trees": 100,
        "learning_rate": 0.1,
        "leaves": 31,
        "min_leaf": 20,
        "row_share": 1.0,
        "feature_share": 1.0,
    },
    explain=by_split_count,
    draws=20,
)

EARLY_STOP_BOOSTING = ModelFamily(
    "early_stop_boosting",
    EarlyStoppingTrainer,
    space={
        "trees": [100, 200, 500],
        "learning_rate": [0.01, 0.05, 0.1],
        "depth": [4, 6, 8, 10],
    },
    typical={"trees": 100, "learning_rate": 0.1, "depth": 6},
    explain=by_prediction_change,
    draws=15,
)

NEURAL_NETWORK = ModelFamily(
    "neural_network",
    NetworkTrainer,
    space={"hidden": [[50], [100], [50, 50], [100, 50], [100, 100]]},
    typical={"hidden": [100]},
    explain=partial(by_permutation, repeats=10),
    when_saved=ExistingModelPolicy.REPLACE,
    wave=3,
    stratified=False,
)

# MAIN_FAMILIES has one family per model type. FAMILIES indexes all families by name.
MAIN_FAMILIES = (
    RANDOM_FOREST,
    LOGISTIC_REGRESSION,
    KNN,
    SVM,
    DEPTH_BOOSTING,
    LEAF_BOOSTING,
    EARLY_STOP_BOOSTING,
    NEURAL_NETWORK,
)
FAMILIES = {
    family.name: family for family in (*MAIN_FAMILIES, BALANCED_FOREST, SVM_EXHAUSTIVE)
}
