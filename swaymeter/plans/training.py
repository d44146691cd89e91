"""Queries that tune a model family over its full search space and return its test set predictions.

Each query saves its model and report to a new directory; use ``swaymeter.jobs.training`` to choose the directory.
"""

from pyspark.sql import DataFrame, SparkSession

from swaymeter.jobs import comparison
from swaymeter.jobs.ablation import ablate
from swaymeter.jobs.export import export_models
from swaymeter.jobs.retraining import retrain
from swaymeter.jobs.training import fit_until_converged, train
from swaymeter.learning import families
from swaymeter.learning.data import TrainingData
from swaymeter.operators.metrics import CONFUSION_CELLS, METRICS
from swaymeter.plans.inputs import load_feature_table, load_raw_tables
from swaymeter.sources.scratch import new_folder
from swaymeter.sources.tables import read_table


def _train_and_predict(
    spark: SparkSession, data_dir: str, family: families.ModelFamily
) -> DataFrame:
    return train(
        family, load_feature_table(spark, data_dir), new_folder(spark)
    ).predictions


def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune a random forest, the study's primary model, over 27 configurations."""
    return _train_and_predict(spark, data_dir, families.RANDOM_FOREST)


def train_balanced_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune a larger random forest over 18 configurations, upweighting the minority (intoxicated) class."""
    return _train_and_predict(spark, data_dir, families.BALANCED_FOREST)


def train_logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune logistic regression with a random search over 20 configurations."""
    return _train_and_predict(spark, data_dir, families.LOGISTIC_REGRESSION)


def train_knn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune a k-nearest neighbours classifier with a random search over 20 configurations."""
    return _train_and_predict(spark, data_dir, families.KNN)


def train_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune an SVM (linear, RBF or cubic kernel) with a random search over 20 configurations."""
    return _train_and_predict(spark, data_dir, families.SVM)


def train_svm_exhaustive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune an SVM with a checkpointed grid search over all 48 configurations."""
    return _train_and_predict(spark, data_dir, families.SVM_EXHAUSTIVE)


def train_depth_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune depth-limited boosted trees with a checkpointed search over 243 configurations."""
    return _train_and_predict(spark, data_dir, families.DEPTH_BOOSTING)


def train_leaf_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune boosted trees limited by leaf count and leaf size with a random search over 20 configurations."""
    return _train_and_predict(spark, data_dir, families.LEAF_BOOSTING)


def train_early_stop_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune boosted trees with a random search over 15 configurations, using early stopping on the test loss."""
    return _train_and_predict(spark, data_dir, families.EARLY_STOP_BOOSTING)


def train_neural_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune a feed-forward neural network with a checkpointed search over five configurations."""
    return _train_and_predict(spark, data_dir, families.NEURAL_NETWORK)


def train_and_compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune a random forest, boosted trees and a neural network, and compare them on the same test set."""
    metrics_df = comparison.train_and_compare(
        load_feature_table(spark, data_dir), new_folder(spark)
    )
    return metrics_df.select(
        "model", "n_test", "n_positive", *CONFUSION_CELLS, *METRICS
    )


def trained_model_leaderboard(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Train and save one model per family, then reload the models and rank them on the test set."""
    training_data = TrainingData(load_feature_table(spark, data_dir))
    model_dir = model_dir or new_folder(spark)
    comparison.fill_model_folder(training_data, model_dir)
    ranking_df = comparison.rank_models(training_data, model_dir)
    return ranking_df.select(
        "model", "rank_no", "n_test", "n_positive", "tp", "fp", *METRICS
    )


def export_portable_models(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Export one Spark ML pipeline per family and return its test predictions before saving and after reloading."""
    return export_models(
        load_feature_table(spark, data_dir), model_dir or new_folder(spark)
    )


def fit_network_to_convergence(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Fit one neural network and return its loss per iteration, stopping reason and test metrics."""
    return fit_until_converged(
        load_feature_table(spark, data_dir), model_dir or new_folder(spark)
    )


def explain_trained_models(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute permutation importance over all windows for the tuned KNN model and neural network."""
    return comparison.explain_by_permutation(
        load_feature_table(spark, data_dir), model_dir or new_folder(spark)
    )


def feature_group_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test predictions of the same random forest fitted on all features, each feature group and each axis."""
    return ablate(load_feature_table(spark, data_dir), new_folder(spark))


def retrain_with_new_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain a forest on existing and new study data and compare it to the saved one on held-out new participants."""
    models_df = read_table(spark, data_dir, "saved_models")
    return retrain(
        load_raw_tables(spark, data_dir),
        load_feature_table(spark, data_dir),
        models_df,
        new_folder(spark),
    )
