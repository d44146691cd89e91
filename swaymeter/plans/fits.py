"""Queries that fit models with fixed hyperparameters for inspection or additional evaluation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc_nulls_last, lit, when

from swaymeter.learning.boosting import EarlyStoppingTrainer
from swaymeter.learning.data import TrainingData, split_windows
from swaymeter.learning.families import LOGISTIC_REGRESSION
from swaymeter.learning.forest import random_forest
from swaymeter.learning.logistic import LogisticTrainer
from swaymeter.learning.mllib import (
    fit_estimator,
    repartition_deterministically,
    predict_out_of_fold,
)
from swaymeter.learning.newton import LinearFit, converged
from swaymeter.learning.search import generate_candidates
from swaymeter.learning.svm import SvmTrainer
from swaymeter.operators.feature_table import get_feature_names, filter_usable_windows
from swaymeter.operators.importance import get_top_features
from swaymeter.operators.ordering import with_rank
from swaymeter.operators.splits import with_group_folds
from swaymeter.plans.inputs import load_feature_table
from swaymeter.sources.tables import create_small_dataframe
from swaymeter.study import N_FOLDS


def _rank_coefficients(data: TrainingData, fit: LinearFit) -> DataFrame:
    rows = zip(
        [*data.names, "intercept"],
        fit.point.tolist(),
        [*abs(fit.point[:-1]).tolist(), None],
        strict=True,
    )
    terms = create_small_dataframe(
        data.spark, rows, "term string, coefficient double, importance double"
    )
    ranked_terms = with_rank(terms, "rank_no", desc_nulls_last("importance"), "term")
    rank_no = when(col("importance").isNotNull(), col("rank_no"))
    return ranked_terms.withColumns(
        {"rank_no": rank_no, "objective": lit(fit.objective)}
    )


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit L2-regularized logistic regression on standardized features and rank its coefficients by magnitude."""
    with LogisticTrainer(TrainingData(load_feature_table(spark, data_dir))) as trainer:
        [[fit]] = trainer.solve([{"penalty": "l2", "c": 1}])
        return _rank_coefficients(trainer.data, converged(fit))


def logistic_penalty_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the logistic regularization path for each penalty to show which coefficients remain nonzero."""
    search_space = {
        "penalty": ["l2", "l1", "elasticnet"],
        "c": LOGISTIC_REGRESSION.space["c"],
    }
    param_grid = [candidate.params for candidate in generate_candidates(search_space)]
    with LogisticTrainer(TrainingData(load_feature_table(spark, data_dir))) as trainer:
        fits = [converged(fit) for [fit] in trainer.solve(param_grid)]
        rows = [
            (
                *params.values(),
                fit.point[-1],
                fit.point[:-1].tolist(),
                int(sum(fit.point[:-1] != 0)),
                fit.objective,
            )
            for params, fit in zip(param_grid, fits, strict=True)
        ]
    schema = "penalty string, c double, intercept double, coefficients array<double>, n_nonzero int, objective double"
    return create_small_dataframe(spark, rows, schema)


def linear_svm_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear SVM on unscaled features and rank its weights by magnitude."""
    with SvmTrainer(
        TrainingData(load_feature_table(spark, data_dir)), max_passes=500
    ) as trainer:
        [(_, [fit])] = trainer.solve([{"kernel": "linear", "c": 1}])
        return _rank_coefficients(trainer.data, converged(fit))


def approx_kernel_svm(
    spark: SparkSession, data_dir: str, n_landmarks: int = 400
) -> DataFrame:
    """Score the test split with an approximate Gaussian-kernel SVM whose cost is linear in the number of windows."""
    data = TrainingData(load_feature_table(spark, data_dir))
    with SvmTrainer(data, n_landmarks, standardize=True) as trainer:
        model = trainer.fit({"kernel": "gaussian", "gamma": "auto", "c": 1})
    return model.transform(data.test).select(
        "window_id", "label", "score", "prediction"
    )


def boosting_early_stop_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the train and test loss after each iteration of a boosting run with early stopping."""
    with EarlyStoppingTrainer(
        TrainingData(load_feature_table(spark, data_dir))
    ) as trainer:
        trainer.fit({"trees": 100, "learning_rate": 0.1, "depth": 4})
        return trainer.reports["loss_curve"].withColumnRenamed(
            "validation_loss", "test_loss"
        )


def forest_top_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a random forest's top ten features by Gini importance."""
    feature_table = load_feature_table(spark, data_dir)
    train = repartition_deterministically(
        split_windows(feature_table).where("side = 'train'")
    )
    forest = fit_estimator(random_forest(trees=100, depth=10), train)
    importances = zip(
        get_feature_names(feature_table),
        forest.featureImportances.toArray().tolist(),
        strict=True,
    )
    return get_top_features(
        create_small_dataframe(spark, importances, "feature string, importance double")
    )


def unseen_participant_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-fold random forest predictions, with folds grouped by participant to simulate new users."""
    windows = repartition_deterministically(
        with_group_folds(filter_usable_windows(load_feature_table(spark, data_dir)))
    )
    predictions = predict_out_of_fold(
        random_forest(trees=50, depth=10), windows, range(N_FOLDS)
    )
    return predictions.select("window_id", "pid", "fold_no", "label", "prediction")
