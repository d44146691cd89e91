"""Queries over the logs of predictions, hyperparameter searches and boosting runs."""

from pyspark.sql import DataFrame, SparkSession

from swaymeter.operators import curves, metrics, trials
from swaymeter.operators.metrics import CONFUSION_CELLS, METRICS
from swaymeter.plans.inputs import load_feature_table
from swaymeter.sources.tables import read_table


def _load_valid_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.get_valid_predictions(
        read_table(spark, data_dir, "prediction_log"),
        load_feature_table(spark, data_dir),
    )


def _load_candidate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return trials.aggregate_candidate_scores(
        read_table(spark, data_dir, "search_trials")
    )


def confusion_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged model's confusion matrix in long format, four rows per model."""
    return metrics.unpivot_confusion_counts(
        metrics.compute_confusion_counts(
            _load_valid_predictions(spark, data_dir), ["model_name"]
        ),
        ["model_name"],
    )


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each logged model's metrics and count the predictions that could not be evaluated."""
    labelled_predictions = metrics.join_predictions_with_labels(
        read_table(spark, data_dir, "prediction_log"),
        load_feature_table(spark, data_dir),
    )
    model_metrics = metrics.evaluate(labelled_predictions, ["model_name"])
    return model_metrics.select(
        "model_name", "n_counted", "n_skipped", *METRICS, "sober_accuracy"
    )


def model_metric_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the logged models by each metric, using only windows that all models predicted for a fair comparison."""
    model_metrics = metrics.evaluate(
        metrics.filter_common_windows(_load_valid_predictions(spark, data_dir)),
        ["model_name"],
    )
    comparison = metrics.rank_models_by_metric(model_metrics, "model_name")
    return comparison.selectExpr(
        "model_name", "metric", "n_counted AS n_common", "score", "rank_no"
    )


def participant_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion counts and metrics for each logged model and participant."""
    participant_metrics = metrics.evaluate(
        _load_valid_predictions(spark, data_dir), ["model_name", "pid"]
    )
    return participant_metrics.select(
        "model_name", "pid", *CONFUSION_CELLS, "accuracy", "recall", "sober_accuracy"
    )


def best_search_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged search's best candidate, tolerating failed fits, interruptions and duplicate rows."""
    return trials.select_best_candidates(_load_candidate_scores(spark, data_dir))


def search_checkpoint_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each search's running best score and the candidate that would be checkpointed at each step."""
    return trials.with_running_best(
        _load_candidate_scores(spark, data_dir).drop("model_family", "params")
    )


def hyperparameter_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how each hyperparameter value performs across all searches, to narrow the next search space."""
    return trials.compute_parameter_effects(_load_candidate_scores(spark, data_dir))


def early_stopping_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged boosting run's early-stopping and best iterations, and whether a lower loss came later."""
    return curves.find_early_stops(read_table(spark, data_dir, "loss_logs"))
