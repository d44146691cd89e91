"""Queries that score, rank and explain the models in the ``saved_models`` table. No models are trained."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit

from swaymeter.jobs.detection import evaluate_against_bracelets, detect
from swaymeter.learning import saved
from swaymeter.operators import verdicts
from swaymeter.operators.feature_table import (
    filter_complete_windows,
    filter_usable_windows,
)
from swaymeter.operators.importance import (
    rank_by_importance,
    compute_split_importance,
    compute_weight_importance,
)
from swaymeter.operators.metrics import (
    CONFUSION_CELLS,
    METRICS,
    unpivot_confusion_counts,
    evaluate,
    rank_models_by_accuracy,
)
from swaymeter.operators.splits import split_holdout
from swaymeter.plans import inputs
from swaymeter.sources.scratch import new_folder
from swaymeter.sources.tables import read_table
from swaymeter.study import FEATURES

HISTORY_SECONDS = (0, 60, 300, 1800)


def _load_models(
    spark: SparkSession, data_dir: str, kinds: Sequence[str] = saved.ALL_KINDS
) -> DataFrame:
    return saved.filter_current_models(
        read_table(spark, data_dir, "saved_models"), kinds
    )


def _load_usable_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_usable_windows(inputs.load_feature_table(spark, data_dir), FEATURES)


def _score_all_windows(
    spark: SparkSession, data_dir: str, kinds: Sequence[str]
) -> DataFrame:
    windows_df = filter_complete_windows(
        inputs.load_feature_table(spark, data_dir), FEATURES
    ).select("window_id", "features")
    return saved.score_windows(windows_df, _load_models(spark, data_dir, kinds))


def score_dense_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all complete windows with each linear model and neural network, applying the model's scaler first."""
    return _score_all_windows(spark, data_dir, saved.DENSE_KINDS)


def score_tree_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all complete windows with each random forest and boosted model."""
    return _score_all_windows(spark, data_dir, saved.TREE_KINDS)


def score_raw_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each window of raw phone data with the saved random forest. Bracelet data is not required."""
    valid_df, grid = inputs.load_valid_samples_with_grid(spark, data_dir)
    return detect(
        valid_df,
        read_table(spark, data_dir, "saved_models"),
        new_folder(spark),
        grid=grid,
    )


def _evaluate_on_test_set(spark: SparkSession, data_dir: str) -> DataFrame:
    models_df = _load_models(spark, data_dir)
    test_df = (
        split_holdout(_load_usable_windows(spark, data_dir))
        .where("side = 'test'")
        .select("label", "features")
    )
    # Add a null-prediction row per model so that every model is reported even when the test set is empty.
    scored_df = saved.score_windows(test_df, models_df).unionByName(
        models_df.select("model_file"), allowMissingColumns=True
    )
    return evaluate(scored_df, ["model_file"])


def saved_model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all models by accuracy on the shared test set."""
    ranking_df = rank_models_by_accuracy(
        _evaluate_on_test_set(spark, data_dir), "model_file"
    )
    return ranking_df.selectExpr(
        "model_file", "rank_no", "n_counted AS n_test", *METRICS
    )


def saved_model_confusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's test confusion matrix, to compare the errors of models with similar accuracy."""
    return unpivot_confusion_counts(
        _evaluate_on_test_set(spark, data_dir), ["model_file"]
    )


def boosting_loss_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each boosted model's training and test log loss per iteration, to show where overfitting starts."""
    return saved.staged_losses(
        split_holdout(_load_usable_windows(spark, data_dir)),
        _load_models(spark, data_dir, ["boosted"]),
    )


def tree_split_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each tree model's features by split count and by gain."""
    return compute_split_importance(
        _load_models(spark, data_dir, saved.TREE_KINDS), FEATURES
    )


def prediction_change_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each boosted model's features by how much their splits change the scores on the training set."""
    train_df = split_holdout(_load_usable_windows(spark, data_dir)).where(
        "side = 'train'"
    )
    importances_df = saved.prediction_change_shares(
        train_df, _load_models(spark, data_dir, ["boosted"]), FEATURES
    )
    return rank_by_importance(importances_df, within=["model_file"], decimals=9)


def explain_window_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each tree model's score for every complete window into per-feature contributions."""
    windows_df = filter_complete_windows(
        inputs.load_feature_table(spark, data_dir), FEATURES
    )
    train_df = split_holdout(_load_usable_windows(spark, data_dir)).where(
        "side = 'train'"
    )
    return saved.explain_scores(
        windows_df, train_df, _load_models(spark, data_dir, saved.TREE_KINDS)
    )


def linear_weight_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each linear model's features by absolute weight, on the model's own feature scale."""
    return compute_weight_importance(
        _load_models(spark, data_dir, ["linear"]), FEATURES
    )


def network_permutation_importance(
    spark: SparkSession, data_dir: str, repeats: int = 10
) -> DataFrame:
    """Rank each neural network's features by permutation importance (drop in accuracy) over all usable windows."""
    networks_df = _load_models(spark, data_dir, ["network"])
    importances_df = saved.permutation_importances(
        _load_usable_windows(spark, data_dir), networks_df, FEATURES, repeats
    )
    return rank_by_importance(importances_df, within=["model_file"])


def episode_detection_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the phone-only detector against bracelet readings: detected episodes, delays and false alarms."""
    models_df = read_table(spark, data_dir, "saved_models")
    return evaluate_against_bracelets(
        inputs.load_raw_tables(spark, data_dir), models_df, new_folder(spark)
    )


def smooth_predictions_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute test metrics per model and lookback period, using a trailing average of each participant's scores."""
    test_labels_df = (
        split_holdout(_load_usable_windows(spark, data_dir))
        .where("side = 'test'")
        .select("window_id", "label")
    )
    windows_df = filter_complete_windows(
        inputs.load_feature_table(spark, data_dir), FEATURES
    ).drop("label")
    models_df = _load_models(spark, data_dir)
    scored_df = saved.score_windows(
        windows_df.join(test_labels_df, "window_id", "left"),
        models_df,
        with_cutoff=True,
    )
    settings_df = models_df.select(
        "model_file", explode(lit(list(HISTORY_SECONDS))).alias("history_seconds")
    )
    metrics_df = settings_df.join(
        verdicts.evaluate_smoothed_predictions(scored_df, HISTORY_SECONDS),
        settings_df.columns,
        "left",
    )
    return metrics_df.select(
        *settings_df.columns, *CONFUSION_CELLS, "accuracy", "f1"
    ).fillna(0)


def tune_decision_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune each model's threshold for the minority class and report tuned F1, default F1 and ROC AUC on the test set."""
    windows_df = split_holdout(_load_usable_windows(spark, data_dir)).select(
        "side", "label", "features"
    )
    return verdicts.tune_thresholds(
        saved.score_windows(windows_df, _load_models(spark, data_dir))
    )


def saved_model_paired_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run McNemar's test on each pair of models to check whether their test error rates differ significantly."""
    models_df = _load_models(spark, data_dir)
    test_df = (
        split_holdout(_load_usable_windows(spark, data_dir))
        .where("side = 'test'")
        .select("window_id", "label", "features")
    )
    model_files = [row.model_file for row in models_df.select("model_file").collect()]
    return verdicts.run_mcnemar_tests(
        saved.score_windows(test_df, models_df), model_files
    )
