"""Binary classification metrics. Class 1 is the positive class."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    count_if,
    desc,
    inline,
    lit,
    rank,
    struct,
    try_divide,
)

from swaymeter.functions.labels import class_name, is_binary_label
from swaymeter.functions.numeric import ratio_or_zero
from swaymeter.operators.ordering import with_rank
from swaymeter.sources.scratch import materialize

# Maps each confusion matrix cell to its (label, prediction) pair.
CONFUSION_CELLS = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}
METRICS = ("accuracy", "precision", "recall", "f1")


def compute_confusion_counts(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count ``tn``, ``fp``, ``fn`` and ``tp`` per group. All other rows are counted in ``n_skipped``."""
    cells = [
        count_if((col("label") == label) & (col("prediction") == prediction)).alias(
            name
        )
        for name, (label, prediction) in CONFUSION_CELLS.items()
    ]
    n_skipped = count_if(~(is_binary_label("label") & is_binary_label("prediction")))
    return scored.groupBy(*by).agg(*cells, n_skipped.alias("n_skipped"))


def with_metrics(counts: DataFrame) -> DataFrame:
    """Derive metrics from confusion counts. Undefined metrics are 0, except ``sober_accuracy``, which is null."""
    tn, fp, fn, tp = map(col, CONFUSION_CELLS)
    return counts.withColumns(
        {
            "n_counted": tn + fp + fn + tp,
            "n_positive": fn + tp,
            "accuracy": ratio_or_zero(tn + tp, tn + fp + fn + tp),
            "precision": ratio_or_zero(tp, tp + fp),
            "recall": ratio_or_zero(tp, tp + fn),
            "f1": ratio_or_zero(2 * tp, 2 * tp + fp + fn),
            "sober_accuracy": try_divide(tn, tn + fp),
        }
    )


def evaluate(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute confusion counts and metrics per group from the ``label`` and ``prediction`` columns."""
    return with_metrics(compute_confusion_counts(scored, by))


def unpivot_confusion_counts(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Unpivot confusion counts into four rows per group, including zero counts."""
    cells = [
        struct(
            lit(label).alias("label"),
            lit(prediction).alias("prediction"),
            col(name).alias("n_windows"),
        )
        for name, (label, prediction) in CONFUSION_CELLS.items()
    ]
    return counts.select(*by, inline(array(*cells))).select(
        *by,
        "label",
        "prediction",
        class_name("label").alias("label_name"),
        class_name("prediction").alias("prediction_name"),
        "n_windows",
    )


def rank_models_by_accuracy(metrics: DataFrame, model_column: str) -> DataFrame:
    """Add ``rank_no`` by descending accuracy, breaking ties by model name. Expects one row per model."""
    return with_rank(metrics, "rank_no", desc("accuracy"), model_column)


def rank_models_by_metric(metrics: DataFrame, model_column: str) -> DataFrame:
    """Return one row per model and ``metric``, ranked within each metric. Equal scores share a rank."""
    scores = metrics.unpivot(
        [model_column, "n_counted"], list(METRICS), "metric", "score"
    )
    return scores.withColumn(
        "rank_no", rank().over(Window.partitionBy("metric").orderBy(desc("score")))
    )


def join_predictions_with_labels(
    prediction_log: DataFrame, windows: DataFrame
) -> DataFrame:
    """Deduplicate logged predictions and add each window's ``pid`` and ``label``, or nulls if it no longer exists."""
    deduplicated = prediction_log.select(
        "window_id", "model_name", "prediction"
    ).distinct()
    return deduplicated.join(
        windows.select("window_id", "pid", "label"), "window_id", "left"
    )


def get_valid_predictions(prediction_log: DataFrame, windows: DataFrame) -> DataFrame:
    """Return the successful logged predictions for labelled windows."""
    return join_predictions_with_labels(prediction_log, windows).where(
        col("label").isin(0, 1) & col("prediction").isin(0, 1)
    )


def filter_common_windows(predictions: DataFrame) -> DataFrame:
    """Keep predictions for windows scored by every model. The input must already be deduplicated."""
    predictions = materialize(
        predictions.select("window_id", "model_name", "label", "prediction")
    )
    n_models = predictions.agg(count_distinct("model_name")).scalar()
    common_windows = (
        predictions.groupBy("window_id").count().where(col("count") == n_models)
    )
    return predictions.join(common_windows, "window_id", "left_semi")
