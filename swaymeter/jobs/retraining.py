"""Retrain the detector with a new study's data, and promote it only if it is better on held-out participants."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit

from swaymeter.jobs.detection import DETECTOR_MODEL_FILE
from swaymeter.learning.data import TrainOnlyData
from swaymeter.learning.forest import ForestTrainer
from swaymeter.learning.saved import score_windows
from swaymeter.learning.store import Card, ModelSlot, write_report
from swaymeter.operators.cleaning import (
    clean_readings,
    filter_allowed_pids,
    parse_valid_samples,
)
from swaymeter.operators.feature_table import (
    filter_usable_windows,
    with_feature_array,
    with_window_id,
)
from swaymeter.operators.features import extract_features
from swaymeter.operators.labelling import label_samples
from swaymeter.operators.metrics import METRICS, unpivot_confusion_counts, evaluate
from swaymeter.operators.splits import split_group_holdout
from swaymeter.operators.windows import Grid
from swaymeter.sources import files, sinks
from swaymeter.sources.commits import Commits
from swaymeter.sources.scratch import materialize
from swaymeter.sources.tables import RawTables
from swaymeter.study import FEATURES

CHALLENGER = "retrained_forest"


def get_current_model(spark: SparkSession, model_dir: str) -> str | None:
    """Return the name of the active model: a saved model file or a version of the retrained forest."""
    latest_commit = Commits(spark, f"{model_dir}/current").latest()
    return latest_commit and files.read_text(spark, f"{latest_commit}/model.txt")


def retrain(
    raw: RawTables,
    old_features: DataFrame,
    saved_models: DataFrame,
    model_dir: str,
    model_file: str = DETECTOR_MODEL_FILE,
    trees: int = 100,
    depth: int = 20,
) -> DataFrame:
    """Fit a forest to old and new windows, holding out 20% of the new participants to compare it with the incumbent.

    Returns the holdout windows with both models' predictions. The combined feature table, the forest and a report are
    written to ``model_dir``. The forest is promoted (see :func:`get_current_model`) if its accuracy is strictly higher.
    """
    spark = old_features.sparkSession
    combined = Commits(spark, f"{model_dir}/features").add(
        lambda path: sinks.store(_combine_windows(raw, old_features), path)
    )
    combined = spark.read.parquet(combined)
    train_df = with_feature_array(combined.where("NOT held_out"), FEATURES).select(
        "window_id", "label", "features"
    )
    class_counts = dict(train_df.groupBy("label").count().collect())
    if len(class_counts) < 2:
        raise ValueError(
            f"the training windows must hold both labels, but have {class_counts}"
        )
    slot = ModelSlot(spark, model_dir, CHALLENGER)
    params = {"trees": trees, "depth": depth}
    with ForestTrainer(TrainOnlyData(train_df)) as trainer:
        forest = trainer.fit(params)
    card = slot.save(Card(params, None, list(FEATURES), windows="combined"), forest)

    holdout_df = with_feature_array(combined.where("held_out AND is_new"), FEATURES)
    join_keys = ["pid", "window_start"]
    incumbent = saved_models.where(col("model_file") == model_file)
    old_predictions = score_windows(holdout_df, incumbent).select(
        *join_keys, col("prediction").alias("old_prediction")
    )
    predictions = forest.transform(holdout_df).join(old_predictions, join_keys, "left")
    predictions = materialize(
        predictions.select(
            *join_keys,
            "label",
            "old_prediction",
            col("prediction").alias("new_prediction"),
        )
    )
    by_model = predictions.selectExpr(
        "label",
        "stack(2, 'old', old_prediction, 'new', new_prediction) AS (model, prediction)",
    )
    metrics = evaluate(by_model, ["model"])
    report = {
        "metrics": metrics.select("model", *METRICS),
        "confusion_matrices": unpivot_confusion_counts(metrics, ["model"]),
    }
    write_report(slot.reports, report)

    n_correct = {row.model: row.tn + row.tp for row in metrics.collect()}
    promoted = incumbent.isEmpty() or n_correct.get("new", 0) > n_correct.get("old", 0)
    if promoted or get_current_model(spark, model_dir) is None:
        model_name = f"{CHALLENGER}/versions/{card.version}" if promoted else model_file
        Commits(spark, f"{model_dir}/current").add(
            lambda path: files.write_text(spark, f"{path}/model.txt", model_name)
        )
    return predictions.withColumns(
        {
            "n_train": lit(sum(class_counts.values())).cast("bigint"),
            "promoted": lit(promoted),
        }
    )


def _combine_windows(raw: RawTables, old_features: DataFrame) -> DataFrame:
    """Union the usable old windows with all new ones, adding ``is_new`` and a per-participant ``held_out`` flag."""
    valid_samples = materialize(parse_valid_samples(raw.samples))
    readings = clean_readings(raw.reading_lines)
    grid = Grid.of(valid_samples)
    labelled = label_samples(
        valid_samples, filter_allowed_pids(readings, raw.pid_list), people=grid.anchors
    )
    new_windows = materialize(
        with_feature_array(
            with_window_id(extract_features(labelled, grid=grid)), FEATURES
        )
    )
    holdout_pids = split_group_holdout(new_windows.select("pid").distinct()).where(
        "side = 'test'"
    )
    old_windows = filter_usable_windows(
        with_window_id(old_features), FEATURES
    ).withColumn("is_new", lit(False))
    windows = old_windows.unionByName(
        new_windows.withColumn("is_new", lit(True)), allowMissingColumns=True
    )
    return windows.join(materialize(holdout_pids), "pid", "left").select(
        "window_id",
        "pid",
        "window_start",
        *[col("features")[i].alias(name) for i, name in enumerate(FEATURES)],
        "label",
        "is_new",
        isnotnull("side").alias("held_out"),
    )
