"""Detect intoxication from motion data using a saved model, without bracelet readings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from swaymeter.functions.time import MINUTE, time_bucket_start
from swaymeter.learning.saved import score_windows
from swaymeter.learning.store import ModelSlot
from swaymeter.operators.cleaning import (
    get_allowed_pids,
    clean_readings,
    parse_valid_samples,
)
from swaymeter.operators.feature_table import (
    filter_complete_windows,
    with_feature_array,
    with_window_id,
)
from swaymeter.operators.features import extract_features, window_features
from swaymeter.operators.timeline import (
    compute_detection_outcomes,
    build_label_intervals,
)
from swaymeter.operators.windows import Grid
from swaymeter.sources.scratch import materialize
from swaymeter.sources.sinks import store
from swaymeter.sources.tables import RawTables
from swaymeter.study import FEATURES, WINDOW_SECONDS

DETECTOR_MODEL_FILE = "forest.pkl"
MINUTE_PREDICTIONS_SCHEMA = "pid string, minute_start timestamp, n_windows bigint, n_intoxicated bigint, mean_score double, prediction int"


def predict(features: DataFrame, model_slot: ModelSlot, output_dir: str) -> DataFrame:
    """Score every complete window in a feature table with a saved model and write the predictions."""
    model = model_slot.load()
    windows = filter_complete_windows(
        with_window_id(features), model_slot.card().features
    )
    return store(model.transform(windows).drop("features"), f"{output_dir}/predictions")


def _score_with_saved_model(
    windows: DataFrame, saved_models: DataFrame, model_file: str
) -> DataFrame:
    model = saved_models.where(col("model_file") == model_file)
    return score_windows(with_feature_array(windows, FEATURES), model).drop(
        "model_file"
    )


def detect(
    samples: DataFrame,
    saved_models: DataFrame,
    output_dir: str,
    model_file: str = DETECTOR_MODEL_FILE,
    grid: Grid | None = None,
) -> DataFrame:
    """Write a ``score`` and ``prediction`` per window of clean samples. The output is empty if the model is missing."""
    return store(
        _score_with_saved_model(
            extract_features(samples, grid=grid), saved_models, model_file
        ),
        f"{output_dir}/predictions",
    )


def evaluate_against_bracelets(
    raw: RawTables,
    saved_models: DataFrame,
    output_dir: str,
    model_file: str = DETECTOR_MODEL_FILE,
) -> DataFrame:
    """Run the detector on raw data and write a report of detected episodes, detection latency and false alarms."""
    valid_samples = materialize(parse_valid_samples(raw.samples))
    predictions = detect(
        valid_samples,
        saved_models,
        output_dir,
        model_file,
        Grid.of(valid_samples).among(get_allowed_pids(raw.pid_list)),
    )
    outcomes = compute_detection_outcomes(
        build_label_intervals(clean_readings(raw.reading_lines)), predictions
    )
    return store(outcomes, f"{output_dir}/episode_report", "csv")


def predict_per_minute(
    samples: DataFrame, saved_models: DataFrame, model_file: str = DETECTOR_MODEL_FILE
) -> DataFrame:
    """Return one prediction per participant and minute, by majority vote over that minute's windows.

    Windows are clock-aligned, so each prediction depends only on the samples from that minute.
    """
    windows = window_features(
        samples.withColumn(
            "window_start", time_bucket_start("sample_time", WINDOW_SECONDS)
        )
    )
    return (
        _score_with_saved_model(windows, saved_models, model_file)
        .groupBy("pid", time_bucket_start("window_start", MINUTE).alias("minute_start"))
        .agg(
            count("*").alias("n_windows"),
            F.sum("prediction").alias("n_intoxicated"),
            avg("score").alias("mean_score"),
            (2 * F.sum("prediction") > count("*")).cast("int").alias("prediction"),
        )
    )
