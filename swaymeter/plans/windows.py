"""Queries that group samples into time windows to build the feature table and its variants."""

from pyspark.sql import DataFrame, SparkSession

from swaymeter.jobs import preparation
from swaymeter.operators import features, labelling, profiling, windows
from swaymeter.operators.distributions import compute_feature_drift
from swaymeter.operators.feature_table import filter_usable_windows, with_feature_array
from swaymeter.operators.splits import split_holdout
from swaymeter.plans import inputs
from swaymeter.sources.scratch import new_folder
from swaymeter.study import FEATURES, MIN_WINDOW_SAMPLES, WINDOW_SECONDS

SWEEP_WINDOW_SECONDS = (5, 10, 30, 60)
SWEEP_THRESHOLDS = (0.02, 0.05, 0.08, 0.1, 0.15)


def extract_window_features(
    spark: SparkSession, data_dir: str, window_seconds: float = WINDOW_SECONDS
) -> DataFrame:
    """Build and save the feature table: 33 features and the majority label per participant and window."""
    labelled_df, grid = inputs.load_labelled_samples_with_grid(spark, data_dir)
    return preparation.build_features(
        labelled_df, new_folder(spark), window_seconds, grid
    )


def window_features_missing_axes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract features from each axis's non-null values, including samples with a missing axis."""
    valid_df, grid = inputs.load_valid_samples_with_grid(
        spark, data_dir, keep_partial=True
    )
    return features.extract_features(valid_df, grid=grid)


def rolling_window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract features over sliding windows with 50% overlap, for finer resolution and more training data."""
    labelled_df, grid = inputs.load_labelled_samples_with_grid(spark, data_dir)
    return features.extract_features(
        labelled_df, WINDOW_SECONDS, step=WINDOW_SECONDS / 2, grid=grid
    )


def window_size_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract features for several candidate window lengths in a single shuffle."""
    labelled_df, grid = inputs.load_labelled_samples_with_grid(spark, data_dir)
    return features.extract_features_by_length(labelled_df, SWEEP_WINDOW_SECONDS, grid)


def window_spectrum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the magnitude spectrum for each window and axis."""
    labelled_df, grid = inputs.load_labelled_samples_with_grid(spark, data_dir)
    return features.window_spectra(
        grid.cut(labelled_df), most_samples=grid.most_samples(WINDOW_SECONDS)
    )


def window_grid_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each participant's windows that are retained, have too few samples or are empty."""
    return windows.compute_grid_coverage(inputs.load_windowed_samples(spark, data_dir))


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sober/intoxicated class balance by sample count and by window count."""
    return profiling.class_balance(
        inputs.load_windowed_samples(spark, data_dir), MIN_WINDOW_SAMPLES
    )


def label_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class balance at each candidate alcohol threshold."""
    return labelling.sweep_label_thresholds(
        inputs.load_windowed_samples(spark, data_dir), SWEEP_THRESHOLDS
    )


def study_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by distribution drift between the models' training set and this study's windows."""
    baseline_df = split_holdout(
        filter_usable_windows(inputs.load_feature_table(spark, data_dir), FEATURES)
    ).where("side = 'train'")
    return compute_feature_drift(
        baseline_df,
        with_feature_array(inputs.build_study_features(spark, data_dir), FEATURES),
        FEATURES,
    )
