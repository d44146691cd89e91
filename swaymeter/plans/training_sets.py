"""Queries that prepare the feature table for training: validation, splits, folds, scaling and class weights."""

from pyspark.sql import DataFrame, SparkSession

from swaymeter.learning.data import split_windows
from swaymeter.operators import splits
from swaymeter.operators.feature_table import (
    profile_features_by_class,
    get_feature_names,
    filter_usable_windows,
    validate_windows,
)
from swaymeter.operators.scaling import Standardizer, StandardizerModel
from swaymeter.plans.inputs import load_feature_table
from swaymeter.sources.scratch import new_folder


def _load_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        split_windows(load_feature_table(spark, data_dir))
        .where("side = 'train'")
        .select("window_id", "label")
    )


def validate_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unlabelled, incomplete, duplicate and inconsistent windows, with one row per validation error."""
    return validate_windows(load_feature_table(spark, data_dir))


def feature_class_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each feature's summary statistics between sober and intoxicated windows."""
    return profile_features_by_class(load_feature_table(spark, data_dir))


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deterministic 80/20 train/test split of usable windows shared by all models."""
    return split_windows(load_feature_table(spark, data_dir)).select(
        "window_id", "label", "side"
    )


def participant_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split 80/20 by participant so that models are tested on unseen participants."""
    windows_df = filter_usable_windows(load_feature_table(spark, data_dir))
    return splits.split_group_holdout(windows_df).select(
        "window_id", "pid", "label", "side"
    )


def approx_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an approximate 80/20 train/test split whose assignments stay stable as the table grows."""
    return splits.split_stable_holdout(
        filter_usable_windows(load_feature_table(spark, data_dir))
    ).select("window_id", "label", "side")


def shuffled_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the training windows to five shuffled folds of equal size."""
    return splits.with_folds(_load_training_set(spark, data_dir))


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the training windows to five folds, stratified by label."""
    return splits.with_folds(_load_training_set(spark, data_dir), within=["label"])


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight the training windows so that both classes have the same total weight."""
    return splits.with_balanced_weights(_load_training_set(spark, data_dir))


def standardize_features(
    spark: SparkSession, data_dir: str, scaler_path: str | None = None
) -> DataFrame:
    """Fit a scaler on the training set only, save it, and return z-scores for the training and test sets."""
    features_df = load_feature_table(spark, data_dir)
    scaler_path = scaler_path or new_folder(spark)
    windows_df = split_windows(features_df)
    Standardizer().fit(windows_df.where("side = 'train'")).save(scaler_path)
    feature_exprs = [
        f"features[{index}] AS `{name}`"
        for index, name in enumerate(get_feature_names(features_df))
    ]
    return (
        StandardizerModel.load(scaler_path)
        .transform(windows_df)
        .selectExpr("window_id", "side", "label", *feature_exprs)
    )
