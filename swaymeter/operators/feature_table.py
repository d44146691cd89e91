"""Assemble, validate and profile the feature table used as model input."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    col,
    count,
    covar_pop,
    explode,
    expr,
    greatest,
    lit,
    size,
    stddev_pop,
    stddev_samp,
    try_divide,
    when,
    xxhash64,
)

from swaymeter.functions.labels import is_binary_label
from swaymeter.functions.numeric import all_finite, finite_or_null
from swaymeter.sources.scratch import materialize
from swaymeter.study import AXES

NON_FEATURE_COLUMNS = ("window_id", "pid", "window_start", "n_samples", "label")

# Maximum discrepancy between related statistics before a window is flagged as inconsistent.
CONSISTENCY_TOLERANCE = 0.001


def get_feature_names(
    windows: DataFrame, exclude: Sequence[str] = NON_FEATURE_COLUMNS
) -> list[str]:
    """Return the feature column names (all columns not in ``exclude``) in schema order."""
    return [name for name in windows.columns if name not in exclude]


def with_window_id(windows: DataFrame) -> DataFrame:
    """Add ``window_id`` if missing, by hashing ``pid`` and ``window_start``, or all columns if either is absent."""
    if "window_id" in windows.columns:
        return windows
    key_columns = (
        ["pid", "window_start"]
        if {"pid", "window_start"} <= set(windows.columns)
        else windows.columns
    )
    return windows.select(xxhash64(*key_columns).alias("window_id"), "*")


def assemble_features(windows: DataFrame) -> DataFrame:
    """Assemble all features into a ``features`` array and flag whether each window is ``usable`` for training."""
    feature_names = get_feature_names(windows)
    features = array(*map(finite_or_null, feature_names))
    return (
        windows.select(
            *[name for name in NON_FEATURE_COLUMNS if name in windows.columns],
            features.alias("features"),
        )
        .withColumn("n_missing", len(feature_names) - size(array_compact("features")))
        .withColumn("usable", (col("n_missing") == 0) & is_binary_label("label"))
    )


def with_feature_array(windows: DataFrame, feature_names: Sequence[str]) -> DataFrame:
    """Replace the feature columns with a ``features`` array built from ``feature_names``."""
    features_expr = (
        f"array({', '.join(f'double(`{name}`)' for name in feature_names)}) AS features"
    )
    return windows.selectExpr(
        *[name for name in NON_FEATURE_COLUMNS if name in windows.columns],
        features_expr,
    )


def filter_complete_windows(
    windows: DataFrame, feature_names: Sequence[str] | None = None
) -> DataFrame:
    """Keep windows whose features are all finite, and assemble their ``features`` array."""
    feature_names = feature_names or get_feature_names(windows)
    return with_feature_array(windows.where(all_finite(*feature_names)), feature_names)


def filter_usable_windows(
    windows: DataFrame, feature_names: Sequence[str] | None = None
) -> DataFrame:
    """Keep complete windows that also have a label of 0 or 1."""
    return filter_complete_windows(
        windows.where(is_binary_label("label")), feature_names
    )


def validate_windows(windows: DataFrame, axes: Sequence[str] = AXES) -> DataFrame:
    """Return one row per window and ``problem``: bad_label, incomplete, repeated or inconsistent."""
    duplicates = materialize(
        windows.groupBy("pid", "window_start")
        .agg(F.min("window_id").alias("first_id"), count("*").alias("copies"))
        .where("copies > 1")
    )
    discrepancies = [
        expr(template.format(axis))
        for axis in axes
        for template in (
            "{0}_min - {0}_median",
            "{0}_median - {0}_max",
            "abs({0}_range - ({0}_max - {0}_min))",
            "abs({0}_var - {0}_std * {0}_std)",
        )
    ]
    is_complete = col("complete")
    problems = array(
        when(~is_binary_label("label"), "bad_label"),
        when(~is_complete, "incomplete"),
        when(col("window_id") > col("first_id"), "repeated"),
        when(
            is_complete & (greatest(*discrepancies) > CONSISTENCY_TOLERANCE),
            "inconsistent",
        ),
    )
    return (
        windows.withColumn("complete", all_finite(*get_feature_names(windows)))
        .join(duplicates, ["pid", "window_start"], "left")
        .select("window_id", explode(problems).alias("problem"), "pid")
        .where(col("problem").isNotNull())
    )


def profile_features_by_class(windows: DataFrame) -> DataFrame:
    """Compute each feature's per-class count, mean and standard deviation, and its correlation with the label."""
    feature_names = get_feature_names(windows)
    values = (
        windows.where(is_binary_label("label"))
        .select("label", *[finite_or_null(name).alias(name) for name in feature_names])
        .unpivot("label", feature_names, "feature", "value")
    )
    # Add a placeholder row per feature so that features with no valid windows still appear in the output.
    placeholders = windows.sparkSession.range(1).select(
        explode(lit(feature_names)).alias("feature")
    )
    value = col("value")
    label = when(col("value").isNotNull(), col("label"))
    moments = [
        agg_func(when(label == cls, value)).alias(f"{statistic}_{name}")
        for cls, name in enumerate(("sober", "intoxicated"))
        for statistic, agg_func in (("n", count), ("mean", avg), ("std", stddev_samp))
    ]
    both_vary = (F.min(value) < F.max(value)) & (F.min(label) < F.max(label))
    correlation = try_divide(
        covar_pop(value, label), stddev_pop(value) * stddev_pop(label)
    )
    return (
        values.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("feature")
        .agg(*moments, when(both_vary, correlation).alias("correlation"))
    )
