"""Loaders for shared query inputs, read from a directory of study tables."""

from pyspark.sql import DataFrame, SparkSession

from swaymeter.operators import cleaning
from swaymeter.operators.features import extract_features
from swaymeter.operators.labelling import label_samples
from swaymeter.operators.partitioning import repartition_small_scan
from swaymeter.operators.windows import Grid
from swaymeter.sources.scratch import materialize
from swaymeter.sources.tables import RawTables, read_table


def load_raw_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(read_table(spark, data_dir, "accel_raw"))


def load_allowed_pids(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.get_allowed_pids(read_table(spark, data_dir, "pid_list"))


def load_valid_samples(
    spark: SparkSession, data_dir: str, keep_partial: bool = False
) -> DataFrame:
    """Load all valid samples. The allowlist is much cheaper to apply after aggregating by participant."""
    return cleaning.parse_valid_samples(
        load_raw_samples(spark, data_dir), keep_partial=keep_partial
    )


def load_valid_samples_with_grid(
    spark: SparkSession, data_dir: str, keep_partial: bool = False
) -> tuple[DataFrame, Grid]:
    """Return materialized valid samples and a window grid restricted to allowlisted participants."""
    valid_samples = materialize(load_valid_samples(spark, data_dir, keep_partial))
    return valid_samples, Grid.of(valid_samples).among(
        load_allowed_pids(spark, data_dir)
    )


def samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cleaned samples. Materialize the result before reusing it to avoid parsing the raw text twice."""
    return cleaning.clean_samples(
        load_raw_samples(spark, data_dir), read_table(spark, data_dir, "pid_list")
    )


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_readings(read_table(spark, data_dir, "tac_raw"))


def load_samples_and_readings(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return materialized samples and the readings to join them with.

    That join drops participants without readings, so the allowlist is applied only to the
    readings. This avoids an extra join on the much larger samples table.
    """
    allowed_readings = cleaning.filter_allowed_pids(
        readings(spark, data_dir), read_table(spark, data_dir, "pid_list")
    )
    return materialize(load_valid_samples(spark, data_dir)), allowed_readings


def labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return label_samples(*load_samples_and_readings(spark, data_dir))


def load_labelled_samples_with_grid(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Grid]:
    """Return the labelled samples and their window grid.

    Labelling keeps all or none of a participant's samples, so anchors can be computed first and added in the same join.
    """
    valid_samples, allowed_readings = load_samples_and_readings(spark, data_dir)
    grid = Grid.of(valid_samples)
    return label_samples(valid_samples, allowed_readings, people=grid.anchors), grid


def load_windowed_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the labelled samples and assign each its ``window_start``."""
    labelled_samples, grid = load_labelled_samples_with_grid(spark, data_dir)
    return grid.cut(labelled_samples)


def build_study_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the labelled feature table for the current study."""
    labelled_samples, grid = load_labelled_samples_with_grid(spark, data_dir)
    return extract_features(labelled_samples, grid=grid)


def load_raw_tables(spark: SparkSession, data_dir: str) -> RawTables:
    other_tables = (
        read_table(spark, data_dir, name) for name in ("tac_raw", "pid_list")
    )
    return RawTables(load_raw_samples(spark, data_dir), *other_tables)


def load_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "training_windows")
