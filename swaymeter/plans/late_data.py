"""Queries that replay the study in two batches to show how late-arriving data changes stored results."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from swaymeter.jobs.incremental import FeatureStore, LabelStore
from swaymeter.operators.cleaning import clean_readings, clean_samples_by_hour
from swaymeter.operators.partitioning import repartition_small_scan
from swaymeter.plans import inputs
from swaymeter.sources.scratch import new_folder
from swaymeter.sources.tables import read_table

# Rows received before this timestamp form the first batch; the rest form the second.
CUTOFF = datetime(2024, 9, 16, tzinfo=UTC)


def _split_by_arrival_time(
    spark: SparkSession, data_dir: str, table_name: str, cutoff: datetime
) -> list[DataFrame]:
    df = read_table(spark, data_dir, table_name)
    is_before_cutoff = col("received_at") < cutoff
    return [df.where(is_before_cutoff), df.where(~is_before_cutoff)]


def upsert_window_features(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Upsert both batches and return the feature table with each window's merge action from the second batch."""
    store = FeatureStore(spark, new_folder(spark))
    pid_list = read_table(spark, data_dir, "pid_list")
    sample_batches, reading_batches = (
        _split_by_arrival_time(spark, data_dir, name, cutoff)
        for name in ("accel_raw", "tac_raw")
    )
    for batch_id in (0, 1):
        cleaned_samples = clean_samples_by_hour(
            repartition_small_scan(sample_batches[batch_id]), pid_list
        )
        store.apply(
            batch_id, cleaned_samples, clean_readings(reading_batches[batch_id])
        )
    return store.read_with_actions(delivery=1)


def relabel_after_late_readings(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Return the stored samples whose reading is inserted or updated by the second batch."""
    samples = clean_samples_by_hour(
        inputs.load_raw_samples(spark, data_dir),
        read_table(spark, data_dir, "pid_list"),
    )
    store = LabelStore(samples, new_folder(spark))
    initial_readings, late_readings = _split_by_arrival_time(
        spark, data_dir, "tac_raw", cutoff
    )
    store.apply(0, clean_readings(initial_readings))
    return store.apply(1, clean_readings(late_readings))
