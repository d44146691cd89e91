"""Streaming jobs over raw motion samples, each paired with a function to access its output.

Uploads can arrive days late and must still be processed, which rules out watermarks. Instead of holding all
samples in streaming state, the jobs persist them and recompute only the periods affected by each micro-batch.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamWriter

from swaymeter.functions.time import MINUTE, time_bucket_start
from swaymeter.jobs.detection import (
    DETECTOR_MODEL_FILE,
    MINUTE_PREDICTIONS_SCHEMA,
    predict_per_minute,
)
from swaymeter.jobs.history import sample_history
from swaymeter.jobs.incremental import FeatureStore
from swaymeter.operators.cleaning import clean_samples
from swaymeter.operators.labelling import label_samples
from swaymeter.operators.partitioning import repartition_small_scan
from swaymeter.sources.live_tables import Periods, RangePartitionedTable
from swaymeter.sources.scratch import materialize
from swaymeter.sources.sinks import (
    PARTITION_COLUMN,
    partition_by_participant,
    read_by_participant,
)
from swaymeter.sources.tables import CLEAN_SAMPLES_SCHEMA, LABELLED_SAMPLES_SCHEMA
from swaymeter.streaming.arrivals import for_each_batch


def build_cleaning_job(
    raw_df: DataFrame, pids_df: DataFrame, output_dir: str
) -> DataStreamWriter:
    """Append cleaned samples to a Parquet table partitioned by participant."""
    return (
        partition_by_participant(clean_samples(raw_df, pids_df))
        .writeStream.format("parquet")
        .partitionBy(PARTITION_COLUMN)
        .options(
            path=f"{output_dir}/samples", checkpointLocation=f"{output_dir}/progress"
        )
    )


def read_clean_samples(spark: SparkSession, output_dir: str) -> DataFrame:
    return read_by_participant(spark, f"{output_dir}/samples", CLEAN_SAMPLES_SCHEMA)


def build_labelling_job(
    raw_df: DataFrame, pids_df: DataFrame, readings_df: DataFrame, output_dir: str
) -> DataStreamWriter:
    """Append labelled samples, matching each to a reading by event time rather than arrival time."""

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        samples_df = materialize(
            clean_samples(repartition_small_scan(batch_df), pids_df)
        )
        batch_readings_df = readings_df.join(
            samples_df.select("pid").distinct(), "pid", "left_semi"
        )
        labelled(batch_df.sparkSession, output_dir).append(
            batch_id, label_samples(samples_df, batch_readings_df)
        )

    return for_each_batch(raw_df, append_batch, output_dir)


def labelled(spark: SparkSession, output_dir: str) -> RangePartitionedTable:
    return RangePartitionedTable(
        spark, f"{output_dir}/labelled", LABELLED_SAMPLES_SCHEMA, "sample_time"
    )


def build_feature_job(
    raw_df: DataFrame, pids_df: DataFrame, readings_df: DataFrame, output_dir: str
) -> DataStreamWriter:
    """Maintain the labelled feature table. All readings must be available when the job first starts."""

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        store = FeatureStore(batch_df.sparkSession, output_dir)
        store.apply(
            batch_id,
            clean_samples(repartition_small_scan(batch_df), pids_df),
            None if batch_id else readings_df,
        )

    return for_each_batch(raw_df, merge_batch, output_dir)


def features(spark: SparkSession, output_dir: str) -> RangePartitionedTable:
    return FeatureStore(spark, output_dir).table


def build_detection_job(
    raw_df: DataFrame,
    pids_df: DataFrame,
    models_df: DataFrame,
    output_dir: str,
    model_file: str = DETECTOR_MODEL_FILE,
) -> DataStreamWriter:
    """Maintain a prediction per participant and minute, recomputing it when late samples for that minute arrive."""
    minute_start = time_bucket_start("sample_time", MINUTE)

    def update_predictions(batch_df: DataFrame, batch_id: int) -> None:
        history = sample_history(batch_df.sparkSession, output_dir)
        new_samples_df = history.append(
            batch_id, clean_samples(repartition_small_scan(batch_df), pids_df)
        )
        minutes_df = new_samples_df.select(
            "pid", minute_start.alias("start")
        ).withColumn("end", expr("start + INTERVAL 1 MINUTE"))
        affected_periods = Periods.of(minutes_df)
        predictions_df = predict_per_minute(
            history.during(affected_periods), models_df, model_file
        )
        get_detections_table(batch_df.sparkSession, output_dir).replace(
            batch_id, affected_periods, predictions_df
        )

    return for_each_batch(raw_df, update_predictions, output_dir)


def get_detections_table(spark: SparkSession, output_dir: str) -> RangePartitionedTable:
    return RangePartitionedTable(
        spark, f"{output_dir}/verdicts", MINUTE_PREDICTIONS_SCHEMA, "minute_start"
    )
