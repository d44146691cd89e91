"""Queries over raw and labelled samples: rejected rows, participant coverage and data profiling."""

from pyspark.sql import DataFrame, SparkSession

from swaymeter.jobs import preparation
from swaymeter.operators import cleaning, labelling, profiling, timeline
from swaymeter.plans import inputs
from swaymeter.sources.scratch import materialize, new_folder
from swaymeter.sources.tables import read_table
from swaymeter.study import AXES


def tac_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each TAC bracelet file's ingestion status, valid line count and rejected line counts by reason."""
    return cleaning.build_reading_file_report(read_table(spark, data_dir, "tac_raw"))


def quarantine_accel_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the raw samples that fail cleaning, storing them unchanged with a rejection reason for inspection."""
    raw_samples = inputs.load_raw_samples(spark, data_dir)
    pid_list = read_table(spark, data_dir, "pid_list")
    return preparation.quarantine(raw_samples, pid_list, new_folder(spark))


def align_and_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label samples through an as-of join with their alcohol readings and store the result per participant."""
    samples = materialize(inputs.samples(spark, data_dir))
    readings = materialize(inputs.readings(spark, data_dir))
    return preparation.align(samples, readings, new_folder(spark))


def explore_labeled_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of the labelled samples: data type, completeness, moments and exact quartiles."""
    return preparation.explore(
        materialize(inputs.labelled(spark, data_dir)), new_folder(spark)
    )


def first_labeled_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first five labelled samples, ordered by participant and time."""
    return profiling.preview(inputs.labelled(spark, data_dir))


def approx_sample_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the quartiles of the axes and TAC reading, overall and per class, avoiding a costly full sort."""
    return profiling.sketched_quartiles(
        inputs.labelled(spark, data_dir), [*AXES, "tac_reading"]
    )


def participant_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which participants have both motion and alcohol data, and why the others cannot be labelled."""
    pid_list = read_table(spark, data_dir, "pid_list")
    return labelling.compute_participant_coverage(
        inputs.samples(spark, data_dir), inputs.readings(spark, data_dir), pid_list
    )


def participant_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each participant's first and last sample times, which also help detect clock resets."""
    return profiling.key_spans(
        inputs.load_valid_samples(spark, data_dir),
        keys=inputs.load_allowed_pids(spark, data_dir),
    )


def label_staleness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the age of the readings used for each participant's labels. Labelling enforces no maximum age."""
    return labelling.compute_label_staleness(
        *inputs.load_samples_and_readings(spark, data_dir)
    )


def recording_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each phone's continuous recording sessions with their effective sampling rate and preceding gap."""
    sessions = timeline.sessionize(inputs.load_valid_samples(spark, data_dir))
    return cleaning.filter_allowed_pids(
        sessions, read_table(spark, data_dir, "pid_list")
    )


def intoxication_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each participant's episodes at or above the alcohol limit, with their peak reading and sample count."""
    return timeline.find_episodes(
        materialize(inputs.samples(spark, data_dir)), inputs.readings(spark, data_dir)
    )


def hourly_intoxication_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate intoxication and acceleration magnitude by hour of day."""
    return profiling.hourly_profile(inputs.labelled(spark, data_dir))
