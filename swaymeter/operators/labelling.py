"""Label motion samples from the bracelet readings, and audit those labels."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from swaymeter.functions.labels import threshold_label
from swaymeter.functions.time import HOUR, seconds_between
from swaymeter.operators.asof import asof_join
from swaymeter.operators.cleaning import get_allowed_pids
from swaymeter.study import ALCOHOL_LIMIT, MIN_WINDOW_SAMPLES


def with_latest_reading(
    samples: DataFrame,
    readings: DataFrame,
    people: DataFrame | None = None,
    keep_unmatched_pids: bool = False,
    census: DataFrame | None = None,
) -> DataFrame:
    """As-of join each sample to the latest ``reading_time`` and ``tac_reading``, regardless of age.

    Ties on timestamp are resolved by the highest ``line_no``. Participants with no readings are dropped
    unless ``keep_unmatched_pids`` is set. ``people``, a table with one row per pid, filters the participants
    and adds its columns. ``census`` is an optional precomputed ``count_rows_by_slot`` result for the samples.
    """
    join_options = {
        "left_on": "sample_time",
        "right_on": "reading_time",
        "tie_break": "line_no",
    }
    matched = asof_join(
        samples,
        readings,
        "pid",
        **join_options,
        require_key=not keep_unmatched_pids,
        keys=people,
        census=census,
    )
    return matched.drop("line_no")


def label_samples(
    samples: DataFrame,
    readings: DataFrame,
    limit: float = ALCOHOL_LIMIT,
    people: DataFrame | None = None,
    census: DataFrame | None = None,
) -> DataFrame:
    """Add the latest ``tac_reading`` and its ``label``, which is 0 before a participant's first reading."""
    matched = with_latest_reading(samples, readings, people, census=census).drop(
        "reading_time"
    )
    return matched.withColumn("label", threshold_label("tac_reading", limit))


def find_skipped_participants(census: DataFrame, readings: DataFrame) -> DataFrame:
    """Return sample counts for participants who cannot be labelled because they have no readings.

    ``census`` is the ``count_rows_by_slot`` result for the samples.
    """
    counts = census.groupBy("pid").agg(F.sum("n_rows").alias("n_samples"))
    return counts.join(readings.select("pid").distinct(), "pid", "left_anti")


def compute_participant_coverage(
    samples: DataFrame, readings: DataFrame, pid_list: DataFrame
) -> DataFrame:
    """Count samples and readings per participant, with a ``status`` showing whether they can be aligned or why not."""
    combined = (
        samples.select("pid", lit("sample").alias("kind"))
        .union(readings.select("pid", lit("reading")))
        .union(get_allowed_pids(pid_list).select("pid", lit("admission")))
    )
    n_samples = count_if(col("kind") == "sample")
    n_readings = count_if(col("kind") == "reading")
    status = (
        when(count_if(col("kind") == "admission") == 0, "unlisted")
        .when(n_samples == 0, "no_samples")
        .when(n_readings == 0, "no_readings")
        .otherwise("aligned")
    )
    return combined.groupBy("pid").agg(
        n_samples.alias("n_samples"),
        n_readings.alias("n_readings"),
        status.alias("status"),
    )


def compute_label_staleness(
    samples: DataFrame, readings: DataFrame, stale_seconds: float = HOUR
) -> DataFrame:
    """Summarize the age of the readings used to label each participant's samples."""
    age = seconds_between("reading_time", "sample_time")
    return (
        with_latest_reading(samples, readings)
        .groupBy("pid")
        .agg(
            count("*").alias("n_samples"),
            count_if(age.isNull()).alias("n_unmatched"),
            count_if(age > stale_seconds).alias("n_stale"),
            avg(age).alias("mean_age_seconds"),
            F.max(age).alias("max_age_seconds"),
        )
    )


def sweep_label_thresholds(windowed: DataFrame, limits: Sequence[float]) -> DataFrame:
    """Count positive samples and windows for each alcohol limit in a single pass."""
    positive_counts = [
        F.sum(threshold_label(limit=limit)).alias(f"positive_{index}")
        for index, limit in enumerate(limits)
    ]
    windows = windowed.groupBy("pid", "window_start").agg(
        count("*").alias("n"), *positive_counts
    )
    n = col("n")
    has_min_samples = n >= MIN_WINDOW_SAMPLES

    def build_totals(index: int, limit: float):
        n_positive = col(f"positive_{index}")
        return struct(
            lit(float(limit)).alias("threshold"),
            zeroifnull(F.sum(n)).alias("n_samples"),
            zeroifnull(F.sum(n_positive)).alias("n_positive_samples"),
            count_if(has_min_samples).alias("n_windows"),
            count_if(has_min_samples & (2 * n_positive > n)).alias(
                "n_positive_windows"
            ),
            count_if(has_min_samples & (n_positive > 0) & (n_positive < n)).alias(
                "n_mixed_windows"
            ),
        )

    totals = windows.agg(
        array(
            *[build_totals(index, limit) for index, limit in enumerate(limits)]
        ).alias("limits")
    )
    return totals.select(inline("limits"))
