"""Time intervals: recording sessions, episodes over the alcohol limit, and detection outcomes per interval."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    max_by,
    shiftright,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from swaymeter.functions.labels import threshold_label
from swaymeter.functions.time import HOUR, seconds_between, time_bucket_index
from swaymeter.operators.asof import asof_join
from swaymeter.operators.labelling import with_latest_reading
from swaymeter.operators.ordering import with_running_aggregate
from swaymeter.sources.scratch import materialize
from swaymeter.study import ALCOHOL_LIMIT


def sessionize(samples: DataFrame, max_gap_seconds: float = 10) -> DataFrame:
    """Return one row per session in which a person's consecutive samples are at most ``max_gap_seconds`` apart.

    A session boundary cannot fall inside a time slot as wide as the maximum gap, so the samples are
    pre-aggregated to one row per slot, and only those rows are sorted.
    """
    slots_df = materialize(
        samples.groupBy(
            "pid", time_bucket_index("sample_time", max_gap_seconds).alias("slot")
        ).agg(
            F.min("sample_time").alias("first"),
            F.max("sample_time").alias("last"),
            count("*").alias("n_samples"),
            count_distinct("sample_time").alias("n_times"),
        )
    )
    window_args = {"keys": ["pid"], "order": ["slot"], "bucket": shiftright("slot", 14)}
    lagged_df = with_running_aggregate(
        slots_df, "previous", "max", col("last"), inclusive=False, **window_args
    )
    gap = seconds_between("previous", "first")
    is_start = gap.isNull() | (gap > max_gap_seconds)
    sessions_df = with_running_aggregate(
        materialize(lagged_df),
        "session_start",
        "max",
        when(is_start, col("first")),
        **window_args
    )
    return sessions_df.groupBy("pid", "session_start").agg(
        F.max("last").alias("session_end"),
        F.sum("n_samples").alias("n_samples"),
        F.sum("n_times").alias("n_times"),
        try_divide(
            F.sum("n_times") - 1, seconds_between("session_start", F.max("last"))
        ).alias("rate_hz"),
        F.max(when(is_start, gap)).alias("gap_seconds"),
    )


def _deduplicate_readings(readings: DataFrame) -> DataFrame:
    """Keep the reading with the highest ``line_no`` per person and timestamp, as later lines correct earlier ones."""
    latest_exprs = max_by("tac_reading", "line_no").alias("tac_reading"), F.max(
        "line_no"
    ).alias("line_no")
    return materialize(readings.groupBy("pid", "reading_time").agg(*latest_exprs))


def find_episodes(
    samples: DataFrame, readings: DataFrame, limit: float = ALCOHOL_LIMIT
) -> DataFrame:
    """Return one row per run of a person's readings at or above ``limit``, with the number of samples it labels.

    Readings belong to the same episode if and only if they share the same next reading below the limit.
    """
    deduplicated_df = _deduplicate_readings(readings)
    is_over_limit = col("tac_reading") >= limit
    with_end_df = with_running_aggregate(
        deduplicated_df,
        "episode_end",
        "min",
        when(~is_over_limit, col("reading_time")),
        keys=["pid"],
        order=[desc("reading_time")],
        bucket=-time_bucket_index("reading_time", HOUR),
    )
    sample_counts_df = (
        with_latest_reading(samples, deduplicated_df)
        .where(is_over_limit)
        .groupBy("pid", "reading_time")
        .count()
    )
    return (
        with_end_df.where(is_over_limit)
        .join(sample_counts_df, ["pid", "reading_time"], "left")
        .groupBy("pid", "episode_end")
        .agg(
            F.min("reading_time").alias("episode_start"),
            count("*").alias("n_readings"),
            F.max("tac_reading").alias("peak_reading"),
            zeroifnull(F.sum("count")).alias("n_samples"),
        )
        .select(
            "pid",
            "episode_start",
            "episode_end",
            "n_readings",
            "peak_reading",
            "n_samples",
        )
    )


def build_label_intervals(
    readings: DataFrame, limit: float = ALCOHOL_LIMIT
) -> DataFrame:
    """Return one interval per run of a person's readings with the same ``label``.

    Each interval ends where the next one starts; the last has a null end.
    """
    labelled_df = _deduplicate_readings(readings).select(
        "pid",
        col("reading_time").alias("stretch_start"),
        threshold_label(limit=limit).alias("label"),
    )
    start = col("stretch_start")
    hour = time_bucket_index("stretch_start", HOUR)
    window_args = {"keys": ["pid"], "inclusive": False}
    lagged_df = with_running_aggregate(
        labelled_df,
        "previous",
        "max",
        struct(start, "label"),
        order=[start],
        bucket=hour,
        **window_args
    )
    starts_df = materialize(
        lagged_df.where("NOT (previous.label <=> label)").drop("previous")
    )
    intervals_df = with_running_aggregate(
        starts_df,
        "stretch_end",
        "min",
        start,
        order=[start.desc()],
        bucket=-hour,
        **window_args
    )
    return materialize(
        intervals_df.select("pid", "stretch_start", "stretch_end", "label")
    )


def compute_detection_outcomes(
    intervals: DataFrame, predictions: DataFrame
) -> DataFrame:
    """Count the total and flagged windows starting in each interval, and add the detection delay and ``outcome``."""
    is_flagged = col("prediction") == 1
    stats_df = (
        asof_join(
            predictions,
            intervals.select("pid", "stretch_start"),
            "pid",
            "window_start",
            "stretch_start",
        )
        .groupBy("pid", "stretch_start")
        .agg(
            count("*").alias("n_windows"),
            count_if(is_flagged).alias("n_flagged"),
            seconds_between(
                "stretch_start", F.min(when(is_flagged, col("window_start")))
            ).alias("delay_seconds"),
        )
    )
    has_alarm = col("n_flagged") > 0
    outcome = (
        when(col("n_windows") == 0, "unobserved")
        .when(col("label") == 1, when(has_alarm, "detected").otherwise("missed"))
        .otherwise(when(has_alarm, "false_alarm").otherwise("quiet"))
    )
    joined_df = intervals.join(stats_df, ["pid", "stretch_start"], "left").fillna(
        0, ["n_windows", "n_flagged"]
    )
    return joined_df.withColumn("outcome", outcome)
