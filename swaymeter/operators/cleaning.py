"""Parse and validate raw samples and readings, and report on rejected rows."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    lit,
    struct,
    when,
)

from swaymeter.functions.parsing import (
    from_epoch_mixed,
    from_epoch_seconds,
    key_from_file_name,
    to_number,
    null_if_missing,
)
from swaymeter.functions.time import HOUR, time_bucket_index
from swaymeter.sources.scratch import materialize
from swaymeter.study import AXES, READING_FILE_SUFFIX


def _with_parsed_numbers(raw: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Add a ``number`` struct column with the parsed value of each string field.

    The single-element ``explode`` prevents the optimizer from inlining the parsing into every filter.
    """
    numbers = struct(*[to_number(field).alias(field) for field in fields])
    return raw.withColumn("number", explode(array(numbers)))


def _all_zero(axes: Sequence[str]) -> Column:
    return reduce(and_, [col("number")[axis].eqNullSafe(0.0) for axis in axes])


def _all_present(axes: Sequence[str]) -> Column:
    return reduce(and_, [col("number")[axis].isNotNull() for axis in axes])


def get_allowed_pids(pid_list: DataFrame) -> DataFrame:
    """Return the non-empty pids in the allowlist, without deduplicating."""
    return pid_list.where(col("pid") != "").select("pid")


def filter_allowed_pids(df: DataFrame, pid_list: DataFrame) -> DataFrame:
    """Keep rows whose pid exactly matches an allowlist entry."""
    return df.join(get_allowed_pids(pid_list), "pid", "left_semi")


def parse_valid_samples(
    raw: DataFrame,
    axes: Sequence[str] = AXES,
    *,
    keep_partial: bool = False,
    convert_time: bool = True,
) -> DataFrame:
    """Parse raw samples, dropping those with an invalid timestamp or all-zero axes. Duplicates are kept.

    Samples with a missing axis are dropped unless ``keep_partial`` is set. If ``convert_time`` is
    False, the timestamp remains the raw string sent by the phone and its format is not validated.
    """
    time = (
        from_epoch_mixed(col("number.sample_time"))
        if convert_time
        else null_if_missing("sample_time")
    )
    is_valid = time.isNotNull() & ~_all_zero(axes)
    return (
        _with_parsed_numbers(raw, ["sample_time", *axes])
        .where(is_valid if keep_partial else is_valid & _all_present(axes))
        .select(
            "pid",
            time.alias("sample_time"),
            *[col("number")[axis].alias(axis) for axis in axes],
        )
    )


def clean_samples(
    raw: DataFrame, pid_list: DataFrame, axes: Sequence[str] = AXES, **options: bool
) -> DataFrame:
    """Apply :func:`parse_valid_samples` and keep allowlisted participants. Supports streaming DataFrames."""
    return filter_allowed_pids(parse_valid_samples(raw, axes, **options), pid_list)


def clean_samples_by_hour(raw: DataFrame, pid_list: DataFrame) -> DataFrame:
    """Like :func:`clean_samples`, but join on pid and hour to spread skewed pids across tasks."""
    samples = materialize(parse_valid_samples(raw)).withColumn(
        "_hour", time_bucket_index("sample_time", HOUR)
    )
    allowed_keys = materialize(
        filter_allowed_pids(
            materialize(samples.select("pid", "_hour").distinct()), pid_list
        )
    )
    return samples.join(allowed_keys, ["pid", "_hour"], "left_semi").drop("_hour")


def get_rejected_samples(
    raw: DataFrame, pid_list: DataFrame, axes: Sequence[str] = AXES
) -> DataFrame:
    """Return the raw rows that :func:`clean_samples` drops, unchanged, with the first matching ``reason``."""
    allowed_pids = materialize(
        get_allowed_pids(pid_list).distinct().withColumn("admitted", lit(True))
    )
    reason = (
        when(_all_zero(axes), "all_zero")
        .when(col("admitted").isNull(), "unlisted_pid")
        .when(from_epoch_mixed(col("number.sample_time")).isNull(), "bad_time")
        .when(~_all_present(axes), "bad_axis")
    )
    parsed = _with_parsed_numbers(
        raw.join(allowed_pids, "pid", "left"), ["sample_time", *axes]
    )
    return parsed.select(*raw.columns, reason.alias("reason")).where(
        col("reason").isNotNull()
    )


def _validate_readings(
    lines: DataFrame, suffix: str, convert_time: bool = True
) -> DataFrame:
    """Parse bracelet file lines and add a validation ``outcome``. The pid is null for non-bracelet files."""
    time = (
        from_epoch_seconds(col("number.reading_time"))
        if convert_time
        else null_if_missing("reading_time")
    )
    parsed = _with_parsed_numbers(lines, ["reading_time", "tac_reading"]).select(
        "file_name",
        "line_no",
        key_from_file_name("file_name", suffix).alias("pid"),
        time.alias("reading_time"),
        "number.tac_reading",
    )
    outcome = (
        when(col("reading_time").isNull() & lit(convert_time), "bad_time")
        .when(col("tac_reading").isNull(), "bad_value")
        .when(col("tac_reading") < 0, "negative")
        .otherwise("kept")
    )
    return parsed.withColumn("outcome", outcome)


def clean_readings(
    lines: DataFrame, suffix: str = READING_FILE_SUFFIX, *, convert_time: bool = True
) -> DataFrame:
    """Parse bracelet file lines and keep those with a valid timestamp and a non-negative reading.

    The pid is the file name without ``suffix``. ``line_no`` is kept as a tiebreaker, because a later line
    supersedes an earlier one with the same timestamp. If ``convert_time`` is False, the timestamp remains
    a string and may be null. Supports streaming DataFrames.
    """
    validated = _validate_readings(lines, suffix, convert_time)
    return validated.where("pid IS NOT NULL AND outcome = 'kept'").select(
        "pid", "reading_time", "tac_reading", "line_no"
    )


def build_reading_file_report(
    lines: DataFrame, suffix: str = READING_FILE_SUFFIX
) -> DataFrame:
    """Report each bracelet file's ingestion status and line counts by validation outcome."""
    outcomes = ("bad_time", "bad_value", "negative", "kept")
    has_pid = col("pid").isNotNull()
    counts = [
        when(has_pid, count_if(col("outcome") == name)).alias(f"n_{name}")
        for name in outcomes
    ]
    report = (
        _validate_readings(lines, suffix)
        .groupBy("file_name", "pid")
        .agg(count("*").alias("n_lines"), *counts)
    )
    status = (
        when(~has_pid, "ignored").when(col("n_kept") > 0, "read").otherwise("empty")
    )
    return report.select(
        "file_name", "pid", status.alias("status"), *report.columns[2:]
    )
