"""Lenient parsing of raw text fields. Invalid values become null."""

from math import inf

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    floor,
    left,
    length,
    lit,
    nullif,
    regexp_replace,
    substring,
    timestamp_micros,
    trim,
    try_to_timestamp,
    unix_micros,
    when,
)

from swaymeter.functions.time import MICROS

# ASCII decimal text. Spark's cast alone would also accept "1d", "0x1p3", "NaN" and "Infinity".
DECIMAL_PATTERN = (
    r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)

# Timestamp format used in stage files, e.g. "2024-09-02 18:00:00", with up to nine fractional digits.
STAGE_TIMESTAMP_PATTERN = (
    r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,9})?\z"
)

# Strings that represent a missing value.
NULL_MARKERS = ("", "NaN", "nan", "NA", "N/A", "n/a", "NULL", "null")

# Epoch values above this threshold are interpreted as milliseconds instead of seconds.
EPOCH_MILLIS_THRESHOLD = 1e10

# 2262-01-01 UTC in epoch microseconds. Valid timestamps range from 1970 up to this bound.
MAX_EPOCH_MICROS = 9_214_646_400 * MICROS


def with_parsed(df: DataFrame, col_name: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated once per row, however often downstream expressions reference it.

    The single-element ``explode`` stops the optimizer from inlining the expression into every filter and branch.
    """
    return df.withColumn(col_name, explode(array(expr)))


def to_number(col_name: str) -> Column:
    """Parse a string column as a finite double, returning null if it is invalid."""
    number = when(
        col(col_name).rlike(DECIMAL_PATTERN), col(col_name).try_cast("double")
    )
    return nullif(nullif(number, lit(inf)), lit(-inf))


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp, rounded to the nearest microsecond."""
    return _from_epoch_micros(seconds * MICROS)


def from_epoch_mixed(epoch: Column) -> Column:
    """Convert an epoch value to a timestamp, inferring seconds or milliseconds from its magnitude."""
    return _from_epoch_micros(
        epoch * when(epoch > EPOCH_MILLIS_THRESHOLD, 1_000).otherwise(MICROS)
    )


def _from_epoch_micros(micros: Column) -> Column:
    floored = floor(micros)
    rounded = floored + (micros - floored >= 0.5).cast("int")
    return when(
        (micros > -0.5) & (micros < MAX_EPOCH_MICROS), timestamp_micros(rounded)
    )


def parse_time(text: Column | str, strict: bool = False) -> Column:
    """Parse a date or timestamp string to the nearest microsecond, assuming UTC if it has no time zone.

    If ``strict``, accept only the unambiguous ``STAGE_TIMESTAMP_PATTERN`` format.
    """
    trimmed = trim(text)
    is_stage_format = trimmed.rlike(STAGE_TIMESTAMP_PATTERN)
    # Fast path: this format has the seventh fractional digit at a fixed position, so no further regex is needed.
    stage_ts = _round_to_micros(
        concat(trimmed, lit("Z")), substring(trimmed, 27, 1) >= "5"
    )
    if strict:
        return when(is_stage_format & trimmed.between("1970", "2262"), stage_ts)
    padded = regexp_replace(trimmed, r"\A[\d-]+\z", "$0 00:00:00")
    padded = regexp_replace(padded, r"[ T]\d+:\d+\z", "$0:00")
    text_with_tz = when(
        padded.rlike(r"[ T][\d:.]+\z"), concat(padded, lit("Z"))
    ).otherwise(padded)
    return when(is_stage_format, stage_ts).otherwise(
        _round_to_micros(text_with_tz, trimmed.rlike(r"\.\d{6}[5-9]"))
    )


def _round_to_micros(text_with_tz: Column, round_up: Column) -> Column:
    """Parse a timestamp and add a microsecond if ``round_up``, since Spark truncates to six fractional digits."""
    return timestamp_micros(
        unix_micros(try_to_timestamp(text_with_tz)) + round_up.cast("int")
    )


def null_if_missing(col_name: str) -> Column:
    """Replace values listed in ``NULL_MARKERS`` with null."""
    return when(~col(col_name).isin(*NULL_MARKERS), col(col_name))


def key_from_file_name(col_name: str, suffix: str) -> Column:
    """Strip ``suffix`` from a file name, returning null if the suffix does not match."""
    return when(
        col(col_name).endswith(suffix), left(col_name, length(col_name) - len(suffix))
    )
