"""Timestamp arithmetic in integer microseconds, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    expr,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
)

MICROS = 1_000_000
MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def to_micros(seconds: float) -> int:
    micros = round(seconds * MICROS)
    if micros < 1:
        raise ValueError(
            f"a length of time must be at least a microsecond, not {seconds} seconds"
        )
    return micros


def time_bucket_index(time_col: str, seconds: float) -> Column:
    """Return the index of the epoch-aligned bucket of width ``seconds`` that contains ``time_col``."""
    micros = f"unix_micros(`{time_col}`)"
    width = to_micros(seconds)
    return expr(f"({micros} - pmod({micros}, {width})) div {width}")


def time_bucket_start(time_col: str, seconds: float) -> Column:
    """Round ``time_col`` down to a multiple of ``seconds`` since the epoch."""
    return timestamp_micros(time_bucket_index(time_col, seconds) * to_micros(seconds))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    return (unix_micros(end) - unix_micros(start)) / MICROS


def utc_hour(time_col: str) -> Column:
    return pmod(time_bucket_index(time_col, HOUR), lit(24)).cast("int")


def utc_date(time_col: str) -> Column:
    return date_from_unix_date(time_bucket_index(time_col, DAY).cast("int"))
