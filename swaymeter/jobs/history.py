"""Cleaned samples and readings, stored per batch so that any past time range can be reread cheaply."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    timestamp_micros,
    when,
)

from swaymeter.functions.time import HOUR, MINUTE, time_bucket_index
from swaymeter.sources.live_tables import RangePartitionedTable
from swaymeter.sources.tables import CLEAN_READINGS_SCHEMA, CLEAN_SAMPLES_SCHEMA

HOURLY_SPANS_SCHEMA = (
    "pid string, first timestamp, last timestamp, fullest_minute bigint, batch bigint"
)


def sample_history(spark: SparkSession, folder: str) -> RangePartitionedTable:
    return RangePartitionedTable(
        spark, f"{folder}/samples", CLEAN_SAMPLES_SCHEMA, "sample_time"
    )


def with_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
    return df.withColumn("batch", lit(batch_id).cast("bigint"))


class IngestionLog:
    """Stores all readings, plus the time span of the samples per batch, participant and hour.

    Both tables are tiny relative to the samples, and identify the periods a batch can affect without a sample scan.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._hours = RangePartitionedTable(
            spark, f"{folder}/hours", HOURLY_SPANS_SCHEMA, "first", by_person=True
        )
        schema = f"{CLEAN_READINGS_SCHEMA}, batch bigint"
        self._readings = RangePartitionedTable(
            spark, f"{folder}/readings", schema, "reading_time", by_person=True
        )

    def add_samples(self, batch_id: int, samples: DataFrame) -> None:
        minute_spans = samples.groupBy(
            "pid", time_bucket_index("sample_time", MINUTE)
        ).agg(
            F.min("sample_time").alias("first"),
            F.max("sample_time").alias("last"),
            count("*").alias("n"),
        )
        hourly_spans = minute_spans.groupBy(
            "pid", time_bucket_index("first", HOUR).alias("hour")
        ).agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.max("n").alias("fullest_minute"),
        )
        self._hours.append(batch_id, with_batch_id(hourly_spans.drop("hour"), batch_id))

    def add_readings(self, batch_id: int, readings: DataFrame) -> None:
        self._readings.append(batch_id, with_batch_id(readings, batch_id))

    def news(self, last_merged_batch: int) -> tuple[DataFrame, DataFrame]:
        """Return all hourly spans and readings for participants with any data after ``last_merged_batch``.

        Each span has an ``is_new`` flag, plus ``relabel_first`` and ``relabel_last`` if new readings affect it.
        """
        tables = (self._hours, self._readings)
        is_new = col("batch") > last_merged_batch
        span_pids, reading_pids = (
            table.written_after(last_merged_batch).where(is_new).select("pid")
            for table in tables
        )
        pids = span_pids.union(reading_pids)
        min_pid, max_pid = (
            pid or "" for pid in pids.agg(F.min("pid"), F.max("pid")).first()
        )
        spans, readings = (
            table.between(min_pid, max_pid).join(pids.distinct(), "pid")
            for table in tables
        )
        first = greatest("first", "changed_from")
        last = least("last", "changed_until")
        needs_relabel = isnotnull("changed_from") & (first <= last)
        relabel_cols = {
            "relabel_first": when(needs_relabel, first),
            "relabel_last": when(needs_relabel, last),
        }
        spans = spans.join(
            _find_affected_periods(readings, last_merged_batch), "pid", "left"
        ).withColumns(relabel_cols | {"is_new": is_new})
        return spans, readings.drop("batch")


def _find_affected_periods(readings: DataFrame, last_merged_batch: int) -> DataFrame:
    """Return each participant's range from the first new reading to the existing one that follows the last new one.

    A participant's first batch of readings affects all of their samples.
    """
    is_new = col("batch") > last_merged_batch
    new_bounds = (
        readings.where(is_new)
        .groupBy("pid")
        .agg(F.min("reading_time"), F.max("reading_time"))
    )
    joined = readings.join(new_bounds.toDF("pid", "first_new", "last_new"), "pid")
    is_after_new = col("reading_time") > col("last_new")
    return joined.groupBy("pid").agg(
        when(bool_and(is_new), timestamp_micros(lit(0)))
        .otherwise(F.min("first_new"))
        .alias("changed_from"),
        F.min(when(is_after_new, expr("reading_time - INTERVAL 1 MICROSECOND"))).alias(
            "changed_until"
        ),
    )
