"""Assign samples to half-open time windows anchored at each participant's earliest sample."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
)

from swaymeter.functions.time import HOUR, MICROS, MINUTE, time_bucket_index, to_micros
from swaymeter.sources.scratch import materialize, materialize_with_max
from swaymeter.study import WINDOW_SECONDS


def window_start(
    timestamp: Column | str, anchor: Column | str, length_micros: Column | int
) -> Column:
    """Return the start of the tumbling window containing ``timestamp``, with windows aligned to ``anchor``."""
    epoch_micros = unix_micros(timestamp)
    return timestamp_micros(
        epoch_micros - pmod(epoch_micros - unix_micros(anchor), lit(length_micros))
    )


def compute_time_extents(
    samples: DataFrame, key: str = "pid", time: str = "sample_time"
) -> DataFrame:
    """Return each key's ``first`` and ``last`` timestamps and its peak samples per minute (``fullest_minute``)."""
    minute_stats = samples.groupBy(key, time_bucket_index(time, MINUTE)).agg(
        F.min(time).alias("first"), F.max(time).alias("last"), count("*").alias("n")
    )
    return minute_stats.groupBy(key).agg(
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.max("n").alias("fullest_minute"),
    )


@dataclass(frozen=True)
class Grid:
    """A window grid aligned to one ``anchor`` timestamp per key. Recording gaps do not shift the alignment.

    ``fullest_minute`` is an upper bound on any key's sample count in one clock minute.
    """

    anchors: DataFrame
    fullest_minute: int
    key: str = "pid"
    time: str = "sample_time"

    @classmethod
    def of(
        cls, samples: DataFrame, key: str = "pid", time: str = "sample_time"
    ) -> "Grid":
        """Build a grid, computing the anchors in one pre-aggregated pass over the key and time columns."""
        extents, max_samples_per_minute = materialize_with_max(
            compute_time_extents(samples, key, time), "fullest_minute"
        )
        return cls(
            extents.select(key, col("first").alias("anchor")),
            max_samples_per_minute,
            key,
            time,
        )

    def among(self, keys: DataFrame) -> "Grid":
        """Return a grid restricted to ``keys``. Window assignment then drops the samples of all other keys."""
        return replace(self, anchors=self.anchors.join(keys, self.key, "left_semi"))

    def most_samples(self, seconds: float) -> int:
        """Return an upper bound on the sample count of a window of the given length."""
        return self.fullest_minute * (ceil(seconds / MINUTE) + 1)

    def cut(
        self,
        samples: DataFrame,
        seconds: float = WINDOW_SECONDS,
        step: float | None = None,
    ) -> DataFrame:
        """Add ``window_start``. If windows slide by ``step`` seconds, emit a sample once per window containing it."""
        length_micros = to_micros(seconds)
        step_micros = to_micros(step or seconds)
        anchored = self._anchored(samples)
        latest_start = window_start(self.time, "anchor", step_micros)
        if step_micros == length_micros:
            return anchored.withColumn("window_start", latest_start).drop("anchor")
        starts = [
            timestamp_micros(unix_micros(latest_start) - offset)
            for offset in range(0, length_micros, step_micros)
        ]
        contains_sample = (
            unix_micros(self.time) - unix_micros("window_start") < length_micros
        )
        windowed = anchored.withColumn("window_start", explode(array(*starts)))
        return windowed.where(
            (col("window_start") >= col("anchor")) & contains_sample
        ).drop("anchor")

    def cut_each(self, samples: DataFrame, window_lengths: Sequence[int]) -> DataFrame:
        """Explode each sample into one row per window length (``window_seconds``) and add its ``window_start``."""
        exploded = self._anchored(samples).withColumn(
            "window_seconds", explode(lit(list(window_lengths)))
        )
        start = window_start(
            self.time, "anchor", col("window_seconds").cast("bigint") * MICROS
        )
        return exploded.withColumn("window_start", start).drop("anchor")

    def _anchored(self, samples: DataFrame) -> DataFrame:
        """Add ``anchor`` if missing. Joining on key and hour spreads a skewed key over up to one task per hour."""
        if "anchor" in samples.columns:
            return samples
        bucketed = samples.withColumn("_hour", time_bucket_index(self.time, HOUR))
        hourly_anchors = materialize(
            bucketed.select(self.key, "_hour").distinct().join(self.anchors, self.key)
        )
        return bucketed.join(hourly_anchors, [self.key, "_hour"]).drop("_hour")


def majority_label(label: str = "label") -> Column:
    """Return an aggregate expression that is 1 if more than half of the labels are 1, otherwise 0."""
    return (2 * count_if(col(label) == 1) > count(label)).cast("int")


def compute_grid_coverage(
    windowed: DataFrame, seconds: float = WINDOW_SECONDS
) -> DataFrame:
    """Count each participant's multi-sample, single-sample and empty windows without enumerating the empty ones."""
    window_counts = windowed.groupBy("pid", "window_start").agg(count("*").alias("n"))
    n_grid = expr(
        f"(unix_micros(max(window_start)) - unix_micros(min(window_start))) div {to_micros(seconds)} + 1"
    )
    return window_counts.groupBy("pid").agg(
        n_grid.alias("n_grid"),
        count_if(col("n") > 1).alias("n_kept"),
        count_if(col("n") == 1).alias("n_single"),
        (n_grid - count("*")).alias("n_empty"),
        F.max("n").alias("max_samples"),
    )
