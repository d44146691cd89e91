"""Incrementally update stored results as numbered batches (deliveries) of new and late data arrive.

After any sequence of batches, a table matches a full recompute over all of them. Applying a batch is
idempotent, whether it is replayed in full or retried after a crash. Each batch reads and rewrites
only the files for the participants and hours it can affect.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnull,
    least,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from swaymeter.functions.time import HOUR, time_bucket_index, to_micros
from swaymeter.jobs.history import IngestionLog, sample_history, with_batch_id
from swaymeter.operators.features import (
    LABELLED_WINDOWS_SCHEMA,
    WINDOW_KEYS,
    extract_features,
)
from swaymeter.operators.labelling import label_samples
from swaymeter.operators.windows import Grid, window_start
from swaymeter.sources.live_tables import Periods, RangePartitionedTable
from swaymeter.sources.scratch import materialize, materialize_with_max
from swaymeter.sources.tables import LABELLED_SAMPLES_SCHEMA
from swaymeter.study import WINDOW_SECONDS

# Batch ID of the initial load, which precedes all incremental batches.
INITIAL_BATCH_ID = -1


class FeatureStore:
    """A feature table together with the cleaned samples and readings it is derived from."""

    def __init__(
        self, spark: SparkSession, folder: str, seconds: float = WINDOW_SECONDS
    ):
        self.seconds = seconds
        self.table = RangePartitionedTable(
            spark, f"{folder}/features", LABELLED_WINDOWS_SCHEMA, "window_start"
        )
        self.samples = sample_history(spark, folder)
        self._ledger = IngestionLog(spark, folder)

    def apply(
        self, delivery: int, samples: DataFrame, readings: DataFrame | None = None
    ) -> None:
        """Merge a batch, recomputing only the affected periods of each participant."""
        if self.table.manifest.has(delivery):
            return
        self._ledger.add_samples(delivery, self.samples.append(delivery, samples))
        if readings is not None:
            self._ledger.add_readings(delivery, readings)
        hourly_spans, readings = self._ledger.news(self.table.manifest.latest())
        hourly_spans = materialize(hourly_spans)
        anchors, max_per_minute = materialize_with_max(
            _compute_grid_anchors(hourly_spans), "fullest_minute"
        )
        grid = Grid(anchors.select("pid", "anchor"), max_per_minute)
        periods = self._affected(hourly_spans.join(anchors, "pid"))
        labelled = label_samples(
            self.samples.during(periods), readings, people=grid.anchors
        )
        # Materialize because a range-partitioned write reads its input twice, first to pick the range boundaries.
        self.table.replace(
            delivery,
            periods,
            materialize(extract_features(labelled, self.seconds, grid=grid)),
        )

    def _affected(self, hourly_spans: DataFrame) -> Periods:
        """Return the periods of windows with new or relabelled samples, or all old and new windows if an anchor moved."""
        needs_full_span = col("is_new") | (col("anchor") != col("old_anchor"))
        window_micros = to_micros(self.seconds)
        first, last = (
            when(needs_full_span, col(bound)).otherwise(col(f"relabel_{bound}"))
            for bound in ("first", "last")
        )
        start = least(
            *(
                window_start(first, anchor, window_micros)
                for anchor in ("anchor", "old_anchor")
            )
        )
        end = timestamp_micros(
            unix_micros(window_start(last, "anchor", window_micros)) + window_micros
        )
        return Periods.of(
            hourly_spans.where(first.isNotNull()).select(
                "pid", start.alias("start"), end.alias("end")
            )
        )

    def read_with_actions(self, delivery: int) -> DataFrame:
        """Return the current table, with a ``merge_action`` comparing each row to its state before ``delivery``."""
        previous = self.table.read(before=delivery).select(
            *WINDOW_KEYS, struct("n_samples", "label").alias("before")
        )
        action = (
            when(col("before").isNull(), "inserted")
            .when(col("before") != struct("n_samples", "label"), "updated")
            .otherwise("unchanged")
        )
        joined = self.table.read().join(previous, list(WINDOW_KEYS), "left")
        return joined.withColumn("merge_action", action).drop("before")


def _compute_grid_anchors(hourly_spans: DataFrame) -> DataFrame:
    """Return each participant's current and previous ``anchor``, and an upper bound on their samples per minute."""
    by_hour = hourly_spans.groupBy("pid", time_bucket_index("first", HOUR)).agg(
        F.min("first").alias("anchor"),
        F.min(when(~col("is_new"), col("first"))).alias("old_anchor"),
        F.sum("fullest_minute").alias("n"),
    )
    anchor_aggs = (F.min(name).alias(name) for name in ("anchor", "old_anchor"))
    return by_hour.groupBy("pid").agg(*anchor_aggs, F.max("n").alias("fullest_minute"))


class LabelStore:
    """Labels for a static table of cleaned samples, updated as readings arrive.

    All samples are written in the initial load. Their labels stay null until the participant has a reading.
    """

    def __init__(self, samples: DataFrame, folder: str):
        spark = samples.sparkSession
        schema = f"{LABELLED_SAMPLES_SCHEMA}, old_reading double, old_label int, batch bigint"
        self._samples = samples
        self._ledger = IngestionLog(spark, folder)
        self.table = RangePartitionedTable(
            spark, f"{folder}/labelled", schema, "sample_time"
        )

    def apply(self, delivery: int, readings: DataFrame) -> DataFrame:
        """Merge a batch of cleaned readings and return the samples it inserted or updated."""
        if not self.table.manifest.has(delivery):
            self._ledger.add_samples(
                INITIAL_BATCH_ID, self.table.append(INITIAL_BATCH_ID, self._samples)
            )
            self._ledger.add_readings(delivery, readings)
            self._relabel(delivery)
        is_insert = isnull("old_label")
        is_changed = is_insert | ~col("old_reading").eqNullSafe(col("tac_reading"))
        changed_rows = self.table.written_by(delivery).where(
            (col("batch") == delivery) & is_changed
        )
        return changed_rows.select(
            *self._samples.columns,
            "old_reading",
            "old_label",
            col("tac_reading").alias("new_reading"),
            col("label").alias("new_label"),
            when(is_insert, "inserted").otherwise("updated").alias("merge_action"),
        )

    def _relabel(self, delivery: int) -> None:
        hourly_spans, readings = self._ledger.news(self.table.manifest.latest())
        relabel_spans = hourly_spans.selectExpr(
            "pid",
            "relabel_first AS start",
            "relabel_last + INTERVAL 1 MICROSECOND AS end",
        )
        periods = Periods.of(relabel_spans.dropna())
        old_value_exprs = ["tac_reading AS old_reading", "label AS old_label"]
        samples = self.table.during(periods).selectExpr(
            *self._samples.columns, *old_value_exprs
        )
        self.table.replace(
            delivery, periods, with_batch_id(label_samples(samples, readings), delivery)
        )

    def read(self) -> DataFrame:
        """Return the labelled samples, reflecting all readings merged so far."""
        return (
            self.table.read()
            .where("label IS NOT NULL")
            .select(*self._samples.columns, "tac_reading", "label")
        )
