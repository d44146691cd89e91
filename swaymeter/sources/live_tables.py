"""Parquet tables with exactly-once writes per batch ID. Write cost scales with batch size, not table size."""

from bisect import bisect_right
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil
from operator import itemgetter

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    row_number,
    sequence,
    unix_micros,
)

from swaymeter.functions.time import HOUR, time_bucket_index, to_micros
from swaymeter.sources.manifest import DataFile, Manifest
from swaymeter.sources.scratch import materialize

# Files under a quarter of TARGET_FILE_BYTES are compacted to that target once there are SMALL_FILES of them.
TARGET_FILE_BYTES = 64 << 20
SMALL_FILES = 16
# Maximum number of delta layers that a keyed table merges on read.
MAX_LAYERS = 8


@dataclass(frozen=True)
class Periods:
    """Per-participant time intervals, stored in ``pieces`` with at most one row per participant and hour bucket.

    ``hours`` holds the time range and pid range of each non-empty hour bucket.
    """

    pieces: DataFrame
    hours: list[tuple[int, int, str, str]]

    @classmethod
    def of(cls, intervals_df: DataFrame) -> "Periods":
        """Build from rows of ``pid``, ``start`` and exclusive ``end``, merging across gaps within an hour bucket."""
        inclusive_df = intervals_df.withColumn(
            "last", expr("end - INTERVAL 1 MICROSECOND")
        )
        hourly_df = inclusive_df.withColumn(
            "_hour",
            explode(
                sequence(
                    time_bucket_index("start", HOUR), time_bucket_index("last", HOUR)
                )
            ),
        )
        merged_df = hourly_df.groupBy(col("pid").alias("_pid"), "_hour").agg(
            greatest(F.min(unix_micros("start")), col("_hour") * to_micros(HOUR)).alias(
                "_start"
            ),
            least(
                F.max(unix_micros("end")), (col("_hour") + 1) * to_micros(HOUR)
            ).alias("_end"),
        )
        merged_df = materialize(merged_df)
        bounds_df = merged_df.groupBy("_hour").agg(
            F.min("_start"), F.max("_end"), F.min("_pid"), F.max("_pid")
        )
        return cls(merged_df, sorted(bounds_df.drop("_hour").collect()))

    def touch(self, file: DataFile) -> bool:
        """Return whether a file may contain rows in these periods, based on its min/max statistics."""
        start = bisect_right(self.hours, file.first, key=itemgetter(1))
        end = bisect_right(self.hours, file.last, key=itemgetter(0))
        return any(
            min_pid <= file.highest and file.lowest <= max_pid
            for _, _, min_pid, max_pid in self.hours[start:end]
        )

    def select(self, df: DataFrame, time_col: str, how: str = "left_semi") -> DataFrame:
        """Return the rows inside the periods, or outside them with "left_anti". Joins on participant and hour."""
        time_micros = unix_micros(time_col)
        keys_match = (col("pid") == col("_pid")) & (
            time_bucket_index(time_col, HOUR) == col("_hour")
        )
        return df.join(
            self.pieces,
            keys_match & (time_micros >= col("_start")) & (time_micros < col("_end")),
            how,
        )


class RangePartitionedTable:
    """A table that tracks per-file min/max statistics on ``pid`` and ``time_col`` for data skipping.

    Batches are clustered by hour, then participant. Set ``by_person`` to omit the hour for tables read per participant.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        time_col: str,
        by_person: bool = False,
    ):
        self.manifest = Manifest(spark, folder, schema)
        self.time = time_col
        self.by_person = by_person

    def append(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Append a batch unless its ID is already committed, and return the batch's stored rows."""
        if not self.manifest.has(batch_id):
            self._commit(batch_id, df, superseded=[])
        return self.written_by(batch_id)

    def replace(self, batch_id: int, periods: Periods, df: DataFrame) -> None:
        """Replace all rows in ``periods`` with ``df``, rewriting only the files that overlap the periods."""
        if not self.manifest.has(batch_id):
            affected_files = list(filter(periods.touch, self.manifest.files()))
            unchanged_df = periods.select(
                self.manifest.scan(affected_files), self.time, "left_anti"
            )
            self._commit(batch_id, unchanged_df.unionByName(df), affected_files)

    def read(self, before: int | None = None) -> DataFrame:
        """Return the current snapshot, or the snapshot preceding batch ``before``."""
        return self.manifest.scan(self.manifest.files(before))

    def written_by(self, batch_id: int) -> DataFrame:
        return self.manifest.scan(
            file
            for file in self.manifest.files(before=batch_id + 1)
            if file.batch == batch_id
        )

    def written_after(self, batch_id: int) -> DataFrame:
        """Scan the active files containing rows from later batches. Compacted files may also include earlier rows."""
        return self.manifest.scan(
            file for file in self.manifest.files() if file.batch > batch_id
        )

    def during(self, periods: Periods) -> DataFrame:
        return periods.select(
            self.manifest.scan(filter(periods.touch, self.manifest.files())), self.time
        )

    def between(self, min_pid: str, max_pid: str) -> DataFrame:
        """Return the rows in an inclusive pid range."""
        matching_files = (
            file
            for file in self.manifest.files()
            if min_pid <= file.highest and file.lowest <= max_pid
        )
        return self.manifest.scan(matching_files).where(
            col("pid").between(min_pid, max_pid)
        )

    def _commit(
        self, batch_id: int, df: DataFrame, superseded: Sequence[DataFile]
    ) -> None:
        added_files = self._write(batch_id, df)
        small_files = sorted(
            file
            for file in set(self.manifest.files()) - set(superseded)
            if 4 * file.n_bytes < TARGET_FILE_BYTES
        )
        if len(small_files) >= SMALL_FILES:
            n_files = ceil(
                sum(file.n_bytes for file in small_files) / TARGET_FILE_BYTES
            )
            added_files += self._write(
                max(file.batch for file in small_files),
                self.manifest.scan(small_files),
                n_files,
            )
            superseded = [*superseded, *small_files]
        self.manifest.commit(batch_id, added_files, superseded)

    def _write(self, batch_id: int, df: DataFrame, *n_files: int) -> list[DataFile]:
        """Write range-partitioned files and collect their min/max statistics. By default Spark picks the file count."""
        sort_cols = [
            *([] if self.by_person else [time_bucket_index(self.time, HOUR)]),
            "pid",
            self.time,
        ]
        new_files = self.manifest.write(
            batch_id,
            df.repartitionByRange(*n_files, *sort_cols).sortWithinPartitions(
                *sort_cols
            ),
        )
        time_micros = unix_micros(self.time)
        grouped_by_file = self.manifest.scan(new_files).groupBy("_metadata.file_name")
        bounds_df = grouped_by_file.agg(
            F.min("pid"), F.max("pid"), F.min(time_micros), F.max(time_micros)
        )
        files_by_name = {file.name.rsplit("/", 1)[1]: file for file in new_files}
        return sorted(
            DataFile(*files_by_name[name][:3], *bounds)
            for name, *bounds in bounds_df.collect()
        )


class KeyedTable:
    """A merge-on-read table with one current row per key, updated by upserts versioned by batch ID.

    Each upsert writes its changes as a delta layer. At ``MAX_LAYERS``, the newest layers are compacted, stopping
    before the first layer larger than all newer ones combined, so small changes never rewrite a large layer.
    """

    def __init__(
        self, spark: SparkSession, folder: str, schema: str, keys: Sequence[str]
    ):
        self.manifest = Manifest(
            spark, folder, f"{schema}, _deleted boolean, _version bigint"
        )
        self.keys = list(keys)

    def upsert(
        self, batch_id: int, updates_df: DataFrame, deletes_df: DataFrame | None = None
    ) -> None:
        """Delete the keys in ``deletes_df``, then upsert ``updates_df``. No-op if the batch is already committed."""
        if self.manifest.has(batch_id):
            return
        changes_df = updates_df.withColumn("_deleted", lit(False))
        active_files = self.manifest.files()
        if deletes_df is not None:
            tombstones_df = deletes_df.select(*self.keys, lit(True).alias("_deleted"))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        changes_df = changes_df.withColumn("_version", lit(batch_id).cast("bigint"))
        if files_to_compact := _select_files_to_compact(active_files):
            changes_df = self._newest(
                self.manifest.scan(files_to_compact).unionByName(changes_df)
            )
        # Tombstones must be retained as long as any older layer remains.
        output_df = (
            changes_df.where("NOT _deleted")
            if len(files_to_compact) == len(active_files)
            else changes_df
        )
        self.manifest.commit(
            batch_id, self.manifest.write(batch_id, output_df), files_to_compact
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Return the current snapshot, or the snapshot preceding batch ``before``."""
        active_files = self.manifest.files(before)
        versions_df = self.manifest.scan(active_files)
        needs_merge = len({file.batch for file in active_files}) > 1
        return (
            (self._newest(versions_df) if needs_merge else versions_df)
            .where("NOT _deleted")
            .drop("_deleted", "_version")
        )

    def _newest(self, versions_df: DataFrame) -> DataFrame:
        version_window = Window.partitionBy(*self.keys).orderBy(
            desc("_version"), "_deleted"
        )
        return (
            versions_df.withColumn("_age", row_number().over(version_window))
            .where("_age = 1")
            .drop("_age")
        )


def _select_files_to_compact(active_files: Sequence[DataFile]) -> list[DataFile]:
    bytes_by_batch = Counter()
    for file in active_files:
        bytes_by_batch[file.batch] += file.n_bytes
    if len(bytes_by_batch) < MAX_LAYERS:
        return []
    latest_batch, *older_batches = sorted(bytes_by_batch, reverse=True)
    selected_batches = [latest_batch]
    while older_batches and bytes_by_batch[older_batches[0]] <= sum(
        map(bytes_by_batch.get, selected_batches)
    ):
        selected_batches.append(older_batches.pop(0))
    return [file for file in active_files if file.batch in selected_batches]
