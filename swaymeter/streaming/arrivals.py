"""File stream sources and micro-batch processing helpers."""

from collections.abc import Callable, Mapping
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from swaymeter.session import temporary_setting
from swaymeter.sources.lines import CSV_DIALECT
from swaymeter.sources.live_tables import KeyedTable
from swaymeter.sources.scratch import scratch_scope


class StreamingJob(DataStreamWriter):
    """A stream writer with per-query ``settings``. The query copies them on start, then the session is restored."""

    settings: Mapping[str, str] = {}

    def start(self, *args: object, **options: object) -> StreamingQuery:
        with ExitStack() as stack:
            for key, value in self.settings.items():
                stack.enter_context(temporary_setting(self._spark, key, value))
            return super().start(*args, **options)


def read_file_stream(
    spark: SparkSession,
    input_dir: str,
    schema: str,
    file_format: str = "parquet",
    max_bytes_per_batch: int | None = None,
) -> DataFrame:
    """Return a streaming DataFrame over the files arriving in ``input_dir``."""
    options = (CSV_DIALECT if file_format == "csv" else {}) | {
        "recursiveFileLookup": "true"
    }
    if max_bytes_per_batch:
        options["maxBytesPerTrigger"] = str(max_bytes_per_batch)
    return spark.readStream.load(input_dir, file_format, schema, **options)


def for_each_batch(
    stream_df: DataFrame, batch_fn: Callable[[DataFrame, int], object], output_dir: str
) -> StreamingJob:
    """Run ``batch_fn`` on every micro-batch, checkpointing under ``output_dir``.

    On restart, Spark may replay the last batch with the same ID. The sink tables commit each batch ID
    only once, so no rows are lost or duplicated.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            batch_fn(batch_df, batch_id)

    return (
        StreamingJob(stream_df)
        .foreachBatch(process_batch)
        .option("checkpointLocation", f"{output_dir}/progress")
    )


def upsert_changes(
    aggregate_df: DataFrame, table: KeyedTable, output_dir: str
) -> StreamingJob:
    """Keep ``table`` in sync with a streaming aggregate by upserting the keys updated in each micro-batch."""

    def upsert_batch(updates_df: DataFrame, batch_id: int) -> None:
        if table.manifest.has(batch_id):
            # The batch is already committed, but Spark must still evaluate it to update its state store.
            updates_df.write.format("noop").mode("append").save()
        table.upsert(batch_id, updates_df)

    return for_each_batch(aggregate_df, upsert_batch, output_dir).outputMode("update")


def run_available_now(job: DataStreamWriter) -> None:
    """Process all data that has arrived since the last run, then stop. Use ``job.start()`` to keep running."""
    job.trigger(availableNow=True).start().awaitTermination()
