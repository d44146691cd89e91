"""Live tables maintained by stateful aggregation: current alcohol levels and daily model quality."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct
from pyspark.sql.streaming import DataStreamWriter

from swaymeter.functions.labels import is_binary_label, threshold_label
from swaymeter.functions.time import utc_date
from swaymeter.operators.cleaning import clean_readings
from swaymeter.operators.metrics import CONFUSION_CELLS, evaluate
from swaymeter.sources.live_tables import KeyedTable
from swaymeter.streaming.arrivals import upsert_changes

LEVELS_SCHEMA = "pid string, reading_time timestamp, tac_reading double, label int, n_readings bigint, peak_reading double"
DAILY_QUALITY_SCHEMA = "model_name string, scored_date date, tn bigint, fp bigint, fn bigint, tp bigint, accuracy double"
STATE_STORE_PROVIDER_SETTING = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def build_level_job(lines_df: DataFrame, output_dir: str) -> DataStreamWriter:
    """Maintain the latest reading per participant, with one state row each. Late data never replaces a newer reading."""
    latest_reading = F.max(struct("reading_time", "line_no", "tac_reading"))
    levels_df = (
        clean_readings(lines_df)
        .groupBy("pid")
        .agg(
            latest_reading["reading_time"].alias("reading_time"),
            latest_reading["tac_reading"].alias("tac_reading"),
            count("*").alias("n_readings"),
            F.max("tac_reading").alias("peak_reading"),
        )
        .withColumn("label", threshold_label())
    )
    return upsert_changes(
        levels_df, levels(lines_df.sparkSession, output_dir), output_dir
    )


def levels(spark: SparkSession, output_dir: str) -> KeyedTable:
    return KeyedTable(spark, f"{output_dir}/levels", LEVELS_SCHEMA, ["pid"])


def build_quality_job(
    predictions_df: DataFrame, windows_df: DataFrame, output_dir: str
) -> DataStreamWriter:
    """Maintain confusion matrix counts per model and UTC day.

    Duplicates can arrive at any time, so the deduplication state holds every prediction key. This state must stay
    off the executor heap, so the query uses RocksDB if the session has Spark's default state store.
    """
    labels_df = windows_df.where(is_binary_label("label")).select("window_id", "label")
    labelled_df = (
        predictions_df.where(is_binary_label("prediction"))
        .dropDuplicates(["window_id", "model_name"])
        .join(labels_df, "window_id")
    )
    daily_metrics_df = evaluate(
        labelled_df.withColumn("scored_date", utc_date("scored_at")),
        ["model_name", "scored_date"],
    )
    table = get_daily_quality_table(predictions_df.sparkSession, output_dir)
    job = upsert_changes(
        daily_metrics_df.select(*table.keys, *CONFUSION_CELLS, "accuracy"),
        table,
        output_dir,
    )
    if predictions_df.sparkSession.conf.get(STATE_STORE_PROVIDER_SETTING).endswith(
        "HDFSBackedStateStoreProvider"
    ):
        job.settings = {STATE_STORE_PROVIDER_SETTING: ROCKSDB_PROVIDER}
    return job


def get_daily_quality_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    return KeyedTable(
        spark,
        f"{output_dir}/daily_quality",
        DAILY_QUALITY_SCHEMA,
        ["model_name", "scored_date"],
    )
