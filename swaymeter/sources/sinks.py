"""Output writers. They never overwrite data: writing to an existing path raises an error."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, md5, spark_partition_id, url_encode, when
from pyspark.sql.types import StructType

from swaymeter.sources.lines import CSV_DIALECT

# With a null sentinel that never occurs in the data, empty fields read as null but quoted empty strings are preserved.
CSV_ROUND_TRIP_OPTIONS = CSV_DIALECT | {"header": "true", "nullValue": "\0"}
# Spark's default format would truncate timestamps to milliseconds.
CSV_OUTPUT_OPTIONS = CSV_DIALECT | {
    "header": "true",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

PARTITION_COLUMN = "participant"
MAX_PARTITION_NAME_LENGTH = 80


def _get_format_options(
    file_format: str, csv_options: dict[str, str]
) -> dict[str, str]:
    return csv_options if file_format == "csv" else {}


def store(df: DataFrame, path: str, file_format: str = "parquet") -> DataFrame:
    """Write ``df`` to ``path`` and return a DataFrame that reads it back."""
    df.write.save(
        path, file_format, **_get_format_options(file_format, CSV_OUTPUT_OPTIONS)
    )
    return df.sparkSession.read.load(
        path,
        file_format,
        df.schema,
        **_get_format_options(file_format, CSV_ROUND_TRIP_OPTIONS),
    )


def write_csv(df: DataFrame, path: str, **options: str) -> None:
    """Write CSV files with a header row, in a format that round-trips losslessly."""
    df.write.options(**CSV_OUTPUT_OPTIONS | options).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read CSV files written by :func:`write_csv`."""
    return spark.read.schema(schema).options(**CSV_ROUND_TRIP_OPTIONS).csv(path)


def partition_by_participant(
    df: DataFrame, key_col: str = "pid", time_col: str = "sample_time"
) -> DataFrame:
    """Range-partition by key and time, and add a partition column whose values are valid on any file system.

    Range partitioning gives most keys a single file while spreading a skewed key across multiple tasks.
    """
    encoded_key = url_encode(key_col)
    partition_value = when(
        length(encoded_key) <= MAX_PARTITION_NAME_LENGTH, encoded_key
    ).otherwise(md5(key_col))
    return df.repartitionByRange(key_col, time_col, spark_partition_id()).withColumn(
        PARTITION_COLUMN, partition_value
    )


def write_by_participant(
    df: DataFrame,
    path: str,
    file_format: str = "parquet",
    key_col: str = "pid",
    time_col: str = "sample_time",
) -> None:
    """Write one partition directory per key. Reading its files in name order yields rows in time order."""
    sorted_df = partition_by_participant(df, key_col, time_col).sortWithinPartitions(
        PARTITION_COLUMN, time_col
    )
    sorted_df.write.partitionBy(PARTITION_COLUMN).save(
        path, file_format, **_get_format_options(file_format, CSV_OUTPUT_OPTIONS)
    )


def read_by_participant(
    spark: SparkSession, path: str, schema: str, file_format: str = "parquet"
) -> DataFrame:
    """Read a partitioned table written by :func:`write_by_participant`."""
    options = _get_format_options(file_format, CSV_ROUND_TRIP_OPTIONS)
    return spark.read.load(
        path, file_format, f"{schema}, {PARTITION_COLUMN} string", **options
    ).drop(PARTITION_COLUMN)
