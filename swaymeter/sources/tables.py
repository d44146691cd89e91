"""Schemas and readers for the study's Parquet tables, and helpers for building small in-memory DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

RAW_SAMPLES_SCHEMA = "sample_time string, pid string, x string, y string, z string"
RAW_READINGS_SCHEMA = (
    "file_name string, line_no bigint, reading_time string, tac_reading string"
)
CLEAN_SAMPLES_SCHEMA = "pid string, sample_time timestamp, x double, y double, z double"
CLEAN_READINGS_SCHEMA = (
    "pid string, reading_time timestamp, tac_reading double, line_no bigint"
)
LABELLED_SAMPLES_SCHEMA = f"{CLEAN_SAMPLES_SCHEMA}, tac_reading double, label int"
PREDICTION_LOG_SCHEMA = (
    "window_id bigint, model_name string, prediction int, scored_at timestamp"
)
LOSS_LOG_SCHEMA = "run_id bigint, side string, iter int, logloss double"


class RawTables(NamedTuple):
    """A study's raw inputs: phone motion samples, lines from the bracelet files, and the participant allowlist."""

    samples: DataFrame
    reading_lines: DataFrame
    pid_list: DataFrame


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table stored as ``NAME.parquet`` in ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so Spark can read it without starting Python workers."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
