"""Tests for file readers and writers. All test data, including corrupt records, is synthetic."""

import pandas as pd
import pytest
from pyspark.errors import AnalysisException
from swaymeter.sources import files, sinks
from swaymeter.sources.tables import LABELLED_SAMPLES_SCHEMA, create_small_dataframe
from tests.support import at, collect_sorted_rows


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_values_round_trip_through_files_partitioned_by_participant(
    spark, tmp_path, file_format
):
    pids = [
        "007",
        "7",
        " a,b ",
        'q"\\',
        "é/=",
        "x" * 400,
        "__HIVE_DEFAULT_PARTITION__",
        "null",
    ]
    rows = [
        (pid, at(time), 0.1 + 0.2, -1e-300, 1e22, None, 0)
        for pid in pids
        for time in (0.000001, 5, 5)
    ]
    labelled_df = create_small_dataframe(spark, rows, LABELLED_SAMPLES_SCHEMA)
    sinks.write_by_participant(labelled_df, str(tmp_path / "out"), file_format)
    loaded_df = sinks.read_by_participant(
        spark, str(tmp_path / "out"), LABELLED_SAMPLES_SCHEMA, file_format
    )
    assert collect_sorted_rows(loaded_df) == collect_sorted_rows(labelled_df)
    assert len(list(tmp_path.glob("out/participant=*"))) == len(pids)
    with pytest.raises(AnalysisException):
        sinks.write_by_participant(labelled_df, str(tmp_path / "out"), file_format)


def test_skewed_participant_is_written_by_multiple_tasks_in_time_order(
    spark, tmp_path, setting
):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    samples_df = spark.range(4000).selectExpr(
        "if(id < 3000, 'busy', id % 5 || '') AS pid", "hash(id) AS sample_time"
    )
    sinks.write_by_participant(samples_df, str(tmp_path / "out"))
    part_files = sorted(tmp_path.glob("out/participant=busy/*.parquet"))
    assert len(part_files) > 1
    assert pd.concat(
        map(pd.read_parquet, part_files)
    ).sample_time.is_monotonic_increasing
