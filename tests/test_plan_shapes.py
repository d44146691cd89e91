"""Tests for physical plan properties that determine job scalability."""

import re
from datetime import UTC, datetime

import pytest
from pyspark.sql import DataFrameWriter

from swaymeter.operators.features import extract_features
from swaymeter.operators.labelling import label_samples
from swaymeter.plans import (
    inputs,
    late_data,
    logs,
    samples,
    saved_models,
    training_sets,
    windows,
)
from swaymeter.sources.scratch import materialize
from swaymeter.sources.tables import CLEAN_READINGS_SCHEMA, create_small_dataframe


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffle_keys(df) -> list[list[str]]:
    exchanges = re.findall(
        r"Exchange hashpartitioning\((.*), \d+\)", get_executed_plan(df)
    )
    return [list(dict.fromkeys(re.findall(r"([a-z_]+)#", keys))) for keys in exchanges]


def test_feature_extraction_shuffles_once_with_small_lookup_tables(spark, study_tables):
    labelled_df, grid = inputs.load_labelled_samples_with_grid(spark, study_tables)
    assert get_shuffle_keys(labelled_df) == []
    assert get_shuffle_keys(extract_features(labelled_df, grid=grid)) == [
        ["pid", "window_start"]
    ]


def test_samples_are_not_shuffled_by_pid_alone_when_broadcast_is_disabled(
    spark, study_tables, setting
):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    labelled_df, grid = inputs.load_labelled_samples_with_grid(spark, study_tables)
    features_df = extract_features(labelled_df, grid=grid)
    assert sorted(get_shuffle_keys(features_df)) == [
        ["pid", "sample_time"],
        ["pid", "slot"],
        ["pid", "window_start"],
    ]
    assert not re.search(
        "Broadcast|Cartesian|NestedLoop", get_executed_plan(features_df)
    )


def test_identical_timestamps_trigger_skew_join(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    setting("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k")
    skewed_df = spark.range(0, 40_000, 1, 8).selectExpr(
        "'P' AS pid", "timestamp_seconds(5) AS sample_time", "id AS x"
    )
    readings_df = create_small_dataframe(
        spark, [("P", datetime.fromtimestamp(1, UTC), 0.1, 1)], CLEAN_READINGS_SCHEMA
    )
    labelled_df = label_samples(materialize(skewed_df), readings_df)
    assert labelled_df.toArrow()["label"].to_pylist() == [1] * 40_000
    assert "skew=true" in get_executed_plan(labelled_df)


def test_holdout_split_and_scoring_do_not_shuffle(spark, study_tables):
    for query in (training_sets.holdout_split, saved_models.score_tree_models):
        assert "Exchange" not in get_executed_plan(query(spark, study_tables))


def test_confusion_matrices_use_column_pruning_and_predicate_pushdown(
    spark, study_tables
):
    plan = get_executed_plan(logs.confusion_matrices(spark, study_tables))
    assert "ReadSchema: struct<window_id:bigint,label:int>" in plan
    assert "In(label, [0,1])" in plan


@pytest.mark.parametrize(
    "query",
    [
        samples.participant_spans,
        samples.recording_sessions,
        windows.window_features_missing_axes,
        saved_models.score_raw_samples,
        late_data.upsert_window_features,
        late_data.relabel_after_late_readings,
    ],
)
def test_no_stage_shuffles_samples_by_pid_alone_under_default_settings(
    spark, study_tables, setting, monkeypatch, query
):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    written_dfs = []
    original_init = DataFrameWriter.__init__
    monkeypatch.setattr(
        DataFrameWriter,
        "__init__",
        lambda writer, df: written_dfs.append(df) or original_init(writer, df),
    )
    result_df = query(spark, study_tables)
    plan_text = "".join(
        spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
        for df in [*written_dfs, result_df]
    )
    pid_shuffle_inputs = re.findall(
        r"Exchange\nInput \[\d+\]: (.*)\nArguments: hashpartitioning\(pid#\d+, \d+\)",
        plan_text,
    )
    assert pid_shuffle_inputs
    assert not [
        columns
        for columns in pid_shuffle_inputs
        if re.search("sample_time|number", columns)
    ]
