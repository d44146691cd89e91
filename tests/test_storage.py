from pathlib import Path
from types import SimpleNamespace

import pytest

from swaymeter.sources import files, live_tables
from swaymeter.sources.commits import AppendTable, Commits
from swaymeter.sources.live_tables import KeyedTable, RangePartitionedTable
from swaymeter.sources.scratch import materialize, scratch_scope, shared_folder
from swaymeter.sources.tables import create_small_dataframe
from tests.support import at, collect_sorted_rows

KEY_VALUE_SCHEMA = "key string, value int"


def test_failed_commit_is_not_visible_and_can_be_retried(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)

    def write_then_fail(path: str) -> None:
        create_small_dataframe(spark, [("lost", 0)], KEY_VALUE_SCHEMA).write.parquet(
            path
        )
        raise InterruptedError

    with pytest.raises(InterruptedError):
        table.commits.add(write_then_fail, 0)
    assert Commits(spark, str(tmp_path)).latest() is None
    table.append(0, create_small_dataframe(spark, [("a", 1)], KEY_VALUE_SCHEMA))
    table.append(0, create_small_dataframe(spark, [("again", 2)], KEY_VALUE_SCHEMA))
    assert collect_sorted_rows(table.read()) == [("a", 1)]


def test_scratch_scope_removes_only_its_own_tables(spark):
    def get_first_input_file(df) -> Path:
        return Path(df.inputFiles()[0].removeprefix("file:"))

    outer_path = get_first_input_file(materialize(spark.range(3)))
    with scratch_scope(spark):
        inner_path = get_first_input_file(materialize(spark.range(3)))
        assert inner_path.exists()
    assert outer_path.exists()
    assert not inner_path.exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    def make_cluster_session(conf: dict) -> SimpleNamespace:
        context = SimpleNamespace(
            master="yarn",
            getCheckpointDir=lambda: None,
            setCheckpointDir=lambda _: None,
        )
        return SimpleNamespace(sparkContext=context, conf=conf)

    assert (
        shared_folder(make_cluster_session({"spark.checkpoint.dir": "/shared"}))
        == "/shared"
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(make_cluster_session({}))


def test_single_key_upserts_do_not_read_or_rewrite_base_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(live_tables, "MAX_LAYERS", 3)
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    initial_rows = [(f"P{n}", n) for n in range(5_000)]
    table.upsert(0, create_small_dataframe(spark, initial_rows, KEY_VALUE_SCHEMA))
    base_files = {file: file.read_bytes() for file in tmp_path.glob("*/*.parquet")}
    for file in base_files:
        file.write_text("spoilt for the test, so that reading it fails")
    for batch_id in range(1, 8):
        table.upsert(
            batch_id,
            create_small_dataframe(spark, [("P7", -batch_id)], KEY_VALUE_SCHEMA),
        )
        assert len({file.batch for file in table.manifest.files()}) <= 3
    for file, content in base_files.items():
        file.write_bytes(content)
    assert dict(collect_sorted_rows(table.read())) == dict(initial_rows) | {"P7": -7}


def test_small_file_compaction_preserves_rows_and_key_ranges(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(live_tables, "SMALL_FILES", 3)
    schema = "pid string, time timestamp"
    table = RangePartitionedTable(spark, str(tmp_path), schema, "time")
    for batch_id in range(4):
        appended_df = table.append(
            batch_id,
            create_small_dataframe(spark, [(f"P{batch_id}", at(batch_id))], schema),
        )
        assert collect_sorted_rows(appended_df) == [(f"P{batch_id}", batch_id)]
    assert sorted((file.lowest, file.highest) for file in table.manifest.files()) == [
        ("P0", "P2"),
        ("P3", "P3"),
    ]
    assert table.append(4, create_small_dataframe(spark, [], schema)).count() == 0
    assert collect_sorted_rows(table.read()) == [
        (f"P{batch_id}", batch_id) for batch_id in range(4)
    ]
