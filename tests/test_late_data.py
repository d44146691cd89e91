"""Incremental and streaming jobs must produce the same results as the batch jobs, regardless of arrival order."""

from contextlib import contextmanager
from pathlib import Path

import numpy as np
import pytest
from swaymeter.jobs.history import sample_history
from swaymeter.jobs.incremental import FeatureStore, LabelStore
from swaymeter.operators.cleaning import clean_samples
from swaymeter.operators.features import extract_features
from swaymeter.operators.labelling import label_samples
from swaymeter.sources.live_tables import Periods, RangePartitionedTable
from swaymeter.sources.tables import (
    CLEAN_READINGS_SCHEMA,
    CLEAN_SAMPLES_SCHEMA,
    union_by_name,
    create_small_dataframe,
)
from tests.support import (
    START_EPOCH_SECONDS,
    assert_tables_equal,
    at,
    collect_sorted_rows,
)


def make_samples(spark, **times_by_pid):
    rows = [
        (pid, at(time), np.sin(time), time, 1)
        for pid, seconds in times_by_pid.items()
        for time in seconds
    ]
    return create_small_dataframe(spark, rows, CLEAN_SAMPLES_SCHEMA)


def make_readings(spark, *readings):
    return create_small_dataframe(
        spark,
        [(pid, at(time), *rest) for pid, time, *rest in readings],
        CLEAN_READINGS_SCHEMA,
    )


def test_batch_recomputes_only_affected_windows(spark, tmp_path, monkeypatch):
    base_times = range(0, 40, 2)
    samples = [
        make_samples(
            spark,
            moved=base_times,
            grown=base_times,
            relabelled=base_times,
            unread=base_times,
            idle=base_times,
        ),
        make_samples(spark, moved=[-3], grown=[11, 11]),
    ]
    readings = [
        make_readings(
            spark,
            *[(pid, 0, 0.01, 1) for pid in ("moved", "grown", "relabelled", "idle")],
        ),
        make_readings(spark, ("relabelled", 23, 0.2, 2), ("unread", 35, 0.2, 1)),
    ]
    store = FeatureStore(spark, str(tmp_path))
    computed_dfs = []
    original_replace = RangePartitionedTable.replace
    monkeypatch.setattr(
        RangePartitionedTable,
        "replace",
        lambda *args: computed_dfs.append(args[-1]) or original_replace(*args),
    )
    for batch_id in (0, 1, 1, 0):
        store.apply(batch_id, samples[batch_id], readings[batch_id])

    assert_tables_equal(
        store.table.read(),
        extract_features(
            label_samples(union_by_name(*samples), union_by_name(*readings))
        ),
    )
    _, recomputed_df = computed_dfs
    assert collect_sorted_rows(recomputed_df.groupBy("pid").count()) == [
        ("grown", 1),
        ("moved", 4),
        ("relabelled", 2),
        ("unread", 4),
    ]


@contextmanager
def only_readable(tables: list[RangePartitionedTable], start: float, end: float):
    """Temporarily corrupt all table files outside the time range (in seconds) and assert that none are replaced."""
    backups, (start, end) = {}, (
        10**6 * (START_EPOCH_SECONDS + seconds) for seconds in (start, end)
    )
    for table in tables:
        out_of_range_files = [
            file
            for file in table.manifest.files()
            if file.last < start or file.first > end
        ]
        assert 2 * len(out_of_range_files) >= len(table.manifest.files())
        backups |= {
            path: path.read_bytes()
            for path in (
                Path(table.manifest.folder, file.name) for file in out_of_range_files
            )
        }
    for path in backups:
        path.write_text("spoilt for the test, so that reading it fails")
    yield
    assert {
        Path(table.manifest.folder, file.name)
        for table in tables
        for file in table.manifest.files()
    } > set(backups)
    for path, content in backups.items():
        path.write_bytes(content)


def test_single_hour_batch_for_many_participants_reads_only_overlapping_files(
    spark, tmp_path, setting
):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    pids = [f"P{n}" for n in range(40)]
    hour_start = 1_200 + 6 * 3_600
    samples = make_samples(
        spark, **dict.fromkeys(pids, [*range(3, 30_000, 600), *range(5, 30_000, 600)])
    )
    readings = make_readings(
        spark,
        *[(pid, time, 0.0, time) for pid in pids for time in range(0, 30_000, 1_800)],
    )
    late_samples = make_samples(
        spark, **dict.fromkeys(pids, [hour_start + 1, hour_start + 2, hour_start + 604])
    )
    late_readings = make_readings(
        spark, *[(pid, hour_start + 700, 0.2, -1) for pid in pids]
    )
    feature_store = FeatureStore(spark, str(tmp_path / "features"))
    label_store = LabelStore(samples, str(tmp_path / "labels"))
    feature_store.apply(0, samples, readings)
    label_store.apply(0, readings)
    with only_readable(
        [feature_store.samples, feature_store.table, label_store.table],
        hour_start - 10,
        hour_start + 3_600,
    ):
        feature_store.apply(1, late_samples, late_readings)
        assert label_store.apply(1, late_readings).count() == 40 * 4
    readings = readings.union(late_readings)
    assert_tables_equal(
        feature_store.table.read(),
        extract_features(label_samples(samples.union(late_samples), readings)),
    )
    assert_tables_equal(label_store.read(), label_samples(samples, readings))


def test_period_query_reads_only_matching_batches(spark, tmp_path):
    history = sample_history(spark, str(tmp_path))
    history.append(0, make_samples(spark, a=[0, 5], b=[9]))
    history.append(1, make_samples(spark, b=[12], c=[15]))
    matching_batch = history.append(2, make_samples(spark, a=[10, 19, 20]))
    period = create_small_dataframe(
        spark, [("a", at(10), at(20))], "pid string, start timestamp, end timestamp"
    )
    result_df = history.during(Periods.of(period))
    assert [row[1] for row in collect_sorted_rows(result_df)] == [10, 19]
    assert {file for file in result_df.inputFiles() if tmp_path.name in file} == set(
        matching_batch.inputFiles()
    )


def test_late_readings_upsert_stored_labels(spark, tmp_path):
    samples = make_samples(spark, a=[0, 5, 5, 9], b=[1], c=[1], never=[1])
    early_readings = make_readings(
        spark, ("a", 4, 0.01, 1), ("a", 8, 0.3, 2), ("c", 0, 0.1, 1)
    )
    late_readings = make_readings(
        spark, ("a", 4, 0.2, 3), ("a", 8, 0.5, 0), ("b", 7, 0.1, 1)
    )
    store = LabelStore(samples, str(tmp_path))
    store.apply(0, early_readings)
    expected = [("a", 5, 0.01, 0, 0.2, 1, "updated")] * 2 + [
        ("b", 1, None, None, None, 0, "inserted")
    ]
    for _ in range(2):
        assert (
            collect_sorted_rows(store.apply(1, late_readings).drop("x", "y", "z"))
            == expected
        )
    assert store.apply(2, late_readings).isEmpty()
    assert_tables_equal(
        store.read(), label_samples(samples, early_readings.union(late_readings))
    )


def make_upload_lines(pid: str, times) -> list[str]:
    return [
        f"{START_EPOCH_SECONDS + time},{pid},{np.cos(time)},{time},1" for time in times
    ]


# Synthetic uploads. The second resends lines, completes earlier windows, and shifts the window grid of "007".
UPLOADS = [
    [
        "time,pid,x,y,z",
        *make_upload_lines("007", range(5, 70, 4)),
        *make_upload_lines("B", [1, 12]),
        *make_upload_lines("stranger", [1, 2]),
    ],
    [
        *make_upload_lines("007", [2, 5, 200]),
        *make_upload_lines("B", [2, 13, 14, 130, 131]),
        "junk",
    ],
]


@pytest.fixture
def pid_list(spark):
    return create_small_dataframe(spark, [("007",), ("B",)], "pid string")


@pytest.fixture
def readings(spark):
    return make_readings(
        spark, ("007", 20, 0.1, 1), ("B", 0, 0.02, 1), ("B", 13, 0.09, 2)
    )
