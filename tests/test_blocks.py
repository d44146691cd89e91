import gc

import pytest

from swaymeter.functions.arrays import freeze_gc_once
from swaymeter.learning import blocks
from tests.support import collect_arrays


def column_sums(block):
    yield "sums", 0, block.features.sum(axis=0)
    yield "sums", 5, -2 * block.features.sum(axis=0)
    yield "blocks of this size", len(block.label), 1


@pytest.mark.parametrize("task_rows", [40, 16_384])
def test_each_window_is_aggregated_once_after_cache_eviction_and_block_size_is_bounded(
    planted, monkeypatch, task_rows
):
    monkeypatch.setattr(blocks, "MOST_TASK_ROWS", task_rows)
    monkeypatch.setattr(blocks, "LEAST_TASK_ROWS", 100)
    monkeypatch.setattr(blocks, "SHARES_PER_SUM", 3)
    _, features, _ = collect_arrays(planted.train)
    with planted.blocks() as train_blocks:
        train_blocks.total(column_sums)
        train_blocks.blocks.unpersist(blocking=True)
        sums = train_blocks.total(column_sums)
    assert sums["sums", 0] == pytest.approx(features.sum(axis=0))
    assert sums["sums", 5] == pytest.approx(-2 * features.sum(axis=0))
    assert max(size for metric, size in sums if metric != "sums") < min(
        len(features) / 2, 2 * task_rows
    )


def test_transformed_blocks_are_recomputed_after_cache_eviction(
    spark, planted, monkeypatch
):
    monkeypatch.setattr(blocks, "CHANGES_PER_CACHE", 2)
    monkeypatch.setattr(blocks, "CHANGES_PER_CHECKPOINT", 4)
    with planted.blocks() as train_blocks, train_blocks.branch() as doubled_blocks:
        original_sums = train_blocks.total(column_sums)["sums", 0]
        for n_transforms in range(1, 8):
            doubled_blocks.change(
                lambda block: block._replace(features=2 * block.features)
            )
            assert doubled_blocks.total(column_sums)["sums", 0] == pytest.approx(
                2**n_transforms * original_sums
            )
            for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
                cached_rdd.unpersist(True)
        assert train_blocks.total(column_sums)["sums", 0] == pytest.approx(
            original_sums
        )


def test_freeze_gc_once_traverses_objects_once_per_worker(monkeypatch):
    gc_calls = []
    monkeypatch.setenv("SWAYMETER_GC_FROZEN", "")
    for name in ("freeze", "get_freeze_count"):
        monkeypatch.setattr(gc, name, lambda: gc_calls.append(1))
    for _ in range(3):
        freeze_gc_once()
    assert len(gc_calls) == 1
