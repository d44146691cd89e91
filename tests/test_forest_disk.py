"""Tests for disk cleanup during random forest tuning."""

from swaymeter.learning import forest
from swaymeter.learning.blocks import NO_FOLD
from swaymeter.learning.forest import ForestTrainer
from swaymeter.sources import scratch
from tests.support import collect_sorted_rows, shuffle_files_left


def test_large_forests_train_sequentially_and_clean_up_bootstrap_samples_and_fold_nodes(
    spark, planted, monkeypatch, tmp_path
):
    candidates = [{"trees": 30}, {"trees": 9, "depth": 2}]
    trainer = ForestTrainer(planted)
    expected_accuracies = [
        result.cv_accuracy for result in trainer.try_out(candidates, [0, 3])
    ]
    monkeypatch.setattr(forest, "STORED_DRAWS", 1)
    monkeypatch.setattr(scratch, "shared_folder", lambda _: str(tmp_path))
    with shuffle_files_left(spark) as file_sizes:
        assert [
            result.cv_accuracy for result in trainer.try_out(candidates, [0, 3])
        ] == expected_accuracies
    assert sum(file_sizes) < 50_000
    stored_nodes = spark.read.parquet(*map(str, tmp_path.rglob("*.parquet")))
    assert collect_sorted_rows(stored_nodes.select("forest_no").distinct()) == [
        (NO_FOLD,)
    ]
    assert spark.conf.get(scratch.SHUFFLE_CLEANUP_SETTING) == "false"
