import shutil

from swaymeter.learning import knn
from swaymeter.learning.data import TrainingData
from swaymeter.learning.store import Card, ModelSlot
from swaymeter.sources import scratch
from swaymeter.sources.scratch import materialize
from tests.support import (
    assert_tables_equal,
    make_synthetic_features,
    shuffle_files_left,
)


def test_search_materializes_only_counts_and_reuses_them_across_candidates(
    planted, monkeypatch
):
    materialized_dfs = []
    monkeypatch.setattr(
        knn,
        "materialize",
        lambda df: materialized_dfs.append(materialize(df)) or materialized_dfs[-1],
    )
    trainer = knn.NeighbourTrainer(planted)
    for params in ({"k": 3}, {"k": 27, "weights": "distance"}):
        assert trainer.try_out([params], planted.folds)[0].cv_accuracy > 0.8
    assert [df.count() for df in materialized_dfs] == [
        knn.MAX_SEARCH_NEIGHBOURS * 2 * len(planted.folds)
    ]


def test_model_versions_share_stored_windows_until_training_data_changes(
    spark, planted, tmp_path
):
    slot = ModelSlot(spark, str(tmp_path / "models"), "knn")
    other_data = TrainingData(make_synthetic_features(spark, n=90, seed=1))
    for n_copies, data in enumerate((planted, other_data), start=1):
        trainer = knn.NeighbourTrainer(data)
        for params in ({"k": 1}, {"k": 3, "p": 1}, {"k": 7}):
            slot.save(
                Card(params, None, data.names, data.windows_fingerprint),
                model := trainer.fit(params),
            )
        assert (
            len({file.parent for file in (tmp_path / "models").rglob("*.parquet")})
            == n_copies
        )
        copied_dir = shutil.copytree(
            tmp_path / "models", tmp_path / f"moved-{n_copies}"
        )
        loaded_model = ModelSlot(spark, copied_dir.as_uri(), "knn").load()
        assert loaded_model.settings == model.settings
        assert all(str(copied_dir) in file for file in loaded_model.scaled.inputFiles())
        assert_tables_equal(loaded_model.scaled, model.scaled)


def test_cross_validation_leaves_no_shuffled_windows_or_query_table_on_disk(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(
        scratch,
        "new_folder",
        lambda _: scratch.ManagedFolder(spark, str(tmp_path)).path,
    )
    with shuffle_files_left(spark) as shuffle_sizes:
        data = TrainingData(make_synthetic_features(spark, n=3_000))
        assert (
            knn.NeighbourTrainer(data).try_out([{"k": 3}], data.folds)[0].cv_accuracy
            > 0.8
        )
    assert sum(shuffle_sizes) < 3_000 * len(data.names) * 8 / 2
    assert (
        sum(
            "features" in spark.read.parquet(str(table_dir)).columns
            for table_dir in tmp_path.iterdir()
        )
        == 2
    )
