"""Tests for model retraining, ablation and explainability."""

from dataclasses import replace
from json import loads
from math import ceil

import numpy as np
import pytest
from swaymeter.jobs.retraining import get_current_model, retrain
from swaymeter.learning.data import TrainingData
from swaymeter.learning.families import KNN
from swaymeter.plans import inputs, neighbours_sql, training, windows_sql
from swaymeter.sources.tables import read_table
from tests.support import (
    collect_arrays,
    compute_permutation_importances,
    collect_sorted_rows,
    run_sql,
    shuffle_key,
)


def test_retraining_holds_out_participants_and_updates_current_model_only_on_promotion(
    spark, odd_tables, tmp_path
):
    tables = inputs.load_raw_tables(spark, odd_tables), inputs.load_feature_table(
        spark, odd_tables
    )
    saved_models_df = read_table(spark, odd_tables, "saved_models")
    model_dir = str(tmp_path)
    new_pids = run_sql(windows_sql.WINDOW_FEATURES, odd_tables)["pid"].to_pylist()
    old_pids = run_sql(
        "FROM training_windows WHERE isfinite(z_skew) AND label < 2", odd_tables
    )["pid"].to_pylist()
    holdout_pids = sorted(set(new_pids), key=shuffle_key)[
        : ceil(len(set(new_pids)) / 5)
    ]

    result_pdf = (
        retrain(*tables, saved_models_df, model_dir, trees=5, depth=3)
        .toArrow()
        .to_pandas()
    )
    assert sorted(result_pdf.pid) == sorted(
        pid for pid in new_pids if pid in holdout_pids
    )
    assert set(result_pdf.n_train) == {
        sum(pid not in holdout_pids for pid in old_pids + new_pids)
    }
    is_better = (result_pdf.new_prediction == result_pdf.label).sum() > (
        result_pdf.old_prediction == result_pdf.label
    ).sum()
    assert (
        set(result_pdf.promoted)
        == {is_better}
        == {get_current_model(spark, model_dir) != "forest.pkl"}
    )

    no_baseline_df = retrain(
        *tables, saved_models_df.limit(0), model_dir, trees=5, depth=3
    )
    assert collect_sorted_rows(
        no_baseline_df.select("old_prediction", "promoted").distinct()
    ) == [(None, True)]
    assert (tmp_path / get_current_model(spark, model_dir)).name.startswith(
        "0000000001"
    )


def test_tuned_knn_accuracy_and_predictions_match_reference(spark, study_tables):
    predictions_df = training.train_knn(spark, study_tables)
    best_params, cv_accuracy = predictions_df.select(
        "best_params", "cv_accuracy"
    ).first()
    k, weights, p = (loads(best_params)[name] for name in ("k", "weights", "p"))
    grid_scores = run_sql(
        f"FROM ({neighbours_sql.GRID_SCORES}) WHERE k = {k} AND weights = '{weights}' AND p = {p}",
        study_tables,
    )
    assert cv_accuracy == pytest.approx(grid_scores["cv_accuracy"][0].as_py())

    data = TrainingData(inputs.load_feature_table(spark, study_tables))
    (_, x_train, y_train), (test_ids, x_test, _) = (
        collect_arrays(data.scaler.transform(df)) for df in (data.train, data.test)
    )
    distances = np.linalg.norm(x_test[:, None] - x_train, p, axis=2)
    nearest_indices = distances.argsort(axis=1, kind="stable")[:, :k]
    vote_weights = (
        1 / np.maximum(np.take_along_axis(distances, nearest_indices, axis=1), 1e-200)
        if weights == "distance"
        else None
    )
    expected = np.average(y_train[nearest_indices], axis=1, weights=vote_weights) > 0.5
    assert collect_sorted_rows(
        predictions_df.select("window_id", "prediction")
    ) == list(zip(test_ids, expected))
