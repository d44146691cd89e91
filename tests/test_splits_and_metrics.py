from collections import Counter
from math import ceil, sqrt

import pytest
from pyspark.ml import Pipeline, PipelineModel

from swaymeter.operators import splits
from swaymeter.operators.metrics import METRICS, with_metrics
from swaymeter.operators.scaling import Standardizer
from swaymeter.sources.tables import create_small_dataframe
from tests.support import collect_sorted_rows, shuffle_key


@pytest.mark.parametrize("n", [0, 1, 15, 16, 60_001])
def test_holdout_set_is_exactly_first_fifth_by_shuffle_key(spark, n):
    test_ids = (
        splits.split_holdout(spark.range(n), "id")
        .where("side = 'test'")
        .toArrow()["id"]
        .to_pylist()
    )
    assert sorted(test_ids) == sorted(sorted(range(n), key=shuffle_key)[: ceil(n / 5)])


def test_stable_holdout_is_about_a_fifth_and_preserves_assignments_as_data_grows(spark):
    small_split, large_split = (
        dict(collect_sorted_rows(splits.split_stable_holdout(spark.range(n), "id")))
        for n in (1000, 5000)
    )
    assert small_split.items() <= large_split.items()
    assert abs(Counter(large_split.values())["test"] - 1000) <= 1.6 * sqrt(5000)


def test_fold_assignment_is_independent_of_partitioning(spark):
    folds_df = splits.with_folds(spark.range(20_000).repartition(7), "id", folds=3)
    assert dict(collect_sorted_rows(folds_df)) == {
        row_id: i % 3 for i, row_id in enumerate(sorted(range(20_000), key=shuffle_key))
    }


def test_balanced_weight_is_one_for_single_class(spark):
    assert collect_sorted_rows(
        splits.with_balanced_weights(
            create_small_dataframe(spark, [(1,), (1,)], "label int")
        )
    ) == [(1, 1), (1, 1)]


def test_scaler_uses_population_stddev_and_round_trips_in_pipeline(spark, tmp_path):
    windows_df = create_small_dataframe(
        spark, [([value, 0.1],) for value in (1, 2, 4, 9)], "features array<double>"
    )
    Pipeline(stages=[Standardizer()]).fit(windows_df).save(str(tmp_path / "scaler"))
    scaled = sorted(
        row.features
        for row in PipelineModel.load(str(tmp_path / "scaler"))
        .transform(windows_df)
        .collect()
    )
    assert scaled == [
        pytest.approx([z_score, 0], abs=1e-6)
        for z_score in (-0.973329, -0.648886, 0, 1.622214)
    ]


def test_metrics_are_computed_from_confusion_counts(spark):
    counts_df = create_small_dataframe(
        spark,
        [(5342, 538, 718, 1175), (0, 0, 0, 0)],
        "tn long, fp long, fn long, tp long",
    )
    assert collect_sorted_rows(
        with_metrics(counts_df).select(*METRICS, "sober_accuracy")
    ) == [
        (0, 0, 0, 0, None),
        pytest.approx((0.838415, 0.685931, 0.620708, 0.651692, 0.908503), abs=1e-6),
    ]
