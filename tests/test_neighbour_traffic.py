"""Test that exact k-NN join shuffle size stays a small multiple of the input, however many regions queries reach."""

import numpy as np
from pyspark.sql.functions import col, count, count_if, expr

from swaymeter.learning.knn import NeighbourSettings, NeighbourTrainer
from swaymeter.operators import neighbours
from swaymeter.operators.importance import with_permuted_features
from swaymeter.operators.neighbours import WEIGHTINGS, NeighbourIndex, votes
from swaymeter.sources.scratch import materialize
from tests.support import collect_sorted_rows, shuffle_files_left
from tests.test_neighbours import make_windows, minkowski_distances


def test_queries_are_not_replicated_to_every_region(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "POINTS_PER_TASK", 150)
    points = np.random.default_rng(0).normal(size=(900, 33))
    windows_df = materialize(make_windows(spark, points))
    index = NeighbourIndex.build(windows_df, k=2)
    with shuffle_files_left(spark) as shuffle_sizes:
        actual = collect_sorted_rows(
            index.nearest(windows_df).select("window_id", "rank_no", "neighbour_id")
        )
    assert sum(shuffle_sizes) < 6 * points.nbytes
    assert [row[-1] for row in actual] == minkowski_distances(
        points, points, 2
    ).argsort(axis=1)[:, :2].ravel().tolist()


def test_variant_neighbours_are_not_shuffled(spark):
    points = np.random.default_rng(0).normal(size=(200, 33))
    windows_df = materialize(make_windows(spark, points))
    index = NeighbourIndex.build(windows_df, k=29)
    queries_df = materialize(with_permuted_features(windows_df, repeats=1))
    with shuffle_files_left(spark) as shuffle_sizes:
        counts = collect_sorted_rows(
            index.variant_tallies(queries_df, 2, "uniform")
            .groupBy("variant")
            .sum("n_windows")
        )
    assert sum(shuffle_sizes) < 10 * points.nbytes
    assert counts == [(variant, 200) for variant in range(34)]


def test_cross_validation_shuffle_size_does_not_scale_with_k(spark, planted):
    def measure_shuffle_bytes(k: int) -> int:
        with shuffle_files_left(spark) as shuffle_sizes:
            counts_df = NeighbourTrainer(planted, searched=k).fold_counts(
                [NeighbourSettings(k, p=p) for p in (1, 2, 3)]
            )
            assert sum(row.n_windows for row in counts_df.collect()) == 3 * sum(
                planted.class_sizes().values()
            )
        return sum(shuffle_sizes)

    assert measure_shuffle_bytes(29) - measure_shuffle_bytes(1) < 4 * 28 * 3 * sum(
        planted.class_sizes().values()
    )


def test_fold_tallies_match_row_level_votes_with_ties_duplicates_and_fewer_than_k_neighbours(
    spark,
):
    points = np.random.default_rng(2).integers(3, size=(40, 3)).astype(float)
    windows_df = materialize(
        make_windows(spark, points).withColumn("fold_no", expr("int(window_id % 3)"))
    )
    index = NeighbourIndex.build(windows_df, k=29, across_folds=True)
    grouped_votes = votes(
        index.nearest(windows_df, [1, 3]), range(1, 30), WEIGHTINGS
    ).groupBy("k", "weights", "p", "fold_no")
    expected_df = grouped_votes.agg(
        count("*").alias("n"), count_if(col("prediction") == col("label"))
    )
    assert collect_sorted_rows(
        index.fold_tallies(windows_df, [1, 3])
    ) == collect_sorted_rows(expected_df)


def test_points_are_not_replicated_to_every_small_variant_partition(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "NEIGHBOURS_PER_TASK", 12 * 34 * 3)
    monkeypatch.setattr(neighbours, "MIN_REGIONS", 1)
    points = np.random.default_rng(0).normal(size=(240, 33))
    windows_df = materialize(make_windows(spark, points))
    index = NeighbourIndex.build(windows_df, k=3)
    queries_df = materialize(with_permuted_features(windows_df, repeats=1))
    with shuffle_files_left(spark) as shuffle_sizes:
        counts_df = index.variant_tallies(queries_df, 2, "uniform")
        assert collect_sorted_rows(counts_df.groupBy("variant").sum("n_windows")) == [
            (variant, 240) for variant in range(34)
        ]
    assert sum(shuffle_sizes) < 6 * points.nbytes


def test_index_build_shuffles_only_heavily_duplicated_windows(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SAMPLE_PER_CELL", 2)
    points = np.vstack(
        [np.random.default_rng(0).normal(size=(900, 33)), np.ones((20, 33))]
    )
    windows_df = materialize(make_windows(spark, points))
    with shuffle_files_left(spark) as shuffle_sizes:
        index = NeighbourIndex.build(windows_df, k=2)
    assert sum(shuffle_sizes) < points.nbytes / 2
    assert collect_sorted_rows(index.points.select("window_id")) == list(
        zip(range(902))
    )


def test_feature_permutation_shuffle_files_are_removed_before_search(spark):
    points = np.random.default_rng(0).normal(size=(200, 33))
    windows_df = materialize(make_windows(spark, points))
    index = NeighbourIndex.build(windows_df, k=3)
    materialized_df = materialize(with_permuted_features(windows_df, repeats=2))
    remaining_bytes = []
    for queries_df in (
        materialized_df,
        materialized_df,
        with_permuted_features(windows_df, repeats=2),
    ):
        with shuffle_files_left(spark) as shuffle_sizes:
            counts_df = index.variant_tallies(queries_df, 2, "uniform")
            assert counts_df.groupBy().sum("n_windows").first()[0] == 200 * 67
        remaining_bytes.append(sum(shuffle_sizes))
    assert remaining_bytes[2] < remaining_bytes[1] + points.nbytes
