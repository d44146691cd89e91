import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from swaymeter.functions.distances import find_nearest_points
from swaymeter.learning.classifier import count_correct_by_variant
from swaymeter.learning.data import split_windows
from swaymeter.learning.saved import load_scorers
from swaymeter.operators import neighbours
from swaymeter.operators.importance import with_permuted_features
from swaymeter.operators.neighbours import NeighbourIndex, votes
from swaymeter.operators.scaling import Standardizer
from swaymeter.plans.inputs import load_feature_table
from swaymeter.plans.saved_models import network_permutation_importance
from swaymeter.sources.scratch import materialize
from swaymeter.sources.tables import read_table, create_small_dataframe
from swaymeter.study import FEATURES
from tests.support import (
    collect_arrays,
    compute_permutation_importances,
    collect_sorted_rows,
)

WINDOWS_SCHEMA = "window_id bigint, label int, features array<double>"


def minkowski_distances(queries: np.ndarray, points: np.ndarray, p: int) -> np.ndarray:
    return (np.abs(queries[:, None] - points) ** p).sum(axis=2) ** (1 / p)


def make_windows(spark, points: np.ndarray):
    return create_small_dataframe(
        spark,
        [(i, i % 2, point.tolist()) for i, point in enumerate(points)],
        WINDOWS_SCHEMA,
    )


@settings(deadline=None, max_examples=150, derandomize=True, database=None)
@given(
    seed=st.integers(0, 10**6),
    n_points=st.integers(1, 300),
    k=st.integers(1, 9),
    p=st.integers(1, 3),
    repeats=st.integers(0, 2),
    unit=st.sampled_from([2.0**-80, 1.0, 2.0**80]),
    offset=st.sampled_from([0, 2**30]),
)
def test_single_precision_prefilter_keeps_all_nearest_neighbours(
    seed, n_points, k, p, repeats, unit, offset
):
    rng = np.random.default_rng(seed)
    shapes = [(5, 3), (5, 3 * repeats), (n_points, 3)]
    queries, replacements, points = (
        unit * (offset + rng.integers(4, size=shape)) for shape in shapes
    )
    (actual,) = find_nearest_points(
        queries, replacements, points, k, p, np.full((5, 3 * repeats + 1), np.inf)
    )
    for variant in range(3 * repeats + 1):
        permuted_queries = queries.copy()
        if variant:
            permuted_queries[:, (variant - 1) % 3] = replacements[:, variant - 1]
        expected = minkowski_distances(permuted_queries, points, p).argsort(
            axis=1, kind="stable"
        )[:, :k]
        assert (
            actual.point[actual.variant == variant].tolist()
            == expected.ravel().tolist()
        )


def test_knn_join_is_exact_with_many_cells_split_cells_and_duplicates(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "POINTS_PER_TASK", 40)
    monkeypatch.setattr(neighbours, "MAX_CELLS", 12)
    rng = np.random.default_rng(3)
    points = np.vstack([rng.normal(size=(600, 2)), np.zeros((300, 2)), [[50, 50]]])
    queries = np.vstack([rng.normal(size=(100, 2)), np.zeros((50, 2)), [[49, 49]]])
    index = NeighbourIndex.build(make_windows(spark, points), k=4)
    nearest_df = index.nearest(make_windows(spark, queries), [1, 2, 3])
    actual = collect_sorted_rows(
        nearest_df.select("p", "window_id", "rank_no", "neighbour_id")
    )
    expected = [
        minkowski_distances(queries, points, p).argsort(axis=1, kind="stable")[:, :4]
        for p in (1, 2, 3)
    ]
    assert [row[-1] for row in actual] == np.ravel(expected).tolist()
    assert index.sizes.sum() == 601 + 4
    assert index.sizes.max() > 40


def test_all_windows_vote_if_there_are_fewer_than_k(spark):
    index = NeighbourIndex.build(make_windows(spark, np.array([[0.0], [4.0]])), k=5)
    votes_df = votes(index.nearest(make_windows(spark, np.array([[3.0], [0.0]]))), [5])
    assert collect_sorted_rows(
        votes_df.select("window_id", "weights", "vote_share", "prediction")
    ) == [
        (0, "distance", pytest.approx(0.75), 1),
        (0, "uniform", 0.5, 0),
        (1, "distance", 0, 0),
        (1, "uniform", 0.5, 0),
    ]


def test_network_permutation_importance_matches_brute_force(spark, odd_tables):
    network = load_scorers(read_table(spark, odd_tables, "saved_models"))["net.pkl"]
    window_arrays = collect_arrays(split_windows(load_feature_table(spark, odd_tables)))
    expected = compute_permutation_importances(
        lambda features: network(features) > 0, *window_arrays, repeats=10
    )
    actual = {
        row[:2]: row[2]
        for row in collect_sorted_rows(
            network_permutation_importance(spark, odd_tables)
        )
    }
    assert actual == pytest.approx(
        {("net.pkl", name): importance for name, importance in zip(FEATURES, expected)},
        abs=1e-12,
    )


def test_knn_join_compares_about_a_third_of_pairs_and_far_fewer_for_variants(
    spark, data_root
):
    windows_df = materialize(
        split_windows(load_feature_table(spark, str(data_root / "sf0.1")))
    )
    scaled_df = (
        Standardizer().fit(windows_df.where("side = 'train'")).transform(windows_df)
    )
    index = NeighbourIndex.build(scaled_df.where("side = 'train'"), k=5)
    assert index.compared_share(scaled_df.where("side = 'test'")) <= 0.35
    pair_fractions = index.variant_shares(
        with_permuted_features(scaled_df, repeats=5).where("window_id % 20 = 0")
    )
    assert pair_fractions["screened"] <= 0.3
    assert pair_fractions["candidates"] <= 0.03


@pytest.mark.parametrize(("p", "weights"), [(1, "distance"), (3, "uniform")])
def test_variant_tallies_match_row_level_votes(spark, monkeypatch, p, weights):
    monkeypatch.setattr(neighbours, "POINTS_PER_TASK", 60)
    windows_df = make_windows(
        spark, np.random.default_rng(1).integers(5, size=(200, 4)).astype(float)
    )
    index = NeighbourIndex.build(windows_df, k=3)
    queries_df = materialize(with_permuted_features(windows_df, repeats=2))
    counts_df = (
        index.variant_tallies(queries_df, p, weights)
        .groupBy("variant")
        .sum("n_correct", "n_windows")
    )
    assert collect_sorted_rows(counts_df) == collect_sorted_rows(
        count_correct_by_variant(votes(index.nearest(queries_df, [p]), [3], [weights]))
    )
