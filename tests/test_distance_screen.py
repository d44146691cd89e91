from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from swaymeter.functions import distances
from swaymeter.functions.arrays import from_matrix
from swaymeter.operators import neighbours


@pytest.mark.parametrize("p", [1, 2, 3, 7])
def test_matrix_product_prefilter_keeps_neighbours_at_distance_limit_for_any_p_norm(
    monkeypatch, p
):
    monkeypatch.delattr(distances, "_rough_sums")
    rng, k = np.random.default_rng(p), 4
    for scale, offset, n_dims in product(
        [2.0**-140, 2.0**-70, 2.0**-20, 0.1, 3.0], [0, 1_000], [1, 3, 33]
    ):
        queries, points = (
            scale * (offset + rng.integers(4, size=(n, n_dims))) for n in (40, 300)
        )
        exact_distances = distances._abs_power_in_place(
            queries[:, None] - points, p
        ).sum(axis=2) ** (1 / p)
        limits = np.sort(exact_distances, axis=1)[:, [k - 1]]
        (nearest,) = distances.find_nearest_points(
            queries, np.zeros((40, 0)), points, k, p, limits
        )
        assert (
            nearest.point.tolist()
            == exact_distances.argsort(axis=1, kind="stable")[:, :k].ravel().tolist()
        )


def test_searching_nearest_cells_first_prunes_distant_candidates():
    rng = np.random.default_rng(0)
    cells = np.arange(200) // 20
    point_features = rng.normal(size=(200, 2)) + 10 * (9 - cells)[:, None]
    query_features = from_matrix(np.zeros((1, 2)))
    points = pa.table(
        {
            "features": from_matrix(point_features),
            "cell": cells,
            "fold_no": np.full(200, -1),
        }
    )
    queries = pa.table(
        {
            "features": query_features,
            "donated": query_features,
            "p": [1],
            "fold_no": [0],
        }
    )
    search_stats = Counter()
    nearest = neighbours._find_nearest_neighbours(
        3,
        queries,
        np.full((1, 3), 1e3),
        points,
        np.zeros(10, int),
        np.arange(10),
        search_stats,
    )
    assert (
        nearest.point.tolist()
        == 3 * np.abs(point_features).sum(axis=1).argsort()[:3].tolist()
    )
    assert search_stats["candidates"] <= 2 * 20


@pytest.mark.parametrize("p", [1, 2, 3])
def test_distant_points_in_cell_are_pruned_before_prefiltering(monkeypatch, p):
    rng = np.random.default_rng(p)
    original_screen = distances._linear_screen
    screened_counts = []
    queries = rng.normal(size=(30, 6))
    points = rng.normal(size=(2_000, 6)) + 3
    monkeypatch.setattr(
        distances,
        "_linear_screen",
        lambda *args: screened_counts.append(len(args[1])) or original_screen(*args),
    )
    exact_distances = distances._abs_power_in_place(queries[:, None] - points, p).sum(
        axis=2
    ) ** (1 / p)
    (nearest,) = distances.find_nearest_points(
        queries,
        np.zeros((30, 0)),
        points,
        3,
        p,
        np.sort(exact_distances, axis=1)[:, [2]],
    )
    assert (
        nearest.point.tolist()
        == exact_distances.argsort(axis=1)[:, :3].ravel().tolist()
    )
    assert sum(screened_counts) < len(points) / 4
