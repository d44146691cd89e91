import numpy as np
import pytest

from swaymeter.operators import features
from swaymeter.operators.features import (
    extract_features,
    window_features,
    window_spectra,
)
from swaymeter.operators.fourier import compute_distributed_spectra
from swaymeter.operators.windows import Grid
from swaymeter.sources.tables import CLEAN_SAMPLES_SCHEMA, create_small_dataframe
from tests.support import assert_tables_equal, at, collect_sorted_rows


def test_window_features_match_hand_computed_values(spark):
    values = [
        (5, 2, 5, -1, 1),
        (3, 1, 5, 1, 0),
        (8, 4, 5, 1, 1),
        (12.5, 9, 5, -1, 0),
        (13, 1, 1, 1, 1),
    ]
    samples = create_small_dataframe(
        spark,
        [("P", at(time), *rest) for time, *rest in values],
        f"{CLEAN_SAMPLES_SCHEMA}, label int",
    )
    expected_x = [4, 3.559026, 12.666667, 3, 1, 9, 8, 0.768417, -1, 0, 408]
    expected_y = [5, 0, 0, 5, 5, 5, 0, 0, 0, 0, 400]
    expected_z = [0, 1.154701, 1.333333, 0, -1, 1, 2, 0, -2, 2, 16]
    assert collect_sorted_rows(extract_features(samples)) == [
        pytest.approx(("P", 3, 4, *expected_x, *expected_y, *expected_z, 0), abs=1e-6)
    ]


def test_skewness_and_kurtosis_are_scale_invariant(spark):
    rows = [
        ("P", at(time), value, value * 1e-120, value * 1e120)
        for time, value in enumerate([1, 2, 4, 9])
    ]
    window = extract_features(
        create_small_dataframe(spark, rows, CLEAN_SAMPLES_SCHEMA)
    ).first()
    assert [window.y_skew, window.z_skew] == pytest.approx([window.x_skew] * 2)
    assert [window.y_kurtosis, window.z_kurtosis] == pytest.approx(
        [window.x_kurtosis] * 2
    )


def test_sliding_windows_support_custom_keys_and_step_not_dividing_length(spark):
    series = create_small_dataframe(
        spark,
        [(7, at(time), time) for time in (1, 2, 6, 7.5)],
        "sensor int, t timestamp, v double",
    )
    windowed = Grid.of(series, "sensor", "t").cut(series, seconds=5, step=2)
    features_df = window_features(
        windowed, ["sensor", "window_start"], "t", ["v"], min_samples=1
    )
    expected = [(1, 2, 1.5), (3, 2, 6.75), (5, 2, 6.75), (7, 1, None)]
    assert (
        collect_sorted_rows(features_df.select("window_start", "n_samples", "v_mean"))
        == expected
    )


def test_distributed_fft_matches_numpy_for_any_length(spark):
    series = {
        n: np.random.default_rng(n).normal(size=n) for n in (1, 2, 3, 8, 50, 97, 1001)
    }
    rows = [
        (n, position, value)
        for n, values in series.items()
        for position, value in enumerate(values)
    ]
    spectra = compute_distributed_spectra(
        create_small_dataframe(spark, rows, "id int, at int, v double"),
        ["id"],
        ["at"],
        "v",
    )
    expected = [
        (n, *pair)
        for n, values in series.items()
        for pair in enumerate(np.abs(np.fft.rfft(values)))
    ]
    assert_tables_equal(
        spectra,
        create_small_dataframe(
            spark, expected, "id int, bin_no bigint, magnitude double"
        ),
    )


@pytest.mark.parametrize(
    ("operator", "gaps"), [(window_features, True), (window_spectra, False)]
)
def test_distributed_results_for_oversized_windows_match_in_memory_results(
    spark, monkeypatch, operator, gaps
):
    rng = np.random.default_rng(2)
    rows = [
        (
            pid,
            at(step // 3),
            np.sin(step) + rng.normal(),
            0.1,
            None if gaps and step >= n_non_null else step,
            1,
        )
        for pid, n_samples, n_non_null in [
            ("stuck", 203, 40),
            ("silent axis", 60, 1),
            ("ordinary", 9, 9),
        ]
        for step in range(n_samples)
    ]
    samples = create_small_dataframe(spark, rows, f"{CLEAN_SAMPLES_SCHEMA}, label int")
    windowed = Grid.of(samples).cut(samples, seconds=100)
    expected = operator(windowed).toArrow()
    monkeypatch.setattr(features, "MAX_GATHERED_SAMPLES", 50)
    distributed_df = operator(windowed)
    assert "Union" in distributed_df._jdf.queryExecution().toString()
    assert_tables_equal(distributed_df, expected)


def test_grid_bounds_window_sample_count_across_minute_boundary(spark):
    samples = create_small_dataframe(
        spark,
        [("P", at(time), 1, 1, 1) for time in [59] * 5 + [61] * 5],
        CLEAN_SAMPLES_SCHEMA,
    )
    assert (
        Grid.of(samples).most_samples(10)
        >= extract_features(samples).first().n_samples
        == 10
    )


@pytest.mark.parametrize("most_gathered", [1_000, 45])
def test_multi_length_extraction_slices_spans_and_matches_separate_extractions(
    spark, monkeypatch, most_gathered
):
    rng = np.random.default_rng(0)
    times = [
        *rng.integers(3, 33, 50).tolist(),
        *rng.integers(33, 200, 60).tolist(),
        900,
    ]
    rows = [
        ("P", at(time), *rng.normal(size=3).tolist(), [0, 1, 1, None][n % 4])
        for n, time in enumerate(times)
    ]
    samples = create_small_dataframe(
        spark,
        [*rows, ("P", at(50), None, 1.0, 2.0, 1)],
        f"{CLEAN_SAMPLES_SCHEMA}, label int",
    )
    grid = Grid.of(samples)
    short_windows, long_windows = (
        extract_features(samples, n, grid=grid).selectExpr(
            f"{n} AS window_seconds", "*"
        )
        for n in (6, 10)
    )
    monkeypatch.setattr(features, "MAX_GATHERED_SAMPLES", most_gathered)
    multi_length_df = features.extract_features_by_length(samples, [6, 10], grid)
    if most_gathered > len(rows):
        _, pre_shuffle_plan = (
            multi_length_df._jdf.queryExecution()
            .executedPlan()
            .toString()
            .split("Exchange hashpartitioning")
        )
        assert "Generate" not in pre_shuffle_plan
    assert_tables_equal(multi_length_df, short_windows.union(long_windows))
