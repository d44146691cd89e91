"""Test operators against hand-calculated expected values."""

from fractions import Fraction
from math import comb, tanh

import pytest
from pyspark.sql.functions import array, col

from swaymeter.learning.saved import score_windows
from swaymeter.operators import (
    curves,
    distributions,
    labelling,
    timeline,
    trials,
    verdicts,
)
from swaymeter.sources.tables import (
    CLEAN_READINGS_SCHEMA,
    CLEAN_SAMPLES_SCHEMA,
    LOSS_LOG_SCHEMA,
    create_small_dataframe,
)
from tests.support import at, collect_sorted_rows


def make_samples(spark, *seconds: float):
    return create_small_dataframe(
        spark, [("P", at(second), 1, 1, 1) for second in seconds], CLEAN_SAMPLES_SCHEMA
    )


@pytest.fixture
def readings(spark):
    """Return readings that start sober, reach the limit at 10s, are corrected to sober at 30s and exceed it at 40s."""
    values = [(0, 0.01), (10, 0.08), (20, 0.2), (30, 0.5), (30, 0.02), (40, 0.1)]
    return create_small_dataframe(
        spark,
        [("P", at(time), value, i) for i, (time, value) in enumerate(values)],
        CLEAN_READINGS_SCHEMA,
    )


def test_sessionize_splits_on_gaps_over_ten_seconds(spark):
    assert collect_sorted_rows(
        timeline.sessionize(make_samples(spark, 0, 0, 2, 12, 22.5, 100, 101))
    ) == [
        ("P", 0, 12, 4, 3, 2 / 12, None),
        ("P", 22.5, 22.5, 1, 1, None, 10.5),
        ("P", 100, 101, 2, 2, 1, 77.5),
    ]


def test_episodes_include_samples_until_next_sober_reading(spark, readings):
    episodes_df = timeline.find_episodes(
        make_samples(spark, 9, 10, 29, 30, 50), readings
    )
    assert collect_sorted_rows(episodes_df) == [
        ("P", 10, 30, 2, 0.2, 2),
        ("P", 40, None, 1, 0.1, 1),
    ]


def test_label_staleness_is_time_since_latest_reading(spark, readings):
    staleness_df = labelling.compute_label_staleness(
        make_samples(spark, -1, 10, 25, 50, 61), readings, stale_seconds=10
    )
    assert collect_sorted_rows(staleness_df) == [
        ("P", 5, 1, 1, (0 + 5 + 10 + 21) / 4, 21)
    ]


def test_detection_outcomes_are_computed_per_label_interval(spark, readings):
    predictions = [
        ("P", at(time), prediction)
        for time, prediction in [(-5, 1), (5, 1), (10, 0), (22.5, 1), (29, 1), (99, 0)]
    ]
    predictions = create_small_dataframe(
        spark, predictions, "pid string, window_start timestamp, prediction int"
    )
    assert collect_sorted_rows(
        timeline.compute_detection_outcomes(
            timeline.build_label_intervals(readings), predictions
        ).drop("pid")
    ) == [
        (0, 10, 0, 1, 1, 5, "false_alarm"),
        (10, 30, 1, 3, 2, 12.5, "detected"),
        (30, 40, 0, 0, 0, None, "unobserved"),
        (40, None, 1, 1, 0, None, "missed"),
    ]


def test_search_log_yields_best_candidate_running_best_and_parameter_effects(spark):
    cv_results = {
        1: ("a", [0.5] * 5),
        2: ("b", [1, 1, 1, 1, None]),
        3: ("b", [0.5, 1, 0.75, 0.75, 0.75]),
        4: ("a", [0.75] * 5),
    }
    log_rows = [
        (9, "f", candidate_no, f'{{"k": "{k}"}}', fold, score)
        for candidate_no, (k, fold_scores) in cv_results.items()
        for fold, score in enumerate(fold_scores)
    ]
    schema = "search_id bigint, model_family string, candidate_no int, params string, fold_no int, accuracy double"
    candidates_df = trials.aggregate_candidate_scores(
        create_small_dataframe(spark, log_rows + log_rows[:3], schema)
    )
    assert collect_sorted_rows(trials.select_best_candidates(candidates_df)) == [
        (9, 4, 3, 3, '{"k": "b"}', 0.75)
    ]
    running_best_df = trials.with_running_best(candidates_df).select(
        "candidate_no", "improved", "best_candidate_no"
    )
    assert collect_sorted_rows(running_best_df) == [
        (1, True, 1),
        (2, False, 1),
        (3, True, 3),
        (4, False, 3),
    ]
    assert collect_sorted_rows(trials.compute_parameter_effects(candidates_df)) == [
        ("f", "k", "a", 2, 0.625, 0.125),
        ("f", "k", "b", 1, 0.75, 0),
    ]


def test_early_stopping_can_miss_later_loss_minimum(spark):
    losses_by_run = {1: [0.9, 0.5, 0.5, 0.6, 0.1], 2: [0.9, 0.8, 0.85]}
    log_rows = [
        (run_id, "test", iteration, loss)
        for run_id, losses in losses_by_run.items()
        for iteration, loss in enumerate(losses)
    ]
    assert collect_sorted_rows(
        curves.find_early_stops(
            create_small_dataframe(spark, log_rows, LOSS_LOG_SCHEMA), 2
        )
    ) == [(1, 3, 1, 0.5, True), (2, None, 1, 0.8, False)]


def test_each_saved_model_type_returns_expected_score(spark):
    stump = [
        (1, 2.0, 1, 2, 1.0, 0.0),
        (-1, 0.0, 0, 0, 0.0, 0.25),
        (-1, 0.0, 0, 0, 0.0, 9.0),
    ]
    leaf = [(-1, 0.0, 0, 0, 0.0, 0.75)]
    models = [
        ("a", "linear", ([1, 0], [4, 1]), [[([2, -1], 0.5)]], []),
        ("b", "network", None, [[([1, 0], 0), ([0, 1], -3)], [([1, 1], 0)]], []),
        ("c", "forest", None, [], [stump, leaf]),
        ("d", "boosted", None, [], [stump, leaf]),
    ]
    schema = (
        "model_file string, kind string, scaler struct<means array<double>, scales array<double>>, "
        "layers array<array<struct<weights array<double>, bias double>>>, trees array<array<struct<"
        "feature int, threshold double, left_node int, right_node int, gain double, leaf_value double>>>"
    )
    scored_df = score_windows(
        create_small_dataframe(spark, [([3, 2],)], "features array<double>"),
        create_small_dataframe(spark, models, schema),
    )
    assert collect_sorted_rows(scored_df) == [
        ("a", -0.5, 0),
        ("b", pytest.approx(tanh(3) - tanh(1)), 1),
        ("c", 0.5, 0),
        ("d", 1, 1),
    ]


def test_smoothing_looks_back_across_time_buckets_without_lookahead(spark):
    # An hourly bucket boundary falls 1,200 seconds after the tests' base timestamp.
    scores = [
        ("P", 1140, -9.0, None),
        ("P", 1150, 3.0, None),
        ("P", 1210, -1.0, 1),
        ("P", 1211, -9.0, None),
    ]
    scores.append(("Q", 1210, -1.0, 0))
    schema = "model_file string, cutoff double, pid string, window_start timestamp, score double, label int"
    scored_df = create_small_dataframe(
        spark, [("m", 0.0, pid, at(time), *rest) for pid, time, *rest in scores], schema
    )
    metrics_df = verdicts.evaluate_smoothed_predictions(scored_df, [0, 60]).select(
        "history_seconds", "tn", "fp", "fn", "tp"
    )
    assert collect_sorted_rows(metrics_df) == [(0, 1, 0, 1, 0), (60, 1, 0, 0, 1)]


def test_best_threshold_roc_auc_and_drift_across_range_partitions(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [
        ("m", score, label)
        for score, label in [(1, 0), (2, 1), (3, 0), (3, 0), (4, 0), (4, 1), (5, 1)]
    ]
    scored_df = create_small_dataframe(
        spark, rows, "model string, score double, label int"
    )
    assert collect_sorted_rows(
        distributions.find_best_thresholds(scored_df, "model")
    ) == [("m", 2 / 3, 4)]
    assert collect_sorted_rows(distributions.compute_roc_auc(scored_df, "model")) == [
        ("m", (1 + 3.5 + 4) / 12)
    ]
    reference_df, current_df = (
        scored_df.where(col("label") == label).select(array("score").alias("features"))
        for label in (0, 1)
    )
    assert collect_sorted_rows(
        distributions.compute_feature_drift(reference_df, current_df, ["f"])
    ) == [("f", 4, 3, 2.75, 11 / 3, 3 / 4 - 1 / 3, 1)]


def test_sign_test_p_value_matches_exact_binomial(spark):
    count_pairs = [(0, 0), (0, 1), (1, 5), (4, 4), (7, 2), (0, 900), (2440, 2561)]
    result_df = create_small_dataframe(
        spark, count_pairs, "a bigint, b bigint"
    ).withColumn("p", verdicts.sign_test_p_value(col("a"), col("b")))
    for a, b, p_value in collect_sorted_rows(result_df):
        expected = Fraction(
            2 * sum(comb(a + b, k) for k in range(min(a, b) + 1)), 2 ** (a + b)
        )
        assert p_value == pytest.approx(min(1, float(expected)), abs=1e-12)
