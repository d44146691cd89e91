"""Post-processing of model scores: temporal smoothing, threshold tuning and pairwise significance tests."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    greatest,
    inline,
    isnan,
    least,
    lit,
    sequence,
    sort_array,
    sqrt,
    struct,
    timestamp_micros,
    transform,
    unix_micros,
    when,
)

from swaymeter.functions.time import HOUR, MICROS, time_bucket_index
from swaymeter.operators.distributions import (
    find_best_thresholds,
    compute_roc_auc,
    round_value,
)
from swaymeter.operators.metrics import CONFUSION_CELLS, evaluate, with_metrics
from swaymeter.sources.scratch import materialize
from swaymeter.sources.tables import create_small_dataframe

# Cells of the paired contingency table, as (model A is correct, model B is correct).
PAIRED_CELLS = {
    "both_right": (True, True),
    "only_a_right": (True, False),
    "only_b_right": (False, True),
    "both_wrong": (False, False),
}


def evaluate_smoothed_predictions(
    scored: DataFrame, lookback_seconds: Sequence[int]
) -> DataFrame:
    """Compute confusion counts and metrics per ``model_file`` from each participant's rolling mean score.

    The mean covers the last ``history_seconds``. ``scored`` has ``pid``, ``window_start``, ``score``, the model's
    ``cutoff``, and a ``label`` for the windows to evaluate. Rows are partitioned into overlapping time buckets so
    that no single task holds a participant's entire history.
    """
    max_lookback = max(lookback_seconds)
    bucket_seconds = max(8 * max_lookback, HOUR)
    label = col("label")
    window_scores = scored.groupBy("model_file", "cutoff", "pid", "window_start").agg(
        F.sum("score").alias("total"),
        count("*").alias("n"),
        *[count_if(label == n).alias(f"n_{n}") for n in (0, 1)],
    )
    window_scores = window_scores.withColumn(
        "last_use",
        timestamp_micros(unix_micros("window_start") + max_lookback * MICROS),
    )
    start_bucket = time_bucket_index("window_start", bucket_seconds)
    bucket_window = Window.partitionBy("model_file", "pid", "slot").orderBy(
        unix_micros("window_start")
    )

    def build_smoothed_prediction(seconds: int) -> Column:
        rolling_window = bucket_window.rangeBetween(
            -seconds * MICROS, Window.currentRow
        )
        mean = F.sum("total").over(rolling_window) / F.sum("n").over(rolling_window)
        is_positive = (mean > col("cutoff")) & ~isnan(mean)
        return struct(
            lit(seconds).alias("history_seconds"),
            is_positive.cast("int").alias("prediction"),
        )

    confusion_counts = [
        F.sum(
            when(col("prediction") == predicted, col(f"n_{actual}")).otherwise(0)
        ).alias(name)
        for name, (actual, predicted) in CONFUSION_CELLS.items()
    ]
    return with_metrics(
        window_scores.withColumn(
            "slot",
            explode(
                sequence(start_bucket, time_bucket_index("last_use", bucket_seconds))
            ),
        )
        .withColumn(
            "verdicts", array(*map(build_smoothed_prediction, lookback_seconds))
        )
        .where(col("slot") == start_bucket)
        .select("model_file", "n_0", "n_1", inline("verdicts"))
        .groupBy("model_file", "history_seconds")
        .agg(*confusion_counts)
    )


def tune_thresholds(scored: DataFrame) -> DataFrame:
    """Find the threshold with the best training F1 for each ``model_file`` and evaluate it on the test split."""
    scored = materialize(
        scored.select("model_file", "side", "label", "score", "prediction")
    )
    best_thresholds = materialize(
        find_best_thresholds(scored.where("side = 'train'"), "model_file")
    )
    test = scored.where("side = 'test'")
    tuned = test.join(best_thresholds, "model_file").withColumn(
        "prediction", (round_value("score") >= best_thresholds.threshold).cast("int")
    )
    return (
        best_thresholds.selectExpr("model_file", "threshold", "f1 AS train_f1")
        .join(
            evaluate(tuned, ["model_file"]).selectExpr(
                "model_file", *CONFUSION_CELLS, "f1 AS test_f1"
            ),
            "model_file",
            "left",
        )
        .join(
            evaluate(test, ["model_file"]).selectExpr("model_file", "f1 AS default_f1"),
            "model_file",
            "left",
        )
        .join(compute_roc_auc(test, "model_file"), "model_file", "left")
        .fillna(0, [*CONFUSION_CELLS, "test_f1", "default_f1"])
    )


def run_mcnemar_tests(scored: DataFrame, models: Sequence[str]) -> DataFrame:
    """Compute the contingency table and McNemar's exact p-value for each pair of ``models``.

    Windows are pre-aggregated by the set of models that predict them correctly, so pairs are exploded once per set
    instead of once per window.
    """
    correct_models = sort_array(
        collect_list(when(col("prediction") == col("label"), col("model_file")))
    )
    model_set_counts = (
        scored.groupBy("window_id")
        .agg(correct_models.alias("right"))
        .groupBy("right")
        .count()
    )
    # Add a zero-count row so that every pair appears in the output even if the input is empty.
    model_set_counts = model_set_counts.union(
        create_small_dataframe(
            scored.sparkSession, [([], 0)], "right array<string>, count bigint"
        )
    )
    pairs = lit([list(pair) for pair in combinations(sorted(models), 2)]).cast(
        "array<array<string>>"
    )
    is_correct = transform("pair", lambda model: array_contains("right", model))
    cell_counts = [
        F.sum(when(is_correct == lit(list(outcome)), col("count")).otherwise(0)).alias(
            name
        )
        for name, outcome in PAIRED_CELLS.items()
    ]
    model_columns = col("pair")[0].alias("model_a"), col("pair")[1].alias("model_b")
    contingency_tables = (
        model_set_counts.withColumn("pair", explode(pairs))
        .groupBy(*model_columns)
        .agg(*cell_counts)
    )
    return contingency_tables.withColumn(
        "p_value", sign_test_p_value(col("only_a_right"), col("only_b_right"))
    )


def sign_test_p_value(successes: Column, failures: Column) -> Column:
    """Return the exact two-sided p-value of a binomial test with success probability 0.5.

    To avoid overflow, the central binomial coefficient is normalized to 1 and the others are derived from it.
    Terms beyond ten standard deviations are negligible and are skipped.
    """
    n_trials = successes + failures
    min_count = least(successes, failures)
    midpoint = floor(n_trials / 2)

    def build_accumulator(weight: Column, half_sum: Column, tail_sum: Column) -> Column:
        return struct(
            weight.alias("weight"), half_sum.alias("half"), tail_sum.alias("tail")
        )

    def add_term(acc: Column, k: Column) -> Column:
        tail_weight = when(k <= min_count, acc.weight).otherwise(0.0)
        return build_accumulator(
            acc.weight * k / (n_trials - k + 1),
            acc.half + acc.weight,
            acc.tail + tail_weight,
        )

    k_values = sequence(midpoint, greatest(midpoint - ceil(5 * sqrt(n_trials)), lit(0)))
    initial = build_accumulator(lit(1.0), lit(0.0), lit(0.0))
    p_value = aggregate(
        k_values,
        initial,
        add_term,
        lambda acc: 2 * acc.tail / (2 * acc.half - (n_trials + 1) % 2),
    )
    return least(p_value, lit(1.0))
