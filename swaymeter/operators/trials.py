"""Analysis of hyperparameter search fold scores: best candidates, search progress and parameter effects."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    from_json,
    inline,
    lit,
    map_entries,
    struct,
    when,
)

from swaymeter.functions.numeric import finite_or_null
from swaymeter.operators.ordering import counter_bucket, with_running_aggregate
from swaymeter.sources.scratch import materialize
from swaymeter.study import N_FOLDS

# Scores are compared at this many decimals, so that floating-point noise does not break ties.
SCORE_DECIMALS = 9

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def aggregate_candidate_scores(trials: DataFrame, n_folds: int = N_FOLDS) -> DataFrame:
    """Average the fold scores per search and candidate. ``cv_accuracy`` is null unless every fold has a finite score."""

    def get_fold_value(fold_no: int, value: Column) -> Column:
        return F.max(when(col("fold_no") == fold_no, value))

    accuracy_sum = sum(
        get_fold_value(fold_no, finite_or_null("accuracy"))
        for fold_no in range(n_folds)
    )
    return trials.groupBy("search_id", "candidate_no").agg(
        get_fold_value(0, col("model_family")).alias("model_family"),
        get_fold_value(0, col("params")).alias("params"),
        F.round(accuracy_sum / n_folds, SCORE_DECIMALS).alias("cv_accuracy"),
    )


def _candidate_sort_key(order_col: str, *extra_cols: str) -> Column:
    """Build a struct that sorts by descending score, then ascending ``order_col``. It is null for unscored candidates."""
    score = F.round("cv_accuracy", SCORE_DECIMALS)
    return when(
        score.isNotNull(),
        struct((-score).alias("shortfall"), order_col, "cv_accuracy", *extra_cols),
    )


def select_best_candidates(candidates: DataFrame) -> DataFrame:
    """Return the best candidate of each search, breaking ties by the lowest ``candidate_no``."""
    best = F.min(_candidate_sort_key("candidate_no", "params"))
    return candidates.groupBy("search_id").agg(
        count("*").alias("n_candidates"),
        count("cv_accuracy").alias("n_scored"),
        best["candidate_no"].alias("best_candidate_no"),
        best["params"].alias("best_params"),
        best["cv_accuracy"].alias("best_accuracy"),
    )


def with_running_best(
    candidates: DataFrame,
    order_col: str = "candidate_no",
    keys: Sequence[str] = ("search_id",),
) -> DataFrame:
    """Add the running best candidate in ``order_col`` order, and whether each candidate ``improved`` on all earlier ones."""
    running_best_df = with_running_aggregate(
        candidates,
        "best",
        "min",
        _candidate_sort_key(order_col),
        keys=keys,
        order=[order_col],
        bucket=counter_bucket(order_col),
    )
    best = col("best")
    return running_best_df.select(
        *candidates.columns,
        best[order_col].eqNullSafe(col(order_col)).alias("improved"),
        best[order_col].alias(f"best_{order_col}"),
        best["cv_accuracy"].alias("best_accuracy"),
    )


def compute_parameter_effects(candidates: DataFrame) -> DataFrame:
    """Compute each parameter value's mean accuracy and mean regret relative to the best score in the same search."""
    scored_df = materialize(candidates.where(col("cv_accuracy").isNotNull()))
    params = when(
        col("params").rlike(r"\}\s*\z"),
        from_json("params", "map<string,string>", STRICT_JSON_OPTIONS),
    )
    params_df = scored_df.select(
        "*", inline(array_distinct(map_entries(params)))
    ).withColumns(
        {"param_name": col("key"), "param_value": coalesce("value", lit("null"))}
    )
    group_cols = ["model_family", "param_name", "param_value"]
    per_search_df = params_df.groupBy("search_id", *group_cols).agg(
        count("*").alias("n"), F.sum("cv_accuracy").alias("sum")
    )
    best_scores_df = materialize(
        scored_df.groupBy("search_id").agg(F.max("cv_accuracy").alias("best"))
    )
    return (
        per_search_df.join(best_scores_df, "search_id")
        .groupBy(*group_cols)
        .agg(
            F.sum("n").alias("n_candidates"),
            (F.sum("sum") / F.sum("n")).alias("mean_accuracy"),
            (F.sum(col("n") * col("best") - col("sum")) / F.sum("n")).alias(
                "mean_regret"
            ),
        )
    )
