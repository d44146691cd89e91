"""Exact, distributed two-sample statistics: feature drift, ROC AUC and optimal decision thresholds."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    lit,
    posexplode,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from swaymeter.operators.importance import IMPORTANCE_DECIMALS
from swaymeter.operators.ordering import RANGE_NO, sort_into_ranges, with_rank
from swaymeter.sources.scratch import materialize
from swaymeter.sources.tables import create_small_dataframe

# Round values to this many decimals before comparing, so floating-point noise does not break ties.
VALUE_DECIMALS = 9


def round_value(value: Column | str) -> Column:
    return F.round(value, VALUE_DECIMALS)


def compute_cumulative_counts(
    df: DataFrame, key: str, value: str, label: str = "label"
) -> DataFrame:
    """Compute cumulative counts for both labels, per key and distinct rounded ``value``.

    Each row has the count at that value (``at_0``), the inclusive cumulative count (``through_0``) and the
    total (``all_0``) for label 0, and likewise for label 1. Values are range-partitioned and sorted, and only
    per-partition totals are needed to combine the running sums.
    """
    label_counts = [count_if(col(label) == cls).alias(f"at_{cls}") for cls in (0, 1)]
    counts = sort_into_ranges(
        df.groupBy(key, round_value(value).alias("value")).agg(*label_counts),
        [key, "value"],
    )
    key_spec = Window.partitionBy(key)
    range_spec = Window.partitionBy(key, RANGE_NO).orderBy("value")
    preceding_spec = key_spec.orderBy(RANGE_NO).rowsBetween(
        Window.unboundedPreceding, -1
    )
    totals = counts.groupBy(key, RANGE_NO).agg(
        *[F.sum(f"at_{cls}").alias(f"n_{cls}") for cls in (0, 1)]
    )
    for cls in (0, 1):
        total = F.sum(f"n_{cls}")
        totals = totals.withColumns(
            {
                f"before_{cls}": total.over(preceding_spec),
                f"all_{cls}": total.over(key_spec),
            }
        )
        counts = counts.withColumn(
            f"through_{cls}", F.sum(f"at_{cls}").over(range_spec)
        )
    cumulative = {
        f"through_{cls}": col(f"through_{cls}") + zeroifnull(f"before_{cls}")
        for cls in (0, 1)
    }
    joined = counts.join(materialize(totals), [key, RANGE_NO]).withColumns(cumulative)
    return joined.select(key, "value", "at_0", "at_1", *cumulative, "all_0", "all_1")


def find_best_thresholds(scored: DataFrame, key: str) -> DataFrame:
    """Find the ``threshold`` that maximizes ``f1`` per key, choosing the largest on ties.

    Scores at or above the threshold are predicted positive.
    """
    tp, fp = (
        col(f"all_{cls}") - col(f"through_{cls}") + col(f"at_{cls}") for cls in (1, 0)
    )
    best = F.max(
        struct(
            (2 * tp / (tp + fp + col("all_1"))).alias("f1"),
            col("value").alias("threshold"),
        )
    )
    return (
        compute_cumulative_counts(scored, key, "score")
        .groupBy(key)
        .agg(best.alias("best"))
        .select(key, "best.*")
    )


def compute_roc_auc(scored: DataFrame, key: str) -> DataFrame:
    """Compute ``roc_auc`` per key.

    This is the fraction of positive-negative pairs in which the positive scores higher. Ties count as half.
    """
    u_statistic = F.sum(col("at_1") * (col("through_0") - col("at_0") / 2))
    auc = try_divide(u_statistic, F.max("all_0").cast("double") * F.max("all_1"))
    return (
        compute_cumulative_counts(scored, key, "score")
        .groupBy(key)
        .agg(auc.alias("roc_auc"))
    )


def compute_feature_drift(
    old: DataFrame, new: DataFrame, feature_names: Sequence[str]
) -> DataFrame:
    """Rank ``features`` by the Kolmogorov-Smirnov ``distance`` between their old and new distributions."""
    combined = materialize(
        old.select("features", lit(0).alias("is_new")).union(
            new.select("features", lit(1))
        )
    )
    values = combined.select(
        "is_new", posexplode("features").alias("position", "value")
    )
    cdf_diff = F.abs(
        try_divide("through_0", "all_0") - try_divide("through_1", "all_1")
    )
    distances = (
        compute_cumulative_counts(values, "position", "value", "is_new")
        .groupBy("position")
        .agg(F.max(cdf_diff).alias("distance"))
    )
    dataset_values = {
        name: when(col("is_new") == is_new, col("value"))
        for is_new, name in enumerate(["old", "new"])
    }
    moments = values.groupBy("position").agg(
        *[count(value).alias(f"n_{name}") for name, value in dataset_values.items()],
        *[avg(value).alias(f"mean_{name}") for name, value in dataset_values.items()],
    )
    features = create_small_dataframe(
        old.sparkSession, enumerate(feature_names), "position int, feature string"
    )
    report = features.join(
        moments.join(distances, "position"), "position", "left"
    ).fillna(0, ["n_old", "n_new"])
    return with_rank(
        report.drop("position"),
        "rank_no",
        F.round("distance", IMPORTANCE_DECIMALS).desc(),
        "feature",
    )
