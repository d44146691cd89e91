"""Exact quantiles for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, when

from swaymeter.operators.ordering import (
    RANGE_NO,
    sort_into_ranges,
    with_running_aggregate,
)
from swaymeter.sources.scratch import materialize

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def compute_exact_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, shares: dict[str, float]
) -> DataFrame:
    """Return one row per group, with a linearly interpolated quantile column for each entry in ``shares``.

    Spark's ``percentile`` collects a group's values in one task. Instead, the distinct values are
    counted and sorted across the cluster, and cumulative counts locate the quantile positions.
    """
    counts_df = (
        df.where(col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(count("*").alias("copies"))
    )
    counts_df = sort_into_ranges(counts_df, [*keys, value_col])
    group_sizes_df = materialize(
        counts_df.groupBy(*keys).agg(F.sum("copies").alias("size"))
    )
    cumulative_df = with_running_aggregate(
        counts_df,
        "end",
        "sum",
        col("copies"),
        keys=keys,
        order=[value_col],
        bucket=col(RANGE_NO),
    )

    def interpolate_quantile(probability: float) -> Column:
        position = probability * (col("size") - 1)
        lower = F.min(when(col("end") > floor(position), col(value_col)))
        upper = F.min(when(col("end") > ceil(position), col(value_col)))
        return lower + (upper - lower) * (position - floor(position))

    quantiles = [
        interpolate_quantile(probability).alias(name)
        for name, probability in shares.items()
    ]
    return (
        cumulative_df.join(group_sizes_df, list(keys))
        .groupBy(*keys, "size")
        .agg(*quantiles)
        .drop("size")
    )
