"""Order-dependent computations that avoid moving all rows of a key to a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    greatest,
    least,
    monotonically_increasing_id,
    row_number,
    shiftleft,
    shiftright,
    spark_partition_id,
    zeroifnull,
)

from swaymeter.sources.scratch import checkpoint

RANGE_NO = "_range_no"

# Each aggregate function, paired with a null-safe function that merges two partial results.
_AGGREGATES = {
    "min": (F.min, least),
    "max": (F.max, greatest),
    "sum": (F.sum, lambda left, right: zeroifnull(left) + zeroifnull(right)),
}


def with_running_aggregate(
    df: DataFrame,
    name: str,
    aggregate: str,
    value: Column,
    *,
    keys: Sequence[str],
    order: Sequence[Column | str],
    bucket: Column,
    inclusive: bool = True,
) -> DataFrame:
    """Add the running ``"min"``, ``"max"`` or ``"sum"`` of ``value`` within each key, sorted by ``order``.

    A plain window would sort a whole key in one task. Instead, each key is split by ``bucket``, which
    must be non-decreasing along ``order``. Each bucket is scanned independently and merged with the
    aggregate of the preceding buckets, which needs only one row per bucket. Keys must not be null.
    If ``inclusive`` is false, the current row is excluded.
    """
    agg_fn, merge_fn = _AGGREGATES[aggregate]
    bucketed_df = df.withColumn("_piece", bucket)
    preceding_buckets = (
        Window.partitionBy(*keys)
        .orderBy("_piece")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_totals_df = (
        bucketed_df.groupBy(*keys, "_piece")
        .agg(agg_fn(value).alias("_total"))
        .select(
            *keys, "_piece", agg_fn("_total").over(preceding_buckets).alias("_carried")
        )
    )
    running_window = (
        Window.partitionBy(*keys, "_piece")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow if inclusive else -1)
    )
    return (
        bucketed_df.withColumn("_local", agg_fn(value).over(running_window))
        .join(prefix_totals_df, [*keys, "_piece"])
        .select(*df.columns, merge_fn(col("_carried"), col("_local")).alias(name))
    )


def counter_bucket(counter_col: str) -> Column:
    """Bucket distinct 32-bit integers for :func:`with_running_aggregate`: at most 65,536 buckets of 65,536 rows."""
    return shiftright(counter_col, 16)


def sort_into_ranges(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Sort all rows into range partitions of similar size and add the partition ID as ``RANGE_NO``.

    The source partition ID breaks ties, so even equal rows can be split across partitions.
    The result is checkpointed because recomputing the sort could produce different range boundaries.
    """
    sorted_df = df.repartitionByRange(
        *order, spark_partition_id()
    ).sortWithinPartitions(*order)
    return checkpoint(sorted_df.withColumn(RANGE_NO, spark_partition_id()))


def sort_and_number(
    df: DataFrame, order: Sequence[str], name: str = "row_no"
) -> DataFrame:
    """Sort all rows and add consecutive row numbers starting at 1, using a single shuffle."""
    sorted_df = sort_into_ranges(df, order)
    range_sizes = dict(sorted_df.groupBy(RANGE_NO).count().collect())
    range_starts = accumulate(
        (
            range_sizes.get(range_no, 0)
            for range_no in range(max(range_sizes, default=0))
        ),
        initial=1,
    )
    range_start = expr(f"array({', '.join(f'{start}L' for start in range_starts)})")[
        col(RANGE_NO)
    ]
    # The lower 33 bits of this ID hold the row's index within its partition.
    row_offset = monotonically_increasing_id() - shiftleft(
        spark_partition_id().cast("bigint"), 33
    )
    return sorted_df.select((range_start + row_offset).alias(name), *df.columns)


def with_rank(
    df: DataFrame, name: str, *order: Column | str, within: Sequence[str] = ()
) -> DataFrame:
    """Add 1-based row numbers to a small DataFrame, such as a report with one row per model or feature."""
    return df.withColumn(
        name, row_number().over(Window.partitionBy(*within).orderBy(*order))
    )
