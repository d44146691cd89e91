"""Deterministic splits, folds and class weights.

Rows are ordered by a seeded hash of their ID, so results do not depend on the table's
physical layout, and rows are distributed evenly regardless of key skew.
"""

from collections.abc import Sequence
from fractions import Fraction
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, lit, substring, when

from swaymeter.functions.shuffling import BUCKET_DIGITS, shuffle_bucket, shuffle_key
from swaymeter.operators.ordering import with_running_aggregate
from swaymeter.sources.scratch import materialize
from swaymeter.study import N_FOLDS, SEED, TEST_FRACTION

KEY_DIGITS = 32


def _with_split(df: DataFrame, is_test: Column) -> DataFrame:
    return df.withColumn("side", when(is_test, "test").otherwise("train"))


def _find_cutoff_prefix(keys_df: DataFrame, share: float) -> str:
    """Find the shortest prefix such that exactly ceil(share * n) of the n keys start with it or sort before it.

    Each pass counts the keys under 4,096 longer prefixes, so three passes resolve about 70 billion keys.
    """
    prefix, remaining = "", None
    while len(prefix) < KEY_DIGITS:
        next_prefix = substring("key", 1, len(prefix) + BUCKET_DIGITS)
        counts = sorted(
            keys_df.where(col("key").startswith(prefix))
            .groupBy(next_prefix)
            .count()
            .collect()
        )
        if remaining is None:
            remaining = ceil(Fraction(str(share)) * sum(count for _, count in counts))
        for prefix, count in counts:
            if count == remaining:
                return prefix
            if count > remaining:
                break
            remaining -= count
        else:
            break
    return prefix


def _is_within_cutoff(ids_df: DataFrame, key: Column, share: float) -> Column:
    if not 0 < share < 1:
        raise ValueError(f"the test share must lie between 0 and 1, not {share}")
    cutoff = _find_cutoff_prefix(ids_df.select(key.alias("key")), share)
    return substring(key, 1, len(cutoff)) <= cutoff


def split_holdout(
    df: DataFrame,
    id_col: str = "window_id",
    share: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add ``side``: the first ceil(share * n) rows in hash order are "test", the rest "train".

    Only the cutoff is computed. The rows themselves are neither sorted nor shuffled.
    """
    return _with_split(df, _is_within_cutoff(df, shuffle_key(id_col, seed=seed), share))


def split_group_holdout(
    df: DataFrame,
    group_col: str = "pid",
    share: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Like :func:`split_holdout`, but assign whole groups so that none appears in both train and test."""
    return _with_split(
        df,
        _is_within_cutoff(
            df.select(group_col).distinct(), shuffle_key(group_col, seed=seed), share
        ),
    )


def split_stable_holdout(
    df: DataFrame,
    id_col: str = "window_id",
    share: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add ``side`` independently for each row, so the test fraction only approximates ``share``."""
    return _with_split(
        df, shuffle_key(id_col, seed=seed) < f"{int(share * 16**12):012x}"
    )


def with_folds(
    df: DataFrame,
    id_col: str = "window_id",
    within: Sequence[str] = (),
    folds: int = N_FOLDS,
    seed: int = SEED,
) -> DataFrame:
    """Add ``fold_no`` by assigning rows round-robin in hash order. Pass ``within=["label"]`` to stratify."""
    numbered_df = with_running_aggregate(
        df.withColumn("_key", shuffle_key(id_col, seed=seed)),
        "_position",
        "sum",
        lit(1),
        keys=within,
        order=["_key", id_col],
        bucket=shuffle_bucket("_key"),
        inclusive=False,
    )
    return numbered_df.select(
        *df.columns, (col("_position") % folds).cast("int").alias("fold_no")
    )


def with_group_folds(
    df: DataFrame, group_col: str = "pid", folds: int = N_FOLDS, seed: int = SEED
) -> DataFrame:
    """Add ``fold_no``, assigning all rows of a group to the same fold."""
    group_folds_df = with_folds(
        df.select(group_col).distinct(), group_col, folds=folds, seed=seed
    )
    return df.join(materialize(group_folds_df), group_col)


def compute_class_weights(class_counts: dict[int, int]) -> dict[int, float]:
    """Compute balanced class weights, so that all classes have the same total weight and the mean row weight is 1."""
    nonzero_counts = {label: count for label, count in class_counts.items() if count}
    return {
        label: sum(nonzero_counts.values()) / (len(nonzero_counts) * count)
        for label, count in nonzero_counts.items()
    }


def with_balanced_weights(df: DataFrame) -> DataFrame:
    """Add a ``weight`` column that gives labels 0 and 1 the same total weight."""
    class_counts = df.agg(
        *[count_if(col("label") == label) for label in (0, 1)]
    ).first()
    weights = compute_class_weights(dict(enumerate(class_counts)))
    return df.withColumn(
        "weight",
        when(col("label") == 1, weights.get(1, 0.0)).otherwise(weights.get(0, 0.0)),
    )
