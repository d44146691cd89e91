"""Compute and rank feature importances."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    first,
    flatten,
    inline,
    lead,
    lit,
    posexplode,
    row_number,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from swaymeter.functions.numeric import ratio_or_zero
from swaymeter.functions.shuffling import shuffle_bucket, shuffle_key
from swaymeter.operators.ordering import with_rank
from swaymeter.study import SEED

# Round importances to this many decimals before comparing, so floating-point noise does not break ties.
IMPORTANCE_DECIMALS = 12


def rank_by_importance(
    importances: DataFrame,
    within: Sequence[str] = (),
    decimals: int = IMPORTANCE_DECIMALS,
) -> DataFrame:
    """Add ``rank_no`` by descending ``importance``, breaking ties by ``feature``."""
    importance_desc = F.round("importance", decimals).desc()
    return with_rank(importances, "rank_no", importance_desc, "feature", within=within)


def get_top_features(importances: DataFrame, k: int | None = 10) -> DataFrame:
    """Return the top ``k`` features ranked by importance, or all features if ``k`` is None."""
    ranking = rank_by_importance(importances).select("rank_no", "feature", "importance")
    return ranking if k is None else ranking.where(col("rank_no") <= k)


def compute_weight_importance(
    models: DataFrame, feature_names: Sequence[str]
) -> DataFrame:
    """Rank features by absolute ``weight`` for each linear model, given as a row of ``model_file`` and ``layers``."""
    weights = models.select(
        "model_file",
        posexplode(col("layers")[0][0]["weights"]).alias("position", "weight"),
    )
    feature = lit(list(feature_names))[col("position")].alias("feature")
    return rank_by_importance(
        weights.select(
            "model_file", feature, "weight", F.abs("weight").alias("importance")
        ),
        ["model_file"],
    )


def compute_split_importance(
    models: DataFrame, feature_names: Sequence[str]
) -> DataFrame:
    """Rank features by split count and by gain for each model, given as a row of ``model_file`` and ``trees``."""
    splits = (
        models.select("model_file", explode("trees").alias("tree"))
        .select("model_file", inline("tree"))
        .groupBy("model_file", col("feature").alias("position"))
        .agg(count("*").alias("n_splits"), F.sum("gain").alias("gain"))
    )
    features = models.select(
        "model_file", posexplode(lit(list(feature_names))).alias("position", "feature")
    )
    importances = features.join(splits, ["model_file", "position"], "left").select(
        "model_file",
        "feature",
        zeroifnull("n_splits").alias("n_splits"),
        ratio_or_zero(
            col("gain"), F.sum("gain").over(Window.partitionBy("model_file"))
        ).alias("gain_share"),
    )
    ranked_by_splits = with_rank(
        importances, "split_rank", desc("n_splits"), "feature", within=["model_file"]
    )
    return with_rank(
        ranked_by_splits,
        "gain_rank",
        desc("gain_share"),
        "feature",
        within=["model_file"],
    )


def with_permuted_features(
    windows: DataFrame, repeats: int, seed: int = SEED
) -> DataFrame:
    """Add ``donated``, the features of the next window in each repeat's random order, concatenated by repeat.

    Windows are sorted only within hash buckets. The last window in a bucket is paired with the
    first in the next bucket, and the last bucket wraps around to the first.

    This defines a window's *variants*: variant 0 is the unmodified baseline, and each element of
    ``donated`` gives one more variant, in which that value replaces the corresponding feature.
    """
    bucketed = (
        windows.select(
            "window_id", explode(lit(list(range(1, repeats + 1)))).alias("repeat")
        )
        .withColumn("key", shuffle_key("repeat", "window_id", seed=seed))
        .withColumn("bucket", shuffle_bucket("key"))
    )
    bucket_spec = Window.partitionBy("repeat", "bucket").orderBy("key", "window_id")
    linked = bucketed.withColumns(
        {
            "next_id": lead("window_id").over(bucket_spec),
            "at": row_number().over(bucket_spec),
        }
    )
    repeat_spec = Window.partitionBy("repeat").orderBy("bucket")
    next_head = coalesce(
        lead("window_id").over(repeat_spec), first("window_id").over(repeat_spec)
    )
    bucket_heads = linked.where("at = 1").select(
        "repeat", "bucket", next_head.alias("next_head")
    )
    pairs = linked.join(bucket_heads, ["repeat", "bucket"]).select(
        "window_id", "repeat", coalesce("next_id", "next_head").alias("donor_id")
    )
    permuted_features = (
        pairs.join(
            windows.select(col("window_id").alias("donor_id"), "features"), "donor_id"
        )
        .groupBy("window_id")
        .agg(
            flatten(
                sort_array(collect_list(struct("repeat", "features")))["features"]
            ).alias("donated")
        )
    )
    return windows.join(permuted_features, "window_id")


def compute_permutation_importance(
    counts: DataFrame, feature_names: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute permutation importance from the ``n_correct`` and ``n_windows`` counts of each ``variant``."""
    totals = counts.groupBy(*by, "variant").agg(
        F.sum("n_correct").alias("correct"), F.sum("n_windows").alias("n")
    )
    baseline_correct = F.max(when(col("variant") == 0, col("correct"))).over(
        Window.partitionBy(*by)
    )
    feature = lit(list(feature_names))[(col("variant") - 1) % len(feature_names)]
    return (
        totals.withColumn("lost", baseline_correct - col("correct"))
        .where("variant > 0")
        .groupBy(*by, feature.alias("feature"))
        .agg((F.sum("lost") / F.sum("n")).alias("importance"))
    )
