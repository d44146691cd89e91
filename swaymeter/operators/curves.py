"""Loss curves and early stopping analysis for boosting runs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct, when

from swaymeter.functions.numeric import all_finite, finite_or_null
from swaymeter.operators.ordering import counter_bucket, with_running_aggregate
from swaymeter.study import EARLY_STOPPING_PATIENCE


def _with_running_min(curves: DataFrame, name: str, value: Column) -> DataFrame:
    return with_running_aggregate(
        curves,
        name,
        "min",
        value,
        keys=["run_id"],
        order=["iter"],
        bucket=counter_bucket("iter"),
    )


def merge_train_test_losses(logs: DataFrame) -> DataFrame:
    """Return train and test loss, their gap and the running minimum test loss per run and iteration."""
    splits = ("learn", "test")
    losses = [
        F.max(when(col("side") == split, finite_or_null("logloss"))).alias(
            f"{split}_loss"
        )
        for split in splits
    ]
    curves = (
        logs.where(col("side").isin(*splits)).groupBy("run_id", "iter").agg(*losses)
    )
    curves = curves.withColumn("gap", col("test_loss") - col("learn_loss"))
    return _with_running_min(curves, "best_test_loss", col("test_loss"))


def find_early_stops(
    logs: DataFrame, patience: int = EARLY_STOPPING_PATIENCE
) -> DataFrame:
    """Find each run's early stopping iteration, and its best iteration and loss up to that point.

    A run stops after ``patience`` iterations without an improvement in test loss.
    """
    test_logs = logs.where((col("side") == "test") & all_finite("logloss"))
    curves = test_logs.select("run_id", "iter", "logloss").distinct()
    running_best = _with_running_min(curves, "best", struct("logloss", "iter"))
    should_stop = col("iter").cast("bigint") - col("best.iter") >= patience
    runs = running_best.groupBy("run_id").agg(
        F.min(when(should_stop, struct("iter", "best"))).alias("stop"),
        F.min("best").alias("overall"),
    )
    selected = coalesce("stop.best", "overall")
    return runs.select(
        "run_id",
        col("stop.iter").alias("stop_iter"),
        selected["iter"].alias("best_iter"),
        selected["logloss"].alias("best_loss"),
        (col("overall.logloss") < selected["logloss"]).alias("missed_better"),
    )
