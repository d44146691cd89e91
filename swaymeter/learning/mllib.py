"""Adapter for using any ``pyspark.ml`` classifier as a model family, with one MLlib fit per candidate and fold."""

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import partial
from math import ceil
from operator import call

from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, get, zeroifnull
from pyspark.util import inheritable_thread_target

from swaymeter.learning.classifier import Classifier
from swaymeter.learning.data import TrainingData
from swaymeter.learning.trainer import CrossValidationResult, Params, Trainer
from swaymeter.sources.scratch import checkpoint
from swaymeter.sources.tables import union_by_name

MAX_CONCURRENT_FITS = 8
# Approximate cache size per window for a 100-tree forest: bins, bootstrap counts and node IDs for the last 3 levels.
CACHED_WINDOW_BYTES = 2_000
# Roughly 6 MB and 128 MB per partition, respectively.
MIN_PARTITION_ROWS = 20_000
MAX_PARTITION_ROWS = 400_000


def fit_estimator(estimator: Estimator, windows: DataFrame) -> Model:
    """Fit an estimator on windows with an array-typed ``features`` column."""
    model = estimator.fit(windows.withColumn("features", array_to_vector("features")))
    return drop_training_summary(windows.sparkSession, model)


def drop_training_summary(spark: SparkSession, model: Model) -> Model:
    """Remove the training summary to keep the model serializable.

    The summary references the session, which Spark 4.1 cannot serialize for tasks once it has run an Observation.
    """
    if getattr(model, "hasSummary", False):
        model._java_obj.setSummary(spark._jvm.scala.Option.empty())
    return model


def margin() -> Column:
    """Return an MLlib model's raw prediction for class 1 minus its raw prediction for class 0."""
    raw_prediction = vector_to_array("rawPrediction")
    return zeroifnull(get(raw_prediction, 1)) - raw_prediction[0]


def with_thread_context(spark: SparkSession, func: Callable) -> Callable:
    """Wrap ``func`` to run with its own copy of the caller's scratch scope and job properties.

    The copy is needed because Spark mutates job properties during execution.
    """
    return partial(copy_context().run, inheritable_thread_target(spark)(func))


def run_concurrently(
    spark: SparkSession,
    func: Callable,
    arg_tuples: Iterable[tuple],
    max_workers: int = MAX_CONCURRENT_FITS,
) -> list:
    """Run ``func`` on each argument tuple in a thread pool, since one small Spark fit cannot saturate a cluster."""
    with ThreadPoolExecutor(max_workers) as pool:
        return list(
            pool.map(
                call,
                [
                    partial(with_thread_context(spark, func), *args)
                    for args in arg_tuples
                ],
            )
        )


def estimate_fit_parallelism(windows: DataFrame) -> int:
    """Estimate how many fits on ``windows`` can run concurrently in half of the cluster's storage memory.

    Additional fits would evict each other's cached data to disk and reread it on every pass.
    """
    memory_status = (
        windows.sparkSession.sparkContext._jsc.sc()
        .getExecutorMemoryStatus()
        .values()
        .toList()
    )
    storage_bytes = sum(
        memory_status.apply(i)._1() for i in range(memory_status.size())
    )
    return max(
        1,
        min(
            MAX_CONCURRENT_FITS,
            storage_bytes // 2 // max(1, CACHED_WINDOW_BYTES * windows.count()),
        ),
    )


class MllibClassifier(Classifier):
    """A fitted MLlib pipeline that uses :func:`margin` as its ``score``."""

    def __init__(self, pipeline: PipelineModel):
        super().__init__()
        self.pipeline = pipeline

    @classmethod
    def fit(cls, estimator: Estimator, windows: DataFrame) -> "MllibClassifier":
        return cls(PipelineModel([fit_estimator(estimator, windows)]))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        scored_df = self.pipeline.transform(
            dataset.withColumn("features", array_to_vector("features"))
        )
        scored_df = scored_df.withColumn("features", vector_to_array("features"))
        return scored_df.select(
            *dataset.columns, margin().alias("score"), col("prediction").cast("int")
        )

    def store(self, spark: SparkSession, path: str) -> None:
        self.pipeline.save(f"{path}/stages")

    @classmethod
    def restore(cls, spark: SparkSession, path: str) -> "MllibClassifier":
        return cls(PipelineModel.load(f"{path}/stages"))


def repartition_deterministically(windows: DataFrame) -> DataFrame:
    """Repartition and sort by ``window_id`` for reproducible fits, since MLlib samples by row position.

    Tree learners build a full set of histograms per partition, so rows are spread across all cores only
    if each partition stays large enough. Larger inputs get more partitions to limit partition size.
    """
    n_windows = windows.count()
    n_cores = windows.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(
        2,
        min(n_cores, ceil(n_windows / MIN_PARTITION_ROWS)),
        ceil(n_windows / MAX_PARTITION_ROWS),
    )
    return checkpoint(
        windows.repartition(n_partitions, "window_id").sortWithinPartitions("window_id")
    )


def predict_out_of_fold(
    estimator: Estimator, windows: DataFrame, folds: Sequence[int]
) -> DataFrame:
    """Predict each fold's windows with a model fitted on the other folds. Small fits run concurrently."""

    def predict_fold(fold_no: int) -> DataFrame:
        is_held_out = col("fold_no") == fold_no
        return MllibClassifier.fit(
            estimator.copy(), windows.where(~is_held_out)
        ).transform(windows.where(is_held_out))

    return union_by_name(
        *run_concurrently(
            windows.sparkSession,
            predict_fold,
            zip(folds),
            estimate_fit_parallelism(windows),
        )
    )


class MllibTrainer(Trainer):
    """Trainer that passes each candidate's hyperparameters to an ``estimator`` factory, such as ``GBTClassifier``."""

    def __init__(self, data: TrainingData, estimator: Callable[..., Estimator]):
        super().__init__(data)
        self.estimator = estimator
        self._train = repartition_deterministically(data.train)

    def try_out(
        self, candidates: Sequence[Params], folds: Sequence[int]
    ) -> list[CrossValidationResult]:
        return [self._outcome(self.estimator(**params), folds) for params in candidates]

    def _outcome(
        self, estimator: Estimator, folds: Sequence[int]
    ) -> CrossValidationResult:
        correct_by_fold = {}
        if folds:
            predictions_by_fold = predict_out_of_fold(
                estimator, self._train, folds
            ).groupBy("fold_no")
            correct_by_fold = dict(
                predictions_by_fold.agg(
                    count_if(col("prediction") == col("label"))
                ).collect()
            )
        return CrossValidationResult(
            self.data.mean_accuracy(correct_by_fold),
            partial(MllibClassifier.fit, estimator, self._train),
        )
