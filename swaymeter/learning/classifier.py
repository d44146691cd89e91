"""Fitted models as ``pyspark.ml`` transformers that read ``features`` and add ``score`` and ``prediction`` columns."""

import json
from abc import abstractmethod
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml import Transformer
from pyspark.ml.util import (
    DefaultParamsReader,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    count_if,
    explode,
    get,
    lit,
    sequence,
    size,
    transform,
    when,
)

from swaymeter.functions.arrays import reuse_freed_memory, to_matrix
from swaymeter.learning.scoring import Kernel, Layer, Scaler, Scorer
from swaymeter.learning.trees import Trees
from swaymeter.operators.importance import (
    compute_permutation_importance,
    with_permuted_features,
)
from swaymeter.operators.partitioning import repartition_by_key
from swaymeter.sources import files
from swaymeter.sources.scratch import materialize


class StoredStage(Transformer, MLWritable, MLReadable):
    """A stage with model data in addition to its params. Supports MLlib persistence, including within a pipeline."""

    @abstractmethod
    def store(self, spark: SparkSession, path: str) -> None:
        """Write the model data to a new directory."""

    @classmethod
    @abstractmethod
    def restore(cls, spark: SparkSession, path: str) -> "StoredStage":
        """Load a stage from the data written by :meth:`store`."""

    def write(self) -> MLWriter:
        return _StageWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _StageReader(cls)


class _StageWriter(MLWriter):
    def __init__(self, stage: StoredStage):
        super().__init__()
        self.stage = stage

    def saveImpl(self, path: str) -> None:
        # Write the metadata last so that an interrupted save cannot be loaded.
        self.stage.store(self.sparkSession, f"{path}/data")
        DefaultParamsWriter.saveMetadata(self.stage, path, self.sparkSession)


class _StageReader(MLReader):
    def __init__(self, kind: type[StoredStage]):
        super().__init__()
        self.kind = kind

    def load(self, path: str) -> StoredStage:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        stage = self.kind.restore(self.sparkSession, f"{path}/data")._resetUid(
            metadata["uid"]
        )
        DefaultParamsReader.getAndSetParams(stage, metadata)
        return stage


class Classifier(StoredStage):
    """Base class for the models used by the jobs. A score above ``cutoff`` predicts 1."""

    cutoff = 0.0

    def store_version(
        self, spark: SparkSession, path: str, share: Callable[[DataFrame], str]
    ) -> None:
        """Like :meth:`store`, but for one of several model versions.

        ``share`` writes a table that versions may have in common, and returns its directory relative to ``path``.
        """
        self.store(spark, path)

    def variant_tallies(self, windows: DataFrame) -> DataFrame:
        """Count correct predictions per permutation variant, using the permuted values in the ``donated`` column."""
        feature_index = (col("variant") - 1) % size("features")
        permuted_value = get("donated", col("variant") - 1)
        variants = windows.withColumn(
            "variant", explode(sequence(lit(0), size("donated")))
        ).withColumn(
            "features",
            transform(
                "features",
                lambda value, i: when(i == feature_index, permuted_value).otherwise(
                    value
                ),
            ),
        )
        return count_correct_by_variant(self.transform(variants))

    def permutation_importance(
        self, windows: DataFrame, feature_names: Sequence[str], repeats: int
    ) -> DataFrame:
        """Compute the mean drop in accuracy when each feature is permuted across the windows."""
        return compute_permutation_importance(
            self.variant_tallies(with_permuted_features(windows, repeats)),
            feature_names,
        )


def score_by_join(
    dataset: DataFrame, score_fn: Callable[[DataFrame], DataFrame], cutoff: float
) -> DataFrame:
    """Score rows with a table-backed model. ``score_fn`` maps ``window_id`` and ``features`` to a ``score``.

    The rows are materialized with a surrogate key, so the input needs no key and may contain duplicates.
    """
    keyed = materialize(
        dataset.selectExpr(
            "monotonically_increasing_id() AS window_id", "struct(*) AS row"
        )
    )
    scores = score_fn(keyed.select("window_id", "row.features")).select(
        "window_id", "score"
    )
    scored_row = (
        col("row")
        .withField("score", col("score"))
        .withField("prediction", (col("score") > cutoff).cast("int"))
    )
    return (
        keyed.join(scores, "window_id").select(scored_row.alias("row")).select("row.*")
    )


def count_correct_by_variant(scored: DataFrame) -> DataFrame:
    is_correct = col("prediction") == col("label")
    return scored.groupBy("variant").agg(
        count_if(is_correct).alias("n_correct"), count("*").alias("n_windows")
    )


def count_correct_by_model(windows: DataFrame, scorers: dict[str, Scorer]) -> DataFrame:
    """Count correct predictions per ``model`` and variant. Variants are built inside the tasks, one batch at a time."""

    def count_correct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reuse_freed_memory()
        for batch in batches:
            features = to_matrix(batch["features"])
            permuted_values = to_matrix(batch["donated"])
            labels, counts = batch["label"].to_numpy(), []
            for variant in range(permuted_values.shape[1] + 1):
                variant_features = features.copy()
                if variant:
                    variant_features[:, (variant - 1) % features.shape[1]] = (
                        permuted_values[:, variant - 1]
                    )
                for name, scorer in scorers.items():
                    n_correct = int(
                        ((scorer(variant_features) > scorer.cutoff) == labels).sum()
                    )
                    counts.append(
                        {
                            "model": name,
                            "variant": variant,
                            "n_correct": n_correct,
                            "n_windows": len(labels),
                        }
                    )
            if counts:
                yield pa.RecordBatch.from_pylist(counts)

    partitioned = repartition_by_key(
        windows.select("window_id", "label", "features", "donated"), "window_id"
    )
    return partitioned.mapInArrow(
        count_correct,
        "model string, variant bigint, n_correct bigint, n_windows bigint",
    )


class ParametricClassifier(Classifier):
    """A model whose size is bounded by its hyperparameters, so it can be sent to every task."""

    def __init__(self, scorer: Scorer):
        super().__init__()
        self.scorer, self.cutoff = scorer, scorer.cutoff

    def _transform(self, dataset: DataFrame) -> DataFrame:
        scorer = self.scorer

        @arrow_udf("double")
        def score(features: pa.Array) -> pa.Array:
            return pa.array(scorer(to_matrix(features)))

        scored = dataset.withColumn("score", score("features"))
        return scored.withColumn(
            "prediction", (col("score") > scorer.cutoff).cast("int")
        )

    def variant_tallies(self, windows: DataFrame) -> DataFrame:
        return count_correct_by_model(windows, {self.scorer.kind: self.scorer})

    def store(self, spark: SparkSession, path: str) -> None:
        scorer_fields = self.scorer._replace(trees=None)._asdict()
        files.write_text(
            spark,
            f"{path}/scorer.json",
            json.dumps(scorer_fields, default=np.ndarray.tolist),
        )
        if (trees := self.scorer.trees) is not None:
            nodes = pa.table(
                {"node_no": np.arange(len(trees.feature))} | trees._asdict()
            )
            spark.createDataFrame(nodes).write.parquet(f"{path}/nodes")

    @classmethod
    def restore(cls, spark: SparkSession, path: str) -> "ParametricClassifier":
        scorer_fields = json.loads(files.read_text(spark, f"{path}/scorer.json"))
        trees = None
        if not scorer_fields["layers"]:
            nodes = spark.read.parquet(f"{path}/nodes").toArrow().sort_by("node_no")
            trees = Trees(*(nodes[field].to_numpy() for field in Trees._fields))
        scaler = scorer_fields["scaler"] and Scaler(
            *map(np.array, scorer_fields["scaler"])
        )
        kernel = scorer_fields["kernel"] and Kernel(
            *scorer_fields["kernel"][:2], np.array(scorer_fields["kernel"][2])
        )
        layers = tuple(
            Layer(*map(np.array, layer)) for layer in scorer_fields["layers"]
        )
        return cls(Scorer(scorer_fields["kind"], scaler, kernel, layers, trees))
