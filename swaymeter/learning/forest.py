"""Random forests stored as node tables and tuned by training only one forest per fold.

A forest with fewer trees, a lower depth or a larger minimum split size is a subset of the largest forest, so all
candidates are derived by pruning that forest and are scored together.
"""

from collections import ChainMap
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import batched

from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from swaymeter.learning.blocks import NO_FOLD
from swaymeter.learning.classifier import Classifier, score_by_join
from swaymeter.learning.growth import ForestGrower
from swaymeter.learning.node_table import PruningParams, NodeTable
from swaymeter.learning.trainer import CrossValidationResult, Params, Trainer, require
from swaymeter.sources.scratch import materialize, scratch_scope
from swaymeter.study import SEED

MLLIB_MAX_DEPTH = 30
# Forests for multiple folds are stored at once only if their total bootstrap draws (trees x windows) fit this limit.
STORED_DRAWS = 250_000_000


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters.

    A ``depth`` of None is unlimited. ``min_split`` is the minimum number of windows from the tree's sample
    required to split a node.
    """

    trees: int = 100
    depth: int | None = None
    min_split: int = 2
    class_weight: str | None = None

    def __post_init__(self):
        require(
            self.trees >= 1 and (self.depth is None or self.depth >= 1),
            "trees and depth must be positive",
        )
        require(self.min_split >= 2, "a split needs at least two windows")
        require(
            self.class_weight in (None, "balanced"),
            "class_weight must be None or 'balanced'",
        )

    @property
    def cut(self) -> PruningParams:
        return PruningParams(self.trees, self.depth, self.min_split)


class ForestClassifier(Classifier):
    """A random forest of any size. Its ``score`` is the mean label 1 fraction over the leaves a window reaches."""

    cutoff = 0.5

    def __init__(self, table: NodeTable):
        super().__init__()
        self.table = table

    def _transform(self, dataset: DataFrame) -> DataFrame:
        def score_windows(windows: DataFrame) -> DataFrame:
            full_forest_params = PruningParams(trees=len(self.table.groups))
            return self.table.scores(
                windows.withColumn("forest_no", lit(NO_FOLD)),
                windows.count(),
                [full_forest_params],
            )

        return score_by_join(dataset, score_windows, self.cutoff)

    def store(self, spark: SparkSession, path: str) -> None:
        self.table.nodes.write.parquet(f"{path}/nodes")

    @classmethod
    def restore(cls, spark: SparkSession, path: str) -> "ForestClassifier":
        return cls(NodeTable(spark.read.parquet(f"{path}/nodes")))


class ForestTrainer(Trainer):
    """Random forest trainer that accepts the hyperparameters in :class:`ForestSettings`."""

    @cached_property
    def grower(self) -> ForestGrower:
        return ForestGrower(self.data)

    def try_out(
        self, candidates: Sequence[Params], folds: Sequence[int]
    ) -> list[CrossValidationResult]:
        settings = [ForestSettings(**params) for params in candidates]
        results = {}
        for class_weight in {config.class_weight for config in settings}:
            matching_settings = [
                config
                for config in dict.fromkeys(settings)
                if config.class_weight == class_weight
            ]
            full_forest, correct_counts = self._grow_and_test(
                matching_settings, class_weight == "balanced", folds
            )
            for config, correct_by_fold in zip(
                matching_settings, correct_counts, strict=True
            ):
                results[config] = CrossValidationResult(
                    self.data.mean_accuracy(correct_by_fold),
                    partial(_build_pruned_classifier, full_forest, config.cut),
                )
        return [results[config] for config in settings]

    def _grow_and_test(
        self, settings: Sequence[ForestSettings], balanced: bool, folds: Sequence[int]
    ) -> tuple[NodeTable, list[dict]]:
        """Return the largest forest, fitted on the full training set, and each candidate's correct counts by fold.

        Large forests are trained in sequential batches, and the per-fold forests are deleted after evaluation.
        """
        n_trees = max(config.trees for config in settings)
        depths = {config.depth for config in settings}
        grow_forests = partial(
            self.grower.grow, n_trees, None if None in depths else max(depths), balanced
        )
        *earlier_batches, last_batch = batched(
            [*folds, NO_FOLD], max(1, STORED_DRAWS // (n_trees * self.grower.n_windows))
        )
        batch_counts = []
        for fold_batch in earlier_batches:
            with scratch_scope(self.data.spark):
                batch_counts.append(
                    self._count_correct(grow_forests(fold_batch), settings, fold_batch)
                )
        nodes = grow_forests(last_batch).nodes
        fold_forests, full_forest = (
            NodeTable(nodes.where(f"forest_no {op} {NO_FOLD}")) for op in ("!=", "=")
        )
        batch_counts.append(
            self._count_correct(fold_forests, settings, last_batch[:-1])
        )
        return full_forest, [
            dict(ChainMap(*counts)) for counts in zip(*batch_counts, strict=True)
        ]

    def _count_correct(
        self,
        forests: NodeTable,
        settings: Sequence[ForestSettings],
        folds: Sequence[int],
    ) -> list[dict]:
        """Count the correct out-of-fold predictions for each candidate and fold."""
        correct_counts = [{} for _ in settings]
        if folds:
            windows = self.data.train.selectExpr(
                "window_id", "label", "fold_no AS forest_no", "features"
            )
            scored_df = forests.scores(
                windows,
                max(map(self.data.fold_size, folds)),
                [config.cut for config in settings],
            )
            is_correct = (col("score") > ForestClassifier.cutoff) == (col("label") == 1)
            for fold_no, cut_no, count in (
                scored_df.groupBy("forest_no", "cut_no")
                .agg(count_if(is_correct))
                .collect()
            ):
                correct_counts[cut_no][fold_no] = count
        return correct_counts


def _build_pruned_classifier(
    full_forest: NodeTable, cut: PruningParams
) -> ForestClassifier:
    return ForestClassifier(NodeTable(materialize(full_forest.cut(cut))))


def random_forest(
    trees: int, depth: int | None, seed: int = SEED
) -> RandomForestClassifier:
    """Create an MLlib estimator for forests shallow enough to fit in driver memory regardless of data size."""
    # MLlib adds the partition index to the seed, so consecutive seeds would draw the same samples.
    options = {"seed": seed << 20, "cacheNodeIds": True, "checkpointInterval": -1}
    return RandomForestClassifier(
        numTrees=trees,
        maxDepth=min(depth or MLLIB_MAX_DEPTH, MLLIB_MAX_DEPTH),
        **options,
    )
