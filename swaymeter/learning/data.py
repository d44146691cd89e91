"""The feature table with the train/test split and cross-validation folds used by every training job."""

from functools import cached_property, reduce
from operator import xor
from statistics import fmean

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, lit, pmod, when, xxhash64

from swaymeter.learning.blocks import NO_FOLD, VALIDATION_FOLD, Blocks
from swaymeter.operators.feature_table import (
    get_feature_names,
    filter_usable_windows,
    with_window_id,
)
from swaymeter.operators.scaling import Standardizer, StandardizerModel
from swaymeter.operators.splits import compute_class_weights, split_holdout, with_folds
from swaymeter.sources.scratch import materialize, releasing_shuffles
from swaymeter.study import N_FOLDS


def split_windows(feature_table: DataFrame) -> DataFrame:
    """Assign each usable window to a train or test ``side``. All models share this split."""
    return split_holdout(filter_usable_windows(with_window_id(feature_table)))


class TrainingData:
    """The usable windows with their train/test ``side`` and, for the training set, their ``fold_no``.

    Permutation importance is measured on ``permuted``: the test set, which the model has not seen,
    or every usable window if ``permute_all`` is set.
    """

    def __init__(
        self,
        feature_table: DataFrame,
        stratified: bool = True,
        permute_all: bool = False,
    ):
        self.spark = feature_table.sparkSession
        self.names = get_feature_names(feature_table)
        self.stratified = stratified
        split_df = with_folds(
            split_windows(feature_table),
            within=["side", "label"] if stratified else ["side"],
        )
        fold_no = when(col("side") == "train", col("fold_no")).otherwise(
            VALIDATION_FOLD
        )
        with releasing_shuffles(self.spark):
            self.windows = materialize(split_df.withColumn("fold_no", fold_no))
        self.train = self.windows.where("side = 'train'")
        self.test = self.windows.where("side = 'test'")
        self.permuted = self.windows if permute_all else self.test

    @cached_property
    def _census(self) -> list:
        digest = bit_xor(xxhash64("window_id", "label", "features"))
        return (
            self.windows.groupBy("fold_no", "label")
            .agg(F.count("*").alias("n"), digest.alias("digest"))
            .collect()
        )

    @cached_property
    def scaler(self) -> StandardizerModel:
        return Standardizer().fit(self.train)

    @property
    def windows_fingerprint(self) -> str:
        """A content hash of the usable windows, independent of row order and partitioning."""
        return (
            f"{reduce(xor, (group.digest for group in self._census), 0) % 2**64:016x}"
        )

    @property
    def fingerprint(self) -> str:
        """A key for the windows and their folds, so that cached scores are never reused for different data."""
        return f"{self.windows_fingerprint}-{'stratified' if self.stratified else 'shuffled'}"

    @property
    def folds(self) -> list[int]:
        """The numbers of the non-empty folds."""
        return sorted({group.fold_no for group in self._census} - {VALIDATION_FOLD})

    def fold_size(self, fold_no: int) -> int:
        return sum(group.n for group in self._census if group.fold_no == fold_no)

    def class_sizes(self, held_out_fold: int = NO_FOLD) -> dict[int, int]:
        """Count the training windows per label, excluding the held-out fold."""
        train_groups = [
            group
            for group in self._census
            if group.fold_no not in (VALIDATION_FOLD, held_out_fold)
        ]
        return {
            label: sum(group.n for group in train_groups if group.label == label)
            for label in (0, 1)
        }

    def class_weights(
        self, balanced: bool, held_out_fold: int = NO_FOLD
    ) -> tuple[float, float]:
        weights = (
            compute_class_weights(self.class_sizes(held_out_fold)) if balanced else {}
        )
        return weights.get(0, 1.0), weights.get(1, 1.0)

    def mean_accuracy(self, correct_by_fold: dict[int, float]) -> float | None:
        """Return the unweighted mean accuracy across folds, given the number of correct predictions in each."""
        return (
            fmean(
                count / self.fold_size(fold_no)
                for fold_no, count in correct_by_fold.items()
            )
            if correct_by_fold
            else None
        )

    def require_both_labels(self) -> None:
        if not all(self.class_sizes().values()):
            raise ValueError(
                f"the training side must hold both labels, but has {self.class_sizes()}"
            )

    def blocks(self) -> Blocks:
        """Return the training set as blocks, cached for repeated passes."""
        self.require_both_labels()
        return Blocks.of_windows(self.train, sum(self.class_sizes().values()))


class TrainOnlyData(TrainingData):
    """Training rows of ``window_id``, ``label`` and ``features`` with no test set and no further scaling."""

    def __init__(self, windows: DataFrame):
        self.spark = windows.sparkSession
        self.stratified = False
        fold_no = pmod(F.hash("window_id"), lit(N_FOLDS))
        self.windows = self.train = materialize(
            windows.withColumns({"side": lit("train"), "fold_no": fold_no})
        )
        self.test = self.permuted = self.windows.limit(0)
        self.require_both_labels()
        self.names = [f"feature_{i}" for i in range(len(self.train.first().features))]

    @cached_property
    def scaler(self) -> StandardizerModel:
        return StandardizerModel([0.0] * len(self.names), [1.0] * len(self.names))
