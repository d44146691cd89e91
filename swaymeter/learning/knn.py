"""Nearest-neighbour classification on standardized features."""

import json
from collections.abc import Callable, Sequence
from dataclasses import asdict, astuple, dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from swaymeter.learning.classifier import Classifier, score_by_join
from swaymeter.learning.data import TrainingData
from swaymeter.learning.trainer import CrossValidationResult, Params, Trainer, require
from swaymeter.operators.importance import (
    compute_permutation_importance,
    with_permuted_features,
)
from swaymeter.operators.neighbours import WEIGHTINGS, NeighbourIndex, votes
from swaymeter.operators.scaling import StandardizerModel
from swaymeter.sources import files
from swaymeter.sources.scratch import materialize
from swaymeter.sources.tables import union_by_name

# Cross-validation finds at least this many neighbours, so that later candidates can reuse them.
MAX_SEARCH_NEIGHBOURS = 29


@dataclass(frozen=True)
class NeighbourSettings:
    """k-NN hyperparameters: neighbour count ``k``, "uniform" or "distance" ``weights``, and Minkowski order ``p``."""

    k: int = 5
    weights: str = "uniform"
    p: int = 2

    def __post_init__(self):
        require(
            all(isinstance(value, int) and value >= 1 for value in (self.k, self.p)),
            "k and p must be 1 or more",
        )
        require(self.weights in WEIGHTINGS, f"weights must be one of {WEIGHTINGS}")


class NeighbourClassifier(Classifier):
    """A k-NN model holding a scaler and scaled training windows. Its ``score`` is the vote share for label 1."""

    cutoff = 0.5

    def __init__(
        self,
        settings: NeighbourSettings,
        scaler: StandardizerModel,
        scaled_df: DataFrame,
    ):
        super().__init__()
        self.settings, self.scaler = settings, scaler
        self.scaled = scaled_df.select("window_id", "label", "features")
        self._index: NeighbourIndex | None = None

    def _indexed(self) -> NeighbourIndex:
        self._index = self._index or NeighbourIndex.build(self.scaled, self.settings.k)
        return self._index

    def _transform(self, dataset: DataFrame) -> DataFrame:
        def score_windows(windows: DataFrame) -> DataFrame:
            k, weights, p = astuple(self.settings)
            neighbours = self._indexed().nearest(self.scaler.transform(windows), [p])
            return votes(neighbours, [k], [weights]).withColumnRenamed(
                "vote_share", "score"
            )

        return score_by_join(dataset, score_windows, self.cutoff)

    def permutation_importance(
        self, windows: DataFrame, names: Sequence[str], repeats: int
    ) -> DataFrame:
        queries = with_permuted_features(self.scaler.transform(windows), repeats)
        return compute_permutation_importance(
            self._indexed().variant_tallies(
                queries, self.settings.p, self.settings.weights
            ),
            names,
        )

    def store(self, spark: SparkSession, path: str) -> None:
        self._describe(spark, path, "windows")
        self.scaled.write.parquet(f"{path}/windows")

    def store_version(
        self, spark: SparkSession, path: str, share: Callable[[DataFrame], str]
    ) -> None:
        self._describe(spark, path, share(self.scaled))

    def _describe(self, spark: SparkSession, path: str, windows: str) -> None:
        metadata = {
            "settings": asdict(self.settings),
            "scaler": self.scaler.parameters(),
            "windows": windows,
        }
        files.write_text(spark, f"{path}/neighbours.json", json.dumps(metadata))

    @classmethod
    def restore(cls, spark: SparkSession, path: str) -> "NeighbourClassifier":
        metadata = json.loads(files.read_text(spark, f"{path}/neighbours.json"))
        scaled_df = spark.read.parquet(f"{path}/{metadata.get('windows', 'windows')}")
        return cls(
            NeighbourSettings(**metadata["settings"]),
            StandardizerModel(**metadata["scaler"]),
            scaled_df,
        )


class NeighbourTrainer(Trainer):
    """k-NN trainer that accepts the hyperparameters in :class:`NeighbourSettings`.

    One join per ``p`` is reused across all folds, values of ``k`` and weightings.
    """

    def __init__(self, data: TrainingData, searched: int = MAX_SEARCH_NEIGHBOURS):
        super().__init__(data)
        self._searched = searched
        self._index: NeighbourIndex | None = None
        self._tallied: dict[frozenset[int], DataFrame] = {}

    @cached_property
    def _scaled(self) -> DataFrame:
        return self.data.scaler.transform(self.data.train)

    def _tallies(self, k: int, p_values: set[int]) -> DataFrame:
        if self._index is None or self._index.k < k:
            self._index = NeighbourIndex.build(
                self._scaled, max(k, self._searched), across_folds=True
            )
            self._tallied = {}
        if missing_p_values := frozenset(p_values.difference(*self._tallied)):
            self._tallied[missing_p_values] = materialize(
                self._index.fold_tallies(self._scaled, sorted(missing_p_values))
            )
        return union_by_name(*self._tallied.values()).where(col("p").isin(p_values))

    def fold_counts(self, settings: Sequence[NeighbourSettings]) -> DataFrame:
        """Return ``n_correct`` and ``n_windows`` per fold for every combination of the values in ``settings``."""
        k_values, weightings, p_values = map(
            set, zip(*map(astuple, settings), strict=True)
        )
        return self._tallies(max(k_values), p_values).where(
            col("k").isin(k_values) & col("weights").isin(weightings)
        )

    def try_out(
        self, candidates: Sequence[Params], folds: Sequence[int]
    ) -> list[CrossValidationResult]:
        settings = [NeighbourSettings(**params) for params in candidates]
        correct_counts = (
            {
                tuple(row[:4]): row.n_correct
                for row in self.fold_counts(settings).collect()
            }
            if folds
            else {}
        )
        return [
            CrossValidationResult(
                self.data.mean_accuracy(
                    {
                        fold_no: correct_counts.get((*astuple(config), fold_no), 0)
                        for fold_no in folds
                    }
                ),
                partial(NeighbourClassifier, config, self.data.scaler, self._scaled),
            )
            for config in settings
        ]
