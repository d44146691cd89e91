"""The interface a model family implements to support hyperparameter tuning."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from contextlib import ExitStack
from functools import cached_property
from typing import Any, NamedTuple

from pyspark.sql import DataFrame

from swaymeter.learning.blocks import Blocks
from swaymeter.learning.classifier import Classifier
from swaymeter.learning.data import TrainingData

Params = dict[str, Any]


class CrossValidationResult(NamedTuple):
    """A candidate's mean accuracy across folds, and a callable returning its model fitted on the full training set."""

    cv_accuracy: float | None
    model: Callable[[], Classifier] | None
    error: str | None = None


class Trainer(ExitStack, ABC):
    """Fits one family of models to training data. Cached data is released when its ``with`` block exits.

    ``reports`` holds any tables that describe how the latest model was trained.
    """

    def __init__(self, data: TrainingData):
        super().__init__()
        self.data = data
        self.reports: dict[str, DataFrame] = {}

    @cached_property
    def blocks(self) -> Blocks:
        return self.enter_context(self.data.blocks())

    def look_ahead(self, candidates: Sequence[Params]) -> None:
        """Receive the upcoming candidates in evaluation order. Subclasses may start fitting them early."""

    @abstractmethod
    def try_out(
        self, candidates: Sequence[Params], folds: Sequence[int]
    ) -> list[CrossValidationResult]:
        """Cross-validate all candidates together, holding out each of ``folds`` in turn."""

    def fit(self, params: Params) -> Classifier:
        """Fit a model with the given hyperparameters on the full training set."""
        (result,) = self.try_out([params], folds=[])
        if result.error:
            raise ArithmeticError(f"{params}: {result.error}")
        return result.model()


def require(condition: bool, message: str) -> None:
    if not condition:
        raise ValueError(message)
