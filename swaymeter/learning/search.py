"""Resumable grid and random search by cross-validated accuracy, with checkpointing."""

import json
import logging
from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial
from itertools import batched, product
from typing import NamedTuple

from pyspark.errors import IllegalArgumentException

from swaymeter.functions.shuffling import sort_by_shuffle_key
from swaymeter.learning.store import Card, ModelSlot
from swaymeter.learning.trainer import CrossValidationResult, Params, Trainer
from swaymeter.operators.trials import SCORE_DECIMALS
from swaymeter.sources.tables import create_small_dataframe

log = logging.getLogger(__name__)

Space = Mapping[str, Sequence] | Sequence[Mapping[str, Sequence]]

CHECKPOINT_INTERVAL = 10
# Invalid hyperparameters and numerical errors fail only that candidate. Any other error aborts the search.
FIT_ERRORS = (ValueError, TypeError, ArithmeticError, IllegalArgumentException)


class Candidate(NamedTuple):
    """A point in a search space. ``number`` is its 1-based grid index, with the last parameter varying fastest."""

    number: int
    params: Params


def generate_candidates(space: Space, draws: int | None = None) -> list[Candidate]:
    """Return all points of one or more grids, or a deterministic sample of ``draws`` points without replacement."""
    grids = [space] if isinstance(space, Mapping) else space
    points = [
        dict(zip(grid, values, strict=True))
        for grid in grids
        for values in product(*grid.values())
    ]
    numbers = range(1, len(points) + 1)
    return [
        Candidate(number, points[number - 1])
        for number in (sort_by_shuffle_key(numbers)[:draws] if draws else numbers)
    ]


def cross_validate(
    trainer: Trainer, param_sets: Sequence[Params]
) -> list[CrossValidationResult]:
    """Cross-validate the parameter sets as one batch. On a fit error, bisect the batch to isolate the failures."""
    try:
        return trainer.try_out(param_sets, trainer.data.folds) if param_sets else []
    except FIT_ERRORS as error:
        if mid := len(param_sets) // 2:
            return cross_validate(trainer, param_sets[:mid]) + cross_validate(
                trainer, param_sets[mid:]
            )
        log.warning("candidate %s failed: %s", param_sets[0], error)
        return [CrossValidationResult(None, None, f"{type(error).__name__}: {error}")]


def _is_better_score(score: float | None, best: Card | None) -> bool:
    return score is not None and (
        not best
        or round(score, SCORE_DECIMALS) > round(best.cv_accuracy, SCORE_DECIMALS)
    )


class HyperparameterSearch:
    """Finds the candidate with the highest cross-validated accuracy and saves its model. Ties go to the first.

    Scores are logged per dataset, and a logged score is reused rather than recomputed.
    """

    def __init__(self, trainer: Trainer, slot: ModelSlot):
        self.trainer, self.slot = trainer, slot
        self.trials = slot.trials(trainer.data.fingerprint)
        self._logged = dict(
            self.trials.read().select("params", "cv_accuracy").dropna().collect()
        )
        self._best: Card | None = None
        self._unsaved: CrossValidationResult | None = None

    def defend(self, baseline: Card) -> None:
        """Score a saved model's parameters on the current folds as the baseline a candidate must strictly beat."""
        (result,) = self._outcomes([baseline.params])
        if result.cv_accuracy is not None:
            self._best = replace(baseline, cv_accuracy=result.cv_accuracy)

    def run(
        self,
        candidates: Sequence[Candidate],
        wave: int | None = None,
        stop_after: int | None = None,
    ) -> Card:
        """Evaluate the candidates in order and return the best model's card.

        If ``wave`` is set, candidates are scored in batches of that size, and the best model so far is checkpointed on
        each improvement and every ten candidates. An interruption then loses only the fits in progress.
        """
        planned = list(enumerate(candidates, start=1))[:stop_after]
        data = self.trainer.data
        self.trainer.look_ahead(
            [
                params
                for _, (_, params) in planned
                if json.dumps(params) not in self._logged
            ]
        )
        for batch in batched(planned, wave or len(planned) or 1):
            results = self._outcomes([candidate.params for _, candidate in batch])
            trial_rows = []
            for (trial_no, candidate), result in zip(batch, results, strict=True):
                if improved := _is_better_score(result.cv_accuracy, self._best):
                    self._best = Card(
                        candidate.params,
                        result.cv_accuracy,
                        data.names,
                        data.windows_fingerprint,
                    )
                    self._unsaved = result
                if (
                    wave
                    and self._best
                    and (improved or trial_no % CHECKPOINT_INTERVAL == 0)
                ):
                    self._save(trial_no, finished=False)
                if (params := json.dumps(candidate.params)) not in self._logged:
                    trial_rows.append(
                        (
                            trial_no,
                            candidate.number,
                            params,
                            result.cv_accuracy,
                            result.error,
                        )
                    )
            if trial_rows:
                self.trials.append(
                    None,
                    create_small_dataframe(
                        data.spark, trial_rows, self.trials.schema
                    ).coalesce(1),
                )
        if self._best is None:
            raise RuntimeError(
                f"no candidate could be fitted; the errors are in {self.trials.commits.folder}"
            )
        return self._save(len(planned), finished=len(planned) == len(candidates))

    def _outcomes(self, param_sets: Sequence[Params]) -> list[CrossValidationResult]:
        logged_scores = [self._logged.get(json.dumps(params)) for params in param_sets]
        pending = [
            params
            for params, score in zip(param_sets, logged_scores, strict=True)
            if score is None
        ]
        new_results = iter(cross_validate(self.trainer, pending))
        return [
            (
                next(new_results)
                if score is None
                else CrossValidationResult(score, partial(self.trainer.fit, params))
            )
            for params, score in zip(param_sets, logged_scores, strict=True)
        ]

    def _save(self, n_trials: int, finished: bool) -> Card:
        model = self._unsaved and self._unsaved.model()
        self._best, self._unsaved = (
            self.slot.save(
                replace(self._best, tried=n_trials, finished=finished), model
            ),
            None,
        )
        return self._best
