"""Tests for hyperparameter search, using a stub model family that takes its scores from its parameters."""

from dataclasses import replace
from functools import partial

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException

from swaymeter.jobs.training import train
from swaymeter.learning.classifier import ParametricClassifier
from swaymeter.learning.families import (
    FAMILIES,
    ModelFamily,
    ExistingModelPolicy,
    by_weight,
)
from swaymeter.learning.scoring import Layer, Scorer
from swaymeter.learning.search import HyperparameterSearch, generate_candidates
from swaymeter.learning.store import ModelSlot
from swaymeter.learning.trainer import CrossValidationResult, Trainer, require
from tests.support import collect_sorted_rows


class StubTrainer(Trainer):
    def __init__(self, data, scored: list, interrupt_at: float | None = None):
        super().__init__(data)
        self.scored = scored
        self.interrupt_at = interrupt_at

    def try_out(self, candidates, folds):
        scores = [params["score"] for params in candidates]
        if self.interrupt_at in scores:
            raise KeyboardInterrupt
        require(min(scores) >= 0, "cannot be fitted")
        self.scored += scores if folds else []
        models = [
            Scorer("linear", layers=(Layer(np.ones((1, 5)), np.array([score])),))
            for score in scores
        ]
        return [
            CrossValidationResult(score, partial(ParametricClassifier, model))
            for score, model in zip(scores, models)
        ]


def make_stub_family(scores: list[float], scored: list, **options) -> ModelFamily:
    return ModelFamily(
        "scripted",
        partial(StubTrainer, scored=scored),
        {"score": scores},
        {},
        by_weight,
        **options,
    )


def load_saved_score(slot: ModelSlot) -> float:
    return slot.load().scorer.layers[0].biases[0]


@pytest.fixture
def slot(spark, tmp_path) -> ModelSlot:
    return ModelSlot(spark, str(tmp_path), "scripted")


def test_each_model_family_has_expected_distinct_candidate_count():
    counts = {
        name: len(
            {
                repr(params)
                for _, params in generate_candidates(family.space, family.draws)
            }
        )
        for name, family in FAMILIES.items()
    }
    assert counts == {
        "random_forest": 27,
        "balanced_forest": 18,
        "logistic_regression": 20,
        "knn": 20,
        "svm": 20,
        "svm_exhaustive": 48,
        "depth_boosting": 243,
        "leaf_boosting": 20,
        "early_stop_boosting": 15,
        "neural_network": 5,
    }
    assert all(
        family.typical in dict(generate_candidates(family.space)).values()
        for family in FAMILIES.values()
    )


def test_search_space_supports_union_of_grids():
    search_space = [{"a": [1, 2], "b": [3]}, {"c": [4]}]
    assert generate_candidates(search_space) == [
        (1, {"a": 1, "b": 3}),
        (2, {"a": 2, "b": 3}),
        (3, {"c": 4}),
    ]
    assert sorted(generate_candidates(search_space, draws=9)) == generate_candidates(
        search_space
    )


def test_search_breaks_ties_by_trial_order_and_records_failures(planted, slot):
    search = HyperparameterSearch(StubTrainer(planted, []), slot)
    card = search.run(generate_candidates({"score": [0.5, -1, 0.8, 0.8 + 1e-12, -2]}))
    assert card.params == {"score": 0.8}
    assert load_saved_score(slot) == 0.8
    failures = collect_sorted_rows(
        search.trials.read().where("cv_accuracy IS NULL").select("trial_no", "error")
    )
    assert failures == [
        (2, "ValueError: cannot be fitted"),
        (5, "ValueError: cannot be fitted"),
    ]


def test_search_raises_when_all_candidates_fail(planted, slot):
    with pytest.raises(RuntimeError, match="no candidate"):
        HyperparameterSearch(StubTrainer(planted, []), slot).run(
            generate_candidates({"score": [-1]})
        )


def test_search_checkpoints_on_improvement_every_ten_trials_and_on_completion(
    planted, slot, monkeypatch
):
    checkpoints, original_save = [], slot.save

    def record_save(card, model):
        checkpoints.append((card.tried, card.finished))
        return original_save(card, model)

    monkeypatch.setattr(slot, "save", record_save)
    scores = [
        0.5,
        0.4,
        0.6,
        *np.linspace(0.1, 0.2, 10),
        0.7,
        *np.linspace(0.3, 0.35, 8),
    ]
    HyperparameterSearch(StubTrainer(planted, []), slot).run(
        generate_candidates({"score": scores}), wave=8
    )
    assert checkpoints == [
        (1, False),
        (3, False),
        (10, False),
        (14, False),
        (20, False),
        (22, True),
    ]


def test_interrupted_search_keeps_best_model_and_resumes_without_repeating_trials(
    planted, slot, tmp_path
):
    scores = [0.5, 0.7, 0.6, 0.4, 0.9, 0.3]
    scored = []
    family = make_stub_family(scores, scored, wave=2)
    with pytest.raises(KeyboardInterrupt):
        train(
            replace(family, trainer=partial(family.trainer, interrupt_at=0.9)),
            planted,
            str(tmp_path),
        )
    assert (load_saved_score(slot), slot.card().finished) == (0.7, False)
    assert (
        train(family, planted, str(tmp_path)).card.cv_accuracy
        == load_saved_score(slot)
        == 0.9
    )
    assert scored == scores


@pytest.mark.parametrize(
    ("when_saved", "offered", "expected"),
    [
        (ExistingModelPolicy.LOAD, 0.9, 0.7),
        (ExistingModelPolicy.DEFEND, 0.7 + 1e-12, 0.7),
        (ExistingModelPolicy.DEFEND, 0.9, 0.9),
        (ExistingModelPolicy.REPLACE, 0.5, 0.5),
    ],
)
def test_train_applies_existing_model_policy(
    planted, slot, tmp_path, when_saved, offered, expected
):
    scored = []
    HyperparameterSearch(StubTrainer(planted, []), slot).run(
        generate_candidates({"score": [0.7]})
    )
    train(
        make_stub_family([offered], scored, when_saved=when_saved),
        planted,
        str(tmp_path),
    )
    assert load_saved_score(slot) == expected
    assert scored == ([] if when_saved is ExistingModelPolicy.LOAD else [offered])


def test_saved_model_is_rescored_when_folds_change_and_rejected_on_feature_mismatch(
    planted, slot, tmp_path, monkeypatch
):
    scored = []
    HyperparameterSearch(StubTrainer(planted, []), slot).run(
        generate_candidates({"score": [0.7]})
    )
    monkeypatch.setattr(planted, "stratified", False)
    train(
        make_stub_family([0.6], scored, when_saved=ExistingModelPolicy.DEFEND),
        planted,
        str(tmp_path),
    )
    assert scored == [0.7, 0.6]
    monkeypatch.setattr(planted, "names", planted.names[::-1])
    with pytest.raises(ValueError, match="takes the features"):
        train(make_stub_family([0.6], scored), planted, str(tmp_path))


def test_spark_failure_leaves_search_unfinished_and_resumable(
    spark, planted, slot, tmp_path
):
    class FailingTrainer(StubTrainer):
        def try_out(self, candidates, folds):
            spark.range(1).selectExpr(
                f"assert_true({candidates[0]['score']} != 0.9)"
            ).collect()
            return super().try_out(candidates, folds)

    scores, scored = [0.5, 0.7, 0.9, 0.3], []
    family = make_stub_family(scores, scored, wave=2)
    with pytest.raises(SparkRuntimeException):
        train(
            replace(family, trainer=partial(FailingTrainer, scored=scored)),
            planted,
            str(tmp_path),
        )
    assert (slot.card().finished, slot.trials(planted.fingerprint).read().count()) == (
        False,
        2,
    )
    assert train(family, planted, str(tmp_path)).card.cv_accuracy == 0.9
    assert scored == scores


@pytest.mark.parametrize("name", ["depth_boosting", "svm_exhaustive"])
def test_builtin_search_interrupted_at_eleventh_candidate_keeps_best_of_first_ten(
    spark, planted, tmp_path, name
):
    family = FAMILIES[name]
    slot = ModelSlot(spark, str(tmp_path), name)
    scored = []
    all_candidates = [params for _, params in generate_candidates(family.space)]

    class InterruptedTrainer(family.trainer):
        def try_out(self, candidates, folds):
            if all_candidates[10] in candidates:
                raise KeyboardInterrupt
            scored.extend(candidates)
            return super().try_out(candidates, folds)

    for _ in range(2):
        with pytest.raises(KeyboardInterrupt):
            train(replace(family, trainer=InterruptedTrainer), planted, str(tmp_path))
        assert scored == all_candidates[:10]
    (best_accuracy,) = (
        slot.trials(planted.fingerprint).read().selectExpr("max(cv_accuracy)").first()
    )
    assert (slot.card().cv_accuracy, slot.card().finished) == (best_accuracy, False)
    assert slot.load().transform(planted.test).count() == 122
