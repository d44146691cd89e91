"""Tune, save, evaluate and explain a model of any family."""

import json
import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from swaymeter.learning.classifier import Classifier
from swaymeter.learning.data import TrainingData
from swaymeter.learning.families import ModelFamily, ExistingModelPolicy
from swaymeter.learning.network import NetworkTrainer
from swaymeter.learning.search import HyperparameterSearch, Space, generate_candidates
from swaymeter.learning.store import Card, ModelSlot, write_report
from swaymeter.operators.importance import get_top_features
from swaymeter.operators.metrics import (
    CONFUSION_CELLS,
    METRICS,
    unpivot_confusion_counts,
    evaluate,
)
from swaymeter.sources.scratch import materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TrainingResult:
    """A saved model with its test set predictions, feature importances and report directory."""

    model: Classifier
    card: Card
    predictions: DataFrame
    importances: DataFrame | None
    report_dir: str


def train(
    family: ModelFamily,
    features: DataFrame | TrainingData,
    model_dir: str,
    search_space: Space | None = None,
) -> TrainingResult:
    """Find the best model of ``family`` for a feature table, using the family's search space by default.

    The model is saved to ``model_dir``, and evaluation runs on the reloaded copy.
    The report contains the metrics, the confusion matrix and the ten most important features.
    """
    data = (
        features
        if isinstance(features, TrainingData)
        else TrainingData(features, family.stratified)
    )
    slot = ModelSlot(data.spark, model_dir, family.name)
    card, report = _tune_or_reuse(family, data, slot, search_space or family.space)

    model = slot.load()
    predictions = materialize(
        model.transform(data.test).select("window_id", "label", "prediction")
    )
    metrics = evaluate(predictions)
    report |= {
        "metrics": metrics.select(*METRICS, "sober_accuracy"),
        "confusion_matrix": unpivot_confusion_counts(metrics),
    }
    if (importances := family.explain(model, data)) is not None:
        importances = materialize(importances)
        report["top_features"] = get_top_features(importances, family.reported_features)
    best_model_cols = {
        "best_params": lit(json.dumps(card.params)),
        "cv_accuracy": lit(card.cv_accuracy).cast("double"),
    }
    return TrainingResult(
        model,
        card,
        predictions.withColumns(best_model_cols),
        importances,
        write_report(slot.reports, report),
    )


def fit_until_converged(
    features: DataFrame, model_dir: str, hidden: Sequence[int] = (100,)
) -> DataFrame:
    """Fit one network to the full training set until the loss converges, and save it with its scaler.

    Returns one row per epoch with its ``train_loss``, the ``stop_reason`` and the saved network's test confusion counts.
    """
    data = TrainingData(features)
    params = {"hidden": list(hidden), "validation_share": 0}
    data.require_both_labels()
    slot = ModelSlot(data.spark, model_dir, "settled_network")
    with NetworkTrainer(data) as trainer:
        slot.save(
            Card(params, None, data.names, data.windows_fingerprint),
            trainer.fit(params),
        )
    write_report(slot.reports, trainer.reports)
    counts = evaluate(slot.load().transform(data.test)).first()
    confusion_cols = [
        lit(counts[cell]).cast("bigint").alias(cell) for cell in CONFUSION_CELLS
    ]
    return trainer.reports["loss_curve"].select(
        "pass_no", "train_loss", "stop_reason", *confusion_cols
    )


def _tune_or_reuse(
    family: ModelFamily, data: TrainingData, slot: ModelSlot, search_space: Space
) -> tuple[Card, dict]:
    """Return the family's model card and any training report tables. Resumes an interrupted search."""
    saved_card = slot.card()
    if saved_card and family.when_saved is not ExistingModelPolicy.REPLACE:
        require_same_features(slot, data)
    if (
        saved_card
        and saved_card.finished
        and family.when_saved is ExistingModelPolicy.LOAD
    ):
        log.info("using the saved model in %s", slot.folder)
        return saved_card, {}
    data.require_both_labels()
    can_resume = (
        saved_card
        and saved_card.tried
        and not saved_card.finished
        and saved_card.windows == data.windows_fingerprint
    )
    with family.trainer(data) as trainer:
        search = HyperparameterSearch(trainer, slot)
        if can_resume or (
            saved_card and family.when_saved is ExistingModelPolicy.DEFEND
        ):
            search.defend(saved_card)
        return (
            search.run(generate_candidates(search_space, family.draws), family.wave),
            trainer.reports,
        )


def require_same_features(slot: ModelSlot, data: TrainingData) -> None:
    """Raise if the saved model expects different feature columns, and warn if it was fitted to different windows."""
    card = slot.card()
    if card.features != data.names:
        raise ValueError(
            f"the model in {slot.folder} takes the features {card.features}, not {data.names}"
        )
    if card.windows != data.windows_fingerprint:
        log.warning(
            "the model in %s was fitted to other windows and may have seen this test side",
            slot.folder,
        )
